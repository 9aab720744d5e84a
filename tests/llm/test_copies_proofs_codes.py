"""Exact copies, Merkle proofs and vector codes against plain Python, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starlayer.llm import exact_copies, merkle, vector_codes

BLANKS = re.compile("[\x20\x09-\x0d]")


def made_up_documents(spark, n, sources=(None, "", "a", "b", "é"), seed=5):
    rng = random.Random(seed)
    texts = [None, "", " \n\t", "one two", "onetwo", "one\x0btwo ", "é x\x1c", "word " * 9_000, "no pair at all " * 40]
    texts += ["".join(rng.choice("abcdgkpvwy \n") for _ in range(rng.choice([5, 300, 3000]))) for _ in range(6)]
    rows = [
        (rng.choice([None, i, i, i]), rng.choice(texts), rng.choice(["en", None]), rng.choice(sources), rng.choice([None, i]), "own", i)
        for i in range(n)
    ]
    rows += rows[:5]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, place string, row long"), rows


@pytest.mark.parametrize("identifier_bytes", [2, 16])
def test_exact_copies_equal_plain_grouping(spark, identifier_bytes):
    """Two bytes make different chunks clash, so other salts have to be tried."""
    docs, rows = made_up_documents(spark, 300)
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[BLANKS.sub("", text or "")].append((-len(text or ""), doc_id is None, doc_id))
    expected = []
    for bare, members in groups.items():
        keep = min(members, key=lambda m: (m[0], m[1], m[2] or 0))
        digest = hashlib.sha256(bare.encode()).hexdigest()
        expected += [(doc_id, keep[2], len(members), digest) for _, _, doc_id in members]
    found = exact_copies.exact_copies(docs, identifier_bytes).collect()
    key = lambda r: tuple((v is None, v) for v in r)
    assert sorted(((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in found), key=key) == sorted(expected, key=key)
    kept = [r for r in found if r["kept"]]
    assert sorted(r["text_sha256"] for r in kept) == sorted(hashlib.sha256(b.encode()).hexdigest() for b in groups)
    assert all(r["doc_id"] == r["keep_id"] for r in kept)


def test_chunks_follow_content_and_lose_nothing(spark):
    rng = random.Random(1)
    text = "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(60_000))
    docs = spark.createDataFrame([(text,), ("xyz" + text,), ("ö" * 5000,), ("",)], "text string")
    plain, shifted, even, empty = (r[0] for r in docs.select(exact_copies.chunks(F.col("text"))).collect())
    assert ["".join(c) for c in (plain, shifted, even)] == [text, "xyz" + text, "ö" * 5000] and empty == []
    assert max(map(len, even)) == exact_copies.GREATEST_CHUNK
    assert len(set(plain) & set(shifted)) > 0.9 * len(plain)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves):
    """Root and, for each leaf, the siblings of each level as (before, after)."""
    paths, members, nodes = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for i in run:
                sides = "".join(nodes[run[0] : i]), "".join(nodes[i + 1 : run[-1] + 1])
                for leaf in members[i]:
                    paths[leaf].append(sides)
        members = [[leaf for i in run for leaf in members[i]] for run in runs]
        nodes = [sha("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0], paths


@pytest.mark.parametrize("every", [1, 2, 3])
def test_proofs_equal_a_tree_in_memory(spark, every):
    docs, rows = made_up_documents(spark, 900, ["big"] * 20 + [None, "", "a", "é", "lone"])
    docs, rows = docs.where("source != 'lone' or row % 50 = 0 or source is null"), [r for r in rows if r[3] != "lone" or r[6] % 50 == 0]
    render = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves = defaultdict(list)
    for doc_id, text, lang, source, n_chars, *_ in rows:
        leaf = sha("".join(map(render, (doc_id, source, lang, n_chars, text))))
        leaves[source].append((doc_id is not None, doc_id or 0, leaf))
    order = sorted(leaves, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: (sorted(leaves[s]), *plain_tree([leaf for *_, leaf in sorted(leaves[s])])) for s in order}
    root, upper = plain_tree([trees[s][1] for s in order])
    expected = sorted(
        (leaf, top, path + above)
        for (members, top, paths), above in zip((trees[s] for s in order), upper)
        for (*_, leaf), path in zip(members, paths)
    )
    built = merkle.manifest(docs, ("place",), every)
    found = built.proofs.withColumn("root", merkle.folded(F.col("leaf"), F.col("path"))).collect()
    assert built.root == root
    assert sorted((r["leaf"], r["subroot"], [tuple(run) for run in r["path"]]) for r in found) == expected
    assert {r["root"] for r in found} == {root} and {r["place"] for r in found} == {"own"}


def test_a_changed_document_does_not_lead_to_the_root(spark):
    docs, _ = made_up_documents(spark, 40)
    altered = docs.withColumn("received", F.concat(F.coalesce("text", F.lit("")), F.lit("!")))
    built = merkle.manifest(altered.withColumn("received_leaf", merkle.leaf_digest("received")), ("received_leaf",))
    assert built.proofs.where(merkle.folded(F.col("received_leaf"), F.col("path")) == built.root).count() == 0


def plain_codes(vectors, rounds=6):
    """vectors: (id, components) in any order; codes, errors and codebooks without blocks."""
    width = -(-max(len(v) for _, v in vectors) // 8) * 8
    whole = np.array([[int(np.floor(4096 * float(x))) for x in v] + [0] * (width - len(v)) for _, v in vectors]).reshape(len(vectors), 8, -1)
    first = sorted(range(len(vectors)), key=lambda i: (vectors[i][0], whole[i].ravel().tolist()))[:16]
    books = whole[first].transpose(1, 0, 2).copy()

    def assign():
        distances = ((whole[:, :, None, :] - books[None]) ** 2).sum(3)
        return distances.argmin(2), distances.min(2).sum(1)

    for _ in range(rounds):
        codes, _ = assign()
        for part in range(8):
            for entry in range(len(first)):
                mine = whole[codes[:, part] == entry, part]
                if len(mine):
                    books[part, entry] = mine.sum(0) // len(mine)
    return *assign(), books


@pytest.mark.parametrize(("n", "sizes"), [(3000, (32,)), (9, (5, 12))])
def test_codes_equal_k_means_over_all_entries(spark, n, sizes):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, max(sizes)))
    vectors = []
    for i in range(n):
        noise = 0 if i % 3 == 0 else 0.02 * rng.normal(size=max(sizes))
        vectors.append((i, (centres[i % 20] + noise)[: sizes[i % len(sizes)]].astype(np.float32).tolist()))
    unusable = [(n, None), (n + 1, [float("nan")] * 8), (n + 2, [None] * 8), (n + 3, [float("inf")] * 8)]
    rows = [(i, v, None if i % 7 == 0 else i % 7, "own") for i, v in vectors + unusable]
    coded = vector_codes.encode(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, member string").repartition(5))
    codes, errors, books = plain_codes(vectors)
    assert np.array_equal(coded.codebooks, books)
    found = {r["vec_id"]: (r["code"], r["error"]) for r in coded.rows.collect()}
    assert found == {i: ("".join(f"{c:02x}" for c in codes[i]), errors[i]) for i in range(n)}


def test_hilbert_keys_visit_every_cell_by_single_steps():
    for axes, bits in [(2, 4), (3, 3), (4, 2)]:
        cells = np.indices((1 << bits,) * axes).reshape(axes, -1).T
        keys = vector_codes.hilbert_keys(cells, bits)
        path = cells[np.argsort(keys)]
        assert sorted(keys) == list(range(len(cells)))
        assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_empty_tables_give_empty_results(spark):
    docs, _ = made_up_documents(spark, 3)
    assert exact_copies.exact_copies(docs.where("false")).count() == 0
    built = merkle.manifest(docs.where("false"))
    assert built.root is None and built.proofs.count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vector_codes.encode(vectors).rows.count() == 0
