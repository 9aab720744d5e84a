"""Tokens, packing, token files, archives, mixing and near-copies on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import io
import math
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from starlayer.llm import mixing, near_copies, packing, token_files, tokens, warc

TEXTS = [None, "", " \n", "Hello, world!!", "don't <|endoftext|> x\x1cy é́ Ünï ΣΑΣ ﬁ 12ab", "word " * 5000, "same", "same"]


def documents(spark, texts, schema="doc_id long, text string, source string, size string"):
    return spark.createDataFrame([(i, t, f"s{i % 2}", "own") for i, t in enumerate(texts)], schema)


def plain_ids(text, end):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokens.tokenizer_path()).encode(text or "", add_special_tokens=False).ids + [end]


def test_bulk_encoding_equals_the_tokenizer():
    found = tokens.encode_all(pa.array(TEXTS), tokens.tokenizer_path(), 7)
    assert [ids.tolist() for ids in found] == [plain_ids(t, 7) for t in TEXTS]


def test_best_fit_equals_placing_pieces_one_by_one():
    rng = random.Random(4)
    for _ in range(50):
        lengths = sorted((rng.randint(1, 20) for _ in range(rng.randint(0, 200))), reverse=True)
        rooms = []
        for n in lengths:
            fitting = [r for r in rooms if r >= n]
            if fitting:
                rooms.remove(min(fitting))
            rooms.append((min(fitting) if fitting else 20) - n)
        plan = packing.best_fit({n: lengths.count(n) for n in lengths}, 20)
        used = {}
        for length, _, n, first, at in plan:
            for sequence in range(first, first + n):
                assert used.get(sequence, 0) == at
                used[sequence] = at + length
        assert sorted(used.values()) == sorted(20 - r for r in rooms)


def test_packed_pieces_cover_every_document(spark):
    packed = packing.pack_documents(documents(spark, TEXTS)).toPandas().sort_values(["doc_id", "piece"])
    for doc_id, text in enumerate(TEXTS):
        ids, mine = np.array(plain_ids(text, 0), "<u4"), packed[packed.doc_id == doc_id]
        assert mine.length.sum() == len(ids) and (mine.length[:-1] == 2048).all()
        assert [zlib.crc32(ids[s : s + n].tobytes()) for s, n in zip(mine.start, mine.length)] == mine.ids_crc32.tolist()
    by_place = packed.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert all((g.offset == g.length.cumsum() - g.length).all() and g.length.sum() <= 2048 for _, g in by_place)
    assert packing.pack_documents(documents(spark, TEXTS).where("false")).count() == 0


@pytest.mark.parametrize("ids", [1, 2, 3000])
def test_token_file_round_trip(ids):
    rng = np.random.default_rng(ids)
    counts = np.append(rng.zipf(1.2, ids).clip(max=10**12), 0)
    lengths = token_files.code_lengths(counts)
    assert lengths.max() <= token_files.MAX_BITS and lengths[-1] == 0
    docs = [(None if i == 2 else i, rng.integers(0, ids, n, np.uint32)) for i, n in enumerate([0, 1, 256, 257, 600_000, 3])]
    file = io.BytesIO()
    assert token_files.write_file(file, iter(docs), lengths) == (len(docs), sum(len(d[1]) for d in docs))
    file.seek(0)
    assert [(i, a.tolist()) for i, a in token_files.read_file(file)] == [(i, a.tolist()) for i, a in docs]


def test_token_files_keep_order_and_ids(spark, scratch):
    docs = documents(spark, TEXTS).repartition(4)
    found = token_files.read_token_files(token_files.write_token_files(docs, scratch), scratch).orderBy("start").collect()
    start = 0
    for row, (doc_id, text) in zip(found, enumerate(TEXTS), strict=True):
        ids = np.array(plain_ids(text, 2), "<u4")
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    empty = token_files.write_token_files(docs.where("false"), scratch)
    assert token_files.read_token_files(empty, scratch).count() == 0


def test_archives_have_a_dictionary_whatever_comes_first():
    rng = random.Random(6)
    page = lambda n: ("<html><head><title>Reports</title></head>" + " ".join(f"<p>{rng.random()}</p>" for _ in range(n))).encode()
    records = [page(15_000) for _ in range(6)] + [page(8) for _ in range(2000)]
    file = io.BytesIO()
    assert warc.write_archive(file, records) == len(records)
    assert int.from_bytes(file.getvalue()[:4], "little") == warc.DICTIONARY_FRAME


def test_archives_round_trip_with_revisits(spark, scratch):
    html = [None, "", "<p>é</p>", "<p>é</p>", "<p>é</p>", *(f"<p>page {i} {'x' * i}</p>" for i in range(200))]
    pages = spark.createDataFrame([(i, f"http://a/{i}\r\nX: y", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    found = {r["page_id"]: r for r in warc.read_archives(warc.write_archives(pages, scratch), scratch).collect()}
    latest = {h or "": i for i, h in enumerate(html)}
    for i, h in enumerate(html):
        payload, first = (h or "").encode(), latest[h or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected = (i, len(payload), digest, "response" if first == i else "revisit", None if first == i else first)
        assert tuple(found[i]) == expected


def test_targets_stop_at_three_copies():
    sizes = {"a": 10, "b": 1000, "c": 500, None: 0}
    wanted = mixing.targets(sizes)
    assert wanted["a"] == 30 and wanted[None] == 0
    assert sum(wanted.values()) == pytest.approx(1510) and wanted["b"] / wanted["c"] == pytest.approx(2)


def test_mix_meets_targets_and_agrees_between_runs(spark):
    rng = random.Random(1)
    texts = [" ".join(["w"] * rng.randint(0, 60)) + f" {i}" for i in range(3000)] + [None, ""]
    docs = documents(spark, texts)
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    rows = sorted(r["doc_id"] for r in mixed.collect())
    assert rows == sorted(r["doc_id"] for r in mixing.mix_sources(docs.repartition(5)).collect())
    size = [len((t or "").split()) for t in texts]
    sources = {f"s{k}": sum(size[k::2]) for k in (0, 1)}
    for source, target in mixing.targets(sources).items():
        assert abs(sum(size[i] for i in rows if f"s{i % 2}" == source) - target) <= max(size)
    assert max(rows.count(i) for i in set(rows)) <= 3


def test_near_copies_form_classes(spark):
    rng = random.Random(2)
    text = lambda n: [f"w{rng.randint(0, 10**6)}" for _ in range(n)]
    base, other, long = text(300), text(300), text(9000)
    changed = [*base[:150], "new", *base[151:]]
    texts = [base, changed, other, [w.upper() for w in base], long, [*long[:-3], "z"], ["short"], ["short"], other[:100], []]
    docs = documents(spark, [*(" ".join(t) for t in texts), None])
    classes = {r["doc_id"]: r["class_id"] for r in near_copies.near_copy_classes(docs).collect()}
    assert classes == {0: 0, 1: 0, 2: 2, 3: 0, 4: 4, 5: 4, 6: 6, 7: 6, 8: 8, 9: 9, 10: 9}
    kept = near_copies.drop_near_copies(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {0, 2, 4, 6, 8, 9}


def test_near_copies_without_ids_of_their_own_keep_every_text(spark):
    rng = random.Random(3)
    texts = [[f"w{rng.randint(0, 10**6)}" for _ in range(300)] for _ in range(5)]
    changed = [*texts[0][:150], "new", *texts[0][151:]]
    ids = [None, None, None, 7, 7, None]
    rows = [(i, " ".join(t), "s", "own") for i, t in zip(ids, [*texts, changed])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    kept = [r["text"] for r in near_copies.drop_near_copies(docs).collect()]
    assert len(kept) == 5 and {" ".join(t) for t in texts[1:]} < set(kept)


def test_draws_hardly_ever_rule_out_a_near_copy():
    n, p = near_copies.BANDS * near_copies.ROWS, near_copies.SIMILARITY
    lost = sum(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n) if k / n < near_copies.LIKELY)
    assert lost < 1e-5


def test_similar_texts_share_one_of_their_rarest_shingles():
    rng = np.random.default_rng(8)
    idf = rng.random(near_copies.FREQUENCY_BUCKETS).astype(np.float32).round(1) + np.float32(0.1)
    similar = 0
    for _ in range(2000):
        base = rng.integers(-(2**31), 2**31, rng.integers(1, 60)).astype(np.int32)
        other = np.where(rng.random(len(base)) < 0.1, rng.integers(0, 9, len(base)).astype(np.int32), base)
        a, b = (near_copies.weighted(s, idf) for s in (base, other))
        if near_copies.similarity(a, b) >= 0.8:
            similar += 1
            rare = [set(near_copies.rarest(*text, idf, 0.8).tolist()) for text in (a, b)]
            assert rare[0] & rare[1]
    assert similar > 200


def test_texts_with_much_in_common_but_not_alike_are_not_paired(spark):
    # Invented texts: 40 share 200 words and have 20 of their own; the others make all of these words rare.
    common = " ".join(f"w{i}" for i in range(200))
    rows = [(n, f"{common} " + " ".join(f"own{n}x{i}" for i in range(20))) for n in range(40)]
    rows += [(n, " ".join(f"other{n}x{i}" for i in range(5))) for n in range(40, 4_000)]
    texts = near_copies.materialize(near_copies.shingled(spark.createDataFrame(rows, "doc_id long, text string")))
    signed = near_copies.materialize(near_copies.signatures(texts, near_copies.shingle_weights(texts), 0.8))
    shared = near_copies.shared_buckets(signed)
    assert shared.select("node").distinct().count() >= 40
    alone = signed.select("node", signed["node"].alias("label"))
    assert near_copies.pairs_across(shared, alone, signed, 0.8).count() < 40


def test_texts_that_share_many_shingles_meet_once(spark):
    # Two invented texts of 100 shingles each, alike but for the first one.
    rows = [
        (node, node, 100.0, place if place else 1000 + n, 100.0 - place, [p if p else 1000 + n for p in range(max(0, place - 16), place)])
        for n, node in enumerate("ab")
        for place in range(20)
    ]
    rare = spark.createDataFrame(rows, "node string, label string, weight double, shingle int, behind double, rarer array<int>")
    assert [tuple(r) for r in near_copies.meetings(rare, 0.8).collect()] == [("a", "b")]


def test_near_copies_leave_only_their_result_on_disk(spark, scratch, monkeypatch):
    monkeypatch.setattr("starlayer.plans.materialize.scratch_root", lambda spark, name: f"{scratch}/{name}")
    classes = near_copies.near_copy_classes(documents(spark, ["a b c d e f", "A b c d e f", "z"]))
    assert [name.rpartition("-")[0] for name in os.listdir(scratch)] == ["near-copy-classes"]
    assert classes.count() == 3
