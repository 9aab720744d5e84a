"""Find credentials in texts: known forms, and strings too random to be words.

Known forms are assignments to password-like names, access key ids and long hexadecimal runs. In
addition a window slides over every long unbroken string, once for each character class, and the
Shannon entropy of the characters in it tells random keys from words. Moving the window by one
character changes two counts, so each step updates the counts and the entropy instead of
computing them anew. Strings that an allow list names, such as UUIDs and paths of plain words,
are left out, and so are parts that contain a stand-in word such as "example". Runs of letters alone
are measured by themselves, with a limit that long words and names stay below. Everything is a
built-in column function of the text alone.

Spans are code point positions, the end exclusive.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.functions.temporal import bind
from starlayer.llm import text as tx
from starlayer.sources.inputs import table_path

ASSIGNMENT = (
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
MIN_ASSIGNED = 12
# The lengths are those of whole runs: a shorter run holds no match that starts later.
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
LOWER_HEX = r"[0-9a-f]{16,}"
BASE_KINDS = ("assign", "access", "hex")


@dataclass(frozen=True)
class CharacterClass:
    """Strings of one alphabet, and the entropy in bits per character from which they count."""

    kind: str
    pattern: str
    alphabet: str
    window: int
    min_entropy: float
    # Whether strings need both a digit and a letter, and the allow list applies to them.
    mixed: bool = True


DIGITS = "0123456789"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# A part between signs, unless it contains a word that marks it as no secret.
STAND_INS = "example|sample|placeholder|changeme|dummy"
PART = rf"(?<![A-Za-z0-9])(?![A-Za-z0-9]*(?i:{STAND_INS}))[A-Za-z0-9]++"
CLASSES = (
    CharacterClass("random_hex", r"(?<![A-Za-z0-9+/_=-])[0-9A-Fa-f]{20,}(?![A-Za-z0-9+/_=-])", DIGITS + "ABCDEF", 20, 2.9),
    CharacterClass(
        "random_text", rf"(?=[A-Za-z0-9+/_=-]{{20}})(?:[+/_=-]++|{PART})++", DIGITS + UPPER + UPPER.lower() + "+/_=-", 20, 3.7
    ),
    CharacterClass(
        "random_letters", rf"(?=[A-Za-z]{{20,}}(?![A-Za-z0-9])){PART}", UPPER + UPPER.lower(), 20, 3.8, mixed=False
    ),
)
# Unbroken strings that are no secrets: UUIDs, words or numbers joined by signs.
ALLOWED = (
    r"^[+/_=-]*[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}[+/_=-]*$",
    r"^[+/_=-]*([A-Za-z]+|[0-9]+)([+/_=-]+([A-Za-z]+|[0-9]+))*[+/_=-]*$",
)

SPAN = "struct<start:int,rank:int,end:int,kind:string,found:string>"


def _matches(text: Column, pattern: str, rank: int, kind: str) -> Column:
    """All leftmost non-overlapping matches of a pattern with their places.

    The pieces of text between the matches give the places, which the regular expression
    functions do not return.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    nothing = F.array().cast(f"array<{SPAN}>")

    def spans(found: Column) -> Column:
        # The piece after the last match has no match of its own.
        between = F.slice(F.split(text, pattern), F.lit(1), F.size(found))
        lengths = F.zip_with(between, found, lambda gap, match: F.char_length(gap) + F.char_length(match))
        ends = tx.running(lengths, F.lit(0), lambda a, b: a + b)
        return F.zip_with(
            found,
            ends,
            lambda match, end: F.struct(
                (end - F.char_length(match)).alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"),
                match.alias("found"),
            ),
        )

    return bind(found, lambda known: F.when(F.size(known) > 0, spans(known)).otherwise(nothing))


def _random_part(candidate: Column, cls: CharacterClass) -> Column:
    """First and last position, end exclusive, covered by windows of enough entropy; last is 0
    where there is none.

    The counts are characters of a string, one for each letter of the alphabet, and ``mass`` is
    the sum of ``c log2 c`` over them; the entropy is ``log2 w - mass / w`` for a window of ``w``.
    """
    w = cls.window
    most = (math.log2(w) - cls.min_entropy) * w
    weight = lambda c: c * F.log2(F.greatest(c, F.lit(1)))

    def changed(counts: Column, mass: Column, char: Column, by: int) -> tuple[Column, Column]:
        at = F.instr(F.lit(cls.alphabet), char)
        count = F.ascii(F.substring(counts, at, F.lit(1))) - 48
        return F.overlay(counts, F.char(48 + count + by), at, F.lit(1)), mass + weight(count + by) - weight(count)

    def step(chars: Column):
        def slide(state: Column, i: Column) -> Column:
            counts, mass = changed(state["counts"], state["mass"], F.get(chars, i), 1)
            entered = F.array(F.struct(counts.alias("counts"), mass.alias("mass")))

            def leave(now: Column) -> Column:
                less, lighter = changed(now["counts"], now["mass"], F.get(chars, i - w), -1)
                return F.when(i >= w, F.struct(less.alias("counts"), lighter.alias("mass"))).otherwise(now)

            def note(now: Column) -> Column:
                high = (i >= w - 1) & (now["mass"] <= most)
                return F.struct(
                    now["counts"].alias("counts"),
                    now["mass"].alias("mass"),
                    F.when(high & (state["last"] == 0), i - w + 1).otherwise(state["first"]).alias("first"),
                    F.when(high, i + 1).otherwise(state["last"]).alias("last"),
                )

            return F.get(F.transform(F.transform(entered, leave), note), F.lit(0))

        return slide

    empty = F.struct(
        F.lit("0" * len(cls.alphabet)).alias("counts"), F.lit(0.0).alias("mass"), F.lit(0).alias("first"), F.lit(0).alias("last")
    )
    folded = F.upper(candidate) if cls.alphabet.upper() == cls.alphabet else candidate
    positions = F.sequence(F.lit(0), F.char_length(candidate) - 1)
    return F.get(
        F.transform(F.array(F.split(folded, "")), lambda chars: F.aggregate(positions, empty, step(chars))), F.lit(0)
    )


def _random_spans(text: Column, rank: int, cls: CharacterClass, allowed: tuple[str, ...]) -> Column:
    """Parts of long unbroken strings that look random, allow-listed strings left out."""
    mixed = lambda s: s["found"].rlike("[0-9]") & s["found"].rlike("[A-Za-z]")
    suspect = lambda s: mixed(s) & ~s["found"].rlike("|".join(f"(?:{p})" for p in allowed))
    matches = _matches(text, cls.pattern, rank, cls.kind)
    measured = F.transform(
        F.filter(matches, suspect if allowed else mixed) if cls.mixed else matches,
        lambda s: F.struct(s.alias("span"), _random_part(s["found"], cls).alias("part")),
    )
    return F.transform(
        F.filter(measured, lambda m: m["part"]["last"] > 0),
        lambda m: F.struct(
            (m["span"]["start"] + m["part"]["first"]).alias("start"),
            m["span"]["rank"].alias("rank"),
            (m["span"]["start"] + m["part"]["last"]).alias("end"),
            m["span"]["kind"].alias("kind"),
            m["span"]["found"].alias("found"),
        ),
    )


def with_secrets(
    docs: DataFrame,
    text_col: str = "text",
    classes: tuple[CharacterClass, ...] = CLASSES,
    allowed: tuple[str, ...] = ALLOWED,
) -> DataFrame:
    """``docs`` with ``known_secrets`` and ``random_secrets``: arrays of start, rank, end, kind and
    the string found.

    A NULL or empty text has none. Random strings inside a known secret are not repeated; matches
    of different known forms may overlap. Columns of these two names are replaced.
    """
    text = tx.whole(text_col)
    assigned = F.filter(
        _matches(text, ASSIGNMENT, 0, "assign"),
        lambda s: F.char_length(F.regexp_extract(s["found"], ASSIGNMENT, 2)) >= MIN_ASSIGNED,
    )
    known = F.array_sort(
        F.concat(assigned, _matches(text, ACCESS_KEY, 1, "access"), _matches(text, LOWER_HEX, 2, "hex"))
    )
    random = F.concat(*[_random_spans(text, len(BASE_KINDS) + i, c, allowed) for i, c in enumerate(classes)])
    (found,) = tx.unused(docs, "_random")
    kept = [F.col(c) for c in docs.columns if c.lower() not in ("known_secrets", "random_secrets")]
    is_known = lambda s: s["rank"] < len(BASE_KINDS)

    def uncovered(spans: Column) -> Column:
        """Random strings that end behind all known secrets that start no later."""
        known_ends = F.transform(spans, lambda s: F.when(is_known(s), s["end"]).otherwise(0))
        ends = tx.running(known_ends, F.lit(0), F.greatest)
        return bind(ends, lambda reach: F.filter(spans, lambda s, i: ~is_known(s) & (F.get(reach, i) < s["end"])))

    return docs.select(*kept, known.alias("known_secrets"), random.alias(found)).select(
        *kept,
        "known_secrets",
        F.when(F.size(found) > 0, bind(F.array_sort(F.concat("known_secrets", found)), uncovered))
        .otherwise(F.col(found))
        .alias("random_secrets"),
    )


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of every document: doc_id, the number of each known form, a digest of the known
    spans, and all spans."""
    docs = spark.read.parquet(table_path(source_dir, "documents")).select("doc_id", "text")
    found = with_secrets(docs)
    count = lambda kind: F.size(F.filter("known_secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(span_text(F.col("known_secrets")), 256).alias("base_sha256"),
        span_text(F.array_sort(F.concat("known_secrets", "random_secrets"))).alias("spans"),
    )
