"""Document fingerprints: threshold-scaled sketches of word shingles.

Of all five-word shingle hashes of a text, the sketch retains those below a fixed share of the
hash range, or the smallest one where none lies below. Whether a hash is retained depends on
nothing else, so sketches can be merged into that of all texts together, and sketches of very
unequal documents still tell how much of one lies in the other. The sketch grows with the text and
has no other limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlayer.llm import text as tx

RETAINED_SHARE = 1 / 8


def _limit(share: float) -> Column:
    return F.lit(int(share * 2**64) - 2**63)


def with_fingerprint(
    docs: DataFrame, text_col: str = "text", name: str = "fingerprint", share: float = RETAINED_SHARE
) -> DataFrame:
    """``docs`` with the sorted retained hashes of a text as an array of longs.

    Words are compared in lower case. Only a text without words has an empty sketch. A column of
    the same name is replaced.
    """
    words, found = tx.unused(docs, "_words", "_found")
    kept = [F.col(c) for c in docs.columns if c.lower() != name.lower()]
    below = F.filter(tx.shingle_hashes(words), lambda h: h < _limit(share))
    split = docs.select("*", tx.words(F.lower(tx.whole(text_col))).alias(words))
    sketched = split.select(*kept, words, F.array_sort(F.array_distinct(below)).alias(found))
    smallest = F.array_compact(F.array(F.array_min(tx.shingle_hashes(words))))
    return sketched.select(*kept, F.when(F.size(found) > 0, F.col(found)).otherwise(smallest).alias(name))


def resemblance(a: Column, b: Column) -> Column:
    """Estimated share of common shingles among all shingles of two texts, 0 to 1.

    Equal sketches resemble each other fully; an empty one resembles no other.
    """
    common = F.size(F.array_intersect(a, b))
    return F.when(a == b, 1.0).otherwise(common / F.greatest(F.size(a) + F.size(b) - common, F.lit(1)))


def containment(part: Column, whole: Column) -> Column:
    """Estimated share of the first text's shingles that the second one holds, 0 to 1."""
    return F.when(part == whole, 1.0).otherwise(
        F.size(F.array_intersect(part, whole)) / F.greatest(F.size(part), F.lit(1))
    )


def merged(sketches: Column | str, share: float = RETAINED_SHARE) -> Column:
    """Aggregate: the sketch of all texts of a group together, made with the same ``share``."""
    together = F.array_sort(F.array_distinct(F.flatten(F.collect_set(sketches))))
    return F.filter(together, lambda h, i: (h < _limit(share)) | (i == 0))


def as_text(sketch: Column | str) -> Column:
    """The hashes in hexadecimal, joined by commas."""
    return F.array_join(F.transform(sketch, lambda h: F.lower(F.hex(h))), ",")
