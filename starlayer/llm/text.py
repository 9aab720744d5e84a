"""Words, lines and shingles of texts as column expressions.

A word is a maximal run of characters other than space, tab and the line and page breaks
(U+0009 to U+000D). A NULL text counts as empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlayer.functions.temporal import bind

BLOCK = 256
BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"


def whole(text: Column | str) -> Column:
    """The text, empty where it is NULL."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for a text without words."""
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANK_RUN))


def lines(text: Column) -> Column:
    """The text between line feeds, empty lines included."""
    return F.split(text, "\n")


def has_word(line: Column) -> Column:
    return F.btrim(line, F.lit(BLANKS)) != ""


def shingle_hashes(word_list: str, size: int = 5) -> Column:
    """64-bit hashes of all runs of ``size`` consecutive words, in order.

    A text with fewer words yields one hash of all of them; one without words yields none.
    ``word_list`` names a column, since it is read once for each word of each shingle.
    """
    n = F.size(word_list)
    starts = F.when(n > 0, F.sequence(F.lit(0), F.greatest(n - size, F.lit(0)))).otherwise(
        F.array().cast("array<int>")
    )
    return F.transform(starts, lambda i: F.xxhash64(*[F.get(F.col(word_list), i + k) for k in range(size)]))


def running(values: Column, zero: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """For each item of an array, all items up to it merged; ``merge`` must be associative.

    A plain fold would copy its result for each item. Here only blocks of items do, and the totals of
    the blocks, so the time grows with the length of the array.
    """
    empty = F.slice(F.array(zero), F.lit(1), F.lit(0))

    def fold(items: Column) -> Column:
        def add(state: Column, item: Column) -> Column:
            total = merge(state["total"], item)
            return F.struct(total.alias("total"), F.concat(state["all"], F.array(total)).alias("all"))

        return F.aggregate(items, F.struct(zero.alias("total"), empty.alias("all")), add, lambda state: state["all"])

    def over_blocks(folded: Column) -> Column:
        before = fold(F.transform(folded, lambda block: F.element_at(block, -1)))
        shifted = lambda totals: F.transform(
            folded, lambda block, i: F.when(i == 0, block).otherwise(F.transform(block, lambda item: merge(F.get(totals, i - 1), item)))
        )
        return F.flatten(bind(before, shifted))

    def in_blocks(known: Column) -> Column:
        last = F.floor((F.size(known) - 1) / BLOCK).cast("int")
        blocks = F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(known, i * BLOCK + 1, F.lit(BLOCK)))
        return bind(F.transform(blocks, fold), over_blocks)

    return bind(values, lambda known: F.when(F.size(known) > 0, in_blocks(known)).otherwise(empty))


def unused(df: DataFrame, *names: str) -> list[str]:
    """``names``, each lengthened until ``df`` has no column of that name in any case."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        out.append(name)
    return out
