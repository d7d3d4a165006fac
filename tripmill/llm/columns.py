"""Shared column expressions for text and arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.expressions import ColumnOrName, as_column

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"


def text_or_empty(text: ColumnOrName) -> Column:
    return F.coalesce(as_column(text), F.lit(""))


def sanitize_utf8(text: ColumnOrName) -> Column:
    """Replace invalid UTF-8 byte sequences, which Arrow cannot decode."""
    return F.make_valid_utf8(as_column(text))


def word_count(text: ColumnOrName) -> Column:
    return F.regexp_count(text_or_empty(text), F.lit(WORD_PATTERN)).cast("long")


def token_hashes(text: ColumnOrName, separator: str = WHITESPACE_PATTERN) -> Column:
    """Split on the ``separator`` regex and return a 64-bit hash of each lowercased token, in order."""
    tokens = F.array_remove(F.split(text_or_empty(text), separator), "")
    return F.transform(tokens, lambda token: F.xxhash64(F.lower(token)))


def row_key(docs: DataFrame) -> Column:
    """Return a non-null composite key of id and text hash, to distinguish rows with duplicate or null ids."""
    return F.struct(
        docs["doc_id"].cast("long").alias("doc_id"),
        F.xxhash64(docs["text"]).alias("text_hash"),
    )


def qualified_columns(docs: DataFrame) -> dict[str, Column]:
    """Map each column name in ``docs`` to a qualified reference that stays unambiguous after a join."""
    return {name: docs[f"`{name.replace('`', '``')}`"] for name in docs.columns}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would evaluate it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return the array 0, 1, ... ``count`` - 1, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def fold_sliding_windows(
    values: Column, width: int, merge: Callable[[Column, Column, int], Column]
) -> Column:
    """Fold each sliding window of ``width`` array elements, in about log2(``width``) passes.

    ``merge(left, right, n)`` combines the results of two adjacent windows, where ``n`` is the right window's width.
    """

    def merge_adjacent(
        left: Column, left_width: int, right: Column, right_width: int
    ) -> Column:
        count = F.greatest(F.size(right) - left_width, F.lit(0))
        return F.zip_with(
            F.slice(left, 1, count),
            F.slice(right, left_width + 1, count),
            lambda a, b: merge(a, b, right_width),
        )

    def fold(elements: Column, length: int) -> Column:
        if length == 1:
            return elements
        if length % 2:
            return merge_adjacent(fold(elements, length - 1), length - 1, elements, 1)
        return let(
            fold(elements, length // 2),
            lambda halves: merge_adjacent(halves, length // 2, halves, length // 2),
        )

    return let(values, lambda elements: fold(elements, width))
