"""Counts, top-k queries and table summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_where(df: DataFrame, condition: Column, output_col: str) -> DataFrame:
    """Return a single row with the count of matching rows. Filtering first allows predicate pushdown."""
    return df.filter(condition).agg(F.count("*").alias(output_col))


def top_k_rows(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``. Each task keeps a local top ``k``, avoiding a full sort."""
    return df.orderBy(*order_by).limit(k)


def top_group(
    df: DataFrame,
    key: str,
    measure: Column,
    output_col: str,
    decimals: int | None = None,
) -> DataFrame:
    """Return the group with the largest aggregate ``measure``, breaking ties by lowest key.

    Set ``decimals`` when comparing sums of doubles, otherwise ties depend on summation order.
    """
    sort_value = (
        F.col(output_col) if decimals is None else F.round(output_col, decimals)
    )
    return top_k_rows(
        df.groupBy(key).agg(measure.alias(output_col)),
        [sort_value.desc(), F.asc(key)],
        1,
    )


def least_frequent(
    counts_df: DataFrame, key: str, count_col: str, k: int, rank_col: str
) -> DataFrame:
    """Rank the ``k`` keys with the smallest total ``count_col``, breaking ties by key (nulls first)."""
    order_by = [F.asc(count_col), F.asc_nulls_first(key)]
    bottom_k_df = top_k_rows(
        counts_df.groupBy(key).agg(F.sum(count_col).alias(count_col)), order_by, k
    )
    return bottom_k_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(rank_col), key, count_col
    )


def describe_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, type, row count and non-null count, in a single scan."""
    column_stats = (
        F.struct(
            F.lit(position).alias("column_no"),
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count(f"`{name}`").alias("non_null_count"),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    )
    return df.agg(F.array(*column_stats).alias("described")).select(
        F.inline("described")
    )


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """Print ``n`` arbitrary rows and return the :func:`describe_columns` summary."""
    df.show(n, truncate=False)
    return describe_columns(df)
