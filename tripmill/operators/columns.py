"""Projections, filters and unions. None of them triggers a shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.expressions import all_of
from tripmill.functions.text import TYPE_PATTERNS, safe_cast


def lenient_cast(name: str, source_type: str, target_type: str) -> Column:
    """Cast a column, returning null for values the target type can't represent, such as NaN or 1.5 as an integer."""
    if source_type == "string" and target_type in TYPE_PATTERNS:
        return safe_cast(name, target_type)
    converted = F.col(name).try_cast(target_type)
    if source_type.startswith(("float", "double", "decimal")) and target_type.endswith(
        "int"
    ):
        return F.when(converted == F.col(name), converted)
    return converted


def build_required_casts(
    df: DataFrame, column_types: Mapping[str, str]
) -> dict[str, Column]:
    """Build a :func:`lenient_cast` for each column of ``df`` whose type differs from its ``column_types`` entry."""
    mismatched = (
        (name, dtype)
        for name, dtype in df.dtypes
        if column_types.get(name, dtype) != dtype
    )
    return {
        name: lenient_cast(name, dtype, column_types[name])
        for name, dtype in mismatched
    }


def cast_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Cast the listed columns that exist in ``df``. Invalid values become null instead of failing the job."""
    return df.withColumns(build_required_casts(df, column_types))


def add_missing_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Add any listed columns missing from ``df`` as typed nulls."""
    existing = {name.lower() for name in df.columns}
    missing = {
        name: data_type
        for name, data_type in column_types.items()
        if name.lower() not in existing
    }
    return df.withColumns(
        {name: F.lit(None).cast(data_type) for name, data_type in missing.items()}
    )


def lowercase_column_names(df: DataFrame) -> DataFrame:
    return df.toDF(*(name.lower() for name in df.columns))


def filter_not_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep rows where all of ``columns`` are non-null. Unlike ``dropna``, this keeps NaN."""
    return df.filter(all_of(F.col(name).isNotNull() for name in columns))


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, evaluating an expensive expression only once per row.

    The optimiser inlines a projected expression into every filter that references it. A generator
    acts as an optimisation barrier, so downstream operations can't cause re-evaluation.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def union_allow_missing_columns(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
