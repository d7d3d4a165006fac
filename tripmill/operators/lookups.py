"""Joins to lookup tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.expressions import ColumnOrName, all_of, as_column
from tripmill.operators.sizing import broadcast_if_small


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join, keeping the join key columns from ``left``."""
    right_key_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_key_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_key_aliases), join_condition, how
    ).drop(*right_key_aliases.values())


def join_lookup(
    df: DataFrame,
    key: ColumnOrName,
    lookup: DataFrame,
    lookup_key: str,
    columns: Mapping[str, str],
    default: str | None = None,
) -> DataFrame:
    """Left join a lookup table with unique keys. ``columns`` maps output names to lookup column names.

    All input rows are preserved. Unmatched keys and null lookup values get ``default``.
    """
    value_columns = (F.col(source).alias(name) for name, source in columns.items())
    right = lookup.select(F.col(lookup_key).alias("_lookup_key"), *value_columns)
    joined = df.join(
        broadcast_if_small(right), as_column(key) == F.col("_lookup_key"), "left"
    ).drop("_lookup_key")
    return joined if default is None else joined.fillna(default, list(columns))


def join_role_playing(
    df: DataFrame,
    dimension: DataFrame,
    key: str,
    attributes: Sequence[str],
    roles: Sequence[str],
) -> DataFrame:
    """Join a role-playing dimension once per role on ``<role>_<key>``, adding ``<role>_<attribute>`` columns."""
    for role in roles:
        columns = {f"{role}_{attribute}": attribute for attribute in attributes}
        df = join_lookup(df, f"{role}_{key}", dimension, key, columns)
    return df


def filter_by_lookup(
    df: DataFrame,
    key: ColumnOrName,
    lookup: DataFrame,
    lookup_key: str,
    condition: Column,
) -> DataFrame:
    """Keep rows whose ``key`` equals the minimum ``lookup_key`` among the lookup rows matching ``condition``."""
    return df.filter(
        as_column(key) == lookup.filter(condition).agg(F.min(lookup_key)).scalar()
    )
