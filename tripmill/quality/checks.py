"""Data quality checks and the functions that run them.

A :class:`RowCheck` evaluates each row independently, so multiple checks share one scan. A
:class:`TableCheck` requires its own query. Nulls fail ``not_null`` and pass all other checks.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.operators.columns import filter_not_null, union_all
from tripmill.operators.dedup import find_duplicate_keys
from tripmill.operators.lookups import join_lookup
from tripmill.sources.tables import create_local_dataframe

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RowCheck:
    """A row-level check that fails where ``fails`` is true. ``prepare`` first adds any columns it needs.

    With ``per_value``, failures are counted once per distinct value instead of once per row.
    """

    name: str
    column: str
    fails: Column
    prepare: Callable[[DataFrame], DataFrame] | None = None
    per_value: bool = False

    def failures(self) -> Column:
        """Return the aggregate expression that counts failures."""
        return (
            F.count_distinct(F.when(self.fails, F.col(self.column)))
            if self.per_value
            else F.count_if(self.fails)
        )


@dataclass(frozen=True)
class TableCheck:
    """A table-level check that compares the scalar returned by ``measure`` with ``expected``.

    The failure count is their absolute difference, rounded up.
    """

    name: str
    column: str
    measure: Callable[[DataFrame], DataFrame]
    expected: int = 0


Check = RowCheck | TableCheck


def check_not_null(*columns: str) -> list[RowCheck]:
    return [RowCheck("not_null", column, F.col(column).isNull()) for column in columns]


def check_non_negative(*columns: str, decimals: int | None = None) -> list[RowCheck]:
    """Check that values are at least 0. Set ``decimals`` to tolerate floating-point error in sums of doubles."""
    values = {
        column: F.col(column) if decimals is None else F.round(column, decimals)
        for column in columns
    }
    return [
        RowCheck("non_negative", column, (F.col(column) < 0) & (value < 0))
        for column, value in values.items()
    ]


def check_positive(*columns: str) -> list[RowCheck]:
    return [RowCheck("positive", column, F.col(column) <= 0) for column in columns]


def check_accepted_values(column: str, values: Collection) -> RowCheck:
    """Check that ``column`` contains only ``values``, counting each distinct invalid value once."""
    return RowCheck(
        "accepted_values", column, ~F.col(column).isin(list(values)), per_value=True
    )


def check_relationships(column: str, parent_df: DataFrame, parent_key: str) -> RowCheck:
    """Check referential integrity, counting rows with no matching ``parent_key`` in ``parent_df``."""
    matched_key_col = f"_parent_of_{column}"
    return RowCheck(
        "relationships",
        column,
        F.col(column).isNotNull() & F.col(matched_key_col).isNull(),
        prepare=lambda df: join_lookup(
            df,
            column,
            parent_df.select(parent_key).distinct(),
            parent_key,
            {matched_key_col: parent_key},
        ),
    )


def check_unique(*columns: str, count_rows: bool = False) -> TableCheck:
    """Check uniqueness by counting duplicate keys or, with ``count_rows``, the rows beyond the first per key."""
    failure_count = (
        F.coalesce(F.sum(F.col("row_count") - 1), F.lit(0))
        if count_rows
        else F.count("*")
    )
    return TableCheck(
        "unique",
        ",".join(columns),
        lambda df: find_duplicate_keys(filter_not_null(df, columns), columns).agg(
            failure_count
        ),
    )


def check_custom(name: str, column: str, query: str, expected: int = 0) -> TableCheck:
    """Build a check from a SQL query that returns one number. Reference the checked table as ``{rows}``."""
    return TableCheck(
        name, column, lambda df: df.sparkSession.sql(query, rows=df), expected
    )


def _prepare_for_checks(df: DataFrame, checks: Iterable[RowCheck]) -> DataFrame:
    for check in checks:
        df = check.prepare(df) if check.prepare else df
    return df


def _check_label_columns(check: Check) -> list[Column]:
    return [
        F.lit(check.name).alias("check_name"),
        F.lit(check.column).alias("column_name"),
    ]


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with ``check_name``, ``column_name``, ``failures`` and ``passed``."""
    results = []
    if row_checks := [check for check in checks if isinstance(check, RowCheck)]:
        failure_counts = (
            F.struct(*_check_label_columns(check), check.failures().alias("failures"))
            for check in row_checks
        )
        results.append(
            _prepare_for_checks(df, row_checks)
            .agg(F.array(*failure_counts).alias("counts"))
            .select(F.inline("counts"))
        )
    for check in checks:
        if isinstance(check, TableCheck):
            abs_diff = F.ceil(F.abs(F.max("measured") - check.expected)).cast("bigint")
            results.append(
                check.measure(df)
                .toDF("measured")
                .agg(*_check_label_columns(check), abs_diff.alias("failures"))
            )
    return union_all(results).withColumn("passed", F.col("failures").eqNullSafe(0))


def run_suite(
    tables: Mapping[str, DataFrame], suite: Mapping[str, Sequence[Check]]
) -> DataFrame:
    """Union the :func:`run_checks` results for each table in the suite, labelled by ``table_name``."""
    return union_all(
        run_checks(tables[name], checks).select(F.lit(name).alias("table_name"), "*")
        for name, checks in suite.items()
    )


def report_failures(results_df: DataFrame) -> DataFrame:
    """Collect a suite's results, log a warning for each failed check, and return all results as a DataFrame."""
    results = results_df.collect()
    for result in results:
        if not result.passed:
            log.warning("%s: %s on %s has %s failure(s)", *result[:4])
    return create_local_dataframe(results_df.sparkSession, results, results_df.schema)


def count_failing_values(df: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    """Count failing rows as ``row_count``, grouped by ``column_name``, ``check_name`` and ``bad_value``."""
    violations = (
        F.when(
            check.fails,
            F.struct(
                *_check_label_columns(check),
                F.col(check.column).cast("string").alias("bad_value"),
            ),
        )
        for check in checks
    )
    return (
        _prepare_for_checks(df, checks)
        .select(F.inline(F.array(*violations)))
        .filter(F.col("check_name").isNotNull())
        .groupBy("column_name", "check_name", "bad_value")
        .agg(F.count("*").alias("row_count"))
    )


def with_failed_columns(df: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    """Add ``failed_columns``, a comma-separated list of the columns that fail a check (empty if none)."""
    failed_columns = F.concat_ws(
        ",", *(F.when(check.fails, check.column) for check in checks)
    )
    return _prepare_for_checks(df, checks).select(
        *df.columns, failed_columns.alias("failed_columns")
    )
