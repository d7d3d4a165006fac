"""Quarantine invalid landing rows that staging would otherwise silently drop or keep."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.plans.landing import (
    MEASURE_COLUMNS,
    REQUIRED_COLUMNS,
    normalize_landed_trips,
)
from tripmill.quality.checks import (
    check_non_negative,
    check_not_null,
    with_failed_columns,
)
from tripmill.sinks.table import Table


def quarantine_invalid_rows(
    landing_df: DataFrame, path: str
) -> tuple[DataFrame, DataFrame]:
    """Partition rows into ``verdict=clean`` and ``verdict=quarantine`` under ``path`` in one pass, and return both.

    For quarantined rows, ``failed_columns`` lists every column that failed validation: null required
    fields first, then negative measures.
    """
    validated_df = with_failed_columns(
        normalize_landed_trips(landing_df),
        [*check_not_null(*REQUIRED_COLUMNS), *check_non_negative(*MEASURE_COLUMNS)],
    )
    verdict = F.when(F.col("failed_columns") == "", "clean").otherwise("quarantine")
    table = Table(
        landing_df.sparkSession, path, partition_by=["verdict"], rebalance=False
    )
    table.replace(validated_df.withColumn("verdict", verdict))
    return table.read({("clean",)}).drop("verdict", "failed_columns"), table.read(
        {("quarantine",)}
    ).drop("verdict")
