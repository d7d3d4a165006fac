"""Source freshness checks."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.times import time_literal


def check_freshness(
    df: DataFrame,
    loaded_at_col: str,
    now: datetime,
    warn_after: timedelta = timedelta(hours=24),
    error_after: timedelta = timedelta(hours=48),
) -> DataFrame:
    """Return one row with ``max_loaded_at``, ``age_hours`` as of ``now``, and ``status`` (pass, warn or error).

    A source with no load timestamps gets the error status.
    """
    age = time_literal(now) - F.col("max_loaded_at")
    status = (
        F.when(age <= warn_after, "pass")
        .when(age <= error_after, "warn")
        .otherwise("error")
    )
    return df.agg(F.max(loaded_at_col).alias("max_loaded_at")).withColumns(
        {"age_hours": age.cast("decimal(20,6)").cast("double") / 3600, "status": status}
    )
