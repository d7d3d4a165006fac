"""Running aggregates over a global ordering that avoid a single-partition sort."""

from __future__ import annotations

import math
from typing import Literal

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.session import get_shuffle_partitions

RANGES_PER_TASK = 4


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)


_AGGREGATES = {"max": (F.max, F.greatest), "sum": (F.sum, _null_safe_add)}


def with_preceding_aggregate(
    df: DataFrame,
    output_col: str,
    how: Literal["max", "sum"],
    value_col: str,
    order_col: str,
) -> DataFrame:
    """Add ``output_col``, the max or sum of ``value_col`` over all preceding rows (null for the first row).

    ``order_col`` must be numeric, non-null and unique. Its quantiles split the data into range
    buckets of roughly equal size. The running aggregate is computed within each bucket and then
    combined with the aggregate of all preceding buckets, which takes one row per bucket.
    ``df`` is scanned three times, so cache or materialise it first.
    """
    agg_func, combine_func = _AGGREGATES[how]
    bucketed_df = _with_range_bucket(df, order_col)
    preceding_buckets = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    bucket_prefix_df = (
        bucketed_df.groupBy("_range")
        .agg(agg_func(value_col).alias("total"))
        .select("_range", agg_func("total").over(preceding_buckets).alias("_carried"))
    )
    preceding_rows = (
        Window.partitionBy("_range")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_agg = combine_func(
        agg_func(value_col).over(preceding_rows), F.col("_carried")
    )
    return bucketed_df.join(F.broadcast(bucket_prefix_df), "_range").select(
        *df.columns, preceding_agg.alias(output_col)
    )


def _with_range_bucket(df: DataFrame, order_col: str) -> DataFrame:
    num_buckets = RANGES_PER_TASK * get_shuffle_partitions(df.sparkSession)
    quantiles = df.approxQuantile(
        order_col, [i / num_buckets for i in range(1, num_buckets)], 0.25 / num_buckets
    )
    splits = sorted(
        {quantile for quantile in quantiles if math.isfinite(quantile)}
    ) or [0.0]
    return Bucketizer(
        splits=[-math.inf, *splits, math.inf], inputCol=order_col, outputCol="_range"
    ).transform(df)
