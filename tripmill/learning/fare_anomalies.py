"""Detect anomalous fares that pass all declared data quality checks.

A meter charges a base fare plus a rate per mile and a rate per minute. These three coefficients are
fitted for each service, rate code and year by iterative least squares, excluding the outliers of the
previous fit each time. A trip's anomaly score measures how far its fare deviates from the expected fare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.functions.times import duration_seconds
from tripmill.learning.trip_duration import is_plausible_distance, is_plausible_duration
from tripmill.operators.columns import union_all
from tripmill.operators.lookups import join_lookup
from tripmill.operators.running import with_preceding_aggregate
from tripmill.operators.sizing import broadcast_if_small
from tripmill.scratch import checkpoint_to_parquet
from tripmill.services import Service
from tripmill.sources.tables import RawTrips

# Bin width for each of the three measures.
BIN_WIDTHS = {"trip_distance": 0.1, "duration_minutes": 1.0, "fare_amount": 0.5}

TARIFF_FIELDS = ("base", "per_mile", "per_minute", "spread", "doubt")

REFIT_ITERATIONS = 4
INLIER_THRESHOLD = 3

# Weight, in trips, of the prior that shrinks a segment's fit towards the pooled trips of its rate code.
PRIOR_TRIPS = 1

# Meters charge in 50-cent increments and fares vary in proportion to their size, so the spread is
# floored at both half an increment and this fraction of the fare.
MIN_SPREAD, MIN_RELATIVE_SPREAD = 0.25, 0.05

# Converts a median absolute deviation to the standard deviation of a normal distribution.
MAD_SCALE_FACTOR = 1.4826

ANOMALY_THRESHOLD = 6.0


def filter_valid_trips(raw: RawTrips) -> DataFrame:
    """Return trips with a vendor, both timestamps, and a finite, non-negative distance, duration and fare."""

    def normalize_schema(service: Service, df: DataFrame) -> DataFrame:
        return df.select(
            F.lit(service.label).alias("service_type"),
            service.code("vendorid").alias("vendor_id"),
            F.col(service.pickup).alias("pickup_datetime"),
            service.code("pulocationid").alias("pickup_location_id"),
            service.code("ratecodeid").alias("rate_code_id"),
            "trip_distance",
            (duration_seconds(service.pickup, service.dropoff) / 60).alias(
                "duration_minutes"
            ),
            "fare_amount",
        )

    trips = union_all(
        normalize_schema(service, df) for service, df in raw.items()
    ).filter(F.col("vendor_id").isNotNull())
    for measure in BIN_WIDTHS:
        trips = trips.filter((F.col(measure) >= 0) & (F.col(measure) < float("inf")))
    return trips


def fit_tariffs(trips: DataFrame) -> DataFrame:
    """Fit a ``tariff`` for each ``segment`` that has plausible trips.

    A segment is a combination of service, rate code and year. Each rate code also has a pooled segment
    of all its trips. The others are shrunk towards it, more strongly when they have few trips. Trips are
    scanned once and binned by distance, duration and fare, and every iteration runs on the bins.
    """
    bin_keys = (F.rint(F.col(name) / width) for name, width in BIN_WIDTHS.items())
    bins = checkpoint_to_parquet(
        trips.filter(_classify_meter_fault().isNull())
        .groupBy(_rate_code_key().alias("rate"), _segment_key().alias("own"), *bin_keys)
        .agg(
            F.count("*").alias("trips"),
            *(F.avg(name).alias(name) for name in BIN_WIDTHS),
        )
        .select(
            "rate",
            F.explode(F.array("own", "rate")).alias("segment"),
            "trips",
            *BIN_WIDTHS,
        )
    )
    # Initialize with a flat fare at the rate code's median, which is robust to outliers.
    median_fare = _weighted_median(F.col("fare_amount"))
    flat_tariff = _tariff_struct(
        median_fare, F.lit(0.0), F.lit(0.0), median_fare, F.lit(1.0)
    )
    tariffs = checkpoint_to_parquet(
        bins.groupBy("rate").agg(flat_tariff.alias("tariff"))
    )
    join_key = "rate"
    for _ in range(REFIT_ITERATIONS):
        tariffs = checkpoint_to_parquet(
            _refit_tariffs(bins.join(broadcast_if_small(tariffs), join_key))
        )
        join_key = "segment"
    return tariffs


def score_fares(trips: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Add ``expected_fare`` and ``anomaly_score``, the fare's absolute standardized residual.

    Both are null for rate codes that had no plausible trips to fit.
    """
    with_segment = join_lookup(
        trips, _segment_key(), tariffs, "segment", {"own": "tariff"}
    )
    with_fallback = join_lookup(
        with_segment, _rate_code_key(), tariffs, "segment", {"general": "tariff"}
    )
    score = F.abs(F.col("fare_amount") - _expected_fare()) / _residual_scale()
    return with_fallback.withColumn("tariff", F.coalesce("own", "general")).select(
        *trips.columns,
        _expected_fare().alias("expected_fare"),
        score.alias("anomaly_score"),
    )


def rank_anomalies(
    scored: DataFrame, min_score: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return trips scoring at least ``min_score`` with their ``anomaly_rank``. Ties share a rank.

    ``finding`` reports an implausible distance or duration, or otherwise whether the fare is too high or too low.
    """
    anomalies = checkpoint_to_parquet(
        scored.filter(F.col("anomaly_score") >= min_score).withColumns(
            {name: F.round(name, 2) for name in ("expected_fare", "anomaly_score")}
        )
    )
    score_counts = (
        anomalies.groupBy("anomaly_score")
        .count()
        .withColumn("descending", -F.col("anomaly_score"))
    )
    ranks = with_preceding_aggregate(
        score_counts, "higher", "sum", "count", "descending"
    ).select("anomaly_score", (F.zeroifnull("higher") + 1).alias("anomaly_rank"))
    is_overcharged = F.col("fare_amount") > F.col("expected_fare")
    finding = (
        _classify_meter_fault()
        .when(is_overcharged, "overcharged")
        .otherwise("undercharged")
    )
    return anomalies.join(ranks, "anomaly_score").select(
        "anomaly_rank", *anomalies.columns, finding.alias("finding")
    )


def _classify_meter_fault() -> Column:
    bad_duration = ~is_plausible_duration(F.col("duration_minutes") * 60)
    return F.when(~is_plausible_distance(F.col("trip_distance")), "odd_distance").when(
        bad_duration, "odd_duration"
    )


def _rate_code_key() -> Column:
    return F.coalesce(F.col("rate_code_id").cast("string"), F.lit("none"))


def _segment_key() -> Column:
    return F.concat_ws(
        "/",
        "service_type",
        _rate_code_key(),
        F.year(F.col("pickup_datetime").cast("date")),
    )


def _tariff_struct(*values: Column) -> Column:
    return F.struct(
        *(value.alias(name) for value, name in zip(values, TARIFF_FIELDS, strict=True))
    )


def _expected_fare() -> Column:
    metered = F.col("tariff.per_mile") * F.col("trip_distance") + F.col(
        "tariff.per_minute"
    ) * F.col("duration_minutes")
    return F.when(
        F.col("tariff").isNotNull(),
        F.greatest(F.col("tariff.base") + metered, F.lit(0.0)),
    )


def _residual_scale() -> Column:
    smaller_fare = F.least(_expected_fare(), "fare_amount")
    return F.col("tariff.doubt") * F.greatest(
        "tariff.spread", F.lit(MIN_SPREAD), MIN_RELATIVE_SPREAD * smaller_fare
    )


def _weighted_median(amount: Column) -> Column:
    """Aggregate bins to a trip-weighted median. Rounding to $0.10 keeps the state to one counter per increment."""
    return F.percentile(F.rint(10 * amount) / 10, 0.5, F.col("trips"))


def _refit_tariffs(bins_with_tariffs: DataFrame) -> DataFrame:
    """Refit each segment on the inlier bins of its current ``tariff``, solving least squares from covariances."""
    abs_residual = F.abs(F.col("fare_amount") - _expected_fare())
    weight = F.when(
        abs_residual <= INLIER_THRESHOLD * _residual_scale(), F.col("trips")
    )
    terms = dict(zip(("miles", "minutes", "fare"), map(F.col, BIN_WIDTHS)))
    terms |= {
        f"{x}_{y}": terms[x] * terms[y] for x in ("miles", "minutes") for y in terms
    }
    sums = bins_with_tariffs.groupBy("rate", "segment").agg(
        F.any_value("tariff").alias("previous"),
        F.zeroifnull(F.sum(weight)).alias("kept"),
        (MAD_SCALE_FACTOR * _weighted_median(abs_residual)).alias("spread"),
        *(
            F.zeroifnull(F.sum(weight * term)).alias(name)
            for name, term in terms.items()
        ),
    )

    def pooled_value(value: Column) -> Column:
        return F.max(F.when(F.col("segment") == F.col("rate"), value)).over(
            Window.partitionBy("rate")
        )

    def covariance(x: str, y: str) -> Column:
        # A small ridge term keeps the covariance matrix invertible when all trips are alike.
        return F.col(f"{x}_{y}") - F.col(x) * F.col(y) + (1e-4 if x == y else 0)

    total_weight = F.col("kept") + PRIOR_TRIPS
    means = {
        name: (F.col(name) + PRIOR_TRIPS * pooled_value(F.try_divide(name, "kept")))
        / total_weight
        for name in terms
    }
    spread = (
        F.col("kept") * F.col("spread") + PRIOR_TRIPS * pooled_value(F.col("spread"))
    ) / total_weight
    var_miles = covariance("miles", "miles")
    var_minutes = covariance("minutes", "minutes")
    cross_cov = covariance("miles", "minutes")
    cov_miles_fare = covariance("miles", "fare")
    cov_minutes_fare = covariance("minutes", "fare")
    per_mile = (cov_miles_fare * var_minutes - cov_minutes_fare * cross_cov) / (
        var_miles * var_minutes - cross_cov * cross_cov
    )
    per_minute = (cov_minutes_fare * var_miles - cov_miles_fare * cross_cov) / (
        var_miles * var_minutes - cross_cov * cross_cov
    )
    base = F.col("fare") - per_mile * F.col("miles") - per_minute * F.col("minutes")
    # A tariff fitted on few trips is less certain, so inflate its residual scale.
    tariff = _tariff_struct(
        base, per_mile, per_minute, spread, F.sqrt(1 + 1 / total_weight)
    )
    fitted = F.when(F.col("fare").isNotNull(), tariff).otherwise(F.col("previous"))
    return sums.withColumns(means).select("segment", fitted.alias("tariff"))
