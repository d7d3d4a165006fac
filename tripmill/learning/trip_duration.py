"""Predict trip duration from features available at booking time."""

from __future__ import annotations

import logging
import math

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.times import duration_seconds
from tripmill.scratch import checkpoint_to_parquet
from tripmill.services import Service
from tripmill.sources.tables import create_local_dataframe

log = logging.getLogger(__name__)

# Trips outside these bounds are treated as meter faults.
MIN_SECONDS, MAX_SECONDS = 60, 10_800
MAX_MILES = 100

DEFAULT_SECONDS = 720

DISTANCE_FEATURES = ("log_distance", "log_distance_plus_one")
CATEGORICAL_FEATURES = ("hour", "is_weekend", "pickup_location_id")
DISTANCE_BANDS_PER_DOUBLING = 2

# Small enough for the non-iterative normal equation solver.
FEATURE_COUNT = 1024
RIDGE_PENALTY = 0.001


def is_plausible_distance(miles: Column) -> Column:
    return (miles > 0) & (miles < MAX_MILES)


def is_plausible_duration(seconds: Column) -> Column:
    return seconds.between(MIN_SECONDS, MAX_SECONDS)


def filter_plausible_trips(raw: DataFrame, service: Service) -> DataFrame:
    """Return trips with a plausible distance and duration, including the duration as ``actual_seconds``."""
    trips = raw.select(
        F.col(service.pickup).alias("pickup_datetime"),
        service.code("pulocationid").alias("pickup_location_id"),
        service.code("dolocationid").alias("dropoff_location_id"),
        "trip_distance",
        duration_seconds(service.pickup, service.dropoff).alias("actual_seconds"),
    )
    return trips.filter(
        is_plausible_distance(F.col("trip_distance"))
        & is_plausible_duration(F.col("actual_seconds"))
    )


def train(trips: DataFrame, model_path: str) -> None:
    """Fit the model to the output of :func:`filter_plausible_trips` and save it for reuse on later months.

    Traffic has a multiplicative effect on duration, so log duration is regressed on log-distance
    terms plus categorical effects for hour, weekend and pickup zone. Trips are pre-aggregated by
    distance band and those categories, so the regression input doesn't grow with the trip count.
    """
    distance_band = F.floor(DISTANCE_BANDS_PER_DOUBLING * F.log2("trip_distance"))
    bins = checkpoint_to_parquet(
        _with_feature_columns(trips)
        .groupBy(distance_band, *CATEGORICAL_FEATURES)
        .agg(
            *(F.avg(feature).alias(feature) for feature in DISTANCE_FEATURES),
            F.avg(F.log("actual_seconds")).alias("label"),
            F.count("*").alias("trips"),
        )
        .select(*DISTANCE_FEATURES, *CATEGORICAL_FEATURES, "label", "trips")
    )
    if bins.isEmpty():
        log.warning(
            "There are no trips to learn from; every trip will be predicted to take %d s",
            DEFAULT_SECONDS,
        )
        bins = create_local_dataframe(
            trips.sparkSession,
            [(0.0, 0.0, 0, False, 0, math.log(DEFAULT_SECONDS), 1)],
            bins.schema,
        )
    regression = LinearRegression(
        solver="normal", regParam=RIDGE_PENALTY, weightCol="trips"
    )
    regression.fit(_with_hashed_features(bins)).save(model_path)


def predict(trips: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted_seconds`` using a saved model. Null and unseen zones are supported."""
    scored = LinearRegressionModel.load(model_path).transform(
        _with_hashed_features(_with_feature_columns(trips))
    )
    clipped = F.least(
        F.greatest("prediction", F.lit(math.log(MIN_SECONDS))),
        F.lit(math.log(MAX_SECONDS)),
    )
    return scored.select(*trips.columns, F.exp(clipped).alias("predicted_seconds"))


def _with_feature_columns(trips: DataFrame) -> DataFrame:
    return trips.withColumns(
        {
            "log_distance": F.log("trip_distance"),
            "log_distance_plus_one": F.log1p("trip_distance"),
            "hour": F.hour("pickup_datetime"),
            "is_weekend": F.weekday(F.col("pickup_datetime").cast("date")) >= 5,
        }
    )


def _with_hashed_features(df: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=[*DISTANCE_FEATURES, *CATEGORICAL_FEATURES],
        categoricalCols=list(CATEGORICAL_FEATURES),
        numFeatures=FEATURE_COUNT,
    )
    return hasher.setOutputCol("features").transform(df)
