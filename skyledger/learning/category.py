"""Random forest classification of aircraft category from flight behaviour."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import utc_date
from skyledger.functions.geo import heading_change
from skyledger.functions.values import is_airborne, is_finite
from skyledger.learning.holdout import in_last_days
from skyledger.operators.tracks import (
    POSITION_COLUMNS,
    direct_km,
    build_flight_points,
    per_flight,
)
from skyledger.runtime import materialize

# Lower values mean the transponder did not report a category.
FIRST_KNOWN_CATEGORY = 2

FEATURES = (
    "mean_speed",
    "top_speed",
    "speed_spread",
    "mean_altitude",
    "top_altitude",
    "climb_rate",
    "descent_rate",
    "turn_per_report",
    "ground_share",
    "taxi_speed",
    "seconds",
    "direct_km",
)

# Fill value for missing features. It is below all valid values, so a tree split can isolate it.
_MISSING_SENTINEL = -1e6


def build_flight_features(states: DataFrame) -> DataFrame:
    """Return one row per flight with its ID, date, nullable ``known_category`` and ``FEATURES``."""
    speed, altitude, vertical_rate = (
        F.when(is_airborne(), F.col(name))
        for name in ("velocity", "baro_altitude", "vertical_rate")
    )
    fields = (
        *POSITION_COLUMNS,
        "baro_altitude",
        "velocity",
        "vertical_rate",
        "true_track",
        "category",
    )
    category = F.col("first.category")
    timestamp = F.col("api_timestamp")
    features = (
        build_flight_points(states, fields)
        .groupBy(
            "flight_id",
            utc_date("first.api_timestamp").alias("flight_date"),
            F.when(category >= FIRST_KNOWN_CATEGORY, category).alias("known_category"),
        )
        .agg(
            F.avg(speed).alias("mean_speed"),
            F.max(speed).alias("top_speed"),
            F.stddev(speed).alias("speed_spread"),
            F.avg(altitude).alias("mean_altitude"),
            F.max(altitude).alias("top_altitude"),
            F.avg(F.when(vertical_rate > 1, vertical_rate)).alias("climb_rate"),
            F.avg(F.when(vertical_rate < -1, -vertical_rate)).alias("descent_rate"),
            F.avg(F.abs(heading_change("previous.true_track", "true_track"))).alias(
                "turn_per_report"
            ),
            F.avg(F.col("on_ground").cast("int")).alias("ground_share"),
            F.avg(F.when(F.col("on_ground"), F.col("velocity"))).alias("taxi_speed"),
            (F.max(timestamp) - F.min(timestamp)).alias("seconds"),
            per_flight(direct_km()).alias("direct_km"),
        )
    )
    return features.withColumns(
        {
            name: F.when(is_finite(name), F.col(name)).otherwise(_MISSING_SENTINEL)
            for name in FEATURES
        }
    )


def predict_categories(
    training: DataFrame, flights: DataFrame, seed: int = 0
) -> DataFrame:
    """Add ``predicted_category`` to ``build_flight_features`` rows; empty without training data."""
    if training.isEmpty():
        return flights.withColumn("predicted_category", F.lit(None).cast("int")).filter(
            F.lit(False)
        )
    classifier = RandomForestClassifier(
        numTrees=30, maxDepth=7, minInstancesPerNode=2, seed=seed
    )
    stages = [
        StringIndexer(inputCol="known_category", outputCol="label"),
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        classifier,
    ]
    indexer, assembler, model = Pipeline(stages=stages).fit(training).stages
    categories = F.lit([int(label) for label in indexer.labels])
    prediction = categories[F.col("prediction").cast("int")].alias("predicted_category")
    return model.transform(assembler.transform(flights)).select(
        *flights.columns, prediction
    )


def impute_categories(states: DataFrame, holdout_days: int = 4) -> DataFrame:
    """Train on labelled flights before the holdout period and predict categories for the rest."""
    features = materialize(build_flight_features(states))
    is_training = F.isnotnull("known_category") & ~in_last_days(features, holdout_days)
    predictions = predict_categories(
        features.filter(is_training), features.filter(~is_training)
    )
    return predictions.select("flight_id", "known_category", "predicted_category")
