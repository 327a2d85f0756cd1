"""Queries that fit a model and return its predictions, clusters or scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.learning.category import impute_categories
from skyledger.learning.corridors import learn_corridors
from skyledger.learning.destination import predict_destinations
from skyledger.learning.duration import predict_durations
from skyledger.learning.forecast import backtest_forecast
from skyledger.learning.holdout import split_routed_flights
from skyledger.learning.profiles import cluster_profiles
from skyledger.learning.trajectories import build_flight_profiles, score_trajectories
from skyledger.operators.anomalies import detect_anomalies
from skyledger.sources.inputs import InputTables


def predict_flight_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted flight durations for the last week, training on earlier weeks."""
    inputs = InputTables(spark, data_dir)
    train_df, holdout_df = split_routed_flights(inputs.flights())
    predictions_df = predict_durations(train_df, holdout_df, inputs.airports())
    return predictions_df.select(
        "flight_id", F.col("duration_min").alias("actual_min"), "predicted_min"
    )


def predict_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and top three predicted destinations for the last week's flights."""
    train_df, holdout_df = split_routed_flights(InputTables(spark, data_dir).flights())
    actual_df = holdout_df.select(
        "flight_id", F.col("dest_airport").alias("actual_airport")
    )
    return actual_df.join(predict_destinations(train_df, holdout_df), "flight_id")


def forecast_airport_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast airport movements for the last week, training on earlier days."""
    return backtest_forecast(InputTables(spark, data_dir).flights())


def classify_aircraft_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the aircraft category from flight behaviour for unlabelled and recent flights."""
    return impute_categories(InputTables(spark, data_dir).states())


def cluster_flight_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stored flights into five clusters by duration, distance, altitude and speed."""
    return cluster_profiles(InputTables(spark, data_dir).flights())


def route_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn route corridors and approach paths, with the spread and centre line of each."""
    inputs = InputTables(spark, data_dir)
    return learn_corridors(inputs.states(), inputs.airports())


def unusual_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each airborne flight's deviation from its peer group in altitude, speed and path."""
    inputs = InputTables(spark, data_dir)
    profiles_df = build_flight_profiles(inputs.states(), inputs.airports())
    return score_trajectories(profiles_df, detect_anomalies(inputs.states()))
