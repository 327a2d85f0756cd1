"""Tests that the models beat simple baselines on holdout data without target leakage."""

import random
from collections import Counter
from functools import partial

import pandas as pd
import pytest
from pyspark.sql import functions as F

from skyledger.functions.values import has_route
from skyledger.learning.category import impute_categories
from skyledger.learning.corridors import learn_corridors
from skyledger.learning.destination import predict_destinations
from skyledger.learning.duration import predict_durations
from skyledger.learning.forecast import backtest_forecast
from skyledger.learning.holdout import split_routed_flights
from skyledger.learning.profiles import FEATURE_COLUMNS, cluster_profiles
from skyledger.learning.trajectories import build_flight_profiles, score_trajectories
from skyledger.operators.anomalies import detect_anomalies
from skyledger.queries import models
from skyledger.queries.traffic import MOVEMENT_SERIES_SQL
from tests.builders import (
    NAN,
    NOON,
    airports,
    make_cruise_reports,
    make_flight,
    flights,
    report,
    states,
    values,
)
from tests.comparison import run_sql
from tests.tasks import measure_max_task_shuffle_records

DAY = 86_400


def make_antimeridian_flight(icao24, lat_offset=0.0, **overrides):
    """Build an eastbound flight over the antimeridian, ``lat_offset`` degrees north of the equator midway."""
    return [
        report(
            NOON + 60 * step,
            icao24=icao24,
            latitude=lat_offset * (1 - abs(step - 20) / 20),
            longitude=(358 + step / 10) % 360 - 180,
            **overrides,
        )
        for step in range(41)
    ]


@pytest.fixture
def leg_airports(spark):
    return airports(spark, QWST=(0, 178), QEST=(0, -178))


def test_split_holds_out_last_seven_days(sample):
    train_df, holdout_df = split_routed_flights(sample.flights())
    train_dates, holdout_dates = (
        values(df, "flight_date") for df in (train_df, holdout_df)
    )
    assert len(set(holdout_dates)) == 7 and train_dates[-1] < holdout_dates[0]
    assert (
        len(train_dates + holdout_dates) == sample.flights().where(has_route()).count()
    )


def test_duration_model_beats_mean_baseline(spark, sample):
    train_df, holdout_df = split_routed_flights(sample.flights())
    predictions = models.predict_flight_duration(spark, sample.folder).toPandas()
    mean_duration = train_df.agg(F.avg("duration_min")).first()[0]
    assert sorted(predictions.flight_id) == values(holdout_df, "flight_id")
    mae = (predictions.predicted_min - predictions.actual_min).abs().mean()
    assert mae <= 0.75 * (predictions.actual_min - mean_duration).abs().mean()


def test_duration_model_requires_only_departure_features(spark):
    departures_df = flights(
        spark, [make_flight("z_1", callsign=None, dest_airport="QNEW")]
    ).select("icao24", "callsign", "origin_airport", "dest_airport")
    train_df = flights(
        spark, [make_flight("a_1"), make_flight("a_2", duration_min=NAN)]
    )
    assert values(
        predict_durations(train_df, departures_df, airports(spark)), "predicted_min"
    ) == [60]
    assert predict_durations(
        train_df.where("false"), departures_df, airports(spark)
    ).isEmpty()


def test_destination_model_beats_most_frequent_baseline(spark, sample):
    train_df, holdout_df = split_routed_flights(sample.flights())
    most_frequent = set(train_df.toPandas().dest_airport.value_counts().index[:3])
    predictions = models.predict_destination(spark, sample.folder).collect()
    assert sorted(row.flight_id for row in predictions) == values(
        holdout_df, "flight_id"
    )
    assert all(len(set(predicted)) == 3 for _, _, predicted in predictions)
    hits_over_baseline = sum(
        (actual in predicted) - (actual in most_frequent)
        for _, actual, predicted in predictions
    )
    assert hits_over_baseline / len(predictions) >= 0.25


def test_unseen_origin_falls_back_to_known_destinations(spark):
    departures_df = flights(
        spark, [make_flight("z_1", callsign=None, origin_airport="QNEW")]
    ).select("flight_id", "icao24", "callsign", "origin_airport")
    train_df = flights(
        spark,
        [
            make_flight("a_1"),
            make_flight("a_2"),
            make_flight("a_3", dest_airport="QAAA"),
        ],
    )
    result_df = predict_destinations(train_df, departures_df)
    assert values(result_df, "predicted_airports") == [["QEST", "QAAA"]]
    assert predict_destinations(train_df.where("false"), departures_df).isEmpty()


def test_destination_model_matches_brute_force_weighted_voting(spark):
    rng = random.Random(3)
    codes = [f"Q{n:03}" for n in range(25)]

    def make_random_departure(num_aircraft: int, num_origins: int) -> tuple:
        callsign = rng.choice([None, "", f"QA{rng.randrange(9)}{rng.randrange(3)}"])
        return (
            f"a{rng.randrange(num_aircraft)}",
            callsign,
            rng.choice([None, *codes[:num_origins]]),
        )

    def build_contexts(icao24, callsign, origin) -> list[tuple]:
        carrier = callsign and callsign[:3]
        return [
            (callsign, origin),
            (icao24, origin),
            (icao24,),
            (carrier, origin),
            (origin,),
            (),
        ]

    train_rows = [
        (*make_random_departure(80, 20), min(rng.choices(codes, k=2)))
        for _ in range(150)
    ]
    departure_rows = [
        (f"z_{n % 180:03}", *make_random_departure(160, 25)) for n in range(200)
    ]
    departure_rows += [("z_000", "a1", "QA11", departure_rows[0][3]), departure_rows[1]]
    votes = {flight_id: Counter() for flight_id, *_ in departure_rows}
    for flight_id, *features in departure_rows:
        for i, weight in enumerate([20, 1, 0.3, 1, 1, 0.01]):
            if all(context := build_contexts(*features)[i]):
                dest_counts = Counter(
                    dest
                    for *train_features, dest in train_rows
                    if build_contexts(*train_features)[i] == context
                )
                for dest, count in dest_counts.items():
                    votes[flight_id][features[2], dest] += (
                        weight * count / (dest_counts.total() + 1)
                    )
    expected = []
    for flight_id, scores in votes.items():
        ranking = sorted(
            (origin is not None, dest == origin, -score, dest)
            for (origin, dest), score in scores.items()
        )
        expected.append((flight_id, [dest for *_, dest in ranking[:3]]))

    feature_ddl = "icao24 string, callsign string, origin_airport string"
    train_df = spark.createDataFrame(train_rows, f"{feature_ddl}, dest_airport string")
    departures_df = spark.createDataFrame(
        departure_rows, f"flight_id string, {feature_ddl}"
    )
    result_df = predict_destinations(train_df, departures_df)
    assert values(result_df, "flight_id", "predicted_airports") == expected


def test_destination_model_avoids_join_fanout(spark):
    flights_df = spark.range(1000).selectExpr(
        "string(id) AS flight_id",
        "string(id) AS icao24",
        "string(id) AS callsign",
        "'QHUB' AS origin_airport",
        "concat('Q', id % 200) AS dest_airport",
    )
    assert (
        measure_max_task_shuffle_records(
            partial(predict_destinations, flights_df), flights_df
        )
        < 500
    )


def test_forecast_beats_seasonal_naive_baseline(spark, sample):
    series = run_sql(f"{MOVEMENT_SERIES_SQL} ORDER BY ALL", sample.folder).to_pandas()
    series["week_before"] = series.groupby("airport_icao").total_movements.shift(7)
    predictions = (
        models.forecast_airport_movements(spark, sample.folder).toPandas().merge(series)
    )
    assert len(predictions) == 7 * series.airport_icao.nunique()
    assert (predictions.actual_movements == predictions.total_movements).all()
    assert (predictions.predicted_movements >= 0).all()
    total_abs_error = (
        (predictions.predicted_movements - predictions.actual_movements).abs().sum()
    )
    assert (
        total_abs_error
        < 0.9 * (predictions.week_before - predictions.actual_movements).abs().sum()
    )


def test_forecast_fits_trend_despite_outlier_without_holdout_leakage(spark):
    daily_counts = [20 + day for day in range(56)] + [1] * 7
    daily_counts[30] = 0
    flights_df = flights(
        spark,
        (
            make_flight(f"a_{day}_{i}", NOON + day * DAY, dest_airport=None)
            for day, count in enumerate(daily_counts)
            for i in range(count)
        ),
    )
    predicted = values(backtest_forecast(flights_df), "predicted_movements")
    assert sum(predicted) == pytest.approx(sum(range(76, 83)), rel=0.03)
    assert backtest_forecast(
        flights_df.where(F.col("departure_ts") < NOON + 13 * DAY)
    ).isEmpty()


def test_category_model_beats_majority_class_baseline(spark, sample):
    predictions = models.classify_aircraft_category(spark, sample.folder).toPandas()
    labelled = predictions.dropna()
    assert (
        len(predictions) > len(labelled) >= 50
        and (predictions.predicted_category >= 2).all()
    )
    accuracy = (labelled.known_category == labelled.predicted_category).mean()
    assert accuracy >= labelled.known_category.value_counts(normalize=True).max() + 0.15


def test_category_model_trains_only_on_older_labelled_flights(spark):
    missing_features = {"velocity": None, "baro_altitude": NAN, "true_track": None}
    recent_rows = make_cruise_reports(NOON + DAY, category=6) + make_cruise_reports(
        NOON + 4 * DAY, category=1, **missing_features
    )
    result_df = impute_categories(
        states(spark, make_cruise_reports(category=8) + recent_rows)
    )
    assert sorted(result_df.collect()) == [("a00001_2", 6, 8), ("a00001_3", None, 8)]
    assert impute_categories(states(spark, recent_rows)).isEmpty()


def test_profile_clusters_explain_most_variance(spark, sample):
    features = (
        sample.flights()
        .toPandas()
        .set_index("flight_id")[list(FEATURE_COLUMNS)]
        .dropna()
    )
    assignments = models.cluster_flight_profiles(spark, sample.folder).toPandas()
    assert sorted(assignments.flight_id) == sorted(features.index)
    z_scores = (features - features.mean()) / features.std(ddof=0)
    clusters = z_scores.groupby(assignments.set_index("flight_id").cluster_id)
    assert list(clusters.duration_min.mean().sort_values().index) == [0, 1, 2, 3, 4]
    assert ((z_scores - clusters.transform("mean")) ** 2).to_numpy().mean() <= 0.3


def test_five_distinct_profiles_form_five_clusters(spark):
    duration_hours = [1] * 200 + [2, 3, 4, 500]
    rows = [
        make_flight(f"a_{i:03}", seconds=3600 * hours)
        for i, hours in enumerate(duration_hours)
    ]
    result_df = cluster_profiles(
        flights(spark, [*rows, make_flight("b_1", avg_speed=NAN)])
    )
    cluster_ids = [
        cluster_id for _, cluster_id in values(result_df, "flight_id", "cluster_id")
    ]
    assert cluster_ids == [0] * 200 + [1, 2, 3, 4]
    assert values(cluster_profiles(flights(spark, rows[:2])), "cluster_id") == [0, 0]


def test_distinct_paths_between_same_airports_form_separate_corridors(
    spark, leg_airports
):
    rng = random.Random(4)
    lat_offsets = [
        base_offset + rng.uniform(-0.05, 0.05) for base_offset in [0.8] * 7 + [-0.6] * 4
    ]
    rows = [
        row
        for i, lat_offset in enumerate(lat_offsets)
        for row in make_antimeridian_flight(f"a{i}", lat_offset)
    ]
    rows[10] |= {"latitude": 0.0, "longitude": 0.0}
    parked_rows = make_cruise_reports(on_ground=True, longitude=10.0)
    corridors_df = learn_corridors(states(spark, rows + parked_rows), leg_airports)
    south, north = corridors_df.where("kind = 'route'").orderBy("num_flights").collect()
    for corridor, count, lat_offset in ((south, 4, -0.6), (north, 7, 0.8)):
        assert (corridor.origin, corridor.destination) == ("QWST", "QEST")
        assert corridor.num_flights == count
        assert corridor.spread_km < 5
        assert max(corridor.latitudes, key=abs) == pytest.approx(lat_offset, abs=0.05)
        assert min(map(abs, corridor.longitudes)) > 178


def test_arrivals_from_two_origins_share_approach_and_singleton_routes_are_unassigned(
    spark,
):
    def make_arrival(icao24, offset_sign):
        """Build a track that joins latitude 50 from the north (1) or south (-1), 36 km before QEST."""
        offsets = [offset_sign * max(0, 6 - step) / 10 for step in range(12)]
        rows = make_cruise_reports(icao24=icao24)
        return [
            row | {"latitude": 50 + offset}
            for row, offset in zip(rows, offsets, strict=True)
        ]

    airports_df = airports(spark, QNTH=(50.6, 10), QSTH=(49.4, 10), QEST=(50, 11.1))
    corridors_df = learn_corridors(
        states(spark, make_arrival("a", 1) + make_arrival("b", -1)), airports_df
    )
    assert values(
        corridors_df, "kind", "origin", "destination", "num_flights", "is_unassigned"
    ) == [
        ("approach", "*", "QEST", 2, False),
        ("route", "QNTH", "QEST", 1, True),
        ("route", "QSTH", "QEST", 1, True),
    ]


def test_trajectory_scoring_flags_outliers_missed_by_rules(spark, leg_airports):
    rng = random.Random(5)
    rows = [
        row
        for i in range(20)
        for row in make_antimeridian_flight(
            f"a{i}", rng.uniform(-0.1, 0.1), velocity=rng.uniform(190, 210)
        )
    ]
    rows += (
        make_antimeridian_flight("high", baro_altitude=6000.0)
        + make_antimeridian_flight("slow", velocity=110.0)
        + make_antimeridian_flight("wide", 2.0)
    )
    rows += make_antimeridian_flight("known", velocity=400.0)
    rows += [
        *make_antimeridian_flight("glitch"),
        report(NOON + 2460, icao24="glitch", latitude=0.0, longitude=0.0),
    ]
    parked_overrides = {"on_ground": True, "latitude": 0.0, "longitude": -178.0}
    rows += make_antimeridian_flight("parks") + make_cruise_reports(
        NOON + 2460, count=100, icao24="parks", **parked_overrides
    )
    states_df = states(spark, rows)
    scored_df = score_trajectories(
        build_flight_profiles(states_df, leg_airports), detect_anomalies(states_df)
    )
    scores = scored_df.toPandas().set_index("icao24")
    outlier_measures = scores[scores.is_unusual].worst_measure.sort_index()
    assert outlier_measures.equals(
        pd.Series({"high": "altitude", "slow": "speed", "wide": "detour"})
    )
    assert list(scores[scores.fired_rule].index) == ["known"]
    assert list(scores[scores.has_jumps].index) == ["glitch"]
