"""Scalability tests for physical plans and data skew handling."""

import random
import re
from datetime import date
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.operators.airspace import sector_density, watch_box_traffic
from skyledger.operators.anomalies import detect_anomalies, single_report_rules
from skyledger.operators.fleet import find_overlapping_flights
from skyledger.operators.flights import build_flights, segment_states, summarize_flights
from skyledger.operators.gold import daily_airport_stats
from skyledger.operators.incidents import count_anomalies_by_route, build_anomaly_feed
from skyledger.operators.movements import callsign_history
from skyledger.operators.proximity import detect_close_encounters
from skyledger.operators.snapshots import parse_snapshots
from skyledger.operators.tracks import assemble_tracks, resample_tracks
from skyledger.runtime import broadcast_if_small
from skyledger.sources.bronze import append_states, scan_states
from tests.builders import NOON, report, states, values
from tests.tasks import measure_max_task_shuffle_records


def get_physical_plan(df) -> str:
    """Return the physical plan, which is the final AQE plan if ``df`` has been executed."""
    plan = df._jdf.queryExecution().executedPlan()
    return plan.toString().partition("== Initial Plan ==")[0]


def capture_explain_output(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_spatial_and_range_joins_are_equi_joins_in_the_jvm(sample):
    states_df = sample.states()
    airports_df = sample.airports()
    alerts_df = detect_anomalies(states_df)
    for df in (
        count_anomalies_by_route(alerts_df, build_flights(states_df, airports_df)),
        build_anomaly_feed(alerts_df, airports_df),
        detect_close_encounters(states_df),
        find_overlapping_flights(sample.flights()),
        parse_snapshots(sample.snapshots()),
        sector_density(states_df, sample.sectors()),
        watch_box_traffic(states_df, sample.watch_boxes()),
    ):
        assert not re.search(
            "NestedLoop|Cartesian|Python|SinglePartition", get_physical_plan(df)
        )


@pytest.mark.parametrize(
    ("operator", "summary_shuffles"),
    [
        (summarize_flights, 1),
        (segment_states, 2),
        (resample_tracks, 2),
        (assemble_tracks, 3),
    ],
)
def test_flight_operators_scan_reports_once_and_shuffle_them_twice(
    sample, operator, summary_shuffles
):
    """Additional shuffles move only summaries: by aircraft, by slice and, for partial tracks, by flight."""
    result_df = operator(sample.states())
    result_df.collect()
    plan = get_physical_plan(result_df)
    assert plan.count("FileScan") == 1
    assert plan.count("- Exchange hashpartitioning") == 2 + summary_shuffles


def test_single_report_rules_push_down_filters_and_avoid_shuffle(sample, capsys):
    plan = capture_explain_output(
        detect_anomalies(sample.states(), single_report_rules()), capsys
    )
    (pushed_filters,) = re.findall("PushedFilters: (.*)", plan)
    assert all(
        column in pushed_filters for column in ("squawk", "vertical_rate", "velocity")
    )
    assert "Exchange" not in plan and "sensors" not in plan


def test_payloads_are_parsed_once(sample, capsys):
    plan = capture_explain_output(parse_snapshots(sample.snapshots()), capsys)
    assert plan.count("parseJson(concat([, payload") == 1


def test_airport_stats_use_one_scan_and_no_join(sample):
    plan = get_physical_plan(daily_airport_stats(sample.flights()))
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_bronze_scan_prunes_partitions_by_date(spark, tmp_path, capsys):
    append_states(states(spark, [report()]), str(tmp_path))
    plan = capture_explain_output(
        scan_states(spark, str(tmp_path), date(2025, 3, 10)), capsys
    )
    assert re.search(r"PartitionFilters: .*ingest_date#\d+ = 2025-03-10", plan)


@pytest.mark.parametrize(
    ("limit", "join"), [(100, "BroadcastHashJoin"), (99, "SortMergeJoin")]
)
def test_broadcast_if_small_respects_row_limit(spark, limit, join):
    right_df = broadcast_if_small(spark.range(100), limit=limit)
    assert join in get_physical_plan(spark.range(10).join(right_df, "id"))


@pytest.mark.parametrize(
    "operator", [segment_states, detect_anomalies, callsign_history]
)
@pytest.mark.parametrize(
    "same_poll", [False, True], ids=["long history", "copies of one report"]
)
def test_hot_key_does_not_cause_task_skew(spark, operator, same_poll):
    num_rows, row_id = 120_000, F.col("id")
    is_hot_key = row_id % 2 == 0
    poll = (
        F.when(is_hot_key, 0 if same_poll else row_id / 2)
        .otherwise(row_id / 1000)
        .cast("long")
    )
    overrides = {
        "icao24": F.when(is_hot_key, "000000").otherwise(
            (row_id % 1000).cast("string")
        ),
        "api_timestamp": NOON + 60 * poll,
        "callsign": (poll % 2).cast("string"),
        "on_ground": poll % 2 == 0,
    }
    columns = (
        overrides.get(field.name, F.lit(report()[field.name]))
        .cast(field.dataType)
        .alias(field.name)
        for field in schemas.BRONZE_SCHEMA
    )
    assert (
        0
        < measure_max_task_shuffle_records(
            operator, spark.range(num_rows).select(*columns)
        )
        < num_rows / 4
    )


def test_hot_key_with_distinct_reports_in_one_poll_does_not_cause_task_skew(spark):
    rng, group_size = random.Random(3), 10_000
    hot_key_rows = [
        report(
            icao24="000000",
            longitude=n / 1000,
            baro_altitude=rng.choice([3000.0] * 9 + [2e3]),
        )
        for n in range(group_size)
    ]
    other_rows = [
        report(NOON + 60 * (n // 100), icao24=f"a{n % 100}") for n in range(group_size)
    ]
    initial_row = report(NOON - 600, icao24="000000", baro_altitude=9000.0)
    states_df = states(
        spark, rng.sample([initial_row, *hot_key_rows, *other_rows], 2 * group_size + 1)
    )
    assert (
        0
        < measure_max_task_shuffle_records(detect_anomalies, states_df)
        < 2 * group_size / 4
    )
    expected_drops = [
        ("RAPID_ALTITUDE_DROP", row["longitude"])
        for prev_row, row in pairwise([initial_row, *hot_key_rows])
        if prev_row["baro_altitude"] - row["baro_altitude"] > 500
    ]
    alerts = values(detect_anomalies(states_df), "anomaly_type", "longitude")
    assert alerts == [*expected_drops, ("SIGNAL_GAP", 0)]


def test_detect_anomalies_is_lazy(spark):
    unreadable_df = states(spark, [report()]).filter(F.raise_error("was read").isNull())
    assert detect_anomalies(unreadable_df).columns == schemas.ALERT_SCHEMA.names


def test_close_encounters_in_dense_airspace_do_not_cause_task_skew(spark):
    rng = random.Random(4)
    rows = [
        report(
            icao24=str(n),
            latitude=rng.uniform(50, 50.3),
            longitude=rng.uniform(10, 10.46),
        )
        for n in range(12_000)
    ]
    partition_counts_df = (
        detect_close_encounters(states(spark, rows))
        .groupBy(F.spark_partition_id())
        .count()
    )
    counts = values(partition_counts_df, "count")
    assert max(counts) < sum(counts) / 4
