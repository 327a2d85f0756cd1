"""Tests for streaming jobs under restarts, replayed batches and out-of-order reports."""

from dataclasses import dataclass, replace
from functools import partial
from pathlib import Path

import pytest

from skyledger.operators.anomalies import detect_anomalies
from skyledger.operators.cleaning import Box
from skyledger.operators.flights import build_flights
from skyledger.runtime import setting
from skyledger.sources.bronze import append_states, scan_states
from skyledger.streaming import alerts, control, flights, ingest, traffic
from skyledger.streaming.control import await_batch_metrics, await_record_counts
from skyledger.streaming.jobs import start_job
from skyledger.streaming.replay import land_in_batches, replay_reports
from skyledger.streaming.reports import (
    WATERMARK_DELAY_SECONDS,
    ingested_seconds,
    is_on_time,
    write_heartbeats,
    read_deduped,
    start_dedupe,
)
from tests.awkward import make_edge_case_reports
from tests.builders import (
    MIDNIGHT,
    NOON,
    airports,
    make_cruise_reports,
    make_feed_state,
    to_utc_datetime,
    report,
    make_snapshot,
    snapshots,
    states,
    values,
)
from tests.comparison import assert_same_rows


@dataclass
class StreamDirs:
    landing: str
    output: str
    checkpoint: str

    def land(self, df):
        df.write.parquet(self.landing, mode="append")

    def crash_before_last_commit(self):
        """Delete the latest commit to simulate a crash just after the last batch was written."""
        commits_dir = Path(self.checkpoint, "commits")
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def at(tmp_path):
    return StreamDirs(
        *(str(tmp_path / name) for name in ("landing", "output", "checkpoint"))
    )


def test_ingest_writes_exactly_once_and_counts_every_batch(spark, at):
    start = partial(
        ingest.start_ingest, spark, at.landing, at.output, at.checkpoint, drain=True
    )
    at.land(snapshots(spark, [make_snapshot(1, [make_feed_state()] * 2)]))
    assert await_record_counts(start()) == {0: 2}
    at.crash_before_last_commit()
    await_record_counts(start())
    # The truncated payload is synthetic.
    at.land(
        snapshots(spark, [make_snapshot(2, '{"time": 1, "sta'), make_snapshot(3, [])])
    )
    assert await_record_counts(start()) == {1: 0}
    at.land(snapshots(spark, [make_snapshot(4, [make_feed_state()], NOON - 86_400)]))
    assert await_record_counts(start()) == {2: 1}
    assert await_record_counts(start()) == {}
    assert values(scan_states(spark, at.output), "api_timestamp") == [
        NOON - 86_400,
        NOON,
        NOON,
    ]
    with pytest.raises(ValueError, match="belongs to a stream"):
        append_states(states(spark, [report()]), at.output)


def test_audited_ingest_records_dropped_data_exactly_once(spark, at, tmp_path):
    ledger_path = str(tmp_path / "ledger")
    bbox = Box(lamin=50, lomax=10)
    paths = at.landing, at.output, ledger_path, at.checkpoint
    start = partial(ingest.start_audited_ingest, spark, *paths, drain=True, box=bbox)
    outside_bbox = [
        make_feed_state(latitude=49.9),
        make_feed_state(longitude=None),
        make_feed_state(longitude=10.1),
    ]
    # The error page and the incomplete state vectors are synthetic.
    input_snapshots = [
        make_snapshot(1, [make_feed_state(), *outside_bbox, [1], None]),
        make_snapshot(2, "<html>"),
    ]
    at.land(
        snapshots(
            spark,
            [
                *input_snapshots,
                make_snapshot(3, None),
                make_snapshot(4, [make_feed_state()]),
            ],
        )
    )
    expected_metrics = {
        "records": 2,
        "malformed_payloads": 1,
        "states_skipped": 2,
        "states_outside": 3,
    }
    assert await_batch_metrics(*start()) == {0: expected_metrics}
    at.crash_before_last_commit()
    replace(at, checkpoint=f"{at.checkpoint}/ledger").crash_before_last_commit()
    await_batch_metrics(*start())
    assert ingest.reconcile_hourly_ingest(spark, at.output, ledger_path).first()[
        1:
    ] == (12, 4, 1, 2, 2, 3, 2, 1)
    ledger_payloads = values(
        spark.read.parquet(ledger_path).dropna(), "snapshot_id", "payload"
    )
    assert ledger_payloads == [
        (row["snapshot_id"], row["payload"]) for row in input_snapshots
    ]


def test_ingest_splits_backlog_and_counts_every_batch(spark, at, monkeypatch):
    monkeypatch.setattr(control, "BATCH_BYTES_PER_CORE", 1)
    for snapshot_id in range(5):
        at.land(
            snapshots(
                spark, [make_snapshot(snapshot_id, [make_feed_state()])]
            ).coalesce(1)
        )
    with setting(spark, "spark.sql.streaming.numRecentProgressUpdates", 3):
        query = ingest.start_ingest(
            spark, at.landing, at.output, at.checkpoint, drain=True
        )
        assert await_record_counts(query) == dict.fromkeys(range(5), 1)


def test_outlier_timestamp_does_not_skew_replay_batches(spark, at):
    states_df = states(
        spark,
        [*make_cruise_reports(count=79), report(ingested_at="1970-01-01T00:00:00Z")],
    )
    batches = land_in_batches(
        states_df, ingested_seconds(), at.landing, at_least=4, rows_per_core=1000
    )
    cumulative_counts = [
        spark.read.parquet(f"{at.landing}/delivery-*").count() for _ in batches
    ]
    assert cumulative_counts == [20, 40, 60, 80]


def test_batch_counts_sum_to_per_minute_counts(spark, at, warehouse):
    target = warehouse.table("counts", ingest.INGEST_COUNTS_SPEC)
    counts = {}
    for snapshot_id, body in enumerate(([make_feed_state()] * 3, None)):
        at.land(snapshots(spark, [make_snapshot(snapshot_id, body)]))
        counts |= await_record_counts(
            ingest.start_ingest_counts(at.landing, target, at.checkpoint, True)
        )
    assert counts == {0: 3, 1: 0}
    assert values(target.read(), "snapshot_count", "empty_count", "record_count") == [
        (2, 1, 3)
    ]


def test_live_map_ignores_stale_out_of_order_reports(spark, at, warehouse):
    target = warehouse.table("live_map", ingest.LIVE_MAP_SPEC)
    state_a = make_feed_state()
    state_b = make_feed_state(icao24="b00002")
    second_batch = [
        make_snapshot(2, [state_a], NOON - 60),
        make_snapshot(3, [state_b], NOON + 86_400),
    ]
    for batch in ([make_snapshot(1, [state_a, state_b])], second_batch):
        at.land(snapshots(spark, batch))
        await_record_counts(
            ingest.start_live_map(at.landing, target, at.checkpoint, drain=True)
        )
    assert values(target.read(), "icao24", "snapshot_id") == [
        ("a00001", 1),
        ("b00002", 3),
    ]


def test_emergencies_alert_immediately_and_backfilled_gaps_do_not_alert(spark, at):
    start = partial(
        alerts.start_anomalies, spark, at.landing, at.output, at.checkpoint, drain=True
    )

    def run_and_read_alerts():
        await_record_counts(start())
        return values(
            alerts.read_alerts(spark, at.output), "api_timestamp", "anomaly_type"
        )

    old_report = report(NOON - 90_000, baro_altitude=9000.0)
    at.land(
        states(spark, [old_report, report(NOON), report(NOON + 500, squawk="7700")])
    )
    assert run_and_read_alerts() == [(NOON + 500, "EMERGENCY_SQUAWK")]
    at.land(states(spark, [report(NOON + 250, late=3600), report(NOON + 900)]))
    at.land(states(spark, [report(NOON + 700, late=3601)]))
    write_heartbeats(spark, at.landing, range(NOON + 9000, NOON + 9001))
    expected = [
        (NOON, "RAPID_ALTITUDE_DROP"),
        (NOON + 500, "EMERGENCY_SQUAWK"),
        (NOON + 900, "SIGNAL_GAP"),
    ]
    assert run_and_read_alerts() == expected
    at.crash_before_last_commit()
    assert run_and_read_alerts() == expected


def test_flights_span_batches_and_are_written_on_completion(spark, at, warehouse):
    target = warehouse.table("live_flights", flights.LIVE_FLIGHTS_SPEC)

    def run_and_read_flights():
        await_record_counts(
            flights.start_flights(
                at.landing, airports(spark), target, at.checkpoint, True
            )
        )
        return values(target.read(), "icao24", "state_count")

    long_haul = make_cruise_reports(count=200, icao24="b00002")
    at.land(states(spark, make_cruise_reports() + long_haul[:100] + long_haul[101:120]))
    assert run_and_read_flights() == [("a00001", 12)]
    at.crash_before_last_commit()
    at.land(states(spark, long_haul[100:]))
    write_heartbeats(spark, at.landing, range(NOON + 12_000, NOON + 20_000, 600))
    assert run_and_read_flights() == [("a00001", 12), ("b00002", 200)]


def test_congestion_counts_distinct_aircraft_with_late_data(spark, at, warehouse):
    target = warehouse.table("live_congestion", traffic.LIVE_CONGESTION_SPEC)
    start = partial(
        traffic.start_congestion, at.landing, target, at.checkpoint, drain=True
    )
    at.land(states(spark, [report(), report(latitude=-0.5)]))
    await_record_counts(start())
    at.crash_before_last_commit()
    at.land(
        states(
            spark, [report(NOON + 60, late=10**6), report(icao24="b00002", late=10**6)]
        )
    )
    await_record_counts(start())
    actual = values(target.read(), "grid_lat", "aircraft_count", "report_count")
    assert actual == [(-1, 1, 1), (50, 2, 3)]


def test_congestion_batch_rewrites_only_affected_hour_partitions(spark, at, warehouse):
    target = warehouse.table("live_congestion", traffic.LIVE_CONGESTION_SPEC)
    files_per_batch = []
    for batch in ([report(NOON - 1), report(NOON)], [report(NOON + 60)]):
        at.land(states(spark, batch))
        await_record_counts(
            traffic.start_congestion(at.landing, target, at.checkpoint, drain=True)
        )
        files_per_batch.append(set(target.read().inputFiles()))
    (unchanged_file,) = set.intersection(*files_per_batch)
    assert f"epoch_hour={NOON // 3600 - 1}/" in unchanged_file


def test_downstream_stream_reads_bronze_written_by_ingest(spark, at, tmp_path):
    bronze_path = str(tmp_path / "bronze")
    at.land(snapshots(spark, [make_snapshot(1, [make_feed_state()] * 2)]))
    await_record_counts(
        ingest.start_ingest(
            spark, at.landing, bronze_path, str(tmp_path / "cp"), drain=True
        )
    )
    write_heartbeats(spark, bronze_path, range(NOON + 9000, NOON + 9001))
    await_record_counts(
        start_dedupe(spark, bronze_path, at.output, at.checkpoint, drain=True)
    )
    assert values(read_deduped(spark, at.output), "api_timestamp") == [NOON]
    assert scan_states(spark, bronze_path).count() == 2


@pytest.fixture
def busy_night(spark):
    """Five hours of edge-case, late and duplicate reports, so every replay batch splits flights."""
    start, end = (
        to_utc_datetime(MIDNIGHT + hours * 3600).isoformat() for hours in (-1, 4)
    )
    return states(
        spark,
        [row for row in make_edge_case_reports() if start < row["ingested_at"] < end],
    )


def test_replayed_alerts_match_batch_alerts(spark, at, busy_night):
    job = partial(alerts.start_anomalies, spark, at.landing, at.output, at.checkpoint)
    replay_reports(busy_night, at.landing, job, deliveries=4)
    expected = detect_anomalies(busy_night.filter(is_on_time()))
    assert_same_rows(alerts.read_alerts(spark, at.output), expected)


def test_replayed_flights_match_batch_flights(spark, at, warehouse, busy_night):
    job = partial(start_job, "live_flights", at.landing, warehouse, airports(spark))
    replay_reports(busy_night, at.landing, job, deliveries=4)
    actual = (
        warehouse.table("live_flights", flights.LIVE_FLIGHTS_SPEC)
        .read()
        .drop("batch_id")
    )
    expected = build_flights(busy_night.filter(is_on_time()), airports(spark)).drop(
        "flight_id"
    )
    assert_same_rows(actual, expected)


def test_emergency_joins_nearby_traffic_across_batches(spark, at):
    def run_and_read_nearby(finalized_timestamp):
        heartbeat_time = finalized_timestamp + WATERMARK_DELAY_SECONDS
        write_heartbeats(spark, at.landing, range(heartbeat_time, heartbeat_time + 1))
        await_record_counts(
            alerts.start_emergency_nearby(
                spark, at.landing, at.output, at.checkpoint, True
            )
        )
        return values(alerts.read_nearby_traffic(spark, at.output), "nearby_icao24")

    nearby_reports = [
        report(NOON + offset, icao24=str(offset))
        for offset in (-121, -120, 119, 120, 121)
    ]
    at.land(states(spark, [report(squawk="7700")] * 2 + nearby_reports))
    assert run_and_read_nearby(NOON + 119) == []
    assert run_and_read_nearby(NOON + 120) == ["-120", "119", "120"]
    at.crash_before_last_commit()
    assert run_and_read_nearby(NOON + 121) == ["-120", "119", "120"]
