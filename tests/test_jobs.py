"""End-to-end tests for the batch jobs: data quality checks, retries, refreshes and the CLI."""

import json
import os
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from skyledger import cli, schemas
from skyledger.operators.flights import build_flights
from skyledger.operators.quality import DataCheckError
from skyledger.plans import gold, nightly
from skyledger.plans.inventory import count_rows_by_date
from skyledger.plans.marts import check_marts, register_marts, require_valid_marts
from skyledger.plans.nightly import run_nightly
from skyledger.plans.silver import (
    refresh_flights,
    run_anomalies,
    run_flights,
    upsert_flights,
)
from skyledger.runtime import SESSION_SETTINGS, STATE_STORE_PROVIDER, setting
from skyledger.sources.bronze import append_states, scan_states
from skyledger.sources.footers import read_file_schemas
from skyledger.streaming.reports import read_deduped
from tests.builders import (
    NOON,
    airports,
    make_cruise_reports,
    make_feed_state,
    frame,
    report,
    make_snapshot,
    snapshots,
    states,
    values,
)
from tests.comparison import assert_same_rows

FIXED_NOW = datetime(2025, 3, 11, 2, tzinfo=UTC)
MON, TUE = date(2025, 3, 10), date(2025, 3, 11)


@pytest.fixture
def bronze(spark, tmp_path):
    rows = (
        make_cruise_reports()
        + make_cruise_reports(icao24="b00002")
        + make_cruise_reports(icao24="c00003", squawk="7700")
    )
    append_states(states(spark, rows), str(tmp_path / "bronze"))
    return str(tmp_path / "bronze")


def test_low_volume_fails_nightly_job_before_any_write(spark, bronze, warehouse):
    with pytest.raises(DataCheckError, match="36 reports, fewer than 10000"):
        run_nightly(bronze, airports(spark), warehouse, FIXED_NOW)
    assert warehouse.table_names() == []


SCHEMA_DRIFT_CASES = {
    "found note string": lambda df: df.withColumn("note", F.lit("new")),
    "found category string": lambda df: df.withColumn("category", F.lit("new")),
    "expected squawk string, found spi": lambda df: df.drop("squawk"),
    "expected longitude double, found latitude": lambda df: df.select(
        *df.columns[:5], "latitude", "longitude", *df.columns[7:]
    ),
}


@pytest.mark.parametrize("message", SCHEMA_DRIFT_CASES)
def test_schema_drift_in_single_file_fails_every_job(spark, bronze, warehouse, message):
    drifted_df = SCHEMA_DRIFT_CASES[message](states(spark, [report(NOON + 7200)]))
    drifted_df.write.partitionBy("ingest_date", "ingest_hour").parquet(
        bronze, mode="append"
    )
    for job in (
        lambda: run_nightly(bronze, airports(spark), warehouse, FIXED_NOW, min_rows=0),
        lambda: run_flights(bronze, airports(spark), warehouse.flights),
        lambda: run_anomalies(bronze, warehouse.anomalies),
    ):
        with pytest.raises(DataCheckError, match=f"ingest_hour=14/part-.*{message}"):
            job()
    assert warehouse.table_names() == []


def test_read_file_schemas_supports_hadoop_only_filesystems(spark, bronze):
    with setting(spark, "fs.viewfs.mounttable.lake.link./bronze", f"file://{bronze}"):
        assert list(read_file_schemas(spark, "viewfs://lake/bronze").values()) == [
            schemas.BRONZE_SCHEMA
        ]


def test_feed_runs_end_to_end_and_rerun_does_not_rewrite_history(
    spark, bronze, warehouse, tmp_path
):
    snapshot_rows = [
        make_snapshot(n, [make_feed_state(icao24="d00004")], NOON + 60 * n)
        for n in range(10)
    ]
    snapshots(spark, snapshot_rows).write.parquet(f"{tmp_path}/landing")
    airports(spark).write.parquet(f"{tmp_path}/airports")
    command = (
        "feed --landing @landing --bronze @raw --checkpoint @cp --target @published"
        f" --history {bronze} --airports @airports --clock {FIXED_NOW.isoformat()}"
        f" --warehouse {warehouse.folder} --database {warehouse.database} --retries 0 --min-rows"
    )

    def trigger(min_rows: int) -> int:
        return cli.main([*command.replace("@", f"{tmp_path}/").split(), str(min_rows)])

    def list_history_files() -> list[list[str]]:
        return [
            table.read().inputFiles()
            for table in (warehouse.flights, warehouse.congestion)
        ]

    assert trigger(min_rows=47) == 1
    assert scan_states(spark, f"{tmp_path}/published").count() == 46
    assert warehouse.table_names() == []
    assert trigger(min_rows=46) == 0
    assert values(warehouse.flights.read(), "state_count") == [10, 12, 12, 12]
    files_before_rerun = list_history_files()
    assert trigger(min_rows=46) == 0
    assert list_history_files() == files_before_rerun


def test_nightly_job_retries_after_partial_failure(
    spark, bronze, warehouse, monkeypatch
):
    tables_at_failure = []

    def fail_once(*_):
        monkeypatch.undo()
        tables_at_failure.extend(warehouse.table_names())
        raise OSError("the store is away")

    monkeypatch.setattr(gold, "run_carrier_stats", fail_once)
    run_nightly(
        bronze,
        airports(spark),
        warehouse,
        FIXED_NOW,
        min_rows=36,
        retry_delay=timedelta(),
    )
    assert sorted(tables_at_failure) == [
        "daily_airport_stats",
        "silver_anomalies",
        "silver_flights",
    ]
    assert sorted(count_rows_by_date(warehouse).collect()) == [
        ("airspace_congestion", MON, 2),
        ("carrier_performance", MON, 1),
        ("daily_airport_stats", MON, 2),
        ("fct_airport_daily", MON, 2),
        ("fct_anomaly_summary", TUE, 1),
        ("silver_anomalies", TUE, 12),
        ("silver_flights", MON, 3),
    ]


def test_nightly_job_raises_after_two_retries(spark, bronze, warehouse, monkeypatch):
    attempts = []

    def fail(*_):
        attempts.append("flights")
        raise OSError("the store is away")

    monkeypatch.setattr(nightly, "upsert_flights", fail)
    with pytest.raises(OSError, match="away"):
        run_nightly(
            bronze,
            airports(spark),
            warehouse,
            FIXED_NOW,
            min_rows=0,
            retry_delay=timedelta(),
        )
    assert len(attempts) == 3
    assert warehouse.table_names() == []


def test_anomaly_table_is_overwritten_on_each_run(bronze, warehouse):
    for run_time in (FIXED_NOW - timedelta(days=1), FIXED_NOW):
        run_anomalies(bronze, warehouse.anomalies, run_time)
    assert values(warehouse.anomalies.read(), "detection_date") == [TUE] * 12


def test_upsert_tolerates_millisecond_timestamps(spark, warehouse):
    states_df = states(spark, [report(), report(api_timestamp=NOON * 1000)])
    for _ in range(2):
        gold.upsert_congestion(states_df, warehouse.congestion)
    years_df = warehouse.congestion.read().select(F.year("hour_date").alias("year"))
    assert values(years_df, "year") == [2025, 57159]


def test_marts_reflect_source_tables_and_invalid_rows_fail_checks(spark, warehouse):
    register_marts(warehouse)
    invalid_row = {"anomaly_severity": "LOW", "detection_date": TUE}
    warehouse.anomalies.replace(
        frame(spark, [invalid_row], warehouse.anomalies.layout.schema)
    )
    failed_df = check_marts(warehouse).filter("NOT passed")
    assert values(failed_df, "column_names") == ["anomaly_severity", "anomaly_type"]
    with pytest.raises(DataCheckError, match="fct_anomaly_summary"):
        require_valid_marts(warehouse)


def test_refresh_removes_stale_ids_and_is_idempotent(spark, warehouse):
    initial_rows = (
        make_cruise_reports()
        + make_cruise_reports(NOON + 1500)
        + make_cruise_reports(icao24="b00002")
        + make_cruise_reports(icao24="c00003")
    )
    # The first late report merges two flights by filling the gap; the second only changes a callsign.
    late_rows = [
        report(NOON + 1000, late=90_000),
        report(icao24="b00002", late=1, callsign="QBB2"),
    ]
    all_states_df = states(spark, initial_rows + late_rows)
    airports_df = airports(spark)
    upsert_flights(states(spark, initial_rows), airports_df, warehouse.flights)

    changes_df = refresh_flights(
        all_states_df, states(spark, late_rows), airports_df, warehouse.flights
    )
    assert values(
        changes_df, "flight_id", "change_type", "old_state_count", "new_state_count"
    ) == [
        ("a00001_1", "UPDATE", 12, 25),
        ("a00001_2", "DELETE", 12, None),
    ]
    assert refresh_flights(
        all_states_df, states(spark, late_rows), airports_df, warehouse.flights
    ).isEmpty()
    assert_same_rows(
        warehouse.flights.read(), build_flights(all_states_df, airports_df)
    )


def test_stream_flushes_all_reports_at_end_of_input(spark, warehouse, tmp_path):
    append_states(states(spark, make_cruise_reports(count=90)), str(tmp_path))
    command = f"stream clean_reports --landing {tmp_path} --end-of-input"
    warehouse_args = f"--warehouse {warehouse.folder} --database {warehouse.database}"
    with setting(spark, STATE_STORE_PROVIDER, SESSION_SETTINGS[STATE_STORE_PROVIDER]):
        assert cli.main(f"{command} {warehouse_args}".split()) == 0
    assert read_deduped(spark, f"{warehouse.folder}/clean_reports").count() == 90


def test_cli_builds_flights_from_raw_response_files(spark, warehouse, tmp_path):
    (tmp_path / "landing").mkdir()
    for row in make_cruise_reports():
        timestamp = row["api_timestamp"]
        path = tmp_path / "landing" / f"{row['api_timestamp']}.json"
        body = {
            "time": timestamp,
            "states": [make_feed_state(longitude=row["longitude"])],
        }
        path.write_text(json.dumps(body, indent=2))
        os.utime(path, (timestamp, timestamp))
    airports(spark).write.parquet(f"{tmp_path}/airports")

    def run_cli(command):
        return cli.main(command.replace("@", f"{tmp_path}/").split())

    warehouse_args = f"--warehouse {warehouse.folder} --database {warehouse.database}"
    assert (
        run_cli(
            "ingest --landing @landing --bronze @raw --checkpoint @cp --raw --drain"
        )
        == 0
    )
    assert run_cli("health --bronze @raw --clock 2025-03-10T12:15:00") == 0
    assert run_cli("health --bronze @raw --clock 2025-03-10T12:16:00") == 1
    assert run_cli("publish --bronze @raw --target @bronze") == 0
    assert (
        run_cli(f"nightly --bronze @bronze --airports @airports {warehouse_args}") == 1
    )
    assert (
        run_cli(f"flights --bronze @bronze --airports @airports {warehouse_args}") == 0
    )
    route = values(
        warehouse.flights.read(), "flight_id", "origin_airport", "dest_airport"
    )
    assert route == [("a00001_1", "QWST", "QEST")]
