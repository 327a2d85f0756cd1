"""Tests for parsing feed responses. The malformed payloads are synthetic."""

import json
from datetime import date

from skyledger import schemas
from skyledger.operators.snapshots import (
    add_ingest_partitions,
    classify_snapshots,
    parse_snapshots,
)
from skyledger.plans.ingest import run_quarantine
from tests.builders import (
    NOON,
    make_feed_state,
    report,
    make_snapshot,
    snapshots,
    values,
)


def parse_column_values(spark, column, raw_values):
    body = [make_feed_state(**{column: value}) for value in raw_values]
    return [
        row[column]
        for row in parse_snapshots(snapshots(spark, [make_snapshot(1, body)])).collect()
    ]


def test_parses_state_into_bronze_row(spark):
    body = {"time": NOON, "states": [make_feed_state(callsign="QAA101  ")]}
    snapshots_df = snapshots(spark, [make_snapshot(1, body, NOON + 2.25)])
    bronze_df = add_ingest_partitions(parse_snapshots(snapshots_df))
    assert bronze_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in schemas.BRONZE_SCHEMA
    ]
    (row,) = bronze_df.collect()
    assert row.asDict() == report(late=2.25)
    assert row[-3:] == ("2025-03-10T12:00:02.250000Z", date(2025, 3, 10), 12)


def test_callsigns_are_stripped(spark):
    callsigns = parse_column_values(
        spark, "callsign", [None, "", "   ", "\tQAA 1  ", "QAA2\n"]
    )
    assert callsigns == [None, None, "", "QAA 1", "QAA2"]


def test_sensors_are_parsed_as_arrays(spark):
    sensors = parse_column_values(spark, "sensors", [None, 7, [], [3, 1, 3], "n/a"])
    assert sensors == [None, [7], [], [3, 1, 3], None]


def test_values_of_wrong_type_become_null(spark):
    speeds = parse_column_values(spark, "velocity", [250, "250.5", "n/a", True, [1]])
    assert speeds == [250, 250.5, None, None, None]
    assert parse_column_values(spark, "on_ground", [True, False, 1, "yes"]) == [
        True,
        False,
        None,
        None,
    ]
    assert parse_column_values(spark, "category", [3, 3.0, 3.5, 2**31]) == [
        3,
        3,
        None,
        None,
    ]


def test_only_valid_numeric_strings_are_cast(spark):
    speeds = parse_column_values(
        spark, "velocity", ["350f", "12d", "12.D", "0x1p3", " -1.5e2 ", "inf"]
    )
    assert speeds == [None, None, None, None, -150, float("inf")]


def test_accepts_duplicate_json_keys_and_rejects_trailing_text(spark):
    valid_json = json.dumps(
        {"time": NOON, "states": [make_feed_state(sensors=[3, 1]), 5]}
    )
    duplicate_key_json = '{"x": 1, "x": {"y": 1, "y": 2}, "time": 1, ' + valid_json[1:]
    cases = {
        valid_json: "SKIPPED_STATES",
        duplicate_key_json: "SKIPPED_STATES",
        valid_json.replace("4], 5]", '4, {"y": 1, "y": 2}], 5]'): "SKIPPED_STATES",
        '{"x": 1, "x": 2}': "NO_STATES",
        '{"x": 1, "x": 2, "states": 7}': "MALFORMED",
        f"[{duplicate_key_json}]": "MALFORMED",
        valid_json.replace('"', "'"): "MALFORMED",
        valid_json + ",5]<html>": "MALFORMED",
        duplicate_key_json + ",0]": "MALFORMED",
    }
    snapshots_df = snapshots(
        spark,
        [make_snapshot(snapshot_id, body) for snapshot_id, body in enumerate(cases)],
    )
    outcomes = values(classify_snapshots(snapshots_df), "snapshot_id", "outcome")
    assert outcomes == list(enumerate(cases.values()))
    first_row, *other_rows = parse_snapshots(snapshots_df).collect()
    assert other_rows == [first_row, first_row]


def test_classifies_every_response_and_quarantines_invalid_payloads(spark, tmp_path):
    valid_json = json.dumps({"time": NOON, "states": [make_feed_state()]})
    cases = [
        (None, "NO_PAYLOAD", 0, 0),
        ("", "NO_PAYLOAD", 0, 0),
        (valid_json[:-1], "MALFORMED", 0, 0),
        (valid_json + valid_json, "MALFORMED", 0, 0),
        (f"[{valid_json}]", "MALFORMED", 0, 0),
        ({"states": "[]"}, "MALFORMED", 0, 0),
        (
            [make_feed_state()[:17], 5, [*make_feed_state(), "extra"]],
            "SKIPPED_STATES",
            1,
            2,
        ),
        ({}, "NO_STATES", 0, 0),
        ({"states": None}, "NO_STATES", 0, 0),
        ([], "NO_STATES", 0, 0),
        (valid_json.replace(",", ",\n"), "OK", 1, 0),
    ]
    snapshot_rows = [
        make_snapshot(snapshot_id, case[0]) for snapshot_id, case in enumerate(cases)
    ]
    outcomes_df = run_quarantine(snapshots(spark, snapshot_rows), str(tmp_path))
    assert [row[1:] for row in values(outcomes_df, *outcomes_df.columns)] == [
        case[1:] for case in cases
    ]
    quarantined = values(
        spark.read.parquet(str(tmp_path)), "snapshot_id", "payload", "outcome"
    )
    assert quarantined == [
        (i, snapshot_rows[i]["payload"], cases[i][1]) for i in range(2, 7)
    ]
