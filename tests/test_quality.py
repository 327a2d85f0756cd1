"""Tests for the passing and failing cases of each data quality check."""

from datetime import date

import pytest
from pyspark.sql.types import StructField, StructType

from skyledger import schemas
from skyledger.operators.feed_health import check_freshness, replay_freshness_checks
from skyledger.operators.quality import (
    AcceptedValues,
    DataCheckError,
    NotNull,
    Unique,
    check_schema,
    require_partition_volume,
    require_tests_passed,
    require_schema,
    run_data_tests,
)
from tests.builders import NOON, to_utc_datetime, report, states, table, values

QUALITY_CHECKS = [NotNull("a"), Unique(("a", "b")), AcceptedValues("b", (1, 2))]


def test_schema_check_reports_expected_and_actual_columns(spark):
    result_df = check_schema(
        states(spark, []).withColumnRenamed("spi", "SPI").drop("ingest_hour")
    )
    assert result_df.count() == 22
    assert sorted(result_df.filter("NOT is_match").collect()) == [
        (16, "spi", "boolean", "SPI", "boolean", False),
        (22, "ingest_hour", "int", None, None, False),
    ]


def test_schema_drift_raises_descriptive_error():
    require_schema(schemas.BRONZE_SCHEMA)
    with pytest.raises(DataCheckError, match="column 23: .* found note string"):
        require_schema(schemas.schema(*schemas.BRONZE_SCHEMA, note=schemas.STRING))
    non_nullable_field = StructField("icao24", schemas.STRING, nullable=False)
    with pytest.raises(DataCheckError, match="column 1: .* nullability"):
        require_schema(
            StructType([non_nullable_field, *schemas.BRONZE_SCHEMA.fields[1:]])
        )


def test_volume_check_counts_previous_day_partition(spark):
    states_df = states(spark, [report(), report(), report(late=86_400)])
    assert require_partition_volume(states_df, date(2025, 3, 11), min_rows=2) == 2
    with pytest.raises(DataCheckError, match="2025-03-10 holds 2 reports"):
        require_partition_volume(states_df, date(2025, 3, 11), min_rows=3)


@pytest.mark.parametrize(
    ("seconds_on", "age", "healthy"),
    [
        (-1, -1, False),
        (0, 0, True),
        (299.9, 299, True),
        (300, 300, False),
        (10**6, 10**6, False),
    ],
)
def test_freshness(spark, seconds_on, age, healthy):
    states_df = states(
        spark, [report(late=0), report(late=-0.5), report(ingested_at="not a time")]
    )
    check = check_freshness(states_df, to_utc_datetime(NOON + seconds_on)).first()
    assert (check.age_seconds, check.healthy) == (age, healthy)


def test_empty_table_is_stale_and_has_no_freshness_history(spark):
    assert check_freshness(states(spark, [])).first()[1:] == (
        -1,
        False,
        "restart_stream",
    )
    assert replay_freshness_checks(states(spark, [])).isEmpty()


def test_freshness_replay_handles_report_ingested_on_check_boundary(spark):
    checks_df = replay_freshness_checks(states(spark, [report(late=0)]))
    assert [age for _, age in values(checks_df, "checked_at", "age_seconds")] == [
        -1,
        0,
        600,
    ]


def test_all_data_tests_run_and_failures_raise(spark):
    df = table(
        spark,
        [(None, 9), (None, 9), ("x", None), ("x", 8), ("x", 1)],
        "a string, b int",
    )
    result_df = run_data_tests(df, QUALITY_CHECKS)
    assert sorted(result_df.collect()) == [
        ("accepted_values", "b", 5, 2, 3, False),
        ("not_null", "a", 5, 2, 2, False),
        ("unique", "a,b", 5, 1, 2, False),
    ]
    with pytest.raises(DataCheckError, match="not_null"):
        require_tests_passed(result_df)


def test_empty_table_passes_data_tests(spark):
    result_df = run_data_tests(table(spark, [], "a string, b int"), QUALITY_CHECKS)
    assert values(result_df, "rows_checked", "passed") == [(0, True)] * 3
    require_tests_passed(result_df)
