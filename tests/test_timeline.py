"""Tests that time-sliced operators match a single window over each key's full history."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from skyledger.operators.timeline import Runs, with_previous, with_recent_previous
from tests.builders import table
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def events(spark):
    rng = random.Random(1)
    rows = [
        (key, time, rng.choice([None, None, 1, 2, 3]))
        for key, count in (("busy", 2000), ("quiet", 12), (None, 300), ("once", 1))
        for time in rng.sample(range(-200_000, 200_000), count)
    ]
    return table(spark, rows, "key string, time bigint, value int")


@pytest.fixture(scope="module")
def history(spark):
    return Window.partitionBy("key").orderBy("time")


def rises_or_pauses(before, row):
    return (row["value"] > before["value"]) | (row["time"] - before["time"] > 30_000)


def assign_runs_naive(events, history):
    row = F.struct("time", "value")
    is_run_start = F.isnull("previous") | rises_or_pauses(
        F.col("previous"), row
    ).eqNullSafe(True)
    return (
        events.withColumn("previous", F.lag(row).over(history))
        .withColumn("starts_run", is_run_start)
        .withColumn("run", F.count_if("starts_run").over(history))
    )


@pytest.mark.parametrize("slices", [(1,), (1000, 50_000)])
def test_previous_values_cross_slices_and_skip_nulls(events, history, slices):
    value = F.col("value")
    lag_columns = {"earlier_value": value, "earlier_time": F.col("time")}
    predicate = (F.col("earlier_value") != 2) | (F.col("earlier_time") % 3 == 0)
    last_non_null = F.last(value, True).over(
        history.rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = events.withColumns(
        {
            "earlier_value": F.when(value.isNotNull(), last_non_null),
            "earlier_time": F.lag("time").over(history),
        }
    )
    actual = with_previous(
        events, ["key"], "time", lag_columns, keep=predicate, slices=slices
    )
    assert_same_rows(actual, expected.filter(predicate))


@pytest.mark.parametrize("within", [300, 100_000])
def test_recent_previous_crosses_midnight(events, history, within):
    expected = events.withColumn(
        "previous", F.lag(F.struct("time", "value")).over(history)
    )
    assert_same_rows(
        with_recent_previous(events, ["key"], "time", ["value"], within),
        expected.filter(F.col("time") - F.col("previous.time") <= within),
    )


@pytest.mark.parametrize("slice_seconds", [100, 20_000])
def test_runs_are_labelled_across_slices(events, history, slice_seconds):
    runs = Runs(["key"], ["value"], rises_or_pauses, "time", slice_seconds)
    assert_same_rows(runs.label(events), assign_runs_naive(events, history))


@pytest.mark.parametrize(
    ("slice_seconds", "numbered"), [(100, True), (20_000, True), (20_000, False)]
)
def test_summaries_match_naive_aggregation(events, history, slice_seconds, numbered):
    runs = Runs(["key"], ["value"], rises_or_pauses, "time", slice_seconds)
    aggregations = {"total": (F.sum, F.col("value"))}
    predicate = F.col("row_count") >= 5
    actual = runs.summarize(events, aggregations, keep=predicate, numbered=numbered)
    expected = (
        assign_runs_naive(events, history)
        .groupBy("key", "run")
        .agg(*runs.aggregates(aggregations))
    )
    assert_same_rows(actual, expected.filter(predicate).select(*actual.columns))


@pytest.mark.parametrize("slice_seconds", [100, 20_000])
def test_members_include_run_summary(events, history, slice_seconds):
    runs = Runs(["key"], ["value"], rises_or_pauses, "time", slice_seconds)
    row = F.struct("time", "value")
    run_window = Window.partitionBy("key", "run")
    predicate = "row_count >= 5"
    expected = assign_runs_naive(events, history).withColumns(
        {
            "previous": F.when(~F.col("starts_run"), F.col("previous")),
            "first": F.min(row).over(run_window),
            "last": F.max(row).over(run_window),
            "row_count": F.count("*").over(run_window),
        }
    )
    assert_same_rows(
        runs.members(events, F.expr(predicate)),
        expected.filter(predicate).drop("starts_run"),
    )


def test_incremental_summaries_match_full_recompute(events):
    runs = Runs(["key"], ["value"], rises_or_pauses, "time")
    initial_df = runs.summarize(events.filter("time < 1234"))
    resumed_df = runs.summarize(events.filter("time >= 1234"), resume=initial_df)
    assert_same_rows(resumed_df, runs.summarize(events))
