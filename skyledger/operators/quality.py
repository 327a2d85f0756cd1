"""Data quality checks. Each returns a report and has a ``require_`` variant that fails the job."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from skyledger import schemas
from skyledger.runtime import create_local_df

MIN_DAILY_ROWS = 10_000

_SCHEMA_REPORT_DDL = (
    "column_position int, expected_name string, expected_type string,"
    " actual_name string, actual_type string, is_match boolean"
)


class DataCheckError(Exception):
    """Raised when a data quality check fails. Retrying the job on the same data will not help."""


def compare_schemas(actual: StructType, expected: StructType) -> list[tuple]:
    """Return each column's position, expected and actual name and type, and whether they match."""

    def get_name_and_type(field: StructField | None) -> tuple:
        return (field.name, field.dataType.simpleString()) if field else (None, None)

    return [
        (
            position,
            *get_name_and_type(expected_field),
            *get_name_and_type(actual_field),
            get_name_and_type(expected_field) == get_name_and_type(actual_field)
            and expected_field.nullable == actual_field.nullable,
        )
        for position, (expected_field, actual_field) in enumerate(
            zip_longest(expected, actual), start=1
        )
    ]


def check_schema(
    df: DataFrame, expected: StructType = schemas.BRONZE_SCHEMA
) -> DataFrame:
    """Report whether the name, type and nullability at each column position match ``expected``."""
    return create_local_df(
        df.sparkSession, compare_schemas(df.schema, expected), _SCHEMA_REPORT_DDL
    )


def require_schema(
    actual: StructType,
    expected: StructType = schemas.BRONZE_SCHEMA,
    where: str = "the table",
) -> None:
    """Raise ``DataCheckError`` on schema drift, listing each mismatched column."""
    mismatches = [
        f"column {position}: expected {expected_name} {expected_type}, found {actual_name} {actual_type}"
        + (
            " with other nullability"
            if (expected_name, expected_type) == (actual_name, actual_type)
            else ""
        )
        for position, expected_name, expected_type, actual_name, actual_type, is_match in compare_schemas(
            actual, expected
        )
        if not is_match
    ]
    if mismatches:
        raise DataCheckError(f"schema mismatch in {where}: {'; '.join(mismatches)}")


def check_partition_volume(
    states: DataFrame, min_rows: int = MIN_DAILY_ROWS
) -> DataFrame:
    """Report, per run date, whether the previous day's partition has at least ``min_rows`` rows.

    Checks every date from the earliest partition through the day after the latest one.
    """
    daily_counts = states.groupBy(F.col("ingest_date").alias("checked_date")).count()
    date_spine = daily_counts.select(
        F.explode(
            F.sequence(F.min("checked_date"), F.date_add(F.max("checked_date"), 1))
        ).alias("checked_date")
    )
    row_count = F.zeroifnull("count")
    return date_spine.join(daily_counts, "checked_date", "left").select(
        F.date_add("checked_date", 1).alias("run_date"),
        "checked_date",
        row_count.alias("row_count"),
        (row_count >= min_rows).alias("passed"),
    )


def require_partition_volume(
    states: DataFrame, run_date: date, min_rows: int = MIN_DAILY_ROWS
) -> int:
    """Return the row count for the day before ``run_date``; raise if it is below ``min_rows``."""
    checked_date = run_date - timedelta(days=1)
    row_count = states.filter(F.col("ingest_date") == checked_date).count()
    if row_count < min_rows:
        raise DataCheckError(
            f"{checked_date} holds {row_count} reports, fewer than {min_rows}"
        )
    return row_count


@dataclass(frozen=True)
class NotNull:
    """Counts one failure per row in which the column is null."""

    column: str


@dataclass(frozen=True)
class AcceptedValues:
    """Counts one failure per distinct value not in ``values``. Nulls are accepted."""

    column: str
    values: Sequence


@dataclass(frozen=True)
class Unique:
    """Counts one failure per duplicated key. Nulls compare as equal."""

    columns: Sequence[str]


DataTest = NotNull | AcceptedValues | Unique


def run_data_tests(
    df: DataFrame, tests: Sequence[DataTest], by: Sequence[str] = ()
) -> DataFrame:
    """Run the tests, optionally grouped on ``by``, and return one result row per test and group.

    All not-null and accepted-values tests share one scan; each uniqueness test needs its own.
    """
    results = [
        _run_uniqueness_test(df, test, by) for test in tests if isinstance(test, Unique)
    ]
    if value_tests := [test for test in tests if not isinstance(test, Unique)]:
        results.append(_run_value_tests(df, value_tests, by))
    return reduce(DataFrame.unionByName, results).withColumn(
        "passed", F.col("failures") == 0
    )


def require_tests_passed(results: DataFrame) -> None:
    """Raise ``DataCheckError`` if any data test failed, listing all failed tests."""
    if failed := results.filter(~F.col("passed")).drop("passed").collect():
        raise DataCheckError(f"data tests failed: {[row.asDict() for row in failed]}")


def _run_uniqueness_test(df: DataFrame, test: Unique, by: Sequence[str]) -> DataFrame:
    is_duplicate = F.col("_rows") > 1
    result = _test_result_struct(
        "unique", test.columns, F.count_if(is_duplicate), is_duplicate
    )
    return _aggregate_test_results(df.groupBy(*by, *test.columns), by, [result])


def _run_value_tests(
    df: DataFrame, tests: Sequence[NotNull | AcceptedValues], by: Sequence[str]
) -> DataFrame:
    """Run value tests by grouping rows on their violations. Valid rows collapse into one group."""
    violations, results = [], []
    for index, test in enumerate(tests):
        value = F.col(test.column)
        violation_col = f"_offence_{index}"
        is_failing = F.isnotnull(violation_col)
        if isinstance(test, NotNull):
            violations.append(F.when(value.isNull(), True).alias(violation_col))
            results.append(
                _test_result_struct(
                    "not_null", [test.column], _count_rows_where(is_failing), is_failing
                )
            )
        else:
            violations.append(
                F.when(~value.isin(*test.values), value).alias(violation_col)
            )
            failure_count = F.count_distinct(violation_col)
            results.append(
                _test_result_struct(
                    "accepted_values", [test.column], failure_count, is_failing
                )
            )
    return _aggregate_test_results(df.groupBy(*by, *violations), by, results)


def _aggregate_test_results(
    groups: GroupedData, by: Sequence[str], results: Sequence[Column]
) -> DataFrame:
    group_counts = groups.agg(F.count("*").alias("_rows"))
    aggregated = group_counts.groupBy(*by).agg(F.array(*results).alias("outcomes"))
    return aggregated.select(*by, F.inline("outcomes"))


def _test_result_struct(
    name: str, columns: Sequence[str], failure_count: Column, is_failing: Column
) -> Column:
    return F.struct(
        F.lit(name).alias("test_name"),
        F.lit(",".join(columns)).alias("column_names"),
        _count_rows_where(F.lit(True)).alias("rows_checked"),
        failure_count.alias("failures"),
        _count_rows_where(is_failing).alias("failing_rows"),
    )


def _count_rows_where(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col("_rows"))), F.lit(0))
