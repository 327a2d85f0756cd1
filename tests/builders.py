"""Test data builders. All aircraft, callsigns and airports are fictional."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger import schemas

MIDNIGHT = int(datetime(2025, 3, 10, tzinfo=UTC).timestamp())
NOON = MIDNIGHT + 12 * 3600
NAN = float("nan")

AIRPORT_SCHEMA = schemas.schema(
    airport_icao=schemas.STRING,
    latitude=schemas.DOUBLE,
    longitude=schemas.DOUBLE,
    list_position=schemas.BIGINT,
)


def to_utc_datetime(seconds: float) -> datetime:
    return datetime.fromtimestamp(seconds, UTC)


def report(time: int | None = NOON, late: float = 2, **overrides) -> dict:
    """Build a report that triggers no rules, ingested ``late`` seconds after it was polled."""
    ingested_at = to_utc_datetime((time or NOON) + late)
    defaults = {
        "icao24": "a00001",
        "callsign": "QAA101",
        "origin_country": "Norland",
        "time_position": time,
        "last_contact": time,
        "longitude": 10.0,
        "latitude": 50.0,
        "baro_altitude": 3000.0,
        "on_ground": False,
        "velocity": 200.0,
        "true_track": 90.0,
        "vertical_rate": 0.0,
        "sensors": None,
        "geo_altitude": 3050.0,
        "squawk": "0421",
        "spi": False,
        "position_source": 0,
        "category": 4,
        "api_timestamp": time,
        "ingested_at": ingested_at.isoformat().replace("+00:00", "Z"),
        "ingest_date": ingested_at.date(),
        "ingest_hour": ingested_at.hour,
    }
    return defaults | overrides


def make_cruise_reports(
    start: int = NOON, count: int = 12, interval: int = 60, **overrides
) -> list[dict]:
    """Build reports for a flight heading east from (50, 10) in steps of 0.1 degrees."""
    return [
        report(start + step * interval, **{"longitude": 10 + step / 10, **overrides})
        for step in range(count)
    ]


def make_flight(
    flight_id: str, departure: int = NOON, seconds: int = 3600, **overrides
) -> dict:
    """Build a record for a flight from QWST to QEST."""
    defaults = {
        "flight_id": flight_id,
        "icao24": flight_id.partition("_")[0],
        "callsign": "QAA101",
        "departure_ts": departure,
        "arrival_ts": departure + seconds,
        "avg_altitude": 8000.0,
        "max_altitude": 10000.0,
        "avg_speed": 200.0,
        "max_speed": 240.0,
        "origin_country": "Norland",
        "origin_lat": 50.0,
        "origin_lon": 10.0,
        "dest_lat": 50.0,
        "dest_lon": 11.1,
        "state_count": 60,
        "duration_min": seconds / 60,
        "flight_date": to_utc_datetime(departure).date(),
        "origin_airport": "QWST",
        "dest_airport": "QEST",
        "traveled_distance": 80.0,
    }
    return defaults | overrides


def make_feed_state(**overrides) -> list:
    """Build a state vector in the feed's positional array format."""
    record = report(**overrides)
    return [record[name] for name in schemas.FEED_STATE_SCHEMA.names]


def make_snapshot(snapshot_id: int, body: object, fetched_at: float = NOON) -> dict:
    """Build a raw snapshot row. A list ``body`` holds its states; a string or None is used as is."""
    if isinstance(body, list):
        body = {"time": int(fetched_at), "states": body}
    payload = json.dumps(body) if isinstance(body, dict) else body
    return {
        "snapshot_id": snapshot_id,
        "fetched_at": to_utc_datetime(fetched_at),
        "payload": payload,
    }


def frame(spark: SparkSession, rows: Iterable[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def table(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    return frame(
        spark, (dict(zip(schema.names, row, strict=True)) for row in rows), schema
    )


def states(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return frame(spark, rows, schemas.BRONZE_SCHEMA)


def flights(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return frame(spark, rows, schemas.FLIGHT_SCHEMA)


def snapshots(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return frame(spark, rows, schemas.SNAPSHOT_SCHEMA)


def airports(spark: SparkSession, **positions: tuple[float, float]) -> DataFrame:
    """Build airports in the given order, defaulting to the endpoints of ``make_cruise_reports``."""
    positions = positions or {"QWST": (50.0, 10.0), "QEST": (50.0, 11.1)}
    rows = [
        (code, *coords, index)
        for index, (code, coords) in enumerate(positions.items(), start=1)
    ]
    return frame(
        spark,
        (dict(zip(AIRPORT_SCHEMA.names, row, strict=True)) for row in rows),
        AIRPORT_SCHEMA,
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as tuples (scalars for a single column), sorted nulls first."""
    rows = df.select(*columns).orderBy(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]
