"""Schemas of the stored datasets. All columns are nullable."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
BINARY = BinaryType()


def schema(*fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from existing fields followed by new, nullable columns."""
    return StructType(
        [*fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


SNAPSHOT_SCHEMA = schema(snapshot_id=BIGINT, fetched_at=TIMESTAMP, payload=STRING)

# The fields of one state vector, in the order they appear in a feed response.
FEED_STATE_SCHEMA = schema(
    icao24=STRING,
    callsign=STRING,
    origin_country=STRING,
    time_position=BIGINT,
    last_contact=BIGINT,
    longitude=DOUBLE,
    latitude=DOUBLE,
    baro_altitude=DOUBLE,
    on_ground=BOOLEAN,
    velocity=DOUBLE,
    true_track=DOUBLE,
    vertical_rate=DOUBLE,
    sensors=ArrayType(INT),
    geo_altitude=DOUBLE,
    squawk=STRING,
    spi=BOOLEAN,
    position_source=INT,
    category=INT,
)

BRONZE_SCHEMA = schema(
    *FEED_STATE_SCHEMA,
    api_timestamp=BIGINT,
    ingested_at=STRING,
    ingest_date=DATE,
    ingest_hour=INT
)

FLIGHT_SCHEMA = schema(
    flight_id=STRING,
    icao24=STRING,
    callsign=STRING,
    departure_ts=BIGINT,
    arrival_ts=BIGINT,
    avg_altitude=DOUBLE,
    max_altitude=DOUBLE,
    avg_speed=DOUBLE,
    max_speed=DOUBLE,
    origin_country=STRING,
    origin_lat=DOUBLE,
    origin_lon=DOUBLE,
    dest_lat=DOUBLE,
    dest_lon=DOUBLE,
    state_count=BIGINT,
    duration_min=DOUBLE,
    flight_date=DATE,
    origin_airport=STRING,
    dest_airport=STRING,
    traveled_distance=DOUBLE,
)

ALERT_SCHEMA = schema(
    icao24=STRING,
    callsign=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    baro_altitude=DOUBLE,
    api_timestamp=BIGINT,
    anomaly_type=STRING,
    anomaly_severity=STRING,
    detail=STRING,
)

ANOMALY_SCHEMA = schema(*ALERT_SCHEMA, detected_at=TIMESTAMP, detection_date=DATE)

AIRPORT_DAY_SCHEMA = schema(
    flight_date=DATE,
    airport_icao=STRING,
    num_departures=BIGINT,
    num_arrivals=BIGINT,
    total_movements=BIGINT,
    avg_duration=DOUBLE,
    avg_distance=DOUBLE,
    avg_cruise_altitude=DOUBLE,
    avg_cruise_speed=DOUBLE,
    arriving_aircraft=BIGINT,
    departing_aircraft=BIGINT,
    unique_aircraft=BIGINT,
)

CARRIER_DAY_SCHEMA = schema(
    flight_date=DATE,
    carrier_code=STRING,
    origin_country=STRING,
    num_flights=BIGINT,
    avg_duration=DOUBLE,
    avg_distance=DOUBLE,
    avg_altitude=DOUBLE,
    avg_speed=DOUBLE,
    efficiency_score=DOUBLE,
)

CONGESTION_CELL_SCHEMA = schema(
    hour_date=DATE,
    ingest_hour=INT,
    grid_lat=BIGINT,
    grid_lon=BIGINT,
    aircraft_count=BIGINT,
    avg_altitude=DOUBLE,
    avg_speed=DOUBLE,
    congestion_level=STRING,
)

CELL_SKETCH_SCHEMA = schema(
    event_date=DATE,
    grid_lat=BIGINT,
    grid_lon=BIGINT,
    report_count=BIGINT,
    aircraft=BINARY,
)
