"""Export flight tracks as JSON Lines for maps and replay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType

from skyledger.schemas import BIGINT, DATE, DOUBLE, STRING, schema
from skyledger.sources import files

TRACK_SCHEMA = schema(
    flight_id=STRING,
    callsign=STRING,
    flight_date=DATE,
    times=ArrayType(BIGINT),
    latitudes=ArrayType(DOUBLE),
    longitudes=ArrayType(DOUBLE),
    altitudes=ArrayType(DOUBLE),
)


def write_tracks(tracks_df: DataFrame, folder: str) -> None:
    """Write one JSON object per flight to a new directory, partitioned by flight date."""
    with files.compact_writer(
        tracks_df.select(*TRACK_SCHEMA.names), ["flight_date"]
    ) as writer:
        writer.partitionBy("flight_date").option("ignoreNullFields", False).json(folder)


def read_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Read exported tracks, failing on malformed records."""
    return (
        spark.read.schema(TRACK_SCHEMA)
        .option("mode", "FAILFAST")
        .json(folder)
        .select(*TRACK_SCHEMA.names)
    )
