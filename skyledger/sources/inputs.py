"""Input tables, stored in a single directory as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from skyledger.runtime import ensure_min_parallelism
from skyledger.sources.bronze import scan_states


@dataclass(frozen=True)
class InputTables:
    """Reader for the input tables in a data directory."""

    spark: SparkSession
    folder: str

    def location(self, table_name: str) -> str:
        """Return the path of an input table."""
        return f"{self.folder}/{table_name}.parquet"

    @property
    def bronze(self) -> str:
        """The path of the raw position reports."""
        return self.location("live_states")

    def states(self) -> DataFrame:
        """Read raw position reports, including duplicates and invalid values."""
        return scan_states(self.spark, self.bronze)

    def snapshots(self) -> DataFrame:
        """Read raw feed responses, repartitioned as a small file can hold a lot of JSON to parse."""
        return ensure_min_parallelism(self._read("feed_snapshots"))

    def flights(self) -> DataFrame:
        """Read historical flights from previous weeks."""
        return self._read("flight_log")

    def airports(self) -> DataFrame:
        """Read the small, ordered lookup table of major airports."""
        return self._read("airports")

    def airfields(self) -> DataFrame:
        """Read the worldwide airfield reference table."""
        return self._read("airfields")

    def watch_boxes(self) -> DataFrame:
        """Read the latitude/longitude bounding boxes used for traffic monitoring."""
        return self._read("watch_boxes")

    def sectors(self) -> DataFrame:
        """Read airspace sectors: polygons with floor and ceiling altitudes."""
        return self._read("airspace_sectors")

    def _read(self, table_name: str) -> DataFrame:
        return self.spark.read.parquet(self.location(table_name))
