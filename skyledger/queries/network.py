"""Graph queries on the network of airfields connected by flights."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import network
from skyledger.queries import sql
from skyledger.runtime import ensure_min_parallelism
from skyledger.sources.inputs import InputTables


def _load_flights_and_airfields(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    inputs = InputTables(spark, data_dir)
    return ensure_min_parallelism(inputs.flights()), inputs.airfields()


def flights_nearest_airfield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each stored flight's endpoints to the nearest airfields in the worldwide directory."""
    return network.find_nearest_airfields(*_load_flights_and_airfields(spark, data_dir))


# The latitude range join is a safe prefilter: half a degree exceeds the 50 km search radius.
_NEAREST_SQL = f"""
SELECT flight_id, airfield_code AS {{end}}_airfield,
       {sql.km("{end}_lat", "{end}_lon", "latitude", "longitude")} AS {{end}}_km
FROM flight_log JOIN airfields ON latitude BETWEEN {{end}}_lat - 0.5 AND {{end}}_lat + 0.5
WHERE {{end}}_km <= 50
QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY {{end}}_km, airfield_code) = 1
"""

FLIGHTS_NEAREST_AIRFIELD_SQL = f"""
SELECT * FROM (SELECT flight_id FROM flight_log)
LEFT JOIN ({_NEAREST_SQL.format(end="origin")}) USING (flight_id)
LEFT JOIN ({_NEAREST_SQL.format(end="dest")}) USING (flight_id)
"""

FLOWN_LINKS_SQL = f"""
SELECT origin_airfield, dest_airfield, count(*) AS flights
FROM ({FLIGHTS_NEAREST_AIRFIELD_SQL}) WHERE origin_airfield <> dest_airfield GROUP BY ALL
"""


def airfield_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score airfields by PageRank over the graph of observed flights."""
    return network.rank_airfields(*_load_flights_and_airfields(spark, data_dir))


def airfield_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fewest legs from each main airport to each airfield reachable on observed routes."""
    airports_df = InputTables(spark, data_dir).airports()
    return network.find_reachable_airfields(
        *_load_flights_and_airfields(spark, data_dir), airports_df
    )


AIRFIELD_REACHABILITY_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED ({FLOWN_LINKS_SQL}),
reached(airport_icao, airfield_code, min_legs) USING KEY (airport_icao, airfield_code) AS (
    SELECT airport_icao, airport_icao, 0 FROM airports
    WHERE airport_icao IN (SELECT unnest([origin_airfield, dest_airfield]) FROM links)
    UNION ALL
    SELECT DISTINCT r.airport_icao, dest_airfield, r.min_legs + 1
    FROM reached r JOIN links ON r.airfield_code = origin_airfield
    ANTI JOIN recurring.reached seen
      ON seen.airport_icao = r.airport_icao AND seen.airfield_code = dest_airfield
)
SELECT * FROM reached
"""
