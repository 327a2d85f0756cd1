"""Geospatial air traffic queries."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import airspace, proximity, regions
from skyledger.queries import sql
from skyledger.queries.gold import CELL_SQL
from skyledger.queries.movements import STEPS_SQL
from skyledger.queries.reports import CLEAN_STATES_SQL, TIMED_STATES_SQL
from skyledger.sources.inputs import InputTables
from skyledger.sources.warehouse import Warehouse


def airspace_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a traffic heatmap for the full period at three zoom levels."""
    return airspace.build_heatmap(InputTables(spark, data_dir).states())


AIRSPACE_HEATMAP_SQL = f"""
SELECT *, report_count / max(report_count) OVER (PARTITION BY zoom_level) AS intensity FROM (
    SELECT zoom_level, floor(latitude / side)::BIGINT AS grid_lat,
           floor(longitude / side)::BIGINT AS grid_lon, count(*) AS report_count,
           count(DISTINCT icao24) AS aircraft_count, avg(baro_altitude) AS avg_altitude
    FROM ({CLEAN_STATES_SQL}), (VALUES (0, 4), (1, 1), (2, 0.25)) levels(zoom_level, side)
    WHERE NOT on_ground GROUP BY ALL
)
"""


def coverage_holes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find grid cells where airborne aircraft drop out of receiver coverage."""
    return airspace.find_coverage_gaps(InputTables(spark, data_dir).states())


COVERAGE_HOLES_SQL = f"""
SELECT floor(p.latitude)::BIGINT AS grid_lat, floor(p.longitude)::BIGINT AS grid_lon,
       count(*) AS step_count, count(*) FILTER (gap > 300) AS loss_count,
       loss_count / step_count AS loss_share,
       count(DISTINCT icao24) FILTER (gap > 300) AS aircraft_lost,
       avg(gap) FILTER (gap > 300) AS avg_gap_seconds
FROM ({STEPS_SQL.format(among="true")}) WHERE NOT on_ground AND NOT p.on_ground AND gap <= 10800
GROUP BY 1, 2 HAVING loss_count > 0
"""


def watch_box_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily traffic inside each watch box."""
    inputs = InputTables(spark, data_dir)
    return airspace.watch_box_traffic(inputs.states(), inputs.watch_boxes())


WATCH_BOX_TRAFFIC_SQL = f"""
SELECT box_id, {sql.utc_date("api_timestamp")} AS event_date, count(icao24) AS report_count,
       count(*) FILTER (NOT on_ground) AS airborne_count, count(DISTINCT icao24) AS aircraft_count
FROM watch_boxes LEFT JOIN ({TIMED_STATES_SQL})
  ON latitude >= coalesce({sql.nan_to_null("lamin")}, '-inf')
 AND latitude <= coalesce({sql.nan_to_null("lamax")}, 'inf')
 AND longitude >= coalesce({sql.nan_to_null("lomin")}, '-inf')
 AND longitude <= coalesce({sql.nan_to_null("lomax")}, 'inf')
GROUP BY ALL
"""


def sector_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count airborne aircraft per airspace sector and hour."""
    inputs = InputTables(spark, data_dir)
    return airspace.sector_density(inputs.states(), inputs.sectors())


SECTOR_DENSITY_SQL = f"""
WITH corners AS (
    SELECT * EXCLUDE (boundary), unnest(boundary) AS a, unnest(boundary[2:] || boundary[:1]) AS b
    FROM airspace_sectors
), edges AS (
    SELECT *, if(a.lat < b.lat, a, b) AS s, if(a.lat < b.lat, b, a) AS n FROM corners
    QUALIFY bool_and(coalesce(NOT isnan(a.lat + a.lon), false)) OVER (PARTITION BY sector_id)
), inside AS (
    SELECT sector_id, icao24, api_timestamp,
           count(*) OVER (PARTITION BY sector_id, api_timestamp) AS in_poll
    FROM ({TIMED_STATES_SQL}) JOIN edges ON s.lat <= latitude AND latitude < n.lat
    WHERE NOT on_ground AND baro_altitude >= coalesce({sql.nan_to_null("floor_m")}, '-inf')
      AND baro_altitude < coalesce({sql.nan_to_null("ceiling_m")}, 'inf')
      AND s.lon + (latitude - s.lat) * (n.lon - s.lon) / (n.lat - s.lat) > longitude
    GROUP BY sector_id, icao24, api_timestamp HAVING count(*) % 2 = 1
)
SELECT sector_id, {sql.hour_start("api_timestamp")} AS hour_start, count(*) AS report_count,
       count(DISTINCT icao24) AS aircraft_count, max(in_poll) AS peak_aircraft
FROM inside GROUP BY ALL
"""


def close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of airborne aircraft closer than the minimum separation in the same poll."""
    return proximity.detect_close_encounters(InputTables(spark, data_dir).states())


CLOSE_ENCOUNTERS_SQL = f"""
WITH airborne AS (SELECT * FROM ({TIMED_STATES_SQL}) WHERE NOT on_ground)
SELECT api_timestamp, a.icao24 AS icao24_a, b.icao24 AS icao24_b,
       {sql.km("a.latitude", "a.longitude", "b.latitude", "b.longitude")} AS distance_km,
       abs(a.baro_altitude - b.baro_altitude) AS vertical_m
FROM airborne a JOIN airborne b USING (api_timestamp)
WHERE a.icao24 < b.icao24 AND distance_km < 5.556 AND vertical_m < 300
"""


def congestion_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent congested cells into contiguous regions for each hour."""
    return regions.find_congestion_regions(InputTables(spark, data_dir).states())


# Connected components: each row of ``cells`` gets the smallest reachable cell as its ``region``.
_REGIONS_SQL = """
links AS (
    SELECT a.cell AS here, b.cell AS there FROM cells a JOIN cells b USING (layer)
    WHERE abs(a.grid_lat - b.grid_lat) <= 1 AND (abs(a.grid_lon - b.grid_lon) <= 1
       OR list_sort([a.grid_lon, b.grid_lon]) = [-{half_way}, {half_way} - 1])
), reach(cell, other) AS (
    SELECT here, there FROM links
    UNION SELECT cell, there FROM reach JOIN links ON other = here
), regions AS (
    SELECT * FROM cells
    JOIN (SELECT cell, min(other) AS region FROM reach GROUP BY ALL) USING (cell)
)
"""

CONGESTION_REGIONS_SQL = f"""
WITH RECURSIVE cells AS (
    SELECT floor(api_timestamp / 3600)::BIGINT AS layer, {CELL_SQL},
           [layer, grid_lat, grid_lon] AS cell, list(DISTINCT icao24) AS aircraft
    FROM ({TIMED_STATES_SQL}) WHERE NOT on_ground GROUP BY 1, 2, 3 HAVING len(aircraft) > 20
), {_REGIONS_SQL.format(half_way=180)}
SELECT {sql.utc_timestamp("region[1] * 3600")} AS hour_start, region[2] AS anchor_lat,
       region[3] AS anchor_lon, count(*) AS cell_count,
       len(list_distinct(flatten(list(aircraft)))) AS aircraft_count,
       max(len(aircraft)) AS peak_cell_aircraft
FROM regions GROUP BY region
"""


def discover_airfields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ground reports to find airfields missing from the airport list."""
    inputs = InputTables(spark, data_dir)
    return regions.discover_airfields(inputs.states(), inputs.airports())


DISCOVER_AIRFIELDS_SQL = f"""
WITH RECURSIVE cells AS (
    SELECT 0 AS layer, floor(latitude * 64)::BIGINT AS grid_lat,
           floor(longitude * 64)::BIGINT AS grid_lon, [grid_lat, grid_lon] AS cell,
           count(*) AS reports, list(DISTINCT icao24) AS aircraft
    FROM (SELECT * FROM ({CLEAN_STATES_SQL}) WHERE on_ground) r
    WHERE {sql.nearest_airport("r.latitude", "r.longitude")} IS NULL GROUP BY 2, 3
), {_REGIONS_SQL.format(half_way=11520)}
SELECT first(grid_lat ORDER BY reports DESC, cell) AS anchor_lat,
       first(grid_lon ORDER BY reports DESC, cell) AS anchor_lon, count(*) AS cell_count,
       sum(reports)::BIGINT AS report_count,
       len(list_distinct(flatten(list(aircraft)))) AS aircraft_count
FROM regions GROUP BY region HAVING report_count >= 10
"""


def approx_cell_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per day and cell, then estimate daily and weekly distinct aircraft counts."""
    sketches = Warehouse.scratch(spark).cell_sketches
    sketches.overwrite_partitions(
        airspace.build_daily_cell_sketches(InputTables(spark, data_dir).states())
    )
    return airspace.estimate_cell_aircraft(sketches.read())
