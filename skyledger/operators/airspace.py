"""Spatial traffic aggregations: heatmaps, coverage gaps, watch boxes, sectors and cell summaries."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import HOUR, MINUTE, period_start, utc_date
from skyledger.functions.geo import grid_cell
from skyledger.functions.values import (
    ColumnOrName,
    clamp,
    is_airborne,
    has_aircraft_position,
    is_number,
    nan_to_null,
)
from skyledger.operators.cleaning import clean_states, get_timestamped_reports
from skyledger.operators.timeline import with_recent_previous
from skyledger.operators.tracks import POSITION_COLUMNS
from skyledger.runtime import broadcast_if_small, materialize

CELL_COLUMNS = ("grid_lat", "grid_lon")

# Cell sizes in degrees by zoom level. Each is a multiple of the finest size, so cells nest.
ZOOM_DEGREES = (4.0, 1.0, 0.25)

# 2**13 registers estimate a distinct count with about 1.2% error in at most 8 kB.
HLL_PRECISION = 13

# Height and width in degrees of the tiles used as spatial join keys for boxes and sectors.
_BOX_TILE_DEGREES = (5.0, 5.0)
_SECTOR_TILE_DEGREES = (0.25, 2.0)
_TILE_COLUMNS = ["tile_row", "tile_column"]


def build_heatmap(states: DataFrame) -> DataFrame:
    """Count airborne reports per cell and zoom level, normalized by the level's busiest cell."""
    finest_degrees = ZOOM_DEGREES[-1]
    aircraft_cell_stats = (
        clean_states(
            states, ("icao24", *POSITION_COLUMNS, "baro_altitude", "on_ground")
        )
        .filter(is_airborne())
        .groupBy(*grid_cell(finest_degrees), "icao24")
        .agg(
            F.count("*").alias("reports"),
            F.sum("baro_altitude").alias("altitude_sum"),
            F.count("baro_altitude").alias("altitude_count"),
        )
    )
    zoom_levels = F.posexplode(
        F.lit([degrees / finest_degrees for degrees in ZOOM_DEGREES])
    )
    cells = materialize(
        aircraft_cell_stats.select("*", zoom_levels.alias("zoom_level", "scale"))
        .withColumns(
            {name: F.floor(F.col(name) / F.col("scale")) for name in CELL_COLUMNS}
        )
        .groupBy("zoom_level", *CELL_COLUMNS)
        .agg(
            F.sum("reports").alias("report_count"),
            F.count_distinct("icao24").alias("aircraft_count"),
            F.try_divide(F.sum("altitude_sum"), F.sum("altitude_count")).alias(
                "avg_altitude"
            ),
        )
    )
    # Safe to broadcast: one row per zoom level, regardless of traffic volume.
    peak_per_level = cells.groupBy("zoom_level").agg(
        F.max("report_count").alias("peak")
    )
    return cells.join(F.broadcast(peak_per_level), "zoom_level").select(
        *cells.columns, (F.col("report_count") / F.col("peak")).alias("intensity")
    )


def find_coverage_gaps(
    states: DataFrame, min_gap: int = 5 * MINUTE, max_gap: int = 3 * HOUR
) -> DataFrame:
    """Find cells where airborne aircraft stop reporting and later reappear still airborne."""
    fields = ("on_ground", *POSITION_COLUMNS)
    gap = F.col("api_timestamp") - F.col("previous.api_timestamp")
    is_signal_loss = F.col("gap") > min_gap
    reports = get_timestamped_reports(states, *fields)
    return (
        with_recent_previous(reports, ["icao24"], "api_timestamp", fields, max_gap)
        .filter(is_airborne() & ~F.col("previous.on_ground"))
        .select("icao24", "previous.latitude", "previous.longitude", gap.alias("gap"))
        .groupBy(*grid_cell())
        .agg(
            F.count("*").alias("step_count"),
            F.count_if(is_signal_loss).alias("loss_count"),
            (F.count_if(is_signal_loss) / F.count("*")).alias("loss_share"),
            F.count_distinct(F.when(is_signal_loss, F.col("icao24"))).alias(
                "aircraft_lost"
            ),
            F.avg(F.when(is_signal_loss, F.col("gap"))).alias("avg_gap_seconds"),
        )
        .filter(F.col("loss_count") > 0)
    )


def watch_box_traffic(states: DataFrame, boxes: DataFrame) -> DataFrame:
    """Aggregate daily traffic per bounding box.

    A missing bound leaves that side unbounded. A box with no traffic gets one row of zero counts.
    """
    default_bounds = {"lamin": "-inf", "lamax": "inf", "lomin": "-inf", "lomax": "inf"}
    box_bounds = boxes.select(
        "box_id",
        *(
            F.coalesce(nan_to_null(name), F.lit(float(default))).alias(name)
            for name, default in default_bounds.items()
        ),
    )
    daily_traffic = (
        _add_tile_keys(
            get_timestamped_reports(states, *POSITION_COLUMNS, "on_ground"),
            *_BOX_TILE_DEGREES,
        )
        .join(
            broadcast_if_small(_explode_to_tiles(box_bounds, *_BOX_TILE_DEGREES)),
            _TILE_COLUMNS,
        )
        .filter(_within_bounds())
        .groupBy("box_id", utc_date("api_timestamp").alias("event_date"))
        .agg(
            F.count("*").alias("report_count"),
            F.count_if(is_airborne()).alias("airborne_count"),
            F.count_distinct("icao24").alias("aircraft_count"),
        )
    )
    count_columns = ["report_count", "airborne_count", "aircraft_count"]
    return (
        boxes.select("box_id")
        .join(daily_traffic, "box_id", "left")
        .fillna(0, count_columns)
    )


def join_sectors(reports: DataFrame, sectors: DataFrame) -> DataFrame:
    """Join each report to every sector whose polygon and altitude range contain it.

    The point-in-polygon test uses ray casting: a position is inside when an odd number of edges
    cross its latitude to the east. Each tile stores only the edges that intersect its narrow
    latitude band, so the test checks a few edges even when the polygon has hundreds.
    """
    lat = F.col("latitude")
    lon = F.col("longitude")
    altitude = F.col("baro_altitude")

    def intersects_eastward_ray(edge: Column) -> Column:
        south, north = edge["south"], edge["north"]
        numerator = (lat - south["lat"]) * (north["lon"] - south["lon"])
        intersection_lon = south["lon"] + F.try_divide(
            numerator, north["lat"] - south["lat"]
        )
        return (south["lat"] <= lat) & (lat < north["lat"]) & (intersection_lon > lon)

    above_floor = F.coalesce(altitude >= nan_to_null("floor_m"), F.lit(True))
    below_ceiling = F.coalesce(altitude < nan_to_null("ceiling_m"), F.lit(True))
    return (
        _add_tile_keys(reports, *_SECTOR_TILE_DEGREES)
        .join(
            broadcast_if_small(_build_sector_tiles(sectors), F.size("edges") + 1),
            _TILE_COLUMNS,
        )
        .filter(above_floor & below_ceiling & _within_bounds())
        .filter(F.size(F.filter("edges", intersects_eastward_ray)) % 2 == 1)
        .select(*reports.columns, "sector_id")
    )


def sector_density(states: DataFrame, sectors: DataFrame) -> DataFrame:
    """Count airborne reports, distinct aircraft and peak aircraft per poll, by sector and hour."""
    reports = get_timestamped_reports(
        states, *POSITION_COLUMNS, "baro_altitude", "on_ground"
    ).filter(is_airborne() & F.isnotnull("baro_altitude"))
    group_keys = ("sector_id", "hour_start")
    reports_per_poll = F.when(F.isnull("icao24"), F.col("count"))
    return (
        join_sectors(reports, sectors)
        .withColumn("hour_start", period_start("api_timestamp", HOUR))
        .groupingSets(
            [(*group_keys, "icao24"), (*group_keys, "api_timestamp")],
            *group_keys,
            "icao24",
            "api_timestamp",
        )
        .count()
        .groupBy(*group_keys)
        .agg(
            F.sum(reports_per_poll).alias("report_count"),
            F.count("icao24").alias("aircraft_count"),
            F.max(reports_per_poll).alias("peak_aircraft"),
        )
    )


def build_daily_cell_sketches(states: DataFrame) -> DataFrame:
    """Compute the airborne report count and a HyperLogLog sketch of aircraft per day and cell."""
    # Hash the ids first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("icao24"), HLL_PRECISION)
    return (
        states.filter(
            is_airborne() & has_aircraft_position() & F.isnotnull("api_timestamp")
        )
        .groupBy(utc_date("api_timestamp").alias("event_date"), *grid_cell())
        .agg(F.count("*").alias("report_count"), sketch.alias("aircraft"))
    )


def estimate_cell_aircraft(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct aircraft per cell, using only the sketches."""
    week_window = (
        Window.partitionBy(*CELL_COLUMNS)
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(-6, 0)
    )
    return sketches.select(
        "event_date",
        *CELL_COLUMNS,
        "report_count",
        F.hll_sketch_estimate("aircraft").alias("day_aircraft"),
        F.hll_sketch_estimate(F.hll_union_agg("aircraft").over(week_window)).alias(
            "week_aircraft"
        ),
    )


def _tile_row(lat: ColumnOrName, height: float) -> Column:
    return F.floor(clamp(lat, -90.0, 90.0) / height)


def _tile_column(lon: ColumnOrName, width: float) -> Column:
    return F.floor(clamp(lon, -180.0, 180.0) / width)


def _add_tile_keys(reports: DataFrame, height: float, width: float) -> DataFrame:
    return reports.withColumns(
        {
            "tile_row": _tile_row("latitude", height),
            "tile_column": _tile_column("longitude", width),
        }
    )


def _explode_to_tiles(areas: DataFrame, height: float, width: float) -> DataFrame:
    """Explode each area into one row per tile that its bounding box intersects."""
    tile_rows = F.sequence(_tile_row("lamin", height), _tile_row("lamax", height))
    tile_columns = F.sequence(
        _tile_column("lomin", width), _tile_column("lomax", width)
    )
    return (
        areas.filter(
            (F.col("lamin") <= F.col("lamax")) & (F.col("lomin") <= F.col("lomax"))
        )
        .withColumn("tile_row", F.explode(tile_rows))
        .withColumn("tile_column", F.explode(tile_columns))
    )


def _within_bounds() -> Column:
    in_latitude_range = F.col("latitude").between(F.col("lamin"), F.col("lamax"))
    return in_latitude_range & F.col("longitude").between(
        F.col("lomin"), F.col("lomax")
    )


def _build_sector_tiles(sectors: DataFrame) -> DataFrame:
    """Return one row per sector and tile, with the sector's ``edges`` in the tile's latitude band."""
    vertices = F.col("boundary")
    height = _SECTOR_TILE_DEGREES[0]

    def build_edge(vertex: Column, index: Column) -> Column:
        next_vertex = vertices[(index + 1) % F.size(vertices)]
        return F.struct(
            F.least(vertex, next_vertex).alias("south"),
            F.greatest(vertex, next_vertex).alias("north"),
        )

    def intersects_band(edge: Column) -> Column:
        return F.col("tile_row").between(
            _tile_row(edge["south"]["lat"], height),
            _tile_row(edge["north"]["lat"], height),
        )

    polygons = sectors.filter(
        F.forall(
            vertices, lambda vertex: is_number(vertex["lat"]) & is_number(vertex["lon"])
        )
    ).select(
        "sector_id",
        "floor_m",
        "ceiling_m",
        F.array_min(vertices["lat"]).alias("lamin"),
        F.array_max(vertices["lat"]).alias("lamax"),
        F.array_min(vertices["lon"]).alias("lomin"),
        F.array_max(vertices["lon"]).alias("lomax"),
        F.transform(vertices, build_edge).alias("edges"),
    )
    return _explode_to_tiles(polygons, *_SECTOR_TILE_DEGREES).withColumn(
        "edges", F.filter("edges", intersects_band)
    )
