"""Cluster adjacent grid cells to find congested regions and unlisted airfields."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import HOUR, period_start
from skyledger.functions.geo import grid_cell
from skyledger.functions.values import is_airborne
from skyledger.operators.airspace import CELL_COLUMNS
from skyledger.operators.cleaning import clean_states, get_timestamped_reports
from skyledger.operators.graph import connected_components
from skyledger.operators.proximity import SiteIndex
from skyledger.operators.tracks import POSITION_COLUMNS
from skyledger.runtime import materialize


def label_regions(
    cells: DataFrame, cells_per_degree: int, by: Sequence[str] = ()
) -> DataFrame:
    """Label distinct cells with their connected component as ``region``.

    Cells are adjacent if they share an edge or a corner, and the grid wraps at the antimeridian.
    Cells with different values of ``by`` are never connected.
    """
    cells = materialize(cells.withColumn("node", F.monotonically_increasing_id()))
    lat = F.col("grid_lat")
    lon = F.col("grid_lon")
    antimeridian = 180 * cells_per_degree
    # Edges are undirected, so only the same grid column and the next one east need checking.
    neighbor_lons = F.array(
        lon, F.try_add(lon, F.lit(1)), F.when(lon == antimeridian - 1, -antimeridian)
    )
    neighbor_lats = F.array(*(F.try_add(lat, F.lit(offset)) for offset in (-1, 0, 1)))
    edges = (
        cells.select(*by, *CELL_COLUMNS, F.col("node").alias("source"))
        .withColumn("grid_lat", F.explode(neighbor_lats))
        .withColumn("grid_lon", F.explode(neighbor_lons))
        .join(
            cells.select(*by, *CELL_COLUMNS, F.col("node").alias("target")),
            [*by, *CELL_COLUMNS],
        )
    )
    return (
        connected_components(cells, edges)
        .withColumnRenamed("component", "region")
        .drop("node")
    )


def find_congestion_regions(
    states: DataFrame, aircraft_threshold: int = 20
) -> DataFrame:
    """Find hourly regions of adjacent one-degree cells above the airborne aircraft threshold."""
    by = ["hour_start"]
    cell_aircraft = materialize(
        get_timestamped_reports(states, *POSITION_COLUMNS, "on_ground")
        .filter(is_airborne())
        .select(
            period_start("api_timestamp", HOUR).alias("hour_start"),
            *grid_cell(),
            "icao24"
        )
        .distinct()
    )
    congested_cells = (
        cell_aircraft.groupBy(*by, *CELL_COLUMNS)
        .count()
        .filter(F.col("count") > aircraft_threshold)
    )
    regions = _summarize_regions(
        label_regions(congested_cells, 1, by),
        cell_aircraft,
        by,
        anchor_order=F.struct(*CELL_COLUMNS),
        measure=F.max("count").alias("peak_cell_aircraft"),
    )
    return regions.select(
        *by,
        "anchor_lat",
        "anchor_lon",
        "cell_count",
        "aircraft_count",
        "peak_cell_aircraft"
    )


def discover_airfields(
    states: DataFrame,
    airports: DataFrame,
    cells_per_degree: int = 64,
    min_reports: int = 10,
) -> DataFrame:
    """Find clusters of ground reports far from any listed airport, keyed by their busiest cell."""
    ground_reports = clean_states(
        states, ("icao24", *POSITION_COLUMNS, "on_ground")
    ).filter("on_ground")
    cell_aircraft = materialize(
        SiteIndex.of_airports(airports)
        .attach(ground_reports, *POSITION_COLUMNS, "airport_icao")
        .filter(F.isnull("airport_icao"))
        .groupBy(*grid_cell(1 / cells_per_degree), "icao24")
        .count()
    )
    occupied_cells = cell_aircraft.groupBy(*CELL_COLUMNS).agg(
        F.sum("count").alias("reports")
    )
    sites = _summarize_regions(
        label_regions(occupied_cells, cells_per_degree),
        cell_aircraft,
        [],
        anchor_order=F.struct(-F.col("reports"), *CELL_COLUMNS),
        measure=F.sum("reports").alias("report_count"),
    )
    return sites.filter(F.col("report_count") >= min_reports).select(
        "anchor_lat", "anchor_lon", "cell_count", "report_count", "aircraft_count"
    )


def _summarize_regions(
    cells: DataFrame,
    cell_aircraft: DataFrame,
    by: Sequence[str],
    anchor_order: Column,
    measure: Column,
) -> DataFrame:
    """Compute each region's anchor cell, cell count, distinct aircraft count and ``measure``.

    The anchor is the region's first cell in ``anchor_order``.
    """
    cells = materialize(cells)
    aircraft_counts = (
        cell_aircraft.join(
            cells.select(*by, *CELL_COLUMNS, "region"), [*by, *CELL_COLUMNS]
        )
        .groupBy("region")
        .agg(F.count_distinct("icao24").alias("aircraft_count"))
    )
    anchor = F.min(anchor_order)
    return (
        cells.groupBy(*by, "region")
        .agg(
            anchor["grid_lat"].alias("anchor_lat"),
            anchor["grid_lon"].alias("anchor_lon"),
            F.count("*").alias("cell_count"),
            measure,
        )
        .join(aircraft_counts, "region")
    )
