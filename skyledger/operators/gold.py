"""Gold-layer aggregates: daily airport and carrier stats, and hourly grid cell congestion."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions.clock import utc_date
from skyledger.functions.geo import grid_cell
from skyledger.functions.values import carrier_code, is_airborne, nan_to_null

# Maps each daily airport average to its source column in the flights table.
_AIRPORT_MEANS = {
    "avg_duration": "duration_min",
    "avg_distance": "traveled_distance",
    "avg_cruise_altitude": "avg_altitude",
    "avg_cruise_speed": "avg_speed",
}


def explode_airport_movements(flights: DataFrame) -> DataFrame:
    """Explode each flight into a departure and an arrival row, skipping unknown airports.

    Adds ``airport_icao``, ``is_departure`` and ``movement_ts``.
    """

    def build_movement(
        airport_col: str, timestamp_col: str, is_departure: bool
    ) -> Column:
        return F.struct(
            F.col(airport_col).alias("airport_icao"),
            F.lit(is_departure).alias("is_departure"),
            F.col(timestamp_col).alias("movement_ts"),
        )

    movements = F.array(
        build_movement("origin_airport", "departure_ts", True),
        build_movement("dest_airport", "arrival_ts", False),
    )
    return flights.select("*", F.inline(movements)).filter(F.isnotnull("airport_icao"))


def daily_airport_stats(flights: DataFrame) -> DataFrame:
    """Compute movement counts, aircraft counts and flight averages per airport and departure date.

    Pre-aggregating by aircraft gives all three distinct counts from one scan, and avoids skew at
    hub airports. A direction without movements has a null aircraft count.
    """
    measures = {
        name: nan_to_null(source_col) for name, source_col in _AIRPORT_MEANS.items()
    }
    departures = F.col("departures")
    arrivals = F.col("arrivals")
    per_aircraft = (
        explode_airport_movements(flights)
        .groupBy(
            utc_date("departure_ts").alias("flight_date"), "airport_icao", "icao24"
        )
        .agg(
            F.count_if("is_departure").alias("departures"),
            F.count_if(~F.col("is_departure")).alias("arrivals"),
            *(F.sum(value).alias(f"{name}_sum") for name, value in measures.items()),
            *(
                F.count(value).alias(f"{name}_count")
                for name, value in measures.items()
            ),
        )
    )

    def count_aircraft(movements: Column) -> Column:
        return F.nullifzero(F.count(F.when(movements > 0, F.col("icao24"))))

    def compute_mean(name: str) -> Column:
        return F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(name)

    return (
        per_aircraft.groupBy("flight_date", "airport_icao")
        .agg(
            F.sum(departures).alias("num_departures"),
            F.sum(arrivals).alias("num_arrivals"),
            F.sum(departures + arrivals).alias("total_movements"),
            count_aircraft(departures).alias("departing_aircraft"),
            count_aircraft(arrivals).alias("arriving_aircraft"),
            F.count("icao24").alias("unique_aircraft"),
            *map(compute_mean, measures),
        )
        .select(*schemas.AIRPORT_DAY_SCHEMA.names)
    )


def compute_carrier_daily_stats(flights: DataFrame) -> DataFrame:
    """Compute flight counts and averages per departure date, carrier and registration country."""
    return (
        flights.filter(F.isnotnull("callsign"))
        .groupBy(
            utc_date("departure_ts").alias("flight_date"),
            carrier_code().alias("carrier_code"),
            "origin_country",
        )
        .agg(
            F.count("*").alias("num_flights"),
            _mean("duration_min").alias("avg_duration"),
            _mean("traveled_distance").alias("avg_distance"),
            _mean("avg_altitude").alias("avg_altitude"),
            _mean("avg_speed").alias("avg_speed"),
        )
    )


def score_carriers(carrier_stats: DataFrame, min_flights: int = 3) -> DataFrame:
    """Keep days with enough flights and score them as speed * distance / (duration * altitude)."""
    score = F.try_divide(
        F.col("avg_speed") * F.col("avg_distance"),
        F.col("avg_duration") * F.col("avg_altitude"),
    )
    eligible_stats = carrier_stats.filter(F.col("num_flights") >= min_flights)
    return eligible_stats.withColumn("efficiency_score", score)


def carrier_performance(flights: DataFrame, min_flights: int = 3) -> DataFrame:
    """Build the carrier performance table."""
    return score_carriers(compute_carrier_daily_stats(flights), min_flights)


def compute_grid_density(states: DataFrame, cell_degrees: float = 1.0) -> DataFrame:
    """Count airborne aircraft in raw reports per report date, ingest hour and grid cell.

    Reports without a timestamp or a position are counted under null keys.
    """
    return (
        states.filter(is_airborne())
        .groupBy(
            utc_date("api_timestamp").alias("hour_date"),
            "ingest_hour",
            *grid_cell(cell_degrees),
        )
        .agg(
            F.count_distinct("icao24").alias("aircraft_count"),
            _mean("baro_altitude").alias("avg_altitude"),
            _mean("velocity").alias("avg_speed"),
        )
    )


def classify_congestion(
    cells: DataFrame, high: int = 50, medium: int = 20
) -> DataFrame:
    """Add ``congestion_level`` based on each cell's aircraft count."""
    aircraft_count = F.col("aircraft_count")
    level = (
        F.when(aircraft_count > high, "HIGH")
        .when(aircraft_count > medium, "MEDIUM")
        .otherwise("LOW")
    )
    return cells.withColumn("congestion_level", level)


def airspace_congestion(states: DataFrame) -> DataFrame:
    """Build the airspace congestion table."""
    return classify_congestion(compute_grid_density(states))


def _mean(col_name: str) -> Column:
    return F.avg(nan_to_null(col_name))
