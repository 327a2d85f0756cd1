"""Route and carrier metrics from stored flights: on-time performance, rankings and totals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import MINUTE, week_start
from skyledger.functions.values import carrier_code, has_route
from skyledger.runtime import broadcast_if_small

ROUTE_KEY = ["origin_airport", "dest_airport"]
ON_TIME_SECONDS = 15 * MINUTE


def with_route_delay(flights: DataFrame) -> DataFrame:
    """Filter to flights with a route and add ``delay``: seconds over the route's median time."""
    duration = F.col("arrival_ts") - F.col("departure_ts")
    route_flights = flights.filter(has_route())
    # The median keeps one counter per distinct duration, however many flights a route has.
    route_medians = route_flights.groupBy(*ROUTE_KEY).agg(
        F.median(duration).alias("usual_seconds")
    )
    with_median = route_flights.join(broadcast_if_small(route_medians), ROUTE_KEY)
    return with_median.withColumn("delay", duration - F.col("usual_seconds"))


def compute_airport_delays(
    flights: DataFrame, on_time_seconds: int = ON_TIME_SECONDS
) -> DataFrame:
    """Aggregate arrival delays per airport and day. Early flights count as zero delay."""
    delay_minutes = F.greatest("delay", F.lit(0)) / MINUTE
    return (
        with_route_delay(flights)
        .groupBy(F.col("dest_airport").alias("airport_icao"), "flight_date")
        .agg(
            F.count("*").alias("num_arrivals"),
            F.count_if(F.col("delay") > on_time_seconds).alias("delayed_arrivals"),
            F.avg(delay_minutes).alias("avg_delay_min"),
            F.max(delay_minutes).alias("max_delay_min"),
        )
    )


def rank_carriers_by_on_time_rate(
    flights: DataFrame, on_time_seconds: int = ON_TIME_SECONDS, min_flights: int = 3
) -> DataFrame:
    """Rank carriers by on-time rate within each week."""
    rank_window = Window.partitionBy("week_start").orderBy(F.desc("on_time_share"))
    return (
        _with_week_and_carrier(
            with_route_delay(flights).filter(F.isnotnull("callsign"))
        )
        .groupBy("week_start", "carrier_code")
        .agg(
            F.count("*").alias("num_flights"),
            F.count_if(F.col("delay") <= on_time_seconds).alias("on_time_flights"),
        )
        .filter(F.col("num_flights") >= min_flights)
        .withColumn("on_time_share", F.col("on_time_flights") / F.col("num_flights"))
        .withColumn("week_rank", F.rank().over(rank_window))
    )


def find_top_routes(flights: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each week's ``top_n`` routes by flight count, with each route's top carrier."""
    weekly_route_key = ["week_start", *ROUTE_KEY]
    route_flights = _with_week_and_carrier(flights.filter(has_route()))
    rank_window = Window.partitionBy("week_start").orderBy(
        F.desc("num_flights"), *ROUTE_KEY
    )
    top_routes = (
        route_flights.groupBy(*weekly_route_key)
        .agg(
            F.count("*").alias("num_flights"),
            F.count_distinct("icao24").alias("unique_aircraft"),
            F.avg("duration_min").alias("avg_duration"),
        )
        .withColumn("route_rank", F.row_number().over(rank_window))
        .filter(F.col("route_rank") <= top_n)
    )
    top_carrier = F.min_by("carrier_code", F.struct(-F.col("count"), "carrier_code"))
    top_carriers = (
        route_flights.filter(F.isnotnull("callsign"))
        .groupBy(*weekly_route_key, "carrier_code")
        .count()
        .groupBy(*weekly_route_key)
        .agg(top_carrier.alias("top_carrier"))
    )
    measures = ("num_flights", "unique_aircraft", "avg_duration", "top_carrier")
    ranked = top_routes.join(top_carriers, weekly_route_key, "left")
    return ranked.select("week_start", "route_rank", *ROUTE_KEY, *measures)


def build_traffic_cube(flights: DataFrame) -> DataFrame:
    """Aggregate flight totals by week, carrier and origin, including all subtotals.

    ``rolled_up`` is the grouping ID, a bitmask of the rolled-up dimensions: 4 for week, 2 for
    carrier and 1 for origin. Flights are pre-aggregated per aircraft before the cube expands each
    row into eight grouping sets.
    """
    dimensions = ("week_start", "carrier_code", "origin_airport")
    return (
        _with_week_and_carrier(flights)
        .groupBy(*dimensions, "icao24")
        .agg(F.count("*").alias("flights"), F.sum("traveled_distance").alias("km"))
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("flights").alias("num_flights"),
            F.count_distinct("icao24").alias("unique_aircraft"),
            F.sum("km").alias("total_km"),
        )
        .select("rolled_up", *dimensions, "num_flights", "unique_aircraft", "total_km")
    )


def _with_week_and_carrier(flights: DataFrame) -> DataFrame:
    return flights.withColumns(
        {"week_start": week_start("flight_date"), "carrier_code": carrier_code()}
    )
