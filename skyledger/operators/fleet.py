"""Interval analysis of each aircraft's stored flights: overlaps and fleet utilization."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import DAY, HOUR, period_index, periods_between, utc_date
from skyledger.functions.values import carrier_code
from skyledger.operators.crowds import salted_join


def find_overlapping_flights(flights: DataFrame) -> DataFrame:
    """Find pairs of an aircraft's flights that overlap, indicating stale ids or a shared address.

    Two flights overlap when the later one departs during the earlier one, endpoints included. Each
    departure therefore only needs joining to the aircraft's flights active in the same hour.
    """
    valid_flights = flights.filter(F.col("arrival_ts") >= F.col("departure_ts"))
    flight = F.struct("departure_ts", "flight_id", "arrival_ts")
    active_flights = valid_flights.select(
        "icao24",
        F.explode(periods_between("departure_ts", "arrival_ts", HOUR)).alias("hour"),
        flight.alias("earlier"),
    )
    departures = valid_flights.select(
        "icao24",
        period_index("departure_ts", HOUR).alias("hour"),
        flight.alias("later"),
    )
    earlier, later = F.col("earlier"), F.col("later")
    overlap = (
        F.least(earlier["arrival_ts"], later["arrival_ts"]) - later["departure_ts"]
    )
    same_departure = earlier["departure_ts"] == later["departure_ts"]
    return (
        salted_join(active_flights, departures, ["icao24", "hour"])
        .filter((earlier < later) & (overlap >= 0))
        .select(
            F.least(earlier["flight_id"], later["flight_id"]).alias("flight_id_a"),
            F.greatest(earlier["flight_id"], later["flight_id"]).alias("flight_id_b"),
            "icao24",
            overlap.alias("overlap_seconds"),
            (same_departure & (earlier["arrival_ts"] == later["arrival_ts"])).alias(
                "same_span"
            ),
        )
    )


def compute_fleet_utilization(flights: DataFrame) -> DataFrame:
    """Compute active aircraft and hours flown per carrier and day, counting overlaps once.

    Flights are split at midnight and reduced to the longest per start second, which bounds the
    window partition size even for a shared address. Each interval then contributes only the time
    not covered by earlier ones.
    """
    aircraft_day_key = ("carrier_code", "icao24", "day")
    day_start = F.col("day") * DAY
    preceding_window = (
        Window.partitionBy(*aircraft_day_key)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    effective_start = F.greatest("start", F.max("end").over(preceding_window))
    return (
        flights.filter(
            F.isnotnull("callsign") & (F.col("arrival_ts") > F.col("departure_ts"))
        )
        .withColumn("carrier_code", carrier_code())
        .withColumn(
            "day",
            F.explode(periods_between("departure_ts", F.col("arrival_ts") - 1, DAY)),
        )
        .groupBy(
            *aircraft_day_key, F.greatest("departure_ts", day_start).alias("start")
        )
        .agg(F.max(F.least("arrival_ts", day_start + DAY)).alias("end"))
        .withColumn("seconds", F.greatest(F.col("end") - effective_start, F.lit(0)))
        .groupBy("carrier_code", utc_date(day_start).alias("activity_date"))
        .agg(
            F.count_distinct("icao24").alias("fleet_size"),
            (F.sum("seconds") / HOUR).alias("busy_hours"),
        )
        .withColumn("hours_per_aircraft", F.col("busy_hours") / F.col("fleet_size"))
    )
