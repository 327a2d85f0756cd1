"""Destination prediction for departing flights.

The model is a weighted mixture of destination frequencies. Historical flights vote for their
destination in every context they share with the departure. A specific context, such as the same
callsign and origin, outweighs a general one. Each context's votes are stored in a map column, so
joins do not fan out with the number of destinations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.values import carrier_code
from skyledger.runtime import broadcast_if_small, materialize

# Grouping keys and weight for each context. The context with no keys covers all flights.
_SPECIFIC_CONTEXTS = {
    "by_callsign": (("callsign", "origin_airport"), 20.0),
    "by_aircraft_here": (("icao24", "origin_airport"), 1.0),
    "by_aircraft": (("icao24",), 0.3),
    "by_carrier": (("carrier_code", "origin_airport"), 1.0),
}
_CONTEXTS = _SPECIFIC_CONTEXTS | {
    "by_origin": (("origin_airport",), 1.0),
    "overall": ((), 0.01),
}


def predict_destinations(
    training: DataFrame, departures: DataFrame, top: int = 3
) -> DataFrame:
    """Return the ``top`` most likely ``predicted_airports`` per ``flight_id``, in rank order.

    Only a departure's aircraft, callsign and origin are used as features. The result is empty if
    there is no training data.
    """
    # Specific-context votes only increase scores, so an airport without any can qualify only as a
    # top destination for the origin or overall. The overall list may include the origin itself.
    overall = _count_destination_votes(training, "overall").filter(
        F.size("overall") > 0
    )
    sort_keys = F.transform(
        F.map_entries("overall"),
        lambda entry: F.struct(-entry.value, entry.key.alias("airport")),
    )
    top_overall = F.slice(F.sort_array(sort_keys), 1, top + 1)["airport"]
    overall = F.broadcast(materialize(overall.withColumn("favourites", top_overall)))
    top_by_origin = _top_candidates(
        F.map_keys("by_origin"), F.array("by_origin", "overall"), top
    )["airport"]
    by_origin = (
        _count_destination_votes(training, "by_origin")
        .crossJoin(overall)
        .select("origin_airport", "by_origin", top_by_origin.alias("local_favourites"))
    )

    candidate_lists = F.concat(
        F.transform("narrow", F.map_keys), F.array("local_favourites", "favourites")
    )
    candidates = F.array_distinct(F.flatten(F.array_compact(candidate_lists)))
    general_votes = F.flatten(
        F.array_repeat(F.array("by_origin", "overall"), F.col("copies"))
    )
    top_candidates = _top_candidates(candidates, F.concat("narrow", general_votes), top)
    ranking = F.sort_array(F.flatten(F.collect_list("likeliest")))["airport"]
    return (
        _join_specific_votes(training, departures)
        .join(
            broadcast_if_small(by_origin, F.size("by_origin")), "origin_airport", "left"
        )
        .crossJoin(overall)
        .select("flight_id", top_candidates.alias("likeliest"))
        .groupBy("flight_id")
        .agg(F.slice(ranking, 1, top).alias("predicted_airports"))
    )


def _count_destination_votes(training: DataFrame, context: str) -> DataFrame:
    """Build a destination-to-vote map per non-empty context key, in a column named ``context``."""
    keys, weight = _CONTEXTS[context]
    flights = training.withColumn("carrier_code", carrier_code())
    for key in keys:
        flights = flights.filter(F.col(key) != "")
    entry = F.when(F.isnotnull("dest_airport"), F.struct("dest_airport", "count"))
    counts = F.map_from_entries(F.collect_list(entry))
    votes = F.transform_values(
        "counts", lambda _, count: weight * count / (F.col("flights") + 1)
    )
    return (
        flights.groupBy(*keys, "dest_airport")
        .count()
        .groupBy(*keys)
        .agg(counts.alias("counts"), F.sum("count").alias("flights"))
        .select(*keys, votes.alias(context))
    )


def _join_specific_votes(training: DataFrame, departures: DataFrame) -> DataFrame:
    """Return specific-context votes (``narrow``) and row count (``copies``) per flight and origin."""
    df = departures.select("flight_id", "icao24", "callsign", "origin_airport")
    df = df.withColumn("carrier_code", carrier_code())
    for context, (join_keys, _) in _SPECIFIC_CONTEXTS.items():
        context_votes = broadcast_if_small(
            _count_destination_votes(training, context), F.size(context)
        )
        df = df.join(context_votes, list(join_keys), "left")
    vote_maps = F.flatten(F.collect_list(F.array(*_SPECIFIC_CONTEXTS)))
    return df.groupBy("flight_id", "origin_airport").agg(
        vote_maps.alias("narrow"), F.count("*").cast("int").alias("copies")
    )


def _top_candidates(candidates: Column, vote_maps: Column, top: int) -> Column:
    """Return the ``top`` candidates by total votes, as sort-key structs ending in ``airport``."""

    def build_sort_key(airport: Column) -> Column:
        def add_votes(acc: Column, vote_map: Column) -> Column:
            return acc + F.coalesce(F.try_element_at(vote_map, airport), F.lit(0.0))

        # Rank the origin last, since a flight between two airports cannot end there.
        return F.struct(
            (airport == F.col("origin_airport")).alias("is_origin"),
            (-F.aggregate(vote_maps, F.lit(0.0), add_votes)).alias("doubt"),
            airport.alias("airport"),
        )

    return F.slice(F.sort_array(F.transform(candidates, build_sort_key)), 1, top)
