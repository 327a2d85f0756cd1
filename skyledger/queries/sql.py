"""Builders for DuckDB SQL fragments shared by the reference queries."""


def nan_to_null(column: str) -> str:
    """Return SQL that replaces NaN with NULL in a double column."""
    return f"if(isnan({column}), NULL, {column})"


def km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Return SQL for the great-circle (haversine) distance in km between two positions."""
    return (
        f"CASE WHEN NOT isnan({lat1} + {lon1} + {lat2} + {lon2})"
        f" THEN 2 * 6371 * asin(least(1, sqrt(pow(sin(radians({lat2} - {lat1}) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2}))"
        f" * pow(sin(radians({lon2} - {lon1}) / 2), 2)))) END"
    )


def nearest_airport(lat: str, lon: str) -> str:
    """Return SQL for the ICAO code of the nearest airport within 50 km, by brute-force search."""
    distance = km(lat, lon, "site.latitude", "site.longitude")
    return (
        f"(SELECT site.airport_icao FROM airports site WHERE {distance} <= 50"
        f" ORDER BY {distance}, site.list_position LIMIT 1)"
    )


def utc_timestamp(epoch_seconds: str) -> str:
    """Return SQL that converts epoch seconds to a UTC timestamp."""
    return f"make_timestamp(({epoch_seconds})::BIGINT * 1000000)"


def utc_date(epoch_seconds: str) -> str:
    """Return SQL that converts epoch seconds to a UTC date."""
    return f"{utc_timestamp(epoch_seconds)}::DATE"


def hour_start(epoch_seconds: str) -> str:
    """Return SQL that converts epoch seconds to a UTC timestamp truncated to the hour."""
    return f"date_trunc('hour', {utc_timestamp(epoch_seconds)})"


def over(statement: str, **table_overrides: str) -> str:
    """Wrap ``statement`` in CTEs that shadow the named tables with the given subqueries."""
    source_ctes = ", ".join(
        f"{name}_rows AS ({query})" for name, query in table_overrides.items()
    )
    alias_ctes = ", ".join(f"{name} AS (FROM {name}_rows)" for name in table_overrides)
    return f"WITH {source_ctes} SELECT * FROM (WITH {alias_ctes} SELECT * FROM ({statement}))"
