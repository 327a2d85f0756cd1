"""Parse raw feed responses into typed position reports.

A response is ``{"time": ..., "states": [[...], ...]}``, where each inner array holds the columns
of ``schemas.FEED_STATE_SCHEMA`` by position. All transformations support both batch and streaming
DataFrames and never raise on malformed payloads.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from skyledger import schemas
from skyledger.functions.clock import format_instant, parse_instant, utc_date, utc_hour
from skyledger.operators.cleaning import GLOBAL_BBOX, Box

REPORT_COLUMNS = (*schemas.FEED_STATE_SCHEMA.names, "api_timestamp", "ingested_at")
QUARANTINED_OUTCOMES = ("MALFORMED", "SKIPPED_STATES")

_TRIM_PATTERN = r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"
# Matches Java literals such as "350f", "12d" and "0x1p3", which a plain cast would accept.
_JAVA_LITERAL_PATTERN = r"[xXdD]|[fF](?<![nN].)"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def explode_entries(snapshots: DataFrame) -> DataFrame:
    """Explode the states array into one row per entry, keeping one row if a response has none.

    Each row has the entry's ``items`` as strings, its ``state_position`` and ``is_complete`` flag,
    and the snapshot's ID, timestamps and ``is_malformed`` flag.
    """
    parsed_df = _parse_payloads(snapshots).select(
        "snapshot_id",
        _get_body_field_text("time").try_cast("bigint").alias("api_timestamp"),
        format_instant("fetched_at").alias("ingested_at"),
        _is_malformed().alias("is_malformed"),
        "entries",
    )
    entries = F.posexplode_outer("entries").alias("state_position", "items")
    exploded_df = parsed_df.select("*", entries).drop("entries")
    return exploded_df.withColumn("is_complete", _is_complete(F.col("items")))


def explode_states(snapshots: DataFrame) -> DataFrame:
    """Return one row per complete state, with its raw ``items``, index and snapshot timestamps."""
    return (
        explode_entries(snapshots)
        .filter("is_complete")
        .drop("is_complete", "is_malformed")
    )


def normalize_states(exploded_df: DataFrame) -> DataFrame:
    """Replace ``items`` with typed columns. Values that cannot be cast become null."""
    typed_columns = {
        name: _get_state_field(F.col("items"), name)
        for name in schemas.FEED_STATE_SCHEMA.names
    }
    return exploded_df.withColumns(typed_columns).drop("items")


def parse_snapshots(snapshots: DataFrame) -> DataFrame:
    """Parse responses into position reports, dropping invalid payloads and incomplete states."""
    return normalize_states(explode_states(snapshots)).select(*REPORT_COLUMNS)


def add_ingest_partitions(reports: DataFrame) -> DataFrame:
    """Add the bronze partition columns: the UTC date and hour of ``ingested_at``."""
    seconds = F.unix_seconds(parse_instant("ingested_at"))
    return reports.withColumns(
        {"ingest_date": utc_date(seconds), "ingest_hour": utc_hour(seconds)}
    )


def classify_snapshots(snapshots: DataFrame, box: Box = GLOBAL_BBOX) -> DataFrame:
    """Add each response's ``outcome`` and its counts of kept and skipped states.

    ``states_outside`` counts the kept states that fall outside ``box``.
    """

    def is_outside_bbox(items: Column) -> Column:
        return _is_complete(items) & ~box.holds(
            _get_state_field(items, "latitude"), _get_state_field(items, "longitude")
        )

    complete_count = F.array_size(F.filter("entries", _is_complete))
    counts = {
        "states_kept": complete_count,
        "states_skipped": F.array_size("entries") - complete_count,
        "states_outside": F.array_size(F.filter("entries", is_outside_bbox)),
    }
    outcome = (
        F.when(~_has_payload(), "NO_PAYLOAD")
        .when(_is_malformed(), "MALFORMED")
        .when(F.col("states_skipped") > 0, "SKIPPED_STATES")
        .when(F.col("states_kept") > 0, "OK")
        .otherwise("NO_STATES")
    )
    return (
        _parse_payloads(snapshots)
        .withColumns(
            {name: F.zeroifnull(count).cast("long") for name, count in counts.items()}
        )
        .select(*snapshots.columns, outcome.alias("outcome"), *counts)
    )


def is_quarantined() -> Column:
    """Return whether a classified response is malformed or has skipped states."""
    return F.col("outcome").isin(*QUARANTINED_OUTCOMES)


def build_ledger_entries(snapshots: DataFrame, box: Box = GLOBAL_BBOX) -> DataFrame:
    """Classify responses, retaining the payload only for quarantined ones."""
    payload = F.when(is_quarantined(), F.col("payload"))
    return classify_snapshots(snapshots, box).withColumn("payload", payload)


def _parse_payloads(snapshots: DataFrame) -> DataFrame:
    """Add the parsed ``body`` and its ``entries``. Non-array entries become null.

    The fast variant parser rejects objects with duplicate keys or larger than 128 MiB. These are
    kept as ``text`` and fall back to the slower ``from_json``, one nesting level at a time.
    """
    # The parsers ignore trailing content after a complete value, so append a sentinel to detect it.
    sentinel = F.xxhash64("payload").cast("string")
    wrapped = F.concat(F.lit("["), "payload", F.lit(","), sentinel, F.lit("]"))

    def unwrap_payload(name: str) -> Column:
        is_fully_parsed = (F.array_size(name) == 2) & (
            F.get(name, 1).try_cast("string") == sentinel
        )
        return F.when(is_fully_parsed, F.get(name, 0))

    fallback_states = F.from_json("text", "states array<string>")["states"]
    entries = F.coalesce(
        _get_body_field("states", "array<array<string>>"),
        F.transform(fallback_states, _parse_string_array),
    )
    return (
        snapshots.withColumn("values", _parse_variant_array(wrapped))
        .withColumn("texts", F.when(F.isnull("values"), _parse_string_array(wrapped)))
        .withColumns(
            {"body": unwrap_payload("values"), "text": unwrap_payload("texts")}
        )
        .withColumn("text", F.when(F.col("text").startswith("{"), F.col("text")))
        .withColumn("entries", entries)
    )


def _parse_variant_array(json_list: Column) -> Column:
    return F.try_variant_get(F.try_parse_json(json_list), "$", "array<variant>")


def _parse_string_array(json_list: Column) -> Column:
    return F.from_json(json_list, "array<string>", _STRICT_JSON_OPTIONS)


def _get_body_field(name: str, data_type: str) -> Column:
    return F.try_variant_get("body", f"$.{name}", data_type)


def _get_body_field_text(name: str) -> Column:
    return F.coalesce(
        _get_body_field(name, "string"), F.from_json("text", f"{name} string")[name]
    )


def _has_payload() -> Column:
    return F.isnotnull("payload") & (F.col("payload") != "")


def _is_malformed() -> Column:
    body_fields = F.try_variant_get("body", "$", "map<string,variant>")
    is_non_object = body_fields.isNull() & F.isnull("text")
    is_invalid = is_non_object | _get_body_field_text("states").isNotNull()
    return F.isnull("entries") & _has_payload() & is_invalid


def _is_complete(entry: Column) -> Column:
    return entry.isNotNull() & (F.array_size(entry) >= len(schemas.FEED_STATE_SCHEMA))


def _get_state_field(items: Column, name: str) -> Column:
    return _cast_item(
        F.get(items, schemas.FEED_STATE_SCHEMA.names.index(name)),
        schemas.FEED_STATE_SCHEMA[name],
    )


def _cast_item(item: Column, field: StructField) -> Column:
    if field.name == "callsign":
        return F.when(item != "", F.regexp_replace(item, _TRIM_PATTERN, ""))
    if field.name == "sensors":
        sensor_id = item.try_cast("int")
        sensor_ids = F.try_variant_get(F.try_parse_json(item), "$", "array<int>")
        return F.when(item.startswith("["), sensor_ids).when(
            sensor_id.isNotNull(), F.array(sensor_id)
        )
    if field.dataType == schemas.BOOLEAN:
        return F.when(item.isin("true", "false"), item == "true")
    if field.dataType == schemas.DOUBLE:
        return F.when(~item.rlike(_JAVA_LITERAL_PATTERN), item.try_cast("double"))
    return item.try_cast(field.dataType)
