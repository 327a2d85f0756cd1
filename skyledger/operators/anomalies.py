"""The five anomaly rules. They read raw reports, so duplicate reports yield duplicate alerts.

Three rules look at a single report and need no shuffle. Two compare a report with the aircraft's
previous one and share a single sort of the reports.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import as_utc, utc_date
from skyledger.functions.values import is_airborne, is_number, nan_to_null
from skyledger.operators.cleaning import REPORT_KEY, get_sort_columns
from skyledger.operators.timeline import with_previous_in_order

# From least to most severe.
SEVERITIES = ("MEDIUM", "HIGH", "CRITICAL")

# Emergency transponder codes and their descriptions.
EMERGENCY_SQUAWKS = {
    "7500": "Hijack in progress",
    "7600": "Radio communication failure",
    "7700": "General emergency declared",
}

# Message templates for the alert detail column.
SQUAWK_DETAIL = "Squawk %s detected — %s"
ALTITUDE_DROP_DETAIL = "Rapid altitude drop detected — from %sm to %sm"
VERTICAL_RATE_DETAIL = "Extreme vertical rate detected — %sm/s"
TOO_FAST_DETAIL = "Unusual speed detected — velocity %s m/s exceeds maximum threshold"
TOO_SLOW_DETAIL = "Unusual speed detected — velocity %s m/s too low at %sm altitude"
SIGNAL_GAP_DETAIL = "Signal gap detected — %s since last contact"

# Columns copied from a report to its alerts, and the columns available to sequence rules.
ALERT_SUBJECT_COLUMNS = (
    "icao24",
    "callsign",
    "latitude",
    "longitude",
    "baro_altitude",
    "api_timestamp",
)
SEQUENCE_ORDER = get_sort_columns((*ALERT_SUBJECT_COLUMNS, "on_ground"))
SEQUENCE_INPUT_COLUMNS = (*REPORT_KEY, *SEQUENCE_ORDER)


@dataclass(frozen=True)
class AnomalyRule:
    """The trigger condition, severity and message for one anomaly type.

    ``previous`` names the values that the rule needs from the aircraft's preceding report.
    """

    anomaly_type: str
    fires: Column
    severity: Column
    detail: Column
    previous: Mapping[str, Column] = field(default_factory=dict)

    def alert(self) -> Column:
        """Return the alert as a struct, or null where the rule does not fire."""
        alert = F.struct(
            F.lit(self.anomaly_type).alias("anomaly_type"),
            self.severity.alias("anomaly_severity"),
            self.detail.alias("detail"),
        )
        return F.when(self.fires, alert)


def emergency_squawk_rule() -> AnomalyRule:
    """Flag emergency squawk codes. This is the only rule that also fires on the ground."""
    squawk = F.col("squawk")
    descriptions = F.create_map(
        *(F.lit(text) for pair in EMERGENCY_SQUAWKS.items() for text in pair)
    )
    return AnomalyRule(
        "EMERGENCY_SQUAWK",
        fires=squawk.isin(*EMERGENCY_SQUAWKS),
        severity=F.lit("CRITICAL"),
        detail=F.format_string(SQUAWK_DETAIL, squawk, descriptions[squawk]),
    )


def extreme_vertical_rate_rule(high: float = 25, critical: float = 40) -> AnomalyRule:
    """Flag aircraft climbing or descending faster than ``high`` m/s."""
    vertical_rate = F.col("vertical_rate")
    abs_rate = F.abs("vertical_rate")
    return AnomalyRule(
        "EXTREME_VERTICAL_RATE",
        fires=is_airborne()
        & is_number(vertical_rate)
        & ~vertical_rate.between(-high, high),
        severity=F.when(abs_rate > critical, "CRITICAL").otherwise("HIGH"),
        detail=F.format_string(VERTICAL_RATE_DETAIL, abs_rate),
    )


def unusual_speed_rule(
    max_speed: float = 350, min_speed: float = 50, high_altitude: float = 6000
) -> AnomalyRule:
    """Flag aircraft flying too fast, or too slow for their altitude. Both require an altitude."""
    speed = F.col("velocity")
    altitude = F.col("baro_altitude")
    too_fast = speed > max_speed
    too_slow = (speed < min_speed) & (altitude > high_altitude)
    return AnomalyRule(
        "UNUSUAL_SPEED",
        fires=is_airborne()
        & is_number(speed)
        & is_number(altitude)
        & (too_fast | too_slow),
        severity=F.lit("MEDIUM"),
        detail=F.when(too_fast, F.format_string(TOO_FAST_DETAIL, speed)).otherwise(
            F.format_string(TOO_SLOW_DETAIL, speed, altitude)
        ),
    )


def rapid_altitude_drop_rule(
    drop_m: float = 500, min_altitude: float = 1000
) -> AnomalyRule:
    """Flag a drop of over ``drop_m`` from the previous altitude reading, regardless of its age."""
    altitude = nan_to_null("baro_altitude")
    prev_altitude = F.col("prev_altitude")
    return AnomalyRule(
        "RAPID_ALTITUDE_DROP",
        fires=is_airborne()
        & (altitude > min_altitude)
        & (prev_altitude - altitude > drop_m),
        severity=F.lit("HIGH"),
        detail=F.format_string(ALTITUDE_DROP_DETAIL, prev_altitude, altitude),
        previous={"prev_altitude": altitude},
    )


def signal_gap_rule(min_gap: int = 300, max_gap: int = 3600) -> AnomalyRule:
    """Flag airborne reports after a gap strictly between ``min_gap`` and ``max_gap`` seconds."""
    gap = F.col("api_timestamp") - F.col("prev_api_timestamp")
    return AnomalyRule(
        "SIGNAL_GAP",
        fires=is_airborne() & (gap > min_gap) & (gap < max_gap),
        severity=F.lit("MEDIUM"),
        detail=F.format_string(SIGNAL_GAP_DETAIL, gap),
        previous={"prev_api_timestamp": F.col("api_timestamp")},
    )


def single_report_rules() -> list[AnomalyRule]:
    """Return the standard rules that evaluate each report independently."""
    return [emergency_squawk_rule(), extreme_vertical_rate_rule(), unusual_speed_rule()]


def sequence_rules() -> list[AnomalyRule]:
    """Return the standard rules that compare a report with the previous one."""
    return [rapid_altitude_drop_rule(), signal_gap_rule()]


def detect_anomalies(
    states: DataFrame, rules: Sequence[AnomalyRule] | None = None
) -> DataFrame:
    """Return one alert per report and matching rule, using all five standard rules by default."""
    rules = rules or (*single_report_rules(), *sequence_rules())
    alert_dfs = []
    if row_rules := [rule for rule in rules if not rule.previous]:
        alert_dfs.append(
            _build_alerts(states.filter(_any_rule_matches(row_rules)), row_rules)
        )
    if lag_rules := [rule for rule in rules if rule.previous]:
        alert_dfs.append(
            _build_alerts(_filter_sequence_matches(states, lag_rules), lag_rules)
        )
    return reduce(DataFrame.unionByName, alert_dfs)


def add_detection_time(
    alerts: DataFrame, detected_at: datetime | Column | None = None
) -> DataFrame:
    """Add the detection timestamp (now by default) and its UTC date."""
    timestamp = (
        detected_at if isinstance(detected_at, Column) else F.lit(as_utc(detected_at))
    )
    return alerts.withColumns(
        {
            "detected_at": timestamp,
            "detection_date": utc_date(F.unix_seconds(timestamp)),
        }
    )


def _any_rule_matches(rules: Sequence[AnomalyRule]) -> Column:
    return reduce(or_, (rule.fires for rule in rules))


def _filter_sequence_matches(
    states: DataFrame, rules: Sequence[AnomalyRule]
) -> DataFrame:
    """Return the reports that match any of ``rules``, with the lagged values the rules need."""
    return with_previous_in_order(
        states.filter(F.isnotnull("api_timestamp")).select(*SEQUENCE_INPUT_COLUMNS),
        ["icao24"],
        ["api_timestamp", *SEQUENCE_ORDER],
        {name: value for rule in rules for name, value in rule.previous.items()},
        keep=_any_rule_matches(rules),
    )


def _build_alerts(reports: DataFrame, rules: Sequence[AnomalyRule]) -> DataFrame:
    alert_columns = F.inline(F.array(*(rule.alert() for rule in rules)))
    return reports.select(*ALERT_SUBJECT_COLUMNS, alert_columns).filter(
        F.isnotnull("anomaly_type")
    )
