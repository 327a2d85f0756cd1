"""Dashboard data marts.

The marts are written in SQL because they are served as catalog views, which other sessions can
query and which always reflect the current tables. The functions apply the same SQL to a DataFrame.
"""

from pyspark.sql import DataFrame

# Both windows are row-based, not calendar-based, so dates without movements are skipped.
AIRPORT_DAILY_VIEW = """
SELECT flight_date, airport_icao, * EXCEPT (flight_date, airport_icao),
       avg(total_movements) OVER (
           PARTITION BY airport_icao ORDER BY flight_date ROWS 6 PRECEDING
       ) AS rolling_avg,
       total_movements - lag(total_movements) OVER (
           PARTITION BY airport_icao ORDER BY flight_date
       ) AS day_over_day_change
FROM {source}
"""

ANOMALY_SUMMARY_VIEW = """
SELECT detection_date, anomaly_type, anomaly_severity,
       count(*) AS occurrence_count,
       bool_or(anomaly_severity <=> 'CRITICAL') OVER (PARTITION BY detection_date) AS high_alert_day
FROM {source}
GROUP BY detection_date, anomaly_type, anomaly_severity
"""


def fct_airport_daily(airport_stats: DataFrame) -> DataFrame:
    """Add a seven-row rolling average of airport movements and the change from the previous row."""
    return airport_stats.sparkSession.sql(AIRPORT_DAILY_VIEW, source=airport_stats)


def fct_anomaly_summary(anomalies: DataFrame) -> DataFrame:
    """Count anomalies per detection date, type and severity, flagging dates with a critical one."""
    return anomalies.sparkSession.sql(ANOMALY_SUMMARY_VIEW, source=anomalies)
