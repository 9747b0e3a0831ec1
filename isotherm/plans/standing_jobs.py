"""Jobs over the observation topic: the standing yearly queries and their companions.

Each function takes (spark, data_dir) and returns the final state of the query as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isotherm.operators import messages as msg
from isotherm.operators import yearly
from isotherm.plans.reference_sql import MESSAGES_DECODED
from isotherm.sources import tables


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.observation_messages(spark, data_dir)


def observation_subscribe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed observation rows from the topic, JSON objects only."""
    return msg.observation_subscribe(_messages(spark, data_dir))


def observation_message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation messages whose value is not a JSON object, kept for follow-up."""
    return msg.quarantined_messages(_messages(spark, data_dir))


def yearly_temperature_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum per year of every message's temperature, invalid readings included."""
    return yearly.yearly_temperature_sum(msg.with_temperature(_messages(spark, data_dir), columns=["year", "temperature"]))


def yearly_max_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest valid temperature per year."""
    return yearly.yearly_max_temperature(msg.valid(_messages(spark, data_dir), dedupe=False))


def hot_day_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct dates over all stations and years with a valid reading of at least 82 tenths."""
    return yearly.hot_day_count(msg.valid(_messages(spark, data_dir), require_date=True, dedupe=False))


def yearly_distinct_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and quartiles of the distinct valid temperatures per year, with summary text."""
    return yearly.yearly_distinct_summary(msg.valid(_messages(spark, data_dir), dedupe=False))


def yearly_valid_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, sum and mean of valid temperatures per year."""
    return yearly.yearly_valid_mean(msg.valid(_messages(spark, data_dir), columns=["year", "temperature"]))


def yearly_ordinary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and nearest-rank quartiles of all valid temperatures per year."""
    return yearly.yearly_ordinary_quantiles(msg.valid(_messages(spark, data_dir), columns=["year", "temperature"]))


def days_above_thirty_celsius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, distinct dates with a valid reading of 301 tenths or more."""
    return yearly.yearly_hot_days(msg.valid(_messages(spark, data_dir), require_date=True, dedupe=False))


def approx_yearly_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles per year within a small rank error."""
    return yearly.approx_yearly_percentiles(msg.valid(_messages(spark, data_dir), columns=["year", "temperature"]))


# Reference SQL (DuckDB) for the jobs above.
OBSERVATION_SUBSCRIBE_SQL = f"""WITH {MESSAGES_DECODED}
SELECT seq, msg_key, station_id, json_year AS year, month, day, temperature, quality FROM decd WHERE is_object"""

OBSERVATION_MESSAGE_QUARANTINE_SQL = f"""WITH {MESSAGES_DECODED}
SELECT seq, msg_key, msg_value, published_at FROM decd WHERE NOT is_object"""

YEARLY_TEMPERATURE_SUM_SQL = f"""WITH {MESSAGES_DECODED}
SELECT year, CAST(sum(temperature) AS BIGINT) AS sum_temperature FROM wt GROUP BY year"""

YEARLY_MAX_TEMPERATURE_SQL = f"""WITH {MESSAGES_DECODED}
SELECT year, max(temperature) AS max_temperature FROM vm GROUP BY year"""

HOT_DAY_COUNT_SQL = f"""WITH {MESSAGES_DECODED},
d AS (SELECT DISTINCT obs_date FROM vmd WHERE temperature >= 82)
SELECT (SELECT count(*) FROM d)::BIGINT AS hot_days,
       coalesce((SELECT list(obs_date ORDER BY obs_date) FROM d), []::DATE[]) AS hot_dates
WHERE EXISTS (SELECT 1 FROM vmd)"""

YEARLY_DISTINCT_SUMMARY_SQL = f"""WITH {MESSAGES_DECODED},
s AS (SELECT year, list(DISTINCT temperature ORDER BY temperature) AS vals FROM vm GROUP BY year),
q AS (SELECT year, vals, len(vals) AS n FROM s),
r AS (SELECT year, vals,
        (vals[(n + 1) // 2] + vals[n // 2 + 1]) / 2.0 AS median,
        vals[CAST(ceil(n * 0.25) AS INTEGER)] AS p25, vals[CAST(ceil(n * 0.5) AS INTEGER)] AS p50,
        vals[CAST(ceil(n * 0.75) AS INTEGER)] AS p75 FROM q)
SELECT year, vals, CAST(median AS DOUBLE) AS median, p25, p50, p75,
  'Median: ' || CAST(CAST(median AS DOUBLE) AS VARCHAR) || ', 25th Percentile: ' || p25 ||
  ', 50th Percentile: ' || p50 || ', 75th Percentile: ' || p75 AS summary FROM r"""

YEARLY_VALID_MEAN_SQL = f"""WITH {MESSAGES_DECODED}
SELECT year, count(*)::BIGINT AS n, CAST(sum(temperature) AS BIGINT) AS sum_temperature,
  CAST(sum(temperature) AS DOUBLE) / count(*) AS mean_temperature FROM vm GROUP BY year"""

YEARLY_ORDINARY_QUANTILES_SQL = f"""WITH {MESSAGES_DECODED},
s AS (SELECT year, list(temperature ORDER BY temperature) AS vals FROM vm GROUP BY year),
q AS (SELECT year, vals, len(vals) AS n FROM s)
SELECT year, n::BIGINT AS n, CAST((vals[(n + 1) // 2] + vals[n // 2 + 1]) / 2.0 AS DOUBLE) AS median,
  vals[CAST(ceil(n * 0.25) AS INTEGER)] AS p25, vals[CAST(ceil(n * 0.5) AS INTEGER)] AS p50,
  vals[CAST(ceil(n * 0.75) AS INTEGER)] AS p75 FROM q"""

DAYS_ABOVE_THIRTY_CELSIUS_SQL = f"""WITH {MESSAGES_DECODED}
SELECT year, count(DISTINCT obs_date) FILTER (WHERE temperature >= 301)::BIGINT AS hot_days
FROM vmd GROUP BY year"""
