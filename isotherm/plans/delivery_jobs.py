"""Jobs that compare and merge archive deliveries, and check the topic against the archive.

Each function takes (spark, data_dir) and returns the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isotherm.operators import deliveries
from isotherm.plans.reference_sql import ARCHIVE_PARSED, MESSAGES_DECODED
from isotherm.session import scratch_path
from isotherm.sources import tables
from isotherm.streaming import ingest


def archive_delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station minutes for which deliveries of the same archive differ."""
    return deliveries.delivery_diff(tables.delivery_lines(spark, data_dir))


def archive_delivery_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current reading per station and minute over all deliveries."""
    return deliveries.current_reports(deliveries.delivered_reports(tables.delivery_lines(spark, data_dir)))


def archive_topic_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and year, whether the observation topic carries what the archive holds."""
    return deliveries.topic_reconciliation(tables.archive_lines(spark, data_dir), tables.observation_messages(spark, data_dir))


def archive_tail_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines sent while archives grow, shrink or are replaced from delivery to delivery."""
    work_dir = scratch_path(spark, "tail-ingest")
    return ingest.follow_archives(spark, tables.delivery_lines(spark, data_dir), f"{work_dir}/topic", f"{work_dir}/progress")


def delivery_corrected_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly results as they stand after every delivery, corrections included."""
    return deliveries.corrected_results(tables.delivery_lines(spark, data_dir))


# Reference SQL (DuckDB) for the jobs above.

_DELIVERY_PARSED = ARCHIVE_PARSED.replace("archive_lines", "delivery_lines")

ARCHIVE_DELIVERY_DIFF_SQL = f"""WITH {_DELIVERY_PARSED},
parts AS (SELECT *, substr(file, 1, strpos(file, '/') - 1) AS delivery, substr(file, strpos(file, '/') + 1) AS archive
          FROM parsed WHERE contains(file, '/')),
held AS (SELECT archive, count(DISTINCT delivery) AS n FROM parts GROUP BY archive),
readings AS (SELECT archive, delivery, station_id, substr(line, 16, 12) AS obs_stamp,
               arg_max(temperature, line_no) AS temperature, arg_max(quality, line_no) AS quality
             FROM parts WHERE reason IS NULL GROUP BY ALL)
SELECT archive, station_id, obs_stamp, list(delivery ORDER BY delivery) AS deliveries,
  list(temperature ORDER BY delivery) AS temperatures, list(quality ORDER BY delivery) AS qualities,
  CAST(any_value(n) - count(*) AS INTEGER) AS lacking,
  max(temperature) FILTER (temperature <> 9999) - min(temperature) FILTER (temperature <> 9999) AS spread
FROM readings JOIN held USING (archive) WHERE n > 1 GROUP BY archive, station_id, obs_stamp
HAVING any_value(n) > count(*) OR count(DISTINCT temperature || '/' || quality) > 1"""

ARCHIVE_DELIVERY_MERGE_SQL = f"""WITH {_DELIVERY_PARSED},
ranked AS (SELECT *, substr(line, 16, 12) AS obs_stamp,
             row_number() OVER (PARTITION BY station_id, substr(line, 16, 12) ORDER BY file DESC, line_no DESC) AS place,
             count(*) OVER (PARTITION BY station_id, substr(line, 16, 12)) - 1 AS replaced
           FROM wf)
SELECT station_id, obs_stamp, temperature, quality, file, line_no, replaced FROM ranked WHERE place = 1"""

ARCHIVE_TOPIC_RECONCILIATION_SQL = f"""WITH {ARCHIVE_PARSED}, {MESSAGES_DECODED},
sides AS (SELECT station_id, year, month, day, temperature, quality, 1 AS a, 0 AS m FROM wf
          UNION ALL SELECT station_id, json_year, month, day, temperature, quality, 0, 1 FROM wt),
seen AS (SELECT station_id, year, month, day, temperature, quality, sum(a) AS a, sum(m) AS m FROM sides GROUP BY ALL)
SELECT station_id, year, CAST(sum(a) AS BIGINT) AS archived, CAST(sum(m) AS BIGINT) AS messages,
  CAST(sum(least(a, m)) AS BIGINT) AS matched, CAST(sum(a - least(a, m)) AS BIGINT) AS lost,
  CAST(sum(m - least(a, m)) AS BIGINT) AS surplus
FROM seen GROUP BY station_id, year"""

ARCHIVE_TAIL_INGEST_SQL = """WITH rows AS (SELECT DISTINCT split_part(file, '/', 1) AS delivery, substr(file, strpos(file, '/') + 1) AS archive, line_no, line
  FROM delivery_lines WHERE contains(file, '/')),
states AS (SELECT archive, delivery, max(line_no) + 1 AS n FROM rows GROUP BY ALL),
starts AS (SELECT archive, delivery, coalesce(lag(n) OVER (PARTITION BY archive ORDER BY delivery), 0) AS start FROM states)
SELECT archive, delivery, line_no, line FROM rows JOIN starts USING (archive, delivery) WHERE line_no >= start"""

DELIVERY_CORRECTED_RESULTS_SQL = f"""WITH {_DELIVERY_PARSED},
names AS (SELECT DISTINCT split_part(file, '/', 1) AS delivery FROM delivery_lines),
reports AS (SELECT *, split_part(file, '/', 1) AS sent_in, substr(line, 16, 12) AS obs_stamp FROM wf),
held AS (SELECT n.delivery, r.*, substr(obs_stamp, 1, 4) AS of_year,
           temperature <> 9999 AND quality IN ('0', '1', '4', '5', '9') AS is_valid
         FROM names n JOIN reports r ON r.sent_in <= n.delivery
         QUALIFY row_number() OVER (PARTITION BY n.delivery, station_id, obs_stamp ORDER BY sent_in DESC, file DESC, line_no DESC) = 1),
g AS (SELECT delivery, of_year AS year, count(*) AS readings, CAST(sum(temperature) AS BIGINT) AS sum_temperature,
        count(DISTINCT obs_date) FILTER (is_valid AND temperature >= 82) AS hot_days,
        coalesce(list(DISTINCT temperature ORDER BY temperature) FILTER (is_valid), []) AS v
      FROM held GROUP BY ALL)
SELECT delivery, year, readings, sum_temperature, v[len(v)] AS max_temperature, hot_days,
  CAST((v[(len(v) + 1) // 2] + v[len(v) // 2 + 1]) / 2.0 AS DOUBLE) AS median, v[CAST(ceil(len(v) * 0.25) AS INTEGER)] AS p25,
  v[CAST(ceil(len(v) * 0.5) AS INTEGER)] AS p50, v[CAST(ceil(len(v) * 0.75) AS INTEGER)] AS p75 FROM g"""
