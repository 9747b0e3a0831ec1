"""Jobs that run the streams themselves and return their final state.

Each function takes (spark, data_dir). Topics, checkpoints and results go to a new folder under the
session's checkpoint folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.operators import messages as msg
from isotherm.operators import report, windows, yearly
from isotherm.operators.report import GLOBAL_KEY, HOT_DAYS_TOPIC, MAX_TOPIC, PEAK_AVERAGE_TOPIC, SUM_TOPIC, SUMMARY_TOPIC
from isotherm.plans.archive_jobs import OBSERVATION_ENRICH_PUBLISH_SQL
from isotherm.plans.reference_sql import MESSAGES_DECODED, READINGS_PARSED
from isotherm.plans.standing_jobs import HOT_DAY_COUNT_SQL, YEARLY_DISTINCT_SUMMARY_SQL, YEARLY_MAX_TEMPERATURE_SQL, YEARLY_TEMPERATURE_SUM_SQL
from isotherm.plans.window_jobs import ARRIVAL_WINDOWS, PEAK_FIVE_DAY_AVERAGE_ARRIVAL_ORDER_SQL, PEAK_FIVE_DAY_AVERAGE_SQL
from isotherm.session import scratch_path
from isotherm.sources import tables
from isotherm.streaming import alarms, partials, ranges, replay, standing, station_job
from isotherm.streaming.sources import OBSERVATION_TOPIC_SCHEMA, READING_TOPIC_SCHEMA, topic_folder_stream

ALL_THERE_IS = {"availableNow": True}


def _batch_results(messages: DataFrame) -> DataFrame:
    """The five standing results computed at once, laid out as the streams keep them."""
    readings = msg.with_temperature(messages, columns=["year", "temperature", "quality", "obs_date"])
    valid = msg.valid_rows(readings)
    dated = valid.where("obs_date is not null")
    found = [
        yearly.yearly_temperature_sum(readings).select(F.lit(SUM_TOPIC).alias("result"), F.col("year").alias("key"), F.col("sum_temperature").alias("number")),
        yearly.yearly_max_temperature(valid).select(F.lit(MAX_TOPIC).alias("result"), F.col("year").alias("key"), F.col("max_temperature").alias("number")),
        yearly.hot_day_count(dated).select(F.lit(HOT_DAYS_TOPIC).alias("result"), F.lit(GLOBAL_KEY).alias("key"), F.col("hot_days").alias("number"), "hot_dates"),
        yearly.yearly_distinct_summary(valid).select(F.lit(SUMMARY_TOPIC).alias("result"), F.col("year").alias("key"), "summary", "vals"),
        windows.peak_five_day_average_arrival_order(dated).select(
            F.lit(PEAK_AVERAGE_TOPIC).alias("result"), F.col("year").alias("key"), F.col("max_avg_temperature").alias("mean"))]
    rows = reduce(lambda one, more: one.unionByName(more, allowMissingColumns=True), found)
    return rows.select("result", "key", F.col("number").cast("long"), "mean", "summary", "vals", "hot_dates")


def _topic_stream(messages: DataFrame, topic: str, schema: str) -> DataFrame:
    """``messages`` as a topic that is read in several batches."""
    messages.repartition(2, "seq").write.parquet(topic)
    return topic_folder_stream(messages.sparkSession, topic, schema, max_files_per_trigger=1)


def continuous_results_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line per result and key of the standing job, which parses the topic once for all five results."""
    work_dir = scratch_path(spark, "standing-results")
    stream = _topic_stream(tables.observation_messages(spark, data_dir), f"{work_dir}/observation-topic", OBSERVATION_TOPIC_SCHEMA)
    ranges.start_standing_results(stream, work_dir, trigger=ALL_THERE_IS).awaitTermination()
    return report.result_lines(ranges.current_results(spark, work_dir))


def daily_mean_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean of valid readings per station, from the stream of observations."""
    work_dir = scratch_path(spark, "daily-means")
    stream = _topic_stream(tables.observation_messages(spark, data_dir), f"{work_dir}/observation-topic", OBSERVATION_TOPIC_SCHEMA)
    partials.start_daily_means(standing.decoded_stream(stream), f"{work_dir}/days", f"{work_dir}/checkpoint", ALL_THERE_IS).awaitTermination()
    return partials.daily_means_table(spark, f"{work_dir}/days")


def reading_window_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly statistics per station, from the stream of readings."""
    work_dir = scratch_path(spark, "reading-windows")
    stream = _topic_stream(tables.reading_messages(spark, data_dir), f"{work_dir}/reading-topic", READING_TOPIC_SCHEMA)
    partials.start_reading_window_stats(stream, f"{work_dir}/hours", f"{work_dir}/checkpoint", ALL_THERE_IS).awaitTermination()
    return partials.reading_window_stats_table(spark, f"{work_dir}/hours")


def standing_job_stream_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final state of the standing job run as a stream over the observation topic, stopped and resumed midway.

    The five results are compared with their batch computation; what differs is stored beside them, in
    ``differences``, and should be nothing.
    """
    work_dir, messages = scratch_path(spark, "standing-results"), tables.observation_messages(spark, data_dir)
    topic = f"{work_dir}/observation-topic"
    middle = F.lit(messages.agg(F.floor((F.min("seq") + F.max("seq")) / 2)).first()[0])
    for part in (F.col("seq") <= middle, F.col("seq") > middle):
        messages.where(part).repartition(2, "seq").write.mode("append").parquet(topic)
        stream = topic_folder_stream(spark, topic, OBSERVATION_TOPIC_SCHEMA, max_files_per_trigger=1)
        ranges.start_standing_results(stream, work_dir, trigger=ALL_THERE_IS).awaitTermination()
    results = ranges.current_results(spark, work_dir)
    ranges.differing_results(results, _batch_results(messages)).write.parquet(f"{work_dir}/differences")
    return results


def archive_replay_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standing results of the whole archive, sent through both topics as the live system would."""
    return replay.replay_archive(spark, tables.archive_lines(spark, data_dir), scratch_path(spark, "replay"))


def station_silence_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Times for which stations sent nothing for over six hours, watched on the stream of readings."""
    work_dir = scratch_path(spark, "silence-alarms")
    stream = _topic_stream(tables.reading_messages(spark, data_dir), f"{work_dir}/reading-topic", READING_TOPIC_SCHEMA)
    alarms.start_silence_alarms(stream, work_dir, ALL_THERE_IS).awaitTermination()
    return alarms.current_silences(spark, work_dir)


def station_extremes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum and maximum per station, from readings and station messages that arrive as two streams."""
    work_dir, topics = scratch_path(spark, "station-job"), {"readings": tables.reading_messages, "stations": tables.station_messages}
    streams = [_topic_stream(read(spark, data_dir), f"{work_dir}/{name}", READING_TOPIC_SCHEMA) for name, read in topics.items()]
    station_job.start_station_job(*streams, f"{work_dir}/job", ALL_THERE_IS).awaitTermination()
    return station_job.station_table(spark, f"{work_dir}/job")


def _results_sql(peaks: str) -> str:
    """All five results in one table, the last by the query ``peaks``."""
    return f"""SELECT '{SUM_TOPIC}' AS result, year AS key, sum_temperature AS number, NULL::DOUBLE AS mean,
  NULL::VARCHAR AS summary, NULL::INTEGER[] AS vals, NULL::DATE[] AS hot_dates FROM ({YEARLY_TEMPERATURE_SUM_SQL})
UNION ALL SELECT '{MAX_TOPIC}', year, max_temperature, NULL, NULL, NULL, NULL FROM ({YEARLY_MAX_TEMPERATURE_SQL})
UNION ALL SELECT '{HOT_DAYS_TOPIC}', '{GLOBAL_KEY}', hot_days, NULL, NULL, NULL, hot_dates FROM ({HOT_DAY_COUNT_SQL})
UNION ALL SELECT '{SUMMARY_TOPIC}', year, NULL, NULL, summary, vals, NULL FROM ({YEARLY_DISTINCT_SUMMARY_SQL})
UNION ALL SELECT '{PEAK_AVERAGE_TOPIC}', year, NULL, max_avg_temperature, NULL, NULL, NULL FROM ({peaks})"""


STANDING_JOB_STREAM_PARITY_SQL = _results_sql(PEAK_FIVE_DAY_AVERAGE_ARRIVAL_ORDER_SQL)

ARCHIVE_REPLAY_RESULTS_SQL = f"""WITH sent AS ({OBSERVATION_ENRICH_PUBLISH_SQL}),
observation_messages AS (SELECT row_number() OVER () AS seq, msg_key, msg_value, TIMESTAMP '2000-01-01' AS published_at FROM sent)
{_results_sql(PEAK_FIVE_DAY_AVERAGE_SQL)}"""

STATION_SILENCE_ALARMS_SQL = """WITH signs AS (SELECT DISTINCT msg_key AS station_id, published_at FROM reading_messages WHERE msg_key IS NOT NULL),
next AS (SELECT *, lead(published_at) OVER (PARTITION BY station_id ORDER BY published_at) AS cleared_at FROM signs)
SELECT station_id, published_at AS silent_since, published_at + INTERVAL 6 HOUR AS alarm_at, cleared_at FROM next
WHERE coalesce(cleared_at, (SELECT max(published_at) FROM reading_messages)) > published_at + INTERVAL 6 HOUR"""

STATION_EXTREMES_STREAM_SQL = f"""WITH {READINGS_PARSED}
SELECT a.station_id, json_extract_string(l.msg_value, '$.name') AS station_name,
  min(a.temperature) AS min_temperature, max(a.temperature) AS max_temperature
FROM asof_joined a LEFT JOIN latest l USING (station_id) GROUP BY a.station_id, l.msg_value"""

CONTINUOUS_RESULTS_FANOUT_SQL = f"""WITH {ARRIVAL_WINDOWS},
sums AS (SELECT year, CAST(sum(temperature) AS BIGINT) AS v FROM wt GROUP BY year),
maxs AS (SELECT year, max(temperature) AS v FROM vm GROUP BY year),
hot AS (SELECT count(DISTINCT obs_date) FILTER (WHERE temperature >= 82) AS v FROM vmd HAVING count(*) > 0),
dv AS (SELECT year, list(DISTINCT temperature ORDER BY temperature) AS vals FROM vm GROUP BY year),
dq AS (SELECT year, vals, len(vals) AS n FROM dv),
peaks AS (SELECT year, max(avg_temperature) AS v FROM counted GROUP BY year)
SELECT 'temperatures-aggregated' AS result, year AS key, 'Temperatures aggregated: ' || v AS line FROM sums
UNION ALL SELECT 'temperatures-max', year, 'Max Temperatures: ' || v FROM maxs
UNION ALL SELECT 'days-over-thirty', '1', 'Days where Temp is >30: ' || v FROM hot
UNION ALL SELECT 'summary-statistics', year, 'Median: ' || CAST(CAST((vals[(n + 1) // 2] + vals[n // 2 + 1]) / 2.0 AS DOUBLE) AS VARCHAR)
  || ', 25th Percentile: ' || vals[CAST(ceil(n * 0.25) AS INTEGER)] || ', 50th Percentile: ' || vals[CAST(ceil(n * 0.5) AS INTEGER)]
  || ', 75th Percentile: ' || vals[CAST(ceil(n * 0.75) AS INTEGER)] FROM dq
UNION ALL SELECT 'max-average-temp-over-5-days', year, 'Max-Average-over-5-days ' || CAST(v AS VARCHAR) FROM peaks"""

DAILY_MEAN_STREAM_SQL = f"""WITH {MESSAGES_DECODED}
SELECT station_id, obs_date, count(*)::BIGINT AS n, CAST(sum(temperature) AS DOUBLE) / count(*) AS mean_temperature
FROM vmd GROUP BY station_id, obs_date"""

READING_WINDOW_STATS_STREAM_SQL = f"""WITH {READINGS_PARSED}
SELECT station_id, time_bucket(INTERVAL 1 HOUR, ts) AS window_start, count(*)::BIGINT AS n,
  min(temperature) AS min_temperature, max(temperature) AS max_temperature, sum(temperature) / count(*) AS mean_temperature
FROM pr GROUP BY ALL"""
