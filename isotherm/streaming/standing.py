"""The standing job as Structured Streaming queries.

``land_observations`` parses the observation topic once into a typed table partitioned by
year; each result is then its own checkpointed query over that landed table, so a restart of
one result never replays another. Aggregates run in ``update`` mode into an ``UpdateLog``
(idempotent per batch id) and can also publish their updates to a result topic.

The five-day window result is two queries: windows close in ``append`` mode once the
watermark (with zero delay, on valid readings only) passes their end, and a second query
takes the running maximum of the closed windows per year. Spark does not allow a window
aggregate followed by another aggregate in one query, and this split is what the
closed-window semantics need anyway.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from isotherm.functions.archive import utc_date
from isotherm.functions.formatting import summary_text
from isotherm.functions.messages import is_valid_message, midnight_utc
from isotherm.operators import messages as msg
from isotherm.operators.yearly import HOT_THRESHOLD
from isotherm.streaming.sinks import UpdateLog, publish_batch, publish_batch_to_kafka
from isotherm.streaming.sources import OBSERVATION_TOPIC_SCHEMA, topic_folder_stream

LANDED_SCHEMA = ("seq long, msg_key string, published_at timestamp, is_object boolean, station_id string, "
                 "json_year string, month string, day string, temperature int, quality string, obs_date date, "
                 "year string")


def decoded_stream(messages: DataFrame) -> DataFrame:
    """Observation messages without landed copies, decoded; ``year`` = message key.

    A message is known by its partition and its number there, however late it lands. The state
    holds these two numbers of every message; keep it in RocksDB on long-lived topics.
    """
    unique = messages.dropDuplicates(["topic_partition", "seq"])
    return msg.decode(unique, dedupe=False).withColumn("year", F.col("msg_key"))


def land_observations(messages: DataFrame, table_path: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Parse the topic once into a typed table partitioned by year (the input of every result)."""
    writer = (decoded_stream(messages).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).partitionBy("year"))
    return with_trigger(writer, trigger).start(table_path)


def landed_stream(spark: SparkSession, table_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return topic_folder_stream(spark, table_path, LANDED_SCHEMA, max_files_per_trigger)


def temperature_rows(obs: DataFrame) -> DataFrame:
    """Landed observations that are JSON objects with an integer temperature."""
    return obs.where(F.col("is_object") & F.col("temperature").isNotNull())


def valid_rows(obs: DataFrame) -> DataFrame:
    """Landed observations that are valid readings."""
    return temperature_rows(obs).where(is_valid_message(F.col("temperature"), F.col("quality")))


def yearly_sum_updates(obs: DataFrame) -> DataFrame:
    return temperature_rows(obs).groupBy("year").agg(
        F.sum(F.col("temperature").cast("long")).alias("sum_temperature"))


def yearly_max_updates(obs: DataFrame) -> DataFrame:
    return valid_rows(obs).groupBy("year").agg(F.max("temperature").alias("max_temperature"))


def hot_day_updates(obs: DataFrame, threshold: int = HOT_THRESHOLD) -> DataFrame:
    """Global hot-date set under key 1; its size is bounded by the calendar."""
    hot = F.when(F.col("temperature") >= threshold, F.col("obs_date"))
    return (valid_rows(obs).where(F.col("obs_date").isNotNull()).groupBy(F.lit("1").alias("key"))
            .agg(F.collect_set(hot).alias("_dates"))
            .select("key", F.size("_dates").cast("long").alias("hot_days"), F.sort_array("_dates").alias("hot_dates")))


def distinct_summary_updates(obs: DataFrame) -> DataFrame:
    """Per year, the distinct valid values (bounded by the value domain) and their summary."""
    agg = valid_rows(obs).groupBy("year").agg(F.sort_array(F.collect_set("temperature")).alias("vals"))
    n = F.size("vals")

    def at(pos):
        return F.element_at("vals", pos.cast("int"))

    median = (at(F.floor((n + 1) / 2)).cast("double") + at(F.floor(n / 2) + 1)) / F.lit(2.0)
    p25, p50, p75 = (at(F.ceil(n * F.lit(p))) for p in (0.25, 0.5, 0.75))
    return agg.select("year", "vals", median.alias("median"), p25.alias("p25"), p50.alias("p50"), p75.alias("p75"),
                      summary_text(median, p25, p50, p75).alias("summary"))


def closed_window_stream(obs: DataFrame, size: str = "5 days", advance: str = "1 day") -> DataFrame:
    """Per year and five-day window, the mean of the readings that arrived before it closed.

    Invalid readings are filtered before the watermark, so they never move stream time.
    """
    valid = valid_rows(obs).where(F.col("obs_date").isNotNull()).withColumn("event_time", midnight_utc(F.col("obs_date")))
    return (valid.withWatermark("event_time", "0 seconds")
            .groupBy("year", F.window("event_time", size, advance).alias("window"))
            .agg(F.sum(F.col("temperature").cast("long")).alias("total"), F.count(F.lit(1)).alias("n"))
            .select("year", utc_date(F.col("window.start")).alias("window_start"),
                    utc_date(F.col("window.end")).alias("window_end"), "total", "n",
                    (F.col("total") / F.col("n")).alias("avg_temperature")))


def peak_of_closed_windows(windows: DataFrame) -> DataFrame:
    return windows.groupBy("year").agg(F.max("avg_temperature").alias("max_avg_temperature"))


@dataclass
class StandingResult:
    """One standing result: its update query, keys, and (optionally) its result topic."""
    name: str
    keys: list[str]
    values: list[str]


STANDING_RESULTS = {
    "temperatures-aggregated": StandingResult("temperatures-aggregated", ["year"], ["sum_temperature"]),
    "temperatures-max": StandingResult("temperatures-max", ["year"], ["max_temperature"]),
    "days-over-thirty": StandingResult("days-over-thirty", ["key"], ["hot_days", "hot_dates"]),
    "summary-statistics": StandingResult("summary-statistics", ["year"], ["summary", "vals"]),
    "max-average-temp-over-5-days": StandingResult("max-average-temp-over-5-days", ["year"], ["max_avg_temperature"]),
}

UPDATE_BUILDERS = {
    "temperatures-aggregated": yearly_sum_updates,
    "temperatures-max": yearly_max_updates,
    "days-over-thirty": hot_day_updates,
    "summary-statistics": distinct_summary_updates,
}


def with_trigger(writer, trigger: dict | None):
    """Apply the given trigger, or a one-second processing-time trigger for standing queries."""
    return writer.trigger(**trigger) if trigger else writer.trigger(processingTime="1 second")


def start_update_query(updates: DataFrame, log: UpdateLog, checkpoint: str, topic_path: str | None = None,
                       values: list[str] | None = None, trigger: dict | None = None,
                       query_name: str | None = None, kafka: tuple[str, str] | None = None) -> StreamingQuery:
    """Run an aggregate in update mode into an update log (and a result topic when given).

    ``topic_path`` is a topic folder; ``kafka`` names the bootstrap servers and the topic of a broker.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        log.write_batch(batch, batch_id)
        if topic_path is not None:
            publish_batch(batch, batch_id, topic_path, log.keys[0], values or [])
        if kafka is not None:
            publish_batch_to_kafka(batch, *kafka, log.keys[0], values or [])

    writer = (updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(write))
    if query_name:
        writer = writer.queryName(query_name)
    return with_trigger(writer, trigger).start()


def start_closed_windows(obs: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each five-day window once, when the watermark passes its end."""
    writer = (closed_window_stream(obs).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, trigger).start(table_path)


WINDOW_TABLE_SCHEMA = "year string, window_start date, window_end date, total long, n long, avg_temperature double"


def start_standing_job(spark: SparkSession, messages: DataFrame, work_dir: str,
                       trigger: dict | None = None, publish: bool = True,
                       late_output: bool = True, kafka_servers: str | None = None) -> dict[str, StreamingQuery]:
    """Land the topic once, then start one checkpointed query per standing result.

    ``work_dir`` (on a shared file system) holds the landed table, checkpoints, update logs,
    result topics and (with ``late_output``) the late reading-window pairs. With ``trigger={'availableNow': True}`` each query processes what is there
    and stops; call again later to resume from the checkpoints. With ``kafka_servers``, every
    result's updates also go to the broker's topic of the result's name.
    """
    work_dir = work_dir.rstrip("/")
    landed = f"{work_dir}/observations"
    windows_path = f"{work_dir}/closed-windows"
    # Downstream streams may start before their upstream query writes its first files; an
    # empty append creates each folder up front (it adds no rows).
    spark.createDataFrame([], LANDED_SCHEMA).write.mode("append").partitionBy("year").parquet(landed)
    spark.createDataFrame([], WINDOW_TABLE_SCHEMA).write.mode("append").parquet(windows_path)
    queries = {"landing": land_observations(messages, landed, f"{work_dir}/checkpoints/landing", trigger)}
    if trigger and trigger.get("availableNow"):
        queries["landing"].awaitTermination()
    obs = landed_stream(spark, landed)
    for name, build in UPDATE_BUILDERS.items():
        spec = STANDING_RESULTS[name]
        queries[name] = start_update_query(
            build(obs), UpdateLog(f"{work_dir}/results/{name}", spec.keys), f"{work_dir}/checkpoints/{name}",
            f"{work_dir}/topics/{name}" if publish else None, spec.values, trigger,
            kafka=(kafka_servers, name) if kafka_servers else None)
    if late_output:
        from isotherm.streaming.late import start_late_window_drops
        queries["late-window-drops"] = start_late_window_drops(
            obs, f"{work_dir}/late-window-drops", f"{work_dir}/stream-clock", f"{work_dir}/checkpoints/late-window-drops",
            trigger=trigger)
    queries["closed-windows"] = start_closed_windows(obs, windows_path, f"{work_dir}/checkpoints/closed-windows", trigger)
    if trigger and trigger.get("availableNow"):
        queries["closed-windows"].awaitTermination()
    peak = STANDING_RESULTS["max-average-temp-over-5-days"]
    closed = topic_folder_stream(spark, windows_path, WINDOW_TABLE_SCHEMA)
    queries[peak.name] = start_update_query(
        peak_of_closed_windows(closed), UpdateLog(f"{work_dir}/results/{peak.name}", peak.keys),
        f"{work_dir}/checkpoints/{peak.name}", f"{work_dir}/topics/{peak.name}" if publish else None,
        peak.values, trigger, kafka=(kafka_servers, peak.name) if kafka_servers else None)
    return queries


def standing_results(spark: SparkSession, work_dir: str) -> dict[str, DataFrame]:
    """The current value per key of every standing result, read from the update logs."""
    work_dir = work_dir.rstrip("/")
    return {name: UpdateLog(f"{work_dir}/results/{name}", spec.keys).latest(spark)
            for name, spec in STANDING_RESULTS.items()}


def observation_topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return topic_folder_stream(spark, path, OBSERVATION_TOPIC_SCHEMA, max_files_per_trigger)


_TOPIC_VALUE_SCHEMAS = {
    "temperatures-aggregated": "sum_temperature long",
    "temperatures-max": "max_temperature int",
    "days-over-thirty": "hot_days long",
    "summary-statistics": "summary string",
    "max-average-temp-over-5-days": "max_avg_temperature double",
}


def report_updates(spark: SparkSession, work_dir: str) -> DataFrame:
    """Decode the five published result topics and render a labelled line per update.

    Returns (result, key, batch_id, line); the last batch per (result, key) is the current line.
    """
    from isotherm.functions.formatting import (HOT_DAYS_LABEL, MAX_LABEL, PEAK_AVERAGE_LABEL, SUM_LABEL,
                                               double_text)
    render = {
        "temperatures-aggregated": lambda v: F.concat(F.lit(SUM_LABEL), v["sum_temperature"].cast("string")),
        "temperatures-max": lambda v: F.concat(F.lit(MAX_LABEL), v["max_temperature"].cast("string")),
        "days-over-thirty": lambda v: F.concat(F.lit(HOT_DAYS_LABEL), v["hot_days"].cast("string")),
        "summary-statistics": lambda v: v["summary"],
        "max-average-temp-over-5-days": lambda v: F.concat(F.lit(PEAK_AVERAGE_LABEL),
                                                           double_text(v["max_avg_temperature"])),
    }
    frames = []
    for name, schema in _TOPIC_VALUE_SCHEMAS.items():
        topic = spark.read.parquet(f"{work_dir.rstrip('/')}/topics/{name}")
        value = F.from_json("msg_value", schema)
        frames.append(topic.select(F.lit(name).alias("result"), F.col("msg_key").alias("key"), "batch_id",
                                   render[name](value).alias("line")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def latest_report_lines(spark: SparkSession, work_dir: str) -> DataFrame:
    """The current report line per result and key."""
    return (report_updates(spark, work_dir).groupBy("result", "key")
            .agg(F.max_by("line", "batch_id").alias("line")))
