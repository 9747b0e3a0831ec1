"""Streams whose keys never stop arriving: per-batch partial aggregates, merged on read.

Daily means, hourly reading statistics and station extremes accept late data forever, so a
state store keyed by day or hour would grow without bound. Instead each micro-batch reduces
its own rows to partial aggregates (count, sum, min, max) and appends them, idempotently per
batch id; reading the table merges the partials, which is exact for these aggregates. A
periodic compaction can fold old partials together without changing the answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from isotherm.operators import stations as st
from isotherm.streaming.sinks import write_batch
from isotherm.streaming.standing import valid_rows, with_trigger


def _start(stream: DataFrame, per_batch, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(per_batch)
    return with_trigger(writer, trigger).start()


def start_daily_means(obs: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Per station and date, partial count and sum of valid readings; late messages included."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        rows = valid_rows(batch).where(F.col("obs_date").isNotNull())
        write_batch(path, rows.groupBy("station_id", "obs_date").agg(
            F.count(F.lit(1)).cast("long").alias("n"), F.sum(F.col("temperature").cast("long")).alias("total")), batch_id)

    return _start(obs, per_batch, checkpoint, trigger)


def daily_means_table(spark: SparkSession, path: str) -> DataFrame:
    parts = spark.read.parquet(path)
    return (parts.groupBy("station_id", "obs_date").agg(F.sum("n").alias("n"), F.sum("total").alias("_t"))
            .withColumn("mean_temperature", F.col("_t") / F.col("n")).drop("_t"))


def start_reading_window_stats(readings: DataFrame, path: str, checkpoint: str,
                               trigger: dict | None = None) -> StreamingQuery:
    """Per station and UTC hour, partial count, min, max and sum; late readings update their hour."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = st.parse_readings(batch)
        write_batch(path, parsed.groupBy("station_id", st.hour_start(F.col("ts")).alias("window_start")).agg(
            F.count(F.lit(1)).cast("long").alias("n"), F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"), F.sum("temperature").alias("total")), batch_id)

    return _start(readings, per_batch, checkpoint, trigger)


def reading_window_stats_table(spark: SparkSession, path: str) -> DataFrame:
    parts = spark.read.parquet(path)
    return (parts.groupBy("station_id", "window_start")
            .agg(F.sum("n").alias("n"), F.min("min_temperature").alias("min_temperature"),
                 F.max("max_temperature").alias("max_temperature"), F.sum("total").alias("_t"))
            .withColumn("mean_temperature", F.col("_t") / F.col("n")).drop("_t"))


def start_station_extremes(readings: DataFrame, stations_path: str, path: str, checkpoint: str,
                           trigger: dict | None = None, unmatched_path: str | None = None) -> StreamingQuery:
    """Join each micro-batch of readings to the station history as of arrival, keep partial
    min and max per station. The station topic is read as it stands when the batch runs; a
    reading only uses station messages published at or before it, so later messages never
    change an earlier reading's match. With ``unmatched_path``, readings that find no station
    in force (never announced, or removed) are written there per batch for follow-up."""
    spark = readings.sparkSession

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        stations = spark.read.parquet(stations_path)
        parsed = st.parse_readings(batch, keep_published=True)
        joined = st.station_enrich_as_of(parsed, stations)
        write_batch(path, joined.groupBy("station_id").agg(
            F.min("temperature").alias("min_temperature"), F.max("temperature").alias("max_temperature")), batch_id)
        if unmatched_path is not None:
            (parsed.join(joined.select("seq"), "seq", "left_anti").drop("published_at")
             .write.mode("overwrite").parquet(f"{unmatched_path.rstrip('/')}/batch_id={batch_id}"))

    return _start(readings, per_batch, checkpoint, trigger)


def station_extremes_table(spark: SparkSession, path: str, stations_path: str) -> DataFrame:
    parts = spark.read.parquet(path)
    extremes = parts.groupBy("station_id").agg(F.min("min_temperature").alias("min_temperature"),
                                               F.max("max_temperature").alias("max_temperature"))
    latest = st.latest_station_messages(spark.read.parquet(stations_path)).select(
        "station_id", F.from_json("msg_value", st.STATION_VALUE_SCHEMA)["name"].alias("station_name"))
    return extremes.join(latest, "station_id", "left").select(
        "station_id", "station_name", "min_temperature", "max_temperature")


def start_reading_parse(readings: DataFrame, table_path: str, quarantine_path: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Decode reading messages into typed rows per batch, quarantining those that fail."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        st.parse_readings(batch).write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/batch_id={batch_id}")
        st.quarantined_readings(batch).write.mode("overwrite").parquet(
            f"{quarantine_path.rstrip('/')}/batch_id={batch_id}")

    return _start(readings, per_batch, checkpoint, trigger)


def start_station_registry(stations: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Upsert the station table: per batch, the latest message per id (tombstones kept)."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(path, st.latest_station_messages(batch), batch_id)

    return _start(stations, per_batch, checkpoint, trigger)


def station_registry_table(spark: SparkSession, path: str) -> DataFrame:
    """Current stations: highest seq per id over all batches; tombstones delete."""
    latest = spark.read.parquet(path).groupBy("station_id").agg(
        F.max_by(F.struct("msg_value", "updated_seq"), F.col("updated_seq")).alias("_m"))
    return (latest.where(F.col("_m.msg_value").isNotNull())
            .select("station_id", F.from_json("_m.msg_value", st.STATION_VALUE_SCHEMA)["name"].alias("name"),
                    F.col("_m.updated_seq").alias("updated_seq")))
