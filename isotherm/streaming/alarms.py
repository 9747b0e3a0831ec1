"""Alarms for stations that fall silent, and all-clears when they return."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from isotherm.operators.silence import merged_signs, signs_of_life, silences
from isotherm.sources.tables import read_if_stored
from isotherm.streaming.sinks import write_batch
from isotherm.streaming.standing import with_trigger

EVENT_SCHEMA = "station_id long, silent_since timestamp, event string, batch_id long"


def take_readings(messages: DataFrame, batch_id: int, work_dir: str) -> None:
    """Note the signs of life of a micro-batch and publish what is new about silences.

    Each silence gives one ``alarm``, as soon as any station's message shows that the limit has passed,
    and one ``all-clear`` once the station is back. If a message that lands late proves that a station
    was not silent, the alarm is ``withdrawn``. A replayed batch publishes the same again in its own folder.
    """
    spark, work_dir = messages.sparkSession, work_dir.rstrip("/")
    write_batch(f"{work_dir}/signs", signs_of_life(messages), batch_id)
    now = silences(merged_signs(spark.read.parquet(f"{work_dir}/signs").where(F.col("batch_id") <= batch_id)))
    key = ["station_id", "silent_since"]
    stored = read_if_stored(spark, f"{work_dir}/events", EVENT_SCHEMA)
    published = spark.createDataFrame([], EVENT_SCHEMA) if stored is None else stored.where(F.col("batch_id") < batch_id)
    events = now.select(*key, F.explode(F.when(F.col("cleared_at").isNull(), F.array(F.lit("alarm")))
                                        .otherwise(F.array(F.lit("alarm"), F.lit("all-clear")))).alias("event"))
    wrong = published.where("event = 'alarm'").join(now, key, "left_anti").select(*key, F.lit("withdrawn").alias("event"))
    write_batch(f"{work_dir}/events", events.union(wrong).join(published, [*key, "event"], "left_anti"), batch_id)


def start_silence_alarms(messages: DataFrame, work_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Watch the reading topic; events go to ``<work_dir>/events``. Started again, it goes on where it stopped."""
    writer = messages.writeStream.option("checkpointLocation", f"{work_dir.rstrip('/')}/checkpoint") \
        .foreachBatch(lambda batch, batch_id: take_readings(batch, batch_id, work_dir))
    return with_trigger(writer, trigger).start()


def current_silences(spark: SparkSession, work_dir: str) -> DataFrame:
    """Every silence known so far, ended or not."""
    return silences(merged_signs(spark.read.parquet(f"{work_dir.rstrip('/')}/signs")))
