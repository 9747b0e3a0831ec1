"""The station job on two streams: readings join their station as it was when they arrived.

Both topics come as one stream of messages, in any interleaving: a station's message may land long
after readings that were published later. What a station's readings of one day add to its minimum and
maximum is kept as a fact. A micro-batch counts anew the days that its readings fall on and, for
stations with a new message, the days from that message on. No reading has to wait, and none is lost or
applied twice: once both topics have landed, the result is that of joining them at once.

Layout of the work folder, with a folder per micro-batch in each: ``landed`` (messages by topic and
day), ``days`` (the facts), ``results`` (the table of stations) and ``updates`` (its changed rows, as
messages keyed by station).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from isotherm.operators import stations as st
from isotherm.sources.tables import read_if_stored
from isotherm.streaming.sinks import publish_batch, write_batch
from isotherm.streaming.sources import READING_TOPIC_SCHEMA
from isotherm.streaming.standing import with_trigger

READINGS, STATIONS = "readings", "stations"
LANDED_SCHEMA = f"{READING_TOPIC_SCHEMA}, batch_id long, topic string, day int"
DAYS_SCHEMA = "station_id long, day int, min_temperature double, max_temperature double, batch_id long"
RESULT_SCHEMA = "station_id long, station_name string, min_temperature double, max_temperature double"


def both_topics(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """The messages of both topics in one stream."""
    return readings.withColumn("topic", F.lit(READINGS)).unionByName(stations.withColumn("topic", F.lit(STATIONS)))


def _days_to_count(new: DataFrame, known: DataFrame) -> DataFrame:
    """``(station_id, day)`` of the batch's readings, and known days on or after a station's new message."""
    changed = new.where(F.col("topic") == STATIONS).groupBy(F.col("msg_key").alias("station_id")).agg(F.min("day").alias("since"))
    again = known.select("station_id", "day").join(changed, "station_id").where("day >= since").select("station_id", "day")
    return new.where((F.col("topic") == READINGS) & F.col("msg_key").isNotNull()).select(F.col("msg_key").alias("station_id"), "day").union(again).distinct()


def take_messages(messages: DataFrame, batch_id: int, work_dir: str) -> None:
    """Bring the table of stations up to date with a micro-batch of ``both_topics``.

    Taking a batch again, as after a failure, replaces what it wrote.
    """
    spark, work_dir = messages.sparkSession, work_dir.rstrip("/")
    landed, days, results = (f"{work_dir}/{name}" for name in ("landed", "days", "results"))
    day = F.floor(F.unix_seconds("published_at") / 86400).cast("int")
    messages.withColumn("day", day).write.mode("overwrite").partitionBy("topic", "day").parquet(f"{landed}/batch_id={batch_id}")
    rows = spark.read.schema(LANDED_SCHEMA).parquet(landed).where(F.col("batch_id") <= batch_id)
    stations = rows.where(F.col("topic") == STATIONS)

    stored = read_if_stored(spark, days, DAYS_SCHEMA)
    known = spark.createDataFrame([], DAYS_SCHEMA) if stored is None else stored.where(F.col("batch_id") < batch_id)
    counted = _days_to_count(rows.where(F.col("batch_id") == batch_id), known)
    readings = rows.where(F.col("topic") == READINGS).join(counted, (F.col("msg_key") == F.col("station_id")) & (rows["day"] == counted["day"]), "left_semi")
    joined = st.station_enrich_as_of(st.parse_readings(readings, keep_published=True), stations, keep_published=True)
    extremes = joined.groupBy("station_id", day.alias("day")).agg(F.min("temperature").alias("min_temperature"), F.max("temperature").alias("max_temperature"))
    # Days whose readings no longer have a station keep a row without values, which replaces the older one.
    write_batch(days, counted.join(extremes, ["station_id", "day"], "left"), batch_id)

    newest = F.max_by(F.struct("min_temperature", "max_temperature"), "batch_id").alias("newest")
    facts = spark.read.schema(DAYS_SCHEMA).parquet(days).where(F.col("batch_id") <= batch_id).groupBy("station_id", "day").agg(newest)
    totals = facts.groupBy("station_id").agg(F.min("newest.min_temperature").alias("min_temperature"), F.max("newest.max_temperature").alias("max_temperature"))
    names = st.latest_station_messages(stations).select("station_id", F.from_json("msg_value", st.STATION_VALUE_SCHEMA)["name"].alias("station_name"))
    write_batch(results, totals.where("min_temperature is not null").join(names, "station_id", "left")
                .select("station_id", "station_name", "min_temperature", "max_temperature"), batch_id)

    table = spark.read.schema(f"{RESULT_SCHEMA}, batch_id long").parquet(results)
    now, then = (table.where(F.col("batch_id") == number).drop("batch_id") for number in (batch_id, batch_id - 1))
    publish_batch(now.exceptAll(then), batch_id, f"{work_dir}/updates", "station_id", ["station_name", "min_temperature", "max_temperature"])


def start_station_job(readings: DataFrame, stations: DataFrame, work_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the table of stations for two topic streams; started again, it goes on where it stopped."""
    writer = both_topics(readings, stations).writeStream.option("checkpointLocation", f"{work_dir.rstrip('/')}/checkpoint") \
        .foreachBatch(lambda batch, batch_id: take_messages(batch, batch_id, work_dir))
    return with_trigger(writer, trigger).start()


def station_table(spark: SparkSession, work_dir: str, batch_id: int | None = None) -> DataFrame:
    """The table of stations after the newest batch, or as it was after ``batch_id``."""
    table = spark.read.schema(f"{RESULT_SCHEMA}, batch_id long").parquet(f"{work_dir.rstrip('/')}/results")
    if batch_id is None:
        batch_id = table.agg(F.max("batch_id")).first()[0]
    return table.where(F.col("batch_id") == F.lit(batch_id)).drop("batch_id")
