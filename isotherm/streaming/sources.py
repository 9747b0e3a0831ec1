"""Streaming sources: topics landed as Parquet folders, or Kafka topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OBSERVATION_TOPIC_SCHEMA = ("seq long, topic_partition int, msg_key string, msg_value string, "
                            "published_at timestamp")
READING_TOPIC_SCHEMA = "seq long, msg_key long, msg_value string, published_at timestamp"
STATION_TOPIC_SCHEMA = "seq long, msg_key long, msg_value string, published_at timestamp"
RAW_LINE_SCHEMA = "file string, line_no long, line string"
RAW_LINE_TOPIC_SCHEMA = "file string, line_no long, msg_key int, msg_value string"


def raw_lines_of(messages: DataFrame) -> DataFrame:
    """``(file, line_no, line)`` of raw-line messages; tables of lines pass unchanged.

    Messages of a broker carry no file name, so their partition and offset identify the line.
    """
    if "line" in messages.columns:
        return messages
    if "file" in messages.columns:
        return messages.select("file", "line_no", F.col("msg_value").alias("line"))
    return messages.select(F.concat(F.lit("partition-"), F.col("topic_partition")).alias("file"), F.col("seq").alias("line_no"),
                           F.col("msg_value").alias("line"))


def topic_folder_stream(spark: SparkSession, path: str, schema: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a landed topic, oldest first, with a fixed schema."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def kafka_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                       starting_offsets: str = "earliest") -> DataFrame:
    """Stream a Kafka topic from its earliest offset on first start, as the landed-topic columns.

    The Kafka offset within the topic stands in for ``seq`` and the broker timestamp for
    ``published_at``. Needs the Spark Kafka connector on the class path.
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .load())
    return raw.select(F.col("offset").alias("seq"), F.col("partition").alias("topic_partition"),
                      F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("msg_value"),
                      F.col("timestamp").alias("published_at"))
