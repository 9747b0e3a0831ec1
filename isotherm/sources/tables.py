"""Landed tables: one Parquet table per archive or topic, read with column pruning."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

ARCHIVE_LINES = "archive_lines"
DELIVERY_LINES = "delivery_lines"
INGEST_PROGRESS = "ingest_progress"
OBSERVATION_MESSAGES = "observation_messages"
READING_MESSAGES = "reading_messages"
STATION_MESSAGES = "station_messages"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landed table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ARCHIVE_LINES)


def delivery_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DELIVERY_LINES)


def ingest_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, INGEST_PROGRESS)


def observation_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, OBSERVATION_MESSAGES)


def reading_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, READING_MESSAGES)


def station_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STATION_MESSAGES)


def read_if_stored(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing has been stored there yet.

    Only a missing folder counts as nothing stored; a table that cannot be read is an error.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return None
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)
