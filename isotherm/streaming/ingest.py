"""Ingest jobs: publish raw lines, parse and publish observations, resume from progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from isotherm.operators import archive, deliveries
from isotherm.sources.tables import read_if_stored
from isotherm.streaming.sources import raw_lines_of
from isotherm.streaming.sinks import write_once
from isotherm.streaming.standing import with_trigger


def start_observation_publish(raw_lines: DataFrame, topic_path: str, quarantine_path: str, checkpoint: str,
                              trigger: dict | None = None) -> StreamingQuery:
    """Consume raw lines or a raw-line topic, publish observation JSON messages keyed by year, quarantine the rest.

    Each batch is published once, whole, in a folder of its own: a restart from the checkpoint
    neither sends a line twice nor changes what the topic's readers have seen.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = raw_lines_of(batch)
        write_once(archive.malformed_lines(batch), f"{quarantine_path.rstrip('/')}/batch_id={batch_id}")
        write_once(archive.observation_messages_from_lines(batch), f"{topic_path.rstrip('/')}/batch_id={batch_id}")

    writer = raw_lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(per_batch)
    return with_trigger(writer, trigger).start()


def publish_raw_lines(lines: DataFrame, topic_path: str) -> None:
    """Publish every line unchanged under key 1 into a raw-line topic folder."""
    archive.raw_line_messages(lines).write.mode("overwrite").parquet(topic_path)


PROGRESS_SCHEMA = "file string, lines_done long, updated_at timestamp"


def latest_progress(spark: SparkSession, progress_root: str) -> tuple[int, DataFrame | None]:
    """The newest stored progress version under ``progress_root`` and its table.

    Returns (-1, None) before the first run.
    """
    versions = read_if_stored(spark, progress_root)
    if versions is None:
        return -1, None
    last = versions.agg(F.max("version")).first()[0]
    return int(last), versions.where(F.col("version") == last).select("file", "lines_done", "updated_at")


def resume_ingest(spark: SparkSession, lines: DataFrame, topic_path: str, progress_root: str,
                  initial_progress: DataFrame | None = None) -> DataFrame:
    """Send lines not yet sent, then store lines_done = highest line_no + 1 for every file in ``lines``.

    A file that shrank is read on from its new end. Progress is kept as numbered versions under
    ``progress_root``; ``initial_progress`` (for example the landed ingest_progress table) is used only
    before the first version exists. The new counts are stored first, under ``planned`` beside the
    versions, so lines that arrive meanwhile are left for the next run. Then the lines go to
    ``<topic_path>/after_version=N``, and version N + 1 makes the counts valid. A run that fails is taken
    up where it stopped by the next. Returns the lines sent.
    """
    version, progress = latest_progress(spark, progress_root)
    if progress is None:
        progress = initial_progress if initial_progress is not None else spark.createDataFrame([], PROGRESS_SCHEMA)
    plan, out = f"{progress_root.rstrip('/')}_planned/version={version + 1}", f"{topic_path.rstrip('/')}/after_version={version}"
    write_once(archive.updated_progress(lines, progress), plan)
    planned = spark.read.schema(PROGRESS_SCHEMA).parquet(plan)
    ends = planned.select("file", F.col("lines_done").alias("end"))
    write_once(archive.resume_lines(lines, progress).join(ends, "file").where("line_no < end").drop("end"), out)
    write_once(planned, f"{progress_root.rstrip('/')}/version={version + 1}")
    return spark.read.parquet(out)


def follow_archives(spark: SparkSession, lines: DataFrame, topic_path: str, progress_root: str) -> DataFrame:
    """Send what deliveries not seen before add to their archives, and store where each of them ended.

    Works in the steps of ``resume_ingest``, so a run that fails is taken up where it stopped, and
    deliveries that come again send nothing. Returns all lines sent so far.
    """
    known = read_if_stored(spark, progress_root)
    version = -1 if known is None else int(known.agg(F.max("version")).first()[0])
    plan = f"{progress_root.rstrip('/')}_planned/version={version + 1}"
    write_once(deliveries.fetched_states(lines, known), plan)
    planned = spark.read.parquet(plan)
    write_once(deliveries.lines_of_states(lines, planned), f"{topic_path.rstrip('/')}/version={version + 1}")
    write_once(planned, f"{progress_root.rstrip('/')}/version={version + 1}")
    return spark.read.parquet(topic_path).drop("version")


def start_observation_subscribe(messages: DataFrame, table_path: str, quarantine_path: str, checkpoint: str,
                                trigger: dict | None = None) -> StreamingQuery:
    """Read the observation topic from its start into a typed table, quarantining non-JSON values.

    The checkpoint records the last message read, so a restart resumes after it; per-batch
    folders are overwritten on replay.
    """
    from isotherm.operators import messages as msg

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        msg.observation_subscribe(batch).write.mode("overwrite").parquet(
            f"{table_path.rstrip('/')}/batch_id={batch_id}")
        msg.quarantined_messages(batch).write.mode("overwrite").parquet(
            f"{quarantine_path.rstrip('/')}/batch_id={batch_id}")

    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(per_batch)
    return with_trigger(writer, trigger).start()
