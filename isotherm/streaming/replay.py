"""The whole way of the data: archive lines, raw-line topic, observation topic, standing results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isotherm.streaming import ingest, ranges
from isotherm.streaming.sources import RAW_LINE_SCHEMA, topic_folder_stream

ALL_THERE_IS = {"availableNow": True}
LINE_MESSAGE_SCHEMA = "file string, line_no long, msg_key string, msg_value string"


def replay_archive(spark: SparkSession, lines: DataFrame, work_dir: str) -> DataFrame:
    """Send new archive lines through the raw-line topic and the observation topic into the standing results.

    Each hop publishes its batches once and goes on where it stopped, so the replay can fail after any
    of them and be started again. Lines already sent are not sent again; new files and lines add to the
    results. Malformed lines are kept in ``malformed-lines``. Returns the results.
    """
    raw, observations = f"{work_dir}/raw-lines", f"{work_dir}/observations"
    ingest.resume_ingest(spark, lines, raw, f"{work_dir}/progress")
    stream = topic_folder_stream(spark, raw, RAW_LINE_SCHEMA)
    ingest.start_observation_publish(stream, observations, f"{work_dir}/malformed-lines", f"{work_dir}/publish-checkpoint", ALL_THERE_IS).awaitTermination()
    stream = topic_folder_stream(spark, observations, LINE_MESSAGE_SCHEMA)
    ranges.start_standing_results(stream, f"{work_dir}/standing", trigger=ALL_THERE_IS).awaitTermination()
    return ranges.current_results(spark, f"{work_dir}/standing")
