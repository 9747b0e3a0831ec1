"""Jobs over the archive-line table: ingest, quarantine, audit, resume and publish.

Each function takes (spark, data_dir) and returns the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isotherm.operators import archive as ops
from isotherm.plans.reference_sql import ARCHIVE_PARSED
from isotherm.sources import tables


def archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed observation table, one row per well-formed line."""
    return ops.archive_ingest(tables.archive_lines(spark, data_dir))


def valid_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable readings only: not missing, accepted quality code."""
    return ops.valid_observations(tables.archive_lines(spark, data_dir))


def malformed_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that cannot be parsed, with the reason."""
    return ops.malformed_lines(tables.archive_lines(spark, data_dir))


def archive_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file, line counts by parse and validity outcome, and repeated lines."""
    return ops.archive_file_audit(tables.archive_lines(spark, data_dir))


def archive_resume_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines not yet sent according to the stored per-file progress."""
    return ops.resume_lines(tables.archive_lines(spark, data_dir), tables.ingest_progress(spark, data_dir))


def raw_line_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line as a raw-line message under key 1."""
    return ops.raw_line_messages(tables.archive_lines(spark, data_dir))


def observation_enrich_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed lines as observation JSON messages keyed by year."""
    return ops.observation_messages_from_lines(tables.archive_lines(spark, data_dir))


# Reference SQL (DuckDB) for the jobs above.

ARCHIVE_INGEST_SQL = f"""WITH {ARCHIVE_PARSED}
SELECT file, line_no, station_id, year, month, day, temperature, quality FROM wf"""

VALID_OBSERVATIONS_SQL = f"""WITH {ARCHIVE_PARSED}
SELECT file, line_no, station_id, year, month, day, temperature, quality FROM valid"""

MALFORMED_LINE_QUARANTINE_SQL = f"""WITH {ARCHIVE_PARSED}
SELECT file, line_no, line, reason FROM parsed WHERE reason IS NOT NULL"""

ARCHIVE_FILE_AUDIT_SQL = f"""WITH {ARCHIVE_PARSED},
rep AS (SELECT p.*, (SELECT count(*) FROM lines q WHERE q.file = p.file AND q.line_no = p.line_no - 1
                     AND q.line = p.line) > 0 AS is_repeat FROM parsed p)
SELECT file, count(*)::BIGINT AS lines,
  count(*) FILTER (WHERE reason IS NOT NULL)::BIGINT AS malformed,
  count(*) FILTER (WHERE reason IS NULL AND temperature = 9999)::BIGINT AS missing,
  count(*) FILTER (WHERE reason IS NULL AND temperature <> 9999
                   AND quality NOT IN ('0', '1', '4', '5', '9'))::BIGINT AS bad_quality,
  count(*) FILTER (WHERE reason IS NULL AND temperature <> 9999
                   AND quality IN ('0', '1', '4', '5', '9'))::BIGINT AS valid,
  count(*) FILTER (WHERE is_repeat)::BIGINT AS repeated
FROM rep GROUP BY file"""

ARCHIVE_RESUME_INGEST_SQL = f"""WITH {ARCHIVE_PARSED}
SELECT l.file, l.line_no, l.line FROM lines l LEFT JOIN ingest_progress p ON l.file = p.file
WHERE l.line_no >= coalesce(p.lines_done, 0)"""

RAW_LINE_PUBLISH_SQL = f"""WITH {ARCHIVE_PARSED}
SELECT file, line_no, 1 AS msg_key, line AS msg_value FROM lines"""

OBSERVATION_ENRICH_PUBLISH_SQL = f"""WITH {ARCHIVE_PARSED}
SELECT file, line_no, year AS msg_key,
  CAST(json_object('stationID', station_id, 'year', year, 'month', month, 'day', day,
                   'temperature', temperature, 'qualityRecord', quality) AS VARCHAR) AS msg_value
FROM wf"""
