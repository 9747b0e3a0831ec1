"""Gzip station archives on a file system, read as a distributed table of lines.

Gzip is not splittable, so each archive file is read by one task and parallelism comes from
the number of files. Line numbers are needed to resume ingestion, so a file is read whole and
split into numbered lines; each file must fit in one task's memory (a station-year archive is
a few megabytes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _numbered_lines(raw: DataFrame, root: str) -> DataFrame:
    # File paths come percent-encoded; a plus sign stands for itself.
    path = F.url_decode(F.regexp_replace("_path", r"\+", "%2B"))
    rel = F.regexp_extract(path, r"^.*?" + _quote(_strip_scheme(root)) + r"/(.*)$", 1)
    parts = F.split(F.col("value"), "\n")
    lines = raw.select(rel.alias("file"), F.posexplode(parts).alias("line_no", "line"), F.size(parts).alias("_n"))
    # The element after a final newline (or of an empty file) is empty and is not a line.
    trailing = (F.col("line_no") == F.col("_n") - 1) & (F.col("line") == "")
    return lines.where(~trailing).select("file", F.col("line_no").cast("long"), "line")


def archive_stream(spark: SparkSession, path: str, pattern: str = "*.gz",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming form of ``archive_scan``: each archive file that lands under ``path`` is read
    once, whole, and split into numbered lines. A file that grows after it was read is not
    read again; use the resume job for that."""
    root = path.rstrip("/")
    reader = (spark.readStream.format("text").option("wholetext", "true").option("recursiveFileLookup", "true")
              .option("pathGlobFilter", pattern))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.load(root).select(F.col("_metadata.file_path").alias("_path"), F.col("value"))
    return _numbered_lines(raw, root)


def archive_scan(spark: SparkSession, path: str, pattern: str = "*.gz") -> DataFrame:
    """One row per line of every archive under ``path``: (file, line_no, line).

    ``file`` is the path below ``path`` (for example ``delivery-000/2023/010010-99999-2023.gz``);
    ``line_no`` is 0-based. The empty element after a final newline is not a line; carriage
    returns stay part of the line, as stored.
    """
    root = path.rstrip("/")
    raw = (spark.read.format("text").option("wholetext", "true").option("recursiveFileLookup", "true")
           .option("pathGlobFilter", pattern).load(root)
           .select(F.col("_metadata.file_path").alias("_path"), F.col("value")))
    return _numbered_lines(raw, root)


def _strip_scheme(path: str) -> str:
    return path.split(":", 1)[1].lstrip("/") if ":" in path.split("/", 1)[0] else path.lstrip("/")


def _quote(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)
