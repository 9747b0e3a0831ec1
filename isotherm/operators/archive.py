"""Archive lines -> typed observations, quarantine, audit, resume and publish jobs.

Rows that repeat a (file, line_no) are copies of one line and must count once. Copies are
removed by ``distinct`` over narrow, already-parsed columns (the raw text is dropped first
unless a job returns it), so the de-duplication shuffle moves a few dozen bytes per line, is
pre-aggregated map-side, and is evenly spread by hashing. Filters run before that shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions import archive as A
from isotherm.sources.tables import read_if_stored

# Files that one ingest writes into a year's folder, at most.
WRITERS_PER_YEAR = 32
LINE_KEY = ["file", "line_no"]
OBSERVATION_COLUMNS = ["file", "line_no", "station_id", "year", "month", "day", "temperature", "quality"]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add every parsed field to each line; nothing is filtered or de-duplicated.

    Fields of a malformed line are whatever its characters give (``temperature`` null when not
    numeric); every job filters on ``reason`` or gates on well-formedness before using them, so
    the format check is evaluated once per line.
    """
    line = F.col("line")
    cols = A.parsed_columns(line)
    return lines.select(
        "file", "line_no", "line",
        A.malformed_reason(line).alias("reason"),
        *[c.alias(name) for name, c in cols.items()],
        A.observation_date(line).alias("obs_date"),
        A.observation_time(line).alias("obs_time"),
        A.field(line, A.STAMP_FIELD).alias("obs_stamp"),
        A.field(line, A.HOUR_FIELD).alias("hour_text"),
    )


def one_per_line(df: DataFrame) -> DataFrame:
    """Keep one row per (file, line_no). ``df`` must hold file and line_no.

    Copies of a line are identical rows, so ``distinct`` over the (already narrowed) columns
    is exact. It runs as a hash aggregate with map-side partial aggregation, whereas
    ``dropDuplicates`` on the key would carry string columns through ``first()`` and fall back
    to a sort aggregate.
    """
    return df.distinct()


def _narrow(rows: DataFrame, columns: list[str] | None) -> DataFrame:
    if columns is None:
        return rows
    return rows.select(*dict.fromkeys([*LINE_KEY, *columns]))


def well_formed(lines: DataFrame, dedupe: bool = True, columns: list[str] | None = None) -> DataFrame:
    """Parsed rows of well-formed lines (raw text dropped).

    ``columns`` narrows the rows to (file, line_no, *columns) before de-duplication, so the
    shuffle carries only what the job reads; by default every parsed column is kept.
    """
    parsed = _narrow(parse_lines(lines).where(F.col("reason").isNull()).drop("line", "reason"), columns)
    return one_per_line(parsed) if dedupe else parsed


def with_outcome(obs: DataFrame) -> DataFrame:
    """Flags for the three outcomes of a well-formed line: missing, bad quality, valid."""
    t, q = F.col("temperature"), F.col("quality")
    return obs.select(
        "*",
        A.is_missing(t).alias("is_missing"),
        ((~A.is_missing(t)) & ~A.is_accepted_quality(q)).alias("is_bad_quality"),
        A.is_valid_reading(t, q).alias("is_valid"))


def valid(lines: DataFrame, dedupe: bool = True, require_date: bool = False,
          require_time: bool = False, columns: list[str] | None = None) -> DataFrame:
    """Parsed valid readings: well-formed, not 9999, accepted quality code.

    ``require_date`` / ``require_time`` also drop lines whose date (or date and time) is not
    a real calendar value. Pass ``dedupe=False`` for jobs whose result does not change when a
    line is repeated (maxima, minima, distinct dates), which saves a shuffle. ``columns``
    narrows the rows before de-duplication, as in ``well_formed``.
    """
    parsed = parse_lines(lines)
    cond = F.col("reason").isNull() & A.is_valid_reading(F.col("temperature"), F.col("quality"))
    if require_date:
        cond = cond & F.col("obs_date").isNotNull()
    if require_time:
        cond = cond & F.col("obs_time").isNotNull()
    rows = _narrow(parsed.where(cond).drop("line", "reason"), columns)
    return one_per_line(rows) if dedupe else rows


def archive_ingest(lines: DataFrame) -> DataFrame:
    """Typed observation table: one row per well-formed line (impossible dates kept as text)."""
    return well_formed(lines, columns=OBSERVATION_COLUMNS[2:]).select(*OBSERVATION_COLUMNS)


def valid_observations(lines: DataFrame) -> DataFrame:
    """Typed rows of usable readings only; dates are not checked."""
    return valid(lines, columns=OBSERVATION_COLUMNS[2:]).select(*OBSERVATION_COLUMNS)


def valid_from_landed(obs: DataFrame, require_date: bool = False) -> DataFrame:
    """Valid readings of a landed typed table (``archive_ingest`` output, already one row per
    line), with ``obs_date`` rebuilt from its year, month and day; no parsing or shuffle.

    Partition discovery may read the year folder back as a number; it is returned as text.
    """
    obs = obs.withColumn("year", F.lpad(F.col("year").cast("string"), 4, "0"))
    rows = obs.withColumn("obs_date", F.try_to_date(F.concat("year", "month", "day"), "yyyyMMdd")).where(
        A.is_valid_reading(F.col("temperature"), F.col("quality")))
    return rows.where(F.col("obs_date").isNotNull()) if require_date else rows


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Lines that cannot be parsed, with reason 'short' or 'bad_temperature'."""
    rows = parse_lines(lines).where(F.col("reason").isNotNull()).select("file", "line_no", "line", "reason")
    return one_per_line(rows)


def write_ingest(lines: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Add the lines to the typed table partitioned by year, and malformed ones to the quarantine.

    Only lines that neither table holds yet are added, so files can come one after another and
    re-running over the same files adds no rows.
    """
    add_new_lines(archive_ingest(lines).repartition("year", F.pmod(F.xxhash64("file"), F.lit(WRITERS_PER_YEAR))), table_path, ["year"])
    add_new_lines(malformed_lines(lines), quarantine_path, [])


def add_new_lines(rows: DataFrame, path: str, partitions: list[str]) -> None:
    stored = read_if_stored(rows.sparkSession, path)
    if stored is not None:
        rows = rows.join(stored.select(*LINE_KEY), LINE_KEY, "left_anti")
    rows.write.mode("append").partitionBy(*partitions).parquet(path)


def archive_file_audit(lines: DataFrame) -> DataFrame:
    """Per file: lines by outcome and lines that repeat the text of the line before.

    Lines are reduced to a fingerprint of two independent hashes (64-bit xxHash and 32-bit
    Murmur3, both native to Spark) and the length, about 16 bytes instead of the text,
    and de-duplicated with map-side partial aggregation. Each line then meets its predecessor
    through an equi-join on (file, line_no + 1), which spreads evenly however large a file is;
    the per-file counts are partial aggregates.
    """
    parsed = with_outcome(parse_lines(lines).withColumn("is_well_formed", F.col("reason").isNull()))
    rows = one_per_line(parsed.select(
        "file", "line_no", F.struct(F.xxhash64("line"), F.hash("line"), F.length("line")).alias("_fp"),
        "is_well_formed", "is_missing", "is_bad_quality", "is_valid"))
    before = rows.select("file", (F.col("line_no") + 1).alias("line_no"), F.col("_fp").alias("_prev_fp"))
    rows = rows.join(before, LINE_KEY, "left").withColumn(
        "is_repeat", F.coalesce(F.col("_fp") == F.col("_prev_fp"), F.lit(False)))

    def n(cond):
        return F.count(F.when(cond, True)).cast("long")

    wf = F.col("is_well_formed")
    return rows.groupBy("file").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        n(~wf).alias("malformed"),
        n(wf & F.col("is_missing")).alias("missing"),
        n(wf & F.col("is_bad_quality")).alias("bad_quality"),
        n(wf & F.col("is_valid")).alias("valid"),
        n(F.col("is_repeat")).alias("repeated"))


def raw_line_messages(lines: DataFrame) -> DataFrame:
    """Every line as a raw-line message under the constant key 1, text unchanged."""
    return one_per_line(lines.select("file", "line_no", F.lit(1).alias("msg_key"),
                                     F.col("line").alias("msg_value")))


def observation_messages_from_lines(lines: DataFrame) -> DataFrame:
    """Parse raw lines into observation JSON messages keyed by year; malformed lines dropped."""
    obs = well_formed(lines, columns=OBSERVATION_COLUMNS[2:])
    value = F.to_json(F.struct(
        F.col("station_id").alias("stationID"), F.col("year").alias("year"),
        F.col("month").alias("month"), F.col("day").alias("day"),
        F.col("temperature").alias("temperature"), F.col("quality").alias("qualityRecord")))
    return obs.select("file", "line_no", F.col("year").alias("msg_key"), value.alias("msg_value"))


def resume_lines(lines: DataFrame, progress: DataFrame) -> DataFrame:
    """Lines not yet sent: line_no >= the file's stored count (0 when the file has no row).

    Lines already sent drop out before copies are removed, so only new text is shuffled for that.
    """
    joined = lines.select("file", "line_no", "line").join(progress.select("file", "lines_done"), "file", "left")
    return one_per_line(joined.where(F.col("line_no") >= F.coalesce(F.col("lines_done"), F.lit(0)))
                        .select("file", "line_no", "line"))


def updated_progress(lines: DataFrame, progress: DataFrame, now=None) -> DataFrame:
    """New progress: lines_done = highest line_no + 1 for every file read; others kept.

    Old and new counts meet in one table with a few rows per file, so ``lines`` is read once.
    """
    ts = now if now is not None else F.current_timestamp()
    fresh = lines.groupBy("file").agg((F.max("line_no") + 1).cast("long").alias("lines_done")) \
        .withColumn("updated_at", ts).withColumn("is_fresh", F.lit(True))
    stored = progress.select("file", "lines_done", "updated_at", F.lit(False).alias("is_fresh"))
    rows = fresh.unionByName(stored).withColumn("was_read", F.col("file").isNotNull() & F.max("is_fresh").over(Window.partitionBy("file")))
    return rows.where(F.col("is_fresh") | ~F.col("was_read")).select("file", "lines_done", "updated_at")
