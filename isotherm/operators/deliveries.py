"""Archives that were delivered several times: where deliveries differ, and the current reading.

A file is named ``<delivery>/<archive>``. Readings are reduced to one small row per file, station
and minute before anything is compared, so a busy station only adds groups, never a larger one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions.archive import MISSING_TEMPERATURE, is_valid_reading
from isotherm.operators import archive, messages
from isotherm.operators.yearly import HOT_THRESHOLD
from isotherm.session import materialize

MINUTE = ["station_id", "obs_stamp"]
REPORT_COLUMNS = [*MINUTE, "temperature", "quality"]
#: Rows that a task of the reconciliation gets, about.
ROWS_PER_TASK = 200_000


def _with_delivery(rows: DataFrame) -> DataFrame:
    """Splits ``file`` at its first slash; files outside any delivery are left out."""
    slash = F.instr("file", "/")
    return rows.where(slash > 0).withColumn("delivery", F.substring_index("file", "/", 1)) \
        .withColumn("archive", F.substring("file", slash + 1, F.length("file"))).drop("file")


def compared_minutes(lines: DataFrame) -> DataFrame:
    """Per archive with several deliveries, station and minute: what each delivery reads.

    ``readings`` is sorted by delivery and holds at most one entry for each; ``held`` is how many
    deliveries hold any line of the archive. A delivery's last line for a minute counts.
    """
    held = _with_delivery(lines.select("file").distinct()).groupBy("archive").agg(F.count(F.lit(1)).cast("int").alias("held"))
    parsed = archive.well_formed(lines, dedupe=False, columns=REPORT_COLUMNS)
    last = parsed.groupBy("file", *MINUTE).agg(F.max(F.struct("line_no", "temperature", "quality")).alias("last"))
    readings = _with_delivery(last).groupBy("archive", *MINUTE).agg(
        F.sort_array(F.collect_list(F.struct("delivery", "last.temperature", "last.quality"))).alias("readings"))
    return readings.join(held.where("held > 1"), "archive")


def _disagree():
    return F.size(F.array_distinct(F.transform("readings", lambda r: F.struct(r["temperature"], r["quality"])))) > 1


def delivery_diff(lines: DataFrame) -> DataFrame:
    """The minutes for which an archive's deliveries lack a reading or disagree about it."""
    known = F.filter("readings.temperature", lambda t: t != MISSING_TEMPERATURE)
    lacking = F.col("held") - F.size("readings")
    return compared_minutes(lines).where((lacking > 0) | _disagree()).select(
        "archive", *MINUTE, F.col("readings.delivery").alias("deliveries"), F.col("readings.temperature").alias("temperatures"),
        F.col("readings.quality").alias("qualities"), lacking.alias("lacking"), (F.array_max(known) - F.array_min(known)).alias("spread"))


def delivery_summary(lines: DataFrame) -> DataFrame:
    """Per delivery: minutes of its archives that any delivery reports, and how many it lacks or
    reads where deliveries disagree."""
    minutes = compared_minutes(lines)
    per_archive = minutes.groupBy("archive").agg(F.count(F.lit(1)).alias("compared"))
    read = minutes.select("archive", F.explode("readings.delivery").alias("delivery"), _disagree().cast("long").alias("differing")) \
        .groupBy("archive", "delivery").agg(F.count(F.lit(1)).alias("present"), F.sum("differing").alias("differing"))
    held = _with_delivery(lines.select("file").distinct())
    return held.join(per_archive, "archive").join(read, ["archive", "delivery"], "left").groupBy("delivery").agg(
        F.sum("compared").alias("compared"), F.sum(F.col("compared") - F.coalesce("present", F.lit(0))).alias("lacking"),
        F.sum(F.coalesce("differing", F.lit(0))).alias("differing"))


def delivered_reports(lines: DataFrame) -> DataFrame:
    """One typed row per well-formed line, with its station and minute."""
    return archive.well_formed(lines, columns=REPORT_COLUMNS).select(*archive.LINE_KEY, *REPORT_COLUMNS)


def current_reports(reports: DataFrame) -> DataFrame:
    """The newest report per station and minute, and how many others it replaced.

    The greatest file name is the newest, then the highest line; a missing reading replaces too.
    """
    newest = F.max(F.struct("file", "line_no", "temperature", "quality")).alias("newest")
    return reports.groupBy(*MINUTE).agg(newest, (F.count(F.lit(1)) - 1).alias("replaced")).select(
        *MINUTE, "newest.temperature", "newest.quality", "newest.file", "newest.line_no", "replaced")


def merge_delivery(lines: DataFrame, reports_path: str, quarantine_path: str) -> DataFrame:
    """Add a delivery to the stored reports, malformed lines to the quarantine; returns the current reports.

    Deliveries can come in any order, and merging one again changes nothing.
    """
    archive.add_new_lines(delivered_reports(lines), reports_path, [])
    archive.add_new_lines(archive.malformed_lines(lines), quarantine_path, [])
    return current_reports(lines.sparkSession.read.parquet(reports_path))


def topic_reconciliation(lines: DataFrame, topic: DataFrame) -> DataFrame:
    """Per station and year, observations that archive and topic share, that got lost, and surplus ones.

    Both sides are counted per distinct observation in one grouping, where null equals null. Rows are dealt
    out by observation before copies are removed, to as many tasks as there are ``ROWS_PER_TASK`` in both
    tables, so a task's memory does not grow with them.
    """
    fields = ["station_id", "year", "month", "day", "temperature", "quality"]
    sent = archive.well_formed(lines, dedupe=False, columns=fields).select(*fields, F.lit(True).alias("archived"), "file", F.col("line_no").alias("no"))
    got = messages.with_temperature(topic, dedupe=False).drop("year").withColumnRenamed("json_year", "year") \
        .select(*fields, F.lit(False).alias("archived"), F.lit(None).cast("string").alias("file"), F.col("seq").alias("no"))
    tasks = (lines.count() + topic.count()) // ROWS_PER_TASK + 1
    seen = sent.unionByName(got).repartition(tasks, *fields).distinct().groupBy(*fields).agg(
        F.count_if("archived").alias("a"), F.count_if(~F.col("archived")).alias("m"))
    totals = seen.groupBy("station_id", "year").agg(
        F.sum("a").alias("archived"), F.sum("m").alias("messages"), F.sum(F.least("a", "m")).alias("matched"))
    return totals.select("*", (F.col("archived") - F.col("matched")).alias("lost"), (F.col("messages") - F.col("matched")).alias("surplus"))


def fetched_states(lines: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Per archive and delivery not in ``known``, the lines to send: from ``start`` up to but not including ``end``.

    Deliveries of an archive are successive states of one growing, shrinking or replaced file. Each is
    read on from where the state before it ended, even if that was earlier than the ends before.
    """
    states = _with_delivery(lines.select("file", "line_no")).groupBy("archive", "delivery").agg((F.max("line_no") + 1).alias("end"))
    before = F.lag("end").over(Window.partitionBy("archive").orderBy("delivery"))
    if known is not None:
        last = known.groupBy("archive").agg(F.max(F.struct("delivery", "end")).alias("last"))
        states = states.join(last, "archive", "left").where(F.col("last").isNull() | (F.col("delivery") > F.col("last.delivery")))
        before = F.coalesce(before, "last.end")
    return states.select("archive", "delivery", F.coalesce(before, F.lit(0)).cast("long").alias("start"), "end")


def lines_of_states(lines: DataFrame, states: DataFrame) -> DataFrame:
    """The lines that ``fetched_states`` asks for, unchanged, each once."""
    rows = _with_delivery(lines.select("file", "line_no", "line")).join(states, ["archive", "delivery"])
    return rows.where("line_no >= start and line_no < end").select("archive", "delivery", "line_no", "line").distinct()


def corrected_results(lines: DataFrame) -> DataFrame:
    """The yearly results after every delivery, each with the readings that were current then.

    A correction takes the old reading's value out of the results and puts the new one in. Both are
    changes to how often a value occurs; running counts over the deliveries tell which values a year
    has after each. So no delivery makes the earlier ones be counted again, and a maximum or median can go
    back. Files outside any folder are deliveries of their own.
    """
    parsed = archive.well_formed(lines, dedupe=False, columns=REPORT_COLUMNS).withColumn("delivery", F.substring_index("file", "/", 1))
    reports = materialize(parsed.groupBy("delivery", *MINUTE).agg(F.max(F.struct("file", "line_no", "temperature", "quality")).alias("last")), "reports")
    numbers = lines.select(F.substring_index("file", "/", 1).alias("delivery")).distinct() \
        .withColumn("number", F.row_number().over(Window.orderBy("delivery")))
    replaced = F.lead("number").over(Window.partitionBy(*MINUTE).orderBy("number"))
    temperature, day = F.col("last.temperature"), F.try_to_date(F.substring("obs_stamp", 1, 8), "yyyyMMdd")
    valid = is_valid_reading(temperature, F.col("last.quality"))

    def counted(kind: str, item) -> "F.Column":
        return F.struct(F.lit(kind).alias("kind"), item.cast("int").alias("item"), temperature.cast("long").alias("value"))

    values = F.array(counted("reading", F.lit(None)), F.when(valid, counted("value", temperature)),
                     F.when(valid & (temperature >= HOT_THRESHOLD) & day.isNotNull(), counted("hot day", F.unix_date(day))))
    ends = F.array(F.struct("number", F.lit(1).alias("sign")), F.struct(F.col("until").alias("number"), F.lit(-1).alias("sign")))
    changes = reports.join(numbers, "delivery").withColumn("until", replaced) \
        .select(F.substring("obs_stamp", 1, 4).alias("year"), F.explode(F.array_compact(values)).alias("of"), "number", "until") \
        .select("year", "of", F.explode(ends).alias("at")).where("at.number is not null") \
        .groupBy("year", "of.kind", "of.item", "at.number").agg(F.sum("at.sign").alias("n"), F.sum(F.col("at.sign") * F.col("of.value")).alias("total"))
    line = Window.partitionBy("year", "kind", "item").orderBy("number")
    last = numbers.agg(F.max("number")).scalar()
    held = changes.select("year", "kind", "item", F.sum("n").over(line).alias("n"), F.sum("total").over(line).alias("total"),
                          "number", F.coalesce(F.lead("number").over(line) - 1, last).alias("until")).where("n > 0")
    held = held.withColumn("number", F.explode(F.sequence("number", "until")))
    years = held.groupBy("number", "year").agg(
        F.sum(F.when(F.col("kind") == "reading", F.col("n"))).alias("readings"), F.sum(F.when(F.col("kind") == "reading", F.col("total"))).alias("sum_temperature"),
        F.count_if(F.col("kind") == "hot day").alias("hot_days"), F.sort_array(F.collect_list(F.when(F.col("kind") == "value", F.col("item")))).alias("vals"))
    n = F.size("vals")

    def at(place) -> "F.Column":
        return F.when(n > 0, F.try_element_at("vals", F.greatest(place.cast("int"), F.lit(1))))

    return years.join(numbers, "number").select(
        "delivery", "year", "readings", "sum_temperature", F.array_max("vals").alias("max_temperature"), "hot_days",
        ((at(F.floor((n + 1) / 2)).cast("double") + at(F.floor(n / 2) + 1)) / 2).alias("median"),
        *(at(F.ceil(n * F.lit(share))).alias(name) for name, share in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75))))
