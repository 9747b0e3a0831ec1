"""The five standing results, right whatever order and batches messages land in.

The topic's numbers are cut into ranges. For each range, a table keeps what its messages add to the
results: sums, distinct values, hot dates and window totals. A micro-batch stores its messages and
then counts the ranges it touches anew, from all that has landed of them. So copies of a message
count once without a memory of every number seen, and a replayed batch changes nothing.

Whether a reading is late for a window depends on the latest date among earlier messages. That date
is kept per range, too. A message that lands after its successors can raise it for later ranges; only
those are judged again.

Layout of the work folder, with a folder per micro-batch in each: ``landed`` (numbered readings by range),
``ranges`` (the ranges counted and their clocks), ``facts`` (what they add), ``results`` (all five
results) and ``topics/<result>`` (the keys whose value changed, as messages).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from isotherm.functions.formatting import summary_text
from isotherm.functions.messages import is_valid_message
from isotherm.operators import messages as msg
from isotherm.operators.report import GLOBAL_KEY, HOT_DAYS_TOPIC, MAX_TOPIC, PEAK_AVERAGE_TOPIC, SUM_TOPIC, SUMMARY_TOPIC
from isotherm.operators.windows import WINDOW_DAYS
from isotherm.operators.yearly import HOT_THRESHOLD
from isotherm.sources.tables import read_if_stored
from isotherm.streaming.sinks import publish_batch, write_batch
from isotherm.streaming.standing import with_trigger

#: Messages per range: what a late message makes the job count again.
RANGE_WIDTH = 1 << 20
RANGES_SCHEMA = "seq_range long, day int, day_before int, batch_id long"
FACTS_SCHEMA = "seq_range long, kind string, key string, item int, n long, total long, batch_id long"
LANDED_SCHEMA = "seq long, year string, day int, temperature int, valid boolean, batch_id long, seq_range long"
RESULT_SCHEMA = "result string, key string, number long, mean double, summary string, vals array<int>, hot_dates array<date>"
RESULT_VALUES = {SUM_TOPIC: ["number"], MAX_TOPIC: ["number"], HOT_DAYS_TOPIC: ["number", "hot_dates"],
                 SUMMARY_TOPIC: ["summary", "vals"], PEAK_AVERAGE_TOPIC: ["mean"]}


def _readings(messages: DataFrame) -> DataFrame:
    """Messages with an integer temperature, reduced to what the results need."""
    return msg.with_temperature(messages, dedupe=False).select(
        "seq", "year", F.unix_date("obs_date").alias("day"), "temperature",
        is_valid_message(F.col("temperature"), F.col("quality")).alias("valid"))


def _counted_ranges(new: DataFrame, known: DataFrame) -> DataFrame:
    """The ranges to count, perhaps again, each with its latest valid day and the latest of the ranges before it.

    ``new`` has the days of ranges that the batch touches, ``known`` the state of all ranges before it.
    There is one row per range, so ordering them all in one task is cheap.
    """
    before = known.groupBy("seq_range").agg(F.max("day").alias("old_day"), F.max_by("day_before", "batch_id").alias("old_before"))
    ranges = before.join(new.withColumn("touched", F.lit(True)), "seq_range", "full_outer")
    ranges = ranges.withColumn("day", F.greatest("old_day", "new_day"))
    earlier = Window.orderBy("seq_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("day_before", F.max("day").over(earlier))
    again = F.coalesce("touched", F.lit(False)) | ~F.col("day_before").eqNullSafe(F.col("old_before"))
    return ranges.where(again).select("seq_range", "day", "day_before")


def range_facts(readings: DataFrame, in_order: bool = True) -> DataFrame:
    """What each range's readings add to the results: ``(seq_range, kind, key, item, n, total)``.

    With ``in_order``, ``readings`` also has ``day_before`` of its range, and a reading is left out of
    windows that had ended by the latest day among readings up to it.
    """
    day, valid, temperature = F.col("day"), F.col("valid"), F.col("temperature").cast("long")
    valid_day = F.when(valid, day)
    upto = Window.partitionBy("seq_range").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    clock = F.greatest("day_before", F.max(valid_day).over(upto)) if in_order else F.lit(None).cast("int")
    readings = readings.withColumn("clock", clock)

    def fact(kind: str, key: Column, item: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), key.alias("key"), item.cast("int").alias("item"), temperature.alias("value"))

    dated = valid & day.isNotNull()
    starts = F.filter(F.sequence(day - (WINDOW_DAYS - 1), day), lambda start: F.coalesce(start + WINDOW_DAYS > F.col("clock"), F.lit(True)))
    hot = F.when(temperature >= HOT_THRESHOLD, day)
    no_facts = F.array().cast("array<struct<kind: string, key: string, item: int, value: bigint>>")
    facts = F.concat(F.array(fact("sum", F.col("year"), F.lit(None))),
                     F.when(valid, F.array(fact("value", F.col("year"), F.col("temperature")))).otherwise(no_facts),
                     F.when(dated, F.array(fact("hot", F.lit(GLOBAL_KEY), hot))).otherwise(no_facts),
                     F.when(dated, F.transform(starts, lambda start: fact("window", F.col("year"), start))).otherwise(no_facts))
    return readings.select("seq_range", F.explode(facts).alias("fact")) \
        .groupBy("seq_range", "fact.kind", "fact.key", "fact.item").agg(F.count("*").alias("n"), F.sum("fact.value").alias("total"))


def results_of_facts(facts: DataFrame, last_day: Column) -> DataFrame:
    """All five results from the facts of all ranges, one row per result and key; a window counts once ``last_day`` reaches its end."""
    merged = facts.groupBy("kind", "key", "item").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    merged = merged.withColumn("closed", (F.col("kind") == "window") & (F.col("item") + WINDOW_DAYS <= last_day))
    rows = merged.groupBy("kind", "key").agg(
        F.sum("total").alias("total"), F.max("item").alias("highest"), F.max(F.when(F.col("closed"), F.col("total") / F.col("n"))).alias("peak"),
        F.sort_array(F.collect_list(F.when(F.col("kind").isin("value", "hot"), F.col("item")))).alias("items"))
    names = {"sum": [SUM_TOPIC], "value": [MAX_TOPIC, SUMMARY_TOPIC], "hot": [HOT_DAYS_TOPIC], "window": [PEAK_AVERAGE_TOPIC]}
    rows = rows.where("kind != 'window' or peak is not null") \
        .withColumn("result", F.explode(F.coalesce(*(F.when(F.col("kind") == kind, F.array(*map(F.lit, of))) for kind, of in names.items()))))
    is_result = {name: F.col("result") == name for name in RESULT_VALUES}
    vals, n = F.col("items"), F.size("items")

    def at(place: Column) -> Column:
        return F.try_element_at(vals, F.greatest(place.cast("int"), F.lit(1)))

    median = (at(F.floor((n + 1) / 2)).cast("double") + at(F.floor(n / 2) + 1)) / 2
    summary = summary_text(median, *(at(F.ceil(n * F.lit(p))) for p in (0.25, 0.5, 0.75)))
    number = F.when(is_result[SUM_TOPIC], F.col("total")).when(is_result[MAX_TOPIC], F.col("highest")).when(is_result[HOT_DAYS_TOPIC], n)
    return rows.select("result", "key", number.cast("long").alias("number"), F.when(is_result[PEAK_AVERAGE_TOPIC], F.col("peak")).alias("mean"),
                       F.when(is_result[SUMMARY_TOPIC], summary).alias("summary"), F.when(is_result[SUMMARY_TOPIC], vals).alias("vals"),
                       F.when(is_result[HOT_DAYS_TOPIC], F.transform(vals, F.date_from_unix_date)).alias("hot_dates"))


def _before(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    """What earlier batches stored at ``path``."""
    stored = read_if_stored(spark, path, schema)
    return spark.createDataFrame([], schema) if stored is None else stored.where(F.col("batch_id") < batch_id)


def take_batch(messages: DataFrame, batch_id: int, work_dir: str, width: int = RANGE_WIDTH) -> None:
    """Bring the results up to date with a micro-batch of the observation topic and publish the keys that change.

    Messages without a number ``seq``, as those made from archive lines, have no order and no copies:
    each batch of them is a range of its own, and none is late. No later message makes the job count
    such a range again, so its facts come straight from the messages and no readings are stored.
    Taking a batch again, as after a failure, replaces what it wrote.
    """
    spark, work_dir = messages.sparkSession, work_dir.rstrip("/")
    landed, ranges, facts, results = (f"{work_dir}/{name}" for name in ("landed", "ranges", "facts", "results"))
    in_order = "seq" in messages.columns
    if in_order:
        _readings(messages).withColumn("seq_range", F.floor(F.col("seq") / width).cast("long")).write.mode("overwrite") \
            .partitionBy("seq_range").parquet(f"{landed}/batch_id={batch_id}")
        rows = spark.read.schema(LANDED_SCHEMA).parquet(landed).where(F.col("batch_id") <= batch_id)
        new = rows.where(F.col("batch_id") == batch_id).groupBy("seq_range").agg(F.max(F.when(F.col("valid"), F.col("day"))).alias("new_day"))
    else:
        unnumbered = messages.select(F.lit(None).cast("long").alias("seq"), "msg_key", "msg_value", F.lit(None).cast("timestamp").alias("published_at"))
        readings = _readings(unnumbered).withColumn("seq_range", F.lit(batch_id).cast("long"))
        write_batch(facts, range_facts(readings, in_order=False), batch_id)
        added = spark.read.schema(FACTS_SCHEMA).parquet(facts).where(F.col("batch_id") == batch_id)
        # The last window that a reading falls into starts on its day.
        new = added.groupBy("seq_range").agg(F.max(F.when(F.col("kind") == "window", F.col("item"))).alias("new_day"))

    write_batch(ranges, _counted_ranges(new, _before(spark, ranges, RANGES_SCHEMA, batch_id)), batch_id)
    states = spark.read.schema(RANGES_SCHEMA).parquet(ranges).where(F.col("batch_id") <= batch_id)
    if in_order:
        counted = states.where(F.col("batch_id") == batch_id).select("seq_range", "day_before")
        write_batch(facts, range_facts(rows.drop("batch_id").distinct().join(counted, "seq_range")), batch_id)

    newest = states.groupBy("seq_range").agg(F.max("batch_id").alias("batch_id"))
    current = spark.read.schema(FACTS_SCHEMA).parquet(facts).join(newest, ["seq_range", "batch_id"])
    write_batch(results, results_of_facts(current, states.agg(F.max("day")).scalar()), batch_id)

    now = spark.read.schema(f"{RESULT_SCHEMA}, batch_id long").parquet(results)
    same = [F.col(f"now.{field}").eqNullSafe(F.col(f"then.{field}")) for field in ("result", "key", "number", "mean", "summary", "vals", "hot_dates")]
    then = now.where(F.col("batch_id") == batch_id - 1).alias("then")
    changed = now.where(F.col("batch_id") == batch_id).alias("now").join(then, same, "left_anti")
    for name, values in RESULT_VALUES.items():
        publish_batch(changed.where(F.col("result") == name), batch_id, f"{work_dir}/topics/{name}", "key", values)


def start_standing_results(messages: DataFrame, work_dir: str, width: int = RANGE_WIDTH, trigger: dict | None = None) -> StreamingQuery:
    """Keep the results of a stream of observation messages in ``work_dir``; started again, it goes on where it stopped."""
    writer = messages.writeStream.option("checkpointLocation", f"{work_dir.rstrip('/')}/checkpoint") \
        .foreachBatch(lambda batch, batch_id: take_batch(batch, batch_id, work_dir, width))
    return with_trigger(writer, trigger).start()


def current_results(spark: SparkSession, work_dir: str) -> DataFrame:
    """The results after the newest batch: one row per result and key."""
    stored = _before(spark, f"{work_dir.rstrip('/')}/results", f"{RESULT_SCHEMA}, batch_id long", 1 << 62)
    last = stored.agg(F.max("batch_id")).first()[0]
    return stored.where(F.col("batch_id") == F.lit(last)).drop("batch_id")


def differing_results(stream: DataFrame, batch: DataFrame) -> DataFrame:
    """Rows that only the streams or only the batch computation have; ``side`` says which."""
    return stream.exceptAll(batch).withColumn("side", F.lit("stream")).union(batch.exceptAll(stream).withColumn("side", F.lit("batch")))
