"""Show how quality filters interact: what each removes in every order they could run in.

A document that fails several filters is removed by whichever of them comes first. For every set of
failed filters, the orders in which one of them removes at a given step are those that share a
beginning: other filters first, then this one. In lexicographic order such permutations are
neighbours, so each beginning is one interval of permutation numbers (their Lehmer ranks). A set's
document counts are added where its intervals start and subtracted where they end; running sums over
the ranks then give what every filter removes at every step of every order. The documents are read
once, whatever the number of orders.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotherm.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: More filters than this have too many orders to report.
MOST_FILTERS = 7


def removal_intervals(n: int) -> list[tuple[int, int, int, int]]:
    """``(mask, step, first, end)``: failing the filters of ``mask`` removes a document at ``step`` in orders ``first`` to ``end - 1``.

    Bit i of a mask stands for filter i; steps count from 1. Each order occurs once for each mask but 0.
    """
    found = []
    for step in range(1, n + 1):
        width = factorial(n - step)
        for number, beginning in enumerate(permutations(range(n), step)):
            others = [1 << i for i in range(n) if i not in beginning]
            masks = [1 << beginning[-1]]
            for bit in others:
                masks += [mask | bit for mask in masks]
            found += [(mask, step, number * width, (number + 1) * width) for mask in masks]
    return found


def audit_filters(docs: DataFrame, failures: dict[str, Column], part: Column, losses: dict[str, Column] | None = None) -> DataFrame:
    """One row per part, order of the filters and step, also where nothing is removed.

    ``failures`` maps a letter per filter to its failure condition; a null condition is no failure.
    ``losses`` maps column names to conditions: such a column counts the removed documents that meet
    its condition. Columns: ``part``, ``filter_order`` (the letters), ``step`` (from 1), ``kept`` after
    the step, ``removed`` by it, ``redundant`` (failing its filter, removed earlier), ``unique_fails``
    (failing its filter only), the losses, and ``shapley``, what its filter removes summed over all
    orders. Every row counts, repeated ones too; a null part is a part of its own; a table without rows
    has no parts. At most seven filters.
    """
    letters = "".join(failures)
    n, losses = len(letters), losses or {}
    if not 1 <= n <= MOST_FILTERS or n != len(failures):
        raise ValueError(f"between one and {MOST_FILTERS} filters, named by one letter each")
    spark, amounts = docs.sparkSession, ["removed", *losses]
    mask = sum((F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(failures.values())), F.lit(0))
    counts = docs.select(part.alias("part"), mask.alias("mask"), *(condition.alias(name) for name, condition in losses.items())) \
        .groupBy("part", "mask").agg(F.count("*").alias("removed"), *(F.count_if(name).alias(name) for name in losses))
    counts = materialize(counts, "failures")

    intervals = spark.createDataFrame(removal_intervals(n), "mask int, step int, first int, end int")
    ends = F.explode(F.array(F.struct(F.col("first").alias("rank"), F.lit(1).alias("sign")), F.struct(F.col("end").alias("rank"), F.lit(-1).alias("sign"))))
    changes = counts.join(F.broadcast(intervals), "mask").withColumn("at", ends) \
        .select("part", "step", "at.rank", *((F.col(name) * F.col("at.sign")).alias(name) for name in amounts))

    fails = [F.sum(F.when(F.col("mask").bitwiseAND(1 << i) != 0, F.col("removed")).otherwise(0)) for i in range(n)]
    alone = [F.sum(F.when(F.col("mask") == 1 << i, F.col("removed")).otherwise(0)) for i in range(n)]
    parts = counts.groupBy("part").agg(F.sum("removed").alias("total"), F.array(*fails).alias("fails"), F.array(*alone).alias("alone"))
    orders = F.array(*(F.lit("".join(order)) for order in permutations(letters)))
    steps = parts.select("part", "total", "fails", "alone", F.posexplode(orders).alias("rank", "filter_order")) \
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(n))))

    same = F.col("part").eqNullSafe(F.col("of")) & (F.col("rank") == F.col("at_rank")) & (F.col("step") == F.col("at_step"))
    changes = changes.groupBy(F.col("part").alias("of"), F.col("rank").alias("at_rank"), F.col("step").alias("at_step")) \
        .agg(*(F.sum(name).alias(name) for name in amounts))
    upto = Window.partitionBy("part", "step").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    found = steps.join(changes, same, "left").drop("of", "at_rank", "at_step")
    found = found.withColumns({name: F.sum(F.coalesce(name, F.lit(0))).over(upto) for name in amounts})

    place = F.instr(F.lit(letters), F.substring("filter_order", F.col("step"), F.lit(1)))
    gone = F.sum("removed").over(Window.partitionBy("part", "rank").orderBy("step").rowsBetween(Window.unboundedPreceding, 0))
    return found.withColumn("filter", place).select(
        "part", "filter_order", "step", (F.col("total") - gone).alias("kept"), "removed",
        (F.element_at("fails", F.col("filter")) - F.col("removed")).alias("redundant"), F.element_at("alone", F.col("filter")).alias("unique_fails"),
        *losses, F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley"))


def repeats(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``docs`` with ``repeated``: whether a row with a smaller id has the same text; null texts count as empty.

    Only ids and SHA-256 digests are shuffled. Rows without an id come after all others.
    """
    docs = docs.withColumn("digest", F.unhex(F.sha2(F.coalesce(text_column, F.lit("")), 256))).drop(text_column)
    docs = materialize(docs, "digests")
    first = docs.groupBy(F.col("digest").alias("same")).agg(F.min(id_column).alias("first"))
    found = docs.join(first, (F.col("digest") == F.col("same")) & F.col(id_column).eqNullSafe(F.col("first")), "left")
    return found.withColumn("repeated", F.col("same").isNull()).drop("same", "first", "digest")


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How five text filters interact per language, and which good and toxic documents each removes.

    A: under 200 words. B: less than half of the words are different. C: over 3 % capitals. D: holds
    one of # $ % & * |. E: a smaller id has the same text. Null texts and languages count as empty.
    """
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    docs = docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("lang"), F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda word: F.xxhash64(word)).alias("words"))
    docs = docs.select("doc_id", "text", "lang", (F.size("words") < 200).alias("short"),
                       (100 * F.size(F.array_distinct("words")) < 50 * F.size("words")).alias("repetitive"),
                       (100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.char_length(text)).alias("shouting"),
                       text.rlike("[#$%&*|]").alias("marked"))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").groupBy("doc_id") \
        .agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    docs = repeats(docs, "doc_id", "text").join(labels, "doc_id", "left")
    failures = dict(zip("ABCDE", map(F.col, ("short", "repetitive", "shouting", "marked", "repeated"))))
    return audit_filters(docs, failures, F.col("lang"), {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")})
