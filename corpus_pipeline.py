"""Turn raw documents into a training mix: filter, de-duplicate, decontaminate, pseudonymise, mix.

Each stage is a function of (spark, docs, data_dir) that returns what it keeps of ``docs`` with the
same columns; the last returns the mix itself. ``run`` writes every stage's result to the shared
scratch folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.llm import benchmark_leaks, near_duplicates, pseudonyms, quality, source_mix
from isotherm.session import materialize


def _packed(docs: DataFrame) -> DataFrame:
    """``docs`` as a column ``document`` and the ``text``, so that no column an operator adds can meet one of theirs."""
    return docs.select(F.struct(F.lit(0).alias("_"), *(name for name in docs.columns if name != "text")).alias("document"), "text")


def _unpacked(packed: DataFrame, names: list[str], changed: bool = False) -> DataFrame:
    """The columns ``names`` of packed documents; ``n_chars`` follows a changed text."""
    columns = {name: F.col("text") if name == "text" else F.col("document")[name].alias(name) for name in names}
    if changed and "n_chars" in columns:
        columns["n_chars"] = F.length("text").cast("long").alias("n_chars")
    return packed.select(*columns.values())


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.train(quality.reviewed_documents(spark, data_dir, docs), "good")
    rated = quality.classify(_packed(docs), model, F.col("document.source"), F.col("document.lang"))
    return _unpacked(rated.where("keep"), docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, and one of rows that are equal in all columns.

    Different documents that share an id, or have none, are told apart by their contents.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64(*docs.columns).alias("contents")).alias("key")
    rows = docs.select(F.struct(*docs.columns).alias("document"), key, "text")
    groups = near_duplicates.near_duplicate_groups(rows, "key")
    kept = groups.where("kept").select("key").distinct()
    return rows.drop("text").join(kept, "key", "left_semi").dropDuplicates(["key"]).select("document.*")


def cut_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts; a document of nothing else goes."""
    found = benchmark_leaks.find_benchmark_leaks(_packed(docs), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    cut = F.size("hit_spans") > 0
    found = found.withColumn("text", F.when(cut, F.col("clean_text")).otherwise(F.col("text")))
    return _unpacked(found.where(~cut | (F.trim("text") != "")), docs.columns, changed=True)


def hide_persons(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms."""
    return _unpacked(pseudonyms.pseudonymise_texts(_packed(docs), pseudonyms.session_key(spark)), docs.columns, changed=True)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training mix: documents as often as their source's target asks for, with shard and place."""
    return source_mix.mixed_texts(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", cut_benchmarks),
    ("personal data", hide_persons),
    ("source mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
