"""Decide which documents to keep from their text and from the sites they come from.

A document classifier weighs what the text shows: words that reviewers' verdicts depend on, and the
text's shape. Sites add prior knowledge. Each host has a rate of good documents, each path below it
another; both are estimated from the classifier's probabilities over the whole corpus. Hierarchical
empirical Bayes shrinks them: a path with few documents follows its host, a host with few documents
follows the corpus, and how strongly is estimated from how much the rates differ. A document's
posterior is its own evidence on top of its path's rate.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from isotherm.llm.batches import add_columns, map_text
from isotherm.llm.words import ALPHANUMERIC, SPACED, U, mix, split_words
from isotherm.session import materialize

#: Labelled documents that the classifier is fitted on, at most.
TRAINING_ROWS = 20_000
#: A feature must occur in so many labelled documents and be this unlikely by chance (chi-squared).
RARE, SIGNIFICANT = 8, 20.0
_SHAPES = 16
#: Texts are described in slices of so many bytes, for which a worker needs about 40 times the memory.
SLICE = 2 << 20


def shape(data: np.ndarray, offsets: np.ndarray, words: np.ndarray, different: np.ndarray) -> np.ndarray:
    """Per text the shares of capitals, digits and marks, the mean word length and how often words are new."""
    kinds = ((data >= 65) & (data <= 90), (data >= 48) & (data <= 57), ~ALPHANUMERIC[data] & SPACED[data], SPACED[data])
    found = np.column_stack([np.diff(np.append(0, np.cumsum(kind, dtype=np.int32))[offsets]) for kind in kinds])
    solid = np.maximum(found[:, 3], 1)
    return np.column_stack((found[:, :3] / solid[:, None], np.minimum(found[:, 3] / np.maximum(words, 1) / 32, 1),
                            different / np.maximum(words, 1)))


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all texts in a row and where each text starts: its distinct words and shape bins."""
    words = split_words(texts, ALPHANUMERIC, lower=True)
    text = words.text_of()
    order = np.lexsort((words.hashes, text))
    text, hashes = text[order], words.hashes[order]
    new = np.concatenate(([True], (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])))[:len(text)]
    text, hashes = text[new], hashes[new]
    different = np.bincount(text, minlength=len(texts))
    shapes = shape(words.data, words.offsets, words.counts, different)
    bins = np.floor(np.sqrt(shapes) * (_SHAPES - 1)).astype(U) + np.arange(shapes.shape[1], dtype=U) * U(_SHAPES)
    hashes = np.concatenate((hashes, mix(bins + U(1)).ravel()))
    text = np.concatenate((text, np.repeat(np.arange(len(texts)), shapes.shape[1])))
    order = np.argsort(text, kind="stable")
    return hashes[order], np.searchsorted(text[order], np.arange(len(texts) + 1))


def fit(hashes: np.ndarray, offsets: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Logistic regression on the significant features: their numbers, weights and the constant."""
    ordered = np.sort(hashes)
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))[:len(ordered)]
    seen = np.diff(np.append(first, len(ordered)))
    known, seen = ordered[first[seen >= RARE]], seen[seen >= RARE]
    del ordered, first
    row = np.repeat(np.arange(len(good), dtype=np.int32), np.diff(offsets))
    column = np.searchsorted(known, hashes).astype(np.int32)
    frequent = column < len(known)
    frequent[frequent] = known[column[frequent]] == hashes[frequent]
    row, column = row[frequent], column[frequent]
    n, total = len(good), good.sum()
    in_good = np.bincount(column, weights=good[row], minlength=len(known))
    expected = seen * total / max(n, 1)
    spread = expected * (1 - total / max(n, 1)) * (1 - seen / max(n, 1))
    chosen = np.flatnonzero((in_good - expected) ** 2 > SIGNIFICANT * np.maximum(spread, 1e-9))
    place = np.full(len(known), -1)
    place[chosen] = np.arange(len(chosen))
    used = place[column] >= 0
    row, column = row[used], place[column][used]
    weights, constant = np.zeros(len(chosen)), float(np.log((total + 1) / (n - total + 1)))
    steps, constant_steps = np.full(len(chosen), 1e-6), 1e-6
    for _ in range(300):
        error = good - 1 / (1 + np.exp(-np.clip(np.bincount(row, weights=weights[column], minlength=n) + constant, -30, 30)))
        slope = np.bincount(column, weights=error[row], minlength=len(chosen)) - 0.5 * weights
        steps += slope ** 2
        constant_steps += error.sum() ** 2
        weights += 0.5 * slope / np.sqrt(steps)
        constant += 0.5 * error.sum() / np.sqrt(constant_steps)
    return known[chosen], weights, constant


def train(docs: DataFrame, good_column: str, id_column: str = "doc_id", text_column: str = "text",
          most: int = TRAINING_ROWS) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit the classifier on rows whose ``good_column`` is not null, at most ``most`` of them, chosen by id."""
    rows = docs.where(F.col(good_column).isNotNull() & F.col(text_column).isNotNull()) \
        .select(F.col(text_column).alias("text"), F.col(good_column).cast("int").alias("good"), F.xxhash64(id_column).alias("place"))
    last = rows.select("place").orderBy("place").limit(most).agg(F.max("place")).first()[0]

    def describe(batch: pa.RecordBatch) -> dict:
        hashes, offsets = features(batch["text"])
        return {"good": batch["good"], "features": pa.ListArray.from_arrays(offsets.astype(np.int32), hashes.view(np.int64))}

    rows = map_text(rows.where(F.col("place") <= F.lit(last)), "text", describe, "good int, features array<bigint>", limit=SLICE)
    sample = rows.limit(most).toArrow()
    good = sample["good"].to_numpy().astype(float)
    lists = sample["features"].chunks
    del sample
    hashes = np.concatenate([np.zeros(0, U), *(part.flatten().to_numpy().view(U) for part in lists)])
    lengths = [part.value_lengths().to_numpy(zero_copy_only=False) for part in lists]
    del lists
    return fit(hashes, np.append(0, np.cumsum(np.concatenate([np.zeros(0, np.int64), *lengths]))), good)


def _logit(rate: Column) -> Column:
    return F.log(rate / (1 - rate))


def _strength(groups: DataFrame, rate: str, prior: Column) -> Column:
    """Beta prior weight by the method of moments: small if the groups' rates differ beyond chance."""
    weight = F.sum("n")
    apart = F.sum(F.col("n") * F.pow(F.col(rate) - prior, 2)) / weight
    chance = F.sum(prior * (1 - prior)) / weight
    between = F.greatest(apart - chance, F.lit(1e-4))
    inner = F.sum(F.col("n") * prior * (1 - prior)) / weight
    return F.greatest(inner / between - 1, F.lit(1.0))


def site_rates(scored: DataFrame) -> DataFrame:
    """Rates of good documents per ``(host, path)`` of rows with a probability ``p``, shrunk level by level."""
    paths = materialize(scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("p").alias("good")), "paths")
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good")).withColumn("rate", F.col("good") / F.col("n"))
    overall = paths.agg((F.sum("good") / F.sum("n")).alias("rate")).first()["rate"]
    if overall is None:
        return paths.select("host", "path", "n", "good", F.lit(0.5).alias("host_rate"), F.lit(1.0).alias("strength"), F.lit(0.5).alias("overall"))
    prior = F.lit(float(overall))
    host_strength = hosts.agg(_strength(hosts, "rate", prior).alias("m")).first()["m"]
    hosts = hosts.select(F.col("host").alias("of"), ((F.col("good") + host_strength * prior) / (F.col("n") + host_strength)).alias("host_rate"))
    joined = paths.join(hosts, F.col("host").eqNullSafe(F.col("of"))).drop("of").withColumn("rate", F.col("good") / F.col("n"))
    strength = joined.agg(_strength(joined, "rate", F.col("host_rate")).alias("m")).first()["m"]
    return joined.select("host", "path", "n", "good", "host_rate", F.lit(float(strength)).alias("strength"), prior.alias("overall"))


def classify(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float], host: Column, path: Column, text_column: str = "text",
             least: float = 0.5) -> DataFrame:
    """``docs`` with ``evidence``, ``site_rate``, ``quality`` and ``keep`` added; columns of these names are replaced.

    ``evidence`` is the text's log-odds of being good, ``site_rate`` the shrunken rate of its path
    without the document itself, ``quality`` the posterior probability; ``keep`` is true from
    ``least`` on. Null and empty texts have the evidence of a text without words. Null hosts and
    paths are sites of their own. ``docs`` is read twice, for the sites' rates and for the result, so
    that no copy of the texts has to be stored in between.
    """
    known, weights, constant = model
    order = np.argsort(known)
    known, weights = known[order], weights[order]

    def weigh(texts: pa.Array) -> dict:
        hashes, offsets = features(texts)
        if not len(known):
            return {"evidence": pa.array(np.full(len(texts), constant))}
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        sums = np.concatenate(([0.0], np.cumsum(np.where(known[at] == hashes, weights[at], 0.0))))
        return {"evidence": pa.array(np.diff(sums[offsets]) + constant)}

    names = [c for c in docs.columns if c.lower() not in ("evidence", "site_rate", "quality", "keep")]
    good = (1 / (1 + F.exp(-F.col("evidence")))).alias("p")
    sites = docs.select(host.alias("host"), path.alias("path"), F.col(text_column).alias("text"))
    schema = StructType([sites.schema["host"], sites.schema["path"], StructField("evidence", DoubleType())])
    rated = map_text(sites, "text", lambda batch: {"host": batch["host"], "path": batch["path"]} | weigh(batch["text"]), schema, limit=SLICE)
    rates = site_rates(rated.select("host", "path", good)) \
        .select(F.col("host").alias("h"), F.col("path").alias("q"), "n", "good", "host_rate", "strength", "overall")
    scored = add_columns(docs.select(*names), text_column, lambda batch: weigh(batch[text_column]), "evidence double", SLICE) \
        .select(F.struct(*names).alias("row"), host.alias("host"), path.alias("path"), "evidence", good)
    found = scored.join(rates, F.col("host").eqNullSafe(F.col("h")) & F.col("path").eqNullSafe(F.col("q")))
    rate = (F.col("good") - F.col("p") + F.col("strength") * F.col("host_rate")) / (F.col("n") - 1 + F.col("strength"))
    rate = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), rate))
    overall = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), F.col("overall")))
    quality = 1 / (1 + F.exp(-(F.col("evidence") + _logit(rate) - _logit(overall))))
    return found.select(*(F.col("row")[name].alias(name) for name in names), "evidence", rate.alias("site_rate"), quality.alias("quality")) \
        .withColumn("keep", F.col("quality") >= least)


def reviewed_documents(spark: SparkSession, data_dir: str, docs: DataFrame | None = None) -> DataFrame:
    """``doc_id``, ``text`` and ``good`` of the documents that reviewers labelled: good means good and not toxic."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where("doc_id is not null").groupBy("doc_id") \
        .agg(((F.min("quality") == 1) & (F.max("toxic") == 0)).alias("good"))
    labels = labels.where("good is not null").orderBy(F.xxhash64("doc_id")).limit(TRAINING_ROWS)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet") if docs is None else docs
    return docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its evidence, site rate and quality, and whether to keep it; sources are hosts, languages their paths."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train(reviewed_documents(spark, data_dir), "good")
    narrow = docs.select("doc_id", "source", "lang", "text")
    return classify(narrow, model, F.col("source"), F.col("lang")).drop("text")
