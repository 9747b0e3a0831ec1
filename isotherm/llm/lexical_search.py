"""Find the documents that match each query text best, with exact integer relevance scores.

A document is a vector of impacts, one per term that any query holds: how much the term's occurrences
say about the document, given its length. A term's weight says how rare it is. A score is the sum of
weight times impact over a query's terms, so the best documents have the largest inner products with
the query. Each task takes its documents in order of their vectors' lengths and cuts them into
buckets. By the Cauchy-Schwarz inequality no document of a bucket scores more than the query's length
times that of the bucket's longest vector; if that can't reach the query's tenth best score so far,
the bucket is skipped. In other buckets, documents without any of the query's heaviest terms are passed
over if the rest can't reach it either, and the others are bounded by their heavy coordinates and the
length of the rest. What survives is scored exactly in integers.

Query texts are taken in blocks of bounded size, each of which meets all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotherm.llm.batches import map_text
from isotherm.llm.words import ALPHANUMERIC, U, split_words
from isotherm.session import materialize

#: Query terms that are broadcast at a time, repeats in other queries counted.
BLOCK_TERMS = 1 << 20
#: Vectors that share one bound on their length.
BUCKET_ROWS = 1024
#: Bounds are widened by this factor, which covers rounding.
MARGIN = 1 + 1e-9


def term_counts(texts: pa.Array, vocabulary: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms of all texts in a row with their counts, where each text starts, and how many terms it has with repeats.

    With a sorted ``vocabulary`` of hashes, terms are places in it and others are left out; else hashes.
    """
    words = split_words(texts, ALPHANUMERIC, lower=True)
    text, terms = words.text_of(), words.hashes
    if vocabulary is not None:
        at = np.minimum(np.searchsorted(vocabulary, terms), max(len(vocabulary) - 1, 0))
        known = vocabulary[at] == terms if len(vocabulary) else np.zeros(len(terms), dtype=bool)
        text, terms = text[known], at[known]
        order = np.argsort(text * np.int64(len(vocabulary) + 1) + terms, kind="stable")
    else:
        order = np.lexsort((terms, text))
    text, terms = text[order], terms[order]
    new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (terms[1:] != terms[:-1])))[:len(text)]
    return terms[new], np.diff(np.append(new, len(text))), np.searchsorted(text[new], np.arange(len(texts) + 1)), words.counts


class Queries:
    """A block of queries: their numbers, terms, and the weight of each term."""

    def __init__(self, terms: list[np.ndarray], weights: np.ndarray, n_docs: int, n_terms: int, best: int):
        self.weights, self.n_docs, self.n_terms, self.best = weights, n_docs, max(n_terms, 1), best
        # The heaviest terms come first; a query's length without them shrinks fastest.
        self.terms = [t[np.argsort(-weights[t], kind="stable")] for t in terms]
        self.terms = [t[weights[t] > 0] for t in self.terms]
        self.rest = [np.sqrt(np.append(np.cumsum(weights[t][::-1].astype(float))[::-1], 0.0)) for t in self.terms]

    def impacts(self, counts: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What ``counts`` occurrences say about documents with ``length`` terms each, as integers."""
        norm = 10 + 90 * length * self.n_docs // self.n_terms
        return 1_000_000_000 * counts // (1000 * counts + 8 * norm)

    def lengths(self, terms: np.ndarray, impacts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Length of each document's vector, whose coordinates are impacts times the root of the weight."""
        squares = np.append(0.0, np.cumsum(impacts.astype(float) ** 2 * self.weights[terms]))
        return np.sqrt(np.diff(squares[offsets]))


class Bucket:
    """The vectors of some documents by term: ``rows[first[t]:first[t + 1]]`` hold term ``t``."""

    def __init__(self, ids: np.ndarray, terms: np.ndarray, impacts: np.ndarray, offsets: np.ndarray, lengths: np.ndarray):
        self.ids, self.lengths, self.longest = ids, lengths, lengths.max()
        order = np.argsort(terms, kind="stable")
        self.rows = np.repeat(np.arange(len(ids)), np.diff(offsets))[order]
        self.impacts, self.known = impacts[order], terms[order]

    def stretches(self, terms: np.ndarray) -> Iterator[slice]:
        firsts, ends = np.searchsorted(self.known, terms), np.searchsorted(self.known, terms, side="right")
        return map(slice, firsts.tolist(), ends.tolist())

    def candidates(self, terms: np.ndarray, weights: np.ndarray, rest: np.ndarray, least: int) -> np.ndarray:
        """Documents that may score ``least`` or more, by their heavy coordinates and the length of the rest."""
        heavy = int(np.argmax(rest * self.longest * MARGIN < max(least, 1)))
        part, square = np.zeros(len(self.ids)), np.zeros(len(self.ids))
        seen = np.zeros(len(self.ids), dtype=bool)
        for at, weight in zip(self.stretches(terms[:heavy]), weights[:heavy].tolist()):
            rows, impacts = self.rows[at], self.impacts[at].astype(float)
            part[rows] += weight * impacts
            square[rows] += weight * impacts ** 2
            seen[rows] = True
        found = np.flatnonzero(seen)
        other = np.sqrt(np.maximum(self.lengths[found] ** 2 * MARGIN - square[found], 0))
        return found[(part[found] + rest[heavy] * other) * MARGIN >= least]

    def scores(self, terms: np.ndarray, weights: np.ndarray, found: np.ndarray) -> np.ndarray:
        """Exact scores of the documents ``found``."""
        total = np.zeros(len(self.ids), dtype=np.int64)
        for at, weight in zip(self.stretches(terms), weights.tolist()):
            total[self.rows[at]] += weight * self.impacts[at]
        return total[found]


def _vectors(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Terms and counts of all rows, and where each row starts."""
    offsets = np.append(0, np.cumsum(batch["terms"].value_lengths().to_numpy(zero_copy_only=False))).astype(np.int64)
    return batch["terms"].flatten().to_numpy().astype(np.int64), batch["counts"].flatten().to_numpy().astype(np.int64), offsets


def _search(vectors: DataFrame, queries: Queries) -> DataFrame:
    """Per task, the best documents of each query: ``(query, doc, score)``."""
    shared = vectors.sparkSession.sparkContext.broadcast(queries)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, counts, offsets = _vectors(batch)
            impacts = shared.value.impacts(counts, np.repeat(batch["n"].to_numpy(), np.diff(offsets)))
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(impacts.astype(np.int32)))
            yield pa.RecordBatch.from_pydict({"doc": batch["doc"], "length": shared.value.lengths(terms, impacts, offsets),
                                              "terms": batch["terms"], "counts": lists})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        ids = [np.zeros(0, np.int64)] * len(block.terms)
        scores, least = list(ids), np.ones(len(ids), dtype=np.int64)
        lengths = np.array([rest[0] for rest in block.rest])
        for batch in batches:
            for start in range(0, batch.num_rows, BUCKET_ROWS):
                part = batch.slice(start, BUCKET_ROWS)
                terms, impacts, offsets = _vectors(part)
                bucket = Bucket(part["doc"].to_numpy(), terms, impacts, offsets, part["length"].to_numpy())
                for q in np.flatnonzero(lengths * bucket.longest * MARGIN >= least).tolist():
                    weights = block.weights[block.terms[q]]
                    found = bucket.candidates(block.terms[q], weights, block.rest[q], int(least[q]))
                    if not len(found):
                        continue
                    score = bucket.scores(block.terms[q], weights, found)
                    score, doc = np.append(scores[q], score), np.append(ids[q], bucket.ids[found])
                    order = np.lexsort((doc, -score))[:block.best]
                    order = order[score[order] > 0]
                    scores[q], ids[q] = score[order], doc[order]
                    if len(order) == block.best:
                        least[q] = scores[q][-1]
        yield pa.RecordBatch.from_pydict({"query": np.repeat(np.arange(len(ids), dtype=np.int32), list(map(len, ids))),
                                          "doc": np.concatenate([*ids, np.zeros(0, np.int64)]),
                                          "score": np.concatenate([*scores, np.zeros(0, np.int64)])})

    measured = vectors.mapInArrow(measure, "doc long, length double, terms array<int>, counts array<int>")
    return measured.sortWithinPartitions(F.desc("length"), "doc").mapInArrow(search, "query int, doc long, score long")


def best_documents(docs: DataFrame, queries: DataFrame, id_column: str = "doc_id", text_column: str = "text", query_id: str = "item_id",
                   query_text: str = "text", best: int = 10) -> DataFrame:
    """``(query_id, rank, id_column, score)`` of the ``best`` documents of each query with a score above 0.

    Terms are runs of ASCII letters, digits and all characters beyond ASCII, with A-Z lower-cased.
    Equal scores rank by id, which is a 64-bit integer; documents without an id come last and repeated rows rank as
    further documents. Query rows with the same id are one query with the terms of all; a null id is
    an id of its own. Null and empty texts have no terms: such documents are never found, such queries
    find nothing. The vectors are written to the shared scratch folder, once for each block of queries.
    """
    spark = docs.sparkSession

    def hashes(batch: pa.RecordBatch) -> dict:
        terms, _, offsets, _ = term_counts(batch["text"])
        return {"id": batch["id"], "terms": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(terms.view(np.int64)))}

    id_type = queries.schema[query_id].dataType.simpleString()
    asked = map_text(queries.select(F.col(query_id).alias("id"), F.col(query_text).alias("text")), "text", hashes, f"id {id_type}, terms array<bigint>")
    asked = materialize(asked.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms")), "queries")
    blocks = -(-(asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // BLOCK_TERMS)
    texts = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit((1 << 63) - 1)).alias("doc"), F.col(text_column).alias("text"))

    results = []
    for number in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).toArrow()
        terms = [row.values.to_numpy().view(U) for row in rows["terms"]]
        vocabulary = np.unique(np.concatenate([*terms, np.zeros(0, U)]))
        known = spark.sparkContext.broadcast(vocabulary)

        def describe(batch: pa.RecordBatch) -> dict:
            places, counts, offsets, n = term_counts(batch["text"], known.value)
            offsets = pa.array(offsets, pa.int32())
            return {"doc": batch["doc"], "n": pa.array(n, pa.int64()), "terms": pa.ListArray.from_arrays(offsets, pa.array(places, pa.int32())),
                    "counts": pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int32()))}

        vectors = materialize(map_text(texts, "text", describe, "doc long, n long, terms array<int>, counts array<int>"), "vectors")
        n_docs, n_terms = vectors.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
        held = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
        in_docs = np.zeros(len(vocabulary), dtype=np.int64)
        in_docs[held["term"].to_numpy()] = held["count"].to_numpy()
        weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * in_docs + 1))).astype(np.int64)
        block = Queries([np.searchsorted(vocabulary, t) for t in terms], weights, n_docs, n_terms or 0, best)
        names = spark.createDataFrame(pa.table({"query": pa.array(range(len(terms)), pa.int32()), "id": rows["id"]}))
        results.append(materialize(_search(vectors, block).join(F.broadcast(names), "query").select("id", "doc", "score"), "found"))
    if not results:
        results = [spark.createDataFrame([], f"id {id_type}, doc long, score long")]
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    order = Window.partitionBy("id").orderBy(F.desc("score"), "doc")
    found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    doc = F.when(F.col("doc") < (1 << 63) - 1, F.col("doc"))
    return found.select(F.col("id").alias(query_id), "rank", doc.alias(id_column), "score")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item, to see what a model may have learned about it."""
    return best_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
