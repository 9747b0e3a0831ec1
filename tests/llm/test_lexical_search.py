"""The lexical search against scoring every document, on made-up texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from isotherm.llm import lexical_search
from isotherm.llm.lexical_search import Bucket, Queries, benchmark_search, best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def score_all(docs, queries, best=10):
    held = [(doc, Counter(terms_of(text))) for doc, text in docs]
    n_docs, n_terms = sum(1 for _, c in held if c), sum(sum(c.values()) for _, c in held)
    in_docs = Counter(term for _, c in held for term in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in in_docs.items()}
    asked = {}
    for query, text in queries:
        asked.setdefault(query, set()).update(terms_of(text))
    found = []
    for query, terms in asked.items():
        scores = []
        for doc, c in held:
            norm = 10 + 90 * sum(c.values()) * n_docs // max(n_terms, 1)
            score = sum(weight[t] * (10 ** 9 * c[t] // (1000 * c[t] + 8 * norm)) for t in terms if t in c)
            scores += [(-score, doc is None, doc)] if score > 0 else []
        found += [(query, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:best], 1)]
    return sorted(found, key=str)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    words = [f"w{int(rng.paretovariate(0.6)) % 900}" for _ in range(5000)] + ["É", "Ü9", "x-Y"]
    docs = [(i, " ".join(rng.choice(words) for _ in range(rng.choice([3, 30, 200])))) for i in range(3000)]
    docs += [(5000, None), (5001, ""), (5002, "?!"), (5003, "w1 " * 40_000), (None, docs[7][1]), docs[8], docs[8], (5004, docs[8][1].upper())]
    queries = [(i, " ".join(rng.choice(words) for _ in range(12))) for i in range(30)] + [
        (40, None), (41, "nowhere"), (42, docs[8][1]), (42, "and more"), (None, "w1 w2 W3"), (43, "w1")]
    return docs, queries


def test_ranks_equal_those_of_scoring_every_document(spark, texts):
    docs = spark.createDataFrame([(*row, "mine") for row in texts[0]], "doc_id long, text string, score string").coalesce(1)
    queries = spark.createDataFrame(texts[1], "item_id long, text string")
    found = best_documents(docs, queries)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == score_all(*texts)
    assert best_documents(docs.where("false"), queries).collect() == []
    assert best_documents(docs, queries.where("false")).collect() == []


def test_queries_in_several_blocks_find_the_same(spark, texts, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 150)
    docs, queries = spark.createDataFrame(texts[0], "doc_id long, text string"), spark.createDataFrame(texts[1], "item_id long, text string")
    assert sorted(map(tuple, best_documents(docs, queries, best=3).collect()), key=str) == score_all(*texts, best=3)


def test_bounds_lose_no_document_and_pass_over_most():
    rng = np.random.default_rng(4)
    weights = rng.integers(1, 9000, 300)
    counts = rng.poisson(0.05, (800, 300)) + (rng.random((800, 300)) < 0.01) * 5
    block = Queries([rng.choice(300, 12, replace=False) for _ in range(50)], weights, 800, int(counts.sum()), 10)
    rows, terms = np.nonzero(counts)
    offsets = np.searchsorted(rows, np.arange(801))
    impacts = block.impacts(counts[rows, terms], np.repeat(counts.sum(axis=1), np.diff(offsets)))
    bucket, passed = Bucket(np.arange(800), terms, impacts, offsets, block.lengths(terms, impacts, offsets)), 0
    full = np.zeros((800, 300), dtype=np.int64)
    full[rows, terms] = impacts * weights[terms]
    for asked, rest in zip(block.terms, block.rest):
        scores = full[:, asked].sum(axis=1)
        least = int(np.sort(scores)[-10])
        found = bucket.candidates(asked, weights[asked], rest, least)
        assert set(np.flatnonzero(scores >= least)) <= set(found)
        assert (bucket.scores(asked, weights[asked], found) == scores[found]).all()
        passed += 800 - len(found)
    assert passed > 800 * 50 / 2


def test_the_job_reads_documents_and_benchmark(spark, tmp_path):
    spark.createDataFrame([(1, "a b"), (2, "c"), (3, "A")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("i", "a")], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert [(r["item_id"], r["rank"], r["doc_id"]) for r in benchmark_search(spark, str(tmp_path)).orderBy("rank").collect()] == [("i", 1, 3), ("i", 2, 1)]
