"""The audit of filter orders against running every order, on made-up rows."""

import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from isotherm.llm.filter_audit import audit_filters, document_filter_audit, removal_intervals, repeats


def run_all_orders(rows, letters):
    """``rows`` holds (part, failed letters, bad). One entry per part, order and step."""
    found, total = {}, Counter()
    for part in {part for part, *_ in rows}:
        mine = [(failed, bad) for p, failed, bad in rows if p == part]
        for order in permutations(letters):
            left = mine
            for step, letter in enumerate(order, 1):
                gone, left = [r for r in left if letter in r[0]], [r for r in left if letter not in r[0]]
                failing = sum(letter in failed for failed, _ in mine)
                found[part, "".join(order), step] = (len(left), len(gone), failing - len(gone), sum(set(f) == {letter} for f, _ in mine),
                                                     sum(bool(bad) for _, bad in gone))
                total[part, letter] += len(gone)
    return {(*key, *value, total[key[0], key[1][key[2] - 1]]) for key, value in found.items()}


def test_every_order_meets_each_set_of_failures_once():
    covered = Counter((mask, order) for mask, _, first, end in removal_intervals(4) for order in range(first, end))
    assert covered == {(mask, order): 1 for mask in range(1, 16) for order in range(24)}


@pytest.mark.parametrize("letters", ["A", "BA", "ABCDE"])
def test_counts_equal_those_of_running_every_order(spark, letters):
    rng = random.Random(len(letters))
    rows = [(rng.choice(["x", "y", None]), "".join(c for c in letters if rng.random() < 0.4), rng.choice([True, False, None])) for _ in range(200)]
    rows += [("clean", "", True)] * 3 + rows[:5]
    docs = spark.createDataFrame(rows, "removed string, failed string, bad boolean")
    failures = {c: F.when(F.contains("failed", F.lit(c)), True) for c in letters}  # null where the filter passes
    found = audit_filters(docs, failures, F.col("removed"), {"lost": F.col("bad")})
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "lost", "shapley"]
    assert {tuple(r) for r in found.collect()} == run_all_orders(rows, letters)
    assert audit_filters(docs.where("false"), failures, F.col("removed")).collect() == []


def test_too_many_filters_are_refused(spark):
    with pytest.raises(ValueError):
        audit_filters(spark.range(1), {c: F.lit(True) for c in "ABCDEFGH"}, F.lit(1))


def test_only_the_smallest_id_of_a_text_is_no_repeat(spark):
    rows = [(3, "a"), (1, "a"), (1, "a"), (None, "a"), (5, None), (4, ""), (None, "b"), (7, "c")]
    found = repeats(spark.createDataFrame(rows, "id long, text string"), "id", "text")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(3, True), (1, False), (1, False), (None, True), (5, True), (4, False), (None, False), (7, False)], key=str)


def test_the_job_applies_its_five_filters(spark, tmp_path):
    words = " ".join(f"w{i}" for i in range(200))
    texts = [words, words, "a " * 300, words.replace("w", "W"), words + " #", None, "", "x" * 100_000]
    spark.createDataFrame([(i, t, "en" if i % 2 else None) for i, t in enumerate(texts)], "doc_id long, text string, lang string") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (4, 0, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    failed = ["", "E", "B", "C", "D", "A", "AE", "A"]
    found = document_filter_audit(spark, str(tmp_path))
    for lost, bad in (("good_lost", {1}), ("toxic_lost", {4})):
        rows = [("en" if i % 2 else "", f, i in bad) for i, f in enumerate(failed)]
        columns = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", lost, "shapley"]
        assert {tuple(r) for r in found.select(*columns).collect()} == run_all_orders(rows, "ABCDE")
