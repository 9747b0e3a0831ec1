"""The pipeline keeps clean documents, one of each group, and drops or changes the rest. All texts are made up."""

import random

import pytest

import corpus_pipeline

WORDS = [f"word{i}" for i in range(500)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng, path = random.Random(2), str(tmp_path_factory.mktemp("corpus"))
    make = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    leak = make(30)
    rows = [(i, make(80), "en", f"src{i % 3}", 0) for i in range(200)]
    rows += [(200 + i, "cheap pills now " + make(60), "en", "src0", 0) for i in range(60)]
    rows += [(300, rows[0][1], "en", "src1", 0), (301, make(20) + " " + leak + " " + make(20), "en", "src1", 0),
             (302, make(50) + " some.one7@mail.example.com", None, None, None), (303, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    labels = [(i, 1, 0) for i in range(100)] + [(200 + i, 0, 0) for i in range(40)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path, leak


def test_stages_take_effect(spark, folder):
    path, leak = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, path)
        assert found.columns == docs.columns
        docs = corpus_pipeline.materialize(found)
        kept[name] = {row.doc_id: row.text for row in docs.collect()}
    assert not any(200 <= i < 260 for i in kept["quality classifier"]) and set(range(200)) <= set(kept["quality classifier"])
    assert 300 in kept["quality classifier"] and 300 not in kept["near duplicates"] and 0 in kept["near duplicates"]
    assert leak in kept["near duplicates"][301] and leak not in kept["benchmark decontamination"][301]
    assert "some.one7@" in kept["benchmark decontamination"][302] and "some.one7@" not in kept["personal data"][302]


def test_whole_run_returns_the_mix(spark, folder):
    mixed = corpus_pipeline.run(spark, folder[0])
    assert {"doc_id", "text", "shard", "place"} <= set(mixed.columns)
    assert mixed.where("text is null").isEmpty() and mixed.count() > 200


def test_odd_rows_and_clashing_names_pass_every_stage(spark, folder, tmp_path):
    """Rows without ids, with shared ids, repeated rows, and columns named like those that operators add."""
    path, rng = folder[0], random.Random(9)
    texts = [" ".join(rng.choice(WORDS) for _ in range(60)) for _ in range(4)]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[3]), (9, None), (9, None), (None, None), (10, "")]
    added = ["quality", "keep", "evidence", "site_rate", "n_words", "item_ids", "hit_spans", "clean_text", "replaced", "shard", "place", "document", "key"]
    schema = "doc_id long, text string, lang string, source string, " + ", ".join(f"`{name}` string" for name in added)
    docs = spark.createDataFrame([(*row, "en", "src1", *["mine"] * len(added)) for row in rows], schema)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        if name == "quality classifier":
            assert stage(spark, docs, path).columns == docs.columns
            continue  # texts without words may go
        docs = corpus_pipeline.materialize(stage(spark, docs, path))
        found = docs.collect()
        assert sorted([(r.doc_id, r.text) for r in found], key=str) == sorted(
            [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (9, None), (None, None), (10, "")], key=str), name
        assert all(r[column] == "mine" for r in found for column in added), name
    mixed = corpus_pipeline.mix(spark, docs, path)
    assert {r.doc_id for r in mixed.collect()} == {None, 7} and dict(mixed.dtypes)["shard"] == "int"
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), path).collect() == []


def test_shards_come_in_shuffled_order(spark, folder):
    rows = corpus_pipeline.mix(spark, spark.read.parquet(f"{folder[0]}/documents.parquet"), folder[0]).select("shard", "place").collect()
    assert rows == sorted(rows) and len({r.shard for r in rows}) > 1
