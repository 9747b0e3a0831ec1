"""Each corpus operator against a plain version of itself on small tables with odd rows.

All texts, vectors, secrets and personal data here are made up for the tests.
"""

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from isotherm.llm import (benchmark_leaks, language_scores, near_duplicates, pseudonyms, quality, repeated_passages,
                          secret_scan, similar_vectors, source_mix, token_counts, words)

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
WORDS = [f"w{i}" for i in range(400)] + ["é", "Ünïcode", "X", "don't", "日本"]


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Null, empty, blank and very long texts, exact and near copies, shared passages, repeated rows."""
    rng = random.Random(3)
    base, shared = sentence(rng, 120), sentence(rng, 45)
    near = base.split()
    near[60] = "changed"
    rows = [None, "", " \t\n", "one", "one", "two words", base, base.upper(), " ".join(near), sentence(rng, 30) + " " + shared,
            shared + "\n" + sentence(rng, 10), sentence(rng, 20_000), "x" * 5000, shared + " " + shared]
    rows += [sentence(rng, rng.randint(1, 80)) for _ in range(30)]
    return [(i, text, "src%d" % (i % 4) if i % 7 else None, "other text") for i, text in enumerate(rows)] + [(3, "one", "src3", "other text")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with an extra column whose name operators also use."""
    return spark.createDataFrame(texts, "doc_id long, text string, source string, n_words string").repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, source string, n_words string")


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_repeated_passages_match_a_count_of_all_windows(docs, no_docs, texts):
    size, counts = 20, Counter()
    split = [SPACED.findall(text or "") for _, text, *_ in texts]
    for words in split:
        counts.update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    want = []
    for (doc_id, *_), words in zip(texts, split):
        gone = set()
        for i in range(len(words) - size + 1):
            if counts[tuple(words[i:i + size])] > 1:
                gone.update(range(i, i + size))
        want.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    assert any(row[2] for row in want)
    assert rows_of(repeated_passages.remove_repeated_passages(docs, window=size)) == sorted(want, key=str)
    assert rows_of(repeated_passages.remove_repeated_passages(no_docs)) == []


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_every_prefix_has_the_tokenizers_count(docs, no_docs, spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, counter = Tokenizer.from_file(path), token_counts.PrefixCounts(path)
    parts = ["a", " the", "'re", "'l", "'", " ", "  ", "\n", "\x1c", "\xa0", "é", "日本", "12", "!!", "<|endoftext|>", "<|end", "́"]
    rng = random.Random(5)
    for _ in range(300):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 9)))
        want = [len(e.ids) for e in tokenizer.encode_batch([text[:i] for i in range(1, len(text) + 1)], add_special_tokens=False)]
        assert counter.of(text).tolist() == want, repr(text)
    counted = token_counts.prefix_token_counts(docs, path).join(docs.distinct(), "doc_id")
    for row in counted.collect():
        assert row.n_tokens == len(tokenizer.encode(row.text or "", add_special_tokens=False).ids)
    cut = token_counts.prefix_token_counts(spark.createDataFrame([(1, "Hello there, you")], "doc_id int, text string"), path).select(
        token_counts.tokens_of_prefix(F.col("prefix_tokens"), 5), token_counts.longest_prefix_within(F.col("prefix_tokens"), 2)).first()
    assert cut[0] == len(tokenizer.encode("Hello").ids) and len(tokenizer.encode("Hello there, you"[:cut[1]]).ids) <= 2
    assert rows_of(token_counts.prefix_token_counts(no_docs, path)) == []


def test_near_duplicates_match_all_pairs(docs, no_docs, texts):
    def shingles(text):
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = SPACED.findall(words)
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets, group = [shingles(text) for _, text, *_ in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min(texts[i][0] for i in range(len(texts)) if group[i] == g) for g in group}
    want = [(row[0], len(s), least[g], row[0] == least[g]) for row, s, g in zip(texts, sets, group)]
    assert sum(not row[3] for row in want) >= 3
    assert rows_of(near_duplicates.near_duplicate_groups(docs)) == sorted(want, key=str)
    assert rows_of(near_duplicates.near_duplicate_groups(no_docs)) == []


def test_a_chain_and_a_crowd_of_near_copies_are_one_group_each(spark):
    rng = random.Random(11)
    words, crowd, rows = sentence(rng, 200).split(), sentence(rng, 200).split(), []
    for i in range(12):  # each differs from the one before in one more word
        words = [*words[:i * 15], f"new{i}", *words[i * 15 + 1:]]
        rows.append((i, " ".join(words)))
    for i in range(300):
        rows.append((100 + i, " ".join([*crowd[:i % 190], f"own{i}", *crowd[i % 190 + 1:]])))
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id int, text string"))
    assert {row.component_id for row in found.collect()} == {0, 100}


def test_benchmark_leaks_match_a_search_for_every_window(spark, docs, no_docs):
    items = spark.createDataFrame([(1, " ".join(WORDS[:14])), (2, "w9 w8, w7"), (3, None), (4, "..."), (None, "w1 w2")], "item_id int, text string")
    texts = [(1, "Start. " + " ".join(WORDS[2:13]) + " end"), (2, "W9 w8 w7 w6; w9-w8-w7"), (3, None), (4, "w9 w8"), (5, "")]
    found = benchmark_leaks.find_benchmark_leaks(spark.createDataFrame(texts, "doc_id int, text string"), items, window=10)
    got = {row.doc_id: (row.n_words, row.item_ids, row.hit_spans, row.clean_text) for row in found.collect()}
    assert got == {1: (13, ["1"], [[1, 12]], "Start.  end"), 2: (7, ["2"], [[0, 3], [4, 7]], " w6; "), 3: (0, [], [], None),
                   4: (2, [], [], "w9 w8"), 5: (0, [], [], "")}
    assert found.columns[:2] == ["doc_id", "text"]
    assert benchmark_leaks.find_benchmark_leaks(no_docs, items).count() == 0
    assert benchmark_leaks.find_benchmark_leaks(docs, items.limit(0)).where(F.size("hit_spans") > 0).isEmpty()


def test_index_finds_all_occurrences():
    rng = np.random.default_rng(2)
    text = rng.integers(1, 4, 500)
    index = benchmark_leaks.FMIndex(text, 3)
    for size in (1, 2, 5):
        phrase = text[37:37 + size]
        low, high = index.search(phrase[None, :].astype(np.int32))
        places = sorted(index.locate(np.arange(low[0], high[0])).tolist())
        assert places == [i for i in range(500 - size + 1) if (text[i:i + size] == phrase).all()]


def test_secrets_match_the_plain_patterns(spark, no_docs):
    texts = ["PassWord = 'abcdefgh12'", "token: secret: abcdefgh", "api_key=short", "see AKIA" + "Q7" * 8 + " here", "AKIAQ", "f" * 31, "0f" * 16 + "g",
             None, "", "é Secret:abcdefghi AKIA" + "Z" * 12, "-----BEGIN RSA PRIVATE KEY-----", "paſſword=abcdefghij"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {row.doc_id: [tuple(s) for s in row.secrets] for row in secret_scan.find_secrets(df).collect()}
    order = {rule.kind: i for i, rule in enumerate(secret_scan.BASE_RULES + secret_scan.EXTRA_RULES)}
    for i, text in enumerate(texts):
        want = []
        for rule in secret_scan.BASE_RULES + secret_scan.EXTRA_RULES:
            want += [(rule.kind, m.start(), m.end()) for m in re.finditer(rule.pattern, text or "", re.ASCII) if len(m[rule.group]) >= rule.shortest]
        assert got[i] == sorted(want, key=lambda s: (s[1], order[s[0]], s[2]))
    assert [len(got[i]) for i in range(12)] == [1, 0, 0, 1, 0, 0, 1, 0, 0, 2, 1, 0]
    assert rows_of(secret_scan.find_secrets(no_docs)) == []
    assert secret_scan.required_strings("ab?cde(fgh|ijk)+") == [["abcde", "fgh"], ["abcde", "ijk"], ["acde", "fgh"], ["acde", "ijk"]]
    assert secret_scan.required_strings("[a-f]+") is None


def test_only_texts_that_may_hold_secrets_are_searched():
    rules = secret_scan.BASE_RULES + secret_scan.EXTRA_RULES
    assert all(rule.holds or secret_scan.trigram_query(rule.pattern) for rule in rules)
    rng, ends = random.Random(4), ["", " ", "g", "F", "é", "\n", "\0"]
    texts = [None, ""] + [rng.choice(ends).join("".join(rng.choices("0123456789abcdef", k=rng.choice([1, 16, 31, 32, 33, 70]))) for _ in range(3)) for _ in range(500)]
    for rule in (rule for rule in rules if rule.holds):
        found = [i for i, text in enumerate(texts) if any(len(m[rule.group]) >= rule.shortest for m in re.finditer(rule.pattern, text or "", re.ASCII))]
        assert 0 < len(found) < len(texts) and secret_scan.texts_holding(rule.holds, pa.array(texts)).tolist() == found


def test_trigram_index_holds_all_texts_in_little_memory():
    word, rng = "passwd", random.Random(6)
    trigrams = secret_scan.trigram_query(word)[0]
    texts = [rng.choice(["", "x", "pas", "swd", "PassWd", "é passwd"]) + "." * rng.choice([0, 0, 1, 7000]) for _ in range(2000)]
    texts.append("." * (1 << 17) + "PASSWD" + "." * (1 << 17))
    data, offsets = words.utf8(pa.array([None, *texts]))
    tracemalloc.start()
    index = secret_scan.postings(data, offsets, trigrams)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    for t in trigrams:
        assert index[t].tolist() == [t.to_bytes(3, "little").decode() in text.lower() for text in ["", *texts]]
    assert most < (1 << 24) + 2 * len(data)  # the table of all trigrams, and little for the texts
    # A word counts wherever the text is cut, and no trigram reaches into the next text.
    for before in range((1 << 17) - 7, (1 << 17) + 2):
        index = secret_scan.postings(*words.utf8(pa.array(["." * before + "passwd", "pa", "ss"])), trigrams)
        assert all(marks.tolist() == [True, False, False] for marks in index.values())
    assert [marks.tolist() for marks in secret_scan.postings(*words.utf8(pa.array([], pa.string())), trigrams).values()] == [[]] * len(trigrams)


def test_similar_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 16))
    vectors = [(centres[i % 40] + rng.normal(size=16) * 0.05).tolist() for i in range(300)]
    vectors += [vectors[0], vectors[0], [2 * x for x in vectors[1]], None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [], [1.0, 0.0]]
    found = similar_vectors.similar_vector_groups(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>"))
    got = {row.vec_id: (row.n_links, row.component_id, row.kept) for row in found.collect()}
    usable = np.array(vectors[:303])
    unit = usable / np.linalg.norm(usable, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    counts = np.array([got[i][0] for i in range(303)])
    assert (counts <= linked.sum(axis=1)).all() and counts.sum() >= 0.98 * linked.sum()
    assert all(got[i] == (0, i, True) for i in range(303, len(vectors)))
    assert got[300][1:] == (0, False)
    empty = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert rows_of(similar_vectors.similar_vector_groups(empty)) == []


@pytest.mark.parametrize("n", [2_000, 20_000])
def test_pairs_just_above_the_threshold_are_linked_at_both_ends(spark, n):
    """Evenly spread vectors, each with one neighbour at a cosine of 0.905, in a small and a larger table."""
    rng = np.random.default_rng(n)
    one, aside = rng.normal(size=(2, n // 2, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    aside -= (aside * one).sum(axis=1, keepdims=True) * one
    other = 0.905 * one + np.sqrt(1 - 0.905 ** 2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    table = pa.table({"vec_id": np.arange(n), "embedding": list(np.concatenate((one, other)).astype(np.float32))})
    got = similar_vectors.similar_vector_groups(spark.createDataFrame(table)).toPandas().set_index("vec_id").sort_index()
    links, groups = got["n_links"].to_numpy().reshape(2, -1), got["component_id"].to_numpy().reshape(2, -1)
    assert (links[0] == links[1]).all() and links.max() == 1
    assert ((groups[0] == groups[1]) == (links[0] == 1)).all()
    assert links.mean() >= 0.96


def test_mix_meets_each_target_and_shards_share_no_words(docs, no_docs):
    sized = docs.select("doc_id", "source", source_mix.word_count("text").alias("size"))
    mixed = source_mix.mix_sources(sized, blocks=64)
    rows = mixed.collect()
    assert rows_of(mixed) == rows_of(source_mix.mix_sources(sized.repartition(5), blocks=64))
    total, targets = sum(row["size"] for row in rows), {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source, target in targets.items():
        own = [row for row in rows if row.source == source]
        assert sum(d.n_words for row in own for d in row.draws) == pytest.approx(target, abs=1)
        assert target <= 2 * own[0].source_size
    assert all(sum(d.n_words for d in row.draws) <= 2 * row["size"] and all(d.shard is not None for d in row.draws) for row in rows)
    assert rows_of(source_mix.mix_sources(no_docs.select("doc_id", "source", F.lit(1).alias("size")))) == []
    texts = source_mix.mixed_texts(docs, blocks=64)
    assert texts.columns == [*docs.columns, "shard", "place"]
    assert texts.select(F.sum(source_mix.word_count("text"))).first()[0] == pytest.approx(1.5 * total, abs=len(targets))


def test_dealt_blocks_are_a_partition_in_fair_shares(spark):
    quotas = spark.createDataFrame([(0, 640), (1, 100), (2, 0), (3, 1)], "source_no int, n_blocks long")
    dealt = source_mix.deal_blocks(quotas, 3, seed=1).collect()
    assert sorted((d.source_no, d.block) for d in dealt) == [(0, i) for i in range(640)] + [(1, i) for i in range(100)] + [(3, 0)]
    assert set(Counter(d.shard for d in dealt).values()) <= {92, 93}
    assert len({d.shard for d in dealt if d.source_no == 1}) == 8


def test_pseudonyms_keep_format_validity_and_links(spark):
    key = b"made-up key"
    for size in (1, 2, 10, 73_049, 10 ** 15):
        for value in {0, size // 3, size - 1}:
            assert pseudonyms.permute(pseudonyms.permute(value, size, key, "t"), size, key, "t", reverse=True) == value
    assert sorted(pseudonyms.permute(i, 100, key, "t") for i in range(100)) == list(range(100))
    body = "411111111111111"
    card = body + str(pseudonyms.check_digit(body))
    texts = [f"a {card}, b", f"again {card}", "born 2001-02-28 or 28/02/2001", "not a date: 2001-02-30", "mail some.one12@mail.example.com now",
             "call +1 (555) 010-9999", "at 10.20.30.40 not 10.20.30.400", None, "", card[:-1] + str((int(card[-1]) + 1) % 10)]
    df = pseudonyms.pseudonymise_texts(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id int, text string, replaced string"), key)
    got = {row.id: row for row in df.collect()}
    new = re.search(r"\d{16}", got[0].text)[0]
    assert new != card and new in got[1].text and pseudonyms.check_digit(new[:-1]) == int(new[-1])
    assert re.fullmatch(r"born \d{4}-\d\d-\d\d or \d\d/\d\d/\d{4}", got[2].text) and got[2].replaced == ["date", "date"]
    first, second = re.findall(r"[\d/-]{10}", got[2].text)
    assert first.split("-") == second.split("/")[::-1]
    assert re.fullmatch(r"mail [a-z]{4}\.[a-z]{3}\d\d@mail\.example\.com now", got[4].text) and "some.one12" not in got[4].text
    assert re.fullmatch(r"call \+1 \(\d{3}\) \d{3}-\d{4}", got[5].text) and got[5].text != texts[5]
    assert "10.20.30.40 " not in got[6].text and got[6].replaced == ["address"]
    assert [got[i].text for i in (3, 7, 8, 9)] == [texts[i] for i in (3, 7, 8, 9)]


def test_scores_prefer_text_like_the_target(spark, no_docs):
    rng = random.Random(1)
    good = [("".join(rng.choice("aeiou") + rng.choice("lmnr") for _ in range(200)), True) for _ in range(20)]
    other = [("".join(rng.choice("aeioulmnr") for _ in range(400)), None) for _ in range(20)]
    unseen = [("".join(rng.choice("aeiou") + rng.choice("lmnr") for _ in range(100)), False), ("".join(rng.choice("aeioulmnr") for _ in range(200)), False), (None, True), ("", True)]
    df = spark.createDataFrame([(i, *row) for i, row in enumerate(good + other + unseen)], "doc_id int, text string, wanted boolean")
    got = {row.doc_id: row for row in language_scores.cross_entropy_difference(df, "wanted").collect()}
    assert got[40].score < 0 < got[41].score
    assert got[42].score is None and got[43].target_bits is None and got[43].n_bytes == 0
    assert rows_of(language_scores.cross_entropy_difference(no_docs.withColumn("wanted", F.lit(True)), "wanted")) == []


def test_scores_see_the_order_of_words(spark):
    """Made-up phrases; the same words in random order are worse, though their spelling is the same."""
    rng = random.Random(2)
    phrases = [[rng.choice(WORDS[:400]) for _ in range(8)] for _ in range(40)]
    fluent = [[word for _ in range(10) for word in rng.choice(phrases)] for _ in range(90)]
    shuffled = [rng.sample(words, len(words)) for words in fluent[60:]]
    rows = [(i, " ".join(words), i < 60) for i, words in enumerate(fluent + shuffled)]
    got = {row.doc_id: row for row in language_scores.cross_entropy_difference(
        spark.createDataFrame(rows, "doc_id int, text string, wanted boolean"), "wanted").collect()}
    assert all(got[i].target_bits < 0.6 * got[i + 30].target_bits and got[i].score < got[i + 30].score for i in range(60, 90))


def test_quality_holds_on_unlabelled_rows_and_sites_shift_doubtful_texts(spark, no_docs):
    rng = random.Random(9)
    rows = []
    for i in range(600):
        bad = i % 3 == 0
        text = sentence(rng, 40) + (" buy cheap pills" if bad else "")
        rows.append((i, text, "spam" if bad else "news", None if i % 5 else "p", (not bad) if i < 400 else None))
    rows += [(1000, None, "news", None, None), (1001, "", None, None, None)]
    df = spark.createDataFrame(rows, "doc_id int, text string, host string, path string, good boolean")
    model = quality.train(df, "good")
    got = {row.doc_id: row for row in quality.classify(df, model, F.col("host"), F.col("path")).collect()}
    held_out = range(400, 600)
    assert sum(got[i].keep == (i % 3 != 0) for i in held_out) >= 195
    assert got[1].site_rate > 0.9 > 0.1 > got[0].site_rate
    assert len(got) == len(rows)
    untrained = quality.train(no_docs.withColumn("good", F.lit(True)), "good")
    assert quality.classify(no_docs, untrained, F.col("source"), F.lit("")).count() == 0


def test_quality_stores_no_texts(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(quality, "materialize", lambda df, name: stored.append(df.columns) or df)
    df = spark.createDataFrame([(1, "some words", "a", "b"), (2, None, None, None)], "doc_id int, text string, host string, path string")
    model = quality.train(df.withColumn("good", F.lit(True)), "good")
    assert quality.classify(df, model, F.col("host"), F.col("path")).count() == 2
    assert stored == [["host", "path", "n", "good"]]


def test_digests_of_the_reports(spark, docs, tmp_path):
    folder = str(tmp_path)
    docs.write.parquet(f"{folder}/documents.parquet")
    rows = repeated_passages.repeated_passages(spark, folder).where("doc_id = 0").collect()
    assert [row.kept_sha256 for row in rows] == [hashlib.sha256(b"").hexdigest()]
    assert secret_scan.secret_report(spark, folder).where("n_hex + n_access + n_assign > 0").isEmpty()
