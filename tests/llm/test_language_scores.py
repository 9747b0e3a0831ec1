"""Language scores against a plain model that counts words, pairs and triples in dictionaries. All texts are made up."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from isotherm.llm import batches, language_scores

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def plain_scores(rows, smoothing=5.0):
    """(target bits, background bits) per byte of each text, own words left out of both models."""
    data = [re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode() for _, text, _ in rows]
    words = [WORD.findall(text) for text in data]
    wanted = [bool(row[2]) for row in rows]

    def byte_grams(text):
        padded = b"\0\0" + text
        return [padded[i:i + 3] for i in range(len(text))]

    def sequences(found):
        return Counter(tuple(found[i:i + n]) for n in (1, 2, 3) for i in range(len(found) - n + 1))

    def model_bits(i, members, scale_to):
        grams = Counter(g for j in members for g in byte_grams(data[j]))
        scale = scale_to["bytes"] / sum(grams.values()) if scale_to else 1.0
        marginals = Counter()
        for g, n in grams.items():
            for key in ((g,), ("before", g[:2]), ("pair", g[1:]), ("middle", g[1]), ("last", g[2]), ("every",)):
                marginals[key] += n * scale

        def letter(g):
            single = (marginals["last", g[2]] + 1) / (marginals["every",] + 256)
            double = (marginals["pair", g[1:]] + smoothing * single) / (marginals["middle", g[1]] + smoothing)
            return -math.log2((marginals[(g,)] + smoothing * double) / (marginals["before", g[:2]] + smoothing))

        letters = [letter(g) for g in byte_grams(data[i])]
        scale = scale_to["words"] / sum(len(words[j]) for j in members) if scale_to else 1.0
        others = sum((sequences(words[j]) for j in members if j != i), Counter())
        total, bits = scale * sum(len(words[j]) for j in members if j != i), sum(letters)
        for at, match in enumerate(WORD.finditer(data[i])):
            spelling = sum(letters[match.start():match.end()])
            chance = 2 ** -spelling
            for n in range(1, min(at, 2) + 2):
                sequence = tuple(words[i][at - n + 1:at + 1])
                context = scale * others[sequence[:-1]] if n > 1 else total
                chance = (scale * others[sequence] + smoothing * chance) / (context + smoothing)
            bits += -math.log2(chance) - spelling
        return bits / len(data[i])

    target = [j for j, is_target in enumerate(wanted) if is_target]
    sizes = {"bytes": sum(len(data[j]) for j in target), "words": sum(len(words[j]) for j in target)}
    return [(model_bits(i, target, None), model_bits(i, range(len(rows)), sizes)) if data[i] else (None, None) for i in range(len(rows))]


@pytest.fixture(scope="module")
def rows():
    """Null, empty and wordless texts, a very long one, repeated rows and rows without an id."""
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(30)] + ["é", "Straße", "X"]
    texts = [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(1, 60))) for _ in range(20)]
    texts += [None, "", " ..\n", "a", " ".join(rng.choice(vocabulary) for _ in range(3000)), "same words here", "same words here"]
    return [(i, text, i % 3 == 0) for i, text in enumerate(texts)] + [(5, texts[5], False), (None, texts[7], False)]


@pytest.mark.parametrize("by_id", [False, True])
def test_scores_match_plain_counting(spark, rows, by_id, monkeypatch):
    monkeypatch.setattr(batches, "BLOCK_BYTES", 1500)  # about 15 blocks
    docs = spark.createDataFrame(rows, "id long, words string, wanted boolean").repartition(3)
    if by_id:
        ids = spark.createDataFrame([(row[0],) for row in rows if row[2]] + [(None,), (999,)], "listed int")
        found = language_scores.cross_entropy_difference(docs, id_column="id", text_column="words", target_ids=ids)
    else:
        found = language_scores.cross_entropy_difference(docs, "wanted", "id", "words")
    got = sorted(map(tuple, found.collect()), key=str)
    want = sorted(((row[0], len((row[1] or "").encode()), *bits) for row, bits in zip(rows, plain_scores(rows))), key=str)
    assert [row[:2] for row in got] == [row[:2] for row in want]
    for (*_, target, background, score), (*_, want_target, want_background) in zip(got, want):
        assert (target, background) == ((None, None) if want_target is None else pytest.approx((want_target, want_background)))
        assert score is None if want_target is None else score == pytest.approx(want_target - want_background)


def test_without_target_texts_every_byte_is_equally_likely(spark):
    docs = spark.createDataFrame([(1, "-- --", None)], "doc_id long, text string, wanted boolean")
    assert language_scores.cross_entropy_difference(docs, "wanted").first().target_bits == pytest.approx(8)


def test_blocks_follow_the_size_of_the_texts(spark):
    docs = spark.createDataFrame([(1, "a" * batches.BLOCK_BYTES), (2, "b"), (3, None)], "doc_id long, text string")
    assert batches.count_blocks(docs, "text") == 2
    assert batches.count_blocks(docs.where("text is null"), "text") == 1


def test_only_triples_that_other_blocks_may_hold_are_sent():
    def block(number, *texts):
        n = len(texts)
        return pa.table({"id": pa.array(range(n)), "text": pa.array(texts), "wanted": pa.array([False] * n), "listed": pa.array([False] * n),
                         "block": pa.array([number] * n, pa.int32())})

    blocks = [block(0, "a b c d", "x y z"), block(1, "b c d", "y z x y")]
    totals = language_scores._total(pa.concat_tables([language_scores._send(rows, 1) for rows in blocks]).filter(pa.compute.field("bucket") == 2))
    sent = [language_scores._send_triples(rows, totals.filter(pa.compute.field("block") == i), 1) for i, rows in enumerate(blocks)]
    assert [len(language_scores._unpack(rows["sequences"])[0]) for rows in sent] == [2, 1]  # b c d and x y z; b c d


def test_sorted_keys_travel_in_little_more_space_than_they_need():
    keys = np.sort(np.random.default_rng(3).integers(0, 1 << 56, 100_000, dtype=np.uint64))
    packed = language_scores._pack(np.diff(keys, prepend=np.uint64(0)))
    assert len(packed) < 5.3 * len(keys)
    assert (np.cumsum(language_scores._unpack(pa.chunked_array([[packed]]))[0], dtype=np.uint64) == keys).all()
    assert len(language_scores._pack(np.arange(100_000) % 50 == 0)) < 10_000
