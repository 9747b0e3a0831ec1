"""Score texts by how much better a model of wanted text predicts them than a model of all text.

Two models over the same vocabulary are counted with the same method: one on target texts, one on
the whole corpus. Each predicts a word from the two words before it, with less context where that
was seldom seen, and a new word from its spelling, by trigrams of bytes. What stands between words
is predicted by its bytes. A text's score is the mean difference of the losses per byte. Text that
resembles the target scores below zero.

A text is predicted from the words of the other texts only: its own are taken out of both models.
Otherwise target texts would know themselves, and the corpus would know every other text.

Word sequences grow with the corpus, so they stay distributed. Texts are grouped in blocks; each
block sends its distinct sequences with their counts, packed by hash range, and gets back how often
the other blocks hold them. Words and pairs go first; of the triples only those follow whose pairs
other blocks hold, as no other block can hold the rest. What the spelling needs takes the same way,
so no model passes through the driver. Equality of sequences is equality of 56-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from isotherm.llm.batches import block_of, count_blocks, text_slices
from isotherm.llm.words import ALPHANUMERIC, LOWER, U, Words, mix, split_words, utf8, window_hashes

SYMBOLS = 256
#: Weight of the model of the next lower order, in observations.
SMOOTHING = 5.0
#: Hashes of sequences keep their upper 56 bits, which a block sends in less space.
UNUSED_BITS = U(8)
#: What blocks ask each other for: counts for the spelling, and sequences of one, two and three words.
KINDS = 4
#: Texts are spelled in slices of about so many bytes, which take a few dozen times that in memory.
SPELLED_BYTES = 1 << 20


def trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code of each byte with the two before it, zeros before a text's start, and the texts' offsets."""
    data, offsets = utf8(texts)
    data = np.concatenate((np.zeros(2, np.int32), LOWER[data]), dtype=np.int32)
    first, second = data[1:-1].copy(), data[:-2].copy()
    starts = offsets[:-1][offsets[1:] > offsets[:-1]]
    first[starts], second[starts] = 0, 0
    second[starts[starts + 1 < len(second)] + 1] = 0
    return (second << 16) + (first << 8) + data[2:], offsets


def _spelled(texts: pa.Table) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """``trigrams`` of a few texts at a time, after the rows that these texts have in the table."""
    start = 0
    for batch in texts.select(["text"]).to_batches():
        for part in text_slices(batch, "text", SPELLED_BYTES):
            yield slice(start, start + part.num_rows), *trigrams(part["text"])
            start += part.num_rows


def _counted(texts: pa.Table, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each possible trigram occurs in all texts and in target texts."""
    every, target = np.zeros((2, SYMBOLS ** 3), dtype=np.uint32)
    for rows, codes, offsets in _spelled(texts):
        np.add.at(every, codes, np.uint32(1))
        np.add.at(target, codes[np.repeat(wanted[rows], np.diff(offsets))], np.uint32(1))
    return every, target


def spelling_keys(found: np.ndarray) -> np.ndarray:
    """One row for each count that predicting a trigram takes, naming it for every trigram.

    In order: the trigram, its first two bytes, its last two, the middle one, the last one, all
    trigrams, and those that begin a word or don't.
    """
    inside = (ALPHANUMERIC[found & 0xFF] & ~ALPHANUMERIC[found >> 8 & 0xFF]).astype(found.dtype)
    parts = (found, found >> 8, found & 0xFFFF, found >> 8 & 0xFF, found & 0xFF, np.zeros_like(found), inside)
    return np.stack([mix(part.astype(U) + U(kind + 1 << 32)) >> UNUSED_BITS for kind, part in enumerate(parts)])


def spelling_bits(counts: np.ndarray) -> np.ndarray:
    """Bits that an interpolated trigram model gives to each trigram; ``counts`` has the rows of ``spelling_keys``."""
    triple, before, pair, middle, last, every = counts[:6]
    single = (last + 1) / (every + SYMBOLS)
    double = (pair + SMOOTHING * single) / (middle + SMOOTHING)
    return -np.log2((triple + SMOOTHING * double) / (before + SMOOTHING))


_SENT = pa.schema([("bucket", pa.int32()), ("block", pa.int32()), *((name, pa.binary()) for name in ("sequences", "n_all", "n_target"))])
_TOTALS = pa.schema([field for field in _SENT if field.name != "sequences"])


def _pack(numbers: np.ndarray) -> bytes:
    """How many numbers there are and how many bytes the largest needs, then all first bytes, all second bytes and so on, compressed."""
    numbers = numbers.astype("<u8")
    width = max(1, (int(numbers.max(initial=0)).bit_length() + 7) // 8)
    planes = np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 8)[:, :width].T)
    return len(numbers).to_bytes(7, "little") + bytes([width]) + pa.compress(planes, codec="zstd", asbytes=True)


def _unpack(packed: pa.ChunkedArray) -> list[np.ndarray]:
    found = []
    for value in packed:
        data = value.as_buffer()
        count, width = int.from_bytes(data[:7].to_pybytes(), "little"), data[7]
        planes = np.frombuffer(pa.decompress(data[8:], count * width, codec="zstd"), dtype=np.uint8)
        numbers = np.zeros((count, 8), dtype=np.uint8)
        numbers[:, :width] = planes.reshape(width, -1).T
        found.append(numbers.view("<u8")[:, 0])
    return found


def _sequences(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all sequences of ``size`` words within a text, and each one's last word."""
    position = np.arange(len(words.hashes)) - np.repeat(words.first[:-1], words.counts)
    last = np.flatnonzero(position >= size - 1)
    return window_hashes(words.hashes, size)[last - size + 1] >> UNUSED_BITS, last


def _texts(rows: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """The texts of a block and which of them are target texts, by their own mark or by a row that lists their id."""
    texts, ids = rows.filter(pa.compute.invert(rows["listed"])), rows.filter(rows["listed"])["id"]
    listed = pa.compute.is_in(texts["id"], value_set=ids.combine_chunks().drop_null())
    return texts, np.array(pa.compute.or_(texts["wanted"].fill_null(False), listed).to_pylist(), dtype=bool)


def _rows(block: int, kind: int, ranges: int, keys: np.ndarray, *counts: np.ndarray) -> pa.Table:
    """Sorted keys of a kind with their counts, one row per range of keys. Neighbours' distances are smaller than keys."""
    ends = np.searchsorted((keys >> U(24)) * U(ranges) >> U(32), np.arange(ranges + 1, dtype=U))
    full = np.flatnonzero(np.diff(ends))
    parts = [slice(ends[b], ends[b + 1]) for b in full]
    return pa.table([pa.array(full + kind * ranges, pa.int32()), pa.array(np.full(len(full), block), pa.int32()),
                     pa.array([_pack(np.diff(keys[part], prepend=U(0))) for part in parts], pa.binary()),
                     *(pa.array([_pack(x[part]) for part in parts], pa.binary()) for x in counts)], schema=_SENT)


def _sent(block: int, kind: int, ranges: int, sequences: np.ndarray, in_target: np.ndarray) -> pa.Table:
    found, n_all = np.unique(sequences, return_counts=True)
    of_target, counts = np.unique(sequences[in_target], return_counts=True)
    n_target = np.zeros_like(n_all)
    n_target[np.searchsorted(found, of_target)] = counts
    return _rows(block, kind, ranges, found, n_all, n_target)


def _send(rows: pa.Table, ranges: int) -> pa.Table:
    """What a block asks for, in order, with how often all its texts and its target texts hold it.

    Counts for the spelling are kind 0, words kind 1 and pairs of words kind 2.
    """
    texts, wanted = _texts(rows)
    block = rows["block"][0].as_py()
    every, target = _counted(texts, wanted)
    seen = np.flatnonzero(every)
    every, target = every[seen], target[seen]
    letters, number = np.unique(spelling_keys(seen), return_inverse=True)
    spelling = [np.bincount(number.ravel(), weights=np.tile(x, len(number)), minlength=len(letters)) for x in (every, target)]
    words = split_words(texts["text"], ALPHANUMERIC, lower=True)
    in_target = np.repeat(wanted, words.counts)
    short = [(size, *_sequences(words, size)) for size in (1, 2)]
    return pa.concat_tables([_rows(block, 0, ranges, letters, *spelling),
                             *(_sent(block, size, ranges, sequences, in_target[last]) for size, sequences, last in short)])


def _in_known_pairs(last: np.ndarray, pairs_last: np.ndarray, elsewhere: np.ndarray) -> np.ndarray:
    """Which triples consist of two pairs that other blocks hold too; no other block can hold the rest."""
    known = np.zeros(last.max(initial=0) + 1, dtype=bool)
    known[pairs_last[elsewhere & (pairs_last < len(known))]] = True
    return known[last] & known[last - 1]


def _send_triples(rows: pa.Table, totals: pa.Table, ranges: int) -> pa.Table:
    """The same for triples of words, kind 3, but only for those that other blocks may hold."""
    texts, wanted = _texts(rows)
    words = split_words(texts["text"], ALPHANUMERIC, lower=True)
    pairs, pairs_last = _sequences(words, 2)
    if not len(pairs):
        return _SENT.empty_table()
    elsewhere = _received(totals, "n_all", 2, ranges)[np.unique(pairs, return_inverse=True)[1]] > 0
    triples, last = _sequences(words, 3)
    asked = _in_known_pairs(last, pairs_last, elsewhere)
    return _sent(rows["block"][0].as_py(), 3, ranges, triples[asked], np.repeat(wanted, words.counts)[last[asked]])


def _total(rows: pa.Table) -> pa.Table:
    """For each block, how often the other blocks hold what it sent, in its order; mostly zeros, which take little space."""
    _, number = np.unique(np.concatenate([np.cumsum(x, dtype=U) for x in _unpack(rows["sequences"])]), return_inverse=True)
    others = []
    for name in ("n_all", "n_target"):
        own = _unpack(rows[name])
        ends, own = np.cumsum([len(x) for x in own])[:-1], np.concatenate(own)
        others.append(pa.array([_pack(x) for x in np.split(np.bincount(number, weights=own)[number] - own, ends)], pa.binary()))
    return pa.table([rows["bucket"], rows["block"], *others], schema=_TOTALS)


def _received(totals: pa.Table, name: str, kind: int, ranges: int) -> np.ndarray:
    """The other blocks' counts in the order of what this block sent of a kind."""
    totals = totals.filter(pa.compute.equal(pa.compute.divide(totals["bucket"], ranges), kind)).sort_by("bucket")
    return np.concatenate([np.zeros(0), *_unpack(totals[name])])


def _own_counts(number: np.ndarray, text: np.ndarray, in_block: np.ndarray) -> np.ndarray:
    """How often the text of each sequence holds it; only those that the block holds twice need counting."""
    own = np.ones(len(number))
    again = np.flatnonzero(in_block[number] > 1)
    _, pair, counts = np.unique(number[again] * (text.max(initial=0) + 1) + text[again], return_inverse=True, return_counts=True)
    own[again] = counts[pair]
    return own


def _with_context(bits: np.ndarray, context: np.ndarray, last: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Improve each word's bits by sequences one word longer than before, in place.

    ``seen`` counts the sequences, ``last`` has their last words and ``context`` counts, for each
    word, what precedes it in the sequence. Returns the context for sequences of the next length.
    """
    with np.errstate(divide="ignore"):
        shorter = np.logaddexp2(np.log2(seen), np.log2(SMOOTHING) - bits[last])
    bits[last] = np.log2(context[last] + SMOOTHING) - shorter
    following = np.zeros(len(bits) + 1)
    following[last + 1] = seen
    return following


def _spelling_model(texts: pa.Table, wanted: np.ndarray, totals: pa.Table, ranges: int) -> tuple[np.ndarray, list[np.ndarray], list[float]]:
    """Each trigram's place among those of the block, their bits by model, and how many words each model was counted on."""
    place, target = _counted(texts, wanted)
    seen = np.flatnonzero(place)
    own = place[seen], target[seen]
    place[seen] = np.arange(len(seen))
    if not len(seen):
        return place, [np.zeros(0)] * 2, [0.0, 0.0]
    _, number = np.unique(spelling_keys(seen), return_inverse=True)
    n_all, n_target = (others[number] + np.bincount(number.ravel(), weights=np.tile(x, len(number)))[number]
                       for others, x in zip((_received(totals, name, 0, ranges) for name in ("n_all", "n_target")), own))
    matched = n_all * (n_target[5] / n_all[5]) if n_target[5].any() else n_all
    a_start = np.flatnonzero(ALPHANUMERIC[seen & 0xFF] & ~ALPHANUMERIC[seen >> 8 & 0xFF])[:1]
    return place, [spelling_bits(n_target), spelling_bits(matched)], [n[6, a_start].sum() for n in (n_target, n_all)]


def _score(rows: pa.Table, totals: pa.Table, ranges: int, schema: pa.Schema) -> pa.Table:
    texts, wanted = _texts(rows)
    if not texts.num_rows:
        return schema.empty_table()
    place, byte_bits, (words_target, words_all) = _spelling_model(texts, wanted, totals, ranges)
    words = split_words(texts["text"], ALPHANUMERIC, lower=True)
    length, bits, spelling = np.diff(words.offsets), np.zeros((2, texts.num_rows)), np.zeros((2, len(words.hashes)))
    for part, codes, offsets in _spelled(texts):
        inside = slice(words.first[part.start], words.first[part.stop])
        starts, ends = (x[inside] - words.offsets[part.start] for x in (words.starts, words.ends))
        for i, model in enumerate(byte_bits):
            sums = np.concatenate((np.zeros(1), np.cumsum(model[place[codes]])))
            bits[i, part] = np.diff(sums[offsets])
            spelling[i, inside] = sums[ends] - sums[starts]
    del place

    if len(words.hashes):
        text, predicted = words.text_of(), spelling.copy()
        scale = words_target / words_all if words_target else 1.0
        contexts = [words_target - (words.counts * wanted)[text], (words_all - words.counts[text]) * scale]
        for size in (1, 2, 3):
            sequences, last = _sequences(words, size)
            _, number, in_block = np.unique(sequences, return_inverse=True, return_counts=True)
            asked = np.ones(len(in_block), dtype=bool)
            if size == 3:
                asked[:] = False
                asked[number[_in_known_pairs(last, pairs_last, elsewhere)]] = True
            others, others_target = np.zeros((2, len(in_block)))
            others[asked], others_target[asked] = (_received(totals, name, size, ranges) for name in ("n_all", "n_target"))
            pairs_last, elsewhere = last, others[number] > 0
            of_target = wanted[text[last]]
            own = _own_counts(number, text[last], in_block)
            others += in_block
            others_target += np.bincount(number, of_target, len(in_block))
            contexts[0] = _with_context(predicted[0], contexts[0], last, others_target[number] - own * of_target)
            contexts[1] = _with_context(predicted[1], contexts[1], last, (others[number] - own) * scale)
        for i in range(2):
            bits[i] += np.bincount(text, predicted[i] - spelling[i], len(length))
    (target_bits, background_bits), empty = bits / np.maximum(length, 1), length == 0
    return pa.table([texts["id"], pa.array(length), *(pa.array(x, mask=empty) for x in (target_bits, background_bits, target_bits - background_bits))],
                    schema=schema)


def cross_entropy_difference(docs: DataFrame, wanted_column: str | None = None, id_column: str = "doc_id", text_column: str = "text",
                             target_ids: DataFrame | None = None) -> DataFrame:
    """One row per input row: its id, ``n_bytes``, ``target_bits``, ``background_bits`` and ``score``.

    The models are counted on all of ``docs``: the background on every text, the target on those whose
    ``wanted_column`` is true or whose id is in ``target_ids``, a table of one column. Such ids travel to
    the texts' blocks, so that long texts need no join. Background counts are scaled to the target's total, so that both models are
    smoothed alike. Words are runs of ASCII letters, digits and characters beyond ASCII. Losses are bits
    per byte, ASCII letters in lower case; ``score`` is the target's less the background's. A null or
    empty text has null losses and score; repeated rows are texts of their own. Without any target text the target model is uniform.
    """
    count = count_blocks(docs, text_column)
    wanted = F.col(wanted_column) if wanted_column else F.lit(None)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), wanted.cast("boolean").alias("wanted"),
                       F.lit(False).alias("listed"), block_of(docs, id_column, text_column, count).alias("block"))
    id_type = docs.schema[id_column].dataType
    if target_ids is not None:
        ids = target_ids.select(F.col(target_ids.columns[0]).cast(id_type).alias("id"), F.lit(None).cast("string").alias("text")).where("id is not null")
        rows = rows.union(ids.select("id", "text", F.lit(None).cast("boolean"), F.lit(True), block_of(ids, "id", "text", count)))
    ranges = max(1, count // KINDS)
    schema = StructType([StructField("id", id_type), StructField("n_bytes", LongType()),
                         *(StructField(name, DoubleType()) for name in ("target_bits", "background_bits", "score"))])
    arrow = to_arrow_schema(schema)

    sent = "bucket int, block int, sequences binary, n_all binary, n_target binary"

    def total(asked: DataFrame) -> DataFrame:
        return asked.groupBy("bucket").applyInArrow(_total, "bucket int, block int, n_all binary, n_target binary")

    blocks = rows.groupBy("block")
    totals = total(blocks.applyInArrow(lambda rows: _send(rows, ranges), sent))
    pairs = totals.where(F.expr(f"bucket div {ranges} = 2")).select("bucket", "block", "n_all")
    triples = total(blocks.cogroup(pairs.groupBy("block")).applyInArrow(lambda left, right: _send_triples(left, right, ranges), sent))
    scored = blocks.cogroup(totals.union(triples).groupBy("block")).applyInArrow(lambda left, right: _score(left, right, ranges, arrow), schema)
    return scored.withColumnRenamed("id", id_column)


def document_language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document against the documents that reviewers found good and not toxic."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return cross_entropy_difference(docs, target_ids=labels.where("quality = 1 and toxic = 0").select("doc_id"))
