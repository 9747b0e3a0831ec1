"""Remove passages that occur more than once in a corpus, wherever they start.

A window is ``window`` consecutive words of one text. Every word inside a window whose word
sequence also starts anywhere else (in the same text or another) is removed; all occurrences go,
and windows are judged on the input.

Comparing every window would shuffle one hash per word. Instead, anchors are hashed only at word
positions whose remainder modulo a period lies in a difference cover: any two positions have a
common shift of less than a period that takes both into the cover. Two equal windows therefore
share an anchor of ``window - period + 1`` words that both texts hash. Only windows around anchors
seen twice are then compared over their full length.

Texts are grouped in blocks. Each block sends every hash at most twice, packed by hash range, so a
passage that a third of all texts share costs one entry per block. Equality is equality of 64-bit
hashes, of the anchor and of the whole window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from isotherm.llm.batches import block_count, block_of, text_slices
from isotherm.llm.words import SPACED, Words, split_words, utf8, window_hashes, window_starts

PERIOD = 13
COVER = np.array([0, 1, 3, 9])

_PACKED = "bucket int, block int, hashes binary"
_PACKED_ARROW = pa.schema([("bucket", pa.int32()), ("block", pa.int32()), ("hashes", pa.binary())])


def _pack(hashes: np.ndarray, block: int, buckets: int) -> pa.Table:
    """Each hash once, or twice if it occurs more often, in one sorted array per hash range."""
    found, counts = np.unique(hashes, return_counts=True)
    found = np.repeat(found, np.minimum(counts, 2))
    bucket = ((found >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    ends = np.searchsorted(bucket, np.arange(buckets + 1))
    full = np.flatnonzero(np.diff(ends))
    return pa.table([pa.array(full, pa.int32()), pa.array(np.full(len(full), block), pa.int32()),
                     pa.array([found[ends[b]:ends[b + 1]].tobytes() for b in full], pa.binary())], schema=_PACKED_ARROW)


def _unpack(rows: pa.Table) -> np.ndarray:
    return np.sort(np.frombuffer(b"".join(rows["hashes"].to_pylist()), dtype=np.uint64))


def _within(hashes: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(hashes), dtype=bool)
    return ordered[np.minimum(np.searchsorted(ordered, hashes), len(ordered) - 1)] == hashes


def _repeated(rows: pa.Table) -> pa.Table:
    """For each block, those of its hashes that occur twice or more in this hash range."""
    every = _unpack(rows)
    twice = np.unique(every[1:][every[1:] == every[:-1]])
    kept = []
    for packed in rows["hashes"]:
        own = np.unique(np.frombuffer(packed.as_buffer(), dtype=np.uint64))
        kept.append(own[_within(own, twice)].tobytes())
    return pa.table([rows["bucket"], rows["block"], pa.array(kept, pa.binary())], schema=_PACKED_ARROW)


def _anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers in the cover at which an anchor starts, and the anchors' hashes."""
    size = window - PERIOD + 1
    hashes = window_hashes(words.hashes, size)
    position = np.arange(len(hashes)) - np.repeat(words.first[:-1], words.counts)[:len(hashes)]
    at = np.flatnonzero(np.isin(np.arange(PERIOD), COVER)[position % PERIOD] & window_starts(words.first, size)[:len(hashes)])
    return at, hashes[at]


def _covered(starts: np.ndarray, size: int, total: int) -> np.ndarray:
    """Marks ``size`` entries from each start on."""
    change = np.zeros(total + size + 1, dtype=np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + size, -1)
    return np.cumsum(change)[:total] > 0


def _candidates(words: Words, window: int, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the windows that contain a repeated anchor."""
    at, hashes = _anchors(words, window)
    seen = at[_within(hashes, anchors)]
    near = _covered(seen, PERIOD, len(words.hashes) + PERIOD)[PERIOD - 1:][:len(words.hashes)]
    starts = np.flatnonzero(near & window_starts(words.first, window))
    return starts, window_hashes(words.hashes, window)[starts]


def _join_kept(words: Words, offsets: np.ndarray, removed: np.ndarray) -> pa.Array:
    """The texts' kept words, joined by one space."""
    kept = np.flatnonzero(~removed)
    text = words.text_of()[kept]
    followed = np.concatenate((text[1:] == text[:-1], [False])) if len(kept) else np.zeros(0, bool)
    change = np.zeros(len(words.data) + 1, dtype=np.int8)
    change[words.starts[kept]] += 1
    change[words.ends[kept]] -= 1
    taken = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
    data, spaces = words.data.copy(), words.ends[kept[followed]]
    data[spaces], taken[spaces] = 0x20, True
    ends = np.concatenate(([0], np.cumsum(taken)))[offsets]
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[taken]))


def _split(texts: pa.Table) -> Words:
    return split_words(texts["text"], SPACED, lower=False)


def _send_anchors(texts: pa.Table, window: int, buckets: int) -> pa.Table:
    found = [_anchors(_split(part), window)[1] for part in _parts(texts)]
    return _pack(np.concatenate(found), texts["block"][0].as_py(), buckets)


def _send_windows(texts: pa.Table, anchors: pa.Table, window: int, buckets: int) -> pa.Table:
    if not texts.num_rows or not anchors.num_rows:
        return _PACKED_ARROW.empty_table()
    known = _unpack(anchors)
    found = [_candidates(_split(part), window, known)[1] for part in _parts(texts)]
    return _pack(np.concatenate(found), texts["block"][0].as_py(), buckets)


def _remove(texts: pa.Table, windows: pa.Table, window: int, schema: pa.Schema) -> pa.Table:
    known, done = _unpack(windows), []
    for part in _parts(texts):
        words = _split(part)
        hashes = window_hashes(words.hashes, window)
        starts = np.flatnonzero(_within(hashes, known) & window_starts(words.first, window)[:len(hashes)])
        removed = _covered(starts, window, len(words.hashes))
        gone = np.concatenate(([0], np.cumsum(removed)))[words.first]
        kept = _join_kept(words, utf8(part["text"])[1], removed).cast(pa.string())
        done.append(pa.table([part[schema.names[0]], pa.array(words.counts), pa.array(np.diff(gone)), kept], schema=schema))
    return pa.concat_tables(done) if done else schema.empty_table()


def _parts(texts: pa.Table):
    for batch in texts.to_batches():
        yield from text_slices(batch, "text")


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                             window: int = 35) -> DataFrame:
    """One row per input row: its id, ``n_words``, ``n_removed`` and ``kept_text``.

    Words are separated by spaces and the control characters from tab to carriage return.
    ``kept_text`` joins the kept words by one space. A null or empty text has no words and an
    empty ``kept_text``; texts shorter than a window stay whole. A row that is repeated loses its
    windows like any other copy. ``window`` must be longer than the anchors' period of 13 words.
    """
    if window <= PERIOD:
        raise ValueError(f"window must exceed {PERIOD} words")
    kind = docs.schema[id_column].dataType
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                        block_of(docs, id_column, text_column).alias("block"))
    buckets = block_count(docs) // 2
    schema = StructType([StructField("id", kind), StructField("n_words", LongType()),
                         StructField("n_removed", LongType()), StructField("kept_text", StringType())])
    arrow = to_arrow_schema(schema)

    blocks = texts.groupBy("block")
    anchors = blocks.applyInArrow(lambda rows: _send_anchors(rows, window, buckets), _PACKED)
    anchors = anchors.groupBy("bucket").applyInArrow(_repeated, _PACKED)
    windows = blocks.cogroup(anchors.groupBy("block")).applyInArrow(
        lambda left, right: _send_windows(left, right, window, buckets), _PACKED)
    windows = windows.groupBy("bucket").applyInArrow(_repeated, _PACKED)
    done = blocks.cogroup(windows.groupBy("block")).applyInArrow(
        lambda left, right: _remove(left, right, window, arrow), schema)
    return done.withColumnRenamed("id", id_column)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words repeated passages of 35 words or more take, and what is left."""
    done = remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return done.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
