"""Find and cut passages of benchmark items in training texts with an FM-index per shard.

Texts and items are sequences of words. Each shard of texts gets an FM-index: its suffix array is
sampled, its Burrows-Wheeler transform lies in a wavelet tree that answers how often a symbol
occurs before a row. A phrase is searched backwards, one rank step a word for all phrases at once;
matching rows are walked back to the next sampled suffix to learn where they lie, and overlapping
finds merge into spans.

Only words of the benchmark can be part of a find. The index therefore numbers those and turns
every stretch of other words into one separator, and stretches of benchmark words that are shorter
than the shortest phrase are left out. The result is that of an index over all words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from isotherm.llm.batches import map_text
from isotherm.llm.words import ALPHANUMERIC, split_words

#: Every so many positions of a shard the suffix array keeps its entry.
SAMPLED = 8
#: Benchmarks beyond this size are searched in several passes, each with a broadcast of this size at most.
BROADCAST_BYTES = 32 << 20


class WaveletTree:
    """Counts a symbol before any position of a sequence, one bit of the symbol per level."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit & 1).astype(bool)
            before = np.concatenate(([0], np.cumsum(ones, dtype=np.int32))).astype(np.int32)
            self.levels.append((bit, before, len(symbols) - int(before[-1])))
            symbols = np.concatenate((symbols[~ones], symbols[ones]))

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its position."""
        start = np.zeros_like(positions)
        for bit, before, zeros in self.levels:
            one = (symbols >> bit & 1).astype(bool)
            start, positions = (np.where(one, zeros + before[x], x - before[x]) for x in (start, positions))
        return positions - start


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions in the order of their suffixes, by sorting prefixes of doubling length."""
    rank, length, n = symbols.astype(np.int64), 1, len(symbols)
    while True:
        after = np.zeros(n, dtype=np.int64)
        after[:max(0, n - length)] = rank[length:] + 1
        key = rank * (int(rank.max(initial=0)) + n + 2) + after
        order = np.argsort(key, kind="stable")
        key = key[order]
        new = np.concatenate(([0], np.cumsum(key[1:] != key[:-1])))
        rank = np.empty(n, dtype=np.int64)
        rank[order] = new
        if n == 0 or new[-1] == n - 1:
            return order
        length *= 2


class FMIndex:
    """A full-text index over a sequence of symbols from 1 to ``2 ** bits - 1``."""

    def __init__(self, symbols: np.ndarray, bits: int):
        text = np.concatenate((symbols, [0])).astype(np.int32)
        order = suffix_array(text)
        self.last = text[order - 1]
        self.first = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=1 << bits))))
        self.tree = WaveletTree(self.last, bits)
        self.is_sampled = order % SAMPLED == 0
        self.before = np.concatenate(([0], np.cumsum(self.is_sampled)))
        self.sampled = order[self.is_sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of rows whose suffixes start with each phrase; phrases of one length lie in rows."""
        low = np.zeros(len(phrases), dtype=np.int64)
        high = np.full(len(phrases), len(self.last), dtype=np.int64)
        alive = np.arange(len(phrases))
        for column in reversed(range(phrases.shape[1])):
            symbol = phrases[alive, column]
            low[alive] = self.first[symbol] + self.tree.rank(symbol, low[alive])
            high[alive] = self.first[symbol] + self.tree.rank(symbol, high[alive])
            alive = alive[low[alive] < high[alive]]
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of the suffixes in the given rows."""
        rows, found, steps = rows.copy(), np.zeros(len(rows), dtype=np.int64), 0
        open_rows = np.arange(len(rows))
        while len(open_rows):
            at = rows[open_rows]
            done = self.is_sampled[at]
            found[open_rows[done]] = self.sampled[self.before[at[done]]] + steps
            open_rows, at = open_rows[~done], at[~done]
            symbol = self.last[at]
            rows[open_rows] = self.first[symbol] + self.tree.rank(symbol, at)
            steps += 1
        return found


class Phrases:
    """The windows of benchmark items as rows of word numbers, grouped by length."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        words = split_words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC, lower=True)
        self.ids = [item_id for item_id, _ in items]
        self.vocabulary, numbers = np.unique(words.hashes, return_inverse=True)
        numbers = (numbers + 2).astype(np.int32)  # 0 ends the index, 1 is any other word
        self.bits = int(len(self.vocabulary) + 2).bit_length()
        by_length: dict[int, tuple[list, list]] = {}
        for item, (start, end) in enumerate(zip(words.first[:-1], words.first[1:])):
            size = min(window, end - start)
            if size:
                rows, owners = by_length.setdefault(size, ([], []))
                rows.append(np.lib.stride_tricks.sliding_window_view(numbers[start:end], size))
                owners.append(np.full(end - start - size + 1, item))
        self.groups = []
        for size, (rows, owners) in sorted(by_length.items()):
            rows, inverse = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
            owners = np.unique(np.stack((inverse.ravel(), np.concatenate(owners)), axis=1), axis=0)
            self.groups.append((size, rows, np.searchsorted(owners[:, 0], np.arange(len(rows) + 1)), owners[:, 1]))

    def number(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 2, 1).astype(np.int32)


def _indexable(numbers: np.ndarray, text: np.ndarray, shortest: int) -> np.ndarray:
    """Positions of benchmark words in stretches within one text that can hold a phrase."""
    known = np.flatnonzero(numbers > 1)
    breaks = np.flatnonzero((np.diff(known) > 1) | (np.diff(text[known]) > 0)) + 1
    lengths = np.diff(np.concatenate(([0], breaks, [len(known)])))
    return known[np.repeat(lengths >= shortest, lengths)] if len(known) else known


def find_in_shard(texts: pa.Array, phrases: Phrases) -> tuple:
    """The shard's words, the start and length of every find, and the item and text of each."""
    words = split_words(texts, ALPHANUMERIC, lower=True)
    starts, sizes, items = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    text = words.text_of()
    if phrases.groups and len(words.hashes):
        numbers = phrases.number(words.hashes)
        kept = _indexable(numbers, text, phrases.groups[0][0])
        if len(kept):
            gap = np.flatnonzero((np.diff(kept) > 1) | (np.diff(text[kept]) > 0)) + 1
            index = FMIndex(np.insert(numbers[kept], gap, 1), phrases.bits)
            places = np.insert(kept, gap, -1)
            for size, rows, first, owners in phrases.groups:
                low, high = index.search(rows)
                hits = np.repeat(np.arange(len(rows)), high - low)
                row = np.arange(len(hits)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + np.repeat(low, high - low)
                at = places[index.locate(row)]
                count = (first[1:] - first[:-1])[hits]
                own = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first[hits], count)
                starts.append(np.repeat(at, count))
                sizes.append(np.full(count.sum(), size))
                items.append(owners[own])
    return words, text, np.concatenate(starts), np.concatenate(sizes), np.concatenate(items)


def _blocks(items: DataFrame, id_column: str, text_column: str) -> Iterator[list[tuple[str, str]]]:
    """The items in groups of bounded size, read one partition at a time."""
    block, size = [], 0
    for row in items.select(F.col(id_column).cast("string"), text_column).toLocalIterator():
        length = len((row[1] or "").encode())
        if block and size + length > BROADCAST_BYTES:
            yield block
            block, size = [], 0
        block.append((row[0], row[1] or ""))
        size += length
    yield block


def find_benchmark_leaks(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         item_column: str = "item_id", item_text_column: str = "text", window: int = 10) -> DataFrame:
    """``docs`` with ``n_words``, ``item_ids``, ``hit_spans`` and ``clean_text`` added.

    Words are runs of letters, digits and all characters beyond ASCII; ASCII letters compare in
    lower case. An item's windows are its runs of ``window`` words, or all its words if it has
    fewer. ``hit_spans`` lists (first word, end) of the merged finds, ``item_ids`` the items found,
    sorted as strings, and ``clean_text`` is the text without the bytes from the first to the last word of each
    span. A null text has no words and stays null; items without words or without an id name nothing.
    Columns of these names are replaced.
    """
    spark = docs.sparkSession
    spans = ArrayType(ArrayType(LongType()))
    added = StructType([StructField("n_words", LongType()), StructField("item_ids", ArrayType(StringType())),
                        StructField("hit_spans", spans), StructField("clean_text", StringType())])
    names = [f.name.lower() for f in added]
    kept = [f for f in docs.schema if f.name.lower() not in names]
    blocks = list(_blocks(items, item_column, item_text_column))
    shared = [spark.sparkContext.broadcast(block) for block in blocks]

    def search(batch: pa.RecordBatch) -> dict:
        texts, found = batch[text_column], []
        for block in shared:
            phrases = _phrases(block.value, window)
            words, text, starts, sizes, owners = find_in_shard(texts, phrases)
            found.append((starts, sizes, text[starts], [phrases.ids[i] for i in owners]))
        starts, sizes, of = (np.concatenate([f[i] for f in found]) for i in range(3))
        ids: list[set] = [set() for _ in range(len(texts))]
        for text_number, item in zip(of, (i for f in found for i in f[3])):
            if item is not None:
                ids[text_number].add(item)
        change = np.zeros(len(words.hashes) + 1, dtype=np.int64)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + sizes, -1)
        hit = np.cumsum(change[:-1]) > 0
        previous = np.concatenate(([False], hit[:-1] & (text[1:] == text[:-1])))[:len(hit)]
        begins = np.flatnonzero(hit & ~previous)
        following = np.concatenate((hit[1:] & (text[1:] == text[:-1]), [False]))[:len(hit)]
        ends = np.flatnonzero(hit & ~following) + 1
        merged: list[list] = [[] for _ in range(len(texts))]
        for start, end in zip(begins, ends):
            merged[text[start]].append((start, end))
        clean = []
        for i, parts in enumerate(merged):
            value = texts[i].as_py()
            if parts:
                data, origin, left = value.encode(), words.offsets[i], 0
                pieces = []
                for start, end in parts:
                    pieces.append(data[left:words.starts[start] - origin])
                    left = words.ends[end - 1] - origin
                value = b"".join([*pieces, data[left:]]).decode()
            clean.append(value)
        return {f.name: batch[f.name] for f in kept} | {
            "n_words": pa.array(words.counts), "item_ids": pa.array([sorted(x) for x in ids], pa.list_(pa.string())),
            "hit_spans": pa.array([[[int(a - words.first[i]), int(b - words.first[i])] for a, b in parts] for i, parts in enumerate(merged)],
                                  pa.list_(pa.list_(pa.int64()))),
            "clean_text": pa.array(clean, pa.string())}

    return map_text(docs.select([f.name for f in kept]), text_column, search, StructType([*kept, *added]))


_prepared: dict[int, Phrases] = {}


def _phrases(items: list[tuple[str, str]], window: int) -> Phrases:
    """The phrases of broadcast items, made once per Python worker."""
    key = hash((window, *items))
    if key not in _prepared:
        _prepared[key] = Phrases(items, window)
    return _prepared[key]


def leaked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words lie in passages of benchmark items, and which items those are."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_benchmark_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda total, span: total + span[1] - span[0])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
