"""Split texts into words and hash words and word windows, vectorised over the UTF-8 bytes.

A word is a maximal run of the bytes that a 256-entry table marks. All separators used are ASCII,
so characters of several bytes are never split. Hashes have 64 bits.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute

U = np.uint64
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

#: Words end at a space or one of the control characters from tab to carriage return.
SPACED = np.ones(256, dtype=bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False

#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=U)


@dataclass
class Words:
    """The words of some texts, in order. ``first[i]:first[i + 1]`` are those of text ``i``.

    Word ``j`` is ``data[starts[j]:ends[j]]``; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``.
    """

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> U(32))) * U(0xD6E8FEB86659FD93)
    h = (h ^ (h >> U(32))) * U(0xD6E8FEB86659FD93)
    return h ^ (h >> U(32))


def utf8(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts and where each text starts, with the end as last entry; null is empty."""
    texts = pa.compute.fill_null(texts.cast(pa.large_string()), "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks() if texts.num_chunks else pa.array([], pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def split_words(texts: pa.Array | pa.ChunkedArray, table: np.ndarray, lower: bool) -> Words:
    """The words of each text and their hashes; with ``lower``, A-Z count as a-z."""
    data, offsets = utf8(texts)
    inside = table[data]
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    full = offsets[1:] > offsets[:-1]
    before[offsets[:-1][full]] = False
    after[offsets[1:][full] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    padded = np.zeros(len(data) + 8, dtype=np.uint8)
    padded[:len(data)] = LOWER[data] if lower else data
    lanes = np.ndarray((len(data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    length = ends - starts
    hashes = mix(length.astype(U) + U(0x9E3779B97F4A7C15) ^ (lanes[starts] & _KEEP[np.minimum(length, 8)]) * U(0xA0761D6478BD642F))
    longer, at = np.flatnonzero(length > 8), 8
    while len(longer):
        lane = lanes[starts[longer] + at] & _KEEP[np.minimum(length[longer] - at, 8)]
        hashes[longer] = mix(hashes[longer] * U(0xE7037ED1A0B428DB) ^ lane)
        at += 8
        longer = longer[length[longer] > at]
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends, data, offsets)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of ``hashes[i:i + size]`` for every i; windows are built from halves of doubled length."""
    if len(hashes) < size:
        return np.zeros(0, dtype=U)
    whole, covered, power, length = None, 0, hashes, 1
    while True:
        if size & length:
            if whole is None:
                whole = power
            else:
                n = len(power) - covered
                whole = mix(whole[:n] * U(0x8EBC6AF09C88C6E3) + power[covered:])
            covered += length
        if covered == size:
            return whole[:len(hashes) - size + 1] if size > 1 else mix(whole)
        n = len(power) - length
        power = mix(power[:n] * U(0x589965CC75374CC3) + power[length:])
        length *= 2


def window_starts(first: np.ndarray, size: int) -> np.ndarray:
    """True for each word at which a window of ``size`` words of one text starts."""
    left = np.repeat(first[1:], np.diff(first)) - np.arange(first[-1])
    return left >= size
