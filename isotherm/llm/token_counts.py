"""Exact token counts of every prefix of a text, for byte-level BPE tokenizers.

Within a piece that the tokenizer never merges across, the encoding of a prefix is the encoding of
a shorter prefix and one more token. Which token follows is settled by the pair alone: it may end
the prefix if the tokenizer encodes the last token and it, side by side, as just these two. A table
over prefix lengths therefore gives all counts in one pass over the piece.

Pieces repeat, so each distinct stretch of white space and word is worked out once per task; a text's counts are those of its stretches plus the tokens before them. "How many tokens
has the text cut after n characters" and "how much text fits a budget" are then array look-ups.
"""

from __future__ import annotations

import os
import re
import struct
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from isotherm.llm.batches import map_text

#: What the tokenizer's patterns call white space.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
STRETCH = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
LEADING_SPACE = re.compile(f"[{SPACE}]*")
LATIN = "".join(chr(c) for c in range(0xC0, 0x100) if chr(c).isalpha())
#: A word of Latin letters, perhaps with a space before and punctuation after: two pieces at most.
PLAIN_WORD = re.compile(rf"( ?[A-Za-z{LATIN}]+)([!-&(-/:-@\[-`{{-~]*)")
REMEMBERED = 1_000_000


class PrefixCounts(dict):
    """Maps a stretch of text to the token counts of its prefixes, as packed 32-bit integers."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer, models, pre_tokenizers

        tokenizer = Tokenizer.from_file(tokenizer_file)
        if not isinstance(tokenizer.model, models.BPE) or not isinstance(tokenizer.pre_tokenizer, pre_tokenizers.ByteLevel) \
                or tokenizer.normalizer:
            raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer")
        self.model, self.pieces = tokenizer.model, tokenizer.pre_tokenizer.pre_tokenize_str
        self.spelling = {ord(c): self.pieces(c)[0][0] for c in " " + LATIN}
        self.endings: dict = {}  # the vocabulary as a tree over its tokens' letters from the last to the first
        for token in tokenizer.get_vocab(with_added_tokens=False):
            node = self.endings
            for letter in reversed(token):
                node = node.setdefault(letter, {})
            node[""] = token
        added = sorted((t.content for t in tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.added = re.compile("|".join(map(re.escape, added))) if added else None
        self.adjacent: dict[str, dict[str, bool]] = {}
        self.tables: dict[str, tuple[str, list[str], list[int]]] = {}

    def __missing__(self, stretch: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
            self.adjacent.clear()
        word = PLAIN_WORD.fullmatch(stretch)
        if word:
            counts = self._piece(word[1].translate(self.spelling))
            if len(counts) == word.end(1) + 1:
                counts = counts[1:]
            else:
                counts = [counts[i] for i in accumulate(2 if c > "\x7f" else 1 for c in word[1])]
            if word[2]:
                counts += [counts[-1] + n for n in self._piece(word[2])[1:]]
        else:
            counts = self._with_added(stretch)
        self[stretch] = packed = struct.pack(f"<{len(counts)}i", *counts)
        return packed

    def _follows(self, last: str, token: str) -> bool:
        """Whether the encoding of both strings together is ``last`` and then ``token``."""
        known = self.adjacent.get(last)
        if known is None:
            known = self.adjacent[last] = {}
        follows = known.get(token)
        if follows is None:
            values = [t.value for t in self.model.tokenize(last + token)]
            follows = known[token] = values == ([last, token] if last else [token])
        return follows

    def _piece(self, piece: str) -> list[int]:
        """Token counts of all byte prefixes of a piece in the tokenizer's byte alphabet.

        The table of the previous piece with the same first letter is kept up to where both agree.
        """
        before, last, counts = self.tables.get(piece[:1], ("", [""], [0]))
        shared = 0
        for a, b in zip(before, piece):
            if a != b:
                break
            shared += 1
        del last[shared + 1:], counts[shared + 1:]
        self.tables[piece[:1]] = piece, last, counts
        endings, follows = self.endings, self._follows
        for end in range(shared + 1, len(piece) + 1):
            node, start, tokens = endings, end, []
            while start:
                start -= 1
                node = node.get(piece[start])
                if node is None:
                    break
                if "" in node:
                    tokens.append((start, node[""]))
            while tokens:
                start, token = tokens.pop()
                if follows(last[start], token):
                    last.append(token)
                    counts.append(counts[start] + 1)
                    break
        return counts

    def _plain(self, text: str) -> list[int]:
        """Counts of all character prefixes of a stretch without added tokens."""
        found: list[int] = []
        for piece, (start, end) in self.pieces(text):
            before, counts = found[-1] if found else 0, self._piece(piece)
            if len(counts) == end - start + 1:
                found += [before + n for n in counts[1:]]
            else:
                at = np.cumsum([len(c.encode()) for c in text[start:end]])
                found += [before + counts[i] for i in at]
            if piece in ("'re", "'ve", "'ll"):
                found[-2] = before + 2  # a cut contraction such as 'r is an apostrophe and a letter
        spaces = LEADING_SPACE.match(text).end()
        if spaces > 1 or spaces == len(text):
            # A text that ends in white space has it in one piece; else its last character joins the word.
            run = self._piece("".join(piece for piece, _ in self.pieces(text[:spaces])))
            at = np.cumsum([len(c.encode()) for c in text[:spaces]])
            found[:spaces] = [run[i] for i in at]
        return found

    def _with_added(self, text: str) -> list[int]:
        """An added token such as an end-of-text mark counts one as soon as it is complete."""
        found: list[int] = []
        start = 0
        for mark in self.added.finditer(text) if self.added else ():
            before = found[-1] if found else 0
            found += [before + n for n in self._plain(text[start:mark.end()])[:-1]]
            own = self._plain(text[start:mark.start()])[-1] if mark.start() > start else 0
            found.append(before + own + 1)
            start = mark.end()
        if start < len(text):
            before = found[-1] if found else 0
            found += [before + n for n in self._plain(text[start:])]
        return found

    def of(self, text: str) -> np.ndarray:
        """Token counts of ``text[:1]``, ``text[:2]`` and so on."""
        return self.of_all([text])[0]

    def of_all(self, texts: list[str]) -> list[np.ndarray]:
        """``of`` each text. New stretches are worked out in order, so that neighbours share prefixes."""
        split = [STRETCH.findall(text) for text in texts]
        for stretch in sorted(s for s in set().union(*split) if s not in self):
            self[stretch]
        return [self._joined(stretches) for stretches in split]

    def _joined(self, stretches: list[str]) -> np.ndarray:
        if not stretches:
            return np.zeros(0, np.int32)
        counts = np.frombuffer(b"".join(map(self.__getitem__, stretches)), dtype="<i4")
        lengths = np.fromiter(map(len, stretches), np.int64, len(stretches))
        totals = counts[np.cumsum(lengths) - 1]
        return counts + np.repeat(np.cumsum(totals) - totals, lengths).astype(np.int32)


def prefix_token_counts(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id",
                        text_column: str = "text") -> DataFrame:
    """One row per input row: its id, ``n_tokens`` and ``prefix_tokens``.

    ``prefix_tokens[n - 1]`` is the number of tokens of the first n characters, encoded by
    themselves without begin or end tokens. A null or empty text has no tokens and an empty array.
    ``tokenizer_file`` must be readable at the same path on every executor.
    """

    counters: list[PrefixCounts] = []  # each task fills its own copy, whose memory ends with the task

    def count(batch: pa.RecordBatch) -> dict:
        if not counters:
            counters.append(PrefixCounts(tokenizer_file))
        found = counters[0].of_all([text or "" for text in batch["text"].to_pylist()])
        ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
        return {"id": batch["id"], "n_tokens": pa.array([int(x[-1]) if len(x) else 0 for x in found], pa.int64()),
                "prefix_tokens": pa.ListArray.from_arrays(ends, np.concatenate(found))}

    schema = StructType([StructField("id", docs.schema[id_column].dataType), StructField("n_tokens", LongType()),
                         StructField("prefix_tokens", ArrayType(IntegerType()))])
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return map_text(texts, "text", count, schema).withColumnRenamed("id", id_column)


def tokens_of_prefix(prefix_tokens: Column, n_chars: int) -> Column:
    """Tokens of the text cut after ``n_chars`` characters, or of the whole text if it is shorter."""
    at = F.least(F.size(prefix_tokens), F.lit(n_chars))
    return F.when(at < 1, F.lit(0)).otherwise(F.try_element_at(prefix_tokens, F.greatest(at, F.lit(1))))


def longest_prefix_within(prefix_tokens: Column, budget: int) -> Column:
    """The most characters whose encoding has at most ``budget`` tokens."""
    from_end = F.array_position(F.reverse(F.transform(prefix_tokens, lambda n: n <= budget)), True)
    return F.when(from_end > 0, F.size(prefix_tokens) - from_end + 1).otherwise(F.lit(0)).cast("int")


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 512) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a context of 512 tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    docs = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = prefix_token_counts(docs.withColumn("doc_id", F.struct("doc_id", "n_bytes")), tokenizer_file)
    return counts.select("doc_id.doc_id", "doc_id.n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
