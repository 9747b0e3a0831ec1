"""Encode texts as SentencePiece BPE models do, and decode them again, on whole columns of texts.

The encoding merges, again and again, the two neighbouring symbols of a text whose piece ranks first.
Symbols that stand next to each other in no piece never merge, so texts fall apart into short words
there, and each different word is encoded once. All words lie in one flat array of symbols. A round
finds the first rank per word, merges its pairs in all words at once, from the left, and closes the
gaps; words without a pair left drop out.
"""

from __future__ import annotations

import codecs
import os
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.llm.batches import add_columns
from isotherm.llm.words import utf8

SPACE = "▁"  # stands for a space in pieces
NEVER = np.int64(1) << 40  # the rank of neighbours that form no piece
#: Texts are encoded in slices of so many bytes, for which a worker needs about 30 times the memory.
ENCODED_BYTES = 4 << 20


def _replace_each_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("replace-each-byte", _replace_each_byte)


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of all stretches ``starts[i]`` to ``starts[i] + lengths[i] - 1`` in a row."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class PieceModel:
    """The tables of a model file: a BPE vocabulary with byte pieces that leaves texts as they are.

    Symbols are numbered: first the pieces by id, then characters that occur in pieces only. Any
    other character is the number after the last one.
    """

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        self.pieces = [model.id_to_piece(i) for i in range(size)]
        scores = np.array([model.get_score(i) for i in range(size)])
        self.control = np.array([model.is_control(i) for i in range(size)])
        byte_pieces = [i for i in range(size) if model.is_byte(i)]
        if len(byte_pieces) != 256 or (scores % 1).any() or any(model.is_unused(i) for i in range(size)) \
                or model.normalize(" ａ  b ") != f"{SPACE * 2}ａ{SPACE * 2}b{SPACE}":
            raise ValueError(f"{model_file} is not a BPE model with byte pieces and unchanged texts")
        self.begin, self.end, self.unknown, self.first_byte = model.bos_id(), model.eos_id(), model.unk_id(), byte_pieces[0]
        special = {*byte_pieces, self.unknown, *np.flatnonzero(self.control).tolist()}
        self.normal = {piece: i for i, piece in enumerate(self.pieces) if i not in special}
        self.rank = np.unique(-scores, return_inverse=True)[1].astype(np.int64)
        self.symbols = dict(self.normal)
        for character in sorted({c for piece in self.normal for c in piece} - self.normal.keys()):
            self.symbols[character] = size + len(self.symbols) - len(self.normal)
        self.other = size + len(self.symbols) - len(self.normal)

    @cached_property
    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Every way to put a piece together from two symbols, as sorted keys, and the piece it gives."""
        found = {}
        for piece, number in self.normal.items():
            for cut in range(1, len(piece)):
                left, right = self.symbols.get(piece[:cut]), self.symbols.get(piece[cut:])
                if left is not None and right is not None:
                    found[left << 32 | right] = number
        keys = np.array(sorted(found), dtype=np.int64)
        return np.append(keys, np.iinfo(np.int64).max), np.array([found[k] for k in keys.tolist()] + [0], dtype=np.int64)

    @cached_property
    def of_character(self) -> np.ndarray:
        """The symbol of each code point."""
        table = np.full(0x110000, self.other, dtype=np.int32)
        for piece, number in self.symbols.items():
            if len(piece) == 1:
                table[ord(piece)] = number
        return table

    @cached_property
    def beside(self) -> np.ndarray:
        """Which bytes follow each other in pieces, with a space for its mark; bytes within a character always do."""
        table = np.zeros((256, 256), dtype=bool)
        for piece in self.normal:
            data = np.frombuffer(piece.replace(SPACE, " ").encode(), dtype=np.uint8)
            table[data[:-1], data[1:]] = True
        table[:, 0x80:0xC0] = True
        return table

    @cached_property
    def space_run(self) -> int:
        """How many spaces the longest piece of spaces holds, if runs of spaces can be cut after so many; else 0.

        They can if such pieces rank last and alike: spaces then join from the left until the first
        piece is full.
        """
        runs = {len(piece): number for piece, number in self.normal.items() if len(piece) > 1 and not piece.strip(SPACE)}
        last = self.rank[list(self.normal.values())].max()
        mixed = any(SPACE * 2 in piece and piece.strip(SPACE) for piece in self.normal)
        if not runs or mixed or any(self.rank[i] != last for i in runs.values()):
            return 0
        longest = max(runs)
        joined, _ = self.merge(np.full(longest, self.symbols[SPACE]), np.zeros(longest, np.int64))
        return longest if len(joined) == 1 else 0

    @cached_property
    def surfaces(self) -> pa.Array:
        """The bytes that each piece stands for."""
        found = [b"" if control else piece.replace(SPACE, " ").encode() for piece, control in zip(self.pieces, self.control)]
        found[self.first_byte:self.first_byte + 256] = [bytes([i]) for i in range(256)]
        found[self.unknown] = " ⁇ ".encode()
        return pa.array(found, pa.large_binary())

    def merged(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece that each two symbols form, and its rank, ``NEVER`` if they form none."""
        keys, pieces = self.pairs
        key = left << 32 | right
        at = np.searchsorted(keys, key)
        piece = pieces[at]
        return piece, np.where(keys[at] == key, self.rank[piece], NEVER)

    def merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of all words until no pair is left; ``word`` numbers each symbol's word, ascending."""
        done = []
        piece, rank = np.zeros(len(symbols), np.int64), np.full(len(symbols), NEVER)
        new = np.arange(len(symbols))  # symbols whose pair with the next one is not looked up yet
        while len(symbols):
            same = np.append(word[1:] == word[:-1], False)
            rank[new] = NEVER
            new = new[same[new]]
            piece[new], rank[new] = self.merged(symbols[new], symbols[new + 1])
            starts = np.flatnonzero(np.append(True, ~same[:-1]))
            lengths = np.diff(np.append(starts, len(symbols)))
            least = np.repeat(np.minimum.reduceat(rank, starts), lengths)
            left = least < NEVER
            done.append((symbols[~left], word[~left]))
            at = np.flatnonzero(left & (rank == least))
            # Of pairs that share a symbol, the first merges, then the third and so on.
            chain = np.flatnonzero(np.append(True, np.diff(at) != 1))[:len(at)]
            at = at[(np.arange(len(at)) - np.repeat(chain, np.diff(np.append(chain, len(at))))) % 2 == 0]
            at = self._in_turn(symbols, word, piece, rank, at)
            changed = np.zeros(len(symbols), dtype=bool)
            changed[at] = changed[np.maximum(at - 1, 0)] = True
            symbols[at] = piece[at]
            left[at + 1] = False
            symbols, word, piece, rank = symbols[left], word[left], piece[left], rank[left]
            new = np.flatnonzero(changed[left])
        if done:
            symbols, word = (np.concatenate(arrays) for arrays in zip(*done))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def _in_turn(self, symbols: np.ndarray, word: np.ndarray, piece: np.ndarray, rank: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The merges ``at`` that can happen together: all of a word, or only its first.

        A merged piece can form a pair with a neighbour that ranks before the word's next merge, or
        as high; that pair must come first.
        """
        if not len(at):
            return at
        before = np.maximum(at - 1, 0)
        left = symbols[before]
        follows = np.append(False, at[1:] == at[:-1] + 2)
        left[follows] = piece[at[:-1]][follows[1:]]
        after = np.minimum(at + 2, len(symbols) - 1)
        sooner = (word[before] == word[at]) & (at > 0) & (self.merged(left, piece[at])[1] <= rank[at])
        sooner |= (word[after] == word[at]) & (at + 2 < len(symbols)) & (self.merged(piece[at], symbols[after])[1] <= rank[at])
        if not sooner.any():
            return at
        first = np.append(True, word[at[1:]] != word[at[:-1]])
        return at[first | ~np.isin(word[at], word[at[sooner]])]

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row and where each word starts."""
        text = utf8(words)[0].tobytes().decode()
        points = np.frombuffer(text.replace(" ", SPACE).encode("utf-32-le"), dtype=np.uint32)
        lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False)
        symbols, word = self.merge(self.of_character[points].astype(np.int64), np.repeat(np.arange(len(words)), lengths))
        rare = symbols >= len(self.pieces)
        if rare.any():
            symbols, word = self._as_bytes(symbols, word, rare, points[self.of_character[points] >= len(self.pieces)])
        return symbols.astype(np.int32), np.searchsorted(word, np.arange(len(words) + 1))

    def _as_bytes(self, symbols: np.ndarray, word: np.ndarray, rare: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Spell characters without a piece in byte pieces. ``points`` are those characters, some of which merges may have used up."""
        if len(points) != rare.sum():
            known = {number: ord(c) for c, number in self.symbols.items() if number >= len(self.pieces)}
            others = iter(points[self.of_character[points] == self.other].tolist())
            points = np.array([known[s] if s in known else next(others) for s in symbols[rare].tolist()], dtype=np.uint32)
        data = np.frombuffer(points.astype("<u4").tobytes().decode("utf-32-le").encode(), dtype=np.uint8)
        width = np.ones(len(symbols), dtype=np.int64)
        width[rare] = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
        spelled = np.repeat(symbols, width)
        spelled[np.repeat(rare, width)] = data + np.int64(self.first_byte)
        return spelled, np.repeat(word, width)

    def words_of(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The words of all texts in a row, each text behind an additional space, and each text's first word."""
        texts = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), SPACE, " ")
        texts = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(*(pa.scalar(x, pa.large_string()) if isinstance(x, str) else x for x in (" ", texts, ""))))
        data, offsets = utf8(texts)
        cut = np.append(True, ~self.beside[data[:-1], data[1:]])[:len(data)]
        cut[offsets[:-1][offsets[:-1] < len(data)]] = True
        if self.space_run:
            blank = data == 0x20
            runs = np.flatnonzero(blank & np.append(True, ~blank[:-1] | cut[1:])[:len(data)])
            ends = np.flatnonzero(blank & np.append(~blank[1:] | cut[1:], True)[:len(data)]) + 1
            long = ends - runs > self.space_run
            within = gather(runs[long], (ends - runs)[long])
            cut[within[(within - np.repeat(runs[long], (ends - runs)[long])) % self.space_run == 0]] = True
        starts = np.flatnonzero(cut)
        buffers = [None, pa.py_buffer(np.append(starts, len(data)).astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
        return pa.LargeStringArray.from_buffers(len(starts), buffers[1], buffers[2]), np.searchsorted(starts, offsets)

    def encode(self, texts: pa.Array, begin: bool = False, end: bool = False) -> pa.Array:
        """The ids of each text."""
        words, first = self.words_of(texts)
        known = words.dictionary_encode()
        ids, starts = self.encode_words(known.dictionary)
        code = known.indices.to_numpy()
        lengths = np.diff(starts)[code]
        found = ids[gather(starts[code], lengths)]
        offsets = np.append(0, np.cumsum(lengths))[first]
        if begin or end:
            marks = [mark for mark, wanted in ((offsets[:-1], begin), (offsets[1:], end)) for _ in range(wanted)]
            values = [np.full(len(texts), value) for value, wanted in ((self.begin, begin), (self.end, end)) for _ in range(wanted)]
            # Of marks at the same place, an earlier text's end comes before the next text's begin.
            order = np.lexsort((np.concatenate([np.arange(len(texts)) * 2 + i for i in range(len(marks))]), np.concatenate(marks)))
            found = np.insert(found, np.concatenate(marks)[order], np.concatenate(values)[order])
            offsets = offsets + np.arange(len(offsets)) * len(marks)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(found, pa.int32()))

    def decode(self, lists: pa.Array) -> list[str]:
        """The text of each list of ids; a null list gives an empty text.

        Byte pieces that form no character become U+FFFD each. Bytes on both sides of a begin or end id are read together.
        """
        lists = pc.fill_null(lists, pa.scalar([], lists.type)) if lists.null_count else lists
        ids = lists.flatten().to_numpy(zero_copy_only=False)
        ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64))
        surfaces = self.surfaces.take(pa.array(ids))
        data, offsets = utf8_bytes(surfaces)
        texts, start = [], 0
        solid = np.append(np.flatnonzero(~self.control[ids]), len(ids))
        spaced = np.array([piece.startswith(SPACE) for piece in self.pieces])
        leading = solid[np.searchsorted(solid, np.append(0, ends[:-1]))[:len(ends)]]
        for end, head in zip(ends.tolist(), leading.tolist()):
            skip = 1 if head < end and spaced[ids[head]] else 0
            texts.append(data[offsets[start] + skip:offsets[end]].decode("utf-8", "replace-each-byte"))
            start = end
        return texts


def utf8_bytes(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """All bytes of a large binary array without nulls, and where each value starts."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[values.offset:values.offset + len(values) + 1] if len(values) else np.zeros(1, np.int64)
    return data.to_pybytes() if data else b"", offsets


def encode_texts(docs: DataFrame, model_file: str, text_column: str = "text", begin: bool = False, end: bool = False) -> DataFrame:
    """``docs`` with ``ids``, the pieces of each whole text, perhaps with the model's begin and end ids.

    A null or empty text has no pieces. A column ``ids`` is replaced; rows are neither merged nor
    dropped. ``model_file`` must be readable at the same path on every executor.
    """
    models: list[PieceModel] = []

    def encode(batch: pa.RecordBatch) -> dict:
        if not models:
            models.append(PieceModel(model_file))
        return {"ids": models[0].encode(batch[text_column], begin, end)}

    return add_columns(docs, text_column, encode, "ids array<int>", ENCODED_BYTES)


def decode_pieces(docs: DataFrame, model_file: str, id_column: str = "ids") -> DataFrame:
    """``docs`` with ``decoded``, the text of each list of ids; a null list gives an empty text. A column ``decoded`` is replaced."""
    models: list[PieceModel] = []

    def decode(batch: pa.RecordBatch) -> dict:
        if not models:
            models.append(PieceModel(model_file))
        return {"decoded": pa.array(models[0].decode(batch[id_column]), pa.string())}

    return add_columns(docs, id_column, decode, "decoded string")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its number of pieces and digests of the pieces and of the text they decode to, to compare tokenizer versions."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = encode_texts(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"), model_file, end=True)
    docs = decode_pieces(docs.drop("text"), model_file)
    return docs.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
