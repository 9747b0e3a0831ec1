"""Find credentials in texts with a trigram inverted index in front of the patterns.

Each rule is a pattern and a kind. From the strings that every match must contain, a Boolean query
over trigrams is derived: any of the strings, and for each all of its trigrams. Every batch of texts
gets an inverted index from trigrams to the texts that hold them; a rule's candidates are what its
query leaves of the postings, and only they are searched with the pattern. A rule whose matches
share no string of three letters names an expression instead by which Arrow picks its candidates; without
one it scans every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from isotherm.llm.batches import map_text
from isotherm.llm.words import utf8

PIECE_BYTES = 1 << 17


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``shortest`` characters.

    Where the pattern ignores letter case, only ASCII letters have case. ``holds`` is an expression in
    Arrow's syntax (RE2) that occurs in every text with such a match.
    """

    kind: str
    pattern: str
    shortest: int
    group: int = 0
    holds: str | None = None

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII)


#: Assignments of a quoted or bare value to a name that means a secret, access key ids, long hex strings.
BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]+", 32, holds=r"[0-9a-f]{32}"),
)

#: Private key blocks and tokens whose issuers give them a fixed beginning.
EXTRA_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 1),
    Rule("issued", r"(?:ghp_|gho_|sk_live_|xoxb-|xoxp-)[A-Za-z0-9_-]+", 20),
)


def required_strings(pattern: str) -> list[list[str]] | None:
    """Alternatives of strings that a match must contain, in lower case; None if there are none.

    Each alternative is a list of strings that all occur. They come from Python's own parse of the
    pattern: literals in a row join, branches multiply, and optional or repeated parts end a string.
    """
    parser = re._parser

    def walk(items) -> list[list[str]]:
        """Every way through a sequence as strings; "" separates what need not be adjacent."""
        ways = [[""]]
        for op, value in items:
            name = str(op)
            if name == "LITERAL":
                step = [[chr(value).lower()]]
            elif name == "SUBPATTERN":
                step = walk(value[3])
            elif name == "BRANCH":
                step = [way for branch in value[1] for way in walk(branch)]
            elif name in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT"):
                once = [[*way, ""] for way in walk(value[2])]
                step = [["", *way] for way in once] if value[0] else [["", ""]]
                if value[:2] == (0, 1):  # an optional part: with it and without it
                    step = [[""], *walk(value[2])]
            else:
                step = [["", ""]]
            ways = [[*left[:-1], left[-1] + right[0], *right[1:]] for left, right in product(ways, step)]
        return ways

    ways = [[s for s in way if len(s) >= 3] for way in walk(parser.parse(pattern))]
    return [list(way) for way in sorted(set(map(tuple, ways)))] if all(ways) else None


def trigram_query(pattern: str) -> list[list[int]] | None:
    """For each alternative the codes of all trigrams that a match holds; None: scan every text."""
    ways = required_strings(pattern)
    if ways is None:
        return None
    found = []
    for way in ways:
        data = [s.encode() for s in way]
        found.append(sorted({int.from_bytes(d[i:i + 3], "little") for d in data for i in range(len(d) - 2)}))
    return found


def postings(data: np.ndarray, offsets: np.ndarray, trigrams: list[int]) -> dict[int, np.ndarray]:
    """For each of ``trigrams``, a mark per text that holds it. Letter case is ignored.

    Trigrams take many times the memory of their text, so they are made for ``PIECE_BYTES`` at a time.
    """
    wanted = np.zeros(1 << 24, dtype=bool)
    wanted[trigrams] = True
    places, kept = [np.zeros(0, np.int64)], [np.zeros(0, np.uint32)]
    for start in range(0, len(data), PIECE_BYTES):
        low = data[start:start + PIECE_BYTES + 2].tobytes().lower() + bytes(3)
        codes = np.ndarray((min(PIECE_BYTES, len(data) - start),), dtype="<u4", buffer=low, strides=(1,)) & np.uint32(0xFFFFFF)
        at = np.flatnonzero(wanted[codes])
        places.append(at + start)
        kept.append(codes[at])
    at, codes = np.concatenate(places), np.concatenate(kept)
    text = np.searchsorted(offsets, at, side="right") - 1
    text, codes = (x[at + 2 < offsets[text + 1]] for x in (text, codes))
    found = {t: np.zeros(len(offsets) - 1, dtype=bool) for t in trigrams}
    for t in trigrams:
        found[t][text[codes == t]] = True
    return found


def candidates(query: list[list[int]] | None, index: dict[int, np.ndarray], texts: int) -> np.ndarray:
    """Numbers of the texts that a rule must search."""
    if query is None:
        return np.arange(texts)
    return np.flatnonzero(np.any([np.all([index[t] for t in way], axis=0) for way in query], axis=0))


def texts_holding(expression: str, texts: pa.Array) -> np.ndarray:
    """Numbers of the texts in which Arrow finds ``expression``. It gives no places, but is much quicker than Python."""
    return np.flatnonzero(pa.compute.fill_null(pa.compute.match_substring_regex(texts, expression), False))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + EXTRA_RULES, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """One row per input row: its id and ``secrets``, an array of (kind, start, end).

    Positions count characters from 0, the end is exclusive. Matches of one rule are the leftmost
    ones that don't overlap; too short ones are dropped afterwards. They are sorted by start, then
    in the order of ``rules``. A null or empty text has an empty array.
    """
    queries = [trigram_query(rule.pattern) for rule in rules]
    trigrams = sorted({t for query in queries if query for way in query for t in way})
    patterns = [rule.compiled() for rule in rules]

    def scan(batch: pa.RecordBatch) -> dict:
        data, offsets = utf8(batch["text"])
        index, texts = postings(data, offsets, trigrams), {}
        found: list[list] = [[] for _ in range(batch.num_rows)]
        for order, (rule, pattern, query) in enumerate(zip(rules, patterns, queries)):
            some = texts_holding(rule.holds, batch["text"]) if query is None and rule.holds else candidates(query, index, batch.num_rows)
            for i in some:
                text = texts.get(i)
                if text is None:
                    text = texts[i] = batch["text"][int(i)].as_py() or ""
                for match in pattern.finditer(text):
                    start, end = match.span(rule.group)
                    if end - start >= rule.shortest:
                        found[i].append((match.start(), order, match.end()))
        return {"id": batch["id"], "secrets": pa.array(
            [[{"kind": rules[order].kind, "start": start, "end": end} for start, order, end in sorted(spans)] for spans in found],
            pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))}

    span = StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())])
    schema = StructType([StructField("id", docs.schema[id_column].dataType), StructField("secrets", ArrayType(span))])
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return map_text(texts, "text", scan, schema).withColumnRenamed("id", id_column)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many secrets of each base kind it holds and where all of them lie."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    base = [rule.kind for rule in BASE_RULES]
    as_text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kinds = lambda kinds: F.filter("secrets", lambda s: s["kind"].isin(kinds))
    counts = [F.size(of_kinds([kind])).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts,
                        F.sha2(as_text(of_kinds(base)), 256).alias("base_sha256"),
                        as_text(F.col("secrets")).alias("spans"))
