"""Group texts whose sets of word shingles are nearly the same.

Every text gets a MinHash signature of its distinct shingles. Bands of the signature put similar
texts into common buckets. The signature is also folded into an odd sketch, a parity bitmap whose
differing bits tell how many samples differ, so that unlikely pairs drop out by a population count.
A second bitmap of the whole set does the same for short texts, where it is nearly exact. What remains is confirmed on the full shingle sets.

Texts with equal sets are one class from the start. A bucket is never turned into all its pairs:
its members are first compared with one of them only, which joins most groups into one component.
Then only members outside a bucket's largest component meet the others, so every pair of a bucket
is either compared or known to be connected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from isotherm.llm.batches import map_text
from isotherm.llm.graph import connected_components
from isotherm.llm.words import SPACED, U, mix, split_words, window_hashes
from isotherm.session import materialize

SAMPLES, BAND_ROWS, SKETCH_BITS = 252, 6, 1024
#: Shingle hashes are compared by this many bytes within a pair of texts.
SET_BYTES = 5
#: Members of a large bucket that one task compares with others at a time.
BLOCK = 1024

_seeds = np.random.default_rng(20_240_601)
_FACTORS = _seeds.integers(0, 2**31, (2, SAMPLES, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Per text the sorted distinct hashes of its shingles; fewer words than ``size`` make one shingle."""
    words = split_words(texts, SPACED, lower=True)
    hashes = window_hashes(words.hashes, size)
    found = []
    for start, end in zip(words.first[:-1], words.first[1:]):
        if end - start >= size:
            found.append(np.unique(hashes[start:end - size + 1]))
        else:
            found.append(window_hashes(words.hashes[start:end], end - start) if end > start else hashes[:0])
    return found


def signature(hashes: np.ndarray) -> np.ndarray:
    """The least value of each of ``SAMPLES`` hash functions over the set."""
    low, high = hashes.astype(np.uint32), (hashes >> U(32)).astype(np.uint32)
    least = np.full(SAMPLES, 0xFFFFFFFF, dtype=np.uint32)
    for i in range(0, len(hashes), 1024):
        values = low[i:i + 1024] * _FACTORS[0]
        values ^= high[i:i + 1024]
        values *= _FACTORS[1]
        np.minimum(least, values.min(axis=1), out=least)
    return least


def band_keys(signatures: np.ndarray) -> np.ndarray:
    lanes = signatures.reshape(len(signatures), SAMPLES // BAND_ROWS, BAND_ROWS).astype(U)
    keys = np.broadcast_to(np.arange(SAMPLES // BAND_ROWS, dtype=U), lanes.shape[:2])
    for i in range(BAND_ROWS):
        keys = mix(keys * U(0x9E3779B97F4A7C15) + lanes[:, :, i])
    return keys.astype(np.int64)


def parities(values: np.ndarray) -> np.ndarray:
    """For each of ``SKETCH_BITS`` bits whether an odd number of the values fall on it, as 64-bit integers."""
    count = np.bincount((values % U(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits((count & 1).astype(np.uint8)).view(np.int64)


def odd_sketches(signatures: np.ndarray) -> np.ndarray:
    """Per signature the parities of how many of its samples fall on each bit."""
    samples = mix(signatures.astype(U) + (np.arange(SAMPLES, dtype=U) << U(32)))
    return np.stack([parities(s) for s in samples])


def differing_bits(similarity: float) -> int:
    """Expected population count of two sketches' exclusive or at a given share of equal samples."""
    apart = 2 * SAMPLES * (1 - similarity)
    return int(SKETCH_BITS / 2 * (1 - np.exp(-2 * apart / SKETCH_BITS)))


def _lists(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel())


def _digest(hashes: np.ndarray) -> bytes:
    """128 bits that stand for a whole set."""
    return np.array([mix(hashes).sum(dtype=U), mix(hashes ^ U(0xA0761D6478BD642F)).sum(dtype=U)]).tobytes()


def _fingerprint(batch: pa.RecordBatch, size: int) -> dict:
    sets = shingle_sets(batch["text"], size)
    signatures = np.stack([signature(s) for s in sets])
    return {"id": batch["id"], "n_shingles": pa.array(list(map(len, sets)), pa.int64()),
            "vertex": pa.array([_digest(s) if len(s) else None for s in sets], pa.binary()),
            "bands": _lists(band_keys(signatures)), "sketch": _lists(odd_sketches(signatures)),
            "parity": _lists(np.stack([parities(s) for s in sets]))}


def _packed_sets(batch: pa.RecordBatch, size: int) -> dict:
    sets = shingle_sets(batch["text"], size)
    return {"vertex": pa.array([_digest(s) if len(s) else None for s in sets], pa.binary()),
            "shingles": pa.array([s.view(np.uint8).reshape(-1, 8)[:, :SET_BYTES].tobytes() for s in sets], pa.binary())}


def _unpacked(packed: bytes) -> np.ndarray:
    lanes = np.zeros((len(packed) // SET_BYTES, 8), dtype=np.uint8)
    lanes[:, :SET_BYTES] = np.frombuffer(packed, dtype=np.uint8).reshape(-1, SET_BYTES)
    return lanes.view(U).ravel()


def _confirmed(batches, percent: int):
    for batch in batches:
        keep = []
        for left, right in zip(batch["left_set"].to_pylist(), batch["right_set"].to_pylist()):
            left, right = _unpacked(left), _unpacked(right)
            common = len(left) + len(right) - len(np.unique(np.concatenate((left, right))))
            keep.append(100 * common >= percent * (len(left) + len(right) - common))
        yield batch.select(["left", "right"]).filter(pa.array(keep, pa.bool_()))


def _sketches(classes: DataFrame) -> DataFrame:
    """Per class its set size, its bitmaps, one column for every 64 bits, and its buckets."""
    bits = [F.col(name)[i].alias(f"{name}_{i}") for name in ("sketch", "parity") for i in range(SKETCH_BITS // 64)]
    return classes.select("vertex", "n_shingles", *bits, "bands")


def _side(rows: DataFrame, side: str) -> DataFrame:
    return rows.select(*[F.col(c).alias(c if c in {"key", "block"} else f"{side}_{c}") for c in rows.columns])


def _may_link(percent: int) -> Column:
    """Whether sizes and bitmaps of ``left_`` and ``right_`` leave room for the asked similarity.

    Two sets differ in at least as many shingles as their parities differ in bits.
    """
    def apart(name: str) -> Column:
        return sum((F.bit_count(F.col(f"left_{name}_{i}").bitwiseXOR(F.col(f"right_{name}_{i}"))) for i in range(SKETCH_BITS // 64)), F.lit(0))

    left, right = F.col("left_n_shingles"), F.col("right_n_shingles")
    return (100 * F.least(left, right) >= percent * F.greatest(left, right)) \
        & ((100 + percent) * apart("parity") <= (100 - percent) * (left + right)) \
        & (apart("sketch") <= differing_bits(percent / 100 - 0.11))


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    rows = pairs.join(sets.select(F.col("vertex").alias("right"), F.col("shingles").alias("right_set")), "right") \
        .join(sets.select(F.col("vertex").alias("left"), F.col("shingles").alias("left_set")), "left")
    return materialize(rows.select("left", "right", "left_set", "right_set")
                       .mapInArrow(lambda batches: _confirmed(batches, percent), "left binary, right binary"), "links")


def _open_members(members: DataFrame) -> DataFrame:
    """The buckets that hold more than one component, each with its size and its largest component."""
    parts = members.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"))
    buckets = parts.groupBy("key").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("size"), F.count(F.lit(1)).alias("parts"))
    return members.join(buckets.where("parts > 1").select("key", "size", F.col("main.component").alias("main")), "key")


def _pairs_with_pivot(members: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Every member of a bucket with the bucket's first member, if they may be linked."""
    pivots = members.groupBy("key").agg(F.min("vertex").alias("left_vertex"))
    sketches = sketches.drop("bands")
    pairs = members.join(pivots, "key").where("vertex != left_vertex").select("left_vertex", F.col("vertex").alias("right_vertex")).distinct()
    return pairs.join(_side(sketches, "left"), "left_vertex").join(_side(sketches, "right"), "right_vertex") \
        .where(_may_link(percent)).select(F.col("left_vertex").alias("left"), F.col("right_vertex").alias("right"))


def _pairs_between_components(members: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs of a bucket that lie in different components and may be linked.

    One of such two is outside the bucket's largest component, so only those members meet the
    others. Large buckets are dealt out in blocks. Near copies share many buckets, which all hold
    both components; only the one with the least key returns the pair.
    """
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    members = members.join(sketches, "vertex")
    outside = members.where("component != main").withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1)))
    members = members.withColumn("block", F.pmod(F.xxhash64("vertex"), blocks).cast("int"))
    in_order = (F.col("left_component") == F.col("left_main")) | (F.col("left_vertex") < F.col("right_vertex"))
    first_shared = F.array_min(F.array_intersect("left_bands", "right_bands")) == F.col("l.key")
    left, right = _side(members, "left").alias("l"), _side(outside, "right").alias("r")
    met = left.join(right, (F.col("l.key") == F.col("r.key")) & (F.col("l.block") == F.col("r.block"))
                    & (F.col("left_component") != F.col("right_component")) & in_order & _may_link(percent) & first_shared)
    return met.select(F.least("left_vertex", "right_vertex").alias("left"), F.greatest("left_vertex", "right_vertex").alias("right"))


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 5,
                          percent: int = 80) -> DataFrame:
    """One row per input row: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Texts are linked if their sets of shingles of ``size`` words, ASCII letters in lower case,
    share at least ``percent`` percent of their union. ``component_id`` is the least id that links
    lead to, the row's own included; ``kept`` marks the row that has it. A null, empty or blank text has no
    shingles and is linked with nothing. Rows without an id take part and never name a component
    unless no row of theirs has an id; repeated rows get equal results.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    longs = ArrayType(LongType())
    schema = StructType([StructField("id", docs.schema[id_column].dataType), StructField("n_shingles", LongType()),
                         StructField("vertex", BinaryType()), StructField("bands", longs),
                         StructField("sketch", longs), StructField("parity", longs)])
    rows = materialize(map_text(texts, "text", lambda batch: _fingerprint(batch, size), schema), "signatures")
    classes = materialize(rows.where("vertex is not null").groupBy("vertex").agg(
        F.min("id").alias("first_id"), *[F.first(c).alias(c) for c in ("n_shingles", "bands", "sketch", "parity")]), "classes")

    members = classes.select("vertex", F.explode("bands").alias("key"))
    shared = members.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = members.join(shared, "key", "left_semi")
    sketches = _sketches(classes)
    sets = components = None
    for candidates in (_pairs_with_pivot, _pairs_between_components):
        members = materialize(members, "members")
        if members.isEmpty():
            break
        if sets is None:
            needed = members.select("vertex").distinct()
            packed = map_text(texts, "text", lambda batch: _packed_sets(batch, size), "vertex binary, shingles binary")
            sets = materialize(packed.join(needed, "vertex", "left_semi").groupBy("vertex").agg(F.min("shingles").alias("shingles")), "sets")
        found = _links(materialize(candidates(members, sketches, percent), "pairs"), sets, percent)
        components = connected_components(found if components is None else found.union(components))
        members = _open_members(_with_component(members.select("vertex", "key"), components, "vertex").withColumnRenamed("vertex_component", "component"))

    named = classes.select("vertex", "first_id")
    if components is not None:
        named = _with_component(named, components, "vertex")
        least = named.groupBy("vertex_component").agg(F.min("first_id").alias("component_id"))
        named = named.join(least, "vertex_component").select("vertex", "component_id")
    else:
        named = named.withColumnRenamed("first_id", "component_id")
    result = rows.select("id", "n_shingles", "vertex").join(named, "vertex", "left") \
        .withColumn("component_id", F.when(F.col("vertex").isNull(), F.col("id")).otherwise(F.col("component_id")))
    return result.select(F.col("id").alias(id_column), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def _with_component(df: DataFrame, components: DataFrame, column: str) -> DataFrame:
    """Adds ``<column>_component``, the vertex itself where it has no links."""
    found = components.select(F.col("vertex").alias(column), F.col("component").alias("_found"))
    return df.join(found, column, "left").withColumn(f"{column}_component", F.coalesce("_found", column)).drop("_found")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the group of near copies it belongs to by shingles of four words, and whether it stays."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), size=4)
