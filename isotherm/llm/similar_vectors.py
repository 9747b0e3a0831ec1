"""Group embedding vectors that point in nearly the same direction.

Spherical k-means cuts the sphere into cells. Every vector has the cell of its nearest centre as
home and also visits the next nearest ones, because a close neighbour may live across a border.
How many it must visit grows with the number of cells, so it is measured on each table: queries are
compared with every row, and with made-up neighbours just inside the threshold, and the visits are
as many as the wanted share of these pairs needs to meet.

Within a cell, home vectors are compared with all vectors there, in blocks, by one matrix product
for each slice. A block reports how many others each vector is linked with, and for the groups only
which vectors hang together, never the pairs. Equal vectors are one class with a count.

The centres are fitted on a sample that grows with the square root of the input; every vector is
assigned and compared.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from isotherm.llm.graph import connected_components
from isotherm.session import materialize

#: Training vectors for each centre.
SAMPLE_PER_CELL = 64

#: Vectors whose links are counted by brute force to find the number of visits, and made-up neighbours of each.
QUERIES, NEIGHBOURS = 256, 16
#: Vectors placed at once, and pairs compared at once, in a task.
SLICE, PAIRS = 2048, 1 << 22

_LINKED = pa.schema([("vertex", pa.binary()), ("n_links", pa.int64()), ("root", pa.binary())])


def _clean(batches, kind):
    """The vectors' numbers as bytes, with a digest that vectors of equal direction share; null if unusable."""
    for batch in batches:
        digests, numbers = [], []
        for value in batch["vector"].to_pylist():
            vector = np.array([np.nan if x is None else x for x in value or ()], dtype=np.float64)
            largest = np.abs(vector).max(initial=0)
            usable = largest > 0 and np.isfinite(largest)
            numbers.append(vector.astype(kind).tobytes() if usable else None)
            digests.append(hashlib.blake2b((vector / largest).tobytes(), digest_size=16).digest() if usable else None)
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(digests, pa.binary()), pa.array(numbers, pa.binary())], ["id", "vertex", "numbers"])


def _units(numbers: pa.Array | pa.ChunkedArray | list[bytes], kind: type) -> np.ndarray:
    """The unit vectors in double precision."""
    data = numbers if isinstance(numbers, list) else numbers.to_pylist()
    vectors = np.frombuffer(b"".join(data), dtype=kind).reshape(len(data), -1).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _slices(batches):
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE):
            yield batch.slice(start, SLICE)


def _fit_cells(vectors: DataFrame, cells: int, share: float, kind: type) -> np.ndarray:
    """Unit centres of spherical k-means on a sample chosen by digest; a single cell needs no fit."""
    if cells == 1:
        return _units([bytes(vectors.first()["numbers"])], kind)
    part = F.pmod(F.xxhash64("vertex"), F.lit(1_000_000)) < int(share * 1_000_000) + 1
    floats = vectors.where(part).mapInArrow(
        lambda batches: (pa.RecordBatch.from_arrays([pa.array(list(_units(b["numbers"], kind)), pa.list_(pa.float64()))], ["values"])
                         for b in batches if b.num_rows), "values array<double>")
    sample = materialize(floats, "sample").select(array_to_vector("values").alias("features"))
    centres = np.array(KMeans(k=cells, distanceMeasure="cosine", maxIter=8, seed=1).fit(sample).clusterCenters())
    return centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-300)


def _ranks(units: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's home, and the rank of every cell by its nearness to the vector; home has rank 1."""
    order = np.argsort(-(units @ centres.T), axis=1)
    ranks = np.empty(order.shape, dtype=np.int32)
    np.put_along_axis(ranks, order, np.arange(1, len(centres) + 1, dtype=np.int32)[None, :], axis=1)
    return order[:, 0], ranks


def _needed(queries: np.ndarray, others: np.ndarray, query: np.ndarray, other: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """How many cells both vectors of each pair must visit until one of them comes to the other's home."""
    (homes, ranks), (other_homes, other_ranks) = _ranks(queries, centres), _ranks(others, centres)
    return np.minimum(ranks[query, other_homes[other]], other_ranks[other, homes[query]])


def _count_needed(batches, queries: np.ndarray, centres: np.ndarray, least: float, kind: type):
    """For each query, how many of its links need how many visits."""
    for batch in _slices(batches):
        units = _units(batch["numbers"], kind)
        cosines = queries @ units.T
        linked = (cosines >= least) & (cosines < 1 - 1e-12)
        some = np.flatnonzero(linked.any(axis=0))
        if len(some):
            query, other = np.nonzero(linked[:, some])
            pairs, counts = np.unique(np.stack((query, _needed(queries, units[some], query, other, centres))), axis=1, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0], pa.int32()), pa.array(pairs[1], pa.int32()), pa.array(counts, pa.int64())],
                                             ["query", "needed", "pairs"])


def _least_visits(needed: np.ndarray, weights: np.ndarray, recall: float) -> int:
    share = np.cumsum(np.bincount(needed, weights=weights))
    return int(np.searchsorted(share, recall * share[-1]))


def _measure_visits(vectors: DataFrame, centres: Broadcast, least: float, recall: float, kind: type) -> int:
    """The visits with which ``recall`` of the links are found: of all links, of a query's on average, and of those at the threshold."""
    queries = _units([bytes(row["numbers"]) for row in vectors.orderBy("vertex").select("numbers").limit(QUERIES).collect()], kind)
    rng = np.random.default_rng(1)
    own = np.repeat(np.arange(len(queries)), NEIGHBOURS)
    aside = rng.normal(size=(len(own), queries.shape[1]))
    aside -= (aside * queries[own]).sum(axis=1, keepdims=True) * queries[own]
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-300)
    made_up = least * queries[own] + math.sqrt(max(0.0, 1 - least ** 2)) * aside
    visits = _least_visits(_needed(queries, made_up, own, np.arange(len(own)), centres.value), np.ones(len(own)), recall)
    found = vectors.select("numbers").mapInArrow(lambda batches: _count_needed(batches, queries, centres.value, least, kind),
                                                 "query int, needed int, pairs bigint") \
        .groupBy("query", "needed").agg(F.sum("pairs").alias("pairs")).toArrow()
    if found.num_rows:
        query, needed, pairs = (found[name].to_numpy() for name in found.column_names)
        for weights in (pairs, pairs / np.bincount(query, weights=pairs)[query]):
            visits = max(visits, _least_visits(needed, weights, recall))
    return visits


def _assign(batches, centres: np.ndarray, visits: int, kind: type):
    """Adds each vector's home, the cell of the nearest centre, and all cells that it is in."""
    for batch in _slices(batches):
        near = _units(batch["numbers"], kind) @ centres.T
        cells = np.argpartition(-near, visits - 1, axis=1)[:, :visits].astype(np.int32)
        home = np.take_along_axis(cells, np.take_along_axis(near, cells, axis=1).argmax(axis=1)[:, None], axis=1)[:, 0]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(home), pa.array(list(cells), pa.list_(pa.int32()))],
                                         [*batch.schema.names, "home", "cells"])


def _link(left: pa.Table, right: pa.Table, a_units: np.ndarray, least: float, kind: type) -> pa.Table:
    """Links between home vectors of a cell and other vectors there, each counted at both ends once.

    Both ends are counted where the home vector does not visit the other's home; else they meet
    there again, and each end is counted at its own home.
    """
    names, numbers = np.unique(np.array(left["vertex"].to_pylist() + right["vertex"].to_pylist(), dtype=object), return_inverse=True)
    a, b = numbers[:left.num_rows], numbers[left.num_rows:]
    linked = (a_units @ _units(right["numbers"], kind).T >= least) & (a[:, None] != b)
    if not linked.any():
        return _LINKED.empty_table()
    cells = left["cells"].combine_chunks().flatten().to_numpy().reshape(left.num_rows, -1)
    homes, home = np.unique(right["home"].to_numpy(), return_inverse=True)
    at = np.minimum(np.searchsorted(homes, cells), len(homes) - 1)
    visited = np.zeros((left.num_rows, len(homes)), dtype=bool)
    row, column = np.nonzero(homes[at] == cells)
    visited[row, at[row, column]] = True
    counts = np.bincount(a, linked @ right["copies"].to_numpy().astype(np.float64), len(names)) \
        + np.bincount(b, left["copies"].to_numpy().astype(np.float64) @ (linked & ~visited[:, home]), len(names))
    label = np.arange(len(names))
    while True:  # the least number spreads over the links
        before = label.copy()
        np.minimum.at(label, a, np.where(linked, label[b], len(names)).min(axis=1))
        np.minimum.at(label, b, np.where(linked, label[a][:, None], len(names)).min(axis=0))
        if (label == before).all():
            break
    some = np.union1d(a[linked.any(axis=1)], b[linked.any(axis=0)])
    return pa.table([pa.array(names[some].tolist(), pa.binary()), pa.array(np.rint(counts[some]).astype(np.int64)),
                     pa.array(names[label[some]].tolist(), pa.binary())], schema=_LINKED)


def _compare(rows: pa.Table, least: float, kind: type) -> pa.Table:
    """Links between the home vectors of one block and the vectors of another, or the same, of the cell."""
    left, right = rows.filter(rows["is_left"]), rows.filter(rows["is_right"])
    if not left.num_rows or not right.num_rows:
        return _LINKED.empty_table()
    units, step = _units(left["numbers"], kind), max(1, PAIRS // left.num_rows)
    return pa.concat_tables([_link(left, right.slice(start, step), units, least, kind) for start in range(0, right.num_rows, step)])


def similar_vector_groups(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", least: float = 0.9,
                          recall: float = 0.98) -> DataFrame:
    """One row per input row: its id, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if their cosine, in double precision, is at least ``least`` and they meet
    in a cell, which about ``recall`` of such pairs do, whatever the size of the table. ``n_links``
    counts the other rows a row is linked with, ``component_id`` is the least id that links lead to
    and ``kept`` marks the row that has it. Vectors that are null, empty or zero or hold a null or
    non-finite number are linked with nothing. Only vectors of one length are compared.
    """
    spark = vectors.sparkSession
    raw = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    id_kind = raw.schema["id"].dataType.simpleString()
    kind = np.float32 if isinstance(raw.schema["vector"].dataType.elementType, FloatType) else np.float64
    rows = materialize(raw.mapInArrow(lambda batches: _clean(batches, kind), f"id {id_kind}, vertex binary, numbers binary"), "vectors")
    classes = materialize(rows.where("vertex is not null").groupBy("vertex", F.octet_length("numbers").alias("length")).agg(
        F.min("id").alias("first_id"), F.count("*").alias("copies"), F.first("numbers").alias("numbers")), "classes")
    found = None
    for length, count in classes.groupBy("length").count().collect():
        cells = math.ceil(math.sqrt(count))
        own = classes.where(F.col("length") == length).select("vertex", "copies", "numbers")
        centres = spark.sparkContext.broadcast(_fit_cells(own, cells, SAMPLE_PER_CELL * cells / count, kind))
        cells = len(centres.value)
        visits = _measure_visits(own, centres, least, recall, kind) if cells > 1 else 1
        placed = materialize(own.mapInArrow(lambda batches, c=centres, v=visits: _assign(batches, c.value, v, kind),
                                            "vertex binary, copies bigint, numbers binary, home int, cells array<int>"), "cells")
        # Blocks hold twice the mean number of vectors in a cell, so that a crowded cell is many small tasks.
        blocks = placed.select(F.explode("cells").alias("cell")).groupBy("cell").agg(
            F.ceil(F.count("*") * cells / (2 * visits * count)).cast("int").alias("blocks"))
        placed = placed.withColumn("cell", F.explode("cells")).join(F.broadcast(blocks), "cell") \
            .withColumn("part", F.pmod(F.xxhash64("vertex"), F.col("blocks")).cast("int"))
        at_home = F.col("home") == F.col("cell")
        every = F.sequence(F.lit(0), F.col("blocks") - 1)
        as_left = F.when(at_home, F.transform(every, lambda i: F.struct(F.col("part").alias("i"), i.alias("j"))))
        as_right = F.transform(every, lambda i: F.struct(i.alias("i"), F.col("part").alias("j")))
        meetings = F.array_distinct(F.concat(as_right, F.coalesce(as_left, F.array().cast("array<struct<i:int,j:int>>"))))
        pairs = placed.withColumn("meeting", F.explode(meetings)).select(
            "cell", "meeting.*", (at_home & (F.col("meeting.i") == F.col("part"))).alias("is_left"),
            (F.col("meeting.j") == F.col("part")).alias("is_right"), "vertex", "copies", "numbers", "home",
            F.when(at_home, F.col("cells")).alias("cells"))
        linked = pairs.groupBy("cell", "i", "j").applyInArrow(lambda table: _compare(table, least, kind), "vertex binary, n_links bigint, root binary")
        found = linked if found is None else found.union(linked)
    result = rows.select("id", "vertex")
    if found is None:
        return result.select(F.col("id").alias(id_column), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"),
                             F.lit(True).alias("kept"))
    found = materialize(found, "links")
    counts = found.groupBy("vertex").agg(F.sum("n_links").alias("n_links"))
    # A vector that links with itself through its copies alone needs no edge.
    labels = connected_components(found.where("vertex != root").select(F.col("vertex").alias("left"), F.col("root").alias("right")))
    named = classes.join(counts, "vertex", "left").join(labels, "vertex", "left") \
        .withColumn("component", F.coalesce("component", "vertex"))
    least_ids = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(least_ids, "component").select(
        "vertex", "component_id", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    result = result.join(named, "vertex", "left")
    component = F.when(F.col("vertex").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return result.select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                         F.col("id").eqNullSafe(component).alias("kept"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per embedding, how many others nearly coincide with it, its group, and whether it stays."""
    return similar_vector_groups(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
