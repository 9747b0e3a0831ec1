"""Mix the sources of a corpus to target weights and deal the mix to output shards.

A source's documents, in a random but fixed order, form a line of words; the mix takes the line
from its start up to the source's target, and a second time if the target exceeds the source. The
line is cut into blocks, so each source brings an exact number of blocks. A splitting tree deals
them: at every node, half of all blocks go to the left, and how many of each source do follows the
multivariate hypergeometric distribution, drawn block by block. After the last level each shard
has its exact quota per source; it takes the next blocks of the source's line, which no other
shard gets, and orders its documents at random.

The number of blocks is a parameter, so the tree's work does not depend on the size of the corpus.
Only DataFrame and SQL functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotherm.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: A source's line is summed up in so many parts, by the leading bits of the random order.
PART_BITS = 12


def word_count(text: str) -> Column:
    """Number of words, runs of anything but spaces and the controls from tab to carriage return."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[float, ...], total: float, most: float) -> DataFrame:
    """Per source its number, size and target.

    Sources in code-point order, null last, get the weights in turn and share ``total`` times all
    words by weight. No target exceeds ``most`` times its source; the excess is shared out again
    among the others by weight. Filled up from the sources that reach their limit first, the share
    of one unit of weight is the same for all others.
    """
    everyone, by_limit = Window.partitionBy(), Window.orderBy("fill", "source_no")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("source_no") % len(weights) + 1).cast("int"))
    sources = sources.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(most))) \
        .withColumn("fill", F.col("limit") / F.col("weight"))
    full = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everyone) * total - full) / open_weight
    sources = sources.withColumn("level", level).withColumn(
        "level", F.min(F.when(F.col("fill") >= F.col("level"), F.struct("fill", "source_no", "level"))).over(everyone)["level"])
    target = F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit")))
    return sources.select("source", "source_no", "source_size", target.alias("target"))


def deal_blocks(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """``(source_no, block, shard)`` for every block of ``(source_no, n_blocks)``, over ``2 ** levels`` shards."""
    tree = quotas.where("n_blocks > 0").select(F.lit(1).alias("node"), "source_no", "n_blocks")
    for _ in range(levels):
        nodes = tree.groupBy("node").agg(F.array_sort(F.collect_list(F.struct("source_no", "n_blocks"))).alias("quotas"),
                                         F.sum("n_blocks").alias("total"))
        # Of the blocks not yet dealt, the share that still fits on the left is each block's chance to go there.
        split = F.expr(f"""
            aggregate(quotas, named_struct('room', (total + node % 2) div 2, 'rest', total,
                                           'dealt', cast(array() as array<struct<source_no: int, left: bigint, n_blocks: bigint>>)),
              (done, q) -> transform(array(
                  aggregate(sequence(1, q.n_blocks), named_struct('room', done.room, 'rest', done.rest),
                    (a, i) -> named_struct(
                        'room', a.room - if(pmod(xxhash64(node, q.source_no, i, {seed}L), 1073741824L) * a.rest < a.room * 1073741824L, 1L, 0L),
                        'rest', a.rest - 1))),
                after -> named_struct('room', after.room, 'rest', after.rest, 'dealt',
                    array_append(done.dealt, named_struct('source_no', q.source_no, 'left', done.room - after.room, 'n_blocks', q.n_blocks))))[0],
              done -> done.dealt)""")
        dealt = nodes.select("node", F.explode(split).alias("q")).select("node", "q.*")
        sides = F.explode(F.array(F.struct((F.col("node") * 2).alias("node"), F.col("left").alias("n_blocks")),
                                  F.struct((F.col("node") * 2 + 1).alias("node"), (F.col("n_blocks") - F.col("left")).alias("n_blocks"))))
        tree = dealt.select("source_no", sides.alias("side")).select("side.node", "source_no", "side.n_blocks").where("n_blocks > 0")
    line = Window.partitionBy("source_no").orderBy("node")
    before = F.sum("n_blocks").over(line) - F.col("n_blocks")
    return tree.withColumn("before", before).select(
        "source_no", F.explode(F.sequence("before", F.col("before") + F.col("n_blocks") - 1)).alias("block"),
        (F.col("node") - 2 ** levels).cast("int").alias("shard"))


def mix_sources(docs: DataFrame, source_column: str = "source", size_column: str = "size", id_column: str = "doc_id",
                weights: tuple[float, ...] = (5, 2, 1), total: float = 1.5, most: float = 2.0, shard_levels: int = 4,
                blocks: int = 4096, seed: int = 7) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``draws`` added.

    ``draws`` lists what the mix takes of the document: (shard, place, n_words), one entry for each
    time, at most ``most`` times rounded up; ``place`` orders a shard. Only the document at which a source reaches its
    target is taken in part. Rows with a null source form a source of their own; documents without
    words are never drawn. Repeated rows count as further documents. The result depends on the
    rows alone, not on their order. ``docs`` is written once to the shared scratch folder.
    """
    names = docs.columns
    order = F.xxhash64(F.lit(seed), F.col(id_column), F.col(size_column))
    rows = docs.select(F.struct(*names).alias("row"), F.col(source_column).alias("source"), F.col(id_column).alias("id"),
                       F.coalesce(F.col(size_column), F.lit(0)).cast("long").alias("size"), order.alias("place"))
    rows = materialize(rows.withColumn("part", F.shiftrightunsigned("place", 64 - PART_BITS)), "sized")

    sources = materialize(source_targets(rows, weights, total, most), "targets")
    take = F.round("target").cast("long")
    block_words = F.greatest(F.lit(1), F.ceil(F.sum(take).over(Window.partitionBy()) / blocks)).cast("long")
    sources = sources.withColumn("take", take).withColumn("block_words", block_words)
    dealt = materialize(deal_blocks(sources.select("source_no", F.ceil(F.col("take") / F.col("block_words")).cast("long").alias("n_blocks")),
                                    shard_levels, seed), "dealt")

    parts = rows.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    parts = parts.withColumn("before", F.sum("part_size").over(Window.partitionBy("source").orderBy("part")) - F.col("part_size"))
    parts = parts.alias("p").join(sources.alias("s"), F.col("p.source").eqNullSafe(F.col("s.source"))) \
        .select(F.col("p.source").alias("of"), F.col("part").alias("of_part"), "before", "source_no", "source_size", "target", "take", "block_words")
    line = Window.partitionBy("source", "part").orderBy("place", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumn("within", F.sum("size").over(line) - F.col("size")) \
        .join(parts, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part")))
    draws = []
    for turn in range(int(-(-most // 1))):
        start = F.col("before") + F.col("within") + F.col("source_size") * turn
        shards = dealt.select(F.col("source_no").alias(f"no_{turn}"), F.col("block").alias(f"block_{turn}"), F.col("shard").alias(f"shard_{turn}"))
        placed = placed.withColumn(f"words_{turn}", F.greatest(F.lit(0), F.least(F.col("size"), F.col("take") - start))) \
            .withColumn(f"at_{turn}", F.floor(start / F.col("block_words"))) \
            .join(shards, (F.col("source_no") == F.col(f"no_{turn}")) & (F.col(f"at_{turn}") == F.col(f"block_{turn}")), "left")
        draws.append(F.struct(F.col(f"shard_{turn}").alias("shard"), F.xxhash64("place", F.lit(turn)).alias("place"),
                              F.col(f"words_{turn}").alias("n_words")))
    taken = F.filter(F.array(*draws), lambda draw: draw["n_words"] > 0)
    kept = [F.col("row")[name].alias(name) for name in names if name not in ("source_size", "target", "draws")]
    return placed.select(*kept, "source_size", "target", taken.alias("draws"))


def mixed_texts(docs: DataFrame, id_column: str = "doc_id", source_column: str = "source", text_column: str = "text", **options) -> DataFrame:
    """The mix itself: one row for each time a document is drawn, with ``shard`` and ``place``.

    The rows come shard by shard in the order of ``place``, which shuffles each shard. A document
    drawn in part keeps its first words, joined by one space. Columns ``shard`` and ``place`` are replaced.
    Only ids and sizes go through the mix; the texts join its result, so ``docs`` is read twice.
    """
    names = [name for name in docs.columns if name.lower() not in ("shard", "place")]
    key = F.struct(F.col(id_column), F.xxhash64(*docs.columns)).alias("key")
    rows = docs.select(key, F.col(id_column).alias("id"), F.col(source_column).alias("source"), word_count(text_column).alias("size"))
    drawn = mix_sources(rows, id_column="id", **options).select("key", "size", F.explode("draws").alias("draw"))
    texts = docs.select(key, F.struct(*names).alias("doc")).dropDuplicates(["key"])  # repeated rows are drawn from one text
    text, n_words = F.col("doc")[text_column], F.col("draw")["n_words"]
    first_words = F.array_join(F.slice(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lit(1), n_words.cast("int")), " ")
    taken = {text_column: F.when(n_words < F.col("size"), first_words).otherwise(text)}
    return texts.join(drawn, "key").select(*(taken.get(name, F.col("doc")[name]).alias(name) for name in names), "draw.shard", "draw.place") \
        .orderBy("shard", "place")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words a mix of all sources takes, in which shards, and its source's size and target."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", word_count("text").alias("size"))
    taken = F.aggregate("draws", F.lit(0).cast("long"), lambda total, draw: total + draw["n_words"])
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", taken.alias("taken"), "draws")
