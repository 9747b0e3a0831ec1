"""Idempotent streaming sinks: per-batch update folders and the latest value per key.

A standing aggregate in ``update`` mode emits, per micro-batch, the keys whose value changed.
``UpdateLog`` writes each batch to ``<path>/batch_id=<n>`` with overwrite, so a batch replayed
after a failure replaces its own output instead of adding to it. The current table is the
value from the highest batch id per key (``max_by``), which survives restarts and executor
loss because it lives on the shared file system.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.sources.tables import read_if_stored


def write_batch(path: str, batch: DataFrame, batch_id: int) -> None:
    """Store a micro-batch's rows in a folder of its own, which a replay of the batch overwrites."""
    batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")


def write_once(rows: DataFrame, path: str) -> None:
    """Store ``rows`` at ``path`` unless something is stored there; the folder appears whole or not at all.

    A job that is started again after a failure so never changes what others may have read. The file
    system must rename folders in one step, as HDFS does.
    """
    spark = rows.sparkSession
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(target):
        return
    pending = spark._jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{target.getName()}.pending")
    rows.write.mode("overwrite").parquet(pending.toString())
    if not files.rename(pending, target):
        raise OSError(f"could not rename {pending.toString()} to {path}")


class UpdateLog:
    """A folder of per-batch updates for a keyed result, with optional compacted snapshots.

    Layout: ``<path>/batch_id=<n>/`` holds the updates of micro-batch n; ``<path>_snapshots/
    upto=<n>/`` holds the latest value per key over batches 0..n. Reads take the newest snapshot
    plus the batches after it, pruning older batch folders by partition filter.
    """

    def __init__(self, path: str, keys: list[str]):
        self.path = path.rstrip("/")
        self.keys = keys
        self.snapshots = f"{self.path}_snapshots"

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        write_batch(self.path, batch, batch_id)

    def _latest_of(self, updates: DataFrame) -> DataFrame:
        values = [c for c in updates.columns if c not in self.keys and c != "batch_id"]
        best = F.max_by(F.struct(*values, "batch_id"), F.col("batch_id")).alias("_v")
        if not self.keys:
            return updates.agg(best).select("_v.*")
        return updates.groupBy(*self.keys).agg(best).select(*self.keys, "_v.*")

    def _snapshot_upto(self, spark: SparkSession) -> int | None:
        snapshots = read_if_stored(spark, self.snapshots)
        return None if snapshots is None else snapshots.agg(F.max("upto")).first()[0]

    def _current(self, spark: SparkSession) -> DataFrame:
        upto = self._snapshot_upto(spark)
        updates = spark.read.parquet(self.path)
        if upto is None:
            return self._latest_of(updates)
        snapshot = spark.read.parquet(f"{self.snapshots}/upto={upto}")
        newer = updates.where(F.col("batch_id") > upto)
        return self._latest_of(snapshot.unionByName(newer))

    def latest(self, spark: SparkSession) -> DataFrame:
        """The current value per key: the row from the highest batch id."""
        return self._current(spark).drop("batch_id")

    def compact(self, spark: SparkSession) -> int:
        """Write the latest value per key over all committed batches as a snapshot; returns the
        highest batch id it covers. Later reads skip the batch folders it covers."""
        current = self._current(spark)
        upto = current.agg(F.max("batch_id")).first()[0]
        current.write.mode("overwrite").parquet(f"{self.snapshots}/upto={upto}")
        return int(upto)

    def all_updates(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path)


def publish_batch(batch: DataFrame, batch_id: int, topic_path: str, key: str, value_cols: list[str]) -> None:
    """Publish keyed updates as (msg_key, msg_value JSON) messages into a topic folder."""
    messages = batch.select(F.col(key).cast("string").alias("msg_key"),
                            F.to_json(F.struct(*value_cols)).alias("msg_value"))
    messages.write.mode("overwrite").parquet(f"{topic_path.rstrip('/')}/batch_id={batch_id}")


def publish_batch_to_kafka(batch: DataFrame, bootstrap_servers: str, topic: str, key: str,
                           value_cols: list[str]) -> None:
    """Publish keyed updates to a Kafka topic (at-least-once; needs the Kafka connector)."""
    (batch.select(F.col(key).cast("string").alias("key"), F.to_json(F.struct(*value_cols)).alias("value"))
     .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())
