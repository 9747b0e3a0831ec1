"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``(vertex, component)`` for every end of the edges ``(left, right)``; a component is its least vertex.

    Labels spread to neighbours and then jump to their label's label, so long chains take few rounds.
    """
    both = materialize(edges.union(edges.select("right", "left")).distinct(), "edges")
    labels = materialize(both.groupBy(F.col("left").alias("vertex")).agg(F.min("right").alias("component"))
                         .withColumn("component", F.least("vertex", "component")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("vertex", "right"), "right") \
            .groupBy(F.col("left").alias("vertex")).agg(F.min("component").alias("near"))
        spread = labels.join(near, "vertex").select("vertex", F.col("component").alias("old"), F.least("component", "near").alias("via"))
        jumps = labels.select(F.col("vertex").alias("via"), F.col("component").alias("further"))
        moved = materialize(spread.join(jumps, "via").select("vertex", "old", F.least("via", "further").alias("component")), "labels")
        labels = moved.select("vertex", "component")
        if moved.where("component != old").isEmpty():
            return labels
