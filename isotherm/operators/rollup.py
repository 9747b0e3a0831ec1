"""One climate report at several levels, from station and month up to the whole archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.operators import quantiles
from isotherm.session import materialize

#: What a row of each level is about; other columns are null there.
LEVELS = {"station-month": ("station_id", "month"), "station-year": ("station_id", "year"), "month": ("month",), "year": ("year",), "total": ()}
KEYS = {"station_id": "string", "year": "int", "month": "int"}


def climate_rollup(valid_dated: DataFrame) -> DataFrame:
    """Count, extremes, mean and the quartiles of the distinct temperatures for every group of every level.

    The readings are counted once per station, year, month and temperature; all levels add up these
    counts, so neither the number of levels nor a busy station makes the archive be read again.
    """
    counts = valid_dated.groupBy("station_id", F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"), "temperature") \
        .agg(F.count("*").alias("n"))
    groups = [F.struct(F.lit(level).alias("level"), *((F.col(key) if key in keys else F.lit(None).cast(kind)).alias(key) for key, kind in KEYS.items()))
              for level, keys in LEVELS.items()]
    counts = materialize(counts.select(F.explode(F.array(*groups)).alias("group"), "temperature", "n")
                         .groupBy("group", "temperature").agg(F.sum("n").alias("n")), "rollup")
    totals = counts.groupBy("group").agg(
        F.sum("n").alias("readings"), F.min("temperature").alias("min_temperature"), F.max("temperature").alias("max_temperature"),
        (F.sum(F.col("temperature") * F.col("n")) / F.sum("n")).alias("mean_temperature"))
    return totals.join(quantiles.rank_quantiles(counts, ["group"], "temperature", distinct=True), "group") \
        .select("group.*", "readings", "min_temperature", "max_temperature", "mean_temperature", "median", "p25", "p50", "p75")
