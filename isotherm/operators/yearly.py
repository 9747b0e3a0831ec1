"""The standing yearly queries and their batch companions.

Input is a decoded message table (see ``operators.messages``) or any DataFrame with ``year``,
``temperature``, ``quality`` and ``obs_date``. All are hash aggregates with map-side partial
aggregation, so a year holding most of the data costs one small shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.functions.formatting import summary_text
from isotherm.operators import quantiles as Q

HOT_THRESHOLD = 82          # tenths of a degree, inclusive; the standing query's cut-off
THIRTY_CELSIUS = 301        # tenths of a degree: above 30 degrees Celsius


def yearly_temperature_sum(with_temp: DataFrame) -> DataFrame:
    """Exact 64-bit sum per year of every reading, sentinels and bad codes included."""
    return with_temp.groupBy("year").agg(F.sum(F.col("temperature").cast("long")).alias("sum_temperature"))


def yearly_max_temperature(valid: DataFrame) -> DataFrame:
    """Highest valid reading per year; a year without a valid reading has no row."""
    return valid.groupBy("year").agg(F.max("temperature").alias("max_temperature"))


def yearly_valid_mean(valid: DataFrame) -> DataFrame:
    """Count, exact sum and mean of valid readings per year."""
    return (valid.groupBy("year")
            .agg(F.count(F.lit(1)).cast("long").alias("n"),
                 F.sum(F.col("temperature").cast("long")).alias("sum_temperature"))
            .withColumn("mean_temperature", F.col("sum_temperature") / F.col("n")))


def hot_day_count(valid_dated: DataFrame, threshold: int = HOT_THRESHOLD, keys: tuple[str, ...] = ()) -> DataFrame:
    """Distinct dates with a valid reading >= threshold, and those dates: one global row, or one
    row per group of ``keys`` (for example ``("year",)`` or ``("station_id",)``).

    No row without valid input; a row with 0 and [] when nothing is hot. Dates are
    de-duplicated by a distributed aggregate first; each list is bounded by the calendar.
    """
    keys = list(keys)
    per_date = (valid_dated.groupBy(*keys, "obs_date")
                .agg(F.bool_or(F.col("temperature") >= threshold).alias("hot")))
    grouped = per_date.groupBy(*keys) if keys else per_date
    return (grouped.agg(
        F.count(F.lit(1)).alias("_days"),
        F.count(F.when(F.col("hot"), True)).cast("long").alias("hot_days"),
        F.sort_array(F.collect_list(F.when(F.col("hot"), F.col("obs_date")))).alias("hot_dates"))
        .where(F.col("_days") > 0).drop("_days"))


def yearly_hot_days(valid_dated: DataFrame, threshold: int = THIRTY_CELSIUS) -> DataFrame:
    """Per year, distinct dates with a valid reading >= threshold (0 when none)."""
    per_date = (valid_dated.groupBy("year", "obs_date")
                .agg(F.bool_or(F.col("temperature") >= threshold).alias("hot")))
    return per_date.groupBy("year").agg(F.count(F.when(F.col("hot"), True)).cast("long").alias("hot_days"))


def yearly_distinct_summary(valid: DataFrame) -> DataFrame:
    """Median and nearest-rank quartiles of the distinct valid values per year, with the text."""
    stats = Q.rank_quantiles(valid, ["year"], "temperature", distinct=True, with_values=True)
    return (stats.select("year", "vals", "median", "p25", "p50", "p75",
                    summary_text(F.col("median"), F.col("p25"), F.col("p50"), F.col("p75")).alias("summary")))


def yearly_ordinary_quantiles(valid: DataFrame) -> DataFrame:
    """Median and nearest-rank quartiles of all valid values per year, repeats counted."""
    return Q.rank_quantiles(valid, ["year"], "temperature").select("year", "n", "median", "p25", "p50", "p75")


def approx_yearly_percentiles(valid: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per year from mergeable sketches (rank error about 1/accuracy)."""
    return (valid.groupBy("year")
            .agg(F.count(F.lit(1)).cast("long").alias("n"),
                 F.percentile_approx("temperature", [0.25, 0.5, 0.75], accuracy).alias("_q"))
            .select("year", "n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p75")))
