"""Report lines of the standing job: one labelled line per result topic and key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.functions.formatting import (HOT_DAYS_LABEL, MAX_LABEL, PEAK_AVERAGE_LABEL, SUM_LABEL,
                                           double_text)

# Result topics of the standing job, one per query.
SUM_TOPIC = "temperatures-aggregated"
MAX_TOPIC = "temperatures-max"
HOT_DAYS_TOPIC = "days-over-thirty"
SUMMARY_TOPIC = "summary-statistics"
PEAK_AVERAGE_TOPIC = "max-average-temp-over-5-days"
# The global hot-day count is published under this key.
GLOBAL_KEY = "1"


def _lines(df: DataFrame, topic: str, key, line) -> DataFrame:
    return df.select(F.lit(topic).alias("result"), key.cast("string").alias("key"), line.alias("line"))


def report_lines(sums: DataFrame, maxima: DataFrame, hot_days: DataFrame, summaries: DataFrame,
                 peaks: DataFrame) -> DataFrame:
    """The latest report line per result and key, from the five standing results."""
    return (_lines(sums, SUM_TOPIC, F.col("year"), F.concat(F.lit(SUM_LABEL), F.col("sum_temperature").cast("string")))
            .unionByName(_lines(maxima, MAX_TOPIC, F.col("year"),
                                F.concat(F.lit(MAX_LABEL), F.col("max_temperature").cast("string"))))
            .unionByName(_lines(hot_days, HOT_DAYS_TOPIC, F.lit(GLOBAL_KEY),
                                F.concat(F.lit(HOT_DAYS_LABEL), F.col("hot_days").cast("string"))))
            .unionByName(_lines(summaries, SUMMARY_TOPIC, F.col("year"), F.col("summary")))
            .unionByName(_lines(peaks, PEAK_AVERAGE_TOPIC, F.col("year"),
                                F.concat(F.lit(PEAK_AVERAGE_LABEL), double_text(F.col("max_avg_temperature"))))))


def result_lines(results: DataFrame) -> DataFrame:
    """The report line of each ``(result, key)`` of the standing results, as the streams keep them."""
    number = F.col("number").cast("string")
    line = F.when(F.col("result") == SUM_TOPIC, F.concat(F.lit(SUM_LABEL), number)) \
        .when(F.col("result") == MAX_TOPIC, F.concat(F.lit(MAX_LABEL), number)) \
        .when(F.col("result") == HOT_DAYS_TOPIC, F.concat(F.lit(HOT_DAYS_LABEL), number)) \
        .when(F.col("result") == PEAK_AVERAGE_TOPIC, F.concat(F.lit(PEAK_AVERAGE_LABEL), double_text(F.col("mean")))) \
        .otherwise(F.col("summary"))
    return results.select("result", "key", line.alias("line"))


def daily_means(valid_dated: DataFrame) -> DataFrame:
    """Per station (JSON stationID) and date: count and exact mean of valid readings."""
    return (valid_dated.groupBy("station_id", "obs_date")
            .agg(F.count(F.lit(1)).cast("long").alias("n"), F.sum(F.col("temperature").cast("long")).alias("_s"))
            .withColumn("mean_temperature", F.col("_s") / F.col("n")).drop("_s"))
