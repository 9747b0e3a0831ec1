"""Text rendering of results, matching the report lines the standing job publishes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of the published report lines, one per standing result.
SUM_LABEL = "Temperatures aggregated: "
MAX_LABEL = "Max Temperatures: "
HOT_DAYS_LABEL = "Days where Temp is >30: "
PEAK_AVERAGE_LABEL = "Max-Average-over-5-days "


def double_text(value: Column) -> Column:
    """Shortest decimal that reads back as the double, always with a fraction (16.0, 14.5).

    Spark renders doubles the way the JVM does, which is exactly this form for the magnitudes
    temperatures reach.
    """
    return value.cast("double").cast("string")


def summary_text(median: Column, p25: Column, p50: Column, p75: Column) -> Column:
    """'Median: M, 25th Percentile: A, 50th Percentile: B, 75th Percentile: C'."""
    return F.concat(
        F.lit("Median: "), double_text(median),
        F.lit(", 25th Percentile: "), p25.cast("string"),
        F.lit(", 50th Percentile: "), p50.cast("string"),
        F.lit(", 75th Percentile: "), p75.cast("string"))
