"""Exact nearest-rank quantiles and medians per group, without gathering a group's rows.

The rows are first reduced to (group, value, count) with map-side partial aggregation; an
archive temperature has five characters, so that table has at most about 110,000 rows per
group however many readings the group holds. Ranks are running sums of the counts in value
order, computed per (group, value bucket) with a small carry table between buckets, so even a
group with an unbounded number of distinct values (integers from a topic) is spread over many
tasks. No task ever holds a group's raw readings, however skewed the groups are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.operators.ordered import running_aggregate

DEFAULT_PROBABILITIES = (0.25, 0.5, 0.75)


def _label(p: float) -> str:
    return f"p{int(round(p * 100))}"


def value_counts(df: DataFrame, keys: list[str], value: str, distinct: bool = False) -> DataFrame:
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    return counts.withColumn("_c", F.lit(1).cast("long")) if distinct else counts


VALUE_BUCKET = 4096


def ranked(counts: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Add each value's 1-based rank range [_lo, _hi] and the group size _n."""
    sizes = counts.groupBy(*keys).agg(F.sum("_c").alias("_n"))
    running = running_aggregate(counts, value, "_c", "_hi", how="sum", keys=keys,
                                bucket=F.floor(F.col(value) / F.lit(VALUE_BUCKET)))
    return running.withColumn("_lo", F.col("_hi") - F.col("_c") + 1).join(sizes, keys)


def _value_at(position, value: str):
    return F.max(F.when((F.col("_lo") <= position) & (position <= F.col("_hi")), F.col(value)))


def rank_quantiles(df: DataFrame, keys: list[str], value: str, distinct: bool = False,
                   probabilities=DEFAULT_PROBABILITIES, with_values: bool = False) -> DataFrame:
    """Per group: n, median (mean of the two middle values when n is even) and nearest-rank
    quantiles (the value at 1-based position ceil(n * p)).

    ``distinct=True`` ranks distinct values only, so frequencies do not matter.
    ``with_values=True`` also returns ``vals``, the distinct values ascending; the list is
    bounded by the value domain, not by the number of readings.
    """
    r = ranked(value_counts(df, keys, value, distinct), keys, value)
    n = F.col("_n")
    lower_mid = F.floor((n + 1) / 2)
    upper_mid = F.floor(n / 2) + 1
    aggs = [F.max("_n").cast("long").alias("n"),
            ((_value_at(lower_mid, value).cast("double") + _value_at(upper_mid, value)) / F.lit(2.0)).alias("median")]
    for p in probabilities:
        aggs.append(_value_at(F.ceil(n * F.lit(p)), value).alias(_label(p)))
    if with_values:
        aggs.append(F.sort_array(F.collect_list(value)).alias("vals"))
    return r.groupBy(*keys).agg(*aggs)
