"""Robust statistics over archive readings: outlier flags, sigma clipping, gap filling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotherm.operators.climate import exact_moments, mean_and_std
from isotherm.session import checkpoint_root, materialize

SIGMAS = 3.0


def temperature_anomaly_flags(valid_dated: DataFrame, sigmas: float = SIGMAS) -> DataFrame:
    """Valid readings more than ``sigmas`` population standard deviations from their station's
    mean for that calendar month (all years pooled)."""
    rows = materialize(valid_dated.select("file", "line_no", "station_id", "obs_date", "temperature").withColumn("month", F.month("obs_date")))
    stats = rows.groupBy("station_id", "month").agg(*exact_moments())
    mean, std = mean_and_std()
    stats = stats.select("station_id", "month", mean.alias("_mean"), std.alias("_std"))
    joined = rows.join(stats, ["station_id", "month"])
    dev = F.col("temperature") - F.col("_mean")
    return (joined.where((F.col("_std") > 0) & (F.abs(dev) > F.lit(sigmas) * F.col("_std")))
            .select("file", "line_no", "station_id", "obs_date", "temperature", (dev / F.col("_std")).alias("zscore")))


def sigma_clipped_station_mean(valid: DataFrame, sigmas: float = SIGMAS) -> DataFrame:
    """Per station, repeatedly drop readings beyond ``sigmas`` standard deviations of the kept
    set until a round drops nothing; report the final mean, std, kept, dropped and rounds.

    The kept set of a station is always an interval of values, because each round keeps the
    values inside mean +- sigmas * std of the previous interval. So the iteration runs on a
    histogram of (station, value, count), bounded by the value domain, and the per-station
    state is just (lo, hi). Each round is one aggregate over the histogram; the state is
    checkpointed to the shared checkpoint folder so lineage does not grow with the rounds.
    """
    spark = valid.sparkSession
    checkpoint_root(spark)
    hist = valid.groupBy("station_id", "temperature").agg(F.count(F.lit(1)).alias("_c")).checkpoint()
    totals = hist.groupBy("station_id").agg(F.sum("_c").alias("_total"))
    state = hist.groupBy("station_id").agg(
        F.min("temperature").alias("lo"), F.max("temperature").alias("hi"),
    ).select("station_id", "lo", "hi", F.lit(0).alias("rounds"), F.lit(False).alias("done"),
             F.lit(None).cast("double").alias("mean_temperature"), F.lit(None).cast("double").alias("std_temperature"),
             F.lit(None).cast("long").alias("kept")).checkpoint()
    while not state.where(~F.col("done")).isEmpty():  # ends: each round drops readings or is a station's last
        state = _clip_round(hist, state, sigmas).checkpoint()
    return (state.join(totals, "station_id")
            .select("station_id", "mean_temperature", "std_temperature", "kept",
                    (F.col("_total") - F.col("kept")).cast("long").alias("dropped"), F.col("rounds").cast("int")))


def _clip_round(hist: DataFrame, state: DataFrame, sigmas: float) -> DataFrame:
    active = state.where(~F.col("done")).select("station_id", "lo", "hi", "rounds")
    kept = (hist.join(active, "station_id")
            .where(F.col("temperature").between(F.col("lo"), F.col("hi"))))
    v = F.col("temperature").cast("decimal(38,0)")
    c = F.col("_c").cast("decimal(38,0)")
    moments = kept.groupBy("station_id").agg(
        F.sum("_c").cast("long").alias("_n"), F.sum(v * c).alias("_s"), F.sum(v * v * c).alias("_ss"))
    mean, std = mean_and_std()
    moments = moments.select("station_id", "_n", mean.alias("_mean"), std.alias("_std"))
    within = F.abs(F.col("temperature") - F.col("_mean")) <= F.lit(sigmas) * F.col("_std")
    survivors = (kept.join(moments, "station_id")
                 .groupBy("station_id", "_n", "_mean", "_std", "rounds")
                 .agg(F.min(F.when(within, F.col("temperature"))).alias("_lo"),
                      F.max(F.when(within, F.col("temperature"))).alias("_hi"),
                      F.sum(F.when(within, F.col("_c")).otherwise(0)).cast("long").alias("_kept")))
    done_now = F.col("_kept") == F.col("_n")
    updated = survivors.select(
        "station_id", F.col("_lo").alias("lo"), F.col("_hi").alias("hi"), (F.col("rounds") + 1).alias("rounds"),
        done_now.alias("done"),
        F.when(done_now, F.col("_mean")).alias("mean_temperature"),
        F.when(done_now, F.col("_std")).alias("std_temperature"),
        F.when(done_now, F.col("_n")).alias("kept"))
    finished = state.where("done")
    return finished.unionByName(updated)


def missing_reading_interpolation(parsed: DataFrame) -> DataFrame:
    """Estimate each missing reading by linear interpolation in time between the station's
    nearest valid readings at or before and at or after it (readings sharing a time averaged).

    Valid readings and missing lines are windowed per station and UTC day; the nearest valid
    point in earlier or later days comes from a small per-(station, day) table, so no task
    holds a whole station.
    """
    timed = materialize(parsed.where(F.col("obs_time").isNotNull()).select(
        "file", "line_no", "station_id", "obs_time", "temperature", "is_valid", "is_missing"))
    valid_points = (timed.where(F.col("is_valid"))
                    .groupBy("station_id", "obs_time")
                    .agg((F.sum(F.col("temperature").cast("long")) / F.count(F.lit(1))).alias("_v")))
    missing = timed.where(F.col("is_missing")).select("file", "line_no", "station_id", "obs_time")
    day = F.floor(F.unix_seconds("obs_time") / 86400)
    point = F.struct(F.unix_seconds("obs_time").alias("t"), F.col("_v").alias("v"))
    events = valid_points.select("station_id", "obs_time", point.alias("_p"),
                                 F.lit(None).cast("string").alias("file"), F.lit(None).cast("long").alias("line_no"))
    queries = missing.select("station_id", "obs_time", F.lit(None).cast(events.schema["_p"].dataType).alias("_p"),
                             "file", "line_no")
    both = events.unionByName(queries).withColumn("_day", day).withColumn("_is_query", F.col("file").isNotNull())
    w_before = (Window.partitionBy("station_id", "_day").orderBy("obs_time", "_is_query")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # "Nearest at or after" is a running frame over descending time (valid rows first among
    # equal times): running frames are evaluated incrementally, frames reaching to the end of a
    # partition are not.
    w_after = (Window.partitionBy("station_id", "_day").orderBy(F.col("obs_time").desc(), "_is_query")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    near = (both.withColumn("_b", F.last("_p", ignorenulls=True).over(w_before))
            .withColumn("_a", F.last("_p", ignorenulls=True).over(w_after))
            .where("_is_query"))
    per_day = events.withColumn("_day", day).groupBy("station_id", "_day").agg(
        F.min_by("_p", "obs_time").alias("_first"), F.max_by("_p", "obs_time").alias("_last"))
    w_days_before = Window.partitionBy("station_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    w_days_after = (Window.partitionBy("station_id").orderBy(F.col("_day").desc())
                    .rowsBetween(Window.unboundedPreceding, -1))
    # Days holding missing lines but no valid reading need carries too.
    query_days = missing.select("station_id", day.alias("_day")).distinct()
    all_days = per_day.select("station_id", "_day").unionByName(query_days).distinct()
    day_points = all_days.join(per_day, ["station_id", "_day"], "left")
    carries = day_points.select("station_id", "_day",
                                F.last("_last", ignorenulls=True).over(w_days_before).alias("_cb"),
                                F.last("_first", ignorenulls=True).over(w_days_after).alias("_ca"))
    joined = near.join(carries, ["station_id", "_day"], "left")
    before = F.coalesce(F.col("_b"), F.col("_cb"))
    after = F.coalesce(F.col("_a"), F.col("_ca"))
    t = F.unix_seconds("obs_time")
    span = after["t"] - before["t"]
    imputed = F.when(before.isNull() | after.isNull(), F.lit(None).cast("double")).when(
        span == 0, before["v"]).otherwise(before["v"] + (after["v"] - before["v"]) * (t - before["t"]) / span)
    return joined.select("file", "line_no", "station_id", "obs_time", imputed.alias("imputed"))
