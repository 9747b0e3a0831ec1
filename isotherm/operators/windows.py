"""Five-day hopping windows over event dates, order-free and in arrival order.

Windows are [S, S + 5 days) for every day S counted from 1970-01-01 UTC, so a reading dated D
lies in the five windows starting D-4 .. D. Expanding a reading into its windows is a
``sequence`` explode; the per-window aggregate then runs with map-side partial aggregation,
so the five-fold expansion never crosses the network.

*Stream time* at a message is the latest event date among valid messages up to and including
it in arrival order (``seq``). A reading counts in a window only when the window ends after
the stream time at its arrival. A window is *closed* once the final stream time reaches its
end. There is one clock for all years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotherm.operators.ordered import DEFAULT_BUCKET_WIDTH, running_aggregate
from isotherm.session import materialize

WINDOW_DAYS = 5


def window_pairs(readings: DataFrame, size_days: int = WINDOW_DAYS, advance_days: int = 1) -> DataFrame:
    """One row per reading and window holding it, with ``window_start`` and ``window_end``.

    Windows start every ``advance_days`` days counted from 1970-01-01 UTC and last
    ``size_days``; a reading dated D lies in every window with start <= D < start + size.
    """
    day = F.unix_date("obs_date")
    last = day - F.pmod(day, F.lit(advance_days))
    first = last - F.lit(((size_days - 1) // advance_days) * advance_days)
    starts = F.filter(F.sequence(first, last, F.lit(advance_days)), lambda s: s + size_days > day)
    return (readings.withColumn("_start", F.explode(starts))
            .withColumn("window_start", F.date_from_unix_date(F.col("_start")))
            .withColumn("window_end", F.date_add(F.col("window_start"), size_days))
            .drop("_start"))


def latest_date(dated: DataFrame) -> "F.Column":
    """Scalar subquery: the final clock, the latest valid date over all keys."""
    return dated.agg(F.max("obs_date")).scalar()


def window_totals(pairs: DataFrame, keys: list[str]) -> DataFrame:
    return (pairs.groupBy(*keys, "window_start", "window_end")
            .agg(F.sum(F.col("temperature").cast("long")).alias("total"),
                 F.count(F.lit(1)).cast("long").alias("n"))
            .withColumn("avg_temperature", F.col("total") / F.col("n")))


def daily_totals(valid_dated: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key and day: exact sum and count of the day's readings (partial aggregate).

    It is written once to the checkpoint folder: the windows and the final clock both read this
    small table, so the source is scanned and parsed once.
    """
    return materialize(valid_dated.groupBy(*keys, "obs_date").agg(
        F.sum(F.col("temperature").cast("long")).alias("_s"), F.count(F.lit(1)).alias("_c")))


def windows_from_daily(daily: DataFrame, keys: list[str], size_days: int = WINDOW_DAYS) -> DataFrame:
    """Per key and window: total, count and mean, from daily totals."""
    return (window_pairs(daily, size_days).groupBy(*keys, "window_start", "window_end")
            .agg(F.sum("_s").alias("total"), F.sum("_c").cast("long").alias("n"))
            .withColumn("avg_temperature", F.col("total") / F.col("n")))


def five_day_window_averages(valid_dated: DataFrame, size_days: int = WINDOW_DAYS) -> DataFrame:
    """Sum, count and mean per year and window, and whether the window has closed."""
    daily = daily_totals(valid_dated, ["year"])
    clock = latest_date(daily)
    return windows_from_daily(daily, ["year"], size_days).select(
        "year", "window_start", "window_end", "total", "n", "avg_temperature",
        (F.col("window_end") <= clock).alias("closed"))


def peak_five_day_average(valid_dated: DataFrame, size_days: int = WINDOW_DAYS,
                          include_open: bool = False) -> DataFrame:
    """Per year, the highest mean over closed windows, arrival order ignored.

    ``include_open`` also counts the trailing windows that have not closed at the end of input.
    """
    w = five_day_window_averages(valid_dated, size_days)
    w = w if include_open else w.where("closed")
    return w.groupBy("year").agg(F.max("avg_temperature").alias("max_avg_temperature"))


def arrival_rows(valid_dated: DataFrame) -> DataFrame:
    """The narrow (seq, year, obs_date, temperature) rows, written once to the checkpoint folder:
    the running clock reads them twice and the final clock once more, and re-reading the small
    checkpoint is cheaper than re-parsing and re-deduplicating the topic each time."""
    return materialize(valid_dated.select("seq", "year", "obs_date", "temperature"))


def with_stream_date(valid_dated: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add ``stream_date``: the latest valid date among messages with seq up to this one."""
    return running_aggregate(valid_dated, "seq", F.unix_date("obs_date"), "_stream_day", how="max",
                             bucket_width=bucket_width).withColumn(
        "stream_date", F.date_from_unix_date(F.col("_stream_day"))).drop("_stream_day")


def arrival_pairs(valid_dated: DataFrame, size_days: int = WINDOW_DAYS,
                  bucket_width: int = DEFAULT_BUCKET_WIDTH, grace_days: int = 0) -> DataFrame:
    """Reading-window pairs with ``late`` = the window (plus ``grace_days``) had ended when the
    reading arrived, i.e. stream time had reached its end."""
    timed = with_stream_date(valid_dated, bucket_width)
    return window_pairs(timed, size_days).withColumn(
        "late", F.date_add(F.col("window_end"), grace_days) <= F.col("stream_date"))


def late_window_drops(valid_dated: DataFrame, size_days: int = WINDOW_DAYS,
                      bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Side output: every reading-window pair dropped because the window had already ended."""
    return (arrival_pairs(arrival_rows(valid_dated), size_days, bucket_width).where("late")
            .select("seq", "year", "obs_date", "window_start", "stream_date"))


def closed_counted_windows(valid_dated: DataFrame, size_days: int = WINDOW_DAYS) -> DataFrame:
    """Per year and closed window, the mean of the readings that arrived in time for it."""
    rows = arrival_rows(valid_dated)
    clock = latest_date(rows)
    counted = arrival_pairs(rows, size_days).where(~F.col("late"))
    return window_totals(counted, ["year"]).where(F.col("window_end") <= clock)


def peak_five_day_average_arrival_order(valid_dated: DataFrame, size_days: int = WINDOW_DAYS) -> DataFrame:
    """Per year, the highest closed-window mean as the stream sees it (late readings miss)."""
    return (closed_counted_windows(valid_dated, size_days)
            .groupBy("year").agg(F.max("avg_temperature").alias("max_avg_temperature")))


def peak_average_changelog(valid_dated: DataFrame, size_days: int = WINDOW_DAYS) -> DataFrame:
    """One update per closed window: its mean and the year's running peak up to it.

    The window over a year is ordered by window start over at most one row per day.
    """
    w = Window.partitionBy("year").orderBy("window_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (closed_counted_windows(valid_dated, size_days)
            .select("year", "window_start", "avg_temperature",
                    F.max("avg_temperature").over(w).alias("running_max")))


def station_peak_five_day_average(valid_dated: DataFrame, size_days: int = WINDOW_DAYS) -> DataFrame:
    """Per station, the highest closed-window mean of its readings and the earliest such window.

    Readings are first reduced to one row per station and day, so the window expansion works
    on daily totals rather than on raw readings, and the clock comes from the same table.
    """
    daily = daily_totals(valid_dated, ["station_id"])
    clock = latest_date(daily)
    windows = windows_from_daily(daily, ["station_id"], size_days).where(F.col("window_end") <= clock)
    best = F.min_by(F.struct("avg_temperature", "window_start"),
                    F.struct(-F.col("avg_temperature"), F.col("window_start")))
    return (windows.groupBy("station_id").agg(best.alias("_b"))
            .select("station_id", F.col("_b.avg_temperature").alias("max_avg_temperature"),
                    F.col("_b.window_start").alias("window_start")))
