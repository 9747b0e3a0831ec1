"""Per-station and per-year analytics straight from the archive.

Inputs are parsed archive rows (``operators.archive.well_formed`` / ``valid``). Jobs that count
readings use de-duplicated lines; jobs whose answer is a maximum, minimum or a set of distinct
dates do not need that shuffle and take un-deduplicated rows. Readings are first reduced to
one row per station and day (or value) wherever the answer allows, so windows and rankings
run over bounded tables: at most one row per calendar day per station, or per possible
temperature value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.operators import quantiles as Q
from isotherm.operators.archive import with_outcome
from isotherm.operators.ordered import previous_value, running_aggregate
from isotherm.session import materialize

HOT_THRESHOLD = 82          # tenths of a degree, inclusive
DEGREE_DAY_BASE = 180       # tenths of a degree: 18.0 degrees Celsius
TOP_K = 10
SESSION_GAP_SECONDS = 6 * 3600


def distinct_count(col: str) -> Column:
    """Exact distinct count of a column whose values per group are bounded by a small domain
    (years, days of year, files of a station, temperatures).

    Unlike ``countDistinct`` next to other aggregates, this keeps one partial aggregate per
    group instead of expanding every row once per distinct aggregate before the shuffle.
    """
    return F.size(F.collect_set(col)).cast("long")


def _count(cond: Column) -> Column:
    return F.count(F.when(cond, True)).cast("long")


def _long_sum(col: str) -> Column:
    return F.sum(F.col(col).cast("long"))


def year_int(df: DataFrame) -> DataFrame:
    return df.withColumn("year", F.col("year").cast("int"))


def exact_moments(value: str = "temperature") -> list[Column]:
    """Count, exact sum and exact sum of squares; decimals cannot overflow at any scale."""
    v = F.col(value).cast("decimal(38,0)")
    return [F.count(F.lit(1)).cast("long").alias("_n"), F.sum(v).alias("_s"), F.sum(v * v).alias("_ss")]


def mean_and_std(n: str = "_n", s: str = "_s", ss: str = "_ss") -> tuple[Column, Column]:
    """Mean and population standard deviation from exact moments."""
    mean = F.col(s).cast("double") / F.col(n)
    var = (F.col(n) * F.col(ss) - F.col(s) * F.col(s)).cast("double") / (F.col(n).cast("double") * F.col(n))
    return mean, F.sqrt(var)


def archive_yearly_statistics(well_formed: DataFrame) -> DataFrame:
    """Per year: well-formed lines, raw sum, valid lines, valid maximum, and the distinct-value
    median and quartiles (null when the year has no valid line)."""
    rows = with_outcome(well_formed)
    base = rows.groupBy("year").agg(
        F.count(F.lit(1)).cast("long").alias("lines"), _long_sum("temperature").alias("sum_temperature"),
        _count(F.col("is_valid")).alias("valid"),
        F.max(F.when(F.col("is_valid"), F.col("temperature"))).alias("max_temperature"))
    stats = Q.rank_quantiles(rows.where("is_valid"), ["year"], "temperature", distinct=True)
    return base.join(stats.drop("n"), "year", "left").select(
        "year", "lines", "sum_temperature", "valid", "max_temperature", "median", "p25", "p50", "p75")


def station_yearly_summary(well_formed: DataFrame) -> DataFrame:
    """Per station and year: lines by outcome and min, max and mean of valid readings."""
    rows = with_outcome(well_formed)
    vt = F.when(F.col("is_valid"), F.col("temperature"))
    return rows.groupBy("station_id", "year").agg(
        F.count(F.lit(1)).cast("long").alias("lines"), _count(F.col("is_missing")).alias("missing"),
        _count(F.col("is_bad_quality")).alias("bad_quality"), _count(F.col("is_valid")).alias("valid"),
        F.min(vt).alias("min_temperature"), F.max(vt).alias("max_temperature"),
        (F.sum(vt.cast("long")) / _count(F.col("is_valid"))).alias("mean_temperature"))


def station_daily_extremes(valid_dated: DataFrame) -> DataFrame:
    """Per station and date: readings, min, max and exact mean."""
    return (valid_dated.groupBy("station_id", "obs_date")
            .agg(F.count(F.lit(1)).cast("long").alias("readings"), F.min("temperature").alias("min_temperature"),
                 F.max("temperature").alias("max_temperature"), _long_sum("temperature").alias("_s"))
            .withColumn("mean_temperature", F.col("_s") / F.col("readings")).drop("_s"))


def station_monthly_climatology(valid_dated: DataFrame) -> DataFrame:
    """Per station and calendar month over all years: readings, years, mean and population std."""
    agg = (valid_dated.groupBy("station_id", F.month("obs_date").alias("month"))
           .agg(*exact_moments(), F.size(F.collect_set(F.year("obs_date"))).cast("long").alias("years")))
    mean, std = mean_and_std()
    return agg.select("station_id", "month", F.col("_n").alias("readings"), "years",
                      mean.alias("mean_temperature"), std.alias("std_temperature"))


def _station_days(valid_dated: DataFrame, threshold: int) -> DataFrame:
    """One row per station and date with a valid reading, and whether it was hot."""
    return valid_dated.groupBy("station_id", "obs_date").agg(
        F.bool_or(F.col("temperature") >= threshold).alias("hot"))


def hot_days_by_station_year(valid_dated: DataFrame, threshold: int = HOT_THRESHOLD) -> DataFrame:
    """Per station and year: distinct hot dates and distinct dates with a valid reading."""
    days = _station_days(valid_dated, threshold)
    return days.groupBy("station_id", F.year("obs_date").alias("year")).agg(
        _count(F.col("hot")).alias("hot_days"), F.count(F.lit(1)).cast("long").alias("days"))


def quality_code_breakdown(well_formed: DataFrame) -> DataFrame:
    """Per year and quality code: lines, missing readings, and whether the code is accepted."""
    rows = with_outcome(well_formed)
    return rows.groupBy("year", "quality").agg(
        F.count(F.lit(1)).cast("long").alias("lines"), _count(F.col("is_missing")).alias("missing"),
    ).withColumn("accepted", F.col("quality").isin("0", "1", "4", "5", "9"))


def duplicate_observation_report(well_formed: DataFrame) -> DataFrame:
    """Station reports held by two or more lines for the same minute, and how they disagree."""
    return (well_formed.groupBy("station_id", "obs_stamp")
            .agg(F.count(F.lit(1)).cast("long").alias("copies"), distinct_count("file").alias("files"),
                 distinct_count("temperature").alias("distinct_temperatures"),
                 F.min("temperature").alias("min_temperature"), F.max("temperature").alias("max_temperature"))
            .where(F.col("copies") >= 2))


def station_year_coverage(valid_dated: DataFrame) -> DataFrame:
    """Per station and year: share of calendar days with at least one valid reading."""
    days = valid_dated.select("station_id", "obs_date").distinct()
    year = F.year("obs_date")
    per_year = days.groupBy("station_id", year.alias("year")).agg(F.count(F.lit(1)).cast("long").alias("days_with_data"))
    leap = ((F.col("year") % 4 == 0) & (F.col("year") % 100 != 0)) | (F.col("year") % 400 == 0)
    return (per_year.withColumn("days_in_year", F.when(leap, 366).otherwise(365).cast("int"))
            .withColumn("coverage", F.col("days_with_data") / F.col("days_in_year")))


def station_reporting_gaps(valid_dated: DataFrame) -> DataFrame:
    """Per station: the longest stretch between consecutive valid dates, and where it starts."""
    days = valid_dated.select("station_id", "obs_date").distinct()
    w = Window.partitionBy("station_id").orderBy("obs_date")
    gaps = days.withColumn("_prev", F.lag("obs_date").over(w)).withColumn(
        "_gap", F.datediff("obs_date", "_prev"))
    best = F.min_by(F.struct("_gap", "_prev"),
                    F.when(F.col("_gap").isNotNull(), F.struct(-F.col("_gap"), F.col("_prev"))))
    return (gaps.groupBy("station_id")
            .agg(best.alias("_b"), F.count(F.lit(1)).cast("long").alias("valid_days"))
            .where(F.col("valid_days") >= 2)
            .select("station_id", F.col("_b._gap").cast("int").alias("longest_gap_days"),
                    F.col("_b._prev").alias("gap_start"), "valid_days"))


def hot_day_streaks(valid_dated: DataFrame, threshold: int = HOT_THRESHOLD) -> DataFrame:
    """Per station and year: the longest run of consecutive hot days (cut at year end)."""
    hot = _station_days(valid_dated, threshold).where("hot").withColumn("year", F.year("obs_date"))
    w = Window.partitionBy("station_id", "year").orderBy("obs_date")
    runs = hot.withColumn("_run", F.date_sub(F.col("obs_date"), F.row_number().over(w).cast("int")))
    streaks = runs.groupBy("station_id", "year", "_run").agg(
        F.count(F.lit(1)).cast("int").alias("length"), F.min("obs_date").alias("start"))
    best = F.min_by(F.struct("length", "start"), F.struct(-F.col("length"), F.col("start")))
    return (streaks.groupBy("station_id", "year").agg(best.alias("_b"))
            .select("station_id", "year", F.col("_b.length").alias("longest_streak"),
                    F.col("_b.start").alias("streak_start")))


def yearly_record_holders(valid_dated: DataFrame) -> DataFrame:
    """Per year: the highest valid reading and every station and date that reached it."""
    days = materialize(year_int(valid_dated).groupBy("year", "station_id", "obs_date").agg(F.max("temperature").alias("max_temperature")))
    return days.join(days.groupBy("year").agg(F.max("max_temperature").alias("max_temperature")), ["year", "max_temperature"]) \
        .select("year", "station_id", "obs_date", "max_temperature")


def top_hottest_station_days(valid_dated: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k hottest station-days by daily maximum, ties at the cut included.

    Rank = 1 + station-days with a strictly higher maximum. Ranks come from a table of
    counts per distinct maximum (bounded by the temperature domain), so no global sort of
    all station-days is needed.
    """
    daily = valid_dated.groupBy("station_id", "obs_date").agg(F.max("temperature").alias("daily_max"))
    per_value = daily.groupBy("daily_max").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.orderBy(F.col("daily_max").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (per_value.withColumn("rank", (F.coalesce(F.sum("_c").over(w), F.lit(0)) + 1).cast("int"))
             .where(F.col("rank") <= k).select("daily_max", "rank"))
    return daily.join(F.broadcast(ranks), "daily_max").select("station_id", "obs_date", "daily_max", "rank")


def _station_year_means(valid_dated: DataFrame) -> DataFrame:
    return (year_int(valid_dated).groupBy("year", "station_id")
            .agg(_long_sum("temperature").alias("_s"), F.count(F.lit(1)).cast("long").alias("readings"))
            .withColumn("mean_temperature", F.col("_s") / F.col("readings")).drop("_s"))


def station_rank_by_yearly_mean(valid_dated: DataFrame) -> DataFrame:
    """Stations ranked within each year by mean valid temperature, warmest first."""
    w = Window.partitionBy("year").orderBy(F.col("mean_temperature").desc())
    return _station_year_means(valid_dated).select(
        "year", "station_id", "mean_temperature", "readings", F.rank().over(w).cast("int").alias("rank"))


def year_over_year_change(valid_dated: DataFrame) -> DataFrame:
    """Per station and year with data in the year before: the change in mean temperature."""
    means = _station_year_means(valid_dated)
    w = Window.partitionBy("station_id").orderBy("year")
    return (means.withColumn("_py", F.lag("year").over(w))
            .withColumn("previous_mean", F.lag("mean_temperature").over(w))
            .where(F.col("_py") == F.col("year") - 1)
            .select("station_id", "year", "mean_temperature", "previous_mean",
                    (F.col("mean_temperature") - F.col("previous_mean")).alias("change")))


def rolling_seven_day_station_mean(valid_dated: DataFrame, days: int = 7) -> DataFrame:
    """Per station and date with data: readings and mean over that date and the days before."""
    daily = valid_dated.groupBy("station_id", "obs_date").agg(
        _long_sum("temperature").alias("_s"), F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy("station_id").orderBy(F.unix_date("obs_date")).rangeBetween(-(days - 1), 0)
    return daily.select("station_id", "obs_date", F.sum("_c").over(w).cast("long").alias("readings"),
                        (F.sum("_s").over(w) / F.sum("_c").over(w)).alias("mean_temperature"))


def monthly_anomalies(valid_dated: DataFrame) -> DataFrame:
    """Per station, year and month: monthly mean minus the station's all-year mean for the month."""
    monthly = (valid_dated.groupBy("station_id", F.year("obs_date").alias("year"), F.month("obs_date").alias("month"))
               .agg(_long_sum("temperature").alias("_s"), F.count(F.lit(1)).alias("_c")))
    w = Window.partitionBy("station_id", "month")
    return monthly.select(
        "station_id", "year", "month", (F.col("_s") / F.col("_c")).alias("monthly_mean"),
        (F.sum("_s").over(w) / F.sum("_c").over(w)).alias("climatology")
    ).withColumn("anomaly", F.col("monthly_mean") - F.col("climatology"))


def degree_days_monthly(valid_dated: DataFrame, base: int = DEGREE_DAY_BASE) -> DataFrame:
    """Heating and cooling degree days per station and month from daily mean temperatures."""
    daily = (valid_dated.groupBy("station_id", "obs_date")
             .agg((_long_sum("temperature") / F.count(F.lit(1))).alias("_mean")))
    return (daily.groupBy("station_id", F.year("obs_date").alias("year"), F.month("obs_date").alias("month"))
            .agg(F.count(F.lit(1)).cast("long").alias("days"),
                 F.sum(F.greatest(F.lit(base) - F.col("_mean"), F.lit(0.0)) / 10).alias("heating_degree_days"),
                 F.sum(F.greatest(F.col("_mean") - F.lit(base), F.lit(0.0)) / 10).alias("cooling_degree_days")))


def station_inventory(well_formed: DataFrame) -> DataFrame:
    """Per station: lines, valid lines, files, and first and last real date."""
    files = with_outcome(well_formed).groupBy("station_id", "file").agg(
        F.count(F.lit(1)).alias("lines"), _count(F.col("is_valid")).alias("valid"),
        F.min("obs_date").alias("first_date"), F.max("obs_date").alias("last_date"))
    return files.groupBy("station_id").agg(
        F.sum("lines").alias("lines"), F.sum("valid").alias("valid"), F.count(F.lit(1)).alias("files"),
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))


def hourly_diurnal_profile(valid_dated: DataFrame) -> DataFrame:
    """Per station and UTC hour of day: readings and mean over the whole record."""
    hour = F.when(F.col("hour_text").rlike("^[0-9]{2}$"), F.col("hour_text").cast("int"))
    rows = valid_dated.withColumn("hour", hour).where(F.col("hour").between(0, 23))
    return (rows.groupBy("station_id", "hour")
            .agg(F.count(F.lit(1)).cast("long").alias("readings"), _long_sum("temperature").alias("_s"))
            .withColumn("mean_temperature", F.col("_s") / F.col("readings")).drop("_s"))


def station_reporting_sessions(valid_timed: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS,
                               bucket_seconds: int = 86400) -> DataFrame:
    """Sessions of station activity: runs of readings with no gap longer than ``gap_seconds``.

    Readings are reduced to one row per station and minute; the previous reading time and the
    running session number come from day-bucketed windows with a carry between days, so a
    station holding most of the data is still spread over many tasks.
    """
    times = materialize(valid_timed.groupBy("station_id", "obs_time").agg(F.count(F.lit(1)).alias("_c")))
    day = F.floor(F.unix_seconds("obs_time") / bucket_seconds)
    with_prev = previous_value(times, "obs_time", "obs_time", "_prev", ["station_id"], day)
    flagged = with_prev.withColumn(
        "_new", F.when(F.col("_prev").isNull() | (F.unix_seconds("obs_time") - F.unix_seconds("_prev") > gap_seconds), 1)
        .otherwise(0))
    numbered = running_aggregate(flagged, "obs_time", "_new", "_session", how="sum", keys=["station_id"], bucket=day)
    return numbered.groupBy("station_id", "_session").agg(
        F.min("obs_time").alias("session_start"), F.max("obs_time").alias("session_end"),
        F.sum("_c").cast("long").alias("readings")).drop("_session")


def approx_station_day_distinct(valid_dated: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per year: approximate number of distinct station-days with a valid reading (HyperLogLog++)."""
    key = F.concat_ws("|", F.col("station_id"), F.col("obs_date").cast("string"))
    return (year_int(valid_dated).groupBy("year")
            .agg(F.approx_count_distinct(key, rsd).cast("long").alias("station_days")))


def heavy_hitter_stations(well_formed: DataFrame, share: float = 0.01) -> DataFrame:
    """Stations sending at least ``share`` of all well-formed lines, with their line counts.

    Counting per station is a partial aggregate, so even a station with a third of all lines
    costs one small shuffle; the counts are exact, which is within any approximate bound.
    """
    counts = well_formed.groupBy("station_id").agg(F.count(F.lit(1)).cast("long").alias("lines"))
    total = well_formed.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("lines") >= F.lit(share) * total)
