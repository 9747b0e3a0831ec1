"""Jobs over the archive-line table: per-station and per-year climate analytics.

Each function takes (spark, data_dir) and returns the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isotherm.operators import archive, climate, rollup, windows
from isotherm.plans.reference_sql import ARCHIVE_PARSED
from isotherm.sources import tables


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.archive_lines(spark, data_dir)


def _well_formed(spark, data_dir, columns, dedupe=True):
    return archive.well_formed(_lines(spark, data_dir), dedupe=dedupe, columns=columns)


def _valid_dated(spark, data_dir, columns=("station_id", "obs_date", "temperature"), dedupe=True):
    return archive.valid(_lines(spark, data_dir), dedupe=dedupe, require_date=True, columns=list(columns))


def archive_yearly_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: lines, raw sum, valid lines, maximum and distinct-value quartiles."""
    return climate.archive_yearly_statistics(_well_formed(spark, data_dir, ["year", "temperature", "quality"]))


def station_yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and year: lines by outcome, min, max and mean of valid readings."""
    return climate.station_yearly_summary(
        _well_formed(spark, data_dir, ["station_id", "year", "temperature", "quality"]))


def station_daily_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and date: count, min, max and mean of valid readings."""
    return climate.station_daily_extremes(_valid_dated(spark, data_dir))


def station_monthly_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and calendar month: mean and spread of valid readings over all years."""
    return climate.station_monthly_climatology(_valid_dated(spark, data_dir))


def hot_days_by_station_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and year: distinct hot dates and dates with data."""
    return climate.hot_days_by_station_year(_valid_dated(spark, data_dir, dedupe=False))


def quality_code_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year and quality code: lines and missing readings."""
    return climate.quality_code_breakdown(_well_formed(spark, data_dir, ["year", "quality", "temperature"]))


def duplicate_observation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station reports repeated for the same minute, and whether the copies disagree."""
    return climate.duplicate_observation_report(
        _well_formed(spark, data_dir, ["station_id", "obs_stamp", "temperature"]))


def station_year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and year: share of days with a valid reading."""
    return climate.station_year_coverage(_valid_dated(spark, data_dir, dedupe=False))


def station_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: the longest gap between dates with valid readings."""
    return climate.station_reporting_gaps(_valid_dated(spark, data_dir, dedupe=False))


def hot_day_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and year: the longest run of consecutive hot days."""
    return climate.hot_day_streaks(_valid_dated(spark, data_dir, dedupe=False))


def yearly_record_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: the record temperature and every station-day that reached it."""
    return climate.yearly_record_holders(
        _valid_dated(spark, data_dir, ["year", "station_id", "obs_date", "temperature"], dedupe=False))


def top_hottest_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten hottest station-days, ties at the cut included."""
    return climate.top_hottest_station_days(_valid_dated(spark, data_dir, dedupe=False))


def station_rank_by_yearly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations ranked within each year by mean temperature."""
    return climate.station_rank_by_yearly_mean(_valid_dated(spark, data_dir, ["year", "station_id", "temperature"]))


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: change in yearly mean temperature from one year to the next."""
    return climate.year_over_year_change(_valid_dated(spark, data_dir, ["year", "station_id", "temperature"]))


def rolling_seven_day_station_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and date: mean over that date and the six days before."""
    return climate.rolling_seven_day_station_mean(_valid_dated(spark, data_dir))


def monthly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and month: distance of the monthly mean from the station's climatology."""
    return climate.monthly_anomalies(_valid_dated(spark, data_dir))


def degree_days_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heating and cooling degree days per station and month."""
    return climate.degree_days_monthly(_valid_dated(spark, data_dir))


def station_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: period of record, lines, valid lines and files."""
    return climate.station_inventory(
        _well_formed(spark, data_dir, ["station_id", "obs_date", "temperature", "quality"]))


def hourly_diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and UTC hour: mean valid temperature over the record."""
    return climate.hourly_diurnal_profile(_valid_dated(spark, data_dir, ["station_id", "hour_text", "temperature"]))


def station_peak_five_day_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: the highest closed five-day mean and its window."""
    return windows.station_peak_five_day_average(_valid_dated(spark, data_dir))


def station_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of station activity split by gaps over six hours."""
    return climate.station_reporting_sessions(
        archive.valid(_lines(spark, data_dir), require_time=True, columns=["station_id", "obs_time"]))


def approx_station_day_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: approximate distinct station-days with a valid reading."""
    return climate.approx_station_day_distinct(
        _valid_dated(spark, data_dir, ["year", "station_id", "obs_date"], dedupe=False))


def heavy_hitter_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations sending at least one percent of well-formed lines."""
    return climate.heavy_hitter_stations(_well_formed(spark, data_dir, ["station_id"]))


def climate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Climate report per station and month, station and year, month, year and over the whole archive."""
    columns = ["station_id", "year", "month", "temperature"]
    return rollup.climate_rollup(archive.valid(tables.archive_lines(spark, data_dir), require_date=True, columns=columns))


# Reference SQL (DuckDB) for the jobs above.
_VM = "CAST(sum(temperature) AS DOUBLE) / count(*)"

ARCHIVE_YEARLY_STATISTICS_SQL = f"""WITH {ARCHIVE_PARSED},
base AS (SELECT year, count(*)::BIGINT AS lines, CAST(sum(temperature) AS BIGINT) AS sum_temperature,
         count(*) FILTER (WHERE temperature <> 9999 AND quality IN ('0','1','4','5','9'))::BIGINT AS valid,
         max(temperature) FILTER (WHERE temperature <> 9999 AND quality IN ('0','1','4','5','9')) AS max_temperature
         FROM wf GROUP BY year),
s AS (SELECT year, list(DISTINCT temperature ORDER BY temperature) AS vals FROM valid GROUP BY year),
q AS (SELECT year, vals, len(vals) AS n FROM s)
SELECT b.year, lines, sum_temperature, valid, max_temperature,
  CAST((vals[(n + 1) // 2] + vals[n // 2 + 1]) / 2.0 AS DOUBLE) AS median,
  vals[CAST(ceil(n * 0.25) AS INTEGER)] AS p25, vals[CAST(ceil(n * 0.5) AS INTEGER)] AS p50,
  vals[CAST(ceil(n * 0.75) AS INTEGER)] AS p75
FROM base b LEFT JOIN q USING (year)"""

STATION_YEARLY_SUMMARY_SQL = f"""WITH {ARCHIVE_PARSED},
o AS (SELECT *, temperature <> 9999 AND quality IN ('0','1','4','5','9') AS ok FROM wf)
SELECT station_id, year, count(*)::BIGINT AS lines, count(*) FILTER (WHERE temperature = 9999)::BIGINT AS missing,
  count(*) FILTER (WHERE temperature <> 9999 AND NOT ok)::BIGINT AS bad_quality, count(*) FILTER (WHERE ok)::BIGINT AS valid,
  min(temperature) FILTER (WHERE ok) AS min_temperature, max(temperature) FILTER (WHERE ok) AS max_temperature,
  CAST(sum(temperature) FILTER (WHERE ok) AS DOUBLE) / count(*) FILTER (WHERE ok) AS mean_temperature
FROM o GROUP BY station_id, year"""

STATION_DAILY_EXTREMES_SQL = f"""WITH {ARCHIVE_PARSED}
SELECT station_id, obs_date, count(*)::BIGINT AS readings, min(temperature) AS min_temperature,
  max(temperature) AS max_temperature, {_VM} AS mean_temperature FROM vd GROUP BY station_id, obs_date"""

STATION_MONTHLY_CLIMATOLOGY_SQL = f"""WITH {ARCHIVE_PARSED},
m AS (SELECT station_id, CAST(month(obs_date) AS INTEGER) AS month, count(*) AS n,
      sum(CAST(temperature AS HUGEINT)) AS s, sum(CAST(temperature AS HUGEINT) * temperature) AS ss,
      count(DISTINCT year(obs_date))::BIGINT AS years FROM vd GROUP BY ALL)
SELECT station_id, month, n::BIGINT AS readings, years, CAST(s AS DOUBLE) / n AS mean_temperature,
  sqrt(CAST(n * ss - s * s AS DOUBLE) / (CAST(n AS DOUBLE) * n)) AS std_temperature FROM m"""

HOT_DAYS_BY_STATION_YEAR_SQL = f"""WITH {ARCHIVE_PARSED}
SELECT station_id, CAST(year(obs_date) AS INTEGER) AS year,
  count(DISTINCT obs_date) FILTER (WHERE temperature >= 82)::BIGINT AS hot_days, count(DISTINCT obs_date)::BIGINT AS days
FROM vd GROUP BY ALL"""

QUALITY_CODE_BREAKDOWN_SQL = f"""WITH {ARCHIVE_PARSED}
SELECT year, quality, count(*)::BIGINT AS lines, count(*) FILTER (WHERE temperature = 9999)::BIGINT AS missing,
  quality IN ('0','1','4','5','9') AS accepted FROM wf GROUP BY year, quality"""

DUPLICATE_OBSERVATION_REPORT_SQL = f"""WITH {ARCHIVE_PARSED}
SELECT station_id, substr(line, 16, 12) AS obs_stamp, count(*)::BIGINT AS copies, count(DISTINCT file)::BIGINT AS files,
  count(DISTINCT temperature)::BIGINT AS distinct_temperatures, min(temperature) AS min_temperature,
  max(temperature) AS max_temperature FROM wf GROUP BY ALL HAVING count(*) >= 2"""

STATION_YEAR_COVERAGE_SQL = f"""WITH {ARCHIVE_PARSED},
d AS (SELECT station_id, CAST(year(obs_date) AS INTEGER) AS year, count(DISTINCT obs_date)::BIGINT AS days_with_data
      FROM vd GROUP BY ALL)
SELECT station_id, year, days_with_data,
  CASE WHEN (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0 THEN 366 ELSE 365 END AS days_in_year,
  days_with_data / CASE WHEN (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0 THEN 366.0 ELSE 365.0 END AS coverage
FROM d"""

STATION_REPORTING_GAPS_SQL = f"""WITH {ARCHIVE_PARSED},
d AS (SELECT DISTINCT station_id, obs_date FROM vd),
g AS (SELECT station_id, lag(obs_date) OVER (PARTITION BY station_id ORDER BY obs_date) AS prev, obs_date FROM d),
k AS (SELECT station_id, obs_date - prev AS gap, prev FROM g WHERE prev IS NOT NULL)
SELECT station_id, CAST(max(gap) AS INTEGER) AS longest_gap_days, arg_min(prev, (-gap, prev)) AS gap_start,
  (SELECT count(*) FROM d WHERE d.station_id = k.station_id)::BIGINT AS valid_days FROM k GROUP BY station_id"""

HOT_DAY_STREAKS_SQL = f"""WITH {ARCHIVE_PARSED},
h AS (SELECT DISTINCT station_id, CAST(year(obs_date) AS INTEGER) AS year, obs_date FROM vd WHERE temperature >= 82),
r AS (SELECT *, obs_date - CAST(row_number() OVER (PARTITION BY station_id, year ORDER BY obs_date) AS INTEGER) AS grp FROM h),
s AS (SELECT station_id, year, count(*) AS len, min(obs_date) AS start FROM r GROUP BY station_id, year, grp)
SELECT station_id, year, CAST(max(len) AS INTEGER) AS longest_streak, arg_min(start, (-len, start)) AS streak_start
FROM s GROUP BY station_id, year"""

YEARLY_RECORD_HOLDERS_SQL = f"""WITH {ARCHIVE_PARSED},
m AS (SELECT year, max(temperature) AS mx FROM vd GROUP BY year)
SELECT DISTINCT CAST(vd.year AS INTEGER) AS year, station_id, obs_date, mx AS max_temperature
FROM vd JOIN m ON vd.year = m.year AND vd.temperature = m.mx"""

TOP_HOTTEST_STATION_DAYS_SQL = f"""WITH {ARCHIVE_PARSED},
d AS (SELECT station_id, obs_date, max(temperature) AS daily_max FROM vd GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (ORDER BY daily_max DESC) AS INTEGER) AS rank FROM d)
SELECT * FROM r WHERE rank <= 10"""

_YEAR_MEANS = f"""{ARCHIVE_PARSED},
ym AS (SELECT CAST(year AS INTEGER) AS year, station_id, {_VM} AS mean_temperature, count(*)::BIGINT AS readings
       FROM vd GROUP BY ALL)"""

STATION_RANK_BY_YEARLY_MEAN_SQL = f"""WITH {_YEAR_MEANS}
SELECT year, station_id, mean_temperature, readings,
  CAST(rank() OVER (PARTITION BY year ORDER BY mean_temperature DESC) AS INTEGER) AS rank FROM ym"""

YEAR_OVER_YEAR_CHANGE_SQL = f"""WITH {_YEAR_MEANS}
SELECT a.station_id, a.year, a.mean_temperature, b.mean_temperature AS previous_mean,
  a.mean_temperature - b.mean_temperature AS change
FROM ym a JOIN ym b ON a.station_id = b.station_id AND b.year = a.year - 1"""

ROLLING_SEVEN_DAY_STATION_MEAN_SQL = f"""WITH {ARCHIVE_PARSED},
d AS (SELECT station_id, obs_date, sum(temperature) AS s, count(*) AS c FROM vd GROUP BY ALL)
SELECT a.station_id, a.obs_date, sum(b.c)::BIGINT AS readings, CAST(sum(b.s) AS DOUBLE) / sum(b.c) AS mean_temperature
FROM d a JOIN d b ON a.station_id = b.station_id AND b.obs_date BETWEEN a.obs_date - 6 AND a.obs_date
GROUP BY a.station_id, a.obs_date"""

MONTHLY_ANOMALIES_SQL = f"""WITH {ARCHIVE_PARSED},
m AS (SELECT station_id, CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
      sum(temperature) AS s, count(*) AS c FROM vd GROUP BY ALL),
c AS (SELECT station_id, month, CAST(sum(s) AS DOUBLE) / sum(c) AS climatology FROM m GROUP BY ALL)
SELECT station_id, year, month, CAST(s AS DOUBLE) / c AS monthly_mean, climatology,
  CAST(s AS DOUBLE) / c - climatology AS anomaly FROM m JOIN c USING (station_id, month)"""

DEGREE_DAYS_MONTHLY_SQL = f"""WITH {ARCHIVE_PARSED},
d AS (SELECT station_id, obs_date, {_VM} AS dm FROM vd GROUP BY ALL)
SELECT station_id, CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
  count(*)::BIGINT AS days, sum(greatest(180 - dm, 0.0) / 10) AS heating_degree_days,
  sum(greatest(dm - 180, 0.0) / 10) AS cooling_degree_days FROM d GROUP BY ALL"""

STATION_INVENTORY_SQL = f"""WITH {ARCHIVE_PARSED}
SELECT station_id, count(*)::BIGINT AS lines,
  count(*) FILTER (WHERE temperature <> 9999 AND quality IN ('0','1','4','5','9'))::BIGINT AS valid,
  count(DISTINCT file)::BIGINT AS files, min(obs_date) AS first_date, max(obs_date) AS last_date
FROM wf GROUP BY station_id"""

HOURLY_DIURNAL_PROFILE_SQL = f"""WITH {ARCHIVE_PARSED},
h AS (SELECT *, CASE WHEN regexp_full_match(substr(line, 24, 2), '[0-9][0-9]') THEN CAST(substr(line, 24, 2) AS INTEGER) END AS hour FROM vd)
SELECT station_id, hour, count(*)::BIGINT AS readings, {_VM} AS mean_temperature
FROM h WHERE hour BETWEEN 0 AND 23 GROUP BY ALL"""

STATION_PEAK_FIVE_DAY_AVERAGE_SQL = f"""WITH {ARCHIVE_PARSED},
clock AS (SELECT max(obs_date) AS final_date FROM vd),
p AS (SELECT station_id, obs_date - CAST(k AS INTEGER) AS ws, temperature FROM vd, range(0, 5) r(k)),
w AS (SELECT station_id, ws, CAST(sum(temperature) AS DOUBLE) / count(*) AS a FROM p, clock
      WHERE ws + 5 <= final_date GROUP BY station_id, ws)
SELECT station_id, max(a) AS max_avg_temperature, arg_min(ws, (-a, ws)) AS window_start FROM w GROUP BY station_id"""

STATION_REPORTING_SESSIONS_SQL = f"""WITH {ARCHIVE_PARSED},
t AS (SELECT station_id, obs_time, count(*) AS c FROM valid WHERE obs_time IS NOT NULL GROUP BY ALL),
g AS (SELECT *, lag(obs_time) OVER (PARTITION BY station_id ORDER BY obs_time) AS prev FROM t),
f AS (SELECT *, sum(CASE WHEN prev IS NULL OR obs_time - prev > INTERVAL 6 HOUR THEN 1 ELSE 0 END)
        OVER (PARTITION BY station_id ORDER BY obs_time) AS sid FROM g)
SELECT station_id, min(obs_time) AS session_start, max(obs_time) AS session_end, sum(c)::BIGINT AS readings
FROM f GROUP BY station_id, sid"""

CLIMATE_ROLLUP_SQL = f"""WITH {ARCHIVE_PARSED},
r AS (SELECT station_id, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, temperature FROM vd),
g AS (SELECT CASE WHEN grouping(station_id) = 0 THEN CASE WHEN grouping(month) = 0 THEN 'station-month' ELSE 'station-year' END
                  WHEN grouping(month) = 0 THEN 'month' WHEN grouping(year) = 0 THEN 'year' ELSE 'total' END AS level,
        station_id, year, month, count(*) AS readings, min(temperature) AS min_temperature, max(temperature) AS max_temperature,
        avg(temperature) AS mean_temperature, list(DISTINCT temperature ORDER BY temperature) AS v
      FROM r GROUP BY GROUPING SETS ((station_id, month), (station_id, year), (month), (year), ()) HAVING count(*) > 0)
SELECT level, station_id, year, month, readings, min_temperature, max_temperature, mean_temperature,
  CAST((v[(len(v) + 1) // 2] + v[len(v) // 2 + 1]) / 2.0 AS DOUBLE) AS median, v[CAST(ceil(len(v) * 0.25) AS INTEGER)] AS p25,
  v[CAST(ceil(len(v) * 0.5) AS INTEGER)] AS p50, v[CAST(ceil(len(v) * 0.75) AS INTEGER)] AS p75 FROM g"""
