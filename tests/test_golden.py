"""The standing queries on the hand-made golden set, against answers worked out by hand."""

import datetime as dt

import pytest

from isotherm.operators import report, windows, yearly
from isotherm.operators import messages as msg
from tests import golden


@pytest.fixture(scope="module")
def messages(spark):
    return spark.createDataFrame(golden.message_rows(), golden.MESSAGE_SCHEMA)


def by_year(df, col):
    return {r["year"]: r[col] for r in df.collect()}


def test_yearly_sum_counts_every_reading(messages):
    assert by_year(yearly.yearly_temperature_sum(msg.with_temperature(messages)), "sum_temperature") == {
        "2022": 32, "2023": 21169}


def test_yearly_max_ignores_invalid(messages):
    assert by_year(yearly.yearly_max_temperature(msg.valid(messages)), "max_temperature") == {"2022": 82, "2023": 250}


def test_hot_day_count(messages):
    row = yearly.hot_day_count(msg.valid(messages, require_date=True)).collect()[0]
    assert row["hot_days"] == 5
    assert row["hot_dates"] == [dt.date(2022, 12, 31), dt.date(2023, 1, 1), dt.date(2023, 1, 4),
                                dt.date(2023, 1, 5), dt.date(2023, 1, 9)]


def test_distinct_summary(messages):
    rows = {r["year"]: r for r in yearly.yearly_distinct_summary(msg.valid(messages)).collect()}
    assert rows["2022"]["vals"] == [-50, 82]
    assert rows["2023"]["vals"] == [-20, 10, 81, 90, 100, 150, 200, 250]
    assert (rows["2022"]["median"], rows["2022"]["p25"], rows["2022"]["p50"], rows["2022"]["p75"]) == (16.0, -50, -50, 82)
    assert (rows["2023"]["median"], rows["2023"]["p25"], rows["2023"]["p50"], rows["2023"]["p75"]) == (95.0, 10, 90, 150)
    assert rows["2023"]["summary"] == "Median: 95.0, 25th Percentile: 10, 50th Percentile: 90, 75th Percentile: 150"


def test_ordinary_median_counts_repeats(messages):
    assert by_year(yearly.yearly_ordinary_quantiles(msg.valid(messages)), "median") == {"2022": 16.0, "2023": 90.0}


def test_peak_five_day_average_order_free(messages):
    assert by_year(windows.peak_five_day_average(msg.valid(messages, require_date=True)),
                   "max_avg_temperature") == {"2022": 82.0, "2023": 117.75}


def test_peak_five_day_average_in_arrival_order(messages):
    assert by_year(windows.peak_five_day_average_arrival_order(msg.valid(messages, require_date=True)),
                   "max_avg_temperature") == {"2022": 82.0, "2023": 92.5}


def test_closed_windows_in_arrival_order(messages):
    got = {(r["year"], r["window_start"]): r["avg_temperature"]
           for r in windows.closed_counted_windows(msg.valid(messages, require_date=True)).collect()}
    assert got[("2023", dt.date(2022, 12, 28))] == 20 / 2
    assert got[("2023", dt.date(2022, 12, 31))] == 291 / 5
    assert got[("2023", dt.date(2023, 1, 3))] == 370 / 4
    assert ("2023", dt.date(2023, 1, 5)) not in got


def test_window_totals_order_free(messages):
    rows = {(r["year"], r["window_start"]): (r["total"], r["n"], r["closed"])
            for r in windows.five_day_window_averages(msg.valid(messages, require_date=True)).collect()}
    assert rows[("2023", dt.date(2023, 1, 1))] == (641, 7, True)
    assert rows[("2022", dt.date(2022, 12, 26))] == (-50, 1, True)
    assert rows[("2023", dt.date(2023, 1, 5))][2] is False


def test_report_lines(messages):
    valid = msg.valid(messages)
    valid_dated = msg.valid(messages, require_date=True)
    lines = {(r["result"], r["key"]): r["line"] for r in report.report_lines(
        yearly.yearly_temperature_sum(msg.with_temperature(messages)), yearly.yearly_max_temperature(valid),
        yearly.hot_day_count(valid_dated), yearly.yearly_distinct_summary(valid),
        windows.peak_five_day_average_arrival_order(valid_dated)).collect()}
    assert lines[("temperatures-aggregated", "2023")] == "Temperatures aggregated: 21169"
    assert lines[("temperatures-max", "2023")] == "Max Temperatures: 250"
    assert lines[("days-over-thirty", "1")] == "Days where Temp is >30: 5"
    assert lines[("max-average-temp-over-5-days", "2023")] == "Max-Average-over-5-days 92.5"


def test_no_valid_rows_give_no_results(spark):
    from tests.golden import MESSAGE_SCHEMA
    rows = [(1, 0, "2023", '{"year":"2023","month":"01","day":"01","temperature":9999,"qualityRecord":"9"}', None)]
    m = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    assert yearly.hot_day_count(msg.valid(m, require_date=True)).count() == 0
    assert yearly.yearly_max_temperature(msg.valid(m)).count() == 0


def test_only_cold_readings_give_zero_hot_days(spark):
    from tests.golden import MESSAGE_SCHEMA
    rows = [(1, 0, "2023", '{"year":"2023","month":"01","day":"01","temperature":5,"qualityRecord":"1"}', None)]
    row = yearly.hot_day_count(msg.valid(spark.createDataFrame(rows, MESSAGE_SCHEMA), require_date=True)).collect()
    assert [(r["hot_days"], r["hot_dates"]) for r in row] == [(0, [])]


def test_window_advance_and_size_are_parameters(spark):
    df = spark.createDataFrame([("2023", dt.date(2023, 1, 10), 5)], "year string, obs_date date, temperature int")
    starts = sorted(r["window_start"].isoformat() for r in windows.window_pairs(df, size_days=7, advance_days=3).collect())
    # 2023-01-10 is day 19367 since 1970-01-01 (19367 mod 3 = 2); windows start on multiples
    # of 3 days, so the 7-day windows holding it start on days 19362 and 19365.
    assert starts == ["2023-01-05", "2023-01-08"]
    assert len(windows.window_pairs(df).collect()) == 5


def test_grace_keeps_late_readings(messages):
    valid = msg.valid(messages, require_date=True)
    strict = windows.arrival_pairs(valid).where("late").count()
    lenient = windows.arrival_pairs(valid, grace_days=30).where("late").count()
    assert strict > 0 and lenient == 0


def test_open_windows_can_be_included(messages):
    got = by_year(windows.peak_five_day_average(msg.valid(messages, require_date=True), include_open=True),
                  "max_avg_temperature")
    assert got == {"2022": 82.0, "2023": 250.0}


def test_yearly_sum_does_not_wrap_at_32_bits(spark):
    from pyspark.sql import functions as F
    # 214,770 missing-value messages (made up for the test) sum past the 32-bit range.
    value = F.to_json(F.struct(F.lit("01001099999").alias("stationID"), F.lit("2023").alias("year"),
                               F.lit("01").alias("month"), F.lit("01").alias("day"),
                               F.lit(9999).alias("temperature"), F.lit("9").alias("qualityRecord")))
    df = spark.range(214770).select(F.col("id").alias("seq"), F.lit(0).alias("topic_partition"),
                                    F.lit("2023").alias("msg_key"), value.alias("msg_value"),
                                    F.current_timestamp().alias("published_at"))
    assert by_year(yearly.yearly_temperature_sum(msg.with_temperature(df)), "sum_temperature") == {"2023": 2147485230}


def test_hot_day_count_per_group(messages):
    rows = {r["year"]: (r["hot_days"], len(r["hot_dates"]))
            for r in yearly.hot_day_count(msg.valid(messages, require_date=True), keys=("year",)).collect()}
    assert rows == {"2022": (1, 1), "2023": (4, 4)}
