"""Physical plans: pruned scans, no pair-generating joins, no row-at-a-time Python."""

import inspect

import pytest

from isotherm.plans import climate_jobs, standing_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_yearly_max_reads_only_needed_columns(spark, sf0001):
    df = standing_jobs.yearly_max_temperature(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    read = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "msg_value" in read and "msg_key" in read
    assert "published_at" not in read and "topic_partition" not in read


def test_valid_rows_filter_before_the_deduplication_shuffle(spark, sf0001):
    plan = _plan(climate_jobs.station_daily_extremes(spark, sf0001))
    first_exchange = plan.rindex("Exchange")
    assert "Filter" in plan[first_exchange:]
