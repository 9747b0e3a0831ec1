"""Arrival-order running values computed over many narrow buckets equal the reference SQL.

The default bucket width puts a small data set into one bucket; narrow buckets exercise the
carry between buckets that large topics rely on.
"""

import math

import duckdb
import pytest

from isotherm.operators import climate
from isotherm.operators import archive
from isotherm.operators import messages as msg
from isotherm.plans import climate_jobs
from isotherm.sources import tables

TABLES = ["archive_lines", "observation_messages"]


def _norm(r):
    return tuple(None if isinstance(x, float) and math.isnan(x) else (round(x, 6) if isinstance(x, float) else x)
                 for x in r)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf001}/{t}.parquet'")
    return con


@pytest.fixture(scope="module")
def messages(spark, sf001):
    return tables.observation_messages(spark, sf001)


def _same(df, duck, sql):
    got = sorted(_norm(tuple(r)) for r in df.collect())
    ref = sorted(_norm(tuple(r)) for r in duck.execute(sql).fetchall())
    assert got == ref


def test_sessions_with_hourly_buckets(spark, sf001, duck):
    valid_timed = archive.valid(tables.archive_lines(spark, sf001), require_time=True)
    _same(climate.station_reporting_sessions(valid_timed, bucket_seconds=3600), duck,
          climate_jobs.STATION_REPORTING_SESSIONS_SQL)


def test_quantiles_with_narrow_value_buckets(messages, duck, monkeypatch):
    from isotherm.operators import quantiles, yearly
    from isotherm.plans import standing_jobs
    monkeypatch.setattr(quantiles, "VALUE_BUCKET", 7)
    valid = msg.valid(messages, columns=["year", "temperature"])
    _same(yearly.yearly_ordinary_quantiles(valid), duck, standing_jobs.YEARLY_ORDINARY_QUANTILES_SQL)
    _same(yearly.yearly_distinct_summary(valid), duck, standing_jobs.YEARLY_DISTINCT_SUMMARY_SQL)
