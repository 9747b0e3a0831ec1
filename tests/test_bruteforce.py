"""Jobs without reference SQL, checked against exact computations and error bounds."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from isotherm.plans import archive_jobs, climate_jobs, standing_jobs


@pytest.fixture(scope="module")
def obs(spark, sf001):
    """Valid, de-duplicated archive readings with real dates, as pandas."""
    return climate_jobs._valid_dated(spark, sf001, ["station_id", "obs_date", "temperature", "year"]).select(
        "station_id", "obs_date", "temperature", "year").toPandas()


@pytest.fixture(scope="module")
def valid_messages(spark, sf001):
    from isotherm.operators import messages as msg
    from isotherm.sources import tables
    return msg.valid(tables.observation_messages(spark, sf001)).select("year", "temperature").toPandas()


def test_approx_percentiles_within_rank_error(spark, sf001, valid_messages):
    got = standing_jobs.approx_yearly_percentiles(spark, sf001).toPandas()
    for _, row in got.iterrows():
        vals = np.sort(valid_messages.loc[valid_messages.year == row.year, "temperature"].to_numpy())
        n = len(vals)
        assert row.n == n
        for p, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            v = row[col]
            rank = math.ceil(n * p)
            assert v in vals
            assert (vals < v).sum() <= rank + 0.01 * n
            assert (vals <= v).sum() >= rank - 0.01 * n


def test_approx_distinct_within_five_percent(spark, sf001):
    got = climate_jobs.approx_station_day_distinct(spark, sf001).toPandas()
    exact = (climate_jobs._valid_dated(spark, sf001, ["year", "station_id", "obs_date"], dedupe=False)
             .select("year", "station_id", "obs_date")
             .distinct().groupBy("year").count().toPandas())
    exact["year"] = exact["year"].astype(int)
    merged = got.merge(exact, on="year")
    assert len(merged) == len(got) == len(exact)
    assert (abs(merged.station_days - merged["count"]) <= 0.05 * merged["count"]).all()


def test_heavy_hitters_bounds(spark, sf001):
    got = climate_jobs.heavy_hitter_stations(spark, sf001).toPandas().set_index("station_id")["lines"]
    wf = archive_jobs.archive_ingest(spark, sf001).groupBy("station_id").count().toPandas()
    total = wf["count"].sum()
    for _, r in wf.iterrows():
        if r["count"] >= 0.01 * total:
            assert r.station_id in got.index
        if r["count"] < 0.009 * total:
            assert r.station_id not in got.index
        if r.station_id in got.index:
            assert abs(got[r.station_id] - r["count"]) <= 0.001 * total


def test_enriched_messages_round_trip(spark, sf001):
    import json
    typed = {(r.file, r.line_no): r for r in archive_jobs.archive_ingest(spark, sf001).collect()}
    msgs = archive_jobs.observation_enrich_publish(spark, sf001).collect()
    assert len(msgs) == len(typed)
    for m in msgs[:2000]:
        t = typed[(m.file, m.line_no)]
        v = json.loads(m.msg_value)
        assert m.msg_key == t.year
        assert v == {"stationID": t.station_id, "year": t.year, "month": t.month, "day": t.day,
                     "temperature": t.temperature, "qualityRecord": t.quality}


def test_test_data_root_holds_all_scales(data_root):
    for sf in ("sf0.001", "sf0.01", "sf0.1"):
        assert os.path.isdir(os.path.join(data_root, sf))
