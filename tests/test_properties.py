"""Laws of the standing queries on generated message sets (values invented by Hypothesis)."""

import json
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from isotherm.operators import windows, yearly
from isotherm.operators import messages as msg
from tests.golden import MESSAGE_SCHEMA

readings = st.lists(
    st.tuples(st.sampled_from(["2022", "2023"]), st.integers(1, 12), st.integers(1, 28),
              st.integers(-300, 400) | st.just(9999), st.sampled_from(["0", "1", "2", "5", "9", "A"])),
    min_size=1, max_size=25)

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, rows, copies=1, shuffle_seed=None):
    out = []
    seq = 0
    for _ in range(copies):
        for year, month, day, temp, quality in rows:
            value = json.dumps({"stationID": "01001099999", "year": year, "month": f"{month:02d}",
                                "day": f"{day:02d}", "temperature": temp, "qualityRecord": quality})
            out.append((seq, 0, year, value, None))
            seq += 1
    if shuffle_seed is not None:
        random.Random(shuffle_seed).shuffle(out)
        out = [(i, *r[1:]) for i, r in enumerate(out)]
    return spark.createDataFrame(out, MESSAGE_SCHEMA)


def _results(df):
    valid = msg.valid(df)
    return (
        sorted(tuple(r) for r in yearly.yearly_temperature_sum(msg.with_temperature(df)).collect()),
        sorted(tuple(r) for r in yearly.yearly_max_temperature(valid).collect()),
        [tuple(r) for r in yearly.hot_day_count(msg.valid(df, require_date=True)).collect()],
        sorted((r["year"], r["summary"]) for r in yearly.yearly_distinct_summary(valid).collect()),
    )


@SETTINGS
@given(rows=readings, seed=st.integers(0, 1000))
def test_results_ignore_arrival_order(spark, rows, seed):
    assert _results(_frame(spark, rows)) == _results(_frame(spark, rows, shuffle_seed=seed))


@SETTINGS
@given(rows=readings)
def test_redelivering_everything_doubles_only_the_sum(spark, rows):
    once, twice = _results(_frame(spark, rows)), _results(_frame(spark, rows, copies=2))
    assert twice[0] == [(y, 2 * s) for y, s in once[0]]
    assert twice[1:] == once[1:]


@SETTINGS
@given(rows=readings)
def test_every_valid_reading_lies_in_five_windows(spark, rows):
    valid = msg.valid(_frame(spark, rows), require_date=True)
    pairs = windows.window_pairs(valid)
    assert pairs.count() == 5 * valid.count()
    total = sum(r["n"] for r in windows.five_day_window_averages(valid).collect())
    assert total == 5 * valid.count()


@SETTINGS
@given(rows=readings)
def test_quantiles_are_ordered(spark, rows):
    valid = msg.valid(_frame(spark, rows))
    for distinct in (True, False):
        frame = yearly.yearly_distinct_summary(valid) if distinct else yearly.yearly_ordinary_quantiles(valid)
        for r in frame.collect():
            assert r["p25"] <= r["p50"] <= r["median"] <= r["p75"]
