"""The station job and the silence alarms: any landing order, batches and replays give the result of all messages at once."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from isotherm.operators import deliveries, silence
from isotherm.streaming import alarms, ingest
from isotherm.streaming.sources import READING_TOPIC_SCHEMA

START = dt.datetime(2021, 3, 1)


def rows_of(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def topics(spark):
    """Invented readings over ten days and station messages with renames and removals; some readings are broken."""
    rng = random.Random(6)
    at = lambda: START + dt.timedelta(minutes=rng.randrange(10 * 24 * 60))
    readings = [(i, rng.choice([1, 2, 3, 4, None]), f"2021-03-01T00:00:00Z;{rng.randint(-300, 300) / 10}" if rng.random() < 0.9 else "n/a", at())
                for i in range(400)]
    stations = [(i, rng.choice([1, 2, 3]), None if rng.random() < 0.3 else f'{{"id": 1, "name": "name {i}"}}', at()) for i in range(12)]
    return spark.createDataFrame(readings, READING_TOPIC_SCHEMA).cache(), spark.createDataFrame(stations, READING_TOPIC_SCHEMA).cache()


def test_six_hours_are_no_silence_but_more_is(spark):
    hours = [(1, 0), (1, 6), (1, 12.001), (2, 0), (None, 30), (3, 24), (3, 24)]
    rows = [(i, station, "x", START + dt.timedelta(hours=h)) for i, (station, h) in enumerate(hours)]
    found = silence.silences(silence.signs_of_life(spark.createDataFrame(rows, READING_TOPIC_SCHEMA))).collect()
    hour = lambda t: None if t is None else round((t - START).total_seconds() / 3600, 3)
    assert sorted((r.station_id, hour(r.silent_since), hour(r.alarm_at), hour(r.cleared_at)) for r in found) == [
        (1, 6, 12, 12.001), (1, 12.001, 18.001, None), (2, 0, 6, None)]


def test_every_alarm_and_all_clear_is_published_once(spark, topics, tmp_path):
    readings = topics[0]
    for number in (0, 1, 1, 2):
        alarms.take_readings(readings.where(F.pmod(F.xxhash64("seq"), F.lit(3)) == number), number, str(tmp_path))
    current = alarms.current_silences(spark, str(tmp_path))
    assert rows_of(current) == rows_of(silence.silences(silence.signs_of_life(readings)))
    events = spark.read.parquet(f"{tmp_path}/events")
    assert events.count() == events.select("station_id", "silent_since", "event").distinct().count()
    standing = events.where("event = 'alarm'").join(events.where("event = 'withdrawn'"), ["station_id", "silent_since"], "left_anti")
    assert rows_of(standing.select("station_id", "silent_since")) == rows_of(current.select("station_id", "silent_since"))


def test_archives_are_followed_over_restarts(spark, tmp_path):
    sizes = {"d1/a": 9, "d2/a": 5, "d3/a": 8, "d1/b": 2, "d3/b": 2, "loose": 4}
    make = lambda names: spark.createDataFrame([(f, i, f"{f} {i}") for f in names for i in range(sizes[f])], "file string, line_no long, line string")
    sent = lambda df: sorted((r.delivery, r.archive, r.line_no) for r in df.collect())
    expected = [("d1", "a", i) for i in range(9)] + [("d1", "b", i) for i in range(2)] + [("d3", "a", i) for i in (5, 6, 7)]
    assert sent(ingest.follow_archives(spark, make(sizes), f"{tmp_path}/topic", f"{tmp_path}/progress")) == expected
    for names in (["d1/a", "d1/b"], ["d1/a", "d2/a"], list(sizes), list(sizes)):
        found = ingest.follow_archives(spark, make(names), f"{tmp_path}/topic2", f"{tmp_path}/progress2")
    assert sent(found) == expected


def test_corrections_take_old_readings_out(spark):
    line = lambda value, quality="1": f"{'0' * 4}{'7' * 11}2021010112{'00'}".ljust(87, "0") + f"{value:+05d}{quality}"
    lines = spark.createDataFrame([("d1/x", 0, line(300)), ("d2/x", 0, line(50)), ("d3/x", 0, line(9999)), ("d4/y", 0, "short")],
                                  "file string, line_no long, line string")
    found = deliveries.corrected_results(lines).orderBy("delivery").collect()
    assert [(r.delivery, r.sum_temperature, r.max_temperature, r.hot_days, r["median"]) for r in found] == [
        ("d1", 300, 300, 1, 300.0), ("d2", 50, 50, 0, 50.0), ("d3", 9999, None, 0, None), ("d4", 9999, None, 0, None)]
