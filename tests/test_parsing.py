"""Fixed-width lines, JSON observations and reading messages, including malformed ones."""

import datetime as dt

from pyspark.sql import functions as F
from isotherm.operators import archive
from isotherm.operators import messages as msg
from tests.golden import LINE_SCHEMA, line


def _lines(spark, texts):
    return spark.createDataFrame([("f.gz", i, t) for i, t in enumerate(texts)], LINE_SCHEMA)


def test_well_formed_and_quarantine(spark):
    texts = [
        line("20230101", "+0082", "1"),
        line("20230101", "-0000", "1"),
        line("20230101", "-9999", "1"),
        line("20230230", "+0010", "A", tail="ADD remarks\r"),
        line("20230101", "+0082", "1")[:92],
        "",
        line("20230101", "+00A1", "1"),
        line("20230101", " +082", "1"),
        line("20230101", "12.50", "1"),
        line("20230101", "     ", "1"),
        line("20230101", "+0050", "1", tail="   "),
    ]
    rows = {r["line_no"]: r for r in archive.archive_ingest(_lines(spark, texts)).collect()}
    assert sorted(rows) == [0, 1, 2, 3, 10]
    assert rows[0]["temperature"] == 82 and rows[1]["temperature"] == 0 and rows[2]["temperature"] == -9999
    assert rows[3]["month"] == "02" and rows[3]["day"] == "30" and rows[3]["quality"] == "A"
    assert rows[0]["station_id"] == "01001099999"
    bad = {r["line_no"]: r["reason"] for r in archive.malformed_lines(_lines(spark, texts)).collect()}
    assert bad == {4: "short", 5: "short", 6: "bad_temperature", 7: "bad_temperature", 8: "bad_temperature",
                   9: "bad_temperature"}


def test_copies_of_a_line_count_once(spark):
    df = spark.createDataFrame([("f.gz", 0, line("20230101", "+0082", "1"))] * 3, LINE_SCHEMA)
    assert archive.archive_ingest(df).count() == 1


def test_valid_keeps_minus_9999_and_drops_bad_codes(spark):
    texts = [line("20230101", "-9999", "1"), line("20230101", "+9999", "1"), line("20230101", "+0010", "2")]
    got = [r["temperature"] for r in archive.valid_observations(_lines(spark, texts)).collect()]
    assert got == [-9999]


def test_observation_time_is_utc_whatever_the_session_zone(spark):
    df = _lines(spark, [line("20230101", "+0010", "1", hhmm="2330"), line("20230101", "+0010", "1", hhmm="2460")])
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r["secs"] for r in archive.parse_lines(df).selectExpr("unix_seconds(obs_time) AS secs")
               .orderBy("line_no").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [int(dt.datetime(2023, 1, 1, 23, 30, tzinfo=dt.timezone.utc).timestamp()), None]


def test_observation_messages(spark):
    # Message values invented for the test, including broken and unusual JSON.
    values = [
        '{"stationID":"1","year":"2023","month":"01","day":"02","temperature":82,"qualityRecord":"1"}',
        '{"qualityRecord": "1", "temperature": 5, "day": "02", "month": "01", "year": "2023", "stationID": "1", "x": 1}',
        '{"stationID":"1","year":"2023","month":"02","day":"30","temperature":82,"qualityRecord":"1"}',
        '{"stationID":"1","year":"2023","month":"01","day":"02","temperature":12.5,"qualityRecord":"1"}',
        '{"stationID":"1","year":"2023","month":"01","day":"02","temperature":null,"qualityRecord":null}',
        '{"stationID":"1","year":"2023","mon',
        '{}',
    ]
    rows = [(i, 0, "2023", v, None) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "seq long, topic_partition int, msg_key string, msg_value string, published_at timestamp")
    subscribed = {r["seq"]: r for r in msg.observation_subscribe(df).collect()}
    assert sorted(subscribed) == [0, 1, 2, 3, 4, 6]
    assert subscribed[3]["temperature"] is None and subscribed[6]["year"] is None
    assert sorted(r["seq"] for r in msg.with_temperature(df).collect()) == [0, 1, 2]
    assert sorted(r["seq"] for r in msg.valid(df, require_date=True).collect()) == [0, 1]


def test_only_one_double_quoted_object_is_a_message(spark):
    """Deliberately broken message texts, invented for the test."""
    from isotherm.functions import messages as M
    texts = ['{"a": "}x"}', "{}", ' {"a":1} ', '{"a":1} trailing', '{"a":1}{"a":2}', "{'a':1}", '{"a":1},{"a":2}', '{"a":{"b":1},"c":2}', "[1]", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, v string")
    for check in (M.is_json_object(F.col("v")), M.decoded_is_object(M.decode_observation(F.col("v")), F.col("v"))):
        assert [r.i for r in df.where(check).orderBy("i").collect()] == [0, 1, 2, 7]


def test_a_temperature_field_ends_with_its_digits(spark):
    from isotherm.functions import archive as A
    df = spark.createDataFrame([("x" * 87 + "+082\r1",), ("x" * 87 + "+00821",), (None,)], "line string")
    assert [r[0] for r in df.select(A.malformed_reason(F.col("line"))).collect()] == ["bad_temperature", None, "short"]


def test_the_median_of_very_large_integers(spark):
    from isotherm.operators.quantiles import rank_quantiles
    df = spark.createDataFrame([("a", 2_000_000_000), ("a", 2_000_000_002)], "k string, v int")
    assert rank_quantiles(df, ["k"], "v").first()["median"] == 2_000_000_001.0
