"""Deliveries of one archive: differences, summary and the merged table, worked out by hand."""

from isotherm.operators import deliveries
from tests import golden

FIRST = [("d1/a.gz", 1, golden.line("20200101", "+0010", "1")), ("d1/a.gz", 2, golden.line("20200102", "+0020", "1")),
         ("d1/a.gz", 3, "short")]
SECOND = [("d2/a.gz", 1, golden.line("20200101", "+0012", "1"))]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_differences_and_summary(spark):
    lines = spark.createDataFrame(FIRST + SECOND + SECOND, golden.LINE_SCHEMA)
    assert _rows(deliveries.delivery_diff(lines)) == [
        ("a.gz", golden.STATION, "202001010000", ["d1", "d2"], [10, 12], ["1", "1"], 0, 2),
        ("a.gz", golden.STATION, "202001020000", ["d1"], [20], ["1"], 1, 0)]
    assert _rows(deliveries.delivery_summary(lines)) == [("d1", 2, 0, 1), ("d2", 2, 1, 1)]


def test_deliveries_merge_in_any_order_and_only_once(spark, tmp_path):
    reports, quarantine = str(tmp_path / "reports"), str(tmp_path / "quarantine")
    for delivery in (SECOND, FIRST, FIRST):
        current = deliveries.merge_delivery(spark.createDataFrame(delivery, golden.LINE_SCHEMA), reports, quarantine)
    assert _rows(current) == [(golden.STATION, "202001010000", 12, "1", "d2/a.gz", 1, 1),
                              (golden.STATION, "202001020000", 20, "1", "d1/a.gz", 2, 0)]
    assert spark.read.parquet(quarantine).count() == 1


def test_reconciliation_counts_copies_once_in_tasks_of_bounded_size(spark, monkeypatch, capsys):
    monkeypatch.setattr(deliveries, "ROWS_PER_TASK", 2)
    lines = spark.createDataFrame(FIRST + FIRST + SECOND, golden.LINE_SCHEMA)
    value = '{"stationID": "%s", "year": "2020", "month": "01", "day": "%s", "temperature": %d, "qualityRecord": "1"}'
    sent = [(1, value % (golden.STATION, "01", 10)), (1, value % (golden.STATION, "01", 10)), (2, value % (golden.STATION, "01", 10)), (3, "no object")]
    topic = spark.createDataFrame(sent, "seq long, msg_value string").selectExpr("seq", "'2020' AS msg_key", "msg_value", "timestamp_seconds(0) AS published_at")
    found = deliveries.topic_reconciliation(lines, topic)
    assert _rows(found) == [(golden.STATION, "2020", 3, 2, 1, 2, 1)]
    found.explain()
    assert ", 6), REPARTITION_BY_NUM" in capsys.readouterr().out  # 11 rows
