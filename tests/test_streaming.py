"""Streaming forms: final state equals the batch answer; restarts neither lose nor repeat."""

import os
import tempfile

import pytest

from isotherm.operators import archive, report
from isotherm.operators import messages as msg
from isotherm.streaming import ingest, partials, standing
from isotherm.streaming.sources import topic_folder_stream
from tests import golden

NOW = {"availableNow": True}


@pytest.fixture()
def work_dir():
    return tempfile.mkdtemp(prefix="isotherm-stream-")


def _write_topic(spark, rows, path, schema=golden.MESSAGE_SCHEMA):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def _results(spark, job_dir):
    return {name: {tuple(r)[0]: tuple(r)[1:] for r in df.collect()}
            for name, df in standing.standing_results(spark, job_dir).items()}


def _run(spark, topic, job_dir):
    queries = standing.start_standing_job(spark, standing.observation_topic_stream(spark, topic), job_dir, trigger=NOW)
    for q in queries.values():
        q.awaitTermination()


def test_standing_job_matches_batch_and_survives_restart(spark, work_dir):
    topic, job = os.path.join(work_dir, "topic"), os.path.join(work_dir, "job")
    rows = golden.message_rows()
    _write_topic(spark, rows[:7], topic)
    _run(spark, topic, job)
    first = _results(spark, job)
    assert first["temperatures-aggregated"]["2023"] == (10400,)
    _write_topic(spark, rows[7:], topic)
    _run(spark, topic, job)
    res = _results(spark, job)
    assert res["temperatures-aggregated"] == {"2022": (32,), "2023": (21169,)}
    assert res["temperatures-max"] == {"2022": (82,), "2023": (250,)}
    assert res["days-over-thirty"]["1"][0] == 5
    assert res["summary-statistics"]["2023"][-1] == (
        "Median: 95.0, 25th Percentile: 10, 50th Percentile: 90, 75th Percentile: 150")
    assert res["max-average-temp-over-5-days"]["2022"] == (82.0,)
    published = spark.read.parquet(os.path.join(job, "topics", "temperatures-aggregated"))
    assert published.where("msg_key = '2023'").count() >= 2
    lines = {(r["result"], r["key"]): r["line"] for r in standing.latest_report_lines(spark, job).collect()}
    assert lines[("temperatures-aggregated", "2023")] == "Temperatures aggregated: 21169"
    assert lines[("days-over-thirty", "1")] == "Days where Temp is >30: 5"
    assert lines[("max-average-temp-over-5-days", "2022")] == "Max-Average-over-5-days 82.0"


def test_copies_of_a_message_count_once(spark, work_dir):
    topic, job = os.path.join(work_dir, "topic"), os.path.join(work_dir, "job")
    rows = golden.message_rows()
    _write_topic(spark, rows + rows[:3], topic)
    _run(spark, topic, job)
    assert _results(spark, job)["temperatures-aggregated"] == {"2022": (32,), "2023": (21169,)}


def test_windows_closed_one_message_at_a_time_follow_arrival_order(spark, work_dir):
    topic, table = os.path.join(work_dir, "topic"), os.path.join(work_dir, "windows")
    checkpoint = os.path.join(work_dir, "ckpt")
    for row in golden.message_rows():
        _write_topic(spark, [row], topic)
        stream = standing.observation_topic_stream(spark, topic)
        obs = msg.decode(stream, dedupe=False).withColumn("year", stream["msg_key"])
        standing.start_closed_windows(obs, table, checkpoint, trigger=NOW).awaitTermination()
    peaks = standing.peak_of_closed_windows(spark.read.schema(standing.WINDOW_TABLE_SCHEMA).parquet(table))
    assert {r["year"]: r["max_avg_temperature"] for r in peaks.collect()} == {"2022": 82.0, "2023": 92.5}


def test_daily_means_stream_equals_batch(spark, work_dir):
    topic = os.path.join(work_dir, "topic")
    rows = golden.message_rows()
    _write_topic(spark, rows[:5], topic)
    _write_topic(spark, rows[5:], topic)
    obs = standing.decoded_stream(standing.observation_topic_stream(spark, topic, max_files_per_trigger=1))
    out = os.path.join(work_dir, "daily")
    partials.start_daily_means(obs, out, os.path.join(work_dir, "ckpt"), trigger=NOW).awaitTermination()
    got = sorted(tuple(r) for r in partials.daily_means_table(spark, out).collect())
    batch = report.daily_means(msg.valid(spark.createDataFrame(rows, golden.MESSAGE_SCHEMA), require_date=True))
    assert got == sorted(tuple(r) for r in batch.collect())


def test_observation_publish_restart_does_not_republish(spark, work_dir):
    lines_path = os.path.join(work_dir, "lines")
    _write_topic(spark, golden.line_rows() + [("x.gz", 0, "short line")], lines_path, golden.LINE_SCHEMA)
    from isotherm.streaming.sources import RAW_LINE_SCHEMA
    topic, quarantine, ckpt = (os.path.join(work_dir, n) for n in ("obs", "quarantine", "ckpt"))
    for _ in range(2):
        stream = topic_folder_stream(spark, lines_path, RAW_LINE_SCHEMA)
        ingest.start_observation_publish(stream, topic, quarantine, ckpt, trigger=NOW).awaitTermination()
    assert spark.read.parquet(topic).count() == 14
    assert [r["reason"] for r in spark.read.parquet(quarantine).collect()] == ["short"]


def test_resume_ingest_second_run_sends_nothing(spark, work_dir):
    lines = spark.createDataFrame(golden.line_rows(), golden.LINE_SCHEMA)
    progress = spark.createDataFrame([("delivery-000/2023/010010-99999-2023.gz", 10, None)],
                                     "file string, lines_done long, updated_at timestamp")
    topic, root = os.path.join(work_dir, "raw"), os.path.join(work_dir, "progress")
    sent = ingest.resume_ingest(spark, lines, topic, root, initial_progress=progress)
    assert sorted(r["line_no"] for r in sent.collect()) == [1, 2, 10, 11, 12, 13, 14]
    again = ingest.resume_ingest(spark, lines, topic, root, initial_progress=progress)
    assert again.count() == 0
    version, stored = ingest.latest_progress(spark, root)
    assert version == 1 and archive.resume_lines(lines, stored).count() == 0


def test_resume_ingest_retry_replaces_its_own_output(spark, work_dir):
    lines = spark.createDataFrame(golden.line_rows(), golden.LINE_SCHEMA)
    topic = os.path.join(work_dir, "raw")
    # Two runs that start from the same progress version, as a retry after a failure before
    # the new version became visible: the second replaces the first one's output.
    ingest.resume_ingest(spark, lines, topic, os.path.join(work_dir, "progress-a"))
    ingest.resume_ingest(spark, lines, topic, os.path.join(work_dir, "progress-b"))
    assert spark.read.parquet(topic).count() == 14


def test_subscribe_resumes_after_last_message(spark, work_dir):
    topic = os.path.join(work_dir, "topic")
    rows = golden.message_rows() + [(99, 0, "2023", '{"stationID":"1","year":"2023","mon', None)]
    table, quarantine, ckpt = (os.path.join(work_dir, n) for n in ("typed", "quarantine", "ckpt"))
    _write_topic(spark, rows[:8], topic)
    for batch in (None, rows[8:]):
        if batch:
            _write_topic(spark, batch, topic)
        stream = standing.observation_topic_stream(spark, topic)
        ingest.start_observation_subscribe(stream, table, quarantine, ckpt, trigger=NOW).awaitTermination()
    assert sorted(r["seq"] for r in spark.read.parquet(table).collect()) == list(range(1, 15))
    assert [r["seq"] for r in spark.read.parquet(quarantine).collect()] == [99]


def test_ingest_rerun_adds_no_rows(spark, work_dir):
    lines = spark.createDataFrame(golden.line_rows() + [("x.gz", 0, "short")], golden.LINE_SCHEMA)
    table, quarantine = os.path.join(work_dir, "obs"), os.path.join(work_dir, "bad")
    for _ in range(2):
        archive.write_ingest(lines, table, quarantine)
    assert spark.read.parquet(table).count() == 14
    assert spark.read.parquet(quarantine).count() == 1
    assert {r["year"] for r in spark.read.parquet(table).select("year").distinct().collect()} == {2022, 2023}


def test_landed_table_feeds_the_station_operators(spark, work_dir):
    from isotherm.operators import climate
    lines = spark.createDataFrame(golden.line_rows() * 2, golden.LINE_SCHEMA)
    table = os.path.join(work_dir, "obs")
    archive.write_ingest(lines, table, os.path.join(work_dir, "bad"))
    landed = spark.read.parquet(table)
    from_table = climate.station_daily_extremes(archive.valid_from_landed(landed, require_date=True))
    direct = climate.station_daily_extremes(archive.valid(lines, require_date=True,
                                                          columns=["station_id", "obs_date", "temperature"]))
    assert sorted(tuple(r) for r in from_table.collect()) == sorted(tuple(r) for r in direct.collect())


def test_late_pairs_stream_matches_the_per_message_rule(spark, work_dir):
    from isotherm.operators import windows
    from isotherm.streaming import late
    topic = os.path.join(work_dir, "topic")
    late_path, clock, ckpt = (os.path.join(work_dir, n) for n in ("late", "clock", "ckpt"))
    for row in golden.message_rows():
        _write_topic(spark, [row], topic)
        stream = standing.observation_topic_stream(spark, topic)
        obs = msg.decode(stream, dedupe=False).withColumn("year", stream["msg_key"])
        late.start_late_window_drops(obs, late_path, clock, ckpt, trigger=NOW).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(late_path).select(
        "seq", "year", "obs_date", "window_start", "stream_date").collect())
    batch = windows.late_window_drops(msg.valid(spark.createDataFrame(golden.message_rows(), golden.MESSAGE_SCHEMA),
                                                require_date=True))
    assert got == sorted(tuple(r) for r in batch.collect())
    assert len(got) == 7


def test_window_stream_in_one_batch_equals_order_free_batch(spark, sf0001, work_dir):
    from isotherm.operators import windows
    from isotherm.sources.tables import table_path
    topic = os.path.join(work_dir, "topic")
    spark.read.parquet(table_path(sf0001, "observation_messages")).write.parquet(topic)
    landed = os.path.join(work_dir, "landed")
    standing.land_observations(standing.observation_topic_stream(spark, topic), landed,
                               os.path.join(work_dir, "c1"), trigger=NOW).awaitTermination()
    table = os.path.join(work_dir, "windows")
    standing.start_closed_windows(standing.landed_stream(spark, landed), table, os.path.join(work_dir, "c2"),
                                  trigger=NOW).awaitTermination()
    got = standing.peak_of_closed_windows(spark.read.schema(standing.WINDOW_TABLE_SCHEMA).parquet(table))
    batch = windows.peak_five_day_average(msg.valid(spark.read.parquet(topic), require_date=True))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, batch.collect()))
    assert got.count() > 0


def test_update_log_compaction_keeps_latest_values(spark, work_dir):
    from isotherm.streaming.sinks import UpdateLog
    log = UpdateLog(os.path.join(work_dir, "log"), ["year"])
    for batch_id, rows in enumerate([[("2022", 1), ("2023", 5)], [("2023", 7)], [("2024", 2)]]):
        log.write_batch(spark.createDataFrame(rows, "year string, total long"), batch_id)
    assert log.compact(spark) == 2
    log.write_batch(spark.createDataFrame([("2022", 9)], "year string, total long"), 3)
    assert sorted(map(tuple, log.latest(spark).collect())) == [("2022", 9), ("2023", 7), ("2024", 2)]
    assert log.compact(spark) == 3
    assert sorted(map(tuple, log.latest(spark).collect())) == [("2022", 9), ("2023", 7), ("2024", 2)]


def test_standing_job_runs_continuously(spark, work_dir):
    topic, job = os.path.join(work_dir, "topic"), os.path.join(work_dir, "job")
    _write_topic(spark, golden.message_rows(), topic)
    queries = standing.start_standing_job(spark, standing.observation_topic_stream(spark, topic), job)
    try:
        for name in ("landing", "closed-windows"):
            queries[name].processAllAvailable()
        for q in queries.values():
            q.processAllAvailable()
    finally:
        for q in queries.values():
            q.stop()
    assert _results(spark, job)["temperatures-aggregated"] == {"2022": (32,), "2023": (21169,)}


def test_replaying_a_batch_replaces_its_updates(spark, work_dir):
    from isotherm.streaming.sinks import UpdateLog
    log = UpdateLog(os.path.join(work_dir, "log"), ["year"])
    batch = spark.createDataFrame([("2023", 5)], "year string, total long")
    for _ in range(3):
        log.write_batch(batch, 0)
    assert log.all_updates(spark).count() == 1


def test_a_message_landing_last_and_equal_numbers_in_two_partitions_all_count(spark, work_dir):
    """Readings invented for the test."""
    import datetime as dt
    value = '{"stationID":"1","year":"2023","month":"01","day":"05","temperature":%d,"qualityRecord":"1"}'
    noon = dt.datetime(2023, 1, 6, 12)
    topic, job = os.path.join(work_dir, "topic"), os.path.join(work_dir, "job")
    for rows in ([(1, 0, "2023", value % 1, noon), (2, 0, "2023", value % 10, noon)],
                 [(3, 0, "2023", value % 100, noon - dt.timedelta(hours=1)), (1, 1, "2023", value % 1000, noon)],
                 [(3, 0, "2023", value % 100, noon - dt.timedelta(hours=1))]):
        _write_topic(spark, rows, topic)
        _run(spark, topic, job)
    assert _results(spark, job)["temperatures-aggregated"] == {"2023": (1111,)}


def test_a_published_raw_line_topic_can_be_consumed(spark, work_dir):
    from isotherm.streaming.sources import RAW_LINE_TOPIC_SCHEMA
    raw, topic, bad, ckpt = (os.path.join(work_dir, n) for n in ("raw", "obs", "bad", "ckpt"))
    lines = spark.createDataFrame([golden.line_rows()[0], ("x.gz", 0, "short"), ("x.gz", 1, None)], golden.LINE_SCHEMA)
    ingest.publish_raw_lines(lines, raw)
    stream = topic_folder_stream(spark, raw, RAW_LINE_TOPIC_SCHEMA)
    ingest.start_observation_publish(stream, topic, bad, ckpt, trigger=NOW).awaitTermination()
    sent = spark.read.parquet(topic).collect()
    assert len(sent) == 1 and sent[0]["msg_key"] in sent[0]["msg_value"]
    assert [r["reason"] for r in spark.read.parquet(bad).collect()] == ["short", "short"]


def test_ingesting_a_second_file_of_the_same_year_keeps_the_first(spark, work_dir):
    table, quarantine = os.path.join(work_dir, "obs"), os.path.join(work_dir, "bad")
    rows = golden.line_rows()
    for name in ("a.gz", "b.gz", "a.gz"):
        lines = spark.createDataFrame([(name, i, line) for i, (_, _, line) in enumerate(rows)] + [(name, 99, "short")], golden.LINE_SCHEMA)
        archive.write_ingest(lines, table, quarantine)
    assert spark.read.parquet(table).count() == 2 * len(rows)
    assert sorted(r["file"] for r in spark.read.parquet(quarantine).collect()) == ["a.gz", "b.gz"]


def test_result_updates_go_to_the_named_broker_topics(spark, work_dir, monkeypatch):
    sent = []
    monkeypatch.setattr("isotherm.streaming.standing.publish_batch_to_kafka",
                        lambda batch, servers, topic, key, values: sent.append((servers, topic, key)))
    topic = os.path.join(work_dir, "topic")
    _write_topic(spark, golden.message_rows(), topic)
    messages = standing.observation_topic_stream(spark, topic)
    for query in standing.start_standing_job(spark, messages, os.path.join(work_dir, "job"), {"availableNow": True}, publish=False,
                                             late_output=False, kafka_servers="broker:9092").values():
        query.awaitTermination()
    assert {topic for _, topic, _ in sent} == set(standing.STANDING_RESULTS)
    assert {servers for servers, _, _ in sent} == {"broker:9092"}
