"""Standing results kept per topic range, and the replay of an archive: any batches, order and restarts give one answer."""

import os
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from isotherm.operators import archive
from isotherm.plans.stream_jobs import _batch_results
from isotherm.streaming import ingest, ranges, replay, sinks
from isotherm.streaming.sources import OBSERVATION_TOPIC_SCHEMA, topic_folder_stream

NOW = {"availableNow": True}


def rows_of(df):
    return sorted(map(str, df.collect()))


def counting_reads(df):
    """``df`` and an accumulator of the rows that jobs read of it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count, df.schema), rows_read


@pytest.fixture(scope="module")
def messages(spark):
    """Invented observation messages of three weeks: late ones, copies, invalid readings, broken values."""
    rng, rows = random.Random(8), []
    for seq in range(160):
        day = min(max(1 + seq // 8 - (rng.randint(1, 15) if rng.random() < 0.3 else 0), 1), 31)
        year, temperature = rng.choice(["2020", "2021"]), rng.choice([9999, rng.randint(-50, 200)])
        value = f'{{"stationID":"s","year":"{year}","month":"01","day":"{day:02}","temperature":{temperature},"qualityRecord":"{rng.choice("1119A")}"}}'
        rows.append((seq, 0, year, value if rng.random() < 0.95 else value[:20], None))
    rows += rng.sample(rows, 10)
    return spark.createDataFrame(rows, OBSERVATION_TOPIC_SCHEMA).withColumn("published_at", F.timestamp_seconds("seq")).cache()


@pytest.mark.parametrize("batches,width,seed", [(1, 1 << 20, 1), (4, 30, 2), (7, 50, 3)])
def test_landing_in_any_order_gives_the_batch_results(spark, messages, tmp_path, batches, width, seed):
    expected = rows_of(_batch_results(messages))
    for number in range(batches):  # a random share of the topic each, so that most messages land out of order
        part = messages.where(F.pmod(F.xxhash64("seq", F.lit(seed)), F.lit(batches)) == number)
        ranges.take_batch(part, number, str(tmp_path), width)
        if number == 1:
            ranges.take_batch(part, number, str(tmp_path), width)  # as after a failure
    assert rows_of(ranges.current_results(spark, str(tmp_path))) == expected
    assert ranges.differing_results(ranges.current_results(spark, str(tmp_path)), _batch_results(messages)).isEmpty()


def test_copies_in_later_batches_change_and_publish_nothing(spark, messages, tmp_path):
    for number in range(2):
        ranges.take_batch(messages, number, str(tmp_path), 40)
    assert rows_of(ranges.current_results(spark, str(tmp_path))) == rows_of(_batch_results(messages))
    for topic in ranges.RESULT_VALUES:
        published = spark.read.parquet(f"{tmp_path}/topics/{topic}")
        assert not published.where("batch_id = 0").isEmpty() and published.where("batch_id = 1").isEmpty()


def test_a_stopped_stream_goes_on_from_its_checkpoint(spark, messages, tmp_path):
    topic, work = f"{tmp_path}/topic", f"{tmp_path}/work"
    for part in ("seq > 90", "seq <= 90"):
        messages.where(part).repartition(2).write.mode("append").parquet(topic)
        stream = topic_folder_stream(spark, topic, OBSERVATION_TOPIC_SCHEMA, max_files_per_trigger=1)
        ranges.start_standing_results(stream, work, 25, NOW).awaitTermination()
    assert rows_of(ranges.current_results(spark, work)) == rows_of(_batch_results(messages))


def test_a_batch_without_readings_leaves_the_results(spark, messages, tmp_path):
    ranges.take_batch(messages.where("false"), 0, str(tmp_path))
    assert ranges.current_results(spark, str(tmp_path)).isEmpty()
    ranges.take_batch(messages, 1, str(tmp_path))
    ranges.take_batch(messages.where("false"), 2, str(tmp_path))
    assert rows_of(ranges.current_results(spark, str(tmp_path))) == rows_of(_batch_results(messages))


def test_unnumbered_messages_are_read_once_and_none_is_late(spark, messages, tmp_path):
    unnumbered = messages.distinct().select("msg_key", "msg_value")
    odd = spark.createDataFrame([(None, '{"temperature":5,"qualityRecord":"1"}'), ("2020", None), ("2020", ""), ("2020", "{}")], unnumbered.schema)
    unnumbered = unnumbered.unionByName(odd).unionByName(odd).cache()
    counted, rows_read = counting_reads(unnumbered)
    ranges.take_batch(counted, 0, f"{tmp_path}/one")
    assert rows_read.value == unnumbered.count()

    # Numbered by day, no message is late, so the results are the same.
    by_day = Window.orderBy(F.get_json_object("msg_value", "$.year"), F.get_json_object("msg_value", "$.day"))
    numbered = unnumbered.withColumn("seq", F.row_number().over(by_day).cast("long")).withColumn("published_at", F.timestamp_seconds("seq"))
    ranges.take_batch(numbered, 0, f"{tmp_path}/numbered")
    expected = rows_of(ranges.current_results(spark, f"{tmp_path}/numbered"))
    assert rows_of(ranges.current_results(spark, f"{tmp_path}/one")) == expected
    for number in (0, 1, 1, 2):  # the second batch twice, as after a failure
        ranges.take_batch(unnumbered.where(F.pmod(F.hash("msg_value"), F.lit(3)) == number), number, f"{tmp_path}/three")
    assert rows_of(ranges.current_results(spark, f"{tmp_path}/three")) == expected


def test_what_is_written_once_stays(spark, tmp_path):
    for n in (1, 2):
        sinks.write_once(spark.range(n), f"{tmp_path}/table/part=0")
    assert spark.read.parquet(f"{tmp_path}/table").count() == 1


@pytest.fixture(scope="module")
def lines(spark, sf0001):
    return spark.read.parquet(os.path.join(sf0001, "archive_lines.parquet")).limit(1500).cache()


def test_a_replay_in_parts_equals_one_replay(spark, lines, tmp_path, monkeypatch):
    whole = rows_of(replay.replay_archive(spark, lines, f"{tmp_path}/whole"))
    work, half = f"{tmp_path}/parts", lines.where(F.pmod(F.xxhash64("file"), F.lit(2)) == 0)
    with monkeypatch.context() as broken:  # the first run stops between the two topics
        broken.setattr(ingest, "start_observation_publish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            replay.replay_archive(spark, half, work)
    with monkeypatch.context() as broken:  # the next one before the results
        broken.setattr(ranges, "start_standing_results", lambda *_, **__: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            replay.replay_archive(spark, half, work)
    part = rows_of(replay.replay_archive(spark, half, work))
    assert part != whole and rows_of(replay.replay_archive(spark, half, work)) == part
    assert rows_of(replay.replay_archive(spark, lines, work)) == whole


def test_progress_reads_the_lines_once_and_keeps_other_files(spark):
    lines = spark.createDataFrame([("a", 0), ("a", 4), ("a", 4), ("b", 1), (None, 2)], "file string, line_no long")
    stored = [("a", 9), ("a", 9), ("c", 3), ("c", 3), (None, 7)]  # files that come twice, and none
    progress = spark.createDataFrame(stored, "file string, lines_done long").withColumn("updated_at", F.timestamp_seconds(F.lit(1)))
    counted, rows_read = counting_reads(lines)
    found = archive.updated_progress(counted, progress, F.timestamp_seconds(F.lit(2))).select("file", "lines_done", F.unix_timestamp("updated_at"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [("a", 5, 2), ("b", 2, 2), (None, 3, 2), ("c", 3, 1), ("c", 3, 1), (None, 7, 1)], key=str)
    assert rows_read.value == 5


def test_a_file_that_shrank_is_read_on_from_its_new_end(spark, tmp_path):
    topic, progress = f"{tmp_path}/topic", f"{tmp_path}/progress"
    sent = []
    for n in (9, 5, 8, 8):
        lines = spark.createDataFrame([("f", i, f"line {i}") for i in range(n)], "file string, line_no long, line string")
        sent.append(sorted(r.line_no for r in ingest.resume_ingest(spark, lines, topic, progress).collect()))
    assert sent == [list(range(9)), [], [5, 6, 7], []]


def test_lines_that_arrive_while_sending_wait_for_the_next_run(spark, tmp_path, monkeypatch):
    topic, progress = f"{tmp_path}/topic", f"{tmp_path}/progress"
    make = lambda n: spark.createDataFrame([("f", i, "x") for i in range(n)], "file string, line_no long, line string")
    real, calls = sinks.write_once, []

    def stop_second(rows, path):
        calls.append(path)
        if len(calls) == 2:
            raise OSError("stopped")
        real(rows, path)

    monkeypatch.setattr(ingest, "write_once", stop_second)
    with pytest.raises(OSError):
        ingest.resume_ingest(spark, make(3), topic, progress)
    assert ingest.resume_ingest(spark, make(5), topic, progress).count() == 3
    assert ingest.resume_ingest(spark, make(5), topic, progress).count() == 2
