"""Reading gzip archive folders into numbered lines, then through the parser."""

import gzip
import os
import tempfile

from isotherm.operators import archive
from isotherm.sources.archives import archive_scan
from tests.golden import line


def test_archive_scan_numbers_lines_per_file(spark):
    root = tempfile.mkdtemp(prefix="isotherm-archive-")
    # Archive contents invented for the test: a CR-terminated line, a short line, no final newline.
    files = {
        "delivery-000/2023/010010-99999-2023.gz": line("20230101", "+0010", "1") + "\r\n" + "short\n"
                                                 + line("20230102", "-0020", "5") + "\n",
        "delivery-001/2023/010010-99999-2023.gz": line("20230103", "+0030", "1"),
    }
    for rel, text in files.items():
        full = os.path.join(root, rel)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with gzip.open(full, "wt", newline="") as fh:
            fh.write(text)
    rows = sorted(tuple(r) for r in archive_scan(spark, root).collect())
    assert [(f, n) for f, n, _ in rows] == [
        ("delivery-000/2023/010010-99999-2023.gz", 0), ("delivery-000/2023/010010-99999-2023.gz", 1),
        ("delivery-000/2023/010010-99999-2023.gz", 2), ("delivery-001/2023/010010-99999-2023.gz", 0)]
    assert rows[0][2].endswith("\r") and rows[1][2] == "short"
    typed = archive.archive_ingest(archive_scan(spark, root))
    assert sorted(r["temperature"] for r in typed.collect()) == [-20, 10, 30]


def test_archive_stream_feeds_the_observation_publisher(spark):
    from isotherm.sources.archives import archive_stream
    from isotherm.streaming import ingest
    root = tempfile.mkdtemp(prefix="isotherm-archive-stream-")
    work = tempfile.mkdtemp(prefix="isotherm-archive-out-")
    # Archive contents invented for the test.
    for n, (date, temp) in enumerate([("20230101", "+0010"), ("20230102", "+0020")]):
        full = os.path.join(root, f"delivery-00{n}", "2023", "010010-99999-2023.gz")
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with gzip.open(full, "wt", newline="") as fh:
            fh.write(line(date, temp, "1") + "\nshort\n")
    stream = archive_stream(spark, root)
    topic, bad = os.path.join(work, "obs"), os.path.join(work, "bad")
    ingest.start_observation_publish(stream, topic, bad, os.path.join(work, "ckpt"),
                                     trigger={"availableNow": True}).awaitTermination()
    assert sorted(r["msg_key"] for r in spark.read.parquet(topic).collect()) == ["2023", "2023"]
    assert spark.read.parquet(bad).count() == 2


def test_empty_files_and_missing_final_newline(spark):
    root = tempfile.mkdtemp(prefix="isotherm-archive-edge-")
    # Archive contents invented for the test: an empty file, and one with blank lines inside.
    contents = {"a/empty.gz": "", "a/blank.gz": "x\n\ny"}
    for rel, text in contents.items():
        full = os.path.join(root, rel)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with gzip.open(full, "wt", newline="") as fh:
            fh.write(text)
    rows = sorted(tuple(r) for r in archive_scan(spark, root).collect())
    assert rows == [("a/blank.gz", 0, "x"), ("a/blank.gz", 1, ""), ("a/blank.gz", 2, "y")]
