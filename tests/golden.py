"""A small hand-made observation set with known answers (all values invented for the tests).

Rows are (seq, date, temperature text, quality, purpose), all from one station, in arrival
order. The set covers a negative value, the hot threshold exactly, a window crossing New Year,
a duplicate reading, a missing value with an accepted code, a bad quality code that would
otherwise be the maximum, late readings, and an invalid trailing row.
"""

import json
from datetime import datetime, timedelta

STATION = "01001099999"

ROWS = [
    (1, "20221230", "-0050", "1"),
    (2, "20221231", "+0082", "5"),
    (3, "20230101", "+0010", "1"),
    (4, "20230101", "+0010", "1"),
    (5, "20230102", "+0081", "0"),
    (6, "20230103", "+9999", "9"),
    (7, "20230103", "+0300", "2"),
    (8, "20230104", "+0090", "4"),
    (9, "20230104", "+0100", "9"),
    (10, "20230107", "-0020", "1"),
    (11, "20230105", "+0200", "1"),
    (12, "20230101", "+0150", "1"),
    (13, "20230109", "+0250", "1"),
    (14, "20230120", "+9999", "9"),
]


def line(date: str, temp: str, quality: str, hhmm: str = "0000", tail: str = "") -> str:
    """Render a fixed-width observation line: 4 + 11 + 8 + 4 + 60 filler + 5 + 1 characters."""
    return "0000" + STATION + date + hhmm + "0" * 60 + temp + quality + tail


def message_rows():
    """(seq, topic_partition, msg_key, msg_value, published_at) for the observation topic."""
    base = datetime(2023, 2, 1)
    out = []
    for seq, date, temp, quality in ROWS:
        value = json.dumps({"stationID": STATION, "year": date[:4], "month": date[4:6], "day": date[6:],
                            "temperature": int(temp), "qualityRecord": quality})
        out.append((seq, 0, date[:4], value, base + timedelta(seconds=seq)))
    return out


def line_rows():
    """(file, line_no, line) for the archive."""
    return [(f"delivery-000/{date[:4]}/010010-99999-{date[:4]}.gz", seq, line(date, temp, quality))
            for seq, date, temp, quality in ROWS]


MESSAGE_SCHEMA = "seq long, topic_partition int, msg_key string, msg_value string, published_at timestamp"
LINE_SCHEMA = "file string, line_no long, line string"
