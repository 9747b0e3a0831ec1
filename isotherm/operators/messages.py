"""Observation topic -> typed rows, and the message subsets the standing queries consume.

Rows with equal ``seq`` are copies of one message (landed twice) and count once; a
redelivery under a new ``seq`` is a separate message. ``year`` of an aggregate is the
message key, as published; the JSON year is kept as ``json_year``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.functions import messages as M


def one_per_seq(messages: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per seq. Copies are identical rows, so ``distinct`` over the narrowed columns is
    exact and runs as a hash aggregate (see ``operators.archive.one_per_line``)."""
    rows = messages if columns is None else messages.select(*dict.fromkeys(["seq", *columns]))
    return rows.distinct()


def decode(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Every message with its decoded fields and an ``is_object`` flag.

    Copies share every column, so the JSON is decoded before de-duplication: the shuffle on
    ``seq`` then carries only the (pruned) decoded columns, not the message text.
    """
    # The decode runs inside a one-element generator, so each message is parsed exactly once
    # however many fields and filters read it.
    parsed = messages.select("seq", "msg_key", "published_at", "msg_value",
                             F.explode_outer(F.array(M.decode_observation(F.col("msg_value")))).alias("_j"))
    j = F.col("_j")
    rows = parsed.select(
        "seq", "msg_key", "published_at", M.decoded_is_object(j, F.col("msg_value")).alias("is_object"),
        j["stationID"].alias("station_id"), j["year"].alias("json_year"),
        j["month"].alias("month"), j["day"].alias("day"),
        j["temperature"].alias("temperature"), j["qualityRecord"].alias("quality"),
    ).withColumn("obs_date", M.calendar_date(F.col("json_year"), F.col("month"), F.col("day")))
    return one_per_seq(rows) if dedupe else rows


def observation_subscribe(messages: DataFrame) -> DataFrame:
    """Typed rows of every message whose value is a JSON object; other values quarantined."""
    rows = decode(messages, dedupe=False).where("is_object").select(
        "seq", "msg_key", "station_id", F.col("json_year").alias("year"), "month", "day", "temperature", "quality")
    return one_per_seq(rows)


def quarantined_messages(messages: DataFrame) -> DataFrame:
    """Messages whose value is not a JSON object."""
    return one_per_seq(messages.where(~M.is_json_object(F.col("msg_value")))
                       .select("seq", "msg_key", "msg_value", "published_at"))


def with_temperature(messages: DataFrame, dedupe: bool = True, columns: list[str] | None = None) -> DataFrame:
    """Messages that are JSON objects with an integer temperature; ``year`` = message key.

    Filters run before the de-duplication shuffle (copies are identical, so this is exact).
    """
    rows = (decode(messages, dedupe=False).where(F.col("is_object") & F.col("temperature").isNotNull())
            .withColumn("year", F.col("msg_key")))
    return one_per_seq(rows, columns) if dedupe else rows


def valid_rows(with_temp: DataFrame) -> DataFrame:
    """Rows of a ``with_temperature`` table that are valid readings."""
    return with_temp.where(M.is_valid_message(F.col("temperature"), F.col("quality")))


def valid(messages: DataFrame, require_date: bool = False, dedupe: bool = True,
          columns: list[str] | None = None) -> DataFrame:
    """Valid readings: integer temperature, not 9999, exactly accepted quality code.

    ``require_date`` also drops messages whose year/month/day is not a real calendar date;
    ``columns`` narrows the rows (seq is always kept) before the de-duplication shuffle.
    """
    rows = valid_rows(with_temperature(messages, dedupe=False))
    if require_date:
        rows = rows.where(F.col("obs_date").isNotNull())
    return one_per_seq(rows, columns) if dedupe else rows
