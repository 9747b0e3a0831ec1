"""Stations that fall silent: no message for more than six hours.

Time is cut into slots as long as the limit, so no silence fits between two messages of one slot, and
a slot's first and last message say all that matters. These merge whatever order messages land in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LIMIT_HOURS = 6


def signs_of_life(messages: DataFrame) -> DataFrame:
    """First and last message per station and slot; any message counts. Messages without a station keep the clock."""
    slot = F.floor(F.unix_seconds("published_at") / (3600 * LIMIT_HOURS))
    return messages.groupBy(F.col("msg_key").alias("station_id"), slot.alias("slot")) \
        .agg(F.min("published_at").alias("first"), F.max("published_at").alias("last"))


def merged_signs(parts: DataFrame) -> DataFrame:
    """Signs of life of several batches as one."""
    return parts.groupBy("station_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))


def silences(signs: DataFrame) -> DataFrame:
    """One row per silence: since when, when it is noticed, and when the station came back (null if it has not).

    The latest message of all tells what time it is.
    """
    limit, now = F.make_interval(hours=F.lit(LIMIT_HOURS)), signs.agg(F.max("last")).scalar()
    back = F.lead("first").over(Window.partitionBy("station_id").orderBy("slot"))
    return signs.where("station_id is not null").withColumn("cleared_at", back).withColumn("alarm_at", F.col("last") + limit) \
        .where(F.coalesce("cleared_at", now) > F.col("alarm_at")) \
        .select("station_id", F.col("last").alias("silent_since"), "alarm_at", "cleared_at")
