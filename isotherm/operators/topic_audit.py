"""Audits of the observation topic: redeliveries and arrival lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions.archive import utc_date
from isotherm.operators.ordered import DEFAULT_BUCKET_WIDTH, running_aggregate
from isotherm.session import materialize

REDELIVERY_SECONDS = 120
LATE_DAYS = 2


def redelivery_audit(messages: DataFrame, within_seconds: int = REDELIVERY_SECONDS) -> DataFrame:
    """Per key: messages, redeliveries (an identical key and value published by an earlier seq
    at most ``within_seconds`` before) and seq values that landed on more than one row.

    The check is a range window over publish time within groups of byte-identical messages:
    a message is a redelivery when the smallest seq published in the preceding interval is
    smaller than its own. No pairs are generated. Groups are cut into hours; messages at the end
    of an hour are also shown to the next, so a message sent all the time is spread over many tasks.
    """
    # Copies of a seq collapse map-side (partial aggregation) before any shuffle, so even a
    # message landed a huge number of times reaches the window as one row.
    landed = messages.groupBy("seq", "msg_key", "msg_value", "published_at").agg(F.count(F.lit(1)).alias("_copies"))
    hour = max(3600, within_seconds)
    own = F.floor(F.unix_seconds("published_at") / hour)
    last = F.floor((F.unix_seconds("published_at") + within_seconds) / hour)
    landed = landed.withColumn("_own", own).withColumn("_hour", F.explode(F.sequence(own, last)))
    w = (Window.partitionBy("msg_key", "msg_value", "_hour").orderBy(F.unix_micros("published_at"))
         .rangeBetween(-within_seconds * 1_000_000, 0))
    flagged = landed.withColumn("_redelivery", F.min("seq").over(w) < F.col("seq")).where(F.col("_hour") == F.col("_own"))
    return flagged.groupBy(F.col("msg_key").alias("year")).agg(
        F.count(F.lit(1)).cast("long").alias("messages"),
        F.count(F.when(F.col("_redelivery"), True)).cast("long").alias("redeliveries"),
        F.count(F.when(F.col("_copies") > 1, True)).cast("long").alias("landed_twice"))


def arrival_lag_summary(decoded: DataFrame, late_days: int = LATE_DAYS,
                        bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Per key: messages with a real date, how many arrive ``late_days`` or more after their
    date, the largest lag, and how many are older than a date already seen earlier."""
    kept = decoded.where(F.col("is_object") & F.col("obs_date").isNotNull()).select(
        "seq", "msg_key", "obs_date", (F.datediff(utc_date(F.col("published_at")), F.col("obs_date"))).alias("lag_days"))
    kept = materialize(kept)
    seen = running_aggregate(kept, "seq", F.unix_date("obs_date"), "_latest_before", how="max", inclusive=False,
                             bucket_width=bucket_width)
    return seen.groupBy(F.col("msg_key").alias("year")).agg(
        F.count(F.lit(1)).cast("long").alias("messages"),
        F.count(F.when(F.col("lag_days") >= late_days, True)).cast("long").alias("late_messages"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
        F.count(F.when(F.unix_date("obs_date") < F.col("_latest_before"), True)).cast("long").alias("out_of_order"))
