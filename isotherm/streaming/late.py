"""Late-data side output for the five-day window stream.

Spark's watermark drops late rows without a trace. This stream keeps the global clock (the
latest valid date seen) in a one-row-per-batch log on the shared file system and, for each
micro-batch, writes every reading-window pair whose window had already ended by the clock of
the earlier batches, the same rule the watermark applies. With one message per batch this is
exactly the per-message rule; larger batches judge a batch against the clock before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from isotherm.sources.tables import read_if_stored

from isotherm.operators.windows import WINDOW_DAYS, window_pairs
from isotherm.streaming.standing import valid_rows, with_trigger

CLOCK_SCHEMA = "clock_day int"


def start_late_window_drops(obs: DataFrame, late_path: str, clock_path: str, checkpoint: str,
                            size_days: int = WINDOW_DAYS, trigger: dict | None = None) -> StreamingQuery:
    """Write dropped (reading, window) pairs per batch and advance the clock."""
    spark = obs.sparkSession
    late_root, clock_root = late_path.rstrip("/"), clock_path.rstrip("/")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        clocks = read_if_stored(spark, clock_root, CLOCK_SCHEMA + ", batch_id long")
        before = None if clocks is None else clocks.where(F.col("batch_id") < batch_id).agg(F.max("clock_day")).first()[0]
        rows = valid_rows(batch).where(F.col("obs_date").isNotNull()).select("seq", "year", "obs_date", "temperature")
        pairs = window_pairs(rows, size_days)
        clock = F.lit(before).cast("int")
        late = (pairs.where(F.unix_date("window_end") <= clock)
                .select("seq", "year", "obs_date", "window_start",
                        F.date_from_unix_date(F.greatest(clock, F.unix_date("obs_date"))).alias("stream_date")))
        late.write.mode("overwrite").parquet(f"{late_root}/batch_id={batch_id}")
        latest = rows.agg(F.max(F.unix_date("obs_date")).alias("_d")).select(
            F.greatest(F.col("_d"), clock).alias("clock_day"))
        latest.write.mode("overwrite").parquet(f"{clock_root}/batch_id={batch_id}")

    writer = obs.writeStream.option("checkpointLocation", checkpoint).foreachBatch(per_batch)
    return with_trigger(writer, trigger).start()
