"""Structured Streaming forms of the standing queries.

Topics are read as streams (Kafka, or a folder of Parquet files landed from a topic), each
result runs as its own checkpointed query, and updates go to idempotent per-batch folders from
which the latest value per key is read back.
"""
