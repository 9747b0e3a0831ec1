"""isotherm: weather-observation analytics on Spark DataFrames and Structured Streaming.

The package turns fixed-width station archives and observation/reading topics into typed
tables, filters missing and low-quality readings, and computes yearly, per-station and
windowed statistics, in batch and as standing streaming queries.

Layout:
    functions/  column expressions (fixed-width parsing, JSON decoding, formatting)
    sources/    readers for archive lines, topics landed as tables, and gzip archives
    operators/  DataFrame -> DataFrame jobs (aggregates, windows, joins, models)
    streaming/  Structured Streaming forms of the standing queries
    plans/      end-to-end jobs of (spark, data_dir) that read the tables and run an operator
"""

__version__ = "0.1.0"
