"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames and a job ``(spark, data_dir)`` that applies it to
the landed tables. Nothing outside this package imports it.
"""
