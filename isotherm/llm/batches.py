"""Run a function over Arrow batches of a DataFrame, in slices of bounded text size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 8 << 20
#: Text in a block of ``count_blocks``.
BLOCK_BYTES = 8 << 20


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of ``batch`` holding about ``limit`` bytes of text, or list entries, each, one row at least."""
    length = pa.compute.list_value_length if pa.types.is_list(batch[column].type) else pa.compute.binary_length
    ends = np.cumsum(np.asarray(pa.compute.fill_null(length(batch[column]), 0), dtype=np.int64))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def as_schema(schema: str | StructType) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def map_text(df: DataFrame, column: str, function: Callable[[pa.RecordBatch], dict], schema: str | StructType,
             start: Callable[[], None] | None = None, limit: int = SLICE_BYTES) -> DataFrame:
    """One output batch per text slice: ``function`` returns the arrays of ``schema`` by name."""
    schema = as_schema(schema)
    arrow = to_arrow_schema(schema)

    def run(batches):
        if start:
            start()
        for batch in batches:
            for part in text_slices(batch, column, limit):
                found = function(part)
                yield pa.RecordBatch.from_arrays([pa.array(found[f.name], f.type) if not isinstance(found[f.name], pa.Array)
                                                  else found[f.name].cast(f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, schema)


def add_columns(df: DataFrame, column: str, function: Callable[[pa.RecordBatch], dict], added: str | StructType,
                limit: int = SLICE_BYTES) -> DataFrame:
    """``df`` with the columns of ``added`` computed from text slices; columns of the same name are replaced."""
    added = as_schema(added)
    names = {f.name.lower() for f in added}
    kept = [f for f in df.schema if f.name.lower() not in names]

    def run(batch):
        return {f.name: batch.column(i) for i, f in enumerate(df_fields) if f.name.lower() not in names} | function(batch)

    df_fields = list(df.schema)
    return map_text(df, column, run, StructType([*kept, *added]), limit=limit)


def block_count(df: DataFrame) -> int:
    """Two groups for each shuffle partition of the session, so that partitions fill evenly."""
    return 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def count_blocks(df: DataFrame, text_column: str) -> int:
    """One group for each ``BLOCK_BYTES`` of text, so that their number follows the data. Reads the texts once."""
    return (df.agg(F.sum(F.octet_length(text_column))).first()[0] or 0) // BLOCK_BYTES + 1


def block_of(df: DataFrame, id_column: str, text_column: str, count: int | None = None) -> Column:
    """A stable block number per row, below ``count`` or else ``block_count``.

    Blocks are the groups that Python functions work on. Without ``count``, size
    ``spark.sql.shuffle.partitions`` for a few dozen megabytes of text in each. Rows without an id are spread by their text.
    """
    key = F.xxhash64(F.col(id_column), F.when(F.col(id_column).isNull(), F.col(text_column)))
    return F.pmod(key, F.lit(count or block_count(df))).cast("int")
