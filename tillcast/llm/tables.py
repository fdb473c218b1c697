"""Small helpers the training-data operators share."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillcast.session import new_work_path, ship_package

BATCH_BYTES = 4 << 20


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def written(df: DataFrame, name: str, codec: str | None = None) -> DataFrame:
    """Write `df` to a new table in the shared folder and read it back.

    Later stages start from that table, so a lost executor repeats none of the work before it.
    """
    spark = df.sparkSession
    path = new_work_path(spark, name)
    df.write.parquet(path, compression=codec)
    return spark.read.schema(df.schema).parquet(path)


def mapped(df: DataFrame, function, schema: str) -> DataFrame:
    """`mapInArrow` with this package importable in the workers.

    Workers wait for further tasks, so each task ends by giving the memory it freed back to the system.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        release_memory()

    ship_package(df.sparkSession)
    return df.mapInArrow(run, schema)


def release_memory() -> None:
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], max_bytes: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into slices of about `max_bytes`; a longer single row stays whole."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        rows = max(1, int(batch.num_rows * max_bytes / max(batch.nbytes, 1)))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def texts_of(column: pa.Array) -> list[str]:
    """The column's texts; null counts as empty."""
    return [text or "" for text in column.to_pylist()]
