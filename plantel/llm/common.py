"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from plantel.session import new_output_dir, prepare_workers

__all__ = ["batch_of", "delete_folders", "folders_of_stored", "packs", "prepare_workers", "read_table", "rows_of", "stored"]

_folders: ContextVar[list[str]] = ContextVar("folders", default=[])

# Whether Spark removes the shuffle files of a query as soon as it has ended.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new folder under the cluster's shared folder and
    read back: later steps neither recompute it nor depend on any executor.
    What was shuffled for it is removed, so disks hold one step's shuffles at a time."""
    spark = df.sparkSession
    path = new_output_dir(spark, label)
    _folders.get().append(path)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def folders_of_stored() -> Iterator[list[str]]:
    """The folders that :func:`stored` writes in this context, in order."""
    token = _folders.set([])
    try:
        yield _folders.get()
    finally:
        _folders.reset(token)


def delete_folders(spark: SparkSession, folders: list[str]) -> None:
    """Delete folders from :func:`folders_of_stored` that nothing reads any more."""
    for folder in folders:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def packs(rows: Iterable[tuple], size_of, limit: int) -> Iterator[list[tuple]]:
    """Consecutive rows in lists of about ``limit`` size units, one row at
    least, so that arrays built per list stay small whatever a batch holds."""
    pack, held = [], 0
    for row in rows:
        size = size_of(row)
        if pack and held + size > limit:
            yield pack
            pack, held = [], 0
        pack.append(row)
        held += size
    if pack:
        yield pack


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Rows of Arrow batches as plain tuples, a slice at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, 512):
            part = batch.slice(start, 512)
            yield from zip(*(c.to_pylist() for c in part.columns))


def batch_of(schema: pa.Schema, rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, type=f.type) for c, f in zip(columns, schema)], schema=schema)
