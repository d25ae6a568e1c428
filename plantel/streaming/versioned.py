"""A table kept as numbered snapshot folders, for exactly-once stream sinks.

A snapshot is the whole table, so writing one per micro-batch would cost the
square of a stream's length. The rows of every micro-batch are kept in a folder
of their own (:class:`ReceivedRows`) and merged now and then: snapshot ``n`` is
the newest snapshot older than ``n`` with all rows received since, up to
micro-batch ``n``. If a restart replays batch ``n`` (written but not yet
committed to the checkpoint), the same inputs give the same folders, which
overwrite the partial ones: nothing counts twice and no snapshot is written over
the folder it was read from.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _finished(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """The numbers of the folders ``<path>/<prefix><n>`` that were written to the end."""
    fs, root, jvm = _fs(spark, path)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if name.startswith(prefix) and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name[len(prefix):]))
    return sorted(out)


class VersionedTable:
    """Snapshots ``<path>/v=<n>``; a snapshot counts once ``_SUCCESS`` exists."""

    def __init__(self, path: str, schema: T.StructType, keep: int = 2):
        self.path = path.rstrip("/")
        self.schema = schema
        self.keep = max(2, keep)
        self._written: list[int] = []

    def newest(self, spark: SparkSession, before: int | None = None) -> int | None:
        """The number of the newest committed snapshot (older than ``before`` if given)."""
        versions = _finished(spark, self.path, _PREFIX)
        return max((v for v in versions if before is None or v < before), default=None)

    def version_path(self, version: int) -> str:
        return f"{self.path}/{_PREFIX}{version:012d}"

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The newest committed snapshot (older than ``before`` if given);
        an empty table when there is none."""
        version = self.newest(spark, before)
        if version is None:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(self.version_path(version))

    def write(self, df: DataFrame, version: int) -> None:
        """Write snapshot ``version``, then drop older snapshots that this
        object wrote itself beyond the newest ``keep`` (a replay of the
        latest batch only needs the snapshot before it)."""
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(self.version_path(version))
        if version not in self._written:
            self._written.append(version)
        self._written.sort()
        spark = df.sparkSession
        while len(self._written) > self.keep:
            old = self._written.pop(0)
            fs, p, _ = _fs(spark, self.version_path(old))
            fs.delete(p, True)


def _is_due(batch_id: int) -> bool:
    """Whether to merge after this micro-batch: after 1, 4, 16, 64, ... of them."""
    count = batch_id + 1
    return count & (count - 1) == 0 and count.bit_length() % 2 == 1


class ReceivedRows:
    """The rows that a stream's micro-batches brought, in folders ``<path>/micro=<n>``.

    ``merge(rows, n)`` writes snapshot ``n`` of ``table`` from its last snapshot
    and ``rows``, those received since. It runs after 1, 4, 16, ... micro-batches,
    and :meth:`finish` runs it for the rest once the stream has read all there is.
    So all merges of a run together handle about as many rows as its last one."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, table: VersionedTable,
                 merge: Callable[[DataFrame, int], None]):
        self.spark = spark  # a micro-batch has a session of its own, without adaptive execution
        self.path = path
        self.schema = schema
        self.table = table
        self.merge = merge

    def rows(self, upto: int, after: int | None = None) -> DataFrame:
        """The rows of micro-batches to ``upto``, from the one behind ``after`` if given."""
        rows = self.spark.read.schema(self.schema).parquet(self.path).where(F.col("micro") <= upto)
        return (rows if after is None else rows.where(F.col("micro") > after)).select(*self.schema.fieldNames())

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Keep the rows of a micro-batch, and merge if it is time to."""
        (batch.select(*self.schema.fieldNames()).write.mode("overwrite")
         .parquet(f"{self.path}/micro={batch_id:012d}"))
        if _is_due(batch_id):
            self._merge(batch_id)

    def finish(self) -> None:
        """Merge what is received but in no snapshot yet."""
        last = max(_finished(self.spark, self.path, "micro="), default=None)
        version = self.table.newest(self.spark)
        if last is not None and (version is None or version < last):
            self._merge(last)

    def _merge(self, batch_id: int) -> None:
        self.merge(self.rows(batch_id, self.table.newest(self.spark, before=batch_id)), batch_id)
