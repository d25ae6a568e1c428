"""Writing warehouse snapshots."""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_fact_table(facts: DataFrame, path: str) -> str:
    """Write a fact table snapshot partitioned by season, so a single
    season is read alone by partition pruning."""
    facts.write.mode("errorifexists").partitionBy("season_id").parquet(path)
    return path


def write_snapshot(df: DataFrame, path: str) -> str:
    """Write a dimension or staging snapshot to a new folder."""
    df.write.mode("errorifexists").parquet(path)
    return path


def read_snapshot(spark, path: str, schema) -> DataFrame:
    """Read a written snapshot back with the schema it was written with, so
    partition columns keep their declared types and columns their order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def write_version(df: DataFrame, folder: str) -> None:
    """Add a finished version of a small table to ``folder``, beside earlier ones."""
    write_snapshot(df, f"{folder}/{time.time_ns():020d}")


def last_version(spark, folder: str) -> DataFrame | None:
    """The last version that :func:`write_version` finished in ``folder``, if any."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    versions = sorted(f.getPath().getParent().toString() for f in found or [])
    return spark.read.parquet(versions[-1]) if versions else None


# ------------------------------------------------------------------ keys


def fresh_id(name: Column) -> Column:
    """A surrogate key for a new name: the first 15 hex digits of its
    SHA-256 as a positive BIGINT. It needs no global ordering, is the same
    on every run and executor, and :func:`check_fresh_ids` rejects the
    (astronomically unlikely) collision with a stored id."""
    return F.conv(F.substring(F.sha2(name, 256), 1, 15), 16, 10).cast("bigint")


def check_fresh_ids(new_rows: DataFrame, stored_ids: DataFrame, id_col: str, name_col: str) -> None:
    """Fail if a fresh id equals a stored id or two new names share one."""
    ids = new_rows.select(id_col, name_col).distinct().withColumn("__new", F.lit(True))
    stored = stored_ids.select(id_col).distinct().withColumn("__new", F.lit(False))
    per_id = ids.select(id_col, "__new").unionByName(stored).groupBy(id_col).agg(
        F.count_if("__new").alias("__n_new"), F.count(F.lit(1)).alias("__n"))
    if per_id.where((F.col("__n_new") > 0) & (F.col("__n") > 1)).limit(1).count():
        raise ValueError(f"fresh {id_col} collides; choose another key scheme")
