"""Numbering rows within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantel.operators.warehouse import read_snapshot, write_snapshot
from plantel.session import new_output_dir


def number_in_groups(rows: DataFrame, group: Sequence[str], order: Sequence[Column], name: str,
                     ranges: int | None = None) -> DataFrame:
    """``rows`` with their number (from 1) within ``group`` by ``order`` as ``name``.

    A window over the group alone would sort all of a large group in one task. Here
    rows are dealt into ranges of the whole order, so a large group spans many. Rows
    are numbered within their range, and the group's counts in earlier ranges are added.
    """
    spark = rows.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.repartitionByRange(ranges, *group, *order).withColumn("__range", F.spark_partition_id())
    # Ranges are chosen from a sample, so they are written once and then read twice.
    path = write_snapshot(dealt, new_output_dir(spark, "ranges"))
    dealt = read_snapshot(spark, path, dealt.schema)
    earlier = Window.partitionBy(*group).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    before = (dealt.groupBy(*group, "__range").agg(F.count(F.lit(1)).alias("__n"))
              .withColumn("__before", F.coalesce(F.sum("__n").over(earlier), F.lit(0))).drop("__n"))
    within = F.row_number().over(Window.partitionBy("__range", *group).orderBy(*order))
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"b.{c}")) for c in (*group, "__range")]
    numbered = dealt.withColumn("__within", within).alias("r").join(before.alias("b"), same)
    return numbered.select(*[f"r.{c}" for c in rows.columns], (F.col("__within") + F.col("__before")).cast("int").alias(name))
