import os

from plantel.llm.common import stored


def shuffle_files(spark):
    disks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return {f for disk in disks for _, _, files in os.walk(disk) for f in files if f.startswith("shuffle_")}


def test_stored_leaves_no_shuffle_files(spark):
    before = shuffle_files(spark)
    kept = stored(spark.range(1000).selectExpr("id % 7 as k").groupBy("k").count(), "counts")
    assert shuffle_files(spark) <= before
    assert kept.count() == 7
