"""The crawl plan against its SQL statement, and numbering within large groups."""

import pytest
from pyspark.sql import functions as F

from plantel.operators.ranking import number_in_groups
from plantel.plans import crawl_jobs
from plantel.plans.crawl_planning import CRAWL_REFETCH_PLAN_SQL, crawl_refetch_plan
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_plan_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(crawl_refetch_plan(spark, data_dir), data_dir, CRAWL_REFETCH_PLAN_SQL)


def test_no_usable_page_is_fetched_again(spark, sf0001, tmp_path):
    plan = crawl_refetch_plan(spark, sf0001, str(tmp_path / "plan"))
    usable = crawl_jobs.latest_page_fetch(spark, sf0001).where("is_usable")
    assert plan.join(usable, "url").isEmpty() and plan.count() == plan.select("url").distinct().count() > 0
    assert spark.read.parquet(str(tmp_path / "plan")).count() == plan.count()


def test_a_large_group_is_numbered_across_ranges(spark, tmp_path):
    rows = spark.range(5000).select(F.when(F.col("id") % 10 == 0, F.col("id") % 3).alias("club"), (F.col("id") * 7919 % 5000).alias("value"))
    numbered = number_in_groups(rows, ["club"], [F.col("value").desc()], "n", ranges=16)
    want = {}
    for club, value in sorted(rows.collect(), key=lambda r: -r[1]):
        want.setdefault(club, []).append(value)
    got = {}
    for club, value, n in sorted(numbered.collect(), key=lambda r: r[2]):
        assert n == len(got.setdefault(club, [])) + 1
        got[club].append(value)
    assert got == want
    # The largest group was dealt to most of the ranges, not to one.
    dealt = rows.repartitionByRange(16, "club", F.col("value").desc()).where("club is null")
    assert dealt.select(F.spark_partition_id()).distinct().count() > 10
