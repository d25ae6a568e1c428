"""Streams end with the same tables as the batch jobs, and restarts from
their checkpoint change nothing."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from plantel.plans import load_jobs as lj
from plantel.plans import stream_jobs as sj
from tests.oracle import rows_of_sql


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_hourly_health_restart(spark, sf001, tmp_path):
    state = str(tmp_path / "h")
    first = _rows(sj.stream_crawl_hourly_health(spark, sf001, state))
    again = _rows(sj.stream_crawl_hourly_health(spark, sf001, state))
    assert first == again
    assert sum(r[3] for r in first) == spark.read.parquet(f"{sf001}/crawled_pages.parquet").count()


def test_latest_roster_values_restart(spark, sf001, tmp_path):
    state = str(tmp_path / "r")
    first = _rows(sj.stream_latest_roster_values(spark, sf001, state))
    assert first == _rows(sj.stream_latest_roster_values(spark, sf001, state))
    assert len(first) > 0


def test_salary_updates_match_sql_and_restart(spark, sf001, tmp_path):
    state = str(tmp_path / "s")
    got = _rows(sj.stream_salary_updates(spark, sf001, state))
    assert got == rows_of_sql(sf001, sj.STREAM_SALARY_UPDATES_SQL)
    assert got == _rows(sj.stream_salary_updates(spark, sf001, state))


def test_record_batch_stream_equals_batch_load(spark, sf001, tmp_path):
    streamed = sj.stream_record_batch_loads(spark, sf001, str(tmp_path / "l"))
    batch = lj.incremental_batch_loads(spark, sf001, output_dir=str(tmp_path / "b"))
    cols = [c for c in batch.columns]
    assert _rows(streamed.select(*cols)) == _rows(batch.select(*cols))
    assert streamed.where(F.col("last_batch_id").isNotNull()).count() > 0


def test_page_extraction_stream_equals_batch_records(spark, sf001, tmp_path):
    from plantel.plans import season_load as sl
    state = str(tmp_path / "x")
    streamed = _rows(sj.stream_page_extraction(spark, sf001, state))
    assert streamed == _rows(sl.extract_squad_records(spark, sf001))
    assert streamed == _rows(sj.stream_page_extraction(spark, sf001, state))


def _landing_copy(spark, src_dir, dst_dir, table, key, parts=3):
    """Copy ``src_dir`` with ``table`` landed as ``parts`` files split by
    ``key`` (odd ids first, so later files hold earlier rows)."""
    os.makedirs(dst_dir)
    for f in os.listdir(src_dir):
        if f.endswith(".parquet") and f != f"{table}.parquet":
            os.symlink(os.path.join(src_dir, f), os.path.join(dst_dir, f))
    df = spark.read.parquet(os.path.join(src_dir, f"{table}.parquet"))
    land = os.path.join(dst_dir, f"{table}.parquet")
    os.makedirs(land)
    for i in range(parts):
        part = df.where((F.col(key) % parts) == ((i * 2) % parts))
        tmp = os.path.join(dst_dir, f"_part{i}")
        part.coalesce(1).write.parquet(tmp)
        (name,) = [n for n in os.listdir(tmp) if n.endswith(".parquet")]
        shutil.move(os.path.join(tmp, name), os.path.join(land, f"part-{i}.parquet"))


def test_streams_over_several_micro_batches(spark, sf001, tmp_path):
    from plantel.plans import season_load as sl
    pages_dir = str(tmp_path / "pages")
    _landing_copy(spark, sf001, pages_dir, "crawled_pages", "page_id")
    assert _rows(sj.stream_crawl_hourly_health(spark, pages_dir, str(tmp_path / "h"))) == \
        rows_of_sql(sf001, sj.STREAM_CRAWL_HOURLY_HEALTH_SQL)
    assert _rows(sj.stream_latest_roster_values(spark, pages_dir, str(tmp_path / "r"))) == \
        rows_of_sql(sf001, sj.STREAM_LATEST_ROSTER_VALUES_SQL)
    assert _rows(sj.stream_page_extraction(spark, pages_dir, str(tmp_path / "x"))) == \
        _rows(sl.extract_squad_records(spark, sf001))
    commits = [n for n in os.listdir(str(tmp_path / "x" / "checkpoint" / "commits")) if n.isdigit()]
    assert len(commits) >= 3                                   # several micro-batches ran
    assert len(os.listdir(str(tmp_path / "x" / "records"))) == 2  # older snapshots pruned

    salary_dir = str(tmp_path / "salaries")
    _landing_copy(spark, sf001, salary_dir, "salary_entries", "entry_id")
    assert _rows(sj.stream_salary_updates(spark, salary_dir, str(tmp_path / "s"))) == \
        rows_of_sql(sf001, sj.STREAM_SALARY_UPDATES_SQL)

    batch_dir = str(tmp_path / "batches")
    _landing_copy(spark, sf001, batch_dir, "record_batches", "batch_id")
    streamed = sj.stream_record_batch_loads(spark, batch_dir, str(tmp_path / "l"))
    cols = [c for c in streamed.columns if c != "last_batch_id"]
    expected = rows_of_sql(sf001, lj.TRACKED_BATCH_LOADS_SQL)
    assert _rows(streamed.select(*cols, "last_batch_id")) == expected


def test_versioned_table_keeps_recent_snapshots(spark, tmp_path):
    from pyspark.sql import types as T

    from plantel.streaming.versioned import VersionedTable
    schema = T.StructType([T.StructField("k", T.LongType())])
    table = VersionedTable(str(tmp_path / "t"), schema)
    for v in range(5):
        table.write(spark.createDataFrame([(v,)], schema), v)
    assert sorted(os.listdir(str(tmp_path / "t"))) == [table.version_path(3).rsplit("/", 1)[1],
                                                       table.version_path(4).rsplit("/", 1)[1]]
    assert table.read(spark).first().k == 4 and table.read(spark, before=4).first().k == 3


def _versions_written(monkeypatch):
    """The numbers of all snapshots written from now on, by table folder."""
    from plantel.streaming.versioned import VersionedTable
    written, write = {}, VersionedTable.write

    def noted(self, df, version):
        written.setdefault(os.path.basename(self.path), []).append(version)
        write(self, df, version)

    monkeypatch.setattr(VersionedTable, "write", noted)
    return written


def test_page_extraction_rarely_rewrites_its_tables(spark, sf001, tmp_path, monkeypatch):
    from plantel.plans import season_load as sl
    landing = str(tmp_path / "landing")
    _landing_copy(spark, sf001, landing, "crawled_pages", "page_id", parts=5)
    written = _versions_written(monkeypatch)
    got = _rows(sj.stream_page_extraction(spark, landing, str(tmp_path / "x")))
    assert got == _rows(sl.extract_squad_records(spark, sf001))
    assert written == {"current_pages": [0, 3, 4], "records": [0, 3, 4]}


def test_batch_loads_rarely_rewrite_the_fact_table(spark, sf001, tmp_path, monkeypatch):
    landing = str(tmp_path / "landing")
    _landing_copy(spark, sf001, landing, "record_batches", "batch_id", parts=5)
    written = _versions_written(monkeypatch)
    got = sj.stream_record_batch_loads(spark, landing, str(tmp_path / "l"))
    cols = [c for c in got.columns if c != "last_batch_id"]
    assert _rows(got.select(*cols, "last_batch_id")) == rows_of_sql(sf001, lj.TRACKED_BATCH_LOADS_SQL)
    assert written == {"table": [0, 3, 4]}


@pytest.mark.parametrize("job, sql, table, key", [
    (sj.stream_latest_roster_values, sj.STREAM_LATEST_ROSTER_VALUES_SQL, "crawled_pages", "page_id"),
    (sj.stream_salary_updates, sj.STREAM_SALARY_UPDATES_SQL, "salary_entries", "entry_id")])
def test_latest_values_are_rarely_rewritten(spark, sf001, tmp_path, monkeypatch, job, sql, table, key):
    landing = str(tmp_path / "landing")
    _landing_copy(spark, sf001, landing, table, key, parts=5)
    written = _versions_written(monkeypatch)
    assert _rows(job(spark, landing, str(tmp_path / "s"))) == rows_of_sql(sf001, sql)
    assert written == {"table": [0, 3, 4]}


def test_a_long_backlog_is_read_in_few_micro_batches(spark, tmp_path):
    from plantel.streaming.jobs import files_per_batch
    for n in range(20):
        (tmp_path / f"part-{n}.parquet").touch()
    assert files_per_batch(spark, str(tmp_path)) == 3
    assert files_per_batch(spark, str(tmp_path / "part-0.parquet")) == 1
