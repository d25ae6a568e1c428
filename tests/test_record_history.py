"""Attribute versions, the rebuilt warehouse and loads that would lose figures.

Players, clubs and salaries below are made up for the test."""

import datetime as dt

import pytest

from plantel.plans import record_history as rh
from plantel.sources.tables import TABLE_SCHEMAS
from tests.oracle import assert_same
from tests.test_loads import record, warehouse

CASES = [(rh.player_attribute_history, rh.PLAYER_ATTRIBUTE_HISTORY_SQL), (rh.default_overwrite_audit, rh.DEFAULT_OVERWRITE_AUDIT_SQL),
         (rh.rebuild_warehouse_from_backups, rh.REBUILD_WAREHOUSE_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=lambda c: getattr(c, "__name__", ""))
def test_job_matches_sql(spark, sf001, odd_dir, job, sql):
    for data_dir in (sf001, odd_dir):
        assert_same(job(spark, data_dir), data_dir, sql)


def save(spark, folder, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_history_fills_gaps_and_joins_equal_versions(spark, tmp_path):
    at = lambda n: dict(loaded_at=dt.datetime(2024, 1, n), link="/x/spieler/7")
    rows = [record(1, "Ana", foot="Desconocido", height_cm=0, **at(1)), record(2, "Ana", foot=None, height_cm=0, **at(2)),
            record(3, "Ana M", foot="zurdo", height_cm=170, **at(3)), record(4, "Ana", foot="Desconocido", height_cm=None, **at(4)),
            record(5, "Ana", foot="zurdo", height_cm=170, agency="B", **at(5)), record(5, "Ana", foot="zurdo", height_cm=170, agency="B", **at(5))]
    found = rh.player_attribute_history(spark, save(spark, tmp_path, record_batches=rows)).orderBy("version").collect()
    assert [(r.person, r.version, r.foot, r.height_cm, r.agency, r.valid_from.day, r.valid_to and r.valid_to.day) for r in found] == [
        ("7", 1, "Desconocido", 0, "A", 1, 3), ("7", 2, "zurdo", 170, "A", 3, 5), ("7", 3, "zurdo", 170, "B", 5, None)]


def test_audit_names_columns_and_pages(spark, tmp_path):
    stored = dict(goals=4, minutes=900, assists=0, age=None, last_injury="Rotura", previous_club="Desconocido", salary_eur=5)
    folder = warehouse(spark, tmp_path / "w", [((1, 1, 10), stored)], [(1, "Ana"), (2, "Ana")], clubs=[(1, "Club 1")],
                       seasons=[(10, "2023-2024")], batches=[record(1, "Ana", goals=0, link="/b"), record(1, "Ana", goals=None, minutes=0, link="/a"),
                                record(2, "Ana", goals=1, last_injury="Rotura"), record(3, "Ana", season="1990-1991", goals=0)])
    assert [tuple(r) for r in rh.default_overwrite_audit(spark, folder).collect()] == [
        (1, 1, 1, 10, ["goals", "last_injury", "minutes"], ["/a", "/b"])]


def test_rebuild_keeps_namesakes_apart_and_salaries(spark, tmp_path):
    one, two = "/x/spieler/1", "/x/spieler/2"
    batches = [record(1, "Ana", link=one, salary_eur=50, goals=1), record(2, "Ana", link=one, salary_eur=0, goals=None),
               record(1, "Ana", link=two, salary_eur=None), record(2, "Ana", link=two, club="Club 2", salary_eur=0),
               record(2, "Bea", link="/b", season="1990-1991")]
    entries = [(1, " ana ", "CLUB  2", "2023-2024", 70, dt.datetime(2024, 1, 1), "x"),
               (2, "Ana", "Club 1", "2023-2024", 0, dt.datetime(2024, 1, 1), "x")]
    folder = save(spark, tmp_path / "w", record_batches=batches, salary_entries=entries, season_dim=[(10, "2023-2024")])
    out = str(tmp_path / "out")
    found = rh.rebuild_warehouse_from_backups(spark, folder, out).collect()
    assert {(r.person, r.club): (r.goals, r.salary_eur) for r in found} == {
        ("1", "Club 1"): (None, 50), ("2", "Club 1"): (1, None), ("2", "Club 2"): (1, 70)}
    assert len({r.player_id for r in found}) == 2 and len({r.club_id for r in found}) == 2
    assert [tuple(r) for r in spark.read.parquet(f"{out}/left_out").collect()] == [(2, "1990-1991", 1)]
    assert spark.read.parquet(f"{out}/players").count() == 2 and spark.read.parquet(f"{out}/clubs").count() == 2
