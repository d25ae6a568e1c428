"""Planning reports against their SQL statement and rows worked by hand."""

import datetime as dt
import os

import pytest

from plantel.plans import squad_planning as sp
from tests.oracle import assert_same

CASES = [(sp.contract_value_at_risk, sp.CONTRACT_VALUE_AT_RISK_SQL), (sp.squad_turnover, sp.SQUAD_TURNOVER_SQL),
         (sp.position_value_benchmark, sp.POSITION_VALUE_BENCHMARK_SQL)]


@pytest.mark.parametrize("report,sql", CASES, ids=lambda c: getattr(c, "__name__", ""))
def test_report_matches_sql(spark, report, sql):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    assert_same(report(spark, data_dir), data_dir, sql)


@pytest.fixture(scope="module")
def squad(spark, tmp_path_factory):
    """A made-up club over three seasons, the middle one without matches."""
    folder = str(tmp_path_factory.mktemp("squad"))
    save = lambda name, rows, ddl: spark.createDataFrame(rows, ddl).write.parquet(f"{folder}/{name}.parquet")
    save("season_dim", [(1, "2022-2023"), (2, "2023-2024"), (3, "2024-2025")], "season_id long, season string")
    save("known_players", [(1, "A", "Portero", True), (2, "B", "Portero", None), (3, "C", None, False)],
         "player_id long, name string, position string, is_academy boolean")
    june, july = dt.date(2025, 6, 30), dt.date(2025, 7, 1)
    save("season_facts", [(1, 7, 1, 100, None, 1, 1, 10), (2, 7, 1, 50, None, 0, 0, 0),
                          (1, 7, 3, 300, june, 1, 0, 10), (3, 7, 3, None, june, 0, 0, 5), (4, 7, 3, 9, july, 0, 0, 5),
                          (2, 8, 3, 900, june, 1, 0, 100)],
         "player_id long, club_id long, season_id long, market_value_eur long, contract_end date, goals long, "
         "assists long, minutes long")
    return folder


def rows_of(df):
    return sorted(map(tuple, df.collect()))


def test_value_at_risk(spark, squad):
    assert rows_of(sp.contract_value_at_risk(spark, squad)) == [
        (7, 1, 0, 0, 0, 0, 0), (7, 3, 1, 300, 1, 0, 300), (8, 3, 0, 0, 1, 900, 900)]


def test_turnover_bridges_a_missing_season(spark, squad):
    assert {r[:2]: r[2:] for r in map(tuple, sp.squad_turnover(spark, squad).collect())} == {
        (7, 1): (None,) * 6, (7, 3): (1, 1, 2, 1, 9, 50), (8, 3): (None,) * 6}


def test_pricing(spark, squad):
    found = {(r.player_id, r.season_id): r for r in sp.position_value_benchmark(spark, squad).collect()}
    assert found[2, 1].pricing is None and found[2, 1].value_per_minute == 0
    assert found[2, 3].median_per_contribution == 600 and found[2, 3].median_per_minute == 19.5
    assert found[2, 3].pricing == found[1, 3].pricing == "mixed" and len(found) == 4
