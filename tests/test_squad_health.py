"""Injury norms against SQL and rows worked by hand."""

from plantel.plans.squad_health import INJURY_RISK_WATCHLIST_SQL, injury_risk_watchlist
from tests.oracle import assert_same
from tests.test_loads import warehouse


def test_watchlist_matches_sql(spark, sf001, odd_dir):
    for data_dir in (sf001, odd_dir):
        assert_same(injury_risk_watchlist(spark, data_dir), data_dir, INJURY_RISK_WATCHLIST_SQL)


def test_norms_by_hand(spark, tmp_path):
    seasons = [(i, f"20{i}-20{i + 1}") for i in range(19, 24)]
    fact = lambda player, club, season, matches, injuries, days, minutes=0: (
        (player, club, season), dict(matches=matches, injuries=injuries, last_injury_days=days, minutes=minutes))
    facts = [fact(1, 10, 23, 10, 5, 60), fact(1, 20, 22, None, 1, None), fact(1, 20, 19, 90, 90, 900),   # the fourth season back
             fact(2, 10, 23, 30, 0, 0), fact(3, 10, 22, 20, 1, 0), fact(4, 10, 21, 0, 0, None),
             fact(5, 20, 23, 5, 0, 0, 90), fact(5, 10, 23, 5, 0, 0, 100), fact(99, 10, 23, 1, 50, 500)]  # 99 is unknown
    folder = warehouse(spark, tmp_path / "w", facts, [(i, f"P{i}") for i in range(1, 6)], seasons=seasons)
    found = injury_risk_watchlist(spark, folder).collect()
    # Player 1: 6 injuries in 10 matches. All five are at club 10 in their last season: 7 in 70 matches, 60 days.
    assert [tuple(r) for r in found] == [(1, "P1", 10, "Pivote", 10, 6, 60, 6.0, 1.0, 1.0, 12.0, 12.0)]
