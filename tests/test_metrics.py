"""Metric formulas on hand-worked rows and against their SQL statement."""

import pytest
from pyspark.sql import functions as F

from plantel.operators.metrics import player_metrics
from plantel.plans import metric_jobs as mj
from plantel.sources.tables import SEASON_FACTS
from tests.oracle import assert_same

COLS = ["player_id", "club_id", "season_id", "age", "matches", "minutes", "goals", "assists", "yellows",
        "reds", "goals_conceded", "clean_sheets", "injuries", "market_value_eur", "salary_eur"]
# Four invented players: a tie at 0.225, ties at 232.5 and 77.5 with the
# 100% cap, a zero-minute row and a club without output.
ROWS = [
    (1, 1, 1, 24, 30, 2400, 12, 6, 4, 1, 0, 0, 2, 30000000, 2400000),
    (2, 1, 1, 31, 10, 930, 0, 0, 4, 0, 12, 4, 0, 5000000, None),
    (3, 1, 1, 0, 0, 0, 1, 1, 1, 0, 0, 0, 1, 500000, 100000),
    (4, 2, 1, 20, 2, 45, 0, 0, 0, 0, 0, 0, 0, 0, 90000),
]
EXPECTED = {
    "goals_per_90": [0.45, 0, 0, 0], "assists_per_90": [0.22, 0, 0, 0],
    "output_per_90": [0.67, 0, 0, 0], "minutes_per_card": [400, 232, 0, 45],
    "minutes_share_pct": [88.89, 100, 0, 25], "minutes_per_conceded": [2400, 78, 0, 45],
    "clean_sheet_pct": [0, 40, 0, 0], "value_per_contribution": [1666667, 0, 250000, 0],
    "salary_per_contribution": [133333, 0, 50000, 0], "value_m_per_output": [44.78, 0, 0, 0],
    "salary_per_minute": [1000, 0, 100000, 2000], "attack_share_pct": [90, 0, 10, 0],
    "value_per_age_year": [1250000, 161290, 20000, 0], "injuries_per_10": [0.67, 0, 10, 0],
}


@pytest.fixture(scope="module")
def metrics(spark):
    df = spark.createDataFrame(ROWS, ", ".join(f"{c} bigint" for c in COLS))
    rows = player_metrics(df).orderBy("player_id").collect()
    return {name: [r[name] for r in rows] for name in EXPECTED}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_hand_worked_metric(metrics, name):
    assert metrics[name] == pytest.approx(EXPECTED[name])


def test_metric_types(spark):
    df = spark.createDataFrame(ROWS, ", ".join(f"{c} bigint" for c in COLS))
    types = dict(player_metrics(df).dtypes)
    assert types["minutes_per_card"] == "bigint" and types["goals_per_90"] == "double"


def test_nulls_count_as_zero(spark):
    df = spark.createDataFrame([(9, 1, 1)], "player_id bigint, club_id bigint, season_id bigint")
    for f in SEASON_FACTS.fields[3:]:
        df = df.withColumn(f.name, F.lit(None).cast(f.dataType))
    row = player_metrics(df).first()
    assert row["goals_per_90"] == 0 and row["value_per_age_year"] == 0 and row["salary_per_minute"] == 0


@pytest.mark.parametrize("job,sql", [
    (mj.facts_with_players, mj.FACTS_WITH_PLAYERS_SQL),
    (mj.club_output_totals_job, mj.CLUB_OUTPUT_TOTALS_SQL),
    (mj.club_attack_share, mj.CLUB_ATTACK_SHARE_SQL),
    (mj.keeper_and_discipline_rates, mj.KEEPER_AND_DISCIPLINE_RATES_SQL),
    (mj.enrich_player_metrics, mj.ENRICH_PLAYER_METRICS_SQL),
    (mj.club_salary_efficiency, mj.CLUB_SALARY_EFFICIENCY_SQL),
])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_metric_jobs_match_sql(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_enriched_table_keeps_unknown_rows(spark, odd_dir):
    from plantel.sources.tables import read_table
    facts = read_table(spark, odd_dir, "season_facts")
    players = read_table(spark, odd_dir, "known_players")
    out = mj.enriched_fact_table(facts, players)
    assert out.count() == facts.count()
    unknown = out.join(players, "player_id", "left_anti")
    assert unknown.where(F.col("goals_per_90").isNotNull()).count() == 0
