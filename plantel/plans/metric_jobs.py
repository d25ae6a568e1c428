"""Metric jobs over the warehouse fact table.

The SQL constants beside each job state the same result in plain
SQL over the tables (as views under their names); tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantel.functions.numeric import r2
from plantel.operators.joins import bounded_broadcast, known_player_facts
from plantel.operators.metrics import METRIC_NAMES, club_output_totals, metric_columns, player_metrics
from plantel.operators.warehouse import read_snapshot, write_fact_table
from plantel.session import new_output_dir
from plantel.sources.tables import FACT_KEY, read_table

FACTS_WITH_PLAYERS_COLUMNS = [
    "player_id", "club_id", "season_id", "name", "position", "age", "market_value_eur",
    "goals", "assists", "minutes", "matches", "yellows", "reds", "goals_conceded",
    "clean_sheets", "injuries", "salary_eur",
]


def _known_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return known_player_facts(read_table(spark, data_dir, "season_facts"),
                              read_table(spark, data_dir, "known_players"))


def facts_with_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows of known players with the player's name and position, the
    input of the metric and valuation jobs."""
    return _known_facts(spark, data_dir).select(*FACTS_WITH_PLAYERS_COLUMNS)


FACTS_WITH_PLAYERS_SQL = """
SELECT f.player_id, f.club_id, f.season_id, p.name, p.position, f.age, f.market_value_eur,
       f.goals, f.assists, f.minutes, f.matches, f.yellows, f.reds, f.goals_conceded,
       f.clean_sheets, f.injuries, f.salary_eur
FROM season_facts f JOIN known_players p ON f.player_id = p.player_id
"""


def club_output_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goals, assists and output per club over all seasons of known players'
    rows: the denominator of the attack-share metric."""
    return club_output_totals(_known_facts(spark, data_dir))


CLUB_OUTPUT_TOTALS_SQL = """
SELECT f.club_id,
       CAST(sum(coalesce(f.goals, 0)) AS BIGINT) AS goals,
       CAST(sum(coalesce(f.assists, 0)) AS BIGINT) AS assists,
       CAST(sum(coalesce(f.goals, 0)) + sum(coalesce(f.assists, 0)) AS BIGINT) AS output
FROM season_facts f JOIN known_players p ON f.player_id = p.player_id
GROUP BY f.club_id
"""


def club_attack_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which players carry their club's attack and at what cost: scoring
    rates per 90 minutes, share of the club's goal contributions and listed
    value per contribution."""
    return player_metrics(_known_facts(spark, data_dir)).select(
        *FACT_KEY, "name", "goals_per_90", "assists_per_90", "output_per_90",
        "attack_share_pct", "value_per_contribution")


def keeper_and_discipline_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes per card, minutes per goal conceded, clean-sheet rate and
    share of possible minutes for every known player's fact row."""
    return player_metrics(_known_facts(spark, data_dir)).select(
        *FACT_KEY, "minutes_per_card", "minutes_per_conceded", "clean_sheet_pct",
        "minutes_share_pct")


def enriched_fact_table(facts: DataFrame, players: DataFrame) -> DataFrame:
    """The whole fact table with the fourteen metric columns updated for
    rows of known players; other rows keep their stored metrics (or NULL)."""
    known = players.select("player_id", F.lit(True).alias("known"))
    rows = facts.join(bounded_broadcast(known), "player_id", "left")
    totals = club_output_totals(rows.where("known")).select("club_id", F.col("output").alias("club_output"))
    rows = rows.join(bounded_broadcast(totals), "club_id", "left")
    stored = lambda name: F.col(name) if name in facts.columns else F.lit(None)
    metrics = {name: F.when(F.col("known"), value).otherwise(stored(name)).alias(name)
               for name, value in metric_columns(rows).items()}
    return rows.select(*(metrics.pop(name, F.col(name)) for name in facts.columns), *metrics.values())


def enrich_player_metrics(spark: SparkSession, data_dir: str,
                          output_dir: str | None = None) -> DataFrame:
    """Add the fourteen metrics to the fact table, write the enriched table
    (partitioned by season) and return the metrics of known players' rows."""
    facts = read_table(spark, data_dir, "season_facts")
    players = read_table(spark, data_dir, "known_players")
    out = output_dir or new_output_dir(spark, "facts-enriched")
    enriched = enriched_fact_table(facts, players)
    write_fact_table(enriched, out)
    written = read_snapshot(spark, out, enriched.schema)
    return (written.join(players.select("player_id"), "player_id", "left_semi")
            .select(*FACT_KEY, *METRIC_NAMES))


_METRIC_INPUTS_SQL = """
WITH k AS (
  SELECT f.*, coalesce(f.minutes, 0) AS mins,
         CASE WHEN coalesce(f.minutes, 0) = 0 THEN 1 ELSE f.minutes END AS smin,
         CASE WHEN coalesce(f.matches, 0) = 0 THEN 1 ELSE f.matches END AS smat,
         coalesce(f.salary_eur, 0) AS sal,
         CASE WHEN coalesce(f.age, 0) > 0 THEN f.age ELSE 25 END AS sage,
         coalesce(f.goals, 0) + coalesce(f.assists, 0) AS ga,
         coalesce(f.yellows, 0) + 2 * coalesce(f.reds, 0) AS cards,
         coalesce(f.market_value_eur, 0) AS val
  FROM season_facts f JOIN known_players p ON f.player_id = p.player_id),
c AS (SELECT club_id, sum(ga) AS club_ga FROM k GROUP BY club_id),
b AS (
  SELECT k.*, p.name, CASE WHEN c.club_ga > 0 THEN c.club_ga ELSE 1 END AS sclub,
         round_even(coalesce(k.goals, 0) / k.smin * 90 * 100, 0) / 100 AS g90,
         round_even(coalesce(k.assists, 0) / k.smin * 90 * 100, 0) / 100 AS a90
  FROM k JOIN c ON k.club_id = c.club_id JOIN known_players p ON k.player_id = p.player_id),
m AS (
  SELECT b.*, round_even((g90 + a90) * 100, 0) / 100 AS o90 FROM b)
"""

CLUB_ATTACK_SHARE_SQL = _METRIC_INPUTS_SQL + """
SELECT player_id, club_id, season_id, name,
       CAST(CASE WHEN mins = 0 THEN 0 ELSE g90 END AS DOUBLE) AS goals_per_90,
       CAST(CASE WHEN mins = 0 THEN 0 ELSE a90 END AS DOUBLE) AS assists_per_90,
       CAST(CASE WHEN mins = 0 THEN 0 ELSE o90 END AS DOUBLE) AS output_per_90,
       CAST(round_even(ga / sclub * 100 * 100, 0) / 100 AS DOUBLE) AS attack_share_pct,
       CAST(CASE WHEN ga > 0 THEN round_even(val / ga, 0) ELSE 0 END AS BIGINT) AS value_per_contribution
FROM m
"""

KEEPER_AND_DISCIPLINE_RATES_SQL = _METRIC_INPUTS_SQL + """
SELECT player_id, club_id, season_id,
       CAST(CASE WHEN mins = 0 THEN 0 WHEN cards > 0 THEN round_even(mins / cards, 0) ELSE mins END AS BIGINT) AS minutes_per_card,
       CAST(CASE WHEN mins = 0 THEN 0 WHEN coalesce(goals_conceded, 0) > 0 THEN round_even(mins / goals_conceded, 0) ELSE mins END AS BIGINT) AS minutes_per_conceded,
       CAST(CASE WHEN mins = 0 THEN 0 ELSE round_even(coalesce(clean_sheets, 0) / smat * 100 * 100, 0) / 100 END AS DOUBLE) AS clean_sheet_pct,
       CAST(CASE WHEN mins = 0 THEN 0 ELSE least(round_even(mins / (smat * 90) * 100 * 100, 0) / 100, 100) END AS DOUBLE) AS minutes_share_pct
FROM m
"""

ENRICH_PLAYER_METRICS_SQL = _METRIC_INPUTS_SQL + """
SELECT player_id, club_id, season_id,
       CAST(CASE WHEN mins = 0 THEN 0 ELSE g90 END AS DOUBLE) AS goals_per_90,
       CAST(CASE WHEN mins = 0 THEN 0 ELSE a90 END AS DOUBLE) AS assists_per_90,
       CAST(CASE WHEN mins = 0 THEN 0 ELSE o90 END AS DOUBLE) AS output_per_90,
       CAST(CASE WHEN mins = 0 THEN 0 WHEN cards > 0 THEN round_even(mins / cards, 0) ELSE mins END AS BIGINT) AS minutes_per_card,
       CAST(CASE WHEN mins = 0 THEN 0 ELSE least(round_even(mins / (smat * 90) * 100 * 100, 0) / 100, 100) END AS DOUBLE) AS minutes_share_pct,
       CAST(CASE WHEN mins = 0 THEN 0 WHEN coalesce(goals_conceded, 0) > 0 THEN round_even(mins / goals_conceded, 0) ELSE mins END AS BIGINT) AS minutes_per_conceded,
       CAST(CASE WHEN mins = 0 THEN 0 ELSE round_even(coalesce(clean_sheets, 0) / smat * 100 * 100, 0) / 100 END AS DOUBLE) AS clean_sheet_pct,
       CAST(CASE WHEN ga > 0 THEN round_even(val / ga, 0) ELSE 0 END AS BIGINT) AS value_per_contribution,
       CAST(CASE WHEN ga > 0 THEN round_even(sal / ga, 0) ELSE 0 END AS BIGINT) AS salary_per_contribution,
       CAST(CASE WHEN mins = 0 OR o90 <= 0 THEN 0 ELSE round_even(val / 1000000 / o90 * 100, 0) / 100 END AS DOUBLE) AS value_m_per_output,
       CAST(CASE WHEN mins > 0 THEN round_even(sal / mins * 100, 0) / 100 ELSE sal END AS DOUBLE) AS salary_per_minute,
       CAST(round_even(ga / sclub * 100 * 100, 0) / 100 AS DOUBLE) AS attack_share_pct,
       CAST(round_even(val / sage, 0) AS BIGINT) AS value_per_age_year,
       CAST(round_even(coalesce(injuries, 0) / smat * 10 * 100, 0) / 100 AS DOUBLE) AS injuries_per_10
FROM m
"""


def club_salary_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per club and season, what the wage bill buys: salaries known, the
    bill, salary per goal contribution and per minute played, over known
    players' rows (NULL salaries count as 0, as in the per-row metrics)."""
    rows = _known_facts(spark, data_dir)
    agg = rows.groupBy("club_id", "season_id").agg(
        F.count_if(F.coalesce("salary_eur", F.lit(0)) > 0).alias("salaried_rows"),
        F.sum(F.coalesce("salary_eur", F.lit(0))).cast("bigint").alias("salary_bill_eur"),
        F.sum(F.coalesce("goals", F.lit(0)) + F.coalesce("assists", F.lit(0))).cast("bigint").alias("contributions"),
        F.sum(F.coalesce("minutes", F.lit(0))).cast("bigint").alias("minutes"))
    def per(den: str):
        return F.when(F.col(den) > 0, r2(F.col("salary_bill_eur") / F.col(den)))

    return agg.select("club_id", "season_id", "salaried_rows", "salary_bill_eur", "contributions", "minutes",
                      per("contributions").alias("salary_per_contribution"),
                      per("minutes").alias("salary_per_minute"))


CLUB_SALARY_EFFICIENCY_SQL = """
WITH a AS (
  SELECT f.club_id, f.season_id, count(*) FILTER (WHERE coalesce(f.salary_eur, 0) > 0) AS salaried_rows,
         CAST(sum(coalesce(f.salary_eur, 0)) AS BIGINT) AS salary_bill_eur,
         CAST(sum(coalesce(f.goals, 0) + coalesce(f.assists, 0)) AS BIGINT) AS contributions,
         CAST(sum(coalesce(f.minutes, 0)) AS BIGINT) AS minutes
  FROM season_facts f JOIN known_players p ON f.player_id = p.player_id GROUP BY 1, 2)
SELECT *, CASE WHEN contributions > 0 THEN round_even(salary_bill_eur / contributions * 100, 0) / 100 END
            AS salary_per_contribution,
          CASE WHEN minutes > 0 THEN round_even(salary_bill_eur / minutes * 100, 0) / 100 END AS salary_per_minute
FROM a
"""
