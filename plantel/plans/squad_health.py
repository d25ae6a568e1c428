"""Injuries of players against the norms of their club and their position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantel.functions.numeric import r2
from plantel.operators.joins import bounded_broadcast, known_player_facts
from plantel.sources.tables import read_table


def injury_risk_watchlist(spark: SparkSession, data_dir: str, seasons: int = 3, times: float = 1.5) -> DataFrame:
    """Players whose injuries per ten matches and days lost over the latest ``seasons``
    both exceed ``times`` the norms of their club and of their position."""
    labels = read_table(spark, data_dir, "season_dim")
    facts = known_player_facts(read_table(spark, data_dir, "season_facts"), read_table(spark, data_dir, "known_players"))
    facts = facts.join(bounded_broadcast(labels), "season_id")
    latest = facts.select("season").distinct().orderBy(F.desc("season")).limit(seasons)
    total = lambda c: F.sum(F.coalesce(c, F.lit(0))).alias(c)
    club_order = F.struct("season", F.coalesce("minutes", F.lit(0)), -F.col("club_id"))
    players = facts.join(F.broadcast(latest), "season", "left_semi").groupBy("player_id", "name", "position").agg(
        total("matches"), total("injuries"), total("last_injury_days"), F.max_by("club_id", club_order).alias("club_id")
    ).withColumnRenamed("last_injury_days", "days_lost")

    # Both norms come from one pass over the players, as sums: ratios of whole numbers
    # are compared by their products, so no rounding decides.
    norms = players.groupingSets([["club_id"], ["position"]], "club_id", "position").agg(
        F.grouping("club_id").alias("by_position"), F.sum("injuries").alias("injuries"),
        F.greatest(F.sum("matches"), F.lit(1)).alias("matches"), F.sum("days_lost").alias("days_lost"),
        F.count(F.lit(1)).alias("players"))
    compared = players.withColumn("at_least_1", F.greatest("matches", F.lit(1))).alias("p")
    above, shown = F.lit(True), {}
    for by_position, kind, key in ((0, "club", "club_id"), (1, "position", "position")):
        norm = norms.where(F.col("by_position") == by_position).alias(kind)
        compared = compared.join(bounded_broadcast(norm), F.col(f"p.{key}").eqNullSafe(F.col(f"{kind}.{key}")))
        of = lambda c, kind=kind: F.col(f"{kind}.{c}")
        above &= ((F.col("p.injuries") * of("matches") > times * of("injuries") * F.col("at_least_1"))
                  & (F.col("p.days_lost") * of("players") > times * of("days_lost")))
        shown[f"{kind}_injuries_per_10"] = r2(of("injuries") / of("matches") * 10)
        shown[f"{kind}_days_lost"] = r2(of("days_lost") / of("players"))
    own = r2(F.col("p.injuries") / F.col("at_least_1") * 10).alias("injuries_per_10")
    in_order = ("club_injuries_per_10", "position_injuries_per_10", "club_days_lost", "position_days_lost")
    return compared.where(above).select(
        *[f"p.{c}" for c in ("player_id", "name", "club_id", "position", "matches", "injuries", "days_lost")], own,
        *[shown[c].alias(c) for c in in_order])


INJURY_RISK_WATCHLIST_SQL = """
WITH f AS (SELECT f.*, p.name, p.position, s.season FROM season_facts f JOIN known_players p ON f.player_id = p.player_id
           JOIN season_dim s ON f.season_id = s.season_id),
r AS (SELECT * FROM f WHERE season IN (SELECT DISTINCT season FROM f ORDER BY season DESC LIMIT 3)),
c AS (SELECT player_id, club_id, row_number() OVER (PARTITION BY player_id
             ORDER BY season DESC, coalesce(minutes, 0) DESC, club_id) AS n FROM r),
p AS (SELECT r.player_id, r.name, c.club_id, r.position, CAST(sum(coalesce(matches, 0)) AS BIGINT) AS matches,
             CAST(sum(coalesce(injuries, 0)) AS BIGINT) AS injuries, CAST(sum(coalesce(last_injury_days, 0)) AS BIGINT) AS days_lost
      FROM r JOIN c ON r.player_id = c.player_id AND c.n = 1 GROUP BY 1, 2, 3, 4),
n AS (SELECT *, injuries / greatest(matches, 1) * 10 AS rate,
             sum(injuries) OVER c / greatest(sum(matches) OVER c, 1) * 10 AS club_rate, avg(days_lost) OVER c AS club_days,
             sum(injuries) OVER o / greatest(sum(matches) OVER o, 1) * 10 AS position_rate, avg(days_lost) OVER o AS position_days
      FROM p WINDOW c AS (PARTITION BY club_id), o AS (PARTITION BY position))
SELECT player_id, name, club_id, position, matches, injuries, days_lost, round_even(rate, 2) AS injuries_per_10,
       round_even(club_rate, 2) AS club_injuries_per_10, round_even(position_rate, 2) AS position_injuries_per_10,
       round_even(club_days, 2) AS club_days_lost, round_even(position_days, 2) AS position_days_lost
FROM n WHERE rate > 1.5 * club_rate AND rate > 1.5 * position_rate AND days_lost > 1.5 * club_days AND days_lost > 1.5 * position_days
"""
