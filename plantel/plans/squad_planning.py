"""Reports for planning a squad: expiring contracts, turnover and pricing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantel.functions.numeric import nz, r0
from plantel.operators.joins import bounded_broadcast
from plantel.sources.tables import read_table


def contract_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per club and season, players whose contract ends within the season
    (1 July to 30 June) and their listed value, academy and signed apart."""
    facts = read_table(spark, data_dir, "season_facts")
    seasons = bounded_broadcast(read_table(spark, data_dir, "season_dim"))
    players = bounded_broadcast(read_table(spark, data_dir, "known_players").select("player_id", "is_academy"))
    day = lambda at, month, day: F.make_date(F.substring("season", at, 4).cast("int"), F.lit(month), F.lit(day))
    at_risk = F.coalesce(F.col("contract_end").between(day(1, 7, 1), day(6, 6, 30)), F.lit(False))
    academy = F.coalesce("is_academy", F.lit(False))
    value = nz("market_value_eur")
    total = lambda which, what: F.sum(F.when(at_risk & which, what).otherwise(0)).cast("bigint")
    return (facts.join(seasons, "season_id").join(players, "player_id", "left").groupBy("club_id", "season_id").agg(
        total(academy, F.lit(1)).alias("academy_players"), total(academy, value).alias("academy_value_eur"),
        total(~academy, F.lit(1)).alias("signed_players"), total(~academy, value).alias("signed_value_eur"),
        total(F.lit(True), value).alias("at_risk_value_eur")))


CONTRACT_VALUE_AT_RISK_SQL = """
WITH s AS (SELECT season_id, make_date(CAST(substr(season, 1, 4) AS INT), 7, 1) AS first_day,
                  make_date(CAST(substr(season, 6, 4) AS INT), 6, 30) AS last_day FROM season_dim),
r AS (SELECT f.club_id, f.season_id, f.contract_end BETWEEN s.first_day AND s.last_day AS ends,
             p.is_academy IS TRUE AS academy, coalesce(f.market_value_eur, 0) AS eur
      FROM season_facts f JOIN s USING (season_id) LEFT JOIN known_players p USING (player_id))
SELECT club_id, season_id, count(*) FILTER (ends AND academy) AS academy_players,
       CAST(coalesce(sum(eur) FILTER (ends AND academy), 0) AS BIGINT) AS academy_value_eur,
       count(*) FILTER (ends AND NOT academy) AS signed_players,
       CAST(coalesce(sum(eur) FILTER (ends AND NOT academy), 0) AS BIGINT) AS signed_value_eur,
       CAST(coalesce(sum(eur) FILTER (ends), 0) AS BIGINT) AS at_risk_value_eur
FROM r GROUP BY club_id, season_id
"""


def squad_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players whom each club kept, gained and lost since its previous season,
    and their listed value. A club's first season has NULLs.

    A player's own neighbouring seasons at the club say whether they stayed, so
    squads are never joined with each other."""
    seasons = bounded_broadcast(read_table(spark, data_dir, "season_dim"))
    rows = (read_table(spark, data_dir, "season_facts").join(seasons, "season_id")
            .select("club_id", "season_id", "season", "player_id", nz("market_value_eur").alias("eur")))
    of_club = Window.partitionBy("club_id").orderBy("season", "season_id")
    at_club = Window.partitionBy("club_id", "player_id").orderBy("season", "season_id")
    played = (rows.select("club_id", "season_id", "season").distinct()
              .select("club_id", "season_id", F.lag("season_id").over(of_club).alias("prev_season_id"),
                      F.lead("season_id").over(of_club).alias("next_season_id")))
    moves = (rows.withColumn("before", F.lag("season_id").over(at_club)).withColumn("after", F.lead("season_id").over(at_club))
             .join(played, ["club_id", "season_id"]))
    stayed = F.col("before").eqNullSafe(F.col("prev_season_id"))
    here = F.struct("season_id", F.when(stayed, "kept").otherwise("joined").alias("move"))
    left = F.when(~F.col("after").eqNullSafe(F.col("next_season_id")),
                  F.struct(F.col("next_season_id").alias("season_id"), F.lit("departed").alias("move")))
    counted = (moves.select("club_id", "eur", F.explode(F.array_compact(F.array(here, left))).alias("m"))
               .groupBy("club_id", F.col("m.season_id").alias("season_id"))
               .agg(*(F.count_if(F.col("m.move") == m).alias(m) for m in ("kept", "joined", "departed")),
                    *(F.sum(F.when(F.col("m.move") == m, F.col("eur")).otherwise(0)).cast("bigint").alias(f"{m}_value_eur")
                      for m in ("joined", "departed"))))
    known = lambda c: F.when(F.col("prev_season_id").isNotNull(), F.col(c)).alias(c)
    return played.join(counted, ["club_id", "season_id"]).select(
        "club_id", "season_id", "prev_season_id",
        *map(known, ("kept", "joined", "departed", "joined_value_eur", "departed_value_eur")))


SQUAD_TURNOVER_SQL = """
WITH f AS (SELECT club_id, season_id, season, player_id, coalesce(market_value_eur, 0) AS eur
           FROM season_facts JOIN season_dim USING (season_id)),
c AS (SELECT club_id, season_id, lag(season_id) OVER (PARTITION BY club_id ORDER BY season) AS prev
      FROM (SELECT DISTINCT club_id, season_id, season FROM f)),
n AS (SELECT c.club_id, c.season_id, count(o.player_id) AS kept, count(*) - count(o.player_id) AS joined,
             sum(CASE WHEN o.player_id IS NULL THEN f.eur ELSE 0 END) AS eur
      FROM c JOIN f USING (club_id, season_id)
      LEFT JOIN f o ON o.club_id = c.club_id AND o.season_id = c.prev AND o.player_id = f.player_id GROUP BY ALL),
g AS (SELECT c.club_id, c.season_id, count(*) AS departed, sum(o.eur) AS eur
      FROM c JOIN f o ON o.club_id = c.club_id AND o.season_id = c.prev
      WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.club_id = c.club_id AND f.season_id = c.season_id
                        AND f.player_id = o.player_id) GROUP BY ALL)
SELECT c.club_id, c.season_id, c.prev AS prev_season_id, CASE WHEN prev IS NOT NULL THEN n.kept END AS kept,
       CASE WHEN prev IS NOT NULL THEN n.joined END AS joined,
       CASE WHEN prev IS NOT NULL THEN coalesce(g.departed, 0) END AS departed,
       CAST(CASE WHEN prev IS NOT NULL THEN n.eur END AS BIGINT) AS joined_value_eur,
       CAST(CASE WHEN prev IS NOT NULL THEN coalesce(g.eur, 0) END AS BIGINT) AS departed_value_eur
FROM c JOIN n USING (club_id, season_id) LEFT JOIN g USING (club_id, season_id)
"""


def position_value_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valued player's price per goal contribution and per minute against
    the medians of their position and season: over, under or mixed."""
    players = bounded_broadcast(read_table(spark, data_dir, "known_players").select("player_id", "position"))
    value, scored = F.col("market_value_eur").cast("double"), nz("goals") + nz("assists")
    rows = (read_table(spark, data_dir, "season_facts").where("market_value_eur > 0").join(players, "player_id")
            .select("player_id", "club_id", "season_id", "position",
                    F.when(scored != 0, r0(value / scored)).alias("per_contribution"),
                    F.when(nz("minutes") != 0, value / nz("minutes")).alias("per_minute")))
    medians = rows.groupBy(F.col("position").alias("of_position"), F.col("season_id").alias("of_season")).agg(
        F.median("per_contribution").alias("median_per_contribution"), F.median("per_minute").alias("median_per_minute"))
    dear = F.array_compact(F.array(F.col("per_contribution") > F.col("median_per_contribution"),
                                   F.col("per_minute") > F.col("median_per_minute")))
    cheap = F.array_compact(F.array(F.col("per_contribution") < F.col("median_per_contribution"),
                                    F.col("per_minute") < F.col("median_per_minute")))
    pricing = (F.when(F.size(dear) == 0, None).when(F.forall(dear, lambda x: x), "over")
               .when(F.forall(cheap, lambda x: x), "under").otherwise("mixed"))
    same = F.col("position").eqNullSafe(F.col("of_position")) & (F.col("season_id") == F.col("of_season"))
    return rows.join(medians, same).select(
        "player_id", "club_id", "season_id", "position",
        nz("per_contribution").cast("bigint").alias("value_per_contribution"), "median_per_contribution",
        F.coalesce("per_minute", F.lit(0.0)).alias("value_per_minute"), "median_per_minute", pricing.alias("pricing"))


POSITION_VALUE_BENCHMARK_SQL = """
WITH r AS (SELECT f.player_id, f.club_id, f.season_id, p.position,
                  round_even(f.market_value_eur / nullif(coalesce(f.goals, 0) + coalesce(f.assists, 0), 0), 0) AS c,
                  f.market_value_eur / nullif(f.minutes, 0) AS m
           FROM season_facts f JOIN known_players p USING (player_id) WHERE f.market_value_eur > 0),
b AS (SELECT position, season_id, median(c) AS mc, median(m) AS mm FROM r GROUP BY ALL)
SELECT r.player_id, r.club_id, r.season_id, r.position, CAST(coalesce(c, 0) AS BIGINT) AS value_per_contribution,
       mc AS median_per_contribution, coalesce(m, 0) AS value_per_minute, mm AS median_per_minute,
       CASE WHEN c IS NULL AND m IS NULL THEN NULL
            WHEN coalesce(c > mc, true) AND coalesce(m > mm, true) THEN 'over'
            WHEN coalesce(c < mc, true) AND coalesce(m < mm, true) THEN 'under' ELSE 'mixed' END AS pricing
FROM r JOIN b ON r.season_id = b.season_id AND r.position IS NOT DISTINCT FROM b.position
"""
