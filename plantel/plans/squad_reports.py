"""Squad reports over the warehouse: cost, size, age, injuries, agencies,
academy share, top contributors, value history and contract expiries.

All are grouped aggregations with partial (map-side) aggregation, so a
club or season holding a large share of rows is combined on each executor
before the shuffle. Dimension lookups join a size-checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantel.functions.numeric import nz, r0, r2
from plantel.functions.text import ustrip
from plantel.operators.joins import bounded_broadcast
from plantel.sources.tables import read_table


def _club_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """club_id -> trimmed directory name (one row per club_ord)."""
    clubs = read_table(spark, data_dir, "club_directory")
    return bounded_broadcast(clubs.select(F.col("club_ord").alias("club_id"),
                                          ustrip(F.col("club")).alias("club")))


def _season_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return bounded_broadcast(read_table(spark, data_dir, "season_dim"))


def squad_cost_by_club_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per club and season: squad size, listed value, salary bill, goal
    contributions and listed value per contribution."""
    facts = read_table(spark, data_dir, "season_facts")
    agg = (facts.groupBy("club_id", "season_id")
           .agg(F.countDistinct("player_id").alias("players"),
                F.sum(nz("market_value_eur")).cast("bigint").alias("total_value_eur"),
                F.sum(nz("salary_eur")).cast("bigint").alias("salary_bill_eur"),
                F.sum(nz("goals") + nz("assists")).cast("bigint").alias("contributions")))
    agg = agg.withColumn("value_per_contribution", F.when(
        F.col("contributions") != 0,
        r0(F.col("total_value_eur").cast("double") / F.col("contributions"))))
    return (agg.join(_club_names(spark, data_dir), "club_id", "left")
            .join(_season_labels(spark, data_dir), "season_id", "left")
            .select("club_id", "season_id", "club", "season", "players", "total_value_eur",
                    "salary_bill_eur", "contributions", "value_per_contribution"))


_TRIM_CLUB_SQL = "regexp_replace(c.club, '^\\s+|\\s+$', '', 'g')"

SQUAD_COST_BY_CLUB_SEASON_SQL = f"""
WITH a AS (
  SELECT club_id, season_id, count(DISTINCT player_id) AS players,
         CAST(sum(coalesce(market_value_eur, 0)) AS BIGINT) AS total_value_eur,
         CAST(sum(coalesce(salary_eur, 0)) AS BIGINT) AS salary_bill_eur,
         CAST(sum(coalesce(goals, 0) + coalesce(assists, 0)) AS BIGINT) AS contributions
  FROM season_facts GROUP BY club_id, season_id)
SELECT a.club_id, a.season_id, {_TRIM_CLUB_SQL} AS club, s.season, a.players, a.total_value_eur,
       a.salary_bill_eur, a.contributions,
       CAST(CASE WHEN a.contributions <> 0 THEN round_even(a.total_value_eur / a.contributions, 0) END AS BIGINT)
         AS value_per_contribution
FROM a LEFT JOIN club_directory c ON a.club_id = c.club_ord
       LEFT JOIN season_dim s ON a.season_id = s.season_id
"""


def squad_size_by_club_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players and fact rows per club and season."""
    facts = read_table(spark, data_dir, "season_facts")
    agg = facts.groupBy("club_id", "season_id").agg(
        F.countDistinct("player_id").alias("players"), F.count(F.lit(1)).alias("rows"))
    return (agg.join(_club_names(spark, data_dir), "club_id", "left")
            .join(_season_labels(spark, data_dir), "season_id", "left")
            .select("club_id", "season_id", "club", "season", "players", "rows"))


SQUAD_SIZE_BY_CLUB_SEASON_SQL = f"""
WITH a AS (SELECT club_id, season_id, count(DISTINCT player_id) AS players, count(*) AS rows
           FROM season_facts GROUP BY club_id, season_id)
SELECT a.club_id, a.season_id, {_TRIM_CLUB_SQL} AS club, s.season, a.players, a.rows
FROM a LEFT JOIN club_directory c ON a.club_id = c.club_ord
       LEFT JOIN season_dim s ON a.season_id = s.season_id
"""


def squad_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squad age per club and season over known ages (above 0): mean,
    youngest, oldest and players under 21."""
    facts = read_table(spark, data_dir, "season_facts")
    known_age = F.when(F.col("age") > 0, F.col("age"))
    return (facts.groupBy("club_id", "season_id")
            .agg(F.countDistinct("player_id").alias("players"),
                 F.count(known_age).alias("known_ages"),
                 r2(F.avg(known_age)).alias("mean_age"),
                 F.min(known_age).alias("min_age"),
                 F.max(known_age).alias("max_age"),
                 F.countDistinct(F.when(known_age < 21, F.col("player_id"))).alias("under_21")))


SQUAD_AGE_PROFILE_SQL = """
SELECT club_id, season_id, count(DISTINCT player_id) AS players,
       count(CASE WHEN age > 0 THEN age END) AS known_ages,
       CAST(round_even(avg(CASE WHEN age > 0 THEN age END) * 100, 0) / 100 AS DOUBLE) AS mean_age,
       min(CASE WHEN age > 0 THEN age END) AS min_age,
       max(CASE WHEN age > 0 THEN age END) AS max_age,
       count(DISTINCT CASE WHEN age > 0 AND age < 21 THEN player_id END) AS under_21
FROM season_facts GROUP BY club_id, season_id
"""


def injury_burden_by_club(spark: SparkSession, data_dir: str) -> DataFrame:
    """Injuries per club and season: total, players injured, days lost and
    injuries per ten matches."""
    facts = read_table(spark, data_dir, "season_facts")
    agg = facts.groupBy("club_id", "season_id").agg(
        F.sum(nz("injuries")).cast("bigint").alias("injuries"),
        F.countDistinct(F.when(nz("injuries") > 0, F.col("player_id"))).alias("injured_players"),
        F.sum(nz("last_injury_days")).cast("bigint").alias("days_lost"),
        F.sum(nz("matches")).alias("__matches"))
    den = F.when(F.col("__matches") == 0, F.lit(1)).otherwise(F.col("__matches"))
    return agg.select("club_id", "season_id", "injuries", "injured_players", "days_lost",
                      r2(F.col("injuries").cast("double") / den * 10).alias("injuries_per_10"))


INJURY_BURDEN_BY_CLUB_SQL = """
WITH a AS (
  SELECT club_id, season_id, CAST(sum(coalesce(injuries, 0)) AS BIGINT) AS injuries,
         count(DISTINCT CASE WHEN coalesce(injuries, 0) > 0 THEN player_id END) AS injured_players,
         CAST(sum(coalesce(last_injury_days, 0)) AS BIGINT) AS days_lost,
         sum(coalesce(matches, 0)) AS m
  FROM season_facts GROUP BY club_id, season_id)
SELECT club_id, season_id, injuries, injured_players, days_lost,
       CAST(round_even(injuries / (CASE WHEN m = 0 THEN 1 ELSE m END) * 10 * 100, 0) / 100 AS DOUBLE)
         AS injuries_per_10
FROM a
"""


def agency_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed value and players each agency represents per season, with the
    agency's most valuable player."""
    facts = read_table(spark, data_dir, "season_facts")
    players = read_table(spark, data_dir, "known_players")
    agency = ustrip(F.col("agency"))
    dim = players.select("player_id", F.when(agency.isNull() | (agency == ""), F.lit("Sin agente"))
                         .otherwise(agency).alias("agency"))
    rows = facts.select("player_id", "season_id", "market_value_eur").join(
        bounded_broadcast(dim), "player_id", "inner")
    value = nz("market_value_eur")
    return (rows.groupBy("agency", "season_id")
            .agg(F.countDistinct("player_id").alias("players"),
                 F.sum(value).cast("bigint").alias("total_value_eur"),
                 F.max_by("player_id", F.struct(value, -F.col("player_id"))).alias("top_player_id")))


AGENCY_PORTFOLIO_SQL = """
WITH r AS (
  SELECT f.player_id, f.season_id, coalesce(f.market_value_eur, 0) AS v,
         CASE WHEN p.agency IS NULL OR regexp_replace(p.agency, '^\\s+|\\s+$', '', 'g') = '' THEN 'Sin agente'
              ELSE regexp_replace(p.agency, '^\\s+|\\s+$', '', 'g') END AS agency
  FROM season_facts f JOIN known_players p ON f.player_id = p.player_id)
SELECT agency, season_id, count(DISTINCT player_id) AS players, CAST(sum(v) AS BIGINT) AS total_value_eur,
       first(player_id ORDER BY v DESC, player_id ASC) AS top_player_id
FROM r GROUP BY agency, season_id
"""


def academy_share_by_club(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per club and season: players, academy players and the academy's share
    of minutes played."""
    facts = read_table(spark, data_dir, "season_facts")
    players = read_table(spark, data_dir, "known_players")
    dim = players.select("player_id", F.coalesce("is_academy", F.lit(False)).alias("academy"))
    rows = facts.select("player_id", "club_id", "season_id", "minutes").join(
        bounded_broadcast(dim), "player_id", "inner")
    agg = rows.groupBy("club_id", "season_id").agg(
        F.countDistinct("player_id").alias("players"),
        F.countDistinct(F.when(F.col("academy"), F.col("player_id"))).alias("academy_players"),
        F.sum(F.when(F.col("academy"), nz("minutes")).otherwise(F.lit(0))).alias("__am"),
        F.sum(nz("minutes")).alias("__m"))
    pct = F.when(F.col("__m") != 0, r2(F.col("__am").cast("double") / F.col("__m") * 100))
    return agg.select("club_id", "season_id", "players", "academy_players",
                      pct.alias("academy_minutes_pct"))


ACADEMY_SHARE_BY_CLUB_SQL = """
WITH r AS (SELECT f.player_id, f.club_id, f.season_id, coalesce(f.minutes, 0) AS m,
                  coalesce(p.is_academy, false) AS a
           FROM season_facts f JOIN known_players p ON f.player_id = p.player_id),
g AS (SELECT club_id, season_id, count(DISTINCT player_id) AS players,
             count(DISTINCT CASE WHEN a THEN player_id END) AS academy_players,
             sum(CASE WHEN a THEN m ELSE 0 END) AS am, sum(m) AS tm
      FROM r GROUP BY club_id, season_id)
SELECT club_id, season_id, players, academy_players,
       CAST(CASE WHEN tm <> 0 THEN round_even(am / tm * 100 * 100, 0) / 100 END AS DOUBLE) AS academy_minutes_pct
FROM g
"""


def top_contributors_per_season(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` players with most goals plus assists in each season.

    The rank filter lets Spark insert a per-partition group limit before the
    shuffle by season, so each season's shuffle carries at most ``k`` rows
    per map partition however many players it has.
    """
    facts = read_table(spark, data_dir, "season_facts")
    players = read_table(spark, data_dir, "known_players")
    per = (facts.groupBy("player_id", "season_id")
           .agg(F.sum(nz("goals")).cast("bigint").alias("goals"),
                F.sum(nz("assists")).cast("bigint").alias("assists"))
           .withColumn("contributions", F.col("goals") + F.col("assists")))
    w = Window.partitionBy("season_id").orderBy(
        F.desc("contributions"), F.desc("goals"), F.asc("player_id"))
    top = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    names = bounded_broadcast(players.select("player_id", "name"))
    return (top.join(names, "player_id", "left")
            .select("season_id", F.col("rank").cast("int"), "player_id", "name",
                    "goals", "assists", "contributions"))


TOP_CONTRIBUTORS_PER_SEASON_SQL = """
WITH per AS (SELECT player_id, season_id, CAST(sum(coalesce(goals, 0)) AS BIGINT) AS goals,
                    CAST(sum(coalesce(assists, 0)) AS BIGINT) AS assists
             FROM season_facts GROUP BY player_id, season_id),
r AS (SELECT *, goals + assists AS contributions,
             row_number() OVER (PARTITION BY season_id ORDER BY goals + assists DESC, goals DESC, player_id) AS rank
      FROM per)
SELECT r.season_id, CAST(r.rank AS INTEGER) AS rank, r.player_id, p.name, r.goals, r.assists, r.contributions
FROM r LEFT JOIN known_players p ON r.player_id = p.player_id WHERE r.rank <= 10
"""


def season_value_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's listed value per season and its change against the
    previous season the player appears in (by season label)."""
    facts = read_table(spark, data_dir, "season_facts")
    per = (facts.groupBy("player_id", "season_id")
           .agg(F.max("market_value_eur").alias("value_eur"))
           .join(_season_labels(spark, data_dir), "season_id", "left"))
    w = Window.partitionBy("player_id").orderBy(F.col("season").asc_nulls_first(), "season_id")
    return (per.withColumn("prev_season_id", F.lag("season_id").over(w))
            .withColumn("prev_value_eur", F.lag("value_eur").over(w))
            .select("player_id", "season_id", "value_eur", "prev_season_id", "prev_value_eur",
                    (F.col("value_eur") - F.col("prev_value_eur")).alias("change_eur")))


SEASON_VALUE_CHANGE_SQL = """
WITH per AS (SELECT f.player_id, f.season_id, max(f.market_value_eur) AS value_eur
             FROM season_facts f GROUP BY f.player_id, f.season_id),
l AS (SELECT per.*, s.season FROM per LEFT JOIN season_dim s ON per.season_id = s.season_id)
SELECT player_id, season_id, value_eur,
       lag(season_id) OVER w AS prev_season_id, lag(value_eur) OVER w AS prev_value_eur,
       value_eur - lag(value_eur) OVER w AS change_eur
FROM l WINDOW w AS (PARTITION BY player_id ORDER BY season NULLS FIRST, season_id)
"""


def player_club_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's clubs in season order (consecutive repeats removed, a
    return to an earlier club kept), seasons played, first and last season."""
    facts = read_table(spark, data_dir, "season_facts").select("player_id", "club_id", "season_id")
    rows = facts.join(_season_labels(spark, data_dir), "season_id", "left")
    w = Window.partitionBy("player_id").orderBy(F.col("season").asc_nulls_first(), "club_id")
    rows = rows.withColumn("__prev", F.lag("club_id").over(w)).withColumn(
        "__pos", F.row_number().over(w))
    changes = F.when(F.col("__prev").isNull() | (F.col("__prev") != F.col("club_id")),
                     F.struct("__pos", "club_id"))
    agg = rows.groupBy("player_id").agg(
        F.sort_array(F.collect_list(changes)).alias("__c"),
        F.countDistinct("season_id").alias("seasons"),
        F.min("season").alias("first_season"), F.max("season").alias("last_season"))
    names = bounded_broadcast(read_table(spark, data_dir, "known_players").select("player_id", "name"))
    return (agg.join(names, "player_id", "left")
            .select("player_id", "name", F.transform("__c", lambda s: s["club_id"]).alias("clubs"),
                    "seasons", "first_season", "last_season"))


PLAYER_CLUB_HISTORY_SQL = """
WITH r AS (SELECT f.player_id, f.club_id, f.season_id, s.season,
                  lag(f.club_id) OVER (PARTITION BY f.player_id ORDER BY s.season NULLS FIRST, f.club_id) AS prev,
                  row_number() OVER (PARTITION BY f.player_id ORDER BY s.season NULLS FIRST, f.club_id) AS pos
           FROM season_facts f LEFT JOIN season_dim s ON f.season_id = s.season_id),
a AS (SELECT player_id,
             list(club_id ORDER BY pos) FILTER (WHERE prev IS NULL OR prev <> club_id) AS clubs,
             count(DISTINCT season_id) AS seasons, min(season) AS first_season, max(season) AS last_season
      FROM r GROUP BY player_id)
SELECT a.player_id, p.name, a.clubs, a.seasons, a.first_season, a.last_season
FROM a LEFT JOIN known_players p ON a.player_id = p.player_id
"""


def contract_expiry_watchlist(spark: SparkSession, data_dir: str,
                              season: str | None = None) -> DataFrame:
    """Fact rows of one season whose contract ends within that season
    (1 July to 30 June), with days left from 1 July. The default season is
    the latest label the fact table uses."""
    facts = read_table(spark, data_dir, "season_facts")
    seasons = _season_labels(spark, data_dir)
    if season is None:
        used = facts.select("season_id").distinct().join(seasons, "season_id")
        target = used.agg(F.max("season").alias("season"))
    else:
        target = spark.range(1).select(F.lit(season).alias("season"))
    chosen = seasons.join(target, "season").select(
        "season_id",
        F.make_date(F.substring("season", 1, 4).cast("int"), F.lit(7), F.lit(1)).alias("__start"),
        F.make_date(F.substring("season", 6, 4).cast("int"), F.lit(6), F.lit(30)).alias("__end"))
    rows = facts.join(F.broadcast(chosen), "season_id", "inner").where(
        F.col("contract_end").between(F.col("__start"), F.col("__end")))
    names = bounded_broadcast(read_table(spark, data_dir, "known_players").select("player_id", "name"))
    return (rows.join(names, "player_id", "left")
            .select("player_id", "club_id", "season_id", "name", "contract_end", "market_value_eur",
                    F.datediff("contract_end", "__start").cast("int").alias("days_left")))


CONTRACT_EXPIRY_WATCHLIST_SQL = """
WITH t AS (SELECT max(s.season) AS season FROM season_dim s
           WHERE s.season_id IN (SELECT season_id FROM season_facts)),
c AS (SELECT s.season_id, make_date(CAST(substr(s.season, 1, 4) AS INT), 7, 1) AS st,
             make_date(CAST(substr(s.season, 6, 4) AS INT), 6, 30) AS en
      FROM season_dim s JOIN t ON s.season = t.season)
SELECT f.player_id, f.club_id, f.season_id, p.name, f.contract_end, f.market_value_eur,
       CAST(f.contract_end - c.st AS INTEGER) AS days_left
FROM season_facts f JOIN c ON f.season_id = c.season_id
     LEFT JOIN known_players p ON f.player_id = p.player_id
WHERE f.contract_end BETWEEN c.st AND c.en
"""


def approx_value_quantiles_by_position(spark: SparkSession, data_dir: str,
                                       accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 90th percentile of listed value per position
    over valued rows, from mergeable quantile sketches (partial aggregation,
    so a dominant position is combined on each executor)."""
    facts = read_table(spark, data_dir, "season_facts").where(F.col("market_value_eur") > 0)
    players = read_table(spark, data_dir, "known_players").select("player_id", "position")
    rows = facts.select("player_id", "market_value_eur").join(bounded_broadcast(players), "player_id")
    q = F.percentile_approx("market_value_eur", [0.25, 0.5, 0.75, 0.9], accuracy)
    agg = rows.groupBy("position").agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
    return agg.select("position", "n", *[F.col("__q")[i].cast("bigint").alias(n)
                                         for i, n in enumerate(["p25", "p50", "p75", "p90"])])
