"""What the next crawl should fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantel.operators import records as R
from plantel.operators.identity import person_of
from plantel.operators.joins import bounded_broadcast
from plantel.operators.ranking import number_in_groups
from plantel.operators.warehouse import read_snapshot, write_snapshot
from plantel.plans.crawl_jobs import _CURRENT_SQL, _ROSTER_CTE, current_roster_rows
from plantel.session import new_output_dir
from plantel.sources.pages import current_fetches, read_pages
from plantel.sources.tables import read_table

PLAYER_PAGES = ("profile", "performance", "injuries", "transfers")


def listed_players(roster: DataFrame, year: int = R.SEASON_YEAR) -> DataFrame:
    """One row per player link on the current rosters: the person, the least club that
    lists them, their largest listed value and the addresses of their pages (``pages``)."""
    urls = R.player_page_urls(roster, year)
    pages = F.array(*[F.struct(F.lit(kind).alias("kind"), urls[f"{kind}_url"].alias("url")) for kind in PLAYER_PAGES])
    order = F.struct("club_ord", R.page_number(F.col("url")), "url", "row_ord")
    return roster.groupBy("href").agg(
        F.min("club_ord").alias("club_ord"), F.max("market_value_eur").alias("market_value_eur"),
        F.min_by(pages, order).alias("pages")).withColumn("person", person_of(F.col("href")))


def pages_to_fetch(fetches: DataFrame, players: DataFrame, clubs: DataFrame) -> DataFrame:
    """Every page that is not usable yet (club_ord, kind, url, status, market_value_eur).

    ``fetches`` are the current fetches; ``players`` come from :func:`listed_players`.
    Wanted are all urls crawled so far, the pages of listed players and each club's
    roster, unless that was crawled as numbered pages."""
    people = players.groupBy("person").agg(F.min("club_ord").alias("listed_by"),
                                           F.max("market_value_eur").alias("market_value_eur"))
    page = r"/page/\d+/?$"
    numbered = fetches.where(F.col("url").rlike(page)).select(F.regexp_replace("url", page, "").alias("roster_url")).distinct()
    rosters = clubs.join(numbered, "roster_url", "left_anti").select(
        F.col("roster_url").alias("url"), F.lit("roster").alias("kind"), F.col("club_ord").alias("roster_of"))
    expected = players.select(F.explode("pages").alias("page")).select(
        "page.url", "page.kind", F.lit(None).cast("bigint").alias("roster_of")).unionByName(rosters)
    crawled = fetches.select("url", F.col("url_kind").alias("kind"), F.lit(None).cast("bigint").alias("roster_of"),
                             "least_club_ord", F.col("page_id").isNotNull().alias("has_html"), "is_usable")
    # One row per url, whether it was crawled, expected or both.
    wanted = crawled.unionByName(expected, allowMissingColumns=True).groupBy("url").agg(
        F.coalesce(F.max(F.when(F.col("has_html").isNotNull(), F.col("kind"))), F.min("kind")).alias("kind"),
        F.min("roster_of").alias("roster_of"), F.min("least_club_ord").alias("least_club_ord"),
        F.max("has_html").alias("has_html"), F.max("is_usable").alias("is_usable"))
    status = (F.when(F.col("has_html").isNull(), "missing").when(~F.col("has_html"), "failed").otherwise("blocked"))
    person = F.when(F.col("kind") != "roster", person_of(F.col("url")))
    return (wanted.where(~F.coalesce("is_usable", F.lit(False))).withColumn("person", person)
            .join(bounded_broadcast(people), "person", "left")
            .select(F.coalesce("least_club_ord", "roster_of", "listed_by").alias("club_ord"), "kind", "url",
                    status.alias("status"), "market_value_eur"))


def crawl_refetch_plan(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Plan the next crawl: per club and page kind, the urls that are missing, failed or
    blocked, those of the most valuable players first. Writes the plan and returns it."""
    pages = read_pages(spark, data_dir)
    players = listed_players(current_roster_rows(pages))
    # Rosters are parsed once, though they are needed for addresses, values and clubs.
    players = read_snapshot(spark, write_snapshot(players, new_output_dir(spark, "listed-players")), players.schema)
    todo = pages_to_fetch(current_fetches(pages), players, read_table(spark, data_dir, "club_directory"))
    first = [F.col("market_value_eur").desc_nulls_last(), F.col("url").asc()]
    plan = number_in_groups(todo, ["club_ord", "kind"], first, "priority").select(
        "club_ord", "kind", "priority", "url", "status", "market_value_eur")
    return read_snapshot(spark, write_snapshot(plan, output_dir or new_output_dir(spark, "refetch-plan")), plan.schema)


# Pages of the 2025 season.
CRAWL_REFETCH_PLAN_SQL = _CURRENT_SQL.rstrip() + "," + _ROSTER_CTE + """,
h AS (SELECT href, min(club_ord) AS club, max(market_value_eur) AS v, regexp_extract(href, '/spieler/([0-9]+)', 1) AS person,
             regexp_extract(arg_min(url, (club_ord, page_no, url, row_ord)), '^[^:]+://[^/]+') || href AS page
      FROM rr GROUP BY href),
p AS (SELECT person, min(club) AS club, max(v) AS v FROM h GROUP BY person),
e AS (SELECT page || '/plus/0?saison=2025' AS url, 'profile' AS kind, NULL AS club FROM h
      UNION ALL SELECT replace(page, '/profil/', '/leistungsdaten/') || '/plus/0?saison=2025', 'performance', NULL FROM h
      UNION ALL SELECT replace(page, '/profil/', '/verletzungen/') || '/plus/0?saison=2025', 'injuries', NULL FROM h
      UNION ALL SELECT replace(page, '/profil/', '/transfers/'), 'transfers', NULL FROM h
      UNION ALL SELECT roster_url, 'roster', club_ord FROM club_directory d
                WHERE NOT EXISTS (SELECT 1 FROM cur WHERE regexp_replace(cur.url, '/page/[0-9]+/?$', '') = d.roster_url
                                                      AND cur.url <> d.roster_url)),
m AS (SELECT url, min(kind) AS kind, min(club) AS club FROM e WHERE url NOT IN (SELECT url FROM cur) GROUP BY url),
u AS (SELECT (SELECT min(club_ord) FROM crawled_pages c WHERE c.url = cur.url) AS club, url_kind AS kind, url,
             CASE WHEN page_id IS NULL THEN 'failed' ELSE 'blocked' END AS status FROM cur WHERE NOT is_usable
      UNION ALL SELECT club, kind, url, 'missing' FROM m),
v AS (SELECT coalesce(u.club, p.club) AS club_ord, kind, url, status, p.v AS market_value_eur
      FROM u LEFT JOIN p ON u.kind <> 'roster' AND regexp_extract(u.url, '/spieler/([0-9]+)', 1) = p.person)
SELECT club_ord, kind, CAST(row_number() OVER (PARTITION BY club_ord, kind ORDER BY market_value_eur DESC NULLS LAST, url) AS INTEGER)
         AS priority, url, status, market_value_eur FROM v
"""
