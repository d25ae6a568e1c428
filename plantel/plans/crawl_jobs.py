"""Jobs over the stored crawl: fetch health, roster rows and the four
player pages, decoded into typed attributes.

Fetch-health jobs use the fetch index alone (narrow columns, a JVM regular
expression, no Python). Page jobs read each page once: the Python pass
emits narrow extracted rows with the header test, and the current fetch of
each url is chosen over those rows, so page bodies are never shuffled.
Groupings by club or by pair of clubs aggregate partially before the
shuffle, so the focus club's large share of rows is combined on each
executor first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantel.functions.html import DATA_HEADER_PATTERN, NO_ELEMENTS_PATTERN
from plantel.functions.text import ustrip
from plantel.operators import extract as X
from plantel.operators import records as R
from plantel.operators.joins import bounded_broadcast
from plantel.sources.pages import current_fetches, read_pages
from plantel.sources.tables import read_table



def _club_names(spark: SparkSession, data_dir: str) -> DataFrame:
    clubs = read_table(spark, data_dir, "club_directory")
    return bounded_broadcast(clubs.select("club_ord", ustrip(F.col("club")).alias("club")))


def _current(pages: DataFrame, kind: str, usable_only: bool = True) -> DataFrame:
    """Current fetches of one page kind with their extracted fields, from
    one scan of that kind's pages."""
    cur = X.current_extracted(pages, [kind])
    if usable_only:
        cur = cur.where(F.col("is_usable"))
    return X.KIND_FIELDS[kind](cur)


def current_roster_rows(pages: DataFrame) -> DataFrame:
    """Typed player rows of every current, usable roster page."""
    return R.roster_player_rows(_current(pages, "roster"))


# ------------------------------------------------------------- fetch health

def latest_page_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every crawled url, the fetch later steps read (its latest fetch
    with HTML), the number of fetches and whether the page is usable."""
    cur = current_fetches(read_pages(spark, data_dir))
    return cur.select("url", "page_id", "kind", "club_ord", "fetched_at", "fetch_count", "is_usable")


def crawl_health_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per club and page kind: urls crawled, usable, blocked by a challenge
    page, never fetched with HTML, and fetched more than once."""
    cur = current_fetches(read_pages(spark, data_dir))
    has = F.col("page_id").isNotNull()
    agg = cur.groupBy(F.col("url_club_ord").alias("club_ord"), F.col("url_kind").alias("kind")).agg(
        F.count(F.lit(1)).alias("urls"),
        F.count_if(F.col("is_usable")).alias("usable"),
        F.count_if(has & ~F.col("is_usable")).alias("blocked"),
        F.count_if(~has).alias("failed"),
        F.count_if(F.col("fetch_count") > 1).alias("refetched"))
    return (agg.join(_club_names(spark, data_dir), "club_ord", "left")
            .select("club_ord", "club", "kind", "urls", "usable", "blocked", "failed", "refetched"))


# ------------------------------------------------------------------ roster

def roster_player_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each club's current roster pages as typed player rows: name, link,
    position, age and listed market value."""
    return current_roster_rows(read_pages(spark, data_dir))


def _first_order():
    return F.struct(R.page_number(F.col("url")), F.col("url"), F.col("row_ord"))


def current_squad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed market value and player count of each club's current roster."""
    rows = current_roster_rows(read_pages(spark, data_dir))
    per_player = rows.groupBy("club_ord", "href").agg(
        F.min_by("market_value_eur", _first_order()).alias("value"))
    agg = per_player.groupBy("club_ord").agg(
        F.count(F.lit(1)).alias("players"),
        F.count_if(F.col("value") > 0).alias("valued_players"),
        F.sum("value").cast("bigint").alias("total_value_eur"))
    return (agg.join(_club_names(spark, data_dir), "club_ord", "left")
            .select("club_ord", "club", "players", "valued_players", "total_value_eur"))


def player_page_urls(spark: SparkSession, data_dir: str, year: int = R.SEASON_YEAR) -> DataFrame:
    """The four player page addresses the crawl must fetch for each roster
    player (one row per player link)."""
    rows = current_roster_rows(read_pages(spark, data_dir))
    urls = R.player_page_urls(rows, year)
    first = F.min_by(F.struct(*[v.alias(k) for k, v in urls.items()]),
                     F.struct("club_ord", R.page_number(F.col("url")), "url", "row_ord"))
    per = rows.groupBy("href").agg(first.alias("u"))
    return per.select("href", *[F.col(f"u.{k}").alias(k) for k in urls])


def crawl_coverage_gaps(spark: SparkSession, data_dir: str, year: int = R.SEASON_YEAR) -> DataFrame:
    """For each roster player, which of the four player pages the crawl is
    missing (never fetched), failed (never returned HTML) or blocked."""
    pages = read_pages(spark, data_dir)
    urls = player_page_urls(spark, data_dir, year)
    expected = urls.select("href", F.explode(F.array(*[
        F.struct(F.lit(k).alias("kind"), F.col(f"{k}_url").alias("url"))
        for k in ("profile", "performance", "injuries", "transfers")])).alias("e")).select(
        "href", "e.kind", "e.url")
    cur = current_fetches(pages).select("url", F.col("page_id").alias("__pid"), "is_usable")
    joined = expected.join(cur, "url", "left")
    status = (F.when(F.col("is_usable").isNull(), F.lit("missing"))
              .when(F.col("__pid").isNull(), F.lit("failed"))
              .otherwise(F.lit("blocked")))
    return (joined.where(F.col("is_usable").isNull() | ~F.col("is_usable"))
            .select("href", "kind", "url", status.alias("status")))


def mid_season_roster_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players listed on the current rosters of two or more clubs."""
    rows = current_roster_rows(read_pages(spark, data_dir))
    per = rows.groupBy("href").agg(
        F.array_sort(F.collect_set("club_ord")).alias("clubs"),
        F.min_by("name", F.struct("club_ord", R.page_number(F.col("url")), "url", "row_ord")).alias("name"))
    movers = per.where(F.size("clubs") >= 2)
    exploded = movers.select("href", F.posexplode("clubs").alias("pos", "club_ord"))
    named = exploded.join(_club_names(spark, data_dir), "club_ord", "left").groupBy("href").agg(
        F.sort_array(F.collect_list(F.struct("pos", "club"))).alias("__n"))
    return movers.join(named, "href").select(
        "href", "name", "clubs", F.transform("__n", lambda s: s["club"]).alias("club_names"))


def roster_name_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One roster row per player name: the first in club order, then page
    and row order, as the record batch keeps it; namesakes collapse."""
    rows = current_roster_rows(read_pages(spark, data_dir))
    clubs = _club_names(spark, data_dir)
    rows = rows.join(clubs, "club_ord", "inner")
    order = F.struct("club_ord", R.page_number(F.col("url")), "url", "row_ord")
    per = rows.groupBy("name").agg(
        F.min_by(F.struct("club_ord", "club", "href"), order).alias("f"),
        F.count(F.lit(1)).alias("appearances"))
    return per.select("name", "f.club_ord", "f.club", "f.href", "appearances")


def roster_value_vs_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current roster player's listed value against the last value the
    warehouse holds under the same name."""
    rows = current_roster_rows(read_pages(spark, data_dir))
    roster = rows.groupBy("name").agg(
        F.min_by("market_value_eur", F.struct("club_ord", "url", "row_ord")).alias("roster_value_eur"))
    facts = read_table(spark, data_dir, "season_facts").select("player_id", "season_id", "market_value_eur")
    players = bounded_broadcast(read_table(spark, data_dir, "known_players").select("player_id", "name"))
    seasons = bounded_broadcast(read_table(spark, data_dir, "season_dim"))
    wh = (facts.join(players, "player_id").join(seasons, "season_id", "left")
          .groupBy("name").agg(F.max_by(F.struct("season", "market_value_eur"),
                                        F.struct("season", "market_value_eur")).alias("w")))
    return (roster.join(wh, "name", "left")
            .select("name", "roster_value_eur", F.col("w.market_value_eur").alias("warehouse_value_eur"),
                    F.col("w.season").alias("last_season"),
                    (F.col("roster_value_eur") - F.col("w.market_value_eur")).alias("change_eur")))


def namesake_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names shared by different people - two or more warehouse ids, or two
    or more roster links - which a name-keyed load would merge."""
    known = read_table(spark, data_dir, "known_players").groupBy("name").agg(
        F.countDistinct("player_id").alias("known_ids"))
    rows = current_roster_rows(read_pages(spark, data_dir))
    roster = rows.groupBy("name").agg(F.countDistinct("href").alias("roster_links"),
                                      F.countDistinct("club_ord").alias("clubs"))
    both = known.join(roster, "name", "full_outer").select(
        "name", F.coalesce("known_ids", F.lit(0)).alias("known_ids"),
        F.coalesce("roster_links", F.lit(0)).alias("roster_links"),
        F.coalesce("clubs", F.lit(0)).alias("clubs"))
    return both.where((F.col("known_ids") >= 2) | (F.col("roster_links") >= 2))


def approx_distinct_players_by_club(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct players listed per club over every usable roster
    fetch, from one theta sketch per club, merged across executors. A sketch
    of this size is exact for clubs of up to about ten thousand players."""
    pages = read_pages(spark, data_dir)
    usable = X.extract_fetches(pages, ["roster"]).where(F.col("has_header"))
    rows = R.roster_player_rows(X.roster_fields(usable)).select("club_ord", "href")
    return rows.groupBy("club_ord").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("href", 14)).cast("bigint").alias("approx_players"))


# ----------------------------------------------------------- player pages

def profile_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Height, strong foot, contract end, agency and secondary positions of
    every current profile page, with the crawl's defaults."""
    pages = read_pages(spark, data_dir)
    return R.profile_attributes(_current(pages, "profile", usable_only=False))


def season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season totals (matches, goals, assists, minutes, cards, goals
    conceded, clean sheets) of every usable current performance page."""
    pages = read_pages(spark, data_dir)
    return R.season_totals(_current(pages, "performance"))


def injury_summary(spark: SparkSession, data_dir: str,
                   season_token: str = R.SEASON_TOKEN) -> DataFrame:
    """The season's injury count and the latest injury with its days out,
    for every usable current injuries page."""
    pages = read_pages(spark, data_dir)
    return R.injury_summary(_current(pages, "injuries"), season_token)


def _current_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = read_pages(spark, data_dir)
    return _current(pages, "transfers", usable_only=False)


def transfer_history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered transfer rows of every current transfer page: origin club,
    destination club and the row's text."""
    return R.transfer_history_rows(_current_transfers(spark, data_dir))


def transfer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves between pairs of clubs over the current transfer pages, with
    the number of players and of loan returns per pair."""
    rows = R.transfer_history_rows(_current_transfers(spark, data_dir)).where(F.col("n_clubs") >= 2)
    loan = F.lit(False)
    for m in R.LOAN_RETURN_MARKERS:
        loan = loan | F.col("row_text").contains(m)
    return rows.groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("moves"), F.countDistinct("url").alias("players"),
        F.count_if(loan).alias("loan_returns"))


def latest_arrival_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transfer page: the club the player last arrived from at the focus
    club, and whether that makes them an academy player."""
    return R.latest_arrival_origin(_current_transfers(spark, data_dir))


def _sql_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


HEADER_SQL = (f"coalesce(regexp_matches(regexp_replace(html, {_sql_literal(NO_ELEMENTS_PATTERN)}, ' ', 'g'), "
              f"{_sql_literal(DATA_HEADER_PATTERN)}), false)")

_CURRENT_SQL = f"""
WITH f AS (SELECT *, {HEADER_SQL} AS has_header FROM crawled_pages),
c AS (SELECT url, page_id, kind, club_ord, fetched_at, has_header,
             row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
      FROM f WHERE html IS NOT NULL),
n AS (SELECT url, count(*) AS fetch_count, max(kind) AS url_kind, max(club_ord) AS url_club_ord
      FROM crawled_pages GROUP BY url),
cur AS (SELECT n.url, c.page_id, c.kind, c.club_ord, c.fetched_at, n.fetch_count, n.url_kind,
               n.url_club_ord,
               coalesce(CASE WHEN c.kind = 'transfers' THEN true ELSE c.has_header END, false) AS is_usable
        FROM n LEFT JOIN c ON n.url = c.url AND c.rn = 1)
"""

LATEST_PAGE_FETCH_SQL = _CURRENT_SQL + """
SELECT url, page_id, kind, club_ord, fetched_at, fetch_count, is_usable FROM cur
"""

CRAWL_HEALTH_AUDIT_SQL = _CURRENT_SQL + """
SELECT cur.url_club_ord AS club_ord, regexp_replace(d.club, '^\\s+|\\s+$', '', 'g') AS club,
       cur.url_kind AS kind, count(*) AS urls, count(*) FILTER (WHERE is_usable) AS usable,
       count(*) FILTER (WHERE page_id IS NOT NULL AND NOT is_usable) AS blocked,
       count(*) FILTER (WHERE page_id IS NULL) AS failed,
       count(*) FILTER (WHERE fetch_count > 1) AS refetched
FROM cur LEFT JOIN club_directory d ON cur.url_club_ord = d.club_ord
GROUP BY cur.url_club_ord, d.club, cur.url_kind
"""


# SQL statement of the roster rows of the stored pages' layout (one
# player row: link cell, position cell, age cell, value cell), used to test
# the element-tree extraction and the jobs built on it.
_ROSTER_ROW_SQL = ('<td class="hauptlink"><a href="([^"]*)">([^<]*)</a></td></tr><tr><td>([^<]*)</td></tr>'
                   '</table></td><td class="zentriert">([^<]*)</td><td class="rechts hauptlink">([^<]*)</td>')

_ROSTER_CTE_ALL = f"""
rc AS (SELECT url, page_id, club_ord, fetched_at, html, {HEADER_SQL} AS hh,
              row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
       FROM crawled_pages WHERE html IS NOT NULL AND kind = 'roster'),
rp AS (SELECT url, page_id, fetched_at, club_ord,
              regexp_extract_all(html, '{_ROSTER_ROW_SQL}', 1) AS h, regexp_extract_all(html, '{_ROSTER_ROW_SQL}', 2) AS n,
              regexp_extract_all(html, '{_ROSTER_ROW_SQL}', 3) AS pos, regexp_extract_all(html, '{_ROSTER_ROW_SQL}', 4) AS age,
              regexp_extract_all(html, '{_ROSTER_ROW_SQL}', 5) AS val
       FROM rc WHERE {{where}} AND hh),
rx AS (SELECT url, page_id, fetched_at, club_ord, unnest(h) AS href, unnest(n) AS name_raw, unnest(pos) AS pos_raw,
              unnest(age) AS age_text, unnest(val) AS val_raw, generate_subscripts(h, 1) AS idx FROM rp),
ry AS (SELECT *, trim(name_raw) AS name,
              regexp_replace(trim(name_raw || ' ' || pos_raw), '\\s+', ' ', 'g') AS pos_c,
              trim(replace(lower(val_raw), '€', '')) AS v
       FROM rx WHERE trim(age_text) <> '' AND trim(name_raw) <> ''),
rr AS (SELECT url, page_id, fetched_at, club_ord,
              CAST(row_number() OVER (PARTITION BY page_id ORDER BY idx) - 1 AS INTEGER) AS row_ord,
              name, href,
              trim(CASE WHEN contains(pos_c, name) THEN replace(pos_c, name, '') ELSE pos_c END) AS position,
              TRY_CAST(trim(replace(CASE WHEN contains(age_text, '(') THEN string_split(age_text, '(')[-1]
                                         ELSE age_text END, ')', '')) AS BIGINT) AS age,
              coalesce(CASE WHEN contains(v, 'mill.') THEN CAST(trunc(TRY_CAST(regexp_replace(trim(replace(replace(v, 'mill.', ''), ',', '.')), '(\\.\\d{{6}})\\d+$', '\\1')
                                                                     AS DECIMAL(30, 6)) * 1000000) AS BIGINT)
                            WHEN contains(v, 'mil') THEN CAST(trunc(TRY_CAST(regexp_replace(trim(replace(replace(v, 'mil', ''), ',', '.')), '(\\.\\d{{6}})\\d+$', '\\1')
                                                                   AS DECIMAL(30, 6)) * 1000) AS BIGINT) END, 0)
                AS market_value_eur,
              coalesce(TRY_CAST(regexp_extract(url, '/page/(\\d+)/?$', 1) AS BIGINT), 0) AS page_no
       FROM ry)
"""

_ROSTER_CTE = _ROSTER_CTE_ALL.replace("{where}", "rn = 1")

ROSTER_PLAYER_ROWS_SQL = "WITH " + _ROSTER_CTE + """
SELECT url, club_ord, row_ord, name, href, position, age, market_value_eur FROM rr
"""

_TRIM_SQL = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"

CURRENT_SQUAD_VALUES_SQL = "WITH " + _ROSTER_CTE + f""",
ph AS (SELECT club_ord, href, first(market_value_eur ORDER BY page_no, url, row_ord) AS v FROM rr GROUP BY 1, 2)
SELECT ph.club_ord, {_TRIM_SQL.format(c='d.club')} AS club, count(*) AS players,
       count(*) FILTER (WHERE v > 0) AS valued_players, CAST(sum(v) AS BIGINT) AS total_value_eur
FROM ph LEFT JOIN club_directory d ON ph.club_ord = d.club_ord GROUP BY ph.club_ord, d.club
"""

_URLS_CTE = """,
pu AS (SELECT href, first(regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.-]*://[^/]+)', 1) || href
                          || '/plus/0?saison=2025' ORDER BY club_ord, page_no, url, row_ord) AS profile_url
       FROM rr GROUP BY href),
pv AS (SELECT href, profile_url, replace(profile_url, '/profil/', '/leistungsdaten/') AS performance_url,
              replace(profile_url, '/profil/', '/verletzungen/') AS injuries_url,
              split_part(replace(profile_url, '/profil/', '/transfers/'), '/plus/0', 1) AS transfers_url FROM pu)
"""

PLAYER_PAGE_URLS_SQL = "WITH " + _ROSTER_CTE + _URLS_CTE + """
SELECT href, profile_url, performance_url, injuries_url, transfers_url FROM pv
"""

CRAWL_COVERAGE_GAPS_SQL = _CURRENT_SQL.rstrip() + ", " + _ROSTER_CTE + _URLS_CTE + """,
e AS (SELECT href, 'profile' AS kind, profile_url AS url FROM pv
      UNION ALL SELECT href, 'performance', performance_url FROM pv
      UNION ALL SELECT href, 'injuries', injuries_url FROM pv
      UNION ALL SELECT href, 'transfers', transfers_url FROM pv)
SELECT e.href, e.kind, e.url,
       CASE WHEN cur.url IS NULL THEN 'missing' WHEN cur.page_id IS NULL THEN 'failed' ELSE 'blocked' END AS status
FROM e LEFT JOIN cur ON e.url = cur.url WHERE cur.url IS NULL OR NOT cur.is_usable
"""

ROSTER_NAME_DEDUP_SQL = "WITH " + _ROSTER_CTE + f"""
SELECT rr.name, first(rr.club_ord ORDER BY rr.club_ord, page_no, url, row_ord) AS club_ord,
       first({_TRIM_SQL.format(c='d.club')} ORDER BY rr.club_ord, page_no, url, row_ord) AS club,
       first(rr.href ORDER BY rr.club_ord, page_no, url, row_ord) AS href, count(*) AS appearances
FROM rr JOIN club_directory d ON rr.club_ord = d.club_ord GROUP BY rr.name
"""

NAMESAKE_REPORT_SQL = "WITH " + _ROSTER_CTE + """,
k AS (SELECT name, count(DISTINCT player_id) AS known_ids FROM known_players GROUP BY name),
r AS (SELECT name, count(DISTINCT href) AS roster_links, count(DISTINCT club_ord) AS clubs FROM rr GROUP BY name)
SELECT coalesce(k.name, r.name) AS name, coalesce(k.known_ids, 0) AS known_ids,
       coalesce(r.roster_links, 0) AS roster_links, coalesce(r.clubs, 0) AS clubs
FROM k FULL OUTER JOIN r ON k.name = r.name
WHERE coalesce(k.known_ids, 0) >= 2 OR coalesce(r.roster_links, 0) >= 2
"""

MID_SEASON_ROSTER_MOVES_SQL = "WITH " + _ROSTER_CTE + f""",
m AS (SELECT href, first(name ORDER BY club_ord, page_no, url, row_ord) AS name,
             list(DISTINCT club_ord ORDER BY club_ord) AS clubs FROM rr GROUP BY href
      HAVING count(DISTINCT club_ord) >= 2),
u AS (SELECT href, unnest(clubs) AS c, generate_subscripts(clubs, 1) AS i FROM m),
nm AS (SELECT u.href, list({_TRIM_SQL.format(c='d.club')} ORDER BY u.i) AS club_names
       FROM u LEFT JOIN club_directory d ON u.c = d.club_ord GROUP BY u.href)
SELECT m.href, m.name, m.clubs, nm.club_names FROM m JOIN nm ON m.href = nm.href
"""

ROSTER_VALUE_VS_WAREHOUSE_SQL = "WITH " + _ROSTER_CTE + """,
r AS (SELECT name, first(market_value_eur ORDER BY club_ord, url, row_ord) AS roster_value_eur FROM rr GROUP BY name),
w AS (SELECT p.name, first(f.market_value_eur ORDER BY s.season DESC NULLS LAST, f.market_value_eur DESC NULLS LAST)
               AS warehouse_value_eur,
             first(s.season ORDER BY s.season DESC NULLS LAST, f.market_value_eur DESC NULLS LAST) AS last_season
      FROM season_facts f JOIN known_players p ON f.player_id = p.player_id
           LEFT JOIN season_dim s ON f.season_id = s.season_id GROUP BY p.name)
SELECT r.name, r.roster_value_eur, w.warehouse_value_eur, w.last_season,
       r.roster_value_eur - w.warehouse_value_eur AS change_eur
FROM r LEFT JOIN w ON r.name = w.name
"""


# SQL statement of transfer rows for pages whose history is held in
# the transfer-history element as ``section`` rows (the stored layout).
_TRANSFER_CTE = r"""
tc AS (SELECT url, html,
              row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
       FROM crawled_pages WHERE html IS NOT NULL AND kind = 'transfers'),
ti AS (SELECT url, coalesce(regexp_extract(html, '<tm-player-transfer-history>(.*?)</tm-player-transfer-history>', 1), '') AS body
       FROM tc WHERE rn = 1),
ts AS (SELECT url, regexp_extract_all(CASE WHEN contains(body, '<a') THEN body ELSE '' END,
                                      '<section[^>]*>(.*?)</section>', 1) AS secs FROM ti),
tu AS (SELECT url, unnest(secs) AS sec, generate_subscripts(secs, 1) AS idx FROM ts),
tr AS (SELECT url, CAST(idx - 1 AS INTEGER) AS row_ord,
              lower(trim(regexp_replace(regexp_replace(sec, '<[^>]*>', ' ', 'g'), '\s+', ' ', 'g'))) AS row_text,
              list_filter(list_transform(regexp_extract_all(sec, '<a href="[^"]*/vereins?/[^"]*">([^<]*)</a>', 1),
                                         lambda x: trim(x)), lambda x: x <> '') AS clubs
       FROM tu)
"""

TRANSFER_HISTORY_ROWS_SQL = "WITH " + _TRANSFER_CTE + """
SELECT url, row_ord, row_text, clubs[1] AS origin, clubs[2] AS destination, CAST(len(clubs) AS INTEGER) AS n_clubs
FROM tr
"""

TRANSFER_FLOWS_SQL = "WITH " + _TRANSFER_CTE + """
SELECT clubs[1] AS origin, clubs[2] AS destination, count(*) AS moves, count(DISTINCT url) AS players,
       count(*) FILTER (WHERE contains(row_text, 'fin de cesión') OR contains(row_text, 'end of loan')) AS loan_returns
FROM tr WHERE len(clubs) >= 2 GROUP BY 1, 2
"""

LATEST_ARRIVAL_ORIGIN_SQL = "WITH " + _TRANSFER_CTE + """,
a AS (SELECT url, first(clubs[1] ORDER BY row_ord) AS origin FROM tr
      WHERE len(clubs) >= 2 AND (contains(lower(clubs[2]), 'valencia') OR contains(lower(clubs[2]), 'v. mestalla'))
        AND NOT contains(row_text, 'fin de cesión') AND NOT contains(row_text, 'end of loan')
      GROUP BY url),
f AS (SELECT ti.url, a.origin,
             coalesce(contains(lower(a.origin), 'mestalla') OR contains(lower(a.origin), 'valencia b')
                      OR contains(lower(a.origin), 'valencia juv') OR contains(lower(a.origin), 'fútbol base')
                      OR contains(lower(a.origin), 'valencia'), false) AS is_academy
      FROM ti LEFT JOIN a ON ti.url = a.url)
SELECT url, is_academy,
       CASE WHEN origin IS NULL THEN 'Desconocido' WHEN is_academy THEN 'Canterano' ELSE origin END AS previous_club
FROM f
"""


def _current_kind_cte(name: str, kind: str, usable_only: bool) -> str:
    usable = "AND hh" if usable_only else ""
    return f"""
{name}0 AS (SELECT url, html, {HEADER_SQL} AS hh,
                 row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
          FROM crawled_pages WHERE html IS NOT NULL AND kind = '{kind}'),
{name} AS (SELECT url, html, hh FROM {name}0 WHERE rn = 1 {usable})"""


_STRIP_TAGS = "trim(regexp_replace({c}, '<[^>]*>', '', 'g'))"

# SQL statements for injury, performance and profile pages of the
# stored layout (flat rows, adjacent label/value spans).
INJURY_SUMMARY_SQL = "WITH " + _current_kind_cte("ic", "injuries", True) + f""",
ib AS (SELECT url, coalesce(regexp_extract(html, '<table class="items">.*?<tbody>(.*?)</tbody>', 1), '') AS body FROM ic),
ir AS (SELECT url, regexp_extract_all(body, '<tr[^>]*>(.*?)</tr>', 1) AS rows FROM ib),
iu AS (SELECT url, len(rows) AS n_rows, unnest(rows) AS r, generate_subscripts(rows, 1) AS idx FROM ir),
ic2 AS (SELECT url, n_rows, idx, {_STRIP_TAGS.format(c='r')} AS raw_text,
               list_transform(regexp_extract_all(r, '<td[^>]*>(.*?)</td>', 1), lambda c: {_STRIP_TAGS.format(c='c')}) AS cells,
               CASE WHEN contains(r, '<td class="hauptlink">')
                    THEN {_STRIP_TAGS.format(c="regexp_extract(r, '<td class=\"hauptlink\">(.*?)</td>', 1)")} END AS main
        FROM iu),
agg AS (SELECT url, max(n_rows) AS n_rows,
               bool_or(n_rows = 1 AND (contains(lower(raw_text), 'sin lesiones') OR contains(lower(raw_text), 'no hay datos'))) AS nothing,
               count(*) FILTER (WHERE len(cells) >= 5 AND contains(cells[1], '25/26')) AS injuries,
               first(coalesce(main, CASE WHEN length(cells[2]) > length(cells[3]) THEN cells[2] ELSE cells[3] END) ORDER BY idx)
                 FILTER (WHERE len(cells) >= 5) AS descr,
               first(coalesce(TRY_CAST(regexp_extract(
                   list_filter(cells, lambda c: contains(lower(c), 'dias') OR contains(lower(c), 'días'))[1], '(\\d+)', 1) AS BIGINT), 0)
                 ORDER BY idx) FILTER (WHERE len(cells) >= 5) AS days
        FROM ic2 GROUP BY url)
SELECT ic.url,
       CAST(CASE WHEN coalesce(agg.nothing, false) THEN 0 ELSE coalesce(agg.injuries, 0) END AS BIGINT) AS injuries,
       CASE WHEN coalesce(agg.nothing, false) OR agg.descr IS NULL THEN 'Ninguna registrada' ELSE agg.descr END AS last_injury,
       CAST(CASE WHEN coalesce(agg.nothing, false) OR agg.descr IS NULL THEN 0 ELSE agg.days END AS BIGINT) AS last_injury_days
FROM ic LEFT JOIN agg ON ic.url = agg.url
"""


def _count_sql(c: str) -> str:
    clean = f"trim(replace(replace(coalesce({c}, ''), '''', ''), '.', ''))"
    return f"coalesce(CASE WHEN {clean} IN ('', '-') THEN 0 ELSE TRY_CAST({clean} AS BIGINT) END, 0)"


def _bad_sql(c: str) -> str:
    clean = f"trim(replace(replace({c}, '''', ''), '.', ''))"
    return f"coalesce({c} IS NOT NULL AND {clean} NOT IN ('', '-') AND TRY_CAST({clean} AS BIGINT) IS NULL, false)"


_TOTAL_CELLS = {
    "matches": "t[3]", "goals": "t[4]", "minutes": "t[-1]",
    "assists": "CASE WHEN NOT k THEN t[5] END",
    "yellows": "CASE WHEN k THEN t[5] ELSE t[6] END",
    "second_yellows": "CASE WHEN k THEN t[6] ELSE t[7] END",
    "reds": "CASE WHEN k THEN t[7] ELSE t[8] END",
    "goals_conceded": "CASE WHEN k THEN t[8] END",
    "clean_sheets": "CASE WHEN k THEN t[9] END",
}

SEASON_TOTALS_SQL = "WITH " + _current_kind_cte("pc", "performance", True) + f""",
pt AS (SELECT url, list_filter(list_transform(regexp_extract_all(html, '<table class="items">(.*?)</table>', 1),
                   lambda tb: list_filter(regexp_extract_all(tb, '<tr[^>]*>(.*?)</tr>', 1),
                                          lambda r: contains(lower({_STRIP_TAGS.format(c='r')}), 'total'))[1]),
                   lambda x: x IS NOT NULL) AS tot FROM pc),
pr AS (SELECT url, CASE WHEN len(tot) > 0 THEN list_transform(regexp_extract_all(tot[-1], '<t[dh][^>]*>(.*?)</t[dh]>', 1),
                                                              lambda c: regexp_replace(c, '<[^>]*>', '', 'g')) END AS t FROM pt),
pk AS (SELECT url, t, coalesce(len(t), 0) >= 10 AS k FROM pr)
SELECT url, k AS is_keeper,
       {", ".join(f"CAST({_count_sql(v)} AS BIGINT) AS {n}" for n, v in [
           ("matches", _TOTAL_CELLS["matches"]), ("goals", _TOTAL_CELLS["goals"]),
           ("assists", _TOTAL_CELLS["assists"]), ("minutes", _TOTAL_CELLS["minutes"]),
           ("yellows", _TOTAL_CELLS["yellows"]), ("second_yellows", _TOTAL_CELLS["second_yellows"]),
           ("reds", _TOTAL_CELLS["reds"]), ("goals_conceded", _TOTAL_CELLS["goals_conceded"]),
           ("clean_sheets", _TOTAL_CELLS["clean_sheets"])])},
       {" OR ".join(_bad_sql(v) for v in _TOTAL_CELLS.values())} AS bad_cell
FROM pk
"""

_PAIR_SQL = ('<span class="info-table__content info-table__content--regular">([^<]*)</span>'
             '<span class="info-table__content info-table__content--bold">([^<]*)</span>')

PROFILE_ATTRIBUTES_SQL = "WITH " + _current_kind_cte("fc", "profile", False) + f""",
fp AS (SELECT url, hh, regexp_extract_all(html, '{_PAIR_SQL}', 1) AS labels,
              regexp_extract_all(html, '{_PAIR_SQL}', 2) AS vals,
              regexp_extract_all(html, '<dt>([^<]*)</dt><dd>(.*?)</dd>', 1) AS dts,
              regexp_extract_all(html, '<dt>([^<]*)</dt><dd>(.*?)</dd>', 2) AS dds FROM fc),
fu AS (SELECT url, unnest(labels) AS l, unnest(vals) AS v, generate_subscripts(labels, 1) AS i FROM fp),
fr AS (SELECT url, i, trim(v) AS v,
              CASE WHEN contains(lower(trim(l)), 'altura:') THEN 'height' WHEN contains(lower(trim(l)), 'pie:') THEN 'foot'
                   WHEN contains(lower(trim(l)), 'contrato hasta:') THEN 'contract'
                   WHEN contains(lower(trim(l)), 'agente:') OR contains(lower(trim(l)), 'representación:') THEN 'agency' END AS r
       FROM fu),
fa AS (SELECT url,
              last(TRY_CAST(regexp_extract(v, '(\\d)[.,](\\d{{2}})', 1) AS BIGINT) * 100
                   + TRY_CAST(regexp_extract(v, '(\\d)[.,](\\d{{2}})', 2) AS BIGINT) ORDER BY i)
                FILTER (WHERE r = 'height' AND regexp_matches(v, '(\\d)[.,](\\d{{2}})')) AS height_cm,
              last(v ORDER BY i) FILTER (WHERE r = 'foot') AS foot,
              last(v ORDER BY i) FILTER (WHERE r = 'agency') AS agency,
              last(v ORDER BY i) FILTER (WHERE r = 'contract' AND v <> '-' AND len(string_split(v, '/')) = 3) AS contract
       FROM fr GROUP BY url),
fs AS (SELECT url, list_filter(list_transform(range(1, len(dts) + 1),
                   lambda j: CASE WHEN regexp_matches(dts[j], '(?i)otras posiciones|posición secundaria') THEN j END),
                   lambda x: x IS NOT NULL)[1] AS j, dds FROM fp),
fd AS (SELECT url, CASE WHEN j IS NOT NULL THEN array_to_string(list_filter(list_transform(
                   string_split_regex(dds[j], '<[^>]*>'), lambda p: trim(p)), lambda p: p <> ''), ', ') END AS secondary FROM fs)
SELECT fp.url, fp.hh AS is_usable,
       CAST(CASE WHEN fp.hh THEN coalesce(fa.height_cm, 0) ELSE 0 END AS BIGINT) AS height_cm,
       CASE WHEN fp.hh THEN coalesce(fa.foot, 'Desconocido') ELSE 'Desconocido' END AS foot,
       CASE WHEN fp.hh THEN TRY_CAST(string_split(fa.contract, '/')[3] || '-' || lpad(string_split(fa.contract, '/')[2], 2, '0')
                                     || '-' || lpad(string_split(fa.contract, '/')[1], 2, '0') AS DATE) END AS contract_end,
       CASE WHEN fp.hh THEN coalesce(fa.agency, 'Sin agente') ELSE 'Sin agente' END AS agency,
       CASE WHEN fp.hh THEN coalesce(fd.secondary, 'Ninguna') ELSE 'Ninguna' END AS secondary_positions
FROM fp LEFT JOIN fa ON fp.url = fa.url LEFT JOIN fd ON fp.url = fd.url
"""
