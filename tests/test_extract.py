"""Page layouts read through the Spark jobs, from pages built by the test.

All pages, names, clubs and links below are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from plantel.operators import records as R
from plantel.plans import crawl_jobs as cj
from plantel.sources.pages import current_fetches
from plantel.sources.tables import CRAWLED_PAGES

HEAD = '<html><body><div class="data-header"><h1>x</h1></div>'
CHALLENGE = '<html><body><div class="challenge">wait</div></body></html>'

ROSTER = HEAD + """<table class="items"><tbody>
<tr><td>9</td><td class="posrela"><table>
  <tr><td></td><td class="hauptlink"><a href="/uno/profil/spieler/1">Jugador Uno</a></td></tr>
  <tr><td>Jugador Uno  Delantero centro</td></tr></table></td>
  <td>01/02/2001 (24)</td><td class="rechts hauptlink">12,50 mill. &euro;</td></tr>
<tr><td>3</td><td class="posrela"><table>
  <tr><td></td><td class="hauptlink"><a href="/dos/profil/spieler/2">Jugador Dos</a></td></tr>
  <tr><td>Portero</td></tr></table></td>
  <td>-</td><td class="rechts hauptlink">800 mil €</td></tr>
<tr><td>4</td><td class="posrela"><table>
  <tr><td></td><td class="hauptlink"><a href="/tres/profil/spieler/3">Sin Valor</a></td></tr>
  <tr><td>Pivote</td></tr></table></td><td>20</td></tr>
<tr><td>5</td><td class="posrela"><table>
  <tr><td></td><td class="hauptlink"><a href="/cuatro/profil/spieler/4">Sin Edad</a></td></tr>
  <tr><td>Pivote</td></tr></table></td><td> </td><td class="rechts hauptlink">1 mill. €</td></tr>
</tbody></table></body></html>"""

PROFILE = HEAD + """
<span class="info-table__content--regular">Altura:</span>
<span class="info-table__content--bold">1,85 m</span>
<span class="info-table__content--regular">Pie:</span><span class="info-table__content--bold">derecho</span>
<span class="info-table__content--regular">Contrato hasta:</span>
<span class="info-table__content--bold">30/06/2027</span>
<span class="info-table__content--regular">Agente:</span><span class="info-table__content--bold">Agencia X</span>
<span class="info-table__content--regular">Altura:</span><span class="info-table__content--bold">-</span>
<span class="info-table__content--regular">Sin pareja:</span>
<dl><dt>Posición secundaria:</dt><dd>Extremo derecho<br>Mediapunta</dd></dl></body></html>"""

OUTFIELD = ["", "Total:", "30", "12", "6", "4", "-", "1", "2.400'"]
KEEPER = ["", "Total:", "10", "-", "4", "-", "-", "12", "4", "930'"]


def _table(cells):
    return '<table class="items"><tbody><tr>' + "".join(f"<td>{c}</td>" for c in cells) + "</tr></tbody></table>"


PERFORMANCE_TWO = HEAD + _table(OUTFIELD) + _table(KEEPER) + "</body></html>"
PERFORMANCE_BAD = HEAD + _table(["", "Total:", "3,5", "1", "0", "0", "0", "0", "90'"]) + "</body></html>"

INJURIES = HEAD + """<table class="items"><tbody>
<tr><td>25/26</td><td class="hauptlink">Esguince</td><td>01/09/2025</td><td>15/09/2025</td><td>14 días</td></tr>
<tr><td>25/26</td><td class="hauptlink">Gripe</td><td>01/10/2025</td><td>05/10/2025</td><td>4 días</td></tr>
<tr><td>24/25</td><td class="hauptlink">Rotura</td><td>01/10/2024</td><td>05/12/2024</td><td>65 días</td></tr>
</tbody></table></body></html>"""
INJURIES_UNMARKED = HEAD + """<table class="items"><tbody>
<tr><td>25/26</td><td>Esguince de tobillo</td><td>01/09/2025</td><td>15/09/2025</td><td>14 dias</td></tr>
</tbody></table></body></html>"""
INJURIES_NONE = HEAD + '<table class="items"><tbody><tr><td>No hay datos</td></tr></tbody></table></body></html>'

TRANSFERS_LOAN = HEAD + """<tm-player-transfer-history>
<section><a href="/c/verein/3">Club C</a><a href="/b/verein/2">Club B</a> Fin de cesión</section>
<section><a href="/a/verein/1">Club A</a><a href="/b/verein/2">Club B</a> Traspaso</section>
</tm-player-transfer-history></body></html>"""
TRANSFERS_ACADEMY = HEAD + """<tm-player-transfer-history>
<section><a href="/bj/verein/9">Club B Juvenil</a><a href="/b/verein/2">Club B</a> Libre</section>
</tm-player-transfer-history></body></html>"""
TRANSFERS_TABLE = HEAD + """<table><tr><th>Temporada</th></tr>
<tr><td>20/21</td><td><a href="/x/vereins/5"> Club X </a></td><td><a href="/y/verein/6">Club Y</a></td></tr>
</table></body></html>"""

BASE = "https://site.test"
T0 = dt.datetime(2025, 9, 1)


def _pages(spark, rows):
    data = []
    for i, (url, kind, html, minutes) in enumerate(rows):
        data.append((i + 1, url, kind, 1, T0 + dt.timedelta(minutes=minutes),
                     200 if html else 503, html))
    return spark.createDataFrame(data, CRAWLED_PAGES)


def test_roster_rows(spark):
    pages = _pages(spark, [(f"{BASE}/club/kader", "roster", ROSTER, 0)])
    rows = cj.current_roster_rows(pages).orderBy("row_ord").collect()
    assert [(r.row_ord, r.name, r.href, r.position, r.age, r.market_value_eur) for r in rows] == [
        (0, "Jugador Uno", "/uno/profil/spieler/1", "Delantero centro", 24, 12500000),
        (1, "Jugador Dos", "/dos/profil/spieler/2", "Portero", None, 800000),
    ]


def test_current_fetch_and_usability(spark):
    url = f"{BASE}/uno/profil/spieler/1/plus/0?saison=2025"
    pages = _pages(spark, [(url, "profile", PROFILE, 0), (url, "profile", CHALLENGE, 5),
                           (url, "profile", None, 9),
                           (f"{BASE}/t", "transfers", CHALLENGE, 0), (f"{BASE}/f", "injuries", None, 0)])
    cur = {r.url: r for r in current_fetches(pages).collect()}
    assert cur[url].page_id == 2 and cur[url].fetch_count == 3 and cur[url].is_usable is False
    assert cur[f"{BASE}/t"].is_usable is True
    assert cur[f"{BASE}/f"].page_id is None and cur[f"{BASE}/f"].is_usable is False


def test_page_urls(spark):
    df = spark.createDataFrame([(f"{BASE}/club/kader/verein/1/page/2", "/uno/profil/spieler/1")],
                               "url string, href string")
    row = df.select(*[v.alias(k) for k, v in R.player_page_urls(df, 2025).items()]).first()
    assert row.profile_url == f"{BASE}/uno/profil/spieler/1/plus/0?saison=2025"
    assert row.performance_url == f"{BASE}/uno/leistungsdaten/spieler/1/plus/0?saison=2025"
    assert row.injuries_url == f"{BASE}/uno/verletzungen/spieler/1/plus/0?saison=2025"
    assert row.transfers_url == f"{BASE}/uno/transfers/spieler/1"
    assert df.select(R.page_number(F.col("url"))).first()[0] == 2


def test_crawl_jobs_run_on_odd_tables(spark, odd_dir):
    for job in (cj.latest_page_fetch, cj.crawl_health_audit, cj.current_squad_values,
                cj.crawl_coverage_gaps, cj.namesake_report, cj.transfer_flows):
        job(spark, odd_dir).collect()
    audit = cj.crawl_health_audit(spark, odd_dir).collect()
    assert all(r.urls == r.usable + r.blocked + r.failed for r in audit)


def test_roster_link_must_be_in_first_main_cell(spark):
    # Made-up row whose first main cell has no link; a later main cell does.
    html = HEAD + """<table class="items"><tbody><tr><td class="hauptlink">sin enlace</td>
      <td class="hauptlink"><a href="/x/profil/spieler/9">Otro</a></td><td>a</td><td>b</td><td>c</td>
      <td>20</td><td class="rechts hauptlink">1 mill. €</td></tr></tbody></table></body></html>"""
    pages = _pages(spark, [(f"{BASE}/club/kader", "roster", html, 0)])
    assert cj.current_roster_rows(pages).count() == 0


def test_fetch_index_laws(spark, sf001):
    from plantel.sources.pages import read_pages
    pages = read_pages(spark, sf001)
    cols = ["url", "page_id", "kind", "club_ord", "fetched_at", "fetch_count", "is_usable"]
    base = {r.url: r for r in current_fetches(pages).select(*cols).collect()}
    shuffled = {r.url: r for r in current_fetches(pages.repartition(5).orderBy(F.rand(7))).select(*cols).collect()}
    assert base == shuffled
    # One made-up fetch per url, older than all others, with a usable page.
    older = pages.groupBy("url", "kind", "club_ord").agg(F.min("fetched_at").alias("t")).select(
        (F.lit(10**9) + F.monotonically_increasing_id()).alias("page_id"), "url", "kind", "club_ord",
        (F.col("t") - F.expr("INTERVAL 1 DAY")).alias("fetched_at"), F.lit(200).alias("http_status"),
        F.lit(HEAD + "</body></html>").alias("html"))
    more = {r.url: r for r in current_fetches(pages.unionByName(older)).select(*cols).collect()}
    for url, r in base.items():
        m = more[url]
        assert m.fetch_count == r.fetch_count + 1
        if r.page_id is not None:
            assert (m.page_id, m.kind, m.club_ord, m.fetched_at, m.is_usable) == \
                (r.page_id, r.kind, r.club_ord, r.fetched_at, r.is_usable)
