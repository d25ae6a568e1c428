"""The crawl's fetch index: which fetch of each url later steps read.

A url may be fetched many times (retries, refetches after the season). The
current fetch of a url is its latest fetch that returned HTML (ties: the
larger ``page_id``). Player pages other than transfers are usable only when
the HTML holds the site's ``data-header`` element; its absence marks a
challenge page. Usability is a JVM regular expression over the page, so
this index is computed without any Python and without shuffling page bodies:
only narrow columns reach the per-url aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantel.functions.html import has_class_token
from plantel.sources.tables import read_table

PAGE_KINDS = ("roster", "profile", "performance", "injuries", "transfers")
ALWAYS_USABLE_KINDS = ("transfers",)


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crawled pages table, read with its declared schema."""
    return read_table(spark, data_dir, "crawled_pages")


def fetch_index(pages: DataFrame) -> DataFrame:
    """One narrow row per fetch: ids, time, whether it returned HTML and
    whether that HTML is a real (non-challenge) page."""
    return pages.select(
        "page_id", "url", "kind", "club_ord", "fetched_at",
        F.col("html").isNotNull().alias("has_html"),
        has_class_token(F.col("html"), "data-header").alias("has_header"))


def usable_expr(kind, has_header):
    """Transfer pages are usable whenever fetched; others need the header element."""
    return F.when(kind.isin(*ALWAYS_USABLE_KINDS), F.lit(True)).otherwise(has_header)


def current_fetches(pages: DataFrame) -> DataFrame:
    """One row per url: its current fetch (``page_id``, ``kind``,
    ``club_ord``, ``fetched_at``; NULL when no fetch returned HTML), the
    number of fetches and whether the current fetch is usable.

    The aggregation is partial on each executor, so a url fetched many
    times costs one row per map partition in the shuffle.
    """
    idx = fetch_index(pages)
    order = F.when(F.col("has_html"), F.struct("fetched_at", "page_id"))
    cur = F.max_by(F.struct("page_id", "kind", "club_ord", "fetched_at", "has_header"), order)
    agg = idx.groupBy("url").agg(
        cur.alias("__cur"),
        F.count(F.lit(1)).alias("fetch_count"),
        F.max("kind").alias("url_kind"),
        F.max("club_ord").alias("url_club_ord"),
        F.min("club_ord").alias("least_club_ord"))
    return agg.select(
        "url",
        F.col("__cur.page_id").alias("page_id"),
        F.col("__cur.kind").alias("kind"),
        F.col("__cur.club_ord").alias("club_ord"),
        F.col("__cur.fetched_at").alias("fetched_at"),
        "fetch_count",
        F.coalesce(usable_expr(F.col("__cur.kind"), F.col("__cur.has_header")),
                   F.lit(False)).alias("is_usable"),
        "url_kind", "url_club_ord", "least_club_ord")


def current_pages_of(pages: DataFrame, kind: str, usable_only: bool = True) -> DataFrame:
    """Current fetches of one page kind (``url, page_id, club_ord, fetched_at,
    is_usable``), optionally only the usable ones."""
    cur = current_fetches(pages.where(F.col("kind") == kind)).where(F.col("page_id").isNotNull())
    if usable_only:
        cur = cur.where(F.col("is_usable"))
    return cur.select("url", "page_id", "club_ord", "fetched_at", "is_usable")
