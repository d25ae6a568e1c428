"""Named streaming jobs: each runs its stream over everything available
(into a fresh state folder unless one is given, in which case a previous
run is resumed) and returns the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantel.plans.crawl_jobs import _ROSTER_CTE_ALL, HEADER_SQL
from plantel.plans.load_jobs import TRACKED_BATCH_LOADS_SQL
from plantel.session import new_output_dir
from plantel.sources.tables import read_table
from plantel.streaming import jobs as S


def stream_crawl_hourly_health(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per hour and page kind, as pages land: fetches, failures, challenge
    pages and distinct urls."""
    state = state_dir or new_output_dir(spark, "stream-health")
    S.run_crawl_health(spark, data_dir, state)
    return S.crawl_health_report(spark, state)


def stream_latest_roster_values(spark: SparkSession, data_dir: str,
                                state_dir: str | None = None) -> DataFrame:
    """Each player's listed value and age from the most recent roster fetch,
    kept up to date as roster pages stream in."""
    state = state_dir or new_output_dir(spark, "stream-roster")
    S.run_latest_roster_values(spark, data_dir, state)
    return S.latest_roster_values_table(spark, state)


def stream_salary_updates(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Hand-entered salaries applied as they arrive: per player, club and
    season the latest entry with a usable salary."""
    state = state_dir or new_output_dir(spark, "stream-salaries")
    S.run_salary_updates(spark, data_dir, state)
    return S.salary_table(spark, state)


def stream_record_batch_loads(spark: SparkSession, data_dir: str,
                              state_dir: str | None = None) -> DataFrame:
    """Record batches upserted into the fact table as they arrive."""
    state = state_dir or new_output_dir(spark, "stream-loads")
    facts = read_table(spark, data_dir, "season_facts")
    S.run_record_batch_loads(
        spark, data_dir, state, facts,
        read_table(spark, data_dir, "club_directory"), read_table(spark, data_dir, "known_players"),
        read_table(spark, data_dir, "season_dim"))
    return S.loaded_facts_table(spark, state, facts)


def stream_page_extraction(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Player records extracted continuously from arriving pages; a record
    changes when any of its player's five pages gets a newer fetch."""
    state = state_dir or new_output_dir(spark, "stream-records")
    S.run_page_extraction(spark, data_dir, state, read_table(spark, data_dir, "club_directory"))
    return S.extracted_records_table(spark, state)


_KEY = "lower(regexp_replace(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g'))"

STREAM_SALARY_UPDATES_SQL = f"""
WITH k AS (SELECT {_KEY.format(c='name')} AS name_key, {_KEY.format(c='club')} AS club_key,
                  season, salary_eur, entry_id, entered_at FROM salary_entries),
w AS (SELECT *, row_number() OVER (PARTITION BY name_key, club_key, season
                                   ORDER BY entered_at DESC, entry_id DESC) AS rn
      FROM k WHERE salary_eur > 0),
c AS (SELECT name_key, club_key, season, count(*) AS entries FROM k GROUP BY 1, 2, 3)
SELECT w.name_key, w.club_key, w.season, w.salary_eur, w.entry_id, w.entered_at, c.entries
FROM w JOIN c USING (name_key, club_key, season) WHERE w.rn = 1
"""

STREAM_CRAWL_HOURLY_HEALTH_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, fetched_at) AS window_start,
       time_bucket(INTERVAL 1 HOUR, fetched_at) + INTERVAL 1 HOUR AS window_end, kind,
       count(*) AS fetches, count(*) FILTER (WHERE html IS NULL) AS failed,
       count(*) FILTER (WHERE html IS NOT NULL AND kind <> 'transfers' AND NOT {HEADER_SQL}) AS blocked,
       count(DISTINCT url) AS distinct_urls
FROM crawled_pages GROUP BY 1, 2, 3
"""

STREAM_LATEST_ROSTER_VALUES_SQL = "WITH " + _ROSTER_CTE_ALL.replace("{where}", "TRUE") + """
SELECT href, first(name ORDER BY fetched_at DESC, page_id DESC, row_ord) AS name,
       first(club_ord ORDER BY fetched_at DESC, page_id DESC, row_ord) AS club_ord,
       first(age ORDER BY fetched_at DESC, page_id DESC, row_ord) AS age,
       first(market_value_eur ORDER BY fetched_at DESC, page_id DESC, row_ord) AS market_value_eur,
       max(fetched_at) AS fetched_at
FROM rr GROUP BY href
"""

# Streaming the record batches ends with the table of applying them all in
# batch order, whatever order they arrive in.
STREAM_RECORD_BATCH_LOADS_SQL = TRACKED_BATCH_LOADS_SQL
