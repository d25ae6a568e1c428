"""Squad reports against their SQL statement, on regular and odd tables."""

import pytest

from plantel.plans import crawl_jobs as cj
from plantel.plans import load_jobs as lj
from plantel.plans import stream_jobs as sj
from plantel.plans import squad_reports as sr
from plantel.plans import valuation_jobs as vj
from tests.oracle import assert_same

CASES = [
    (sr.squad_cost_by_club_season, sr.SQUAD_COST_BY_CLUB_SEASON_SQL),
    (sr.squad_size_by_club_season, sr.SQUAD_SIZE_BY_CLUB_SEASON_SQL),
    (sr.squad_age_profile, sr.SQUAD_AGE_PROFILE_SQL),
    (sr.injury_burden_by_club, sr.INJURY_BURDEN_BY_CLUB_SQL),
    (sr.agency_portfolio, sr.AGENCY_PORTFOLIO_SQL),
    (sr.academy_share_by_club, sr.ACADEMY_SHARE_BY_CLUB_SQL),
    (sr.top_contributors_per_season, sr.TOP_CONTRIBUTORS_PER_SEASON_SQL),
    (sr.season_value_change, sr.SEASON_VALUE_CHANGE_SQL),
    (sr.player_club_history, sr.PLAYER_CLUB_HISTORY_SQL),
    (sr.contract_expiry_watchlist, sr.CONTRACT_EXPIRY_WATCHLIST_SQL),
    (lj.batch_load_validation, lj.BATCH_LOAD_VALIDATION_SQL),
    (lj.unknown_club_rows, lj.UNKNOWN_CLUB_ROWS_SQL),
    (lj.apply_salary_entries, lj.APPLY_SALARY_ENTRIES_SQL),
    (lj.ensure_prediction_columns, lj.ENSURE_PREDICTION_COLUMNS_SQL),
    (lj.partitioned_fact_export, lj.PARTITIONED_FACT_EXPORT_SQL),
    (lj.backup_records_csv, lj.BACKUP_RECORDS_CSV_SQL),
    (vj.valuation_features, vj.VALUATION_FEATURES_SQL),
    (lj.staging_upsert, lj.STAGING_UPSERT_SQL),
    (lj.club_dimension_insert, lj.CLUB_DIMENSION_INSERT_SQL),
    (lj.player_dimension_upsert, lj.PLAYER_DIMENSION_UPSERT_SQL),
    (lj.fact_upsert, lj.FACT_UPSERT_SQL),
    (lj.incremental_batch_loads, lj.INCREMENTAL_BATCH_LOADS_SQL),
    (sj.stream_latest_roster_values, sj.STREAM_LATEST_ROSTER_VALUES_SQL),
    (cj.latest_page_fetch, cj.LATEST_PAGE_FETCH_SQL),
    (cj.crawl_health_audit, cj.CRAWL_HEALTH_AUDIT_SQL),
    (sj.stream_salary_updates, sj.STREAM_SALARY_UPDATES_SQL),
    (sj.stream_crawl_hourly_health, sj.STREAM_CRAWL_HOURLY_HEALTH_SQL),
    (cj.roster_player_rows, cj.ROSTER_PLAYER_ROWS_SQL),
    (cj.current_squad_values, cj.CURRENT_SQUAD_VALUES_SQL),
    (cj.player_page_urls, cj.PLAYER_PAGE_URLS_SQL),
    (cj.crawl_coverage_gaps, cj.CRAWL_COVERAGE_GAPS_SQL),
    (cj.roster_name_dedup, cj.ROSTER_NAME_DEDUP_SQL),
    (cj.namesake_report, cj.NAMESAKE_REPORT_SQL),
    (cj.mid_season_roster_moves, cj.MID_SEASON_ROSTER_MOVES_SQL),
    (cj.roster_value_vs_warehouse, cj.ROSTER_VALUE_VS_WAREHOUSE_SQL),
    (cj.transfer_history_rows, cj.TRANSFER_HISTORY_ROWS_SQL),
    (cj.transfer_flows, cj.TRANSFER_FLOWS_SQL),
    (cj.latest_arrival_origin, cj.LATEST_ARRIVAL_ORIGIN_SQL),
    (cj.injury_summary, cj.INJURY_SUMMARY_SQL),
    (cj.season_totals, cj.SEASON_TOTALS_SQL),
    (cj.profile_attributes, cj.PROFILE_ATTRIBUTES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_report_matches_sql(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_top_contributors_plan_limits_before_shuffle(spark, sf001):
    plan = sr.top_contributors_per_season(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_quantiles_are_values_of_the_group(spark, sf001):
    from pyspark.sql import functions as F

    from plantel.sources.tables import read_table
    q = {r["position"]: r for r in sr.approx_value_quantiles_by_position(spark, sf001).collect()}
    facts = read_table(spark, sf001, "season_facts").where(F.col("market_value_eur") > 0)
    players = read_table(spark, sf001, "known_players").select("player_id", "position")
    rows = facts.join(players, "player_id").select("position", "market_value_eur").collect()
    groups = {}
    for r in rows:
        groups.setdefault(r["position"], []).append(r["market_value_eur"])
    import math
    for pos, values in groups.items():
        values.sort()
        n = len(values)
        assert q[pos]["n"] == n
        for name, p in [("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p90", 0.9)]:
            assert q[pos][name] == values[max(1, math.ceil(p * n)) - 1]
