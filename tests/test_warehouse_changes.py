"""Jobs follow changes of their tables, keep what they do not own and restart after a kill."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from plantel.operators.metrics import METRIC_NAMES
from plantel.plans import load_jobs, metric_jobs, season_load, valuation_jobs
from plantel.sources.tables import FACT_KEY


@pytest.fixture
def warehouse(sf0001, tmp_path):
    """A copy of the tables that a test may change."""
    return shutil.copytree(sf0001, tmp_path / "tables", copy_function=shutil.copyfile)


def replace(table, folder, name):
    """Replace a table's file as another process would, without Spark."""
    import pyarrow.parquet as pq
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def read(folder, name):
    import pyarrow.parquet as pq
    return pq.read_table(os.path.join(folder, f"{name}.parquet"))


def test_results_follow_a_replaced_table(spark, warehouse):
    folder = str(warehouse)
    metric_jobs.club_attack_share(spark, folder).collect()
    assert season_load.extract_squad_records(spark, folder).count() > 0
    facts, pages = read(folder, "season_facts"), read(folder, "crawled_pages")
    replace(facts.slice(0, facts.num_rows // 2), folder, "season_facts")
    replace(pages.slice(0, 0), folder, "crawled_pages")
    spark.catalog.refreshByPath(folder)
    shares = metric_jobs.club_attack_share(spark, folder).groupBy("club_id").agg(F.sum("attack_share_pct").alias("s"))
    assert all(r.s == 0 or abs(r.s - 100) < 1 for r in shares.collect() if r.s is not None)
    assert season_load.extract_squad_records(spark, folder).count() == 0
    assert spark.sparkContext._jsc.sc().getPersistentRDDs().isEmpty()


def test_stored_metrics_and_predictions_stay(spark, warehouse, tmp_path):
    import pyarrow as pa
    folder = str(warehouse)
    facts = read(folder, "season_facts")
    n = facts.num_rows
    for name in (*METRIC_NAMES, "predicted_value_eur", "market_gap_eur"):
        facts = facts.append_column(name, pa.array([7.0] * n))
    replace(facts, folder, "season_facts")
    kept = load_jobs.ensure_prediction_columns(spark, folder)
    assert kept.where("predicted_value_eur = 7 and market_gap_eur = 7").count() == n
    loaded = load_jobs.fact_upsert(spark, folder)
    old = spark.read.parquet(os.path.join(folder, "season_facts.parquet")).select(*FACT_KEY)
    assert loaded.join(old, FACT_KEY).where("goals_per_90 = 7 and predicted_value_eur = 7").count() == n
    metric_jobs.enrich_player_metrics(spark, folder, output_dir=str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).where("predicted_value_eur = 7").count() == n


def test_valuation_updates_only_valued_rows(spark, warehouse, tmp_path):
    import pyarrow as pa
    folder = str(warehouse)
    facts = read(folder, "season_facts")
    n, at = facts.num_rows, facts.schema.get_field_index("market_value_eur")
    values = [None, 0, *facts["market_value_eur"].to_pylist()[2:]]
    facts = facts.set_column(at, facts.schema.field(at), pa.array(values, type=facts.schema.field(at).type))
    for name in ("predicted_value_eur", "market_gap_eur"):
        facts = facts.append_column(name, pa.array([7.0] * n))
    replace(facts, folder, "season_facts")
    valued = valuation_jobs.value_players_forest(spark, folder, output_dir=str(tmp_path / "out"))
    written = spark.read.parquet(str(tmp_path / "out" / "facts"))
    assert written.count() == n
    stale = written.where("predicted_value_eur = 7 and market_gap_eur = 7")
    assert stale.count() == n - valued.count() >= 2
    assert stale.join(valued, FACT_KEY).count() == 0
    direct = valuation_jobs.scored_valued_rows(spark, folder).select(valued.columns)
    near = lambda rows: sorted((*r[:4], round(r[4], 3), round(r[5], 3), r[6]) for r in rows.collect())
    assert near(valued) == near(direct)
    assert valued._jdf.queryExecution().optimizedPlan().toString().count("Relation") == 2


@pytest.mark.parametrize("step", ["dim_club", "facts"])
def test_restart_after_a_kill_while_writing(spark, sf0001, tmp_path, step):
    run = tmp_path / "run"
    os.makedirs(run / step / "attempt-killed" / "_temporary")
    (run / step / "attempt-killed" / "part-0.parquet").write_bytes(b"half")
    again = season_load.load_season_warehouse(spark, sf0001, run_dir=str(run))
    clean = season_load.load_season_warehouse(spark, sf0001)
    assert dict(again.dtypes)["season_id"] == "bigint"
    assert sorted(map(repr, again.collect())) == sorted(map(repr, clean.collect()))


def test_season_refresh_chains_load_metrics_and_valuation(spark, sf0001, tmp_path):
    final = season_load.refresh_season_warehouse(spark, sf0001, run_dir=str(tmp_path / "run"))
    new = final.join(spark.read.parquet(f"{sf0001}/season_dim.parquet").where("season = '2025-2026'"), "season_id")
    old = spark.read.parquet(f"{sf0001}/season_facts.parquet").select(*FACT_KEY)
    assert new.count() == season_load.extract_squad_records(spark, sf0001).count()
    assert old.join(final, FACT_KEY, "left_anti").count() == 0
    assert new.where("market_value_eur > 0 and (predicted_value_eur is null or value_per_contribution is null)").count() == 0
    with pytest.raises(ValueError):
        season_load.refresh_season_warehouse(spark, sf0001, season="1999-2000")
