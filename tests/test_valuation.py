"""Valuation statistics, split and forest laws."""

import pytest
from pyspark.sql import functions as F
from plantel.plans import valuation_jobs as vj
from plantel.sources.tables import read_table


def test_fold_summary_is_population_std(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 4, 5]], "mae double")
    row = df.agg(F.avg("mae"), F.stddev_pop("mae")).first()
    assert row[0] == 3 and row[1] == pytest.approx(1.41421, abs=1e-5)


def test_split_is_deterministic_and_near_20pct(spark, sf001):
    a = vj.valuation_holdout_split(spark, sf001)
    b = vj.valuation_holdout_split(spark, sf001).repartition(3)
    assert sorted(a.collect()) == sorted(b.collect())
    n = a.count()
    test_share = a.where(~F.col("is_train")).count() / n
    assert 0 < test_share < 1 and (n < 1000 or abs(test_share - 0.2) <= 0.02)


def test_evaluation_report_laws(spark, sf001):
    r = vj.valuation_evaluation_report(spark, sf001).first()
    assert r.mae <= r.rmse and r.baseline_mae > r.mae and r.n_train > 0 and r.n_test > 0
    assert r.n_train + r.n_test == vj.valuation_features(spark, sf001).count()


def test_saved_forest_scores_like_the_fitted_one(spark, sf001, tmp_path):
    fit = vj.value_forest_fit(spark, sf001, output_dir=str(tmp_path / "m")).first()
    assert fit.num_trees == 100 and fit.n_train > 0
    saved = vj.score_with_saved_forest(spark, sf001, fit.model_path)
    live = vj.scored_valued_rows(spark, sf001)
    a = {tuple(r[:3]): r.predicted_value_eur for r in saved.collect()}
    b = {tuple(r[:3]): r.predicted_value_eur for r in live.collect()}
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) < 1e-6 for k in a)


def test_stale_valuations_match_sql(spark, sf001, odd_dir):
    from plantel.plans.valuation_jobs import STALE_VALUATION_AUDIT_SQL, stale_valuation_audit
    from tests.oracle import assert_same
    for data_dir in (sf001, odd_dir):
        assert_same(stale_valuation_audit(spark, data_dir), data_dir, STALE_VALUATION_AUDIT_SQL)
    assert not stale_valuation_audit(spark, sf001).isEmpty()
