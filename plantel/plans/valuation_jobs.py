"""Valuation jobs: features, split, forest fit, scoring, evaluation and the
reports built on the market gap (predicted minus listed value)."""

from __future__ import annotations

import json

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantel.operators import valuation as V
from plantel.operators.joins import bounded_broadcast
from plantel.operators.warehouse import read_snapshot, write_fact_table
from plantel.plans.load_jobs import PREDICTION_COLUMNS, add_missing_columns
from plantel.session import new_output_dir
from plantel.sources.tables import FACT_KEY, read_table

PARAMS = V.ForestParams()


def _valued(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.valued_rows(read_table(spark, data_dir, "season_facts"),
                         read_table(spark, data_dir, "known_players"))


def split_and_model(spark: SparkSession, data_dir: str, model_path: str | None = None):
    """The split valued rows and a forest: the one saved at ``model_path``
    by :func:`value_forest_fit`, or else one fitted on the training share."""
    rows = V.with_split(_valued(spark, data_dir))
    return rows, PipelineModel.load(model_path) if model_path else _fit(rows)


def valuation_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's input rows: the eight features as an array, in order,
    and the listed value as the label, for every valued fact row."""
    rows = _valued(spark, data_dir)
    return rows.select(*FACT_KEY, F.array(*[F.col(c) for c in V.FEATURES]).alias("features"), "label")


VALUATION_FEATURES_SQL = """
SELECT f.player_id, f.club_id, f.season_id,
       [CAST(coalesce(f.age, 0) AS DOUBLE), CAST(coalesce(f.minutes, 0) AS DOUBLE),
        CAST(coalesce(f.goals, 0) AS DOUBLE), CAST(coalesce(f.assists, 0) AS DOUBLE),
        CAST(coalesce(f.matches, 0) AS DOUBLE), CAST(coalesce(f.yellows, 0) AS DOUBLE),
        CAST(coalesce(f.reds, 0) AS DOUBLE), CAST(coalesce(f.injuries, 0) AS DOUBLE)] AS features,
       CAST(f.market_value_eur AS DOUBLE) AS label
FROM season_facts f WHERE f.market_value_eur > 0 AND f.player_id IN (SELECT player_id FROM known_players)
"""


def valuation_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible 80/20 split of valued rows into training and holdout."""
    return V.with_split(_valued(spark, data_dir)).select(*FACT_KEY, "is_train")


def _fit(rows: DataFrame):
    return V.fit_forest(rows.where("is_train"), PARAMS)


def value_forest_fit(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Fit the forest on the training share and save it for scoring;
    returns where it was saved, its size and its training rows."""
    rows, model = split_and_model(spark, data_dir)
    out = output_dir or new_output_dir(spark, "value-forest")
    model.write().save(out)
    forest = model.stages[-1]
    n_train = rows.where("is_train").count()
    return spark.createDataFrame(
        [(out, forest.getNumTrees, int(forest.totalNumNodes), n_train)],
        "model_path string, num_trees int, total_nodes bigint, n_train bigint")


def score_with_saved_forest(spark: SparkSession, data_dir: str, model_path: str) -> DataFrame:
    """Score every valued fact row with a forest saved by
    :func:`value_forest_fit` (no refitting)."""
    model = PipelineModel.load(model_path)
    scored = V.predict(model, _valued(spark, data_dir))
    return scored.select(*FACT_KEY, "market_value_eur", F.col("prediction").alias("predicted_value_eur"),
                         (F.col("prediction") - F.col("market_value_eur")).alias("market_gap_eur"))


def scored_valued_rows(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Every valued row scored by the forest fitted on the training share:
    ``predicted_value_eur``, ``market_gap_eur`` and ``is_train``."""
    rows, model = split_and_model(spark, data_dir, model_path)
    scored = V.predict(model, rows)
    return scored.select(*FACT_KEY, "market_value_eur",
                         F.col("prediction").alias("predicted_value_eur"),
                         (F.col("prediction") - F.col("market_value_eur")).alias("market_gap_eur"),
                         "is_train")


def _with_predictions(facts: DataFrame, players: DataFrame, model: PipelineModel) -> DataFrame:
    """``facts`` with prediction and gap of its valued rows replaced; the model
    reads its features beside the row, so the table is not joined to itself."""
    known = bounded_broadcast(players.select("player_id", F.lit(True).alias("known")))
    rows = facts.join(known, "player_id", "left").select(
        F.struct(*facts.columns).alias("fact"), (F.col("known") & (F.col("market_value_eur") > 0)).alias("valued"),
        *V.feature_columns())
    gap = F.col("prediction") - F.col("fact.market_value_eur")
    new = {"predicted_value_eur": F.col("prediction"), "market_gap_eur": gap}
    return V.predict(model, rows).select(*(
        F.when(F.col("valued"), new[c]).otherwise(F.col(f"fact.{c}")).alias(c) if c in new else F.col(f"fact.{c}")
        for c in facts.columns))


def valued_fact_table(facts: DataFrame, players: DataFrame, out: str) -> DataFrame:
    """Fit the forest on the training share of ``facts``, score every valued
    row and write to ``out``: ``facts`` with prediction and gap (other rows keep
    theirs), and ``report`` with holdout accuracy and feature importances.
    Returns the written fact table."""
    rows = V.with_split(V.valued_rows(facts, players))
    model = _fit(rows)
    scored = V.predict(model, rows)
    updated = _with_predictions(add_missing_columns(facts, PREDICTION_COLUMNS), players, model)
    write_fact_table(updated, out + "/facts")
    holdout = scored.where(~F.col("is_train"))
    stats = V.error_stats(holdout).first().asDict()
    stats["baseline_mae"] = V.mean_baseline_mae(
        holdout, V.training_mean(rows.where("is_train"))).first()[0]
    report = {"holdout": stats, "feature_importance": dict(V.feature_importances(model))}
    facts.sparkSession.createDataFrame([(json.dumps(report),)], "report string").write.text(out + "/report")
    return read_snapshot(facts.sparkSession, out + "/facts", updated.schema)


def value_players_forest(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Train the forest on the training share, store each valued row's
    prediction and gap in the fact table (see :func:`valued_fact_table`) and
    return them for the rows that this run valued."""
    players = read_table(spark, data_dir, "known_players")
    written = valued_fact_table(read_table(spark, data_dir, "season_facts"), players,
                                output_dir or new_output_dir(spark, "facts-valued"))
    return V.with_split(V.only_valued(written, players)).select(
        *FACT_KEY, "market_value_eur", "predicted_value_eur", "market_gap_eur", "is_train")


def forest_feature_importance(spark: SparkSession, data_dir: str,
                              model_path: str | None = None) -> DataFrame:
    """The forest's eight features ranked by impurity importance."""
    _, model = split_and_model(spark, data_dir, model_path)
    imp = V.feature_importances(model)
    order = sorted(range(len(imp)), key=lambda i: (-imp[i][1], i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    return spark.createDataFrame([(f, v, rank[i]) for i, (f, v) in enumerate(imp)],
                                 "feature string, importance double, rank int")


def value_cross_validation(spark: SparkSession, data_dir: str, k: int = V.FOLDS) -> DataFrame:
    """Five-fold cross-validated MAE of the forest over all valued rows,
    refitting on the other folds each time."""
    return spark.createDataFrame(_fold_errors(spark, data_dir, k), "fold int, n_rows bigint, mae double")


def _fold_errors(spark: SparkSession, data_dir: str, k: int) -> list[tuple]:
    rows = V.with_folds(_valued(spark, data_dir), k)
    models = V.fit_many([rows.where(F.col("fold") != fold) for fold in range(k)], PARAMS)
    out = []
    for fold, model in enumerate(models):
        stats = V.error_stats(V.predict(model, rows.where(F.col("fold") == fold))).first()
        out.append((fold, int(stats["n"]), float(stats["mae"]) if stats["mae"] is not None else None))
    return out


def valuation_evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout MAE, RMSE, R² and MAPE, the mean-value baseline and the
    five-fold cross-validated MAE (mean and population deviation), in one row."""
    rows, model = split_and_model(spark, data_dir)
    holdout = V.predict(model, rows.where(~F.col("is_train")))
    stats = V.error_stats(holdout).first()
    baseline = V.mean_baseline_mae(holdout, V.training_mean(rows.where("is_train"))).first()[0]
    folds = value_cross_validation(spark, data_dir)
    cv = folds.agg(F.avg("mae").alias("m"), F.stddev_pop("mae").alias("s")).first()
    n_train = rows.where("is_train").count()
    return spark.createDataFrame(
        [(n_train, int(stats["n"]), stats["mae"], stats["rmse"], stats["r2"], stats["mape"],
          baseline, cv["m"], cv["s"])],
        "n_train bigint, n_test bigint, mae double, rmse double, r2 double, mape double, "
        "baseline_mae double, cv_mae_mean double, cv_mae_std double")


def club_market_gap_summary(spark: SparkSession, data_dir: str,
                            model_path: str | None = None) -> DataFrame:
    """Per club and season: valued rows, mean market gap, rows the forest
    sees as undervalued, and rows outside the training share."""
    scored = scored_valued_rows(spark, data_dir, model_path)
    return scored.groupBy("club_id", "season_id").agg(
        F.count(F.lit(1)).alias("valued"), F.avg("market_gap_eur").alias("mean_gap_eur"),
        F.count_if(F.col("market_gap_eur") > 0).alias("undervalued"),
        F.count_if(~F.col("is_train")).alias("holdout_rows"))


def undervalued_players_by_club(spark: SparkSession, data_dir: str, k: int = 5,
                                model_path: str | None = None) -> DataFrame:
    """Per club and season, the ``k`` players with the largest positive
    market gap (ties: smaller player id)."""
    scored = scored_valued_rows(spark, data_dir, model_path).where(F.col("market_gap_eur") > 0)
    w = Window.partitionBy("club_id", "season_id").orderBy(F.desc("market_gap_eur"), "player_id")
    top = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    names = bounded_broadcast(read_table(spark, data_dir, "known_players").select("player_id", "name"))
    return top.join(names, "player_id", "left").select(
        "club_id", "season_id", F.col("rank").cast("int"), "player_id", "name", "market_value_eur",
        "predicted_value_eur", "market_gap_eur")


def stale_valuation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose stored prediction is older than their listed value, and whether
    the next valuation run will renew it: only known players of a positive value are valued."""
    log = lambda name, latest, *fields: (
        read_table(spark, data_dir, name).groupBy(*FACT_KEY).agg(latest.alias("l")).select(*FACT_KEY, *[f"l.{c}" for c in fields]))
    listed = log("value_listings", F.max(F.struct("listed_at")), "listed_at")
    predicted = log("stored_predictions", F.max(F.struct("predicted_at", "prediction_id", "predicted_value_eur")),
                    "predicted_at", "predicted_value_eur")
    known = read_table(spark, data_dir, "known_players").select("player_id", F.lit(True).alias("known"))
    facts = read_table(spark, data_dir, "season_facts").select(*FACT_KEY, "market_value_eur")
    stale = facts.join(listed, FACT_KEY).join(predicted, FACT_KEY).where("predicted_at < listed_at")
    will_refresh = F.col("known").isNotNull() & (F.coalesce("market_value_eur", F.lit(0)) > 0)
    return stale.join(bounded_broadcast(known), "player_id", "left").select(
        *FACT_KEY, "market_value_eur", "listed_at", "predicted_value_eur", "predicted_at", will_refresh.alias("will_refresh"))


STALE_VALUATION_AUDIT_SQL = """
WITH l AS (SELECT player_id, club_id, season_id, max(listed_at) AS listed_at FROM value_listings GROUP BY ALL),
p AS (SELECT *, row_number() OVER (PARTITION BY player_id, club_id, season_id ORDER BY predicted_at DESC, prediction_id DESC) AS n
      FROM stored_predictions)
SELECT f.player_id, f.club_id, f.season_id, f.market_value_eur, l.listed_at, p.predicted_value_eur, p.predicted_at,
       coalesce(f.market_value_eur, 0) > 0 AND f.player_id IN (SELECT player_id FROM known_players) AS will_refresh
FROM season_facts f JOIN l USING (player_id, club_id, season_id) JOIN p USING (player_id, club_id, season_id)
WHERE p.n = 1 AND p.predicted_at < l.listed_at
"""
