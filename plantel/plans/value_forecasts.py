"""Looking back on past valuations, and ahead to the next season's listed values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantel.functions.numeric import nz
from plantel.operators.joins import bounded_broadcast, known_player_facts
from plantel.operators.valuation import FEATURES, ForestParams, fit_forest, predict
from plantel.operators.warehouse import read_snapshot, write_snapshot
from plantel.session import new_output_dir
from plantel.sources.tables import FACT_KEY, read_table


def valuation_gap_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether past valuation runs were right: per run and direction of the gap, how many
    players' listed values later moved towards the prediction, and by how much on average.

    Predictions and listings of a fact row are put in order of time together, so each
    prediction finds the listing before it without being joined with all of them."""
    predicted = read_table(spark, data_dir, "stored_predictions").groupBy("predicted_at", *FACT_KEY).agg(
        F.max_by("predicted_value_eur", "prediction_id").alias("predicted"))
    listed = read_table(spark, data_dir, "value_listings").where("market_value_eur != 0")
    events = predicted.select(*FACT_KEY, F.col("predicted_at").alias("at"), "predicted").unionByName(
        listed.select(*FACT_KEY, F.col("listed_at").alias("at"), F.struct("listed_at", "listing_id", "market_value_eur").alias("listing")),
        allowMissingColumns=True)
    of_row = Window.partitionBy(*FACT_KEY)
    until_then = of_row.orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    gaps = events.select("at", "predicted", F.max("listing").over(until_then)["market_value_eur"].alias("then"),
                         F.max("listing").over(of_row).alias("last")).where("predicted is not null and then is not null")
    later = F.when(F.col("last.listed_at") > F.col("at"), F.col("last.market_value_eur"))
    sign = F.signum(F.col("predicted") - F.col("then"))
    direction = F.when(sign > 0, "under").when(sign < 0, "over").otherwise("fair")
    moved = gaps.select(F.col("at").alias("predicted_at"), direction.alias("direction"), sign.alias("sign"),
                        (later - F.col("then")).alias("change"), "then")
    return moved.groupBy("predicted_at", "direction").agg(
        F.count(F.lit(1)).alias("predictions"), F.count("change").alias("followed"),
        F.count_if(F.signum("change") == F.col("sign")).alias("confirmed"),
        F.avg(F.col("change") / F.col("then") * 100).alias("mean_change_pct"))


VALUATION_GAP_BACKTEST_SQL = """
WITH p AS (SELECT *, row_number() OVER (PARTITION BY predicted_at, player_id, club_id, season_id ORDER BY prediction_id DESC) AS n
           FROM stored_predictions),
l AS (SELECT * FROM value_listings WHERE market_value_eur <> 0),
j AS (SELECT p.predicted_at, p.prediction_id, any_value(p.predicted_value_eur) AS v,
             arg_max(l.market_value_eur, (l.listed_at, l.listing_id)) FILTER (l.listed_at <= p.predicted_at) AS t,
             arg_max(l.market_value_eur, (l.listed_at, l.listing_id)) FILTER (l.listed_at > p.predicted_at) AS u
      FROM p JOIN l USING (player_id, club_id, season_id) WHERE p.n = 1
      GROUP BY p.predicted_at, p.prediction_id, player_id, club_id, season_id)
SELECT predicted_at, CASE WHEN v > t THEN 'under' WHEN v < t THEN 'over' ELSE 'fair' END AS direction,
       count(*) AS predictions, count(u) AS followed, count(*) FILTER (sign(u - t) = sign(v - t)) AS confirmed,
       avg((u - t) / t * 100) AS mean_change_pct
FROM j WHERE t IS NOT NULL GROUP BY 1, 2
"""


FORECAST_KEY = ["player_id", "season_id"]


def player_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """A row per known player and season, their clubs added up: the model's eight features,
    the listed value, and the value in the following season (NULL if there is none)."""
    labels = read_table(spark, data_dir, "season_dim")
    following = labels.select("season_id", "season", F.lead("season_id").over(Window.orderBy("season")).alias("next_id"))
    facts = known_player_facts(read_table(spark, data_dir, "season_facts"), read_table(spark, data_dir, "known_players"), ())
    rows = facts.groupBy(*FORECAST_KEY).agg(
        *[(F.max if c == "age" else F.sum)(nz(c)).cast("double").alias(c) for c in FEATURES],
        F.max(nz("market_value_eur")).alias("market_value_eur")).join(bounded_broadcast(following), "season_id")
    later = rows.where("market_value_eur > 0").select(
        "player_id", F.col("season_id").alias("next_id"), F.col("market_value_eur").alias("next_value_eur"))
    return rows.join(later, ["player_id", "next_id"], "left").where("market_value_eur > 0")


def next_season_value_forecast(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                               params: ForestParams = ForestParams()) -> DataFrame:
    """Listed values one season ahead, for the players of the two latest seasons: last
    season's forecasts can be held against what came, this season's serve to time sales.

    Each season has a forest of its own, which learns only from seasons whose following
    one had come by then. It predicts the change in value. Writes the folders forecasts and
    errors (see :func:`forecast_errors`) under ``output_dir`` and returns the forecasts."""
    rows = player_seasons(spark, data_dir)
    held = write_snapshot(rows, new_output_dir(spark, "player-seasons"))
    rows = read_snapshot(spark, held, rows.schema)
    latest = (read_table(spark, data_dir, "season_facts").select("season_id").distinct()
              .join(read_table(spark, data_dir, "season_dim"), "season_id").orderBy(F.desc("season")).limit(2).collect())
    next_season = rows.select("next_id").distinct().join(
        read_table(spark, data_dir, "season_dim").toDF("next_id", "next_season"), "next_id")
    known = rows.where("next_value_eur is not null").join(F.broadcast(next_season), "next_id")
    forecasts = rows.limit(0).withColumn("prediction", F.lit(None).cast("double"))
    for season in latest:
        now = rows.where(F.col("season_id") == season["season_id"])
        train = known.where(F.col("next_season") <= season["season"]).withColumn(
            "label", (F.col("next_value_eur") - F.col("market_value_eur")).cast("double"))
        if train.isEmpty():
            scored = now.withColumn("prediction", F.lit(None).cast("double"))
        else:
            scored = predict(fit_forest(train, params, [*FEATURES, "market_value_eur"], FORECAST_KEY), now)
        forecasts = forecasts.unionByName(scored)
    forecasts = forecasts.select(*FORECAST_KEY, "market_value_eur", F.when(F.col("prediction").isNotNull(), F.greatest(
        F.col("market_value_eur") + F.col("prediction"), F.lit(0.0))).alias("forecast_value_eur"), "next_value_eur")
    out = output_dir or new_output_dir(spark, "value-forecasts")
    written = read_snapshot(spark, write_snapshot(forecasts, f"{out}/forecasts"), forecasts.schema)
    write_snapshot(forecast_errors(written), f"{out}/errors")
    return written


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Per season whose following one has come: the players compared, the mean absolute
    error of their forecasts, and that of expecting every value to stay as it is."""
    error = lambda c: F.avg(F.abs(F.col(c) - F.col("next_value_eur")))
    return forecasts.where("next_value_eur is not null and forecast_value_eur is not null").groupBy("season_id").agg(
        F.count(F.lit(1)).alias("players"), error("forecast_value_eur").alias("forecast_mae"),
        error("market_value_eur").alias("unchanged_mae"))
