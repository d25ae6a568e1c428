"""Checks of past valuations, and forecasts of the next season's values."""

import datetime as dt
import os

import pytest
from plantel.plans import value_forecasts as vf
from plantel.sources.tables import TABLE_SCHEMAS
from tests.oracle import assert_same


def test_backtest_matches_sql(spark, sf001, odd_dir):
    for data_dir in (sf001, odd_dir):
        assert_same(vf.valuation_gap_backtest(spark, data_dir), data_dir, vf.VALUATION_GAP_BACKTEST_SQL)


def test_backtest_by_hand(spark, tmp_path):
    day = lambda n: dt.datetime(2024, 1, n)
    listings = [(1, 1, 1, 1, 100, day(1)), (2, 1, 1, 1, 0, day(4)), (3, 1, 1, 1, 150, day(9)),   # rises after day 5
                (4, 2, 1, 1, 200, day(5)), (5, 2, 1, 1, 300, day(5)), (6, 2, 1, 1, 330, day(6)),  # the later id counts
                (7, 3, 1, 1, 100, day(2)), (8, 4, 1, 1, 100, day(8))]
    runs = [(1, 1, 1, 1, 50.0, None, day(5)), (2, 1, 1, 1, 120.0, None, day(5)), (3, 2, 1, 1, 250.0, None, day(5)),
            (4, 3, 1, 1, 100.0, None, day(5)), (5, 4, 1, 1, 500.0, None, day(5))]
    for name, rows in (("value_listings", listings), ("stored_predictions", runs)):
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    found = {r.direction: tuple(r)[2:] for r in vf.valuation_gap_backtest(spark, str(tmp_path)).collect()}
    assert found == {"under": (1, 1, 1, 50.0), "over": (1, 1, 0, pytest.approx(10.0)), "fair": (1, 0, 0, None)}


def test_forecasts_beat_unchanged_values(spark, tmp_path):
    out = str(tmp_path / "out")
    found = vf.next_season_value_forecast(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), out)
    assert found.where("forecast_value_eur is null or forecast_value_eur < 0 or market_value_eur <= 0").count() == 0
    assert found.select("player_id", "season_id").distinct().count() == found.count()
    (errors,) = spark.read.parquet(f"{out}/errors").collect()
    assert errors.players >= 200 and errors.forecast_mae < errors.unchanged_mae
