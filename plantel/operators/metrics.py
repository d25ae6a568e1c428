"""The fourteen per-row sporting and financial metrics.

All arithmetic is native; the only shuffle is the per-club output total,
which is aggregated partially on each executor and then joined back as a
small table (clubs are few), so a dominant club never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantel.functions.numeric import nz, one_if_zero, r0, r2, ratio
from plantel.operators.joins import bounded_broadcast

METRIC_COLUMNS = [
    ("goals_per_90", "double"),
    ("assists_per_90", "double"),
    ("output_per_90", "double"),
    ("minutes_per_card", "bigint"),
    ("minutes_share_pct", "double"),
    ("minutes_per_conceded", "bigint"),
    ("clean_sheet_pct", "double"),
    ("value_per_contribution", "bigint"),
    ("salary_per_contribution", "bigint"),
    ("value_m_per_output", "double"),
    ("salary_per_minute", "double"),
    ("attack_share_pct", "double"),
    ("value_per_age_year", "bigint"),
    ("injuries_per_10", "double"),
]
METRIC_NAMES = [n for n, _ in METRIC_COLUMNS]

# Metrics forced to 0 for rows without minutes; the others stay as computed.
MASKED_WHEN_NO_MINUTES = [
    "goals_per_90", "assists_per_90", "output_per_90", "minutes_per_card",
    "minutes_share_pct", "minutes_per_conceded", "clean_sheet_pct", "value_m_per_output",
]


def club_output_totals(facts: DataFrame, by=("club_id",)) -> DataFrame:
    """Goals, assists and their sum per club over all given rows (seasons
    mixed unless ``by`` adds ``season_id``). NULL counts as 0."""
    return (facts.groupBy(*by)
            .agg(F.sum(nz("goals")).cast("bigint").alias("goals"),
                 F.sum(nz("assists")).cast("bigint").alias("assists"))
            .withColumn("output", F.col("goals") + F.col("assists")))


def with_club_output(facts: DataFrame, by=("club_id",)) -> DataFrame:
    """Attach the club output total as ``club_output`` to every row."""
    totals = club_output_totals(facts, by).select(*by, F.col("output").alias("club_output"))
    return facts.join(bounded_broadcast(totals), list(by), "left")


def _inputs(df: DataFrame) -> dict[str, Column]:
    minutes, matches = nz("minutes"), nz("matches")
    return {
        "minutes": minutes,
        "smin": one_if_zero(minutes),
        "smat": one_if_zero(matches),
        "sal": nz("salary_eur"),
        "sage": F.when(nz("age") > 0, F.col("age")).otherwise(F.lit(25)),
        "ga": nz("goals") + nz("assists"),
        "cards": nz("yellows") + 2 * nz("reds"),
        "value": nz("market_value_eur"),
        "goals": nz("goals"),
        "assists": nz("assists"),
        "conceded": nz("goals_conceded"),
        "clean": nz("clean_sheets"),
        "injuries": nz("injuries"),
    }


def metric_columns(df: DataFrame, club_output: Column | None = None) -> dict[str, Column]:
    """Column expressions of the fourteen metrics over a frame that holds
    the fact measures (and ``club_output`` unless given)."""
    c = _inputs(df)
    sclub_raw = F.col("club_output") if club_output is None else club_output
    sclub = F.when(F.coalesce(sclub_raw, F.lit(0)) > 0, sclub_raw).otherwise(F.lit(1))
    g90 = r2(ratio(c["goals"], c["smin"]) * 90)
    a90 = r2(ratio(c["assists"], c["smin"]) * 90)
    o90 = r2(g90 + a90)
    m = {
        "goals_per_90": g90,
        "assists_per_90": a90,
        "output_per_90": o90,
        "minutes_per_card": F.when(c["cards"] > 0, r0(ratio(c["minutes"], c["cards"])))
                             .otherwise(c["minutes"]),
        "minutes_share_pct": F.least(r2(ratio(c["minutes"], c["smat"] * 90) * 100), F.lit(100.0)),
        "minutes_per_conceded": F.when(c["conceded"] > 0, r0(ratio(c["minutes"], c["conceded"])))
                                 .otherwise(c["minutes"]),
        "clean_sheet_pct": r2(ratio(c["clean"], c["smat"]) * 100),
        "value_per_contribution": F.when(c["ga"] > 0, r0(ratio(c["value"], c["ga"]))).otherwise(F.lit(0)),
        "salary_per_contribution": F.when(c["ga"] > 0, r0(ratio(c["sal"], c["ga"]))).otherwise(F.lit(0)),
        "value_m_per_output": F.when(o90 > 0, r2(c["value"].cast("double") / 1000000.0 / o90))
                               .otherwise(F.lit(0.0)),
        "salary_per_minute": F.when(c["minutes"] > 0, r2(ratio(c["sal"], c["minutes"])))
                              .otherwise(c["sal"].cast("double")),
        "attack_share_pct": r2(ratio(c["ga"], sclub) * 100),
        "value_per_age_year": r0(ratio(c["value"], c["sage"])),
        "injuries_per_10": r2(ratio(c["injuries"], c["smat"]) * 10),
    }
    no_minutes = c["minutes"] == 0
    out = {}
    for name, dtype in METRIC_COLUMNS:
        expr = m[name]
        if name in MASKED_WHEN_NO_MINUTES:
            expr = F.when(no_minutes, F.lit(0)).otherwise(expr)
        out[name] = expr.cast(dtype)
    return out


def player_metrics(facts: DataFrame, by=("club_id",)) -> DataFrame:
    """``facts`` plus the fourteen metric columns (replacing any stored ones).

    ``facts`` should already be limited to the rows that share the club
    total, e.g. the rows of known players.
    """
    base = facts.drop(*[n for n in METRIC_NAMES if n in facts.columns])
    enriched = with_club_output(base, by)
    return enriched.withColumns(metric_columns(enriched)).drop("club_output")
