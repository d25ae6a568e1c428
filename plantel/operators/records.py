"""Decoding extracted page rows into typed player attributes.

Inputs are the per-page arrays of :mod:`plantel.operators.extract`, carried
with their current fetch's url and ids. "First", "last" and "per page" choices are array
functions evaluated within the page's row, so no step here shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantel.functions.text import (clean_position, count_is_bad, parse_age, parse_count,
                                    parse_dmy_date, parse_height, parse_money)

# Defaults a player record takes for attributes its pages do not give.
DEFAULT_FOOT = "Desconocido"
DEFAULT_AGENCY = "Sin agente"
DEFAULT_SECONDARY = "Ninguna"
DEFAULT_INJURY = "Ninguna registrada"
DEFAULT_PREVIOUS_CLUB = "Desconocido"
ACADEMY_PREVIOUS_CLUB = "Canterano"

# Substrings (of lowercased club names) naming the focus club and its academy.
FOCUS_CLUB_KEYWORDS = ("valencia", "v. mestalla")
ACADEMY_KEYWORDS = ("mestalla", "valencia b", "valencia juv", "fútbol base", "valencia")
# Row texts marking a loan coming back rather than an arrival.
LOAN_RETURN_MARKERS = ("fin de cesión", "end of loan")
# Row texts of an injury table that says there is nothing to list.
NO_INJURY_MARKERS = ("sin lesiones", "no hay datos")
# Substrings of a recovery-time cell.
DAYS_MARKERS = ("dias", "días")
# Headings of a profile's list of further positions.
SECONDARY_HEADINGS = "(?iu)otras posiciones|posición secundaria"
# Club links in transfer rows.
CLUB_LINK_PATTERN = "/verein/|/vereins/"

SEASON_YEAR = 2025
SEASON_TOKEN = "25/26"


def _any_contains(text: Column, needles: Sequence[str]) -> Column:
    cond = F.lit(False)
    for n in needles:
        cond = cond | text.contains(n)
    return cond


# ----------------------------------------------------------------- roster

def roster_player_rows(extracted: DataFrame) -> DataFrame:
    """One typed row per kept roster row: ``url, club_ord, row_ord, name,
    href, position, age, market_value_eur``. ``extracted`` holds ``url``,
    ``club_ord`` and the extracted ``rows`` array."""
    rows = extracted.select("url", "club_ord", F.posexplode("rows").alias("row_ord", "r"))
    return rows.select(
        "url", "club_ord", F.col("row_ord").cast("int"),
        F.col("r.name").alias("name"), F.col("r.href").alias("href"),
        clean_position(F.col("r.position_text"), F.col("r.name")).alias("position"),
        parse_age(F.col("r.age_text")).alias("age"),
        parse_money(F.col("r.value_text")).alias("market_value_eur"))


def page_number(url: Column) -> Column:
    """The integer after a trailing ``/page/`` of a roster url, 0 if none."""
    return F.coalesce(F.regexp_extract(url, r"/page/(\d+)/?$", 1).try_cast("bigint"), F.lit(0))


def base_of(url: Column) -> Column:
    """Scheme and host of a url."""
    return F.regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/]+)", 1)


def player_page_urls(roster: DataFrame, year: int = SEASON_YEAR) -> dict[str, Column]:
    """The four player page addresses of a roster row (columns ``url`` and
    ``href``): profile, performance, injuries and transfers."""
    profile = F.concat(base_of(F.col("url")), F.col("href"), F.lit(f"/plus/0?saison={year}"))
    transfers = F.substring_index(F.replace(profile, F.lit("/profil/"), F.lit("/transfers/")),
                                  "/plus/0", 1)
    return {
        "profile_url": profile,
        "performance_url": F.replace(profile, F.lit("/profil/"), F.lit("/leistungsdaten/")),
        "injuries_url": F.replace(profile, F.lit("/profil/"), F.lit("/verletzungen/")),
        "transfers_url": transfers,
    }


# ---------------------------------------------------------------- profile

def _route(label: Column) -> Column:
    return (F.when(label.contains("altura:"), "height")
            .when(label.contains("pie:"), "foot")
            .when(label.contains("contrato hasta:"), "contract")
            .when(label.contains("agente:") | label.contains("representación:"), "agency"))


def profile_attributes(extracted: DataFrame) -> DataFrame:
    """Height, foot, contract end, agency and secondary positions of each
    profile page (``cells``, ``is_usable`` columns), with the crawl's defaults;
    an unusable page takes every default. A label's value is the next bold cell
    beside it."""
    beside = lambda cell, fits: F.get(F.filter("cells", lambda c: (
        (c["parent"] == cell["parent"]) & (c["at"] > cell["at"]) & fits(c))), F.lit(0))
    styled = lambda style: lambda c: F.array_contains(c["classes"], f"info-table__content--{style}")
    text = lambda cell: F.array_join(cell["pieces"], "")
    label = lambda c: styled("regular")(c) & _route(F.lower(text(c))).isNotNull()
    labelled = F.transform(F.filter("cells", label), lambda c: F.struct(
        _route(F.lower(text(c))).alias("r"), text(beside(c, styled("bold"))).alias("v")))
    routed = F.transform(F.filter(labelled, lambda x: x["v"].isNotNull()), lambda x: F.struct(
        x["r"].alias("r"), x["v"].alias("v"), parse_height(x["v"]).alias("h")))
    heading = F.get(F.filter("cells", lambda c: (c["tag"] == "dt") & F.array_join(c["pieces"], " ").rlike(
        SECONDARY_HEADINGS)), F.lit(0))
    secondary = F.array_join(beside(heading, lambda c: c["tag"] == "dd")["pieces"], ", ")

    # Labels are paired with their values once for all attributes.
    extracted = extracted.select("url", "is_usable", routed.alias("routed"), secondary.alias("secondary"))
    secondary = F.col("secondary")

    def last(pred, field):
        return F.try_element_at(F.filter("routed", pred), F.lit(-1))[field]

    height = last(lambda x: (x["r"] == "height") & x["h"].isNotNull(), "h")
    foot = last(lambda x: x["r"] == "foot", "v")
    agency = last(lambda x: x["r"] == "agency", "v")
    contract = last(lambda x: (x["r"] == "contract") & (x["v"] != "-")
                    & (F.size(F.split(x["v"], "/")) == 3), "v")
    ok = F.col("is_usable")
    return extracted.select(
        "url", "is_usable",
        F.when(ok, F.coalesce(height, F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("height_cm"),
        F.when(ok, F.coalesce(foot, F.lit(DEFAULT_FOOT))).otherwise(F.lit(DEFAULT_FOOT)).alias("foot"),
        F.when(ok, parse_dmy_date(contract)).alias("contract_end"),
        F.when(ok, F.coalesce(agency, F.lit(DEFAULT_AGENCY))).otherwise(F.lit(DEFAULT_AGENCY)).alias("agency"),
        F.when(ok, F.coalesce(secondary, F.lit(DEFAULT_SECONDARY)))
         .otherwise(F.lit(DEFAULT_SECONDARY)).alias("secondary_positions"))


# ------------------------------------------------------------ performance

TOTAL_FIELDS = ["matches", "goals", "assists", "minutes", "yellows", "second_yellows", "reds",
                "goals_conceded", "clean_sheets"]


def season_totals(extracted: DataFrame) -> DataFrame:
    """Season totals of each performance page (``totals`` column): the last
    table's first "total" row decides. Ten or more cells mark a goalkeeper
    row. A bad cell counts 0 and sets ``bad_cell``; no totals row gives 0s."""
    named = F.filter("totals", lambda r: F.lower(r["line"]).contains("total"))
    last_table = F.array_max(F.transform(named, lambda r: r["table_no"]))
    row = F.try_element_at(F.filter(named, lambda r: r["table_no"] == last_table), F.lit(1))["cells"]
    # The row is a column of its own, so that it is chosen once for all that is read from it.
    chosen = extracted.select("url", row.alias("row"))
    row = F.col("row")
    n = F.coalesce(F.size(row), F.lit(0))

    def cell(i):
        return F.try_element_at(row, F.lit(i + 1) if i >= 0 else F.lit(i))

    keeper = n >= 10
    out = {
        "is_keeper": keeper,
        "matches": cell(2), "goals": cell(3), "minutes": cell(-1),
        "assists": F.when(~keeper, cell(4)),
        "yellows": F.when(keeper, cell(4)).otherwise(cell(5)),
        "second_yellows": F.when(keeper, cell(5)).otherwise(cell(6)),
        "reds": F.when(keeper, cell(6)).otherwise(cell(7)),
        "goals_conceded": F.when(keeper, cell(7)),
        "clean_sheets": F.when(keeper, cell(8)),
    }
    text_cols = {k: v for k, v in out.items() if k != "is_keeper"}
    bad = F.lit(False)
    for v in text_cols.values():
        bad = bad | F.coalesce(count_is_bad(v), F.lit(False))
    return chosen.select(
        "url", keeper.alias("is_keeper"),
        *[parse_count(text_cols[k]).alias(k) for k in TOTAL_FIELDS],
        bad.alias("bad_cell"))


# --------------------------------------------------------------- injuries

def injury_summary(extracted: DataFrame, season_token: str = SEASON_TOKEN) -> DataFrame:
    """Injury count of the season and the latest injury (the first valid row
    in page order) with its days out, per injuries page (``rows`` column)."""
    rows = F.col("rows")
    first_text = F.lower(F.try_element_at(rows, F.lit(1))["raw_text"])
    nothing = (F.size(rows) == 1) & _any_contains(first_text, NO_INJURY_MARKERS)
    valid = F.filter(rows, lambda r: F.size(r["cells"]) >= 5)
    count = F.size(F.filter(valid, lambda r: F.get(r["cells"], 0)["text"].contains(season_token)))
    first = F.try_element_at(valid, F.lit(1))
    c1, c2 = F.get(first["cells"], 1)["spaced"], F.get(first["cells"], 2)["spaced"]
    described = F.coalesce(first["main_text"],
                           F.when(F.length(c1) > F.length(c2), c1).otherwise(c2))
    days_cell = F.try_element_at(
        F.filter(first["cells"], lambda c: _any_contains(F.lower(c["text"]), DAYS_MARKERS)), F.lit(1))
    days = F.coalesce(F.regexp_extract(days_cell["text"], r"(\d+)", 1).try_cast("bigint"), F.lit(0))
    has_first = first.isNotNull() & ~nothing
    return extracted.select(
        "url",
        F.when(nothing, F.lit(0)).otherwise(count).cast("bigint").alias("injuries"),
        F.when(has_first, described).otherwise(F.lit(DEFAULT_INJURY)).alias("last_injury"),
        F.when(has_first, days).otherwise(F.lit(0)).cast("bigint").alias("last_injury_days"))


# -------------------------------------------------------------- transfers

def _club_names(links: Column) -> Column:
    club_links = F.filter(links, lambda a: a["href"].rlike(CLUB_LINK_PATTERN) & (a["text"] != ""))
    return F.transform(club_links, lambda a: a["text"])


def transfer_history_rows(extracted: DataFrame) -> DataFrame:
    """One row per transfer row of each page (``rows`` column): ``url,
    row_ord, row_text, origin, destination, n_clubs``."""
    rows = extracted.select("url", F.posexplode("rows").alias("row_ord", "r"))
    clubs = _club_names(F.col("r.links"))
    return rows.select(
        "url", F.col("row_ord").cast("int"), F.col("r.row_text").alias("row_text"),
        F.try_element_at(clubs, F.lit(1)).alias("origin"),
        F.try_element_at(clubs, F.lit(2)).alias("destination"),
        F.size(clubs).cast("int").alias("n_clubs"))


def latest_arrival_origin(extracted: DataFrame,
                          focus_keywords: Sequence[str] = FOCUS_CLUB_KEYWORDS,
                          academy_keywords: Sequence[str] = ACADEMY_KEYWORDS) -> DataFrame:
    """Per transfers page: where the player last came from to the focus
    club (the first arrival in page order, loan returns skipped) and
    whether that origin is the focus club's academy."""
    moves = F.transform("rows", lambda r: F.struct(
        _club_names(r["links"]).alias("c"), r["row_text"].alias("t")))
    arrivals = F.filter(moves, lambda m: (F.size(m["c"]) >= 2)
                        & _any_contains(F.lower(F.get(m["c"], 1)), focus_keywords)
                        & ~_any_contains(m["t"], LOAN_RETURN_MARKERS))
    origin = F.get(F.try_element_at(arrivals, F.lit(1))["c"], 0)
    academy = F.coalesce(_any_contains(F.lower(origin), academy_keywords), F.lit(False))
    return extracted.select(
        "url", academy.alias("is_academy"),
        F.when(origin.isNull(), F.lit(DEFAULT_PREVIOUS_CLUB))
         .when(academy, F.lit(ACADEMY_PREVIOUS_CLUB)).otherwise(origin).alias("previous_club"))


# ------------------------------------------------------------- assembly

def first_per_name(roster: DataFrame) -> DataFrame:
    """One roster row per name: the first in club order, then page number,
    url and row order (namesakes at other clubs collapse into it)."""
    order = F.struct("club_ord", page_number(F.col("url")), "url", "row_ord")
    payload = F.struct(*[c for c in roster.columns if c != "name"])
    return roster.groupBy("name").agg(F.min_by(payload, order).alias("r")).select("name", "r.*")


def assemble_records(roster: DataFrame, profile: DataFrame, totals: DataFrame,
                     injuries: DataFrame, arrivals: DataFrame, year: int = SEASON_YEAR,
                     more: tuple[str, ...] = ()) -> DataFrame:
    """One 26-column player record per roster row (``roster`` holds ``club``
    too). Page attributes join on the player's page addresses; a missing or
    unusable profile page gives every page attribute its default, as does
    any page absent from the crawl."""
    profile_url = player_page_urls(roster, year)["profile_url"]
    base = roster.withColumn("profile_url", profile_url)
    # All kinds of page are keyed by the profile's address and meet in one aggregation.
    url = F.col("url")
    kinds = {
        "p": (profile, url, [F.col("is_usable").alias("__ok"), "height_cm", "foot", "contract_end", "agency", "secondary_positions"]),
        "t": (totals, F.replace(url, F.lit("/leistungsdaten/"), F.lit("/profil/")), TOTAL_FIELDS),
        "i": (injuries, F.replace(url, F.lit("/verletzungen/"), F.lit("/profil/")), ["injuries", "last_injury", "last_injury_days"]),
        "a": (arrivals, F.concat(F.replace(url, F.lit("/transfers/"), F.lit("/profil/")), F.lit(f"/plus/0?saison={year}")),
              ["is_academy", "previous_club"]),
    }
    rows = [pages.select(key.alias("profile_url"), F.struct(*fields).alias(kind)) for kind, (pages, key, fields) in kinds.items()]
    pages = reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), rows)
    pages = pages.groupBy("profile_url").agg(*[F.first(kind, ignorenulls=True).alias(kind) for kind in kinds])
    j = base.join(pages, "profile_url", "left").select("*", *[f"{kind}.*" for kind in kinds])
    ok = F.coalesce(F.col("__ok"), F.lit(False))

    def page(col: str, default):
        return F.when(ok, F.coalesce(F.col(col), F.lit(default))).otherwise(F.lit(default))

    return j.select(
        "club", "name", "position", "age", "market_value_eur", F.col("profile_url").alias("link"),
        *[page(c, 0).cast("bigint").alias(c) for c in ("goals", "assists", "minutes", "matches", "yellows",
                                                        "second_yellows", "reds", "goals_conceded",
                                                        "clean_sheets")],
        page("last_injury", DEFAULT_INJURY).alias("last_injury"),
        page("injuries", 0).cast("bigint").alias("injuries"),
        page("last_injury_days", 0).cast("bigint").alias("last_injury_days"),
        page("height_cm", 0).cast("bigint").alias("height_cm"),
        page("foot", DEFAULT_FOOT).alias("foot"),
        F.when(ok, F.col("contract_end")).alias("contract_end"),
        page("is_academy", False).alias("is_academy"),
        page("previous_club", DEFAULT_PREVIOUS_CLUB).alias("previous_club"),
        page("secondary_positions", DEFAULT_SECONDARY).alias("secondary_positions"),
        page("agency", DEFAULT_AGENCY).alias("agency"),
        F.lit(0).cast("bigint").alias("salary_eur"), *more)
