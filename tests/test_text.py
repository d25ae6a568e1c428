"""Normalisation of crawled values."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from plantel.functions import text as T


def _eval(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_money(spark):
    got = _eval(spark, T.parse_money, ["12,50 mill. €", "800 mil €", "4,10 mill. €", "-", "500 €",
                                       "1,20 mil mill. €", "", None, "2,48 mill. €", " 7 mil € "])
    assert got == [12500000, 800000, 4100000, 0, 0, 0, 0, 0, 2480000, 7000]


def test_counts(spark):
    assert _eval(spark, T.parse_count, ["2.430'", "-", "", "3,5", " 12 ", None]) == [2430, 0, 0, 0, 12, 0]
    assert _eval(spark, T.count_is_bad, ["2.430'", "-", "", "3,5"]) == [False, False, False, True]


def test_height(spark):
    assert _eval(spark, T.parse_height, ["1,85 m", "1.85m", "185 cm", "1,9 m", "-"]) == [185, 185, None, None, None]


def test_dates(spark):
    got = _eval(spark, T.parse_dmy_date, ["30/06/2027", "-", "06/2027", "31/02/2027", "1/7/2028"])
    assert got == [dt.date(2027, 6, 30), None, None, None, dt.date(2028, 7, 1)]


def test_age(spark):
    assert _eval(spark, T.parse_age, ["01/02/2001 (24)", "24", "-", "x (y)"]) == [24, 24, None, None]


def test_position(spark):
    df = spark.createDataFrame([("Jugador Uno", "Jugador Uno  Lateral derecho"),
                                ("Ana", " Portero\n "), ("Bo", None)], "n string, p string")
    got = [r[0] for r in df.select(T.clean_position(F.col("p"), F.col("n"))).collect()]
    assert got == ["Lateral derecho", "Portero", ""]


@pytest.mark.parametrize("raw,key", [("  REAL  Club\tA ", "real club a"), ("Fútbol", "fútbol")])
def test_name_key(spark, raw, key):
    assert _eval(spark, T.name_key, [raw]) == [key]


def test_unicode_whitespace(spark):
    # Non-breaking spaces and line breaks as scraped pages carry them.
    assert _eval(spark, T.parse_money, ["2,48 mill. €", "\n800 mil €\t"]) == [2480000, 800000]
    assert _eval(spark, T.parse_count, [" 12 "]) == [12]
    df = spark.createDataFrame([("Ana Uno", "Ana Uno  \n Portero ")], "n string, p string")
    assert df.select(T.clean_position(F.col("p"), F.col("n"))).first()[0] == "Portero"


def test_money_bad_numbers(spark):
    assert _eval(spark, T.parse_money, ["abc mill. €", "1.2.3 mil €", "mill.", "-1 mil €"]) == [0, 0, 0, -1000]


@pytest.mark.parametrize("html,held", [
    ('<div class="data-header">', True), ("<DIV CLASS='x data-header'>", True), ('<p title="a > b" class="data-header x">', True),
    ("<br/><div id=a hidden class=data-header>", True), ('<!-- <div class="data-header"> --><p>', False),
    ('<script>t = \'<div class="data-header">\'</script>', False), ('<!-- never closed <div class="data-header">', False),
    ('<script>a</script><div class="data-header">', True), ('<div class="data-header-2">', False), ('<div data-class="data-header">', False),
    ('<style>/* <b class="data-header"> */</style>', False), ('<div title=\'class="data-header"\'>', False), (None, False),
])
def test_only_elements_make_a_page_usable(spark, html, held):
    from plantel.functions.html import DATA_HEADER_PATTERN, NO_ELEMENTS_PATTERN, has_class_token
    assert spark.createDataFrame([(html,)], "html string").select(has_class_token(F.col("html"))).first()[0] == held
    if html is not None:
        assert (re.search(DATA_HEADER_PATTERN, re.sub(NO_ELEMENTS_PATTERN, " ", html)) is not None) == held


def test_money_is_truncated_not_rounded(spark):
    texts = [("1,2345678 mill.", 1_234_567), ("0,9999999999 mill. €", 999_999), ("1,9999 mil €", 1_999), ("2,48 mill. €", 2_480_000)]
    rows = spark.createDataFrame(texts, "text string, want bigint")
    assert rows.where(T.parse_money(F.col("text")) != F.col("want")).isEmpty()
