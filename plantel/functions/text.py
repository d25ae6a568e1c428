"""Text normalisation of crawled values, as native Spark expressions.

Each function takes and returns a Column so a whole table is normalised in
one projection inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware whitespace (covers non-breaking spaces and line breaks).
_WS = r"(?U)\s"


def ustrip(x: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.regexp_replace(x, r"(?U)^\s+|\s+$", "")


def collapse_ws(x: Column) -> Column:
    """Strip and collapse inner whitespace runs to one space."""
    return F.regexp_replace(ustrip(x), r"(?U)\s+", " ")


def name_key(x: Column) -> Column:
    """Comparison key for hand-typed names and clubs: trimmed, inner
    whitespace collapsed, lower-cased; accents are kept."""
    return F.lower(collapse_ws(x))


def parse_money(text: Column) -> Column:
    """Listed market value text to whole euros.

    Lower-cased, the euro sign dropped and the comma read as decimal point.
    Text holding ``mill.`` is millions and is tested first; text holding
    ``mil`` is thousands. Dash, blank, no unit or an unreadable number give 0.
    The product uses exact decimals and is truncated, so ``4,10 mill.`` is
    4,100,000 and not 4,099,999.
    """
    clean = ustrip(F.replace(F.lower(text), F.lit("€"), F.lit("")))

    def scaled(unit: str, factor: int) -> Column:
        number = ustrip(F.replace(F.replace(clean, F.lit(unit), F.lit("")), F.lit(","), F.lit(".")))
        # Decimals below a euro are cut off here, as a cast would round them.
        value = F.regexp_replace(number, r"(\.\d{6})\d+$", "$1").try_cast("decimal(30,6)") * F.lit(factor).cast("decimal(30,6)")
        return F.coalesce(value.try_cast("bigint"), F.lit(0).cast("bigint"))

    return (F.when(text.isNull(), F.lit(0).cast("bigint"))
            .when(clean.contains("mill."), scaled("mill.", 1_000_000))
            .when(clean.contains("mil"), scaled("mil", 1_000))
            .otherwise(F.lit(0).cast("bigint")))


def _count_clean(text: Column) -> Column:
    return ustrip(F.translate(text, "'.", ""))


def parse_count(text: Column) -> Column:
    """A statistics cell: drop ``'`` and ``.``; blank or ``-`` is 0; other
    non-integers are 0 as well (see :func:`count_is_bad`)."""
    clean = _count_clean(text)
    return (F.when(text.isNull() | (clean == "") | (clean == "-"), F.lit(0).cast("bigint"))
            .otherwise(F.coalesce(clean.try_cast("bigint"), F.lit(0).cast("bigint"))))


def count_is_bad(text: Column) -> Column:
    """True when a present statistics cell is not an integer, e.g. ``3,5``."""
    clean = _count_clean(text)
    return (text.isNotNull() & (clean != "") & (clean != "-")
            & clean.try_cast("bigint").isNull())


def parse_height(text: Column) -> Column:
    """First ``d[.,]dd`` in the text as centimetres, NULL without a match."""
    pattern = r"(\d)[.,](\d{2})"
    found = F.regexp_extract(text, pattern, 0) != ""
    metres = F.regexp_extract(text, pattern, 1).try_cast("bigint")
    cents = F.regexp_extract(text, pattern, 2).try_cast("bigint")
    return F.when(found, metres * 100 + cents)


def parse_dmy_date(text: Column) -> Column:
    """``day/month/year`` in exactly three parts; NULL when not a real date."""
    parts = F.split(text, "/")
    iso = F.concat_ws("-", F.get(parts, 2), F.get(parts, 1), F.get(parts, 0))
    return F.when((F.size(parts) == 3) & (text != "-"),
                  F.try_to_date(iso, "y-M-d"))


def parse_age(text: Column) -> Column:
    """Integer after the last ``(`` with ``)`` removed, else the whole text."""
    tail = F.when(text.contains("("), F.substring_index(text, "(", -1)).otherwise(text)
    return ustrip(F.replace(tail, F.lit(")"), F.lit(""))).try_cast("bigint")


def clean_position(position_text: Column, name: Column) -> Column:
    """Collapse whitespace, remove every occurrence of the player's name, trim."""
    collapsed = collapse_ws(position_text)
    removed = F.when((name.isNotNull()) & (name != "") & collapsed.contains(name),
                     F.replace(collapsed, name, F.lit(""))).otherwise(collapsed)
    return F.coalesce(ustrip(removed), F.lit(""))
