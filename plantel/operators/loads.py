"""Loading player records into the star schema.

Record batches arrive as backup files of the crawl. Loading one batch is a
keyed upsert; loading many in batch order is a fold. The fold has a closed
form: per key the latest batch's row wins, except the salary, which is the
last incoming salary that is neither 0 nor NULL, else the stored (or first
inserted) one. So any number of batches load in one aggregation and one
join, with no driver-side loop and no lineage growing per batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantel.functions.text import name_key
from plantel.operators.identity import person_of
from plantel.operators.joins import bounded_broadcast
from plantel.operators.merge import KEEP_UNLESS_POSITIVE, TARGET_ONLY, upsert
from plantel.operators.warehouse import fresh_id
from plantel.sources.tables import FACT_KEY, FACT_MEASURE_COLUMNS, PLAYER_ATTRIBUTE_COLUMNS, RECORD_COLUMNS

RECORD_NO_LINK = [c for c in RECORD_COLUMNS if c != "link"]
# Staging is keyed by name: the name leads, then the record's other columns.
STAGING_COLUMNS = ["name"] + [c for c in RECORD_NO_LINK if c != "name"]
SALARY = "salary_eur"


def _nonzero(c: Column) -> Column:
    return F.when(F.coalesce(c, F.lit(0)) != 0, c)


def dedup_batch_rows(batches: DataFrame, by: Sequence[str] = ("batch_id", "name")) -> DataFrame:
    """One row per batch and name (or other columns ``by``): exact copies count
    once, and a name still repeated keeps the row with the smallest link (then the
    smallest row)."""
    others = [c for c in batches.columns if c not in (*by, "link")]
    best = F.min(F.struct("link", *others)).alias("r")
    return batches.groupBy(*by).agg(best).select(*by, "r.link", *[F.col(f"r.{c}") for c in others])


def fold_by_key(rows: DataFrame, key: Sequence[str], order: str, columns: Sequence[str]) -> DataFrame:
    """Per key, the result of applying ``rows`` in ``order`` as upserts to an
    empty table: the last row's ``columns``, with the salary rule, plus
    ``first_salary`` (the salary as first inserted) and ``last_<order>``."""
    payload = [c for c in columns if c != SALARY]
    return (rows.groupBy(*key).agg(
        F.max_by(F.struct(*payload), F.col(order)).alias("r"),
        F.max_by(F.col(SALARY), F.when(_nonzero(F.col(SALARY)).isNotNull(), F.col(order)))
         .alias("last_salary"),
        F.min_by(F.col(SALARY), F.col(order)).alias("first_salary"),
        F.max(order).alias(f"last_{order}"))
        .select(*key, *[F.col(f"r.{c}") for c in payload],
                F.coalesce("last_salary", "first_salary").alias(SALARY),
                "last_salary", f"last_{order}"))


def fold_staging(batches: DataFrame) -> DataFrame:
    """The staging table after applying every record batch in batch order to
    an empty one: one row per name, record columns except ``link``, and the
    ``last_batch_id`` that wrote it."""
    rows = dedup_batch_rows(batches)
    cols = [c for c in RECORD_NO_LINK if c != "name"]
    folded = fold_by_key(rows, ["name"], "batch_id", cols)
    return folded.select(*STAGING_COLUMNS, "last_batch_id")


def upsert_staging(staging: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert one batch of unique-name records into a staging snapshot:
    every column is overwritten, NULL included, except a stored salary that
    the incoming record leaves at 0 or NULL."""
    return upsert(staging, records, ["name"], {SALARY: KEEP_UNLESS_POSITIVE})


# ------------------------------------------------------------------- keys

def resolve_club_ids(rows: DataFrame, clubs: DataFrame) -> DataFrame:
    """``club_id``: the smallest ``club_ord`` whose name equals ``club``
    exactly, else the fresh id of the name."""
    ids = clubs.groupBy("club").agg(F.min("club_ord").alias("__cid"))
    return (rows.join(bounded_broadcast(ids), "club", "left")
            .withColumn("club_id", F.coalesce("__cid", fresh_id(F.col("club")))).drop("__cid"))


def resolve_player_ids(rows: DataFrame, players: DataFrame) -> DataFrame:
    """``player_id``: the smallest stored id with exactly this name, else the
    fresh id of the name."""
    ids = players.groupBy("name").agg(F.min("player_id").alias("__pid"))
    return (rows.join(bounded_broadcast(ids), "name", "left")
            .withColumn("player_id", F.coalesce("__pid", fresh_id(F.col("name")))).drop("__pid"))


def resolve_season_ids(rows: DataFrame, seasons: DataFrame) -> DataFrame:
    """``season_id`` of the row's season label (NULL when unknown)."""
    return rows.join(bounded_broadcast(seasons), "season", "left")


def keyed_batch_rows(batches: DataFrame, clubs: DataFrame, players: DataFrame,
                     seasons: DataFrame, identities: DataFrame | None = None) -> DataFrame:
    """Batch rows of known seasons with ``player_id, club_id, season_id``, one per
    batch, season and player.

    Players are told apart by name, or, with ``identities`` (person, player_id; see
    :func:`plantel.operators.identity.identity_map`), by the person that the row
    links to, so that namesakes stay apart."""
    rows = resolve_season_ids(batches, seasons).where(F.col("season_id").isNotNull())
    each = ["batch_id", "season"]
    if identities is None:
        return resolve_player_ids(resolve_club_ids(dedup_batch_rows(rows, [*each, "name"]), clubs), players)
    rows = dedup_batch_rows(rows.withColumn("person", person_of(F.col("link"))), [*each, "person"])
    return resolve_club_ids(rows, clubs).join(identities.select("person", "player_id"), "person").drop("person")


def batch_log(batches: DataFrame, seasons: DataFrame) -> DataFrame:
    """Per batch and season label: its rows, and whether it is ``pending``, as the
    season dimension lacks the season."""
    return (batches.groupBy("batch_id", "season").agg(F.count(F.lit(1)).alias("rows"))
            .join(bounded_broadcast(seasons), "season", "left")
            .select("batch_id", "season", "rows", F.col("season_id").isNull().alias("pending")))


def fold_into_facts(facts: DataFrame, keyed: DataFrame) -> DataFrame:
    """The fact table after upserting every batch of ``keyed`` (rows with the
    fact key, ``batch_id`` and the 17 fact columns) in batch order.

    Stored rows take the last batch's columns, NULLs included; the salary
    is the last non-zero incoming salary, else the stored one (for a new
    key, the first inserted). Columns only in ``facts`` (metrics,
    predictions) pass through untouched; ``last_batch_id`` tells which
    batch last wrote a row.
    """
    folded = fold_by_key(keyed.where(F.col("season_id").isNotNull()), FACT_KEY, "batch_id",
                         FACT_MEASURE_COLUMNS)
    incoming = folded.select(*FACT_KEY, *FACT_MEASURE_COLUMNS, "last_batch_id")
    # The folded salary is the last non-zero one, else the first inserted
    # (0 or NULL), which the keep rule then resolves against a stored row.
    policies = {c: TARGET_ONLY for c in facts.columns
                if c not in FACT_KEY and c not in FACT_MEASURE_COLUMNS and c != "last_batch_id"}
    policies[SALARY] = KEEP_UNLESS_POSITIVE
    return upsert(facts, incoming, FACT_KEY, policies)


def fold_into_touched_seasons(facts: DataFrame, keyed: DataFrame,
                              seasons: DataFrame | None = None) -> DataFrame:
    """:func:`fold_into_facts` restricted to the seasons the batches name:
    rows of other seasons pass through without joining or shuffling, so a
    load of one season costs that season's rows, not the whole history."""
    touched = keyed.where(F.col("season_id").isNotNull()).select("season_id").distinct()
    touched = bounded_broadcast(touched)
    inside = facts.join(touched, "season_id", "left_semi").select(*facts.columns)
    outside = facts.join(touched, "season_id", "left_anti").select(*facts.columns)
    merged = fold_into_facts(inside, keyed)
    if "last_batch_id" not in facts.columns:
        outside = outside.withColumn("last_batch_id", F.lit(None).cast("bigint"))
    return outside.unionByName(merged.select(*outside.columns))


def player_dimension_merge(known: DataFrame, staging: DataFrame) -> DataFrame:
    """Type-1 merge of staged players into the player dimension: known rows
    whose name is staged take the six staged attributes (NULLs included)
    and keep their id; new names get a fresh id. Adds ``is_new``."""
    staged = staging.select("name", *[F.col(c).alias(f"__s_{c}") for c in PLAYER_ATTRIBUTE_COLUMNS],
                            F.lit(True).alias("__m"))
    updated = known.join(staged, "name", "left").select(
        "player_id", "name",
        *[F.when(F.col("__m"), F.col(f"__s_{c}")).otherwise(F.col(c)).alias(c)
          for c in PLAYER_ATTRIBUTE_COLUMNS],
        F.lit(False).alias("is_new"))
    new = staging.join(known.select("name"), "name", "left_anti").select(
        fresh_id(F.col("name")).alias("player_id"), "name", *PLAYER_ATTRIBUTE_COLUMNS,
        F.lit(True).alias("is_new"))
    return updated.unionByName(new)


def club_dimension_merge(clubs: DataFrame, names: DataFrame) -> DataFrame:
    """Stored clubs unchanged plus one row per new name (exact comparison)
    with a fresh id. ``clubs`` has ``club_id, name``; ``names`` has ``name``."""
    new = names.select("name").distinct().join(clubs.select("name"), "name", "left_anti")
    return clubs.select("club_id", "name", F.lit(False).alias("is_new")).unionByName(
        new.select(fresh_id(F.col("name")).alias("club_id"), "name", F.lit(True).alias("is_new")))


def salary_entry_winners(entries: DataFrame) -> DataFrame:
    """Per (name key, club key, season): the latest entry (ties: larger
    ``entry_id``) with its id and salary."""
    keyed = entries.select(name_key(F.col("name")).alias("name_key"),
                           name_key(F.col("club")).alias("club_key"), "season",
                           "entry_id", "salary_eur", "entered_at")
    return keyed.groupBy("name_key", "club_key", "season").agg(
        F.max_by(F.struct("entry_id", "salary_eur"), F.struct("entered_at", "entry_id")).alias("w")
    ).select("name_key", "club_key", "season", F.col("w.entry_id").alias("entry_id"),
             F.col("w.salary_eur").alias("entry_salary"))
