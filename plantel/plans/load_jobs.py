"""Warehouse load jobs: validating record batches, merging them into the
club, staging, player and fact tables, salaries entered by hand, and the
table exports. Jobs that change a table write its next snapshot to a new
folder under the session's shared folder and return what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantel.functions.numeric import nan_to_null
from plantel.functions.text import name_key
from plantel.operators import loads as L
from plantel.operators.identity import identity_map
from plantel.operators.joins import bounded_broadcast
from plantel.operators.warehouse import (check_fresh_ids, last_version, read_snapshot, write_fact_table,
                                         write_snapshot, write_version)
from plantel.session import new_output_dir
from plantel.sources.tables import (FACT_KEY, FACT_MEASURE_COLUMNS, PLAYER_ATTRIBUTE_COLUMNS, RECORD,
                                    RECORD_BATCHES, RECORD_COLUMNS, read_table)

PREDICTION_COLUMNS = [("predicted_value_eur", T.DoubleType()), ("market_gap_eur", T.DoubleType())]


def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


# ---------------------------------------------------------------- checks

def batch_load_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record batch, before loading: its season and whether it is known,
    row and duplicate counts, repeated names, and how many clubs and players
    the warehouse does not know yet."""
    batches = _t(spark, data_dir, "record_batches")
    distinct = batches.distinct()
    base = batches.groupBy("batch_id").agg(F.max("season").alias("season"),
                                           F.count(F.lit(1)).alias("rows"))
    dist = distinct.groupBy("batch_id").agg(F.count(F.lit(1)).alias("__d"))
    repeated = (distinct.groupBy("batch_id", "name").count().where(F.col("count") > 1)
                .groupBy("batch_id").agg(F.count(F.lit(1)).alias("repeated_names")))
    clubs = _t(spark, data_dir, "club_directory").select(F.col("club"))
    new_clubs = (batches.select("batch_id", "club").distinct()
                 .join(bounded_broadcast(clubs), "club", "left_anti")
                 .groupBy("batch_id").agg(F.count(F.lit(1)).alias("new_clubs")))
    names = _t(spark, data_dir, "known_players").select("name")
    new_players = (batches.select("batch_id", "name").distinct()
                   .join(bounded_broadcast(names), "name", "left_anti")
                   .groupBy("batch_id").agg(F.count(F.lit(1)).alias("new_players")))
    seasons = bounded_broadcast(_t(spark, data_dir, "season_dim"))
    out = (base.join(dist, "batch_id").join(repeated, "batch_id", "left")
           .join(new_clubs, "batch_id", "left").join(new_players, "batch_id", "left")
           .join(seasons, "season", "left"))
    return out.select(
        "batch_id", "season", "season_id", "rows", (F.col("rows") - F.col("__d")).alias("duplicate_rows"),
        F.coalesce("repeated_names", F.lit(0)).alias("repeated_names"),
        F.coalesce("new_clubs", F.lit(0)).alias("new_clubs"),
        F.coalesce("new_players", F.lit(0)).alias("new_players"),
        F.col("season_id").isNotNull().alias("loadable"))


BATCH_LOAD_VALIDATION_SQL = """
WITH d AS (SELECT DISTINCT * FROM record_batches),
b AS (SELECT batch_id, max(season) AS season, count(*) AS rows FROM record_batches GROUP BY batch_id),
dd AS (SELECT batch_id, count(*) AS n FROM d GROUP BY batch_id),
rn AS (SELECT batch_id, count(*) AS repeated_names FROM
         (SELECT batch_id, name FROM d GROUP BY batch_id, name HAVING count(*) > 1) GROUP BY batch_id),
nc AS (SELECT batch_id, count(DISTINCT club) AS new_clubs FROM record_batches
       WHERE club NOT IN (SELECT club FROM club_directory WHERE club IS NOT NULL) GROUP BY batch_id),
np AS (SELECT batch_id, count(DISTINCT name) AS new_players FROM record_batches
       WHERE name NOT IN (SELECT name FROM known_players) GROUP BY batch_id)
SELECT b.batch_id, b.season, s.season_id, b.rows, b.rows - dd.n AS duplicate_rows,
       coalesce(rn.repeated_names, 0) AS repeated_names, coalesce(nc.new_clubs, 0) AS new_clubs,
       coalesce(np.new_players, 0) AS new_players, s.season_id IS NOT NULL AS loadable
FROM b JOIN dd ON b.batch_id = dd.batch_id LEFT JOIN rn ON b.batch_id = rn.batch_id
       LEFT JOIN nc ON b.batch_id = nc.batch_id LEFT JOIN np ON b.batch_id = np.batch_id
       LEFT JOIN season_dim s ON b.season = s.season
"""


def unknown_club_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Club names in record batches that match no directory club exactly,
    with their row counts and the nearest directory club (same name after
    trimming, collapsing spaces and lower-casing)."""
    batches = _t(spark, data_dir, "record_batches")
    clubs = _t(spark, data_dir, "club_directory")
    unknown = (batches.join(bounded_broadcast(clubs.select("club")), "club", "left_anti")
               .groupBy("batch_id", "club").agg(F.count(F.lit(1)).alias("rows")))
    near = clubs.groupBy(name_key(F.col("club")).alias("__k")).agg(F.min("club_ord").alias("near_match"))
    return (unknown.withColumn("__k", name_key(F.col("club")))
            .join(bounded_broadcast(near), "__k", "left")
            .select("batch_id", "club", "rows", "near_match"))


_KEY_SQL = "lower(regexp_replace(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g'))"

UNKNOWN_CLUB_ROWS_SQL = f"""
WITH u AS (SELECT batch_id, club, count(*) AS rows FROM record_batches
           WHERE club NOT IN (SELECT club FROM club_directory WHERE club IS NOT NULL)
           GROUP BY batch_id, club),
n AS (SELECT {_KEY_SQL.format(c='club')} AS k, min(club_ord) AS near_match FROM club_directory GROUP BY 1)
SELECT u.batch_id, u.club, u.rows, n.near_match
FROM u LEFT JOIN n ON {_KEY_SQL.format(c='u.club')} = n.k
"""


# ------------------------------------------------------------ dimensions

def _batches(spark, data_dir, batch_ids=None) -> DataFrame:
    b = _t(spark, data_dir, "record_batches")
    return b.where(F.col("batch_id").isin(list(batch_ids))) if batch_ids is not None else b


def club_dimension_insert(spark: SparkSession, data_dir: str, batch_ids=None,
                          output_dir: str | None = None) -> DataFrame:
    """Add the clubs named in record batches to the club dimension (the
    directory: ``club_id`` is ``club_ord``), leaving stored clubs untouched;
    writes the dimension snapshot and returns it."""
    clubs = _t(spark, data_dir, "club_directory").select(
        F.col("club_ord").alias("club_id"), F.col("club").alias("name"))
    names = _batches(spark, data_dir, batch_ids).select(F.col("club").alias("name"))
    dim = L.club_dimension_merge(clubs, names)
    check_fresh_ids(dim.where("is_new"), clubs, "club_id", "name")
    out = output_dir or new_output_dir(spark, "dim-club")
    write_snapshot(dim, out)
    return read_snapshot(spark, out, dim.schema)


def staging_upsert(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Fold every record batch, in batch order, into the name-keyed staging
    table (salary kept against 0 or NULL); writes and returns the snapshot."""
    staging = L.fold_staging(_t(spark, data_dir, "record_batches"))
    out = output_dir or new_output_dir(spark, "staging")
    write_snapshot(staging, out)
    return read_snapshot(spark, out, staging.schema)


_OTHER_BATCH_COLS = [f.name for f in RECORD_BATCHES.fields if f.name not in ("batch_id", "name", "link")]
# In-batch choice among rows of one name: smallest link, then the remaining
# columns in table order (NULL first), as the Spark fold orders them.
_BATCH_ORDER = ", ".join(["link NULLS FIRST"] + [f"{c} NULLS FIRST" for c in _OTHER_BATCH_COLS])
_FRESH_SQL = "('0x' || substr(sha256({c}), 1, 15))::BIGINT"


def _dedup_cte(where: str = "TRUE", by: str = "batch_id, name") -> str:
    return f"""
bd AS (SELECT DISTINCT * FROM record_batches WHERE {where}),
br AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {by} ORDER BY {_BATCH_ORDER}) AS rn FROM bd)
       WHERE rn = 1)"""


_STAGING_CTE = _dedup_cte() + f""",
o AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY batch_id DESC) AS last_rank,
             row_number() OVER (PARTITION BY name ORDER BY batch_id) AS first_rank FROM br),
s AS (SELECT name, max(batch_id) AS last_batch_id,
             arg_max(salary_eur, batch_id) FILTER (WHERE coalesce(salary_eur, 0) <> 0) AS last_salary,
             max(CASE WHEN first_rank = 1 THEN salary_eur END) AS first_salary
      FROM o GROUP BY name),
st AS (SELECT {", ".join("coalesce(s.last_salary, s.first_salary) AS salary_eur" if c == "salary_eur" else "o." + c
                         for c in L.STAGING_COLUMNS)}, s.last_batch_id
       FROM o JOIN s ON o.name = s.name WHERE o.last_rank = 1)"""

STAGING_UPSERT_SQL = "WITH " + _STAGING_CTE + "\nSELECT * FROM st\n"

CLUB_DIMENSION_INSERT_SQL = f"""
SELECT club_ord AS club_id, club AS name, false AS is_new FROM club_directory
UNION ALL
SELECT {_FRESH_SQL.format(c='club')} AS club_id, club AS name, true AS is_new
FROM (SELECT DISTINCT club FROM record_batches
      WHERE club NOT IN (SELECT club FROM club_directory WHERE club IS NOT NULL))
"""

PLAYER_DIMENSION_UPSERT_SQL = "WITH " + _STAGING_CTE + f"""
SELECT k.player_id, k.name,
       {", ".join(f"CASE WHEN st.name IS NOT NULL THEN st.{c} ELSE k.{c} END AS {c}" for c in PLAYER_ATTRIBUTE_COLUMNS)},
       false AS is_new
FROM known_players k LEFT JOIN st ON k.name = st.name
UNION ALL
SELECT {_FRESH_SQL.format(c='st.name')} AS player_id, st.name, {", ".join("st." + c for c in PLAYER_ATTRIBUTE_COLUMNS)},
       true AS is_new
FROM st WHERE st.name NOT IN (SELECT name FROM known_players)
"""


def _keyed_cte(where: str) -> str:
    return _dedup_cte(where, "batch_id, season, name") + f""",
kb AS (SELECT sd.season_id,
              coalesce((SELECT min(c.club_ord) FROM club_directory c WHERE c.club = br.club), {_FRESH_SQL.format(c='br.club')})
                AS club_id,
              coalesce((SELECT min(p.player_id) FROM known_players p WHERE p.name = br.name), {_FRESH_SQL.format(c='br.name')})
                AS player_id,
              br.*
       FROM br JOIN season_dim sd ON br.season = sd.season)"""


_MEASURES = [c for c in FACT_MEASURE_COLUMNS if c != "salary_eur"]


def _merge_sql(incoming: str, extra_cols: str = "") -> str:
    on = " AND ".join(f"f.{k} = i.{k}" for k in FACT_KEY)
    matched = ", ".join(f"CASE WHEN i.player_id IS NOT NULL THEN i.{c} ELSE f.{c} END AS {c}" for c in _MEASURES)
    cols = ", ".join(FACT_KEY + FACT_MEASURE_COLUMNS)
    return f"""
SELECT {cols}{extra_cols} FROM (
  SELECT f.player_id, f.club_id, f.season_id, {matched},
         CASE WHEN i.player_id IS NOT NULL AND coalesce(i.salary_eur, 0) <> 0 THEN i.salary_eur ELSE f.salary_eur END
           AS salary_eur, i.last_batch_id
  FROM season_facts f LEFT JOIN {incoming} i ON {on}
  UNION ALL
  SELECT {", ".join("i." + c for c in FACT_KEY + FACT_MEASURE_COLUMNS)}, i.last_batch_id
  FROM {incoming} i WHERE NOT EXISTS (SELECT 1 FROM season_facts f WHERE {on}))
"""


FACT_UPSERT_SQL = "WITH " + _keyed_cte(
    "batch_id = (SELECT min(batch_id) FROM record_batches WHERE season IN (SELECT season FROM season_dim))") + """,
inc AS (SELECT *, batch_id AS last_batch_id FROM kb)
""" + _merge_sql("inc")

_FOLDED_SQL = "WITH " + _keyed_cte("TRUE") + f""",
ko AS (SELECT *, row_number() OVER (PARTITION BY player_id, club_id, season_id ORDER BY batch_id DESC) AS lr,
              row_number() OVER (PARTITION BY player_id, club_id, season_id ORDER BY batch_id) AS fr FROM kb),
ks AS (SELECT player_id, club_id, season_id, max(batch_id) AS last_batch_id,
              arg_max(salary_eur, batch_id) FILTER (WHERE coalesce(salary_eur, 0) <> 0) AS ls,
              max(CASE WHEN fr = 1 THEN salary_eur END) AS fs
       FROM ko GROUP BY 1, 2, 3),
inc AS (SELECT {", ".join("ko." + c for c in FACT_KEY + _MEASURES)}, coalesce(ks.ls, ks.fs) AS salary_eur, ks.last_batch_id
        FROM ko JOIN ks USING (player_id, club_id, season_id) WHERE ko.lr = 1)
"""

INCREMENTAL_BATCH_LOADS_SQL = _FOLDED_SQL + _merge_sql("inc")
# The same with the batch that last wrote each row.
TRACKED_BATCH_LOADS_SQL = _FOLDED_SQL + _merge_sql("inc", ", last_batch_id")


def player_dimension_upsert(spark: SparkSession, data_dir: str,
                            output_dir: str | None = None) -> DataFrame:
    """Merge the staged players (all batches folded) into the player
    dimension as type-1 changes; writes and returns the new dimension."""
    known = _t(spark, data_dir, "known_players")
    staging = L.fold_staging(_t(spark, data_dir, "record_batches"))
    dim = L.player_dimension_merge(known, staging)
    check_fresh_ids(dim.where("is_new"), known, "player_id", "name")
    out = output_dir or new_output_dir(spark, "dim-player")
    write_snapshot(dim, out)
    return read_snapshot(spark, out, dim.schema)


# ----------------------------------------------------------------- facts

def _check_season(batch: DataFrame, seasons: DataFrame, batch_id) -> None:
    labels = batch.select("season").distinct()
    if labels.join(seasons, "season", "left_anti").limit(1).count() or not labels.limit(1).count():
        raise ValueError(f"record batch {batch_id}: season label unknown to the season dimension")


def first_loadable_batch(spark: SparkSession, data_dir: str) -> int:
    """The smallest batch id whose season the warehouse knows."""
    b = _t(spark, data_dir, "record_batches").join(
        bounded_broadcast(_t(spark, data_dir, "season_dim")), "season", "left_semi")
    row = b.agg(F.min("batch_id").alias("b")).first()
    if row is None or row["b"] is None:
        raise ValueError("no loadable record batch")
    return int(row["b"])


def check_new_keys(keyed: DataFrame, clubs: DataFrame, players: DataFrame) -> None:
    """Fail if the id made for a new player or club is that of a known one or of another new one."""
    for id_col, name_col, known in (("player_id", "name", players),
                                    ("club_id", "club", clubs.withColumnRenamed("club_ord", "club_id"))):
        new = keyed.select(id_col, name_col).join(bounded_broadcast(known.select(name_col)), name_col, "left_anti")
        check_fresh_ids(new, known, id_col, name_col)


def upsert_batch_into_facts(facts: DataFrame, batch: DataFrame, clubs: DataFrame,
                            players: DataFrame, seasons: DataFrame) -> DataFrame:
    """The fact table after upserting one (or more, in order) record batches.
    Only the batches' seasons are rewritten; other seasons pass through."""
    keyed = L.keyed_batch_rows(batch, clubs, players, seasons)
    return L.fold_into_touched_seasons(facts, keyed, seasons).select(*facts.columns)


def fact_upsert(spark: SparkSession, data_dir: str, batch_id: int | None = None,
                output_dir: str | None = None) -> DataFrame:
    """Upsert one record batch into the fact table on (player, club,
    season), keeping stored salaries against 0 or NULL. The season label is
    checked before anything is written; the snapshot is written partitioned
    by season and returned. The default batch is the first loadable one."""
    if batch_id is None:
        batch_id = first_loadable_batch(spark, data_dir)
    batch = _batches(spark, data_dir, [batch_id])
    seasons = _t(spark, data_dir, "season_dim")
    _check_season(batch, seasons, batch_id)
    facts, clubs, players = (_t(spark, data_dir, t) for t in ("season_facts", "club_directory", "known_players"))
    check_new_keys(L.keyed_batch_rows(batch, clubs, players, seasons), clubs, players)
    new = upsert_batch_into_facts(facts, batch, clubs, players, seasons)
    out = output_dir or new_output_dir(spark, "facts")
    write_fact_table(new, out)
    return read_snapshot(spark, out, new.schema)


def incremental_batch_loads(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                            log_dir: str | None = None, identities: DataFrame | None = None) -> DataFrame:
    """Apply every pending record batch to the fact table, in batch order, as keyed
    upserts keeping stored salaries against 0 or NULL, in one pass. Writes the fact
    table to ``output_dir`` and returns it.

    Rows whose season the warehouse does not know change nothing and stay pending. The
    log in ``log_dir`` lists all batches by season and which are pending (see
    :func:`pending_batches`); a later run with the same log leaves out what has loaded.
    Players are told apart by name, or by ``identities`` (:func:`player_identity_map`)."""
    facts, clubs, players, seasons, batches = (_t(spark, data_dir, t) for t in (
        "season_facts", "club_directory", "known_players", "season_dim", "record_batches"))
    log_dir = log_dir or new_output_dir(spark, "batch-log")
    log = last_version(spark, log_dir)
    waiting = batches if log is None else batches.join(
        bounded_broadcast(log.where("not pending").select("batch_id", "season")), ["batch_id", "season"], "left_anti")
    keyed = L.keyed_batch_rows(waiting, clubs, players, seasons, identities)
    if identities is None:
        check_new_keys(keyed, clubs, players)
    new = L.fold_into_touched_seasons(facts, keyed, seasons).select(*facts.columns)
    out = output_dir or new_output_dir(spark, "facts-incremental")
    write_fact_table(new, out)
    write_version(L.batch_log(batches, seasons), log_dir)
    return read_snapshot(spark, out, new.schema)


def pending_batches(spark: SparkSession, log_dir: str) -> DataFrame:
    """The batches and seasons that the last :func:`incremental_batch_loads` left pending."""
    return last_version(spark, log_dir).where("pending").drop("pending")


def player_identity_map(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Give every person in the record batches one warehouse player id, known players
    keeping theirs, so that loads can keep namesakes apart. Writes the map and returns it."""
    known, facts = _t(spark, data_dir, "known_players"), _t(spark, data_dir, "season_facts")
    people = identity_map(_t(spark, data_dir, "record_batches"), known, facts, _t(spark, data_dir, "club_directory"))
    out = output_dir or new_output_dir(spark, "player-identities")
    write_snapshot(people, out)
    written = read_snapshot(spark, out, people.schema)
    check_fresh_ids(written.where("known_player_id is null"), known.select("player_id").union(facts.select("player_id")),
                    "player_id", "person")
    return written


def apply_salary_entries(spark: SparkSession, data_dir: str,
                         output_dir: str | None = None) -> DataFrame:
    """Put hand-entered salaries onto fact rows: per row the latest matching
    entry (name, club and season compared loosely) wins, but a 0 or missing
    salary never erases a stored one. Writes the fact table and returns per
    row the salary, the winning entry and whether it changed."""
    facts = _t(spark, data_dir, "season_facts")
    names = bounded_broadcast(_t(spark, data_dir, "known_players").select(
        "player_id", name_key(F.col("name")).alias("name_key")))
    clubs = bounded_broadcast(_t(spark, data_dir, "club_directory").select(
        F.col("club_ord").alias("club_id"), name_key(F.col("club")).alias("club_key")))
    seasons = bounded_broadcast(_t(spark, data_dir, "season_dim"))
    # One row per (name, club, season) entered by hand: broadcast when the
    # checked size allows, so fact rows never shuffle on a hot name key.
    entries = _t(spark, data_dir, "salary_entries")
    winners = bounded_broadcast(L.salary_entry_winners(entries))
    matched = (facts.join(names, "player_id", "left").join(clubs, "club_id", "left").join(seasons, "season_id", "left")
               .join(winners, ["name_key", "club_key", "season"], "left"))
    new_salary = F.when(F.col("entry_salary") > 0, F.col("entry_salary")).otherwise(F.col("salary_eur"))
    updated = matched.withColumns({"salary_eur": new_salary, "changed": ~new_salary.eqNullSafe(F.col("salary_eur"))})
    write_fact_table(updated.select(*facts.columns), output_dir or new_output_dir(spark, "facts-salaries"))
    return updated.select(*FACT_KEY, "salary_eur", "entry_id", "changed")


APPLY_SALARY_ENTRIES_SQL = f"""
WITH e AS (SELECT {_KEY_SQL.format(c='name')} AS nk, {_KEY_SQL.format(c='club')} AS ck, season,
                  entry_id, salary_eur,
                  row_number() OVER (PARTITION BY {_KEY_SQL.format(c='name')}, {_KEY_SQL.format(c='club')}, season
                                     ORDER BY entered_at DESC, entry_id DESC) AS rn
           FROM salary_entries),
w AS (SELECT nk, ck, season, entry_id, salary_eur AS es FROM e WHERE rn = 1),
k AS (SELECT f.player_id, f.club_id, f.season_id, f.salary_eur,
             {_KEY_SQL.format(c='p.name')} AS nk, {_KEY_SQL.format(c='c.club')} AS ck, s.season
      FROM season_facts f LEFT JOIN known_players p ON f.player_id = p.player_id
           LEFT JOIN club_directory c ON f.club_id = c.club_ord
           LEFT JOIN season_dim s ON f.season_id = s.season_id)
SELECT k.player_id, k.club_id, k.season_id,
       CASE WHEN w.es > 0 THEN w.es ELSE k.salary_eur END AS salary_eur, w.entry_id,
       (CASE WHEN w.es > 0 THEN w.es ELSE k.salary_eur END) IS DISTINCT FROM k.salary_eur AS changed
FROM k LEFT JOIN w ON k.nk = w.nk AND k.ck = w.ck AND k.season = w.season
"""


def ensure_prediction_columns(spark: SparkSession, data_dir: str,
                              output_dir: str | None = None) -> DataFrame:
    """Give the fact table the two prediction columns when it lacks them,
    changing nothing else; writes the widened table and returns the key
    with both columns. Applying it twice equals once."""
    facts = _t(spark, data_dir, "season_facts")
    widened = add_missing_columns(facts, PREDICTION_COLUMNS)
    out = output_dir or new_output_dir(spark, "facts-widened")
    write_fact_table(widened, out)
    return read_snapshot(spark, out, widened.schema).select(
        *FACT_KEY, *[n for n, _ in PREDICTION_COLUMNS])


def add_missing_columns(df: DataFrame, columns) -> DataFrame:
    """Add each ``(name, type)`` column that ``df`` lacks, as NULL."""
    missing = {n: F.lit(None).cast(t) for n, t in columns if n not in df.columns}
    return df.withColumns(missing) if missing else df


ENSURE_PREDICTION_COLUMNS_SQL = """
SELECT player_id, club_id, season_id, CAST(NULL AS DOUBLE) AS predicted_value_eur,
       CAST(NULL AS DOUBLE) AS market_gap_eur
FROM season_facts
"""


# --------------------------------------------------------------- exports

def partitioned_fact_export(spark: SparkSession, data_dir: str,
                            output_dir: str | None = None) -> DataFrame:
    """Write the fact table as one folder per season and read it back."""
    facts = _t(spark, data_dir, "season_facts")
    out = output_dir or new_output_dir(spark, "facts-export")
    write_fact_table(facts, out)
    return read_snapshot(spark, out, facts.schema)


PARTITIONED_FACT_EXPORT_SQL = "SELECT " + ", ".join(FACT_KEY + FACT_MEASURE_COLUMNS) + " FROM season_facts"

# Reads the backup files back as they were: what is empty is NULL, what is empty and
# quoted is empty text. Spark needs another marker for NULL to keep the two apart.
CSV_OPTIONS = {
    "sep": ";", "header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"',
    "nullValue": "\u0000", "emptyValue": "", "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true", "lineSep": "\n",
}


def write_records_csv(records: DataFrame, path: str) -> str:
    """Write player records as semicolon-separated UTF-8 files with a
    header: values holding ``;``, quotes or line breaks are quoted, NULL is
    empty text, dates are yyyy-MM-dd and booleans true/false."""
    written = CSV_OPTIONS | {"nullValue": "", "emptyValue": '""'}
    nan_to_null(records.select(*RECORD_COLUMNS)).write.mode("errorifexists").options(**written).csv(path)
    return path


def read_records_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read record backup files written by :func:`write_records_csv`."""
    return spark.read.schema(RECORD).options(**CSV_OPTIONS).csv(path)


def backup_records_csv(spark: SparkSession, data_dir: str, batch_ids=None,
                       output_dir: str | None = None) -> DataFrame:
    """Write a batch of player records (default: all) to the backup file
    format and return what reading the files back gives."""
    out = output_dir or new_output_dir(spark, "records-csv")
    write_records_csv(_batches(spark, data_dir, batch_ids), out)
    return read_records_csv(spark, out)


BACKUP_RECORDS_CSV_SQL = "SELECT " + ", ".join(RECORD_COLUMNS) + " FROM record_batches"
