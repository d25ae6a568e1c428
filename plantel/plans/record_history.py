"""What the backed-up record batches tell beyond the last load: versions of players'
attributes, a warehouse rebuilt from nothing, and loads that would lose figures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantel.functions.text import name_key
from plantel.operators import loads as L
from plantel.operators.identity import person_of
from plantel.operators.joins import bounded_broadcast
from plantel.operators.warehouse import check_fresh_ids, fresh_id, read_snapshot, write_fact_table, write_snapshot
from plantel.session import new_output_dir
from plantel.sources.tables import (FACT_KEY, FACT_MEASURE_COLUMNS, FACT_MEASURES, PLAYER_ATTRIBUTE_COLUMNS, PLAYER_ATTRIBUTES,
                                    read_table)

# What the crawl writes where a page gave nothing; numbers are 0.
TEXT_DEFAULTS = {"foot": "Desconocido", "agency": "Sin agente", "secondary_positions": "Ninguna",
                 "last_injury": "Ninguna registrada", "previous_club": "Desconocido"}


def _known(column: str, dtype: T.DataType) -> Column:
    """The column, or NULL where it holds the crawl's default. An age has none."""
    value = F.col(column)
    if column == "position":
        return F.when(F.trim(value) != "", value)
    if column in TEXT_DEFAULTS:
        return F.when(value != TEXT_DEFAULTS[column], value)
    return F.when(value != 0, value) if isinstance(dtype, T.LongType) and column != "age" else value


def player_attribute_history(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every version of a person's six attributes with the time it held, where the player
    dimension keeps the last one only. Writes the history table and returns it.

    An attribute that a record lacks keeps its value from the record before."""
    attributes = F.min(F.struct(*PLAYER_ATTRIBUTE_COLUMNS)).alias("a")
    records = (read_table(spark, data_dir, "record_batches").groupBy(person_of(F.col("link")).alias("person"), "loaded_at", "batch_id")
               .agg(attributes).select("person", "loaded_at", "batch_id", "a.*"))
    in_order = Window.partitionBy("person").orderBy("loaded_at", "batch_id")
    completed = [F.coalesce(F.last(_known(c, dtype), ignorenulls=True).over(in_order), F.first(c).over(in_order)).alias(c)
                 for c, dtype in PLAYER_ATTRIBUTES]
    state = F.struct(*PLAYER_ATTRIBUTE_COLUMNS)
    changes = (records.select("person", "loaded_at", "batch_id", *completed)
               .withColumn("changed", ~state.eqNullSafe(F.lag(state).over(in_order))).where("changed"))
    history = changes.select("person", F.row_number().over(in_order).alias("version"), *PLAYER_ATTRIBUTE_COLUMNS,
                             F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(in_order).alias("valid_to"))
    out = write_snapshot(history, output_dir or new_output_dir(spark, "player-history"))
    return read_snapshot(spark, out, history.schema)


_PERSON_SQL = "coalesce(nullif(regexp_extract(link, '/spieler/([0-9]+)', 1), ''), link)"

PLAYER_ATTRIBUTE_HISTORY_SQL = f"""
WITH r AS (SELECT {_PERSON_SQL} AS person, loaded_at, batch_id,
                  min((position, height_cm, foot, is_academy, agency, secondary_positions)) AS a
           FROM record_batches GROUP BY ALL),
k AS (SELECT person, loaded_at, batch_id,
             coalesce(last_value(CASE WHEN trim(a[1]) <> '' THEN a[1] END IGNORE NULLS) OVER w, first_value(a[1]) OVER w) AS position,
             coalesce(last_value(nullif(a[2], 0) IGNORE NULLS) OVER w, first_value(a[2]) OVER w) AS height_cm,
             coalesce(last_value(nullif(a[3], 'Desconocido') IGNORE NULLS) OVER w, first_value(a[3]) OVER w) AS foot,
             coalesce(last_value(a[4] IGNORE NULLS) OVER w, first_value(a[4]) OVER w) AS is_academy,
             coalesce(last_value(nullif(a[5], 'Sin agente') IGNORE NULLS) OVER w, first_value(a[5]) OVER w) AS agency,
             coalesce(last_value(nullif(a[6], 'Ninguna') IGNORE NULLS) OVER w, first_value(a[6]) OVER w) AS secondary_positions
      FROM r WINDOW w AS (PARTITION BY person ORDER BY loaded_at, batch_id ROWS UNBOUNDED PRECEDING)),
t AS (SELECT *, concat_ws('|', coalesce(position, '~'), coalesce(CAST(height_cm AS TEXT), '~'), coalesce(foot, '~'),
                          coalesce(CAST(is_academy AS TEXT), '~'), coalesce(agency, '~'), coalesce(secondary_positions, '~')) AS s FROM k),
c AS (SELECT *, lag(s) OVER (PARTITION BY person ORDER BY loaded_at, batch_id) AS b FROM t)
SELECT person, CAST(row_number() OVER w AS INT) AS version, position, height_cm, foot, is_academy, agency, secondary_positions,
       loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to
FROM c WHERE s IS DISTINCT FROM b WINDOW w AS (PARTITION BY person ORDER BY loaded_at, batch_id)
"""


def default_overwrite_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Before record batches load: the stored figures that they would replace by the
    defaults of a page that failed, and the player pages to fetch again first.
    Salaries are left out, as loads keep them."""
    clubs = read_table(spark, data_dir, "club_directory").groupBy("club").agg(F.min("club_ord").alias("club_id"))
    players = read_table(spark, data_dir, "known_players").groupBy("name").agg(F.min("player_id").alias("player_id"))
    checked = [(c, dtype) for c, dtype in FACT_MEASURES if c != L.SALARY]
    filled = lambda c, dtype: _known(c, dtype).isNotNull().alias(c)
    records = read_table(spark, data_dir, "record_batches").join(bounded_broadcast(read_table(spark, data_dir, "season_dim")), "season")
    records = records.join(bounded_broadcast(clubs), "club").join(bounded_broadcast(players), "name").select(
        "batch_id", "link", *FACT_KEY, F.struct(*[filled(*c) for c in checked]).alias("new")).distinct()
    facts = read_table(spark, data_dir, "season_facts").select(*FACT_KEY, F.struct(*[filled(*c) for c in checked]).alias("old"))
    lost = F.array_compact(F.array(*[F.when(F.col(f"old.{c}") & ~F.col(f"new.{c}"), c) for c, _ in checked]))
    return (records.join(facts, FACT_KEY).withColumn("lost", lost).where(F.size("lost") > 0).groupBy("batch_id", *FACT_KEY)
            .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("lost")))).alias("columns_at_risk"),
                 F.array_sort(F.collect_set("link")).alias("links")))


def _at_risk_sql(column: str, default: str) -> str:
    return f"({column!r}, f.{column} IS DISTINCT FROM {default} AND f.{column} IS NOT NULL AND (r.{column} IS NULL OR r.{column} = {default}))"


DEFAULT_OVERWRITE_AUDIT_SQL = f"""
WITH j AS (SELECT r.batch_id, f.player_id, f.club_id, f.season_id, r.link, unnest([{', '.join(
    _at_risk_sql(c, 'NULL' if c in ('age', 'contract_end') else f"'{TEXT_DEFAULTS[c]}'" if c in TEXT_DEFAULTS else '0')
    for c in FACT_MEASURE_COLUMNS if c != L.SALARY)}]) AS c
           FROM record_batches r JOIN season_dim s ON r.season = s.season
           JOIN (SELECT club, min(club_ord) AS club_id FROM club_directory GROUP BY club) d ON r.club = d.club
           JOIN (SELECT name, min(player_id) AS player_id FROM known_players GROUP BY name) p ON r.name = p.name
           JOIN season_facts f ON f.season_id = s.season_id AND f.club_id = d.club_id AND f.player_id = p.player_id)
SELECT batch_id, player_id, club_id, season_id, list_sort(list(DISTINCT c[1])) AS columns_at_risk, list_sort(list(DISTINCT link)) AS links
FROM j WHERE c[2] GROUP BY ALL
"""


def rebuild_warehouse_from_backups(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Rebuild the warehouse from nothing but the record batches, the salaries entered by
    hand and the seasons. People are told apart by the number in their link.

    Writes the folders clubs, players, facts and left_out (batches whose season is
    unknown, with their rows) under ``output_dir`` and returns the facts, which also
    keep the person, the name, the club and the season that they were built from."""
    out = output_dir or new_output_dir(spark, "rebuilt-warehouse")
    seasons, batches = read_table(spark, data_dir, "season_dim"), read_table(spark, data_dir, "record_batches")
    records = batches.join(bounded_broadcast(seasons), "season").withColumn("person", person_of(F.col("link")))
    key = ["person", "club", "season", "season_id"]
    payload = ["name", *FACT_MEASURE_COLUMNS]
    per_batch = records.groupBy(*key, "batch_id").agg(F.max(F.struct("loaded_at", *payload)).alias("r")).select(
        *key, "batch_id", *[F.col(f"r.{c}") for c in payload])
    folded = L.fold_by_key(per_batch, key, "batch_id", payload)
    entries = bounded_broadcast(L.salary_entry_winners(read_table(spark, data_dir, "salary_entries")))
    paid = folded.withColumns({"name_key": name_key(F.col("name")), "club_key": name_key(F.col("club"))}).join(
        entries, ["name_key", "club_key", "season"], "left")
    salary = F.when(F.col("entry_salary") > 0, F.col("entry_salary")).otherwise(F.col(L.SALARY)).alias(L.SALARY)
    ids = {"player_id": fresh_id(F.concat(F.lit("person "), F.col("person"))), "club_id": fresh_id(F.col("club"))}
    facts = paid.withColumns(ids).select("person", "club", "season", *FACT_KEY, "name",
                                         *[c for c in FACT_MEASURE_COLUMNS if c != L.SALARY], salary)
    last = F.max_by(F.struct("name", *PLAYER_ATTRIBUTE_COLUMNS), F.struct("batch_id", "loaded_at")).alias("p")
    players = records.groupBy("person").agg(last).select(ids["player_id"].alias("player_id"), "person", "p.*")
    clubs = records.select("club").distinct().select(ids["club_id"].alias("club_id"), "club")
    for name, table, id_column, text in (("players", players, "player_id", "person"), ("clubs", clubs, "club_id", "club")):
        write_snapshot(table, f"{out}/{name}")
        written = read_snapshot(spark, f"{out}/{name}", table.schema)
        check_fresh_ids(written, written.select(id_column).limit(0), id_column, text)
    write_snapshot(L.batch_log(batches, seasons).where("pending").drop("pending"), f"{out}/left_out")
    write_fact_table(facts, f"{out}/facts")
    return read_snapshot(spark, f"{out}/facts", facts.schema)


_KEY_SQL = r"lower(regexp_replace(regexp_replace({}, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))"

REBUILD_WAREHOUSE_SQL = f"""
WITH b AS (SELECT *, {_PERSON_SQL} AS person FROM record_batches JOIN season_dim USING (season)),
o AS (SELECT * FROM b QUALIFY row_number() OVER (PARTITION BY person, club, season, batch_id ORDER BY loaded_at DESC) = 1),
n AS (SELECT *, row_number() OVER (PARTITION BY person, club, season ORDER BY batch_id DESC) AS n FROM o),
s AS (SELECT person, club, season, coalesce(arg_max(salary_eur, batch_id) FILTER (salary_eur <> 0),
                                            arg_min_null(salary_eur, batch_id)) AS kept FROM o GROUP BY ALL),
e AS (SELECT {_KEY_SQL.format('name')} AS nk, {_KEY_SQL.format('club')} AS ck, season, salary_eur AS entered FROM salary_entries
      QUALIFY row_number() OVER (PARTITION BY nk, ck, season ORDER BY entered_at DESC, entry_id DESC) = 1)
SELECT n.person, n.club, n.season, ('0x' || substr(sha256('person ' || n.person), 1, 15))::BIGINT AS player_id,
       ('0x' || substr(sha256(n.club), 1, 15))::BIGINT AS club_id, n.season_id, n.name,
       {', '.join('n.' + c for c in FACT_MEASURE_COLUMNS if c != L.SALARY)},
       CASE WHEN e.entered > 0 THEN e.entered ELSE s.kept END AS salary_eur
FROM n JOIN s ON n.person = s.person AND n.club = s.club AND n.season = s.season
LEFT JOIN e ON {_KEY_SQL.format('n.name')} = e.nk AND {_KEY_SQL.format('n.club')} = e.ck AND n.season = e.season
WHERE n.n = 1
"""
