"""Streaming jobs. Each reads its table as a file stream with a declared
schema, keeps its result through an exactly-once ``foreachBatch`` sink under
a checkpointed state folder, and can be stopped and restarted at any time.

* crawl health: per-batch partial counts per (hour, kind, url) appended
  under the batch id; the hourly report aggregates them, so late rows
  still count and a replayed batch replaces its own partials.
* latest roster values, salary updates, record batch loads, page extraction:
  each micro-batch's rows are kept, and upserted into a versioned table as the
  stream grows and when it has read all there is (see
  :mod:`plantel.streaming.versioned`).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantel.functions.html import has_class_token
from plantel.functions.text import name_key, parse_age, parse_money
from plantel.operators import extract as X
from plantel.operators import loads as L
from plantel.sources.pages import ALWAYS_USABLE_KINDS
from plantel.sources.tables import (CRAWLED_PAGES, RECORD_BATCHES, SALARY_ENTRIES,
                                    table_path)
from plantel.streaming.versioned import ReceivedRows, VersionedTable


def stream_path(spark: SparkSession, path: str) -> str:
    """A file stream source needs a folder or a pattern: a landing folder is
    used as is, a single file becomes a pattern matching just that file."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return path
    return f"{path[:-1]}[{path[-1]}]"


# A run takes what waits for it in about this many micro-batches, so that a long
# backlog is read by all executors at once and not file by file.
MICRO_BATCHES = 8


def files_per_batch(spark: SparkSession, path: str) -> int:
    """How many files of a landing folder a micro-batch takes: one, until there
    are more than :data:`MICRO_BATCHES`."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = fs.getContentSummary(p).getFileCount() if fs.exists(p) else 0
    return max(1, -(-files // MICRO_BATCHES))


def _stream(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    path = table_path(data_dir, name)
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch(spark, path))
            .parquet(stream_path(spark, path)))


def _run(query_writer, checkpoint: str) -> None:
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def _merge_touched(old: DataFrame, new: DataFrame, key: list[str], merge) -> DataFrame:
    """Next snapshot of a keyed table: rows whose key the new rows do
    not touch pass through unchanged; touched keys are re-merged from their
    stored rows and the new ones. The touched key set is broadcast when its
    checked size allows, so untouched rows are not shuffled."""
    from plantel.operators.joins import bounded_broadcast

    keys = bounded_broadcast(new.select(*key).distinct())
    kept = old.join(keys, key, "left_anti").select(*old.columns)
    touched = old.join(keys, key, "left_semi").select(*old.columns)
    return kept.unionByName(merge(touched.unionByName(new.select(*old.columns))).select(*old.columns))


# ----------------------------------------------------------- crawl health

HEALTH_PARTIALS = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("kind", T.StringType()), T.StructField("url", T.StringType()),
    T.StructField("fetches", T.LongType()), T.StructField("failed", T.LongType()),
    T.StructField("blocked", T.LongType())])


def run_crawl_health(spark: SparkSession, data_dir: str, state_dir: str) -> None:
    """Consume crawled pages and append per-batch partial counts per
    one-hour window (UTC, aligned to the hour), kind and url."""
    pages = _stream(spark, data_dir, "crawled_pages", CRAWLED_PAGES)
    has_html = F.col("html").isNotNull()
    blocked = has_html & ~F.col("kind").isin(*ALWAYS_USABLE_KINDS) & ~has_class_token(F.col("html"))
    rows = pages.select(F.window("fetched_at", "1 hour").alias("w"), "kind", "url",
                        (~has_html).alias("f"), blocked.alias("b"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy("w", "kind", "url").agg(
            F.count(F.lit(1)).alias("fetches"), F.count_if("f").alias("failed"),
            F.count_if("b").alias("blocked"))
        (partial.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                        "kind", "url", "fetches", "failed", "blocked")
         .write.mode("overwrite").parquet(f"{state_dir}/partials/batch={batch_id:012d}"))

    _run(rows.writeStream.foreachBatch(sink), f"{state_dir}/checkpoint")


def crawl_health_report(spark: SparkSession, state_dir: str) -> DataFrame:
    """The hourly report from the partials written so far."""
    parts = spark.read.schema(HEALTH_PARTIALS).parquet(f"{state_dir}/partials")
    return parts.groupBy("window_start", "window_end", "kind").agg(
        F.sum("fetches").cast("bigint").alias("fetches"), F.sum("failed").cast("bigint").alias("failed"),
        F.sum("blocked").cast("bigint").alias("blocked"), F.countDistinct("url").alias("distinct_urls"))


# ---------------------------------------------------- latest roster values

ROSTER_VALUES = T.StructType([
    T.StructField("href", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("club_ord", T.LongType()), T.StructField("age", T.LongType()),
    T.StructField("market_value_eur", T.LongType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("page_id", T.LongType()), T.StructField("row_ord", T.IntegerType())])


def _latest_per_href(rows: DataFrame) -> DataFrame:
    order = F.struct("fetched_at", "page_id", (-F.col("row_ord")).alias("neg_row"))
    payload = F.struct(*[c for c in ROSTER_VALUES.fieldNames() if c != "href"])
    return rows.groupBy("href").agg(F.max_by(payload, order).alias("r")).select("href", "r.*")


def run_latest_roster_values(spark: SparkSession, data_dir: str, state_dir: str) -> None:
    """Consume roster pages; keep per player link the row of the latest
    fetch (ties: larger page id, then earlier row) in a versioned table."""
    pages = _stream(spark, data_dir, "crawled_pages", CRAWLED_PAGES)
    roster = pages.where(F.col("kind") == "roster")
    table = VersionedTable(f"{state_dir}/table", ROSTER_VALUES)

    def merge(rows: DataFrame, batch_id: int) -> None:
        old = table.read(spark, before=batch_id)
        table.write(_merge_touched(old, rows, ["href"], _latest_per_href), batch_id)

    received = ReceivedRows(spark, f"{state_dir}/received", ROSTER_VALUES, table, merge)

    def sink(batch: DataFrame, batch_id: int) -> None:
        extracted = X.roster_fields(X.extract_fetches(batch, ["roster"]).where(F.col("has_header")))
        received.add(extracted.select("page_id", "club_ord", "fetched_at",
                                      F.posexplode("rows").alias("row_ord", "r")).select(
            F.col("r.href").alias("href"), F.col("r.name").alias("name"), "club_ord",
            parse_age(F.col("r.age_text")).alias("age"),
            parse_money(F.col("r.value_text")).alias("market_value_eur"),
            "fetched_at", "page_id", F.col("row_ord").cast("int")), batch_id)

    _run(roster.writeStream.foreachBatch(sink), f"{state_dir}/checkpoint")
    received.finish()


def latest_roster_values_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The latest value per player link kept by the stream so far."""
    t = VersionedTable(f"{state_dir}/table", ROSTER_VALUES).read(spark)
    return t.select("href", "name", "club_ord", "age", "market_value_eur", "fetched_at")


# ------------------------------------------------------- salary updates

SALARY_TABLE = T.StructType([
    T.StructField("name_key", T.StringType()), T.StructField("club_key", T.StringType()),
    T.StructField("season", T.StringType()), T.StructField("salary_eur", T.LongType()),
    T.StructField("entry_id", T.LongType()), T.StructField("entered_at", T.TimestampType()),
    T.StructField("entries", T.LongType())])
_SALARY_KEY = ["name_key", "club_key", "season"]


def _fold_salaries(both: DataFrame) -> DataFrame:
    """Per key: the latest entry with a usable salary and the entry count."""
    winner = F.max_by(F.struct("salary_eur", "entry_id", "entered_at"),
                      F.when(F.col("entry_id").isNotNull(), F.struct("entered_at", "entry_id")))
    return both.groupBy(*_SALARY_KEY).agg(winner.alias("w"), F.sum("entries").cast("bigint").alias("entries")
                                          ).select(*_SALARY_KEY, "w.salary_eur", "w.entry_id",
                                                   "w.entered_at", "entries")


def run_salary_updates(spark: SparkSession, data_dir: str, state_dir: str) -> None:
    """Consume salary entries; keep per (name, club, season) the latest
    entry with a positive salary and the count of all entries."""
    entries = _stream(spark, data_dir, "salary_entries", SALARY_ENTRIES)
    table = VersionedTable(f"{state_dir}/table", SALARY_TABLE)

    def merge(rows: DataFrame, batch_id: int) -> None:
        old = table.read(spark, before=batch_id)
        table.write(_merge_touched(old, rows, _SALARY_KEY, _fold_salaries), batch_id)

    received = ReceivedRows(spark, f"{state_dir}/received", SALARY_TABLE, table, merge)

    def sink(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.select(name_key(F.col("name")).alias("name_key"),
                             name_key(F.col("club")).alias("club_key"), "season",
                             "salary_eur", "entry_id", "entered_at")
        positive = F.col("salary_eur") > 0
        received.add(keyed.select(*_SALARY_KEY,
                                  F.when(positive, F.col("salary_eur")).alias("salary_eur"),
                                  F.when(positive, F.col("entry_id")).alias("entry_id"),
                                  F.when(positive, F.col("entered_at")).alias("entered_at"),
                                  F.lit(1).cast("bigint").alias("entries")), batch_id)

    _run(entries.writeStream.foreachBatch(sink), f"{state_dir}/checkpoint")
    received.finish()


def salary_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """Keys with at least one usable salary, with the winning entry."""
    t = VersionedTable(f"{state_dir}/table", SALARY_TABLE).read(spark)
    return t.where(F.col("entry_id").isNotNull())


# --------------------------------------------------- record batch loads

def run_record_batch_loads(spark: SparkSession, data_dir: str, state_dir: str,
                           facts: DataFrame, clubs: DataFrame, players: DataFrame,
                           seasons: DataFrame) -> None:
    """Consume record batch files and keep a versioned fact table equal to
    upserting every received batch, in batch order (unknown seasons left
    out), into ``facts``.

    Received rows are kept per micro-batch. When all batch ids that are new
    since the latest snapshot follow the ones applied, the new rows are folded
    onto it; a batch arriving late (lower id) triggers a refold of everything
    received, so the result never depends on arrival order.
    """
    batches = _stream(spark, data_dir, "record_batches", RECORD_BATCHES)
    table = _loaded_facts(state_dir, facts)

    def merge(new: DataFrame, batch_id: int) -> None:
        current = table.read(spark, before=batch_id)
        applied = current.agg(F.max("last_batch_id")).first()[0]
        first_new = new.agg(F.min("batch_id")).first()[0]
        if first_new is None:
            table.write(current if current.limit(1).count() else
                        facts.withColumn("last_batch_id", F.lit(None).cast("bigint")), batch_id)
            return
        if applied is not None and first_new > applied:
            base, rows = current, new
        else:
            base = facts.withColumn("last_batch_id", F.lit(None).cast("bigint"))
            rows = received.rows(batch_id)
        keyed = L.keyed_batch_rows(rows, clubs, players, seasons)
        table.write(L.fold_into_touched_seasons(base, keyed, seasons), batch_id)

    received = ReceivedRows(spark, f"{state_dir}/received", RECORD_BATCHES, table, merge)
    _run(batches.writeStream.foreachBatch(received.add), f"{state_dir}/checkpoint")
    received.finish()


def _loaded_facts(state_dir: str, facts: DataFrame) -> VersionedTable:
    """The stream's table: all columns of ``facts``, metrics and predictions too."""
    return VersionedTable(f"{state_dir}/table", T.StructType([*facts.schema, T.StructField("last_batch_id", T.LongType())]))


def loaded_facts_table(spark: SparkSession, state_dir: str, facts: DataFrame) -> DataFrame:
    """The fact table after the batches the stream has loaded so far onto ``facts``."""
    return _loaded_facts(state_dir, facts).read(spark)


# ------------------------------------------------------ page extraction

def _href_of_player_page(url: Column) -> Column:
    """The roster link (``/<slug>/profil/spieler/<n>``) a player page address
    belongs to: the path up to ``/plus/0``, with the page segment read back
    as ``/profil/``."""
    path = F.substring_index(F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]+", ""), "/plus/0", 1)
    return F.regexp_replace(path, "/(leistungsdaten|verletzungen|transfers)/", "/profil/")


def run_page_extraction(spark: SparkSession, data_dir: str, state_dir: str, clubs: DataFrame) -> None:
    """Consume crawled pages; keep each url's current fetch (latest with
    HTML; ties: larger page id) with its extracted fields in a versioned
    table, and update the player records whose pages changed: names on a
    changed roster page (before and after the change) and players whose
    profile, performance, injury or transfer page changed. Other records
    are carried over unchanged, unless most fetches are new: then all
    records are built."""
    from plantel.operators.extract import FETCH_SCHEMA, KIND_FIELDS, extract_fetches
    from plantel.operators.records import roster_player_rows
    from plantel.plans.season_load import records_from_current
    from plantel.sources.pages import usable_expr
    from plantel.sources.tables import RECORD

    pages = _stream(spark, data_dir, "crawled_pages", CRAWLED_PAGES)
    current_schema = T.StructType(
        [f for f in FETCH_SCHEMA.fields if f.name != "has_header"]
        + [T.StructField("is_usable", T.BooleanType())])
    current = VersionedTable(f"{state_dir}/current_pages", current_schema)
    records = VersionedTable(f"{state_dir}/records", RECORD)

    def roster_names(cur: DataFrame) -> DataFrame:
        rows = KIND_FIELDS["roster"](cur.where((F.col("kind") == "roster") & F.col("is_usable")))
        return roster_player_rows(rows).select("name", "href")

    def sink(batch: DataFrame, batch_id: int) -> None:
        received.add(extract_fetches(batch).withColumn(
            "is_usable", usable_expr(F.col("kind"), F.col("has_header"))), batch_id)

    def merge(new: DataFrame, batch_id: int) -> None:
        prev = current.read(spark, before=batch_id)
        payload = F.struct(*[c for c in current_schema.fieldNames() if c != "url"])
        latest = (prev.unionByName(new).groupBy("url")
                  .agg(F.max_by(payload, F.struct("fetched_at", "page_id")).alias("r")).select("url", "r.*"))
        current.write(latest, batch_id)
        latest = current.read(spark, before=batch_id + 1)
        merged = records.newest(spark, before=batch_id)
        if merged is None or batch_id - merged > merged or not prev.limit(1).count():
            records.write(records_from_current(latest, clubs), batch_id)
            return
        changed = latest.join(prev.select("url", "page_id"), ["url", "page_id"], "left_anti")
        changed_urls = changed.select("url", "kind")
        roster_urls = changed_urls.where(F.col("kind") == "roster").select("url")
        player_hrefs = changed_urls.where(F.col("kind") != "roster").select(
            _href_of_player_page(F.col("url")).alias("href"))
        affected = (roster_names(latest.join(roster_urls, "url", "left_semi")).select("name")
                    .unionByName(roster_names(prev.join(roster_urls, "url", "left_semi")).select("name"))
                    .unionByName(roster_names(latest).join(player_hrefs, "href", "left_semi").select("name"))
                    .distinct())
        affected = affected.persist(StorageLevel.MEMORY_AND_DISK)
        rebuilt = records_from_current(latest, clubs, names=affected)
        kept = records.read(spark, before=batch_id).join(affected, "name", "left_anti")
        records.write(kept.unionByName(rebuilt), batch_id)
        affected.unpersist()

    received = ReceivedRows(spark, f"{state_dir}/received", current_schema, records, merge)
    _run(pages.writeStream.foreachBatch(sink), f"{state_dir}/checkpoint")
    received.finish()


def extracted_records_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The player records the extraction stream holds so far."""
    from plantel.sources.tables import RECORD
    return VersionedTable(f"{state_dir}/records", RECORD).read(spark)
