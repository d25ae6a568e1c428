"""Season loads: stored pages -> player records -> warehouse snapshots.

A load runs four keyed steps - club dimension, staging, player dimension,
fact table - each writing its snapshot to ``<run_dir>/<step>``. Spark marks
a finished write with ``_SUCCESS``; a restarted load reads the finished
steps back instead of recomputing them. Every step is a deterministic,
idempotent merge of its inputs, so a load stopped at any point and resumed
ends with the same tables as one uninterrupted load.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantel.operators import extract as X
from plantel.operators import loads as L
from plantel.operators import records as R
from plantel.operators.joins import bounded_broadcast
from plantel.operators.warehouse import check_fresh_ids, read_snapshot, write_fact_table, write_snapshot
from plantel.operators.metrics import METRIC_NAMES
from plantel.plans.load_jobs import PREDICTION_COLUMNS, write_records_csv
from plantel.plans.metric_jobs import enriched_fact_table
from plantel.plans.valuation_jobs import valued_fact_table
from plantel.session import new_output_dir
from plantel.sources.pages import read_pages
from plantel.sources.tables import FACT_KEY, FACT_MEASURE_COLUMNS, RECORD, read_table

LOAD_STEPS = ("records", "dim_club", "staging", "dim_player", "facts")
CRAWLED_SEASON = "2025-2026"


def _finished(spark: SparkSession, path: str) -> str | None:
    """The first finished attempt at a step, if there is one."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path + "/attempt-*/_SUCCESS")
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p)
    return min((f.getPath().getParent().toString() for f in found or ()), default=None)


def _step(spark, run_dir, name, build, partitioned=False):
    """Read a finished step back, or build, write and read it. Every attempt
    writes to a folder of its own, so what a killed one left is never read."""
    path = _finished(spark, f"{run_dir}/{name}")
    if path is None:
        path = f"{run_dir}/{name}/attempt-{uuid.uuid4().hex[:12]}"
        (write_fact_table if partitioned else write_snapshot)(build(), path)
    df = spark.read.parquet(path)
    if not partitioned:
        return df
    # The partition column comes last and with a guessed type.
    return df.withColumn("season_id", F.col("season_id").cast("bigint")).select(
        *FACT_KEY, *[c for c in df.columns if c not in FACT_KEY])


def records_from_current(cur_ext: DataFrame, clubs: DataFrame, year: int = R.SEASON_YEAR,
                         names: DataFrame | None = None, more: tuple[str, ...] = ()) -> DataFrame:
    """Player records from current fetches joined to their extracted fields
    (``url, kind, club_ord, page_id, fetched_at, is_usable`` plus the arrays
    of :data:`plantel.operators.extract.PAGE_SCHEMA`). With ``names`` only
    the records of those player names are built; ``more`` names columns of the
    roster rows to add (e.g. ``club_ord``)."""
    def current(kind: str, usable_only: bool = True) -> DataFrame:
        c = cur_ext.where(F.col("kind") == kind)
        if usable_only:
            c = c.where("is_usable")
        return X.KIND_FIELDS[kind](c)

    club_names = bounded_broadcast(clubs.select("club_ord", "club"))
    rows = R.roster_player_rows(current("roster")).join(club_names, "club_ord", "inner")
    if names is not None:
        rows = rows.join(names.select("name").distinct(), "name", "left_semi")
    roster = R.first_per_name(rows)
    profile = R.profile_attributes(current("profile", usable_only=False))
    totals = R.season_totals(current("performance"))
    injuries = R.injury_summary(current("injuries"))
    arrivals = R.latest_arrival_origin(current("transfers", usable_only=False))
    return R.assemble_records(roster, profile, totals, injuries, arrivals, year, more).select(*RECORD.fieldNames(), *more)


def current_extracted_pages(pages: DataFrame) -> DataFrame:
    """Current fetch of every url with its extracted fields: one scan and
    one Python pass over all pages serve the five page kinds, and the
    result holds narrow rows only (no page bodies)."""
    return X.current_extracted(pages)


def extract_squad_records(spark: SparkSession, data_dir: str, year: int = R.SEASON_YEAR,
                          more: tuple[str, ...] = ()) -> DataFrame:
    """One typed 26-column record per player of the listed clubs, from the
    stored crawl: roster rows deduplicated by name, then the profile,
    performance, injuries and transfer pages of each player."""
    current = current_extracted_pages(read_pages(spark, data_dir))
    # Written once: five kinds of page are taken from it.
    path = write_snapshot(current, new_output_dir(spark, "extracted-pages"))
    cur_ext = read_snapshot(spark, path, current.schema)
    return records_from_current(cur_ext, read_table(spark, data_dir, "club_directory"), year, more=more)


def load_records(spark: SparkSession, data_dir: str, records: DataFrame, run_dir: str,
                 until: str | None = None) -> dict[str, DataFrame]:
    """Load record rows (record columns plus ``batch_id`` and ``season``)
    into the warehouse of ``data_dir`` as snapshots under ``run_dir``.

    Fails before writing anything when a season label is unknown. ``until``
    stops after the named step; calling again with the same ``run_dir``
    resumes. Returns the snapshots written so far.
    """
    seasons = read_table(spark, data_dir, "season_dim")
    if records.select("season").distinct().join(seasons, "season", "left_anti").limit(1).count():
        raise ValueError("records name a season unknown to the season dimension")
    directory = read_table(spark, data_dir, "club_directory").select(
        F.col("club_ord").alias("club_id"), F.col("club").alias("name"))
    known = read_table(spark, data_dir, "known_players")
    out: dict[str, DataFrame] = {}

    def build_clubs():
        dim = L.club_dimension_merge(directory, records.select(F.col("club").alias("name")))
        check_fresh_ids(dim.where("is_new"), directory, "club_id", "name")
        return dim

    out["dim_club"] = _step(spark, run_dir, "dim_club", build_clubs)
    if until == "dim_club":
        return out
    out["staging"] = _step(spark, run_dir, "staging", lambda: L.fold_staging(records))
    if until == "staging":
        return out

    def build_players():
        dim = L.player_dimension_merge(known, out["staging"])
        check_fresh_ids(dim.where("is_new"), known, "player_id", "name")
        return dim

    out["dim_player"] = _step(spark, run_dir, "dim_player", build_players)
    if until == "dim_player":
        return out

    def build_facts():
        clubs = out["dim_club"].select(F.col("club_id").alias("club_ord"), F.col("name").alias("club"))
        players = out["dim_player"].select("player_id", "name")
        keyed = L.keyed_batch_rows(records, clubs, players, seasons)
        if "club_ord" in keyed.columns:  # known from the page, and names can be shared
            keyed = keyed.withColumn("club_id", F.coalesce("club_ord", "club_id"))
        facts = read_table(spark, data_dir, "season_facts")
        return L.fold_into_touched_seasons(facts, keyed, seasons).drop("last_batch_id")

    out["facts"] = _step(spark, run_dir, "facts", build_facts, partitioned=True)
    return out


def _season_batches(spark, data_dir, season):
    batches = read_table(spark, data_dir, "record_batches")
    if season is None:
        known = bounded_broadcast(read_table(spark, data_dir, "season_dim"))
        season = batches.join(known, "season", "left_semi").agg(F.max("season")).first()[0]
    return batches.where(F.col("season") == season)


def load_season_warehouse(spark: SparkSession, data_dir: str, season: str | None = None,
                          run_dir: str | None = None) -> DataFrame:
    """Load one season's record batches (default: the latest known season)
    into the club, staging, player and fact tables; returns the fact table."""
    records = _season_batches(spark, data_dir, season)
    run = run_dir or new_output_dir(spark, "season-load")
    return load_records(spark, data_dir, records, run)["facts"]


def resume_season_load(spark: SparkSession, data_dir: str, season: str | None = None,
                       run_dir: str | None = None, stopped_after: str = "staging") -> DataFrame:
    """Finish a season load that stopped after ``stopped_after``: the run is
    started, interrupted there, and started again on the same run folder,
    which reuses the finished snapshots. Returns the final fact table."""
    records = _season_batches(spark, data_dir, season)
    run = run_dir or new_output_dir(spark, "season-load")
    load_records(spark, data_dir, records, run, until=stopped_after)
    return load_records(spark, data_dir, records, run)["facts"]


def scrape_and_load_season(spark: SparkSession, data_dir: str, season: str = CRAWLED_SEASON,
                           run_dir: str | None = None) -> DataFrame:
    """Stored pages to fact table for the crawled season: extract the player
    records, then load them as one batch; returns the fact table."""
    run = run_dir or new_output_dir(spark, "crawl-load")
    # The extracted records are written once as the run's first step, so the
    # pages are read and parsed once however many load steps use them.
    records = _step(spark, run, "records", lambda: extract_squad_records(spark, data_dir).withColumns(
        {"batch_id": F.lit(0).cast("bigint"), "season": F.lit(season)}))
    return load_records(spark, data_dir, records, run)["facts"]


def refresh_season_warehouse(spark: SparkSession, data_dir: str, season: str = CRAWLED_SEASON,
                             run_dir: str | None = None) -> DataFrame:
    """The whole season job: extract the stored pages, back the records up,
    load them, add metrics and value the players. Each stage reads the fact
    table that the last one wrote; all are kept under the run folder. Fails
    before any write if the season dimension lacks the season. Returns the
    final fact table with metrics and predictions, old seasons included."""
    seasons = read_table(spark, data_dir, "season_dim")
    if not seasons.where(F.col("season") == season).limit(1).count():
        raise ValueError(f"season {season} is unknown to the season dimension")
    run = run_dir or new_output_dir(spark, "season-refresh")
    records = _step(spark, run, "records", lambda: extract_squad_records(
        spark, data_dir, more=("club_ord",)).withColumns({"batch_id": F.lit(0).cast("bigint"), "season": F.lit(season)}))
    attempt = f"{run}/backup/attempt-{uuid.uuid4().hex[:12]}"
    write_records_csv(records, attempt)
    loaded = load_records(spark, data_dir, records, run)
    players = loaded["dim_player"]
    enriched = _step(spark, run, "metrics", lambda: enriched_fact_table(loaded["facts"], players), partitioned=True)
    valued = valued_fact_table(enriched, players, f"{run}/valuation/attempt-{uuid.uuid4().hex[:12]}")
    return valued.select(*FACT_KEY, *FACT_MEASURE_COLUMNS, *METRIC_NAMES, *[name for name, _ in PREDICTION_COLUMNS])
