"""Keyed merges, batch folds and load steps.

Records, names, clubs and salaries below are made up for the test.
"""

import datetime as dt
import functools

import pytest
from pyspark.sql import functions as F

from plantel.operators import loads as L
from plantel.operators.merge import KEEP_UNLESS_POSITIVE, upsert
from plantel.plans import load_jobs as lj
from plantel.sources.tables import FACT_KEY, RECORD, RECORD_BATCHES, SEASON_FACTS, TABLE_SCHEMAS, read_table

BASE_RECORD = dict(loaded_at=dt.datetime(2024, 6, 1), club="Club 1", position="Pivote", height_cm=180,
                   foot="derecho", is_academy=False, agency="A", secondary_positions="Ninguna",
                   age=24, market_value_eur=1000, goals=1, assists=1, minutes=900, matches=10,
                   yellows=0, second_yellows=0, reds=0, goals_conceded=0, clean_sheets=0,
                   last_injury="Ninguna registrada", injuries=0, last_injury_days=0,
                   contract_end=dt.date(2027, 6, 30), previous_club="Desconocido", salary_eur=0)


def record(batch_id, name, season="2023-2024", link=None, **kw):
    r = dict(BASE_RECORD, batch_id=batch_id, name=name, season=season, link=link or f"/{name}", **kw)
    return tuple(r[f.name] for f in RECORD_BATCHES.fields)


def test_upsert_salary_rule(spark):
    target = spark.createDataFrame([("a", 900, dt.date(2027, 6, 30)), ("b", 900, None), ("c", 900, None),
                                    ("d", 5, None)], "name string, salary_eur bigint, contract_end date")
    source = spark.createDataFrame([("a", 0, None), ("b", None, None), ("c", 1200, None), ("n", 0, None)],
                                   "name string, salary_eur bigint, contract_end date")
    got = {r.name: r for r in upsert(target, source, ["name"], {"salary_eur": KEEP_UNLESS_POSITIVE}).collect()}
    assert got["a"].salary_eur == 900 and got["a"].contract_end is None
    assert got["b"].salary_eur == 900 and got["c"].salary_eur == 1200
    assert got["n"].salary_eur == 0 and got["d"].salary_eur == 5


def _sequential_staging(spark, batches):
    empty = spark.createDataFrame([], L.fold_staging(batches).drop("last_batch_id").schema)
    assert L.fold_staging(batches).columns[:2] == ["name", "club"]
    staging = empty
    for (b,) in sorted(batches.select("batch_id").distinct().collect()):
        rows = L.dedup_batch_rows(batches.where(F.col("batch_id") == b)).select(*L.RECORD_NO_LINK)
        staging = L.upsert_staging(staging, rows)
    return staging


def test_fold_equals_sequential_upserts(spark):
    rows = [record(0, "Ana", salary_eur=100), record(0, "Ana", salary_eur=100),  # exact copy
            record(0, "Bea", link="/b2", salary_eur=7), record(0, "Bea", link="/b1", salary_eur=None),
            record(1, "Ana", salary_eur=0, goals=5), record(1, "Cai", salary_eur=None),
            record(2, "Ana", salary_eur=None, contract_end=None), record(2, "Cai", salary_eur=300),
            record(3, "Bea", salary_eur=0), record(3, "Dan", salary_eur=0)]
    batches = spark.createDataFrame(rows, RECORD_BATCHES)
    folded = L.fold_staging(batches)
    seq = _sequential_staging(spark, batches)
    cols = L.RECORD_NO_LINK
    assert sorted(map(tuple, folded.select(*cols).collect())) == sorted(map(tuple, seq.select(*cols).collect()))
    got = {r.name: r for r in folded.collect()}
    assert got["Ana"].salary_eur == 100 and got["Ana"].goals == 1 and got["Ana"].contract_end is None
    assert got["Bea"].salary_eur is None and got["Bea"].last_batch_id == 3
    assert got["Cai"].salary_eur == 300 and got["Dan"].salary_eur == 0


def test_fold_is_idempotent(spark):
    rows = [record(0, "Ana", salary_eur=100), record(1, "Ana", salary_eur=0)]
    once = spark.createDataFrame(rows, RECORD_BATCHES)
    twice = spark.createDataFrame(rows + rows, RECORD_BATCHES)
    assert sorted(L.fold_staging(once).collect()) == sorted(L.fold_staging(twice).collect())


def _facts(spark, rows):
    full = []
    for pid, cid, sid, salary in rows:
        vals = dict(player_id=pid, club_id=cid, season_id=sid, salary_eur=salary)
        full.append(tuple(vals.get(f.name) for f in SEASON_FACTS.fields))
    return spark.createDataFrame(full, SEASON_FACTS)


def test_fold_into_facts(spark):
    facts = _facts(spark, [(1, 10, 3023, 900), (2, 10, 3023, 900), (3, 10, 3022, 50)])
    facts = facts.withColumn("goals_per_90", F.lit(0.5))
    keyed = spark.createDataFrame([(0, 1, 10, 3023, 0, 7), (1, 1, 10, 3023, None, 8),
                                   (0, 2, 10, 3023, 1200, 1), (0, 1, 20, 3023, 0, 3)],
                                  "batch_id bigint, player_id bigint, club_id bigint, season_id bigint, "
                                  "salary_eur bigint, goals bigint")
    for c in [f.name for f in SEASON_FACTS.fields if f.name not in FACT_KEY + ["salary_eur", "goals"]]:
        keyed = keyed.withColumn(c, F.lit(None).cast(SEASON_FACTS[c].dataType))
    got = {(r.player_id, r.club_id): r for r in L.fold_into_facts(facts, keyed).collect()}
    assert got[(1, 10)].salary_eur == 900 and got[(1, 10)].goals == 8
    assert got[(1, 10)].goals_per_90 == 0.5          # metrics untouched
    assert got[(2, 10)].salary_eur == 1200
    assert got[(1, 20)].salary_eur == 0 and got[(1, 20)].goals_per_90 is None  # club move: new row
    assert (3, 10) in got and len(got) == 4            # absent from batch: row stays


def test_fact_upsert_twice_equals_once(spark, sf001, tmp_path):
    once = lj.fact_upsert(spark, sf001, output_dir=str(tmp_path / "a"))
    facts_keys = read_table(spark, sf001, "season_facts").select(*FACT_KEY)
    assert facts_keys.join(once, FACT_KEY, "left_anti").count() == 0      # no key lost
    b = lj.first_loadable_batch(spark, sf001)
    batch = read_table(spark, sf001, "record_batches").where(F.col("batch_id") == b)
    again = lj.upsert_batch_into_facts(once, batch, read_table(spark, sf001, "club_directory"),
                                       read_table(spark, sf001, "known_players"),
                                       read_table(spark, sf001, "season_dim"))
    assert sorted(once.collect()) == sorted(again.select(*once.columns).collect())


def test_fact_upsert_rejects_unknown_season(spark, sf001, tmp_path):
    bad = read_table(spark, sf001, "record_batches").where(F.col("season") == "2019-2020")
    if bad.limit(1).count() == 0:
        pytest.skip("no batch of an unknown season")
    b = bad.first().batch_id
    with pytest.raises(ValueError):
        lj.fact_upsert(spark, sf001, batch_id=b, output_dir=str(tmp_path / "x"))
    assert not (tmp_path / "x").exists()


def test_player_dimension_keeps_ids(spark, odd_dir, tmp_path):
    dim = lj.player_dimension_upsert(spark, odd_dir, output_dir=str(tmp_path / "p"))
    known = read_table(spark, odd_dir, "known_players")
    assert known.select("player_id", "name").join(dim.where("not is_new"), ["player_id", "name"],
                                                   "left_anti").count() == 0
    assert dim.select("player_id").distinct().count() == dim.count()


def test_club_dimension_insert_adds_nothing_twice(spark, odd_dir, tmp_path):
    dim = lj.club_dimension_insert(spark, odd_dir, output_dir=str(tmp_path / "c"))
    names = read_table(spark, odd_dir, "record_batches").select(F.col("club").alias("name"))
    again = L.club_dimension_merge(dim.select("club_id", "name"), names)
    assert again.where("is_new").count() == 0
    assert dim.where("not is_new").count() == read_table(spark, odd_dir, "club_directory").count()


def test_incremental_loads_match_stepwise(spark, sf001):
    seasons = read_table(spark, sf001, "season_dim")
    clubs = read_table(spark, sf001, "club_directory")
    players = read_table(spark, sf001, "known_players")
    batches = read_table(spark, sf001, "record_batches").join(seasons, "season", "left_semi").drop("season_id")
    facts = read_table(spark, sf001, "season_facts")
    ids = sorted(r[0] for r in batches.select("batch_id").distinct().collect())
    stepwise = functools.reduce(
        lambda f, b: lj.upsert_batch_into_facts(f, batches.where(F.col("batch_id") == b),
                                                clubs, players, seasons),
        ids, facts)
    one_pass = L.fold_into_facts(facts, L.keyed_batch_rows(batches, clubs, players, seasons)).drop("last_batch_id")
    assert sorted(stepwise.collect()) == sorted(one_pass.select(*stepwise.columns).collect())


def test_csv_round_trip(spark, odd_dir, tmp_path):
    out = lj.backup_records_csv(spark, odd_dir, output_dir=str(tmp_path / "csv"))
    src = read_table(spark, odd_dir, "record_batches").select(*out.columns)
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(map(tuple, src.collect()), key=repr)


def test_partitioned_export_reads_one_season(spark, sf001, tmp_path):
    path = str(tmp_path / "facts")
    lj.partitioned_fact_export(spark, sf001, output_dir=path)
    season = read_table(spark, sf001, "season_facts").select("season_id").first()[0]
    alone = spark.read.parquet(f"{path}/season_id={season}")
    expected = read_table(spark, sf001, "season_facts").where(F.col("season_id") == season)
    assert alone.count() == expected.count()


def test_fresh_id_collision_is_rejected(spark):
    from plantel.operators.warehouse import check_fresh_ids, fresh_id
    new = spark.createDataFrame([("Nuevo",)], "name string").select(fresh_id(F.col("name")).alias("player_id"), "name")
    stored = new.select("player_id")
    with pytest.raises(ValueError):
        check_fresh_ids(new, stored, "player_id", "name")
    check_fresh_ids(new, spark.createDataFrame([(1,)], "player_id bigint"), "player_id", "name")


def test_nan_to_null(spark):
    from plantel.functions.numeric import nan_to_null
    df = spark.createDataFrame([(float("nan"), 1)], "x double, y bigint")
    assert nan_to_null(df).first().x is None


@pytest.mark.parametrize("stop", ["dim_club", "staging", "dim_player"])
def test_resumed_load_equals_one_load(spark, sf001, tmp_path, stop):
    from plantel.plans import season_load as sl
    once = sl.load_season_warehouse(spark, sf001, run_dir=str(tmp_path / "once"))
    resumed = sl.resume_season_load(spark, sf001, run_dir=str(tmp_path / "again"), stopped_after=stop)
    assert sorted(once.collect()) == sorted(resumed.select(*once.columns).collect())


def test_load_rejects_unknown_season_before_writing(spark, sf001, tmp_path):
    from plantel.plans import season_load as sl
    bad = read_table(spark, sf001, "record_batches").withColumn("season", F.lit("1900-1901"))
    with pytest.raises(ValueError):
        sl.load_records(spark, sf001, bad, str(tmp_path / "run"))
    assert not (tmp_path / "run").exists()


def test_widening_keeps_stored_predictions_and_is_idempotent(spark):
    from plantel.plans.load_jobs import PREDICTION_COLUMNS, add_missing_columns
    df = spark.createDataFrame([(1, 2.5)], "player_id bigint, predicted_value_eur double")
    once = add_missing_columns(df, PREDICTION_COLUMNS)
    twice = add_missing_columns(once, PREDICTION_COLUMNS)
    assert once.columns == ["player_id", "predicted_value_eur", "market_gap_eur"]
    assert once.collect() == twice.collect() and once.first().predicted_value_eur == 2.5
    assert once.first().market_gap_eur is None


def warehouse(spark, folder, facts=(), players=(), clubs=(), seasons=(), batches=()):
    """A small warehouse made up for the test, as a folder of tables."""
    known = [(i, name, "Pivote", 180, "derecho", False, "A", "Ninguna") for i, name in players]
    measures = {f.name: None for f in SEASON_FACTS.fields}
    rows = [tuple((measures | dict(zip(FACT_KEY, key)) | more).values()) for key, more in facts]
    for name, data in (("season_facts", rows), ("known_players", known), ("season_dim", seasons), ("record_batches", batches),
                       ("club_directory", [(i, name, f"/verein/{i}", None) for i, name in clubs])):
        spark.createDataFrame(list(data), TABLE_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_a_batch_of_several_seasons_loads_fully(spark, tmp_path):
    seasons = [(7, "2022-2023"), (8, "2023-2024")]
    batches = [record(1, "Ana", "2022-2023", goals=3), record(1, "Ana", "2023-2024", goals=4), record(1, "Ana", "2019-2020"),
               record(1, "Eva", "2019-2020"), record(2, "Ana", "2023-2024", goals=5)]
    stores = dict(players=[(1, "Ana")], clubs=[(10, "Club 1")], batches=batches)
    first = warehouse(spark, tmp_path / "first", facts=[((1, 10, 5), dict(goals=9))], seasons=seasons, **stores)
    log = str(tmp_path / "log")
    loaded = lj.incremental_batch_loads(spark, first, log_dir=log)
    assert sorted((r.player_id, r.season_id, r.goals) for r in loaded.collect()) == [(1, 5, 9), (1, 7, 3), (1, 8, 5)]
    assert [tuple(r) for r in lj.pending_batches(spark, log).collect()] == [(1, "2019-2020", 2)]

    # Once the season is known, a later run loads what was pending, and only that.
    facts = [((r.player_id, r.club_id, r.season_id), dict(goals=r.goals + 100)) for r in loaded.collect()]
    later = warehouse(spark, tmp_path / "later", facts=facts, seasons=[*seasons, (4, "2019-2020")], **stores)
    again = lj.incremental_batch_loads(spark, later, log_dir=log)
    assert sorted((r.season_id, r.goals) for r in again.collect()) == [(4, 1), (4, 1), (5, 109), (7, 103), (8, 105)]
    assert lj.pending_batches(spark, log).isEmpty()


def test_people_are_matched_only_without_doubt(spark, tmp_path):
    players = [(1, "Ana Gil"), (2, "Ana Gil"), (3, "Eva Ros"), (4, "Eva Ros"), (5, "Pau"), (6, "Iker"), (7, "Luz"), (8, "Luz")]
    facts = [((player, club, 7), {}) for player, club in ((1, 10), (2, 20), (3, 10), (4, 10), (6, 10), (7, 10), (8, 20))]
    link = "/x/profil/spieler/{}".format
    batches = [
        record(1, "Ana Gil", link=link(101), club="Club 1"), record(2, "Ana Gil", link=link(102), club="Club 2"),
        record(1, "Eva Ros", link=link(103), club="Club 1"),                                # two candidates at one club
        record(1, "Pau", link="/old-link", club="Nowhere"),                                 # alone with the name
        record(1, "Iker", link=link(105), club="Club 1"), record(1, "Iker", link=link(106), club="Club 1"),
        record(1, "Luz", link=link(107), club="Club 1"), record(2, "Luz", link=link(107) + "/plus", club="Club 2"),
        record(1, "Old name", link=link(108)), record(3, "New name", link=link(108)), record(3, "Newer", link=link(108))]
    folder = warehouse(spark, tmp_path / "w", facts, players, [(10, "Club 1"), (20, "Club 2")], [(8, "2023-2024")], batches * 2)
    people = lj.player_identity_map(spark, folder)
    got = {r.person: (r.name, r.known_player_id) for r in people.collect()}
    assert got == {"101": ("Ana Gil", 1), "102": ("Ana Gil", 2), "103": ("Eva Ros", None), "/old-link": ("Pau", 5),
                   "105": ("Iker", None), "106": ("Iker", None), "107": ("Luz", None), "108": ("New name", None)}
    ids = [r.player_id for r in people.collect()]
    assert len(set(ids)) == len(ids) and not {3, 4, 6, 7, 8} & set(ids)

    # With the map as key, namesakes of one batch both load, each to their own id.
    by_name = lj.incremental_batch_loads(spark, folder)
    apart = lj.incremental_batch_loads(spark, folder, identities=people)
    count = lambda loaded: loaded.where("season_id = 8 and player_id in (1, 2)").select("player_id").distinct().count()
    assert (count(by_name), count(apart)) == (1, 2)
    assert apart.where("season_id = 8").count() == 9


def test_stream_keeps_added_columns(spark, tmp_path):
    from plantel.plans import stream_jobs
    folder = warehouse(spark, tmp_path / "w", [((1, 10, 8), dict(goals=2))], [(1, "Ana")], [(10, "Club 1")], [(8, "2023-2024")],
                       [record(1, "Ana", goals=6)])
    facts = spark.read.parquet(f"{folder}/season_facts.parquet").withColumn("goals_per_90", F.lit(0.5)).collect()
    wide = spark.createDataFrame(facts, SEASON_FACTS.simpleString()[7:-1].replace(":", " ") + ", goals_per_90 double")
    wide.write.mode("overwrite").parquet(f"{folder}/season_facts.parquet")
    row = stream_jobs.stream_record_batch_loads(spark, folder).first()
    assert (row.goals, row.goals_per_90, row.last_batch_id) == (6, 0.5, 1)


def test_backup_keeps_empty_text_apart_from_null(spark, tmp_path):
    records = spark.createDataFrame([record(1, "A;b", agency="", position=None), record(1, ' "q"\n', agency='""')], RECORD_BATCHES)
    lj.write_records_csv(records, str(tmp_path / "csv"))
    back = spark.read.schema(RECORD).options(**lj.CSV_OPTIONS).csv(str(tmp_path / "csv"))
    assert sorted(back.collect(), key=str) == sorted(records.select(*back.columns).collect(), key=str)
