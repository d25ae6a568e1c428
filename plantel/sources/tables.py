"""Declared schemas for every table the jobs read.

Reading with a declared schema keeps the jobs from depending on file
footers and lets Spark prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FACT_MEASURES = [
    ("age", T.LongType()),
    ("market_value_eur", T.LongType()),
    ("goals", T.LongType()),
    ("assists", T.LongType()),
    ("minutes", T.LongType()),
    ("matches", T.LongType()),
    ("yellows", T.LongType()),
    ("second_yellows", T.LongType()),
    ("reds", T.LongType()),
    ("goals_conceded", T.LongType()),
    ("clean_sheets", T.LongType()),
    ("last_injury", T.StringType()),
    ("injuries", T.LongType()),
    ("last_injury_days", T.LongType()),
    ("contract_end", T.DateType()),
    ("previous_club", T.StringType()),
    ("salary_eur", T.LongType()),
]
FACT_MEASURE_COLUMNS = [name for name, _ in FACT_MEASURES]
FACT_KEY = ["player_id", "club_id", "season_id"]

PLAYER_ATTRIBUTES = [
    ("position", T.StringType()),
    ("height_cm", T.LongType()),
    ("foot", T.StringType()),
    ("is_academy", T.BooleanType()),
    ("agency", T.StringType()),
    ("secondary_positions", T.StringType()),
]
PLAYER_ATTRIBUTE_COLUMNS = [name for name, _ in PLAYER_ATTRIBUTES]


def _struct(fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CRAWLED_PAGES = _struct([
    ("page_id", T.LongType()), ("url", T.StringType()), ("kind", T.StringType()),
    ("club_ord", T.LongType()), ("fetched_at", T.TimestampType()),
    ("http_status", T.IntegerType()), ("html", T.StringType()),
])
CLUB_DIRECTORY = _struct([
    ("club_ord", T.LongType()), ("club", T.StringType()),
    ("roster_url", T.StringType()), ("league", T.StringType()),
])
SEASON_DIM = _struct([("season_id", T.LongType()), ("season", T.StringType())])
KNOWN_PLAYERS = _struct([("player_id", T.LongType()), ("name", T.StringType())] + PLAYER_ATTRIBUTES)
SEASON_FACTS = _struct([(k, T.LongType()) for k in FACT_KEY] + FACT_MEASURES)

# A player record as the crawl writes it (26 columns, in file order).
RECORD_COLUMNS = [
    "club", "name", "position", "age", "market_value_eur", "link", "goals", "assists",
    "minutes", "matches", "yellows", "second_yellows", "reds", "goals_conceded",
    "clean_sheets", "last_injury", "injuries", "last_injury_days", "height_cm", "foot",
    "contract_end", "is_academy", "previous_club", "secondary_positions", "agency",
    "salary_eur",
]
_TYPES = dict(FACT_MEASURES + PLAYER_ATTRIBUTES + [
    ("club", T.StringType()), ("name", T.StringType()), ("link", T.StringType())])
RECORD = _struct([(c, _TYPES[c]) for c in RECORD_COLUMNS])

RECORD_BATCHES = _struct([
    ("batch_id", T.LongType()), ("loaded_at", T.TimestampType()), ("season", T.StringType()),
    ("club", T.StringType()), ("name", T.StringType()), ("position", T.StringType()),
    ("link", T.StringType()), ("height_cm", T.LongType()), ("foot", T.StringType()),
    ("is_academy", T.BooleanType()), ("agency", T.StringType()),
    ("secondary_positions", T.StringType()),
] + FACT_MEASURES)
SALARY_ENTRIES = _struct([
    ("entry_id", T.LongType()), ("name", T.StringType()), ("club", T.StringType()),
    ("season", T.StringType()), ("salary_eur", T.LongType()),
    ("entered_at", T.TimestampType()), ("source", T.StringType()),
])

_FACT_LOG = [(k, T.LongType()) for k in FACT_KEY]
VALUE_LISTINGS = _struct([("listing_id", T.LongType()), *_FACT_LOG, ("market_value_eur", T.LongType()),
                          ("listed_at", T.TimestampType())])
STORED_PREDICTIONS = _struct([("prediction_id", T.LongType()), *_FACT_LOG, ("predicted_value_eur", T.DoubleType()),
                              ("market_gap_eur", T.DoubleType()), ("predicted_at", T.TimestampType())])

TABLE_SCHEMAS = {
    "crawled_pages": CRAWLED_PAGES,
    "club_directory": CLUB_DIRECTORY,
    "season_dim": SEASON_DIM,
    "known_players": KNOWN_PLAYERS,
    "season_facts": SEASON_FACTS,
    "record_batches": RECORD_BATCHES,
    "salary_entries": SALARY_ENTRIES,
    "value_listings": VALUE_LISTINGS,
    "stored_predictions": STORED_PREDICTIONS,
}


def table_path(data_dir: str, name: str) -> str:
    """Where table ``name`` lives in ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet") if "://" not in data_dir \
        else f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema. The fact
    table also keeps the columns that jobs have added to it (metrics,
    predictions), after the declared ones and with their stored types."""
    path, schema = table_path(data_dir, name), TABLE_SCHEMAS[name]
    if name == "season_facts":
        stored = spark.read.parquet(path).schema
        schema = T.StructType([*schema, *(f for f in stored if f.name not in schema.fieldNames())])
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
