"""From raw documents to a training mix, in five stages.

Each stage takes (spark, docs, data_dir) and returns what it keeps of ``docs``;
all but the last return the columns of ``documents``. Ids may repeat or be null:
stages that look at documents together tell rows apart by a number of their own.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantel.llm import credential_formats, near_duplicates, phrase_index, site_quality, source_mix
from plantel.llm.common import delete_folders, folders_of_stored, read_table, stored
from plantel.llm.jobs import good_labels


_left: list[str] = []


def stage(keep: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """A stage, whose result is written before the next one starts: tables that it
    stored on the way are deleted then, unless the next one's ``docs`` still read them."""
    @wraps(keep)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        read = {os.path.dirname(unquote(urlparse(f).path)) for f in docs.inputFiles()} if _left else set()
        done = [folder for folder in _left if urlparse(folder).path not in read]
        delete_folders(spark, done)
        _left[:] = [folder for folder in _left if folder not in done]
        with folders_of_stored() as folders:
            kept = keep(spark, docs, data_dir)
        _left.extend(folders)
        return kept

    return run_stage


def numbered(docs: DataFrame) -> DataFrame:
    """The documents as ``doc`` with a unique number ``row``, stored so that each
    row has the same number whenever it is read."""
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")),
                  "numbered-documents")


@stage
def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    judged = site_quality.classify_documents(docs, good_labels(spark, data_dir))
    return judged.where("keep").select("doc.*")


@stage
def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near duplicates, one of the least id; null ids come last."""
    rows = numbered(docs)
    classes = near_duplicates.near_duplicate_classes(rows.select(F.col("row").alias("doc_id"), "doc.text"))
    ids = rows.select("row", F.col("doc.doc_id").alias("id"))
    first = F.min(F.struct(F.col("id").isNull().alias("last"), "id", "row"))["row"]
    kept = classes.select(F.col("doc_id").alias("row"), "class_id").join(ids, "row").groupBy("class_id").agg(first.alias("row"))
    return rows.join(kept, "row", "left_semi").select("doc.*")


@stage
def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share no ten words in a row with a benchmark item."""
    rows = numbered(docs)
    index = phrase_index.build_index(rows.select(F.col("row").alias("doc_id"), "doc.text"))
    found = phrase_index.find_passages(index, read_table(spark, data_dir, "benchmark"))
    return rows.join(found.where("n_hit > 0").select(F.col("doc_id").alias("row")), "row", "left_anti").select("doc.*")


@stage
def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with their secrets replaced by a mark."""
    clean = credential_formats.redact(F.col("text"), credential_formats.learn_formats(docs))
    return docs.withColumn("text", clean).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        .select(*docs.columns)


@stage
def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents of the training mix and how often each is used, as ``copies``
    (in place of a column of that name)."""
    rows = numbered(docs)
    mix = source_mix.mix_sources(rows.select("row", "doc.doc_id", "doc.source", "doc.text"), carried=("row",))
    used = mix.where("copies > 0").select("row", "copies")
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c.lower() != "copies"]
    return rows.join(used, "row").select(*kept, "copies")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scan", redact_secrets),
    ("source mix", mix_by_source),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each writes its result for the next, which
    is deleted once that one has written its own."""
    docs, read = read_table(spark, data_dir, "documents"), []
    for name, apply in STAGES:
        with folders_of_stored() as result:
            docs = stored(apply(spark, docs, data_dir), name.replace(" ", "-"))
        delete_folders(spark, read)
        read = result
    delete_folders(spark, _left)
    _left.clear()
    return docs
