"""Jobs over a folder of tables: each reads its tables whole and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantel.llm import (credential_formats, near_duplicates, nearest_vectors, phrase_index, repeated_text,
                         shingle_join, site_quality, source_mix, token_counts)
from plantel.llm.common import prepare_workers, read_table

CONTEXT_TOKENS = 2048


def vocabulary(name: str) -> str:
    """The path of a vocabulary file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sha256_of_list(values) -> F.Column:
    return F.sha2(F.concat_ws(",", values), 256)


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat passages of ten words of a benchmark, and how much."""
    index = phrase_index.build_index(read_table(spark, data_dir, "documents"))
    found = phrase_index.find_passages(index, read_table(spark, data_dir, "benchmark"), window=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        sha256_of_list(F.col("items")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def text_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document without its 400-byte strings that occur elsewhere."""
    return repeated_text.remove_repeated_text(read_table(spark, data_dir, "documents"), length=400, with_text=True)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates of every document, at a similarity of 0.8."""
    return near_duplicates.near_duplicate_classes(read_table(spark, data_dir, "documents"), threshold=0.8)


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents connected by sets of five-word shingles that are 80% alike."""
    return shingle_join.shingle_components(read_table(spark, data_dir, "documents"), percent=80)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document and whether they exceed a context window."""
    tokens = token_counts.token_count(F.col("text"), vocabulary("word_bpe_49k.json"))
    prepare_workers(spark)
    return (read_table(spark, data_dir, "documents")
            .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
                    tokens.alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS))


def good_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled documents: good are those of quality 1 that are not toxic."""
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    return read_table(spark, data_dir, "labels").select("doc_id", good.cast("int").alias("good"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is fit to train on, by its text and its site."""
    judged = site_quality.classify_documents(read_table(spark, data_dir, "documents"), good_labels(spark, data_dir))
    return judged.select("doc.doc_id", "evidence", "host_rate", "section_rate", "probability", "keep")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector by quantised inner product."""
    usable = F.expr("embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))")
    vectors = read_table(spark, data_dir, "embeddings").where(usable).select(
        "vec_id", F.expr("transform(embedding, x -> floor(256 * double(x)))").alias("vector"))
    return nearest_vectors.top_inner_products(vectors, F.col("vec_id") % 50 == 0, k=5)


def source_mix_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of 150% of all words takes."""
    return source_mix.mix_sources(read_table(spark, data_dir, "documents"), share=1.5).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts by pattern, and all their spans."""
    documents = read_table(spark, data_dir, "documents")
    formats = credential_formats.learn_formats(documents)
    found = documents.select("doc_id", credential_formats.find_secrets(F.col("text"), formats).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    written = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    base = F.filter("found", lambda s: s["kind"] != "format")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(written(base), 256).alias("base_sha256"), written(F.col("found")).alias("spans"))
