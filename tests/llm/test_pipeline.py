import os

import corpus_pipeline
from plantel.llm.common import folders_of_stored, stored
from pyspark.sql import functions as F


def test_stages_keep_the_table_and_clean_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, kept, left = docs.dtypes, docs, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stored(stage(spark, kept, sf001), "stage")
        left.append(kept.count())
        assert kept.dtypes == columns
    assert docs.count() > left[0] > left[1] > left[2] == left[3] > 0.5 * docs.count()


def test_run_repeats_documents_at_most_twice(spark, sf001):
    mix = corpus_pipeline.run(spark, sf001)
    assert mix.agg(F.max("copies"), F.min("copies")).first() == (2, 1)
    assert mix.count() == mix.select("doc_id").distinct().count()


def test_equal_and_null_ids_are_told_apart(spark, tmp_path):
    # Texts made up for this test.
    text = lambda name, n=60: " ".join(f"{name}{i}" for i in range(n))
    rows = [(1, text("a"))] * 3 + [(None, text("b"))] * 2 + [(None, text("a")), (2, text("c")), (2, text("d")), (None, text("e"))]
    docs = spark.createDataFrame([(i, t, "src") for i, t in rows], "doc_id bigint, text string, source string")
    kept = stored(corpus_pipeline.keep_one_of_each(spark, docs, ""), "stage")
    one_each = [(1, text("a")), (2, text("c")), (2, text("d")), (None, text("b")), (None, text("e"))]
    in_order = lambda found: sorted(found, key=lambda r: (r[0] is None, r))
    assert in_order((r.doc_id, r.text) for r in kept.collect()) == in_order(one_each)

    spark.createDataFrame([("x", text("d", 20)), ("y", text("e", 20))], "item_id string, text string") \
        .write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.drop_benchmark_passages(spark, kept, str(tmp_path))
    assert {(r.doc_id, r.text) for r in clean.collect()} == {(1, text("a")), (2, text("c")), (None, text("b"))}

    mix = corpus_pipeline.mix_by_source(spark, docs, "").collect()
    assert len(mix) == len(rows) and sum(r.copies for r in mix) == len(rows) * 3 // 2


def test_mix_replaces_a_column_named_copies(spark):
    docs = spark.createDataFrame([(1, "a b", "x", "old"), (2, "c d", "y", "old")],
                                 "doc_id bigint, text string, source string, Copies string")
    mix = corpus_pipeline.mix_by_source(spark, docs, "")
    assert mix.columns == ["doc_id", "text", "source", "copies"] and mix.dtypes[-1][1] != "string"
    assert corpus_pipeline.mix_by_source(spark, docs.where("false"), "").count() == 0


def test_run_leaves_one_table(spark, sf0001):
    with folders_of_stored() as folders:
        found = [f.rsplit("/", 1)[0] for f in corpus_pipeline.run(spark, sf0001).inputFiles()]
    assert folders == []
    here = os.path.dirname(found[0].removeprefix("file:"))
    names = [name.replace(" ", "-") for name, _ in corpus_pipeline.STAGES]
    assert not [f for f in os.listdir(here) if f.startswith(names[0])]
