import random

import pytest

from plantel.llm import site_quality as Q


def made_up(spark, n=1500):
    """Plain sentences, and junk full of symbols; one host is mostly junk."""
    rng = random.Random(6)
    words = [f"word{i}" for i in range(80)]
    rows = []
    for i in range(n):
        host = rng.choice(["a", "b", "b", "b", None])
        good = rng.random() > (0.8 if host == "a" else 0.1)
        text = " ".join(rng.choice(words) + ("" if good else rng.choice(["!!", "***", " buy"])) for _ in range(rng.randrange(5, 60)))
        rows.append((i, text, host, rng.choice(["x", None]), int(good), "e"))
    return rows, spark.createDataFrame([(*r[:4], r[5]) for r in rows], "doc_id bigint, text string, source string, lang string, evidence string")


def test_held_out_documents_are_told_apart(spark):
    rows, docs = made_up(spark)
    labels = spark.createDataFrame([(r[0], r[4]) for r in rows if r[0] % 3 == 0] + [(None, 1), (5, None)], "doc_id bigint, good int")
    found = Q.classify_documents(docs, labels).select("doc.*", "keep", "section_rate").toPandas()
    assert len(found) == len(rows) and list(found.columns[:5]) == docs.columns
    good = {r[0]: bool(r[4]) for r in rows}
    held_out = found[found.doc_id % 3 != 0]
    assert (held_out.keep == held_out.doc_id.map(good)).mean() > 0.98
    rates = found.groupby("source").section_rate.mean()
    assert rates["a"] < 0.4 < 0.8 < rates["b"]


def test_sparse_sites_lean_on_the_common_rate(spark):
    rows = [("big", "x", 0.9)] * 300 + [("bad", "x", 0.1)] * 300 + [("new", "x", 0.0)]
    scored = spark.createDataFrame(rows, "host string, section string, probability double")
    rates = {r.host: r.section_rate for r in Q.site_rates(scored).collect()}
    assert rates["bad"] < 0.12 and rates["big"] > 0.88 and 0.1 < rates["new"] < 0.5


@pytest.mark.parametrize("labels", [[], [(1, 1)]])
def test_without_labels_or_documents(spark, documents, labels):
    labels = spark.createDataFrame(labels, "doc_id bigint, good int")
    docs = documents([(1, None), (2, ""), (2, "")]).withColumnRenamed("file", "lang")
    assert Q.classify_documents(docs, labels).count() == 3
    assert Q.classify_documents(docs.limit(0), labels).count() == 0


def test_texts_are_scored_once_for_the_verdict(spark):
    rows, docs = made_up(spark, 60)
    labels = spark.createDataFrame([(r[0], r[4]) for r in rows], "doc_id bigint, good int")
    kept = Q.classify_documents(docs, labels).where("keep").select("doc.*")
    assert kept._jdf.queryExecution().sparkPlan().toString().count("ArrowEvalPython") == 1
