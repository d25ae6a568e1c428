"""Document quality from the text itself and from the site it comes from.

A text classifier gives each document its own evidence. Sites are judged by the
mean of their documents' scores: a host is shrunk toward the corpus, a section
of a host toward its host, each the more the fewer documents it has. How strong
the shrinkage is follows from how much sites differ (empirical Bayes). The
section's rate then replaces the classifier's prior.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantel.llm.common import prepare_workers, stored

TOKEN = re.compile(r"[^\W_]+|[^\w\s]+|_+")
# Labelled documents that the text classifier is fitted on at most, by hash.
SAMPLE_DOCUMENTS = 8000
LEAST_DOCUMENTS, VOCABULARY = 15, 30_000


def features(text: str | None) -> set[str]:
    """The distinct lower-cased words and symbol runs of a whole text, and its
    shape: shares of capitals, symbols and distinct words in tenths."""
    text = text or ""
    tokens = TOKEN.findall(text.lower())
    found = set(tokens)
    tenth = lambda part, whole: min(9, 10 * part // max(whole, 1))
    capitals = sum(map(text.count, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    symbols = sum(not t[0].isalnum() for t in tokens)
    shape = {f"capitals {tenth(capitals, len(text))}", f"symbols {tenth(symbols, len(tokens))}",
             f"length {len(tokens).bit_length()}"}
    if len(tokens) < 2000:
        shape.add(f"distinct {tenth(len(found), len(tokens))}")
    return found | shape


def fit_logistic(rows: list[np.ndarray], good: np.ndarray, n_features: int, penalty: float = 2e-4,
                 steps: int = 200) -> tuple[np.ndarray, float]:
    """Weights and intercept of a penalised logistic regression on rows of
    present features, by Adam on the whole sample."""
    index = np.concatenate([np.append(r, n_features) for r in rows]).astype(np.int64)
    sizes = np.array([len(r) + 1 for r in rows])
    starts, doc = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(rows)), sizes)
    w, mean, spread = np.zeros(n_features + 1), np.zeros(n_features + 1), np.zeros(n_features + 1)
    for step in range(1, steps + 1):
        score = np.add.reduceat(w[index], starts)
        error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - good
        slope = np.bincount(index, weights=error[doc], minlength=n_features + 1) / len(rows)
        slope[:-1] += penalty * w[:-1]
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        w -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return w[:-1], float(w[-1])


def fit_text_classifier(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> dict:
    """A text classifier from ``labels`` (doc_id, good): weights by feature, the
    intercept and the log odds of good documents in the sample. At most
    ``sample`` labelled documents are read, those of lowest hashed id; labels
    that are null are skipped. Without both kinds of label every weight is 0."""
    prepare_workers(documents.sparkSession)
    chosen = (labels.where("good is not null and doc_id is not null")
              .select(F.col("doc_id"), F.col("good").cast("double").alias("good"))
              .orderBy(F.xxhash64("doc_id"), "good").limit(sample))
    found = F.pandas_udf(lambda texts: pd.Series([sorted(features(t)) for t in texts]), "array<string>")
    rows = stored(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                  .select("good", found("text").alias("features")), "labelled-features")
    vocabulary = [r[0] for r in rows.select(F.explode("features").alias("feature")).groupBy("feature").count()
                  .where(F.col("count") >= LEAST_DOCUMENTS).orderBy(F.desc("count"), "feature").limit(VOCABULARY)
                  .collect()]
    number = {f: i for i, f in enumerate(vocabulary)}
    known = F.pandas_udf(lambda lists: pd.Series([[number[f] for f in x if f in number] for x in lists]), "array<int>")
    fitted = rows.select("good", known("features").alias("known")).toPandas()
    good = fitted["good"].to_numpy(dtype=float)
    if not 0 < good.sum() < len(good):
        return {"weights": {}, "intercept": 0.0, "prior": 0.0}
    weights, intercept = fit_logistic([np.asarray(x, dtype=np.int64) for x in fitted["known"]], good, len(vocabulary))
    return {"weights": dict(zip(vocabulary, weights.tolist())), "intercept": intercept,
            "prior": float(np.log(good.mean() / (1 - good.mean())))}


def text_evidence(text: Column, classifier: dict) -> Column:
    """The log odds that a document is good, by its text alone."""
    weights, intercept = classifier["weights"], classifier["intercept"]

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        weight = lambda text: sum(weights[f] for f in sorted(weights.keys() & features(text)))
        return pd.Series([intercept + weight(t) for t in texts], dtype=float)

    # Never null: Spark would otherwise score all texts once more to filter out nulls.
    return F.coalesce(score(text), F.lit(0.0))


def _logit(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def concentration(groups: DataFrame) -> float:
    """How many documents the common rate is worth, from groups (n, good): the
    less their rates differ beyond chance, the more (method of moments)."""
    n, good, squares, k = groups.select(F.sum("n"), F.sum("good"), F.sum(F.col("n") * F.col("n")),
                                        F.count(F.lit(1))).first()
    if not n or k < 2:
        return 10.0
    rate = good / n
    spread = groups.select(F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - F.lit(rate), 2))).first()[0]
    chance = max(rate * (1 - rate), 1e-6)
    between = (spread - (k - 1) * chance) / max(n - squares / n, 1e-9)
    return float(min(max(chance / between - 1, 1.0), 1000.0)) if between > 0 else 1000.0


def site_rates(scored: DataFrame) -> DataFrame:
    """Shrunk rates of good documents per host and section of it, from a row per
    document: host, section, probability."""
    sections = stored(scored.groupBy("host", "section").agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum("probability").alias("good")), "sections")
    hosts = sections.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    n, good = sections.select(F.sum("n"), F.sum("good")).first()
    rate, by_host, by_section = (good or 0.0) / (n or 1.0), concentration(hosts), concentration(sections)
    host_rate = (F.col("good") + by_host * rate) / (F.col("n") + by_host)
    rated = hosts.select(F.col("host").alias("of_host"), host_rate.alias("host_rate"))
    return stored(sections.join(rated, F.col("host").eqNullSafe(F.col("of_host"))).select(
        "host", "section", "host_rate",
        ((F.col("good") + by_section * F.col("host_rate")) / (F.col("n") + by_section)).alias("section_rate")), "site-rates")


def classify_documents(documents: DataFrame, labels: DataFrame, host: str = "source",
                       section: Iterable[str] = ("lang",), least: float = 0.5) -> DataFrame:
    """Whether each document is good enough to train on.

    ``documents`` has doc_id, text, a column ``host`` and the columns
    ``section``; ``labels`` has doc_id and good (1 or 0) for some of them. Null
    texts count as empty, and null hosts or sections form sites of their own.

    Returns one row per document: doc (a struct of all its columns), evidence
    (log odds by its text), host_rate, section_rate, probability (good, given
    text and site) and keep (probability at least ``least``).
    """
    classifier = fit_text_classifier(documents, labels)
    judged = documents.select(
        F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("doc"), F.col(host).cast("string").alias("host"),
        F.to_json(F.struct(*section)).alias("section"), text_evidence(F.col("text"), classifier).alias("evidence"))
    rates = site_rates(judged.select("host", "section", (1 / (1 + F.exp(-F.col("evidence")))).alias("probability")))
    rates = rates.select(F.col("host").alias("of_host"), F.col("section").alias("of_section"), "host_rate", "section_rate")
    odds = F.col("evidence") - F.lit(classifier["prior"]) + _logit(F.col("section_rate"))
    return (judged.join(rates, F.col("host").eqNullSafe(F.col("of_host")) & (F.col("section") == F.col("of_section")))
            .select("doc", "evidence", "host_rate", "section_rate", (1 / (1 + F.exp(-odds))).alias("probability"))
            .withColumn("keep", F.col("probability") >= least))
