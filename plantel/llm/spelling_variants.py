"""Misspelt words and the frequent word each stands for, found by letter signatures.

A word is a set: its letters, each with how many of the same came before it. One
inserted, deleted or replaced letter changes at most two members of that set. The
members are dealt into ``PARTS`` parts; whichever two parts hold the changes, the
others are equal, so words one edit apart agree in a signature of all parts but
some two. One edit also leaves either the first or the last ``EDGE`` letters as
they are, which every signature holds too, so that few words share one however
large the vocabulary is. Words that share a signature are then compared exactly.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantel.llm.common import batch_of, packs, prepare_workers, rows_of, stored

# Letters are ASCII ones and those of the Latin-1 supplement, with its two signs.
RUNS = re.compile("[a-zÀ-ÿ]+")
PARTS = 6
EDGE = 3
MIN_LETTERS = 2 * EDGE
PACK_BYTES = 8_000_000

COUNTS = pa.schema([("word", pa.string()), ("n", pa.int64())])


def word_counts(documents: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = 5) -> DataFrame:
    """word and n: how often each word of at least ``min_letters`` letters occurs
    in all whole texts, if ``min_count`` times or more. Only A-Z are lower-cased."""
    prepare_workers(documents.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in packs(rows_of(batches), lambda r: len(r[0] or b"") + 64, PACK_BYTES):
            counts = Counter()
            for text, in rows:
                counts.update(RUNS.findall((text or b"").lower().decode("utf-8", "replace")))
            yield batch_of(COUNTS, [(w, n) for w, n in counts.items() if len(w) >= min_letters])

    counted = documents.select(F.col("text").cast("binary")).mapInArrow(run, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def signatures(word: str) -> list[int]:
    """The signatures of a word of ``MIN_LETTERS`` letters or more: hashes of
    numbers only, which are the same in every process."""
    parts, seen = [0] * PARTS, Counter()
    for letter in word:
        member = hash((ord(letter), seen[letter], 0x9E3779B9))
        parts[member % PARTS] ^= member
        seen[letter] += 1
    edges = [int.from_bytes(edge.encode()) for edge in (word[:EDGE], word[-EDGE:])]
    return [hash((side, edge, *kept, *(parts[i] for i in kept)))
            for kept in combinations(range(PARTS), PARTS - 2) for side, edge in enumerate(edges)]


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, other, other_n) for all pairs of ``words`` (word, n) one edit apart, both ways round.

    A word has 30 signatures, which Spark's estimates of size leave out. All joins of
    words are therefore asked to sort and merge: none is gathered to be broadcast."""

    @F.pandas_udf("array<bigint>")
    def signed_as(word: pd.Series) -> pd.Series:
        return word.map(signatures)

    signed = words.select("word", "n", F.explode(signed_as("word")).alias("signature"))
    other = signed.select(F.col("word").alias("other"), F.col("n").alias("other_n"), "signature")
    pairs = signed.join(other.hint("merge"), "signature").where(
        (F.col("word") < F.col("other")) & (F.levenshtein("word", "other", 1) == 1)).drop("signature").distinct()
    return pairs.union(pairs.select("other", "other_n", "word", "n"))


def _last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for ``forms`` (word, form): where following forms ends. Each
    pass doubles the steps taken; a chain is short, as counts grow along it."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("ahead"))
        moved = stored(roots.join(ahead.hint("merge"), "root", "left").select(
            "word", F.coalesce("ahead", "root").alias("root"), F.col("ahead").isNotNull().alias("moved")), "roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(documents: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = 5,
                      ratio: int = 5) -> DataFrame:
    """The words of all documents, each with the more frequent word it is a variant of.

    ``documents`` has text; other columns are ignored, and null texts have no
    words. Two words are near if one inserted, deleted or replaced letter turns one
    into the other. Returns one row per word of :func:`word_counts`: word, form (its
    near word of largest count, ties to the smallest, if that occurs at least
    ``ratio`` times as often; else null), root (the last word on the way from form to
    form; the word itself if it has none), n, n_near (near words) and form_n.
    ``min_letters`` is at least 6, as shorter words share no end after an edit.
    """
    if min_letters < MIN_LETTERS or ratio < 2:
        raise ValueError(f"min_letters must be {MIN_LETTERS} or more and ratio 2 or more")
    words = stored(word_counts(documents, min_letters, min_count), "words")
    best = F.min(F.struct((-F.col("other_n")).alias("n"), "other"))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    frequent = -F.col("best.n") >= ratio * F.col("n")
    formed = stored(words.join(near.hint("merge"), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
        F.when(frequent, F.col("best.other")).alias("form"), F.when(frequent, -F.col("best.n")).alias("form_n")), "forms")
    roots = _last_forms(formed.where("form is not null"))
    return formed.join(roots.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
