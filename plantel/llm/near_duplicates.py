"""Near-duplicate documents by weighted MinHash signatures made of darts.

A document is a weighted set: its runs of five words and how often each occurs.
Every unit of weight is a region into which darts fall at random but repeatable
heights. A document keeps, for each coordinate of its signature, the lowest dart
that hits its regions, so two documents agree in a coordinate with a chance equal
to their weighted Jaccard similarity. Only as many darts are thrown as the
coordinates need, whatever the document's length.

Signatures are cut into bands. Documents that share a band are compared exactly,
first with the band's leader and then, where a band still joins separate groups,
with those of the other groups.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantel.llm.common import batch_of, packs, prepare_workers, rows_of, stored
from plantel.llm.phrase_index import words_of

SHINGLE_WORDS = 5
BANDS, BAND_SIZE = 26, 5
COORDINATES = BANDS * BAND_SIZE
# Darts per document: with k * (ln k + 5), one signature in 150 has a gap and
# is thrown again with twice as many.
DARTS = COORDINATES * (np.log(COORDINATES) + 5)
PACK_BYTES = 1_500_000
# Documents of a crowded band that are compared with as many others at once.
BLOCK_DOCUMENTS = 1000
# Units of other documents that one is compared with at once.
COMPARED_UNITS = 500_000

SIGNED = pa.schema([("doc_id", pa.int64()), ("content", pa.binary()), ("shingles", pa.binary()),
                    ("bands", pa.list_(pa.int64())), ("estimate", pa.binary())])
SIGNED_DDL = "doc_id bigint, content binary, shingles binary, bands array<bigint>, estimate binary"


def _mixed(x: np.ndarray) -> np.ndarray:
    """A well spread 64-bit hash of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each run of five words; of all words if they are fewer."""
    if not words:
        return np.zeros(0, dtype=np.uint64)
    each = pd.util.hash_array(np.array(words, dtype=object), categorize=True)
    n = max(1, len(each) - SHINGLE_WORDS + 1)
    out = np.zeros(n, dtype=np.uint64)
    for i in range(min(SHINGLE_WORDS, len(each))):
        out = _mixed(out * np.uint64(0x9E3779B97F4A7C15) + each[i:i + n])
    return out


def units_of(shingles: np.ndarray) -> np.ndarray:
    """One value per unit of weight: equal shingles are numbered 1, 2, ..."""
    ordered = np.sort(shingles)
    first = np.flatnonzero(np.diff(ordered, prepend=~ordered[:1]) != 0)
    nth = np.arange(len(ordered)) - np.repeat(first, np.diff(np.append(first, len(ordered))))
    return _mixed(ordered + nth.astype(np.uint64) * np.uint64(0xA0761D6478BD642F))


def dart_signatures(units: list[np.ndarray], darts: float = DARTS) -> np.ndarray:
    """A row of COORDINATES dart numbers for each (not empty) array of units."""
    n, sizes = len(units), np.array([len(u) for u in units])
    unit, doc = np.concatenate(units), np.repeat(np.arange(n), sizes)
    ceiling, height = (darts / sizes)[doc], np.zeros(len(doc))
    cells, heights, numbers = [], [], []
    throw = 0
    while len(unit):
        # The next dart in each region lies an exponential step above the last.
        throw += 1
        dart = _mixed(unit + np.uint64(throw * 0xE7037ED1A0B428DB % 2**64))
        height = height - np.log(((dart >> np.uint64(11)) + np.uint64(1)).astype(np.float64) * 2.0**-53)
        low = height <= ceiling
        unit, doc, ceiling, height, dart = unit[low], doc[low], ceiling[low], height[low], dart[low]
        number = _mixed(dart ^ np.uint64(0x8EBC6AF09C88C6E3))
        cells.append(doc * COORDINATES + (number % np.uint64(COORDINATES)).astype(np.int64))
        heights.append(height)
        numbers.append(number)
    cell, number = np.concatenate(cells), np.concatenate(numbers)
    highest_first = np.argsort(-np.concatenate(heights), kind="stable")
    out = np.zeros(n * COORDINATES, dtype=np.uint64)
    hit = np.zeros(n * COORDINATES, dtype=bool)
    out[cell[highest_first]] = number[highest_first]
    hit[cell] = True
    out = out.reshape(n, COORDINATES)
    gaps = np.flatnonzero(~hit.reshape(n, COORDINATES).all(axis=1))
    if len(gaps):
        out[gaps] = dart_signatures([units[i] for i in gaps], 2 * darts)
    return out


def band_hashes(signatures: np.ndarray) -> np.ndarray:
    banded = signatures.reshape(len(signatures), BANDS, BAND_SIZE)
    out = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), banded.shape[:2])
    for i in range(BAND_SIZE):
        out = _mixed(out * np.uint64(0x9E3779B97F4A7C15) + banded[:, :, i])
    return out.view(np.int64)


def signed_documents(documents: DataFrame) -> DataFrame:
    """doc_id, content (a digest of the words), shingles (sorted 32-bit hashes
    of the units), bands and a one-byte sketch of each coordinate."""
    prepare_workers(documents.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in packs(rows_of(batches), lambda r: len(r[1] or b"") + 3000, PACK_BYTES):
            words = [words_of(r[1]) for r in rows]
            units = [units_of(shingle_hashes(w)) for w in words]
            full = [u for u in units if len(u)]
            signatures = dart_signatures(full) if full else np.zeros((0, COORDINATES), np.uint64)
            bands, sketches = iter(band_hashes(signatures).tolist()), iter(signatures.astype(np.uint8))
            yield batch_of(SIGNED, [
                (r[0], blake2b(b" ".join(w), digest_size=16).digest(),
                 np.sort((u >> np.uint64(32)).astype(np.uint32)).tobytes(),
                 next(bands) if len(u) else [], next(sketches).tobytes() if len(u) else b"")
                for r, w, u in zip(rows, words, units)])

    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary")).mapInArrow(run, SIGNED_DDL)


def similarity(a: bytes, b: bytes) -> float:
    """Weighted Jaccard similarity of two sorted arrays of units."""
    x, y = np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)
    if not len(x) or not len(y):
        return 0.0
    both = np.sort(np.concatenate([x, y]), kind="stable")
    shared = int((both[1:] == both[:-1]).sum())
    if len(np.unique(x)) < len(x) or len(np.unique(y)) < len(y):
        shared = sum((Counter(x.tolist()) & Counter(y.tolist())).values())
    return shared / (len(x) + len(y) - shared)


def _similar(links: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The links (a, b) whose documents reach the threshold."""

    @F.pandas_udf("boolean")
    def reaches(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([min(len(x), len(y)) >= threshold * max(len(x), len(y)) and similarity(x, y) >= threshold
                          for x, y in zip(a, b)], dtype=bool)

    side = lambda name: texts.select(F.col("content").alias(name), F.col("shingles").alias(f"shingles_{name}"))
    return (links.join(side("a"), "a").join(side("b"), "b")
            .where(reaches("shingles_a", "shingles_b")).select("a", "b"))


def connected(links: DataFrame) -> DataFrame:
    """(node, root) of every node of the links (a, b): the least node that can
    be reached. Each pass hangs every node below the least root among its
    neighbours and shortens the paths, so that passes grow with the logarithm
    of a chain's length."""
    both = stored(links.union(links.select("b", "a")).distinct().toDF("node", "other"), "links")
    roots = stored(both.groupBy("node").agg(F.min(F.least("node", "other")).alias("root")), "roots")
    while True:
        near = (both.join(roots.select(F.col("node").alias("other"), F.col("root").alias("near")), "other")
                .groupBy("node").agg(F.min("near").alias("near")))
        hung = roots.join(near, "node").select("node", "root", F.least("root", "near").alias("least"))
        # The old root moves too, so whole groups merge at once.
        moved = (hung.where("least < root").groupBy(F.col("root").alias("node")).agg(F.min("least").alias("moved")))
        hung = (hung.join(moved, "node", "left").select("node", "root", F.least("least", "moved").alias("least")))
        up = hung.select(F.col("node").alias("least"), F.col("least").alias("above"))
        after = stored(hung.join(up, "least", "left").select(
            "node", F.least("least", "above").alias("root"), (F.least("least", "above") < F.col("root")).alias("changed")),
            "roots")
        roots = after.select("node", "root")
        if not after.where("changed").limit(1).count():
            return roots


def _most_similar(one: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """The similarity of one document's units to those of others, or slightly
    more where a document's hashes collide."""
    sizes = np.array([len(o) for o in others])
    values = np.concatenate(others)
    held = one[np.minimum(np.searchsorted(one, values), len(one) - 1)] == values
    shared = np.add.reduceat(held.astype(np.int64), np.cumsum(sizes) - sizes)
    return shared / (len(one) + sizes - shared)


def _across_groups(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links between documents of one band that are in different groups so far,
    as many as connect what belongs together. Sketches rule out most pairs, and
    a pair is left to the first band that it shares, and there to one pair of
    blocks."""
    sketches = np.frombuffer(b"".join(rows["estimate"]), np.uint8).reshape(len(rows), COORDINATES)
    bands, block = np.stack(rows["bands"].to_numpy()), rows["block"].to_numpy()
    earlier = bands[:, :np.flatnonzero(bands[0] == rows["band"].iloc[0])[0]]
    two_blocks = rows["low"].iloc[0] != rows["high"].iloc[0]
    root, found = pd.factorize(rows["root"])[0], []
    content, units = rows["content"].to_numpy(), [np.frombuffer(x, np.uint32) for x in rows["shingles"]]
    size = np.array([len(u) for u in units])
    for i in range(1, len(rows)):
        near = np.flatnonzero((root[:i] != root[i]) & (np.minimum(size[:i], size[i]) >= threshold * np.maximum(size[:i], size[i])))
        if two_blocks:
            near = near[block[near] != block[i]]
        near = near[~(earlier[near] == earlier[i]).any(axis=1)]
        near = near[(sketches[near] == sketches[i]).mean(axis=1) >= threshold - 0.15]
        for some in packs(near.tolist(), lambda j: size[j], COMPARED_UNITS):
            for j in np.array(some)[_most_similar(units[i], [units[j] for j in some]) >= threshold]:
                if root[j] != root[i] and similarity(units[i], units[j]) >= threshold:
                    found.append((content[i], content[j]))
                    root[root == root[j]] = root[i]
    return pd.DataFrame(found, columns=["a", "b"])


def near_duplicate_classes(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The class of near duplicates that each document belongs to.

    ``documents`` has doc_id and text; other columns are ignored. Two documents
    are linked if the weighted Jaccard similarity of their five-word runs (all
    words, if fewer) is at least ``threshold``, and classes are what links
    connect. Words are those of :func:`words_of`, so case and punctuation do not
    count. Documents without words are in a class of their own.

    Returns one row per document: doc_id, class_id (the least doc_id of the
    class) and n_links (documents of other wording that it was found similar
    to; a class of thousands is connected without comparing all its pairs).
    """
    signed = stored(signed_documents(documents), "signatures")
    wordy = signed.where(F.size("bands") > 0)
    texts = stored(wordy.groupBy("content").agg(F.first("bands").alias("bands"), F.first("estimate").alias("estimate")),
                   "distinct-signatures")
    shingles = wordy.select("content", "shingles").dropDuplicates(["content"])
    banded = texts.select("content", F.explode("bands").alias("band"))
    sizes = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = stored(banded.join(sizes, "band"), "shared-bands")
    # A band is led by the document that shares its bands with most others: the
    # one that many copies were made from is nearer to each than they are to each other.
    known = shared.groupBy("content").agg(F.sum("n").alias("known"))
    leaders = (shared.join(known, "content").groupBy("band")
               .agg(F.max(F.struct("known", "content"))["content"].alias("leader")))
    star = shared.join(leaders, "band").where("content != leader").select(
        F.least("content", "leader").alias("a"), F.greatest("content", "leader").alias("b")).distinct()
    links = stored(_similar(star, shingles, threshold), "near-links")
    groups = connected(links)

    # Bands that still join several groups: compare their documents directly, a
    # pair of blocks at a time.
    rooted = stored(shared.where("n > 2").join(groups.withColumnRenamed("node", "content"), "content", "left")
                    .withColumn("root", F.coalesce("root", "content")), "rooted-bands")
    split = rooted.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    blocks = F.ceil(F.col("n") / BLOCK_DOCUMENTS)
    block, other = F.pmod(F.xxhash64("content"), blocks), F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1))
    apart = (rooted.join(split.select("band"), "band", "left_semi").withColumn("block", block).withColumn("other", other)
             .select("band", "content", "root", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
             .join(texts, "content").join(shingles, "content"))
    more = stored(apart.groupBy("band", "low", "high")
                  .applyInPandas(lambda rows: _across_groups(rows, threshold), "a binary, b binary").distinct(), "near-links")
    if more.limit(1).count():
        links = links.unionByName(more)
        groups = connected(links)

    degree = (links.select(F.explode(F.array("a", "b")).alias("content")).groupBy("content")
              .agg(F.count(F.lit(1)).alias("n_links")))
    placed = (signed.select("doc_id", "content", (F.size("bands") > 0).alias("wordy"))
              .join(groups.select(F.col("node").alias("content"), "root"), "content", "left")
              .join(degree, "content", "left")
              .select("doc_id", "wordy", F.coalesce("root", "content").alias("root"),
                      F.coalesce("n_links", F.lit(0)).alias("n_links")))
    named = placed.where("wordy").groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return placed.join(named, "root", "left").select(
        "doc_id", F.when(F.col("wordy"), F.col("class_id")).otherwise(F.col("doc_id")).alias("class_id"), "n_links")
