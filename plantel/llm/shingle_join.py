"""Exact join of documents by the Jaccard similarity of their shingle sets.

All shingles stand in one global order, rare ones first. It comes from counts in a
fixed number of cells, so that every task can hold it; any order gives the same
result, a good one gives fewer candidates. Similar sets share one of their first
shingles, so only documents that do are compared. Their texts are brought together
for that, as these are far smaller than the sets.

Components are wanted, not all pairs of a group of thousands. So documents are first
compared with one leading document among those that share their first shingles.
Only where these still lie in different components are all pairs between the
components counted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from plantel.llm.common import batch_of, delete_folders, folders_of_stored, packs, prepare_workers, rows_of, stored
from plantel.llm.near_duplicates import connected

SHINGLE_WORDS = 5
PACK_BYTES = 1_500_000
# Words whose hashes a task remembers.
KNOWN_WORDS = 300_000
# Cells in which shingles are counted: 4 MB in every Python worker.
CELL_BITS = 20
BLOCKS = 16
# Where more than CROWD sets share a first shingle, they meet by bands of sizes.
CROWD = 30
BAND_RATIO = 1.05
# Bits in which the ids of wanted texts are marked: 4 MB in every executor.
MARKS = 1 << 25

SETS = pa.schema([("doc_id", pa.int64()), ("node", pa.int64()), ("n", pa.int64()), ("first", pa.list_(pa.int64()))])
TEXTS = pa.schema([("node", pa.int64()), ("text", pa.binary())])
LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])
FACTORS = [np.uint64(pow(0x9E3779B97F4A7C15, i, 2**64)) for i in range(SHINGLE_WORDS)]


class WordHashes(dict):
    """64-bit hashes of words, remembered as most words return."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = value = xxh64_intdigest(word)
        return value


def shingle_set(text: bytes | None, hashes: WordHashes) -> np.ndarray:
    """Distinct 64-bit hashes of the runs of five words, or of all words if they
    are fewer, in ascending order."""
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    each = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    n = max(1, len(each) - SHINGLE_WORDS + 1)
    out = np.full(n, len(each) if n == 1 else SHINGLE_WORDS, dtype=np.uint64)
    for i, factor in enumerate(FACTORS[:len(each)]):
        out += each[i:i + n] * factor
    out = (out ^ (out >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    out.sort()
    return out[np.append(True, out[1:] != out[:-1])]


def set_number(shingles: np.ndarray) -> int | None:
    """A 64-bit digest that stands for a set; none for the empty one."""
    return int.from_bytes(blake2b(shingles.tobytes(), digest_size=8).digest(), "big", signed=True) if len(shingles) else None


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Rows in packs, with the set of the text (the last column) added."""
    hashes = WordHashes()
    for rows in packs(rows_of(batches), lambda r: len(r[-1] or b"") + 64, PACK_BYTES):
        yield [(*r, shingle_set(r[-1], hashes)) for r in rows]


def global_order(documents: DataFrame) -> np.ndarray:
    """The place of each cell in the order."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << CELL_BITS, dtype=np.uint32)
        for rows in _sets(batches):
            np.add.at(counts, _cells(np.concatenate([r[-1] for r in rows])), np.uint32(1))
        parts = counts.reshape(BLOCKS, -1)
        yield pa.RecordBatch.from_pydict({"block": list(range(BLOCKS)), "counts": [p.tobytes() for p in parts]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for block, counts in rows_of(batches):
            sums[block] = sums.get(block, 0) + np.frombuffer(counts, np.uint32).astype(np.uint64)
        if sums:
            yield pa.RecordBatch.from_pydict({"block": list(sums), "counts": [s.tobytes() for s in sums.values()]})

    counted = documents.select(F.col("text").cast("binary")).mapInArrow(count, "block bigint, counts binary")
    blocks = stored(counted.repartition(BLOCKS, "block").mapInArrow(add, "block bigint, counts binary"), "shingle-counts").collect()
    sums = np.zeros((BLOCKS, (1 << CELL_BITS) // BLOCKS), dtype=np.uint64)
    for block, counts in blocks:
        sums[block] = np.frombuffer(counts, np.uint64)
    by_count = np.argsort(sums.ravel(), kind="stable")
    places = np.empty(1 << CELL_BITS, dtype=np.int32)
    places[by_count] = np.arange(1 << CELL_BITS, dtype=np.int32)
    return places


def _signed(documents: DataFrame, order: Broadcast, percent: int) -> DataFrame:
    """doc_id, node (the number of the set), n (its size) and the first shingles, of
    which any set at least ``percent`` similar shares one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _sets(batches):
            yield batch_of(SETS, [
                (doc_id, set_number(s), len(s),
                 s[np.argsort(order.value[_cells(s)], kind="stable")][:len(s) + 1 + -percent * len(s) // 100].view(np.int64))
                for doc_id, _, s in rows])

    return (documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
            .mapInArrow(run, "doc_id bigint, node bigint, n bigint, first array<bigint>"))


def _marked(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """The ``rows`` whose ``column`` has a value of ``wanted`` (one column), and a few others.

    Values are marked in a bitmap of fixed size, so that most rows that a join would
    shuffle for nothing are left out before."""
    mark = lambda value: F.pmod(F.xxhash64(value), F.lit(MARKS))
    marks = (wanted.select(mark(wanted.columns[0]).alias("mark")).groupBy(F.bitmap_bucket_number("mark").alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("mark")).alias("bits")))
    place = F.bitmap_bit_position(mark(column)).cast("int")
    byte = F.conv(F.hex(F.substring("bits", F.shiftright(place, 3) + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.join(F.broadcast(marks), F.bitmap_bucket_number(mark(column)) == F.col("bucket"))
            .where(F.getbit(byte, place % 8) == 1).select(*rows.columns))


def _texts(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """node and compressed text of the documents with the ids ``wanted``, and of a few others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3).compress
        for rows in _sets(batches):
            yield batch_of(TEXTS, [(set_number(s), pack(text)) for text, s in rows if len(s)])

    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
    return _marked(texts, "doc_id", wanted).select("text").mapInArrow(run, "node bigint, text binary")


def _links(pairs: DataFrame, documents: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes that are similar enough."""
    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, last, other = WordHashes(), None, None
        set_of = lambda packed: shingle_set(zstandard.decompress(packed), hashes)
        for rows in packs(rows_of(batches), lambda r: len(r[2]) + len(r[3]), PACK_BYTES):
            found = []
            for a, b, text_a, text_b in rows:
                if b != last:
                    last, other = b, set_of(text_b)
                one = set_of(text_a)
                shared = len(np.intersect1d(one, other, assume_unique=True))
                if (100 + percent) * shared >= percent * (len(one) + len(other)):
                    found.append((a, b))
            yield batch_of(LINKS, found)

    with folders_of_stored() as passing:
        pairs = stored(pairs, "shingle-pairs")
        ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        texts = stored(_texts(documents, nodes.join(ends, "node", "left_semi").select("doc_id")), "compared-texts")
    side = lambda name: _marked(texts, "node", pairs.select(name)).select(
        F.col("node").alias(name), F.col("text").alias(f"text_{name}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b")
    # A repeated row has its text more than once.
    links = stored(both.mapInArrow(similar, "a bigint, b bigint").distinct(), "shingle-links")
    delete_folders(documents.sparkSession, passing)
    return links


def _possible(met: DataFrame, percent: int) -> DataFrame:
    """Of nodes that meet in first shingles (node, other, their sizes n and the
    places at), the pairs that can be similar by what they share of these."""
    met = met.where(100 * F.least("n", "other_n") >= percent * F.greatest("n", "other_n"))
    pairs = met.groupBy("node", "other", "n", "other_n").agg(
        F.count(F.lit(1)).alias("common"), F.max("at").alias("at"), F.max("other_at").alias("other_at"))
    # What follows the last common place can add no more than the shorter rest.
    most = F.col("common") + F.least(F.col("n") - F.col("at"), F.col("other_n") - F.col("other_at")) - 1
    total = F.col("n") + F.col("other_n")
    return pairs.where((100 + percent) * most >= percent * total).select("node", "other", "common")


def _leading_pairs(shared: DataFrame, percent: int) -> DataFrame:
    """Each node with the leader that it shares most first shingles with."""
    known = shared.groupBy("node").agg(F.sum("holders").alias("known"))
    leader = F.struct("known", F.col("node").alias("other"), F.col("n").alias("other_n"), F.col("at").alias("other_at"))
    leaders = shared.join(known, "node").groupBy("shingle").agg(F.max(leader).alias("leader")).select("shingle", "leader.*")
    met = shared.join(leaders, "shingle").where("node != other")
    best = _possible(met, percent).groupBy("node").agg(F.max(F.struct("common", "other")).alias("l"))
    return best.select(F.least("node", "l.other").alias("a"), F.greatest("node", "l.other").alias("b")).distinct()


def _band(size: F.Column) -> F.Column:
    return F.floor(F.log(size) / math.log(BAND_RATIO))


def _pairs_between(shared: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """All pairs of nodes of different ``groups`` (node, root) that can be similar.

    A first shingle that no other node has among its own is lost for whoever shares a
    later one. So each shingle limits how large a similar set can be, and sets meet
    only in bands of sizes within that limit. Versions of one text that differ too
    much, each by its own edits, then never meet, however many there are."""
    rooted = shared.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    split = rooted.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    least = F.ceil(F.col("n") * percent / 100)
    most = F.floor((100 + percent) * (F.col("n") - F.col("at") + F.col("before")) / percent) - F.col("n")
    crowded = F.col("holders") > CROWD
    one = (rooted.join(split.select("shingle"), "shingle").withColumn("most", most)
           .select("shingle", "node", "n", "at", "before", "root", "most", crowded.alias("crowded")))
    smaller = one.where("most >= n").select(
        "shingle", F.when(F.col("crowded"), _band(F.col("n"))).otherwise(-1).alias("band"),
        *[F.col(c).alias(f"other_{c}") for c in ("n", "at", "before", "root", "most")], F.col("node").alias("other"))
    bands = F.when(F.col("crowded"), F.sequence(_band(least), _band(F.least("n", "most")))).otherwise(
        F.array(F.lit(-1).cast("bigint")))
    larger = one.where(F.col("most") >= least).withColumn("band", F.explode(bands)).drop("crowded")
    shares = F.least("before", "other_before") + F.least(F.col("n") - F.col("at"), F.col("other_n") - F.col("other_at"))
    met = larger.join(smaller, ["shingle", "band"]).where(
        (F.col("root") != F.col("other_root")) & (F.struct("other_n", "other") < F.struct("n", "node"))
        & (F.col("other_n") <= F.col("most")) & (F.col("n") <= F.col("other_most"))
        & ((100 + percent) * shares >= percent * (F.col("n") + F.col("other_n"))))
    return _possible(met, percent).select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b"))


def shingle_components(documents: DataFrame, percent: int = 80) -> DataFrame:
    """Documents connected by similar sets of five-word shingles.

    ``documents`` has doc_id and text; other columns are ignored. Words are what
    ASCII white space separates, with A-Z lower-cased. Two documents are linked if
    the shingles they share are at least ``percent`` % of all that either has.
    Returns one row per row of ``documents``: doc_id, n_shingles and component_id,
    the least doc_id that links lead to, its own included. Texts without words
    are linked with nothing. A null doc_id counts only where no other is there.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    order = spark.sparkContext.broadcast(global_order(documents))
    signed = stored(_signed(documents, order, percent), "shingle-sets")
    nodes = stored(signed.where("n > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.max("n").alias("n")),
                   "distinct-shingle-sets")
    # One row stands for all that have the same set.
    first = signed.where("n > 0").dropDuplicates(["node"]).select("node", F.posexplode("first").alias("at", "shingle"))
    # Counted in a window, as a join with the counts would shuffle all first shingles twice.
    held = first.withColumn("holders", F.count(F.lit(1)).over(Window.partitionBy("shingle"))).where("holders > 1")
    # before: how many of a node's shared shingles come before this one.
    before = F.row_number().over(Window.partitionBy("node").orderBy("at")) - 1
    shared = stored(held.join(nodes.select("node", "n"), "node").withColumn("before", before), "shared-shingles")

    links = _links(_leading_pairs(shared, percent), documents, nodes, percent)
    groups = connected(links)
    more = _links(_pairs_between(shared, groups, percent), documents, nodes, percent)
    if not more.isEmpty():
        groups = connected(links.union(more))

    placed = signed.join(groups, "node", "left").select("doc_id", "n", F.coalesce("root", "node").alias("root"))
    least = (nodes.select("node", "doc_id").join(groups, "node", "left").groupBy(F.coalesce("root", "node").alias("root"))
             .agg(F.min("doc_id").alias("component_id")))
    return placed.join(least, "root", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
