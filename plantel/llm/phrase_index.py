"""Benchmark passages found in training text through a positional inverted index.

The index is kept in shards of a few megabytes of text. Each shard lists, for
every word, the sorted positions where it stands. A phrase is looked up by its
rarest word in the shard: that word's positions, shifted to the phrase's start,
are intersected with the shifted positions of the next rarest word, and so on,
so frequent words are only probed near places that can still match.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantel.llm.common import batch_of, packs, prepare_workers, rows_of, stored

# Words are runs of digits, ASCII letters (lower-cased) and non-ASCII characters.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                   for b in range(256))
SHARD_BYTES = 2_000_000
# Free positions between documents; a match never reaches into the next one.
GAP = 64
# Phrases held by a task at once; a larger set is searched in blocks.
BLOCK_WORDS = 2_000_000
CANDIDATES = 1_000_000

SHARDS = pa.schema([
    ("shard", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("n_words", pa.list_(pa.int64())),
    ("words", pa.binary()), ("counts", pa.binary()), ("positions", pa.binary())])
SHARDS_DDL = ("shard bigint, doc_ids array<bigint>, n_words array<bigint>, "
              "words binary, counts binary, positions binary")
MATCHES = pa.schema([
    ("shard", pa.int64()), ("ordinal", pa.int64()), ("doc_id", pa.int64()), ("n_words", pa.int64()),
    ("runs", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("items", pa.list_(pa.string()))])
MATCHES_DDL = ("shard bigint, ordinal bigint, doc_id bigint, n_words bigint, "
               "runs array<struct<start:bigint,end:bigint>>, items array<string>")


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


def build_index(documents: DataFrame) -> DataFrame:
    """One row per shard of ``documents`` (doc_id, text; other columns are
    ignored): its documents with their numbers of words, its distinct words,
    and each word's number of positions and positions. Whole texts are indexed;
    null texts have no words. Write the result to keep the index."""
    prepare_workers(documents.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        texts = packs(rows_of(batches), lambda row: len(row[1] or b"") + 64, SHARD_BYTES)
        for shard, rows in enumerate(texts, first):
            known: dict[bytes, int] = {}
            ids, lengths, starts, at = [], [], [], 0
            for _, text in rows:
                words = words_of(text)
                ids += [known.setdefault(w, len(known)) for w in words]
                lengths.append(len(words))
                starts.append(at)
                at += len(words) + GAP
            ids = np.array(ids, dtype=np.int32)
            order = np.argsort(ids, kind="stable")
            shift = np.repeat(np.array(starts) - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths)
            positions = (np.arange(len(ids)) + shift)[order].astype(np.int32)
            counts = np.bincount(ids, minlength=len(known)).astype(np.int32)
            yield batch_of(SHARDS, [(shard, [r[0] for r in rows], lengths, b" ".join(known),
                                     counts.tobytes(), positions.tobytes())])

    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary")).mapInArrow(run, SHARDS_DDL)


class Phrases:
    """Distinct phrases as a matrix of word numbers, padded with -1, and the
    items that hold each."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        held: dict[tuple[bytes, ...], dict[str, None]] = defaultdict(dict)
        for item_id, text in items:
            words = words_of(text)
            for i in range(max(1, len(words) - window + 1) if words else 0):
                held[tuple(words[i:i + window])][item_id] = None
        numbers: dict[bytes, int] = {}
        self.terms = np.full((len(held), window), -1, dtype=np.int64)
        for row, phrase in enumerate(held):
            self.terms[row, :len(phrase)] = [numbers.setdefault(w, len(numbers)) for w in phrase]
        self.lengths = (self.terms >= 0).sum(axis=1)
        self.vocabulary = list(numbers)
        self.items = [list(x) for x in held.values()]


def find_in_shard(words: list[bytes], counts: np.ndarray, positions: np.ndarray, phrases: Phrases,
                  slop: int) -> tuple[np.ndarray, np.ndarray]:
    """Every (phrase, start position) in the shard. With ``slop`` above 0 each
    further word may stand that many places off its own."""
    number = {w: i for i, w in enumerate(words)}
    local = np.array([*(number.get(w, -2) for w in phrases.vocabulary), -1], dtype=np.int64)
    terms = local[phrases.terms]
    counts = counts.astype(np.int64)
    rows = np.flatnonzero((terms != -2).all(axis=1))
    if not len(rows):
        return rows, rows
    terms = terms[rows]
    often = np.where(terms >= 0, counts[terms], np.iinfo(np.int64).max)
    rarest = np.argsort(often, axis=1, kind="stable")
    first = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
    stride = int(positions.max()) + 2 * GAP + terms.shape[1]
    postings = np.repeat(np.arange(len(counts), dtype=np.int64), counts) * stride + positions
    anchor = terms[np.arange(len(rows)), rarest[:, 0]]
    n = counts[anchor]
    found = []
    block = np.cumsum(n) // CANDIDATES
    for b in np.unique(block):
        own = np.flatnonzero(block == b)
        row = np.repeat(own, n[own])
        nth = np.arange(len(row)) - np.repeat(np.cumsum(n[own]) - n[own], n[own])
        start = positions[first[anchor[row]] + nth] - rarest[row, 0]
        for rank in range(1, terms.shape[1]):
            place = rarest[row, rank]
            term = terms[row, place]
            wanted = term * stride + start + place
            near = np.minimum(np.searchsorted(postings, wanted - slop), len(postings) - 1)
            kept = (term < 0) | (np.abs(postings[near] - wanted) <= slop)
            row, start = row[kept], start[kept]
        found.append((rows[row], start))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _search_block(index: DataFrame, phrases: Phrases, slop: int) -> DataFrame:
    shared = index.sparkSession.sparkContext.broadcast(phrases)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = shared.value
        for batch in batches:
            for i in range(batch.num_rows):
                shard, doc_ids, n_words, words, counts, positions = (c[i].as_py() for c in batch.columns)
                rows = matches_of_shard(shard, doc_ids, np.array(n_words, dtype=np.int64), words.split(),
                                        np.frombuffer(counts, np.int32), np.frombuffer(positions, np.int32),
                                        phrases, slop)
                yield batch_of(MATCHES, rows)

    return index.mapInArrow(run, MATCHES_DDL)


def matches_of_shard(shard, doc_ids, n_words, words, counts, positions, phrases, slop) -> list[tuple]:
    runs, items = defaultdict(list), defaultdict(set)
    starts = np.cumsum(n_words + GAP) - n_words - GAP
    if len(positions):
        phrase, start = find_in_shard(words, counts, positions, phrases, slop)
        order = np.argsort(start, kind="stable")
        phrase, start = phrase[order], start[order]
        doc = np.searchsorted(starts, np.maximum(start, 0), side="right") - 1
        at = np.maximum(start - starts[doc], 0)
        end = np.minimum(start - starts[doc] + phrases.lengths[phrase], n_words[doc])
        for p, d, s, e in zip(phrase.tolist(), doc.tolist(), at.tolist(), end.tolist()):
            items[d].update(phrases.items[p])
            if runs[d] and s <= runs[d][-1]["end"]:
                runs[d][-1]["end"] = max(e, runs[d][-1]["end"])
            else:
                runs[d].append({"start": s, "end": e})
    return [(shard, i, doc_id, n, runs.get(i, []), sorted(items.get(i, ())))
            for i, (doc_id, n) in enumerate(zip(doc_ids, n_words.tolist()))]


def find_passages(index: DataFrame, items: DataFrame, window: int = 10, slop: int = 0,
                  block_words: int = BLOCK_WORDS) -> DataFrame:
    """For every indexed document the passages it shares with ``items``.

    ``items`` has item_id and text. Each run of ``window`` consecutive words of
    an item is one phrase, and an item of fewer words, but not none, is one
    phrase as a whole; items that share an id count as one, and a null id as
    ``""``. ``slop`` (below 64) also allows proximity matches, in which words
    stand that many places off. Items are sent to the executors in blocks of at
    most about ``block_words`` words, whatever their number.

    Returns one row per document: doc_id, n_words, runs (word positions
    [start, end) inside any match, merged), n_hit (their words) and items (ids
    with a matching phrase, sorted as strings).
    """
    if not 0 <= slop < GAP:
        raise ValueError(f"slop must lie between 0 and {GAP - 1}")
    texts = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), F.col("text").cast("binary"))
    blocks = packs(map(tuple, texts.toLocalIterator()), lambda row: len(row[1] or b"") // 6 + 1, block_words)
    phrases = [Phrases(block, window) for block in [next(blocks, [])]]
    rest = next(blocks, None)
    if rest is None:
        found = _search_block(index, phrases[0], slop)
    else:
        index = stored(index, "phrase-index")
        found = _search_block(index, phrases[0], slop)
        while rest is not None:
            found = found.unionByName(_search_block(index, Phrases(rest, window), slop))
            rest = next(blocks, None)
        found = found.groupBy("shard", "ordinal").agg(
            F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
            F.array_sort(F.flatten(F.collect_list("runs"))).alias("runs"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    # Runs of different blocks may overlap, so count each word once.
    covered = F.aggregate(
        "runs", F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("end")),
        lambda a, r: F.struct((a["n"] + F.greatest(F.lit(0), r["end"] - F.greatest(a["end"], r["start"]))).alias("n"),
                              F.greatest(a["end"], r["end"]).alias("end")), lambda a: a["n"])
    return found.select("doc_id", "n_words", "runs", covered.alias("n_hit"), "items")
