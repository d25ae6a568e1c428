"""Stretches of a text that repeat with a period, and the text without the repeats.

A run is a stretch of words in which words one period apart are equal and which
holds the period at least twice. Periods below ``SHORT`` are found by comparing
each word with the one that many words later. For longer ones, each scale covers
the periods of an octave with windows half as long as its least period. Windows
whose least word hash lies at one of their ends are kept: a window is kept or not
by its content alone, so inside a run kept windows return one period later, and any
run is long enough to hold one. Equal windows at such a distance seed a run, which
is then extended to both sides.

Stretches are compared by 64-bit rolling hashes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantel.llm.common import batch_of, packs, prepare_workers, rows_of

# Periods compared directly; a power of two.
SHORT = 16
MIN_WORDS = 12
PACK_BYTES = 1_000_000

BASE = np.uint64(0x9E3779B97F4A7C15)
FOUND = pa.schema([
    ("doc_id", pa.int64()),
    ("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))),
    ("collapsed", pa.binary())])
FOUND_DDL = "doc_id bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed binary"


class Stretches:
    """Equality of stretches of a sequence of values, by rolling hash."""

    def __init__(self, values: np.ndarray):
        self.size = len(values)
        self.powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(self.size, BASE)]))
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(values * self.powers[:-1])])

    def key(self, at: np.ndarray, length: int) -> np.ndarray:
        return (self.sums[at + length] - self.sums[at]) * self.powers[self.size - at]

    def equal(self, at: np.ndarray, later: np.ndarray, length: int) -> np.ndarray:
        return ((self.sums[at + length] - self.sums[at]) * self.powers[later - at]
                == self.sums[later + length] - self.sums[later])

    def run_around(self, at: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of the longest stretches around ``at`` that have ``period``."""
        left, right = at.copy(), at + period
        step = 1 << self.size.bit_length()
        while step := step >> 1:
            open_ = np.flatnonzero(right + step <= self.size)
            right[open_] += step * self.equal(right[open_] - period[open_], right[open_], step)
            open_ = np.flatnonzero(left >= step)
            left[open_] -= step * self.equal(left[open_] - step, left[open_] - step + period[open_], step)
        return left, right


def _short_runs(ids: np.ndarray, min_words: int) -> Iterator[np.ndarray]:
    for period in range(1, min(SHORT, len(ids))):
        same = np.zeros(len(ids) - period + 2, dtype=np.int8)
        np.equal(ids[:-period], ids[period:], out=same[1:-1].view(bool))
        edges = np.flatnonzero(same[1:] != same[:-1])
        start, end = edges[::2], edges[1::2] + period
        long = end - start >= max(min_words, 2 * period)
        yield np.stack([start[long], end[long], np.full(long.sum(), period)])


def _seeds(stretches: Stretches, at: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances of equal windows that lie 2 to 4 windows apart.

    A window that overlaps an equal one by half or more stands in a stretch of a
    much shorter period, where all such windows say the same. One of each pair
    must be the first of its stretch, which still leaves every run a seed: its
    leftmost pair could move further left if both windows had such a neighbour."""
    near, far = 2 * window, 4 * window
    key = stretches.key(at, window)
    order = np.argsort(key, kind="stable")
    at, key = at[order], key[order]
    group = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])]) if len(key) else key.astype(np.int64)
    place = group * (stretches.size + far) + at
    first = np.flatnonzero(np.diff(place, prepend=-far) > window // 2)
    places, distances = [], []
    for low, high in ((near, far - 1), (1 - far, -near)):
        begin = np.searchsorted(place, place[first] + low)
        count = np.searchsorted(place, place[first] + high, side="right") - begin
        one = np.repeat(first, count)
        other = np.arange(count.sum()) + np.repeat(begin - np.cumsum(count) + count, count)
        places.append(np.minimum(at[one], at[other]))
        distances.append(np.abs(at[one] - at[other]))
    return np.concatenate(places), np.concatenate(distances)


def find_runs(documents: list[np.ndarray], min_words: int = MIN_WORDS) -> np.ndarray:
    """Runs of several sequences of word numbers (from 0) that lie one after the
    other with a free place behind each: rows of start, end and smallest period,
    by start, then period."""
    sizes = np.array([len(d) + 1 for d in documents])
    ids = np.concatenate([part for i, d in enumerate(documents) for part in (d, [-1 - i])]).astype(np.int64)
    found = [np.zeros((3, 0), dtype=np.int64), *_short_runs(ids, min_words)]
    values = ids.astype(np.uint64) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(32)
    stretches, least, at, window = None, values, np.arange(len(ids)), 1
    while (sizes > 4 * window).any():
        if 2 * window >= SHORT:
            # Only sequences that hold the scale's least period twice go on.
            on = np.repeat(sizes > 4 * window, sizes)
            values, least, at, sizes = values[on], least[on], at[on], sizes[sizes > 4 * window]
            stretches = stretches or Stretches(_spread(ids))
            ends = len(at) - window + 1
            kept = (values[:ends] == least[:ends]) | (values[window - 1:] == least[:ends])
            place, period = _seeds(stretches, at[:ends][kept], window)
            start, end = stretches.run_around(place, period)
            long = end - start >= np.maximum(min_words, 2 * period)
            found.append(np.unique(np.stack([start[long], end[long], period[long]]), axis=1))
        least = np.concatenate([np.minimum(least[:-window], least[window:]), least[-window:]])
        window *= 2
    start, end, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    # A stretch was also found with multiples of its period.
    smallest = np.ones(len(start), dtype=bool)
    smallest[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    runs = np.stack([start, end, period], axis=1)[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _spread(ids: np.ndarray) -> np.ndarray:
    values = (ids.astype(np.uint64) + np.uint64(0xD6E8FEB86659FD93)) * np.uint64(0xFF51AFD7ED558CCD)
    return (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)


def periodic_runs(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The periodic runs of every document and its text without them.

    ``documents`` has doc_id and text; other columns are ignored. Words are what
    ASCII white space separates. Returns one row per row of ``documents``:
    doc_id, runs (start, length and smallest period in words, by start, then
    period; those of at least ``min_words`` words that hold their period twice)
    and collapsed (the text with one space between words, less every word that
    repeats the first period of a run). Empty and null texts have no runs and
    collapse to the empty text. A text is searched whole and by one task, which
    needs about 150 bytes per word of the longest text.
    """
    prepare_workers(documents.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in packs(rows_of(batches), lambda r: len(r[1] or b"") + 64, PACK_BYTES):
            known: defaultdict[bytes, int] = defaultdict()
            known.default_factory = known.__len__
            words = [(text or b"").split() for _, text in rows]
            runs = find_runs([np.fromiter(map(known.__getitem__, w), np.int64, len(w)) for w in words], min_words)
            starts = np.cumsum([0] + [len(w) + 1 for w in words])
            cuts = np.searchsorted(runs[:, 0], starts)
            yield batch_of(FOUND, [(doc_id, *_collapsed(w, runs[cuts[i]:cuts[i + 1]] - [starts[i], starts[i], 0]))
                                   for i, ((doc_id, _), w) in enumerate(zip(rows, words))])

    return (documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary")).mapInArrow(run, FOUND_DDL)
            .withColumn("collapsed", F.col("collapsed").cast("string")))


def _collapsed(words: list[bytes], runs: np.ndarray) -> tuple[list[dict], bytes]:
    if len(runs):
        repeats = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(repeats, runs[:, 0] + runs[:, 2], 1)
        np.add.at(repeats, runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(repeats)[:-1] == 0).tolist()]
    return ([{"start": start, "length": end - start, "period": period} for start, end, period in runs.tolist()],
            b" ".join(words))


def run_summary(found: DataFrame) -> DataFrame:
    """One narrow row per document of :func:`periodic_runs`: how many runs it has,
    its longest one (ties: the first, then the shortest period) with how often it
    holds its period, in thousandths, and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    length, start, period = longest["length"], -longest["col2"], -longest["col3"]
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), start.alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
