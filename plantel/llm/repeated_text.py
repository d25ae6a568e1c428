"""Long strings that occur more than once in a corpus, removed wherever they stand.

A suffix array of the whole corpus would put equal strings side by side but is
far larger than the text. Here suffixes are sorted one bucket at a time, and
only those that can matter are sorted at all:

1. A difference cover samples positions so that any two equal strings share a
   sampled offset near their start. Each sampled suffix gets a rank-like name for
   its next ``length - PERIOD + 1`` bytes. A suffix whose samples all have names
   of their own repeats nowhere.
2. Where names agree, the sample's whole surroundings are compared the same
   way. Equal surroundings settle every string around the sample at once.
3. What is left, the strings near the edges of a repeated passage, is named in
   full and sorted in buckets.

Names are 48 or 64 bit hashes of the bytes. A block of documents sends every
name once, however often it occurs there, so a passage that most documents share
meets in no task more often than there are blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantel.llm.common import batch_of, packs, prepare_workers, rows_of, stored

# A perfect difference set: every residue modulo 273 is the difference of two members.
PERIOD = 273
COVER = np.array([1, 2, 4, 8, 16, 32, 64, 91, 117, 128, 137, 182, 195, 205, 234, 239, 256])
BLOCK_BYTES = 4_000_000
BUCKET_BYTES = 16_000_000
LEAST_BUCKETS = 64

BLOCKS = pa.schema([("block", pa.int64()), ("ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())),
                    ("data", pa.binary())])
BLOCKS_DDL = "block bigint, ids array<bigint>, sizes array<bigint>, data binary"
OPEN = pa.schema([*BLOCKS, ("settled", pa.binary()), ("asked", pa.binary()), ("done_ids", pa.list_(pa.int64())),
                  ("done_sizes", pa.list_(pa.int64())), ("done_sha256", pa.list_(pa.string())), ("done_data", pa.binary())])
OPEN_DDL = BLOCKS_DDL + (", settled binary, asked binary, done_ids array<bigint>, done_sizes array<bigint>, "
                         "done_sha256 array<string>, done_data binary")
NAMES = pa.schema([("bucket", pa.int64()), ("block", pa.int64()), ("names", pa.binary())])
NAMES_DDL = "bucket bigint, block bigint, names binary"
RESULT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                    ("n_spans", pa.int64()), ("kept_sha256", pa.string()), ("text", pa.binary())])
RESULT_DDL = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, text binary"

ODD = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(20240229).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**n modulo 2**64, kept for the longest block so far."""
    have = _POWERS.get(base)
    if have is None or len(have) <= n:
        have = np.full(max(n + 1, BLOCK_BYTES + 1), np.uint64(base), dtype=np.uint64)
        have[0] = 1
        _POWERS[base] = have = np.multiply.accumulate(have)
    return have


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Names:
    """Hashes of any strings of a buffer from prefix sums of a polynomial."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _powers(int(ODD), len(data))[:len(data)], out=self.sums[1:])
        self.back = _powers(pow(int(ODD), -1, 2**64), len(data))

    def of(self, start: np.ndarray, length) -> np.ndarray:
        return _mixed((self.sums[start + length] - self.sums[start]) * self.back[start])


def _runs(marked: np.ndarray) -> np.ndarray:
    """[start, end) of the runs of True, flat."""
    edge = np.diff(marked.astype(np.int8), prepend=0, append=0)
    return np.stack([np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)], axis=1).ravel()


def _covered(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``n`` places lie in any [start, end)."""
    steps = np.bincount(starts, minlength=n + 1)[:n + 1] - np.bincount(ends, minlength=n + 1)[:n + 1]
    return np.cumsum(steps[:n]) > 0


def _low48(x: np.ndarray) -> bytes:
    return np.ascontiguousarray(x).view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _from48(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // 6, 8), dtype=np.uint8)
    wide[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return wide.view(np.uint64).ravel()


class Samples:
    """The difference-cover samples of a block, grouped by name."""

    def __init__(self, data: np.ndarray, sizes: list[int], length: int):
        ends = np.cumsum(sizes)
        short = length - PERIOD + 1
        longest = max(sizes, default=0)
        pattern = (np.arange(0, longest + PERIOD, PERIOD)[:, None] + COVER % PERIOD).ravel()
        pattern.sort()
        counts = np.where(np.array(sizes) >= length, np.searchsorted(pattern, np.array(sizes) - short + 1), 0)
        self.at = np.concatenate([pattern[:c] + e - s for c, e, s in zip(counts, ends, sizes)] or [ends])
        end = np.repeat(ends, counts)
        first = np.maximum(self.at - PERIOD + 1, end - np.repeat(sizes, counts))
        last = np.minimum(self.at + length, end)
        names = Names(data)
        mask = np.uint64((1 << 48) - 1)
        self.name = names.of(self.at, short) & mask
        around = names.of(first, last - first) + _mixed(((self.at - first) * 1024 + last - self.at).astype(np.uint64))
        # 0 stands for "several", and the lowest bit is free.
        self.around = _mixed(around) & mask & ~np.uint64(1) | np.uint64(2)
        order = np.lexsort((self.around, self.name))
        self.at, self.name, self.around = self.at[order], self.name[order], self.around[order]
        self.first_start, self.last_start = first[order], np.minimum(self.at, end[order] - length)
        # One entry a name: its surroundings if all agree, else 0.
        new_name = np.diff(self.name, prepend=~self.name[:1]) != 0
        new_pair = new_name | (np.diff(self.around, prepend=~self.around[:1]) != 0)
        self.entry = np.cumsum(new_name) - 1
        self.pair = np.cumsum(new_pair) - 1
        self.names, self.new_pair = self.name[new_name], new_pair
        self.several = np.bincount(self.entry, weights=new_pair) > 1
        self.sent_around = np.where(self.several, np.uint64(0), self.around[new_name])
        self.pair_repeats = (np.bincount(self.pair) > 1)[self.pair] if len(self.at) else new_pair


def _buckets(names: np.ndarray, n_buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket that has names, and their indexes in ascending order."""
    bucket = (names % np.uint64(n_buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    edges = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    for own in np.split(order, edges[1:]) if len(order) else ():
        yield int(bucket[own[0]]), own


def _answers(n: int, names: np.ndarray, n_buckets: int, answers) -> np.ndarray:
    """What the buckets said of ``names``, in the order of the names."""
    said = {a["bucket"]: a["answer"] for a in answers or ()}
    out = np.zeros(n, dtype=np.uint8)
    for bucket, own in _buckets(names, n_buckets) if said else ():
        if bucket in said:
            out[own] = np.frombuffer(zstandard.decompress(said[bucket]), np.uint8)
    return out


SAME, MIXED, WITNESS = 1, 2, 4


def _compare_samples(names: np.ndarray, around: np.ndarray) -> np.ndarray:
    """For each entry of a bucket: do other blocks hold the name with the SAME
    surroundings, or with others (MIXED), and does it speak for its equals?"""
    order = np.lexsort((around, names))
    names, around = names[order], around[order]
    new_name = np.diff(names, prepend=~names[:1]) != 0
    new_pair = new_name | (np.diff(around, prepend=~around[:1]) != 0) | (around == 0)
    name, pair = np.cumsum(new_name) - 1, np.cumsum(new_pair) - 1
    said = np.where((np.bincount(pair) > 1)[pair], SAME, 0) | np.where((np.bincount(name, weights=new_pair) > 1)[name], MIXED, 0)
    said = np.where(said > 0, said | np.where(new_pair, WITNESS, 0), 0)
    out = np.zeros(len(names), dtype=np.uint8)
    out[order] = said
    return out


def _compare_strings(names: np.ndarray) -> np.ndarray:
    """For each entry of a bucket: do several blocks hold the string?"""
    _, back, counts = np.unique(names, return_inverse=True, return_counts=True)
    return (counts > 1).astype(np.uint8)[back]


def _asked(entries: DataFrame, compare) -> DataFrame:
    """Sort the entries of all blocks one bucket at a time; the answers by block."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        parts = [len(x) for x in rows["names"]]
        said = compare(b"".join(rows["names"]), parts)
        kept = [(block, bucket, zstandard.compress(x.tobytes(), 1))
                for block, bucket, x in zip(rows["block"], rows["bucket"], said) if x.any()]
        return pd.DataFrame(kept, columns=["block", "bucket", "answer"])

    answers = entries.groupBy("bucket").applyInPandas(run, "block bigint, bucket bigint, answer binary")
    return answers.groupBy("block").agg(F.collect_list(F.struct("bucket", "answer")).alias("answers"))


def _sample_answers(data: bytes, parts: list[int]) -> list[np.ndarray]:
    # Each part holds its names, then as many surroundings.
    ends = np.cumsum(parts)
    halves = [(e - p, e - p // 2, e) for e, p in zip(ends, parts)]
    names = np.concatenate([_from48(data[a:b]) for a, b, _ in halves])
    around = np.concatenate([_from48(data[b:c]) for _, b, c in halves])
    return np.split(_compare_samples(names, around), np.cumsum([p // 12 for p in parts])[:-1])


def _string_answers(data: bytes, parts: list[int]) -> list[np.ndarray]:
    return np.split(_compare_strings(np.frombuffer(data, np.uint64)), np.cumsum([p // 8 for p in parts])[:-1])


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.uint8) if data else np.zeros(0, np.uint8)


def _flat(runs: np.ndarray) -> bytes:
    return runs.astype(np.int64).tobytes()


def _places(runs: bytes) -> np.ndarray:
    edges = np.frombuffer(runs, np.int64).reshape(-1, 2)
    size = edges[:, 1] - edges[:, 0]
    return np.arange(size.sum()) + np.repeat(edges[:, 0] - np.cumsum(size) + size, size)


def _strings(data: np.ndarray, asked: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The asked starts, their strings' distinct names and each start's index there."""
    at = _places(asked)
    names, back = np.unique(Names(data).of(at, length), return_inverse=True)
    return at, names, back


def _whole_characters(data: np.ndarray, removed: np.ndarray) -> bytes:
    """The UTF-8 text that stays, without the characters that lose only some of their bytes."""
    if not removed.any():
        return data.tobytes()
    character = np.cumsum((data & 0xC0) != 0x80)
    return data[np.bincount(character, weights=removed)[character] == 0].tobytes()


def remove_repeated_text(documents: DataFrame, length: int = 400, with_text: bool = False) -> DataFrame:
    """What is left of each document without the strings that occur elsewhere.

    ``documents`` has doc_id and text; other columns are ignored. Texts are
    taken as UTF-8 bytes, null as empty. Every byte goes that lies in a string
    of ``length`` bytes which also starts anywhere else, in the same document
    or another; overlapping occurrences count, no match crosses documents, and
    all strings are judged on the input. Repeated rows are copies of each other.

    Returns one row per document: doc_id, n_bytes, n_removed, n_spans (maximal
    removed runs) and kept_sha256 (hex digest of the bytes that stay); ``with_text``
    adds what stays as text. A removed run may begin or end within a character,
    which is then left out of text as a whole.
    """
    if length < PERIOD + 15:
        raise ValueError(f"length must be at least {PERIOD + 15}")
    prepare_workers(documents.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for block, rows in enumerate(packs(rows_of(batches), lambda r: len(r[1] or b""), BLOCK_BYTES), first):
            texts = [r[1] or b"" for r in rows]
            yield batch_of(BLOCKS, [(block, [r[0] for r in rows], [len(t) for t in texts],
                                     zstandard.compress(b"".join(texts), 3))])

    blocks = stored(documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
                    .mapInArrow(pack, BLOCKS_DDL), "text-blocks")
    total = blocks.select(F.sum(F.aggregate("sizes", F.lit(0).cast("bigint"), lambda a, x: a + x))).first()[0] or 0
    n_buckets = max(LEAST_BUCKETS, total // BUCKET_BYTES)

    def send_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _, sizes, data in rows_of(batches):
            s = Samples(_unpacked(data), sizes, length)
            yield batch_of(NAMES, [(bucket, block, _low48(s.names[own]) + _low48(s.sent_around[own]))
                                   for bucket, own in _buckets(s.names, n_buckets)])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, ids, sizes, data, answers in rows_of(batches):
            data = _unpacked(data)
            s = Samples(data, sizes, length)
            said = _answers(len(s.names), s.names, n_buckets, answers)[s.entry]
            settled = s.pair_repeats | (said & SAME > 0)
            mixed = s.several[s.entry] | (said & MIXED > 0) if len(s.at) else settled
            # Of equal surroundings one sample's strings stand for all.
            speaks = mixed & s.new_pair & ((said & SAME == 0) | (said & WITNESS > 0))
            spans = [_covered(len(data), s.first_start[x], s.last_start[x] + 1) for x in (settled, speaks)]
            yield batch_of(OPEN, [_open_row(block, ids, sizes, data, *spans, with_text)])

    def send_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, data, asked in rows_of(batches):
            _, names, _ = _strings(_unpacked(data), asked, length)
            yield batch_of(NAMES, [(bucket, block, names[own].tobytes()) for bucket, own in _buckets(names, n_buckets)])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, ids, sizes, data, settled, asked, answers in rows_of(batches):
            data = _unpacked(data)
            at, names, back = _strings(data, asked, length)
            again = (np.bincount(back, minlength=len(names)) > 1) | (_answers(len(names), names, n_buckets, answers) > 0)
            starts = np.concatenate([_places(settled), at[again[back]]]).astype(np.int64)
            removed = _covered(len(data), starts, starts + length)
            rows = []
            for doc_id, size, end in zip(ids, sizes, np.cumsum(sizes)):
                text, own = data[end - size:end], removed[end - size:end]
                rows.append((doc_id, size, int(own.sum()), len(_runs(own)) // 2,
                             hashlib.sha256(text[~own].tobytes()).hexdigest(),
                             _whole_characters(text, own) if with_text else None))
            yield batch_of(RESULT, rows)

    def pass_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sizes, digests, data in rows_of(batches):
            data = _unpacked(data)
            yield batch_of(RESULT, [(i, n, 0, 0, digest, data[e - n:e].tobytes() if with_text else None)
                                    for i, n, digest, e in zip(ids, sizes, digests, np.cumsum(sizes))])

    samples = _asked(blocks.mapInArrow(send_samples, NAMES_DDL), _sample_answers)
    opened = stored(blocks.join(samples, "block", "left").mapInArrow(settle, OPEN_DDL), "open-blocks")
    strings = _asked(opened.select("block", "data", "asked").mapInArrow(send_strings, NAMES_DDL), _string_answers)
    searched = opened.select("block", "ids", "sizes", "data", "settled", "asked").join(strings, "block", "left")
    whole = opened.select("done_ids", "done_sizes", "done_sha256", "done_data")
    result = searched.mapInArrow(finish, RESULT_DDL).union(whole.mapInArrow(pass_on, RESULT_DDL))
    return result.withColumn("text", F.col("text").cast("string")) if with_text else result.drop("text")


def _open_row(block, ids, sizes, data, settled, asked, with_text) -> tuple:
    """The block with only those documents that may hold repeats; of the rest
    nothing goes, so their results are noted, and their texts if asked for."""
    ends = np.cumsum(sizes)
    hits = np.concatenate([[0], np.cumsum(settled | asked)])
    is_open = hits[ends] > hits[ends - sizes]
    left = np.repeat(is_open, sizes)
    done = [(i, n, hashlib.sha256(data[e - n:e].tobytes()).hexdigest())
            for i, n, e, o in zip(ids, sizes, ends, is_open) if not o]
    keep = lambda values: [v for v, o in zip(values, is_open) if o]
    return (block, keep(ids), keep(sizes), zstandard.compress(data[left].tobytes(), 3),
            _flat(_runs(settled[left])), _flat(_runs((asked)[left])), *(list(x) for x in zip(*done)),
            *([[]] * 3 if not done else []), zstandard.compress(data[~left].tobytes(), 3) if with_text else None)
