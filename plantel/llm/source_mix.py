"""A training mix that gives each source its share of words.

Sources get targets by weight; documents are then chosen so that each source's
words come as close to its target as its documents allow. Choosing is a subset
sum over lengths, not documents: documents are counted by exact length, an even
share of all lengths is drawn, and a bounded knapsack then exchanges as few of
them as it takes to meet the budget.
"""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plantel.llm.common import stored

WEIGHTS = (5.0, 2.0, 1.0)
# The knapsack follows sums up to this many words from the budget: all sums there
# are, in smaller sources.
KNAPSACK_WORDS = 1 << 21
RANK_BUCKETS = 1024


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null has 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: list[int], weights: list[float], total: float, repeats: float = 2.0) -> list[float]:
    """Shares of ``total`` by weight, none above ``repeats`` times its size;
    what a capped source leaves is shared by weight among the others."""
    targets, free, left = [0.0] * len(sizes), set(range(len(sizes))), total
    while free:
        by_weight = sum(weights[i] for i in free)
        full = {i for i in free if left * weights[i] / by_weight >= repeats * sizes[i]}
        for i in full or free:
            targets[i] = float(repeats * sizes[i] if full else left * weights[i] / by_weight)
        if not full:
            break
        left -= sum(targets[i] for i in full)
        free -= full
    return targets


def even_share(lengths: dict[int, int], budget: int, draw: random.Random) -> dict[int, int]:
    """Documents of each length in proportion to how many there are. One draw
    rounds all shares: each is right on average, and their words miss the budget
    by less than the longest document."""
    total = sum(length * n for length, n in lengths.items())
    taken, before, at = {}, 0, draw.randrange(total)
    for length in sorted(lengths):
        at += lengths[length] * budget
        taken[length] = at // total - before
        before = at // total
    return taken


def fill(lengths: dict[int, int], budget: int, seed: int | str = 7) -> dict[int, int]:
    """How many documents of each length to take, at most those there are, so
    that the lengths sum to ``budget`` or the nearest sum below that is found.

    Documents too long for the knapsack to follow word by word are exchanged in
    coarser units first, which leaves the rest to shorter ones."""
    total = sum(length * n for length, n in lengths.items())
    if budget >= total:
        return dict(lengths)
    if (unit := math.gcd(*lengths)) > 1:
        taken = fill({length // unit: n for length, n in lengths.items()}, budget // unit, seed)
        return {length * unit: n for length, n in taken.items()}
    draw = random.Random(seed)
    taken = even_share(lengths, budget, draw)
    if (unit := -(-4 * max(lengths) // KNAPSACK_WORDS)) > 1:
        over = sum(length * n for length, n in taken.items()) - budget
        for length in sorted(taken, reverse=True):
            dropped = min(taken[length], max(0, -(-over // length))) if length else 0
            taken[length] -= dropped
            over -= dropped * length
        # Sums rounded to the nearest unit may end above the budget, and those rounded up
        # miss an exact fit, so the latter are tried unless the former meet the budget.
        best = 0
        for slack in ((unit - 1) // 2, unit - 1):
            tried = exchange(lengths, exchange(lengths, taken, budget, draw, unit, slack), budget, draw)
            if best < (words := sum(length * n for length, n in tried.items())) <= budget:
                best, found = words, tried
            if best == budget:
                break
        return found if best else taken
    return exchange(lengths, taken, budget, draw)


def exchange(lengths: dict[int, int], taken: dict[int, int], budget: int, draw: random.Random, unit: int = 1,
             slack: int = 0) -> dict[int, int]:
    """``taken`` with as few documents exchanged as bring its words to ``budget``, or to
    the nearest sum below. Sums are followed in ``unit`` words; ``slack`` words of a
    unit begun are rounded up to it."""
    # Exchanges: more or fewer documents of a length, each count split into
    # powers of two, single documents first.
    moves = []
    for length in sorted(x for x in lengths if x):
        for sign, spare in ((1, lengths[length] - taken[length]), (-1, taken[length])):
            part = 1
            while spare:
                part = min(part, spare)
                moves.append((part, draw.random(), length, sign * part))
                spare, part = spare - part, 2 * part
    # Reachable sums from ``low`` on, as the bits of an integer, and the move that first reached each.
    units = lambda words: (words + slack) // unit
    first = units(sum(length * n for length, n in taken.items()))
    budget = min((budget + unit - 1 - slack) // unit, first + KNAPSACK_WORDS)
    low, high = max(0, budget - KNAPSACK_WORDS), budget + KNAPSACK_WORDS
    start = first - low
    mask, sums, goal = (1 << high - low + 1) - 1, 1 << start, budget - low
    by, moves = np.full(high - low + 1, -1, dtype=np.int32), sorted(moves)
    for i, (_, _, length, count) in enumerate(moves):
        if sums >> goal & 1:
            break
        step = units(length * count)
        new = (sums << step if step > 0 else sums >> -step) & mask & ~sums if abs(step) <= high - low else 0
        if new:
            sums |= new
            bits = np.frombuffer(new.to_bytes((high - low) // 8 + 1, "little"), np.uint8)
            held = np.flatnonzero(bits)
            byte, bit = np.nonzero(np.unpackbits(bits[held, None], axis=1, bitorder="little"))
            by[held[byte] * 8 + bit] = i
    at = (sums & (2 << goal) - 1).bit_length() - 1
    taken = dict(taken)
    while at not in (start, -1):
        _, _, length, count = moves[by[at]]
        taken[length] += count
        at -= units(length * count)
    return taken


def mix_sources(documents: DataFrame, share: float = 1.5, repeats: int = 2, weights: tuple[float, ...] = WEIGHTS,
                seed: int = 7, carried: tuple[str, ...] = ()) -> DataFrame:
    """How often the mix takes each document.

    ``documents`` has doc_id, source and text; of other columns, those named in
    ``carried`` are kept, such as a key where doc_id is not unique. The mix has ``share`` times all words. Sources, in order of their names by code
    point with null last, weigh ``weights`` in turn; see :func:`source_targets`.
    A document is taken as often as its source's budget holds all its documents
    whole, and once more if it is among those chosen for the rest: per length,
    the first ones by a seeded hash of doc_id and text. No document is taken more than
    ``repeats`` times. Sources are listed on the driver, one row each.

    Returns doc_id, source, size, source_size, target, taken (words), copies
    and the carried columns.
    """
    spark = documents.sparkSession
    sized = stored(documents.select("doc_id", F.col("source").cast("string").alias("source"),
                                    word_count(F.col("text")).alias("size"),
                                    F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"), *carried), "sized-documents")
    lengths = stored(sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), "length-counts")
    sources = sorted(((r["source"], int(r["words"])) for r in
                      lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("words")).collect()),
                     key=lambda r: (r[0] is None, r[0] or ""))
    words = [n for _, n in sources]
    targets = source_targets(words, [weights[i % len(weights)] for i in range(len(words))], share * sum(words), repeats)
    mix = spark.createDataFrame([(s, n, t) for (s, n), t in zip(sources, targets)],
                                "source string, source_size bigint, target double")

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        size, target = int(rows["source_size"].iloc[0]), float(rows["target"].iloc[0])
        whole = min(int(target // size), repeats) if size else 1
        chosen = fill(dict(zip(rows["size"].tolist(), rows["n"].tolist())), round(target) - whole * size,
                      f"{seed} {rows['source'].iloc[0]}") \
            if whole < repeats and size else {}
        return rows.assign(whole=whole, chosen=[chosen.get(x, 0) for x in rows["size"].tolist()])

    same_source = F.col("m.source").eqNullSafe(F.col("l.source"))
    plan = stored(lengths.alias("l").join(F.broadcast(mix.alias("m")), same_source)
                  .select("l.source", "size", "n", "source_size", "target").groupBy("source")
                  .applyInPandas(choose, "source string, size bigint, n bigint, source_size bigint, target double, "
                                         "whole int, chosen bigint"), "length-choices")

    # Rank the documents of one length by draw, in buckets, as one length can
    # hold a large share of all documents.
    drawn = sized.withColumn("bucket", F.pmod("draw", F.lit(RANK_BUCKETS)))
    by_length = Window.partitionBy("source", "size").orderBy("bucket")
    before = (drawn.groupBy("source", "size", "bucket").agg(F.count(F.lit(1)).alias("held"))
              .withColumn("before", F.sum("held").over(by_length) - F.col("held")))
    quotas = before.alias("b").join(plan.alias("p"), F.col("b.source").eqNullSafe(F.col("p.source"))
                                    & (F.col("b.size") == F.col("p.size"))).select(
        "b.source", "b.size", "bucket", "source_size", "target", "whole", (F.col("chosen") - F.col("before")).alias("quota"))
    ranked = drawn.withColumn("rank", F.row_number().over(
        Window.partitionBy("source", "size", "bucket").orderBy("draw", "doc_id")))
    copies = F.col("whole") + (F.col("rank") <= F.col("quota")).cast("int")
    return ranked.alias("r").join(quotas.alias("q"), F.col("r.source").eqNullSafe(F.col("q.source"))
                                  & (F.col("r.size") == F.col("q.size")) & (F.col("r.bucket") == F.col("q.bucket"))).select(
        "doc_id", "r.source", "r.size", "source_size", "target", (F.col("r.size") * copies).alias("taken"),
        copies.alias("copies"), *carried)
