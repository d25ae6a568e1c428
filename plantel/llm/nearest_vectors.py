"""Exact top-k search by inner product, as a Voronoi join.

Vectors belong to the nearest of a few pivots. From each cell's size and radius
follow bounds on the score between any query of one cell and any vector of
another; a cell whose best possible score cannot reach a query cell's k-th best
guaranteed one gets none of its queries. The rest is solved in blocks of bounded
size, so neither a crowded cell nor many queries meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plantel.llm.common import batch_of, prepare_workers, stored

PIVOTS = 64
BLOCK_ROWS = 4096

PLACED = pa.schema([("vec_id", pa.int64()), ("asked", pa.bool_()), ("cell", pa.int32()), ("radius", pa.float64()), ("vector", pa.binary())])
PLACED_DDL = "vec_id bigint, asked boolean, cell int, radius double, vector binary"


def placed(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Each vector with its nearest pivot, the distance to it and a number as ``row``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, BLOCK_ROWS):
                ids, asked, vectors = whole.slice(at, BLOCK_ROWS).columns
                x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(ids), -1)
                away = (x**2).sum(1)[:, None] - 2 * x @ pivots.T + (pivots**2).sum(1)
                cell = away.argmin(axis=1).astype(np.int32)
                radius = np.sqrt(((x - pivots[cell])**2).sum(axis=1))
                yield batch_of(PLACED, list(zip(ids.to_pylist(), asked.to_pylist(), cell.tolist(), radius.tolist(), (v.tobytes() for v in x))))

    return vectors.mapInArrow(run, PLACED_DDL).withColumn("row", F.monotonically_increasing_id())


def query_blocks(sizes: dict[int, int]) -> dict[int, range]:
    """The blocks that each cell's queries are dealt to. Small cells share a block,
    and a cell of more than ``BLOCK_ROWS`` queries has several of its own."""
    blocks, block, held = {}, 0, 0
    for cell in sorted(sizes):
        if held and held + sizes[cell] > BLOCK_ROWS:
            block, held = block + 1, 0
        needed = -(-sizes[cell] // BLOCK_ROWS)
        blocks[cell] = range(block, block + needed)
        block, held = block + needed - 1, held + sizes[cell]
    return blocks


def needed_cells(pivots: np.ndarray, queries: dict[int, float], cells: dict[int, tuple[int, float]],
                 k: int) -> list[tuple[int, int]]:
    """(query cell, data cell) pairs that can hold a top-k result, from the
    cells' sizes and radii."""
    size, radius = (np.array([cells[c][i] for c in cells]) for i in (0, 1))
    length, number = np.linalg.norm(pivots, axis=1), np.array(list(cells))
    found = []
    for g, reach in queries.items():
        middle = pivots[number] @ pivots[g]
        slack = length[g] * radius + reach * length[number] + reach * radius
        slack += 1e-9 * (1 + np.abs(middle) + slack)
        low, high = middle - slack, middle + slack
        best = np.argsort(-low)
        enough = np.searchsorted(np.cumsum(size[best]), k + 1)  # a query is no result of its own
        sure = low[best[enough]] if enough < len(best) else -np.inf
        found += [(g, int(c)) for c in number[high >= sure]]
    return found


def best_in_block(queries: pd.DataFrame, data: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's k best rows of ``data``, ties to the smaller vec_id."""
    data = data.sort_values("vec_id", kind="stable")
    matrix = lambda rows: np.frombuffer(b"".join(rows["vector"]), np.float64).reshape(len(rows), -1)
    ids, rows, x = data["vec_id"].to_numpy(), data["row"].to_numpy(), matrix(data) if len(data) else None
    out = []
    for at in range(0, len(queries) if len(data) else 0, 512):
        part = queries.iloc[at:at + 512]
        own = part["query_row"].to_numpy()
        score = matrix(part) @ x.T
        score[own[:, None] == rows] = -np.inf
        for _ in range(min(k, len(ids))):
            top = score.argmax(axis=1)
            value = score[np.arange(len(part)), top]
            score[np.arange(len(part)), top] = -np.inf
            real = value > -np.inf
            out.append(pd.DataFrame({"query_row": own[real], "query_id": part["query_id"].to_numpy()[real], "vec_id": ids[top[real]], "score": value[real].astype(np.int64)}))
    return pd.concat(out) if out else pd.DataFrame({"query_row": [], "query_id": [], "vec_id": [], "score": []}, dtype="int64")


def top_inner_products(vectors: DataFrame, asked: Column, k: int = 5, pivots: int = PIVOTS) -> DataFrame:
    """The ``k`` vectors of highest inner product for each row that ``asked`` selects.

    ``vectors`` has vec_id and vector (whole numbers; scores below 2**53 are exact);
    other columns are ignored. A query is never its own result, but other rows of its
    vec_id can be: where ids repeat, each row is a query and a candidate of its own.
    Rows without an id, null vectors, vectors with null components and vectors of
    another length than most take no part.

    Returns query_id, rank (from 1; ties to the smaller vec_id), vec_id, score.
    Queries without any other vector have no row.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)
    usable = F.expr("vec_id is not null and vector is not null and not exists(vector, x -> x is null)")
    vectors = vectors.where(usable).select(F.col("vec_id").cast("bigint"), F.coalesce(asked, F.lit(False)).alias("asked"),
                                           F.col("vector").cast("array<double>"))
    length = (vectors.groupBy(F.size("vector").alias("length")).count()
              .orderBy(F.desc("count"), F.desc("length")).select("length").first() or [0])[0]
    if not length:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    vectors = vectors.where(F.size("vector") == length)
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect()
    centres = np.unique(np.array([r["vector"] for r in chosen], dtype=np.float64), axis=0)
    data = stored(placed(vectors, centres), "placed-vectors")
    cells = data.groupBy("cell").agg(
        F.count(F.lit(1)).alias("n"), F.max("radius").alias("radius"), F.count_if("asked").alias("queries"),
        F.max(F.when(F.col("asked"), F.col("radius"))).alias("reach")).collect()
    summary = {r["cell"]: (r["n"], r["radius"]) for r in cells}
    needed = needed_cells(centres, {r["cell"]: r["reach"] for r in cells if r["queries"]}, summary, k)
    blocks = query_blocks({r["cell"]: r["queries"] for r in cells if r["queries"]})
    parts = {c: -(-n // BLOCK_ROWS) for c, (n, _) in summary.items()}
    # Queries go to the cells that can hold their results, and a cell only to blocks with such queries.
    sent = spark.createDataFrame([(g, c, parts[c], blocks[g].start, len(blocks[g])) for g, c in needed],
                                 "cell int, data_cell int, parts long, first long, blocks long")
    wanted = {c: sorted({b for g, d in needed if d == c for b in blocks[g]}) for c in {d for _, d in needed}}
    copied = spark.createDataFrame([(c, parts[c], b) for c, b in wanted.items()], "cell int, parts long, blocks array<long>")

    left = data.where("asked").join(F.broadcast(sent), "cell").select(
        F.col("row").alias("query_row"), F.col("vec_id").alias("query_id"), F.col("vector").alias("vector"), F.col("data_cell").alias("cell"),
        (F.col("first") + F.pmod(F.xxhash64("row"), F.col("blocks"))).alias("query_block"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"))
    right = data.join(F.broadcast(copied), "cell").select(
        "row", "vec_id", "vector", "cell", F.pmod(F.xxhash64("row"), F.col("parts")).alias("part"),
        F.explode("blocks").alias("query_block"))
    keys = ["cell", "part", "query_block"]
    best = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        lambda q, d: best_in_block(q, d, k), "query_row bigint, query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
