import random

from pyspark.sql import functions as F

from plantel.llm import nearest_vectors as V


def by_hand(rows, queries, k):
    out = []
    for q, x in queries:
        scores = sorted((-sum(a * b for a, b in zip(x, y)), v) for v, y in rows if v != q)[:k]
        out += [(q, i + 1, v, -s) for i, (s, v) in enumerate(scores)]
    return sorted(out)


def test_equals_a_full_search(spark, monkeypatch):
    monkeypatch.setattr(V, "BLOCK_ROWS", 50)
    rng = random.Random(3)
    rows = [(i, [rng.randrange(-9, 9) + 40 * (i % 4 == d) for d in range(4)]) for i in range(600)]
    rows += [(i, [3, 3, 3, 3]) for i in range(600, 800)]
    odd = [(900, None), (901, [1, None, 2, 3]), (902, [1, 2]), (None, [9, 9, 9, 9])]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows + odd], "vec_id bigint, vector array<bigint>, cell int")
    found = V.top_inner_products(table, F.col("vec_id") % 5 == 0, k=5, pivots=16)
    assert sorted(map(tuple, found.collect())) == by_hand(rows, [r for r in rows if r[0] % 5 == 0], 5)


def test_few_or_no_vectors(spark):
    table = lambda rows: spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
    assert V.top_inner_products(table([]), F.lit(True)).count() == 0
    two = table([(1, [1, 0]), (2, [0, 1])])
    assert sorted(map(tuple, V.top_inner_products(two, F.lit(True)).collect())) == [(1, 1, 2, 0), (2, 1, 1, 0)]


def test_far_cells_are_left_out():
    import numpy as np
    pivots = np.array([[100.0, 0.0], [-100.0, 0.0]])
    assert V.needed_cells(pivots, {0: 1.0}, {0: (50, 1.0), 1: (50, 1.0)}, 5) == [(0, 0)]


def test_rows_of_one_id_are_told_apart(spark):
    rows = [(50, [2, 0]), (50, [3, 0]), (7, [1, 0]), (8, [1, 0]), (8, [1, 0])]
    found = V.top_inner_products(spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>"), F.col("vec_id") == 50, k=3)
    assert sorted(map(tuple, found.collect())) == sorted([
        (50, 1, 50, 6), (50, 2, 7, 2), (50, 3, 8, 2), (50, 1, 50, 6), (50, 2, 7, 3), (50, 3, 8, 3)])


def test_small_query_cells_share_a_block(monkeypatch):
    monkeypatch.setattr(V, "BLOCK_ROWS", 10)
    blocks = V.query_blocks({0: 4, 1: 5, 2: 3, 3: 25, 4: 1})
    assert blocks == {0: range(0, 1), 1: range(0, 1), 2: range(1, 2), 3: range(2, 5), 4: range(5, 6)}


def test_cells_go_only_where_queries_need_them(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(V, "needed_cells", lambda *a: seen.append(found := real(*a)) or found)
    rows = [(i, [1000 if i % 2 else -1000, i % 7]) for i in range(200)]
    table = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
    found = V.top_inner_products(table, F.col("vec_id") % 5 == 0, k=5, pivots=16)
    assert sorted(map(tuple, found.collect())) == by_hand(rows, [r for r in rows if r[0] % 5 == 0], 5)
    cells = {c for pair in seen[0] for c in pair}
    assert len(seen[0]) < len(cells) ** 2


real = V.needed_cells
