import random

import numpy as np

from plantel.llm.periodic_runs import find_runs, periodic_runs, run_summary


def runs_by_lag(ids, min_words):
    """All runs, found by trying every period at every place."""
    found = {}
    for period in range(1, len(ids) // 2 + 1):
        at = 0
        while at + period < len(ids):
            start = at
            while at + period < len(ids) and ids[at] == ids[at + period]:
                at += 1
            if at + period - start >= max(min_words, 2 * period):
                found.setdefault((start, at + period), period)
            at += 1
    return sorted(((start, end, period) for (start, end), period in found.items()), key=lambda r: (r[0], r[2]))


def made_sequence(draw):
    """Words with repeats inside repeats, made up for the test."""
    n, letters = draw.choice([0, 1, 5, 40, 150, 400]), draw.choice([1, 2, 3, 40])
    ids = [draw.randrange(letters) for _ in range(n)]
    for _ in range(draw.randrange(4) if n > 3 else 0):
        period, start = draw.randrange(1, n // 2 + 1), draw.randrange(n)
        for i in range(start + period, min(n, start + draw.randrange(period, 5 * period + 1))):
            ids[i] = ids[i - period]
    return ids


def test_runs_equal_a_search_of_all_periods():
    draw = random.Random(3)
    for _ in range(400):
        documents = [made_sequence(draw) for _ in range(draw.choice([1, 3]))]
        want, at = [], 0
        for ids in documents:
            want += [[start + at, end + at, period] for start, end, period in runs_by_lag(ids, 12)]
            at += len(ids) + 1
        assert find_runs([np.array(d, dtype=np.int64) for d in documents]).tolist() == want


def test_mixed_periods_side_by_side():
    draw = random.Random(4)
    for _ in range(100):
        blocks = [[0] * draw.randrange(1, 12) + [1] for _ in range(2)]
        ids = [i for _ in range(30) for i in draw.choice(blocks)]
        assert [tuple(r) for r in find_runs([np.array(ids)]).tolist()] == runs_by_lag(ids, 12)


def test_documents_collapse(documents):
    rows = [(1, "so " + "a b c " * 5 + "end"), (2, None), (3, ""), (4, " \t\n"), (5, "Ä b\tc"), (1, "x " * 12),
            (None, "x " * 11), (6, "y\n" * 300_000)]
    found = periodic_runs(documents(rows))
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect()]
    assert got == [
        (1, [(1, 15, 3)], "so a b c end"), (2, [], ""), (3, [], ""), (4, [], ""), (5, [], "Ä b c"),
        (1, [(0, 12, 1)], "x"), (None, [], " ".join("x" * 11)), (6, [(0, 300_000, 1)], "y")]
    summary = run_summary(found).where("doc_id = 1 and length = 15").first()
    assert (summary.n_runs, summary.start, summary.period, summary.exponent_milli) == (1, 1, 3, 5000)


def test_longest_run_of_equal_ones_is_the_first(documents):
    row = run_summary(periodic_runs(documents([(1, "a b " * 7 + "- " + "c d " * 7)]))).first()
    assert (row.n_runs, row.start, row.length, row.period) == (2, 0, 14, 2)


def test_no_documents(documents):
    assert run_summary(periodic_runs(documents([]))).count() == 0
