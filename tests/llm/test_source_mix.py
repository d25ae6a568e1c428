import random

import pytest

from plantel.llm.source_mix import fill, mix_sources, source_targets


def test_targets_share_by_weight_below_the_caps():
    assert source_targets([100, 100, 100], [5, 2, 1], 450) == pytest.approx([200, 500 / 3, 250 / 3])
    assert source_targets([10, 1000], [5, 1], 600) == pytest.approx([20, 580])
    assert source_targets([], [], 0) == []


def test_fill_reaches_every_reachable_budget():
    rng = random.Random(1)
    for _ in range(200):
        lengths = {rng.randrange(0, 40): rng.randrange(1, 5) for _ in range(6)}
        reachable = {0}
        for length, n in lengths.items():
            reachable = {s + length * k for s in reachable for k in range(n + 1)}
        budget = rng.randrange(0, max(reachable) + 3)
        taken = fill(lengths, budget)
        total = sum(length * n for length, n in taken.items())
        assert all(0 <= n <= lengths[length] for length, n in taken.items())
        assert total == max(s for s in reachable if s <= budget)


def test_fill_exchanges_long_documents():
    assert fill({15_000: 2, 10_000: 3}, 30_000) in ({15_000: 2, 10_000: 0}, {15_000: 0, 10_000: 3})


@pytest.mark.parametrize("longest", [3_000_001, 20_000_003])
def test_fill_with_very_long_documents(longest):
    rng = random.Random(5)
    lengths = {rng.randrange(1, 3000): rng.randrange(1, 50) for _ in range(900)} | {longest: 1, longest // 2: 3, longest - 9: 1}
    total = sum(length * n for length, n in lengths.items())
    for budget in (50_000, total // 2, longest, total - 50_000):
        taken = fill(lengths, budget)
        assert all(0 <= n <= lengths[length] for length, n in taken.items())
        short = sum(length * n for length, n in lengths.items() if length < 3000)
        long_sums = [some + k * (longest // 2) for k in range(4) for some in (0, longest, longest - 9, 2 * longest - 9)]
        reachable = max(s for s in long_sums if s <= budget)
        assert sum(length * n for length, n in taken.items()) == min(budget, reachable + short)


def test_fill_takes_all_lengths_evenly():
    for lengths in (range(50, 20_050, 10), range(50, 450)):
        lengths = {length + length % 7: 1 for length in lengths}
        budget = sum(lengths) * 2 // 5
        taken = fill(lengths, budget)
        assert sum(length * n for length, n in taken.items()) == budget
        ordered = sorted(lengths)
        for part in (ordered[:len(ordered) // 2], ordered[len(ordered) // 2:]):
            assert 0.33 < sum(taken[length] for length in part) / len(part) < 0.47


def test_mix_meets_targets(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice(["b", "a", "a", "a", "é", None]), " ".join("w" * rng.choice([1, 5, 5, 30, 90]))) for i in range(900)]
    rows += [(900, "a", None), (901, "a", ""), (902, "empty", " \t"), (903, "a", "\xa0x y")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, source string, text string, size int")
    found = mix_sources(docs).collect()
    assert len(found) == len(rows)
    size = {i: len((t or "").split()) for i, _, t in rows} | {903: 2}
    assert all(r["size"] == size[r.doc_id] and r.taken in (0, r["size"], 2 * r["size"]) for r in found)
    for source in {r.source for r in found}:
        own = [r for r in found if r.source == source]
        assert sum(r["size"] for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
    again = {r.doc_id: r.taken for r in mix_sources(docs.repartition(5)).collect()}
    assert again == {r.doc_id: r.taken for r in found}


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id bigint, source string, text string")).count() == 0
