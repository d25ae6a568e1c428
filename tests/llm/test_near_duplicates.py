import random
from collections import Counter

import numpy as np

from plantel.llm import near_duplicates as N
from plantel.llm.phrase_index import words_of


def weighted_jaccard(a, b):
    def units(text):
        words = words_of(text.encode())
        return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))
    x, y = units(a), units(b)
    return sum((x & y).values()) / sum((x | y).values())


def by_hand(rows, threshold=0.8):
    """Compare all pairs and connect them."""
    root = list(range(len(rows)))
    find = lambda i: i if root[i] == i else find(root[i])
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if words_of((a or "").encode()) and words_of((b or "").encode()) and weighted_jaccard(a, b) >= threshold:
                root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[find(i)] = min(doc_id, least.get(find(i), doc_id))
    return sorted((doc_id, least[find(i)]) for i, (doc_id, _) in enumerate(rows))


def made_up(seed=3):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    say = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    rows = []
    for size in (4, 12, 60, 300, 1200):
        for _ in range(4):
            words = say(size)
            rows.append(words)
            for edits in (0, 1, 1, 2, 8):
                copy = list(words)
                for _ in range(edits):
                    copy[rng.randrange(size)] = rng.choice(vocabulary)
                rows.append(copy)
    texts = [" ".join(r) for r in rows]
    texts += ["same line again here now. " * 40, "same line again here now. " * 37, "Same line, again here now", None, "", " .. "]
    return list(enumerate(texts))


def test_classes_equal_those_of_all_pairs(documents):
    rows = made_up()
    found = N.near_duplicate_classes(documents(rows).repartition(3))
    assert sorted((r.doc_id, r.class_id) for r in found.collect()) == by_hand(rows)


def test_large_group_with_a_stranger_in_its_bands(documents):
    base = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join(base[:-1] + [f"end{i}"])) for i in range(80)] + [(80, " ".join(base[:130] + ["other"] * 70))]
    found = {r.doc_id: r.class_id for r in N.near_duplicate_classes(documents(rows)).collect()}
    assert set(found.values()) == {0, 80} and found[80] == 80


def test_copies_that_are_only_near_their_origin(documents, monkeypatch):
    monkeypatch.setattr(N, "BLOCK_DOCUMENTS", 30)
    rng, base = random.Random(4), [f"w{i}" for i in range(400)]
    rows = [(500, " ".join(base))]
    for i in range(150):
        copy = list(base)
        for at in rng.sample(range(5, 395), 6):
            copy[at] = f"new{i}"
        rows.append((i, " ".join(copy)))
    found = N.near_duplicate_classes(documents(rows)).collect()
    assert sorted((r.doc_id, r.class_id) for r in found) == by_hand(rows)


def test_families_that_share_bands_stay_apart(documents, monkeypatch):
    monkeypatch.setattr(N, "BLOCK_DOCUMENTS", 15)
    rng, base, rows = random.Random(9), [f"w{i}" for i in range(500)], []

    def changed(words, times, mark):
        out = list(words)
        for at in rng.sample(range(5, 495), times):
            out[at] = mark
        return out

    for family in range(12):
        parent = changed(base, 9, f"family{family}")
        rows += [(len(rows) + i, " ".join(changed(parent, 4, f"copy{family}-{i}"))) for i in range(6)]
    found = N.near_duplicate_classes(documents(rows)).collect()
    assert sorted((r.doc_id, r.class_id) for r in found) == by_hand(rows)


def test_empty_table_and_repeated_ids(documents):
    assert N.near_duplicate_classes(documents([])).count() == 0
    found = N.near_duplicate_classes(documents([(7, "a b c"), (7, "a b c"), (None, "a b c")])).collect()
    assert [r.class_id for r in found] == [7, 7, 7]


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(1)
    a = rng.integers(0, 2**62, 900, dtype=np.uint64)
    share = []
    for seed in range(30):
        b = np.concatenate([a[:600], rng.integers(0, 2**62, 300, dtype=np.uint64)])
        x, y = N.dart_signatures([N.units_of(a + np.uint64(seed)), N.units_of(b + np.uint64(seed))])
        share.append((x == y).mean())
    assert abs(np.mean(share) - 0.5) < 0.03


def test_connected_follows_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 40)] + [(100, 101)], "a bigint, b bigint")
    found = {r.node: r.root for r in N.connected(links).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}
