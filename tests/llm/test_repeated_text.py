import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from plantel.llm import repeated_text as R


def by_hand(rows, length):
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(t[p:p + length] for _, t in texts for p in range(len(t) - length + 1))
    out = []
    for i, t in texts:
        gone = np.zeros(len(t) + 1, dtype=bool)
        for p in range(len(t) - length + 1):
            if seen[t[p:p + length]] > 1:
                gone[p:p + length] = True
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out.append((i, len(t), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=repr)


def made_up(seed):
    """Random texts that share passages of around the length, some with edits."""
    rng = random.Random(seed)
    say = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    shared = [say(n) for n in (300, 398, 399, 400, 401, 650, 1500)]
    rows = []
    for i in range(60):
        text = "".join(rng.choice([say(rng.randrange(200)), rng.choice(shared)]) for _ in range(rng.randrange(6)))
        if text and rng.random() < 0.4:
            at = rng.randrange(len(text))
            text = text[:at] + "X" + text[at + 1:]
        rows.append((i, text))
    rows += [(100, None), (101, ""), (102, "ab" * 400), (103, "z" * 401), (104, "z" * 399), (None, rows[3][1])]
    return rows + rows[5:8] + [(200 + i, shared[6][:-1] + str(i)) for i in range(5)]


@pytest.mark.parametrize("seed,block", [(1, 4_000_000), (2, 3000), (3, 1)])
def test_equals_a_plain_search(documents, monkeypatch, seed, block):
    monkeypatch.setattr(R, "BLOCK_BYTES", block)
    rows = made_up(seed)
    found = R.remove_repeated_text(documents(rows).repartition(3)).collect()
    assert sorted(map(tuple, found), key=repr) == by_hand(rows, 400)


def text_by_hand(rows, length):
    texts = [(i, t or "") for i, t in rows]
    seen = Counter(b[p:p + length] for _, t in texts for b in [t.encode()] for p in range(len(b) - length + 1))
    out = []
    for i, t in texts:
        b, kept, at = t.encode(), [], 0
        gone = {q for p in range(len(b) - length + 1) if seen[b[p:p + length]] > 1 for q in range(p, p + length)}
        for c in t:
            size = len(c.encode())
            kept.append("" if gone & set(range(at, at + size)) else c)
            at += size
        out.append((i, "".join(kept)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("block", [4_000_000, 3000])
def test_text_shows_what_stays(documents, monkeypatch, block):
    monkeypatch.setattr(R, "BLOCK_BYTES", block)
    # "é" and "ũ" end with the same byte, so the repeated string begins within them.
    passage = " ".join(f"palabra{i}" for i in range(60))
    rows = [(1, f"uno é{passage} fin"), (2, f"dos ũ{passage}"), (3, "nada se repite aquí"), (4, None), (5, passage[:399])]
    rows += [(10 + i, t) for i, t in made_up(4)[:40]]
    found = R.remove_repeated_text(documents(rows).repartition(3), with_text=True)
    assert sorted(map(tuple, found.select("doc_id", "text").collect()), key=repr) == text_by_hand(rows, 400)
    assert sorted(map(tuple, found.drop("text").collect()), key=repr) == by_hand(rows, 400)
    assert {r.doc_id: r.text for r in found.collect() if r.doc_id in (2, 3)} == {2: "dos ", 3: "nada se repite aquí"}


def test_empty_table(documents):
    assert R.remove_repeated_text(documents([])).count() == 0


def test_cover_meets_every_shift():
    cover = set(R.COVER.tolist())
    assert {(a - b) % R.PERIOD for a in cover for b in cover} == set(range(R.PERIOD))
