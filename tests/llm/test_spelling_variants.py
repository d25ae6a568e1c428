import random

import pytest

from plantel.llm.spelling_variants import near_words, spelling_variants


def one_edit_apart(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[at + 1:] == b[at + 1:] or a[at + 1:] == b[at:] or a[at:] == b[at + 1:]


def variants_by_comparing_all(counts, ratio=5):
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    best = {w: min(v, key=lambda x: (-counts[x], x)) for w, v in near.items() if v}
    form = {w: b for w, b in best.items() if counts[b] >= ratio * counts[w]}

    def root(word):
        while word in form:
            word = form[word]
        return word

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_equal_to_comparing_all_words(documents):
    draw = random.Random(1)
    stems = ["".join(draw.choice("abcé") for _ in range(draw.randrange(6, 10))) for _ in range(40)]
    counts = {}
    for stem in stems:
        for n in (600, 100, 15, 5):
            counts.setdefault(stem, n)
            at = draw.randrange(len(stem) + 1)
            stem = draw.choice([stem[:at] + draw.choice("abÿ") + stem[at:], stem[:at] + "b" + stem[at + 1:],
                                stem[:at] + stem[at + 1:]])
    counts = {w: n for w, n in counts.items() if len(w) >= 6}
    rows = [(i, " ".join([w] * n)) for i, (w, n) in enumerate(counts.items())]
    got = {tuple(r) for r in spelling_variants(documents(rows)).collect()}
    assert got == variants_by_comparing_all(counts)
    assert any(len({form, root}) == 2 for _, form, root, *_ in got if form)


def test_odd_texts(documents):
    rows = [(1, None), (2, ""), (2, "Letter,LETTER_letter9letter letter"), (None, "letteR " * 20), (3, "lettér " * 5),
            (4, "Élan-ÉLANS " * 5), (5, "short " * 50), (6, "lonely " * 4), (7, "lettre " * 5)]
    got = {tuple(r) for r in spelling_variants(documents(rows)).collect()}
    # Only A-Z are lower-cased, and words of five letters or four occurrences are left out.
    assert got == {("letter", None, "letter", 25, 1, None), ("lettér", "letter", "letter", 5, 1, 25),
                   ("lettre", None, "lettre", 5, 0, None)}


def test_a_long_text(documents):
    got = spelling_variants(documents([(1, "repeat " * 400_000 + "repeet " * 5)]))
    assert {tuple(r) for r in got.collect()} == {("repeat", None, "repeat", 400_000, 1, None),
                                                 ("repeet", "repeat", "repeat", 5, 1, 400_000)}


def test_no_documents_and_short_words(documents):
    assert spelling_variants(documents([])).count() == 0
    with pytest.raises(ValueError):
        spelling_variants(documents([]), min_letters=5)


def test_signatures_are_not_broadcast(spark):
    words = spark.createDataFrame([("letter", 25), ("lettér", 5)], "word string, n bigint")
    near = near_words(words)
    assert "Broadcast" not in near._jdf.queryExecution().executedPlan().toString()
    assert {r.word for r in near.collect()} == {"letter", "lettér"}
