import os
import random
from urllib.parse import urlparse

from plantel.llm import shingle_join
from plantel.llm.common import folders_of_stored
from plantel.llm.shingle_join import shingle_components
from plantel.session import shared_dir


def shingles_of(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components_by_comparing_all(rows, percent=80):
    sets = [shingles_of(text) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in group}
    return sorted((doc_id, len(s), least[g]) for (doc_id, _), s, g in zip(rows, sets, group))


def found(documents, rows):
    return sorted(tuple(r) for r in shingle_components(documents(rows)).collect())


def test_equal_to_comparing_all_documents(documents):
    """Copies with more and more edits, around the limit, beside a passage that many share."""
    draw = random.Random(2)
    word = lambda: f"w{draw.randrange(3000)}"
    passage, rows = [word() for _ in range(60)], []
    for _ in range(12):
        words = [word() for _ in range(draw.choice([4, 5, 9, 60, 200]))]
        for _ in range(draw.choice([1, 2, 12])):
            rows.append((len(rows) * 7 % 1009, " ".join(words)))
            words = list(words)
            for _ in range(draw.choice([0, 1, len(words) // 50, len(words) // 45])):
                words[draw.randrange(len(words))] = word()
    rows += [(2000 + i, " ".join(passage + [word() for _ in range(draw.choice([5, 15, 100]))])) for i in range(25)]
    want = components_by_comparing_all(rows)
    assert found(documents, rows) == want
    assert 12 < len({r[2] for r in want}) < len(rows) - 10


def test_exactly_at_the_limit(documents):
    # 8 of 10 shingles are shared by 1 and 2, and 7 of 9 by 3 and 4.
    rows = [(1, "a b c d e f g h i j k l x"), (2, "y a b c d e f g h i j k l"),
            (3, "m n o p q r s t u v w x"), (4, "z m n o p q r s t u v w")]
    assert found(documents, rows) == [(1, 9, 1), (2, 9, 1), (3, 8, 3), (4, 8, 4)]


def test_odd_rows(documents):
    rows = [(5, None), (4, ""), (3, " \n"), (9, "One  TWO"), (8, "one\ttwo"), (8, "one two"), (7, "two one"),
            (8, "something else in six words here"), (6, "É b"), (2, "é b")]
    assert found(documents, rows) == [
        (2, 1, 2), (3, 0, 3), (4, 0, 4), (5, 0, 5), (6, 1, 6), (7, 1, 7), (8, 1, 8), (8, 1, 8), (8, 2, 8), (9, 1, 8)]


def test_null_ids_and_a_long_text(documents):
    long = " ".join(str(i) for i in range(300_000))
    rows = [(None, "a b c"), (1, long), (2, long + " end"), (None, "d e f"), (3, "a b c")]
    got = {tuple(r) for r in shingle_components(documents(rows)).collect()}
    assert got == {(None, 1, 3), (3, 1, 3), (None, 1, None), (1, 299_996, 1), (2, 299_997, 1)}


def test_no_documents(documents):
    assert found(documents, []) == []


def versions(draw, n_words, edits):
    """Made-up versions of one text, each with as many edits of its own."""
    text = [f"w{i}" for i in range(n_words)]
    for count in edits:
        words = list(text)
        for place in sorted(draw.sample(range(5, n_words - 5), count), reverse=True):
            words[place:place + 1] = draw.choice([[], ["x%d" % draw.getrandbits(40)], [words[place], "y%d" % draw.getrandbits(40)]])
        yield " ".join(words)


def test_versions_around_the_limit_in_crowds(documents, monkeypatch):
    monkeypatch.setattr(shingle_join, "CROWD", 3)
    draw = random.Random(5)
    rows = list(enumerate([*versions(draw, 150, [i % 7 for i in range(60)]), *versions(draw, 40, [i % 3 for i in range(12)])]))
    want = components_by_comparing_all(rows)
    assert found(documents, rows) == want
    assert 8 < len({r[2] for r in want}) < 60


def test_versions_that_differ_too_much_do_not_meet(documents, monkeypatch):
    compared, possible = [], shingle_join._possible
    monkeypatch.setattr(shingle_join, "_possible", lambda met, percent: compared.append(met.count()) or possible(met, percent))
    text = [f"w{i}" for i in range(150)]
    rows = [(i, " ".join(f"own{i}" if place % 30 == 10 else w for place, w in enumerate(text))) for i in range(60)]
    assert len({r[2] for r in found(documents, rows)}) == 60
    assert compared[-1] < 60


def test_texts_that_are_not_compared_are_left_out(spark):
    texts = spark.range(20_000).selectExpr("id", "'x' as text").union(spark.sql("select cast(null as bigint), 'x'"))
    wanted = spark.createDataFrame([(i,) for i in [*range(0, 20_000, 100), None]], "doc_id bigint")
    left = [r["id"] for r in shingle_join._marked(texts, "id", wanted).collect()]
    assert {*range(0, 20_000, 100), None} <= {*left}
    assert len(left) < 250


def test_texts_are_deleted_once_compared(documents, spark):
    folder = urlparse(shared_dir(spark)).path
    before = {*os.listdir(folder)}
    with folders_of_stored() as kept:
        result = shingle_components(documents([(1, "a b c d e f g"), (2, "A b c d e f g"), (3, "a b c d e f g h"), (4, "x")]))
    new = {*os.listdir(folder)} - before
    assert new == {os.path.basename(f) for f in kept}
    assert not any(f.startswith(("compared-texts", "shingle-pieces", "shingle-pairs")) for f in new)
    assert result.count() == 4
