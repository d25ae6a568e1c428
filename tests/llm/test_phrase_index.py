import random
import re

from plantel.llm.phrase_index import build_index, find_passages, words_of

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def by_hand(text, items, window):
    """Compare every place of the text with every window."""
    words, hit, ids = plain_words(text), set(), set()
    for item_id, item in items:
        own = plain_words(item)
        for i in range(max(1, len(own) - window + 1) if own else 0):
            phrase = own[i:i + window]
            for at in range(len(words) - len(phrase) + 1):
                if words[at:at + len(phrase)] == phrase:
                    hit |= set(range(at, at + len(phrase)))
                    ids.add(str(item_id))
    return len(words), len(hit), sorted(ids)


def made_up():
    rng = random.Random(5)
    vocabulary = ["the", "of", "Ábaco", "river", "x1", "ŝtono", "and", "to"]
    say = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, say(rng.choice([3, 4, 6, 9]))) for i in range(12)] + [(3, "river x1"), (90, None), (91, " .,; ")]
    docs = [(i, say(rng.choice([0, 2, 40, 300])).replace(" ", rng.choice([" ", ", ", "\n"]))) for i in range(40)]
    return docs + [(100, None), (101, ""), (None, items[0][1].upper()), (5, docs[5][1])], items


def results(found):
    return sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found.collect()), key=repr)


def test_matches_equal_a_plain_search(spark, documents):
    docs, items = made_up()
    table = spark.createDataFrame(items, "item_id int, text string")
    want = sorted(((i, *by_hand(t, items, 5)) for i, t in docs), key=repr)
    index = build_index(documents(docs))
    assert results(find_passages(index, table, window=5)) == want
    # The same in blocks of a few items.
    assert results(find_passages(index, table, window=5, block_words=20)) == want


def test_proximity_allows_words_out_of_place(spark, documents):
    index = build_index(documents([(1, "red green big blue"), (2, "red far far far far green blue")]))
    item = spark.createDataFrame([("a", "red green blue")], "item_id string, text string")
    assert [r.n_hit > 0 for r in find_passages(index, item, slop=1).orderBy("doc_id").collect()] == [True, False]
    assert [r.n_hit > 0 for r in find_passages(index, item).orderBy("doc_id").collect()] == [False, False]


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id int, text string")
    assert find_passages(build_index(documents([])), none).count() == 0
    assert results(find_passages(build_index(documents([(1, "a b")])), none)) == [(1, 2, 0, [])]


def test_words_keep_letters_beyond_ascii():
    assert words_of("Ünder_Score A1-b".encode()) == ["Ünder".encode(), b"score", b"a1", b"b"]
