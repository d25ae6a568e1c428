import hashlib
import random
import re

from plantel.llm import credential_formats as S

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def made_up_secrets(rng, n):
    """Credentials invented for this test; none is real."""
    for _ in range(n):
        yield "AKIA" + "".join(rng.choice(LETTERS) for _ in range(16))
        yield hashlib.sha1(str(rng.random()).encode()).hexdigest()


def plain_spans(text):
    """The three patterns as plainly stated, filtered after matching."""
    kinds = [re.compile(r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
             re.compile(r"AKIA[A-Z0-9]+"), re.compile(r"[0-9a-f]+")]
    found = []
    for kind, (pattern, least) in enumerate(zip(kinds, (6, 20, 24))):
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if len(m[1] if kind == 0 else m[0]) >= least]
    return sorted(found)


TEXTS = [None, "", "token=token = abcdefgh", "ſecret: abcdef1 api_Key='Zz9+/=' APIKEY:abc", "password=short password = \"longer-one\"",
         "AKIA" + "A" * 15, "AKIA" + "A" * 16 + "b", "é token:" + "0123456789abcdef" * 3, "deadbeef" * 3, "DEADBEEF" * 3, "passwd\n= abcdefgh", "secret=\x20\x20abc.def"]


def test_patterns_match_as_stated():
    for text in filter(None, TEXTS):
        assert [(s, k, e) for s, k, e, _ in S.pattern_spans(text)] == plain_spans(text)


def test_learnt_formats_tell_unseen_credentials_from_text():
    rng = random.Random(8)
    known = list(made_up_secrets(rng, 200))
    ordinary = lambda n: ["".join(rng.choice("0123456789") for _ in range(16)) if i % 2 else
                          f"file{rng.randrange(99)}.{''.join(rng.choice('aeinrst') for _ in range(12))}.txt" for i in range(n)]
    formats = S.Formats({"access": known[::2], "hex": known[1::2], S.OTHER: ordinary(300)})
    held_out = list(made_up_secrets(rng, 100))
    assert sum(map(formats.is_secret, held_out)) >= 0.95 * len(held_out)
    assert sum(map(formats.is_secret, ordinary(400))) <= 4


def test_column_keeps_patterns_and_adds_formats(documents):
    rng = random.Random(1)
    rows = [(i, f"the password={v[:18]} and more") for i, v in enumerate(made_up_secrets(rng, 100)) if i % 2]
    # The same format without a name before it.
    bare = hashlib.sha1(b"bare").hexdigest()[:18]
    rows += [(500 + i, t) for i, t in enumerate(TEXTS)] + [(600, f"see {bare} there")]
    docs = documents(rows)
    formats = S.learn_formats(docs)
    found = {r.doc_id: r.found for r in docs.select("doc_id", S.find_secrets("text", formats).alias("found")).collect()}
    for doc_id, text in rows:
        assert [(s.start, S.KINDS.index(s.kind), s.end) for s in found[doc_id] if s.kind != "format"] == plain_spans(text or "")
    assert [tuple(s) for s in found[600]] == [("format", 4, 22)]
    clean = {r.doc_id: r.text for r in docs.select("doc_id", S.redact("text", formats).alias("text")).collect()}
    assert clean[600] == "see [SECRET] there" and clean[500] is None


def test_short_values_and_rests_of_runs_are_scored():
    # Passwords, keys and words made up for this test.
    rng = random.Random(5)
    some = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    mixed = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
    words = [some("aeioulnrst", rng.randrange(8, 14)) for _ in range(400)]
    short = S.Formats({"assign": [some(mixed + "0123456789", 10) for _ in range(300)], S.WORD: words[:300]})
    secrets = [some(mixed, 10) for _ in range(50)]
    found = lambda text, formats: [text[s:e] for s, kind, e in S.secret_spans(text, formats) if kind == 3]
    assert len(found(" ".join(secrets), short)) >= 45
    assert found(" ".join(words[300:]), short) == []

    files = [f"{a}/{b}-{rng.randrange(99)}.txt" for a, b in zip(words, words[1:])]
    long = S.Formats({"assign": [some(mixed + "0123456789", 40) for _ in range(300)], S.WORD: words[:300], S.OTHER: files})
    access, key = "AKIA" + some(LETTERS, 16), some(mixed + "0123456789", 40)
    assert found(f"use {access}/{key} here", long) == [key]
    assert found(f"use {key}/{access} here", long) == [key]


def test_nothing_to_learn_from(documents):
    formats = S.learn_formats(documents([]))
    assert not formats.is_secret("0123456789abcdef0")
