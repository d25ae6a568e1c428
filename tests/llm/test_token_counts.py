import os
import random

import pytest
from tokenizers import Tokenizer

from plantel.llm.token_counts import TokenCounter, merged_length, token_count

ODD = ["", " ", "It's we'll 'S don't", "ÀÉ straße ΣΑΣ ς", "a<|endoftext|>b <|STARTOFTEXT|> <|startoftext|>", "日本語 テキスト", "x" * 3000,
       "\x1c\x1d a\x85b\xa0c d​e　f", "café e ́x", "1234.5€ ½ ²", "🙂👩‍👩‍👧 ok", "a\x00b\x7f", "İI ı ǅ", "=" * 700,
       " x y﻿z", "!?!?...--", "ﬁ Ⅷ ㎏"]


def texts():
    rng = random.Random(4)
    letters = "abcdefgh ijklé\n\tÑ'.,!<|>0123日́\xa0ß"
    return ODD + ["".join(rng.choice(letters) for _ in range(rng.randrange(400))) for _ in range(200)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_equal_the_library(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    library, counter = Tokenizer.from_file(path), TokenCounter(path)
    for text in texts():
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids), text
        assert counter.count(text) == counter.count(text)


def test_merges_by_rank_then_from_the_left():
    ranks = {("a", "a"): 0, ("b", "c"): 1, ("a", "b"): 2}
    assert merged_length(list("aaa"), ranks) == 2
    assert merged_length(list("abc"), ranks) == 2
    assert merged_length([], ranks) == 0


def test_column(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = documents([(1, None), (2, ""), (3, "hello hello")]).select("doc_id", token_count("text", path).alias("n"))
    assert [tuple(r) for r in found.orderBy("doc_id").collect()] == [(1, 0), (2, 0), (3, 2)]
