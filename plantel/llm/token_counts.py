"""Token counts of whole texts by byte-pair merging, without token ids.

A text's number of tokens decides whether it fits a context window and what it
costs. Only the number is needed here, so each word is merged with a heap of
adjacent pairs over a linked list of symbols: the pair of lowest rank is merged
first, and the count is the initial symbols minus the merges. Words repeat
across a corpus, so each Python worker remembers the counts it has found.
"""

from __future__ import annotations

import heapq
import json
import re
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode property White_Space.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
REMEMBERED = 400_000
REMEMBERED_LENGTH = 64


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many symbols remain when adjacent pairs are merged by rank, the
    leftmost first among equals, until no ranked pair is left."""
    n = left = len(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(ranks[pair], i) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
    heapq.heapify(heap)
    while heap:
        rank, i = heapq.heappop(heap)
        j = after[i]
        # A pair that an earlier merge has changed is stale.
        if symbols[i] is None or j >= n or ranks.get((symbols[i], symbols[j])) != rank:
            continue
        symbols[i] += symbols[j]
        symbols[j] = None
        left -= 1
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            if (new := ranks.get((symbols[i], symbols[k]))) is not None:
                heapq.heappush(heap, (new, i))
        if (h := before[i]) >= 0 and (new := ranks.get((symbols[h], symbols[i]))) is not None:
            heapq.heappush(heap, (new, h))
    return left


class TokenCounter:
    """Counts tokens as the ``tokenizers`` library does for a byte-pair
    vocabulary file; its own normalizer and word splitter are used, the merging
    is :func:`merged_length`. Special strings inside a text count as one token."""

    def __init__(self, vocabulary_path: str):
        from tokenizers import Tokenizer

        library = Tokenizer.from_file(vocabulary_path)
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        with open(vocabulary_path, encoding="utf-8") as f:
            spec = json.load(f)
        merges = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.ranks = {tuple(m): i for i, m in enumerate(merges)}
        self.known = spec["model"]["vocab"].keys()
        self.word_end = spec["model"].get("end_of_word_suffix") or ""
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        # Where the splitter drops white space, a text can be cut there first.
        drops_space = [w for w, _ in self._split("a b")] == [w for c in "ab" for w, _ in self._split(c)]
        self.chunks = re.compile(f"[^{WHITE_SPACE}]+").findall if drops_space else lambda text: [text]
        self.of_chunk: dict[str, int] = {}
        self.of_word: dict[str, int] = {}

    def _split(self, text: str):
        if self.normalizer is not None:
            text = self.normalizer.normalize_str(text)
        return self.splitter.pre_tokenize_str(text)

    def _count_word(self, word: str) -> int:
        symbols = [*word[:-1], word[-1] + self.word_end]
        return merged_length([s for s in symbols if s in self.known], self.ranks)

    def _count_chunk(self, chunk: str) -> int:
        marks = len(self.special.findall(chunk)) if self.special else 0
        total = marks
        for part in self.special.split(chunk) if marks else [chunk]:
            for word, _ in self._split(part) if part else ():
                count = self.of_word.get(word)
                if count is None:
                    count = self._count_word(word)
                    if len(word) <= REMEMBERED_LENGTH:
                        self.of_word[word] = count
                total += count
        return total

    def count(self, text: str | None) -> int:
        total, known = 0, self.of_chunk
        for chunk in self.chunks(text or ""):
            count = known.get(chunk)
            if count is None:
                count = self._count_chunk(chunk)
                if len(chunk) <= REMEMBERED_LENGTH:
                    known[chunk] = count
            total += count
        if len(known) > REMEMBERED or len(self.of_word) > REMEMBERED:
            known.clear()
            self.of_word.clear()
        return total


@lru_cache(maxsize=2)
def counter(vocabulary_path: str) -> TokenCounter:
    """One counter per Python worker and vocabulary, kept between tasks."""
    return TokenCounter(vocabulary_path)


def token_count(text: Column, vocabulary_path: str) -> Column:
    """Number of tokens of ``text`` (BIGINT); null and empty texts have 0.

    ``vocabulary_path`` must be readable on every executor."""
    @F.pandas_udf("bigint")
    def counts(texts: pd.Series) -> pd.Series:
        count = counter(vocabulary_path).count
        return pd.Series([count(t) for t in texts], dtype="int64")

    return counts(text)
