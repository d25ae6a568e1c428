"""Secrets in text: known patterns, and formats learnt from what those find.

Patterns find credentials that are announced or have a fixed prefix. Their
values are labelled examples of what credentials look like: from them a
probabilistic automaton is inferred per kind, by merging the states of a prefix
tree wherever their futures are statistically alike. Any other run of credential
characters, from the length of the shortest example up, is then scored by how
likely each format, or ordinary text, would write it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantel.llm.common import batch_of, packs, prepare_workers, rows_of, stored

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
# Other runs that may be credentials, from the length of the shortest announced value up.
LEAST_VALUE = 6
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{6,}")
JOINERS = "+/_.=-"
# Runs of this length are scored by every format, also by those of longer examples.
LONG_RUN = 16
DIGIT = re.compile(r"[0-9]")
KINDS = ("assign", "access", "hex", "format")
# Examples per kind that an automaton is inferred from, those of lowest hash.
EXAMPLES = 400
# Ordinary runs: long ones with a digit, and all others, which are mostly words.
OTHER, WORD = "other", "word"
# Bits by which a format must explain a run better than ordinary text does.
MARGIN_BITS = 12.0
# Verdicts that a task remembers, and the longest value that has one.
REMEMBERED, REMEMBERED_LENGTH = 1 << 16, 64
UNSEEN = 1e-3
# With fewer ordinary runs than this, all their characters count as equally likely.
LEAST_ORDINARY = 50

EXAMPLE = pa.schema([("kind", pa.string()), ("value", pa.string())])


def pattern_spans(text: str) -> list[tuple[int, int, int, int]]:
    """(start, kind, end, start of the value) of every pattern match, in order."""
    found = [(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text)]
    return sorted(found)


def candidate_spans(text: str, taken: list[tuple[int, int, int, int]], least: int = LEAST_VALUE) -> Iterator[tuple[int, int]]:
    """Runs of at least ``least`` credential characters outside the pattern
    matches. What a match leaves of a run on either side counts as a run,
    without the character that joins the two."""
    at = 0
    for start, end in [*((s, e) for s, _, e, _ in taken), (len(text), len(text))]:
        for m in CANDIDATE.finditer(text, at, max(at, start)):
            first, last = m.span()
            first += 0 < at == first and text[first] in JOINERS
            last -= last == start < len(text) and text[last - 1] in JOINERS
            if last - first >= least:
                yield first, last
        at = max(at, end)


def ordinary_kind(value: str) -> str:
    """Which ordinary runs a run is compared with."""
    return OTHER if len(value) >= LONG_RUN and DIGIT.search(value) else WORD


def _symbol(c: str) -> tuple[str, float]:
    """The class of a character and the bits to pick it within its class."""
    if "0" <= c <= "9":
        return "0", math.log2(10)
    if "a" <= c <= "f":
        return "a", math.log2(6)
    if "g" <= c <= "z":
        return "g", math.log2(20)
    return ("A", math.log2(26)) if "A" <= c <= "Z" else (c, 0.0)


class FormatAutomaton:
    """A probabilistic automaton inferred from examples by state merging."""

    def __init__(self, examples: list[str], confidence: float = 0.05):
        self.arrivals, self.ends, self.steps, self.counts = [0], [0], [{}], [{}]
        for value in examples:
            state = 0
            self.arrivals[0] += 1
            for c in value:
                symbol = _symbol(c)[0]
                if symbol not in self.steps[state]:
                    self.steps[state][symbol] = len(self.steps)
                    for table, new in ((self.arrivals, 0), (self.ends, 0), (self.steps, {}), (self.counts, {})):
                        table.append(new)
                self.counts[state][symbol] = self.counts[state].get(symbol, 0) + 1
                state = self.steps[state][symbol]
                self.arrivals[state] += 1
            self.ends[state] += 1
        self.bound = math.sqrt(0.5 * math.log(2 / confidence))
        self._merge_states()
        self.least_bits = min((-self.bits(v) / max(len(v), 1) for v in examples), default=0.0)

    def _merge_states(self) -> None:
        kept, fringe = [0], list(self.steps[0].values())
        sources = {to: (0, symbol) for symbol, to in self.steps[0].items()}
        while fringe:
            state = max(fringe, key=lambda s: self.arrivals[s])
            fringe.remove(state)
            twin = next((k for k in kept if self._alike(k, state)), None)
            if twin is None:
                kept.append(state)
            else:
                source, symbol = sources[state]
                self.steps[source][symbol] = twin
                self._fold(twin, state)
            known = set(kept)
            sources = {to: (k, symbol) for k in kept for symbol, to in self.steps[k].items() if to not in known}
            fringe = list(sources)

    def _alike(self, a: int, b: int) -> bool:
        """Do all shares of endings and next symbols agree within chance?"""
        waiting = [(a, b)]
        while waiting:
            a, b = waiting.pop()
            n, m = self.arrivals[a], self.arrivals[b]
            within = self.bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if within >= 1:
                continue
            if abs(self.ends[a] / n - self.ends[b] / m) > within:
                return False
            for symbol in self.counts[a].keys() | self.counts[b].keys():
                if abs(self.counts[a].get(symbol, 0) / n - self.counts[b].get(symbol, 0) / m) > within:
                    return False
                if symbol in self.steps[a] and symbol in self.steps[b]:
                    waiting.append((self.steps[a][symbol], self.steps[b][symbol]))
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Add the subtree's counts to the automaton from ``into`` on."""
        waiting = [(into, tree)]
        while waiting:
            into, tree = waiting.pop()
            self.arrivals[into] += self.arrivals[tree]
            self.ends[into] += self.ends[tree]
            for symbol, to in self.steps[tree].items():
                self.counts[into][symbol] = self.counts[into].get(symbol, 0) + self.counts[tree][symbol]
                if symbol in self.steps[into]:
                    waiting.append((self.steps[into][symbol], to))
                else:
                    self.steps[into][symbol] = to

    def bits(self, value: str) -> float:
        """Bits the automaton needs to write the value."""
        state, total = 0, 0.0
        for c in value:
            symbol, within = _symbol(c)
            n = self.arrivals[state] if state is not None else 0
            share = self.counts[state].get(symbol, 0) / n if n else 0.0
            total += within - math.log2(max(share, UNSEEN))
            state = self.steps[state].get(symbol) if share else 0
        n = self.arrivals[state]
        return total - math.log2(max(self.ends[state] / n if n else 0.0, UNSEEN))


class Formats:
    """Automata by kind and those of ordinary runs."""

    def __init__(self, examples: dict[str, list[str]]):
        self.kinds = {k: FormatAutomaton(v) for k, v in examples.items() if v and k not in (OTHER, WORD)}
        self.shortest = {k: min(LONG_RUN, *map(len, examples[k])) for k in self.kinds}
        self.least = min(self.shortest.values(), default=LONG_RUN)
        self.ordinary = {k: FormatAutomaton(examples[k]) for k in (OTHER, WORD) if len(examples.get(k, ())) >= LEAST_ORDINARY}
        self.judged: dict[str, bool] = {}

    def is_secret(self, value: str) -> bool:
        """Is some format as likely to write the value as its own examples, and
        clearly likelier than ordinary text? Verdicts on short values are
        remembered, as most of them return."""
        if len(value) > REMEMBERED_LENGTH:
            return self._is_secret(value)
        if value not in self.judged:
            if len(self.judged) >= REMEMBERED:
                self.judged.clear()
            self.judged[value] = self._is_secret(value)
        return self.judged[value]

    def _is_secret(self, value: str) -> bool:
        ordinary = self.ordinary.get(ordinary_kind(value))
        plain = ordinary.bits(value) if ordinary else 6.0 * len(value)
        return any(len(value) >= self.shortest[k] and (bits := f.bits(value)) + MARGIN_BITS <= plain
                   and -bits / len(value) >= f.least_bits for k, f in self.kinds.items())


def learn_formats(documents: DataFrame, examples: int = EXAMPLES) -> Formats:
    """Formats from the pattern matches of all documents (column text), at most
    ``examples`` distinct values per kind."""
    prepare_workers(documents.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in packs(rows_of(batches), lambda r: len(r[0] or ""), 4_000_000):
            found = {}
            for (text,) in rows:
                spans = pattern_spans(text or "")
                found |= dict.fromkeys((KINDS[kind], text[value:end]) for _, kind, end, value in spans)
                runs = {text[s:e] for s, e in candidate_spans(text or "", spans)}
                found |= dict.fromkeys((ordinary_kind(run), run) for run in runs)
            yield batch_of(EXAMPLE, list(found))

    values = stored(documents.select("text").mapInArrow(run, "kind string, value string").distinct(), "credentials")
    chosen = {kind: [r[0] for r in values.where(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value")
                     .limit(examples).select("value").collect()] for kind in (*KINDS[:3], OTHER)}
    # Words only as long as those that will be scored.
    least = Formats(chosen).least
    chosen[WORD] = [r[0] for r in values.where((F.col("kind") == WORD) & (F.length("value") >= least))
                    .orderBy(F.xxhash64("value"), "value").limit(examples).select("value").collect()]
    return Formats(chosen)


def secret_spans(text: str, formats: Formats) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every secret, by start and then kind."""
    known = pattern_spans(text)
    learnt = [(s, 3, e) for s, e in candidate_spans(text, known, formats.least) if formats.is_secret(text[s:e])]
    return sorted([(s, kind, e) for s, kind, e, _ in known] + learnt)


def find_secrets(text: Column, formats: Formats) -> Column:
    """All secrets of a text: array of (kind, start, end), by start and then in
    the order assign, access, hex, format; code points, end exclusive. Null and
    empty texts have none."""

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in secret_spans(t or "", formats)]
                          for t in texts], dtype=object)

    return spans(text)


def redact(text: Column, formats: Formats, mark: str = "[SECRET]") -> Column:
    """The text with every secret replaced by a mark; null stays null."""

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([t if t is None else _without(t, secret_spans(t, formats), mark) for t in texts], dtype=object)

    return clean(text)


def _without(text: str, spans: list[tuple[int, int, int]], mark: str) -> str:
    parts, at = [], 0
    for start, _, end in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])
