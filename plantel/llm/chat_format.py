"""Chats rendered for training, with a loss mask aligned to tokens.

Each conversation becomes one string in which control marks set off the turns,
and is encoded once with character offsets. The mask says which tokens a model
learns to write: those of the assistant's texts. Control strings that users
typed are escaped, so a text can never open or close a turn, and the escape can
be undone.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantel.llm.common import batch_of, prepare_workers, rows_of

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
TURN = re.compile(r"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>", re.S)
# A conversation longer than this is rendered in several pieces, cut between
# turns, so that a task never holds a whole unbounded conversation.
PIECE_CHARS = 4_000_000

FORMATTED = pa.schema([
    ("conv_id", pa.int64()), ("piece", pa.int64()), ("text", pa.string()), ("n_tokens", pa.int64()),
    ("loss_tokens", pa.list_(pa.int64())), ("loss_spans", pa.list_(pa.int64()))])
FORMATTED_DDL = ("conv_id bigint, piece bigint, text string, n_tokens bigint, "
                 "loss_tokens array<bigint>, loss_spans array<bigint>")
DIGESTS = pa.schema([
    ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
    ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("n_tokens", pa.int64())])
DIGESTS_DDL = ("conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
               "loss_sha256 string, formatted_chars bigint, n_tokens bigint")


def escape(text: str) -> str:
    """Put one more backslash between each ``<`` and ``|``; no mark remains."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


@lru_cache(maxsize=2)
def encoder(vocabulary_path: str):
    """The tokenizer with the three marks as tokens of their own. No token then
    spans a mark and a text, and offsets cover white space too."""
    from tokenizers import Tokenizer, processors

    library = Tokenizer.from_file(vocabulary_path)
    library.add_special_tokens([START, SEPARATOR, END])
    library.post_processor = processors.ByteLevel(trim_offsets=False)
    return library


def render(turns: list[tuple[str, str]]) -> tuple[str, np.ndarray]:
    """The text of a list of (role, text) and the [start, end) of each turn's text."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{SEPARATOR}", escape(text)
        spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at = spans[-1][1] + len(END)
    return "".join(parts), np.array(spans, dtype=np.int64).reshape(-1, 2)


def masked_tokens(token_starts: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """For sorted, disjoint spans the [first, last + 1) of the tokens that start in each."""
    return np.searchsorted(token_starts, spans, side="left")


def formatted_piece(conv_id, piece: int, turns: list[tuple[str, str]], vocabulary_path: str) -> tuple:
    text, spans = render(turns)
    encoding = encoder(vocabulary_path).encode(text, add_special_tokens=False)
    offsets = np.array(encoding.offsets, dtype=np.int64).reshape(-1, 2)
    learnt = spans[[role == "assistant" for role, _ in turns]]
    learnt = learnt[learnt[:, 1] > learnt[:, 0]]
    tokens = masked_tokens(offsets[:, 0], learnt)
    chars = np.stack([offsets[tokens[:, 0], 0], offsets[tokens[:, 1] - 1, 1]], axis=1)
    return conv_id, piece, text, len(offsets), tokens.ravel().tolist(), chars.ravel().tolist()


def format_conversations(conversations: DataFrame, vocabulary_path: str, piece_chars: int = PIECE_CHARS) -> DataFrame:
    """Rendered conversations with their loss masks.

    ``conversations`` has conv_id, turn, role and text; other columns are
    ignored. Turns are ordered by number, equal numbers by role and text; null
    roles and texts count as empty, and rows without a conv_id form one
    conversation. Returns conv_id, piece (0 but for conversations beyond
    ``piece_chars``), text, n_tokens, loss_tokens (flat [first, end) token
    ranges under the mask) and loss_spans (the same as characters of the text).
    Rows of a conversation lie together, in order, within one partition.
    """
    prepare_workers(conversations.sparkSession)
    rows = (conversations.select(F.col("conv_id").cast("bigint"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                                 F.coalesce("text", F.lit("")).alias("text"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, piece, turns, held, out, size = None, 0, [], 0, [], 0
        for conv_id, role, text in rows_of(batches):
            if turns and (conv_id != current or held > piece_chars):
                out.append(formatted_piece(current, piece, turns, vocabulary_path))
                piece, turns, size, held = piece + 1 if conv_id == current else 0, [], size + held, 0
                if size > piece_chars:
                    yield batch_of(FORMATTED, out)
                    out, size = [], 0
            current = conv_id
            turns.append((role, text))
            held += len(role) + len(text)
        if turns:
            out.append(formatted_piece(current, piece, turns, vocabulary_path))
        yield batch_of(FORMATTED, out)

    return rows.mapInArrow(run, FORMATTED_DDL)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """One row per conversation, read back from the rendered text and its mask.

    turns_sha256 digests every role and text, each followed by a line feed;
    loss_sha256 digests the unescaped text under the mask; loss_chars and
    formatted_chars count code points."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, current, turns, loss, sums = [], None, hashlib.sha256(), hashlib.sha256(), [0] * 4
        row = lambda: (current, sums[0], turns.hexdigest(), sums[1], loss.hexdigest(), sums[2], sums[3])
        for conv_id, piece, text, n_tokens, _, spans in rows_of(batches):
            if piece == 0:
                if sums[2]:
                    out.append(row())
                current, turns, loss, sums = conv_id, hashlib.sha256(), hashlib.sha256(), [0] * 4
            for turn in TURN.finditer(text):
                turns.update(f"{unescape(turn[1])}\n{unescape(turn[2])}\n".encode())
                sums[0] += 1
            for start, end in zip(spans[::2], spans[1::2]):
                learnt = unescape(text[start:end])
                loss.update(learnt.encode())
                sums[1] += len(learnt)
            sums[2] += len(text)
            sums[3] += n_tokens
            if len(out) >= 2000:
                yield batch_of(DIGESTS, out)
                out = []
        if sums[2]:
            out.append(row())
        yield batch_of(DIGESTS, out)

    return formatted.mapInArrow(run, DIGESTS_DDL)
