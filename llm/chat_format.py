"""Renders conversations as training text with a loss mask over the assistant's words."""

from __future__ import annotations

import hashlib
import json
import os
import re
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers, processors

from llm.frames import annotate, column

_TAIL = r"(/s>|/?INST\]|/?ROLE\b)"
_CONTROL = re.compile(r"([<\[])(\\*)" + _TAIL)
_ESCAPED = re.compile(r"([<\[])\\(\\*)" + _TAIL)
_TURN = re.compile(
    r"\[INST\] (?P<user>.*?) \[/INST\]|\[ROLE (?P<role>\"(?:[^\"\\]|\\.)*\"|null)\] (?P<other>.*?) \[/ROLE\]|(?P<assistant>.*?)</s>",
    re.DOTALL,
)


def escape(text: str) -> str:
    """Put a backslash inside everything that reads like a control string, escaped ones included."""
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    """Undo escape."""
    return _ESCAPED.sub(r"\1\2\3", text)


class Turn(NamedTuple):
    """A turn's role and text."""

    role: str | None
    text: str


def render(turns: list[Turn]) -> tuple[str, np.ndarray]:
    """The whole conversation as one text, and where each assistant text stands in it."""
    out, at, spans = [], 0, []
    for role, text in turns:
        if role == "user":
            before, after = "[INST] ", " [/INST]"
        elif role == "assistant":
            before, after = "", "</s>"
        else:
            before, after = f"[ROLE {escape(json.dumps(role))}] ", " [/ROLE]"
        body = escape(text)
        if role == "assistant":
            spans.append((at + len(before), at + len(before) + len(body)))
        out += [before, body, after]
        at += len(before) + len(body) + len(after)
    return "".join(out), np.array(spans, dtype=np.int64).reshape(-1, 2)


def parse(formatted: str) -> list[Turn]:
    """The turns that render made formatted from."""
    turns = []
    for m in _TURN.finditer(formatted):
        role = json.loads(unescape(m["role"])) if m.lastgroup == "other" else m.lastgroup
        turns.append(Turn(role, unescape(m[m.lastgroup])))
    return turns


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, trim_offsets=False)
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    return tokenizer


def align(offsets: np.ndarray, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens that overlap a span, and the characters of the spans that those tokens cover.

    offsets (start, end) of tokens and spans are both in order, so each span's
    first and last token are found by binary search.
    """
    mask = np.zeros(len(offsets), dtype=bool)
    first = np.searchsorted(offsets[:, 1], spans[:, 0], side="right")
    last = np.searchsorted(offsets[:, 0], spans[:, 1], side="left")
    covered = []
    for (start, end), a, b in zip(spans, first, last, strict=True):
        if start < end and a < b:
            mask[a:b] = True
            covered.append((max(start, offsets[a, 0]), min(end, offsets[b - 1, 1])))
    return mask, np.array(covered, dtype=np.int64).reshape(-1, 2)


def format_conversations(
    turns: DataFrame, tokenizer: str, conversation: str = "conv_id", order: str = "turn"
) -> DataFrame:
    """One row per conversation: formatted, token_ids, loss_mask and loss_spans.

    loss_mask says for each token whether it carries assistant text, loss_spans
    lists the characters of formatted under the mask as start, end, start, end.
    Turns of the same number follow each other by role and text; rows that
    repeat are turns of their own; a null text is an empty one, and rows
    without a conversation id form one conversation.  tokenizer is a file that
    lies under the same path on every machine.
    """
    turn = F.struct(column(order).alias("n"), F.col("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy(column(conversation)).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        rendered = [render([Turn(t["role"], t["text"]) for t in x]) for x in batch.column("turns").to_pylist()]
        ids, masks, spans = [], [], []
        for (text, assistant), found in zip(rendered, _encode([r[0] for r in rendered], tokenizer), strict=True):
            mask, covered = align(np.array(found.offsets, dtype=np.int64).reshape(-1, 2), assistant)
            ids.append(found.ids)
            masks.append(mask.tolist())
            spans.append(covered.ravel().tolist())
        return [
            pa.array([r[0] for r in rendered], pa.string()),
            pa.array(ids, pa.list_(pa.int32())),
            pa.array(masks, pa.list_(pa.bool_())),
            pa.array(spans, pa.list_(pa.int64())),
        ]

    fields = "formatted string, token_ids array<int>, loss_mask array<boolean>, loss_spans array<bigint>"
    return annotate(whole, fields, run, [conversation])


def _encode(texts: list[str], path: str) -> list:
    return [_tokenizer(path).encode(t, add_special_tokens=False) for t in texts]


def format_digests(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """What can be read back from each formatted conversation: its turns and the text under the loss mask."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def read_back(batch: pa.RecordBatch) -> list[pa.Array]:
        rows = []
        for text, spans in zip(*(batch.column(c).to_pylist() for c in ("formatted", "loss_spans")), strict=True):
            found = parse(text)
            learnt = "".join(unescape(text[a:b]) for a, b in zip(spans[::2], spans[1::2], strict=True))
            said = "".join(f"{t.role or ''}\n{t.text}\n" for t in found)
            rows.append((len(found), digest(said), len(learnt), digest(learnt), len(text)))
        types = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        return [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)]

    fields = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return annotate(format_conversations(turns, path), fields, read_back, ["conv_id"])
