"""Byte-pair encoding by guess and check, and its inverse.

For each new word the longest tokens are taken from left to right.  That guess
is right exactly when every two neighbours would also come out of the merge
rules side by side, which is tested for all pairs of a batch at once.  Only
words that fail are merged rule by rule.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.frames import annotate

WORD_END = "</w>"
MOST_KEPT = 1 << 18
TEXTS_AT_ONCE = 200
_NEVER = np.iinfo(np.int64).max
_BLANKS = re.compile(r"[ \t\n\r\f\v]+")
#: How the tokenizer cuts normalised text into words.
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
#: Bytes without a printable Latin-1 character are written as the characters from U+0100 on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_LETTERS = {b: 0x100 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class _Ragged:
    """Numbered lists of integers, stored end to end."""

    def __init__(self) -> None:
        self._values = np.zeros(0, dtype=np.int32)
        self._starts = np.zeros(1, dtype=np.int64)

    def __len__(self) -> int:
        return len(self._starts) - 1

    def add(self, values: np.ndarray, sizes: np.ndarray) -> None:
        self._starts = np.append(self._starts, self._starts[-1] + np.cumsum(sizes))
        self._values = np.append(self._values, values.astype(np.int32))

    def take(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lists of these numbers end to end, and the size of each."""
        sizes = self._starts[rows + 1] - self._starts[rows]
        ends = np.cumsum(sizes)
        at = np.repeat(self._starts[rows] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
        return self._values[at], sizes


def _specification(path: str) -> dict:
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    if spec["model"]["end_of_word_suffix"] != WORD_END:
        raise ValueError(f"{path} has no word-end tokens")
    return spec


def _numbered_tokens(spec: dict) -> np.ndarray:
    """Each token at the place of its id."""
    ids = [*spec["model"]["vocab"].items(), *((t["content"], t["id"]) for t in spec["added_tokens"])]
    tokens = np.full(max(i for _, i in ids) + 1, "", dtype=object)
    for token, i in ids:
        tokens[i] = token
    return tokens


class WordPairEncoder:
    """Token ids of texts under a tokenizer file with word-end tokens and ranked merges."""

    def __init__(self, path: str) -> None:
        spec = _specification(path)
        self.ids: dict[str, int] = spec["model"]["vocab"]
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special_split = regex.compile("(" + "|".join(map(regex.escape, self._special)) + ")")
        self.tokens = _numbered_tokens(spec)
        self._longest_matches = ahocorasick.Automaton()
        for token, i in self.ids.items():
            self._longest_matches.add_word(token.removesuffix(WORD_END) + "\n" * token.endswith(WORD_END), i)
        self._longest_matches.make_automaton()

        n = self._n = len(self.tokens)
        self._made_at = np.full(n, -1, dtype=np.int64)  # rank of the merge that makes a token
        self._left, self._right = np.arange(n), np.arange(n)
        ranked = []
        for rank, (a, b) in enumerate(spec["model"]["merges"]):
            left, right, made = self.ids[a], self.ids[b], self.ids[a + b]
            ranked.append((left * n + right, rank, made))
            self._made_at[made], self._left[made], self._right[made] = rank, left, right
        pairs, ranks, self._made = np.array(ranked, dtype=np.int64).T
        order = np.argsort(pairs)
        self._pairs, self._pair_ranks = pairs[order], ranks[order]

        self._forget()

    def _forget(self) -> None:
        """Start over with nothing known but the special tokens, which no other word can equal."""
        self._words, self._word_ids = {token: i for i, token in enumerate(self._special)}, _Ragged()
        self._word_ids.add(np.array(list(self._special.values())), np.ones(len(self._special), dtype=np.int64))
        self._chunks: dict[str, int] = {}
        self._chunk_ids = _Ragged()

    def _merge_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left * self._n + right
        at = np.minimum(np.searchsorted(self._pairs, wanted), len(self._pairs) - 1)
        return np.where(self._pairs[at] == wanted, self._pair_ranks[at], _NEVER)

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging ever leaves each left token standing beside its right token.

        Merges are undone from the latest back.  A pair fails if, at some
        moment, the pieces at the seam had a merge ranked before the one that
        was made instead.
        """
        ok = np.ones(len(left), dtype=bool)
        open_ = np.arange(len(left))
        before = np.full(len(left), _NEVER)
        while len(open_):
            fails = self._merge_rank(left, right) < before
            ok[open_[fails]] = False
            made_left, made_right = self._made_at[left], self._made_at[right]
            undo_left = made_left > made_right
            # Of equal merges the leftmost is made first: the seam yields to a left one and precedes a right one.
            before = np.where(undo_left, made_left, made_right + 1)
            left, right = np.where(undo_left, self._right[left], left), np.where(undo_left, right, self._left[right])
            going = ~fails & (np.maximum(made_left, made_right) >= 0)
            open_, before, left, right = open_[going], before[going], left[going], right[going]
        return ok

    def _merge(self, parts: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exact merging of many words side by side: in each, the lowest-ranked pair first, from the left.

        parts are single symbols, word says whose.  Returns both when no merge is left.
        """
        done = []
        while len(parts):
            rank = np.append(self._merge_rank(parts[:-1], parts[1:]), _NEVER)
            rank[np.flatnonzero(word[1:] != word[:-1])] = _NEVER
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(starts, len(word)))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            still = lowest < _NEVER
            done.append((parts[~still], word[~still]))
            parts, word, chosen, rank = parts[still], word[still], (rank == lowest)[still], rank[still]
            # In a run like aaa the pairs overlap: take every other one.
            at = np.flatnonzero(chosen)
            run = np.maximum.accumulate(np.where(np.append(True, np.diff(at) != 1)[: len(at)], at, 0))
            at = at[(at - run) % 2 == 0]
            parts[at] = self._made[rank[at]]
            left = np.ones(len(parts), dtype=bool)
            left[at + 1] = False
            parts, word = parts[left], word[left]
        parts, word = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(word, kind="stable")
        return parts[order], word[order]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids, end to end, of words in the tokenizer's byte alphabet, and how many each has."""
        if not words:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        text = "\n".join(words) + "\n"
        ends, flat = (np.array(x, dtype=np.int64) for x in zip(*self._longest_matches.iter_long(text), strict=True))
        word_ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
        owner = np.searchsorted(word_ends, ends)
        same = np.flatnonzero(owner[1:] == owner[:-1])
        right = np.zeros(len(words), dtype=bool)
        right[owner[ends == word_ends[owner]]] = True  # the others found no token that ends the word
        right[owner[same[~self.compatible(flat[same], flat[same + 1])]]] = False
        wrong = np.flatnonzero(~right)
        if len(wrong):
            symbols = [self.ids[c] for i in wrong for c in words[i]]
            sizes = np.array([len(words[i]) for i in wrong])
            symbols = np.array(symbols, dtype=np.int64)
            symbols[np.cumsum(sizes) - 1] = [self.ids[words[i][-1] + WORD_END] for i in wrong]
            merged, whose = self._merge(symbols, np.repeat(wrong, sizes))
            kept = right[owner]
            flat, owner = np.concatenate((flat[kept], merged)), np.concatenate((owner[kept], whose))
            order = np.argsort(owner, kind="stable")
            flat, owner = flat[order], owner[order]
        return flat, np.bincount(owner, minlength=len(words))

    def _split_chunk(self, chunk: str) -> list[str]:
        """The words of a chunk of text, in the tokenizer's byte alphabet."""
        if chunk.isascii() and chunk.isprintable():
            chunk = chunk.lower()
            return [chunk] if chunk.isalpha() else _WORDS.findall(chunk)
        # One character at a time, a capital sigma becomes the same letter everywhere.
        chunk = unicodedata.normalize("NFC", chunk).replace("\u03a3", "\u03c3").lower()
        return [w.encode().decode("latin-1").translate(_BYTE_LETTERS) for w in _WORDS.findall(chunk)]

    def _learn(self, chunks: list[str]) -> None:
        """Work out the token ids of new chunks of text without blanks."""
        parts = [
            [w for p in self._special_split.split(c) for w in ([p] if p in self._special else self._split_chunk(p))]
            if "<|" in c
            else self._split_chunk(c)
            for c in chunks
        ]
        known = self._words
        words = list({w for part in parts for w in part if w not in known})
        known.update(zip(words, range(len(known), len(known) + len(words)), strict=True))
        self._word_ids.add(*self.encode_words(words))
        ids, sizes = self._word_ids.take(np.array([known[w] for part in parts for w in part], dtype=np.int64))
        ends = np.append(0, np.cumsum(sizes))[np.cumsum([len(part) for part in parts], dtype=np.int64)]
        self._chunks.update(zip(chunks, range(len(self._chunks), len(self._chunks) + len(chunks)), strict=True))
        self._chunk_ids.add(ids, np.diff(ends, prepend=0))

    def encode(self, texts: list[str]) -> pa.Array:
        """Token ids of whole texts as an Arrow list column."""
        found, ends = [], [np.zeros(1, dtype=np.int64)]
        for first in range(0, len(texts), TEXTS_AT_ONCE):
            if len(self._chunks) > MOST_KEPT:
                self._forget()
            split = [_chunks(text) for text in texts[first : first + TEXTS_AT_ONCE]]
            if new := {c for chunks in split for c in chunks if c not in self._chunks}:
                self._learn(list(new))
            rows = np.fromiter(map(self._chunks.__getitem__, chain.from_iterable(split)), dtype=np.int64)
            ids, sizes = self._chunk_ids.take(rows)
            found.append(ids)
            ends.append(ends[-1][-1] + np.append(0, np.cumsum(sizes))[np.cumsum([len(x) for x in split])])
        return pa.ListArray.from_arrays(
            pa.array(np.concatenate(ends), pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *found]))
        )


def _chunks(text: str) -> list[str]:
    """The text between blanks; the four separators U+001C to U+001F are no blanks to the tokenizer."""
    return _BLANKS.split(text) if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordPairEncoder:
    return WordPairEncoder(path)


@lru_cache(maxsize=1)
def _tokens(path: str) -> np.ndarray:
    """All that decoding needs; it often has a process of its own, which an encoder would only fill."""
    return _numbered_tokens(_specification(path))


def tokenizer_path(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in folder, by default the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode(docs: DataFrame, path: str, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add token_ids, the encoding of each whole text, to every row.

    The tokenizer file must lie under the same path on every machine.  Special
    tokens spelled out in a text become those tokens; none are added.  Null and
    empty texts have no tokens.
    """

    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        return [_encoder(path).encode([t.as_py() or "" for t in batch.column(text_col)])]

    return annotate(docs, "token_ids array<int>", run, keep)


def decode(encoded: DataFrame, path: str, ids_col: str = "token_ids") -> DataFrame:
    """Add decoded, the tokens of each row joined by blanks; null for null ids."""

    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        ids, tokens = batch.column(ids_col), _tokens(path)
        texts = [None if x.values is None else " ".join(tokens[x.values.to_numpy(zero_copy_only=False)]) for x in ids]
        return [pa.array(texts, pa.string())]

    return annotate(encoded, "decoded string", run)


def round_trip_digests(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document's encoding and of the text decoded from it."""
    path = tokenizer_path(tokenizer_dir)
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return decode(encode(docs, path, keep=["doc_id"]), path).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
