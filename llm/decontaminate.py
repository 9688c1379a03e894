"""Finds benchmark passages in documents with suffix arrays.

Each task sorts the word suffixes of its documents, a shard of a few megabytes
at a time, and looks every benchmark window up by binary search.  Documents are
never shuffled; the benchmark travels to them in blocks of bounded size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.frames import annotate, column, column_of, saved, sha256_of_list
from llm.words import ALPHANUMERIC, hash_by_pieces, hash_words, pieces, string_buffers

SHARD_BYTES = 4 << 20
BLOCK_WORDS = 1 << 20
_FOUND = "n_words bigint, match_spans array<bigint>, matched_items array<string>"


@dataclass
class Windows:
    """Distinct benchmark windows of one length; items[i] holds the item ids of window i."""

    words: np.ndarray
    items: list[list[str]]


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Positions of all suffixes, ordered by at least their first depth words."""

    def ranked(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(keys)
        ordered = keys[order]
        rank = np.empty(len(keys), dtype=np.int64)
        rank[order] = np.cumsum(np.concatenate(([False], ordered[1:] != ordered[:-1])))
        return order, rank

    order, rank = ranked(words)
    known = 1
    while known < depth and len(words) > known:
        keys = rank * (len(words) + 1)
        keys[:-known] += rank[known:] + 1
        order, rank = ranked(keys)
        known *= 2
    return order


def _first_not_before(text: np.ndarray, order: np.ndarray, wanted: np.ndarray, after: bool) -> np.ndarray:
    """For each wanted window, the first suffix that doesn't sort before it (or, with after, that sorts after it)."""
    low = np.zeros(len(wanted), dtype=np.int64)
    high = np.full(len(wanted), len(order), dtype=np.int64)
    reach = np.arange(wanted.shape[1])
    rows = np.arange(len(wanted))
    while (low < high).any():
        middle = (low + high) // 2
        found = text[order[np.minimum(middle, len(order) - 1)][:, None] + reach]
        differs = found != wanted
        at = differs.argmax(axis=1)
        before = np.where(differs[rows, at], found[rows, at] < wanted[rows, at], after)
        before &= low < high
        low = np.where(before, middle + 1, low)
        high = np.where(before, high, np.minimum(high, middle))
    return low


def occurrences(text: np.ndarray, order: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every place where a wanted window occurs: window numbers and text positions."""
    padded = np.concatenate((text, np.zeros(wanted.shape[1], dtype=text.dtype)))
    low = _first_not_before(padded, order, wanted, after=False)
    count = _first_not_before(padded, order, wanted, after=True) - low
    which = np.repeat(np.arange(len(wanted)), count)
    nth = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
    return which, order[low[which] + nth]


def _window_blocks(items: DataFrame, item_id: str, text_col: str, window: int) -> Iterator[list[Windows]]:
    """The benchmark's windows, in blocks of at most about BLOCK_WORDS windows."""
    found: dict[int, dict[bytes, set[str]]] = defaultdict(lambda: defaultdict(set))
    held = 0

    def block() -> list[Windows]:
        return [
            Windows(np.frombuffer(b"".join(by), dtype=np.uint64).reshape(-1, length), [sorted(x) for x in by.values()])
            for length, by in found.items()
        ]

    rows = items.select(column(item_id).cast("string"), column(text_col)).where(column(text_col).isNotNull())
    for name, text in rows.toLocalIterator():
        words, _ = hash_words(*string_buffers(pa.array([text], pa.string())), ALPHANUMERIC)
        length = min(window, len(words))
        for i in range(len(words) - length + 1 if length else 0):
            found[length][words[i : i + length].tobytes()].update([] if name is None else [name])
            held += 1
            if held >= BLOCK_WORDS:
                yield block()
                found.clear()
                held = 0
    yield block()  # also when the benchmark is empty


def _search(data: np.ndarray, offsets: np.ndarray, block: list[Windows], spans: list, items: list) -> np.ndarray:
    """Look block up in one shard; add to each text's spans and items, return its word counts."""
    words, firsts = hash_by_pieces(data, offsets, ALPHANUMERIC)
    counts = np.diff(firsts)
    docs = np.arange(len(counts))
    text = np.zeros(len(words) + len(counts), dtype=np.uint64)  # a zero ends each text
    text[np.arange(len(words)) + np.repeat(docs, counts)] = words
    begins = firsts[:-1] + docs
    if not len(words) or not block:
        return counts
    order = suffix_array(text, max(w.words.shape[1] for w in block))
    edges = np.zeros(len(text) + 1, dtype=np.int64)
    for windows in block:
        which, places = occurrences(text, order, windows.words)
        np.add.at(edges, places, 1)
        np.add.at(edges, places + windows.words.shape[1], -1)
        owners = np.searchsorted(begins, places, side="right") - 1
        for pair in np.unique(owners * len(windows.items) + which):
            items[pair // len(windows.items)].update(windows.items[pair % len(windows.items)])
    covered = np.concatenate(([0], np.cumsum(edges) > 0)).astype(np.int8)
    starts, stops = np.flatnonzero(np.diff(covered) == 1), np.flatnonzero(np.diff(covered) == -1)
    owners = np.searchsorted(begins, starts, side="right") - 1
    for doc, start, stop in zip(owners, starts - begins[owners], stops - begins[owners], strict=True):
        spans[doc].append((int(start), int(stop)))
    return counts


def _merged(spans: list[tuple[int, int]]) -> list[int]:
    """Flat start, end, start, end ... of the union of spans."""
    out: list[int] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1]:
            out[-1] = max(out[-1], stop)
        else:
            out += [start, stop]
    return out


def find_matches(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 13,
    keep: list[str] | None = None,
    within: str | None = None,
) -> DataFrame:
    """Mark where documents repeat benchmark items word for word.

    Texts are in text_col, or in that field of the struct column within.

    A window is `window` consecutive words of an item, or the whole item if it
    is shorter.  Adds to each document n_words; match_spans, the word ranges
    inside occurring windows as start, end, start, end ... (ends exclusive);
    and matched_items, the sorted ids of the items whose windows occur.

    Null and empty texts have no words and match nothing.  Repeated documents
    and repeated items each count by themselves; an item without an id marks
    words but isn't listed.  An empty benchmark marks nothing.
    """
    docs = docs.drop("match_spans", "matched_items")
    blocks = _window_blocks(items, item_id, item_text, window)
    following = next(blocks)
    while (block := following) is not None:
        following = next(blocks, None)

        def look_up(batch: pa.RecordBatch, block=block) -> list[pa.Array]:
            data, offsets = string_buffers(column_of(batch, text_col, within))
            n = batch.num_rows
            spans, found = [[] for _ in range(n)], [set() for _ in range(n)]
            if "match_spans" in batch.schema.names:
                spans = [list(zip(x[::2], x[1::2], strict=True)) for x in batch.column("match_spans").to_pylist()]
                found = [set(x) for x in batch.column("matched_items").to_pylist()]
            counts = [
                _search(data, offsets[a : b + 1], block, spans[a:b], found[a:b])
                for a, b in pieces(offsets, SHARD_BYTES)
            ]
            return [
                pa.array(np.concatenate(counts), pa.int64()),
                pa.array([_merged(x) for x in spans], pa.list_(pa.int64())),
                pa.array([sorted(x) for x in found], pa.list_(pa.string())),
            ]

        if following is None:
            return annotate(docs, _FOUND, look_up, keep)
        docs = annotate(docs, _FOUND, look_up).transform(saved)  # so that the driver lets go of the block
    raise AssertionError("there is always a last block")


def with_verdict(matches: DataFrame, share: int = 20) -> DataFrame:
    """Add n_hit, the words inside matches, and contaminated: at least one word in `share` was matched."""
    # Taking the sum so far from each value adds up end - start over the flat pairs.
    n_hit = F.aggregate("match_spans", F.lit(0).cast("bigint"), lambda total, x: x - total)
    return matches.withColumn("n_hit", n_hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * share >= F.col("n_words"))
    )


def remove_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents, with all their columns, without those that repeat benchmark items."""
    rows = docs.select(F.struct("*").alias("document"))
    return with_verdict(find_matches(rows, items, within="document")).where(~F.col("contaminated")).select("document.*")


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which items."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{base_dir}/benchmark.parquet")
    return with_verdict(find_matches(docs, items, keep=["doc_id"])).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("matched_items").cast("bigint").alias("n_items"),
        sha256_of_list(F.col("matched_items")).alias("items_sha256"),
        "contaminated",
    )
