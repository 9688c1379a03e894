"""Learns toxicity categories from labels with a chain of linear models.

Each category's model sees which telling words a document holds and how
probable the earlier categories of the chain are.  In training those
probabilities come from models that didn't see the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.frames import annotate, column, column_of, saved
from llm.words import ALPHANUMERIC, hash_words, mix, pieces, string_buffers

#: Labelled documents to learn from at most; the same ones are drawn each time.
TRAINING_DOCUMENTS = 10_000
TELLING_WORDS = 600
FOLDS = 4
#: A word counts as a whole and by its first bytes, which inflected forms share.
STEM_BYTES = (None, 4, 5, 6, 7)
#: Text that a task takes apart at once; its words and stems need some hundred times the room.
_SLICE_BYTES = 1 << 19


def _vocabulary(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and stems, and the text that each belongs to."""
    found, owners = [], []
    for salt, size in enumerate(STEM_BYTES):
        words, firsts = hash_words(data, offsets, ALPHANUMERIC, size)
        found.append(mix(words + np.uint64(salt)).view(np.int64))
        owners.append(np.repeat(np.arange(len(offsets) - 1), np.diff(firsts)))
    return np.concatenate(found), np.concatenate(owners)


def _presence(column_: pa.Array, telling: np.ndarray) -> np.ndarray:
    """Which telling words (sorted hashes) each text holds, as a matrix of 0 and 1."""
    data, offsets = string_buffers(column_)
    out = np.zeros((len(column_), len(telling)), dtype=np.float32)
    maybe = np.zeros(1 << 16, dtype=bool)
    maybe[telling & 0xFFFF] = True
    for a, b in pieces(offsets, _SLICE_BYTES) if len(telling) else ():
        words, owners = _vocabulary(data, offsets[a : b + 1])
        near = maybe[words & 0xFFFF]
        words, owners = words[near], owners[near]
        at = np.minimum(np.searchsorted(telling, words), len(telling) - 1)
        hit = telling[at] == words
        out[a + owners[hit], at[hit]] = 1
    return out


def _telling_words(sample: DataFrame, categories: list[str]) -> np.ndarray:
    """The words whose presence depends most on a category, as sorted hashes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = string_buffers(batch.column("text"))
            labels = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in categories])
            for a, b in pieces(offsets, _SLICE_BYTES):
                words, owners = _vocabulary(data, offsets[a : b + 1])
                distinct, which = np.unique(words, return_inverse=True)
                pairs = np.unique(which * (b - a) + owners)
                which, owners = pairs // (b - a), a + pairs % (b - a)
                sums = [np.bincount(which, labels[owners, i], len(distinct)) for i in range(len(categories))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x.astype(np.int64)) for x in (distinct, np.bincount(which, minlength=len(distinct)), *sums)],
                    ["word", "n", *categories],
                )

    fields = ", ".join(f"`{c}` bigint" for c in ["word", "n", *categories])
    counts = sample.mapInArrow(count, fields).groupBy("word").agg(*[F.sum(c).alias(c) for c in ["n", *categories]])
    totals = sample.agg(F.count("*"), *[F.sum(c) for c in categories]).first()
    chosen: set[int] = set()
    for category, positive in zip(categories, totals[1:], strict=True):
        if not positive or positive == totals[0]:
            continue
        share = F.col("n") / totals[0]
        surprise = (F.col(category) - share * positive) / F.sqrt(share * positive + 1)
        best = counts.where("n >= 4").orderBy(F.abs(surprise).desc(), "word").limit(TELLING_WORDS)
        chosen |= {r["word"] for r in best.select("word").collect()}
    return np.array(sorted(chosen), dtype=np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_linear(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 300) -> np.ndarray:
    """Logistic regression by accelerated gradient descent; the last weight is the intercept.

    Without examples of both kinds the answer is always the one kind there is.
    """
    if not len(y) or y.min() == y.max():
        return np.append(np.zeros(x.shape[1]), 30.0 if len(y) and y[0] else -30.0)
    x = np.column_stack((x, np.ones(len(x)))).astype(np.float32)
    ridge = np.append(np.full(x.shape[1] - 1, penalty), 0)
    v = np.ones(x.shape[1], dtype=np.float32)
    for _ in range(10):
        v = x.T @ (x @ v)
        v /= np.linalg.norm(v)
    rate = 1 / (np.linalg.norm(x @ v) ** 2 / len(y) / 4 * 1.1 + penalty)
    w = ahead = np.zeros(x.shape[1])
    for step in range(steps):
        slope = x.T @ (_sigmoid(x @ ahead.astype(np.float32)) - y).astype(np.float32) / len(y) + ridge * ahead
        moved = ahead - rate * slope
        ahead = moved + step / (step + 3) * (moved - w)
        w = moved
    return w


def _predict(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return _sigmoid(x @ weights[:-1] + weights[-1])


@dataclass
class ToxicityChain:
    """A fitted chain: one linear model and one threshold for each category, in order."""

    categories: list[str]
    telling: np.ndarray
    weights: list[np.ndarray]
    thresholds: list[float]

    def probabilities(self, texts: pa.Array) -> list[np.ndarray]:
        """Each category's probability for each text."""
        x, out = _presence(texts, self.telling), []
        for weights in self.weights:
            out.append(_predict(x, weights))
            x = np.column_stack((x, out[-1]))
        return out


def _best_threshold(p: np.ndarray, y: np.ndarray) -> float:
    """The middle of the cut with the largest F1."""
    order = np.argsort(-p, kind="stable")
    hits = np.cumsum(y[order])
    last = np.append(p[order][1:] != p[order][:-1], True) if len(p) else np.zeros(0, bool)
    if not len(p) or not hits[-1]:
        return 0.5
    f1 = np.where(last, 2 * hits / (np.arange(len(p)) + 1 + hits[-1]), 0)
    at = int(f1.argmax())
    return float((p[order][at] + (p[order][at + 1] if at + 1 < len(p) else 0)) / 2)


def fit_chain(labelled: DataFrame, categories: list[str], text_col: str = "text", id_col: str = "doc_id") -> ToxicityChain:
    """Fit a chain on rows with a text and a 0/1 column for each category.

    Learns from at most TRAINING_DOCUMENTS documents, drawn by a hash of their ids.
    Rows with a null text or label are left out.
    """
    names = [f"label_{i}" for i in range(len(categories))]
    rows = labelled.select(
        F.xxhash64(column(id_col)).alias("draw"),
        column(text_col).alias("text"),
        *[column(c).cast("bigint").alias(n) for c, n in zip(categories, names, strict=True)],
    )
    # One condition for each column, not one for all: each holds below a join too, where it leaves the texts behind.
    for name in ["text", *names]:
        rows = rows.where(F.col(name).isNotNull())
    # The cut is found on the draws alone, so that only the texts of the sample travel.
    last = rows.select("draw").orderBy("draw").limit(TRAINING_DOCUMENTS).agg(F.max("draw")).first()[0]
    sample = rows.where(F.col("draw") <= F.lit(last).cast("bigint")).repartition(16, "draw").transform(saved)
    telling = _telling_words(sample, names)

    def held(batch: pa.RecordBatch) -> list[pa.Array]:
        x = _presence(batch.column("text"), telling)
        return [pa.array([np.flatnonzero(row).tolist() for row in x], pa.list_(pa.int32()))]

    table = annotate(sample, "held array<int>", held, ["draw", *names]).orderBy("draw").toPandas()
    x = np.zeros((len(table), len(telling)), dtype=np.float32)
    for row, at in enumerate(table["held"]):
        x[row, at] = 1
    fold = np.arange(len(table)) % FOLDS
    weights, thresholds = [], []
    for name in names:
        y = table[name].to_numpy(dtype=np.float64)
        unseen = np.zeros(len(y))
        for k in range(FOLDS):
            unseen[fold == k] = _predict(x[fold == k], fit_linear(x[fold != k], y[fold != k]))
        weights.append(fit_linear(x, y))
        thresholds.append(_best_threshold(unseen, y))
        x = np.column_stack((x, unseen)).astype(np.float32)
    return ToxicityChain(categories, telling, weights, thresholds)


def score(
    docs: DataFrame, chain: ToxicityChain, text_col: str = "text", keep: list[str] | None = None, within: str | None = None
) -> DataFrame:
    """Add p_<category> and is_<category> for every category of the chain.

    Texts are in text_col, or in that field of the struct column within.  Whole
    texts count.  Null and empty texts hold no telling word and get the
    models' base rates.
    """

    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        p = chain.probabilities(column_of(batch, text_col, within))
        return [pa.array(x, pa.float64()) for x in p] + [
            pa.array(x >= t) for x, t in zip(p, chain.thresholds, strict=True)
        ]

    fields = [f"`p_{c}` double" for c in chain.categories] + [f"`is_{c}` boolean" for c in chain.categories]
    return annotate(docs, ", ".join(fields), run, keep)


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> ToxicityChain:
    """A chain that first judges low quality, then toxicity, from the labelled documents."""
    marks = labels.select("doc_id", (F.col("quality") == 0).cast("int").alias("low_quality"), "toxic")
    return fit_chain(docs.select("doc_id", "text").join(marks, "doc_id"), ["low_quality", "toxic"])


def remove_toxic(docs: DataFrame, labels: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """The documents, with all their columns, without those judged toxic.

    The model learns from the labelled documents, by default those in docs.
    """
    chain = fit_on_labels(docs if labelled is None else labelled, labels)
    rows = docs.select(F.struct("*").alias("document"))
    return score(rows, chain, within="document").where(~F.col("is_toxic")).select("document.*")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability and verdict of each toxicity category for every document."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    return score(docs.select("doc_id", "text"), fit_on_labels(docs, labels), keep=["doc_id"])
