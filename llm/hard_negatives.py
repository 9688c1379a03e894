"""Mines hard negatives: rows of other labels that score nearly as high as an anchor's positives.

Scores are exact integer inner products.  Several candidates share a multiplication:
their components, shifted to be positive, lie side by side in the fields of one wide
integer.  The products of an anchor's components with such integers add up field by
field without a carry, so that each field holds one candidate's whole score.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from llm.frames import column, stored

#: Doubles hold every integer of this many bits, and multiply fastest.
DOUBLE_BITS = 53
#: Fields of an integer of any size, for scores that doubles can't hold.
LARGE_FIELDS = 8
#: A score beyond this counts as this.
LARGEST_SCORE = 2**62

CANDIDATE_ROWS = 16_384
ANCHOR_ROWS = 8_192
#: Anchors multiplied at once: with a block of candidates they make some 30 MB of scores.
ANCHORS_AT_ONCE = 256


def inner_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two int64 matrices."""
    (m, size), n = anchors.shape, len(candidates)
    if not (m and n and size):
        return np.zeros((m, n), np.int64)
    low_a, high_a = int(anchors.min()), int(anchors.max())
    low_c, high_c = int(candidates.min()), int(candidates.max())
    width = max(1, (size * (high_a - low_a) * (high_c - low_c)).bit_length())
    in_doubles = width <= DOUBLE_BITS and size * max(-low_a, high_a) * max(-low_c, high_c) < 2**60
    fields, kind = (DOUBLE_BITS // width, np.int64) if in_doubles else (LARGE_FIELDS, object)
    a, c = anchors.astype(kind), candidates.astype(kind)

    shifted = np.zeros((math.ceil(n / fields) * fields, size), kind)
    shifted[:n] = c - low_c
    packed = sum(shifted[field::fields] << width * field for field in range(fields))
    if in_doubles:
        sums = ((a - low_a).astype(np.float64) @ packed.T.astype(np.float64)).astype(np.int64)
    else:
        sums = (a - low_a) @ packed.T
    unpacked = np.stack([sums >> width * field & (1 << width) - 1 for field in range(fields)], axis=2)
    # What the shifts have added to each product is taken out again.
    added = low_c * a.sum(axis=1)[:, None] + low_a * c.sum(axis=1)[None, :] - size * low_a * low_c
    return np.clip(unpacked.reshape(m, -1)[:, :n] + added, -LARGEST_SCORE, LARGEST_SCORE).astype(np.int64)


def first_of(scores: np.ndarray, eligible: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest eligible scores, highest first; of equal scores the earlier place."""
    places = np.flatnonzero(eligible)
    if len(places) > k:
        had = scores[places]
        places = places[had >= np.partition(had, len(had) - k)[len(had) - k]]
    return places[np.lexsort((places, -scores[places]))[:k]]


def usable(vectors: DataFrame, scale: int, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """Rows (id, label, vector) that take part, with each component as floor(scale * x).

    One row stays of those with equal ids: that of the least label, then vector.
    """
    whole = F.transform("x", lambda x: F.floor(x * scale)).alias("vector")
    return (
        vectors.select(
            column(id_col).cast("bigint").alias("id"),
            column(label_col).cast("bigint").alias("label"),
            column(vector_col).cast("array<double>").alias("x"),
        )
        .where("id is not null and label is not null and x is not null")
        .where(F.forall("x", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)))
        .groupBy("id")
        .agg(F.min(F.struct("label", whole)).alias("row"))
        .select("id", "row.label", "row.vector")
    )


def _matrix(table: pa.Table) -> np.ndarray:
    values = table["vector"].combine_chunks().flatten()
    return values.to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)


Choose = Callable[[dict, np.ndarray, np.ndarray, np.ndarray], Iterator[tuple]]


def score_blocks(anchors: DataFrame, rows: DataFrame, choose: Choose, fields: str) -> DataFrame:
    """Score all rows against all anchors, block by block, and return what choose picks (columns: fields).

    choose gets an anchor as a dict, and the ids, labels and scores of a block's
    rows in the order of their ids.  Only vectors of equal size are compared.
    """
    parts = max(1, math.ceil(anchors.count() / ANCHOR_ROWS))
    blocks = max(1, math.ceil(rows.count() / CANDIDATE_ROWS))
    key = ["size", "part", "block"]

    def placed(df: DataFrame, mine: str, count: int, other: str, others: int) -> DataFrame:
        """Each row in one block of its own side, for every block of the other."""
        return df.withColumns(
            {
                "size": F.size("vector"),
                mine: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int"),
                other: F.explode(F.sequence(F.lit(0), F.lit(others - 1))),
            }
        )

    names = [f.split()[0] for f in fields.split(", ")]

    def score(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = []
        if asked.num_rows and held.num_rows:
            held = held.sort_by("id")
            ids, labels = held["id"].to_numpy(), held["label"].to_numpy()
            questions, matrix, candidates = asked.drop_columns(["vector"]).to_pylist(), _matrix(asked), _matrix(held)
            for first in range(0, len(questions), ANCHORS_AT_ONCE):
                some = slice(first, first + ANCHORS_AT_ONCE)
                for anchor, scores in zip(questions[some], inner_products(matrix[some], candidates), strict=True):
                    found += choose(anchor, ids, labels, scores)
        columns = zip(*found, strict=True) if found else [[]] * len(names)
        return pa.table({name: pa.array(values, pa.int64()) for name, values in zip(names, columns, strict=True)})

    asked = placed(anchors, "part", parts, "block", blocks).groupBy(*key)
    return asked.cogroup(placed(rows, "block", blocks, "part", parts).groupBy(*key)).applyInArrow(score, fields)


def best_of_each(found: DataFrame, key: list[str], score: str, other: str, k: int) -> DataFrame:
    """The k rows of highest score for each key, with their rank; of equal scores the smaller other id first."""
    order = Window.partitionBy(*key).orderBy(F.desc(score), other)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    percent: int = 80,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Hard negatives for each anchor and each of its positives.

    Anchors are the rows that satisfy is_anchor, a condition on the column id.
    Positives are an anchor's highest-scoring other rows of its label.  Negatives
    are the highest-scoring rows of other labels that reach percent of the
    positive's score but don't exceed it.  Equal scores rank by smaller id.

    Returns anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score.  Rows without id, label or vector, or with a component that is
    null or not finite, take no part; of rows with equal ids one does.  Components
    and scores too large for a long count as the largest that fits.  An anchor
    without positives or negatives gives no rows, as does an empty table.  Other
    columns are ignored.
    """
    rows = stored(usable(vectors, scale, id_col, vector_col, label_col), "hard-negatives")
    anchors = rows.where(is_anchor)

    def nearest_positives(anchor: dict, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> Iterator[tuple]:
        alike = (labels == anchor["label"]) & (ids != anchor["id"])
        for place in first_of(scores, alike, positives):
            yield anchor["id"], ids[place], scores[place]

    found = score_blocks(anchors, rows, nearest_positives, "id bigint, positive_id bigint, score bigint")
    best = best_of_each(found, ["id"], "score", "positive_id", positives)
    kept = best.groupBy("id").agg(F.collect_list(F.struct("positive_id", "score")).alias("positives"))
    asked = stored(anchors.join(kept, "id"), "hard-negatives")

    def near_misses(anchor: dict, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> Iterator[tuple]:
        differs = labels != anchor["label"]
        for positive in anchor["positives"]:
            least = -(-percent * positive["score"] // 100)
            near = differs & (scores >= least) & (scores <= positive["score"])
            for place in first_of(scores, near, negatives):
                yield anchor["id"], positive["positive_id"], ids[place], positive["score"], scores[place]

    pair = "anchor_id bigint, positive_id bigint, negative_id bigint, positive_score bigint, negative_score bigint"
    misses = score_blocks(asked, rows, near_misses, pair)
    return best_of_each(misses, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
