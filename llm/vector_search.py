"""Nearest neighbours by cosine with a vantage-point tree in every shard.

On unit vectors the straight-line distance orders like the cosine and obeys the
triangle inequality, so a subtree can be skipped when none of its distances to
the vantage point could belong to a near enough vector.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from llm.frames import column, saved

SHARD_ROWS = 16_384
QUERY_ROWS = 16_384
LEAF_ROWS = 256
_HIT = "query_id bigint, vec_id bigint, score double"


@dataclass
class Node:
    """Either a leaf with row numbers, or two halves split by their distance to a vantage row.

    nearest and farthest bound the distances within each half.
    """

    rows: np.ndarray | None = None
    vantage: int = -1
    halves: tuple = ()
    nearest: tuple = ()
    farthest: tuple = ()


@dataclass
class Tree:
    """One vector for each distinct direction of a shard, the vectors that have it, and the tree over them.

    Vectors that differ in length only are equally near to any query.  Sharing a
    place, they are all found or none.  They are kept as (vectors, ids of each).
    """

    vectors: np.ndarray
    members: list[list[tuple[np.ndarray, np.ndarray]]]
    root: Node


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # no overflow in the squares
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * (a @ b.T)))


def build_tree(ids: np.ndarray, vectors: np.ndarray) -> Tree:
    """Index every vector; those of one direction share one place in the tree."""
    distinct, which = np.unique(vectors, axis=0, return_inverse=True)
    order = np.lexsort((ids, which.ravel()))
    groups = np.split(ids[order], np.cumsum(np.bincount(which.ravel()))[:-1])
    # Equal directions may differ in their last digits.
    _, first, place = np.unique(np.round(_unit(distinct), 12) + 0.0, axis=0, return_index=True, return_inverse=True)
    members = [[] for _ in first]
    for vector, its_ids, at in zip(distinct, groups, place.ravel(), strict=True):
        members[at].append((vector, its_ids))
    unit = _unit(distinct[first])

    def split(rows: np.ndarray) -> Node:
        if len(rows) <= LEAF_ROWS:
            return Node(rows=rows)
        # Of a few candidates, the one whose distances spread most tells the rows apart best.
        tried = rows[:: max(1, len(rows) // 8)]
        from_each = _distances(unit[tried], unit[rows])
        best = int(from_each.std(axis=1).argmax())
        order = np.argsort(from_each[best], kind="stable")
        d, rows = from_each[best][order], rows[order]
        half = len(rows) // 2
        return Node(
            vantage=int(tried[best]),
            halves=(split(rows[:half]), split(rows[half:])),
            nearest=(d[0], d[half]),
            farthest=(d[half - 1], d[-1]),
        )

    return Tree(distinct[first], members, split(np.arange(len(first))))


def search_tree(tree: Tree, queries: np.ndarray, k: int, pruning: float) -> np.ndarray:
    """The k nearest distinct vectors found for each query, as row numbers (-1: none).

    A half is skipped when its least possible distance, times pruning, exceeds
    the k-th best so far.  With pruning 1 nothing nearer is ever skipped.
    """
    unit, asked = _unit(tree.vectors), _unit(queries)
    best = np.full((len(queries), k), np.inf)
    found = np.full((len(queries), k), -1, dtype=np.int64)

    def visit(node: Node, who: np.ndarray) -> None:
        if not len(who):
            return
        if node.rows is not None:
            d = np.concatenate((best[who], _distances(asked[who], unit[node.rows])), axis=1)
            rows = np.concatenate((found[who], np.broadcast_to(node.rows, (len(who), len(node.rows)))), axis=1)
            top = np.argpartition(d, min(k, d.shape[1] - 1), axis=1)[:, :k]
            best[who], found[who] = np.take_along_axis(d, top, 1), np.take_along_axis(rows, top, 1)
            return
        d = _distances(asked[who], unit[node.vantage : node.vantage + 1])[:, 0]
        least = [np.maximum(0, np.maximum(node.nearest[i] - d, d - node.farthest[i])) for i in (0, 1)]
        inner_first = d < (node.farthest[0] + node.nearest[1]) / 2
        for first in (True, False):  # each query enters its own side first, then the other if need be
            for i in (0, 1):
                mine = inner_first == ((i == 0) == first)
                visit(node.halves[i], who[mine & (least[i] * pruning <= best[who].max(axis=1) + 1e-9)])

    visit(tree.root, np.arange(len(queries)))
    return found


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row cosine in double precision, the same for equal pairs wherever they are computed."""
    return (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))


def _answers(tree: Tree, query_ids: np.ndarray, queries: np.ndarray, k: int, pruning: float) -> pa.RecordBatch:
    """Up to k ids for each query from one shard, nearest first."""
    found = search_tree(tree, queries, k + 1, pruning)  # one more, as the query itself may be here
    out = []
    for query, vector, rows in zip(query_ids, queries, found, strict=True):
        found_here = [member for row in rows[rows >= 0] for member in tree.members[row]]
        held = np.array([x for x, _ in found_here]).reshape(-1, len(vector))
        scores = cosines(np.broadcast_to(vector, held.shape), held)
        near = [(-s, i) for s, (_, ids) in zip(scores, found_here, strict=True) for i in ids[: k + 1] if i != query]
        out += [(query, i, -s) for s, i in sorted(near)[:k]]
    types = (pa.int64(), pa.int64(), pa.float64())
    columns = zip(*out, strict=True) if out else ([], [], [])
    return pa.RecordBatch.from_arrays(
        [pa.array(x, t) for x, t in zip(columns, types, strict=True)], ["query_id", "vec_id", "score"]
    )


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64)


def usable(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Rows (vec_id, vector) that have a direction: not null, not zero, every component finite.

    Where lengths differ, only vectors of the most common length can be compared.
    """
    value = column(vector_col).cast("array<double>")
    rows = vectors.select(column(id_col).cast("bigint").alias("vec_id"), value.alias("vector")).where(
        F.col("vec_id").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
        & F.exists("vector", lambda x: x != 0)
    )
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (common["n"] if common else 0))


def build_index(rows: DataFrame) -> DataFrame:
    """One pickled tree for each shard of about SHARD_ROWS rows, kept in the checkpoint folder."""
    shards = max(1, math.ceil(rows.count() / SHARD_ROWS))

    def build(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        tree = build_tree(group["vec_id"].to_numpy(), _matrix(group["vector"].chunk(0)))
        return pa.table({"tree": pa.array([pickle.dumps(tree)], pa.binary())})

    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards))
    return rows.groupBy(shard.alias("shard")).applyInArrow(build, "tree binary").transform(saved)


def nearest(index: DataFrame, queries: DataFrame, k: int = 5, pruning: float = 1.0) -> DataFrame:
    """The k nearest indexed vectors of each query: query_id, rank, vec_id, score.

    Queries (vec_id, vector) go to the shards in blocks of QUERY_ROWS.  A
    query's own id is no answer; equal scores rank by smaller id; a query gets
    fewer rows only if there are fewer other vectors.
    """

    def search(ids: np.ndarray, vectors: np.ndarray) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for tree in batch.column("tree"):
                    yield _answers(pickle.loads(tree.as_py()), ids, vectors, k, pruning)

        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        found = index.mapInArrow(run, _HIT).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        return found.select("query_id", "rank", "vec_id", "score")

    answers, ids, vectors = None, [], []
    for row in queries.toLocalIterator():
        ids.append(row["vec_id"])
        vectors.append(row["vector"])
        if len(ids) == QUERY_ROWS:
            block = search(np.array(ids), np.array(vectors)).transform(saved)
            answers = block if answers is None else answers.union(block)
            ids, vectors = [], []
    if ids or answers is None:
        size = len(vectors[0]) if vectors else 1
        block = search(np.array(ids, dtype=np.int64), np.array(vectors, dtype=np.float64).reshape(-1, size))
        answers = block if answers is None else answers.union(block)
    return answers


def neighbours_of_every_fiftieth(spark: SparkSession, base_dir: str, pruning: float = 1.3) -> DataFrame:
    """The five nearest neighbours of each vector whose id is divisible by 50, among all vectors."""
    rows = usable(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
    return nearest(build_index(rows), rows.where("vec_id % 50 = 0"), 5, pruning)
