"""Hard negatives against a plain search through all rows; the vectors are made up for the test."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from llm import hard_negatives as hn

ROWS = "vec_id bigint, embedding array<float>, label int, score string"  # the last name clashes with a result's


def by_plain_search(rows: list[tuple], k: int = 5) -> set[tuple]:
    able = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, _ in rows if v is not None and label is not None]
    able = [r for r in able if all(x is not None for x in r[1])]
    out = set()
    for i, v, label in able:
        if i % 10:
            continue
        scored = [(-sum(a * b for a, b in zip(v, w, strict=True)), j, other == label) for j, w, other in able if len(w) == len(v)]
        positives = sorted((s, j) for s, j, alike in scored if alike and j != i)[:k]
        for p, j in positives:
            near = sorted((s, m) for s, m, alike in scored if not alike and 80 * -p <= 100 * -s <= 100 * -p)[:k]
            out |= {(i, j, rank, m, -p, -s) for rank, (s, m) in enumerate(near, 1)}
    return out


@pytest.mark.parametrize("distinct", [1, 12, 300])
def test_equals_a_plain_search(spark, monkeypatch, distinct):
    monkeypatch.setattr(hn, "CANDIDATE_ROWS", 70)
    monkeypatch.setattr(hn, "ANCHOR_ROWS", 9)
    r = random.Random(distinct)
    vectors = [[float(np.float32(r.gauss(0.3, 0.4))) for _ in range(5)] for _ in range(distinct)]
    rows = [(i, r.choice(vectors), r.randrange(3), "own") for i in range(-20, 280)]
    rows += [(1000, None, 1, ""), (1010, vectors[0], None, ""), (1020, vectors[0][:3], 1, ""), (1021, vectors[0][:3], 1, "")]
    rows += [(1022, vectors[0][:3], 2, None), (1030, [], 1, ""), (1031, [], 1, "")]
    expected = by_plain_search(rows)
    odd = [(1040, [math.nan] + vectors[0][1:], 1, ""), (1050, [math.inf] + vectors[0][1:], 1, ""), (1060, [None] + vectors[0][1:], 1, "")]
    table = spark.createDataFrame(rows + odd + rows[:5], ROWS)
    found = hn.hard_negatives(table, F.col("id") % 10 == 0).collect()
    assert {tuple(row) for row in found} == expected
    assert len(found) == len(expected) > 0


@pytest.mark.parametrize("largest", [1, 300, 2**26, 2**29, 2**40])
def test_products_are_exact(largest):
    r = np.random.default_rng(largest)
    a, c = r.integers(-largest, largest, (7, 64), endpoint=True), r.integers(-largest // 3, largest, (101, 64), endpoint=True)
    exact = a.astype(object) @ c.astype(object).T
    assert (hn.inner_products(a, c) == np.clip(exact, -hn.LARGEST_SCORE, hn.LARGEST_SCORE)).all()


def test_an_empty_table_gives_no_rows(spark):
    assert hn.hard_negatives(spark.createDataFrame([], ROWS), F.col("id") % 10 == 0).collect() == []
