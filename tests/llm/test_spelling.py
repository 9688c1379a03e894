"""Spelling variants against all pairs of words; the texts are made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from llm import spelling


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def by_all_pairs(counts: dict[str, int], times: int) -> dict[str, tuple]:
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= times * counts[word] else None

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {w: (n, len(near[w]), form[w], counts.get(form[w]), root(w)) for w, n in counts.items()}


def found(spark, texts: list, **settings) -> dict[str, tuple]:
    docs = spark.createDataFrame([(t, "own") for t in texts], "text string, word string")
    rows = spelling.spelling_variants(docs, **settings).collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in rows}


@pytest.mark.parametrize("letters", ["ab", "abcdé"])
def test_equals_all_pairs(spark, letters):
    r = random.Random(letters)
    words = ["".join(r.choices(letters, k=r.randint(1, 7))) for _ in range(400)]
    counts = Counter({w: r.choice((1, 1, 2, 5, 6, 30, 160)) for w in words})
    texts = [f"{w}, " * n for w, n in counts.items()]
    assert found(spark, texts, min_letters=1, min_count=1) == by_all_pairs(counts, 5)
    frequent = {w: n for w, n in counts.items() if n >= 5 and len(w) >= 6}
    assert found(spark, texts) == by_all_pairs(frequent, 5)


def test_forms_lead_on_to_the_root(spark):
    counts = {"letter": 125 * 5, "lettor": 125, "lottor": 25, "lottors": 5}
    rows = found(spark, [f"{w} " * n for w, n in counts.items()])
    assert {r[4] for r in rows.values()} == {"letter"}
    assert rows["lottors"] == (5, 1, "lottor", 25, "letter")


def test_only_ascii_letters_lose_their_case(spark):
    assert set(found(spark, ["ÉTOILE étoile Étoilé1ÉTOILE"], min_count=1)) == {"Étoile", "étoile", "Étoilé"}


def test_odd_texts(spark):
    assert found(spark, []) == found(spark, [None, "", "12 !?", None]) == {}
    long = "ab" * 20_000
    rows = found(spark, [f"{long} {long}c"] * 5)
    assert rows == {long: (5, 1, None, None, long), f"{long}c": (5, 1, None, None, f"{long}c")}


def test_forms_must_be_more_frequent(spark):
    with pytest.raises(ValueError):
        found(spark, ["word"], times=1)
