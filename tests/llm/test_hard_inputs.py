"""Long and repetitive inputs that must not cost more than their size; all made up for the test."""

from __future__ import annotations

import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from llm import bpe, decontaminate, jaccard_join, line_dedup, secret_scan, token_rollup, toxicity, vector_search, warc, words


@pytest.mark.parametrize("line", ["i = i + 1", "x = x + x", 'x = x + "Zq81xkd92hHq"', "a = b\nb = a"])
def test_many_assignments_to_one_name(line):
    begin = time.monotonic()
    spans = secret_scan.find_spans(f"{line}\n" * 50_000 + "api_secret = x")
    assert time.monotonic() - begin < 60
    assert len(spans) == (50_000 if "Zq" in line else 0)


@pytest.mark.parametrize("tag", ["<script ", "<!-- ", "<a ", "<title ", "<title>", "<p", "</script "])
def test_unclosed_tags(tag):
    begin = time.monotonic()
    page = "<title>T &amp; t</title>seen" + tag * (1_000_000 // len(tag))
    assert warc.page_text(page + ">").startswith("T & t")
    assert warc.page_title(page) == "T & t" and warc.page_links(page + ">") == []
    assert time.monotonic() - begin < 60


def test_hidden_parts_of_a_page():
    page = '<p>a<script>x<!-- </SCRIPT >b<!-- <style> -->c<style>d</p> <A id=1 HREF="u&amp;v">e</a> <a name=2> 1 < 2'
    assert warc.page_text(page).split() == ["a", "b", "cd", "e", "1", "<", "2"]
    assert warc.page_links(page) == ["u&v"]


def test_many_repeated_lines_in_one_document(spark):
    text = "\n".join(["one line of text that repeats"] * 100_000 + [f"{i}" for i in range(1000)])
    docs = spark.createDataFrame([(1, text, "own", 5)], "doc_id bigint, text string, gone string, gone_row int")
    row = line_dedup.remove_repeated_lines(docs).first()
    assert row.n_removed == 99_999 and row.gone == "own"
    assert row.text == "\n".join(["one line of text that repeats", *map(str, range(1000))])


def test_scaled_copies_rank_by_id():
    r = np.random.default_rng(1)
    vectors = np.vstack([np.outer(2.0 ** np.arange(20), r.normal(size=8)), r.normal(size=(300, 8))])
    tree = vector_search.build_tree(np.arange(1, 321), vectors)
    found = vector_search._answers(tree, np.array([0]), vectors[:1], 5, 1.0).to_pydict()
    assert found["vec_id"] == [1, 2, 3, 4, 5]


def test_a_batch_that_becomes_empty_takes_its_sums_along(spark, out_dir):
    changes = spark.createDataFrame([("s", "en", "v1", 1, 7)], "source string, lang string, tokenizer string, sign int, n_tokens bigint")
    token_rollup.commit_batch(changes, f"{out_dir}/sums", "a/1")
    assert [r.n_tokens for r in token_rollup.totals(spark, f"{out_dir}/sums").collect()] == [7]
    token_rollup.commit_batch(changes.limit(0), f"{out_dir}/sums", "a/1")
    assert token_rollup.totals(spark, f"{out_dir}/sums").collect() == []


def test_totals_are_kept_by_differences(spark, out_dir, monkeypatch):
    path = f"{out_dir}/sums"
    assert token_rollup.totals(spark, path).collect() == []

    def commit(batch, *rows):
        fields = "source string, lang string, tokenizer string, sign int, n_tokens bigint"
        token_rollup.commit_batch(spark.createDataFrame(rows, fields), path, batch)
        return sorted(tuple(r)[1:] for r in token_rollup.totals(spark, path).collect())

    assert commit("a", ("s", "en", "v", 1, 7), ("s", "en", "v", 1, 7)) == [("en", "v", 2, 14)]
    assert commit("b", ("s", "de", "v", 1, 0), ("s", "en", "v", -1, 7)) == [("de", "v", 1, 0), ("en", "v", 1, 7)]
    corrected = [("de", "v", 1, 0), ("en", "v", 2, 9)]
    assert commit("a", ("s", "en", "v", 1, 7), ("s", "en", "v", 1, 4), ("s", "en", "v", 1, 5)) == corrected
    with monkeypatch.context() as patch:  # the job dies between a batch's sums and the new totals
        patch.setattr(token_rollup, "_finished", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            commit("b", ("s", "fr", "v", 1, 1))
    assert sorted(tuple(r)[1:] for r in token_rollup.totals(spark, path).collect()) == corrected
    assert commit("c") == corrected
    assert commit("b", ("s", "fr", "v", 1, 1)) == [("en", "v", 3, 16), ("fr", "v", 1, 1)]


def test_matching_words_needs_little_memory_for_many_texts():
    texts = pa.array(["some words of a text " * 50] * 4000)
    tracemalloc.start()
    toxicity._presence(texts, np.arange(5))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 40 << 20


@pytest.mark.parametrize("step", ["shingles", "decontamination"])
def test_many_texts_are_hashed_in_little_memory(step):
    texts = pa.array([None, *(f"Word{i} and é other words of text {i * 7}, again " * 80 for i in range(1000)), ""])
    data, offsets = words.string_buffers(texts)
    whole, pieced = words.hash_words(data, offsets, words.ALPHANUMERIC), words.hash_by_pieces(data, offsets, words.ALPHANUMERIC)
    assert all(np.array_equal(a, b) for a, b in zip(whole, pieced, strict=True))
    del whole, pieced
    words._known_powers.clear()
    tracemalloc.start()
    try:
        if step == "shingles":
            assert sum(1 for _ in jaccard_join.shingle_sets(texts, 5)) == len(texts)
        else:
            window = decontaminate.Windows(np.ones((1, 13), dtype=np.uint64), [["item"]])
            spans, items = [[] for _ in texts], [set() for _ in texts]
            assert len(decontaminate._search(data, offsets, [window], spans, items)) == len(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
        words._known_powers.clear()
    assert peak < 30 * len(data)


def test_a_core_holds_one_tokenizer_at_a_time(spark):
    docs = spark.createDataFrame([(1, "Some words."), (2, None)], "doc_id bigint, text string")
    tokens = corpus_pipeline.tokenize(spark, docs, "")
    assert tokens._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    assert {r["doc_id"]: (len(r["token_ids"]) > 0, r["text"]) for r in tokens.collect()} == {1: (True, "Some words."), 2: (False, None)}


def test_decoding_builds_no_encoder(monkeypatch):
    path = bpe.tokenizer_path()
    expected = bpe.WordPairEncoder(path).tokens
    monkeypatch.setattr(bpe, "WordPairEncoder", None)
    bpe._tokens.cache_clear()
    assert np.array_equal(bpe._tokens(path), expected)
