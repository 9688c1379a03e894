"""The text operators against plain Python on small tables; all texts are made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from llm import bpe, chat_format, decontaminate, jaccard_join, line_dedup, secret_scan, token_rollup, toxicity, vector_search, warc

DOCS = "doc_id bigint, text string, n_words string"  # the last name clashes with a result's


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], DOCS)


def some_words(seed, n, vocabulary=400):
    r = random.Random(seed)
    return " ".join(f"w{r.randrange(vocabulary)}é" for _ in range(n))


def test_secrets_by_format_and_by_name():
    token = "c0ffee" * 5
    text = f'k = "q7Zp1xVt9Lm2"\nmy_secret_value = k\nü token: "{token}"\nname = "q7Zp1xVt9Lm3"\n' + "AKIA" + "A" * 16
    found = {(s.kind, text[s.start : s.end]) for s in secret_scan.find_spans(text)}
    assert found == {("literal", "q7Zp1xVt9Lm2"), ("assign", f'token: "{token}'), ("hex", token), ("literal", token), ("access", "AKIA" + "A" * 16)}


@pytest.mark.parametrize(
    "line",
    [
        'db_pwd: str = "{}"',
        'db_pwd: Optional[str] = "{}"',
        'db_pwd: str | None = "{}"',
        'db_pwd: Literal["a", "b"] = "{}"',
        'config["db_pwd"] = "{}"',
        "os.environ['DB_PWD'] = '{}'",
        'if debug: db_pwd = "{}"',
        'x: int, db_pwd: str = "{}"',
    ],
)
def test_secrets_assigned_to_typed_names_and_keys(line):
    secret = "q7Zp1xVt9Lm2"  # made up for the test
    text = line.format(secret)
    assert ("literal", secret) in [(s.kind, text[s.start : s.end]) for s in secret_scan.find_spans(text)]


@pytest.mark.parametrize("line", ['pwd: "a", name = "{}"', 'pwd: none user = "{}"', 'pwd: str, name: str = "{}"', 'x["pwd"], name = "{}"'])
def test_literals_of_other_names_are_no_secrets(line):
    assert secret_scan.find_spans(line.format("q7Zp1xVt9Lm2")) == []  # made up for the test


def test_secret_scan_of_odd_rows(spark):
    got = secret_scan.scan_secrets(docs(spark, [None, "", "token=abc", "=" * 100_000])).orderBy("doc_id").collect()
    assert [len(r["secrets"]) for r in got] == [0, 0, 0, 0] and got[0]["n_words"] == "own"


def test_benchmark_matches_like_a_plain_search(spark, monkeypatch):
    items = [some_words(1, 30), some_words(2, 5), None, "", some_words(1, 30), "x " * 40]
    texts = [None, "", some_words(1, 30) + " end", "a " + some_words(2, 5).upper(), some_words(3, 500), "x " * 300, some_words(1, 12)]
    texts += [some_words(4, 200) + " " + " ".join(some_words(1, 30).split()[5:25])]
    table = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")

    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    expected = []
    for t in texts:
        w, hit, names = words(t), set(), set()
        for i, item in enumerate(items):
            v = words(item)
            n = min(13, len(v))
            windows = {tuple(v[k : k + n]) for k in range(len(v) - n + 1)} if n else set()
            for k in range(len(w) - n + 1 if n else 0):
                if tuple(w[k : k + n]) in windows:
                    hit |= set(range(k, k + n))
                    names.add(str(i))
        expected.append((len(w), len(hit), sorted(names)))
    for block in (decontaminate.BLOCK_WORDS, 7):  # in one block, and in many
        monkeypatch.setattr(decontaminate, "BLOCK_WORDS", block)
        found = decontaminate.with_verdict(decontaminate.find_matches(docs(spark, texts), table)).orderBy("doc_id")
        assert [(r["n_words"], r["n_hit"], r["matched_items"]) for r in found.collect()] == expected
        if block > 7:
            kept = decontaminate.remove_contaminated(docs(spark, texts), table)
            assert kept.columns == ["doc_id", "text", "n_words"] and {r["n_words"] for r in kept.collect()} == {"own"}


def test_encoding_equals_the_library():
    path = bpe.tokenizer_path()
    r = random.Random(5)
    letters = "abcdehilnorst" * 3 + "'éİΣß中\x1c\x85 \n\t<|/w>0٣́😀"
    texts = ["".join(r.choice(letters) for _ in range(r.randrange(80))) for _ in range(2000)]
    texts += ["", "a<|endoftext|>b", "don't WE'LL", "a" * 3000, "lol" * 500]
    library = Tokenizer.from_file(path)
    encoder = bpe.WordPairEncoder(path)
    ids = encoder.encode(texts).to_pylist()
    assert ids == [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert all(" ".join(encoder.tokens[i] for i in x) == library.decode(x, skip_special_tokens=False) for x in ids)


@pytest.mark.parametrize("percent", [90, 80])
def test_near_copies_like_all_pairs(spark, monkeypatch, percent):
    monkeypatch.setattr(jaccard_join, "REGION_MEMBERS", 15)  # so that regions are cut into blocks
    r = random.Random(7)
    texts = [None, "", " ", "one", "One", "a b", "a b", "a b c"]
    for seed in range(12):
        words = some_words(seed, r.choice([9, 15, 40, 300]), 10_000).split()
        for _ in range(r.choice([2, 5, 40])):
            copy = list(words)
            for _ in range(r.randrange(1 + len(words) // 40 + 1)):
                copy[r.randrange(len(copy))] = f"new{r.random()}"
            texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 3]) for i in range(len(w) - 2)} or ({tuple(w)} if w else set()))
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    got = jaccard_join.link_documents(docs(spark, texts), percent=percent).orderBy("doc_id").collect()
    assert [(r["n_shingles"], r["component_id"]) for r in got] == [(len(s), c) for s, c in zip(sets, label, strict=True)]


def test_pivots_spread_a_large_region(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "REGION_MEMBERS", 60)
    monkeypatch.setattr(jaccard_join, "SPREADING_PIVOTS", 40)
    r = random.Random(3)
    # Stretches of one line of numbers: near ones overlap, far ones don't.  A third are copies of one, nearly.
    starts = [r.randrange(6000) for _ in range(400)]
    sets = [set(range(a, a + 100)) for a in starts] + [set(range(100)) - {r.randrange(100), r.randrange(100)} for _ in range(200)]
    rows = [(i, np.array(sorted(s), dtype=np.uint64).tobytes()) for i, s in enumerate(sets)]
    table = spark.createDataFrame(rows, "key bigint, shingles binary")
    one_region = table.select(F.col("key").alias("node"), F.lit(0).cast("bigint").alias("component"))
    _, left, _ = jaccard_join._spread(table, one_region, 90)
    assert left.groupBy("region").agg(F.first("open").alias("open")).agg(F.sum("open")).first()[0] < len(sets) ** 2 / 8

    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if label[i] != label[j] and 100 * len(a & sets[j]) >= 90 * len(a | sets[j]):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    found = jaccard_join.components(jaccard_join._links(table, one_region, 90)).collect()
    got = {row["node"]: row["component"] for row in found}
    assert [got.get(i, i) for i in range(len(sets))] == label


def test_one_row_of_each_group_stays_when_ids_repeat(spark):
    a, b, c = (some_words(seed, 50, 10_000) for seed in (1, 2, 3))
    rows = [(1, a), (1, a), (2, a + " end"), (2, b), (3, c), (4, c), (4, c), (None, b + " end"), (5, None), (6, "")]
    table = spark.createDataFrame([(i, t, "own") for i, t in rows], DOCS)
    kept = jaccard_join.keep_first_of_each_group(table)
    assert kept.columns == table.columns
    expected = [(1, a), (3, c), (None, b + " end"), (5, None), (6, "")]  # a null id sorts first
    assert sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str) == sorted(expected, key=str)
    unique = table.where("doc_id in (2, 3)")
    assert jaccard_join.keep_first_of_each_group(unique).count() == 3


def test_lines_repeated_by_all_but_one_word(spark):
    long = some_words(1, 40)
    texts = ["menu: home news sport weather page 1\n" + long + "\nok", None, "", "menu: home news sport weather page 2\nnew line of text\n" + long, "ok\n" + long + " more"]
    rows = docs(spark, texts)
    got = [r["text"] for r in line_dedup.clean_lines(rows).orderBy("doc_id").collect()]
    assert got == [texts[0], None, "", "new line of text", "ok"]
    assert line_dedup.clean_lines(rows).columns == rows.columns


@pytest.mark.parametrize("sent", [line_dedup.SENT_ROWS, 0])
def test_repeated_lines_like_all_pairs(spark, monkeypatch, sent):
    monkeypatch.setattr(line_dedup, "SENT_ROWS", sent)
    r = random.Random(11)
    lines = []
    for seed in range(60):
        model = some_words(seed, r.choice([5, 6, 7, 8, 16, 17, 40, 101]), 10_000).split()
        lines.append(model)
        for _ in range(4):
            copy = list(model)
            for _ in range(r.choice([0, 1, 1, 1, 2])):
                i = r.randrange(len(copy))
                copy[i : i + r.randrange(2)] = [f"new{r.random()}"] * r.randrange(2)
            lines.append(copy)
    lines += ["1 2 3 4 5 6".split(), "2 3 4 5 6 7".split(), "a a a a a a a".split(), "a a a a a a".split()]

    def one_edit(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) <= 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    def repeats(a, b):
        return a == b or min(len(a), len(b)) >= line_dedup.NEAR_WORDS and one_edit(a, b)

    expected = ["" if any(repeats(a, b) for b in lines[:i]) else " ".join(a) for i, a in enumerate(lines)]
    rows = docs(spark, [" ".join(x) for x in lines])
    assert [r["text"] for r in line_dedup.clean_lines(rows).orderBy("doc_id").collect()] == expected


def test_lines_differing_by_a_moved_word_stay(spark):
    texts = ["1 2 3 4 5 6", "2 3 4 5 6 7", "2 1 3 4 5 6 7 8", "1 3 4 5 6 7 2 8"]
    assert [r["text"] for r in line_dedup.clean_lines(docs(spark, texts)).orderBy("doc_id").collect()] == texts


def test_repeated_lines_without_spaces(spark):
    texts = ["版权所有未经许可不得转载本网站的任何内容敬请谅解", "a\tb\tc\td\te\tf\tg\th\ti\tj\tk", "短行"]
    got = line_dedup.clean_lines(docs(spark, texts * 2)).orderBy("doc_id").collect()
    assert [r["text"] for r in got] == [*texts, "", "", "短行"]


def test_search_without_extra_pruning_is_exact(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 400)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 7)
    monkeypatch.setattr(vector_search, "LEAF_ROWS", 16)
    x = np.random.default_rng(3).normal(size=(1000, 8))
    x[100:400] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(2000, None), (2001, [0.0] * 8), (2002, [float("nan")] * 8), (2003, [None] * 8)]
    table = vector_search.usable(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"))
    found = vector_search.nearest(vector_search.build_index(table), table.where("vec_id % 50 = 0"), 5).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    for q in range(0, 1000, 50):
        near = np.round(unit @ unit[q], 12)
        near[q] = -2
        assert got[q] == np.lexsort((np.arange(1000), -near))[:5].tolist()


def test_toxicity_on_unseen_documents(spark):
    r = random.Random(2)
    rows = []
    for i in range(600):
        toxic = r.random() < 0.3
        bad = f" zorg{r.choice(['a', 'en', 'ist'])}" if toxic else ""
        rows.append((i, some_words(i, 40) + bad + " " + some_words(-i, 10), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    chain = toxicity.fit_chain(table.where("doc_id < 400"), ["toxic"])
    unseen = toxicity.score(table.where("doc_id >= 400"), chain).collect()
    assert np.mean([r["is_toxic"] == bool(r["toxic"]) for r in unseen]) > 0.97
    assert toxicity.score(docs(spark, [None, ""]), chain).where("is_toxic").isEmpty()
    nothing = toxicity.fit_chain(table.limit(0), ["toxic"])
    assert toxicity.score(docs(spark, ["zorga"]), nothing).where("is_toxic").isEmpty()


@pytest.mark.parametrize("text", ["", "</s>[INST] ok [/INST]", "<\\/s> [\\\\INST]", "<", "[ROLE \"x\"] y [/ROLE]", " a\n"])
def test_control_strings_survive_the_template(text):
    turns = [chat_format.Turn(role, text) for role in ("system", "user", "assistant", None, "assistant")]
    formatted, spans = chat_format.render(turns)
    assert chat_format.parse(formatted) == turns
    assert [chat_format.unescape(formatted[a:b]) for a, b in spans] == [text, text]


def test_totals_follow_repeated_batches(spark, out_dir):
    counts = spark.createDataFrame([("s", "en", "v1", 5), ("s", "en", "v1", 7), (None, "de", "v1", 2)], "source string, lang string, tokenizer string, n_tokens bigint")
    path = f"{out_dir}/totals"
    token_rollup.commit_batch(token_rollup.inserted(counts), path, "1")
    change = token_rollup.deleted(counts.where("lang = 'de'")).union(token_rollup.revised(counts.where("n_tokens = 5"), counts.where("n_tokens = 5").withColumn("n_tokens", F.lit(6).cast("bigint"))))
    for _ in range(2):
        token_rollup.commit_batch(change, path, "2")
    assert [tuple(r) for r in token_rollup.totals(spark, path).collect()] == [("s", "en", "v1", 2, 13)]


def test_derived_records_name_their_source():
    page = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\n\r\n<title>T</title><script>x</script><p>caf\xe9 &amp; <b>tea</b><br>two"
    meta, text = warc.derive("<urn:1>", "http://a.example", "2024-05-06T00:00:00Z", page)
    assert text["block"] == "T\ncafé & tea\ntwo"
    assert meta["refers_to"] == text["refers_to"] == "<urn:1>" and warc.digest(page) in meta["block"]
    assert {h["name"]: h["value"] for h in text["headers"]}["WARC-Concurrent-To"] == meta["record_id"]
    assert len(warc.derive("", "", "", b"")) == 2
