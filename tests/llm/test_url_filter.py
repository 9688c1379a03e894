"""URL verdicts by the kept list and by mined rules; the URLs are made up for the test."""

from __future__ import annotations

from llm import url_filter
from llm.url_filter import ALLOW, BLOCK, SITE_RULES

PAGES = "page_id bigint, url string, Verdict string"  # the last name clashes with a result's


def judged(spark, urls, rules=None, **settings):
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)], PAGES)
    rows = url_filter.judge_urls(pages, SITE_RULES if rules is None else rules, **settings).collect()
    assert len(rows) == len(urls)
    return {r.page_id: r for r in rows}


def test_the_longest_rule_of_the_list_decides(spark):
    cases = {
        "https://Example.ORG/es/4?x#y": ("example.org", "/es/4", "example.org/es/", BLOCK),
        "http://www.example.org/en/17": ("www.example.org", "/en/17", "example.org/en/1", BLOCK),
        "http://www.example.org/en/2": ("www.example.org", "/en/2", "org/", ALLOW),
        "http://badexample.org/es/4": ("badexample.org", "/es/4", "org/", ALLOW),
        "x://a.com/de/://b.org/": ("a.com", "/de/://b.org/", "com/de/", BLOCK),
        "http://a.com/fr/\n1": ("a.com", "/fr/\n1", "com/fr/", ALLOW),
    }
    rows = judged(spark, list(cases))
    assert [(r.host, r.path, r.rule, r.verdict) for _, r in sorted(rows.items())] == list(cases.values())


def test_urls_without_a_host_or_path(spark):
    rows = judged(spark, [None, "", "example.org/es/", "http://", "http://a.org", "http://a.org?b/c", "http://É.org#/"])
    hosts = [(r.host, r.path, r.rule, r.verdict) for _, r in sorted(rows.items())]
    nothing = ("", "", None, ALLOW)
    assert hosts == [nothing, nothing, nothing, nothing, ("a.org", "", None, ALLOW), ("a.org", "", None, ALLOW), ("É.org", "", None, ALLOW)]


def test_mined_rules_judge_what_the_list_leaves_open(spark):
    listed = [f"http://h{i}.com/{'de' if i % 2 else 'fr'}/{i}" for i in range(60)]
    rows = judged(spark, listed + ["http://a.net/de/7", "http://a.net/fr/7", "http://a.net/it/7"])
    assert [rows[i].verdict for i in (60, 61, 62)] == [BLOCK, ALLOW, ALLOW]
    assert rows[60].mined_rule == "first de" and rows[60].rule is None and rows[62].mined_rule is None
    assert judged(spark, ["http://a.net/it/7"], default=BLOCK)[0].verdict == BLOCK


def test_mined_rules_keep_to_support_and_confidence(spark):
    labelled = [(["a", "b"], BLOCK)] * 19 + [(["a", "b"], ALLOW)] + [(["a"], ALLOW)] * 19 + [(["c"], BLOCK)]
    table = spark.createDataFrame(labelled, "tokens array<string>, verdict string")
    rules = url_filter.mine_rules(table, min_support=0.1, min_confidence=0.9)
    assert {(tuple(sorted(r.tokens)), r.verdict, round(r.confidence, 2)) for r in rules} == {(("b",), BLOCK, 0.95), (("a", "b"), BLOCK, 0.95)}
    index = url_filter.RuleIndex(rules)
    assert index.best(frozenset("abz")).tokens == {"b"} and index.best(frozenset("ac")) is None


def test_no_pages_and_no_rules(spark):
    assert judged(spark, []) == {}
    assert judged(spark, ["http://a.org/"], rules={})[0].verdict == ALLOW
