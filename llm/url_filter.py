"""Judges URLs by a kept list of rules, and those that it leaves open by rules mined from it.

The list's own verdicts serve as labels: frequent combinations of URL tokens that
nearly always come with one verdict become rules for the URLs that the list
doesn't name.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changestream.config import table_path
from llm.frames import annotate, column, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ALLOW, BLOCK = "allow", "block"

#: Verdicts by host and beginning of the path.
SITE_RULES = {"org/": ALLOW, "example.org/es/": BLOCK, "example.org/en/1": BLOCK, "com/fr/": ALLOW, "com/de/": BLOCK}


class MinedRule(NamedTuple):
    """URLs with all these tokens get the verdict."""

    tokens: frozenset[str]
    verdict: str
    confidence: float
    support: float


def host_of(url: Column) -> Column:
    """What follows the first :// up to the path, A-Z in lower case; empty if there is none."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose site holds the host and whose path begins the path, or null."""

    def fits(rule: str) -> Column:
        site, slash, begin = rule.partition("/")
        return ((host == site) | host.endswith(f".{site}")) & path.startswith(slash + begin)

    longest_first = sorted(rules, key=lambda rule: (-len(rule), rule))
    return F.coalesce(*[F.when(fits(rule), F.lit(rule)) for rule in longest_first], F.lit(None).cast("string"))


def tokens_of(host: Column, path: Column, url: Column) -> Column:
    """What tells a URL's kind: its host and the last parts of it, how the path begins and ends, and its first parameter.

    At most seven, so that the combinations of a URL stay few.  Digits count alike.
    """
    parts = F.split(path, "/", 4)
    begin, next_part = F.get(parts, F.lit(1)), F.get(parts, F.lit(2))

    def token(kind: str, value: Column) -> Column:
        return F.when(value != "", F.concat(F.lit(kind), F.regexp_replace(value, "[0-9]+", "0")))

    tokens = F.array(
        token("host ", host),
        token("site ", F.substring_index(host, ".", -2)),
        token("domain ", F.substring_index(host, ".", -1)),
        token("first ", begin),
        token("second ", next_part),
        token("ending ", F.regexp_extract(path, r"\.([A-Za-z0-9]{1,8})$", 1)),
        token("parameter ", F.regexp_extract(url, r"\?([^=&#]*)", 1)),
    )
    return F.array_distinct(F.array_compact(tokens))


def mine_rules(labelled: DataFrame, min_support: float = 0.001, min_confidence: float = 0.9) -> list[MinedRule]:
    """Token combinations of labelled (tokens, verdict) that nearly always come with one verdict.

    min_support is the least share of labelled URLs that a rule must be right
    about.  It bounds the rules: seven tokens make 127 combinations, so no more
    than 127 / min_support are frequent, however many URLs there are.
    """
    if labelled.isEmpty():
        return []
    verdict = F.concat(F.lit("= "), F.col("verdict"))
    baskets = labelled.select(F.concat("tokens", F.array(verdict)).alias("items"))
    model = FPGrowth(minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.where(F.col("consequent")[0].startswith("= "))
    return [
        MinedRule(frozenset(r["antecedent"]), r["consequent"][0][2:], r["confidence"], r["support"])
        for r in rules.collect()
    ]


class RuleIndex:
    """Finds the best mined rule for a URL by the rarest token of each rule."""

    def __init__(self, rules: list[MinedRule]):
        rules_with = defaultdict(int)
        for rule in rules:
            for token in rule.tokens:
                rules_with[token] += 1
        self.by_token = defaultdict(list)
        for rule in rules:
            self.by_token[min(rule.tokens, key=lambda token: (rules_with[token], token))].append(rule)

    def best(self, tokens: frozenset[str]) -> MinedRule | None:
        """Of the rules whose tokens all occur: most confident, then most support, then fewest tokens, then by name."""
        fitting = (rule for token in tokens for rule in self.by_token.get(token, ()) if rule.tokens <= tokens)
        return min(
            fitting, key=lambda r: (-r.confidence, -r.support, len(r.tokens), sorted(r.tokens), r.verdict), default=None
        )


def judge_urls(
    pages: DataFrame,
    rules: dict[str, str],
    default: str = ALLOW,
    min_support: float = 0.001,
    min_confidence: float = 0.9,
) -> DataFrame:
    """Add host, path, rule, verdict and mined_rule to pages (url).

    A rule of the given list, like "example.org/en/", holds for its host, all hosts
    below it, and paths that begin so; the longest decides.  Other URLs get the
    verdict of the best mined rule, whose tokens mined_rule shows, or else default.

    URLs that are null or lack :// have empty host and path and get the default.
    Columns of pages with a result's name give way to it; repeated rows stay, and
    an empty table gives no rows.
    """
    taken = {"url", "host", "path", "rule", "verdict", "mined_rule"}
    others = [column(c) for c in pages.columns if c.lower() not in taken]
    parsed = pages.select(*others, "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    listed = parsed.withColumn("rule", listed_rule(F.col("host"), F.col("path"), rules))
    said = F.coalesce(*[F.when(F.col("rule") == rule, F.lit(v)) for rule, v in rules.items()], F.lit(None).cast("string"))
    tokens = tokens_of(F.col("host"), F.col("path"), F.col("url"))

    labelled = listed.where("rule is not null").select(tokens.alias("tokens"), said.alias("verdict"))
    index = RuleIndex(mine_rules(stored(labelled, "url-labels"), min_support, min_confidence))

    def judge(batch: pa.RecordBatch) -> list[pa.Array]:
        best = {}
        verdicts, mined = [], []
        for decided, found in zip(batch.column("_said").to_pylist(), batch.column("_tokens").to_pylist(), strict=True):
            key = frozenset(found)
            if not decided and key not in best:
                best[key] = index.best(key)
            rule = None if decided else best[key]
            verdicts.append(decided or (rule.verdict if rule else default))
            mined.append(", ".join(sorted(rule.tokens)) if rule else None)
        return [pa.array(verdicts, pa.string()), pa.array(mined, pa.string())]

    ready = listed.withColumns({"_said": said, "_tokens": tokens})
    return annotate(ready, "verdict string, mined_rule string", judge, keep=listed.columns)


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page's URL judged by SITE_RULES and what is mined from them."""
    pages = spark.read.parquet(table_path(base_dir, "pages")).select("page_id", "url")
    return judge_urls(pages, SITE_RULES).select("page_id", "host", "path", "rule", "verdict", "mined_rule")
