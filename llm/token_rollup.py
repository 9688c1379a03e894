"""Keeps token totals by source, language and tokenizer version up to date from changes alone.

Every commit of a batch stores the batch's signed sums and the totals after it.
New totals are the last ones and the difference to what the same batch brought
before, so a repeated batch changes nothing and a corrected one only what differs.
Neither documents nor other batches are read again.
"""

from __future__ import annotations

import base64
from functools import lru_cache
from urllib.parse import quote

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changestream.sources import files
from llm.frames import annotate

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
GROUP = ["source", "lang", "tokenizer"]
SUMS = "source string, lang string, tokenizer string, n_docs bigint, n_tokens bigint"


@lru_cache(maxsize=2)
def _encoding(rank_file: str) -> tiktoken.Encoding:
    with open(rank_file, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def count_tokens(docs: DataFrame, rank_file: str, version: str) -> DataFrame:
    """doc_id, source, lang, tokenizer and n_tokens of whole texts; null and empty texts have none."""

    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        encode = _encoding(rank_file).encode_ordinary
        return [pa.array([len(encode(t.as_py() or "")) for t in batch.column("text")], pa.int64())]

    rows = docs.select("doc_id", "source", "lang", "text")
    return annotate(rows, "n_tokens bigint", run, ["doc_id", "source", "lang"]).withColumn("tokenizer", F.lit(version))


def inserted(counts: DataFrame) -> DataFrame:
    """Changes for counted documents that are new."""
    return counts.select(*GROUP, F.lit(1).alias("sign"), "n_tokens")


def deleted(counts: DataFrame) -> DataFrame:
    """Changes for counted documents that are gone."""
    return counts.select(*GROUP, F.lit(-1).alias("sign"), "n_tokens")


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes for documents counted anew, also when they move to another group."""
    return deleted(before).unionByName(inserted(after))


def _finished(spark: SparkSession, commits: list[str]) -> str | None:
    """The last of these commits' folders that has its totals."""
    return next((c for c in reversed(commits) if files.exists(spark, f"{c}/totals/_SUCCESS")), None)


def _add_up(sums: DataFrame) -> DataFrame:
    return sums.groupBy(*GROUP).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))


def commit_batch(changes: DataFrame, path: str, batch_id: str) -> None:
    """Bring the totals in path up to date with one batch of changes.

    Committing an id again puts the new changes in the place of the old, also
    when there are none left.  Repeated rows of changes count as often as they
    come; null groups are groups of their own.  A commit that broke off counts
    for nothing and can be repeated.  One job at a time may commit.
    """
    spark = changes.sparkSession
    before = files.children(spark, path)  # in order, as their names start with a number
    name = quote(batch_id, safe="")
    number = int(before[-1].rpartition("/")[2].partition("-")[0]) + 1 if before else 0
    folder = f"{path.rstrip('/')}/{number:012d}-{name}"
    signed = changes.select(*GROUP, F.col("sign").cast("bigint").alias("n_docs"), (F.col("sign") * F.col("n_tokens")).alias("n_tokens"))
    _add_up(signed).write.parquet(f"{folder}/sums")

    def read(part: str) -> DataFrame:
        return spark.read.schema(SUMS).parquet(part)

    after = read(f"{folder}/sums")
    if replaced := _finished(spark, [c for c in before if c.rpartition("/")[2].partition("-")[2] == name]):
        after = after.unionByName(read(f"{replaced}/sums").withColumns({c: -F.col(c) for c in ("n_docs", "n_tokens")}))
    if last := _finished(spark, before):
        after = after.unionByName(read(f"{last}/totals"))
    # A group that has lost all its documents goes.
    _add_up(after).where("n_docs <> 0 or n_tokens <> 0").write.parquet(f"{folder}/totals")


def totals(spark: SparkSession, path: str) -> DataFrame:
    """Documents and tokens in each group that has documents, as of the last finished commit; none without one."""
    last = _finished(spark, files.children(spark, path))
    return spark.read.schema(SUMS).parquet(f"{last}/totals") if last else spark.createDataFrame([], SUMS)
