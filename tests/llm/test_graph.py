"""Connected components; the graphs are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from llm.graph import components


def test_a_long_chain_leaves_no_multiplied_size_estimates(spark, capfd):
    chain = spark.range(60).select(F.xxhash64("id").alias("a"), F.xxhash64(F.col("id") + 1).alias("b"))
    other = spark.createDataFrame([(1, 2), (3, 2), (2, 2)], "a bigint, b bigint")
    found = components(chain.union(other))
    capfd.readouterr()
    found.explain("cost")
    assert "E+" not in capfd.readouterr().out  # sizes beyond all units are written with an exponent
    ends = chain.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    least = ends.agg(F.min("node")).first()[0]
    want = {(node, least) for (node,) in ends.collect()} | {(1, 1), (2, 1), (3, 1)}
    rows = found.collect()
    assert {tuple(r) for r in rows} == want and len(rows) == len(want)
