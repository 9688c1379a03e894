"""Keyed merges into stored tables, broken off and finished; the rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import threading
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from changestream.sources import merge

ROWS = "day string, id string, note string, seq bigint"
KEY, COLUMNS = ["day", "id"], ["day", "id", "note"]


def put(spark, path, rows):
    return merge.upsert(spark, spark.createDataFrame(rows, ROWS), path, KEY, ["seq"], COLUMNS, "day")


def held(spark, path):
    return sorted(tuple(r) for r in merge.KeyedTable(path).read(spark).select(*COLUMNS).collect())


def test_later_rows_replace_earlier_ones_in_touched_partitions_only(spark, out_dir):
    path = f"{out_dir}/table"
    put(spark, path, [("a1", "x", "old", 1), ("a1", "x", "older", 0), ("b1", "y", None, 0)])
    untouched = set(os.listdir(f"{path}/day=b1"))
    touched = put(spark, path, [("a1", "x", "new", 0), ("c1", "", "empty", 0), ("a1", "z", "first", 1), ("a1", "z", "last", 2)])
    assert held(spark, path) == [("a1", "x", "new"), ("a1", "z", "last"), ("b1", "y", None), ("c1", "", "empty")]
    assert sorted(r.day for r in touched.collect()) == ["a1", "c1"]
    assert set(os.listdir(f"{path}/day=b1")) == untouched
    assert put(spark, path, []).collect() == []
    assert [f for f in os.listdir(f"{path}/_merges") if not f.startswith(".")] == []


def test_a_merge_that_broke_off_is_finished_by_the_next(spark, out_dir):
    path = f"{out_dir}/table"
    put(spark, path, [("a1", str(i), "old", 0) for i in range(9)] + [("b1", "y", "old", 0)])

    def break_off(spark, folder, table):
        table.replace_partitions(spark.read.parquet(folder).where("day = 'a1'").limit(1), "day")
        raise OSError("no more")

    with patch.object(merge, "apply_merge", break_off), pytest.raises(OSError):
        put(spark, path, [("a1", "0", "new", 0), ("b1", "y", "new", 0)])
    assert len(held(spark, path)) == 2
    put(spark, path, [])
    assert held(spark, path) == [("a1", "0", "new"), *[("a1", str(i), "old") for i in range(1, 9)], ("b1", "y", "new")]
    assert merge.finish_merges(spark, merge.KeyedTable(path)) == 0


def test_many_partitions_are_joined_instead_of_named(spark, out_dir, monkeypatch):
    monkeypatch.setattr(merge, "NAMED_PARTITIONS", 1)
    path = f"{out_dir}/table"
    put(spark, path, [("a1", "x", "old", 0), ("b1", "x", "old", 0), ("c1", "x", "old", 0)])
    put(spark, path, [("a1", "y", "new", 0), ("b1", "x", "new", 0)])
    assert held(spark, path) == [("a1", "x", "old"), ("a1", "y", "new"), ("b1", "x", "new"), ("c1", "x", "old")]


def test_the_partition_must_be_in_the_key(spark, out_dir):
    with pytest.raises(ValueError):
        merge.upsert(spark, spark.createDataFrame([], ROWS), out_dir, ["id"], [], COLUMNS, "day")


def test_rows_of_a_busy_partition_are_not_gathered_to_find_it(spark, out_dir):
    spark.createDataFrame([("a1", 1), ("a1", 2), ("b1", 3), (None, 4)], "day string, n int").write.parquet(f"{out_dir}/rows")
    rows = spark.read.parquet(f"{out_dir}/rows")
    found = merge.in_partitions(rows, merge.touched_values(rows.where("day is null or n < 3"), "day"))
    assert sorted(r.n for r in found.collect()) == [1, 2, 4]
    assert "hashpartitioning" not in found._jdf.queryExecution().toString()


def test_a_table_of_many_partitions_is_listed_by_few_tasks(spark, out_dir):
    spark.conf.unset("spark.sql.sources.parallelPartitionDiscovery.parallelism")
    put(spark, f"{out_dir}/table", [(f"d{i}", "x", None, 0) for i in range(40)])
    before = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("listing", "list the table")
    merge.KeyedTable(f"{out_dir}/table").read(spark)
    stages = [s for j in before.getJobIdsForGroup("listing") for s in before.getJobInfo(j).stageIds]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert stages and all(before.getStageInfo(s).numTasks <= 32 for s in stages)


def test_partitions_are_emptied_side_by_side(spark, out_dir, monkeypatch):
    path = f"{out_dir}/table"
    put(spark, path, [(f"d{i}", "x", None, 0) for i in range(20)])
    threads, write = set(), DataFrameWriter.parquet

    def noted(self, *args, **options):
        threads.add(threading.get_ident())
        return write(self, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    merge.remove_rows(spark, path, F.col("day") != "d7", "day")
    assert held(spark, path) == [("d7", "x", None)]
    assert len(threads) > 2
