"""Framing of capture files; the frames are made up for the test."""

from __future__ import annotations

import os
import random
import re

import pytest

from changestream.plans.pipeline import relay_captures
from changestream.sources.captures import capture_frames


def by_hand(text: str) -> list[str]:
    """Maximal runs of lines that aren't empty, whatever the line ends."""
    runs = re.findall(r"(?:(?!\r?\n)[^\n]+(?:\n|$))+", text)
    return [run.removesuffix("\n") for run in runs]


def write(folder: str, name: str, text: str) -> None:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as out:
        out.write(text)


@pytest.fixture(params=["1500", "128m"])
def split_size(request, spark):
    """Files read as many splits, and as one."""
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    before = [spark.conf.get(n) for n in names]
    spark.conf.set(names[0], request.param)
    spark.conf.set(names[1], "1")
    yield
    for name, value in zip(names, before, strict=True):
        spark.conf.set(name, value)


def test_frames_are_the_same_however_a_file_is_split(spark, out_dir, split_size):
    r = random.Random(3)
    captures = {
        "a/lf.sse": "data: 1\nid: ü\n\n: beat\n\n\n\ndata: 2\n",
        "a/crlf+1 %41.sse": "data: 1\r\nid: 1\r\n\r\ndata: 2\r\n\r\n\r\n: end",
        "b/blank.sse": "\n\r\n\n\n",
        "b/leading.sse": "\n\n\r\n" + "data: long " + "x" * 5000 + "\ndata: \r\r\n\n\ndata: y",
        "b/mixed.sse": "".join(r.choice(["\n", "\r\n", "data: z\n", ":\r\n", "id: 10\n"]) for _ in range(3000)),
    }
    for name, text in captures.items():
        write(out_dir, name, text)
    write(out_dir, "b/empty.sse", "")
    found = {(x.capture_file, x.frame_no): x.frame for x in capture_frames(spark, out_dir).collect()}
    assert found == {(name, i): frame for name, text in captures.items() for i, frame in enumerate(by_hand(text))}


def test_relay_keeps_the_position_of_dropped_frames(spark, out_dir):
    text = ': beat\n\ndata: {"a":\ndata: 1}\n\ndata: [1]\n\ndata: {"meta": {"domain": "canary"}}\r\n\r\ndata:{"b": 2}\r\n'
    write(out_dir, "in/capture_file=x%2Fy.sse/part-0", text)
    log = relay_captures(spark, f"{out_dir}/in", f"{out_dir}/log", "changes")
    assert {(m.capture_file, m.position, m.topic, bytes(m.value)) for m in log.collect()} == {
        ("x/y.sse", 1, "changes", b'{"a":\n1}'),
        ("x/y.sse", 4, "changes", b'{"b": 2}'),
    }
