"""Text with line breaks in quoted values, read block by block, against a plain reader.  All text is made up."""

from __future__ import annotations

import csv
import io
import random

import pytest

from delayscope.sources.headered_text import read_headered_text
from delayscope.sources.records import ends_inside, read_records


@pytest.fixture()
def small_blocks(spark):
    """Files are split into blocks of 900 bytes."""
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "900")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def write(path: str, rows: list[list[str]], end: str) -> list[tuple]:
    text = io.StringIO(newline="")
    csv.writer(text, lineterminator=end).writerows([["id", "na,me", "note"], *rows])
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text.getvalue())
    return [tuple(v or None for v in row) for row in rows]


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_blocks_that_begin_within_values(spark, scratch, small_blocks, end):
    rng = random.Random(7)
    pieces = ["a", "é", " ", ",", '"', '""', "\n", "\r\n", "\n\n", '"\n', ',"\n', "x" * 40]
    rows = [[str(i), "".join(rng.choices(pieces, k=rng.randint(0, 12))), "n" * rng.randint(0, 9)] for i in range(400)]
    rows[50][1] = "long\n" * 300  # goes through many blocks
    rows[51][1] = 'quote"\n' * 300
    expected = write(f"{scratch}/a.csv", rows, end)
    got = read_headered_text(spark, f"{scratch}/a.csv")
    assert got.columns == ["id", "na,me", "note"]
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected)
    assert spark.read.text(f"{scratch}/a.csv").rdd.getNumPartitions() > 15
    assert read_records(spark, f"{scratch}/a.csv").count() == len(rows)


def test_several_files_and_quotes_within_plain_values(spark, scratch, small_blocks):
    import os

    os.makedirs(f"{scratch}/parts")
    expected = write(f"{scratch}/parts/a.csv", [[str(i), "two\nlines" * (i % 3), "z"] for i in range(90)], "\n")
    with open(f"{scratch}/parts/b.csv", "w") as f:
        f.write('id,"na,me",note\n1,5" pipe,x\n\n2,"6"" pipe\nnew",y')
    got = read_headered_text(spark, f"{scratch}/parts").collect()
    assert sorted(tuple(r) for r in got) == sorted(expected + [("1", '5" pipe', "x"), ("2", '6" pipe\nnew', "y")])


def test_open_values_at_the_end_of_a_line():
    for line, outside, inside in (
        ("a,b", False, True), ('a,"b', True, False), ('"a', True, False), ('a"b', False, False), ('"a""', True, False), ('""', False, True),
        ('x",y', False, False), ('x","y', True, True), ('"a","b",c', False, False), ("", False, True), ('"a" b,"', True, True),
    ):
        assert (ends_inside(line, False), ends_inside(line, True)) == (outside, inside), line
