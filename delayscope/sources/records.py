"""Records of CSV text whose quoted values hold line breaks, read block by block.

A block of a file may begin within a quoted value, which its own text does not
tell.  A first pass finds for every block how it would end if it began outside
a quoted value, and if it began inside one.  Going through the blocks of a file
in order then shows how each one does begin.  The second pass cuts all blocks
into records at the same time; only a record that crosses the border of a block
is put together from its parts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayscope.session import new_work_path

#: The text of a quoted value up to its closing quote; a doubled quote is part of the text.
_QUOTED = re.compile(r'[^"]*+(?:""[^"]*+)*+')
_FRAGMENTS = "record string, file string, begun long, block long"


def ends_inside(line: str, inside: bool) -> bool:
    """Whether a quoted value is open at the end of a line that begins inside one or at a record's start."""
    at = 0
    if not inside:
        if not line.startswith('"'):
            at = line.find(',"') + 1
            if not at:
                return False
        at += 1
    while True:
        at = _QUOTED.match(line, at).end()
        if at == len(line):
            return True
        at = line.find(',"', at) + 2
        if at == 1:
            return False


def _open_before(lines: pa.Array, inside: bool) -> tuple[np.ndarray, bool]:
    """Whether a quoted value is open before each line, and after the last."""
    before, at = np.empty(len(lines), dtype=bool), 0
    for i in np.flatnonzero(pc.match_substring(lines, '"').to_numpy(zero_copy_only=False)).tolist():
        before[at : i + 1] = inside
        inside, at = ends_inside(lines[i].as_py(), inside), i + 1
    before[at:] = inside
    return before, inside


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, pa.Array]]:
    """Lines in runs of the same file and block; a task reads its blocks one after the other."""
    for batch in batches:
        if not batch.num_rows:
            continue
        start = batch.column(2).to_numpy()
        file = batch.column(1).dictionary_encode()
        codes = file.indices.to_numpy()
        cuts = np.flatnonzero((start[1:] != start[:-1]) | (codes[1:] != codes[:-1])) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(start)]):
            yield file[a].as_py(), int(start[a]), batch.column(0).slice(a, b - a)


def _ways_through(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block: its end if begun outside, its end if begun inside, and whether the latter closes the value."""
    found: dict[tuple[str, int], list[bool]] = {}
    for file, start, lines in _blocks(batches):
        ways = found.setdefault((file, start), [False, True, False])
        _, ways[0] = _open_before(lines, ways[0])
        before, ways[1] = _open_before(lines, ways[1])
        ways[2] |= not (before.all() and ways[1])
    keys = list(found)
    columns = [[k[0] for k in keys], [k[1] for k in keys], *([found[k][i] for k in keys] for i in range(3))]
    kinds = (pa.string(), pa.int64(), pa.bool_(), pa.bool_(), pa.bool_())
    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["file", "start", "outside", "inside", "closes"])


def _joined(lines: pa.Array) -> str:
    return "\n".join(lines.to_pylist())


def read_records(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row (``record``) for each CSV record but the first of every file, its line breaks kept.

    The first record is the header, which has to be one line.  Lines end with a
    line feed, with or without a carriage return before it.  Blank lines between
    records are left out.
    """
    lines = spark.read.text(paths, lineSep="\n").select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    ways = lines.mapInArrow(_ways_through, "file string, start long, outside boolean, inside boolean, closes boolean")
    # One row per block of a file: does it begin inside a value, and if so, in which block does that record begin?
    begins: dict[tuple[str, int], int | None] = {}
    file, inside, begun = None, False, 0
    for row in ways.orderBy("file", "start").collect():
        if row.file != file:
            file, inside = row.file, False
        begins[row.file, row.start] = begun if inside else None
        if not inside or row.closes:
            begun = row.start
        inside = row.inside if inside else row.outside

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, owner, inside = None, [], None, False

        def part(records: pa.Array, begun: int | None = None) -> pa.RecordBatch:
            n = len(records)
            own = [pa.array([v] * n, k) for v, k in ((block[0], pa.string()), (begun, pa.int64()), (block[1], pa.int64()))]
            return pa.RecordBatch.from_arrays([records, *own], names=["record", "file", "begun", "block"])

        for file, start, values in _blocks(batches):
            if (file, start) != block:
                if held:
                    yield part(pa.array(["\n".join(held)]), owner)
                block, held, owner = (file, start), [], begins[file, start]
                inside = owner is not None
                if start == 0:
                    if "\r" in values[0].as_py()[:-1]:
                        raise ValueError(f"the lines of {file} do not end with line feeds")
                    values = values.slice(1)
            before, inside = _open_before(values, inside)
            first = np.flatnonzero(~before)
            held += values.slice(0, int(first[0]) if len(first) else len(values)).to_pylist()
            if held and (len(first) or not inside):  # the record that was open is complete here
                text, crosses = pa.array(["\n".join(held)]), owner if owner != start else None
                yield part(text, crosses)
                held = []
            if not len(first):
                continue
            ends = np.append(first[1:], len(values))
            if inside:
                held, owner = values.slice(int(first[-1])).to_pylist(), start
                first, ends = first[:-1], ends[:-1]
            single = ends - first == 1
            yield part(values.take(pa.array(first[single])))
            yield part(pa.array([_joined(values.slice(int(a), int(b - a))) for a, b in zip(first[~single], ends[~single])], pa.string()))
        if held:
            yield part(pa.array(["\n".join(held)]), owner)

    path = new_work_path(spark, "records")
    lines.mapInArrow(cut, _FRAGMENTS).write.parquet(path)
    stored = spark.read.parquet(path)
    parts = stored.where("begun IS NOT NULL").groupBy("file", "begun").agg(F.sort_array(F.collect_list(F.struct("block", "record"))).alias("parts"))
    crossing = parts.select(F.array_join(F.col("parts.record"), "\n").alias("record"))
    whole = stored.where("begun IS NULL").select("record").unionAll(crossing)
    return whole.select(F.regexp_replace("record", r"\r\z", "").alias("record")).where(F.trim("record") != "")
