"""Find secrets in texts, and tell live credentials from copied examples by who holds them.

Three patterns find what is written like a secret: assigned passwords and keys,
access key ids and long hexadecimal strings.  A fourth collects other strings
that look random, most of which are harmless.  Over the whole corpus, each
string's hash is counted by the distinct repositories and owners that hold it.
A string in the texts of many owners is an example that people copy; one that
only its owner has may be in use.  Random-looking strings count as secrets only
if they are such.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delayscope.llm.joins import join_by_key
from delayscope.llm.tokens import balanced
from delayscope.session import new_work_path

#: Kinds of secrets, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
#: A secret found with this many owners, or less widely but in many repositories, is a copied example.
MOST_OWNERS = 3
MOST_REPOSITORIES = 10

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ASSIGNED_CHARS = 12
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_RANDOM = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Passes every text with a secret, and some others.
_MAY_HOLD = r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=])|AKIA[A-Z0-9]{14}|[0-9a-f]{16}|[A-Za-z0-9+/_=-]{20}"""
_DIFFERENT_CHARS = 12
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("value", pa.int64())]))
SCAN_BYTES = 16 << 20


def _looks_random(text: str) -> bool:
    kinds = any(map(str.islower, text)), any(map(str.isupper, text)), any(map(str.isdigit, text))
    return all(kinds) and len(set(text)) >= _DIFFERENT_CHARS


def candidates(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind, end, secret string) of everything in a text that may be a secret, in order."""
    found = [(m.start(), 0, m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= _ASSIGNED_CHARS]
    found += [(m.start(), kind, m.end(), m[0]) for kind, pattern in ((1, _ACCESS), (2, _HEX)) for m in pattern.finditer(text)]
    found.sort()
    starts, reach = [f[0] for f in found], list(accumulate((f[2] for f in found), max))
    for m in _RANDOM.finditer(text):
        before = bisect_left(starts, m.end())
        if _looks_random(m[0]) and not (before and reach[before - 1] > m.start()):
            found.append((m.start(), 3, m.end(), m[0]))
    return sorted(found)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    row = TaskContext.get().partitionId() << 33
    for whole in batches:
        for batch in balanced(whole, 1, SCAN_BYTES):
            may = pc.fill_null(pc.match_substring_regex(batch.column(1), _MAY_HOLD), False)
            spans = [
                [(start, kind, end, xxhash.xxh64_intdigest(value) - (1 << 63)) for start, kind, end, value in candidates(text.as_py())] if some else []
                for text, some in zip(batch.column(1), may.to_pylist())
            ]
            rows = pa.array(range(row, row + batch.num_rows), pa.int64())
            row += batch.num_rows
            spans = pa.array([[dict(zip(("start", "kind", "end", "value"), s)) for s in own] for own in spans], _SPANS)
            yield pa.RecordBatch.from_arrays([batch.column(0), rows, *batch.columns[2:], spans], names=["id", "row", "repository", "owner", "spans"])


def find_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source", id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Secrets of every whole text: id and ``secrets``, an array in the order of the text.

    Each secret has its ``start`` and ``end`` (characters, end exclusive),
    ``kind``, the number of ``repositories`` and ``owners`` whose texts hold the
    same string, and ``live``, false for widely copied examples.  Assigned
    values, access keys and hexadecimal strings are always listed, random-looking
    strings only if live.  A null or empty text has no secrets, a null
    repository or owner counts as one more, repeated rows are listed one by one,
    and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    path = new_work_path(spark, "secrets")
    narrow = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.xxhash64(repository).alias("repository"), F.xxhash64(owner).alias("owner"))
    spans = "array<struct<start: long, kind: int, end: long, value: long>>"
    kind = narrow.schema["id"].dataType.simpleString()
    narrow.mapInArrow(_scan, f"id {kind}, row long, repository long, owner long, spans {spans}").write.parquet(f"{path}/found")
    found = spark.read.parquet(f"{path}/found")

    some = found.where(F.size("spans") > 0)
    some.select("row", "repository", "owner", F.explode("spans").alias("s")).select("row", "repository", "owner", "s.*").write.parquet(f"{path}/spans")
    single = spark.read.parquet(f"{path}/spans")
    holders = single.groupBy("value").agg(F.countDistinct("repository").alias("repositories"), F.countDistinct("owner").alias("owners"))
    copied = (F.col("owners") > MOST_OWNERS) | ((F.col("owners") > 1) & (F.col("repositories") > MOST_REPOSITORIES))
    judged = join_by_key(single.select("row", "start", "kind", "end", "value"), holders, "value").withColumn("live", ~copied)
    judged = judged.where(F.col("live") | (F.col("kind") < KINDS.index("random")))
    listed = judged.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end", "repositories", "owners", "live"))).alias("secrets"))
    names = F.array(*map(F.lit, KINDS))

    def named(secret: Column) -> Column:
        kept = (secret[c].alias(c) for c in ("repositories", "owners", "live"))
        return F.struct(secret["start"].alias("start"), secret["end"].alias("end"), F.element_at(names, secret["kind"] + 1).alias("kind"), *kept)

    listed = listed.select("row", F.transform("secrets", named).alias("secrets"))
    none = F.array().cast(listed.schema["secrets"].dataType)
    with_spans = some.select("id", "row").join(listed, "row", "left").select("id", F.coalesce("secrets", none).alias("secrets"))
    return with_spans.unionAll(found.where(F.size("spans") == 0).select("id", none.alias("secrets"))).withColumnRenamed("id", id_column)
