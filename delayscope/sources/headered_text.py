"""Headered CSV text: a file, or a folder of parts, read by header name.

Text is first scanned line by line for each part's header and for quoted values
that may go on in the next line.  Tables that hold such values are cut into
records first (see ``records``).  Either way all blocks of a file are read side
by side.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from delayscope.sources.records import ends_inside, read_records

BOM = "\ufeff"
READ_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "encoding": "UTF-8",
    # An unquoted empty field is null, a quoted "" stays an empty text.
    "nullValue": "\u0000",
}


def _open_quote() -> Column:
    """A line with an odd number of quotes begins or ends a value of several lines."""
    return F.length(F.regexp_replace("value", '[^"]', "")) % 2 == 1


def spans_lines(spark: SparkSession, path: str) -> bool:
    """Whether a quoted value of the text may go on in the next line."""
    return not spark.read.text(path).where(_open_quote()).isEmpty()


def read_headered_text(spark: SparkSession, path: str) -> DataFrame:
    """All columns as exact text, in the order of the first part's header.

    Parts may order their columns differently; a column that a part lacks is
    null in its rows.  A byte-order mark is not part of the first name.
    """
    # The first line of a part: its earliest block is read by one task, in order.
    place = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    lines = spark.read.text(path).select("value", "_metadata.file_path", place.alias("place"))
    parts = lines.groupBy("file_path").agg(F.min_by("value", "place").alias("header"), F.max(_open_quote()).alias("open"))
    layouts = parts.groupBy("header").agg(F.sort_array(F.collect_list("file_path")).alias("files"), F.max("open").alias("open")).collect()
    if len(layouts) < 2:
        return _read(spark, path, any(r.open for r in layouts), layouts[0].header if layouts else "")
    # Spark names the files of rows as encoded addresses.
    tables = [_read(spark, [unquote(f) for f in r.files], r.open, r.header) for r in sorted(layouts, key=lambda r: r.files[0])]
    out = tables[0]
    for table in tables[1:]:
        out = out.unionByName(table, allowMissingColumns=True)
    return out


def _read(spark: SparkSession, paths: str | list[str], open_quotes: bool, header: str) -> DataFrame:
    # A header that itself takes several lines needs its file whole.
    whole_files = open_quotes and (ends_inside(header.removeprefix(BOM), False) or not header.strip())
    df = spark.read.options(**READ_OPTIONS).option("multiLine", str(whole_files).lower()).csv(paths)
    names = [c.removeprefix(BOM) for c in df.columns]
    if not open_quotes or whole_files:
        return df.toDF(*names)
    fields = [f"c{i}" for i in range(len(names))]
    parsed = F.from_csv("record", ", ".join(f"{f} string" for f in fields), dict(READ_OPTIONS, multiLine="true"))
    return read_records(spark, paths).select(parsed.alias("r")).select(*[F.col(f"r.{f}").alias(name) for f, name in zip(fields, names)])


def exact_cast(name: str, kind: T.DataType, parsed: Column | None = None) -> Column:
    """A text column as ``kind``; text other than blanks that is no such value fails the job.

    ``parsed`` is the value where a plain cast would not do.
    """
    text = F.col(f"`{name}`")
    if parsed is None:
        parsed = text.try_cast(kind)
        if isinstance(kind, T.IntegerType):  # also whole numbers written like 1.0
            number = text.try_cast("double")
            parsed = F.coalesce(parsed, F.when(number == F.floor(number), number.try_cast(kind)))
    message = F.concat(F.lit(f"column {name} holds text that is no {kind.simpleString()}: "), text)
    return F.when(parsed.isNotNull() | text.isNull() | (F.trim(text) == ""), parsed).otherwise(F.raise_error(message).cast(kind)).alias(name)
