"""Headered CSV export for BI tools, and typed read-back.

Options are chosen so that written values read back unchanged: quotes are
escaped by doubling, leading and trailing blanks are kept, a null is an empty
field and an empty text is ``""``, timestamps keep microseconds.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from delayscope.sources.headered_text import spans_lines
from delayscope.sources.publish import read_text, replace_text

MANIFEST = "MANIFEST"

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}


# On reading, an unquoted empty field is null and a quoted one ("") is an
# empty text.  The reader reports unquoted empty fields as ``nullValue``, so
# a value that never occurs in data is used for it.
UNQUOTED_EMPTY = "\u0000"
READ_BACK_OPTIONS = dict(CSV_OPTIONS, nullValue=UNQUOTED_EMPTY)


def write_csv(df: DataFrame, path: str) -> None:
    """Replace ``path`` with ``df`` as a folder of headered CSV parts."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read an exported CSV folder, typed by ``schema`` or all as text."""
    reader = spark.read.options(**READ_BACK_OPTIONS).option("multiLine", str(spans_lines(spark, path)).lower())
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    return reader.csv(path)


def exported_row_counts(spark: SparkSession, outputs: dict[str, tuple[str, T.StructType]], label: str = "file") -> DataFrame:
    """One row per written CSV output with its row count, read back from disk."""
    parts = [
        read_csv(spark, path, schema).groupBy().count().selectExpr(f"'{name}' AS {label}", "count AS n_rows")
        for name, (path, schema) in outputs.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def write_exports(tables: dict[str, DataFrame], folder: str) -> dict[str, tuple[str, T.StructType]]:
    """Write each table as CSV below ``folder``, with a manifest of their schemas and row counts.

    The manifest comes last, so a folder that has one is complete.  Rows are
    counted while they are written.  Returns path and schema by name.
    """
    about = {}
    for name, df in tables.items():
        seen = Observation()
        write_csv(df.observe(seen, F.count(F.lit(1)).alias("rows")), f"{folder}/{name}")
        about[name] = {"rows": seen.get["rows"], "schema": df.schema.jsonValue()}
        spark = df.sparkSession
    replace_text(spark, folder, MANIFEST, json.dumps(about, indent=1))
    return {name: (f"{folder}/{name}", df.schema) for name, df in tables.items()}


def exports(spark: SparkSession, folder: str) -> dict[str, tuple[int, T.StructType]]:
    """Row count and schema of each table that ``write_exports`` left in a folder."""
    about = json.loads(read_text(spark, folder, MANIFEST) or "{}")
    return {name: (entry["rows"], T.StructType.fromJson(entry["schema"])) for name, entry in about.items()}


def read_export(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A written table with its types, as the manifest states them."""
    found = exports(spark, folder)
    if name not in found:
        raise FileNotFoundError(f"{folder} has no finished export {name}")
    return read_csv(spark, f"{folder}/{name}", found[name][1])
