"""All-or-nothing publication of a set of outputs.

A refresh writes every output into a fresh run folder and, only when all of
them are written, points ``CURRENT`` at that folder (written to a temporary
name and renamed, so readers see the old or the new pointer, never half of
one).  A run stopped midway leaves an unreferenced folder; a restart writes a
new one and publishes it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

POINTER = "CURRENT"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def new_run_folder(root: str) -> str:
    return f"{root.rstrip('/')}/run-{uuid.uuid4().hex}"


def replace_text(spark: SparkSession, root: str, name: str, text: str) -> None:
    """Replace a small text file at once: readers see the old text or the new."""
    jvm = spark.sparkContext._jvm
    fs, _ = _fs(spark, root)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/.{name}.{uuid.uuid4().hex}")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    final = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}")
    # One rename that replaces the old pointer; it fails loudly if it cannot.
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(final.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(tmp), fs.makeQualified(final), options)


def read_text(spark: SparkSession, root: str, name: str) -> str | None:
    """The text that ``replace_text`` wrote last; None before that."""
    fs, path = _fs(spark, f"{root.rstrip('/')}/{name}")
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return text


def publish(spark: SparkSession, root: str, run_folder: str) -> None:
    replace_text(spark, root, POINTER, run_folder.rsplit("/", 1)[-1])


def current_run_folder(spark: SparkSession, root: str) -> str | None:
    name = read_text(spark, root, POINTER)
    return name and f"{root.rstrip('/')}/{name}"
