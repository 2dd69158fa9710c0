"""Prepare a corpus for training: the stages from raw documents to token files.

Every stage takes ``(spark, docs, tables_dir)`` and returns documents, except
the last, which reports the token files it wrote.  ``run`` applies the stages
in order and keeps each one's result in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from delayscope.llm.queries import (
    keep_civil_documents,
    keep_one_of_each_near_duplicate,
    keep_uncontaminated_documents,
    mix_documents,
    read_table,
    write_documents_as_tokens,
)
from delayscope.session import new_work_path

STAGES = [
    ("toxicity", keep_civil_documents),
    ("near duplicates", keep_one_of_each_near_duplicate),
    ("benchmark decontamination", keep_uncontaminated_documents),
    ("source mix", mix_documents),
    ("token files", write_documents_as_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = new_work_path(spark, f"corpus/{number}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
