"""Corpus jobs ``job(spark, tables_dir)`` with their production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delayscope.llm.chat import conversation_digests, format_conversations
from delayscope.llm.decontaminate import drop_leaks, find_leaks
from delayscope.llm.hard_negatives import mine_hard_negatives
from delayscope.llm.joins import without
from delayscope.llm.language_model import score_documents
from delayscope.llm.long_repeats import remove_long_repeats
from delayscope.llm.mixing import mix_sources, mixed_documents
from delayscope.llm.secrets import find_secrets
from delayscope.llm.simhash import near_duplicates
from delayscope.llm.token_files import token_checksums, write_token_files
from delayscope.llm.tokens import count_tokens
from delayscope.llm.topk import top_k_neighbours
from delayscope.llm.toxicity import toxicity, train
from delayscope.session import new_work_path

TOKENIZER = "byte_bpe_50k.json"
#: Tokens that fit the context of the model the corpus is for.
CONTEXT_TOKENS = 1024
#: Near duplicates: words of a shingle, and bits in which fingerprints of copies may differ.
SHINGLE_WORDS = 3
MAX_DIFFERING_BITS = 2
#: Score from which a document counts as toxic.
TOXIC_SCORE = 0.7


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str = TOKENIZER) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def run_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens per document, and whether it exceeds the model's context."""
    counts = count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file())
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def run_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token ids, read the files back and report each document's place and checksum."""
    path = new_work_path(spark, "token_files")
    write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_file())
    return token_checksums(spark, path)


def run_simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), SHINGLE_WORDS, MAX_DIFFERING_BITS)


def run_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words each document gives to a mix of all sources by weight."""
    return mix_sources(read_table(spark, tables_dir, "documents")).words_taken()


def run_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a copy of a benchmark item, with the copy's score and place."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def _toxicity_scores(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Scores of a model that never saw the labels of every third document (by checksum of its id)."""
    model = train(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"), ~_held_out(3))
    return toxicity(docs, model)


def _held_out(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 1


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, and whether its label was held out of training."""
    scores = _toxicity_scores(spark, read_table(spark, tables_dir, "documents"), tables_dir)
    return scores.select("doc_id", _held_out(3).alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def keep_civil_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity is below the limit.

    Null and empty texts are scored like others.  Of rows that repeat an id, all
    go if one is toxic; rows with a null id stay.
    """
    return without(docs, _toxicity_scores(spark, docs, tables_dir).where(F.col("score") >= TOXIC_SCORE))


def keep_one_of_each_near_duplicate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each component of near duplicates the document with the smallest id.

    Texts without words (null, empty, blank) are duplicates of each other.  Rows
    with the same id are one document, and rows with a null id stay.
    """
    groups = near_duplicates(docs, SHINGLE_WORDS, MAX_DIFFERING_BITS)
    return without(docs, groups.where("doc_id <> component_id"))


def keep_uncontaminated_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a copy of a benchmark item.

    Null and empty texts hold none.  Of rows that repeat an id, all go if one
    holds a copy; rows with a null id stay.
    """
    return drop_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def mix_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents, cut and repeated so that sources reach their target weights.

    Documents without words (null, empty, blank) drop out, and rows that repeat
    an id are one document.  A null source is a source of its own.
    """
    return mixed_documents(docs, mix_sources(docs))


def write_documents_as_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the documents as token files and report each one's place and checksum.

    A null or empty text is only its end.  Every row is written, repeated ones too.
    """
    path = new_work_path(spark, "token_files")
    write_token_files(docs, path, tokenizer_file())
    return token_checksums(spark, path)


def run_nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return top_k_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def formatted_conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, store them, and report what reads back from the stored text."""
    path = new_work_path(conversations.sparkSession, "formatted_conversations")
    format_conversations(conversations).write.parquet(path)
    return conversation_digests(conversations.sparkSession.read.parquet(path))


def run_language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document, and whether it was held out of training."""
    scores = score_documents(read_table(spark, tables_dir, "documents"), ~_held_out(5))
    return scores.select("doc_id", _held_out(5).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def run_long_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document loses when strings of 400 bytes may occur only once."""
    return remove_long_repeats(read_table(spark, tables_dir, "documents"), 400).drop("kept")


def run_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, a digest of what the patterns find, and all spans."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    written = F.transform("secrets", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    by_pattern = F.transform(F.filter("secrets", lambda s: s["kind"] != "random"), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, ("assign", "access", "hex")),
        F.sha2(F.array_join(by_pattern, ",").cast("binary"), 256).alias("base_sha256"),
        F.array_join(written, ",").alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"),
    )


def hard_negatives(vectors: DataFrame) -> DataFrame:
    """Three hard negatives for each of the five nearest vectors of the same label, for every fiftieth vector."""
    return mine_hard_negatives(vectors, F.col("vec_id") % 50 == 0)
