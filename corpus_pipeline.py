"""From raw documents to token ids: the stages that clean a text corpus for training.

Each stage takes the documents that the one before it kept. All but the last
return them with their columns as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipflow.llm import bpe, decontamination, exact_copies, language_id, near_copies
from shipflow.llm.tables import as_before, kept, read_table, with_own


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters, and those that fit none of the corpus's languages.

    A text fits a language whose tree codes it in fewer bits than its bytes need
    without one. If no document names its language, all with letters stay.
    """
    trees = language_id.ContextTrees.fit(docs)
    if not trees.langs:
        return docs.where(language_id.has_letters())
    rows = with_own(docs, text=F.col("text"))  # documents may have columns named like the answer's
    known = language_id.identify(rows, trees, rows.columns[:-1], most_bits=language_id.PLAIN_BITS)
    return as_before(known.where(F.col("lang_pred") != language_id.UNDETERMINED), docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_copies.drop_copies(docs, exact_copies.DigestIndex.new(spark))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain passages of the benchmark."""
    return decontamination.drop_leaks(docs, read_table(spark, folder, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    coded = bpe.encode_and_decode(docs, bpe.build_model(bpe.rank_path()), keep_text=True)
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return coded.select("doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"), "token_ids", same.alias("decodes"))


STAGES = [
    ("language ID", keep_known_languages),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("byte BPE", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is written before the next one reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = kept(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
