"""The package's operations applied to a data folder's tables, one function (spark, folder) each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipflow.llm import (
    bpe,
    decontamination,
    exact_copies,
    language_id,
    licenses,
    near_copies,
    repeated_passages,
    shared_shingles,
    source_audit,
    toxicity,
)
from shipflow.llm.tables import fold, read_table


def encode_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of each document's ids and of the bytes decoded from them."""
    coded = bpe.encode_and_decode(read_table(spark, folder, "documents"), bpe.build_model(bpe.rank_path()))
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def score_corpus_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learned from the labels of four fifths of them."""
    docs = read_table(spark, folder, "documents")
    learn = docs.where(fold(5) != 0)
    scored = toxicity.score_toxicity(docs, toxicity.learn_grammar(learn, read_table(spark, folder, "labels")))
    held_out = F.coalesce(fold(5) == 0, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "toxic_clauses")


def identify_corpus_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from two thirds of them."""
    docs = read_table(spark, folder, "documents")
    trees = language_id.ContextTrees.fit(docs.where(fold(3) != 1))
    held_out = F.coalesce(fold(3) == 1, F.lit(False))
    return language_id.identify(docs, trees, ["doc_id"]).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def drop_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, which one of its exact copies stays."""
    index = exact_copies.DigestIndex.new(spark)
    answers = index.admit(read_table(spark, folder, "documents"))
    return answers.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def link_corpus_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to, and how many other texts it is linked to."""
    return near_copies.link_near_copies(read_table(spark, folder, "documents")).select("doc_id", "class_id", "n_links", "copies")


def find_corpus_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain passages of benchmark items, one row per pair."""
    leaks = decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return leaks.select("doc_id", "item_id", "overlap_words", "equal_words")


def remove_corpus_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once all repeated passages of 200 bytes are cut out."""
    rest = repeated_passages.remove_repeats(read_table(spark, folder, "documents"))
    return rest.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("rest", 256).alias("kept_sha256"))


def find_corpus_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that carry a licence notice, with the licences named."""
    return licenses.find_licenses(read_table(spark, folder, "documents"))


def link_corpus_by_shingles(spark: SparkSession, folder: str) -> DataFrame:
    """The group that each document belongs to by shared three-word shingles; the group's first document is kept."""
    linked = shared_shingles.link_by_shingles(read_table(spark, folder, "documents"))
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))
    return linked.select("doc_id", "n_shingles", "component_id", kept.alias("kept"))


def audit_corpus_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's words diverge from those of the other sources and of its language."""
    return source_audit.audit_sources(read_table(spark, folder, "documents"))
