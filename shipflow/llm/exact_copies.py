"""Exact copies through a persistent index of text digests.

The index is a table bucketed and sorted by digest. A new batch of documents is
grouped by digest, its groups are compared with the index by a sort-merge
anti-join that leaves the index where it lies, and unseen digests are appended.
Everything runs as DataFrame operations.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipflow.llm.tables import as_before, kept, text_or_empty, with_own
from shipflow.runs import run_folder

BUCKETS = 64


def text_digest() -> Column:
    """SHA-256 of the text with A-Z in lower case; a null text counts as empty."""
    folded = F.translate(text_or_empty(), string.ascii_uppercase, string.ascii_lowercase)
    return F.unhex(F.sha2(folded.cast("binary"), 256))


class DigestIndex:
    """Digests of every text accepted so far, with the id of the document that stands for it."""

    def __init__(self, spark: SparkSession, table: str, buckets: int = BUCKETS):
        """``table`` names a catalog table of an earlier run, or one to make in the shared run folder."""
        self.spark, self.table, self.buckets = spark, table, buckets
        if not spark.catalog.tableExists(table):
            self._append(spark.createDataFrame([], "digest binary, keep_id bigint"), path=run_folder(spark, "digests"))

    @classmethod
    def new(cls, spark: SparkSession, buckets: int = BUCKETS) -> DigestIndex:
        """An empty index under a name of its own."""
        return cls(spark, f"text_digests_{uuid.uuid4().hex}", buckets)

    def _append(self, rows: DataFrame, **options: str) -> None:
        writer = rows.write.format("parquet").mode("append").options(**options)
        writer.bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(self.table)

    def admit(self, docs: DataFrame) -> DataFrame:
        """Add a batch of documents and say for each row whether it stays.

        Returns doc_id, digest, keep_id (the document that stands for the
        text), group_size (rows of this batch with the text), kept, and
        repeats (rows that share both the text and the id that stays). Of
        equal texts in the batch the largest doc_id stays, unless an earlier
        batch had the text; then none does. Null ids rank lowest, and rows
        that repeat both id and text get the same answer. Admitting a batch
        again gives the same answers, so a failed run can be repeated.
        """
        rows = kept(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_digest().alias("digest")), "batch")
        groups = (
            rows.groupBy("digest", "doc_id").agg(F.count("*").alias("n"))
            .groupBy("digest").agg(F.max(F.struct("doc_id", "n")).alias("top"), F.sum("n").alias("group_size"))
        )
        groups = kept(groups.select("digest", "group_size", F.col("top.doc_id").alias("batch_id"), F.col("top.n").alias("repeats")), "groups")
        fresh = groups.hint("merge").join(self.spark.table(self.table), "digest", "left_anti")
        self._append(kept(fresh.select("digest", F.col("batch_id").alias("keep_id")), "fresh"))
        stands = kept(groups.hint("merge").join(self.spark.table(self.table), "digest"), "standing")
        return rows.join(stands, "digest").select(
            "doc_id", "digest", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "repeats"
        )


def drop_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The documents that stay, with their columns as they were; rows that repeat id and text leave one row."""
    verdict = index.admit(docs).where("kept").select("doc_id", "digest", "repeats").dropDuplicates(["doc_id", "digest"])
    return one_row_each(docs, text_digest(), verdict)


def one_row_each(docs: DataFrame, digest: Column, verdict: DataFrame) -> DataFrame:
    """The documents that ``verdict`` names by doc_id and digest, one row of each, with their columns as they were.

    ``repeats`` says how many rows of ``docs`` share both.
    """
    rows = with_own(docs, own_id=F.col("doc_id").cast("bigint"), own_digest=digest)
    stay = rows.join(verdict, F.col("own_id").eqNullSafe(F.col("doc_id")) & (F.col("own_digest") == F.col("digest")))
    again = stay.where("repeats > 1").dropDuplicates(["own_id", "own_digest"])
    return as_before(stay.where("repeats = 1").unionByName(again), docs)
