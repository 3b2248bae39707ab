"""Document lengths in flat files of token ids that have no index.

The files hold nothing but ids, with a separator after each document. Blocks of
a file are searched for separators side by side. A prefix scan over the blocks'
results, in two levels, then says how many documents lie before each block and
where the last one ended, which joins documents that cross block borders.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipflow.llm.tables import kept
from shipflow.runs import filesystem, ship_code

BLOCK_BYTES = 4 << 20
_GROUP = 1024  # blocks scanned together


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's files and their sizes: file, n_bytes."""
    import pyarrow.fs as pafs

    fs, path = filesystem(folder)
    prefix = folder.rstrip("/")
    found = [(f"{prefix}/{info.base_name}", info.size) for info in fs.get_file_info(pafs.FileSelector(path)) if info.is_file]
    return spark.createDataFrame(found, "file string, n_bytes bigint")


def find_documents(files: DataFrame, separator: int, token_type: str = "<u2", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Documents in token files: file, document (from 0), first_token and n_tokens, without the separator.

    Tokens after a file's last separator are a document too; nothing follows a
    separator that ends the file. Two separators in a row enclose an empty
    document, and an empty file has none.
    """
    ship_code(files.sparkSession)
    width = np.dtype(token_type).itemsize
    step = max(block_bytes // width, 1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                fs, path = filesystem(row["file"])
                with fs.open_input_file(path) as source:
                    tokens = np.frombuffer(source.read_at(step * width, row["block"] * step * width), token_type)
                ends = row["block"] * step + np.flatnonzero(tokens == separator)
                yield pa.record_batch([pa.array([row["file"]]), pa.array([row["block"]]), pa.array([ends], pa.list_(pa.int64()))], ["file", "block", "ends"])

    size = F.floor(F.col("n_bytes") / width)
    blocks = files.where(size > 0).select("file", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((size - 1) / step))).alias("block"))
    spread = blocks.repartition(blocks.sparkSession.sparkContext.defaultParallelism * 4, "file", "block")
    found = kept(spread.mapInArrow(search, "file string, block bigint, ends array<bigint>"), "separators")

    part = found.select("file", "block", F.floor(F.col("block") / _GROUP).alias("group"), F.size("ends").alias("n"), F.array_max("ends").alias("last"))
    groups = part.groupBy("file", "group").agg(F.sum("n").alias("n"), F.max("last").alias("last"))
    before = Window.partitionBy("file").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.select("file", "group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("docs_before"), F.coalesce(F.max("last").over(before), F.lit(-1)).alias("end_before"))
    inside = Window.partitionBy("file", "group").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    part = part.select("file", "block", "group", F.coalesce(F.sum("n").over(inside), F.lit(0)).alias("n"), F.coalesce(F.max("last").over(inside), F.lit(-1)).alias("last"))
    offsets = part.join(groups, ["file", "group"]).select("file", "block", (F.col("n") + F.col("docs_before")).alias("document"), F.greatest("last", "end_before").alias("end"))

    starts = F.transform("ends", lambda e, i: F.when(i == 0, F.col("end")).otherwise(F.get("ends", i - 1)) + 1)
    closed = found.join(offsets, ["file", "block"]).select("file", "document", F.posexplode(F.arrays_zip(starts.alias("start"), F.col("ends").alias("stop"))).alias("i", "span"))
    closed = closed.select("file", (F.col("document") + F.col("i")).alias("document"), F.col("span.start").alias("first_token"), (F.col("span.stop") - F.col("span.start")).alias("n_tokens"))
    total = found.groupBy("file").agg(F.sum(F.size("ends")).cast("bigint").alias("document"), (F.coalesce(F.max(F.array_max("ends")), F.lit(-1)) + 1).alias("first_token"))
    rest = total.join(files.select("file", size.alias("tokens")), "file").where("tokens > first_token")
    return closed.unionByName(rest.select("file", "document", "first_token", (F.col("tokens") - F.col("first_token")).alias("n_tokens")))
