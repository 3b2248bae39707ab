"""Reading a data folder's tables and keeping intermediate ones in the shared run folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipflow.runs import run_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def kept(table: DataFrame, name: str) -> DataFrame:
    """The table, written to a new shared folder and read again, so that later steps never recompute it."""
    path = run_folder(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def with_own(docs: DataFrame, **own: Column) -> DataFrame:
    """The documents with columns named c0, c1 ... and the given ones, so that none can clash; see :func:`as_before`."""
    return docs.select("*", *own.values()).toDF(*[f"c{i}" for i in range(len(docs.columns))], *own)


def as_before(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from rows that :func:`with_own` made of it, under their names."""
    return rows.select(*[F.col(f"c{i}").alias(name) for i, name in enumerate(docs.columns)])


def fold(parts: int) -> Column:
    """The part of 0 to ``parts`` - 1 that a document falls in, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


#: Marks of :func:`likely_in`: 4 MB of bits, however many keys there are.
_MARKS = 1 << 25


def likely_in(rows: DataFrame, wanted: DataFrame, *key: str) -> DataFrame:
    """The rows whose key is in ``wanted`` and a few others, found where the rows lie.

    It thins out wide rows before a shuffle; an exact join has to follow. Each
    key marks one bit of a bitmap, which is broadcast. More keys mean that more
    other rows remain, but no wanted row is ever lost. Nulls equal nulls.
    """
    place = F.pmod(F.xxhash64(*key), F.lit(_MARKS))
    marks = wanted.select(F.bitmap_bucket_number(place).alias("_part"), F.bitmap_bit_position(place).alias("_bit")).repartition("_part")
    marks = marks.groupBy("_part").agg(F.bitmap_construct_agg("_bit").alias("_marks"))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_marks", F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = rows.withColumn("_part", F.bitmap_bucket_number(place)).join(F.broadcast(marks), "_part")
    return marked.where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(*rows.columns)


def text_or_empty() -> Column:
    """The document's text, empty where it is null."""
    return F.coalesce(F.col("text"), F.lit(""))


def most_frequent(table: DataFrame, count: str, most: int) -> DataFrame:
    """The rows with the largest counts, at most ``most``; rows with about the same count are in or out together.

    A histogram of at most some thousand counts gives the least count, so
    nothing is sorted and no task or driver sees more than the result.
    """
    size = F.floor(F.log2(F.col(count).cast("double")) * 16)
    histogram = table.where(F.col(count) > 0).groupBy(size.alias("size")).count().collect()
    total, least = 0, float("inf")
    for row in sorted(histogram, key=lambda r: -r["size"]):
        total += row["count"]
        if total > most:
            break
        least = row["size"]
    return table.where((F.col(count) > 0) & (size >= least))


def sampled(table: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` rows, picked by a hash of their key, or all if there are fewer."""
    share = most / max(table.count(), 1)
    return table if share >= 1 else table.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(share * (1 << 30)))
