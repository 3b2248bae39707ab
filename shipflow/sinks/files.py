"""Partitioned table sinks.

Outputs are written partitioned by batch date (and merchant where the desk
files them per merchant) with dynamic partition overwrite, so rerunning one
date replaces only that date's partitions and leaves other dates alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipflow.runs import kept

MAX_RECORDS_PER_FILE = 5_000_000


def write_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str],
                      fmt: str = "parquet", sort_cols: Sequence[str] = ()) -> None:
    """Write ``df`` under ``path``, replacing only the partitions it has rows for.

    With ``sort_cols`` (the pick order) rows are range-partitioned on the
    partition and sort columns and sorted inside each task, so every file
    holds a contiguous, ordered run and a large partition is split across
    tasks.  Otherwise Spark rebalances the rows by partition value: a value with
    few rows gets one file, and one with a large share of all rows is split over
    many tasks.  Files are capped at ``MAX_RECORDS_PER_FILE`` rows.
    """
    out = df
    if sort_cols:
        keys = [*partition_cols, *sort_cols]
        out = df.repartitionByRange(*[F.col(c) for c in keys]).sortWithinPartitions(*keys)
    elif partition_cols:
        out = df.hint("rebalance", *partition_cols)
    writer = (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    )
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.format(fmt).save(path)


def write_replacing_dates(df: DataFrame, dates: DataFrame, path: str, fmt: str = "parquet",
                          partition_cols: Sequence[str] = ("batch_date",),
                          sort_cols: Sequence[str] = ()) -> None:
    """Write a table so that every date in ``dates`` is replaced as a whole.

    A dynamic overwrite only touches partitions that receive rows, so a
    merchant that was withdrawn would keep its old rows.  Each stored partition of
    the dates, and each date itself where the table is cut by date alone,
    therefore gets one marker row with ``entry_present`` false;
    :func:`read_present` leaves the markers out.
    """
    out = df.withColumn("entry_present", F.lit(True))
    markers = dates.select("batch_date").distinct()
    if len(partition_cols) > 1:
        stored = _stored_partitions(out, path, fmt, partition_cols)
        # The stored partitions are listed before any of them is replaced.
        markers = None if stored is None else kept(stored.join(markers, "batch_date", "left_semi"), "stored")
    if markers is not None:
        out = out.unionByName(markers.withColumn("entry_present", F.lit(False)), allowMissingColumns=True)
    write_partitioned(out, path, partition_cols, fmt, sort_cols)


def _stored_partitions(table: DataFrame, path: str, fmt: str, partition_cols: Sequence[str]) -> DataFrame | None:
    """The partitions of a stored table, or None where nothing has been written yet.

    They are read with the types of the new rows: left to guess, Spark takes a
    merchant called 007 for the number 7.
    """
    try:
        stored = table.sparkSession.read.schema(table.schema).format(fmt).load(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return stored.select(*partition_cols).distinct()


def read_present(spark, path: str, fmt: str = "parquet", like: DataFrame | None = None) -> DataFrame:
    """Read a table written by :func:`write_replacing_dates`, without the markers.

    With ``like`` the result has that table's columns, in its order and with its types.
    """
    reader = spark.read.format(fmt)
    if like is None:
        return reader.load(path).filter(F.col("entry_present")).drop("entry_present")
    stored = reader.schema(like.withColumn("entry_present", F.lit(True)).schema).load(path)
    return stored.filter(F.col("entry_present")).select(*like.columns)


SORTED_ORDERS_SCHEMA = (
    "row_id bigint, order_id string, sku string, quantity int, lane string, broker string, "
    "carrier string, tracking_number string, pick_seq int, item_label string, "
    "shipment_weight decimal(21,3), entry_present boolean, batch_date date, merchant string"
)


def read_sorted_orders(spark, path: str) -> DataFrame:
    """Sorted orders written per (batch_date, merchant), with their declared types."""
    cols = ["row_id", "batch_date", "merchant", "order_id", "sku", "quantity", "lane", "broker",
            "carrier", "tracking_number", "pick_seq", "item_label", "shipment_weight"]
    stored = spark.read.schema(SORTED_ORDERS_SCHEMA).parquet(path)
    return stored.filter(F.coalesce("entry_present", F.lit(True))).select(*cols)
