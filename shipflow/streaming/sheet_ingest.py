"""Continuous ingest of order sheets into routed, sorted orders.

Sheets land in a folder as they are received: each sheet's rows first under
``{landing}/lines/batch_date=D/sheet_id=N/``, then its header record under
``{landing}/sheets/``, which is what the stream watches.  Each micro-batch:

1. records the newly arrived sheet records under ``{out}/_state/sheets/``,
   one folder per epoch, cut by date, and overwritten if the epoch is replayed;
2. quarantines the rejects of the new sheets' rows under ``{out}/rejects/``,
   one folder per epoch likewise;
3. recomputes the prepare job for the batch dates those sheets belong to, from
   every sheet of those dates that has arrived so far, and replaces those
   dates' partitions of ``{out}/sorted_orders/``.

A late sheet is applied to its date: it can add the broker column, which
changes the water rule and so the lanes and pick order of lines that were
routed before it came.  Every write is keyed by epoch or by date, so a replay
after a failure rewrites the same files, and the stream's checkpoint makes a
restart resume after the last committed batch without loss or repeats.  The
result once every sheet has arrived equals the batch prepare job.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shipflow.operators import clean
from shipflow.plans.prepare import MultiPrepare
from shipflow.runs import kept, temporary_tables
from shipflow.schemas import ORDER_LINES, SHEET_FILES
from shipflow.sinks.files import read_sorted_orders, write_partitioned


def days_of(batch: DataFrame) -> list[date]:
    """The batch dates that a micro-batch touches: a few days, as a stream takes a few files at a time."""
    return [row[0] for row in batch.select("batch_date").distinct().collect()]


def arrived_sheets(spark: SparkSession, out: str) -> DataFrame:
    """Every sheet record the stream has taken in so far, stored by epoch and batch date."""
    return spark.read.schema(SHEET_FILES).parquet(f"{out}/_state/sheets").select(*[f.name for f in SHEET_FILES.fields])


def landed_lines(spark: SparkSession, landing: str) -> DataFrame:
    """Rows of all landed sheets, partitioned on disk by batch date and sheet."""
    return spark.read.schema(ORDER_LINES).parquet(f"{landing}/lines").select(
        *[f.name for f in ORDER_LINES.fields]
    )


def process_sheet_batch(batch: DataFrame, epoch: int, landing: str, out: str,
                        catalog: DataFrame, zips: DataFrame) -> None:
    """Apply one micro-batch of newly arrived sheets (idempotent per epoch).

    Only files of the dates that the batch touches are read.
    """
    spark = batch.sparkSession
    with temporary_tables(spark):
        new = kept(batch.select(*[f.name for f in SHEET_FILES.fields]), "new-sheets")
        new.write.mode("overwrite").partitionBy("batch_date").parquet(f"{out}/_state/sheets/epoch={epoch}")
        touched = F.col("batch_date").isin(*days_of(new))
        keys = ["batch_date", "sheet_id"]
        lines = landed_lines(spark, landing).where(touched)
        rejects = clean.order_rejects(clean.drop_blank_rows(lines.join(new.select(*keys), keys, "left_semi")))
        rejects.write.mode("overwrite").parquet(f"{out}/rejects/epoch={epoch}")

        sheets = arrived_sheets(spark, out).where(touched)
        job = MultiPrepare(sheets, lines.join(sheets.select(*keys), keys, "left_semi"), zips, catalog)
        write_partitioned(job.sorted_orders, f"{out}/sorted_orders", ["batch_date", "merchant"], sort_cols=["pick_seq"])


def start_sheet_ingest(spark: SparkSession, landing: str, out: str, checkpoint: str,
                       catalog: DataFrame, zips: DataFrame, files_per_batch: int = 4,
                       available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it stops when caught up."""
    stream = (
        spark.readStream.schema(SHEET_FILES)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{landing}/sheets")
    )
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, epoch: process_sheet_batch(df, epoch, landing, out, catalog, zips)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


def sorted_orders(spark: SparkSession, out: str) -> DataFrame:
    """The current routed and sorted orders written by the stream."""
    return read_sorted_orders(spark, f"{out}/sorted_orders")
