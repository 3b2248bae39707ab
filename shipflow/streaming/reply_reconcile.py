"""Continuous reconciliation of tracking replies as reply files arrive.

Label-service replies land under ``{landing}/label/`` and water-broker
replies under ``{landing}/water/``; one stream reads both, stacked in one
layout.  The tracked-orders table ``{out}/tracked/`` starts as every accepted
line with empty reply columns.  Each micro-batch:

1. records its reply rows under ``{out}/_state/replies/epoch=N/``, cut by date
   (overwritten if the epoch is replayed);
2. recomputes reconciliation for the batch dates of those rows from all reply
   rows of those dates received so far, and replaces those dates' partitions.

So a reply that lands days late replaces its line's empty row instead of
adding one, while repeated reply rows still multiply, as in the batch job.
Writes are keyed by epoch or date, so replays rewrite the same files and a
restart resumes from the checkpoint without loss or repeats; once all replies
have arrived the table equals the batch reconcile job, whatever the order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shipflow import profiles as P
from shipflow.operators import tracking
from shipflow.plans.reconcile import RECONCILED_MULTI
from shipflow.runs import filesystem, kept, qualified, temporary_tables
from shipflow.schemas import LABEL_TRACKING, WATER_TRACKING
from shipflow.sinks.files import write_partitioned
from shipflow.streaming.sheet_ingest import days_of

REPLY_STATE = (
    "batch_date", "file_name", "order_id", "tracking_number", "item_label", "cost",
    "rubber_stamp_1", "source",
)


def _replies_stream(spark: SparkSession, landing: str, files_per_batch: int) -> DataFrame:
    label = (
        spark.readStream.schema(LABEL_TRACKING).option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{landing}/label")
        .select("batch_date", "file_name", "order_id", "tracking_number",
                F.lit(None).cast("string").alias("item_label"), "cost", "rubber_stamp_1",
                F.lit("label").alias("source"))
    )
    water = (
        spark.readStream.schema(WATER_TRACKING).option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{landing}/water")
        .select("batch_date", "file_name", "order_id", "tracking_number", "item_label",
                F.lit(None).cast("decimal(12,2)").alias("cost"),
                F.lit(None).cast("string").alias("rubber_stamp_1"), F.lit("water").alias("source"))
    )
    return label.unionByName(water)


def _reconcile_dates(accepted: DataFrame, index: DataFrame, replies: DataFrame) -> DataFrame:
    """Batch reconciliation over the given lines and stored reply rows."""
    label_rows = tracking.read_label_tracking(
        replies.filter(F.col("source") == "label").withColumns(
            {c: F.lit(None).cast("string") for c in
             ("recipient", "address_line_1", "address_line_2", "city", "state", "zipcode")}
        ),
        index,
    )
    water = replies.filter(F.col("source") == "water").select(
        "batch_date", "file_name", "order_id", "item_label", "tracking_number"
    )
    water_rows = tracking.normalize_water_tracking(tracking.water_rate_card(water))
    joined = tracking.join_tracking(accepted, tracking.union_tracking(label_rows, water_rows))
    return tracking.unit_handling_fee(joined, P.MULTI).select(*RECONCILED_MULTI)


def seed_tracked(accepted: DataFrame, index: DataFrame, out: str) -> None:
    """Write every accepted line with empty reply columns, once, before the stream starts."""
    spark = accepted.sparkSession
    empty = spark.createDataFrame([], ", ".join(
        f"{n} {t}" for n, t in (("batch_date", "date"), ("file_name", "string"),
                                ("order_id", "string"), ("tracking_number", "string"),
                                ("item_label", "string"), ("cost", "decimal(12,2)"),
                                ("rubber_stamp_1", "string"), ("source", "string"))))
    write_partitioned(_reconcile_dates(accepted, index, empty), f"{out}/tracked",
                      ["batch_date", "merchant"])
    spark.range(1).write.mode("overwrite").parquet(f"{out}/_state/seeded")


def process_reply_batch(batch: DataFrame, epoch: int, out: str, accepted: DataFrame,
                        index: DataFrame) -> None:
    """Apply one micro-batch of reply rows (idempotent per epoch).

    The filter on the few dates of the batch reaches the scans of the stored
    replies and of what ``accepted`` and ``index`` read, so other dates are not.
    """
    spark = batch.sparkSession
    with temporary_tables(spark):
        new = kept(batch.select(*REPLY_STATE), "new-replies")
        new.write.mode("overwrite").partitionBy("batch_date").parquet(f"{out}/_state/replies/epoch={epoch}")
        touched = F.col("batch_date").isin(*days_of(new))
        stored = spark.read.schema(new.schema).parquet(f"{out}/_state/replies").where(touched)
        write_partitioned(_reconcile_dates(accepted.where(touched), index.where(touched), stored), f"{out}/tracked",
                          ["batch_date", "merchant"])


def start_reply_reconcile(spark: SparkSession, landing: str, out: str, checkpoint: str,
                          accepted: DataFrame, index: DataFrame, files_per_batch: int = 8,
                          available_now: bool = True) -> StreamingQuery:
    """Seed the tracked table if new, then start the reply stream."""
    if not _exists(spark, f"{out}/_state/seeded/_SUCCESS"):
        seed_tracked(accepted, index, out)
    writer = _replies_stream(spark, landing, files_per_batch).writeStream.option(
        "checkpointLocation", checkpoint
    ).foreachBatch(lambda df, epoch: process_reply_batch(df, epoch, out, accepted, index))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system pyarrow reaches (local, HDFS, object stores)."""
    import pyarrow.fs as pafs

    fs, p = filesystem(qualified(spark, path))
    return fs.get_file_info(p).type != pafs.FileType.NotFound


TRACKED_SCHEMA = (
    "row_id bigint, order_id string, sku string, quantity int, tracking_number string, "
    "cost decimal(12,2), trk_broker string, trk_rubber_stamp_1 string, trk_file_name string, "
    "batch_date date, merchant string"
)


def tracked_orders(spark: SparkSession, out: str) -> DataFrame:
    """The current tracked orders written by the stream."""
    return spark.read.schema(TRACKED_SCHEMA).parquet(f"{out}/tracked").select(*RECONCILED_MULTI)
