"""Daily reconcile jobs: gather reply files, price water labels, join replies
to the order lines and add handling fees.

All dates run in one plan.  The reply join is a shuffle join on
(batch_date, order key) that adaptive execution may turn into a broadcast when
one side turns out small; null keys bypass it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipflow import profiles as P
from shipflow.operators import clean, enrich, tracking
from shipflow.plans import prepare
from shipflow.sinks.files import read_present, write_replacing_dates

RECONCILED_MULTI = (
    "row_id", "batch_date", "merchant", "order_id", "sku", "quantity", "tracking_number",
    "cost", "trk_broker", "trk_rubber_stamp_1", "trk_file_name",
)
RECONCILED_SINGLE = (
    "row_id", "batch_date", "merchant", "sku", "order_id", "recipient", "address1", "address2",
    "city", "state", "zip", "tracking_number", "cost",
)


def multi_index(accepted: DataFrame, catalog: DataFrame, zips: DataFrame) -> DataFrame:
    """The multi-profile file index the prepare job writes for the same orders."""
    routed = prepare.route_multi(accepted, zips)
    manifest = enrich.label_manifest(enrich.join_sku_catalog(routed, catalog), P.MULTI)
    return enrich.manifest_file_index(manifest)


def multi_replies(label_tracking: DataFrame, water_tracking: DataFrame,
                  index: DataFrame) -> DataFrame:
    """Indexed label replies then priced water replies, in one layout."""
    label_rows = tracking.read_label_tracking(label_tracking, index)
    water_rows = tracking.normalize_water_tracking(tracking.water_rate_card(water_tracking))
    return tracking.union_tracking(label_rows, water_rows)


def store_index(index: DataFrame, dates: DataFrame, out_root: str) -> None:
    """Keep the index of the files that labels were bought for, replacing that of every date in ``dates``."""
    write_replacing_dates(index, dates, f"{out_root}/file_index")


def stored_index(spark: SparkSession, out_root: str) -> DataFrame:
    """The file index as the latest prepare run or :func:`store_index` left it."""
    return read_present(spark, f"{out_root}/file_index")


def index_when_bought(sheets, lines, catalog, zips) -> DataFrame:
    """The file index of each date as of the midnight that ends it, from the sheets that had arrived by then."""
    end_of_day = F.to_timestamp_ntz(F.date_add("batch_date", 1).cast("string"))
    there = sheets.where(F.col("received_at") < end_of_day)
    known = lines.join(there.select("sheet_id"), "sheet_id", "left_semi")
    return multi_index(clean.accepted_lines(known, there, P.MULTI), catalog, zips)


def joined_multi(sheets, lines, catalog, zips, label_tracking, water_tracking,
                 with_lanes: bool = False, index: DataFrame | None = None) -> DataFrame:
    """Accepted lines with their replies, label cost before fees.

    With ``with_lanes`` the lines carry their routing (lane, broker, carrier)
    through the join, for reports by lane.  Label replies are read from the
    files that ``index`` names, by default those that today's orders would name.
    """
    accepted = clean.accepted_lines(lines, sheets, P.MULTI)
    index = multi_index(accepted, catalog, zips) if index is None else index
    replies = multi_replies(label_tracking, water_tracking, index)
    left = (
        prepare.route_multi(accepted, zips).drop("tracking_number")
        .withColumnRenamed("broker", "lane_broker")
        if with_lanes else accepted
    )
    return tracking.join_tracking(left, replies)


def tracked_lines_multi(sheets, lines, catalog, zips, label_tracking, water_tracking,
                        index: DataFrame | None = None) -> DataFrame:
    """Order lines with all their columns and the replies of the multi profile, per-unit fees added."""
    joined = joined_multi(sheets, lines, catalog, zips, label_tracking, water_tracking, index=index)
    return tracking.unit_handling_fee(joined, P.MULTI)


def reconcile_multi(sheets, lines, catalog, zips, label_tracking, water_tracking,
                    index: DataFrame | None = None) -> DataFrame:
    """Tracked orders of the multi profile: replies joined, per-unit fees added."""
    tracked = tracked_lines_multi(sheets, lines, catalog, zips, label_tracking, water_tracking, index)
    return tracked.select(*RECONCILED_MULTI)


def joined_single(sheets, lines, catalog, zips, label_tracking, water_tracking) -> DataFrame:
    """Single-profile reply rows joined to clean lines, before the handling fee.

    Each (batch date, merchant) is its own run.  A run reads the label
    replies of its own merchant's upload groups and all water replies of its
    date (flat price, blank address), and joins them to its clean lines with
    raw SKUs.  Water rows name no merchant and match any merchant's line.
    """
    accepted = clean.accepted_lines(lines, sheets, P.SINGLE)
    routed = prepare.route_single(accepted, zips, sheets)
    manifest = enrich.label_manifest(enrich.join_sku_catalog(routed, catalog), P.SINGLE)
    index = enrich.manifest_file_index_single(manifest)
    names = index.select("batch_date", "merchant", F.col("reply_name").alias("file_name")).distinct()
    label_rows = label_tracking.join(names, ["batch_date", "file_name"], "inner").select(
        "batch_date", "merchant", "order_id", "tracking_number", "cost"
    )
    clean_lines = clean.drop_blank_rows(lines)
    water_rows = tracking.water_flat_cost(water_tracking).select(
        "batch_date", F.lit(None).cast("string").alias("merchant"), "order_id", "tracking_number", "cost"
    )
    return tracking.join_tracking_of_merchant(clean_lines, label_rows.unionByName(water_rows))


def reconcile_single(sheets, lines, catalog, zips, label_tracking, water_tracking) -> DataFrame:
    """Tracked orders of the single profile: replies joined, flat handling fee added."""
    joined = joined_single(sheets, lines, catalog, zips, label_tracking, water_tracking)
    return tracking.flat_handling_fee(joined, P.SINGLE).select(*RECONCILED_SINGLE)


def write_reconciled(df: DataFrame, dates: DataFrame, out_root: str, fmt: str = "parquet") -> None:
    """Write tracked orders per batch date and merchant, replacing every date in ``dates``."""
    write_replacing_dates(df, dates, f"{out_root}/tracked_orders", fmt, ["batch_date", "merchant"])
