"""The workbooks that leave the desk, named as their readers expect them.

* water manifest: ``usps_order_{yyyy_MM_dd}.xlsx`` per batch date;
* label uploads: one per upload group, under the index's ``upload_name``;
* sorted orders: ``{yyyy_MM_dd}_{merchant}_订单排序.xlsx`` in pick order;
* tracked orders: ``{yyyy_MM_dd}_{merchant}_订单_with_tracking.xlsx``.

A '/' in a name is written as %2F.  Every run replaces all files of its dates
(see :func:`shipflow.sinks.workbooks.publish_workbooks`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipflow import profiles as P
from shipflow.functions import labels as L
from shipflow.operators.enrich import LABEL_HEADERS_MULTI, LABEL_HEADERS_SINGLE, WATER_HEADERS
from shipflow.sinks.workbooks import current_workbooks, file_part, publish_workbooks, read_workbooks

# The order columns under their original headers; the typed broker hint gives way to what was assigned.
ORDER_HEADERS = tuple((column, title) for title, column in P.HEADER_TO_COLUMN.items() if column != "broker_hint")
SORTED_HEADERS = (*ORDER_HEADERS, ("broker", "承运中介"), ("carrier", "承运物流"), ("tracking_number", "快递单号"), ("merchant", "merchant_name"))
TRACKED_HEADERS = (*ORDER_HEADERS, ("tracking_number", "快递单号"), ("cost", "cost"), ("trk_broker", "broker"),
                   ("trk_rubber_stamp_1", "Rubber Stamp 1"), ("trk_file_name", "file_name"), ("merchant", "merchant_name"))


def publish_water_manifest(manifest: DataFrame, dates: DataFrame, root: str) -> None:
    """One upload file for the water broker per date that has water lines."""
    name = F.concat(F.lit("usps_order_"), F.date_format("batch_date", "yyyy_MM_dd"), F.lit(L.UPLOAD_SUFFIX))
    publish_workbooks(manifest.withColumn("_name", name), dates, root, "_name", WATER_HEADERS, ["row_id"])


def publish_label_uploads(manifest: DataFrame, dates: DataFrame, root: str, profile: P.Profile) -> None:
    """One upload file for the label service per upload group."""
    multi = profile.name == "multi"
    group = ("order_items", "shipping", "country") if multi else ("merchant", "order_items", "shipping")
    name = F.concat(L.manifest_stem(F.col("batch_date"), *[F.col(c) for c in group]), F.lit(L.UPLOAD_SUFFIX))
    headers = LABEL_HEADERS_MULTI if multi else LABEL_HEADERS_SINGLE
    publish_workbooks(manifest.withColumn("_name", file_part(name)), dates, root, "_name", headers, ["row_id"])


def _per_merchant(suffix: str):
    day = F.date_format("batch_date", "yyyy_MM_dd")
    return file_part(F.concat(day, F.lit("_"), F.coalesce("merchant", F.lit("")), F.lit(suffix)))


def publish_sorted_orders(lines: DataFrame, dates: DataFrame, root: str, order: Sequence[Column]) -> None:
    """The clerk's sorted orders per date and merchant, from routed lines and their ``picking_order``."""
    keys = {f"_key{i}": key for i, key in enumerate(order)}
    lines = lines.withColumns(keys)
    # An empty text is an empty cell, and no label has been bought yet.
    lines = lines.withColumn("tracking_number", F.lit(None).cast("string"))
    texts = [c for c, t in lines.dtypes if t == "string" and c != "merchant" and c not in keys]
    lines = lines.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in texts})
    publish_workbooks(lines.withColumn("_name", _per_merchant("_订单排序.xlsx")), dates, root, "_name", SORTED_HEADERS, list(keys))


def read_sorted_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """The current sorted workbooks read back, one row per line; ``pick_seq`` is its place below the header."""
    current = current_workbooks(spark, root).select(F.col("path").alias("_path"))
    cells = read_workbooks(spark, root).where("row_no > 0")
    cells = cells.join(current, F.substring_index("path", "/", -3) == F.col("_path"), "left_semi")
    typed = {"quantity": "int", "order_time": "timestamp_ntz", "ship_by_time": "timestamp_ntz"}
    values = [F.nullif(F.col("cells").getItem(title), F.lit("")).cast(typed.get(c, "string")).alias(c) for c, title in SORTED_HEADERS if c != "tracking_number"]
    return cells.select("file_name", F.col("row_no").cast("int").alias("pick_seq"), *values)


def publish_tracked_orders(tracked: DataFrame, dates: DataFrame, root: str) -> None:
    """Orders with their tracking numbers and costs per date and merchant, with every order column."""
    named = tracked.withColumn("_name", _per_merchant("_订单_with_tracking.xlsx"))
    publish_workbooks(named, dates, root, "_name", TRACKED_HEADERS, ["row_id", "tracking_number"])
