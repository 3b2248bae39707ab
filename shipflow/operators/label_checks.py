"""Labels against the orders they were bought for: wrong addressees, unknown orders, where each line stands, and what merchants are told."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipflow.functions.text import order_key, parse_quantity, strip_edges
from shipflow.operators import costs
from shipflow.operators.enrich import with_item_label
from shipflow.operators.sheets import validate_sheet_headers
from shipflow.operators.timeline import nearest_day
from shipflow.operators.tracking import LABEL_BROKER
from shipflow.schemas import SHEET_COLUMNS

FIELDS = ("recipient", "address", "zip")


def bare(text: Column) -> Column:
    """Text in upper case without anything but letters and numbers; null and empty are ''."""
    return F.coalesce(F.regexp_replace(F.upper(text), r"[^\p{L}\p{N}]", ""), F.lit(""))


def _addressee(recipient: str, address: str, zip_code: str) -> list[Column]:
    return [bare(F.col(recipient)).alias("recipient"), bare(F.col(address)).alias("address"), F.substring(bare(F.col(zip_code)), 1, 5).alias("zip")]


def misaddressed_labels(assigned: DataFrame, label_tracking: DataFrame, accepted: DataFrame) -> DataFrame:
    """Usable labels whose recipient, address and ZIP agree with no line of their order, and in what they differ."""
    wanted = assigned.where((F.col("broker") == LABEL_BROKER) & costs.usable() & F.col("tracking_number").isNotNull() & F.col("row_id").isNotNull())
    shown = label_tracking.select("tracking_number", *_addressee("recipient", "address_line_1", "zipcode")).distinct()
    lines = accepted.select("row_id", F.col("batch_date").alias("order_date"), order_key(F.col("order_id")).alias("key"), *_addressee("recipient", "address1", "zip"))
    order = lines.select("key", "order_date", *FIELDS, F.lit(True).alias("agrees")).distinct()
    own = lines.withColumnsRenamed({f: f"own_{f}" for f in FIELDS})
    rows = wanted.select("tracking_number", "batch_date", "row_id", "merchant").join(own, "row_id").join(shown, "tracking_number")
    rows = rows.join(order, ["key", "order_date", *FIELDS], "left")
    differs = F.array_compact(F.array(*[F.when(~F.bool_or(F.col(f) == F.col(f"own_{f}")), F.lit(f)) for f in FIELDS]))
    checked = rows.groupBy("tracking_number", "batch_date", "row_id", "merchant").agg(F.count("agrees").alias("right"), differs.alias("differs"))
    return checked.where("right = 0").drop("right").select("tracking_number", "batch_date", "row_id", "merchant", "differs")


def trace_unknown_labels(assigned: DataFrame, label_tracking: DataFrame, accepted: DataFrame) -> DataFrame:
    """Paid labels without an order, each with the latest order line to its recipient and address, if there is one.

    Lines of later days do not count.  Of one day's lines the one whose item
    label is on the label comes first, then the one entered first.
    """
    unknown = assigned.where((F.col("broker") == LABEL_BROKER) & costs.charged() & F.col("merchant").isNull())
    unknown = unknown.select("tracking_number", "batch_date", "order_id", "cost")
    whole = F.when((F.col("recipient") != "") & (F.col("address") != "") & (F.col("zip") != ""), F.concat_ws("\n", *FIELDS)).alias("key")
    shown = label_tracking.select("tracking_number", *_addressee("recipient", "address_line_1", "zipcode"), strip_edges(F.col("rubber_stamp_1")).alias("stamp"))
    shown = shown.select("tracking_number", whole, "stamp").distinct().join(unknown.select("tracking_number", F.col("batch_date").alias("day")), "tracking_number")
    lines = with_item_label(accepted).select(
        "row_id", "merchant", F.col("batch_date").alias("order_date"), F.col("order_id").alias("sheet_order_id"),
        strip_edges(F.col("item_label")).alias("item"), *_addressee("recipient", "address1", "zip"))
    lines = lines.select("row_id", "merchant", "order_date", "sheet_order_id", "item", whole).where("key is not null")
    latest = nearest_day(shown, lines.select("key", F.col("order_date").alias("day"), "order_date"), "order_date")
    best = F.max(F.struct(
        "order_date", F.coalesce(F.col("item") == F.col("stamp"), F.lit(False)).alias("same"), (-F.col("row_id")).alias("r"), "merchant", "sheet_order_id")).alias("b")
    met = shown.join(latest, ["key", "day"]).join(lines, ["key", "order_date"]).groupBy("tracking_number").agg(best)
    return unknown.join(met, "tracking_number", "left").select(
        "tracking_number", "batch_date", "order_id", "cost", (-F.col("b.r")).alias("row_id"), "b.order_date", "b.merchant", "b.sheet_order_id")


def order_line_status(lines: DataFrame, sheets: DataFrame, assigned: DataFrame, label_tracking: DataFrame) -> DataFrame:
    """Where every sheet row stands, and the tracking numbers of its usable labels."""
    seen = label_tracking.where("tracking_number is not null").groupBy("tracking_number").agg(
        F.bool_or(F.col("tracking_status").eqNullSafe("Delivered")).alias("delivered"),
        F.bool_or(F.col("tracking_status").eqNullSafe("In Transit")).alias("moving"))
    usable = costs.usable() & F.col("tracking_number").isNotNull()
    labels = assigned.where("row_id is not null").withColumn("usable", usable).join(seen, "tracking_number", "left")
    labels = labels.groupBy("row_id").agg(
        F.sort_array(F.collect_set(F.when(F.col("usable"), F.col("tracking_number")))).alias("numbers"),
        F.bool_or(F.col("usable") & F.col("delivered")).alias("delivered"), F.bool_or(F.col("usable") & F.col("moving")).alias("moving"),
        F.bool_or(F.col("status").eqNullSafe(costs.VOIDED)).alias("voided"), F.count("*").alias("labels"))
    ok = validate_sheet_headers(sheets).select("sheet_id", "ok")
    rows = lines.join(ok, "sheet_id", "left").join(labels, "row_id", "left")
    blank = F.coalesce(*[F.col(c) for c in SHEET_COLUMNS]).isNull()
    stage = (
        F.when(blank, "blank").when(~F.col("ok"), "held_back").when(parse_quantity(F.col("quantity")).isNull(), "rejected")
        .when(F.col("delivered"), "delivered").when(F.col("moving"), "in_transit").when(F.size("numbers") > 0, "labelled")
        .when(F.col("voided"), "voided").when(F.col("labels") > 0, "failed").otherwise("waiting")
    )
    numbers = F.coalesce("numbers", F.array().cast("array<string>"))
    return rows.select("row_id", "sheet_id", "batch_date", "merchant", "order_id", stage.alias("stage"), numbers.alias("tracking_numbers"))


def tracking_feed(assigned: DataFrame, label_tracking: DataFrame, water_tracking: DataFrame, lines: DataFrame, sheets: DataFrame) -> DataFrame:
    """What merchants are told about each label, and on which day.

    A label is announced once it is good and its order's sheet has arrived,
    unless it is voided by the end of that day, and recalled when an announced one is.
    Water replies carry no time and count as there when their day begins.
    """
    replies = label_tracking.select(F.lit(LABEL_BROKER).alias("broker"), "tracking_number", "status", "arrived_at").unionByName(
        water_tracking.select(F.lit("水").alias("broker"), "tracking_number", F.lit(None).cast("string").alias("status"), F.col("batch_date").cast("timestamp_ntz").alias("arrived_at")))
    voided = F.col("status").eqNullSafe(costs.VOIDED)
    times = replies.where("tracking_number is not null").groupBy("broker", "tracking_number").agg(
        F.min(F.when(costs.usable(), F.col("arrived_at"))).alias("good_at"), F.min(F.when(voided, F.col("arrived_at"))).alias("voided_at"))
    labels = assigned.where("row_id is not null and tracking_number is not null").select("broker", "tracking_number", "row_id")
    orders = lines.select("row_id", "sheet_id", "merchant", "store", "order_id").join(sheets.select("sheet_id", "received_at"), "sheet_id")
    known = labels.join(times, ["broker", "tracking_number"]).join(orders, "row_id").where("good_at is not null")
    day = F.to_date(F.greatest("good_at", "received_at"))
    told = known.withColumns({"announced": day, "recalled": F.to_date("voided_at")}).where("recalled is null or recalled > announced")
    news = F.explode(F.array(F.struct(F.col("announced").alias("sent_on"), F.lit("announce").alias("action")), F.struct(F.col("recalled").alias("sent_on"), F.lit("recall").alias("action"))))
    return told.withColumn("news", news).where("news.sent_on is not null").select("news.sent_on", "news.action", "merchant", "store", "order_id", "broker", "tracking_number")
