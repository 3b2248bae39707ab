"""What labels cost and whom they belong to: labels counted once, matched to orders, and priced by zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipflow.functions.labels import unit_handling_fee
from shipflow.functions.text import order_key, strip_edges, zip5
from shipflow.operators import tracking
from shipflow.operators.common import sequence_within
from shipflow.operators.enrich import with_item_label
from shipflow.operators.routing import distinct_surcharge_zips
from shipflow.operators.timeline import nearest_day

VOIDED, ERROR = "Voided", "Error"
LABEL_COLUMNS = ("batch_date", "file_name", "order_id", "tracking_number", "cost", "status", "broker")


def _nulls_last(*columns: Column) -> list[Column]:
    return [x for c in columns for x in (c.isNull(), c)]


def distinct_labels(replies: DataFrame, text: str) -> DataFrame:
    """One row per label of one reply table, with its ``label_text`` and a ``label_key`` of its own.

    Rows with the same tracking number are one label: a voided row speaks for
    it, else the earliest.  Without a tracking number only equal rows are one.
    """
    whole = F.md5(F.to_json(F.struct(*replies.columns)))
    key = F.coalesce(F.concat(F.lit("t"), "tracking_number"), F.concat(F.lit("r"), whole))
    first = F.struct(
        (~F.coalesce(F.col("status") == VOIDED, F.lit(False))).alias("c0"),
        *[c.alias(f"c{i}") for i, c in enumerate(_nulls_last(
            F.col("batch_date"), F.col("file_name"), F.col("order_id"), F.col(text), F.col("status"), -F.col("cost")), 1)],
        *[F.col(c).alias(f"v_{c}") for c in LABEL_COLUMNS], F.col(text).alias("v_label_text"),
    )
    rows = replies.groupBy(key.alias("label_key")).agg(F.min(first).alias("s"))
    return rows.select("label_key", *[F.col(f"s.v_{c}").alias(c) for c in (*LABEL_COLUMNS, "label_text")])


def assign_labels_to_orders(label_tracking: DataFrame, water_tracking: DataFrame, accepted: DataFrame) -> DataFrame:
    """Every label with the order line it was bought for: the latest day with its order ID, not after its own.

    Of that day's lines the one whose item label is on the label comes first,
    then the one entered first.  Labels without an order keep null columns.
    """
    label_rows = distinct_labels(label_tracking.withColumn("broker", F.lit(tracking.LABEL_BROKER)), "rubber_stamp_1")
    priced = tracking.water_rate_card(water_tracking).withColumns({"status": F.lit(None).cast("string"), "broker": F.lit("水")})
    water_rows = distinct_labels(priced, "item_label")
    labels = label_rows.unionByName(water_rows)

    # Lines are first reduced to one per order, day and item, so repeated entries do not multiply the join.
    lines = with_item_label(accepted).select(
        order_key(F.col("order_id")).alias("key"), F.col("batch_date").alias("order_date"),
        strip_edges(F.col("item_label")).alias("item"), "row_id", "merchant",
    ).where("key is not null")
    lines = lines.groupBy("key", "order_date", "item").agg(F.min(F.struct("row_id", "merchant")).alias("line"))
    wanted = labels.select("broker", "label_key", F.col("batch_date").alias("day"), strip_edges(F.col("label_text")).alias("text"),
                           order_key(F.col("order_id")).alias("key")).where("key is not null")
    order_days = nearest_day(wanted, lines.select("key", F.col("order_date").alias("day"), "order_date"), "order_date")
    same_item = F.coalesce(F.col("item") == F.col("text"), F.lit(False))
    best = F.max(F.struct("order_date", same_item.alias("same"), (-F.col("line.row_id")).alias("r"), F.col("line.merchant").alias("merchant")))
    met = wanted.join(order_days, ["key", "day"]).join(lines, ["key", "order_date"]).groupBy("broker", "label_key").agg(best.alias("best"))
    return labels.join(met, ["broker", "label_key"], "left").select(
        *LABEL_COLUMNS, (-F.col("best.r")).alias("row_id"), F.col("best.order_date").alias("order_date"), F.col("best.merchant").alias("merchant")
    )


def usable() -> Column:
    """Whether a label was neither voided nor failed; labels without a status count as usable."""
    return ~F.coalesce(F.col("status").isin(VOIDED, ERROR), F.lit(False))


def charged() -> Column:
    """Whether a label is billed: usable, with a tracking number and a cost."""
    return usable() & F.col("tracking_number").isNotNull() & F.col("cost").isNotNull()


def merchant_invoice(assigned: DataFrame, accepted: DataFrame) -> DataFrame:
    """What each merchant owes per month: every usable label once, and one handling fee per order line.

    A line with several labels pays its fee with the first of them.  Labels
    without an order are billed to no merchant and have no fee.
    """
    money = "decimal(22,2)"
    billed = assigned.where(charged())
    month = F.trunc("batch_date", "month").alias("month")
    labels = billed.select(month, "merchant", F.lit(1).alias("labels"), F.col("cost").cast(money).alias("label_cost"))

    first = billed.where("row_id is not null").groupBy("row_id").agg(F.min("batch_date").alias("batch_date"))
    lines = accepted.select("row_id", "merchant", "sku", "quantity").join(first, "row_id")
    fee = unit_handling_fee(F.lit(0).cast("decimal(12,2)"), F.col("merchant"), F.col("sku"), F.col("quantity"))
    fees = lines.select(month, "merchant", fee.alias("handling_fee"))

    totals = labels.unionByName(fees, allowMissingColumns=True).groupBy("month", "merchant").agg(
        F.sum("labels").cast("bigint").alias("labels"), F.sum("label_cost").cast(money).alias("label_cost"),
        F.coalesce(F.sum("handling_fee"), F.lit(0)).cast(money).alias("handling_fee"),
    )
    return totals.withColumn("total", (F.col("label_cost") + F.col("handling_fee")).cast(money))


def on_time_shipping(accepted: DataFrame, label_tracking: DataFrame) -> DataFrame:
    """Per merchant's day, how many lines with a deadline shipped by it, after it or not at all.

    A line ships with the earliest usable label for its order that was filed on
    its day or later; an order ID that repeats on other days does not mix them up.
    """
    due = accepted.where("ship_by_time is not null").select("row_id", "batch_date", "merchant", "ship_by_time", order_key(F.col("order_id")).alias("key"))
    shipped = label_tracking.where(usable() & F.col("ship_date").isNotNull())
    events = shipped.select(order_key(F.col("order_id")).alias("key"), F.col("batch_date").alias("day"), "ship_date")
    first = nearest_day(due.select("key", F.col("batch_date").alias("day")), events, "ship_date", later=True)
    first = first.select("key", F.col("day").alias("batch_date"), "ship_date", F.lit(0).alias("_salt"))
    lines = tracking.with_null_salt(due, "row_id", "key").join(first, ["key", "batch_date", "_salt"], "left")
    return lines.groupBy("batch_date", "merchant").agg(
        F.count("*").alias("due_lines"), F.count_if(F.col("ship_date") <= F.col("ship_by_time")).alias("on_time"),
        F.count_if(F.col("ship_date") > F.col("ship_by_time")).alias("late"), F.count_if(F.col("ship_date").isNull()).alias("no_ship_date"),
    )


def catalog_weight_check(accepted: DataFrame, label_tracking: DataFrame, catalog: DataFrame) -> DataFrame:
    """The median unit weight that carriers billed for each SKU, beside the catalog's.

    Only labels whose order has a single line on their day tell what one SKU
    weighs.  The median is exact and comes from numbering the labels by weight, so
    no task holds all labels of a SKU.
    """
    lines = accepted.select("batch_date", order_key(F.col("order_id")).alias("key"), "sku", "quantity").where("key is not null")
    single = lines.groupBy("batch_date", "key").agg(F.count("*").alias("n"), F.first("sku").alias("sku"), F.first("quantity").alias("quantity"))
    single = single.where("n = 1 and sku is not null and quantity >= 1").drop("n")
    billed = label_tracking.distinct().where("cost is not null and weight_oz > 0").withColumn("key", order_key(F.col("order_id")))
    weights = billed.join(single, ["batch_date", "key"]).select("sku", (F.col("weight_oz") / 16 / F.col("quantity")).alias("unit"))

    ranked = sequence_within(weights, ["sku"], ["unit"], "place", "bigint")
    middle = ranked.join(ranked.groupBy("sku").agg(F.count("*").alias("labels")), "sku")
    middle = middle.where(F.col("place").isin(F.floor((F.col("labels") + 1) / 2), F.floor(F.col("labels") / 2) + 1))
    median = middle.groupBy("sku", "labels").agg(F.avg("unit").alias("billed_weight"))
    known = median.join(catalog.select("sku", F.col("weight").alias("catalog_weight")), "sku", "left")
    ratio = F.when(F.col("catalog_weight") != 0, F.col("billed_weight") / F.col("catalog_weight").cast("double"))
    return known.select("sku", "labels", "billed_weight", "catalog_weight", ratio.alias("ratio"))


def voided_label_refunds(assigned: DataFrame) -> DataFrame:
    """Voided and failed labels per day and merchant with their cost, which must not be billed."""
    def total(status: str) -> list[Column]:
        own = F.col("status") == status
        cost = F.coalesce(F.sum(F.when(own, F.col("cost"))), F.lit(0)).cast("decimal(22,2)")
        return [F.count_if(own).alias(f"{status.lower()}_labels"), cost.alias(f"{status.lower()}_cost")]

    return assigned.where(F.col("status").isin(VOIDED, ERROR)).groupBy("batch_date", "merchant").agg(*total(VOIDED), *total(ERROR))


def carrier_cost_by_zone(label_tracking: DataFrame, zips: DataFrame) -> DataFrame:
    """Label cost per carrier, service and zone, and the part that went to surcharge ZIPs; repeated rows count once."""
    paid = label_tracking.distinct().where(F.col("cost").isNotNull() & ~F.col("status").eqNullSafe(VOIDED))
    listed = distinct_surcharge_zips(zips).select("zip5", F.lit(True).alias("listed"))
    rows = paid.withColumn("zip5", zip5(F.col("zipcode"))).join(listed, "zip5", "left")
    return rows.groupBy(F.upper("carrier").alias("carrier"), "service", "zone").agg(
        F.count("*").alias("labels"), F.sum("cost").cast("decimal(22,2)").alias("cost"),
        (F.sum("cost").cast("double") / F.count("*")).alias("avg_cost"), F.count_if("listed").alias("surcharge_labels"),
        F.coalesce(F.sum(F.when(F.col("listed"), F.col("cost"))), F.lit(0)).cast("decimal(22,2)").alias("surcharge_cost"),
    )
