"""Reconciliation of tracking replies against the orders.

Label-service replies are read only from files the day's index expects;
water-broker replies are priced from their item label.  Both are stacked in
one layout and joined to the day's order lines by a normalized order key.
Nothing is de-duplicated: repeated replies multiply rows and cost, as billed.

Null order keys never match.  So that lines with a null key do not all hash
to one shuffle partition, the joins carry a second key, a salt that spreads
those lines and is 0 everywhere else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipflow import profiles as P
from shipflow.functions import labels as L
from shipflow.functions.text import order_key

REPLY_COLUMNS = (
    "batch_date", "file_name", "order_id", "tracking_number", "cost", "recipient",
    "rubber_stamp_1", "address_line_1", "address_line_2", "city", "state", "zipcode", "broker",
)
LABEL_BROKER = "pirateship"


NULL_SALTS = 1024


def with_null_salt(df: DataFrame, spread_by: str = "*", key: str = "order_key") -> DataFrame:
    """Add ``_salt``: 0 for rows with a key, a hash bucket of ``spread_by`` (by default the whole row) for null keys."""
    salt = F.pmod(F.xxhash64(*(df.columns if spread_by == "*" else [spread_by])), F.lit(NULL_SALTS)).cast("int")
    return df.withColumn("_salt", F.when(F.col(key).isNull(), salt).otherwise(F.lit(0)))


def cast_order_key(df: DataFrame, col: str = "order_id") -> DataFrame:
    """Add ``order_key``: the trimmed ID, without the '.0' a numeric ID gains as a float."""
    return df.withColumn("order_key", order_key(F.col(col)))


def read_label_tracking(label_tracking: DataFrame, index: DataFrame) -> DataFrame:
    """Reply rows of files named in the index of the same batch date, tagged with the broker.

    A left-semi join on (batch_date, file name) keeps every row of an indexed
    file (repeats included) and never multiplies; renamed files are not read.
    """
    names = index.select("batch_date", F.col("reply_name").alias("file_name")).distinct()
    kept = label_tracking.join(names, ["batch_date", "file_name"], "left_semi")
    return kept.select(*REPLY_COLUMNS[:-1], F.lit(LABEL_BROKER).alias("broker"))


def water_rate_card(water: DataFrame) -> DataFrame:
    """Water reply rows priced by the multi-profile rate card."""
    return water.withColumn("cost", L.water_rate(F.col("item_label")))


def water_flat_cost(water: DataFrame) -> DataFrame:
    """Water reply rows at the single-profile flat price."""
    return water.withColumn("cost", L.flat_rate())


def normalize_water_tracking(priced_water: DataFrame, broker: str | None = "水") -> DataFrame:
    """Priced water rows in the label reply layout, address fields blank ('')."""
    blank = F.lit("")
    return priced_water.select(
        "batch_date", "file_name", "order_id", "tracking_number", "cost",
        blank.alias("recipient"),
        F.col("item_label").alias("rubber_stamp_1"),
        blank.alias("address_line_1"), blank.alias("address_line_2"),
        blank.alias("city"), blank.alias("state"), blank.alias("zipcode"),
        F.lit(broker).cast("string").alias("broker"),
    )


def union_tracking(label_rows: DataFrame, water_rows: DataFrame) -> DataFrame:
    """Label rows then water rows, stacked by name, repeats kept."""
    return label_rows.unionByName(water_rows, allowMissingColumns=True)


TRK_COLUMNS = ("broker", "rubber_stamp_1", "file_name")


def join_tracking(lines: DataFrame, replies: DataFrame,
                  reply_cols: tuple[str, ...] = TRK_COLUMNS,
                  keys: tuple[str, ...] = ("batch_date",)) -> DataFrame:
    """Each line with every reply of its batch date and order key (fan-out kept).

    Lines without a reply keep one row with null reply columns; replies that
    match no line drop out.  Reply columns other than the tracking number and
    cost get the ``trk_`` prefix.
    """
    r = cast_order_key(replies).filter(F.col("order_key").isNotNull()).select(
        *keys, "order_key", F.lit(0).alias("_salt"), "tracking_number", "cost",
        *[F.col(c).alias("trk_" + c) for c in reply_cols],
    )
    keyed = with_null_salt(cast_order_key(lines), "row_id")
    joined = keyed.join(r, [*keys, "order_key", "_salt"], "left")
    return joined.drop("order_key", "_salt")


def join_tracking_of_merchant(lines: DataFrame, replies: DataFrame) -> DataFrame:
    """Each line with the replies of its date and order key that name its merchant or none.

    The join is on date and order key alone, so a reply without a merchant is
    not copied for each merchant of its date.
    """
    r = cast_order_key(replies).filter(F.col("order_key").isNotNull()).select(
        F.col("batch_date").alias("_date"), F.col("order_key").alias("_key"), F.lit(0).alias("_zero"),
        F.col("merchant").alias("_merchant"), "tracking_number", "cost",
    )
    keyed = with_null_salt(cast_order_key(lines), "row_id")
    same = (F.col("batch_date") == F.col("_date")) & (F.col("order_key") == F.col("_key"))
    own = F.col("_merchant").isNull() | (F.col("_merchant") == F.col("merchant"))
    joined = keyed.join(r, same & (F.col("_salt") == F.col("_zero")) & own, "left")
    return joined.drop("order_key", "_salt", "_date", "_key", "_zero", "_merchant")


def unit_handling_fee(tracked: DataFrame, profile: P.Profile = P.MULTI) -> DataFrame:
    """Keep the label cost as ``label_cost`` and add the per-unit handling fee to ``cost``."""
    return tracked.withColumns(
        {
            "label_cost": F.col("cost"),
            "cost": L.unit_handling_fee(F.col("cost"), F.col("merchant"), F.col("sku"),
                                        F.col("quantity"), profile),
        }
    )


def flat_handling_fee(tracked: DataFrame, profile: P.Profile = P.SINGLE) -> DataFrame:
    """Keep the label cost as ``label_cost`` and add the flat per-row fee to ``cost``."""
    return tracked.withColumns(
        {
            "label_cost": F.col("cost"),
            "cost": L.flat_handling_fee(F.col("cost"), F.col("merchant"), F.col("sku"), profile),
        }
    )


def orphan_tracking_rows(replies: DataFrame, lines: DataFrame) -> DataFrame:
    """Reply rows whose order key is null or matches no line of the same batch date.

    A null key never matches, so the anti-join keeps those rows as orphans.
    """
    keys = cast_order_key(lines).select("batch_date", "order_key").filter(
        F.col("order_key").isNotNull()
    ).distinct().withColumn("_salt", F.lit(0))
    r = with_null_salt(cast_order_key(replies))
    return r.join(keys, ["batch_date", "order_key", "_salt"], "left_anti").drop("order_key", "_salt")


def multi_label_orders(tracked: DataFrame) -> DataFrame:
    """Lines with two or more matched replies carrying a tracking number."""
    with_number = tracked.filter(F.col("tracking_number").isNotNull())
    return (
        with_number.groupBy("row_id", "batch_date", "merchant", "order_id")
        .agg(
            F.count("*").alias("labels"),
            F.count_distinct("tracking_number").alias("distinct_numbers"),
            F.sum("cost").cast("decimal(22,2)").alias("total_cost"),
        )
        .filter(F.col("labels") >= 2)
    )


def untracked_orders(tracked: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Lines none of whose replies carries a tracking number, with the reason.

    ``extra`` line columns (such as the lane) are carried through.
    """
    per_line = tracked.groupBy("row_id", "batch_date", "merchant", "order_id", *extra).agg(
        F.count_if(F.col("trk_file_name").isNotNull()).alias("_replies"),
        F.count_if(F.col("tracking_number").isNotNull()).alias("_numbers"),
    )
    return per_line.filter(F.col("_numbers") == 0).select(
        "row_id", "batch_date", "merchant", "order_id", *extra,
        F.when(F.col("_replies") == 0, F.lit("no_reply"))
        .otherwise(F.lit("no_tracking_number")).alias("reason"),
    )


def shipping_cost_by_merchant_day(reconciled: DataFrame) -> DataFrame:
    """Rows, priced rows and billed cost per batch date, merchant and reply broker."""
    return reconciled.groupBy("batch_date", "merchant", "trk_broker").agg(
        F.count("*").alias("rows"),
        F.count("cost").alias("priced_rows"),
        F.sum("cost").cast("decimal(22,2)").alias("cost"),
    )


def cost_by_lane(reconciled_with_lane: DataFrame) -> DataFrame:
    """Priced rows, billed cost and average cost per lane and carrier."""
    agg = reconciled_with_lane.groupBy("lane", "carrier").agg(
        F.count("cost").alias("priced_rows"),
        F.sum("cost").cast("decimal(22,2)").alias("cost"),
    )
    return agg.withColumn(
        "avg_cost",
        F.when(F.col("priced_rows") > 0, F.col("cost").cast("double") / F.col("priced_rows")),
    )


def unindexed_reply_files(label_tracking: DataFrame, index: DataFrame) -> DataFrame:
    """Reply files of a date folder that the date's index does not name."""
    names = index.select("batch_date", F.col("reply_name").alias("file_name")).distinct()
    stray = label_tracking.join(names, ["batch_date", "file_name"], "left_anti")
    return stray.groupBy("batch_date", "file_name").agg(
        F.count("*").alias("rows"), F.count_distinct("order_id").alias("orders")
    )


def missing_reply_files(index_lines: DataFrame, label_tracking: DataFrame) -> DataFrame:
    """Index entries whose reply file has no row yet, with the group's line count."""
    arrived = label_tracking.select("batch_date", F.col("file_name").alias("reply_name")).distinct()
    return index_lines.join(arrived, ["batch_date", "reply_name"], "left_anti")



def reply_latency(label_tracking: DataFrame) -> DataFrame:
    """Per batch date: reply files and rows, and hours after the day ended that they landed.

    Hours are measured from the midnight that ends the batch date to the
    file's ``arrived_at``; negative values are replies within the day.
    """
    end = F.to_timestamp_ntz(F.date_add(F.col("batch_date"), 1).cast("string"))
    hours = F.timestamp_diff("MICROSECOND", end, F.col("arrived_at")) / F.lit(3.6e9)
    return label_tracking.withColumn("_h", hours).groupBy("batch_date").agg(
        F.count_distinct("file_name").alias("files"),
        F.count("*").alias("rows"),
        F.min("_h").cast("double").alias("first_hours"),
        F.max("_h").cast("double").alias("last_hours"),
        F.count_if(F.col("_h") >= 24).alias("rows_a_day_late"),
    )
