"""Pick-list order: lines of a merchant's day lane by lane, then by quantity,
SKU and order time, nulls last, ties by row_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipflow import profiles as P
from shipflow.operators.common import sequence_within, top_k_within
from shipflow.operators.routing import lane_rank


# Sort keys inside a lane, ascending with nulls last: quantity, SKU (code
# point order), order time; row_id breaks ties.
PICKING_KEYS = ("quantity", "sku", "order_time", "row_id")


def sort_for_picking(routed: DataFrame) -> DataFrame:
    """``lane_rank``: position of each line inside its (batch date, merchant, lane)."""
    return sequence_within(routed, ["batch_date", "merchant", "lane"], PICKING_KEYS, "lane_rank")


def pick_sequence(routed: DataFrame, profile: P.Profile = P.MULTI) -> DataFrame:
    """``pick_seq``: position inside the (batch date, merchant), lane by lane in profile order."""
    ranked = routed.withColumn("_lane_order", lane_rank(profile))
    out = sequence_within(
        ranked, ["batch_date", "merchant"], ["_lane_order", *PICKING_KEYS], "pick_seq",
    )
    return out.drop("_lane_order")


def picking_order(profile: P.Profile = P.MULTI) -> list[Column]:
    """Sort keys that bring a merchant's day into the order of ``pick_seq``, where no number is needed."""
    nullable = [F.col(k) for k in PICKING_KEYS]
    return [lane_rank(profile), *[key for k in nullable for key in (k.isNull(), k)]]


def preview(accepted: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` lines with the smallest row_id of each merchant's day, numbered ``position``."""
    return top_k_within(
        accepted, ["batch_date", "merchant"], [F.col("row_id").asc()], n, "position", "row_id"
    )
