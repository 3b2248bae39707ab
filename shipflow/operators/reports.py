"""Pick-list totals and workload reports.

All are hash aggregates with partial aggregation before the shuffle, so a
hot SKU or merchant costs one partial row per task.  Null SKUs form no group
where the desk's totals leave them out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipflow.functions.text import parse_quantity


def _units() -> F.Column:
    return F.sum("quantity").cast("bigint").alias("units")


def units_by_sku(accepted: DataFrame) -> DataFrame:
    """Units of each SKU to pull per batch date."""
    return accepted.filter(F.col("sku").isNotNull()).groupBy("batch_date", "sku").agg(_units())


def units_by_merchant_sku(accepted: DataFrame) -> DataFrame:
    """Units of each SKU per merchant and batch date."""
    return (
        accepted.filter(F.col("sku").isNotNull())
        .groupBy("batch_date", "merchant", "sku")
        .agg(_units())
    )


def labels_by_sku_quantity(accepted: DataFrame) -> DataFrame:
    """Number of lines (labels) per batch date, SKU and quantity."""
    return (
        accepted.filter(F.col("sku").isNotNull())
        .groupBy("batch_date", "sku", "quantity")
        .agg(F.count("*").alias("labels"))
    )


def total_units(sheets: DataFrame, accepted: DataFrame) -> DataFrame:
    """Units per batch date of the sheets, null-SKU lines included, 0 when none."""
    dates = sheets.select("batch_date").distinct()
    per_date = accepted.groupBy("batch_date").agg(_units())
    return dates.join(per_date, "batch_date", "left").select(
        "batch_date", F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units")
    )


def usps_units_by_broker(routed: DataFrame) -> DataFrame:
    """Units leaving by postal service per batch date and broker."""
    return (
        routed.filter(F.col("carrier").isin("USPS", "USPS Priority"))
        .groupBy("batch_date", "broker")
        .agg(_units())
    )


def _pounds() -> F.Column:
    return F.sum("shipment_weight").cast("decimal(31,3)").alias("pounds")


def lane_carrier_country_totals(routed_weighed: DataFrame) -> DataFrame:
    """Labels, units and pounds per lane, carrier and destination country."""
    return routed_weighed.groupBy("lane", "carrier", "country").agg(
        F.count("*").alias("labels"),
        _units(),
        _pounds(),
        F.count_if(F.col("shipment_weight").isNull()).alias("unweighed"),
    )


def daily_lane_load(routed_weighed: DataFrame) -> DataFrame:
    """Lines, units and pounds per batch date, merchant and lane."""
    return routed_weighed.groupBy("batch_date", "merchant", "lane").agg(
        F.count("*").alias("lines"), _units(), _pounds()
    )


def surcharge_exposure(with_flags: DataFrame) -> DataFrame:
    """Lines per merchant and day bound for remote or delivery-area ZIPs."""
    return with_flags.groupBy("batch_date", "merchant").agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("on_remote")).alias("remote_lines"),
        F.count_if(F.col("on_das")).alias("das_lines"),
        F.count_if(F.col("on_remote") | F.col("on_das")).alias("either_lines"),
    )


def duplicate_rate_by_merchant(accepted: DataFrame, dup_ids: DataFrame,
                               dup_recipients: DataFrame) -> DataFrame:
    """Share of each merchant's daily lines flagged as repeated IDs or recipients."""
    keys = ["batch_date", "merchant"]
    lines = accepted.groupBy(*keys).agg(F.count("*").alias("lines"))
    ids = dup_ids.groupBy(*keys).agg(F.count("*").alias("duplicate_id_lines"))
    rcpt = dup_recipients.groupBy(*keys).agg(F.count("*").alias("duplicate_recipient_lines"))
    out = lines.join(ids, keys, "left").join(rcpt, keys, "left")
    d_ids = F.coalesce(F.col("duplicate_id_lines"), F.lit(0)).cast("bigint")
    d_rcpt = F.coalesce(F.col("duplicate_recipient_lines"), F.lit(0)).cast("bigint")
    return out.select(
        *keys, "lines",
        d_ids.alias("duplicate_id_lines"),
        d_rcpt.alias("duplicate_recipient_lines"),
        ((d_ids + d_rcpt) / F.col("lines")).cast("double").alias("duplicate_share"),
    )


def address_findings_by_code(findings: DataFrame) -> DataFrame:
    """Lines per batch date, merchant and address finding code."""
    return findings.groupBy("batch_date", "merchant", "finding").agg(F.count("*").alias("lines"))


def reject_rate_by_merchant(clean_lines: DataFrame) -> DataFrame:
    """Clean lines per merchant and day, with those rejected for quantity or missing SKU."""
    bad_qty = parse_quantity(F.col("quantity")).isNull()
    out = clean_lines.groupBy("batch_date", "merchant").agg(
        F.count("*").alias("lines"),
        F.count_if(bad_qty).alias("bad_quantity_lines"),
        F.count_if(F.col("sku").isNull()).alias("null_sku_lines"),
    )
    return out.withColumn(
        "bad_quantity_share", (F.col("bad_quantity_lines") / F.col("lines")).cast("double")
    )
