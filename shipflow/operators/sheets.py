"""Checks on received sheets: header layout and late arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipflow import profiles as P
from shipflow.operators.clean import drop_blank_rows


def validate_sheet_headers(sheets: DataFrame) -> DataFrame:
    """Each sheet's missing required headers and unknown extra headers.

    ``missing`` follows the layout order, ``extra`` the sheet's order; both
    are empty arrays when there is nothing to report.  Extra columns do not
    fail a sheet.
    """
    required = F.array(*[F.lit(h) for h in P.REQUIRED_HEADERS])
    known = F.array(*[F.lit(h) for h in P.REQUIRED_HEADERS + P.OPTIONAL_HEADERS])
    header = F.coalesce(F.col("header"), F.array().cast("array<string>"))
    missing = F.filter(required, lambda h: ~F.coalesce(F.array_contains(header, h), F.lit(False)))
    extra = F.filter(header, lambda h: ~F.coalesce(F.array_contains(known, h), F.lit(False)))
    return sheets.select(
        "sheet_id", "batch_date", "merchant", "file_name",
        missing.alias("missing"), extra.alias("extra"),
        (F.size(missing) == 0).alias("ok"),
    )


def late_order_sheets(sheets: DataFrame, lines: DataFrame) -> DataFrame:
    """Sheets received at or after the midnight that ends their batch date.

    ``adds_broker_column`` marks a late sheet that is the first of its date to
    carry the broker column: it switches that date's water rule, and so the
    lanes of lines routed before it arrived.
    """
    has = F.coalesce(F.array_contains(F.col("header"), P.BROKER_HEADER), F.lit(False))
    s = sheets.withColumn("_has", has)
    first_hint = (
        s.filter("_has").groupBy("batch_date").agg(F.min("received_at").alias("_first_hint"))
    )
    counts = drop_blank_rows(lines).groupBy("sheet_id").agg(F.count("*").alias("lines"))
    end_of_day = F.to_timestamp_ntz(F.date_add(F.col("batch_date"), 1).cast("string"))
    late = s.withColumn("_end", end_of_day).filter(F.col("received_at") >= F.col("_end"))
    out = late.join(first_hint, "batch_date", "left").join(counts, "sheet_id", "left")
    hours = F.timestamp_diff("MICROSECOND", F.col("_end"), F.col("received_at")) / F.lit(3.6e9)
    return out.select(
        "sheet_id", "batch_date", "merchant", "received_at",
        hours.cast("double").alias("hours_late"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        (F.col("_has") & (F.col("received_at") <= F.col("_first_hint"))).alias("adds_broker_column"),
    )
