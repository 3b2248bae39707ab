"""Cleaning and ingest of order sheets.

Sheet rows arrive as typed text.  Blank rows are dropped, quantities cast,
lines that cannot ship are quarantined with a reason, SKU spellings are
normalized and times parsed.  What remains are the accepted lines every later
step works on.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipflow import profiles as P
from shipflow.functions.text import parse_quantity, parse_sheet_times
from shipflow.schemas import SHEET_COLUMNS


def drop_blank_rows(lines: DataFrame, cols: Sequence[str] = SHEET_COLUMNS) -> DataFrame:
    """Drop rows whose sheet columns are all null; lineage columns don't count.

    An empty string is a value, so a row of '' is kept.
    """
    return lines.dropna(how="all", subset=list(cols))


def cast_quantity(clean: DataFrame) -> DataFrame:
    """Keep the typed quantity as ``quantity_text`` and cast ``quantity`` to int."""
    return clean.withColumns(
        {"quantity_text": F.col("quantity"), "quantity": parse_quantity(F.col("quantity"))}
    )


def order_rejects(clean: DataFrame) -> DataFrame:
    """One row per (clean line, reason) for lines that cannot ship as typed.

    'bad_quantity': the quantity is not a number; the line goes no further.
    'null_sku': no SKU; the line still routes but never reaches a manifest.
    """
    reasons = F.filter(
        F.array(
            F.when(parse_quantity(F.col("quantity")).isNull(), F.lit("bad_quantity")),
            F.when(F.col("sku").isNull(), F.lit("null_sku")),
        ),
        lambda r: r.isNotNull(),
    )
    return clean.select(
        "row_id", "batch_date", "merchant", "order_id",
        F.col("quantity").alias("quantity_text"), "sku",
        F.explode(reasons).alias("reason"),
    )


def parse_order_times(clean: DataFrame) -> DataFrame:
    """Parse typed order and ship-by times into naive timestamps."""
    cols = ("order_time", "ship_by_time")
    parsed = clean.withColumn("_times", parse_sheet_times(tuple(F.col(c) for c in cols)))
    return parsed.withColumns({c: F.get("_times", i) for i, c in enumerate(cols)}).drop("_times")


def normalize_sku(df: DataFrame, aliases: dict | None = None) -> DataFrame:
    """Replace alias spellings of SKUs (exact match) with their catalog names."""
    aliases = P.SKU_ALIASES if aliases is None else aliases
    expr = F.col("sku")
    for raw, name in aliases.items():
        expr = F.when(F.col("sku") == raw, F.lit(name)).otherwise(expr)
    return df.withColumn("sku", expr)


def broker_hint_presence(sheets: DataFrame) -> DataFrame:
    """Per batch date: does any sheet carry the broker column?

    The answer comes from the sheets' header rows, never from cell values.
    """
    has = F.array_contains(F.col("header"), P.BROKER_HEADER)
    return sheets.groupBy("batch_date").agg(
        F.coalesce(F.bool_or(has), F.lit(False)).alias("has_broker_hint"),
        F.count("*").alias("sheets"),
        F.count_if(F.coalesce(has, F.lit(False))).alias("sheets_with_hint"),
    )


def merchant_broker_hint_presence(sheets: DataFrame) -> DataFrame:
    """Per (batch date, merchant): does that merchant's own sheet carry the broker column?"""
    has = F.coalesce(F.array_contains(F.col("header"), P.BROKER_HEADER), F.lit(False))
    return sheets.groupBy("batch_date", "merchant").agg(
        F.bool_or(has).alias("merchant_has_broker_hint")
    )


def read_merchant_batches(sheets: DataFrame, lines: DataFrame,
                          merchants: Sequence[str] = ("DCZ", "Crafty"),
                          dates: Sequence[date] | None = None) -> DataFrame:
    """Order-line rows of the chosen merchants' sheets, tagged from the sheet.

    Merchants or dates without a sheet simply contribute nothing.
    """
    chosen = sheets.filter(F.col("merchant").isin(*merchants))
    if dates is not None:
        chosen = chosen.filter(F.col("batch_date").isin(*dates))
    chosen = chosen.select("sheet_id", "batch_date", "merchant", "file_name")
    return lines.drop("batch_date", "merchant").join(chosen, "sheet_id", "inner")


ACCEPTED_COLUMNS = (
    "row_id", "sheet_id", "batch_date", "merchant", "order_id", "order_time",
    "ship_by_time", "store", "product_name", "sku", "quantity", "recipient",
    "address1", "address2", "city", "state", "zip", "broker_hint", "has_broker_hint",
)


def accepted_lines(lines: DataFrame, sheets: DataFrame,
                   profile: P.Profile = P.MULTI) -> DataFrame:
    """Typed, cleaned order lines ready for routing.

    Clean lines with a numeric quantity; SKUs normalized when the profile
    does so; times parsed; ``has_broker_hint`` of the line's batch date.
    Other text is left exactly as typed.  Repeats are kept: they are reported,
    not removed.  Rows of sheets whose header row lacks a required column are
    held back (their cells cannot be trusted to sit under the right header).  The
    per-date flag table holds one row per calendar day, a bound that does not
    grow with the orders, so it is broadcast.
    """
    # imported here because the sheets module builds on this one
    from shipflow.operators.sheets import validate_sheet_headers

    bad = validate_sheet_headers(sheets).filter(~F.col("ok")).select("sheet_id")
    lines = lines.join(bad, "sheet_id", "left_anti")
    clean = drop_blank_rows(lines)
    typed = clean.withColumn("quantity", parse_quantity(F.col("quantity"))).filter(
        F.col("quantity").isNotNull()
    )
    if profile.normalize_skus:
        typed = normalize_sku(typed, profile.aliases)
    typed = parse_order_times(typed)
    flags = F.broadcast(broker_hint_presence(sheets).select("batch_date", "has_broker_hint"))
    out = typed.join(flags, "batch_date", "left").withColumn(
        "has_broker_hint", F.coalesce(F.col("has_broker_hint"), F.lit(False))
    )
    return out.select(*ACCEPTED_COLUMNS)
