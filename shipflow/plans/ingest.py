"""Ingest job: order sheets into a typed orders table, rejects quarantined.

Orders are written per (batch_date, merchant) and rejects per batch_date,
so ingesting a date again (after a late or corrected sheet) replaces that date
as a whole and leaves the others alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipflow import profiles as P
from shipflow.operators import clean
from shipflow.runs import kept
from shipflow.sinks.files import read_present, write_replacing_dates
from shipflow.sources.workbook_sheets import ROW_BITS, read_order_workbooks


def ingest(sheets: DataFrame, lines: DataFrame, out_root: str,
           profile: P.Profile = P.MULTI) -> DataFrame:
    """Write the accepted lines and the rejects under ``out_root``; return the accepted lines.

    The outputs are read with ``read_present``.
    """
    accepted = clean.accepted_lines(lines, sheets, profile)
    rejects = clean.order_rejects(clean.drop_blank_rows(lines))
    write_replacing_dates(rejects, sheets, f"{out_root}/rejects")
    write_replacing_dates(accepted, sheets, f"{out_root}/orders", partition_cols=["batch_date", "merchant"])
    return accepted


def ingest_workbooks(spark: SparkSession, folder: str, out_root: str, ids_from_folders: bool = False) -> DataFrame:
    """Load all order workbooks under ``folder``: the accepted lines, with their place in the sheet as ``sheet_row``.

    Workbooks that lack a required header are held back, and lines that cannot
    ship are quarantined, as in :func:`ingest`.
    """
    sheets, lines = read_order_workbooks(spark, folder, ids_from_folders)
    lines = kept(lines, "workbook-lines")
    accepted = ingest(sheets, lines, out_root)
    stored = read_present(spark, f"{out_root}/orders", like=accepted)
    return stored.withColumn("sheet_row", F.col("row_id").bitwiseAND((1 << ROW_BITS) - 1).cast("int"))
