"""Declared schemas of the input tables.

Sheet values arrive as text typed by people, so every sheet column is a
string; the operators cast them.  Lookup and reply tables carry their own
types.  Reading with a declared schema avoids inference and lets Parquet
prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The fourteen columns that come from a sheet's cells; lineage columns
# (row_id, sheet_id, line_no, batch_date, merchant) are added at ingest.
SHEET_COLUMNS = (
    "order_id",
    "order_time",
    "ship_by_time",
    "store",
    "product_name",
    "sku",
    "quantity",
    "recipient",
    "address1",
    "address2",
    "city",
    "state",
    "zip",
    "broker_hint",
)

SHEET_FILES = T.StructType(
    [
        T.StructField("sheet_id", T.LongType()),
        T.StructField("batch_date", T.DateType()),
        T.StructField("merchant", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("header", T.ArrayType(T.StringType())),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

ORDER_LINES = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("sheet_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("batch_date", T.DateType()),
        T.StructField("merchant", T.StringType()),
    ]
    + [T.StructField(c, T.StringType()) for c in SHEET_COLUMNS]
)

SKU_CATALOG = T.StructType(
    [
        T.StructField("sku", T.StringType()),
        T.StructField("weight", T.DecimalType(10, 3)),
        T.StructField("length", T.DecimalType(10, 3)),
        T.StructField("width", T.DecimalType(10, 3)),
        T.StructField("height", T.DecimalType(10, 3)),
    ]
)

SURCHARGE_ZIPS = T.StructType(
    [
        T.StructField("zipcode", T.StringType()),
        T.StructField("list_name", T.StringType()),
    ]
)

# How the two lookups changed: a row holds from valid_from to the day before
# valid_to, or still does where that is null.
PERIOD = [T.StructField("valid_from", T.DateType()), T.StructField("valid_to", T.DateType())]
SKU_CATALOG_PERIODS = T.StructType(SKU_CATALOG.fields + PERIOD)
SURCHARGE_ZIP_PERIODS = T.StructType(SURCHARGE_ZIPS.fields + PERIOD)

LABEL_TRACKING = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("batch_date", T.DateType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("tracking_number", T.StringType()),
        T.StructField("cost", T.DecimalType(12, 2)),
        T.StructField("recipient", T.StringType()),
        T.StructField("rubber_stamp_1", T.StringType()),
        T.StructField("address_line_1", T.StringType()),
        T.StructField("address_line_2", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("zipcode", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("ship_date", T.TimestampNTZType()),
        T.StructField("label_created_date", T.TimestampNTZType()),
        T.StructField("weight_oz", T.DoubleType()),
        T.StructField("zone", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("carrier", T.StringType()),
        T.StructField("service", T.StringType()),
        T.StructField("tracking_status", T.StringType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
    ]
)

WATER_TRACKING = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("batch_date", T.DateType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("item_label", T.StringType()),
        T.StructField("tracking_number", T.StringType()),
    ]
)

TABLES = {
    "sheet_files": SHEET_FILES,
    "order_lines": ORDER_LINES,
    "sku_catalog": SKU_CATALOG,
    "surcharge_zips": SURCHARGE_ZIPS,
    "sku_catalog_periods": SKU_CATALOG_PERIODS,
    "surcharge_zip_periods": SURCHARGE_ZIP_PERIODS,
    "label_tracking": LABEL_TRACKING,
    "water_tracking": WATER_TRACKING,
}
