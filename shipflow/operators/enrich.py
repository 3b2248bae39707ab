"""Enrichment and manifests: catalog weights, item labels, rubber stamps, the
upload layouts of the water broker and the label service, and the index of
upload and reply file names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipflow import profiles as P
from shipflow.functions import labels as L


def join_sku_catalog(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add unit weight, dimensions and ``shipment_weight`` by exact SKU match.

    Unknown and null SKUs keep the line with null weight.  The catalog is a
    lookup with unique keys, so the join never multiplies lines; Spark
    broadcasts it as long as it is small.
    """
    cat = catalog.select("sku", "weight", "length", "width", "height")
    out = lines.join(cat, "sku", "left")
    return out.withColumn("shipment_weight", L.shipment_weight(F.col("weight"), F.col("quantity")))


def with_item_label(df: DataFrame) -> DataFrame:
    return df.withColumn("item_label", L.item_label(F.col("sku"), F.col("quantity")))


def water_manifest(routed_weighed: DataFrame) -> DataFrame:
    """Water-lane lines in the water broker's 11-column upload layout."""
    w = with_item_label(routed_weighed.filter(F.col("lane") == "water"))
    return w.select(
        "row_id", "batch_date",
        F.col("recipient").alias("name"),
        F.col("address1").alias("address"),
        F.col("address2").alias("address2"),
        "city",
        F.col("zip").alias("zip_postal_code"),
        F.col("state").alias("abbreviation"),
        F.col("shipment_weight").alias("weight"),
        F.lit("").alias("phone_num1"),
        F.col("order_id").alias("order_num"),
        F.col("item_label").alias("item_sku"),
        F.lit("").alias("item_sku2"),
    )


# Upload headers of the water broker, in order, for the column names above.
WATER_HEADERS = (
    ("name", "Name"), ("address", "Address"), ("address2", "Address2"), ("city", "City"),
    ("zip_postal_code", "ZIP/Postal code"), ("abbreviation", "Abbreviation"),
    ("weight", "weight"), ("phone_num1", "phone num1"), ("order_num", "order num"),
    ("item_sku", "Item-sku"), ("item_sku2", "Item-sku2"),
)


def rubber_stamps(routed: DataFrame) -> DataFrame:
    """Store code and stamp text of each regular (non-water) line."""
    r = with_item_label(routed.filter(F.col("lane") != "water"))
    r = r.withColumn("store_code", L.store_code(F.col("store")))
    return r.withColumn("rubber_stamp", L.rubber_stamp(F.col("store_code"), F.col("item_label")))


def label_manifest(routed_weighed: DataFrame, profile: P.Profile = P.MULTI) -> DataFrame:
    """Non-water lines with an item label in the label service's upload layout.

    The multi layout has 17 columns (with rubber stamp and merchant); the
    single layout drops those two, ships only to the US and keeps merchant
    as a lineage column.
    """
    r = with_item_label(routed_weighed.filter(F.col("lane") != "water")).filter(
        F.col("item_label").isNotNull()
    )
    q = F.col("quantity")
    cols = [
        "row_id", "batch_date",
        F.lit("").alias("email"),
        F.col("recipient").alias("name"),
        F.col("address1").alias("address"),
        F.col("address2").alias("address_line_2"),
        "city", "state",
        F.col("zip").alias("zipcode"),
        L.destination_country(F.col("state"), profile.ships_to_canada).alias("country"),
        "order_id",
    ]
    if profile.name == "multi":
        stamp = L.rubber_stamp(L.store_code(F.col("store")), F.col("item_label"))
        cols.append(stamp.alias("rubberstamp1"))
    cols += [
        F.col("item_label").alias("order_items"),
        F.col("shipment_weight").alias("pounds"),
        L.package_dim(F.col("length"), q).alias("length"),
        L.package_dim(F.col("width"), q).alias("width"),
        L.package_dim(F.col("height"), q).alias("height"),
        F.col("carrier").alias("shipping"),
    ]
    if profile.name == "multi":
        cols.append(F.col("merchant").alias("merchant_name"))
        return r.select(*cols)
    return r.select(cols[0], cols[1], "merchant", *cols[2:])


# Upload headers of the label service, in order, for the column names above.
LABEL_HEADERS_MULTI = (
    ("email", "Email"), ("name", "Name"), ("address", "Address"),
    ("address_line_2", "Address Line 2"), ("city", "City"), ("state", "State"),
    ("zipcode", "Zipcode"), ("country", "Country"), ("order_id", "Order ID"),
    ("rubberstamp1", "Rubberstamp1"), ("order_items", "Order Items"), ("pounds", "Pounds"),
    ("length", "Length"), ("width", "Width"), ("height", "Height"), ("shipping", "Shipping"),
    ("merchant_name", "merchant_name"),
)
LABEL_HEADERS_SINGLE = tuple(h for h in LABEL_HEADERS_MULTI
                             if h[0] not in ("rubberstamp1", "merchant_name"))


def manifest_file_index(manifest: DataFrame) -> DataFrame:
    """One row per upload group (batch date, item label, carrier, country) with its names.

    The names keep the label's text as is; a path separator in a label is
    escaped only when a name becomes a file path.
    """
    return upload_groups(manifest).drop("lines")


def upload_groups(manifest: DataFrame) -> DataFrame:
    """The file index with the number of lines in each group."""
    groups = manifest.groupBy(
        "batch_date",
        F.col("order_items").alias("item_label"),
        F.col("shipping").alias("carrier"),
        "country",
    ).agg(F.count("*").alias("lines"))
    stem = L.manifest_stem(F.col("batch_date"), F.col("item_label"), F.col("carrier"),
                           F.col("country"))
    return groups.withColumns(
        {
            "upload_name": F.concat(stem, F.lit(L.UPLOAD_SUFFIX)),
            "reply_name": F.concat(stem, F.lit(L.REPLY_SUFFIX)),
        }
    )


def manifest_file_index_single(manifest: DataFrame) -> DataFrame:
    """Single-profile groups (batch date, merchant, item label, carrier) with their names."""
    groups = manifest.select(
        "batch_date", "merchant",
        F.col("order_items").alias("item_label"),
        F.col("shipping").alias("carrier"),
    ).distinct()
    stem = L.manifest_stem(F.col("batch_date"), F.col("merchant"), F.col("item_label"),
                           F.col("carrier"))
    return groups.withColumns(
        {
            "upload_name": F.concat(stem, F.lit(L.UPLOAD_SUFFIX)),
            "reply_name": F.concat(stem, F.lit(L.REPLY_SUFFIX)),
        }
    )


def catalog_gaps(accepted: DataFrame, catalog: DataFrame) -> DataFrame:
    """Ordered SKUs that match no catalog key exactly, with their volume.

    The aggregate is partial per task before its shuffle.
    """
    keys = catalog.select("sku")
    missing = accepted.filter(F.col("sku").isNotNull()).join(keys, "sku", "left_anti")
    return missing.groupBy("sku").agg(
        F.count("*").alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.count_distinct("merchant").alias("merchants"),
        F.min("batch_date").alias("first_date"),
        F.max("batch_date").alias("last_date"),
    )
