"""Advisory data-quality checks: repeated order IDs, repeated recipients and
suspect addresses.  Flagged lines still ship; the findings go to the clerk.

Duplicates are found by counting each key (partial aggregation before the
shuffle, so a hot key such as a null order ID costs one row per task) and
joining the repeated keys back, rather than by a window that would put a
whole key group in one task.  The join back salts hot keys, so their rows
are spread over many tasks too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipflow.functions.text import (
    clean_address,
    contains_city_token,
    has_no_ascii_space,
    lacks_leading_number,
    lacks_space_after_number,
    names_po_box,
)
from shipflow.functions.memo import cached_column
from shipflow.operators.common import join_on_keys
from shipflow.runs import kept

ORDER_KEY = ("batch_date", "order_id")
RECIPIENT_KEY = ("batch_date", "store", "recipient", "address1", "zip")


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values (nulls included) that occur on more than one row, with ``copies``."""
    return df.groupBy(*keys).agg(F.count("*").alias("copies")).filter(F.col("copies") > 1)


# A key with at least this many rows is hot: its rows are spread over
# KEY_SALTS join partitions.  At most rows / HOT_KEY_ROWS keys can be hot, a
# bound small enough to broadcast the list of hot keys.
HOT_KEY_ROWS = 1_000_000
KEY_SALTS = 64


def _salted_join(df: DataFrame, counts: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join rows to per-key ``counts`` on ``keys`` (nulls equal), salting hot keys.

    Rows of a hot key get a salt from their row_id; the hot key's count row is
    repeated once per salt, so the key's rows meet it in many tasks.
    """
    nullable = [k for k in keys if k != "batch_date"]
    is_hot = F.col("copies") >= HOT_KEY_ROWS
    hot = F.broadcast(counts.filter(is_hot).select(*keys).withColumn("_hot", F.lit(True)))
    tagged = join_on_keys(df, hot, keys, "left", null_safe=nullable)
    salt = F.when(F.col("_hot"), F.pmod(F.xxhash64(F.col("row_id")), F.lit(KEY_SALTS)))
    rows = tagged.withColumn("_salt", F.coalesce(salt, F.lit(0)).cast("int")).drop("_hot")
    salts = F.when(is_hot, F.sequence(F.lit(0), F.lit(KEY_SALTS - 1))).otherwise(F.array(F.lit(0)))
    spread = counts.withColumn("_salt", F.explode(salts))
    out = join_on_keys(rows, spread, [*keys, "_salt"], how, null_safe=nullable)
    return out.drop("_salt")


def with_copies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key (nulls equal) repeats, with the key's ``copies``."""
    return _salted_join(df, repeated_keys(df, keys), keys, "inner")


def duplicate_order_ids(accepted: DataFrame, per_merchant: bool = False) -> DataFrame:
    """Every line whose order ID occurs more than once on its batch date.

    All copies are reported; null IDs of one date form one group.  With
    ``per_merchant`` each merchant's day is checked on its own.
    """
    return with_copies(accepted, _keys(ORDER_KEY, per_merchant))


def _keys(keys: Sequence[str], per_merchant: bool) -> tuple[str, ...]:
    return ("merchant", *keys) if per_merchant else tuple(keys)


def drop_repeated_order_ids(accepted: DataFrame, per_merchant: bool = False) -> DataFrame:
    """Lines whose order ID occurs exactly once on its date; no copy of a repeat is kept."""
    keys = _keys(ORDER_KEY, per_merchant)
    return _salted_join(accepted, repeated_keys(accepted, keys), keys, "left_anti")


def duplicate_recipients(accepted: DataFrame, per_merchant: bool = False) -> DataFrame:
    """Distinct orders of one store to the same recipient and address on one day.

    Runs on the lines left after repeated IDs are removed, so two lines of one
    order are never reported here.
    """
    once = drop_repeated_order_ids(accepted, per_merchant)
    return with_copies(once, _keys(RECIPIENT_KEY, per_merchant))


def repeats_in_kept(lines: DataFrame, per_merchant: bool = False) -> dict[str, DataFrame]:
    """The rows of both duplicate checks for a kept table whose rows are numbered by ``_line``.

    Only keys are shuffled to find the repeats.  One bit per line then tells which
    lines they are, a table small enough to be broadcast for many millions of
    lines, so that of the whole lines only the repeated ones are shuffled.
    """
    ids, id_marks = _kept_copies(lines, _keys(ORDER_KEY, per_merchant))
    once = _with_mark(lines, id_marks).filter(~F.col("_marked"))
    recipients, recipient_marks = _kept_copies(once, _keys(RECIPIENT_KEY, per_merchant))
    found = {"duplicate_order_ids": (ids, id_marks), "duplicate_recipients": (recipients, recipient_marks)}
    return {
        name: _with_mark(lines, marks).filter("_marked").drop("_marked").join(copies, "_line").drop("_line")
        for name, (copies, marks) in found.items()
    }


def _kept_copies(lines: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """``copies`` by ``_line`` of the lines whose key repeats, and a bit for each of them in bitmaps by ``_bucket``."""
    narrow = lines.select(F.col("_line").alias("row_id"), *keys)
    copies = kept(with_copies(narrow, keys).select(F.col("row_id").alias("_line"), "copies"), "copies")
    marks = copies.groupBy(F.bitmap_bucket_number("_line").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_line")).alias("_bits")
    )
    return copies, kept(marks, "marks")


def _with_mark(lines: DataFrame, marks: DataFrame) -> DataFrame:
    """Add ``_marked``: is the bit of the row's ``_line`` set?"""
    place = F.bitmap_bit_position("_line").cast("int")
    byte = F.substring("_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))
    bit = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), place % 8)
    joined = lines.withColumn("_bucket", F.bitmap_bucket_number("_line")).join(marks, "_bucket", "left")
    return joined.withColumn("_marked", F.coalesce(bit == 1, F.lit(False))).drop("_bucket", "_bits")


def run_findings(accepted: DataFrame) -> DataFrame:
    """What one merchant's day reports before labels are bought: one row per line and finding.

    Repeated order IDs, repeated recipients among the other lines, and
    addresses without a space; ``copies`` is the size of the repeated group.
    """
    found = {
        "duplicate_order_id": duplicate_order_ids(accepted, per_merchant=True),
        "duplicate_recipient": duplicate_recipients(accepted, per_merchant=True),
        "address_no_space": address_no_space(accepted).withColumn("copies", F.lit(None).cast("bigint")),
    }
    rows = [
        df.select("row_id", F.lit(code).alias("finding"), "batch_date", "merchant", "order_id", "copies")
        for code, df in found.items()
    ]
    return rows[0].unionByName(rows[1]).unionByName(rows[2])


def address_no_space(accepted: DataFrame) -> DataFrame:
    """Lines whose raw first address line holds no ASCII space (null is not flagged)."""
    return accepted.filter(F.col("address1").isNotNull() & has_no_ascii_space(F.col("address1")))


def with_clean_address(df: DataFrame) -> DataFrame:
    """Non-null address lines with ``clean_address`` ('.' and '-' deleted)."""
    return df.filter(F.col("address1").isNotNull()).withColumn(
        "clean_address", clean_address(F.col("address1"))
    )


def po_box_exempt(accepted: DataFrame) -> DataFrame:
    """Lines whose clean address names a post-office box."""
    return with_clean_address(accepted).filter(names_po_box(F.col("clean_address")))


def address_no_leading_number(accepted: DataFrame) -> DataFrame:
    """Lines whose clean address does not start with a numeric character."""
    return with_clean_address(accepted).filter(lacks_leading_number(F.col("clean_address")))


def address_no_space_after_number(accepted: DataFrame) -> DataFrame:
    """Lines whose clean address does not begin with digits and a space."""
    return with_clean_address(accepted).filter(lacks_space_after_number(F.col("clean_address")))


def address_city_token(accepted: DataFrame) -> DataFrame:
    """Lines whose clean address contains the placeholder word for city."""
    return with_clean_address(accepted).filter(contains_city_token(F.col("clean_address")))


@cached_column
def address_findings(address) -> "F.Column":
    """Array of finding codes for one address line, applying the checks as a cascade.

    'no_space' hides the rest; a post-office box ends the checks; then
    'no_leading_number' hides the rest; else 'no_space_after_number' and
    'city_token' may both apply.
    """
    clean = clean_address(address)
    empty = F.array().cast("array<string>")
    tail = F.filter(
        F.array(
            F.when(lacks_space_after_number(clean), F.lit("no_space_after_number")),
            F.when(contains_city_token(clean), F.lit("city_token")),
        ),
        lambda x: x.isNotNull(),
    )
    return (
        F.when(address.isNull(), empty)
        .when(has_no_ascii_space(address), F.array(F.lit("no_space")))
        .when(names_po_box(clean), empty)
        .when(lacks_leading_number(clean), F.array(F.lit("no_leading_number")))
        .otherwise(tail)
    )


AUDIT_COLUMNS = ("product_name", "sku", "store", "order_id", "recipient", "address1", "zip")


def audit_addresses(accepted: DataFrame) -> DataFrame:
    """One row per (line, finding) of the address cascade."""
    return accepted.select(
        "row_id", "batch_date", "merchant",
        F.explode(address_findings(F.col("address1"))).alias("finding"),
        *AUDIT_COLUMNS,
    )


def validation_summary(sheets: DataFrame, accepted: DataFrame, repeats: dict[str, DataFrame] | None = None) -> DataFrame:
    """Per batch date of the sheets: line count and the flags read before buying labels.

    Each flag is an aggregate per date, so only small tables are joined.  With
    ``repeats``, the rows of both duplicate checks, these are not searched again.
    """
    if repeats is None:
        repeats = {
            "duplicate_order_ids": repeated_keys(accepted, ORDER_KEY),
            "duplicate_recipients": repeated_keys(drop_repeated_order_ids(accepted), RECIPIENT_KEY),
        }
    dates = sheets.select("batch_date").distinct()
    per_date = accepted.groupBy("batch_date").agg(
        F.count("*").alias("orders"),
        F.bool_or(
            F.coalesce(F.col("address1").isNotNull() & has_no_ascii_space(F.col("address1")),
                       F.lit(False))
        ).alias("has_address_without_space"),
    )
    dup_ids = repeats["duplicate_order_ids"].select("batch_date").distinct().withColumn(
        "has_duplicate_ids", F.lit(True)
    )
    dup_rcpt = (
        repeats["duplicate_recipients"]
        .select("batch_date").distinct().withColumn("has_duplicate_recipients", F.lit(True))
    )
    out = (
        dates.join(per_date, "batch_date", "left")
        .join(dup_ids, "batch_date", "left")
        .join(dup_rcpt, "batch_date", "left")
    )
    orders = F.coalesce(F.col("orders"), F.lit(0)).cast("bigint")
    return out.select(
        "batch_date",
        orders.alias("orders"),
        F.coalesce("has_duplicate_ids", F.lit(False)).alias("has_duplicate_ids"),
        F.coalesce("has_duplicate_recipients", F.lit(False)).alias("has_duplicate_recipients"),
        F.coalesce("has_address_without_space", F.lit(False)).alias("has_address_without_space"),
        (orders == 0).alias("is_empty"),
    )
