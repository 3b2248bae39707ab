"""Saving on labels: lines that can share a parcel, and the carrier that was cheaper for such parcels before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipflow.functions.text import strip_edges, zip5
from shipflow.operators import costs
from shipflow.operators.routing import distinct_surcharge_zips

ADDRESSEE = ("store", "recipient", "address1", "address2", "city", "state", "zip")
PARCEL_KEY = ("batch_date", "merchant", "broker", "carrier", *ADDRESSEE)


def combine_parcels(weighed: DataFrame) -> DataFrame:
    """Routed lines packed into one parcel per day, merchant, carrier and addressee.

    Texts are compared exactly, and an empty one counts as missing.  A line
    without a recipient or a first address line is a parcel of its own, since
    nothing says that two of them go to one door.  The parcel's weight is null
    if that of any line is.
    """
    lines = weighed.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in ADDRESSEE})
    alone = F.when(F.col("recipient").isNull() | F.col("address1").isNull(), F.col("row_id"))
    lines = lines.withColumn("_alone", alone)
    # Units add up per SKU first; nulls are equal as grouping keys.
    weight = F.when(F.count_if(F.col("shipment_weight").isNull()) == 0, F.sum("shipment_weight")).cast("decimal(31,3)")
    per_sku = lines.groupBy(*PARCEL_KEY, "_alone", "sku").agg(
        F.collect_list("row_id").alias("rows"), F.sum("quantity").alias("units"), weight.alias("shipment_weight"))
    label = F.when(F.col("units") >= 2, F.concat("sku", F.lit(" x"), F.col("units").cast("string"))).otherwise(F.col("sku"))
    labels = F.transform(F.sort_array(F.collect_list(F.when(F.col("sku").isNotNull(), F.struct("sku", label.alias("label"))))), lambda s: s["label"])
    parcels = per_sku.groupBy(*PARCEL_KEY, "_alone").agg(
        F.sort_array(F.flatten(F.collect_list("rows"))).alias("row_ids"), F.sum("units").cast("bigint").alias("units"),
        F.nullif(F.array_join(labels, " "), F.lit("")).alias("item_label"), weight.alias("weight"))
    return parcels.select(
        F.get("row_ids", F.lit(0)).alias("parcel_id"), "batch_date", "merchant", "broker", "carrier",
        "recipient", "address1", "address2", "city", "state", "zip", "row_ids", "units", "item_label", "weight",
    )


def cheapest_carrier(manifest: DataFrame, lanes: DataFrame, label_tracking: DataFrame, zips: DataFrame) -> DataFrame:
    """What each upload line would cost by USPS and by UPS, judged by labels that had arrived before its day.

    A past label counts for a line with the same item label and country if both
    or neither go to surcharge ZIPs.  Labels are added up per arrival day and then
    along the days, so a popular item costs no more than its days.
    """
    listed = distinct_surcharge_zips(zips).select("zip5", F.lit(True).alias("_listed"))

    def with_key(rows: DataFrame, item: str) -> DataFrame:
        rows = rows.withColumn("zip5", zip5(F.col("zipcode"))).join(listed, "zip5", "left")
        return rows.withColumns({"item": strip_edges(F.col(item)), "surcharge": F.coalesce("_listed", F.lit(False))}).drop("_listed", "zip5")

    key = ["item", "country", "surcharge"]
    paid = label_tracking.distinct().where(F.col("cost").isNotNull() & ~F.col("status").eqNullSafe(costs.VOIDED))
    paid = with_key(paid, "rubber_stamp_1").withColumn("day", F.date_add(F.to_date("arrived_at"), 1))
    sums = {}
    for carrier in ("usps", "ups"):
        own = F.upper("carrier") == carrier.upper()
        sums |= {f"{carrier}_cents": F.sum(F.when(own, F.col("cost") * 100)).cast("bigint"), f"{carrier}_n": F.count_if(own)}
    by_day = paid.groupBy(*key, "day").agg(*[c.alias(name) for name, c in sums.items()])

    lines = with_key(manifest, "order_items")
    asked = lines.where("item is not null").select(*key, F.col("batch_date").alias("day")).distinct().withColumn("_asked", F.lit(True))
    so_far = Window.partitionBy(*key).orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = asked.unionByName(by_day, allowMissingColumns=True).withColumns({name: F.sum(name).over(so_far) for name in sums}).where("_asked")

    def mean(carrier: str):
        """The mean in cents, rounded half up in whole numbers."""
        cents = F.call_function("div", 2 * F.col(f"{carrier}_cents") + F.col(f"{carrier}_n"), F.nullif(2 * F.col(f"{carrier}_n"), F.lit(0)))
        return (cents.cast("decimal(14,0)") / 100).cast("decimal(12,2)").alias(f"{carrier}_cost")

    found = lines.join(known.select(*key, F.col("day").alias("batch_date"), mean("usps"), mean("ups")), [*key, "batch_date"], "left")
    found = found.join(lanes.select("row_id", "lane"), "row_id")
    cheapest = F.when(F.col("usps_cost") <= F.col("ups_cost"), F.lit("USPS")).when(F.col("ups_cost") < F.col("usps_cost"), F.lit("UPS"))
    return found.select("row_id", "batch_date", F.col("merchant_name").alias("merchant"), "lane", "usps_cost", "ups_cost", cheapest.alias("cheapest"))
