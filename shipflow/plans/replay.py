"""Past dates prepared again with the lookups that held on them, beside today's result."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipflow import profiles as P
from shipflow.functions.labels import shipment_weight
from shipflow.functions.text import zip5
from shipflow.operators import enrich, ordering, routing
from shipflow.operators.timeline import value_spans, with_values_on


def replay_past_dates(accepted: DataFrame, catalog: DataFrame, zips: DataFrame,
                      catalog_periods: DataFrame, zip_periods: DataFrame) -> DataFrame:
    """Lane, pick position and weight of each line as of its batch date, and lane and weight as of today.

    A later change to the ZIP lists or the catalog never alters a past line.  A
    ZIP counts as listed while any of its periods, on either list, holds.
    """
    columns = ["batch_date", "merchant", "lane", *ordering.PICKING_KEYS]
    today = routing.route(accepted, zips).withColumnRenamed("lane", "today_lane").drop("surcharge", "broker", "carrier")
    today = enrich.join_sku_catalog(today, catalog).withColumnRenamed("shipment_weight", "today_weight").drop("weight", "length", "width", "height")

    listed = value_spans(zip_periods.withColumn("listed_zip", zip5(F.col("zipcode"))), "listed_zip")
    past = with_values_on(today.withColumn("listed_zip", zip5(F.col("zip"))), listed, "listed_zip").withColumnRenamed("held", "surcharge")
    past = routing.assign_lanes(past, P.MULTI)
    past = with_values_on(past, value_spans(catalog_periods, "sku", ["weight"]), "sku")
    past = past.withColumn("shipment_weight", shipment_weight(F.col("weight"), F.col("quantity")))
    numbered = ordering.pick_sequence(past.select(*columns, "shipment_weight", "today_lane", "today_weight"), P.MULTI)
    return numbered.select("row_id", "batch_date", "merchant", "lane", "pick_seq", "shipment_weight", "today_lane", "today_weight")
