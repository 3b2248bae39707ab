"""Physical-plan checks and invariants over the sf0.001 tables."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest
from pyspark.sql import functions as F

from shipflow.plans import prepare
from shipflow.plans import queries as Q
from shipflow.sources.tables import Tables


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_lookups_are_broadcast(spark, root):
    text = plan_text(Q.lane_carrier_country_totals(spark, root))
    assert text.count("BroadcastHashJoin") >= 3  # per-date flags, ZIP prefixes, catalog


def test_generated_methods_of_the_prepare_job_can_be_compiled(spark, root):
    t = Tables(spark, root)
    job = prepare.prepare_multi(t.sheet_files, t.order_lines, t.sku_catalog, t.surcharge_zips)
    out = io.StringIO()
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        with contextlib.redirect_stdout(out):
            job.weighed.explain(mode="codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", out.getvalue())]
    assert sizes and max(sizes) < 8000  # the JVM interprets longer methods for good


@pytest.mark.parametrize("name", ["label_manifest_multi", "manifest_file_index", "unit_handling_fee", "flat_handling_fee",
                                  "audit_addresses", "duplicate_recipients", "preview_orders"])
def test_no_python_in_the_hot_path(spark, root, name):
    text = plan_text(getattr(Q, name)(spark, root))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_scan_reads_only_needed_columns(spark, root):
    text = plan_text(Q.water_rate_card(spark, root))
    assert "ReadSchema: struct<batch_date:date,order_id:string,item_label:string," \
           "tracking_number:string>" in text


def test_routing_keeps_every_line_once(spark, root):
    acc = Q.ingest_order_sheets(spark, root)
    routed = Q.route_orders_multi(spark, root)
    assert routed.count() == acc.count() == routed.select("row_id").distinct().count()


def test_manifests_cover_the_routed_lines_with_a_sku(spark, root):
    routed = Q.route_orders_multi(spark, root).join(
        Q.ingest_order_sheets(spark, root).select("row_id", "sku"), "row_id")
    water = {r.row_id for r in Q.water_manifest(spark, root).collect()}
    label = {r.row_id for r in Q.label_manifest_multi(spark, root).collect()}
    with_sku = {r.row_id for r in routed.filter(F.col("sku").isNotNull()).collect()}
    water_lines = {r.row_id for r in routed.filter(F.col("lane") == "water").collect()}
    assert not water & label
    assert label | (water & with_sku) == with_sku
    assert water == water_lines


def test_units_add_up(spark, root):
    by_sku = {(r.batch_date, r.sku): r.units for r in Q.units_by_sku(spark, root).collect()}
    by_merchant = {}
    for r in Q.units_by_merchant_sku(spark, root).collect():
        by_merchant[(r.batch_date, r.sku)] = by_merchant.get((r.batch_date, r.sku), 0) + r.units
    assert by_sku == by_merchant
    acc = Q.ingest_order_sheets(spark, root)
    null_sku = {r.batch_date: r.u for r in acc.filter(F.col("sku").isNull())
                .groupBy("batch_date").agg(F.sum("quantity").alias("u")).collect()}
    for r in Q.total_units(spark, root).collect():
        per_sku = sum(v for (d, _), v in by_sku.items() if d == r.batch_date)
        assert r.units == per_sku + null_sku.get(r.batch_date, 0)


def test_results_do_not_depend_on_partitioning(spark, root):
    base = sorted(map(tuple, Q.prepare_shipments_multi(spark, root).collect()))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        again = sorted(map(tuple, Q.prepare_shipments_multi(spark, root).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert again == base


def test_lane_filters_reach_the_scan(spark, root):
    text = plan_text(Q.water_by_hint(spark, root))
    assert "EqualTo(merchant,Crafty)" in text and "EqualTo(broker_hint,水)" in text
