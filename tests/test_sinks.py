"""Round trips of the sinks and the rerun of one date.  Values are made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter
import io
import os
from decimal import Decimal
import zipfile

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shipflow.plans import prepare
from shipflow.plans.rerun import rerun_prepare
from shipflow.sinks.files import read_present, read_sorted_orders, write_replacing_dates
from shipflow.sources.tables import Tables


def test_index_of_a_date_is_replaced_even_when_empty(spark, scratch):
    path = f"{scratch}/index"
    d1, d2 = dt.date(2026, 3, 2), dt.date(2026, 3, 3)
    idx = spark.createDataFrame([(d1, "a"), (d2, "b")], "batch_date date, reply_name string")
    write_replacing_dates(idx, idx, path)
    empty = idx.filter("false")
    write_replacing_dates(empty, spark.createDataFrame([(d2,)], "batch_date date"), path)
    assert sorted((r.batch_date, r.reply_name) for r in read_present(spark, path).collect()) == [
        (d1, "a")]


def test_rerun_replaces_only_its_date(spark, data_dir, scratch):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    out = f"{scratch}/prep"
    prepare.write_prepare(
        prepare.prepare_multi(t.sheet_files, t.order_lines, t.sku_catalog, t.surcharge_zips), out)
    before = read_sorted_orders(spark, f"{out}/sorted_orders")
    first = t.sheet_files.agg(F.min("batch_date")).first()[0]
    others_before = sorted(map(tuple, before.filter(F.col("batch_date") != first).collect()))

    class Changed(Tables):
        @property
        def order_lines(self):
            # the date's sheet is corrected: every second row is withdrawn
            return super().order_lines.filter(F.col("row_id") % 2 == 0)

    changed = Changed(spark, t.root)
    job = rerun_prepare(changed, [first], out)
    after = read_sorted_orders(spark, f"{out}/sorted_orders")
    assert sorted(map(tuple, after.filter(F.col("batch_date") != first).collect())) == others_before
    got = sorted(map(tuple, after.filter(F.col("batch_date") == first).collect()))
    assert got == sorted(map(tuple, job.sorted_orders.collect()))
    assert all(r[0] % 2 == 0 for r in got)


def test_rerun_drops_what_was_withdrawn(spark, data_dir, scratch):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    out = f"{scratch}/prep"
    job = prepare.prepare_multi(t.sheet_files, t.order_lines, t.sku_catalog, t.surcharge_zips)
    prepare.write_prepare(job, out)
    day = job.water_manifest.select("batch_date").first()[0]
    merchant = t.order_lines.where(F.col("batch_date") == day).select("merchant").first()[0]
    outputs = ["rejects", "water_manifest", "label_manifest", "sorted_orders", "file_index", "findings/duplicate_order_ids", "totals/units_by_sku"]

    def stored():
        rows = {name: read_present(spark, f"{out}/{name}").collect() for name in outputs}
        on_day = {name: [r for r in found if r.batch_date == day] for name, found in rows.items()}
        return on_day, {name: sorted(str(r) for r in found if r.batch_date != day) for name, found in rows.items()}

    before, others = stored()
    assert before["water_manifest"] and before["label_manifest"] and before["sorted_orders"]

    class Withdrawn(Tables):
        @property
        def order_lines(self):
            # the day keeps one line of one merchant; everything else is withdrawn
            lines = super().order_lines
            kept = job.sorted_orders.where((F.col("batch_date") == day) & (F.col("lane") != "water")).agg(F.min("row_id")).first()[0]
            return lines.where((F.col("batch_date") != day) | (F.col("row_id") == kept))

    rerun_prepare(Withdrawn(spark, t.root), [day], out)
    after, others_after = stored()
    assert others_after == others and merchant
    assert not after["rejects"] and not after["water_manifest"] and not after["findings/duplicate_order_ids"]
    assert len(after["sorted_orders"]) == 1 and len(after["label_manifest"]) <= 1 and len(after["file_index"]) <= 1


def test_ingest_writes_orders_and_rejects_per_date(spark, data_dir, scratch):
    from shipflow.plans.ingest import ingest

    t = Tables(spark, os.path.join(data_dir, "odd"))
    out = f"{scratch}/ingest"
    accepted = ingest(t.sheet_files, t.order_lines, out)
    orders = read_present(spark, f"{out}/orders")
    rejects = read_present(spark, f"{out}/rejects")
    assert orders.count() == accepted.count()
    assert sorted(r.row_id for r in orders.select("row_id").collect()) == sorted(
        r.row_id for r in accepted.select("row_id").collect())
    assert rejects.filter("reason = 'bad_quantity'").join(orders, "row_id", "left_semi").count() == 0


def test_absent_reply_tables_read_as_empty(spark, data_dir, scratch):
    import shutil

    from shipflow.plans import reconcile

    folder = f"{scratch}/no_replies"
    os.makedirs(folder)
    src = os.path.join(data_dir, "sf0.001")
    for name in ("sheet_files", "order_lines", "sku_catalog", "surcharge_zips"):
        path = f"{src}/{name}.parquet"
        copy = shutil.copytree if os.path.isdir(path) else shutil.copy
        copy(path, f"{folder}/{name}.parquet")
    t = Tables(spark, folder)
    assert t.water_tracking.count() == 0
    out = reconcile.reconcile_multi(t.sheet_files, t.order_lines, t.sku_catalog, t.surcharge_zips,
                                    t.label_tracking, t.water_tracking)
    assert out.filter("tracking_number is not null").count() == 0
    from shipflow.operators.clean import accepted_lines

    assert out.count() == accepted_lines(t.order_lines, t.sheet_files).count()


def test_rerun_reconcile_replaces_only_its_date(spark, data_dir, scratch):
    from shipflow.plans import reconcile
    from shipflow.plans.rerun import rerun_reconcile

    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    out = f"{scratch}/rec"
    reconcile.write_reconciled(reconcile.reconcile_multi(
        t.sheet_files, t.order_lines, t.sku_catalog, t.surcharge_zips, t.label_tracking,
        t.water_tracking), t.sheet_files, out)
    before = spark.read.parquet(f"{out}/tracked_orders")
    first = t.sheet_files.agg(F.min("batch_date")).first()[0]
    cols = sorted(before.columns)
    others = Counter(map(tuple, before.filter(F.col("batch_date") != first).select(cols).collect()))

    class NoReplies(Tables):
        @property
        def label_tracking(self):
            # the date's label replies were withdrawn
            return super().label_tracking.filter("false")

    rerun_reconcile(NoReplies(spark, t.root), [first], out)
    after = spark.read.parquet(f"{out}/tracked_orders")
    assert Counter(map(tuple, after.filter(F.col("batch_date") != first).select(cols).collect())) == others
    day = after.filter(F.col("batch_date") == first)
    assert day.filter("trk_broker = 'pirateship'").count() == 0
    assert day.count() > 0


@pytest.mark.parametrize("profile", ["multi", "single", "signature"])
def test_prepare_writes_every_output(spark, data_dir, scratch, profile):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    if profile == "signature":
        job = prepare.prepare_signature(t.sheet_files, t.order_lines, t.surcharge_zips)
    else:
        make = prepare.prepare_multi if profile == "multi" else prepare.prepare_single
        job = make(t.sheet_files, t.order_lines, t.sku_catalog, t.surcharge_zips)
    out = f"{scratch}/{profile}"
    prepare.write_prepare(job, out)
    written = set(os.listdir(out))
    expected = {"rejects", "findings", "sorted_orders"}
    if profile != "signature":
        expected |= {"water_manifest", "label_manifest", "file_index", "totals"}
    assert expected <= written
    assert read_sorted_orders(spark, f"{out}/sorted_orders").count() == job.sorted_orders.count()


def test_a_merchant_named_by_a_number_can_be_withdrawn(spark, scratch):
    day, other = dt.date(2026, 3, 2), dt.date(2026, 3, 3)
    rows = spark.createDataFrame([(day, "007", 1), (day, "A", 2), (other, "007", 3)], "batch_date date, merchant string, n int")
    dates = rows.select("batch_date").where(F.col("batch_date") == day)
    write_replacing_dates(rows, rows, f"{scratch}/t", partition_cols=["batch_date", "merchant"])
    write_replacing_dates(rows.where("n = 2"), dates, f"{scratch}/t", partition_cols=["batch_date", "merchant"])
    assert sorted(r.n for r in read_present(spark, f"{scratch}/t", like=rows).collect()) == [2, 3]


def test_sorted_workbooks_need_no_numbers_to_be_in_pick_order(spark, scratch):
    """Quantities and times are null and SKUs empty on some lines; routed lines are published as they are."""
    from shipflow.operators import ordering
    from shipflow.plans import exports

    when = dt.datetime(2026, 3, 2, 8)
    rows = [(i, dt.date(2026, 3, 2), "A", ("default", "postal", "signature")[i % 3], (None, 2, 1)[i // 3 % 3], ("", None, "b")[i // 9 % 3], None if i % 2 else when, str(i)) for i in range(54)]
    lines = spark.createDataFrame(rows, "row_id long, batch_date date, merchant string, lane string, quantity int, sku string, order_time timestamp_ntz, order_id string")
    others = [c for c, _ in exports.SORTED_HEADERS if c not in (*lines.columns, "tracking_number")]
    lines = lines.withColumns({c: F.lit(None).cast("string") for c in others})
    profile = prepare.SignaturePrepare.profile
    exports.publish_sorted_orders(lines, lines, scratch, ordering.picking_order(profile))
    got = {int(r.order_id): r.pick_seq for r in exports.read_sorted_workbooks(spark, scratch).collect()}
    assert got == {r.row_id: r.pick_seq for r in ordering.pick_sequence(lines, profile).collect()}
