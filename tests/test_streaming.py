"""A late sheet that adds the broker column re-routes lines already routed.

Sheets and rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from shipflow import profiles as P
from shipflow.plans.prepare import prepare_multi
from shipflow.schemas import ORDER_LINES, SHEET_FILES
from shipflow.streaming.sheet_ingest import sorted_orders, start_sheet_ingest

DAY = dt.date(2026, 3, 2)


def _sheet(spark, sheet_id, header, received):
    row = (sheet_id, DAY, "Crafty", f"2026_03_02_Crafty_{sheet_id}.xlsx", header, received)
    return spark.createDataFrame([row], SHEET_FILES)


def _line(spark, row_id, sheet_id, hint, state="FL"):
    values = {"row_id": row_id, "sheet_id": sheet_id, "line_no": 1, "batch_date": DAY,
              "merchant": "Crafty", "order_id": f"CR-{row_id}", "sku": "YS-10", "quantity": "1",
              "state": state, "zip": "33101", "address1": "1 Bay St", "broker_hint": hint}
    return spark.createDataFrame([tuple(values.get(f.name) for f in ORDER_LINES.fields)],
                                 ORDER_LINES)


def test_late_sheet_switches_the_dates_water_rule(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    catalog = spark.createDataFrame([], "sku string, weight decimal(10,3), length decimal(10,3), "
                                        "width decimal(10,3), height decimal(10,3)")
    zips = spark.createDataFrame([], "zipcode string, list_name string")
    plain = list(P.REQUIRED_HEADERS)
    waves = [
        (_sheet(spark, 1, plain, dt.datetime(2026, 3, 2, 8)), _line(spark, 1, 1, None)),
        (_sheet(spark, 2, plain + [P.BROKER_HEADER], dt.datetime(2026, 3, 4, 9)),
         _line(spark, 2, 2, "水")),
    ]
    lanes_after = []
    all_sheets = all_lines = None
    for sheet, line in waves:
        line.write.mode("append").partitionBy("batch_date", "sheet_id").parquet(f"{landing}/lines")
        sheet.write.mode("append").parquet(f"{landing}/sheets")
        start_sheet_ingest(spark, landing, out, ckpt, catalog, zips).awaitTermination()
        lanes_after.append({r.row_id: r.lane for r in sorted_orders(spark, out).collect()})
        all_sheets = sheet if all_sheets is None else all_sheets.unionByName(sheet)
        all_lines = line if all_lines is None else all_lines.unionByName(line)
    assert lanes_after[0] == {1: "water"}
    assert lanes_after[1] == {1: "default", 2: "water"}
    batch = prepare_multi(all_sheets, all_lines, catalog, zips).sorted_orders
    assert sorted(map(tuple, sorted_orders(spark, out).collect())) == sorted(map(tuple, batch.collect()))


def test_late_reply_replaces_the_empty_row(spark, scratch):
    from decimal import Decimal

    from shipflow.operators.clean import accepted_lines
    from shipflow.plans.reconcile import multi_index
    from shipflow.schemas import LABEL_TRACKING, WATER_TRACKING
    from shipflow.streaming.reply_reconcile import start_reply_reconcile, tracked_orders

    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    catalog = spark.createDataFrame([], "sku string, weight decimal(10,3), length decimal(10,3), "
                                        "width decimal(10,3), height decimal(10,3)")
    zips = spark.createDataFrame([], "zipcode string, list_name string")
    sheets = _sheet(spark, 1, list(P.REQUIRED_HEADERS), dt.datetime(2026, 3, 2, 8))
    lines = _line(spark, 1, 1, None, "TX").unionByName(_line(spark, 2, 1, None, "TX"))
    accepted = accepted_lines(lines, sheets)
    index = multi_index(accepted, catalog, zips)
    reply_name = index.first().reply_name

    def label_row(order_id, number, arrived):
        values = {"file_name": reply_name, "batch_date": DAY, "order_id": order_id,
                  "tracking_number": number, "cost": Decimal("4.10"), "arrived_at": arrived}
        return spark.createDataFrame([tuple(values.get(f.name) for f in LABEL_TRACKING.fields)],
                                     LABEL_TRACKING)

    water = spark.createDataFrame([("2026_03_02_water_tracking.xls", DAY, "CR-2", "YS-10", "W1")],
                                  WATER_TRACKING)
    waves = [(water, label_row("CR-9", "T9", dt.datetime(2026, 3, 2, 20))),
             (None, label_row("CR-1", "T1", dt.datetime(2026, 3, 5, 9)))]
    seen = []
    for w, label in waves:
        if w is not None:
            w.write.mode("append").parquet(f"{landing}/water")
        else:
            water.limit(0).write.mode("append").parquet(f"{landing}/water")
        label.write.mode("append").parquet(f"{landing}/label")
        start_reply_reconcile(spark, landing, out, ckpt, accepted, index).awaitTermination()
        seen.append(sorted((r.row_id, r.tracking_number) for r in tracked_orders(spark, out).collect()))
    assert seen[0] == [(1, None), (2, "W1")]
    assert seen[1] == [(1, "T1"), (2, "W1")]


def test_a_batch_reads_only_the_dates_that_it_changes(spark, scratch):
    """The files of another date are damaged on purpose: reading them would fail."""
    import os

    from shipflow.streaming.sheet_ingest import process_sheet_batch

    landing, out = f"{scratch}/landing", f"{scratch}/out"
    catalog = spark.createDataFrame([], "sku string, weight decimal(10,3), length decimal(10,3), width decimal(10,3), height decimal(10,3)")
    zips = spark.createDataFrame([], "zipcode string, list_name string")
    _line(spark, 1, 1, None).write.partitionBy("batch_date", "sheet_id").parquet(f"{landing}/lines")
    for folder in (f"{landing}/lines/batch_date=2026-03-01/sheet_id=9", f"{out}/_state/sheets/epoch=0/batch_date=2026-03-01"):
        os.makedirs(folder)
        with open(f"{folder}/part-0.parquet", "w") as f:
            f.write("no table")
    before = set(os.listdir(spark.conf.get("spark.checkpoint.dir").removeprefix("file:")))
    process_sheet_batch(_sheet(spark, 1, list(P.REQUIRED_HEADERS), dt.datetime(2026, 3, 2, 8)), 1, landing, out, catalog, zips)
    assert [r.row_id for r in sorted_orders(spark, out).collect()] == [1]
    # What the batch kept for itself is gone again.
    assert set(os.listdir(spark.conf.get("spark.checkpoint.dir").removeprefix("file:"))) == before
