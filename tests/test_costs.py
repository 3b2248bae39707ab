"""Labels, refunds, zone costs and findings on rows made up for the tests, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shipflow.functions.text import parse_quantity, parse_sheet_time
from shipflow.operators import costs, quality
from shipflow.operators.sheets import validate_sheet_headers
from shipflow.operators.timeline import nearest_day, value_spans, with_values_on
from shipflow.operators.tracking import join_tracking_of_merchant
from shipflow import profiles as P

D1, D2, D3 = (dt.date(2026, 3, d) for d in (1, 2, 3))
LINE = "row_id bigint, batch_date date, merchant string, order_id string, sku string, quantity int"
REPLY = "batch_date date, file_name string, order_id string, tracking_number string, cost decimal(12,2), status string, rubber_stamp_1 string"
WATER = "batch_date date, file_name string, order_id string, item_label string, tracking_number string"


def assigned(spark):
    lines = spark.createDataFrame(
        [(1, D1, "A", "77", "YS-10", 1), (2, D1, "A", "77", "KT-01A", 1), (3, D2, "B", "77", "YS-10", 1), (4, D1, "C", None, "YS-10", 1)], LINE)
    c = Decimal("5.00")
    replies = spark.createDataFrame([
        (D2, "f", "77.0", "t1", c, "Success", "x"), (D2, "f", "77.0", "t1", c, "Voided", "x"),
        (D1, "f", "77", "t2", c, "Success", " KT-01A "), (D3, "g", None, None, None, "Error", "x"), (D3, "g", None, None, None, "Error", "x"),
        (D3, "g", "99", "t3", c, None, "x")], REPLY)
    return costs.assign_labels_to_orders(replies, spark.createDataFrame([], WATER), lines)


def test_each_label_gets_one_line_of_the_latest_day(spark):
    got = {(r.tracking_number, r.status, r.row_id, r.order_date, r.merchant) for r in assigned(spark).collect()}
    assert got == {("t1", "Voided", 3, D2, "B"), ("t2", "Success", 2, D1, "A"), (None, "Error", None, None, None), ("t3", None, None, None, None)}


def test_refunds_sum_voided_and_failed_labels(spark):
    got = {tuple(r) for r in costs.voided_label_refunds(assigned(spark)).collect()}
    assert got == {(D2, "B", 1, Decimal("5.00"), 0, Decimal("0.00")), (D3, None, 0, Decimal("0.00"), 1, Decimal("0.00"))}


def test_zone_costs_leave_out_voided_and_repeated_rows(spark):
    rows = [("ups", "G", "1", "12345-678", Decimal("4.00"), "Success", 1), ("ups", "G", "1", "12345-678", Decimal("4.00"), "Success", 1),
            ("UPS", "G", "1", "9", Decimal("2.00"), None, 2), ("UPS", "G", "1", "9", Decimal("8.00"), "Voided", 3), (None, None, None, None, Decimal("1.00"), "Error", 4)]
    replies = spark.createDataFrame(rows, "carrier string, service string, zone string, zipcode string, cost decimal(12,2), status string, n int")
    zips = spark.createDataFrame([("12345", "das"), ("12345", "remote")], "zipcode string, list_name string")
    got = {tuple(r) for r in costs.carrier_cost_by_zone(replies, zips).collect()}
    assert got == {("UPS", "G", "1", 2, Decimal("6.00"), 3.0, 1, Decimal("4.00")), (None, None, None, 1, Decimal("1.00"), 1.0, 0, Decimal("0.00"))}


def test_findings_stay_within_one_merchants_day(spark):
    same = ("s", "Ann", "1 Road", "00001")
    rows = [(1, D1, "A", "1", *same), (2, D1, "A", "1", *same), (3, D1, "B", "1", *same), (4, D1, "A", "2", *same), (5, D1, "A", "3", *same), (6, D2, "A", "4", "s", "Bo", "Road", None)]
    lines = spark.createDataFrame(rows, "row_id bigint, batch_date date, merchant string, order_id string, store string, recipient string, address1 string, zip string")
    got = {(r.row_id, r.finding, r.copies) for r in quality.run_findings(lines).collect()}
    assert got == {(1, "duplicate_order_id", 2), (2, "duplicate_order_id", 2), (4, "duplicate_recipient", 2), (5, "duplicate_recipient", 2), (6, "address_no_space", None)}


def test_full_width_space_is_trimmed_and_second_60_is_no_time(spark):
    quantity = spark.createDataFrame([("　2　",), (" 3",), ("one",)], "q string").select(parse_quantity(F.col("q")))
    assert [r[0] for r in quality_rows(quantity)] == [2, 3, None]
    times = spark.createDataFrame([("2026-03-01 08:15:60",), ("2026-03-01 08:15:59　",)], "t string").select(parse_sheet_time(F.col("t")))
    assert [r[0] for r in quality_rows(times)] == [None, dt.datetime(2026, 3, 1, 8, 15, 59)]


def quality_rows(df):
    return df.coalesce(1).collect()


def test_a_null_header_cell_hides_no_missing_column(spark):
    header = [None, *P.REQUIRED_HEADERS[1:]]
    sheet = spark.createDataFrame([(1, D1, "A", "f", header)], "sheet_id bigint, batch_date date, merchant string, file_name string, header array<string>")
    row = validate_sheet_headers(sheet).first()
    assert row.missing == [P.REQUIRED_HEADERS[0]] and not row.ok


def test_water_replies_match_any_merchant_and_labels_their_own(spark):
    lines = spark.createDataFrame([(1, D1, "A", "7", "x", 1), (2, D1, "B", "7", "x", 1), (3, D1, "B", None, "x", 1)], LINE)
    replies = spark.createDataFrame([(D1, None, "7", "w", None), (D1, "A", "7.0", "a", None), (D1, "A", None, "n", None)], "batch_date date, merchant string, order_id string, tracking_number string, cost decimal(12,2)")
    got = sorted((r.row_id, r.tracking_number) for r in join_tracking_of_merchant(lines, replies).where("tracking_number is not null").collect())
    assert got == [(1, "a"), (1, "w"), (2, "w")]
    assert join_tracking_of_merchant(lines, replies).count() == 4


def test_an_invoice_charges_each_usable_label_once_and_one_fee_per_line(spark):
    april = dt.date(2026, 4, 1)
    lines = spark.createDataFrame([(1, D1, "DCZ", "1", "MY-FYY-01", 3), (2, D1, "DCZ", "2", "QYJ", 1), (3, D1, "A", "3", "MY-FYY-01", 2)], LINE)
    c = Decimal("5.00")
    replies = [(april, "g", "1", "t2", c, None, "x"), (D2, "f", "1", "t1", c, "Success", "x"), (D2, "f", "2", "t3", c, "Voided", "x"),
               (D2, "f", "2", None, c, "Success", "x"), (D2, "f", "3", "t4", c, "Success", "x"), (D2, "f", "9", "t5", c, "Success", "x")]
    labels = costs.assign_labels_to_orders(spark.createDataFrame(replies * 2, REPLY), spark.createDataFrame([], WATER), lines)
    got = {tuple(r) for r in costs.merchant_invoice(labels, lines).collect()}
    zero, fee = Decimal("0.00"), Decimal("1.50")
    assert got == {(D1, "DCZ", 1, c, fee, c + fee), (april, "DCZ", 1, c, zero, c), (D1, "A", 1, c, zero, c), (D1, None, 1, c, zero, c)}


def test_the_nearest_day_of_a_key(spark):
    asked = spark.createDataFrame([("k", D2), ("k", D2), ("k", D1), ("n", D2), (None, D1)], "key string, day date")
    events = spark.createDataFrame([("k", D2, 5), ("k", D3, 4), ("k", D3, 9), (None, D1, 1)], "key string, day date, v int")
    assert {tuple(r) for r in nearest_day(asked, events, "v").collect()} == {("k", D2, 5)}
    assert {tuple(r) for r in nearest_day(asked, events, "v", later=True).collect()} == {("k", D2, 4), ("k", D1, 4)}


def test_values_that_held_on_a_day(spark):
    d = [dt.date(2026, 3, i) for i in range(1, 10)]
    periods = spark.createDataFrame([("a", d[0], None, 1), ("a", d[2], d[4], 2), ("a", d[2], d[4], 3), ("a", d[6], d[5], 9), ("b", d[3], d[4], 7)], "key string, valid_from date, valid_to date, v int")
    spans = value_spans(periods, "key", ["v"])
    rows = spark.createDataFrame([(k, day) for k in ("a", "b", None) for day in d], "key string, batch_date date")
    got = {(r.key, r.batch_date.day): r.v for r in with_values_on(rows, spans, "key").collect() if r.held}
    assert got == {**{("a", i): 3 if i in (3, 4) else 1 for i in range(1, 10)}, ("b", 4): 7}
