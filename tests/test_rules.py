"""Hand-built rows for each rule, including odd values; the examples restate
the desk's rules.  All names, addresses and IDs here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shipflow import profiles as P
from shipflow.functions import labels as L
from shipflow.functions import text as X
from shipflow.operators import clean, quality, routing, tracking
from shipflow.operators import sheets as sheet_checks
from shipflow.schemas import ORDER_LINES, SHEET_FILES

HEADER = list(P.REQUIRED_HEADERS)


def lines(spark, rows):
    """order_lines rows from partial dicts; unspecified columns are null."""
    names = [f.name for f in ORDER_LINES.fields]
    full = []
    for i, r in enumerate(rows, start=1):
        base = {"row_id": i, "sheet_id": 1, "line_no": i, "batch_date": dt.date(2026, 3, 2),
                "merchant": "DCZ", "quantity": "1", "sku": "YS-10", "order_id": f"T-{i}"}
        base.update(r)
        full.append(tuple(base.get(n) for n in names))
    return spark.createDataFrame(full, ORDER_LINES)


def sheets(spark, rows=None):
    rows = rows or [{}]
    out = []
    for i, r in enumerate(rows, start=1):
        base = {"sheet_id": i, "batch_date": dt.date(2026, 3, 2), "merchant": "DCZ",
                "file_name": f"2026_03_02_DCZ_{i}.xlsx", "header": HEADER,
                "received_at": dt.datetime(2026, 3, 2, 8, 0)}
        base.update(r)
        out.append(tuple(base[f.name] for f in SHEET_FILES.fields))
    return spark.createDataFrame(out, SHEET_FILES)


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_quantity_parsing(spark):
    got = one_col(spark, ["2.0", "2.9", " 1", "-1", "0", "", "one", "１２", None, "3 "],
                  X.parse_quantity)
    assert got == [2, 2, 1, -1, 0, None, None, None, None, 3]


def test_time_layouts(spark):
    got = one_col(spark, ["2026-03-02 08:15:00", "2026/3/2 8:05", "03/02/2026 08:05",
                          "n/a", "", None, "2026-02-30 10:00:00", "2026-3-2 08:15:00"],
                  X.parse_sheet_time)
    assert got[:3] == [dt.datetime(2026, 3, 2, 8, 15), dt.datetime(2026, 3, 2, 8, 5),
                       dt.datetime(2026, 3, 2, 8, 5)]
    assert got[3:] == [None] * 5


def test_long_digit_runs_are_no_times(spark):
    got = one_col(spark, ["99999999999", "2026/3/2 8:05 99999999999", " 2026/3/2 8:05 "],
                  lambda c: X.parse_sheet_times((c, c))[1])
    assert got == [None, None, dt.datetime(2026, 3, 2, 8, 5)]


def test_order_key(spark):
    got = one_col(spark, ["7000123456.0", " 7000123456 ", "CR-000012.0", None, "12.00"],
                  X.order_key)
    assert got == ["7000123456", "7000123456", "CR-000012.0", None, "12.00"]


def test_zip5_keeps_text(spark):
    assert one_col(spark, ["01026-1234", " 0102", "1026", None], X.zip5) == [
        "01026", " 0102", "1026", None]


def test_address_cascade_examples(spark):
    df = lines(spark, [
        {"address1": "POBOX12"}, {"address1": "12A 城市 Rd"}, {"address1": "城市 Rd 12"},
        {"address1": "P.O. Box 12"}, {"address1": "12 Tempo Box Rd"}, {"address1": "12 Main St"},
        {"address1": "１２ Main St"}, {"address1": "一 Main St"}, {"address1": None},
        {"address1": ""}, {"address1": "12-14 Main St"}, {"address1": "Main　St"},
    ])
    got = {}
    for r in quality.audit_addresses(df).collect():
        got.setdefault(r.row_id, set()).add(r.finding)
    assert got == {
        1: {"no_space"},
        2: {"no_space_after_number", "city_token"},
        3: {"no_leading_number"},
        8: {"no_space_after_number"},
        10: {"no_space"},
        12: {"no_space"},
    }


def test_no_leading_number_standalone(spark):
    df = lines(spark, [{"address1": "Main St 12"}, {"address1": "１２ Main St"},
                       {"address1": "一 Main St"}, {"address1": ".-"}])
    assert sorted(r.row_id for r in quality.address_no_leading_number(df).collect()) == [1]


def test_duplicates_follow_the_two_step_rule(spark):
    df = lines(spark, [
        # A, A, B at one address: A is a repeated ID; B alone is no repeat
        {"order_id": "A", "store": "S", "recipient": "R", "address1": "1 X St", "zip": "01026"},
        {"order_id": "A", "store": "S", "recipient": "R", "address1": "1 X St", "zip": "01026"},
        {"order_id": "B", "store": "S", "recipient": "R", "address1": "1 X St", "zip": "01026"},
        # C and D at one address: both reported
        {"order_id": "C", "store": "S", "recipient": "Q", "address1": "2 X St", "zip": "01026"},
        {"order_id": "D", "store": "S", "recipient": "Q", "address1": "2 X St", "zip": "01026"},
        # E and F differ by ZIP+4: neither
        {"order_id": "E", "store": "S", "recipient": "P", "address1": "3 X St", "zip": "01026"},
        {"order_id": "F", "store": "S", "recipient": "P", "address1": "3 X St", "zip": "01026-1"},
        # two null IDs on one date repeat each other; the same ID on another date does not
        {"order_id": None}, {"order_id": None},
        {"order_id": "G", "batch_date": dt.date(2026, 3, 3)}, {"order_id": "G"},
    ])
    dup = {r.row_id: r.copies for r in quality.duplicate_order_ids(df).collect()}
    assert dup == {1: 2, 2: 2, 8: 2, 9: 2}
    rcpt = {r.row_id: r.copies for r in quality.duplicate_recipients(df).collect()}
    assert rcpt == {4: 2, 5: 2}
    kept = {r.row_id for r in quality.drop_repeated_order_ids(df).collect()}
    assert kept == set(range(1, 12)) - set(dup)


def test_multi_routing_lanes(spark):
    zips = spark.createDataFrame([("01026", "remote"), ("01026", "das"), ("99501", "das")],
                                 "zipcode string, list_name string")
    rows = [
        {"merchant": "Crafty", "state": "FL", "sku": "YS-10"},            # water by rule
        {"merchant": "Crafty", "state": "fl", "sku": "YS-10"},            # lower-case state
        {"merchant": "DCZ", "state": "FL", "sku": "YS-10"},               # not the water merchant
        {"merchant": "DCZ", "state": "HI", "sku": "MY-FYY-03"},           # priority
        {"merchant": "DCZ", "state": "TX", "sku": "MY-FYY-03"},           # postal by model
        {"merchant": "DCZ", "state": "TX", "sku": "KT-01A", "zip": "01026-9999"},  # postal by ZIP
        {"merchant": "DCZ", "state": "TX", "sku": "KT-01A", "zip": " 01026"},      # not a match
        {"merchant": "Crafty", "state": "TX", "sku": None},               # null SKU still routes
    ]
    acc = clean.accepted_lines(lines(spark, rows), sheets(spark))
    got = {r.row_id: (r.lane, r.broker, r.carrier)
           for r in routing.route(acc, zips, P.MULTI).collect()}
    assert got == {
        1: ("water", "水", "USPS"), 2: ("default", "pirateship", "USPS"),
        3: ("default", "pirateship", "USPS"), 4: ("priority", "pirateship", "USPS"),
        5: ("postal", "pirateship", "USPS"), 6: ("postal", "pirateship", "USPS"),
        7: ("default", "pirateship", "USPS"), 8: ("default", "pirateship", "USPS"),
    }


def test_broker_column_replaces_rule_for_the_whole_date(spark):
    zips = spark.createDataFrame([], "zipcode string, list_name string")
    rows = [
        {"merchant": "Crafty", "state": "FL", "sku": "YS-10", "sheet_id": 1},
        {"merchant": "Crafty", "state": "TX", "sku": "KT-01A", "broker_hint": "水", "sheet_id": 2},
        {"merchant": "Crafty", "state": "TX", "sku": "KT-01A", "broker_hint": " 水", "sheet_id": 2},
    ]
    sh = sheets(spark, [{"merchant": "Crafty"},
                        {"merchant": "DCZ", "header": HEADER + [P.BROKER_HEADER]}])
    acc = clean.accepted_lines(lines(spark, rows), sh)
    multi = {r.row_id: r.lane for r in routing.route(acc, zips, P.MULTI).collect()}
    assert multi == {1: "default", 2: "water", 3: "default"}
    # single profile: the rule still applies, and only Crafty's own sheets count for the hint
    single = {r.row_id: r.lane for r in routing.route(acc, zips, P.SINGLE, sh).collect()}
    assert single == {1: "water", 2: "default", 3: "default"}


def test_labels_and_stamps(spark):
    df = spark.createDataFrame(
        [("YS-06", 6, "Da Cheng Zi"), ("HE-M001", 1, " da cheng zi"), (None, 2, "MTEHFYAF"),
         ("QSB-01", 1, None)],
        "sku string, quantity int, store string",
    )
    out = df.select(
        L.item_label(F.col("sku"), F.col("quantity")).alias("label"),
        L.store_code(F.col("store")).alias("code"),
    ).withColumn("stamp", L.rubber_stamp(F.col("code"), F.col("label"))).collect()
    assert [tuple(r) for r in out] == [
        ("YS-06 x6", "DCZ", "DCZ YS-06 x6"),
        ("HE-M001", " da cheng zi", " DA CHENG ZI HE-M001"),
        (None, "MTEH", None),
        ("QSB-01", None, None),
    ]


def test_water_rate_card(spark):
    got = one_col(spark, ["HE-M001", "HE-M001 x2", "HL-01-TEAL x2", "YX2425", "YS-06 x6",
                          "YS-06 x6 ", None, "KT-01A"], L.water_rate)
    assert got == [Decimal(x) for x in
                   ("1.50", "3.00", "1.50", "4.80", "4.80", "3.00", "3.00", "3.00")]


def test_handling_fees(spark):
    df = spark.createDataFrame(
        [("DCZ", "MY-FYY-01", 3, Decimal("10.00")), ("DCZ", "MY-FYY-QYJ", 2, Decimal("10.00")),
         ("Crafty", "MY-FYY-01", 3, Decimal("10.00")), ("DCZ", None, 1, Decimal("10.00")),
         ("DCZ", "MY-FYY-01", 1, None)],
        "merchant string, sku string, quantity int, cost decimal(12,2)",
    )
    unit = [r.cost for r in tracking.unit_handling_fee(df).collect()]
    assert unit == [Decimal("11.50"), Decimal("12.00"), Decimal("10.00"), Decimal("10.00"), None]
    flat = [r.cost for r in tracking.flat_handling_fee(df).collect()]
    assert flat == [Decimal("10.50"), Decimal("10.00"), Decimal("10.00"), Decimal("10.00"), None]


def test_join_tracking_fans_out_and_keeps_unmatched(spark):
    acc = spark.createDataFrame(
        [(1, dt.date(2026, 3, 2), "DCZ", "7000123456", "YS-10", 1),
         (2, dt.date(2026, 3, 2), "DCZ", None, "YS-10", 1),
         (3, dt.date(2026, 3, 2), "DCZ", "X-9", "YS-10", 1)],
        "row_id long, batch_date date, merchant string, order_id string, sku string, quantity int",
    )
    rep = spark.createDataFrame(
        [(dt.date(2026, 3, 2), "f.xlsx", "7000123456.0", "T1", Decimal("4.00"), "s", "pirateship"),
         (dt.date(2026, 3, 2), "f.xlsx", "7000123456.0", "T1", Decimal("4.00"), "s", "pirateship"),
         (dt.date(2026, 3, 2), "f.xlsx", None, "T2", Decimal("4.00"), "s", "pirateship"),
         (dt.date(2026, 3, 3), "f.xlsx", "X-9", "T3", Decimal("4.00"), "s", "pirateship")],
        "batch_date date, file_name string, order_id string, tracking_number string, "
        "cost decimal(12,2), rubber_stamp_1 string, broker string",
    )
    got = sorted((r.row_id, r.tracking_number) for r in tracking.join_tracking(acc, rep).collect())
    assert got == [(1, "T1"), (1, "T1"), (2, None), (3, None)]
    orphans = sorted(r.tracking_number for r in tracking.orphan_tracking_rows(rep, acc).collect())
    assert orphans == ["T2", "T3"]


def test_rows_of_sheets_missing_required_headers_are_held_back(spark):
    sh = sheets(spark, [{}, {"header": [h for h in HEADER if h != "数量"] + ["备注"]}])
    df = lines(spark, [{"sheet_id": 1}, {"sheet_id": 2}, {"sheet_id": 2}])
    checked = {r.sheet_id: (r.ok, r.missing, r.extra)
               for r in sheet_checks.validate_sheet_headers(sh).collect()}
    assert checked == {1: (True, [], []), 2: (False, ["数量"], ["备注"])}
    assert [r.row_id for r in clean.accepted_lines(df, sh).collect()] == [1]


def test_hot_keys_are_salted_without_changing_results(spark, monkeypatch):
    df = lines(spark, [{"order_id": None}] * 30 + [{"order_id": "A"}] * 3 + [{"order_id": "B"}]
               + [{"order_id": f"U{i}"} for i in range(5)])
    plain = {r.row_id: r.copies for r in quality.duplicate_order_ids(df).collect()}
    kept = {r.row_id for r in quality.drop_repeated_order_ids(df).collect()}
    monkeypatch.setattr(quality, "HOT_KEY_ROWS", 3)
    salted = {r.row_id: r.copies for r in quality.duplicate_order_ids(df).collect()}
    assert salted == plain and len(plain) == 33 and set(plain.values()) == {30, 3}
    assert {r.row_id for r in quality.drop_repeated_order_ids(df).collect()} == kept
    assert len(kept) == 6


def test_late_sheets_and_the_first_broker_column(spark):
    midnight = dt.datetime(2026, 3, 3, 0, 0)
    sh = sheets(spark, [
        {"received_at": dt.datetime(2026, 3, 2, 23, 59)},                       # on time
        {"received_at": midnight},                                               # late, 0 h
        {"received_at": dt.datetime(2026, 3, 4, 6, 0), "header": HEADER + [P.BROKER_HEADER]},
        {"received_at": dt.datetime(2026, 3, 5, 0, 0), "header": HEADER + [P.BROKER_HEADER]},
    ])
    # sheet 2's second row has every sheet cell empty: a blank row, not counted
    df = lines(spark, [{"sheet_id": 2}, {"sheet_id": 2, **{c: None for c in (
        "order_id", "sku", "quantity")}}, {"sheet_id": 3}])
    got = {r.sheet_id: (r.hours_late, r.lines, r.adds_broker_column)
           for r in sheet_checks.late_order_sheets(sh, df).collect()}
    assert got == {2: (0.0, 1, False), 3: (30.0, 1, True), 4: (48.0, 0, False)}


def test_repeats_in_kept_lines_are_those_of_the_duplicate_checks(spark):
    """Row IDs come twice, and the lines fill many bitmaps; the whole lines are not shuffled to find their repeats."""
    rows = [{"order_id": f"U{i}", "recipient": f"R{i}", "merchant": "A"} for i in range(40)]
    rows += [{"order_id": o, "merchant": m} for o in (None, "A", "B") for m in ("A", "C", None)]
    df = lines(spark, rows)
    df = df.unionByName(df.where("order_id = 'U3'"))
    kept = df.withColumn("_line", F.monotonically_increasing_id() * 9000)
    for per_merchant in (False, True):
        found = quality.repeats_in_kept(kept, per_merchant)
        for name, want in {"duplicate_order_ids": quality.duplicate_order_ids(df, per_merchant), "duplicate_recipients": quality.duplicate_recipients(df, per_merchant)}.items():
            assert found[name].columns == want.columns
            assert sorted(map(str, found[name].collect())) == sorted(map(str, want.collect()))
        assert len(quality.duplicate_order_ids(df, per_merchant).collect()) == (2 if per_merchant else 11)
