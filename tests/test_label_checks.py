"""Label checks against plain loops over the same tables, from the labels' assignment to order lines on."""

from __future__ import annotations

import collections
import datetime as dt
import os

import pytest

from shipflow.functions.text import order_key
from shipflow.operators import clean
from shipflow.operators.enrich import with_item_label
from shipflow.plans import feed, queries as Q
from shipflow.sources.tables import Tables


def bare(text) -> str:
    return "".join(c for c in (text or "").upper() if c.isalpha() or c.isnumeric())


def triple(recipient, address, zip_code):
    return bare(recipient), bare(address), bare(zip_code)[:5]


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def desk(spark, root):
    t = Tables(spark, root)
    accepted = with_item_label(clean.accepted_lines(t.order_lines, t.sheet_files)).withColumn("key", order_key("order_id"))
    shown = collections.defaultdict(list)
    for r in t.label_tracking.collect():
        if r.tracking_number is not None:
            shown[r.tracking_number].append(r)
    return {
        "t": t, "labels": Q.assign_labels_to_orders(spark, root).collect(), "shown": shown,
        "lines": {r.row_id: r for r in accepted.collect()},
    }


def usable(label) -> bool:
    return label.tracking_number is not None and label.status not in ("Voided", "Error")


def test_misaddressed_labels(spark, root, desk):
    orders = collections.defaultdict(set)
    for r in desk["lines"].values():
        orders[r.key, r.batch_date].add(triple(r.recipient, r.address1, r.zip))
    want = set()
    for label in desk["labels"]:
        if label.broker == "pirateship" and usable(label) and label.row_id is not None:
            line = desk["lines"][label.row_id]
            rows = {triple(r.recipient, r.address_line_1, r.zipcode) for r in desk["shown"][label.tracking_number]}
            if not rows & orders[line.key, line.batch_date]:
                own = triple(line.recipient, line.address1, line.zip)
                differs = [name for i, name in enumerate(("recipient", "address", "zip")) if all(r[i] != own[i] for r in rows)]
                want.add((label.tracking_number, label.batch_date, label.row_id, label.merchant, str(differs)))
    got = [(r.tracking_number, r.batch_date, r.row_id, r.merchant, str(r.differs)) for r in Q.misaddressed_labels(spark, root).collect()]
    assert want and set(got) == want and len(got) == len(want)


def test_unknown_labels_are_traced_by_address(spark, root, desk):
    by_address = collections.defaultdict(list)
    for r in desk["lines"].values():
        if all(triple(r.recipient, r.address1, r.zip)):
            by_address[triple(r.recipient, r.address1, r.zip)].append(r)
    want = set()
    for label in desk["labels"]:
        if label.broker == "pirateship" and usable(label) and label.cost is not None and label.merchant is None:
            found = []
            for row in desk["shown"][label.tracking_number]:
                for r in by_address.get(triple(row.recipient, row.address_line_1, row.zipcode), ()):
                    if r.batch_date <= label.batch_date:
                        same = r.item_label is not None and row.rubber_stamp_1 is not None and r.item_label.strip() == row.rubber_stamp_1.strip()
                        found.append((r.batch_date, same, -r.row_id, r.merchant, str(r.order_id)))
            day, _, row_id, merchant, order = max(found, default=(None, None, None, None, "None"))
            want.add((label.tracking_number, label.batch_date, label.order_id, label.cost, None if row_id is None else -row_id, day, merchant, order))
    got = [tuple(r)[:-1] + (str(r.sheet_order_id),) for r in Q.trace_unknown_labels(spark, root).collect()]
    assert want and set(got) == want and len(got) == len(want)
    assert any(r[4] for r in got)


def test_status_of_every_sheet_row(spark, root, desk):
    t = desk["t"]
    blank = {r.row_id for r in t.order_lines.select("row_id").collect()} - {r.row_id for r in clean.drop_blank_rows(t.order_lines).select("row_id").collect()}
    labels = collections.defaultdict(list)
    for label in desk["labels"]:
        labels[label.row_id].append(label)
    want = {}
    for r in t.order_lines.collect():
        numbers = sorted({label.tracking_number for label in labels[r.row_id] if usable(label)}) if r.row_id is not None else []
        seen = {row.tracking_status for n in numbers for row in desk["shown"][n]}
        if r.row_id in blank:
            stage = "blank"
        elif r.row_id not in desk["lines"]:
            stage = "rejected"
        elif numbers:
            stage = "delivered" if "Delivered" in seen else "in_transit" if "In Transit" in seen else "labelled"
        else:
            stage = "waiting" if not labels[r.row_id] else "voided" if any(x.status == "Voided" for x in labels[r.row_id]) else "failed"
        want[r.row_id] = (stage, numbers)
    got = {r.row_id: (r.stage, r.tracking_numbers) for r in Q.order_line_status(spark, root).collect()}
    assert got == want and len({stage for stage, _ in got.values()}) >= 6


def test_merchants_are_told_once(spark, root, desk, scratch):
    t = desk["t"]
    received = {r.sheet_id: r.received_at for r in t.sheet_files.collect()}
    water = collections.defaultdict(list)
    for r in t.water_tracking.collect():
        water[r.tracking_number].append(dt.datetime.combine(r.batch_date, dt.time()))
    want = set()
    for label in desk["labels"]:
        if label.row_id is None or label.tracking_number is None:
            continue
        line = desk["lines"][label.row_id]
        rows = desk["shown"][label.tracking_number] if label.broker == "pirateship" else []
        good = [r.arrived_at for r in rows if r.status not in ("Voided", "Error")] if rows else water[label.tracking_number]
        voided = min((r.arrived_at.date() for r in rows if r.status == "Voided"), default=None)
        if good:
            day = max(min(good), received[line.sheet_id]).date()
            if voided is None or voided > day:
                news = (str(line.merchant), str(line.store), str(line.order_id), label.broker, label.tracking_number)
                want.add((day, "announce", *news))
                want |= {(voided, "recall", *news)} if voided else set()
    told = Q.send_tracking_numbers(spark, root)
    got = [(r.sent_on, r.action, str(r.merchant), str(r.store), str(r.order_id), r.broker, r.tracking_number) for r in told.collect()]
    assert want and set(got) == want and len(got) == len(want)

    few = told.limit(5)
    assert feed.send_feed(few, scratch).count() == feed.send_feed(few, scratch).count() == few.count()
