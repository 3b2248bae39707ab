"""Named queries of the shipping desk, each a function of (spark, root).

``root`` is a folder holding the desk's tables as ``{name}.parquet``.  Each
function reads the whole tables it needs and returns a DataFrame with a fixed
column list.  The jobs, exports and pick lists write when they are called; the
other queries are lazy.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipflow import profiles as P
from shipflow.functions.labels import destination_country
from shipflow.operators import clean, costs, enrich, label_checks, ordering, parcels, quality, reports, routing, sheets, tracking
from shipflow.plans import exports, feed, prepare, reconcile, replay
from shipflow.plans.ingest import ingest
from shipflow.plans.rerun import rerun_prepare
from shipflow.runs import in_parallel, kept, run_folder
from shipflow.sinks.files import read_present, read_sorted_orders
from shipflow.sources.tables import Tables


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def _accepted(t: Tables, profile: P.Profile = P.MULTI) -> DataFrame:
    return clean.accepted_lines(t.order_lines, t.sheet_files, profile)


def _clean(t: Tables) -> DataFrame:
    return clean.drop_blank_rows(t.order_lines)


# ---- cleaning and ingest -------------------------------------------------

def drop_blank_rows(spark, root):
    """Order sheet rows with at least one sheet cell filled."""
    return _clean(_t(spark, root))


def cast_quantity(spark, root):
    """Typed quantity of each clean line as an integer (null when not a number)."""
    return clean.cast_quantity(_clean(_t(spark, root))).select("row_id", "quantity_text", "quantity")


def order_rejects(spark, root):
    """Clean lines that cannot ship as typed, one row per reason."""
    return clean.order_rejects(_clean(_t(spark, root)))


def parse_order_times(spark, root):
    """Order and ship-by times of each clean line as naive timestamps."""
    return clean.parse_order_times(_clean(_t(spark, root))).select(
        "row_id", "order_time", "ship_by_time"
    )


def normalize_sku(spark, root):
    """Raw and normalized SKU of each clean line."""
    c = _clean(_t(spark, root)).withColumn("raw_sku", F.col("sku"))
    return clean.normalize_sku(c).select("row_id", "raw_sku", "sku")


def broker_hint_presence(spark, root):
    """Per batch date: whether any sheet carries the broker column."""
    return clean.broker_hint_presence(_t(spark, root).sheet_files).select(
        "batch_date", "has_broker_hint", "sheets", "sheets_with_hint"
    )


def read_merchant_batches(spark, root, merchants=("DCZ", "Crafty"), dates=None):
    """Rows of the chosen merchants' sheets, tagged with merchant, date and file name."""
    t = _t(spark, root)
    out = clean.read_merchant_batches(t.sheet_files, t.order_lines, merchants, dates)
    return out.select("row_id", "sheet_id", "batch_date", "merchant", "file_name",
                      "order_id", "sku", "quantity")


def read_sku_catalog(spark, root):
    """The SKU catalog with keys exactly as written."""
    return _t(spark, root).sku_catalog.select("sku", "weight", "length", "width", "height")


def distinct_surcharge_zips(spark, root):
    """Distinct five-character ZIP prefixes of both surcharge lists, with list flags."""
    return routing.distinct_surcharge_zips(_t(spark, root).surcharge_zips)


def ingest_order_sheets(spark, root):
    """Accepted lines: clean, numeric quantity, normalized SKU, parsed times.

    The lines and the rejects are written to a new run folder; the lines are read back.
    """
    t, out = _t(spark, root), run_folder(spark, "ingest")
    accepted = ingest(t.sheet_files, t.order_lines, out)
    return read_present(spark, f"{out}/orders", like=accepted)


def validate_sheet_headers(spark, root):
    """Each sheet's missing and extra headers against the order layout."""
    return sheets.validate_sheet_headers(_t(spark, root).sheet_files)


def late_order_sheets(spark, root):
    """Sheets received after their batch date ended, and whether they add the broker column."""
    t = _t(spark, root)
    return sheets.late_order_sheets(t.sheet_files, t.order_lines)


# ---- quality -------------------------------------------------------------

def duplicate_order_ids(spark, root):
    """Every accepted line whose order ID repeats on its batch date."""
    return quality.duplicate_order_ids(_accepted(_t(spark, root))).select(
        "row_id", "batch_date", "merchant", "order_id", "store", "sku", "recipient", "copies"
    )


def drop_repeated_order_ids(spark, root):
    """Accepted lines whose order ID occurs once on its batch date."""
    return quality.drop_repeated_order_ids(_accepted(_t(spark, root))).select(
        "row_id", "batch_date", "merchant", "order_id"
    )


def duplicate_recipients(spark, root):
    """Distinct orders of one store to the same recipient and address on one day."""
    return quality.duplicate_recipients(_accepted(_t(spark, root))).select(
        "row_id", "batch_date", "store", "recipient", "address1", "zip", "order_id", "copies"
    )


def validation_summary(spark, root):
    """Per batch date: line count and the clerk's flags."""
    t = _t(spark, root)
    return quality.validation_summary(t.sheet_files, _accepted(t))


def address_no_space(spark, root):
    """Accepted lines whose first address line holds no ASCII space."""
    return quality.address_no_space(_accepted(_t(spark, root))).select(
        "row_id", "batch_date", "product_name", "sku", "store", "order_id", "recipient",
        "address1", "zip",
    )


_ADDR = ("row_id", "batch_date", "address1", "clean_address")


def po_box_exempt(spark, root):
    """Lines whose clean address names a post-office box."""
    return quality.po_box_exempt(_accepted(_t(spark, root))).select(*_ADDR)


def address_no_leading_number(spark, root):
    """Lines whose clean address does not start with a numeric character."""
    return quality.address_no_leading_number(_accepted(_t(spark, root))).select(*_ADDR)


def address_no_space_after_number(spark, root):
    """Lines whose clean address does not begin with a house number and a space."""
    return quality.address_no_space_after_number(_accepted(_t(spark, root))).select(*_ADDR)


def address_city_token(spark, root):
    """Lines whose clean address contains the placeholder word for city."""
    return quality.address_city_token(_accepted(_t(spark, root))).select(*_ADDR)


def audit_addresses(spark, root):
    """Address findings of the cascade, one row per (line, finding)."""
    return quality.audit_addresses(_accepted(_t(spark, root))).select(
        "row_id", "batch_date", "finding", *quality.AUDIT_COLUMNS
    )


def address_findings_by_code(spark, root):
    """Address finding counts per batch date, merchant and code."""
    return reports.address_findings_by_code(quality.audit_addresses(_accepted(_t(spark, root))))


def duplicate_rate_by_merchant(spark, root):
    """Share of each merchant's daily lines flagged as repeated IDs or recipients."""
    acc = _accepted(_t(spark, root))
    return reports.duplicate_rate_by_merchant(
        acc, quality.duplicate_order_ids(acc), quality.duplicate_recipients(acc)
    )


# ---- routing -------------------------------------------------------------

def water_by_rule(spark, root):
    """Lines the water rule takes, regardless of the broker column."""
    return routing.water_by_rule(_accepted(_t(spark, root))).select(
        "row_id", "batch_date", "sku", "state"
    )


def water_by_hint(spark, root):
    """Lines the sheet's broker column sends to water."""
    return routing.water_by_hint(_accepted(_t(spark, root))).select(
        "row_id", "batch_date", "broker_hint"
    )


def signature_lane(spark, root):
    """Clean lines whose raw SKU needs a signature label."""
    return routing.signature_lane(_clean(_t(spark, root))).select(
        "row_id", "batch_date", "merchant", "sku"
    )


def priority_lane(spark, root):
    """Signature models bound for Alaska, Puerto Rico or Hawaii."""
    return routing.priority_lane(_accepted(_t(spark, root))).select(
        "row_id", "batch_date", "sku", "state"
    )


def match_surcharge_zips(spark, root):
    """Lines whose ZIP prefix is on a surcharge list."""
    t = _t(spark, root)
    return routing.match_surcharge_zips(_accepted(t), t.surcharge_zips).select(
        "row_id", "batch_date", "zip", "zip5"
    )


def postal_lane(spark, root):
    """Lines that must ship by postal service, with the surcharge flag."""
    t = _t(spark, root)
    return routing.postal_lane(_accepted(t), t.surcharge_zips).select(
        "row_id", "batch_date", "sku", "surcharge"
    )


def route_orders_multi(spark, root):
    """Lane, broker and carrier of every accepted line, multi profile."""
    t = _t(spark, root)
    return prepare.route_multi(_accepted(t), t.surcharge_zips).select(
        "row_id", "batch_date", "merchant", "lane", "broker", "carrier", "tracking_number"
    )


def route_orders_single(spark, root):
    """Lane, broker and carrier of every accepted line, single profile."""
    t = _t(spark, root)
    acc = _accepted(t, P.SINGLE)
    return prepare.route_single(acc, t.surcharge_zips, t.sheet_files).select(
        "row_id", "batch_date", "merchant", "lane", "broker", "carrier"
    )


def route_orders_signature(spark, root):
    """Lane and carrier of every clean line, signature profile."""
    t = _t(spark, root)
    return prepare.route_signature(t.order_lines, t.surcharge_zips).select(
        "row_id", "batch_date", "merchant", "lane", "broker", "carrier"
    )


def surcharge_exposure(spark, root):
    """Lines per merchant and day bound for surcharge ZIPs, by list."""
    t = _t(spark, root)
    return reports.surcharge_exposure(routing.with_surcharge(_accepted(t), t.surcharge_zips))


# ---- ordering ------------------------------------------------------------

def _routed_multi(t: Tables) -> DataFrame:
    return prepare.route_multi(_accepted(t), t.surcharge_zips)


def _to_number(t: Tables) -> DataFrame:
    """Routed lines with only the columns of a pick list."""
    return _routed_multi(t).select("batch_date", "merchant", "lane", "broker", "carrier", *ordering.PICKING_KEYS)


def sort_for_picking(spark, root):
    """Rank of each line inside its merchant's day and lane."""
    r = ordering.sort_for_picking(_to_number(_t(spark, root)))
    return r.select("row_id", "batch_date", "merchant", "lane", "lane_rank")


def pick_sequence(spark, root):
    """Pick-list position of each line inside its merchant's day, lane by lane."""
    r = ordering.pick_sequence(_to_number(_t(spark, root)), P.MULTI)
    return r.select("row_id", "batch_date", "merchant", "pick_seq", "lane", "broker", "carrier")


def preview_orders(spark, root):
    """First five accepted lines of each merchant's day."""
    p = ordering.preview(_accepted(_t(spark, root)), 5)
    return p.select("batch_date", "merchant", F.col("position").cast("int").alias("position"),
                    "row_id", "order_id", "sku", "quantity", "recipient")


# ---- enrichment and manifests -------------------------------------------

def _weighed_multi(t: Tables) -> DataFrame:
    return enrich.join_sku_catalog(_routed_multi(t), t.sku_catalog)


def join_sku_catalog(spark, root):
    """Catalog weight and dimensions of each accepted line."""
    t = _t(spark, root)
    return enrich.join_sku_catalog(_accepted(t), t.sku_catalog).select(
        "row_id", "sku", "quantity", "weight", "length", "width", "height", "shipment_weight"
    )


def water_manifest(spark, root):
    """Water broker upload rows."""
    return enrich.water_manifest(_weighed_multi(_t(spark, root)))


def rubber_stamps(spark, root):
    """Store code and rubber-stamp text of each regular line."""
    return enrich.rubber_stamps(_routed_multi(_t(spark, root))).select(
        "row_id", "store", "store_code", "item_label", "rubber_stamp"
    )


def label_manifest_multi(spark, root):
    """Label service upload rows, multi profile."""
    return enrich.label_manifest(_weighed_multi(_t(spark, root)), P.MULTI)


def label_manifest_single(spark, root):
    """Label service upload rows, single profile."""
    t = _t(spark, root)
    routed = prepare.route_single(_accepted(t, P.SINGLE), t.surcharge_zips, t.sheet_files)
    return enrich.label_manifest(enrich.join_sku_catalog(routed, t.sku_catalog), P.SINGLE)


def manifest_file_index(spark, root):
    """Upload groups of each day with their upload and expected reply names."""
    t = _t(spark, root)
    return enrich.manifest_file_index(enrich.label_manifest(_weighed_multi(t), P.MULTI))


def catalog_gaps(spark, root):
    """Ordered SKUs missing from the catalog, with their volume."""
    t = _t(spark, root)
    return enrich.catalog_gaps(_accepted(t), t.sku_catalog)


# ---- totals --------------------------------------------------------------

def units_by_sku(spark, root):
    """Units of each SKU per batch date."""
    return reports.units_by_sku(_accepted(_t(spark, root)))


def units_by_merchant_sku(spark, root):
    """Units of each SKU per merchant and batch date."""
    return reports.units_by_merchant_sku(_accepted(_t(spark, root)))


def labels_by_sku_quantity(spark, root):
    """Lines per batch date, SKU and quantity."""
    return reports.labels_by_sku_quantity(_accepted(_t(spark, root)))


def total_units(spark, root):
    """Units per batch date of the sheets, 0 when none."""
    t = _t(spark, root)
    return reports.total_units(t.sheet_files, _accepted(t))


def usps_units_by_broker(spark, root):
    """Postal units per batch date and broker."""
    return reports.usps_units_by_broker(_routed_multi(_t(spark, root)))


def _weighed_with_country(t: Tables) -> DataFrame:
    return _weighed_multi(t).withColumn("country", destination_country(F.col("state")))


def lane_carrier_country_totals(spark, root):
    """Labels, units and pounds per lane, carrier and destination country."""
    return reports.lane_carrier_country_totals(_weighed_with_country(_t(spark, root)))


def daily_lane_load(spark, root):
    """Lines, units and pounds per batch date, merchant and lane."""
    return reports.daily_lane_load(_weighed_multi(_t(spark, root)))


# ---- jobs ----------------------------------------------------------------

def _prepared(spark, job: prepare.PrepareResult) -> DataFrame:
    """Write all outputs of a prepare job to a new run folder; the sorted orders, read back."""
    out = run_folder(spark, "prepare")
    prepare.write_prepare(job, out)
    return read_present(spark, f"{out}/sorted_orders", like=job.sorted_orders)


def prepare_shipments_multi(spark, root):
    """Run the multi-profile prepare job; its sorted orders."""
    t = _t(spark, root)
    return _prepared(spark, prepare.prepare_multi(t.sheet_files, t.order_lines, t.sku_catalog, t.surcharge_zips))


def prepare_shipments_single(spark, root):
    """Run the single-profile prepare job; its sorted orders."""
    t = _t(spark, root)
    return _prepared(spark, prepare.prepare_single(t.sheet_files, t.order_lines, t.sku_catalog, t.surcharge_zips))


def prepare_signature_orders(spark, root):
    """Run the signature-profile job; its sorted sheet."""
    t = _t(spark, root)
    return _prepared(spark, prepare.prepare_signature(t.sheet_files, t.order_lines, t.surcharge_zips))


def _reconcile_inputs(t: Tables):
    return (t.sheet_files, t.order_lines, t.sku_catalog, t.surcharge_zips, t.label_tracking,
            t.water_tracking)


def _reconciled(spark, t: Tables, tracked: DataFrame) -> DataFrame:
    """Write tracked orders to a new run folder and read them back."""
    out = run_folder(spark, "reconcile")
    reconcile.write_reconciled(tracked, t.sheet_files, out)
    return read_present(spark, f"{out}/tracked_orders", like=tracked)


def reconcile_tracking_multi(spark, root):
    """Run the multi-profile reconcile job against the stored file index; its tracked orders."""
    t, out = _t(spark, root), run_folder(spark, "index")
    reconcile.store_index(_index(t), t.sheet_files, out)
    index = reconcile.stored_index(spark, out)
    return _reconciled(spark, t, reconcile.reconcile_multi(*_reconcile_inputs(t), index))


def reconcile_stored_index(spark, root):
    """Reconcile all sheets against the index stored when labels were bought, before late sheets arrived.

    The tracked orders go to one workbook per date and merchant, with every order column.
    """
    t, out = _t(spark, root), run_folder(spark, "reconcile-stored")
    bought = reconcile.index_when_bought(t.sheet_files, t.order_lines, t.sku_catalog, t.surcharge_zips)
    reconcile.store_index(bought, t.sheet_files, out)
    tracked = kept(reconcile.tracked_lines_multi(*_reconcile_inputs(t), reconcile.stored_index(spark, out)), "tracked")
    exports.publish_tracked_orders(tracked, t.sheet_files, f"{out}/tracked_workbooks")
    return tracked.select(
        "row_id", "batch_date", "merchant", *[c for c, _ in exports.ORDER_HEADERS],
        "tracking_number", "cost", "trk_broker", "trk_rubber_stamp_1", "trk_file_name",
    )


def reconcile_tracking_single(spark, root):
    """Run the single-profile reconcile job; its tracked orders."""
    t = _t(spark, root)
    return _reconciled(spark, t, reconcile.reconcile_single(*_reconcile_inputs(t)))


# ---- tracking ------------------------------------------------------------

def _index(t: Tables) -> DataFrame:
    return reconcile.multi_index(_accepted(t), t.sku_catalog, t.surcharge_zips)


def cast_order_key(spark, root):
    """Raw and keyed order ID of each label reply row."""
    return tracking.cast_order_key(_t(spark, root).label_tracking).select(
        "batch_date", "file_name", "order_id", "order_key"
    )


def read_label_tracking(spark, root):
    """Label replies of indexed files in the ten-column layout with the broker tag."""
    t = _t(spark, root)
    return tracking.read_label_tracking(t.label_tracking, _index(t))


def water_rate_card(spark, root):
    """Water reply rows priced by the multi-profile rate card."""
    return tracking.water_rate_card(_t(spark, root).water_tracking).select(
        "batch_date", "order_id", "item_label", "tracking_number", "cost"
    )


def water_flat_cost(spark, root):
    """Water reply rows at the single-profile flat price."""
    return tracking.water_flat_cost(_t(spark, root).water_tracking).select(
        "batch_date", "order_id", "item_label", "tracking_number", "cost"
    )


def normalize_water_tracking(spark, root):
    """Priced water replies in the label reply layout."""
    return tracking.normalize_water_tracking(
        tracking.water_rate_card(_t(spark, root).water_tracking)
    )


def union_tracking(spark, root):
    """All reply rows: indexed label rows, then water rows."""
    t = _t(spark, root)
    return reconcile.multi_replies(t.label_tracking, t.water_tracking, _index(t)).select(
        "batch_date", "file_name", "order_id", "tracking_number", "cost", "rubber_stamp_1",
        "broker",
    )


def join_tracking(spark, root):
    """Accepted lines with their replies (fan-out kept), label cost before fees."""
    return reconcile.joined_multi(*_reconcile_inputs(_t(spark, root))).select(
        *reconcile.RECONCILED_MULTI
    )


def unit_handling_fee(spark, root):
    """Multi-profile handling fee on top of the label cost."""
    joined = reconcile.joined_multi(*_reconcile_inputs(_t(spark, root)))
    return tracking.unit_handling_fee(joined, P.MULTI).select(
        "row_id", "merchant", "sku", "quantity", "tracking_number", "label_cost", "cost"
    )


def flat_handling_fee(spark, root):
    """Single-profile flat handling fee on top of the label cost."""
    joined = reconcile.joined_single(*_reconcile_inputs(_t(spark, root)))
    return tracking.flat_handling_fee(joined, P.SINGLE).select(
        "row_id", "merchant", "sku", "tracking_number", "label_cost", "cost"
    )


def untracked_orders(spark, root):
    """Accepted lines without any tracking number back, with lane and reason."""
    joined = reconcile.joined_multi(*_reconcile_inputs(_t(spark, root)), with_lanes=True)
    return tracking.untracked_orders(joined, extra=("lane",)).select(
        "row_id", "batch_date", "merchant", "order_id", "lane", "reason"
    )


def orphan_tracking_rows(spark, root):
    """Reply rows matching no accepted line of their batch date."""
    t = _t(spark, root)
    replies = reconcile.multi_replies(t.label_tracking, t.water_tracking, _index(t))
    return tracking.orphan_tracking_rows(replies, _accepted(t)).select(
        "batch_date", "file_name", "order_id", "tracking_number", "cost", "broker"
    )


def multi_label_orders(spark, root):
    """Lines with two or more labels, a source of double charges."""
    return tracking.multi_label_orders(reconcile.joined_multi(*_reconcile_inputs(_t(spark, root))))


def shipping_cost_by_merchant_day(spark, root):
    """Billed cost per batch date, merchant and reply broker."""
    rec = reconcile.reconcile_multi(*_reconcile_inputs(_t(spark, root)))
    return tracking.shipping_cost_by_merchant_day(rec)


def cost_by_lane(spark, root):
    """Average billed label cost per lane and carrier."""
    joined = reconcile.joined_multi(*_reconcile_inputs(_t(spark, root)), with_lanes=True)
    return tracking.cost_by_lane(tracking.unit_handling_fee(joined, P.MULTI))


def unindexed_reply_files(spark, root):
    """Reply files of a date folder that the date's index does not name."""
    t = _t(spark, root)
    return tracking.unindexed_reply_files(t.label_tracking, _index(t))


def missing_reply_files(spark, root):
    """Expected reply files that have not arrived, with their line counts."""
    t = _t(spark, root)
    index_lines = enrich.upload_groups(enrich.label_manifest(_weighed_multi(t), P.MULTI))
    return tracking.missing_reply_files(index_lines, t.label_tracking).select(
        "batch_date", "reply_name", "lines"
    )


def single_run_findings(spark, root):
    """What each merchant's day reports before labels are bought, checked on its own."""
    return quality.run_findings(_accepted(_t(spark, root), P.SINGLE))


def assign_labels_to_orders(spark, root):
    """Every label with its order line and merchant, even if it was filed late."""
    t = _t(spark, root)
    return costs.assign_labels_to_orders(t.label_tracking, t.water_tracking, _accepted(t))


def voided_label_refunds(spark, root):
    """Voided and failed labels per merchant and day, so that they are not billed."""
    return costs.voided_label_refunds(assign_labels_to_orders(spark, root))


def carrier_cost_by_zone(spark, root):
    """What labels cost per carrier, service and zone, to check the lane rules against."""
    t = _t(spark, root)
    return costs.carrier_cost_by_zone(t.label_tracking, t.surcharge_zips)


def sorted_order_workbooks(spark, root):
    """Write the clerk's sorted order workbook of each merchant's day; the current workbooks read back."""
    t, out = _t(spark, root), run_folder(spark, "sorted-workbooks")
    job = prepare.prepare_multi(t.sheet_files, t.order_lines, t.sku_catalog, t.surcharge_zips)
    job.publish_sorted(t.sheet_files, out)
    return exports.read_sorted_workbooks(spark, out)


def merchant_invoice(spark, root):
    """Monthly invoice per merchant: each usable label once, plus handling."""
    return costs.merchant_invoice(assign_labels_to_orders(spark, root), _accepted(_t(spark, root)))


def on_time_shipping(spark, root):
    """How many order lines of each merchant's day shipped by their deadline."""
    t = _t(spark, root)
    return costs.on_time_shipping(_accepted(t), t.label_tracking)


def catalog_weight_check(spark, root):
    """Unit weight of each SKU as carriers billed it, to correct the catalog and fill its gaps."""
    t = _t(spark, root)
    return costs.catalog_weight_check(_accepted(t), t.label_tracking, t.sku_catalog)


def replay_past_dates(spark, root):
    """Every line prepared with the ZIP lists and weights of its own date, beside today's result."""
    t = _t(spark, root)
    return replay.replay_past_dates(_accepted(t), t.sku_catalog, t.surcharge_zips, t.sku_catalog_periods, t.surcharge_zip_periods)


def combine_parcels(spark, root):
    """Lines that go to one recipient on a day packed into one parcel."""
    return parcels.combine_parcels(_weighed_multi(_t(spark, root)))


def cheapest_carrier(spark, root):
    """What each upload line would cost by USPS and by UPS, judged by past labels."""
    t = _t(spark, root)
    weighed = _weighed_multi(t)
    return parcels.cheapest_carrier(enrich.label_manifest(weighed, P.MULTI), weighed, t.label_tracking, t.surcharge_zips)


def misaddressed_labels(spark, root):
    """Labels made out to another recipient or address than their order."""
    t = _t(spark, root)
    return label_checks.misaddressed_labels(assign_labels_to_orders(spark, root), t.label_tracking, _accepted(t))


def trace_unknown_labels(spark, root):
    """Paid labels whose order ID matches none, with the order line found by recipient and address."""
    t = _t(spark, root)
    return label_checks.trace_unknown_labels(assign_labels_to_orders(spark, root), t.label_tracking, _accepted(t))


def order_line_status(spark, root):
    """Where every sheet row stands, from the sheet to delivery."""
    t = _t(spark, root)
    return label_checks.order_line_status(t.order_lines, t.sheet_files, assign_labels_to_orders(spark, root), t.label_tracking)


def send_tracking_numbers(spark, root):
    """Send merchants their tracking numbers and recalls, one file per day and merchant; what was sent."""
    t = _t(spark, root)
    news = label_checks.tracking_feed(assign_labels_to_orders(spark, root), t.label_tracking, t.water_tracking, t.order_lines, t.sheet_files)
    return feed.send_feed(news, run_folder(spark, "feed"))


# ---- exports and reruns ---------------------------------------------------


def rerun_batch_date(spark, root):
    """Prepare every date, then rerun the earliest date alone; the sorted orders read back.

    With unchanged inputs the rerun must reproduce exactly what the full run
    wrote, while leaving every other date's files untouched.
    """
    t = _t(spark, root)
    out = run_folder(spark, "rerun")
    prepare.write_prepare(
        prepare.prepare_multi(t.sheet_files, t.order_lines, t.sku_catalog, t.surcharge_zips), out)
    first = t.sheet_files.agg(F.min("batch_date")).first()[0]
    if first is not None:
        rerun_prepare(t, [first], out)
    return read_sorted_orders(spark, f"{out}/sorted_orders")


# ---- further desk reports -------------------------------------------------

def reject_rate_by_merchant(spark, root):
    """Clean lines per merchant and day, with quantity and SKU rejects and their share."""
    return reports.reject_rate_by_merchant(_clean(_t(spark, root)))


def reply_latency(spark, root):
    """Per batch date: reply files and rows, and how many hours after the day they landed."""
    return tracking.reply_latency(_t(spark, root).label_tracking)
