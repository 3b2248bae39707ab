"""Daily prepare jobs: load, audit, route, enrich, and emit manifests, sorted
orders, the file index and pick-list totals.

One job covers every batch date and merchant at once: each rule is a column
expression or a keyed aggregate, so dates never interfere with each other and
the result does not depend on which dates run together.  The routed frame
feeds several sinks; a job that writes them all keeps that frame in the run
folder first, so the orders are cleaned and routed once.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipflow import profiles as P
from shipflow.operators import clean, enrich, ordering, quality, reports, routing
from shipflow.plans import exports
from shipflow.runs import in_parallel, kept
from shipflow.sinks.files import write_replacing_dates

SORTED_COLUMNS_MULTI = (
    "row_id", "batch_date", "merchant", "order_id", "sku", "quantity", "lane", "broker",
    "carrier", "tracking_number", "pick_seq", "item_label", "shipment_weight",
)
SORTED_COLUMNS_SINGLE = (
    "row_id", "batch_date", "merchant", "order_id", "sku", "quantity", "lane", "broker",
    "carrier", "pick_seq", "item_label",
)
SORTED_COLUMNS_SIGNATURE = (
    "row_id", "batch_date", "merchant", "order_id", "sku", "lane", "broker", "carrier",
    "pick_seq",
)


class PrepareResult:
    """Every output of one prepare job, each built as a lazy DataFrame on first use.

    The outputs share one routed plan; asking for one output does not build
    the others.
    """

    profile: P.Profile
    sorted_columns: tuple[str, ...]
    #: Whether order IDs and recipients repeat only within one merchant's day.
    repeats_per_merchant = True
    kept_lines: DataFrame | None = None

    def __init__(self, sheets: DataFrame, lines: DataFrame, zips: DataFrame,
                 catalog: DataFrame | None = None):
        self.sheets, self.lines, self.zips, self.catalog = sheets, lines, zips, catalog

    @functools.cached_property
    def cleaned(self) -> DataFrame:
        return clean.drop_blank_rows(self.lines)

    @functools.cached_property
    def rejects(self) -> DataFrame:
        return clean.order_rejects(self.cleaned)

    @functools.cached_property
    def accepted(self) -> DataFrame:
        return clean.accepted_lines(self.lines, self.sheets, self.profile)

    @functools.cached_property
    def weighed(self) -> DataFrame:
        return enrich.join_sku_catalog(self.routed, self.catalog)

    def keep_lines(self) -> None:
        """Write the routed lines (weighed, where there is a catalog) once; all later outputs read them."""
        columns = self.accepted.columns
        lines = self.routed if self.catalog is None else self.weighed
        lines = kept(lines.withColumn("_line", F.monotonically_increasing_id()), "lines")
        self.kept_lines = lines.select("_line", *columns)
        self.accepted, self.routed, self.weighed = lines.select(*columns), lines.drop("_line"), lines.drop("_line")

    @functools.cached_property
    def repeats(self) -> dict[str, DataFrame]:
        """Lines whose order ID repeats, and lines whose recipient repeats among the others."""
        if self.kept_lines is not None:
            return quality.repeats_in_kept(self.kept_lines, self.repeats_per_merchant)
        return {
            "duplicate_order_ids": quality.duplicate_order_ids(self.accepted, self.repeats_per_merchant),
            "duplicate_recipients": quality.duplicate_recipients(self.accepted, self.repeats_per_merchant),
        }

    @functools.cached_property
    def sorted_orders(self) -> DataFrame:
        lines = self.routed if self.catalog is None else self.weighed
        columns = {*self.sorted_columns, *ordering.PICKING_KEYS}
        lines = ordering.pick_sequence(lines.select(*[c for c in lines.columns if c in columns]), self.profile)
        if "item_label" in self.sorted_columns:
            lines = enrich.with_item_label(lines)
        return lines.select(*self.sorted_columns)

    def publish_sorted(self, dates: DataFrame, root: str) -> None:
        """Write the sorted workbooks; sorting each file's lines needs no numbers."""
        exports.publish_sorted_orders(self.routed, dates, root, ordering.picking_order(self.profile))

    @functools.cached_property
    def summary(self) -> DataFrame | None:
        return quality.validation_summary(self.sheets, self.accepted, self.repeats)

    @functools.cached_property
    def water_manifest(self) -> DataFrame | None:
        return enrich.water_manifest(self.weighed)

    @functools.cached_property
    def label_manifest(self) -> DataFrame | None:
        return enrich.label_manifest(self.weighed, self.profile)


class MultiPrepare(PrepareResult):
    """Multi-merchant prepare over all dates.

    A date with no accepted lines yields no routed rows and is flagged
    ``is_empty`` in the summary.
    """

    profile = P.MULTI
    repeats_per_merchant = False
    sorted_columns = SORTED_COLUMNS_MULTI

    @functools.cached_property
    def routed(self) -> DataFrame:
        return route_multi(self.accepted, self.zips)

    @functools.cached_property
    def findings(self) -> dict[str, DataFrame]:
        return {
            **self.repeats,
            "audit_addresses": quality.audit_addresses(self.accepted),
        }

    @functools.cached_property
    def file_index(self) -> DataFrame:
        return enrich.manifest_file_index(self.label_manifest)

    @functools.cached_property
    def totals(self) -> dict[str, DataFrame]:
        acc = self.accepted
        return {
            "units_by_sku": reports.units_by_sku(acc),
            "units_by_merchant_sku": reports.units_by_merchant_sku(acc),
            "labels_by_sku_quantity": reports.labels_by_sku_quantity(acc),
            "total_units": reports.total_units(self.sheets, acc),
            "usps_units_by_broker": reports.usps_units_by_broker(self.routed),
        }


class SinglePrepare(PrepareResult):
    """Single-merchant prepare: each (batch date, merchant) is its own run.

    Only the no-space address check applies, and repeated order IDs and
    recipients are counted per merchant.
    """

    profile = P.SINGLE
    sorted_columns = SORTED_COLUMNS_SINGLE

    @functools.cached_property
    def routed(self) -> DataFrame:
        return route_single(self.accepted, self.zips, self.sheets)

    @functools.cached_property
    def summary(self) -> DataFrame | None:
        return None

    @functools.cached_property
    def findings(self) -> dict[str, DataFrame]:
        return {
            **self.repeats,
            "address_no_space": quality.address_no_space(self.accepted),
        }

    @functools.cached_property
    def file_index(self) -> DataFrame:
        return enrich.manifest_file_index_single(self.label_manifest)

    @functools.cached_property
    def totals(self) -> dict[str, DataFrame]:
        return {"units_by_sku": reports.units_by_sku(self.accepted)}


class SignaturePrepare(PrepareResult):
    """Signature-profile run: audit, set aside signature models, route by ZIP, sort.

    It works on clean lines with raw SKUs and keeps lines whose quantity does
    not parse (they sort as null); there is no catalog, manifest or index.
    """

    profile = P.SIGNATURE
    sorted_columns = SORTED_COLUMNS_SIGNATURE

    @functools.cached_property
    def accepted(self) -> DataFrame:
        return signature_lines(self.lines)

    @functools.cached_property
    def routed(self) -> DataFrame:
        return routing.route(self.accepted, self.zips, self.profile)

    @functools.cached_property
    def summary(self) -> DataFrame | None:
        return None

    @functools.cached_property
    def findings(self) -> dict[str, DataFrame]:
        return {
            **self.repeats,
            "audit_addresses": quality.audit_addresses(self.accepted),
        }

    water_manifest = label_manifest = file_index = None
    totals: dict = {}


def route_multi(accepted: DataFrame, zips: DataFrame) -> DataFrame:
    """Multi-profile routing with the blank tracking number the sorted sheet carries."""
    routed = routing.route(accepted, zips, P.MULTI)
    return routed.withColumn("tracking_number", F.lit(""))


def route_single(accepted: DataFrame, zips: DataFrame, sheets: DataFrame) -> DataFrame:
    return routing.route(accepted, zips, P.SINGLE, sheets)


def signature_lines(lines: DataFrame) -> DataFrame:
    """Clean lines with raw SKUs, parsed times and a parsed (optional) quantity."""
    cleaned = clean.drop_blank_rows(lines)
    typed = cleaned.withColumn("quantity", clean.parse_quantity(F.col("quantity")))
    return clean.parse_order_times(typed)


def route_signature(lines: DataFrame, zips: DataFrame) -> DataFrame:
    return routing.route(signature_lines(lines), zips, P.SIGNATURE)


def prepare_multi(sheets, lines, catalog, zips) -> MultiPrepare:
    return MultiPrepare(sheets, lines, zips, catalog)


def prepare_single(sheets, lines, catalog, zips) -> SinglePrepare:
    return SinglePrepare(sheets, lines, zips, catalog)


def prepare_signature(sheets, lines, zips) -> SignaturePrepare:
    return SignaturePrepare(sheets, lines, zips)


def write_prepare(result: PrepareResult, out_root: str, fmt: str = "parquet") -> None:
    """Write every output of a prepare job under ``out_root``, replacing the dates of its sheets.

    A merchant, upload group or finding that the new run no longer has is gone
    from the outputs.

    Tables, read with ``read_present``: ``rejects/``, ``findings/{name}/``,
    ``summary/``, ``water_manifest/``, ``label_manifest/``, ``file_index/``,
    ``sorted_orders/`` (per date and merchant, in pick order) and
    ``totals/{name}/``.  Workbooks, listed by ``current_workbooks``:
    ``uploads/water/``, ``uploads/labels/`` and ``sorted_workbooks/``.  The
    outputs do not depend on each other and are written side by side.
    """
    spark = result.sheets.sparkSession
    result.keep_lines()
    dates = kept(result.sheets.select("batch_date").distinct(), "dates")

    def table(df: DataFrame, name: str, partition_cols=("batch_date",), sort_cols=()) -> None:
        write_replacing_dates(df, dates, f"{out_root}/{name}", fmt, partition_cols, sort_cols)

    def checks() -> None:
        tables = {f"findings/{name}": df for name, df in result.findings.items()} | {"summary": result.summary}
        in_parallel(spark, [functools.partial(table, df, name) for name, df in tables.items() if df is not None])

    jobs = [
        checks,
        lambda: result.publish_sorted(dates, f"{out_root}/sorted_workbooks"),
        lambda: table(result.sorted_orders, "sorted_orders", ["batch_date", "merchant"], ["pick_seq"]),
        lambda: table(result.rejects, "rejects"),
    ]
    if result.label_manifest is not None:
        jobs += [
            lambda: exports.publish_label_uploads(result.label_manifest, dates, f"{out_root}/uploads/labels", result.profile),
            lambda: exports.publish_water_manifest(result.water_manifest, dates, f"{out_root}/uploads/water"),
        ]
    tables = {name: getattr(result, name) for name in ("water_manifest", "label_manifest", "file_index")}
    tables |= {f"totals/{name}": df for name, df in result.totals.items()}
    jobs += [functools.partial(table, df, name) for name, df in tables.items() if df is not None]
    in_parallel(spark, jobs)
