"""Column functions for labels, manifests and prices."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from shipflow import profiles as P
from shipflow.functions.memo import cached_column


@cached_column
def item_label(sku: Column, quantity: Column) -> Column:
    """'{sku} x{quantity}' for two or more units, else the SKU; null SKU is null."""
    return (
        F.when(sku.isNull(), F.lit(None).cast("string"))
        .when(quantity >= 2, F.concat(sku, F.lit(" x"), quantity.cast("string")))
        .otherwise(sku)
    )


def shipment_weight(weight: Column, quantity: Column) -> Column:
    """Unit weight times quantity, unrounded: decimal(10,3) x int = decimal(21,3)."""
    return weight * quantity


def package_dim(dim: Column, quantity: Column) -> Column:
    """A package dimension, blanked for bundles of two or more."""
    return F.when(quantity >= 2, F.lit(None)).otherwise(dim)


@cached_column
def destination_country(state: Column, ships_to_canada: bool = True) -> Column:
    """'CA' for a Canadian province code, else 'US' (null state included)."""
    if not ships_to_canada:
        return F.lit("US")
    return F.when(state.isin(*P.CANADIAN_PROVINCES), F.lit("CA")).otherwise(F.lit("US"))


@cached_column
def store_code(store: Column) -> Column:
    """Short store code printed on the rubber stamp; unknown stores unchanged."""
    upper_cases = list(P.STORE_CODES_UPPER.items())
    expr = F.when(F.upper(store) == upper_cases[0][0], F.lit(upper_cases[0][1]))
    for spelling, code in upper_cases[1:]:
        expr = expr.when(F.upper(store) == spelling, F.lit(code))
    for spelling, code in P.STORE_CODES_EXACT.items():
        expr = expr.when(store == spelling, F.lit(code))
    return expr.otherwise(store)


def rubber_stamp(code: Column, label: Column) -> Column:
    """Upper-cased store code, a space, then the item label; null if either is."""
    return F.concat(F.upper(code), F.lit(" "), label)


def manifest_stem(batch_date: Column, *parts: Column) -> Column:
    """'yyyy_MM_dd' of the batch date, then the parts, joined by '_'."""
    pieces = [F.date_format(batch_date, "yyyy_MM_dd")]
    for p in parts:
        pieces += [F.lit("_"), p]
    return F.concat(*pieces)


UPLOAD_SUFFIX = ".xlsx"
REPLY_SUFFIX = " - Tracking Numbers.xlsx"


@cached_column
def water_rate(label: Column) -> Column:
    """Multi-profile water price of a returned item label; last matching rule wins."""
    expr = None
    for kind, values, rate in reversed(P.WATER_RATE_RULES):
        if kind == "equals":
            cond = label.isin(*values)
        else:
            cond = F.lit(False)
            for v in values:
                cond = cond | label.contains(v)
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(rate)) if expr is None else expr.when(cond, F.lit(rate))
    return expr.otherwise(F.lit(P.WATER_BASE_RATE)).cast("decimal(12,2)")


def flat_rate(rate: Decimal = P.WATER_FLAT_RATE) -> Column:
    """A fixed price for every reply row."""
    return F.lit(rate).cast("decimal(12,2)")


@cached_column
def unit_handling_fee(cost: Column, merchant: Column, sku: Column, quantity: Column,
                      profile: P.Profile = P.MULTI) -> Column:
    """Cost plus 0.50 x quantity per matching substring rule, for the fee merchant.

    Each rule adds its own fee, so a SKU holding both substrings pays twice.
    A null cost stays null; other merchants and null SKUs are unchanged.
    """
    fee = F.lit(Decimal("0.00"))
    for sub in profile.fee_substrings:
        hit = F.coalesce((merchant == profile.fee_merchant) & sku.contains(sub), F.lit(False))
        fee = fee + F.when(hit, F.lit(P.HANDLING_FEE) * quantity).otherwise(F.lit(Decimal("0.00")))
    return (cost + fee).cast("decimal(12,2)")


@cached_column
def flat_handling_fee(cost: Column, merchant: Column, sku: Column,
                      profile: P.Profile = P.SINGLE) -> Column:
    """Cost plus a flat 0.50 per row for the fee merchant's signature models."""
    hit = F.coalesce((merchant == profile.fee_merchant) & sku.isin(*profile.signature_skus),
                     F.lit(False))
    return (cost + F.when(hit, F.lit(P.HANDLING_FEE)).otherwise(F.lit(Decimal("0.00")))).cast(
        "decimal(12,2)"
    )
