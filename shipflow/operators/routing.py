"""Routing: each line gets exactly one lane, broker and carrier.

Lanes are tried in the profile's order and the first that matches wins, as a
single CASE expression: routing is a narrow projection plus one broadcast
lookup of the surcharge ZIP list, so no line depends on any other line and
nothing is split, copied or re-stacked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipflow import profiles as P
from shipflow.functions.memo import cached_column
from shipflow.functions.text import zip5
from shipflow.operators.clean import merchant_broker_hint_presence


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


# The lane predicates below may be null (a null SKU or state); a filter or a
# CASE branch treats null as false, so they are left unwrapped, which lets
# the optimizer split them into conjuncts and push those into the scan.


def distinct_surcharge_zips(zips: DataFrame) -> DataFrame:
    """One row per five-character ZIP prefix on any surcharge list, with list flags."""
    return zips.groupBy(zip5(F.col("zipcode")).alias("zip5")).agg(
        F.bool_or(F.col("list_name") == "remote").alias("on_remote"),
        F.bool_or(F.col("list_name") == "das").alias("on_das"),
    )


def with_surcharge(lines: DataFrame, zips: DataFrame) -> DataFrame:
    """Add ``zip5``, ``on_remote``, ``on_das`` and ``surcharge`` to each line.

    The prefix table has unique keys, so the left join never multiplies
    lines.
    """
    flags = distinct_surcharge_zips(zips)
    out = lines.withColumn("zip5", zip5(F.col("zip"))).join(flags, "zip5", "left")
    return out.withColumns(
        {
            "on_remote": _true(F.col("on_remote")),
            "on_das": _true(F.col("on_das")),
            "surcharge": _true(F.col("on_remote") | F.col("on_das")),
        }
    )


def match_surcharge_zips(lines: DataFrame, zips: DataFrame) -> DataFrame:
    """Lines whose ZIP prefix is on a surcharge list."""
    return with_surcharge(lines, zips).filter(F.col("surcharge"))


@cached_column
def water_rule(profile: P.Profile = P.MULTI) -> Column:
    """Water merchant, and (island or coastal state and a listed SKU) or an always-water SKU."""
    merchant = F.col("merchant") == profile.water_merchant
    by_state = F.col("state").isin(*profile.water_states) & F.col("sku").isin(
        *profile.water_state_skus
    )
    any_state = F.col("sku").isin(*profile.water_any_skus)
    return merchant & (by_state | any_state)


@cached_column
def water_hint(profile: P.Profile = P.MULTI, flag: str = "has_broker_hint") -> Column:
    """Water merchant whose sheet's broker column says water, where the column exists."""
    return (
        (F.col("merchant") == profile.water_merchant)
        & F.col(flag)
        & (F.col("broker_hint") == profile.water_hint)
    )


def water_by_rule(accepted: DataFrame, profile: P.Profile = P.MULTI) -> DataFrame:
    """Lines the water rule takes, whether or not the date has a broker column."""
    return accepted.filter(water_rule(profile))


def water_by_hint(accepted: DataFrame, profile: P.Profile = P.MULTI) -> DataFrame:
    """Lines the sheet's broker column sends to water."""
    return accepted.filter(water_hint(profile))


@cached_column
def signature_rule(profile: P.Profile = P.SIGNATURE) -> Column:
    return F.col("sku").isin(*profile.signature_lane_skus)


def signature_lane(clean: DataFrame, profile: P.Profile = P.SIGNATURE) -> DataFrame:
    """Lines whose raw SKU needs a signature label."""
    return clean.filter(signature_rule(profile))


@cached_column
def priority_rule(profile: P.Profile = P.MULTI) -> Column:
    return F.col("sku").isin(*profile.signature_skus) & F.col("state").isin(*profile.priority_states)


def priority_lane(accepted: DataFrame, profile: P.Profile = P.MULTI) -> DataFrame:
    """Signature models bound for Alaska, Puerto Rico or Hawaii."""
    return accepted.filter(priority_rule(profile))


@cached_column
def postal_rule(profile: P.Profile = P.MULTI) -> Column:
    """Surcharge ZIP, or (where the profile says so) a signature model."""
    rule = F.col("surcharge")
    if profile.postal_takes_signature_skus:
        rule = rule | F.col("sku").isin(*profile.signature_skus)
    return rule


def postal_lane(accepted: DataFrame, zips: DataFrame, profile: P.Profile = P.MULTI) -> DataFrame:
    """Lines that must ship by postal service."""
    return with_surcharge(accepted, zips).filter(postal_rule(profile))


@cached_column
def _lane_conditions(profile: P.Profile) -> dict[str, Column]:
    conds: dict[str, Column] = {}
    if profile.hint_mode == "replace":
        conds["water"] = F.when(F.col("has_broker_hint"), water_hint(profile)).otherwise(
            water_rule(profile)
        )
    elif profile.hint_mode == "or":
        conds["water"] = water_rule(profile) | water_hint(profile, "merchant_has_broker_hint")
    conds["signature"] = signature_rule(profile)
    conds["priority"] = priority_rule(profile)
    conds["postal"] = postal_rule(profile)
    return conds


@cached_column
def lane_rank(profile: P.Profile) -> Column:
    """Position of the line's lane in the profile's order (1-based)."""
    expr = None
    for i, name in enumerate(profile.lane_names, start=1):
        cond = F.col("lane") == name
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def route(lines: DataFrame, zips: DataFrame, profile: P.Profile = P.MULTI,
          sheets: DataFrame | None = None) -> DataFrame:
    """Add ``lane``, ``broker`` and ``carrier`` (and ``surcharge``) to every line.

    The single profile reads the broker column per merchant, so it needs the
    sheets to know which merchant's sheets of a date carry that column.
    """
    df = with_surcharge(lines, zips)
    if profile.hint_mode == "or":
        if sheets is None:
            raise ValueError("the single profile needs the sheets to read per-merchant headers")
        per_merchant = merchant_broker_hint_presence(sheets)
        df = df.join(per_merchant, ["batch_date", "merchant"], "left").withColumn(
            "merchant_has_broker_hint", _true(F.col("merchant_has_broker_hint"))
        )
    return assign_lanes(df, profile).drop("merchant_has_broker_hint")


def assign_lanes(flagged: DataFrame, profile: P.Profile = P.MULTI) -> DataFrame:
    """Add ``lane``, ``broker`` and ``carrier`` to lines that already carry the flag ``surcharge``."""
    lane, broker, carrier = lane_assignment(profile)
    return flagged.withColumn("lane", lane).withColumns({"broker": broker, "carrier": carrier})


@cached_column
def lane_assignment(profile: P.Profile) -> tuple[Column, Column, Column]:
    """First matching lane in profile order, and that lane's broker and carrier."""
    conds = _lane_conditions(profile)
    lane = None
    for name in profile.lane_names[:-1]:
        cond = conds[name]
        lane = F.when(cond, F.lit(name)) if lane is None else lane.when(cond, F.lit(name))
    lane = lane.otherwise(F.lit(profile.lane_names[-1]))
    broker = carrier = None
    for ln in profile.lanes:
        cond = F.col("lane") == ln.name
        b = F.lit(ln.broker).cast("string")
        c = F.lit(ln.carrier)
        broker = F.when(cond, b) if broker is None else broker.when(cond, b)
        carrier = F.when(cond, c) if carrier is None else carrier.when(cond, c)
    return lane, broker, carrier
