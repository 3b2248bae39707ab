"""Column functions for typed sheet text: quantities, times, ZIPs, addresses."""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from shipflow.functions.memo import cached_column
from shipflow.profiles import CITY_TOKEN

# (?U) makes \s cover all Unicode white space, such as the full-width space.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_QUANTITY = r"(?U)^\s*(-?[0-9]+)(?:\.[0-9]+)?\s*$"


def strip_edges(c: Column) -> Column:
    """Remove white space at both ends of a text value."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


@cached_column
def parse_quantity(text: Column) -> Column:
    """Typed quantity to int, truncating toward zero; junk gives null.

    Accepts an optional minus sign, ASCII digits and an optional fraction
    after trimming, so '2.0' and ' 1' parse while 'one', '' and full-width
    digits do not.
    """
    return F.regexp_extract(text, _QUANTITY, 1).try_cast("int")


# Typed time layouts as whole-text patterns: 'yyyy-MM-dd HH:mm:ss' or
# 'yyyy/M/d H:mm', and 'MM/dd/yyyy HH:mm'.
_YEAR_FIRST = (
    r"^(?:[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]"
    r"|[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{2})$"
)
_YEAR_LAST = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}$"


@cached_column
def time_from_parts(text: Column, parts: Column) -> Column:
    """Naive timestamp from trimmed typed text and its ``digit_runs``.

    The layout, checked on the whole text, says which run is the year, month
    and so on; without a sixth run there are no seconds.  Built from the parts,
    so no session time zone is involved, and an impossible date such as
    2026-02-30 becomes null instead of failing.
    """
    at = [F.get(parts, i) for i in range(6)]
    year_first = F.try_make_timestamp_ntz(*at[:5], F.coalesce(at[5], F.lit(0)))
    year_last = F.try_make_timestamp_ntz(at[2], at[0], at[1], at[3], at[4], F.lit(0))
    return F.when(text.rlike(_YEAR_FIRST), year_first).when(text.rlike(_YEAR_LAST), year_last)


def digit_runs(text: Column) -> Column:
    """The runs of ASCII digits as numbers; one too long for an int is null."""
    return F.regexp_extract_all(text, F.lit("[0-9]+"), 0).try_cast("array<int>")


@cached_column
def parse_sheet_time(text: Column) -> Column:
    """Typed order or ship-by time to a naive timestamp; other text is null.

    As one expression; ``parse_sheet_times`` trims each value once instead.
    """
    t = strip_edges(text)
    return time_from_parts(t, digit_runs(t))


@cached_column
def parse_sheet_times(texts: tuple[Column, ...]) -> Column:
    """:func:`parse_sheet_time` of several texts, as an array; each is trimmed and split once.

    Spark evaluates lambda functions apart from the code that it generates for
    a whole stage.  With the time layouts in it, that code becomes one method too
    long for the JVM to compile, and every line is then interpreted.
    """
    trimmed = F.transform(F.array(*texts), strip_edges)
    split = F.transform(trimmed, lambda t: F.struct(t.alias("text"), digit_runs(t).alias("runs")))
    return F.transform(split, lambda s: time_from_parts(s["text"], s["runs"]))


def zip5(zip_code: Column) -> Column:
    """First five characters of a ZIP, with no trimming or padding."""
    return F.substring(zip_code, 1, 5)


@cached_column
def order_key(order_id: Column) -> Column:
    """Join key of an order ID: trimmed, and a '.0' after pure digits dropped.

    Numeric IDs that passed through a spreadsheet as floats come back as
    '7000123456.0'; other IDs keep any suffix.
    """
    t = strip_edges(order_id)
    return F.regexp_replace(t, r"^([0-9]+)\.0$", "$1")


@cached_column
def clean_address(address: Column) -> Column:
    """Address with every '.' and '-' deleted; used for checks only."""
    return F.translate(address, ".-", "")


def has_no_ascii_space(address: Column) -> Column:
    """True when the text holds no U+0020; null stays null."""
    return ~address.contains(" ")


@cached_column
def names_po_box(clean: Column) -> Column:
    """Clean address names a post-office box: 'POBOX' once spaces go."""
    return F.upper(F.replace(clean, F.lit(" "), F.lit(""))).contains("POBOX")


@functools.cache
def _numeral_letters() -> str:
    """Characters with a numeric value that are not in Unicode category N.

    These are numerals such as '一' and '万', which count as numeric but
    are letters to a regular expression's \\p{N}.
    """
    numeric = filter(str.isnumeric, map(chr, range(0x110000)))
    return "".join(ch for ch in numeric if not unicodedata.category(ch).startswith("N"))


@cached_column
def starts_with_numeral(clean: Column) -> Column:
    """First character has a numeric value (digits of any script, '一' ...)."""
    return clean.rlike("^[\\p{N}" + _numeral_letters() + "]")


@cached_column
def lacks_leading_number(clean: Column) -> Column:
    """Non-empty clean address whose first character is not numeric."""
    return (F.length(clean) > 0) & ~starts_with_numeral(clean)


@cached_column
def lacks_space_after_number(clean: Column) -> Column:
    """Clean address does not begin with decimal digits then a space."""
    return ~clean.rlike(r"^\p{Nd}+ ")


@cached_column
def contains_city_token(clean: Column, token: str | Column = CITY_TOKEN) -> Column:
    """Clean address contains the placeholder word for city."""
    tok = token if isinstance(token, Column) else F.lit(token)
    return F.instr(clean, tok) > 0
