"""Rule profiles of the shipping desk.

The desk runs three variants of its daily workflow:

* ``multi``: several merchants per day, US and Canada, priority lane and
  rubber stamps; the default.
* ``single``: one merchant per run, US only, no priority lane, flat prices.
* ``signature``: one merchant's sheet, signature models set aside, routing by
  ZIP only, no broker and no manifests.

Every constant the rules use lives here, so a desk can change a SKU list or a
rate without touching an operator.  Money is ``Decimal`` so that costs stay
``decimal(12,2)`` in Spark instead of turning into doubles.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal

# Sheet header row: original header text for each column of the orders table.
HEADER_TO_COLUMN = {
    "订单号": "order_id",
    "订单时间": "order_time",
    "最晚发货时间": "ship_by_time",
    "店铺": "store",
    "名称": "product_name",
    "型号": "sku",
    "数量": "quantity",
    "姓名": "recipient",
    "地址1": "address1",
    "地址2": "address2",
    "城市": "city",
    "州": "state",
    "邮编": "zip",
    "承运中介": "broker_hint",
}
# Headers every order sheet must carry, in layout order.
REQUIRED_HEADERS = (
    "订单号", "订单时间", "店铺", "名称", "型号", "数量",
    "姓名", "地址1", "地址2", "城市", "州", "邮编",
)
# Headers a sheet may carry: ship-by time and the broker column.
OPTIONAL_HEADERS = ("最晚发货时间", "承运中介")
BROKER_HEADER = "承运中介"

# Layouts of typed times, tried in this order; each must match the whole text.
TIME_LAYOUTS = ("yyyy-MM-dd HH:mm:ss", "yyyy/M/d H:mm", "MM/dd/yyyy HH:mm")

# Chinese colour spellings of one SKU and their catalog names.
SKU_ALIASES = {"JHH-OG06白": "JHH-OG06 White", "JHH-OG06灰": "JHH-OG06 Grey"}

# Canadian province and territory codes; any other state ships to the US.
CANADIAN_PROVINCES = (
    "QC", "ON", "NS", "NB", "MB", "BC", "PE", "SK", "AB", "NL", "NT", "YT", "NU",
)

# Store spellings printed as a short code on the rubber stamp.
STORE_CODES_UPPER = {"DA CHENG ZI": "DCZ", "DACHENGZI": "DCZ"}
STORE_CODES_EXACT = {"MTEHFYAF": "MTEH", "海恩诺": "HENN", "独立站": "DLZ"}

# Placeholder word for "city" that people leave in address lines.
CITY_TOKEN = "城市"

# Water-broker rate card, rules in order; the last rule that matches wins.
WATER_BASE_RATE = Decimal("3.00")
WATER_RATE_RULES = (
    ("equals", ("HE-M001",), Decimal("1.50")),
    ("contains", ("HL-01",), Decimal("1.50")),
    ("equals", ("YX2425", "YS-06 x6"), Decimal("4.80")),
)
WATER_FLAT_RATE = Decimal("3.80")

HANDLING_FEE = Decimal("0.50")


@dataclass(frozen=True)
class Lane:
    """A routing branch: its name, broker and carrier."""

    name: str
    broker: str | None
    carrier: str


@dataclass(frozen=True)
class Profile:
    """One variant of the prepare and reconcile rules."""

    name: str
    # Water lane: merchant, destination states and SKUs.
    water_merchant: str = "Crafty"
    water_states: tuple[str, ...] = ("FL", "AK", "PR", "HI")
    water_state_skus: tuple[str, ...] = ("XMYQSB", "QSB-01", "YS-10", "YS-06")
    water_any_skus: tuple[str, ...] = ("HE-M001", "JHH-OG06白", "JHH-OG06灰")
    water_hint: str = "水"
    # How the sheet's broker column combines with the water rule:
    # "replace" (multi), "or" (single) or None (no water lane).
    hint_mode: str | None = "replace"
    # Signature models; the signature profile sets aside its own two.
    signature_skus: tuple[str, ...] = ("MY-FYY-01", "MY-FYY-03", "MY-FYY-03-PDD")
    signature_lane_skus: tuple[str, ...] = ("MY-FYY-01", "MY-FYY-03-PDD")
    priority_states: tuple[str, ...] = ("AK", "PR", "HI")
    # Whether the postal lane also takes the signature models.
    postal_takes_signature_skus: bool = True
    lanes: tuple[Lane, ...] = ()
    normalize_skus: bool = True
    ships_to_canada: bool = True
    # Handling fee: merchant charged, and the rule it follows.
    fee_merchant: str = "DCZ"
    fee_substrings: tuple[str, ...] = ("MY-FYY", "QYJ")
    aliases: dict = field(default_factory=lambda: dict(SKU_ALIASES))

    @property
    def lane_names(self) -> tuple[str, ...]:
        return tuple(lane.name for lane in self.lanes)

    def lane(self, name: str) -> Lane:
        for lane in self.lanes:
            if lane.name == name:
                return lane
        raise KeyError(name)


MULTI = Profile(
    name="multi",
    hint_mode="replace",
    lanes=(
        Lane("water", "水", "USPS"),
        Lane("priority", "pirateship", "USPS"),
        Lane("postal", "pirateship", "USPS"),
        Lane("default", "pirateship", "USPS"),
    ),
)

SINGLE = Profile(
    name="single",
    hint_mode="or",
    lanes=(
        Lane("water", "水", "USPS"),
        Lane("postal", "pirateship", "USPS"),
        Lane("default", "pirateship", "ups"),
    ),
    ships_to_canada=False,
)

SIGNATURE = Profile(
    name="signature",
    hint_mode=None,
    lanes=(
        Lane("signature", None, "USPS"),
        Lane("postal", None, "USPS"),
        Lane("default", None, "UPS"),
    ),
    postal_takes_signature_skus=False,
    normalize_skus=False,
    ships_to_canada=False,
)

PROFILES = {p.name: p for p in (MULTI, SINGLE, SIGNATURE)}
