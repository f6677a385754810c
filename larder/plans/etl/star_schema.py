"""Table, column and key definitions for the published star schema."""

from dataclasses import dataclass

from larder import schema
from larder.schema import LINE_NO, Feed

CALENDAR = "dim_date"


@dataclass(frozen=True)
class ForeignKey:
    """A fact column that must match the key of the same name in the ``parent`` table."""

    column: str
    parent: str
    nullable: bool = False


@dataclass(frozen=True)
class Fact:
    """A published fact table: a feed's processed table, excluding the columns in ``omits``."""

    feed: Feed
    foreign_keys: tuple[ForeignKey, ...]
    omits: tuple[str, ...] = ()
    may_be_empty: bool = False

    @property
    def name(self) -> str:
        return self.feed.name

    @property
    def columns(self) -> list[str]:
        return [
            name
            for name in self.feed.processed.columns
            if name not in (LINE_NO, *self.omits)
        ]


_DATE_FK = ForeignKey("date_id", CALENDAR)
_PRODUCT_FK = ForeignKey("product_id", schema.PRODUCTS.name)
_STORE_FK = ForeignKey("store_id", schema.STORES.name)
_SUPPLIER_FK = ForeignKey("supplier_id", schema.SUPPLIERS.name)
_WAREHOUSE_FK = ForeignKey("warehouse_id", schema.WAREHOUSES.name)

SALES = Fact(schema.SALES, (_DATE_FK, _PRODUCT_FK, _STORE_FK), omits=("date",))
INVENTORY = Fact(
    schema.INVENTORY,
    (_DATE_FK, _PRODUCT_FK, _WAREHOUSE_FK),
    omits=("date", "stockout_flag"),
)
ORDERS = Fact(
    schema.ORDERS,
    (
        ForeignKey("date_id", CALENDAR, nullable=True),
        _SUPPLIER_FK,
        _PRODUCT_FK,
        _WAREHOUSE_FK,
    ),
    omits=(
        "order_date",
        "reorder_point",
        "safety_stock",
        "lead_time_days",
        "expected_delivery_date",
    ),
)
SHIPMENTS = Fact(
    schema.SHIPMENTS,
    (ForeignKey("po_id", schema.ORDERS.name, nullable=True), _WAREHOUSE_FK, _STORE_FK),
    omits=("supplier_id", "product_id", "otif_flag"),
    may_be_empty=True,
)
LOT_COUNTS = Fact(schema.LOT_COUNTS, (_PRODUCT_FK, _WAREHOUSE_FK), may_be_empty=True)

FACTS = (SALES, INVENTORY, ORDERS, SHIPMENTS, LOT_COUNTS)

PRIMARY_KEYS = {
    **{table.name: table.key for table in (*schema.FEEDS, *schema.MASTERS)},
    CALENDAR: "date_id",
}
