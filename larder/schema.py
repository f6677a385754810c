"""Schemas and keys of every table that the library reads."""

from collections.abc import Mapping
from dataclasses import dataclass, field

TEXT = "string"
INT = "int"
BIGINT = "bigint"
DOUBLE = "double"
DATE = "date"
PRICE = "decimal(12,2)"
AMOUNT = "decimal(15,2)"
VALUE = "decimal(18,2)"
TOTAL = "decimal(38,2)"
SHARE = "decimal(12,4)"
RATE = "decimal(12,6)"

# Unique sequence number of a record within its feed. Lower numbers arrived earlier.
LINE_NO = "line_no"

# Composite key for stock, which is tracked per product-warehouse pair.
PAIR_KEY = ["product_id", "warehouse_id"]


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True, eq=False)
class Table:
    """A stored table's schema. The first column is the key; ``optional`` columns may be absent."""

    name: str
    columns: Mapping[str, str]
    optional: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return next(iter(self.columns))


@dataclass(frozen=True, eq=False)
class Feed:
    """An operational feed of raw string records, with its target schema in ``columns``.

    Cleaning parses the records, deduplicates them by key and derives ``metrics``. ``day_column``
    determines which period a row belongs to.
    """

    name: str
    processed_name: str
    columns: Mapping[str, str]
    metrics: Mapping[str, str] = field(default_factory=dict)
    day_column: str = "date_id"

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def raw(self) -> Table:
        """The raw input schema. If ``line_no`` is absent, it is assigned from file order."""
        columns = {LINE_NO: BIGINT, **dict.fromkeys(self.columns, TEXT)}
        return Table(self.name, columns, optional=(LINE_NO,))

    @property
    def processed(self) -> Table:
        """The schema of the cleaned fact table."""
        return Table(
            self.processed_name, {LINE_NO: BIGINT, **self.columns, **self.metrics}
        )


SALES = Feed(
    "fact_sales",
    "clean_sales",
    columns={
        "sale_id": TEXT,
        "date_id": INT,
        "date": DATE,
        "product_id": TEXT,
        "store_id": TEXT,
        "quantity_sold": INT,
        "unit_price": PRICE,
        "discount": SHARE,
        "sales_amount": AMOUNT,
        "promotion_flag": INT,
    },
    metrics={"revenue": AMOUNT, "gross_sales": AMOUNT},
)

INVENTORY = Feed(
    "fact_inventory",
    "clean_inventory",
    columns={
        "inventory_id": TEXT,
        "date_id": INT,
        "date": DATE,
        "product_id": TEXT,
        "warehouse_id": TEXT,
        "opening_stock": BIGINT,
        "demand_units": BIGINT,
        "received_units": BIGINT,
        "sold_units": BIGINT,
        "closing_stock": BIGINT,
        "damaged_units": BIGINT,
        "expired_units": BIGINT,
        "stockout_units": BIGINT,
        "stockout_flag": INT,
    },
    metrics={"inventory_value": VALUE, "stockout_rate": RATE},
)

ORDERS = Feed(
    "fact_purchase_orders",
    "clean_purchase_orders",
    columns={
        "po_id": TEXT,
        "date_id": INT,
        "order_date": DATE,
        "supplier_id": TEXT,
        "product_id": TEXT,
        "warehouse_id": TEXT,
        "ordered_quantity": BIGINT,
        "received_quantity": BIGINT,
        "unit_cost": PRICE,
        "reorder_point": PRICE,
        "safety_stock": PRICE,
        "lead_time_days": INT,
        "expected_delivery_date": DATE,
        "order_status": TEXT,
    },
)

SHIPMENTS = Feed(
    "fact_shipments",
    "clean_shipments",
    columns={
        "shipment_id": TEXT,
        "po_id": TEXT,
        "supplier_id": TEXT,
        "product_id": TEXT,
        "warehouse_id": TEXT,
        "store_id": TEXT,
        "shipment_date": DATE,
        "expected_delivery_date": DATE,
        "actual_delivery_date": DATE,
        "ordered_quantity": BIGINT,
        "quantity_shipped": BIGINT,
        "quantity_delivered": BIGINT,
        "damage_units": BIGINT,
        "delivery_delay_days": INT,
        "fill_rate": RATE,
        "on_time_flag": INT,
        "otif_flag": INT,
        "shipping_cost": AMOUNT,
    },
    metrics={"damage_rate": RATE, "late_shipment_flag": INT},
    day_column="actual_delivery_date",
)

LOT_COUNTS = Feed(
    "fact_inventory_aging",
    "clean_aging",
    columns={
        "lot_id": TEXT,
        "shipment_id": TEXT,
        "po_id": TEXT,
        "product_id": TEXT,
        "warehouse_id": TEXT,
        "receipt_date": DATE,
        "expiry_date": DATE,
        "received_units": BIGINT,
        "remaining_units": BIGINT,
        "unit_cost": PRICE,
        "shelf_life_days": INT,
        "analysis_date": DATE,
        "age_days": INT,
        "remaining_shelf_life_days": INT,
        "age_bucket": TEXT,
        "expiry_risk": TEXT,
        "inventory_value": VALUE,
        "expiry_risk_value": VALUE,
    },
    metrics={"inventory_value": VALUE, "expiry_risk_flag": INT},
    day_column="expiry_date",
)

FEEDS = (SALES, INVENTORY, ORDERS, SHIPMENTS, LOT_COUNTS)
FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}

PRODUCTS = Table(
    "dim_product",
    {
        "product_id": TEXT,
        "barcode": TEXT,
        "product_name": TEXT,
        "brand": TEXT,
        "category": TEXT,
        "subcategory": TEXT,
        "unit_size": PRICE,
        "unit_of_measure": TEXT,
        "countries": TEXT,
        "packaging": TEXT,
        "shelf_life_days": INT,
        "unit_cost": PRICE,
        "selling_price": PRICE,
    },
)

STORES = Table(
    "dim_store",
    {
        "store_id": TEXT,
        "store_name": TEXT,
        "city": TEXT,
        "state": TEXT,
        "store_type": TEXT,
        "region": TEXT,
        "warehouse_id": TEXT,
    },
    optional=("warehouse_id",),
)

STORE_WAREHOUSES = Table(
    "store_warehouse_mapping", {"store_id": TEXT, "warehouse_id": TEXT}
)

SUPPLIERS = Table(
    "dim_supplier",
    {
        "supplier_id": TEXT,
        "supplier_name": TEXT,
        "supplier_region": TEXT,
        "supplier_type": TEXT,
        "supplier_rating": "decimal(5,2)",
        "contract_type": TEXT,
        "performance_tier": TEXT,
    },
)

WAREHOUSES = Table(
    "dim_warehouse",
    {
        "warehouse_id": TEXT,
        "warehouse_name": TEXT,
        "city": TEXT,
        "state": TEXT,
        "warehouse_type": TEXT,
        "capacity_units": BIGINT,
        "region": TEXT,
    },
)

MASTERS = (PRODUCTS, STORES, SUPPLIERS, WAREHOUSES)

HOLDING_RATES = Table(
    "holding_rates", {"warehouse_id": TEXT, "annual_rate": "decimal(5,2)"}
)

TRANSFER_TARIFFS = Table(
    "transfer_tariffs",
    {
        "tariff_id": BIGINT,
        "from_warehouse_id": TEXT,
        "to_warehouse_id": TEXT,
        "carrier": TEXT,
        "unit_rate": PRICE,
    },
)

PRODUCT_FILES = Table("product_files", {"file_name": TEXT, "body": TEXT})
CATALOG_PAGES = Table("catalog_pages", {"page_no": BIGINT, "body": TEXT})
SERIES_RESPONSES = Table(
    "series_responses", {"series_id": TEXT, "series_name": TEXT, "body": TEXT}
)
