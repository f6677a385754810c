"""Test reports on small inputs against hand-calculated results, independently of any SQL."""

from datetime import date, timedelta

import pytest

from larder.plans import catalog, inventory, lots, overview, purchasing, sales
from tests.support import collect_sorted_tuples, write_tables

PRODUCT_WAREHOUSE_KEY = {"product_id": "P", "warehouse_id": "W"}
MASTER_DATA = {
    "dim_product": [
        {
            "product_id": product_id,
            "category": category,
            "unit_cost": 2,
            "shelf_life_days": 10,
        }
        for product_id, category in zip("PQR", ["Food", None, "Food"])
    ],
    "dim_warehouse": [{"warehouse_id": "W", "region": "North"}],
    "dim_store": [
        {"store_id": "T", "warehouse_id": "W", "region": "North", "store_type": "Kiosk"}
    ],
    "dim_supplier": [
        dict(supplier_id=supplier_id, supplier_region="North", performance_tier="Good")
        for supplier_id in "SUV"
    ],
}
JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)


def make_date(day):
    """Convert a day number to a date, where day 1 is 2025-01-01."""
    return JANUARY + timedelta(day - 1)


def make_sale(day, units, **overrides):
    return {
        **PRODUCT_WAREHOUSE_KEY,
        "store_id": "T",
        "date": make_date(day),
        "quantity_sold": units,
        **overrides,
    }


def count(day, **overrides):
    return {**PRODUCT_WAREHOUSE_KEY, "date": make_date(day), **overrides}


def load(expected_day, actual_day, units=10, **overrides):
    quantities = dict(
        ordered_quantity=units, quantity_shipped=units, quantity_delivered=units
    )
    dates = {
        "expected_delivery_date": make_date(expected_day),
        "actual_delivery_date": make_date(actual_day),
    }
    return {
        **PRODUCT_WAREHOUSE_KEY,
        "supplier_id": "S",
        **dates,
        **quantities,
        **overrides,
    }


def make_purchase_order(po_id, day, units):
    terms = {
        "ordered_quantity": units,
        "unit_cost": 2,
        "reorder_point": 0,
        "safety_stock": 0,
    }
    return {
        **PRODUCT_WAREHOUSE_KEY,
        "po_id": po_id,
        "supplier_id": "S",
        "order_date": make_date(day),
        **terms,
    }


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a job on the master data and given feeds, generating row IDs."""

    def run_job(job, **feeds):
        id_columns = ["sale_id", "inventory_id", "shipment_id"]
        feeds_with_ids = {
            name: [
                dict.fromkeys(id_columns, row_id) | row
                for row_id, row in enumerate(rows, start=1)
            ]
            for name, rows in feeds.items()
        }
        return collect_sorted_tuples(
            job(spark, write_tables(tmp_path, **MASTER_DATA, **feeds_with_ids))
        )

    return run_job


def test_waste_projection_distinguishes_zero_demand_from_missing_inventory(run):
    # On day 6, lots received on days 1 and 4 expire in 5 and 8 days. P sells 2 units per day.
    shipments = [load(1, 1, 12, product_id=product_id) for product_id in "PQR"] + [
        load(4, 4, 7)
    ]
    inventory_rows = [
        count(5, demand_units=1),
        count(6, demand_units=3),
        count(6, product_id="Q"),
    ]
    assert run(
        lots.expiry_waste_projection,
        fact_shipments=shipments,
        fact_inventory=inventory_rows,
    ) == [
        ("P", "W", make_date(11), 5, 12, 2, 4, True),
        ("P", "W", make_date(14), 8, 7, 1, 2, True),
        ("Q", "W", make_date(11), 5, 12, 12, 24, True),
        ("R", "W", make_date(11), 5, 12, None, None, False),
    ]


def test_tier_audit_uses_inclusive_thresholds_and_labels_suppliers_below_lowest_tier(
    run,
):
    shipments = [
        load(5, 5, 1000, quantity_shipped=980, damage_units=4),
        load(5, 5, 1000, supplier_id="U", damage_units=20),
        load(5, 6, supplier_id="V"),
    ]
    assert run(purchasing.supplier_tier_audit, fact_shipments=shipments) == [
        ("S", 1, 0.98, 4 / 980, 0, "Good", "Excellent"),
        ("U", 1, 1, 0.02, 0, "Good", "Average"),
        ("V", 1, 1, 0, 1, "Good", "Below Poor"),
    ]


def test_continuity_audit_uses_recounts_and_skips_date_gaps(run):
    stock_levels = [
        (1, 0, 99),
        (1, 0, 10),
        (2, 10, 8),
        (3, 5, 5),
        (6, 50, 40),
        (7, 41, 0),
    ]
    inventory_rows = [
        count(day, opening_stock=opening, closing_stock=closing)
        for day, opening, closing in stock_levels
    ]
    assert run(inventory.stock_continuity_audit, fact_inventory=inventory_rows) == [
        ("P", "W", make_date(1), make_date(7), 5, 2, 2, -3 + 1)
    ]


def test_sales_cube_distinguishes_null_category_from_subtotal(run):
    sales_rows = [make_sale(1, 2, sales_amount=10), make_sale(400, -1, sales_amount=-5)]
    sales_rows += [
        make_sale(2, 4, product_id="Q"),
        make_sale(1, 9, store_id="ghost"),
        make_sale(1, 9, date=None),
    ]
    cube_rows = run(sales.sales_cube, fact_sales=sales_rows)
    assert len(cube_rows) == 4 * (3 + 2 + 2 + 1)
    assert [row for row in cube_rows if row[0] in (7, 11, 15)] == [
        (7, 2025, None, None, None, 2, 10, 6, 2),
        (7, 2026, None, None, None, 1, -5, -1, 1),
        (11, None, None, None, None, 1, 0, 4, 1),
        (11, None, "Food", None, None, 2, 5, 1, 1),
        (15, None, None, None, None, 3, 5, 5, 2),
    ]


def test_supplier_scorecard_computes_expected_metrics(run):
    # Lead times are 2 and 6 days; the shipment delivered before its order date is excluded.
    # Freight is 500 plus 1.50 per unit.
    shipments = [load(5, 5, po_id="A"), load(5, 9, po_id="A", damage_units=3)]
    shipments += [load(5, 1, po_id="A", quantity_shipped=4)]
    orders = [
        make_purchase_order("A", 3, 30),
        make_purchase_order("B", 3, 5),
        make_purchase_order("void", 3, 0),
    ]
    scores = run(
        purchasing.supplier_scorecard,
        fact_shipments=shipments,
        fact_purchase_orders=orders,
    )
    assert scores[0] == ("S", 2, 70, 3, 1536, 2 / 3, 1 / 3, 21 / 30, 3 / 24, 4, 6)
    assert scores[1:] == [
        (supplier_id, 0, 0, 0, 0, *[None] * 6) for supplier_id in "UV"
    ]


def test_late_delivery_window_includes_due_date_and_excludes_delivery_date(run):
    stockout_units_by_day = {2: 100, 3: 1, 4: 0, 6: 20, 7: 300}
    inventory_rows = [
        count(day, stockout_units=units) for day, units in stockout_units_by_day.items()
    ]
    shipments = [load(3, 7), load(6, 8), load(5, 5), load(20, 22)]
    assert run(
        inventory.late_delivery_stockouts,
        fact_shipments=shipments,
        fact_inventory=inventory_rows,
    ) == [
        (1, "1", "S", 4, 3, 2, 21),
        (2, "2", "S", 2, 2, 2, 320),
        (4, "4", "S", 2, 0, 0, 0),
    ]


def test_executive_kpis_include_months_from_any_source(run):
    assert run(
        overview.executive_kpis,
        fact_sales=[
            make_sale(1, 3, sales_amount=9),
            make_sale(31, -1, sales_amount=-3),
        ],
        fact_inventory=[count(2, demand_units=8, stockout_units=2)],
        fact_purchase_orders=[make_purchase_order("A", 3, 30)],
        fact_shipments=[load(40, 40), load(31, 32, damage_units=5)],
    ) == [
        (JANUARY, 6, 2, 2, 0.25, 1, 60, 0, 0, None, None, None),
        (FEBRUARY, 0, 0, 0, 0, 0, 0, 2, 1030, 0.75, 0.5, 0.5),
    ]


def test_reconciliation_sums_absolute_daily_differences(run):
    assert run(
        inventory.stock_feed_reconciliation,
        fact_sales=[make_sale(1, 5), make_sale(2, 1), make_sale(32, 4)],
        fact_inventory=[
            count(day, demand_units=units) for day, units in [(1, 99), (1, 1), (2, 5)]
        ],
        fact_shipments=[load(3, 3)],
    ) == [
        ("P", "W", JANUARY, 2, 1, 6, 6, 8, 0, 10, 10),
        ("P", "W", FEBRUARY, 0, 1, 0, 4, 4, 0, 0, 0),
    ]


def test_demand_pattern_thresholds_are_inclusive(run):
    # P has demand sizes 3 and 17, giving a squared coefficient of variation of 0.49.
    # Q has 25 intervals in 33 days, giving an average demand interval of 1.32.
    sales_rows = [
        make_sale(1, 3),
        make_sale(2, 17),
        make_sale(3, -4),
        make_sale(1, 1, product_id="R"),
    ]
    sales_rows += [make_sale(day, 5, product_id="Q") for day in [*range(1, 26), 34]]
    assert run(inventory.demand_patterns, fact_sales=sales_rows) == [
        ("P", "W", 2, 20, 1, 1, 0.49, "erratic"),
        ("Q", "W", 26, 130, 1.32, 9, 0, "intermittent"),
        ("R", "W", 1, 1, None, None, None, "single"),
    ]


def test_catalog_ingest_ignores_products_encoded_as_json_strings(run):
    body = r'{"products": ["{\"code\": \"1\"}", {"code": "2", "product_name": "say \"hi\""}]}'
    ingested_rows = run(
        catalog.catalog_ingest, catalog_pages=[{"page_no": 1, "body": body}]
    )
    assert [row[0] for row in ingested_rows] == ["2"]
