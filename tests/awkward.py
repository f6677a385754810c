"""Generate a small edge-case dataset with frequent ties, duplicates, nulls and invalid values.

All data is synthetic, including the deliberately corrupted values and JSON.
"""

import json
from datetime import date, timedelta
from pathlib import Path
from random import Random

from larder import schema
from larder.functions.parsing import NULL_MARKERS
from tests.support import write_tables

PRODUCT_IDS = ["P1", "P10", "P2", "p2", "P007", "Pé", "P\uffee", "P😀", "NA"]
STORE_IDS = [f"T{number}" for number in range(9)]
SUPPLIER_IDS = [f"S{number}" for number in range(11)]
WAREHOUSE_IDS = ["W1", "W2", "W10", "w1"]
REGIONS = ["West", "North", "South", "East", "west", None]

DIRTY_NUMBERS = [
    "12 pcs",
    "1,250.00",
    "7d",
    "1.2.3",
    ".",
    "-",
    "१२",
    "0x1F",
    "1_0",
    "Infinity",
    "\t5",
    "5\n",
    " 7 ",
    "+3",
    "-4",
    "2.5",
    "-2.5",
    ".5",
    "5.",
    "1.2e+1",
    "15E-1",
    "0",
    "-0",
    "0.005",
    "1e30",
    "99999999999999999999",
    "2147483648",
]
DIRTY_DATES = [
    "2025-02-30",
    "2026-04",
    "2026-4-05",
    "20260405",
    "0000-01-01",
    "2026-04-05 10:00",
    "TBD",
    " 2026-04-05 ",
    "\t2026-04-05",
    "2026-04-05\n",
]
OUT_OF_RANGE_DATES = [
    "2023-12-31",
    "2028-01-01",
    "0001-01-05",
    "1582-10-10",
    "9999-12-25",
]
DIRTY_TEXTS = [
    " ",
    " P1 ",
    "na",
    " NA",
    'say "hi", twice',
    "two\nlines",
    "back\\slash",
    "ghost",
]
MALFORMED_BODIES = [
    None,
    "",
    " ",
    "<html>busy</html>",
    "null",
    "[]",
    "3",
    '{"status": 0}',
    '{"product": null}',
    '{"product": "gone", "products": "gone", "observations": "gone"}',
    '{"product": [], "products": {}, "observations": {}}',
]


def _generate_masters(rng: Random) -> dict[str, list[dict]]:
    choice = rng.choice
    tiers = ["Excellent", "Good", "Average", "Poor", "good", None]
    shelf_lives = [20, 45, 0, -10, None, 400, 100, 2_000_000_000, 30]
    return {
        "dim_product": [
            {
                "product_id": product_id,
                "barcode": choice([product_id[1:], product_id[1:], "77", None]),
                "product_name": choice(["Tea", "tea", "Soap", "Café", "", None]),
                "brand": choice(["Acme", "acme", "Acme ", "Unknown", None]),
                "category": choice(
                    ["Food & Beverages", "Personal Care", "Other", None]
                ),
                "shelf_life_days": shelf_life,
                "unit_cost": choice(
                    ["2.50", "2.50", "10.01", "7.33", "0", "-1.00", None]
                ),
                "selling_price": choice(["2.50", "12.00", "19.99", "0", None]),
            }
            for product_id, shelf_life in zip(PRODUCT_IDS, shelf_lives)
        ],
        "dim_store": [
            {
                "store_id": store_id,
                "store_type": choice(["Hypermarket", "General Trade", "Kiosk", None]),
                "region": choice(REGIONS),
                "warehouse_id": choice([*WAREHOUSE_IDS, "ghost", None]),
            }
            for store_id in STORE_IDS
        ],
        "dim_supplier": [
            {
                "supplier_id": supplier_id,
                "supplier_region": choice(REGIONS),
                "supplier_rating": choice(["4.50", "4.50", "3.25", "0", "-1.00", None]),
                "performance_tier": choice(tiers),
            }
            for supplier_id in SUPPLIER_IDS
        ],
        "dim_warehouse": [
            {"warehouse_id": warehouse_id, "region": region, "capacity_units": capacity}
            for warehouse_id, region, capacity in zip(
                WAREHOUSE_IDS, ["West", "North", "Central", None], [900, 0, None, 5000]
            )
        ],
    }


def _generate_feed(rng: Random, feed: schema.Feed, num_rows: int) -> list[dict]:
    choice = rng.choice
    text_values = {
        "product_id": [*PRODUCT_IDS, "P1", "P1", "P1"],
        "store_id": STORE_IDS,
        "supplier_id": SUPPLIER_IDS,
        "warehouse_id": [*WAREHOUSE_IDS, "W1", "W1"],
        "po_id": [f"K{number}" for number in range(400)],
        "order_status": [
            "Pending",
            "In Transit",
            "Received",
            "Received",
            "received",
            "Cancelled",
        ],
        "expiry_risk": ["EXPIRED", "CRITICAL", "HIGH", "MEDIUM", "LOW", "high"],
        feed.key: [f"K{number}" for number in range(2 * num_rows)],
    }

    def generate_well_formed_value(name: str, data_type: str, day: date) -> object:
        if data_type == schema.TEXT:
            return choice(text_values.get(name, ["K1", "K2"]))
        if data_type == schema.DATE:
            return day + timedelta(choice([0, 1, 2, 9]) + 200 * (name == "expiry_date"))
        if name == "date_id":
            return choice([f"{day:%Y%m%d}"] * 20 + ["20250230", "20231231", "20240229"])
        if name.endswith("_flag"):
            return choice([0, 1])
        if name in ("discount", "fill_rate"):
            return choice(["0", "0.1", "0.12345", "0.51", "0.99", "1", "15"])
        if name.endswith("_stock"):
            return choice([0, 3, 50, 250, 750, 4000])
        if data_type in (schema.INT, schema.BIGINT):
            return choice([0, 0, 1, 5, 15, 25, 32, 50, 100])
        return choice(["0", "1.25", "10.00", "10.00", "250.005", "575.00"])

    def generate_dirty_value(data_type: str) -> str | None:
        if rng.random() < 0.3:
            return choice([None, *NULL_MARKERS])
        if data_type == schema.DATE:
            return choice(
                DIRTY_DATES + ([] if feed is schema.INVENTORY else OUT_OF_RANGE_DATES)
            )
        return choice(DIRTY_TEXTS if data_type == schema.TEXT else DIRTY_NUMBERS)

    rows = []
    for line_no in rng.sample(range(-(2**40), 2**40), num_rows):
        day = date(2025, 12, 27) + timedelta(30 * rng.randrange(8) + rng.randrange(8))
        values = {
            name: (
                generate_dirty_value(data_type)
                if rng.random() < 0.07
                else generate_well_formed_value(name, data_type, day)
            )
            for name, data_type in feed.columns.items()
        }
        rows.append({schema.LINE_NO: line_no, **values})
    return rows


def _generate_catalog_product(rng: Random) -> dict:
    code = rng.randrange(150)
    options = {
        "code": [
            str(code),
            str(code),
            code,
            f"\u00a0{code} ",
            f"00{code}",
            f"{code} a",
            " ",
            None,
        ],
        "product_name": [
            "Tea",
            " Green\u00a0 tea\r\n",
            "Café\t清香",
            "Soap",
            "\u2003",
            "",
            None,
        ],
        "brands": ["Acme", " Acme,\nOther ", "\u00a0", None],
        "categories": [
            "Steak sauces",
            "HAIR\u00a0 CARE",
            "Dishwashers",
            "thé, teaé, _soap",
            "Plant drinks,Tea",
            "Breakfast  cereals",
            "soap2 chips",
            "Groceries",
            "",
            None,
        ],
        "countries": ["Here", " ", None],
        "quantity": [
            "450g",
            "450 g",
            "6 x 325 ml",
            "1,5\u00a0KG",
            "85 g (0,085 kg)",
            "-2.675 l",
            "kg",
            "3.",
            "33 cl",
            "५ mg",
            "99999999999 mg",
            "1 gé",
            "",
            None,
        ],
        "packaging": ["Jar,\tLid", None],
        "nutriments": [{"sugars_100g": 9.5}],
    }
    included_fields = [name for name in options if rng.random() < 0.95]
    return {name: rng.choice(options[name]) for name in included_fields}


def _generate_body(rng: Random, payload: dict, corruption_rate: float) -> str | None:
    text = json.dumps(payload, indent=2, ensure_ascii=rng.random() < 0.5)
    if rng.random() >= corruption_rate:
        return text
    corrupted_bodies = [
        text[:-1],
        text[: len(text) // 2],
        text + " x",
        text + text,
        f"[{text}]",
    ]
    return rng.choice([*MALFORMED_BODIES, *corrupted_bodies, text.replace('"', "'")])


def _generate_responses(rng: Random) -> dict[str, list[dict]]:
    files = [
        {
            "file_name": rng.choice(
                [f"{number}.json", f"{number}.json.json", f"é{number}"]
            ),
            "body": _generate_body(
                rng, {"product": _generate_catalog_product(rng)}, 0.3
            ),
        }
        for number in range(0, 400, 2)
    ]
    pages = []
    for page_no in range(0, 90, 3):
        products = [None, *(_generate_catalog_product(rng) for _ in range(9)), 5]
        body = _generate_body(
            rng, {"page": page_no, "products": products}, 0.5 * (page_no > 20)
        )
        pages.append({"page_no": page_no, "body": body})

    series = []
    for number in range(24):
        mixed_values = ["1.5", " -2e1 ", "7", 8.25, ".", "NaN", "7d", "1e999", None]
        values = rng.choice([["0.1"], mixed_values])
        days = [
            str(date(2025, 9, 1) + timedelta(rng.randrange(360))) for _ in range(70)
        ]
        observations = [
            {"date": day, "value": rng.choice(values)}
            for day in [*days, *DIRTY_DATES, "2019-12-31", "2020-01-01", None]
        ]
        body = _generate_body(rng, {"observations": [*observations, None]}, 0.4)
        name = rng.choice([f"Index {number}", None])
        series.append({"series_id": f"Z/{number}", "series_name": name, "body": body})
    return {
        "product_files": files,
        "catalog_pages": pages + pages[::4],
        "series_responses": series,
    }


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    rng = Random(seed)
    row_counts = dict(zip(schema.FEEDS, (900, 1200, 250, 600, 200)))
    feeds = {
        feed.name: _generate_feed(rng, feed, num_rows)
        for feed, num_rows in row_counts.items()
    }
    return write_tables(
        data_dir, **_generate_masters(rng), **feeds, **_generate_responses(rng)
    )
