"""Business rules and constants used for planning and classification."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from fractions import Fraction

# Date range of the reporting calendar.
CALENDAR_START = date(2024, 1, 1)
CALENDAR_END = date(2027, 12, 31)

# Default seed for all random sampling.
DEFAULT_SEED = 42

# Catalog keywords for each business category. The first match determines the category.
CATEGORY_KEYWORDS = {
    "Food & Beverages": (
        "beverages",
        "drinks",
        "juices",
        "juice",
        "water",
        "tea",
        "coffee",
    ),
    "Packaged Foods": (
        "snacks",
        "biscuits",
        "cookies",
        "chocolates",
        "chocolate",
        "cereals",
        "breakfast cereals",
        "sauces",
        "sauce",
        "pasta",
        "noodles",
        "chips",
    ),
    "Personal Care": (
        "shampoo",
        "hair care",
        "skin care",
        "soap",
        "toothpaste",
        "deodorants",
        "deodorant",
    ),
    "Household Care": (
        "detergents",
        "detergent",
        "cleaning products",
        "dishwashing",
        "dishwasher",
    ),
}
UNMAPPED_CATEGORY = "Unmapped"

# Maps units of measure on packaging to their normalized form, in priority order.
PACK_UNITS = {"kg": "kg", "mg": "mg", "g": "g", "l": "L", "ml": "ml", "cl": "cl"}

# Demand model: baseline units per sales line and the multipliers applied to it.
BASE_DEMAND_UNITS = 20
CATEGORY_DEMAND_FACTORS = {
    "Food & Beverages": 1.25,
    "Packaged Foods": 1.15,
    "Personal Care": 0.85,
    "Household Care": 0.75,
}
STORE_TYPE_DEMAND_FACTORS = {
    "Hypermarket": 1.80,
    "Supermarket": 1.40,
    "Modern Trade": 1.25,
    "General Trade": 0.90,
    "Convenience Store": 0.65,
}
REGION_DEMAND_FACTORS = {"West": 1.15, "North": 1.05, "South": 1.10, "East": 0.90}
MONTH_DEMAND_FACTORS = (
    0.95,
    0.90,
    1.00,
    1.05,
    1.10,
    1.00,
    0.95,
    1.00,
    1.05,
    1.25,
    1.35,
    1.20,
)
WEEKEND_DEMAND_FACTOR = 1.20
PROMOTION_DEMAND_FACTOR = 1.30

# Demand classification thresholds, scaled by 100: the average demand interval (ADI) in days for
# intermittent demand, and the squared coefficient of variation for erratic demand
# (Syntetos, Boylan and Croston, 2005).
INTERMITTENT_INTERVAL = 132
ERRATIC_VARIATION = 49


@dataclass(frozen=True)
class Tier:
    """A supplier tier with its share of suppliers and expected lead time and fill rate ranges."""

    percent_of_suppliers: int
    lead_days_range: tuple[int, int]
    fill_range: tuple[Decimal, Decimal]

    @property
    def lead_time_days(self) -> int:
        """Midpoint of the lead time range, rounded up."""
        return (sum(self.lead_days_range) + 1) // 2

    @property
    def fill(self) -> Decimal:
        """Midpoint of the fill rate range."""
        return sum(self.fill_range) / 2


# Supplier tiers from best to worst. Unknown tiers default to Average.
TIERS = {
    "Excellent": Tier(20, (3, 7), (Decimal("0.97"), Decimal("1.00"))),
    "Good": Tier(30, (5, 10), (Decimal("0.94"), Decimal("0.99"))),
    "Average": Tier(35, (7, 14), (Decimal("0.88"), Decimal("0.96"))),
    "Poor": Tier(15, (10, 21), (Decimal("0.75"), Decimal("0.92"))),
}
DEFAULT_TIER = TIERS["Average"]

# Delivery targets per tier: fill rate (shipped / ordered units), damage rate (damaged / shipped
# units) and late rate (late / total loads).
DELIVERY_STANDARDS = {
    "Excellent": (Decimal("0.98"), Decimal("0.005"), Decimal("0.04")),
    "Good": (Decimal("0.95"), Decimal("0.010"), Decimal("0.08")),
    "Average": (Decimal("0.91"), Decimal("0.020"), Decimal("0.15")),
    "Poor": (Decimal("0.85"), Decimal("0.035"), Decimal("0.25")),
}
BELOW_ALL_TIERS = "Below Poor"

# Open orders have no receipts yet. Closed orders missing a received quantity use ASSUMED_FILL.
OPEN_ORDER_STATUSES = ("Pending", "In Transit")
ASSUMED_FILL = Decimal("0.9")

# No further receipts are expected for orders with these statuses.
CLOSED_ORDER_STATUSES = ("Received", "Cancelled")


@dataclass(frozen=True)
class ReorderPolicy:
    """A periodic-review purchasing policy. Day counts are days of average demand."""

    review_days: int = 7
    safety_percent: int = 20
    warning_days: int = 5
    coverage_days: int = 30
    max_order_days: int = 60
    min_order_units: int = 100


@dataclass(frozen=True)
class StockPolicy:
    """Opening stock settings and daily damage rate for each product-location pair."""

    opening_days: int = 15
    min_opening_units: int = 10
    assumed_daily_demand: int = 10
    daily_damage: Fraction = Fraction("0.002")


# Freight tariff: a fee per load plus a rate per unit that depends on the lane.
FREIGHT_BASE_FEE = Decimal("500")
FREIGHT_PER_UNIT = {
    "Local": Decimal("1.50"),
    "Regional": Decimal("2.50"),
    "National": Decimal("4.00"),
}

# Maps each supplier region to the warehouse regions it ships to at the Regional rate.
REGIONAL_LANES = {
    "West": ("North", "South", "East"),
    "North": ("West", "South"),
    "South": ("West", "North"),
    "East": ("West", "North"),
}

# Lot age buckets keyed by inclusive upper bound in days, plus the bucket for older lots.
AGE_BUCKETS = {30: "0-30 Days", 60: "31-60 Days", 90: "61-90 Days", 180: "91-180 Days"}
OLDEST_AGE_BUCKET = "180+ Days"

# Expiry risk levels keyed by maximum percent of shelf life remaining. Anything higher is LOW.
EXPIRY_RISKS = {0: "EXPIRED", 10: "CRITICAL", 25: "HIGH", 50: "MEDIUM"}
AT_RISK = ("EXPIRED", "CRITICAL", "HIGH")
