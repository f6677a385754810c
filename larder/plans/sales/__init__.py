"""Reports on revenue, products and demand."""

from larder.plans.sales.demand import (
    assortment_sample,
    expected_demand,
    product_popularity,
)
from larder.plans.sales.estimates import approx_sale_value_quantiles, approx_store_reach
from larder.plans.sales.pricing import (
    average_selling_price,
    discount_impact,
    promotion_uplift,
)
from larder.plans.sales.products import (
    bottom_products,
    category_product_ranking,
    revenue_by_brand,
    revenue_by_category,
    top_products,
)
from larder.plans.sales.trends import (
    daily_revenue_trend,
    monthly_revenue,
    regional_sales_trend,
    running_revenue,
    sales_cube,
)

__all__ = [
    "approx_sale_value_quantiles",
    "approx_store_reach",
    "assortment_sample",
    "average_selling_price",
    "bottom_products",
    "category_product_ranking",
    "daily_revenue_trend",
    "discount_impact",
    "expected_demand",
    "monthly_revenue",
    "product_popularity",
    "promotion_uplift",
    "regional_sales_trend",
    "revenue_by_brand",
    "revenue_by_category",
    "running_revenue",
    "sales_cube",
    "top_products",
]
