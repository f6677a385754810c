"""Statistical models, each evaluated on holdout data or by goodness of fit."""

from larder.plans.models.categories import catalog_category_model
from larder.plans.models.demand_factors import demand_factor_fit
from larder.plans.models.forecast import demand_forecast
from larder.plans.models.risks import late_delivery_model, stockout_risk_model

__all__ = [
    "catalog_category_model",
    "demand_factor_fit",
    "demand_forecast",
    "late_delivery_model",
    "stockout_risk_model",
]
