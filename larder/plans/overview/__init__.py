"""Management reports that span multiple business areas."""

from larder.plans.overview.costs import supply_chain_costs
from larder.plans.overview.distributions import value_distributions
from larder.plans.overview.kpis import executive_kpis

__all__ = ["executive_kpis", "supply_chain_costs", "value_distributions"]
