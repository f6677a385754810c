"""ETL jobs that transform raw feeds into validated, published tables."""

from larder.plans.etl.calendar import date_dimension, trading_calendar
from larder.plans.etl.periods import fact_period_read, stored_fact
from larder.plans.etl.publishing import database_export, star_schema_publish

__all__ = [
    "database_export",
    "date_dimension",
    "fact_period_read",
    "star_schema_publish",
    "stored_fact",
    "trading_calendar",
]
