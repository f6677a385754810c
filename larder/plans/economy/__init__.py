"""Economic time series ingestion and correlation with sales."""

from larder.plans.economy.series import revenue_series_correlation, series_ingest

__all__ = ["revenue_series_correlation", "series_ingest"]
