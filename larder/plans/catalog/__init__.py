"""Product catalog jobs: ingest fetched pages and build the product master from them."""

from larder.plans.catalog.intake import catalog_ingest, catalog_ingest_to_target
from larder.plans.catalog.master import (
    product_master_build,
    product_master_upsert,
    product_master_validation,
)

__all__ = [
    "catalog_ingest",
    "catalog_ingest_to_target",
    "product_master_build",
    "product_master_upsert",
    "product_master_validation",
]
