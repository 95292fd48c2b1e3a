"""Readers for the silver-layer tables and the declared schemas."""

from factgrid.sources.schemas import (
    FACT_SCHEMA,
    LANDING_SCHEMA,
    PRODUCT_SCHEMA,
    SALES_SCHEMA,
    TYPED_LANDING_SCHEMA,
)
from factgrid.sources.tables import read_csv, read_table, read_view, register_view

__all__ = [
    "FACT_SCHEMA",
    "LANDING_SCHEMA",
    "PRODUCT_SCHEMA",
    "SALES_SCHEMA",
    "TYPED_LANDING_SCHEMA",
    "read_csv",
    "read_table",
    "read_view",
    "register_view",
]
