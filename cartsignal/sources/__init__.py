"""Typed readers, ingestion jobs and writers for the shop tables."""

from cartsignal.sources.schemas import ACTIONS_SCHEMA, PRODUCTS_SCHEMA, REVIEWS_SCHEMA, USERS_RAW_SCHEMA, USERS_SCHEMA
from cartsignal.sources.tables import ShopTables, read_actions, read_products, read_reviews, read_users, read_users_raw

__all__ = [
    "ACTIONS_SCHEMA",
    "PRODUCTS_SCHEMA",
    "REVIEWS_SCHEMA",
    "USERS_RAW_SCHEMA",
    "USERS_SCHEMA",
    "ShopTables",
    "read_actions",
    "read_products",
    "read_reviews",
    "read_users",
    "read_users_raw",
]
