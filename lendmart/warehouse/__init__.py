"""Warehouse table definitions, documentation and access under a single root directory."""

from lendmart.warehouse.access import DraftWarehouse, Warehouse, is_warehouse

__all__ = ["DraftWarehouse", "Warehouse", "is_warehouse"]
