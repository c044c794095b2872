"""Catalog tables for the bronze, silver and gold layers, with safe write operations."""

from rosterlake.warehouse.layout import Warehouse, WarehouseConfig
from rosterlake.warehouse.tables import Database, Table

__all__ = ["Database", "Table", "Warehouse", "WarehouseConfig"]
