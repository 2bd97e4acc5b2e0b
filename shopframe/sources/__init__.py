"""Readers, conformed ingest, CSV import and flat-file exports."""

from shopframe.sources.tables import SCHEMAS, SHOP_TABLES, Tables, read_table

__all__ = ["SCHEMAS", "SHOP_TABLES", "Tables", "read_table"]
