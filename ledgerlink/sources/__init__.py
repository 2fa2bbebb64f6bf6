"""Inputs and outputs: declared schemas, checked loading and result writing."""

from ledgerlink.sources.schemas import ALL_TABLES, TableSpec
from ledgerlink.sources.sinks import latest_run, publish, read_result, write_table
from ledgerlink.sources.tables import CatalogTables, MissingColumnsError, Tables, conform, read_table, register_folder

__all__ = [
    "ALL_TABLES", "TableSpec", "Tables", "conform", "read_table", "MissingColumnsError",
    "CatalogTables", "register_folder", "write_table", "read_result", "latest_run", "publish",
]
