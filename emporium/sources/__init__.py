"""Reading the raw tables and checking that they are there."""

from emporium.sources.schemas import RAW_SCHEMAS, RAW_TABLES
from emporium.sources.tables import RawTables, read_csv_table, read_table

__all__ = ["RAW_SCHEMAS", "RAW_TABLES", "RawTables", "read_table", "read_csv_table"]
