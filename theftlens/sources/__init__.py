"""Reading and writing tables."""

from theftlens.sources.tables import (
    BRANDS,
    CORRECTIONS,
    CSV_LINES,
    LOOKUPS,
    REPORTS,
    bind,
    read_csvs,
    read_table,
    table_path,
)

__all__ = ["BRANDS", "CORRECTIONS", "CSV_LINES", "LOOKUPS", "REPORTS", "bind", "read_csvs",
           "read_table", "table_path"]
