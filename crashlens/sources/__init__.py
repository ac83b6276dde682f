"""Reading raw tables and writing result tables."""

from crashlens.sources.csv import csv_scan
from crashlens.sources.tables import read_table, require_columns

__all__ = ["csv_scan", "read_table", "require_columns"]
