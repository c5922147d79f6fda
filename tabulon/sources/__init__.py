"""Sources and sinks: stored tables, delimited text, literal rows, views and tables."""

from .sinks import publish_table, publish_view, qualified
from .tables import read_table, table_location
from .text import (inline_table, scan_csv_inferred, scan_csv_strings, scan_declared,
                   scan_headerless, scan_positions)

__all__ = [
    "publish_table", "publish_view", "qualified", "read_table",
    "table_location", "inline_table", "scan_csv_inferred", "scan_csv_strings",
    "scan_declared", "scan_headerless", "scan_positions",
]
