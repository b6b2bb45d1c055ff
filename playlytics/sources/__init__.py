"""Readers and writers: raw feeds (XML, CSV), stored tables (Parquet) and reports (CSV)."""
from playlytics.sources.tables import read_lookup, read_table
from playlytics.sources.sinks import (
    overwrite_partition,
    read_enriched,
    read_report_csv,
    write_enriched,
    write_report_csv,
)

__all__ = [
    "read_lookup",
    "read_table",
    "overwrite_partition",
    "read_enriched",
    "read_report_csv",
    "write_enriched",
    "write_report_csv",
]
