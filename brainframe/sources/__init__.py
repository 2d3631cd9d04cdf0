"""Readers and writers for the study tables, folder scans and text reports."""

from brainframe.sources.listing import scan_files
from brainframe.sources.region_stats import parse_region_stats, read_region_stats, region_reports
from brainframe.sources.tables import cached_table, read_csv_table, read_table, write_table

__all__ = ["read_table", "read_csv_table", "write_table", "cached_table", "scan_files", "parse_region_stats",
           "read_region_stats", "region_reports"]
