"""Readers and writers: parquet listing tables, CSV files and shop CSV exports."""

from tabreg.sources.tables import read_table
from tabreg.sources.csv import csv_scan, schema_report, write_csv

__all__ = ["read_table", "csv_scan", "schema_report", "write_csv"]
