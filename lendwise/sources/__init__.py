"""Readers and writers: the loan tables as Parquet, and headed CSV exports."""

from lendwise.sources.tables import read_table, stream_table
from lendwise.sources.csv_io import read_application_csv, read_csv, write_csv

__all__ = ["read_table", "stream_table", "read_csv", "read_application_csv", "write_csv"]
