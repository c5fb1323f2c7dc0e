"""Readers and writers: raw tables by name, CSV, label text, Parquet, catalog views."""
from starhouse.sources.raw import RAW_TABLES, read_raw
from starhouse.sources.workspace import work_folder

__all__ = [
    "RAW_TABLES",
    "read_raw",
    "work_folder",
]
