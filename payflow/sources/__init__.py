"""Readers and writers of the data lake: landed batches, zones and table folders."""

from payflow.sources.lake import (
    SchemaMismatch,
    read_csv_batches,
    read_landed_csv,
    read_raw_batches,
    read_table,
    write_csv_batches,
    write_zone,
)

__all__ = [
    "SchemaMismatch", "read_csv_batches", "read_landed_csv", "read_raw_batches", "read_table",
    "write_csv_batches", "write_zone",
]
