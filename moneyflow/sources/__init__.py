"""Readers, ingest and change-feed jobs, and sinks."""

from moneyflow.sources.tables import SCHEMAS, Tables, read_table

__all__ = ["SCHEMAS", "Tables", "read_table"]
