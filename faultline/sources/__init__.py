"""Readers for raw inputs and the day-partitioned span table."""

from faultline.sources.tables import SCHEMAS, read_span_events, read_table, table_path

__all__ = ["SCHEMAS", "read_span_events", "read_table", "table_path"]
