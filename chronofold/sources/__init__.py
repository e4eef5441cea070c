"""Typed readers of the raw feeds and their landing jobs."""

from chronofold.sources.tables import (
    SCHEMAS,
    read_table,
    signed_in_events,
    table_path,
    with_event_time,
)

__all__ = ["SCHEMAS", "read_table", "signed_in_events", "table_path", "with_event_time"]
