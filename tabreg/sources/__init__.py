"""Readers for the tables the study works on."""

from tabreg.sources.tables import (
    CAR_LISTINGS_SCHEMA,
    LISTING_CSV_SCHEMA,
    TEXT_LINE_SCHEMA,
    VALUATIONS_SCHEMA,
    parse_listing_csv_text,
    listing_csv_schema_ddl,
    read_listing_csv,
    read_listing_csv_lines,
    read_table,
    scan_csv,
    scan_table,
)

__all__ = [
    "CAR_LISTINGS_SCHEMA",
    "LISTING_CSV_SCHEMA",
    "TEXT_LINE_SCHEMA",
    "VALUATIONS_SCHEMA",
    "parse_listing_csv_text",
    "listing_csv_schema_ddl",
    "read_listing_csv",
    "read_listing_csv_lines",
    "read_table",
    "scan_csv",
    "scan_table",
]
