"""Column expressions shared by the operators."""

from tabreg.functions.columns import (
    hash_bucket,
    is_missing,
    parse_year_text,
    percent_error,
    truncate_to_int,
    valid_number,
)

__all__ = [
    "hash_bucket",
    "is_missing",
    "parse_year_text",
    "percent_error",
    "truncate_to_int",
    "valid_number",
]
