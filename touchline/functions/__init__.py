"""Column expressions shared by the table builders."""

from touchline.functions.columns import (
    base_name,
    batch_of,
    clock_seconds,
    element,
    file_match_id,
    iso_date,
    name_of,
    safe_ratio,
)

__all__ = [
    "base_name",
    "batch_of",
    "clock_seconds",
    "element",
    "file_match_id",
    "iso_date",
    "name_of",
    "safe_ratio",
]
