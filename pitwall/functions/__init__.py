"""Column expressions used across the jobs (all built-in Spark functions)."""

from pitwall.functions.numbers import NUMERIC_TEXT, json_double, json_long, json_kind
from pitwall.functions.text import (
    distance_km,
    iso_instant_utc,
    lap_seconds,
    name_normal_form,
    ymd_date,
)

__all__ = [
    "NUMERIC_TEXT", "json_double", "json_long", "json_kind",
    "distance_km", "iso_instant_utc", "lap_seconds", "name_normal_form", "ymd_date",
]
