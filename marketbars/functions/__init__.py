"""Column expressions shared by the sources and operators."""

from marketbars.functions.columns import (
    event_instant,
    finite_number,
    floor_millis,
    instant_to_utc,
    is_instant,
    json_integer,
    json_number,
    json_object,
    json_value,
    millis_to_utc,
    utc_to_millis,
    with_parsed,
)

__all__ = [
    "event_instant",
    "finite_number",
    "floor_millis",
    "instant_to_utc",
    "is_instant",
    "json_integer",
    "json_number",
    "json_object",
    "json_value",
    "millis_to_utc",
    "utc_to_millis",
    "with_parsed",
]
