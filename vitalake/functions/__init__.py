"""Column expressions shared by the jobs."""

from vitalake.functions.text import trim_spaces, trim_columns
from vitalake.functions.timeline import (
    AXIS_FROM,
    AXIS_TO,
    calendar_columns,
    key_to_minute_start,
    key_to_epoch_minute,
    rescale_time,
    time_key,
)

__all__ = [
    "AXIS_FROM",
    "AXIS_TO",
    "calendar_columns",
    "key_to_epoch_minute",
    "key_to_minute_start",
    "rescale_time",
    "time_key",
    "trim_columns",
    "trim_spaces",
]
