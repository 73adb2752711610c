"""Time expressions: axis compression, minute keys and calendar parts.

Raw records are date-shifted into a 120-year window. Silver compresses that
window linearly onto 25 years so that dashboards show plausible dates. The
ratio between the two spans is reduced to lowest terms once, here, and the
mapping is done in exact long arithmetic on whole epoch seconds.

All expressions assume a UTC session (see :func:`vitalake.session.use_utc`).
"""

from __future__ import annotations

from datetime import datetime, timezone
from math import gcd

from pyspark.sql import Column
from pyspark.sql import functions as F

# The raw window and the compressed window: (start, end) as UTC wall times.
AXIS_FROM = ("2100-07-25 00:00:00", "2220-07-26 16:00:00")
AXIS_TO = ("2000-07-25 00:00:00", "2025-07-26 16:00:00")


# A minute key is yyyyMMddHHmm followed by five zeros.
KEY_SCALE = 100_000


def _epoch_seconds(text: str) -> int:
    moment = datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)
    return int(moment.timestamp())


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(a: Column, b: int) -> Column:
    """Integer floor of ``a / b`` for a whole-number column ``a`` and a positive constant ``b``, exact for any size."""
    return F.call_function("div", a - F.pmod(a, F.lit(b)), F.lit(b))


def rescale_time(c: Column | str, old: tuple[str, str] = AXIS_FROM, new: tuple[str, str] = AXIS_TO) -> Column:
    """Map a time or date from the ``old`` window onto the ``new`` one.

    ``new_start + floor((s - old_start) * new_span / old_span)`` seconds, where
    ``s`` is the value's whole epoch seconds (a date counts from midnight UTC).
    There is no clamping, so values outside ``old`` land outside ``new``; null
    stays null; the result never decreases as the input grows.

    Everything is whole-number arithmetic: the distance from ``old_start`` is
    split into full multiples of the reduced ratio's denominator and a rest,
    and only the rest is multiplied before dividing.
    """
    old_start, old_end = (_epoch_seconds(t) for t in old)
    new_start, new_end = (_epoch_seconds(t) for t in new)
    common = gcd(new_end - new_start, old_end - old_start)
    num = (new_end - new_start) // common
    den = (old_end - old_start) // common
    seconds = F.unix_seconds(_col(c).cast("timestamp"))
    offset = seconds - F.lit(old_start)
    rest = F.pmod(offset, F.lit(den))
    if num * den >= 2**63:  # the product may not fit a long
        rest = rest.cast("decimal(38,0)")
    shifted = floor_div(offset, den) * F.lit(num) + floor_div(rest * F.lit(num), den)
    return F.timestamp_seconds(F.lit(new_start) + shifted)


def time_key(c: Column | str) -> Column:
    """The 17-digit minute key of a time: yyyyMMddHHmm * 100000; seconds are dropped."""
    t = _col(c)
    digits = (
        F.year(t).cast("long") * 100_000_000
        + F.month(t) * 1_000_000
        + F.dayofmonth(t) * 10_000
        + F.hour(t) * 100
        + F.minute(t)
    )
    return digits * F.lit(KEY_SCALE)


def key_to_minute_start(key: Column | str) -> Column:
    """The UTC timestamp at the start of the minute a key names."""
    digits = floor_div(_col(key), KEY_SCALE)

    def part(div: int, mod: int) -> Column:
        return F.pmod(floor_div(digits, div), F.lit(mod)).cast("int")

    return F.make_timestamp(
        floor_div(digits, 100_000_000).cast("int"),
        part(1_000_000, 100),
        part(10_000, 100),
        part(100, 100),
        part(1, 100),
        F.lit(0),
    )


def key_to_epoch_minute(key: Column | str) -> Column:
    """Whole minutes since 1970-01-01 00:00 UTC of the minute a key names."""
    return floor_div(F.unix_seconds(key_to_minute_start(key)), 60)


def calendar_columns(t: Column | str) -> dict[str, Column]:
    """Calendar parts of the time dimension, from a minute-start timestamp."""
    t = _col(t)
    return {
        "year": F.year(t),
        "month": F.month(t),
        "day_of_month": F.dayofmonth(t),
        "hour": F.hour(t),
        "minute": F.minute(t),
        "hour_minute": F.date_format(t, "HH:mm"),
        "full_datetime": t,
    }
