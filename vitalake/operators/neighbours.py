"""The nearest earlier or later value of a row's group, for groups of any length.

A window over a whole group sorts all its rows in one task, which a patient or
stay with a third of all rows would not survive. Here each group is cut into
slices along its order (days, say): windows run within slices, and what crosses
their borders comes from a table of one row per slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SLICE = "_nr_slice"


def with_nearest(
    rows: DataFrame,
    group: list[str],
    part: Column,
    order: str,
    earlier: dict[str, Column] | None = None,
    later: dict[str, Column] | None = None,
) -> DataFrame:
    """Add a column per name: the last non-null value among the group's ``earlier`` rows, or the first among its ``later`` ones.

    ``order`` is a column without ties in a group, and ``part`` must not decrease
    along it. Null where no such row has a value; a null group is a group of its own.
    """
    wanted = [(name, value, False) for name, value in (earlier or {}).items()] + [(name, value, True) for name, value in (later or {}).items()]
    slices = F.struct(F.struct(*group).alias("group"), part.alias("part"))
    cut = rows.withColumns({_SLICE: slices, **{f"_nr_value_{name}": value for name, value, _ in wanted}})
    ends, crossing, found = [], [], {}
    for name, _, after in wanted:
        value, end = F.col(f"_nr_value_{name}"), f"_nr_end_{name}"
        nearest, direction = (F.min_by, F.desc) if after else (F.max_by, F.asc)
        ends.append(nearest(value, F.when(value.isNotNull(), F.col(order))).alias(end))
        others = Window.partitionBy(f"{_SLICE}.group").orderBy(direction(f"{_SLICE}.part")).rowsBetween(Window.unboundedPreceding, -1)
        crossing.append(F.last(end, ignorenulls=True).over(others).alias(end))
        within = Window.partitionBy(_SLICE).orderBy(direction(order)).rowsBetween(Window.unboundedPreceding, -1)
        found[name] = F.coalesce(F.last(value, ignorenulls=True).over(within), F.col(end))
    borders = cut.groupBy(_SLICE).agg(*ends).select(_SLICE, *crossing)
    return cut.join(borders, _SLICE).select(*rows.columns, *[value.alias(name) for name, value in found.items()])
