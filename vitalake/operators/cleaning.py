"""Silver cleaning rules for the four modelled raw tables.

Each table has one rule, applied in a fixed order that matters:

1. an optional patch of known values (the item dictionary's vital ranges),
2. an optional removal of rows equal in every column,
3. removal of rows missing a required field,
4. defaults for missing values, time compression and trimming.

Removal of exact repeats runs *before* defaults and trimming, so rows that
differ only in padding survive it and may become identical afterwards; the
rules keep that on purpose and the quality checks report it.

Every step is row-local except the exact-repeat removal, which is a hash
aggregate over all columns: map-side combining collapses repeated copies
before the shuffle, and the shuffle key (all columns) spreads a hot patient's
rows across partitions.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.functions.text import trim_columns
from vitalake.functions.timeline import rescale_time

# Vital-sign items of the ICU star: heart rate, arterial systolic, diastolic and
# mean pressure, and SpO2.
VITAL_ITEMS = (220045, 220050, 220051, 220052, 220277)

# Normal ranges the pipeline sets for three vital items: itemid -> (low, high).
NORMAL_RANGE_PATCHES = {220045: (60.0, 100.0), 220052: (70.0, 100.0), 220277: (90.0, 100.0)}

# Stands for an unknown normal-range bound in silver and gold.
UNKNOWN_BOUND = -1.0


def patch_rows(df: DataFrame, key: str, patches: dict[object, dict[str, object]]) -> DataFrame:
    """Overwrite columns for listed keys, even where a value exists.

    ``patches`` maps a key value to ``{column: new value}``. Built as one
    projection of ``CASE WHEN`` expressions, so it stays inside whole-stage
    code generation and leaves the source table untouched.
    """
    columns: dict[str, Column] = {}
    for key_value, updates in patches.items():
        for name, value in updates.items():
            current = columns.get(name, F.col(name))
            columns[name] = F.when(F.col(key) == F.lit(key_value), F.lit(value).cast(df.schema[name].dataType)).otherwise(current)
    return df.withColumns(columns)


def patch_normal_ranges(d_items: DataFrame) -> DataFrame:
    """Set the pipeline's normal ranges on the three patched vital items."""
    patches = {item: {"lownormalvalue": lo, "highnormalvalue": hi} for item, (lo, hi) in NORMAL_RANGE_PATCHES.items()}
    return patch_rows(d_items, "itemid", patches)


@dataclass(frozen=True)
class SilverRule:
    """How one raw table becomes silver."""

    table: str
    required: tuple[str, ...]
    dedup: bool
    patch: Callable[[DataFrame], DataFrame] | None = None
    defaults: dict[str, object] = field(default_factory=dict)
    rescaled: tuple[str, ...] = ()
    trimmed: tuple[str, ...] = ()
    # Whether the time compression runs before the required-field check.
    rescale_first: bool = False

    def prepared(self, raw: DataFrame) -> DataFrame:
        """The rows the exact-repeat removal sees (after any patch)."""
        return self.patch(raw) if self.patch else raw

    def deduplicated(self, raw: DataFrame) -> DataFrame:
        prepared = self.prepared(raw)
        return prepared.dropDuplicates() if self.dedup else prepared

    def keys_present(self) -> Column:
        """True where every required field is present."""
        cond = F.lit(True)
        for name in self.required:
            cond = cond & F.col(name).isNotNull()
        return cond

    def apply(self, raw: DataFrame) -> DataFrame:
        df = self.deduplicated(raw)
        if self.rescale_first:
            df = self._rescale(df)
        df = df.dropna(subset=list(self.required)) if self.required else df
        if not self.rescale_first:
            df = self._rescale(df)
        if self.defaults:
            kinds = dict(df.dtypes)
            df = df.withColumns({name: F.coalesce(name, F.lit(value).cast(kinds[name])) for name, value in self.defaults.items()})
        if self.trimmed:
            df = trim_columns(df, list(self.trimmed))
        return df

    def _rescale(self, df: DataFrame) -> DataFrame:
        if not self.rescaled:
            return df
        return df.withColumns({name: rescale_time(name) for name in self.rescaled})


PATIENTS = SilverRule(
    table="patients",
    required=("subject_id", "gender", "anchor_age", "anchor_year"),
    dedup=True,
    rescaled=("dod",),
    trimmed=("gender", "anchor_year_group"),
)

ICUSTAYS = SilverRule(
    table="icustays",
    required=("stay_id", "subject_id", "hadm_id"),
    dedup=True,
    rescale_first=True,
    rescaled=("intime", "outtime"),
    defaults={"first_careunit": "ICU", "last_careunit": "ICU"},
    trimmed=("first_careunit", "last_careunit"),
)

D_ITEMS = SilverRule(
    table="d_items",
    required=("itemid", "label", "linksto", "category"),
    dedup=True,
    patch=patch_normal_ranges,
    defaults={
        "abbreviation": "N/A",
        "unitname": "N/A",
        "param_type": "N/A",
        "lownormalvalue": UNKNOWN_BOUND,
        "highnormalvalue": UNKNOWN_BOUND,
    },
    trimmed=("label", "abbreviation", "linksto", "category", "unitname", "param_type"),
)

# Chart events keep exact repeats: the table is the largest and repeats are
# removed only by the separate full-size dedup job.
CHARTEVENTS = SilverRule(
    table="chartevents",
    required=("subject_id", "stay_id", "itemid"),
    dedup=False,
    defaults={"warning": 0},
    trimmed=("value", "valueuom"),
    rescaled=("charttime", "storetime"),
)

# Outpatient results have no hadm_id, so it is not required.
LABEVENTS = SilverRule(
    table="labevents",
    required=("subject_id", "itemid"),
    dedup=True,
    trimmed=("value", "valueuom"),
    rescaled=("charttime", "storetime"),
)

SILVER_RULES = {rule.table: rule for rule in (PATIENTS, ICUSTAYS, D_ITEMS, CHARTEVENTS, LABEVENTS)}


def silver_patients(patients: DataFrame) -> DataFrame:
    """Drop exact repeats, require key fields, compress the date of death, trim text."""
    return PATIENTS.apply(patients)


def silver_icustays(icustays: DataFrame) -> DataFrame:
    """Drop exact repeats, compress in/out times, require keys, default and trim care units."""
    return ICUSTAYS.apply(icustays)


def silver_d_items(d_items: DataFrame) -> DataFrame:
    """Patch vital ranges, drop exact repeats, require keys, default missing values, trim text."""
    return D_ITEMS.apply(d_items)


def silver_chartevents(chartevents: DataFrame) -> DataFrame:
    """Require keys, default warnings, trim text and compress times; repeats are kept."""
    return CHARTEVENTS.apply(chartevents)


def dedup_chartevents(chartevents: DataFrame) -> DataFrame:
    """Silver chart events with exact raw repeats removed first.

    The removal is a distributed hash aggregate over every column (null equals
    null); nothing is gathered on one machine, and a hot patient's rows are
    spread by the all-column shuffle key.
    """
    return CHARTEVENTS.apply(chartevents.dropDuplicates())
