"""Runnable jobs: each takes a session and the folder of raw source tables.

A job reads the raw tables it needs (``<folder>/<table>.parquet``), writes
what it must write into the layered lake of the run (see
:func:`vitalake.session.lake_root`) and returns its result as a
DataFrame, usually read back from what it wrote.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.operators import cleaning, quality, star as star_ops
from vitalake.operators.cleaning import SILVER_RULES
from vitalake.operators.expectations import check_tables
from vitalake.operators.hospital_facts import fact_admissions, fact_outpatient_measurements
from vitalake.operators.hourly_series import stay_hours
from vitalake.operators.labs import fact_lab_results
from vitalake.operators.profiling import (
    distinct_subjects_per_item_approx,
    readings_per_item,
    split_column_profile,
    split_column_quantiles,
)
from vitalake.operators.risk_model import fit_risk_model, load_model, prediction_quality
from vitalake.operators.stay_features import VITAL_NAMES, icu_stay_features
from vitalake.plans import reports
from vitalake.plans.reports import Star
from vitalake.session import lake_root, run_started_at, use_utc
from vitalake.sources.ingest import (
    DEFAULT_SOURCE_SYSTEM,
    LINEAGE_COLUMNS,
    audit_frame,
    audit_totals,
    bronze_ingest,
    bronze_ingest_many,
)
from vitalake.sources.lake import Lake, export_csv, read_csv_export
from vitalake.sources.raw import RawTables
from vitalake.streaming import alerts, cdc
from vitalake.streaming import jobs as stream_jobs
from vitalake.streaming.history import row_versions

log = logging.getLogger(__name__)

# Raw tables a full bronze load copies, in load order.
RAW_TABLES = ("patients", "admissions", "icustays", "d_items", "chartevents", "labevents", "omr")
# Tables the batch refresh carries from bronze through silver.
MODELLED_TABLES = ("patients", "icustays", "d_items", "chartevents")
# Gold table names, as reports and SQL read them.
GOLD_TABLES = ("dim_patient", "dim_icu_stay", "dim_event_type", "dim_time", "fact_icu_vital_sign_event")

# The moment the item dictionary is shown as of: 2026-03-15 00:00:00 UTC in epoch ms.
STATE_AS_OF_MS = 1773532800000


class Workspace:
    """Raw sources plus the lake of one job run."""

    def __init__(self, spark: SparkSession, source_folder: str, root: str | None = None):
        use_utc(spark)
        self.spark = spark
        self.raw = RawTables(spark, source_folder)
        self.root = root or lake_root(spark)
        self.lake = Lake(spark, self.root)
        self.started = run_started_at()
        self._database: str | None = None

    def table_name(self, name: str) -> str:
        """``name`` inside this run's own catalog namespace (made on first use)."""
        if self._database is None:
            suffix = "".join(ch if ch.isalnum() else "_" for ch in self.root.rstrip("/").rsplit("-", 1)[-1])
            self._database = f"lake_{suffix}"
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self._database} LOCATION '{self.root}/catalog'")
        return f"{self._database}.{name}"

    def silver(self, table: str, source: DataFrame | None = None) -> DataFrame:
        return SILVER_RULES[table].apply(source if source is not None else self.raw.table(table))

    def readings(self) -> DataFrame:
        """Fact rows without IDs (for reports that do not show the ID)."""
        return star_ops.vital_readings(self.silver("chartevents"))

    def fact(self) -> DataFrame:
        return star_ops.fact_vital_signs(self.silver("chartevents"))

    def dims(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        return (
            star_ops.dim_patient(self.silver("patients")),
            star_ops.dim_icu_stay(self.silver("icustays")),
            star_ops.dim_event_type(self.silver("d_items")),
        )

    def star(self) -> Star:
        patients, stays, events = self.dims()
        return Star(self.readings(), patients, stays, events)

    def messages(self) -> DataFrame:
        return self.raw.table("cdc_messages")

    def message_stream(self, max_files_per_trigger: int | None = None) -> DataFrame:
        return stream_jobs.message_stream(self.spark, f"{self.raw.path('cdc_messages')}*", max_files_per_trigger)


def _write_read(ws: Workspace, df: DataFrame, layer: str, name: str, **layout) -> DataFrame:
    """Replace a lake table (logging its row count and time) and read it back."""
    ws.lake.overwrite_counted(df, layer, name, **layout)
    return ws.lake.read(layer, name)


# -- silver ------------------------------------------------------------------


def silver_patients_job(spark: SparkSession, source_folder: str) -> DataFrame:
    """Clean raw patients into the silver patients table."""
    ws = Workspace(spark, source_folder)
    return _write_read(ws, ws.silver("patients"), "silver", "patients")


def silver_icustays_job(spark: SparkSession, source_folder: str) -> DataFrame:
    """Clean raw ICU stays into the silver icustays table."""
    ws = Workspace(spark, source_folder)
    return _write_read(ws, ws.silver("icustays"), "silver", "icustays")


def silver_d_items_job(spark: SparkSession, source_folder: str) -> DataFrame:
    """Clean the raw item dictionary into silver; the raw table is left as it is."""
    ws = Workspace(spark, source_folder)
    return _write_read(ws, ws.silver("d_items"), "silver", "d_items")


def silver_chartevents_job(spark: SparkSession, source_folder: str) -> DataFrame:
    """Clean raw chart events into silver, keeping exact repeats."""
    ws = Workspace(spark, source_folder)
    return _write_read(ws, ws.silver("chartevents"), "silver", "chartevents")


def silver_labevents_job(spark: SparkSession, source_folder: str) -> DataFrame:
    """Clean raw lab results into the silver labevents table."""
    ws = Workspace(spark, source_folder)
    return _write_read(ws, ws.silver("labevents"), "silver", "labevents")


def lab_abnormal_flags_job(spark: SparkSession, source_folder: str) -> DataFrame:
    """Per patient and lab item, results below, within and above their own reference range."""
    return reports.lab_abnormal_flags(Workspace(spark, source_folder).silver("labevents"))


def dedup_chartevents_job(spark: SparkSession, source_folder: str) -> DataFrame:
    """Silver chart events with exact raw repeats removed, at full size."""
    ws = Workspace(spark, source_folder)
    return _write_read(ws, cleaning.dedup_chartevents(ws.raw.table("chartevents")), "silver", "chartevents")


# -- gold --------------------------------------------------------------------


def dim_patient_job(spark: SparkSession, source_folder: str) -> DataFrame:
    """Build and replace the gold patient dimension."""
    ws = Workspace(spark, source_folder)
    return _write_read(ws, ws.dims()[0], "gold", "dim_patient")


def dim_icu_stay_job(spark: SparkSession, source_folder: str) -> DataFrame:
    """Build and replace the gold ICU stay dimension."""
    ws = Workspace(spark, source_folder)
    return _write_read(ws, ws.dims()[1], "gold", "dim_icu_stay")


def dim_event_type_job(spark: SparkSession, source_folder: str) -> DataFrame:
    """Build and replace the gold vital event-type dimension."""
    ws = Workspace(spark, source_folder)
    return _write_read(ws, ws.dims()[2], "gold", "dim_event_type")


def write_dim_time(ws: Workspace, fact: DataFrame) -> DataFrame:
    """Write the minute dimension over the fact's key range, by year and month."""
    dim = star_ops.dim_time_for_fact(ws.spark, fact)
    # generated in time order, so each task covers a run of whole months: no shuffle needed
    ws.lake.overwrite(dim, "gold", "dim_time", partition_by=["year", "month"], sort_within=["timekey"], clustered=True)
    return ws.lake.read("gold", "dim_time").select(*star_ops.DIM_TIME_COLUMNS)


def dim_time_job(spark: SparkSession, source_folder: str) -> DataFrame:
    """Build the minute time dimension spanning exactly the fact's minute keys."""
    ws = Workspace(spark, source_folder)
    return write_dim_time(ws, ws.readings())


def write_fact(ws: Workspace, fact: DataFrame) -> DataFrame:
    """Write the gold fact, each file sorted by subject and stay for row-group skipping."""
    sorted_fact = fact.sortWithinPartitions("subject_id", "stay_id")
    ws.lake.overwrite(sorted_fact, "gold", "fact_icu_vital_sign_event")
    return ws.lake.read("gold", "fact_icu_vital_sign_event")


def fact_vital_signs_job(spark: SparkSession, source_folder: str) -> DataFrame:
    """Build and replace the gold vital-sign fact with dense IDs."""
    ws = Workspace(spark, source_folder)
    return write_fact(ws, ws.fact())


def surrogate_key_star_job(spark: SparkSession, source_folder: str) -> DataFrame:
    """Give three dimensions integer surrogate keys and point the fact at them."""
    ws = Workspace(spark, source_folder)
    keyed = []
    for (name, key), dim in zip([("patient", "subject_id"), ("stay", "stay_id"), ("event_type", "itemid")], ws.dims(), strict=True):
        ws.lake.overwrite(star_ops.surrogate_keys(dim, key, f"{name}_sk"), "gold", f"dim_{name}_keyed")
        keyed.append((name, key, ws.lake.read("gold", f"dim_{name}_keyed")))
    return _write_read(ws, star_ops.surrogate_keyed_fact(ws.fact(), keyed), "gold", "fact_icu_vital_sign_event_keyed")


def write_lab_fact(ws: Workspace, silver: dict[str, DataFrame] | None = None) -> DataFrame:
    """Build and replace the gold lab fact, each file sorted by subject and stay, from ``silver`` tables (else from raw ones)."""
    labevents, icustays = (silver[name] if silver else ws.silver(name) for name in ("labevents", "icustays"))
    labs = fact_lab_results(labevents, icustays)
    return _write_read(ws, labs.sortWithinPartitions("subject_id", "stay_id"), "gold", "fact_lab_results")


def fact_lab_results_job(spark: SparkSession, source_folder: str) -> DataFrame:
    """Build and replace the gold lab fact: every lab result with its ICU stay."""
    return write_lab_fact(Workspace(spark, source_folder))


def fact_admissions_job(spark: SparkSession, source_folder: str) -> DataFrame:
    """Build and replace the gold admission fact: length, intensive care, outcome, days to the next admission."""
    ws = Workspace(spark, source_folder)
    return _write_read(ws, fact_admissions(ws.raw.table("admissions"), ws.silver("icustays")), "gold", "fact_admissions")


def fact_outpatient_measurements_job(spark: SparkSession, source_folder: str) -> DataFrame:
    """Build and replace the gold outpatient fact, with text results read as numbers."""
    ws = Workspace(spark, source_folder)
    return _write_read(ws, fact_outpatient_measurements(ws.raw.table("omr")), "gold", "fact_outpatient_measurements")


def write_stay_features(ws: Workspace) -> DataFrame:
    """Build and replace the gold feature table."""
    tables = [ws.raw.table(name) for name in ("admissions", "chartevents", "labevents")]
    return _write_read(ws, icu_stay_features(ws.raw.table("icustays"), ws.dims()[0], *tables), "gold", "icu_stay_features")


def icu_stay_features_job(spark: SparkSession, source_folder: str) -> DataFrame:
    """Build and replace the features of every ICU stay: patient, first day, outcome."""
    return write_stay_features(Workspace(spark, source_folder))


#: What the mortality model looks at.
RISK_FEATURES = ("age", "male", *VITAL_NAMES, "labs", "abnormal_labs")


def icu_mortality_model_job(spark: SparkSession, source_folder: str) -> DataFrame:
    """Fit and store a model of death in hospital, and score every stay with it.

    A fifth of the patients is held out; the model's quality on their stays is
    stored beside it.
    """
    ws = Workspace(spark, source_folder)
    male = F.when(F.col("gender") == "M", 1).when(F.col("gender") == "F", 0)
    training = F.col("died").isNotNull() & (F.pmod("subject_id", F.lit(5)) != 0)
    stays = stored_gold(ws, "icu_stay_features").withColumns({"male": male, "in_training": training})
    model = fit_risk_model(stays.where("in_training"), RISK_FEATURES, "died")
    ws.lake.overwrite(model.save(spark), "gold", "icu_mortality_model")
    scored = _write_read(ws, stays.select("stay_id", "subject_id", "in_training", "died", model.risk().alias("risk")), "gold", "icu_mortality_risk")
    ws.lake.overwrite(prediction_quality(scored.where("NOT in_training"), "died"), "gold", "icu_mortality_quality")
    log.info("mortality model on unseen patients: %s", ws.lake.read("gold", "icu_mortality_quality").first())
    return scored


def low_pressure_warning_job(spark: SparkSession, source_folder: str) -> DataFrame:
    """Fit and store a model that warns of low blood pressure an hour ahead, and score every hour of every stay.

    A fifth of the patients is held out; the model's quality on their hours is stored beside it.
    """
    ws = Workspace(spark, source_folder)
    series = _write_read(ws, stay_hours(ws.raw.table("icustays"), ws.raw.table("chartevents")), "gold", "stay_hours")
    hours = series.withColumn("in_training", F.col("low_next").isNotNull() & (F.pmod("subject_id", F.lit(5)) != 0))
    model = fit_risk_model(hours.where("in_training"), VITAL_NAMES, "low_next")
    ws.lake.overwrite(model.save(spark), "gold", "low_pressure_model")
    scored = _write_read(ws, hours.withColumn("risk", model.risk()), "gold", "low_pressure_warning")
    ws.lake.overwrite(prediction_quality(scored.where("NOT in_training"), "low_next"), "gold", "low_pressure_quality")
    log.info("low-pressure model on unseen patients: %s", ws.lake.read("gold", "low_pressure_quality").first())
    return scored


def stored_low_pressure_warning_job(spark: SparkSession, source_folder: str, lake_folder: str | None = None) -> DataFrame:
    """Score the hours of further stays with the model that an earlier run left in ``lake_folder`` (else the session's lake)."""
    ws = Workspace(spark, source_folder, lake_folder)
    model = load_model(ws.lake.read("gold", "low_pressure_model"), VITAL_NAMES)
    return stay_hours(ws.raw.table("icustays"), ws.raw.table("chartevents")).withColumn("risk", model.risk())


#: How each gold table is made. One that needs another takes it from the lake.
GOLD_BUILDERS: dict[str, Callable[[Workspace], DataFrame]] = {
    "dim_patient": lambda ws: _write_read(ws, ws.dims()[0], "gold", "dim_patient"),
    "dim_icu_stay": lambda ws: _write_read(ws, ws.dims()[1], "gold", "dim_icu_stay"),
    "dim_event_type": lambda ws: _write_read(ws, ws.dims()[2], "gold", "dim_event_type"),
    "fact_icu_vital_sign_event": lambda ws: write_fact(ws, ws.fact()),
    "fact_lab_results": write_lab_fact,
    "icu_stay_features": write_stay_features,
    "dim_time": lambda ws: write_dim_time(ws, stored_gold(ws, "fact_icu_vital_sign_event")),
}


def stored_gold(ws: Workspace, name: str) -> DataFrame:
    """A gold table as the lake holds it; it is built first only if the lake lacks it."""
    if ws.lake.newest("gold", name) is None:
        return GOLD_BUILDERS[name](ws)
    return ws.lake.read("gold", name)


def star_integrity_job(spark: SparkSession, source_folder: str) -> DataFrame:
    """Duplicate natural keys per dimension and fact rows no dimension row serves."""
    ws = Workspace(spark, source_folder)
    fact = ws.readings()
    patients, stays, events = ws.dims()
    times = star_ops.dim_time_for_fact(spark, fact)
    return quality.star_integrity(
        fact,
        [
            ("dim_patient", "subject_id", patients),
            ("dim_icu_stay", "stay_id", stays),
            ("dim_event_type", "itemid", events),
            ("dim_time", "timekey", times),
        ],
    )


def join_diagnostics_job(spark: SparkSession, source_folder: str) -> DataFrame:
    """Why vital readings join to the stay dimension as they do, in one row."""
    ws = Workspace(spark, source_folder)
    left = ws.silver("chartevents").where(F.col("itemid").isin(list(cleaning.VITAL_ITEMS)))
    return quality.join_diagnostics(left, ws.dims()[1], "stay_id")


def write_gold(ws: Workspace, silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write the five gold tables from the four silver tables; returns them read back."""
    patients = star_ops.dim_patient(silver["patients"])
    stays = star_ops.dim_icu_stay(silver["icustays"])
    events = star_ops.dim_event_type(silver["d_items"])
    fact = write_fact(ws, star_ops.fact_vital_signs(silver["chartevents"]))
    return {
        "dim_patient": _write_read(ws, patients, "gold", "dim_patient"),
        "dim_icu_stay": _write_read(ws, stays, "gold", "dim_icu_stay"),
        "dim_event_type": _write_read(ws, events, "gold", "dim_event_type"),
        "dim_time": write_dim_time(ws, fact),
        "fact_icu_vital_sign_event": fact,
    }


def _row_counts(named: list[tuple[str, DataFrame]]) -> DataFrame:
    """One (table_name, row_count) row per named table, as one lazy union of counts."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in named
    ]
    return reduce(DataFrame.unionByName, parts)


def gold_table_registration_job(spark: SparkSession, source_folder: str) -> DataFrame:
    """Serve the five gold folders under their names and count rows through them."""
    ws = Workspace(spark, source_folder)
    write_gold(ws, {t: ws.silver(t) for t in MODELLED_TABLES})
    register_gold(ws)
    return _row_counts([(name, spark.table(name)) for name in GOLD_TABLES])


def register_gold(ws: Workspace) -> None:
    """Register the five gold folders as tables of the run's namespace, and
    serve each under its plain name in this session (a view, shadowing no data)."""
    for name in GOLD_TABLES:
        qualified = ws.table_name(name)
        ws.lake.register(qualified, "gold", name)
        ws.spark.table(qualified).createOrReplaceTempView(name)


# -- reports -----------------------------------------------------------------


def _pressure_order(*columns: str) -> list:
    """By the given columns, then systolic, diastolic and mean."""
    kind = F.when(F.col("bp_type") == "systolic", 0).when(F.col("bp_type") == "diastolic", 1).otherwise(2)
    return [*columns, kind]


def blood_pressure_report_job(
    spark: SparkSession, source_folder: str, subject: int = reports.REPORT_SUBJECT, stay: int = reports.REPORT_STAY
) -> DataFrame:
    """The flagship stay report, exported as a CSV file with a header.

    Returns the exported file read back in line order with the report's
    types, so the report is computed once.
    """
    return report_csv_export_job(spark, source_folder, subject, stay)


def stored_blood_pressure_report_job(
    spark: SparkSession, lake_folder: str, subject: int = reports.REPORT_SUBJECT, stay: int = reports.REPORT_STAY
) -> DataFrame:
    """The flagship report from the gold tables that an earlier run left in ``lake_folder``."""
    use_utc(spark)
    lake = Lake(spark, lake_folder)
    patients, stays, events, times, fact = (lake.read("gold", name) for name in GOLD_TABLES)
    return reports.blood_pressure_report(Star(fact, patients, stays, events, times), subject=subject, stay=stay)


def blood_pressure_all_stays_job(spark: SparkSession, source_folder: str) -> DataFrame:
    """The pressure report for every stay, written in subject ranges."""
    ws = Workspace(spark, source_folder)
    report = reports.blood_pressure_all_stays(ws.star())
    ranged = report.withColumn("subject_range", (F.col("subject_id") / 10_000).cast("long"))
    ws.lake.overwrite(ranged, "gold", "blood_pressure_all_stays", partition_by=["subject_range"],
                      sort_within=["stay_id", "full_datetime"])
    stored = ws.lake.read("gold", "blood_pressure_all_stays")
    ordered = stored.orderBy(*_pressure_order("subject_id", "stay_id", "full_datetime"))
    return ordered.select(*reports.BP_COLUMNS)


def report_csv_export_job(
    spark: SparkSession, source_folder: str, subject: int = reports.REPORT_SUBJECT, stay: int = reports.REPORT_STAY
) -> DataFrame:
    """Export the flagship report as CSV and read it back in line order."""
    ws = Workspace(spark, source_folder)
    report = reports.blood_pressure_report(ws.star(), subject=subject, stay=stay)
    path = export_csv(report, f"{ws.root}/exports/blood_pressure", _pressure_order("full_datetime"))
    return read_csv_export(spark, path, report.schema)


def stay_readings_job(
    spark: SparkSession, source_folder: str, subject: int = reports.REPORT_SUBJECT, stay: int = reports.REPORT_STAY
) -> DataFrame:
    """One stay's pressure readings from the fact with each item's name."""
    ws = Workspace(spark, source_folder)
    fact, events = stored_gold(ws, "fact_icu_vital_sign_event"), stored_gold(ws, "dim_event_type")
    return reports.stay_readings(fact, events, subject=subject, stay=stay)


def stay_timeline_job(spark: SparkSession, source_folder: str, subject: int | None = None, stay: int | None = None) -> DataFrame:
    """Vital signs and lab results of one stay on one time axis, from the stored star.

    Without a stay, the one with most lab results is shown.
    """
    ws = Workspace(spark, source_folder)
    vitals, labs, events = (stored_gold(ws, name) for name in ("fact_icu_vital_sign_event", "fact_lab_results", "dim_event_type"))
    if stay is None or subject is None:
        subject, stay = reports.stay_with_most_labs(labs)
    return reports.stay_timeline(vitals, labs, events, subject, stay)


def vital_sign_report_job(
    spark: SparkSession, source_folder: str, subject: int = reports.REPORT_SUBJECT, stay: int = reports.REPORT_STAY
) -> DataFrame:
    """All five vital signs of the report stay with ranges and flags."""
    ws = Workspace(spark, source_folder)
    return reports.vital_sign_report(ws.star(), subject=subject, stay=stay)


def align_pressure_triplets_job(spark: SparkSession, source_folder: str) -> DataFrame:
    """Shared minutes for pressure readings charted together, for every stay."""
    ws = Workspace(spark, source_folder)
    aligned = reports.align_pressure_triplets(ws.readings())
    return aligned.select("subject_id", "stay_id", "itemid", "timekey", "value_of_measurements", "time_group", "aligned")


def blood_pressure_report_aligned_job(
    spark: SparkSession, source_folder: str, subject: int = reports.REPORT_SUBJECT, stay: int = reports.REPORT_STAY
) -> DataFrame:
    """The flagship report with readings moved to their triplet's minute."""
    ws = Workspace(spark, source_folder)
    return reports.blood_pressure_report_aligned(ws.star(), subject=subject, stay=stay)


def abnormal_readings_per_stay_job(spark: SparkSession, source_folder: str) -> DataFrame:
    """Per stay and item, readings below, within and above the normal range."""
    ws = Workspace(spark, source_folder)
    return reports.abnormal_readings_per_stay(ws.readings(), ws.dims()[2])


def duplicate_minute_keys_job(spark: SparkSession, source_folder: str) -> DataFrame:
    """Readings sharing a stay, item and minute key."""
    ws = Workspace(spark, source_folder)
    return reports.duplicate_minute_keys(ws.readings())


def vital_signs_hourly_job(spark: SparkSession, source_folder: str) -> DataFrame:
    """Hourly reading counts and value ranges of every vital per stay, for dashboards."""
    ws = Workspace(spark, source_folder)
    return reports.vital_signs_hourly(ws.readings())


def distinct_subjects_per_item_approx_job(spark: SparkSession, source_folder: str) -> DataFrame:
    """Estimated distinct patients per charted item."""
    ws = Workspace(spark, source_folder)
    return distinct_subjects_per_item_approx(ws.silver("chartevents"))


def readings_per_item_job(spark: SparkSession, source_folder: str) -> DataFrame:
    """Silver readings and distinct patients per item, with the item's label."""
    ws = Workspace(spark, source_folder)
    return readings_per_item(ws.silver("chartevents"), ws.silver("d_items"))


# -- quality and profiling ------------------------------------------------------


def column_null_profile_job(spark: SparkSession, source_folder: str, table: str = "chartevents") -> DataFrame:
    """Total, non-null and null counts for every column of a raw table."""
    ws = Workspace(spark, source_folder)
    return quality.column_null_profile(ws.raw.table(table))


def data_quality_checks_job(spark: SparkSession, source_folder: str) -> DataFrame:
    """Check the raw tables before cleaning and put failing rows into quarantine; one row per check."""
    ws = Workspace(spark, source_folder)
    return check_tables(ws.lake, ws.raw.table)


def layer_row_reconciliation_job(spark: SparkSession, source_folder: str) -> DataFrame:
    """Raw to silver row counts for the four cleaned tables."""
    ws = Workspace(spark, source_folder)
    parts = [quality.reconcile_layer(ws.raw.table(t), SILVER_RULES[t]) for t in MODELLED_TABLES]
    return reduce(DataFrame.unionByName, parts)


def preview_rows_job(spark: SparkSession, source_folder: str, table: str = "chartevents", n: int = 100) -> DataFrame:
    """The first ``n`` raw chart events by chart time, all columns breaking ties."""
    ws = Workspace(spark, source_folder)
    df = ws.raw.table(table)
    lead = "charttime"
    order = [F.col(lead).asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in df.columns if c != lead]
    return df.orderBy(*order).limit(n)


def split_column_profile_job(spark: SparkSession, source_folder: str, n: int = 200) -> DataFrame:
    """Equal-width range profile of chart time, a candidate parallel-read column."""
    ws = Workspace(spark, source_folder)
    return split_column_profile(spark, ws.raw.table("chartevents"), "charttime", n)


def split_column_quantiles_job(spark: SparkSession, source_folder: str, n: int = 200) -> DataFrame:
    """Approximate equal-count range bounds of chart time."""
    ws = Workspace(spark, source_folder)
    return split_column_quantiles(ws.raw.table("chartevents"), "charttime", n)


# -- bronze ------------------------------------------------------------------


def bronze_ingest_table_job(spark: SparkSession, source_folder: str, table: str = "patients") -> DataFrame:
    """Copy one raw table whole into bronze with lineage; returns it read back."""
    ws = Workspace(spark, source_folder)
    bronze_ingest(ws.lake, ws.raw.table(table), table, ws.started)
    return ws.lake.read("bronze", table)


def bronze_ingest_all_job(
    spark: SparkSession, source_folder: str, tables: tuple[str, ...] = RAW_TABLES + ("noteevents",)
) -> DataFrame:
    """Ingest a list of tables, continuing past failures; one audit row per table.

    The default list holds the seven raw tables and one configured table the
    source does not have, whose failure the audit records.
    """
    ws = Workspace(spark, source_folder)
    results = bronze_ingest_many(ws.lake, list(tables), ws.raw.table, ws.started)
    audit = audit_frame(spark, results)
    log.info("ingest totals: %s", audit_totals(audit).first())
    return audit


# -- whole flow ------------------------------------------------------------------


def lakehouse_batch_refresh(ws: Workspace) -> DataFrame:
    """Raw to bronze, silver, gold and the exported report, in order.

    Returns one row per written table (``layer.table``) with its row count.
    """
    bronze_ingest_many(ws.lake, list(MODELLED_TABLES), ws.raw.table, ws.started)
    for table in MODELLED_TABLES:
        bronze = ws.lake.read("bronze", table).drop(*LINEAGE_COLUMNS)
        ws.lake.overwrite(ws.silver(table, bronze), "silver", table)
    gold = write_gold(ws, {t: ws.lake.read("silver", t) for t in MODELLED_TABLES})
    register_gold(ws)
    star = Star(
        ws.spark.table("fact_icu_vital_sign_event"),
        ws.spark.table("dim_patient"),
        ws.spark.table("dim_icu_stay"),
        ws.spark.table("dim_event_type"),
        ws.spark.table("dim_time"),
    )
    export_csv(reports.blood_pressure_report(star), f"{ws.root}/exports/blood_pressure", _pressure_order("full_datetime"))
    written = [(f"bronze.{t}", ws.lake.read("bronze", t)) for t in MODELLED_TABLES]
    written += [(f"silver.{t}", ws.lake.read("silver", t)) for t in MODELLED_TABLES]
    written += [(f"gold.{t}", gold[t]) for t in GOLD_TABLES]
    return _row_counts(written)


def lakehouse_batch_refresh_job(spark: SparkSession, source_folder: str) -> DataFrame:
    """Run the whole batch flow, raw to report, and report every table's row count."""
    return lakehouse_batch_refresh(Workspace(spark, source_folder))


# -- change data capture ---------------------------------------------------------


def cdc_flatten_stream_job(spark: SparkSession, source_folder: str) -> DataFrame:
    """Stream dictionary changes into bronze as flat rows; returns all rows written."""
    ws = Workspace(spark, source_folder)
    sink, checkpoint = f"{ws.root}/bronze/d_items_changes", f"{ws.root}/checkpoints/d_items_changes"
    query = stream_jobs.flatten_to_bronze(ws.message_stream(), sink, checkpoint, trigger=stream_jobs.Trigger(available_now=True))
    query.awaitTermination()
    log.info("delete messages counted apart: %d", stream_jobs.deletes_seen(spark, sink))
    return stream_jobs.flat_changes(spark, sink)


def cdc_after_image_stream_job(spark: SparkSession, source_folder: str) -> DataFrame:
    """Stream dictionary after images into a declared bronze table; returns the table."""
    ws = Workspace(spark, source_folder)
    table = ws.table_name("bronze_d_items_cdc")
    query = stream_jobs.after_image_to_table(
        spark,
        ws.message_stream(),
        table,
        f"{ws.root}/bronze/d_items_cdc",
        f"{ws.root}/checkpoints/d_items_cdc",
        trigger=stream_jobs.Trigger(available_now=True),
    )
    query.awaitTermination()
    return spark.table(table)


def cdc_operation_counts_job(spark: SparkSession, source_folder: str) -> DataFrame:
    """Readable changes, deletes and unreadable messages per topic."""
    return cdc.cdc_operation_counts(Workspace(spark, source_folder).messages())


def cdc_route_tables_job(spark: SparkSession, source_folder: str) -> DataFrame:
    """Changes of the listed source tables, written one folder per table."""
    ws = Workspace(spark, source_folder)
    routed = cdc.cdc_route_tables(ws.messages())
    ws.lake.overwrite(routed, "bronze", "changes_by_table", partition_by=["table_name"])
    stored = ws.lake.read("bronze", "changes_by_table")
    return stored.select("table_name", "operation", "ts_ms", "lsn", "topic", "partition", "offset", "after")


def cdc_decode_types_job(spark: SparkSession, source_folder: str) -> DataFrame:
    """Contact changes with creation and change times decoded to timestamps."""
    ws = Workspace(spark, source_folder)
    return cdc.cdc_decode_contacts(ws.messages().where(F.col("topic") == cdc.CONTACTS_TOPIC))


def _d_items_messages(ws: Workspace) -> DataFrame:
    return ws.messages().where(F.col("topic") == cdc.D_ITEMS_TOPIC)


def cdc_current_state_job(spark: SparkSession, source_folder: str) -> DataFrame:
    """The item dictionary as it stands after all its changes."""
    return cdc.cdc_current_state(_d_items_messages(Workspace(spark, source_folder)))


def cdc_state_as_of_job(spark: SparkSession, source_folder: str, at_ms: int = STATE_AS_OF_MS) -> DataFrame:
    """The item dictionary as it stood at ``at_ms``."""
    return cdc.cdc_state_as_of(_d_items_messages(Workspace(spark, source_folder)), at_ms)


def cdc_contacts_current_state_job(spark: SparkSession, source_folder: str) -> DataFrame:
    """The contacts table after all its changes, with decoded creation times."""
    ws = Workspace(spark, source_folder)
    messages = ws.messages().where(F.col("topic") == cdc.CONTACTS_TOPIC)
    state = cdc.cdc_current_state(messages, "id", cdc.CONTACTS_FIELDS, with_ts=False)
    return state.withColumn("created_at", F.timestamp_micros("created_at"))


def cdc_silver_d_items_job(spark: SparkSession, source_folder: str) -> DataFrame:
    """The current item dictionary from the change log, under the silver rules."""
    ws = Workspace(spark, source_folder)
    current = cdc.cdc_current_state(_d_items_messages(ws), with_ts=False)
    return _write_read(ws, cleaning.silver_d_items(current), "silver", "d_items")


def cdc_flatten_json_job(spark: SparkSession, source_folder: str) -> DataFrame:
    """Flattened dictionary changes as flat JSON records keeping null fields."""
    ws = Workspace(spark, source_folder)
    return cdc.flat_json(cdc.cdc_flatten(_d_items_messages(ws)))


def cdc_current_state_stream_job(spark: SparkSession, source_folder: str) -> DataFrame:
    """Maintain the dictionary's state from the change stream; returns the visible state."""
    ws = Workspace(spark, source_folder)
    state_folder, checkpoint = f"{ws.root}/state/d_items", f"{ws.root}/checkpoints/d_items_state"
    query = stream_jobs.current_state_stream(
        spark, ws.message_stream(), state_folder, checkpoint, trigger=stream_jobs.Trigger(available_now=True)
    )
    query.awaitTermination()
    return stream_jobs.latest_state(spark, state_folder)


def cdc_live_replica_job(spark: SparkSession, source_folder: str) -> DataFrame:
    """Keep copies of all captured tables from the whole change log; returns their rows.

    Here the job ends once the log is consumed; with a period as its trigger it runs until stopped.
    """
    ws = Workspace(spark, source_folder)
    folder, checkpoint = f"{ws.root}/replica", f"{ws.root}/checkpoints/replica"
    stream_jobs.live_replica_stream(spark, ws.message_stream(), folder, checkpoint, trigger=stream_jobs.Trigger(available_now=True)).awaitTermination()
    return stream_jobs.replica_rows(spark, folder)


def item_dictionary_history_job(spark: SparkSession, source_folder: str) -> DataFrame:
    """Every version of each dictionary item with the time it was valid."""
    ws = Workspace(spark, source_folder)
    return _write_read(ws, row_versions(_d_items_messages(ws)), "silver", "d_items_history")


def vital_alerts_stream_job(spark: SparkSession, source_folder: str) -> DataFrame:
    """Keep every spell of abnormal vital signs from the stream of chart events; returns the spells.

    Here the job ends once all events are read; with a period as its trigger it runs until stopped.
    """
    ws = Workspace(spark, source_folder)
    events = spark.readStream.schema(ws.raw.table("chartevents").schema).parquet(f"{ws.raw.path('chartevents')}*")
    trigger = stream_jobs.Trigger(available_now=True)
    alerts.vital_alerts_stream(events, ws.silver("d_items"), ws.lake, f"{ws.root}/checkpoints/vital_alerts", trigger).awaitTermination()
    return alerts.stored_alerts(spark, ws.lake)


__all__ = [name for name in dir() if name.endswith("_job")] + ["Workspace", "lakehouse_batch_refresh", "write_gold"]


def bronze_ingest_jdbc(
    spark: SparkSession,
    conn,
    db_table: str,
    table: str,
    split=None,
    root: str | None = None,
    system: str = DEFAULT_SOURCE_SYSTEM,
    custom_schema: str | None = None,
) -> DataFrame:
    """Ingest a database table into bronze, optionally read in parallel ranges.

    ``conn`` is a :class:`vitalake.sources.jdbc.Connection` and ``split`` a
    :class:`vitalake.sources.jdbc.SplitSpec`. Returns the bronze table read back.
    """
    from vitalake.sources.jdbc import jdbc_scan

    use_utc(spark)
    lake = Lake(spark, root or lake_root(spark))
    source = jdbc_scan(spark, conn, db_table, split=split, custom_schema=custom_schema)
    bronze_ingest(lake, source, table, run_started_at(), system)
    return lake.read("bronze", table)
