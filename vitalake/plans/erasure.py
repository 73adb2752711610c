"""Removing patients from every layer of a lake, as when consent is withdrawn."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.sources.lake import Lake, Piece, Version

log = logging.getLogger(__name__)

#: Stored tables that hold patients: reported name, layer and name in the lake. Those
#: that tell whose a record without a patient is come last, so that a run which died is completed by the next.
PATIENT_TABLES = (
    *[(f"quarantine.{name}", "quarantine", name) for name in ("patients", "icustays", "chartevents")],
    ("gold.dim_patient", "gold", "dim_patient"),
    ("gold.dim_icu_stay", "gold", "dim_icu_stay"),
    ("gold.fact_vital_signs", "gold", "fact_icu_vital_sign_event"),
    *[
        (f"gold.{name}", "gold", name)
        for name in (
            "fact_lab_results",
            "fact_admissions",
            "fact_outpatient_measurements",
            "blood_pressure_all_stays",
            "icu_stay_features",
            "icu_mortality_risk",
            "stay_hours",
            "low_pressure_warning",
            "vital_alerts",
        )
    ],
    ("state.vital_moments", "state", "vital_moments"),
    *[(f"silver.{name}", "silver", name) for name in ("patients", "icustays", "chartevents", "labevents")],
    *[(f"bronze.{name}", "bronze", name) for name in ("patients", "chartevents", "labevents", "omr", "admissions", "icustays")],
)
_PIECE = r"data-[0-9a-f]{32}(/part=\d+)?"


class _Patients:
    """The listed patients, with their admissions and stays as the raw layer has them.

    These are few, so every task holds their ids and each table is read once, where it lies.
    """

    def __init__(self, lake: Lake, subjects: list[int]):
        self.listed = F.coalesce(F.col("subject_id").isin(subjects), F.lit(False))
        stays, admissions = (lake.read("bronze", name).where(self.listed) for name in ("icustays", "admissions"))
        self.keys = {
            "stay_id": stays.select("stay_id").distinct(),
            "hadm_id": stays.select("hadm_id").union(admissions.select("hadm_id")).distinct(),
        }

    def marked(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the column ``erased``: whether a row is the patients'.

        A row without a patient is theirs if its admission or stay is.
        """
        named = "subject_id" in rows.columns
        theirs, marked = self.listed if named else F.lit(False), rows
        for key, ids in self.keys.items():
            if key in rows.columns:
                # Null, which meets no id, wherever the row names its patient.
                value = F.when(F.col("subject_id").isNull(), F.col(key)) if named else F.col(key)
                erased_id = f"erased_{key}"
                marked = marked.join(F.broadcast(ids.select(F.col(key).alias(erased_id))), value == F.col(erased_id), "left")
                theirs |= F.col(erased_id).isNotNull()
        return marked.withColumn("erased", theirs)

    def others(self, rows: DataFrame) -> DataFrame:
        """All rows that are not the patients'."""
        return self.marked(rows).where("NOT erased").select(*rows.columns)


def _row_counts(lake: Lake, versions: dict[tuple[str, str, str], Version], patients: _Patients) -> dict[str, dict[str | None, int]]:
    """Per table, the patients' rows in each piece that holds some, and under None all other rows.

    One job reads every table once.
    """
    counts = []
    for (shown, _, _), version in versions.items():
        if any(piece.path for piece in version.pieces):
            rows = lake.read_pieces(version.schema, version.pieces).select("*", F.col("_metadata.file_path").alias("stored_in"))
            # Only the patients' rows are told apart by file.
            files = patients.marked(rows).groupBy(F.when(F.col("erased"), F.col("stored_in")).alias("file")).agg(F.count("*").alias("rows"))
            counts.append(files.select(F.lit(shown).alias("shown"), F.regexp_extract("file", _PIECE, 0).alias("piece"), "rows"))
    found: dict[str, dict[str | None, int]] = {shown: {} for shown, _, _ in versions}
    if counts:
        for shown, piece, rows in reduce(DataFrame.union, counts).groupBy("shown", "piece").agg(F.sum("rows")).collect():
            found[shown][piece] = rows
    return found


def _cleaned(lake: Lake, layer: str, name: str, version: Version, patients: _Patients, holding: tuple[str, ...]) -> Version:
    """The table without the patients; only the pieces ``holding`` them are written again."""
    pieces = []
    for piece in version.pieces:
        if piece.path and holding and piece.path.endswith(holding):
            path = lake.new_folder(layer, name)
            patients.others(lake.read_pieces(version.schema, [piece])).write.format(lake.format).save(path)
            piece = Piece(path, piece.part, piece.sources)
        pieces.append(piece)
    return Version(version.schema, tuple(pieces), version.mark)


def erase_patients(lake: Lake, subjects: list[int]) -> DataFrame:
    """Remove the patients from all stored tables; one row per table with the rows removed and left.

    Replaced copies that this lake object wrote are removed at once. Those of other runs
    are logged: whoever looks after the storage must remove them
    (:meth:`Lake.replaced_pieces`). So must the source, or the next load brings the patients back.
    Unknown patients, and a repeated run, change nothing.
    """
    found = {table: lake.newest(*table[1:]) for table in PATIENT_TABLES}
    before = {table: version for table, version in found.items() if version}
    patients = _Patients(lake, subjects)
    for ids in patients.keys.values():
        ids.persist()  # few ids, which every table is compared with
    try:
        removed = _row_counts(lake, before, patients)
        rows_left = {shown: rows.pop(None, 0) for shown, rows in removed.items()}
        after = {table: _cleaned(lake, *table[1:], version, patients, tuple(removed[table[0]])) for table, version in before.items()}
    finally:
        for ids in patients.keys.values():
            ids.unpersist()
    for table, version in after.items():
        if version != before[table]:
            lake.commit(*table[1:], version)
    lake.remove_replaced(0)
    for shown, layer, name in after:
        left = lake.copies_left(layer, name)
        if left:
            log.warning("%s: %d replaced copies of other runs may still hold erased patients", shown, left)
    report = [(shown, sum(removed[shown].values()), rows) for shown, rows in rows_left.items()]
    return lake.spark.createDataFrame(report, "table_name string, rows_removed bigint, rows_left bigint")
