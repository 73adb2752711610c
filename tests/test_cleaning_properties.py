"""Silver rules against their SQL on generated dirty tables (all rows made up for the test)."""

from __future__ import annotations

from datetime import date

import duckdb
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import rows_of, spark_rows
from vitalake.operators import cleaning
from vitalake.plans import oracles

text = st.sampled_from(["F", " F ", "M\t", "", "  ", None, "µg", " 2014 - 2016 "])
maybe_int = st.one_of(st.none(), st.integers(0, 3))

patient = st.tuples(
    st.integers(1, 4),
    text,
    maybe_int,
    st.one_of(st.none(), st.just(2150)),
    text,
    st.one_of(st.none(), st.dates(date(2099, 1, 1), date(2220, 12, 31))),
)

item = st.tuples(
    st.sampled_from([220045, 220050, 220052, 220277, 225000]),
    text,
    text,
    st.sampled_from(["chartevents", " chartevents", None]),
    text,
    text,
    text,
    st.one_of(st.none(), st.sampled_from([1.0, 60.0, 70.5])),
    st.one_of(st.none(), st.sampled_from([2.0, 100.0])),
)

PATIENT_COLUMNS = ["subject_id", "gender", "anchor_age", "anchor_year", "anchor_year_group", "dod"]
ITEM_COLUMNS = ["itemid", "label", "abbreviation", "linksto", "category", "unitname", "param_type",
                "lownormalvalue", "highnormalvalue"]


def duck_rows(name, frame, sql, types):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register("frame", frame)
    casts = ", ".join(f"CAST({c} AS {t}) AS {c}" for c, t in types.items())
    con.execute(f"CREATE TABLE {name} AS SELECT {casts} FROM frame")
    return rows_of(con.execute(sql).fetchall())


@settings(max_examples=10, deadline=None)
@given(st.lists(patient, max_size=12))
def test_silver_patients_matches_sql(spark, rows):
    rows = rows + rows[:3]  # exact repeats
    df = spark.createDataFrame(rows, "subject_id long, gender string, anchor_age int, anchor_year int, "
                                     "anchor_year_group string, dod date")
    types = {"subject_id": "BIGINT", "gender": "VARCHAR", "anchor_age": "INTEGER", "anchor_year": "INTEGER",
             "anchor_year_group": "VARCHAR", "dod": "DATE"}
    frame = pd.DataFrame(rows, columns=PATIENT_COLUMNS, dtype=object)
    assert spark_rows(cleaning.silver_patients(df)) == duck_rows("patients", frame, oracles.SILVER_PATIENTS_SQL, types)


@settings(max_examples=10, deadline=None)
@given(st.lists(item, max_size=12))
def test_silver_d_items_matches_sql(spark, rows):
    rows = rows + rows[:2]
    df = spark.createDataFrame(rows, "itemid long, label string, abbreviation string, linksto string, "
                                     "category string, unitname string, param_type string, "
                                     "lownormalvalue double, highnormalvalue double")
    types = {c: "VARCHAR" for c in ITEM_COLUMNS}
    types.update({"itemid": "BIGINT", "lownormalvalue": "DOUBLE", "highnormalvalue": "DOUBLE"})
    frame = pd.DataFrame(rows, columns=ITEM_COLUMNS, dtype=object)
    assert spark_rows(cleaning.silver_d_items(df)) == duck_rows("d_items", frame, oracles.SILVER_D_ITEMS_SQL, types)
