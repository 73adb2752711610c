"""Reference SQL for the jobs whose result plain SQL can state (DuckDB dialect).

Each statement reads the raw tables as views named like the tables and
computes what the job of the same name returns, written independently of
the Spark code: the tests run both and compare the rows. Times come out as
naive UTC timestamps.
"""

from __future__ import annotations

# -- shared pieces ------------------------------------------------------------

VITALS = "(220045, 220050, 220051, 220052, 220277)"
PRESSURES = "(220050, 220051, 220052)"
SUBJECT, STAY = 19999001, 39999001


def _rescaled_seconds(seconds: str) -> str:
    scaled = f"(({seconds}) - 4120156800) * 13699"
    return f"make_timestamp((964483200 + CAST(floor(({scaled}) / 65746.0) AS BIGINT)) * 1000000)"


def _rescaled_ts(col: str) -> str:
    """R(t) of a time-zone-aware timestamp column, as a naive UTC timestamp."""
    return _rescaled_seconds(f"epoch_us({col}) // 1000000")


def _rescaled_date(col: str) -> str:
    """R(t) of a date column (midnight UTC)."""
    return _rescaled_seconds(f"epoch_us(CAST({col} AS TIMESTAMP)) // 1000000")


def _utc(col: str) -> str:
    return f"({col} AT TIME ZONE 'UTC')"


def _key(ts: str) -> str:
    return f"CAST(strftime({ts}, '%Y%m%d%H%M') AS BIGINT) * 100000"


def _minute(key: str) -> str:
    return f"strptime(CAST({key} // 100000 AS VARCHAR), '%Y%m%d%H%M')"


SILVER_PATIENTS_CTE = f"""
silver_patients AS (
  SELECT subject_id, trim(gender, ' ') AS gender, anchor_age, anchor_year,
         trim(anchor_year_group, ' ') AS anchor_year_group, {_rescaled_date('dod')} AS dod
  FROM (SELECT DISTINCT * FROM patients)
  WHERE subject_id IS NOT NULL AND gender IS NOT NULL AND anchor_age IS NOT NULL AND anchor_year IS NOT NULL
)"""

SILVER_ICUSTAYS_CTE = f"""
silver_icustays AS (
  SELECT stay_id, subject_id, hadm_id,
         trim(coalesce(first_careunit, 'ICU'), ' ') AS first_careunit,
         trim(coalesce(last_careunit, 'ICU'), ' ') AS last_careunit,
         {_rescaled_ts('intime')} AS intime, {_rescaled_ts('outtime')} AS outtime, los
  FROM (SELECT DISTINCT * FROM icustays)
  WHERE stay_id IS NOT NULL AND subject_id IS NOT NULL AND hadm_id IS NOT NULL
)"""

D_ITEMS_PATCHED_CTE = """
d_items_patched AS (
  SELECT itemid, label, abbreviation, linksto, category, unitname, param_type,
         CASE itemid WHEN 220045 THEN 60.0 WHEN 220052 THEN 70.0 WHEN 220277 THEN 90.0
              ELSE lownormalvalue END AS lownormalvalue,
         CASE itemid WHEN 220045 THEN 100.0 WHEN 220052 THEN 100.0 WHEN 220277 THEN 100.0
              ELSE highnormalvalue END AS highnormalvalue
  FROM d_items
)"""


def _silver_d_items_from(source: str) -> str:
    return f"""
  SELECT itemid, trim(label, ' ') AS label, trim(coalesce(abbreviation, 'N/A'), ' ') AS abbreviation,
         trim(linksto, ' ') AS linksto, trim(category, ' ') AS category,
         trim(coalesce(unitname, 'N/A'), ' ') AS unitname, trim(coalesce(param_type, 'N/A'), ' ') AS param_type,
         coalesce(lownormalvalue, -1.0) AS lownormalvalue, coalesce(highnormalvalue, -1.0) AS highnormalvalue
  FROM (SELECT DISTINCT * FROM {source})
  WHERE itemid IS NOT NULL AND label IS NOT NULL AND linksto IS NOT NULL AND category IS NOT NULL"""


SILVER_D_ITEMS_CTE = D_ITEMS_PATCHED_CTE + f""",
silver_d_items AS ({_silver_d_items_from('d_items_patched')}
)"""


def _silver_chartevents_from(source: str) -> str:
    return f"""
  SELECT subject_id, hadm_id, stay_id, caregiver_id,
         {_rescaled_ts('charttime')} AS charttime, {_rescaled_ts('storetime')} AS storetime,
         itemid, trim(value, ' ') AS value, valuenum, trim(valueuom, ' ') AS valueuom,
         coalesce(warning, 0) AS warning
  FROM {source}
  WHERE subject_id IS NOT NULL AND stay_id IS NOT NULL AND itemid IS NOT NULL"""


SILVER_CHARTEVENTS_CTE = f"""
silver_chartevents AS ({_silver_chartevents_from('chartevents')}
)"""

FACT_CTE = f"""
fact AS (
  SELECT subject_id, stay_id, itemid, {_key('charttime')} AS timekey,
         valuenum AS value_of_measurements, valueuom AS unit_of_measurements
  FROM silver_chartevents WHERE itemid IN {VITALS}
)"""

DIMS_CTE = f"""
dim_patient AS (SELECT subject_id, gender, anchor_age AS age FROM silver_patients),
dim_icu_stay AS (SELECT stay_id, first_careunit AS ICU_room_name, intime, outtime FROM silver_icustays),
dim_event_type AS (
  SELECT itemid, label AS vital_sign_type, lownormalvalue, highnormalvalue
  FROM silver_d_items WHERE itemid IN {VITALS}
)"""

STAR_CTES = ",".join(
    [SILVER_PATIENTS_CTE, SILVER_ICUSTAYS_CTE, SILVER_D_ITEMS_CTE, SILVER_CHARTEVENTS_CTE, FACT_CTE, DIMS_CTE]
)


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


# -- silver and gold ------------------------------------------------------------

SILVER_PATIENTS_SQL = _with(SILVER_PATIENTS_CTE) + "\nSELECT * FROM silver_patients"
SILVER_ICUSTAYS_SQL = _with(SILVER_ICUSTAYS_CTE) + "\nSELECT * FROM silver_icustays"
SILVER_D_ITEMS_SQL = _with(SILVER_D_ITEMS_CTE) + "\nSELECT * FROM silver_d_items"
SILVER_CHARTEVENTS_SQL = _with(SILVER_CHARTEVENTS_CTE) + "\nSELECT * FROM silver_chartevents"
DEDUP_CHARTEVENTS_SQL = "SELECT * FROM (" + _silver_chartevents_from("(SELECT DISTINCT * FROM chartevents)") + ")"

DIM_PATIENT_SQL = f"WITH {STAR_CTES}\nSELECT * FROM dim_patient"
DIM_ICU_STAY_SQL = f"WITH {STAR_CTES}\nSELECT * FROM dim_icu_stay"
DIM_EVENT_TYPE_SQL = f"WITH {STAR_CTES}\nSELECT * FROM dim_event_type"

DIM_TIME_FACT_RANGE_SQL = f"""WITH {STAR_CTES},
bounds AS (SELECT epoch({_minute('min(timekey)')}) // 60 AS a, epoch({_minute('max(timekey)')}) // 60 AS b FROM fact),
minutes AS (SELECT make_timestamp(CAST(m AS BIGINT) * 60000000) AS t FROM bounds, range(CAST(a AS BIGINT), CAST(b AS BIGINT) + 1) r(m))
SELECT {_key('t')} AS timekey, CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month,
       CAST(day(t) AS INTEGER) AS day_of_month, CAST(hour(t) AS INTEGER) AS hour, CAST(minute(t) AS INTEGER) AS minute,
       strftime(t, '%H:%M') AS hour_minute, t AS full_datetime
FROM minutes"""

# -- reports ---------------------------------------------------------------------

FLAG = """CASE WHEN value IS NULL THEN 'unknown'
            WHEN low_normal IS NOT NULL AND value < low_normal THEN 'low'
            WHEN high_normal IS NOT NULL AND value > high_normal THEN 'high'
            WHEN low_normal IS NOT NULL AND high_normal IS NOT NULL THEN 'normal'
            ELSE 'unknown' END"""

SILVER_LABEVENTS_CTE = f"""
silver_labevents AS (
  SELECT * REPLACE (trim(value, ' ') AS value, trim(valueuom, ' ') AS valueuom,
                    {_rescaled_ts('charttime')} AS charttime, {_rescaled_ts('storetime')} AS storetime)
  FROM (SELECT DISTINCT * FROM labevents) WHERE subject_id IS NOT NULL AND itemid IS NOT NULL
)"""

# A correlated look-up per result, where the job joins on days.
LAB_FACT_CTE = f"""
lab_fact AS (
  SELECT labevent_id, subject_id,
         (SELECT arg_min(s.stay_id, (-epoch_us(s.intime), s.stay_id)) FROM silver_icustays s
          WHERE s.subject_id = l.subject_id AND l.charttime >= s.intime AND l.charttime <= s.outtime) AS stay_id,
         itemid, {_key('charttime')} AS timekey, valuenum AS value_of_measurements, valueuom AS unit_of_measurements,
         ref_range_lower AS lownormalvalue, ref_range_upper AS highnormalvalue
  FROM silver_labevents l
)"""

SILVER_LABEVENTS_SQL = _with(SILVER_LABEVENTS_CTE) + "\nSELECT * FROM silver_labevents"
FACT_LAB_RESULTS_SQL = _with(SILVER_LABEVENTS_CTE, SILVER_ICUSTAYS_CTE, LAB_FACT_CTE) + "\nSELECT * FROM lab_fact"

STAY_TIMELINE_SQL = f"""WITH {STAR_CTES},{SILVER_LABEVENTS_CTE},{LAB_FACT_CTE},
chosen AS (SELECT stay_id, min(subject_id) AS subject_id FROM lab_fact WHERE stay_id IS NOT NULL
           GROUP BY stay_id ORDER BY count(*) DESC, stay_id LIMIT 1),
measured AS (
  SELECT subject_id, stay_id, timekey, 'lab' AS kind, itemid, value_of_measurements AS value, unit_of_measurements AS unit,
         lownormalvalue AS low_normal, highnormalvalue AS high_normal
  FROM lab_fact SEMI JOIN chosen USING (subject_id, stay_id)
  UNION ALL
  SELECT subject_id, stay_id, timekey, 'vital', itemid, value_of_measurements, unit_of_measurements,
         (SELECT CASE count(DISTINCT lownormalvalue) WHEN 1 THEN nullif(max(lownormalvalue), -1) END FROM dim_event_type d WHERE d.itemid = f.itemid),
         (SELECT CASE count(DISTINCT highnormalvalue) WHEN 1 THEN nullif(max(highnormalvalue), -1) END FROM dim_event_type d WHERE d.itemid = f.itemid)
  FROM fact f SEMI JOIN chosen USING (subject_id, stay_id)
)
SELECT subject_id, stay_id, {_minute('timekey')} AS full_datetime, kind, itemid, value, unit, low_normal, high_normal, {FLAG} AS flag
FROM measured WHERE timekey IS NOT NULL"""

def _first_day(event: str) -> str:
    return f"{event}.charttime >= s.intime AND {event}.charttime < s.intime + INTERVAL 24 HOURS"


def _first_day_median(item: int) -> str:
    return f"(SELECT median(valuenum) FROM (SELECT DISTINCT * FROM chartevents) c WHERE c.stay_id = s.stay_id AND itemid = {item} AND {_first_day('c')})"


ICU_STAY_FEATURES_SQL = f"""WITH {SILVER_PATIENTS_CTE}
SELECT stay_id, subject_id,
       (SELECT CASE count(DISTINCT anchor_age) WHEN 1 THEN min(anchor_age) END FROM silver_patients p WHERE p.subject_id = s.subject_id) AS age,
       (SELECT CASE count(DISTINCT gender) WHEN 1 THEN min(gender) END FROM silver_patients p WHERE p.subject_id = s.subject_id) AS gender,
       {', '.join(_first_day_median(item) for item in (220045, 220050, 220051, 220052, 220277))},
       (SELECT count(*) FROM labevents l WHERE l.subject_id = s.subject_id AND {_first_day('l')}) AS labs,
       (SELECT count(*) FROM labevents l WHERE l.subject_id = s.subject_id AND l.flag = 'abnormal' AND {_first_day('l')}) AS abnormal_labs,
       (SELECT CAST(min(hospital_expire_flag) AS INTEGER) FROM admissions a WHERE a.hadm_id = s.hadm_id) AS died
FROM (SELECT DISTINCT * FROM icustays) s
WHERE stay_id IS NOT NULL AND subject_id IS NOT NULL AND hadm_id IS NOT NULL"""


def _check(table: str, check: str, column: str, failed: str) -> str:
    checked = "count(*)" if check == "not_null" else f"count({column})"
    return (
        f"SELECT '{table}' AS table_name, '{check}' AS check_name, '{column}' AS column_name, {checked} AS checked_rows, "
        f"count(*) FILTER ({failed}) AS failed_rows, failed_rows = 0 AS passed FROM {table} t"
    )


def _checks(table: str, not_null: str, unique: str, owners: dict[str, str], times: str) -> list[str]:
    window = "'2100-07-25 00:00:00+00' AND TIMESTAMPTZ '2220-07-26 16:00:00+00'"
    return [
        *[_check(table, "not_null", c, f"{c} IS NULL") for c in not_null.split()],
        *[_check(table, "unique", c, f"{c} IN (SELECT {c} FROM {table} GROUP BY {c} HAVING count(*) > 1)") for c in unique.split()],
        *[_check(table, "reference", c, f"{c} IS NOT NULL AND NOT EXISTS (FROM {o} o WHERE o.{c} = t.{c})") for c, o in owners.items()],
        *[_check(table, "in_window", c, f"CAST({c} AS TIMESTAMPTZ) NOT BETWEEN TIMESTAMPTZ {window}") for c in times.split()],
    ]


DATA_QUALITY_CHECKS_SQL = "\nUNION ALL\n".join(
    _checks("patients", "subject_id gender anchor_age anchor_year", "subject_id", {}, "dod")
    + _checks("icustays", "stay_id subject_id hadm_id", "stay_id", {"subject_id": "patients"}, "intime outtime")
    + _checks("d_items", "itemid label linksto category", "itemid", {}, "")
    + _checks("chartevents", "subject_id stay_id itemid", "", {"subject_id": "patients", "stay_id": "icustays", "itemid": "d_items"}, "charttime storetime")
)

ABNORMAL_READINGS_PER_STAY_SQL = f"""WITH {STAR_CTES},
bounds AS (
  SELECT itemid,
         CASE WHEN count(DISTINCT (lownormalvalue, highnormalvalue)) = 1 THEN nullif(min(lownormalvalue), -1.0) END AS low_normal,
         CASE WHEN count(DISTINCT (lownormalvalue, highnormalvalue)) = 1 THEN nullif(min(highnormalvalue), -1.0) END AS high_normal
  FROM dim_event_type GROUP BY itemid
),
flagged AS (
  SELECT f.stay_id, f.itemid, f.value_of_measurements AS value, b.low_normal, b.high_normal
  FROM fact f LEFT JOIN bounds b ON f.itemid = b.itemid WHERE f.stay_id IS NOT NULL
),
judged AS (SELECT stay_id, itemid, {FLAG} AS flag FROM flagged)
SELECT stay_id, itemid, count(*) AS readings,
       count(*) FILTER (WHERE flag = 'low') AS low, count(*) FILTER (WHERE flag = 'normal') AS normal,
       count(*) FILTER (WHERE flag = 'high') AS high, count(*) FILTER (WHERE flag = 'unknown') AS unknown
FROM judged GROUP BY stay_id, itemid"""

DUPLICATE_MINUTE_KEYS_SQL = f"""WITH {STAR_CTES}
SELECT stay_id, itemid, timekey, count(*) AS readings FROM fact
WHERE stay_id IS NOT NULL AND timekey IS NOT NULL
GROUP BY stay_id, itemid, timekey HAVING count(*) >= 2"""

READINGS_PER_ITEM_SQL = _with(SILVER_CHARTEVENTS_CTE, SILVER_D_ITEMS_CTE) + """
SELECT c.itemid, l.label, c.readings, c.subjects
FROM (SELECT itemid, count(*) AS readings, count(DISTINCT subject_id) AS subjects FROM silver_chartevents GROUP BY itemid) c
LEFT JOIN (SELECT itemid, min(label) AS label FROM silver_d_items GROUP BY itemid) l ON c.itemid = l.itemid"""

STAY_TRIPLETS_CTE = f"""
triplet_rows AS (
  SELECT *, row_number() OVER (PARTITION BY stay_id ORDER BY timekey, itemid,
             value_of_measurements NULLS LAST, unit_of_measurements NULLS LAST) AS rn
  FROM fact WHERE itemid IN {PRESSURES} AND timekey IS NOT NULL
),
grouped AS (SELECT *, (rn - 1) // 3 AS grp, epoch({_minute('timekey')}) // 60 AS minute_no FROM triplet_rows),
groups AS (
  SELECT stay_id, grp,
         count(*) = 3 AND count(DISTINCT itemid) = 3 AND max(minute_no) - min(minute_no) <= 1 AS aligned,
         max(CASE WHEN rn - grp * 3 = 2 THEN timekey END) AS second_key
  FROM grouped GROUP BY stay_id, grp
),
aligned_rows AS (
  SELECT g.subject_id, g.stay_id, g.itemid, g.timekey, g.value_of_measurements, g.unit_of_measurements,
         CASE WHEN s.aligned THEN s.second_key ELSE g.timekey END AS time_group, s.aligned
  FROM grouped g JOIN groups s ON g.stay_id = s.stay_id AND g.grp = s.grp
)"""

ALIGN_PRESSURE_TRIPLETS_SQL = f"""WITH {STAR_CTES},{STAY_TRIPLETS_CTE}
SELECT subject_id, stay_id, itemid, timekey, value_of_measurements, time_group, aligned FROM aligned_rows"""

# Judges each lab result by its own row's range, on whole rows kept once.
LAB_ABNORMAL_FLAGS_SQL = """
SELECT subject_id, itemid, count(*) AS readings,
       count(*) FILTER (valuenum < ref_range_lower) AS low,
       count(*) FILTER (valuenum BETWEEN ref_range_lower AND ref_range_upper) AS normal,
       count(*) FILTER (valuenum > ref_range_upper AND NOT coalesce(valuenum < ref_range_lower, false)) AS high,
       readings - low - normal - high AS unknown
FROM (SELECT DISTINCT * FROM labevents) WHERE subject_id IS NOT NULL AND itemid IS NOT NULL
GROUP BY subject_id, itemid"""

VITAL_SIGNS_HOURLY_SQL = f"""WITH {STAR_CTES}
SELECT stay_id, itemid, date_trunc('hour', {_minute('timekey')}) AS hour_start, count(*) AS readings,
       count(value_of_measurements) AS valued, min(value_of_measurements) AS min_value,
       max(value_of_measurements) AS max_value, avg(value_of_measurements) AS mean_value
FROM fact WHERE stay_id IS NOT NULL AND timekey IS NOT NULL
GROUP BY ALL"""

# -- quality and profiling ---------------------------------------------------------

CHARTEVENTS_COLUMNS = [
    "subject_id",
    "hadm_id",
    "stay_id",
    "caregiver_id",
    "charttime",
    "storetime",
    "itemid",
    "value",
    "valuenum",
    "valueuom",
    "warning",
]

COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS total, count({c}) AS non_null, count(*) - count({c}) AS nulls FROM chartevents"
    for c in CHARTEVENTS_COLUMNS
)

LAYER_ROW_RECONCILIATION_SQL = _with(
    SILVER_PATIENTS_CTE, SILVER_ICUSTAYS_CTE, SILVER_D_ITEMS_CTE, SILVER_CHARTEVENTS_CTE
) + """,
counts AS (
  SELECT 'patients' AS table_name, (SELECT count(*) FROM patients) AS raw_rows,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM patients)) AS distinct_rows,
         (SELECT count(*) FROM silver_patients) AS silver_rows
  UNION ALL
  SELECT 'icustays', (SELECT count(*) FROM icustays), (SELECT count(*) FROM (SELECT DISTINCT * FROM icustays)),
         (SELECT count(*) FROM silver_icustays)
  UNION ALL
  SELECT 'd_items', (SELECT count(*) FROM d_items), (SELECT count(*) FROM (SELECT DISTINCT * FROM d_items_patched)),
         (SELECT count(*) FROM silver_d_items)
  UNION ALL
  SELECT 'chartevents', (SELECT count(*) FROM chartevents), (SELECT count(*) FROM chartevents),
         (SELECT count(*) FROM silver_chartevents)
)
SELECT table_name, raw_rows, raw_rows - distinct_rows AS repeat_rows, distinct_rows - silver_rows AS null_key_rows,
       silver_rows
FROM counts"""

PREVIEW_ROWS_SQL = (
    "SELECT subject_id, hadm_id, stay_id, caregiver_id, "
    + f"{_utc('charttime')} AS charttime, {_utc('storetime')} AS storetime, "
    + "itemid, value, valuenum, valueuom, warning FROM chartevents ORDER BY "
    + ", ".join(f"{c} NULLS LAST" for c in ["charttime"] + [c for c in CHARTEVENTS_COLUMNS if c != "charttime"])
    + " LIMIT 100"
)

JOIN_DIAGNOSTICS_SQL = f"""WITH {STAR_CTES},
l AS (SELECT stay_id FROM silver_chartevents WHERE itemid IN {VITALS})
SELECT (SELECT count(*) FROM l) AS total,
       (SELECT count(stay_id) FROM l) AS non_null_keys,
       (SELECT count(*) - count(stay_id) FROM l) AS null_keys,
       'bigint' AS left_type, 'bigint' AS right_type,
       (SELECT count(*) FROM l JOIN dim_icu_stay d ON l.stay_id = d.stay_id) AS joined_rows,
       (SELECT count(*) FROM (SELECT DISTINCT stay_id FROM l INTERSECT SELECT DISTINCT stay_id FROM dim_icu_stay)) AS shared_keys"""


def _integrity(name: str, key: str, dim: str) -> str:
    return f"""
  SELECT '{name}' AS dimension, '{key}' AS key_column,
         (SELECT count(*) FROM {dim}) AS dim_rows,
         (SELECT count(*) FROM (SELECT {key} FROM {dim} GROUP BY {key} HAVING count(*) > 1)) AS duplicate_keys,
         (SELECT count(*) - count(DISTINCT {key}) FROM {dim}) AS extra_rows,
         (SELECT count(*) FROM fact f WHERE f.{key} IS NOT NULL
             AND NOT EXISTS (SELECT 1 FROM {dim} d WHERE d.{key} = f.{key})) AS orphan_facts,
         (SELECT count(*) FROM fact WHERE {key} IS NULL) AS null_key_facts"""


STAR_INTEGRITY_SQL = f"""WITH {STAR_CTES},
dim_time AS (
  SELECT {_key('make_timestamp(CAST(m AS BIGINT) * 60000000)')} AS timekey
  FROM (SELECT epoch({_minute('min(timekey)')}) // 60 AS a, epoch({_minute('max(timekey)')}) // 60 AS b FROM fact),
       range(CAST(a AS BIGINT), CAST(b AS BIGINT) + 1) r(m)
)
""" + "\nUNION ALL".join(
    [
        _integrity("dim_patient", "subject_id", "dim_patient"),
        _integrity("dim_icu_stay", "stay_id", "dim_icu_stay"),
        _integrity("dim_event_type", "itemid", "dim_event_type"),
        _integrity("dim_time", "timekey", "dim_time"),
    ]
)

SPLIT_COLUMN_PROFILE_SQL = """WITH v AS (SELECT epoch_us(charttime) AS v FROM chartevents),
s AS (SELECT min(v) AS lo, max(v) AS hi, count(*) - count(v) AS nulls, count(DISTINCT v) AS distinct_count FROM v),
b AS (
  SELECT least((200 * (v - lo)) // greatest(hi - lo, 1) + 1, 200) AS bucket, count(*) AS n
  FROM v, s WHERE v IS NOT NULL GROUP BY 1
),
buckets AS (SELECT CAST(g AS INTEGER) AS bucket FROM range(1, 201) t(g))
SELECT k.bucket, make_timestamp(lo + ((k.bucket - 1) * (hi - lo)) // 200) AS range_start,
       make_timestamp(lo + (k.bucket * (hi - lo)) // 200) AS range_end, coalesce(b.n, 0) AS row_count,
       make_timestamp(lo) AS column_min, make_timestamp(hi) AS column_max, nulls AS null_count, distinct_count
FROM buckets k CROSS JOIN s LEFT JOIN b ON b.bucket = k.bucket
UNION ALL
SELECT NULL, NULL, NULL, nulls, make_timestamp(lo), make_timestamp(hi), nulls, distinct_count FROM s"""

# -- change messages -------------------------------------------------------------------

MESSAGES_CTE = """
m AS (
  SELECT topic, "partition", "offset", value,
         CASE WHEN value IS NOT NULL AND json_valid(value)
              THEN coalesce(json_type(value, '$.payload') = 'OBJECT', false) ELSE false END AS readable
  FROM cdc_messages
),
p AS (
  SELECT topic, "partition", "offset", readable,
         CASE WHEN readable THEN json_extract_string(value, '$.payload.op') END AS op,
         CASE WHEN readable THEN TRY_CAST(json_extract_string(value, '$.payload.ts_ms') AS BIGINT) END AS ts_ms,
         CASE WHEN readable THEN TRY_CAST(json_extract_string(value, '$.payload.source.lsn') AS BIGINT) END AS lsn,
         CASE WHEN readable THEN json_extract_string(value, '$.payload.source.schema') END AS source_schema,
         CASE WHEN readable THEN json_extract_string(value, '$.payload.source.table') END AS source_table,
         CASE WHEN readable AND json_type(value, '$.payload.after') NOT IN ('NULL') THEN json_extract(value, '$.payload.after') END AS after,
         CASE WHEN readable AND json_type(value, '$.payload.before') NOT IN ('NULL') THEN json_extract(value, '$.payload.before') END AS before
  FROM m
)"""


def _d_items_image(j: str) -> str:
    return f"""TRY_CAST(json_extract_string({j}, '$.itemid') AS BIGINT) AS itemid,
       json_extract_string({j}, '$.label') AS label, json_extract_string({j}, '$.abbreviation') AS abbreviation,
       json_extract_string({j}, '$.linksto') AS linksto, json_extract_string({j}, '$.category') AS category,
       json_extract_string({j}, '$.unitname') AS unitname, json_extract_string({j}, '$.param_type') AS param_type,
       TRY_CAST(json_extract_string({j}, '$.lownormalvalue') AS DOUBLE) AS lownormalvalue,
       TRY_CAST(json_extract_string({j}, '$.highnormalvalue') AS DOUBLE) AS highnormalvalue"""


_NON_EMPTY = "after IS NOT NULL AND CAST(after AS VARCHAR) <> '{}'"

CDC_OPERATION_COUNTS_SQL = f"""WITH {MESSAGES_CTE}
SELECT topic, count(*) AS messages, count(*) FILTER (WHERE NOT readable) AS unreadable,
       count(*) FILTER (WHERE readable AND op IS NOT DISTINCT FROM 'd') AS deletes,
       count(*) FILTER (WHERE readable AND op IS DISTINCT FROM 'd') AS changes
FROM p GROUP BY topic"""

CDC_FLATTEN_STREAM_SQL = f"""WITH {MESSAGES_CTE}
SELECT {_d_items_image('after')}, coalesce(op, 'c') AS operation, coalesce(ts_ms, 0) AS ts_ms, lsn,
       source_table AS table_name
FROM p WHERE topic = 'clinicaldb.public.d_items' AND readable AND {_NON_EMPTY}"""

CDC_AFTER_IMAGE_STREAM_SQL = f"""WITH {MESSAGES_CTE}
SELECT {_d_items_image('after')}
FROM p WHERE topic = 'clinicaldb.public.d_items' AND readable AND after IS NOT NULL"""

CDC_DECODE_TYPES_SQL = f"""WITH {MESSAGES_CTE}
SELECT TRY_CAST(json_extract_string(after, '$.id') AS BIGINT) AS id, json_extract_string(after, '$.name') AS name,
       json_extract_string(after, '$.email') AS email,
       make_timestamp(TRY_CAST(json_extract_string(after, '$.created_at') AS BIGINT)) AS created_at,
       make_timestamp(ts_ms * 1000) AS change_time, coalesce(op, 'c') AS operation, lsn
FROM p WHERE topic = 'clinicaldb.public.contacts' AND readable AND {_NON_EMPTY}"""

CDC_ROUTE_TABLES_SQL = f"""WITH {MESSAGES_CTE}
SELECT source_table AS table_name, coalesce(op, 'c') AS operation, coalesce(ts_ms, 0) AS ts_ms, lsn, topic,
       "partition", "offset", CAST(after AS VARCHAR) AS after
FROM p WHERE readable AND source_schema || '.' || source_table IN ('public.d_items', 'public.contacts')"""


def _current_state(topic: str, key: str, image: str, at_ms: int | None = None) -> str:
    as_of = f" AND coalesce(ts_ms, 0) <= {at_ms}" if at_ms is not None else ""
    return f"""WITH {MESSAGES_CTE},
keyed AS (
  SELECT *, coalesce(TRY_CAST(json_extract_string(after, '$.{key}') AS BIGINT),
                     TRY_CAST(json_extract_string(before, '$.{key}') AS BIGINT)) AS k
  FROM p
  WHERE topic = '{topic}' AND readable AND (after IS NULL OR CAST(after AS VARCHAR) <> '{{}}'){as_of}
),
last AS (
  SELECT *, row_number() OVER (PARTITION BY k ORDER BY lsn IS NOT NULL DESC, lsn DESC, "offset" DESC) AS rn
  FROM keyed WHERE k IS NOT NULL
)
SELECT {image} FROM last WHERE rn = 1 AND op IS DISTINCT FROM 'd' AND after IS NOT NULL"""


CDC_CURRENT_STATE_SQL = _current_state("clinicaldb.public.d_items", "itemid", _d_items_image("after") + ", ts_ms")
CDC_STATE_AS_OF_SQL = _current_state(
    "clinicaldb.public.d_items", "itemid", _d_items_image("after") + ", ts_ms", 1773532800000
)
CDC_CONTACTS_CURRENT_STATE_SQL = _current_state(
    "clinicaldb.public.contacts",
    "id",
    "TRY_CAST(json_extract_string(after, '$.id') AS BIGINT) AS id, json_extract_string(after, '$.name') AS name, "
    "json_extract_string(after, '$.email') AS email, "
    "make_timestamp(TRY_CAST(json_extract_string(after, '$.created_at') AS BIGINT)) AS created_at",
)

CDC_LIVE_REPLICA_SQL = "\nUNION ALL\n".join(
    "SELECT * FROM (" + _current_state(topic, key, f"'{name}' AS table_name, k AS row_key, CAST(after AS VARCHAR) AS after, ts_ms") + ")"
    for name, topic, key in [("d_items", "clinicaldb.public.d_items", "itemid"), ("contacts", "clinicaldb.public.contacts", "id")]
)

CDC_SILVER_D_ITEMS_SQL = (
    "WITH current_items AS ("
    + _current_state("clinicaldb.public.d_items", "itemid", _d_items_image("after"))
    + "),\npatched AS (SELECT itemid, label, abbreviation, linksto, category, unitname, param_type, "
    + "CASE itemid WHEN 220045 THEN 60.0 WHEN 220052 THEN 70.0 WHEN 220277 THEN 90.0 ELSE lownormalvalue END AS lownormalvalue, "
    + "CASE itemid WHEN 220045 THEN 100.0 WHEN 220052 THEN 100.0 WHEN 220277 THEN 100.0 ELSE highnormalvalue END AS highnormalvalue "
    + "FROM current_items)\n"
    + _silver_d_items_from("patched")
)

# -- admissions, outpatients, hourly series, alerts ----------------------------------


def _days(start: str, end: str) -> str:
    return f"(epoch_us({end}) - epoch_us({start})) / 86400000000.0"


FACT_ADMISSIONS_SQL = _with(SILVER_ICUSTAYS_CTE) + f"""
SELECT hadm_id, subject_id, trim(admission_type, ' ') AS admission_type, CAST(hospital_expire_flag AS INTEGER) AS died,
       {_key(_rescaled_ts('admittime'))} AS admit_timekey, {_key(_rescaled_ts('dischtime'))} AS discharge_timekey,
       {_days('admittime', 'dischtime')} AS hospital_days,
       (SELECT count(*) FROM silver_icustays s WHERE s.hadm_id = a.hadm_id) AS icu_stays,
       (SELECT coalesce(sum(los), 0.0) FROM silver_icustays s WHERE s.hadm_id = a.hadm_id) AS icu_days,
       {_days('dischtime', '(lead(admittime) OVER (PARTITION BY subject_id ORDER BY admittime, hadm_id))')} AS days_to_next
FROM admissions a"""

FACT_OUTPATIENT_MEASUREMENTS_SQL = f"""WITH results AS (
  SELECT subject_id, {_key(_rescaled_date('chartdate'))} AS timekey, seq_num, trim(result_name, ' ') AS result_name, trim(result_value, ' ') AS v
  FROM (SELECT DISTINCT * FROM omr)
),
pairs AS (SELECT *, coalesce(regexp_full_match(v, '[0-9]+([.][0-9]+)?/[0-9]+([.][0-9]+)?'), false) AS paired FROM results)
SELECT subject_id, timekey, seq_num, result_name, 'systolic' AS part, NULL AS sign, CAST(split_part(v, '/', 1) AS DOUBLE) AS value FROM pairs WHERE paired
UNION ALL
SELECT subject_id, timekey, seq_num, result_name, 'diastolic', NULL, CAST(split_part(v, '/', 2) AS DOUBLE) FROM pairs WHERE paired
UNION ALL
SELECT subject_id, timekey, seq_num, result_name, NULL,
       CASE WHEN regexp_full_match(v, '[<>][0-9]+([.][0-9]+)?') THEN v[1] END,
       CASE WHEN regexp_full_match(v, '[<>]?[0-9]+([.][0-9]+)?') THEN CAST(ltrim(v, '<>') AS DOUBLE) END
FROM pairs WHERE NOT paired"""


def _hour_median(item: int, hour: str) -> str:
    return (
        f"(SELECT median(valuenum) FROM readings c WHERE c.stay_id = h.stay_id AND itemid = {item} "
        f"AND charttime >= h.intime + to_hours({hour}) AND charttime < h.intime + to_hours({hour} + 1))"
    )


# The hourly series without the model's risk.
STAY_HOURS_SQL = f"""WITH readings AS (SELECT DISTINCT * FROM chartevents WHERE itemid IN {VITALS}),
hours AS (
  SELECT stay_id, subject_id, intime, outtime, unnest(range(0, 1 + CAST(date_diff('hour', intime, outtime) AS BIGINT))) AS hour
  FROM (SELECT DISTINCT * FROM icustays) WHERE stay_id IS NOT NULL AND subject_id IS NOT NULL AND hadm_id IS NOT NULL
),
measured AS (
  SELECT stay_id, subject_id, CAST(hour AS INTEGER) AS hour, {', '.join(f"{_hour_median(item, 'hour')} AS m{item}" for item in (220045, 220050, 220051, 220052, 220277))}
  FROM hours h WHERE intime + to_hours(hour) < outtime
)
SELECT stay_id, subject_id, hour,
       {', '.join(f"(SELECT arg_max(m{item}, hour) FROM measured e WHERE e.stay_id = m.stay_id AND e.hour <= m.hour AND m{item} IS NOT NULL)" for item in (220045, 220050, 220051, 220052, 220277))},
       (SELECT CAST(m220052 < 70 AS INTEGER) FROM measured n WHERE n.stay_id = m.stay_id AND n.hour = m.hour + 1) AS low_next
FROM measured m"""

VITAL_ALERTS_SQL = f"""WITH {SILVER_D_ITEMS_CTE},
bounds AS (
  SELECT itemid, CASE count(DISTINCT lownormalvalue) WHEN 1 THEN nullif(min(lownormalvalue), -1) END AS low,
         CASE count(DISTINCT highnormalvalue) WHEN 1 THEN nullif(min(highnormalvalue), -1) END AS high
  FROM silver_d_items GROUP BY itemid
),
moments AS (
  SELECT stay_id, itemid, charttime, min(valuenum) AS least, max(valuenum) AS greatest,
         CASE WHEN max(valuenum) < any_value(low) THEN 'low' WHEN min(valuenum) > any_value(high) THEN 'high' ELSE '' END AS side
  FROM chartevents LEFT JOIN bounds USING (itemid)
  WHERE itemid IN {VITALS} AND subject_id IS NOT NULL AND stay_id IS NOT NULL AND charttime IS NOT NULL AND valuenum IS NOT NULL AND NOT isnan(valuenum)
  GROUP BY stay_id, itemid, charttime
),
numbered AS (
  SELECT *, lead(charttime) OVER o AS following, row_number() OVER o - row_number() OVER (PARTITION BY stay_id, itemid, side ORDER BY charttime) AS run
  FROM moments WINDOW o AS (PARTITION BY stay_id, itemid ORDER BY charttime)
)
SELECT stay_id, itemid, side, {_utc('min(charttime)')} AS started, {_utc('max(charttime)')} AS last_outside,
       {_utc('arg_max_null(following, charttime)')} AS ended, count(*) AS moments,
       CASE side WHEN 'low' THEN min(least) ELSE max(greatest) END AS worst
FROM numbered WHERE side <> '' GROUP BY stay_id, itemid, side, run"""

ITEM_DICTIONARY_HISTORY_SQL = f"""WITH {MESSAGES_CTE},
changes AS (
  SELECT {_d_items_image('after')}, op IS NOT DISTINCT FROM 'd' OR after IS NULL AS removed, lsn, "offset",
         coalesce(TRY_CAST(json_extract_string(after, '$.itemid') AS BIGINT), TRY_CAST(json_extract_string(before, '$.itemid') AS BIGINT)) AS k,
         TRY_CAST(json_extract_string(value, '$.payload.source.ts_ms') AS BIGINT) AS changed_ms
  FROM p JOIN m USING (topic, "partition", "offset")
  WHERE topic = 'clinicaldb.public.d_items' AND p.readable AND (after IS NULL OR CAST(after AS VARCHAR) <> '{{}}')
),
compared AS (
  SELECT *, CASE WHEN removed THEN 'removed' ELSE CAST((itemid, label, abbreviation, linksto, category, unitname, param_type, lownormalvalue, highnormalvalue) AS VARCHAR) END AS state,
         lag(state) OVER (PARTITION BY k ORDER BY lsn NULLS FIRST, "offset") AS before_state
  FROM changes WHERE k IS NOT NULL
),
starts AS (
  SELECT *, lead(changed_ms) OVER o AS ended_ms, lead(k) OVER o IS NULL AS is_current
  FROM compared WHERE state IS DISTINCT FROM before_state WINDOW o AS (PARTITION BY k ORDER BY lsn NULLS FIRST, "offset")
)
SELECT k AS itemid, CAST(row_number() OVER (PARTITION BY k ORDER BY lsn NULLS FIRST, "offset") AS INTEGER) AS version,
       label, abbreviation, linksto, category, unitname, param_type, lownormalvalue, highnormalvalue,
       make_timestamp(changed_ms * 1000) AS valid_from, make_timestamp(ended_ms * 1000) AS valid_to, is_current
FROM starts WHERE NOT removed"""


ORACLE_SQL: dict[str, str] = {
    "fact_admissions": FACT_ADMISSIONS_SQL,
    "fact_outpatient_measurements": FACT_OUTPATIENT_MEASUREMENTS_SQL,
    "vital_alerts_stream": VITAL_ALERTS_SQL,
    "item_dictionary_history": ITEM_DICTIONARY_HISTORY_SQL,
    "lab_abnormal_flags": LAB_ABNORMAL_FLAGS_SQL,
    "silver_patients": SILVER_PATIENTS_SQL,
    "silver_icustays": SILVER_ICUSTAYS_SQL,
    "silver_d_items": SILVER_D_ITEMS_SQL,
    "silver_chartevents": SILVER_CHARTEVENTS_SQL,
    "dedup_chartevents": DEDUP_CHARTEVENTS_SQL,
    "dim_patient": DIM_PATIENT_SQL,
    "dim_icu_stay": DIM_ICU_STAY_SQL,
    "dim_event_type": DIM_EVENT_TYPE_SQL,
    "dim_time_fact_range": DIM_TIME_FACT_RANGE_SQL,
    "silver_labevents": SILVER_LABEVENTS_SQL,
    "fact_lab_results": FACT_LAB_RESULTS_SQL,
    "stay_timeline": STAY_TIMELINE_SQL,
    "data_quality_checks": DATA_QUALITY_CHECKS_SQL,
    "icu_stay_features": ICU_STAY_FEATURES_SQL,
    "abnormal_readings_per_stay": ABNORMAL_READINGS_PER_STAY_SQL,
    "duplicate_minute_keys": DUPLICATE_MINUTE_KEYS_SQL,
    "readings_per_item": READINGS_PER_ITEM_SQL,
    "vital_signs_hourly": VITAL_SIGNS_HOURLY_SQL,
    "align_pressure_triplets": ALIGN_PRESSURE_TRIPLETS_SQL,
    "column_null_profile": COLUMN_NULL_PROFILE_SQL,
    "layer_row_reconciliation": LAYER_ROW_RECONCILIATION_SQL,
    "preview_rows": PREVIEW_ROWS_SQL,
    "join_diagnostics": JOIN_DIAGNOSTICS_SQL,
    "star_integrity": STAR_INTEGRITY_SQL,
    "split_column_profile": SPLIT_COLUMN_PROFILE_SQL,
    "cdc_operation_counts": CDC_OPERATION_COUNTS_SQL,
    "cdc_flatten_stream": CDC_FLATTEN_STREAM_SQL,
    "cdc_after_image_stream": CDC_AFTER_IMAGE_STREAM_SQL,
    "cdc_decode_types": CDC_DECODE_TYPES_SQL,
    "cdc_route_tables": CDC_ROUTE_TABLES_SQL,
    "cdc_current_state": CDC_CURRENT_STATE_SQL,
    "cdc_current_state_stream": CDC_CURRENT_STATE_SQL,
    "cdc_state_as_of": CDC_STATE_AS_OF_SQL,
    "cdc_contacts_current_state": CDC_CONTACTS_CURRENT_STATE_SQL,
    "cdc_silver_d_items": CDC_SILVER_D_ITEMS_SQL,
    "cdc_live_replica": CDC_LIVE_REPLICA_SQL,
}
