"""Independent SQL statements (DuckDB) for the cleaned tables, dimensions, dead letters and fact.

Written independently of the Spark plans, row by row and with plain
windows, as a second statement of what the jobs compute. Tests run it over
the same Parquet tables, registered as views under their table names, and
compare results. The helpers build SQL expression text; the constants are
complete queries.
"""

from __future__ import annotations

from wardbook.functions.text import WHITE_SPACE


def _strip(x: str) -> str:
    return f"trim({x}, '{WHITE_SPACE}')"


def _clean(x: str) -> str:
    return f"coalesce({_strip(x)}, '')"


def _title(x: str) -> str:
    runs = r"'([\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+)'"
    return (f"array_to_string(list_transform(regexp_extract_all({x}, {runs}, 1), "
            f"lambda r: upper(r[1]) || lower(r[2:])), '')")


def _capitalize(x: str) -> str:
    return f"(upper(({x})[1]) || lower(({x})[2:]))"


def _iso(y: str, m: str, d: str) -> str:
    return f"TRY_CAST({y} || '-' || lpad({m}, 2, '0') || '-' || lpad({d}, 2, '0') AS DATE)"


def _date(x: str) -> str:
    s = _strip(x)
    iso = r"'^(\d{4})-(\d{1,2})-(\d{1,2})$'"
    slash = r"'^(\d{1,2})/(\d{1,2})/(\d{4})$'"
    dash = r"'^(\d{1,2})-(\d{1,2})-(\d{4})$'"

    def g(p: str, i: int) -> str:
        return f"regexp_extract({s}, {p}, {i})"

    ok = f"{s} NOT LIKE '%0000%'"
    return (
        "coalesce("
        f"CASE WHEN regexp_matches({s}, {iso}) AND {ok} THEN {_iso(g(iso, 1), g(iso, 2), g(iso, 3))} END, "
        f"CASE WHEN regexp_matches({s}, {slash}) AND {ok} THEN {_iso(g(slash, 3), g(slash, 2), g(slash, 1))} END, "
        f"CASE WHEN regexp_matches({s}, {slash}) AND {ok} THEN {_iso(g(slash, 3), g(slash, 1), g(slash, 2))} END, "
        f"CASE WHEN regexp_matches({s}, {dash}) AND {ok} THEN {_iso(g(dash, 3), g(dash, 2), g(dash, 1))} END)"
    )


def _integer(x: str) -> str:
    s = _strip(x)
    return (f"coalesce(CASE WHEN regexp_matches({s}, '^[+-]?[0-9]+(_[0-9]+)*$') "
            f"THEN TRY_CAST(replace({s}, '_', '') AS BIGINT) END, 0)")


def _double(x: str) -> str:
    s = _strip(x)
    digits = "[0-9]+(_[0-9]+)*"
    shape = f"'^[+-]?({digits}(\\.({digits})?)?|\\.{digits})([eE][+-]?{digits})?$'"
    v = f"CASE WHEN regexp_matches({s}, {shape}) THEN TRY_CAST(replace({s}, '_', '') AS DOUBLE) END"
    return f"coalesce(CASE WHEN isfinite({v}) THEN {v} END, 0.0)"


TAGGED_ADMISSIONS = f"""
tagged AS (
    SELECT *, {_date('admission_date')} AS adm, {_date('discharge_date')} AS dis
    FROM admission_rows
),
reasons AS (
    SELECT *,
        CASE WHEN admission_date IS NULL OR discharge_date IS NULL THEN 'missing_fields'
             WHEN adm IS NULL OR dis IS NULL THEN 'invalid_date' END AS reject_reason
    FROM tagged
),
valid AS (
    SELECT {_clean('admission_id')} AS admission_id, {_clean('patient_id')} AS patient_id,
           {_clean('doctor_id')} AS doctor_id, {_clean('department_id')} AS department_id,
           {_clean('treatment_id')} AS treatment_id, adm AS admission_date, dis AS discharge_date,
           CAST(greatest(dis - adm, 0) AS BIGINT) AS length_of_stay,
           coalesce(lower(readmission_flag) = 'true', false) AS sender_flag,
           run_date, source_file, line_no
    FROM reasons WHERE reject_reason IS NULL
),
fact AS (
    SELECT admission_id, patient_id, doctor_id, department_id, treatment_id, admission_date,
           discharge_date, length_of_stay,
           coalesce(admission_date - lag(admission_date) OVER (
               PARTITION BY patient_id
               ORDER BY admission_date, admission_id, run_date, source_file, line_no) <= 30, false)
           AS readmission_flag
    FROM valid
)"""

CLEAN_DIMENSIONS = f"""
clean_patients AS (
    SELECT {_clean('patient_id')} AS patient_id, {_integer('age')} AS age,
           {_capitalize(_clean('gender'))} AS gender, {_title(_clean('city'))} AS city,
           run_date, source_file, line_no
    FROM patient_rows
),
clean_doctors AS (
    SELECT {_clean('doctor_id')} AS doctor_id, {_title(_clean('name'))} AS name,
           {_title(_clean('specialization'))} AS specialization, run_date, source_file, line_no
    FROM doctor_rows
),
clean_departments AS (
    SELECT {_clean('department_id')} AS department_id, {_title(_clean('department_name'))} AS department_name,
           run_date, source_file, line_no
    FROM department_rows
),
clean_treatments AS (
    SELECT {_clean('treatment_id')} AS treatment_id, {_title(_clean('treatment_name'))} AS treatment_name,
           {_double('treatment_cost')} AS treatment_cost, run_date, source_file, line_no
    FROM treatment_rows
),
dim_patients AS (
    SELECT patient_id, age, gender, city,
           CASE WHEN age < 18 THEN 'Paediatric' WHEN age < 40 THEN 'Young Adult'
                WHEN age < 60 THEN 'Middle-Aged' ELSE 'Senior' END AS age_band
    FROM clean_patients
    QUALIFY row_number() OVER (PARTITION BY patient_id
                               ORDER BY run_date DESC, source_file DESC, line_no DESC) = 1
),
dim_doctors AS (
    SELECT doctor_id, name, specialization FROM clean_doctors
    QUALIFY row_number() OVER (PARTITION BY doctor_id
                               ORDER BY run_date DESC, source_file DESC, line_no DESC) = 1
),
dim_departments AS (
    SELECT department_id, department_name FROM clean_departments
    QUALIFY row_number() OVER (PARTITION BY department_id
                               ORDER BY run_date DESC, source_file DESC, line_no DESC) = 1
),
dim_treatments AS (
    SELECT treatment_id, treatment_name, treatment_cost,
           CASE WHEN treatment_cost < 5000 THEN 'Low' WHEN treatment_cost < 20000 THEN 'Medium'
                WHEN treatment_cost < 50000 THEN 'High' ELSE 'Critical' END AS cost_band
    FROM clean_treatments
    QUALIFY row_number() OVER (PARTITION BY treatment_id
                               ORDER BY run_date DESC, source_file DESC, line_no DESC) = 1
)"""

WITH_ALL = f"WITH {TAGGED_ADMISSIONS.strip()},\n{CLEAN_DIMENSIONS.strip()}\n"


def _query(body: str) -> str:
    return WITH_ALL + body


CLEAN_PATIENTS_SQL = _query("SELECT * FROM clean_patients")
CLEAN_DOCTORS_SQL = _query("SELECT * FROM clean_doctors")
CLEAN_DEPARTMENTS_SQL = _query("SELECT * FROM clean_departments")
CLEAN_TREATMENTS_SQL = _query("SELECT * FROM clean_treatments")
DIM_PATIENTS_SQL = _query("SELECT * FROM dim_patients")
DIM_DOCTORS_SQL = _query("SELECT * FROM dim_doctors")
DIM_DEPARTMENTS_SQL = _query("SELECT * FROM dim_departments")
DIM_TREATMENTS_SQL = _query("SELECT * FROM dim_treatments")
DEAD_LETTER_ADMISSIONS_SQL = _query(
    "SELECT admission_id, patient_id, doctor_id, department_id, treatment_id, admission_date, "
    "discharge_date, readmission_flag, reject_reason, run_date, source_file, line_no "
    "FROM reasons WHERE reject_reason IS NOT NULL"
)
# The fact without its load timestamp, which differs per run.
FACT_ADMISSIONS_WITHOUT_STAMP_SQL = _query("SELECT * FROM fact")
