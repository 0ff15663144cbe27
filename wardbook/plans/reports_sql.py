"""Independent SQL statements (DuckDB) for reports, built on the fact and dimensions of ``marts_sql``."""

from __future__ import annotations

from wardbook.plans.marts_sql import WITH_ALL


def _query(body: str) -> str:
    return WITH_ALL + body


AVG_STAY_BY_DEPARTMENT_SQL = _query("""
SELECT f.department_id, d.department_name, count(*) AS admissions,
       CAST(sum(length_of_stay) AS BIGINT) AS total_days,
       sum(length_of_stay) / count(*) AS avg_length_of_stay
FROM fact f LEFT JOIN dim_departments d USING (department_id)
GROUP BY f.department_id, d.department_name""")

READMISSION_RATE_BY_MONTH_SQL = _query("""
SELECT CAST(date_trunc('month', admission_date) AS DATE) AS admission_month, count(*) AS admissions,
       count(*) FILTER (WHERE readmission_flag) AS readmissions,
       count(*) FILTER (WHERE readmission_flag) / count(*) AS readmission_rate
FROM fact GROUP BY 1""")

READMISSION_RATE_BY_DEPARTMENT_SQL = _query("""
SELECT f.department_id, d.department_name, count(*) AS admissions,
       count(*) FILTER (WHERE readmission_flag) AS readmissions,
       count(*) FILTER (WHERE readmission_flag) / count(*) AS readmission_rate
FROM fact f LEFT JOIN dim_departments d USING (department_id)
GROUP BY f.department_id, d.department_name""")

DOCTOR_PATIENT_LOAD_SQL = _query("""
SELECT f.doctor_id, d.name, d.specialization, count(*) AS admissions,
       count(DISTINCT patient_id) AS distinct_patients, CAST(sum(length_of_stay) AS BIGINT) AS bed_days
FROM fact f LEFT JOIN dim_doctors d USING (doctor_id)
GROUP BY f.doctor_id, d.name, d.specialization""")

LENGTH_OF_STAY_HISTOGRAM_SQL = _query("""
SELECT length_of_stay, admissions,
       sum(admissions) OVER (ORDER BY length_of_stay) / sum(admissions) OVER () AS cumulative_share
FROM (SELECT length_of_stay, count(*) AS admissions FROM fact GROUP BY 1)""")

WEEKDAY_ADMISSION_PATTERN_SQL = _query("""
SELECT CAST(isodow(admission_date) AS INTEGER) AS weekday, count(*) AS admissions,
       count(DISTINCT admission_date) AS dates,
       count(*) / count(DISTINCT admission_date) AS avg_per_date,
       count(*) / sum(count(*)) OVER () AS share
FROM fact GROUP BY 1""")

TREATMENT_MIX_BY_DEPARTMENT_SQL = _query("""
SELECT department_id, treatment_id, count(*) AS admissions,
       count(*) / sum(count(*)) OVER (PARTITION BY department_id) AS share_in_department
FROM fact GROUP BY 1, 2""")

PATIENT_ADMISSION_HISTORY_SQL = _query("""
SELECT patient_id, count(*) AS admissions, min(admission_date) AS first_admission_date,
       max(admission_date) AS last_admission_date, CAST(sum(length_of_stay) AS BIGINT) AS bed_days,
       count(*) FILTER (WHERE readmission_flag) AS readmissions,
       count(DISTINCT department_id) AS departments, count(DISTINCT doctor_id) AS doctors
FROM fact GROUP BY 1""")

DEPARTMENT_OCCUPANCY_SQL = _query("""
SELECT f.department_id, d.department_name, CAST(day AS DATE) AS census_date, count(*) AS occupied_beds
FROM fact f LEFT JOIN dim_departments d USING (department_id),
     unnest(generate_series(f.admission_date, f.discharge_date - 1, INTERVAL 1 DAY)) AS g(day)
WHERE f.length_of_stay > 0
GROUP BY f.department_id, d.department_name, day""")

CHECK_ACCEPTED_GENDER_SQL = _query("""
SELECT gender, count(*) AS patients FROM dim_patients
WHERE gender IS NOT NULL AND gender NOT IN ('Male', 'Female', 'Other', 'Unknown')
GROUP BY 1""")

DEAD_LETTER_SUMMARY_SQL = _query("""
SELECT run_date, reject_reason, count(*) AS rejected_rows, any_value(received) AS received_rows,
       count(*) / any_value(received) AS reject_share
FROM (SELECT *, count(*) OVER (PARTITION BY run_date) AS received FROM reasons)
WHERE reject_reason IS NOT NULL GROUP BY 1, 2""")

LATE_ARRIVAL_REPORT_SQL = _query("""
SELECT run_date, count(*) AS valid_rows,
       count(*) FILTER (WHERE run_date - greatest(admission_date, discharge_date) > 7) AS late_rows,
       CAST(max(run_date - greatest(admission_date, discharge_date)) AS BIGINT) AS max_lag_days,
       min(admission_date) AS oldest_admission_date
FROM valid GROUP BY 1""")

DUPLICATE_ADMISSION_REPORT_SQL = _query("""
SELECT admission_id, count(*) AS copies,
       count(DISTINCT (patient_id, doctor_id, department_id, treatment_id, admission_date, discharge_date))
       AS versions, min(run_date) AS first_run_date, max(run_date) AS last_run_date
FROM valid GROUP BY 1 HAVING count(*) >= 2""")

DROP_MANIFEST_SQL = """
WITH files AS (
    SELECT 'admissions' AS entity, source_file, run_date, line_no FROM admission_rows
    UNION ALL SELECT 'patients', source_file, run_date, line_no FROM patient_rows
    UNION ALL SELECT 'doctors', source_file, run_date, line_no FROM doctor_rows
    UNION ALL SELECT 'departments', source_file, run_date, line_no FROM department_rows
    UNION ALL SELECT 'treatments', source_file, run_date, line_no FROM treatment_rows
)
SELECT entity, source_file, run_date, count(*) AS rows, count(DISTINCT line_no) AS distinct_lines,
       max(line_no) AS last_line
FROM files GROUP BY 1, 2, 3"""

DOCTOR_MONTHLY_LOAD_SQL = _query("""
SELECT doctor_id, CAST(date_trunc('month', admission_date) AS DATE) AS admission_month, count(*) AS admissions,
       count(DISTINCT patient_id) AS distinct_patients, CAST(sum(length_of_stay) AS BIGINT) AS bed_days
FROM fact GROUP BY 1, 2""")

DOCTOR_DEPARTMENT_CROSSWALK_SQL = _query("""
SELECT doctor_id, department_id, count(*) AS admissions, min(admission_date) AS first_admission_date,
       max(admission_date) AS last_admission_date,
       count(*) / sum(count(*)) OVER (PARTITION BY doctor_id) AS share_of_doctor
FROM fact GROUP BY 1, 2""")

SPECIALIZATION_LOAD_SQL = _query("""
SELECT d.specialization, count(DISTINCT f.doctor_id) AS doctors, count(*) AS admissions,
       CAST(sum(f.length_of_stay) AS BIGINT) AS bed_days, count(*) / count(DISTINCT f.doctor_id) AS admissions_per_doctor
FROM fact f LEFT JOIN dim_doctors d USING (doctor_id) GROUP BY 1""")

READMISSION_RATE_BY_AGE_BAND_SQL = _query("""
SELECT p.age_band, count(*) AS admissions, count(*) FILTER (WHERE f.readmission_flag) AS readmissions,
       count(*) FILTER (WHERE f.readmission_flag) / count(*) AS readmission_rate
FROM fact f LEFT JOIN dim_patients p USING (patient_id) GROUP BY 1""")

COST_BY_DEPARTMENT_MONTH_SQL = _query("""
SELECT f.department_id, CAST(date_trunc('month', f.admission_date) AS DATE) AS admission_month, count(*) AS admissions,
       count(t.treatment_id) AS priced_admissions, count(*) - count(t.treatment_id) AS unpriced_admissions,
       CAST(coalesce(sum(round(t.treatment_cost, 2)), 0) AS DECIMAL(18, 2)) AS total_cost
FROM fact f LEFT JOIN dim_treatments t USING (treatment_id) GROUP BY 1, 2""")

TREATMENT_COST_BY_TREATMENT_SQL = _query("""
SELECT f.treatment_id, t.treatment_name, t.cost_band, count(*) AS admissions,
       CAST(sum(round(t.treatment_cost, 2)) AS DECIMAL(18, 2)) AS total_cost, avg(t.treatment_cost) AS avg_cost
FROM fact f LEFT JOIN dim_treatments t USING (treatment_id) GROUP BY 1, 2, 3""")

CHECK_RELATIONSHIPS_SQL = _query("""
SELECT admission_id, admission_date, 'patient_id' AS column_name, patient_id AS key_value FROM fact
WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM dim_patients WHERE patient_id IS NOT NULL)
UNION ALL
SELECT admission_id, admission_date, 'doctor_id', doctor_id FROM fact
WHERE doctor_id IS NOT NULL AND doctor_id NOT IN (SELECT doctor_id FROM dim_doctors WHERE doctor_id IS NOT NULL)
UNION ALL
SELECT admission_id, admission_date, 'department_id', department_id FROM fact
WHERE department_id IS NOT NULL
  AND department_id NOT IN (SELECT department_id FROM dim_departments WHERE department_id IS NOT NULL)
UNION ALL
SELECT admission_id, admission_date, 'treatment_id', treatment_id FROM fact
WHERE treatment_id IS NOT NULL
  AND treatment_id NOT IN (SELECT treatment_id FROM dim_treatments WHERE treatment_id IS NOT NULL)""")

CLASSIFY_FILES_SQL = """
SELECT file_path,
       CASE WHEN lower(file_path) LIKE '%admissions%' THEN 'admissions'
            WHEN lower(file_path) LIKE '%patients%' THEN 'patients'
            WHEN lower(file_path) LIKE '%doctors%' THEN 'doctors'
            WHEN lower(file_path) LIKE '%departments%' THEN 'departments'
            WHEN lower(file_path) LIKE '%treatments%' THEN 'treatments' END AS entity
FROM inbox_files"""

AGE_GENDER_MIX_BY_DEPARTMENT_SQL = _query("""
SELECT f.department_id, p.age_band, p.gender, count(*) AS admissions, count(DISTINCT f.patient_id) AS distinct_patients
FROM fact f LEFT JOIN dim_patients p USING (patient_id) GROUP BY 1, 2, 3""")

CITY_CATCHMENT_BY_DEPARTMENT_SQL = _query("""
SELECT f.department_id, p.city, count(*) AS admissions, count(DISTINCT f.patient_id) AS distinct_patients,
       count(*) / sum(count(*)) OVER (PARTITION BY f.department_id) AS share_in_department
FROM fact f LEFT JOIN dim_patients p USING (patient_id) GROUP BY 1, 2""")

TOP_DOCTORS_BY_BED_DAYS_SQL = _query("""
SELECT specialization, doctor_id, name, bed_days, admissions, CAST(bed_days_rank AS INTEGER) AS bed_days_rank
FROM (SELECT d.specialization, f.doctor_id, d.name, CAST(sum(f.length_of_stay) AS BIGINT) AS bed_days,
             count(*) AS admissions,
             rank() OVER (PARTITION BY d.specialization ORDER BY sum(f.length_of_stay) DESC) AS bed_days_rank
      FROM fact f LEFT JOIN dim_doctors d USING (doctor_id) GROUP BY 1, 2, 3)
WHERE bed_days_rank <= 5""")

TREATMENT_COST_BY_BAND_SQL = _query("""
SELECT t.cost_band, count(*) AS admissions, CAST(sum(round(t.treatment_cost, 2)) AS DECIMAL(18, 2)) AS total_cost,
       avg(t.treatment_cost) AS avg_cost
FROM fact f LEFT JOIN dim_treatments t USING (treatment_id) GROUP BY 1""")

CHECK_UNIQUE_KEYS_SQL = _query("""
SELECT 'fact_admissions' AS table_name, 'admission_id' AS column_name, admission_id AS key_value,
       count(*) AS occurrences
FROM fact WHERE admission_id IS NOT NULL GROUP BY admission_id HAVING count(*) > 1
UNION ALL SELECT 'dim_patients', 'patient_id', patient_id, count(*) FROM dim_patients
WHERE patient_id IS NOT NULL GROUP BY patient_id HAVING count(*) > 1
UNION ALL SELECT 'dim_doctors', 'doctor_id', doctor_id, count(*) FROM dim_doctors
WHERE doctor_id IS NOT NULL GROUP BY doctor_id HAVING count(*) > 1
UNION ALL SELECT 'dim_departments', 'department_id', department_id, count(*) FROM dim_departments
WHERE department_id IS NOT NULL GROUP BY department_id HAVING count(*) > 1
UNION ALL SELECT 'dim_treatments', 'treatment_id', treatment_id, count(*) FROM dim_treatments
WHERE treatment_id IS NOT NULL GROUP BY treatment_id HAVING count(*) > 1""")

ORPHAN_REFERENCE_REPORT_SQL = WITH_ALL.rstrip() + ",\norphans AS (" + CHECK_RELATIONSHIPS_SQL[len(WITH_ALL):] + """)
SELECT column_name, key_value, count(*) AS fact_rows, min(admission_date) AS first_admission_date,
       max(admission_date) AS last_admission_date
FROM orphans GROUP BY 1, 2"""

ADMISSIONS_ROLLUP_SQL = _query("""
SELECT concat_ws(',', CASE WHEN grouping(department_id) = 0 THEN 'department_id' END,
                      CASE WHEN grouping(admission_year) = 0 THEN 'admission_year' END,
                      CASE WHEN grouping(cost_band) = 0 THEN 'cost_band' END) AS level,
       department_id, CAST(admission_year AS INTEGER) AS admission_year, cost_band,
       count(*) AS admissions, CAST(sum(length_of_stay) AS BIGINT) AS bed_days
FROM (SELECT f.department_id, year(f.admission_date) AS admission_year, t.cost_band, f.length_of_stay
      FROM fact f LEFT JOIN dim_treatments t USING (treatment_id))
GROUP BY CUBE (department_id, admission_year, cost_band)""")

AVERAGE_DAILY_CENSUS_SQL = WITH_ALL.rstrip() + ",\noccupancy AS (" + DEPARTMENT_OCCUPANCY_SQL[len(WITH_ALL):] + """)
SELECT department_id, CAST(date_trunc('month', census_date) AS DATE) AS census_month,
       CAST(sum(occupied_beds) AS BIGINT) AS bed_days,
       CAST(day(last_day(min(census_date))) AS INTEGER) AS days_in_month,
       sum(occupied_beds) / day(last_day(min(census_date))) AS avg_daily_census
FROM occupancy GROUP BY 1, 2"""

PEAK_CENSUS_BY_DEPARTMENT_SQL = WITH_ALL.rstrip() + ",\noccupancy AS (" + DEPARTMENT_OCCUPANCY_SQL[len(WITH_ALL):] + """)
SELECT department_id, any_value(department_name) AS department_name, max(occupied_beds) AS peak_beds,
       min(census_date) FILTER (WHERE occupied_beds = peak) AS first_peak_date,
       count(*) FILTER (WHERE occupied_beds = peak) AS days_at_peak, count(*) AS occupied_days,
       sum(occupied_beds) / count(*) AS avg_occupied_beds
FROM (SELECT *, max(occupied_beds) OVER (PARTITION BY department_id) AS peak FROM occupancy)
GROUP BY department_id"""

CHECK_NOT_NULL_SQL = _query("""
SELECT 'fact_admissions' AS table_name, c AS column_name, n AS null_rows FROM (
    SELECT 'admission_id' AS c, count(*) FILTER (WHERE admission_id IS NULL) AS n FROM fact
    UNION ALL SELECT 'patient_id', count(*) FILTER (WHERE patient_id IS NULL) FROM fact
    UNION ALL SELECT 'doctor_id', count(*) FILTER (WHERE doctor_id IS NULL) FROM fact
    UNION ALL SELECT 'department_id', count(*) FILTER (WHERE department_id IS NULL) FROM fact
    UNION ALL SELECT 'treatment_id', count(*) FILTER (WHERE treatment_id IS NULL) FROM fact
    UNION ALL SELECT 'length_of_stay', count(*) FILTER (WHERE length_of_stay IS NULL) FROM fact)
UNION ALL SELECT 'dim_patients', 'patient_id', count(*) FILTER (WHERE patient_id IS NULL) FROM dim_patients
UNION ALL SELECT 'dim_doctors', 'doctor_id', count(*) FILTER (WHERE doctor_id IS NULL) FROM dim_doctors
UNION ALL SELECT 'dim_departments', 'department_id', count(*) FILTER (WHERE department_id IS NULL) FROM dim_departments
UNION ALL SELECT 'dim_treatments', 'treatment_id', count(*) FILTER (WHERE treatment_id IS NULL) FROM dim_treatments""")

CHECK_NONNEGATIVE_RANGES_SQL = _query("""
SELECT 'fact_admissions' AS table_name, 'length_of_stay' AS column_name, admission_id AS row_key,
       CAST(length_of_stay AS DOUBLE) AS value
FROM fact WHERE length_of_stay < 0
UNION ALL
SELECT 'dim_treatments', 'treatment_cost', treatment_id, treatment_cost FROM dim_treatments WHERE treatment_cost < 0""")

UPSERT_DIM_PATIENTS_SQL = _query("""
SELECT d.patient_id, d.age, d.gender, d.city, d.age_band, r.first_run_date, r.last_run_date
FROM dim_patients d JOIN (SELECT patient_id, min(run_date) AS first_run_date, max(run_date) AS last_run_date
                          FROM clean_patients GROUP BY 1) r USING (patient_id)""")

PATIENT_HISTORY_SCD2_SQL = _query("""
SELECT patient_id, CAST(row_number() OVER w AS INTEGER) AS version, age, gender, city, run_date AS valid_from,
       lead(run_date) OVER w AS valid_to, lead(run_date) OVER w IS NULL AS is_current
FROM (SELECT *, lag((age, gender, city)) OVER (PARTITION BY patient_id ORDER BY run_date, source_file, line_no) AS prev,
             row_number() OVER (PARTITION BY patient_id ORDER BY run_date, source_file, line_no) AS rn
      FROM clean_patients)
WHERE rn = 1 OR prev IS DISTINCT FROM (age, gender, city)
WINDOW w AS (PARTITION BY patient_id ORDER BY run_date, source_file, line_no)""")

MERGE_DAILY_ADMISSIONS_SQL = _query("""
SELECT admission_id, patient_id, doctor_id, department_id, treatment_id, admission_date, discharge_date,
       length_of_stay,
       coalesce(admission_date - lag(admission_date) OVER (PARTITION BY patient_id ORDER BY admission_date, admission_id)
                <= 30, false) AS readmission_flag,
       versions, last_run_date
FROM (SELECT *, count(*) OVER (PARTITION BY admission_id) AS versions,
             max(run_date) OVER (PARTITION BY admission_id) AS last_run_date
      FROM valid
      QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY run_date DESC, source_file DESC, line_no DESC) = 1)""")
