"""Independent SQL statements (DuckDB) for intake and patient-history reports, on ``marts_sql`` views."""

from __future__ import annotations

from wardbook.plans.marts_sql import WITH_ALL, _clean, _date, _strip


def _query(body: str) -> str:
    return WITH_ALL + body


TREATMENT_PRICE_CHANGES_SQL = _query("""
SELECT treatment_id, changed_on, old_cost, new_cost,
       CASE WHEN old_cost <> 0 THEN new_cost / old_cost END AS change_ratio
FROM (SELECT treatment_id, run_date AS changed_on, treatment_cost AS new_cost,
             lag(treatment_cost) OVER w AS old_cost, row_number() OVER w AS rn
      FROM clean_treatments
      WINDOW w AS (PARTITION BY treatment_id ORDER BY run_date, source_file, line_no))
WHERE rn > 1 AND old_cost <> new_cost""")

DIMENSION_CONFLICT_REPORT_SQL = _query("""
SELECT 'patients' AS entity, patient_id AS key_value, run_date, count(*) AS rows,
       count(DISTINCT (age, gender, city)) AS versions
FROM clean_patients GROUP BY 2, 3 HAVING count(DISTINCT (age, gender, city)) > 1
UNION ALL
SELECT 'doctors', doctor_id, run_date, count(*), count(DISTINCT (name, specialization))
FROM clean_doctors GROUP BY 2, 3 HAVING count(DISTINCT (name, specialization)) > 1
UNION ALL
SELECT 'departments', department_id, run_date, count(*), count(DISTINCT department_name)
FROM clean_departments GROUP BY 2, 3 HAVING count(DISTINCT department_name) > 1
UNION ALL
SELECT 'treatments', treatment_id, run_date, count(*), count(DISTINCT (treatment_name, treatment_cost))
FROM clean_treatments GROUP BY 2, 3 HAVING count(DISTINCT (treatment_name, treatment_cost)) > 1""")

OPEN_ADMISSIONS_SQL = _query(f"""
SELECT admission_id, patient_id, department_id, admitted AS admission_date,
       CAST((SELECT max(run_date) FROM admission_rows) - admitted AS BIGINT) AS days_open
FROM (SELECT {_clean('admission_id')} AS admission_id, {_clean('patient_id')} AS patient_id,
             {_clean('department_id')} AS department_id, {_date('admission_date')} AS admitted,
             {_strip('discharge_date')} AS discharge
      FROM admission_rows
      QUALIFY row_number() OVER (PARTITION BY {_clean('admission_id')}
                                 ORDER BY run_date DESC, source_file DESC, line_no DESC) = 1)
WHERE (discharge IS NULL OR discharge = '' OR lower(discharge) = 'pending') AND admitted IS NOT NULL""")

READMISSION_GAP_DISTRIBUTION_SQL = _query("""
SELECT CAST(gap AS BIGINT) AS gap_days, count(*) AS rows, gap <= 30 AS within_30
FROM (SELECT admission_date - lag(admission_date) OVER (
          PARTITION BY patient_id ORDER BY admission_date, admission_id, run_date, source_file, line_no) AS gap
      FROM valid)
WHERE gap IS NOT NULL GROUP BY gap""")

CARE_EPISODES_SQL = _query("""
SELECT patient_id, CAST(episode_no AS INTEGER) AS episode_no, min(admission_date) AS episode_start,
       max(discharge_date) AS episode_end, count(*) AS admissions, CAST(sum(length_of_stay) AS BIGINT) AS bed_days
FROM (SELECT *, sum(CASE WHEN flag THEN 0 ELSE 1 END) OVER (
          PARTITION BY patient_id ORDER BY admission_date, admission_id, run_date, source_file, line_no
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode_no
      FROM (SELECT *, coalesce(admission_date - lag(admission_date) OVER (
                PARTITION BY patient_id ORDER BY admission_date, admission_id, run_date, source_file, line_no)
                <= 30, false) AS flag
            FROM valid))
GROUP BY patient_id, episode_no""")

NEW_VS_RETURNING_PATIENTS_SQL = _query("""
SELECT m.admission_month, sum(m.n) AS admissions, count(*) AS patients,
       count(*) FILTER (WHERE m.admission_month = f.first_month) AS new_patients,
       count(*) FILTER (WHERE m.admission_month <> f.first_month) AS returning_patients
FROM (SELECT patient_id, CAST(date_trunc('month', admission_date) AS DATE) AS admission_month, count(*) AS n
      FROM fact GROUP BY 1, 2) m
JOIN (SELECT patient_id, CAST(date_trunc('month', min(admission_date)) AS DATE) AS first_month
      FROM fact GROUP BY 1) f USING (patient_id)
GROUP BY m.admission_month""")

FREQUENT_READMITTERS_SQL = _query("""
SELECT patient_id, readmissions, admissions, CAST(readmission_rank AS INTEGER) AS readmission_rank
FROM (SELECT patient_id, count(*) FILTER (WHERE readmission_flag) AS readmissions, count(*) AS admissions,
             rank() OVER (ORDER BY count(*) FILTER (WHERE readmission_flag) DESC) AS readmission_rank
      FROM fact GROUP BY patient_id HAVING count(*) FILTER (WHERE readmission_flag) > 0)
WHERE readmission_rank <= 100""")

SEASONAL_ADMISSION_TRENDS_SQL = _query("""
SELECT season_type, CAST(season AS INTEGER) AS season, count(*) AS admissions,
       count(*) / sum(count(*)) OVER (PARTITION BY season_type) AS share,
       count(DISTINCT year(admission_date)) AS years,
       CAST(rank() OVER (PARTITION BY season_type ORDER BY count(*) DESC) AS INTEGER) AS peak_rank
FROM (SELECT 'month_of_year' AS season_type, month(admission_date) AS season, admission_date FROM fact
      UNION ALL SELECT 'quarter', quarter(admission_date), admission_date FROM fact)
GROUP BY season_type, season""")

PEAK_ADMISSION_PERIODS_SQL = _query("""
SELECT grain, period_start, count(*) AS admissions,
       count(*) / sum(count(*)) OVER (PARTITION BY grain) AS share,
       CAST(rank() OVER (PARTITION BY grain ORDER BY count(*) DESC) AS INTEGER) AS peak_rank
FROM (SELECT 'day' AS grain, admission_date AS period_start FROM fact
      UNION ALL SELECT 'month', CAST(date_trunc('month', admission_date) AS DATE) FROM fact)
GROUP BY grain, period_start""")
