"""Independent SQL statements (DuckDB) for the ward operation reports."""

from __future__ import annotations

from wardbook.plans.marts_sql import WITH_ALL


def _query(body: str) -> str:
    """A statement over the fact and dimensions, with ``merged`` as the latest version of each admission."""
    return WITH_ALL + """, merged AS (
SELECT * FROM valid
QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY run_date DESC, source_file DESC, line_no DESC) = 1),
known AS (SELECT * FROM merged WHERE patient_id NOT IN ('', 'PAT-0000000000'))
""" + body


DEPARTMENT_TRANSFER_FLOWS_SQL = _query("""
SELECT a AS from_department_id, department_id AS to_department_id, count(*) AS admissions,
       count(*) FILTER (WHERE gap <= 30) AS readmissions,
       count(*) FILTER (WHERE gap <= 30) / nullif(sum(count(*) FILTER (WHERE gap <= 30)) OVER (PARTITION BY a), 0)
           AS readmission_share
FROM (SELECT department_id, lag(department_id) OVER w AS a, admission_date - lag(admission_date) OVER w AS gap
      FROM known WINDOW w AS (PARTITION BY patient_id ORDER BY admission_date, admission_id))
WHERE gap IS NOT NULL GROUP BY a, department_id""")

DOCTOR_WEEKDAY_ROSTER_SQL = _query("""
, alone AS (SELECT min(doctor_id) AS doctor_id, isodow(admission_date) AS weekday FROM fact
            GROUP BY department_id, admission_date HAVING count(DISTINCT doctor_id) = 1)
SELECT f.doctor_id, CAST(f.weekday AS INTEGER) AS weekday, f.n AS admissions,
       (SELECT count(*) FROM alone a WHERE a.doctor_id = f.doctor_id AND a.weekday = f.weekday) AS single_doctor_days
FROM (SELECT doctor_id, isodow(admission_date) AS weekday, count(*) AS n FROM fact GROUP BY ALL) f""")

STAY_OUTLIERS_BY_TREATMENT_SQL = _query("""
SELECT m.admission_id, treatment_id, m.department_id, m.doctor_id, m.admission_date, m.discharge_date,
       m.length_of_stay, p99_stay
FROM merged m JOIN (SELECT treatment_id, quantile_disc(length_of_stay, 0.99) AS p99_stay FROM merged GROUP BY 1)
USING (treatment_id) WHERE m.length_of_stay > p99_stay""")

RISK_ADJUSTED_READMISSIONS_SQL = _query("""
, followed AS (
SELECT k.*, coalesce(age_band, '') AS band,
       CAST(coalesce(lead(admission_date) OVER (PARTITION BY k.patient_id ORDER BY admission_date, admission_id)
                     - admission_date <= 30, false) AS INTEGER) AS r
FROM known k LEFT JOIN dim_patients p USING (patient_id))
SELECT doctor_id, count(*) AS admissions, CAST(sum(r) AS BIGINT) AS readmissions, sum(risk) AS expected_readmissions,
       CASE WHEN sum(risk) > 0 THEN sum(r) / sum(risk) END AS readmission_ratio
FROM (SELECT *, avg(r) OVER (PARTITION BY department_id, band) AS risk FROM followed) GROUP BY doctor_id""")

DEPARTMENT_BED_UTILISATION_SQL = _query("""
, stay_days AS (
SELECT department_id, CAST(unnest(generate_series(admission_date, discharge_date - 1, INTERVAL 1 DAY)) AS DATE) AS day
FROM fact WHERE length_of_stay > 0),
occupied AS (SELECT department_id, day, count(*) AS beds FROM stay_days GROUP BY ALL),
months AS (SELECT DISTINCT department_id, date_trunc('month', day) AS m FROM occupied),
days AS (SELECT department_id, m,
                CAST(unnest(generate_series(m, m + INTERVAL 1 MONTH - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS day
         FROM months),
site_beds AS (
SELECT d.department_id, d.day, n.site, arg_max(n.beds, (n.valid_from, n.notice_no)) AS beds
FROM days d JOIN bed_notices n ON n.department_id = d.department_id AND n.valid_from <= d.day
WHERE n.beds IS NOT NULL GROUP BY ALL),
available AS (SELECT department_id, day, sum(beds) AS beds FROM site_beds GROUP BY ALL)
SELECT d.department_id, any_value(n.department_name) AS department_name, CAST(d.m AS DATE) AS census_month,
       CAST(sum(o.beds) AS BIGINT) AS occupied_bed_days, CAST(coalesce(sum(a.beds), 0) AS BIGINT) AS available_bed_days,
       sum(o.beds) / nullif(sum(a.beds), 0) AS utilisation,
       count(*) FILTER (WHERE o.beds > coalesce(a.beds, 0)) AS days_over_capacity
FROM days d LEFT JOIN occupied o USING (department_id, day) LEFT JOIN available a USING (department_id, day)
LEFT JOIN dim_departments n USING (department_id) GROUP BY d.department_id, d.m""")

ADMISSION_CHARGES_SQL = _query("""
, prices AS (SELECT * FROM clean_treatments
QUALIFY row_number() OVER (PARTITION BY treatment_id, run_date ORDER BY source_file DESC, line_no DESC) = 1)
SELECT m.admission_id, m.treatment_id, m.admission_date, p.treatment_cost AS charged_cost, p.run_date AS priced_on,
       d.treatment_cost AS current_cost
FROM merged m ASOF LEFT JOIN prices p ON m.treatment_id = p.treatment_id AND m.admission_date >= p.run_date
LEFT JOIN dim_treatments d ON d.treatment_id = m.treatment_id""")

HOURLY_WARD_CENSUS_SQL = """
SELECT coalesce(trim(department_id), '') AS department_id, to_timestamp(hour * 3600) AS census_hour, count(*) AS patients
FROM (SELECT department_id, unnest(generate_series(CAST(ceil(epoch(arrived_at) / 3600) AS BIGINT),
                                                   CAST(ceil(epoch(left_at) / 3600) AS BIGINT) - 1)) AS hour
      FROM ward_stays WHERE left_at > arrived_at) GROUP BY ALL"""

PEAK_ARRIVAL_HOURS_SQL = """
SELECT *, arrivals / sum(arrivals) OVER (PARTITION BY department_id) AS share,
       rank() OVER (PARTITION BY department_id ORDER BY arrivals DESC) AS peak_rank
FROM (SELECT coalesce(trim(department_id), '') AS department_id,
             CAST(floor(epoch(arrived_at) / 3600) % 24 AS INTEGER) AS arrival_hour, count(*) AS arrivals
      FROM ward_stays GROUP BY ALL)"""

MISSING_DELIVERY_REPORT_SQL = """
WITH sent AS (SELECT DISTINCT coalesce(nullif(split_part(source_file, '/', 2), ''), '') AS site, run_date FROM admission_rows),
latest AS (SELECT max(run_date) AS last FROM sent),
days AS (SELECT site, CAST(unnest(generate_series(min(run_date), (SELECT last FROM latest), INTERVAL 1 DAY)) AS DATE) AS day
         FROM sent GROUP BY site),
missing AS (SELECT site, day, day - CAST(row_number() OVER (PARTITION BY site ORDER BY day) AS INTEGER) AS stretch
            FROM days d WHERE NOT EXISTS (SELECT 1 FROM sent s WHERE s.site = d.site AND s.run_date = d.day))
SELECT site, min(day) AS gap_start, max(day) AS gap_end, count(*) AS days_missing,
       max(day) = (SELECT last FROM latest) AS still_missing
FROM missing GROUP BY site, stretch"""

TIME_TO_READMISSION_CURVE_SQL = _query("""
, gaps AS (SELECT department_id, lead(admission_date) OVER w - admission_date AS days,
                  (SELECT max(admission_date) FROM known) - admission_date AS seen
           FROM known WINDOW w AS (PARTITION BY patient_id ORDER BY admission_date, admission_id)),
steps AS (SELECT department_id, days, count(*) AS readmitted FROM gaps WHERE days IS NOT NULL GROUP BY ALL),
risks AS (SELECT s.department_id, s.days, s.readmitted, count(*) AS at_risk FROM steps s JOIN gaps g
          ON g.department_id = s.department_id AND coalesce(g.days, g.seen) >= s.days GROUP BY ALL)
SELECT *, product(1 - readmitted / at_risk) OVER (PARTITION BY department_id ORDER BY days) AS share_free FROM risks""")

RESTATED_MONTHLY_FIGURES_SQL = _query("""
, months AS (SELECT DISTINCT CAST(date_trunc('month', admission_date) AS DATE) AS m FROM valid),
known_then AS (SELECT m, v.* FROM months JOIN valid v ON v.run_date <= last_day(m) + 7
               QUALIFY row_number() OVER (PARTITION BY m, admission_id
                                          ORDER BY run_date DESC, source_file DESC, line_no DESC) = 1),
first_report AS (
    SELECT * FROM (SELECT m, admission_id, admission_date, coalesce(admission_date - lag(admission_date) OVER (
                       PARTITION BY m, patient_id ORDER BY admission_date, admission_id) <= 30, false) AS again FROM known_then)
    WHERE date_trunc('month', admission_date) = m),
current_report AS (
    SELECT CAST(date_trunc('month', admission_date) AS DATE) AS m, admission_id, coalesce(admission_date - lag(admission_date) OVER (
               PARTITION BY patient_id ORDER BY admission_date, admission_id) <= 30, false) AS again FROM merged)
SELECT coalesce(a.m, b.m) AS admission_month, count(a.m) AS first_admissions, count(b.m) AS current_admissions,
       count(*) FILTER (a.again) AS first_readmissions, count(*) FILTER (b.again) AS current_readmissions,
       count(*) FILTER (a.m IS NULL) AS admissions_added, count(*) FILTER (b.m IS NULL) AS admissions_removed
FROM first_report a FULL JOIN current_report b ON a.m = b.m AND a.admission_id = b.admission_id GROUP BY 1""")

# Problems are joined by commas here, as the comparison of rows takes plain values.
WARD_STAY_RECONCILIATION_SQL = _query("""
, times AS (SELECT coalesce(trim(admission_id), '') AS admission_id, count(*) AS stays, CAST(min(arrived_at) AS DATE) AS arrived_on,
                   CASE WHEN bool_and(left_at IS NOT NULL) THEN CAST(max(left_at) AS DATE) END AS left_on,
                   list(coalesce(trim(department_id), '')) AS wards FROM ward_stays GROUP BY 1)
SELECT * FROM (
    SELECT t.admission_id, stays, arrived_on, left_on, admission_date, discharge_date,
           CASE WHEN m.admission_id IS NULL THEN 'no_admission' ELSE concat_ws(',',
                CASE WHEN arrived_on IS DISTINCT FROM admission_date THEN 'arrival_date' END,
                CASE WHEN NOT list_contains(wards, department_id) THEN 'department' END,
                CASE WHEN left_on <> discharge_date THEN 'discharge_date' END) END AS problems
    FROM times t LEFT JOIN merged m USING (admission_id)) WHERE problems <> ''""")
