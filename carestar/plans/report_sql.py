"""DuckDB SQL stating what the reports on care, beds and money return, over the raw extracts.

Written independently of the Spark plans: with windows over whole histories, one row for each
night of a stay, and correlated lookups, which are right but would not scale.
"""

from __future__ import annotations

from carestar.plans.check_sql import ATTRIBUTE_SQL, CHECK_SQL, _cents, _round_ratio, _with

_STAR = f"""
WITH fact AS ({CHECK_SQL["fact_encounters"]}),
links AS ({CHECK_SQL["bridge_diagnoses"]}),
dates AS ({CHECK_SQL["dim_date_flags"]}),
history AS ({ATTRIBUTE_SQL["scd2_provider_history"]}),
conditions AS (SELECT DISTINCT f.patient_id, l.diagnosis_id FROM links l JOIN fact f USING (encounter_key)
               JOIN diagnosis_codes d USING (diagnosis_id) WHERE d.is_chronic AND f.patient_id <> -1)"""

_PAYERS = """
held AS (SELECT f.encounter_id, c.payer_id, row_number() OVER (PARTITION BY f.encounter_id ORDER BY c.coverage_rank NULLS LAST, c.valid_from DESC, c.coverage_id DESC) AS n
         FROM fact f JOIN coverages c ON c.patient_id = f.patient_id AND f.patient_id <> -1 AND CAST(f.encounter_date AS DATE) >= c.valid_from
              AND (c.valid_to IS NULL OR CAST(f.encounter_date AS DATE) <= c.valid_to)),
named AS (SELECT f.*, CASE WHEN h.encounter_id IS NULL THEN 'No Coverage' ELSE coalesce(trim(p.payer_name), 'Unknown Payer') END AS payer_name
          FROM fact f LEFT JOIN (SELECT * FROM held WHERE n = 1) h USING (encounter_id) LEFT JOIN payers p USING (payer_id))"""

_STRATA = f"""{_STAR},
people AS ({ATTRIBUTE_SQL["dim_patient"]}),
illnesses (diagnosis_id, code, plain_code, description, diagnosis_category) AS ({ATTRIBUTE_SQL["dim_diagnosis"]}),
described AS (SELECT f.*, CASE WHEN f.primary_diagnosis_id = -1 THEN 'Unknown' ELSE i.diagnosis_category END AS diagnosis_category,
                     coalesce(p.age_group, 'Unknown') AS age_group, p.gender, p.is_test_patient
              FROM fact f LEFT JOIN people p ON p.patient_id = f.patient_id LEFT JOIN illnesses i ON i.diagnosis_id = f.primary_diagnosis_id)"""

REPORT_SQL: dict[str, str] = {
    "receivables_aging": f"""{_STAR},{_PAYERS},
claims AS (SELECT * FROM named WHERE claim_date IS NOT NULL AND (claim_status IN ('Processing', 'Pending') OR claim_status = 'Paid' AND payment_date IS NOT NULL)),
ends AS (SELECT last_day(unnest(range(date_trunc('month', min(claim_date)), greatest(max(claim_date), max(payment_date)) + INTERVAL 1 DAY, INTERVAL 1 MONTH))) AS month_end
         FROM claims)
SELECT month_end, payer_name, CASE WHEN month_end - claim_date <= 30 THEN '0-30' WHEN month_end - claim_date <= 60 THEN '31-60'
       WHEN month_end - claim_date <= 90 THEN '61-90' WHEN month_end - claim_date <= 120 THEN '91-120' ELSE '121+' END AS age_band,
       count(*) AS open_claims, sum(claim_amount) AS open_amount
FROM ends JOIN claims ON claim_date <= month_end AND (payment_date IS NULL OR payment_date > month_end) GROUP BY ALL""",
    "provider_outcomes": f"""{_STRATA},
stays AS (SELECT *, EXISTS (SELECT 1 FROM ({CHECK_SQL["readmission_pairs"]}) r WHERE r.index_encounter_id = d.encounter_id) AS again FROM described d
          WHERE encounter_type = 'Inpatient' AND discharge_date IS NOT NULL),
alike AS (SELECT *, avg(CAST(length_of_stay_days AS DOUBLE)) OVER s AS days, avg(CAST(had_complication AS INTEGER)) OVER s AS complications,
                 avg(CAST(again AS INTEGER)) OVER s AS readmissions FROM stays WINDOW s AS (PARTITION BY diagnosis_category, age_group))
SELECT provider_id, count(*) AS stays, sum(length_of_stay_days) AS observed_days, sum(days) AS expected_days,
       CAST(sum(length_of_stay_days) AS DOUBLE) / nullif(sum(days), 0) AS stay_index, count(*) FILTER (WHERE had_complication) AS observed_complications,
       sum(complications) AS expected_complications, count(*) FILTER (WHERE had_complication) / nullif(sum(complications), 0) AS complication_index,
       count(*) FILTER (WHERE again) AS observed_readmissions, sum(readmissions) AS expected_readmissions,
       count(*) FILTER (WHERE again) / nullif(sum(readmissions), 0) AS readmission_index FROM alike GROUP BY provider_id""",
    "research_extract": f"""{_STRATA},
real AS (SELECT *, year(encounter_date) AS y FROM described WHERE patient_id <> -1 AND NOT is_test_patient)
SELECT sha256('study-1:' || patient_id) AS research_id, encounter_sequence_number AS visit_number,
       date_diff('day', (SELECT min(encounter_date) FROM fact x WHERE x.patient_id = r.patient_id), encounter_date) AS days_since_first,
       y AS admission_year, age_group, gender, encounter_type, length_of_stay_days, is_readmission_30day, diagnosis_category FROM real r
WHERE (SELECT count(DISTINCT patient_id) FROM real x WHERE x.y = r.y AND x.age_group = r.age_group AND x.gender = r.gender) >= 11""",
    "month_close_restatement": """
WITH rows_ AS (SELECT *, date_trunc('month', encounter_date) AS m, DATE '2019-01-01' + (batch_id - 1) AS arrived,
                      CASE upper(trim(encounter_type)) WHEN 'INPATIENT' THEN 'Inpatient' WHEN 'OUTPATIENT' THEN 'Outpatient'
                           WHEN 'ER' THEN 'ER' WHEN 'TELEHEALTH' THEN 'Telehealth' ELSE 'Unknown' END AS kind FROM encounters),
cuts AS (SELECT DISTINCT m AS cut, last_day(m) + 5 AS closed FROM rows_),
then_rows AS (SELECT *, row_number() OVER (PARTITION BY cut, encounter_id ORDER BY updated_at DESC) AS n FROM rows_ JOIN cuts ON arrived <= closed),
now_rows AS (SELECT *, row_number() OVER (PARTITION BY encounter_id ORDER BY updated_at DESC) AS n FROM rows_),
at_close AS (SELECT encounter_id, m, kind, (SELECT coalesce(first(allowed_amount ORDER BY submitted_at DESC, claim_id DESC), 0) FROM billing b
                    WHERE b.encounter_id = t.encounter_id AND CAST(b.submitted_at AS DATE) <= t.closed) AS allowed FROM then_rows t WHERE n = 1 AND m = cut),
today AS (SELECT encounter_id, m, kind, (SELECT coalesce(first(allowed_amount ORDER BY submitted_at DESC, claim_id DESC), 0) FROM billing b
                 WHERE b.encounter_id = t.encounter_id) AS allowed FROM now_rows t WHERE n = 1)
SELECT CAST(strftime(m, '%Y%m%d') AS INTEGER) AS date_key, kind AS encounter_type, count(c.allowed) AS encounters_at_close, count(t.allowed) AS encounters_now,
       count(*) FILTER (WHERE c.allowed IS NULL) AS encounters_added, count(*) FILTER (WHERE t.allowed IS NULL) AS encounters_removed,
       coalesce(sum(c.allowed), 0) AS allowed_at_close, coalesce(sum(t.allowed), 0) AS allowed_now
FROM at_close c FULL JOIN today t USING (encounter_id, m, kind) GROUP BY ALL""",
    "inpatient_episodes": f"""{_STAR},
stays AS (SELECT *, coalesce(discharge_date, encounter_date) AS stay_end FROM fact WHERE encounter_type = 'Inpatient' AND patient_id <> -1),
marked AS (SELECT *, encounter_date <= max(stay_end) OVER (PARTITION BY patient_id ORDER BY encounter_date, encounter_id
                                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + INTERVAL 720 HOUR AS goes_on FROM stays),
numbered AS (SELECT *, sum(CASE WHEN goes_on THEN 0 ELSE 1 END) OVER (PARTITION BY patient_id ORDER BY encounter_date, encounter_id) AS n FROM marked)
SELECT patient_id, CAST(n AS INTEGER) AS episode_number, first(encounter_id ORDER BY encounter_date, encounter_id) AS first_encounter_id,
       first(specialty_id ORDER BY encounter_date, encounter_id) AS specialty_id, min(encounter_date) AS episode_start, max(stay_end) AS episode_end,
       count(*) AS stay_count, sum(allowed_amount) AS total_allowed
FROM numbered GROUP BY patient_id, n""",
    "department_daily_census": f"""{_STAR},
stays AS (SELECT department_id, CAST(encounter_date AS DATE) AS a, CAST(discharge_date AS DATE) AS d FROM fact
          WHERE encounter_type = 'Inpatient' AND discharge_date IS NOT NULL),
marks AS (SELECT department_id, a AS day, 1 AS comes, 0 AS goes, 0 AS stays FROM stays
          UNION ALL SELECT department_id, d, 0, 1, 0 FROM stays
          UNION ALL SELECT department_id, CAST(unnest(range(CAST(a AS TIMESTAMP), CAST(d AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE), 0, 0, 1 FROM stays)
SELECT m.day AS calendar_date, m.department_id, sum(m.comes) AS admissions, sum(m.goes) AS discharges, sum(m.stays) AS census, any_value(p.capacity) AS capacity,
       {_round_ratio("sum(m.stays)", "any_value(p.capacity)", 100)} AS occupancy_pct
FROM marks m LEFT JOIN departments p USING (department_id) GROUP BY m.day, m.department_id""",
    "chronic_comorbidity": f"""{_STAR},
pairs AS (SELECT a.diagnosis_id AS a, b.diagnosis_id AS b, count(*) AS n FROM conditions a
          JOIN conditions b ON a.patient_id = b.patient_id AND a.diagnosis_id < b.diagnosis_id GROUP BY 1, 2),
each AS (SELECT diagnosis_id, count(*) AS n FROM conditions GROUP BY 1)
SELECT p.a AS diagnosis_id_a, p.b AS diagnosis_id_b, p.n AS patients_both, x.n AS patients_a, y.n AS patients_b,
       CAST(p.n AS DOUBLE) * (SELECT count(DISTINCT patient_id) FROM fact WHERE patient_id <> -1) / (x.n * y.n) AS lift
FROM pairs p JOIN each x ON x.diagnosis_id = p.a JOIN each y ON y.diagnosis_id = p.b""",
    "patient_utilization": f"""{_STAR},
profiles AS (SELECT patient_id, count(*) AS encounter_count, count(*) FILTER (WHERE encounter_type = 'Inpatient') AS inpatient_count,
                    count(*) FILTER (WHERE encounter_type = 'ER') AS er_count, CAST(min(encounter_date) AS DATE) AS first_date,
                    CAST(max(encounter_date) AS DATE) AS last_date, count(*) FILTER (WHERE is_readmission_30day) AS readmission_count,
                    coalesce(sum(length_of_stay_days) FILTER (WHERE encounter_type = 'Inpatient'), 0) AS inpatient_days, sum(allowed_amount) AS total_allowed
             FROM fact WHERE patient_id <> -1 GROUP BY patient_id)
SELECT patient_id, encounter_count, inpatient_count, er_count, first_date, last_date, readmission_count, inpatient_days,
       (SELECT count(*) FROM conditions c WHERE c.patient_id = p.patient_id) AS chronic_count, total_allowed,
       rank() OVER (ORDER BY total_allowed DESC) AS cost_rank,
       {_round_ratio(_cents("sum(total_allowed) OVER (ORDER BY total_allowed DESC)"), _cents("sum(total_allowed) OVER ()"), 100)} AS cumulative_pct
FROM profiles p""",
    "payer_mix": f"""{_STAR},{_PAYERS}
SELECT CAST(date_key // 100 * 100 + 1 AS INTEGER) AS date_key, payer_name, count(*) AS encounter_count, count(DISTINCT patient_id) AS unique_patients,
       sum(allowed_amount) AS total_allowed, sum(insurance_payment) AS total_insurance_payment, sum(patient_responsibility) AS total_patient_responsibility,
       {_round_ratio("count(*)", "sum(count(*)) OVER (PARTITION BY date_key // 100)", 100)} AS encounter_share_pct,
       {_round_ratio(_cents("sum(allowed_amount)"), _cents("sum(sum(allowed_amount)) OVER (PARTITION BY date_key // 100)"), 100)} AS allowed_share_pct
FROM named GROUP BY date_key // 100, payer_name""",
    "revenue_by_specialty_at_visit": f"""{_STAR},
then_ AS (SELECT year(encounter_date) AS year, allowed_amount, coalesce(
              (SELECT h.specialty_id FROM history h WHERE h.provider_id = f.provider_id AND h.effective_date <= CAST(f.encounter_date AS DATE)
               ORDER BY h.effective_date DESC LIMIT 1),
              (SELECT h.specialty_id FROM history h WHERE h.provider_id = f.provider_id ORDER BY h.effective_date LIMIT 1), -1) AS specialty_id FROM fact f),
both_ AS (SELECT year, specialty_id, 1 AS a, allowed_amount AS b, 0 AS c, 0 AS d FROM then_
          UNION ALL SELECT year(encounter_date), specialty_id, 0, 0, 1, allowed_amount FROM fact)
SELECT CAST(year AS INTEGER) AS year, CAST(specialty_id AS INTEGER) AS specialty_id, sum(a) AS encounters_at_visit, sum(b) AS allowed_at_visit,
       sum(c) AS encounters_now, sum(d) AS allowed_now, sum(b) - sum(d) AS allowed_moved FROM both_ GROUP BY ALL""",
    "fiscal_quarter_revenue": f"""{_STAR},
quarters AS (SELECT year(encounter_date + INTERVAL 6 MONTH) AS fiscal_year, quarter(encounter_date + INTERVAL 6 MONTH) AS fiscal_quarter,
                    coalesce(trim(s.specialty_name), 'Unknown Specialty') AS specialty_name, count(*) AS n, sum(claim_amount) AS claimed, sum(allowed_amount) AS allowed
             FROM fact f LEFT JOIN specialties s USING (specialty_id) WHERE claim_status IN ('Paid', 'Processing') GROUP BY 1, 2, 3)
SELECT q.fiscal_year, q.fiscal_quarter, q.specialty_name, q.n AS encounter_count, q.claimed AS total_claimed, q.allowed AS total_allowed,
       (SELECT sum(allowed) FROM quarters x WHERE x.specialty_name = q.specialty_name AND x.fiscal_year = q.fiscal_year AND x.fiscal_quarter <= q.fiscal_quarter)
           AS year_to_date_allowed, p.allowed AS prior_year_allowed, {_round_ratio(_cents("(q.allowed - p.allowed)"), _cents("p.allowed"), 100)} AS growth_pct
FROM quarters q LEFT JOIN quarters p ON p.specialty_name = q.specialty_name AND p.fiscal_quarter = q.fiscal_quarter AND p.fiscal_year = q.fiscal_year - 1
ORDER BY q.fiscal_year, q.fiscal_quarter, q.allowed DESC, q.specialty_name""",
    "summary_cube": f"""{_STAR},
levels AS (SELECT *, unnest(['month', 'quarter', 'year']) AS period_level FROM fact),
periods AS (SELECT *, CAST(strftime(date_trunc(period_level, encounter_date), '%Y%m%d') AS INTEGER) AS period_start FROM levels)
SELECT period_level, period_start, specialty_id, department_id, encounter_type, count(*) AS encounter_count, count(DISTINCT patient_id) AS unique_patients,
       sum(claim_amount) AS total_claim_amount, sum(allowed_amount) AS total_allowed_amount, count(*) FILTER (WHERE is_readmission_30day) AS readmission_count,
       {_round_ratio("count(*) FILTER (WHERE is_readmission_30day)", "count(*)", 100)} AS readmission_rate
FROM periods GROUP BY period_level, period_start, CUBE (specialty_id, department_id, encounter_type)""",
    "diagnosis_cohort_any": f"""{_STAR},
top_ids AS (SELECT diagnosis_id FROM links WHERE diagnosis_id <> -1 GROUP BY 1 ORDER BY count(*) DESC, diagnosis_id LIMIT 2),
codes AS (SELECT upper(trim(icd10_code)) AS code FROM diagnosis_codes WHERE diagnosis_id IN (FROM top_ids))
SELECT CAST(date_key // 100 * 100 + 1 AS INTEGER) AS date_key, count(*) AS encounter_count FROM fact WHERE encounter_key IN (
    SELECT encounter_key FROM links JOIN diagnosis_codes USING (diagnosis_id) WHERE upper(trim(icd10_code)) IN (FROM codes)) GROUP BY 1""",
    "dim_date": """
WITH days AS (SELECT CAST(unnest(range(TIMESTAMP '2018-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 DAY)) AS DATE) AS d),
named AS (SELECT *, d + INTERVAL 6 MONTH AS f, EXISTS (SELECT 1 FROM holiday_calendar h WHERE h.holiday_date = d AND coalesce(is_observed, true)) AS off FROM days)
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS calendar_date, year(d) AS year, quarter(d) AS quarter, month(d) AS month, monthname(d) AS month_name,
       left(monthname(d), 3) AS month_abbr, week(d) AS week_of_year, day(d) AS day_of_month, isodow(d) AS day_of_week, dayname(d) AS day_name,
       left(dayname(d), 3) AS day_abbr, isodow(d) > 5 AS is_weekend, off AS is_holiday, isodow(d) < 6 AS is_weekday,
       year(f) AS fiscal_year, quarter(f) AS fiscal_quarter, (month(d) + 5) % 12 + 1 AS fiscal_month,
       date_diff('day', make_date(year(d) - CAST(month(d) < 7 AS INTEGER), 7, 1), d) // 7 + 1 AS fiscal_week, dayofyear(d) AS day_of_year,
       (day(d) - 1) // 7 + 1 AS week_of_month FROM named
UNION ALL SELECT -1, DATE '1900-01-01', 1900, 1, 1, 'Unknown', 'Unk', 1, 1, 1, 'Unknown', 'Unk', false, false, true, 1900, 1, 1, 1, 1, 1""",
}


def _reconciled(table: str, staged: str, amount: str | None) -> str:
    """Outcomes of one extract: the staged table says what was loaded, and what is left over was superseded."""
    orphan = "false" if table in ("encounters", "patients", "providers") else "encounter_id NOT IN (SELECT encounter_id FROM encounters)"
    rows, money = f"(SELECT *, {orphan} AS orphan FROM (SELECT DISTINCT * FROM {table}))", f"coalesce(sum({amount}), 0)" if amount else "0"
    counts = {"all": f"SELECT count(*), {money} FROM {table}", "each": f"SELECT count(*), {money} FROM {rows}",
              "orphan": f"SELECT count(*), {money} FROM {rows} WHERE orphan", "loaded": f"SELECT count(*), {money} FROM {staged}"}
    n, m = ({k: f"(SELECT c{i} FROM ({sql}) t(c0, c1))" for k, sql in counts.items()} for i in (0, 1))
    outcomes = {"loaded": "{loaded}", "orphan": "{orphan}", "repeated": "{all} - {each}", "superseded": "{each} - {orphan} - {loaded}"}
    return " UNION ALL ".join(f"SELECT '{table}' AS source_table, '{outcome}' AS outcome, {rule.format(**n)} AS row_count, "
                              f"{rule.format(**m) if amount else 'NULL'} AS amount" for outcome, rule in outcomes.items())


REPORT_SQL["load_reconciliation"] = _with(" UNION ALL ".join(_reconciled(*x) for x in (
    ("encounters", "staged_encounters", None), ("billing", "staged_claims", "claim_amount"), ("encounter_diagnoses", "staged_dx", None),
    ("encounter_procedures", "staged_px", "procedure_charge"), ("patients", "staged_patients", None), ("providers", "staged_providers", None))))
