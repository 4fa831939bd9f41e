"""DuckDB SQL stating what queries return, over the raw extracts.

Each statement reads the source tables as views under their own names and is
written independently of the Spark plans (windows and ``EXISTS`` where the
Spark side uses aggregations, carries and band joins), so a test can compare
the two. Statements share the staging rules as common table expressions.
Rounded values are computed in integers: for ``n >= 0`` and ``d > 0`` the
hundredths of ``n / d`` are ``(200 * n + d) // (2 * d)``.
"""

from __future__ import annotations


def _round_ratio(num: str, den: str, factor: int = 1) -> str:
    """``factor * num / den`` to two places, half away from zero; NULL when ``den`` is 0.

    ``num`` and ``den`` must be exact integers (counts, or money in cents).
    """
    n, d = f"CAST({num} AS HUGEINT)", f"CAST({den} AS HUGEINT)"
    return (f"(CASE WHEN {d} = 0 OR {d} IS NULL OR {n} IS NULL THEN NULL ELSE "
            f"sign({n}) * sign({d}) * ((200 * {factor} * abs({n}) + abs({d})) // (2 * abs({d}))) / 100.0 END)")


def _cents(expr: str) -> str:
    return f"CAST(round({expr} * 100) AS HUGEINT)"


STAGING = """
enc_ranked AS (
    SELECT e.*, row_number() OVER (PARTITION BY encounter_id ORDER BY updated_at DESC) AS rn
    FROM encounters e
),
enc_versions AS (
    SELECT encounter_id, count(DISTINCT updated_at) AS version_count FROM encounters GROUP BY encounter_id
),
staged_encounters AS (
    SELECT r.encounter_id, r.patient_id, r.provider_id, r.department_id,
           CASE upper(trim(r.encounter_type)) WHEN 'INPATIENT' THEN 'Inpatient' WHEN 'OUTPATIENT' THEN 'Outpatient'
                WHEN 'ER' THEN 'ER' WHEN 'TELEHEALTH' THEN 'Telehealth' ELSE 'Unknown' END AS encounter_type,
           r.encounter_date,
           CASE WHEN r.discharge_date < r.encounter_date THEN NULL ELSE r.discharge_date END AS discharge_date,
           coalesce(r.discharge_date < r.encounter_date, false) AS discharge_invalid,
           r.wait_time_minutes, r.is_planned_readmission, r.had_complication, r.source_system, r.batch_id,
           r.updated_at, CAST(v.version_count AS INTEGER) AS version_count
    FROM enc_ranked r JOIN enc_versions v USING (encounter_id) WHERE r.rn = 1
),
staged_patients AS (
    SELECT patient_id, trim(mrn) AS mrn, trim(first_name) AS first_name, trim(last_name) AS last_name,
           date_of_birth,
           CASE WHEN upper(trim(gender)) IN ('M', 'F', 'O') THEN upper(trim(gender)) ELSE 'U' END AS gender,
           coalesce(is_test_patient, false) AS is_test_patient, updated_at
    FROM (SELECT p.*, row_number() OVER (PARTITION BY patient_id ORDER BY updated_at DESC) AS rn FROM patients p)
    WHERE rn = 1
),
staged_providers AS (
    SELECT provider_id, npi, trim(first_name) AS first_name, trim(last_name) AS last_name,
           upper(trim(replace(credential, '.', ''))) AS credential, specialty_id, department_id, provider_type,
           is_active, hire_date, email, phone, updated_at
    FROM (SELECT p.*, row_number() OVER (PARTITION BY provider_id ORDER BY updated_at DESC) AS rn FROM providers p)
    WHERE rn = 1
),
staged_claims AS (
    SELECT encounter_id, claim_id, claim_amount, allowed_amount, patient_responsibility, insurance_payment,
           CASE upper(trim(claim_status)) WHEN 'PAID' THEN 'Paid' WHEN 'PENDING' THEN 'Pending'
                WHEN 'DENIED' THEN 'Denied' WHEN 'PROCESSING' THEN 'Processing' ELSE trim(claim_status) END AS claim_status,
           claim_date, payment_date, submitted_at, CAST(claim_count AS INTEGER) AS claim_count
    FROM (SELECT b.*, row_number() OVER (PARTITION BY encounter_id ORDER BY submitted_at DESC, claim_id DESC) AS rn,
                 count(*) OVER (PARTITION BY encounter_id) AS claim_count
          FROM billing b WHERE encounter_id IN (SELECT encounter_id FROM encounters))
    WHERE rn = 1
),
dx_distinct AS (
    SELECT DISTINCT * FROM encounter_diagnoses WHERE encounter_id IN (SELECT encounter_id FROM encounters)
),
dx_numbered AS (
    SELECT encounter_id, diagnosis_id, recorded_at, present_on_admission,
           coalesce(diagnosis_sequence,
                    coalesce(max(diagnosis_sequence) OVER (PARTITION BY encounter_id), 0)
                    + CAST(row_number() OVER (PARTITION BY encounter_id, diagnosis_sequence IS NULL
                                              ORDER BY diagnosis_id, recorded_at,
                                                       present_on_admission NULLS FIRST) AS INTEGER)) AS diagnosis_sequence
    FROM dx_distinct
),
staged_dx AS (
    SELECT encounter_id, diagnosis_id, CAST(diagnosis_sequence AS INTEGER) AS diagnosis_sequence,
           CASE WHEN upper(trim(present_on_admission)) IN ('Y', 'N', 'U', 'W') THEN upper(trim(present_on_admission)) END
               AS present_on_admission,
           recorded_at
    FROM (SELECT d.*, row_number() OVER (PARTITION BY encounter_id, diagnosis_id, diagnosis_sequence
                                         ORDER BY recorded_at DESC,
                                                  CASE WHEN upper(trim(present_on_admission)) IN ('Y', 'N', 'U', 'W')
                                                       THEN upper(trim(present_on_admission)) END DESC NULLS LAST) AS rn
          FROM dx_numbered d)
    WHERE rn = 1
),
px_distinct AS (
    SELECT DISTINCT p.* FROM encounter_procedures p WHERE encounter_id IN (SELECT encounter_id FROM encounters)
),
px_numbered AS (
    SELECT p.*,
           coalesce(procedure_sequence,
                    coalesce(max(procedure_sequence) OVER (PARTITION BY encounter_id), 0)
                    + CAST(row_number() OVER (PARTITION BY encounter_id, procedure_sequence IS NULL
                                              ORDER BY procedure_id, procedure_charge NULLS FIRST,
                                                       performing_provider_id NULLS FIRST, procedure_date NULLS FIRST,
                                                       procedure_quantity NULLS FIRST, procedure_modifier NULLS FIRST,
                                                       procedure_payment NULLS FIRST) AS INTEGER)) AS seq
    FROM px_distinct p
),
staged_px AS (
    SELECT p.encounter_id, p.procedure_id, CAST(p.seq AS INTEGER) AS procedure_sequence,
           coalesce(p.procedure_date, CAST(e.encounter_date AS DATE)) AS procedure_date,
           coalesce(p.procedure_quantity, 1) AS procedure_quantity,
           upper(trim(p.procedure_modifier)) AS procedure_modifier,
           p.procedure_charge, p.procedure_payment, p.performing_provider_id
    FROM (SELECT x.*, row_number() OVER (PARTITION BY encounter_id, procedure_id, seq
                                         ORDER BY procedure_charge DESC NULLS LAST, procedure_date DESC NULLS LAST,
                                                  procedure_quantity DESC NULLS LAST, procedure_modifier DESC NULLS LAST,
                                                  procedure_payment DESC NULLS LAST,
                                                  performing_provider_id DESC NULLS LAST) AS rn FROM px_numbered x) p
    JOIN staged_encounters e USING (encounter_id)
    WHERE p.rn = 1
),
known_encounters AS (
    SELECT * FROM staged_encounters WHERE patient_id IN (SELECT patient_id FROM staged_patients)
),
fact_specialty AS (
    SELECT e.encounter_id,
           coalesce(trim(s.specialty_name), 'Unknown Specialty') AS specialty_name,
           coalesce(s.specialty_id, -1) AS specialty_id
    FROM staged_encounters e
    LEFT JOIN staged_providers p ON p.provider_id = e.provider_id
    LEFT JOIN specialties s ON s.specialty_id = p.specialty_id
),
dx_known AS (
    SELECT x.*, CASE WHEN c.diagnosis_id IS NULL THEN -1 ELSE x.diagnosis_id END AS dx_id
    FROM staged_dx x LEFT JOIN (SELECT DISTINCT diagnosis_id FROM diagnosis_codes) c USING (diagnosis_id)
),
bridge_dx AS (
    SELECT encounter_id AS encounter_key, dx_id AS diagnosis_id, diagnosis_sequence,
           encounter_id AS diagnosis_group_key, present_on_admission
    FROM (SELECT d.*, row_number() OVER (PARTITION BY encounter_id, dx_id, diagnosis_sequence
                                         ORDER BY recorded_at DESC, present_on_admission DESC NULLS LAST) AS rn
          FROM dx_known d)
    WHERE rn = 1
),
readmit_flags AS (
    SELECT e.encounter_id,
           e.encounter_type = 'Inpatient' AND e.patient_id IN (SELECT patient_id FROM staged_patients) AND EXISTS (
               SELECT 1 FROM staged_encounters o
               WHERE o.patient_id = e.patient_id AND o.encounter_type = 'Inpatient' AND o.discharge_date IS NOT NULL
                 AND o.discharge_date < e.encounter_date AND e.encounter_date <= o.discharge_date + INTERVAL 7 DAY
                 AND o.encounter_id <> e.encounter_id) AS r7,
           e.encounter_type = 'Inpatient' AND e.patient_id IN (SELECT patient_id FROM staged_patients) AND EXISTS (
               SELECT 1 FROM staged_encounters o
               WHERE o.patient_id = e.patient_id AND o.encounter_type = 'Inpatient' AND o.discharge_date IS NOT NULL
                 AND o.discharge_date < e.encounter_date AND e.encounter_date <= o.discharge_date + INTERVAL 30 DAY
                 AND o.encounter_id <> e.encounter_id) AS r30,
           e.encounter_type = 'Inpatient' AND e.patient_id IN (SELECT patient_id FROM staged_patients) AND EXISTS (
               SELECT 1 FROM staged_encounters o
               WHERE o.patient_id = e.patient_id AND o.encounter_type = 'Inpatient' AND o.discharge_date IS NOT NULL
                 AND o.discharge_date < e.encounter_date AND e.encounter_date <= o.discharge_date + INTERVAL 90 DAY
                 AND o.encounter_id <> e.encounter_id) AS r90
    FROM staged_encounters e
)
"""


FACT_CTE = """,
fact AS (
    SELECT e.encounter_id, CAST(strftime(e.encounter_date, '%Y%m%d') AS INTEGER) AS date_key,
           f.specialty_id,
           CASE WHEN dp.department_id IS NULL THEN -1 ELSE e.department_id END AS department_id,
           e.encounter_type,
           CASE WHEN e.patient_id IN (SELECT patient_id FROM staged_patients) THEN e.patient_id ELSE -1 END AS patient_id,
           CASE WHEN e.provider_id IN (SELECT provider_id FROM staged_providers) THEN e.provider_id ELSE -1 END
               AS provider_id,
           coalesce(c.claim_amount, 0) AS claim_amount, coalesce(c.allowed_amount, 0) AS allowed_amount,
           c.claim_status,
           coalesce((SELECT count(*) FROM staged_dx d WHERE d.encounter_id = e.encounter_id), 0) AS diagnosis_count,
           coalesce((SELECT count(*) FROM staged_px p WHERE p.encounter_id = e.encounter_id), 0) AS procedure_count,
           r.r30 AS is_readmission_30day, r.r7 AS is_readmission_7day, r.r90 AS is_readmission_90day,
           CASE WHEN e.discharge_date IS NULL THEN NULL
                ELSE CAST(epoch(e.discharge_date - e.encounter_date) AS BIGINT) END AS los_seconds,
           e.discharge_date
    FROM staged_encounters e
    JOIN fact_specialty f USING (encounter_id)
    JOIN readmit_flags r USING (encounter_id)
    LEFT JOIN staged_claims c USING (encounter_id)
    LEFT JOIN departments dp ON dp.department_id = e.department_id
)
"""


def _with(body: str) -> str:
    return "WITH " + STAGING.strip() + "\n" + body.strip()


def _with_fact(body: str) -> str:
    return "WITH " + STAGING.strip() + FACT_CTE.rstrip() + "\n" + body.strip()


def _pairs(dx: str, px: str) -> str:
    return f"""
SELECT icd10_code, icd10_description, cpt_code, cpt_description,
       CAST(count(DISTINCT d.encounter_id) AS BIGINT) AS encounter_count
FROM ({dx}) d JOIN ({px}) p ON p.encounter_id = d.encounter_id
GROUP BY icd10_code, icd10_description, cpt_code, cpt_description
ORDER BY encounter_count DESC, icd10_code NULLS LAST, icd10_description NULLS LAST, cpt_code NULLS LAST,
         cpt_description NULLS LAST
LIMIT 20"""


_SUMMARY = f"""
SELECT CAST(date_key // 100 * 100 + 1 AS INTEGER) AS date_key, specialty_id, department_id, encounter_type,
       CAST(count(*) AS INTEGER) AS encounter_count,
       CAST(count(DISTINCT patient_id) AS INTEGER) AS unique_patients,
       CAST(count(DISTINCT provider_id) AS INTEGER) AS unique_providers,
       sum(claim_amount) AS total_claim_amount, sum(allowed_amount) AS total_allowed_amount,
       {_round_ratio(_cents("sum(claim_amount)"), "count(*) * 100")} AS avg_claim_amount,
       {_round_ratio(_cents("sum(allowed_amount)"), "count(*) * 100")} AS avg_allowed_amount,
       CAST(sum(diagnosis_count) AS INTEGER) AS total_diagnoses, CAST(sum(procedure_count) AS INTEGER) AS total_procedures,
       {_round_ratio("sum(diagnosis_count)", "count(*)")} AS avg_diagnoses_per_encounter,
       {_round_ratio("sum(procedure_count)", "count(*)")} AS avg_procedures_per_encounter,
       CAST(count(*) FILTER (WHERE is_readmission_30day) AS INTEGER) AS readmission_count,
       {_round_ratio("count(*) FILTER (WHERE is_readmission_30day)", "count(*)", 100)} AS readmission_rate,
       {_round_ratio("sum(los_days_cents)", "count(los_days_cents) * 100")} AS avg_length_of_stay_days,
       CAST((2 * coalesce(sum(los_days_cents), 0) + 100) // 200 AS INTEGER) AS total_patient_days
FROM (SELECT *, (200 * los_seconds + 86400) // 172800 AS los_days_cents FROM fact)
GROUP BY 1, 2, 3, 4
"""

CHECK_SQL: dict[str, str] = {
    "stage_encounters": _with("SELECT * FROM staged_encounters"),
    "stage_patients": _with("SELECT * FROM staged_patients"),
    "stage_providers": _with("SELECT * FROM staged_providers"),
    "stage_billing": _with("SELECT * FROM staged_claims"),
    "stage_encounter_diagnoses": _with("SELECT * FROM staged_dx"),
    "stage_encounter_procedures": _with("SELECT * FROM staged_px"),
    "fact_clinical_counts": _with("""
SELECT e.encounter_id,
       CAST((SELECT count(*) FROM staged_dx d WHERE d.encounter_id = e.encounter_id) AS INTEGER) AS diagnosis_count,
       CAST((SELECT count(*) FROM staged_px p WHERE p.encounter_id = e.encounter_id) AS INTEGER) AS procedure_count
FROM staged_encounters e"""),
    "fact_primary_diagnosis": _with("""
SELECT e.encounter_id,
       CASE WHEN m.dx IS NULL THEN NULL WHEN m.dx IN (SELECT diagnosis_id FROM diagnosis_codes) THEN m.dx ELSE -1 END
           AS primary_diagnosis_id
FROM staged_encounters e
LEFT JOIN (SELECT encounter_id, min(diagnosis_id) AS dx FROM staged_dx WHERE diagnosis_sequence = 1
           GROUP BY encounter_id) m USING (encounter_id)"""),
    "fact_secondary_diagnosis": _with("""
SELECT e.encounter_id,
       CASE WHEN m.dx IS NULL THEN NULL WHEN m.dx IN (SELECT diagnosis_id FROM diagnosis_codes) THEN m.dx ELSE -1 END
           AS secondary_diagnosis_id
FROM staged_encounters e
LEFT JOIN (SELECT encounter_id, min(diagnosis_id) AS dx FROM staged_dx WHERE diagnosis_sequence = 2
           GROUP BY encounter_id) m USING (encounter_id)"""),
    "fact_billing": _with("""
SELECT e.encounter_id,
       coalesce(c.claim_amount, 0.00) AS claim_amount, coalesce(c.allowed_amount, 0.00) AS allowed_amount,
       coalesce(c.patient_responsibility, 0.00) AS patient_responsibility,
       coalesce(c.insurance_payment, 0.00) AS insurance_payment,
       c.claim_status, c.claim_date, c.payment_date
FROM staged_encounters e LEFT JOIN staged_claims c USING (encounter_id)"""),
    "fact_length_of_stay": _with(f"""
SELECT encounter_id,
       CAST(floor(epoch(discharge_date - encounter_date) / 3600) AS INTEGER) AS length_of_stay_hours,
       {_round_ratio("CAST(epoch(discharge_date - encounter_date) AS BIGINT)", "86400")} AS length_of_stay_days
FROM staged_encounters"""),
    "visit_sequence": _with("""
SELECT e.encounter_id, e.patient_id,
       CASE WHEN k.encounter_id IS NULL THEN NULL ELSE CAST(k.n AS INTEGER) END AS encounter_sequence_number,
       coalesce(k.n = 1, false) AS is_first_visit
FROM staged_encounters e
LEFT JOIN (SELECT encounter_id, row_number() OVER (PARTITION BY patient_id ORDER BY encounter_date, encounter_id) AS n
           FROM known_encounters) k USING (encounter_id)"""),
    "previous_encounter": _with("""
SELECT e.encounter_id, k.prev_id AS previous_encounter_key,
       CAST(date_diff('day', CAST(k.prev_date AS DATE), CAST(e.encounter_date AS DATE)) AS INTEGER)
           AS days_since_last_encounter
FROM staged_encounters e
LEFT JOIN (SELECT encounter_id,
                  lag(encounter_id) OVER (PARTITION BY patient_id ORDER BY encounter_date, encounter_id) AS prev_id,
                  lag(encounter_date) OVER (PARTITION BY patient_id ORDER BY encounter_date, encounter_id) AS prev_date
           FROM known_encounters) k USING (encounter_id)"""),
    "readmission_flags": _with("""
SELECT encounter_id, r7 AS is_readmission_7day, r30 AS is_readmission_30day, r90 AS is_readmission_90day
FROM readmit_flags"""),
    "readmission_pairs": _with("""
SELECT i.encounter_id AS index_encounter_id, r.encounter_id AS readmit_encounter_id, i.patient_id,
       i.discharge_date AS index_discharge_date, r.encounter_date AS readmit_date,
       CAST(date_diff('day', CAST(i.discharge_date AS DATE), CAST(r.encounter_date AS DATE)) AS INTEGER) AS days_to_readmit
FROM staged_encounters i JOIN staged_encounters r
  ON r.patient_id = i.patient_id AND r.encounter_id <> i.encounter_id
 AND r.encounter_date > i.discharge_date AND r.encounter_date <= i.discharge_date + INTERVAL 30 DAY
WHERE i.encounter_type = 'Inpatient' AND r.encounter_type = 'Inpatient' AND i.discharge_date IS NOT NULL"""),
    "oltp_monthly_encounters": _with("""
SELECT trim(s.specialty_name) AS specialty_name, strftime(e.encounter_date, '%Y-%m') AS month, e.encounter_type,
       CAST(count(DISTINCT e.encounter_id) AS BIGINT) AS total_encounters,
       CAST(count(DISTINCT e.patient_id) AS BIGINT) AS unique_patients
FROM staged_encounters e
JOIN staged_providers p ON p.provider_id = e.provider_id
JOIN specialties s ON s.specialty_id = p.specialty_id
WHERE e.encounter_date >= TIMESTAMP '2020-01-01' AND e.encounter_date < TIMESTAMP '2021-01-01'
GROUP BY 1, 2, 3
ORDER BY month DESC, specialty_name, encounter_type"""),
    "oltp_diagnosis_procedure_pairs": _with(_pairs(
        "SELECT x.encounter_id, c.icd10_code, c.icd10_description FROM staged_dx x "
        "JOIN diagnosis_codes c USING (diagnosis_id) WHERE x.diagnosis_sequence = 1",
        "SELECT x.encounter_id, c.cpt_code, c.cpt_description FROM staged_px x JOIN procedure_codes c USING (procedure_id)")),
    "oltp_readmission_rate": _with(f"""
SELECT specialty_name, CAST(count(*) AS BIGINT) AS total_discharges,
       CAST(count(*) FILTER (WHERE readmitted) AS BIGINT) AS readmissions,
       {_round_ratio("count(*) FILTER (WHERE readmitted)", "count(*)", 100)} AS readmission_rate_pct
FROM (
    SELECT trim(s.specialty_name) AS specialty_name,
           EXISTS (SELECT 1 FROM staged_encounters r
                   WHERE r.patient_id = i.patient_id AND r.encounter_type = 'Inpatient'
                     AND r.encounter_id <> i.encounter_id AND r.encounter_date > i.discharge_date
                     AND r.encounter_date <= i.discharge_date + INTERVAL 30 DAY) AS readmitted
    FROM staged_encounters i
    JOIN staged_providers p ON p.provider_id = i.provider_id
    JOIN specialties s ON s.specialty_id = p.specialty_id
    WHERE i.encounter_type = 'Inpatient' AND i.discharge_date IS NOT NULL)
GROUP BY specialty_name
ORDER BY readmission_rate_pct DESC, specialty_name"""),
    "oltp_revenue": _with(f"""
SELECT specialty_name, month, CAST(count(DISTINCT encounter_id) AS BIGINT) AS encounter_count,
       sum(claim_amount) AS total_claimed, sum(allowed_amount) AS total_allowed,
       {_round_ratio(_cents("sum(allowed_amount)"), "count(allowed_amount) * 100")} AS avg_allowed_per_encounter,
       {_round_ratio(_cents("sum(allowed_amount)"), _cents("sum(claim_amount)"), 100)} AS allowed_rate_pct
FROM (
    SELECT trim(s.specialty_name) AS specialty_name, strftime(e.encounter_date, '%Y-%m') AS month, e.encounter_id,
           c.claim_amount, c.allowed_amount
    FROM staged_encounters e
    JOIN staged_providers p ON p.provider_id = e.provider_id
    JOIN specialties s ON s.specialty_id = p.specialty_id
    JOIN staged_claims c ON c.encounter_id = e.encounter_id
    WHERE e.encounter_date >= TIMESTAMP '2020-01-01' AND e.encounter_date < TIMESTAMP '2021-01-01'
      AND c.claim_status IN ('Paid', 'Processing'))
GROUP BY specialty_name, month
ORDER BY month DESC, total_allowed DESC, specialty_name"""),
    "star_monthly_encounters": _with("""
SELECT f.specialty_name, CAST(year(e.encounter_date) AS INTEGER) AS year, CAST(month(e.encounter_date) AS INTEGER) AS month,
       monthname(e.encounter_date) AS month_name, e.encounter_type,
       CAST(count(*) AS BIGINT) AS total_encounters,
       CAST(count(DISTINCT CASE WHEN e.patient_id IN (SELECT patient_id FROM staged_patients) THEN e.patient_id ELSE -1 END)
            AS BIGINT) AS unique_patients
FROM staged_encounters e JOIN fact_specialty f USING (encounter_id)
WHERE e.encounter_date >= TIMESTAMP '2020-01-01' AND e.encounter_date < TIMESTAMP '2021-01-01'
GROUP BY 1, 2, 3, 4, 5
ORDER BY month, specialty_name, encounter_type"""),
    "star_readmission_rate": _with(f"""
SELECT f.specialty_name, CAST(count(*) AS BIGINT) AS total_inpatient_discharges,
       CAST(count(*) FILTER (WHERE r.r30) AS BIGINT) AS readmissions_30day,
       {_round_ratio("count(*) FILTER (WHERE r.r30)", "count(*)", 100)} AS readmission_rate_pct
FROM staged_encounters e JOIN fact_specialty f USING (encounter_id) JOIN readmit_flags r USING (encounter_id)
WHERE e.encounter_type = 'Inpatient' AND e.discharge_date IS NOT NULL
GROUP BY f.specialty_name
ORDER BY readmission_rate_pct DESC, specialty_name"""),
    "star_revenue": _with(f"""
SELECT f.specialty_name, CAST(year(e.encounter_date) AS INTEGER) AS year, CAST(month(e.encounter_date) AS INTEGER) AS month,
       monthname(e.encounter_date) AS month_name, CAST(count(*) AS BIGINT) AS encounter_count,
       sum(c.claim_amount) AS total_claimed, sum(coalesce(c.allowed_amount, 0)) AS total_allowed,
       {_round_ratio(_cents("sum(coalesce(c.allowed_amount, 0))"), "count(*) * 100")} AS avg_allowed_per_encounter,
       {_round_ratio(_cents("sum(coalesce(c.allowed_amount, 0))"), _cents("sum(c.claim_amount)"), 100)} AS allowed_rate_pct
FROM staged_encounters e JOIN fact_specialty f USING (encounter_id) JOIN staged_claims c USING (encounter_id)
WHERE e.encounter_date >= TIMESTAMP '2020-01-01' AND e.encounter_date < TIMESTAMP '2021-01-01'
  AND c.claim_status IN ('Paid', 'Processing')
GROUP BY 1, 2, 3, 4
ORDER BY month, total_allowed DESC, specialty_name"""),
    "monthly_avg_diagnoses": _with(f"""
SELECT f.specialty_name, CAST(year(e.encounter_date) AS INTEGER) AS year, CAST(month(e.encounter_date) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS encounter_count,
       {_round_ratio("sum(coalesce(d.n, 0))", "count(*)")} AS avg_diagnoses
FROM staged_encounters e JOIN fact_specialty f USING (encounter_id)
LEFT JOIN (SELECT encounter_id, count(*) AS n FROM staged_dx GROUP BY encounter_id) d USING (encounter_id)
GROUP BY 1, 2, 3"""),
    "star_diagnosis_procedure_pairs": _with(_pairs(
        "SELECT x.encounter_id, coalesce(upper(trim(c.icd10_code)), 'UNK') AS icd10_code, "
        "CASE WHEN c.diagnosis_id IS NULL THEN 'Unknown Diagnosis' ELSE c.icd10_description END AS icd10_description "
        "FROM staged_dx x LEFT JOIN diagnosis_codes c USING (diagnosis_id) WHERE x.diagnosis_sequence = 1",
        "SELECT x.encounter_id, coalesce(upper(trim(c.cpt_code)), 'UNK') AS cpt_code, "
        "CASE WHEN c.procedure_id IS NULL THEN 'Unknown Procedure' ELSE c.cpt_description END AS cpt_description "
        "FROM staged_px x LEFT JOIN procedure_codes c USING (procedure_id)")),
    "bridge_diagnoses": _with("SELECT * FROM bridge_dx"),
    "bridge_procedures": _with("""
SELECT encounter_key, procedure_id, procedure_sequence, procedure_date, procedure_group_key, procedure_quantity,
       procedure_modifier, procedure_charge, procedure_payment, performing_provider_id
FROM (SELECT x.encounter_id AS encounter_key,
             CASE WHEN c.procedure_id IS NULL THEN -1 ELSE x.procedure_id END AS procedure_id,
             x.procedure_sequence, x.procedure_date, x.encounter_id AS procedure_group_key, x.procedure_quantity,
             x.procedure_modifier, x.procedure_charge, x.procedure_payment,
             CASE WHEN x.performing_provider_id IS NULL THEN NULL
                  WHEN x.performing_provider_id IN (SELECT provider_id FROM providers) THEN x.performing_provider_id
                  ELSE -1 END AS performing_provider_id,
             row_number() OVER (PARTITION BY x.encounter_id,
                                             CASE WHEN c.procedure_id IS NULL THEN -1 ELSE x.procedure_id END,
                                             x.procedure_sequence
                                ORDER BY x.procedure_charge DESC NULLS LAST, x.procedure_date DESC NULLS LAST,
                                         x.procedure_quantity DESC NULLS LAST, x.procedure_modifier DESC NULLS LAST,
                                         x.procedure_payment DESC NULLS LAST) AS rn
      FROM staged_px x LEFT JOIN (SELECT DISTINCT procedure_id FROM procedure_codes) c USING (procedure_id))
WHERE rn = 1"""),
    "dim_date_flags": """
WITH days AS (SELECT CAST(d AS DATE) AS calendar_date
              FROM generate_series(DATE '2018-01-01', DATE '2025-12-31', INTERVAL 1 DAY) t(d))
SELECT CAST(strftime(calendar_date, '%Y%m%d') AS INTEGER) AS date_key, calendar_date,
       dayofweek(calendar_date) IN (0, 6) AS is_weekend, dayofweek(calendar_date) NOT IN (0, 6) AS is_weekday,
       calendar_date IN (SELECT holiday_date FROM holiday_calendar WHERE coalesce(is_observed, true)) AS is_holiday
FROM days
UNION ALL SELECT -1, DATE '1900-01-01', false, true, false""",
    "dim_encounter_type": """
SELECT * FROM (VALUES (1, 'Inpatient', 'IP', 'Acute', true, false), (2, 'Outpatient', 'OP', 'Ambulatory', false, true),
                      (3, 'ER', 'ER', 'Emergency', false, true), (4, 'Telehealth', 'TH', 'Virtual', false, true),
                      (-1, 'Unknown', 'UNK', 'Unknown', false, false))
    t(encounter_type_key, encounter_type, encounter_type_code, encounter_type_category, is_admission, is_same_day)""",
    "check_column_rules": """
SELECT 'patients.gender' AS rule, count(*) FILTER (WHERE gender IS NULL OR gender NOT IN ('M', 'F', 'O', 'U'))
       AS violations FROM patients
UNION ALL SELECT 'patients.last_name', count(*) FILTER (WHERE last_name IS NULL) FROM patients
UNION ALL SELECT 'billing.claim_status',
       count(*) FILTER (WHERE claim_status IS NULL OR claim_status NOT IN ('Paid', 'Pending', 'Denied', 'Processing'))
       FROM billing
UNION ALL SELECT 'encounter_diagnoses.present_on_admission',
       count(*) FILTER (WHERE present_on_admission NOT IN ('Y', 'N', 'U', 'W')) FROM encounter_diagnoses
UNION ALL SELECT 'encounters.encounter_type',
       count(*) FILTER (WHERE encounter_type IS NULL OR encounter_type NOT IN ('Inpatient', 'Outpatient', 'ER', 'Telehealth'))
       FROM encounters
UNION ALL SELECT 'encounters.discharge_date', count(*) FILTER (WHERE discharge_date < encounter_date) FROM encounters
UNION ALL SELECT 'diagnosis_codes.icd10_description', count(*) FILTER (WHERE length(icd10_description) > 200)
       FROM diagnosis_codes
UNION ALL SELECT 'providers.specialty_id',
       count(*) FILTER (WHERE specialty_id IS NULL OR specialty_id NOT IN (SELECT specialty_id FROM specialties))
       FROM providers""",
    "monthly_summary": _with_fact(_SUMMARY),
    "summary_rollup": _with_fact(f"""
SELECT CAST(date_key // 10000 AS INTEGER) AS year, CAST((date_key // 100 % 100 - 1) // 3 + 1 AS INTEGER) AS quarter,
       specialty_id, CAST(sum(encounter_count) AS BIGINT) AS encounter_count,
       sum(total_claim_amount) AS total_claim_amount, sum(total_allowed_amount) AS total_allowed_amount,
       CAST(sum(total_diagnoses) AS BIGINT) AS total_diagnoses, CAST(sum(total_procedures) AS BIGINT) AS total_procedures,
       CAST(sum(readmission_count) AS BIGINT) AS readmission_count,
       CAST(sum(total_patient_days) AS BIGINT) AS total_patient_days,
       {_round_ratio("sum(readmission_count)", "sum(encounter_count)", 100)} AS readmission_rate,
       {_round_ratio(_cents("sum(total_allowed_amount)"), _cents("sum(total_claim_amount)"), 100)} AS allowed_rate_pct
FROM ({_SUMMARY}) s
GROUP BY 1, 2, 3"""),
    "diagnosis_trend": _with_fact("""
SELECT CAST(f.date_key // 100 * 100 + 1 AS INTEGER) AS period_key, b.diagnosis_id,
       CAST(count(DISTINCT b.encounter_key) AS BIGINT) AS encounter_count
FROM bridge_dx b JOIN fact f ON f.encounter_id = b.encounter_key
GROUP BY 1, 2"""),
    "weighted_allocation": _with_fact("""
SELECT b.encounter_key AS encounter_id, b.diagnosis_id, b.diagnosis_sequence,
       1.0 / count(*) OVER (PARTITION BY b.diagnosis_group_key) AS weight,
       CAST(f.allowed_amount AS DOUBLE) / count(*) OVER (PARTITION BY b.diagnosis_group_key) AS allocated_allowed
FROM bridge_dx b JOIN fact f ON f.encounter_id = b.encounter_key"""),
    "vw_readmission_analysis": _with_fact(f"""
SELECT CAST(year(e.encounter_date) AS INTEGER) AS year, CAST(quarter(e.encounter_date) AS INTEGER) AS quarter,
       CAST(month(e.encounter_date) AS INTEGER) AS month, monthname(e.encounter_date) AS month_name,
       sp.specialty_name,
       coalesce(trim(d.department_name), 'Unknown Department') AS department_name, e.encounter_type,
       CAST(count(*) AS BIGINT) AS total_discharges,
       CAST(count(*) FILTER (WHERE f.is_readmission_7day) AS BIGINT) AS readmissions_7day,
       CAST(count(*) FILTER (WHERE f.is_readmission_30day) AS BIGINT) AS readmissions_30day,
       CAST(count(*) FILTER (WHERE f.is_readmission_90day) AS BIGINT) AS readmissions_90day,
       {_round_ratio("count(*) FILTER (WHERE f.is_readmission_7day)", "count(*)", 100)} AS readmission_rate_7day_pct,
       {_round_ratio("count(*) FILTER (WHERE f.is_readmission_30day)", "count(*)", 100)} AS readmission_rate_30day_pct,
       {_round_ratio("count(*) FILTER (WHERE f.is_readmission_90day)", "count(*)", 100)} AS readmission_rate_90day_pct,
       avg(CAST(k.days AS DOUBLE)) AS avg_days_between_encounters
FROM staged_encounters e JOIN fact f USING (encounter_id) JOIN fact_specialty sp USING (encounter_id)
LEFT JOIN departments d ON d.department_id = e.department_id
LEFT JOIN (SELECT encounter_id,
                  date_diff('day', CAST(lag(encounter_date) OVER w AS DATE), CAST(encounter_date AS DATE)) AS days
           FROM known_encounters WINDOW w AS (PARTITION BY patient_id ORDER BY encounter_date, encounter_id)) k
       USING (encounter_id)
WHERE e.encounter_type = 'Inpatient' AND e.discharge_date IS NOT NULL
GROUP BY 1, 2, 3, 4, 5, 6, 7"""),
    "fact_encounters": _with_fact(f"""
SELECT e.encounter_id AS encounter_key, e.encounter_id, f.date_key,
       CAST(strftime(e.discharge_date, '%Y%m%d') AS INTEGER) AS discharge_date_key,
       f.patient_id, f.provider_id, CAST(f.specialty_id AS INTEGER) AS specialty_id,
       CAST(f.department_id AS INTEGER) AS department_id, e.encounter_type, e.encounter_date, e.discharge_date,
       CAST(f.diagnosis_count AS INTEGER) AS diagnosis_count, CAST(f.procedure_count AS INTEGER) AS procedure_count,
       CASE WHEN m.dx IS NULL THEN NULL WHEN m.dx IN (SELECT diagnosis_id FROM diagnosis_codes) THEN m.dx ELSE -1 END
           AS primary_diagnosis_id,
       f.claim_amount, f.allowed_amount, coalesce(c.patient_responsibility, 0) AS patient_responsibility,
       coalesce(c.insurance_payment, 0) AS insurance_payment, c.claim_status, c.claim_date, c.payment_date,
       CAST(f.los_seconds // 3600 AS INTEGER) AS length_of_stay_hours,
       {_round_ratio("f.los_seconds", "86400")} AS length_of_stay_days,
       e.wait_time_minutes, f.is_readmission_7day, f.is_readmission_30day, f.is_readmission_90day,
       CAST(date_diff('day', CAST(k.prev_date AS DATE), CAST(e.encounter_date AS DATE)) AS INTEGER)
           AS days_since_last_encounter,
       k.prev_id AS previous_encounter_key, CAST(k.n AS INTEGER) AS encounter_sequence_number,
       coalesce(k.n = 1, false) AS is_first_visit, coalesce(e.is_planned_readmission, false) AS is_planned_readmission,
       coalesce(e.had_complication, false) AS had_complication, coalesce(e.source_system, 'OLTP') AS source_system
FROM staged_encounters e JOIN fact f USING (encounter_id)
LEFT JOIN staged_claims c USING (encounter_id)
LEFT JOIN (SELECT encounter_id, min(diagnosis_id) AS dx FROM staged_dx WHERE diagnosis_sequence = 1
           GROUP BY encounter_id) m USING (encounter_id)
LEFT JOIN (SELECT encounter_id, row_number() OVER w AS n, lag(encounter_id) OVER w AS prev_id,
                  lag(encounter_date) OVER w AS prev_date
           FROM known_encounters WINDOW w AS (PARTITION BY patient_id ORDER BY encounter_date, encounter_id)) k
       USING (encounter_id)"""),
    "diagnosis_procedure_pairs": _with("""
SELECT d.encounter_key, d.diagnosis_id, d.diagnosis_sequence,
       CASE WHEN c.procedure_id IS NULL THEN -1 ELSE p.procedure_id END AS procedure_id, p.procedure_sequence
FROM bridge_dx d
JOIN (SELECT DISTINCT encounter_id, procedure_id, procedure_sequence FROM staged_px) p ON p.encounter_id = d.encounter_key
LEFT JOIN (SELECT DISTINCT procedure_id FROM procedure_codes) c ON c.procedure_id = p.procedure_id"""),
    "vw_financial_summary": _with_fact(f"""
SELECT CAST(year(e.encounter_date) AS INTEGER) AS year, CAST(quarter(e.encounter_date) AS INTEGER) AS quarter,
       CAST(month(e.encounter_date) AS INTEGER) AS month, monthname(e.encounter_date) AS month_name,
       sp.specialty_name, coalesce(trim(d.department_name), 'Unknown Department') AS department_name,
       e.encounter_type, f.claim_status,
       CAST(count(*) AS BIGINT) AS encounter_count, CAST(count(DISTINCT f.patient_id) AS BIGINT) AS unique_patients,
       sum(f.claim_amount) AS total_claimed, sum(f.allowed_amount) AS total_allowed,
       sum(coalesce(c.patient_responsibility, 0)) AS total_patient_responsibility,
       sum(coalesce(c.insurance_payment, 0)) AS total_insurance_payment,
       avg(CAST(f.claim_amount AS DOUBLE)) AS avg_claim_amount, avg(CAST(f.allowed_amount AS DOUBLE)) AS avg_allowed_amount,
       {_round_ratio(_cents("sum(f.allowed_amount)"), _cents("sum(f.claim_amount)"), 100)} AS allowed_rate_pct,
       {_round_ratio(_cents("sum(f.allowed_amount)"), "count(*) * 100")} AS revenue_per_encounter,
       {_round_ratio(_cents("sum(f.allowed_amount)"), "count(DISTINCT f.patient_id) * 100")} AS revenue_per_patient
FROM staged_encounters e JOIN fact f USING (encounter_id) JOIN fact_specialty sp USING (encounter_id)
LEFT JOIN staged_claims c USING (encounter_id)
LEFT JOIN departments d ON d.department_id = e.department_id
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8"""),
    "diagnosis_cohort": _with_fact("""
, top_codes AS (
    SELECT upper(trim(c.icd10_code)) AS code
    FROM (SELECT diagnosis_id, count(*) AS n FROM bridge_dx WHERE diagnosis_id <> -1 GROUP BY diagnosis_id
          ORDER BY n DESC, diagnosis_id LIMIT 2) t
    JOIN diagnosis_codes c USING (diagnosis_id)
)
SELECT f.encounter_id, f.patient_id, f.date_key
FROM fact f
WHERE (SELECT count(DISTINCT upper(trim(c.icd10_code)))
       FROM bridge_dx b JOIN diagnosis_codes c USING (diagnosis_id)
       WHERE b.encounter_key = f.encounter_id AND upper(trim(c.icd10_code)) IN (SELECT code FROM top_codes))
      = (SELECT count(DISTINCT code) FROM top_codes)"""),
}


def _codes_in_range(system: str, probe: str, columns: str) -> str:
    return f"""(SELECT {columns} FROM code_ranges r
        WHERE r.code_system = '{system}' AND r.range_start <= {probe} AND {probe} <= r.range_end
        ORDER BY r.range_id LIMIT 1)"""


# Dimension rows without their surrogate keys, whose values are open: every other
# column is stated. Each statement returns the dimension's columns minus the key.
ATTRIBUTE_SQL: dict[str, str] = {
    "dim_patient": _with("""
SELECT patient_id, mrn, full_name, date_of_birth, age,
       CASE WHEN age IS NULL THEN 'Unknown' WHEN age <= 17 THEN '0-17' WHEN age <= 35 THEN '18-35'
            WHEN age <= 50 THEN '36-50' WHEN age <= 65 THEN '51-65' ELSE '66+' END AS age_group,
       CASE WHEN age IS NULL THEN 'Unknown' ELSE CAST(age // 10 * 10 AS VARCHAR) || '-' || CAST(age // 10 * 10 + 9 AS VARCHAR)
            END AS age_decade,
       gender, CASE gender WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' WHEN 'O' THEN 'Other' ELSE 'Unknown' END
           AS gender_description,
       is_test_patient, effective_date
FROM (SELECT p.*, trim(coalesce(first_name, '') || ' ' || coalesce(last_name, '')) AS full_name,
             CASE WHEN date_of_birth IS NULL OR date_of_birth > DATE '2025-01-01' THEN NULL
                  ELSE CAST(2025 - year(date_of_birth)
                            - CASE WHEN 101 < month(date_of_birth) * 100 + day(date_of_birth) THEN 1 ELSE 0 END AS INTEGER)
                  END AS age,
             CAST(timezone('UTC', updated_at) AS DATE) AS effective_date
      FROM staged_patients p)
UNION ALL SELECT -1, 'UNKNOWN', 'Unknown Patient', DATE '1900-01-01', 0, 'Unknown', 'Unknown', 'U', 'Unknown', false,
                 DATE '1900-01-01'"""),
    "dim_provider": _with("""
SELECT p.provider_id, trim(coalesce(p.first_name, '') || ' ' || coalesce(p.last_name, '')) AS full_name, p.credential,
       p.npi, coalesce(s.specialty_id, -1) AS specialty_id, coalesce(trim(s.specialty_name), 'Unknown Specialty'),
       coalesce(s.specialty_code, 'UNK'), coalesce(d.department_id, -1) AS department_id,
       coalesce(trim(d.department_name), 'Unknown Department'), p.is_active, p.hire_date,
       CAST(timezone('UTC', p.updated_at) AS DATE) AS effective_date
FROM staged_providers p
LEFT JOIN specialties s ON s.specialty_id = p.specialty_id
LEFT JOIN departments d ON d.department_id = p.department_id
UNION ALL SELECT -1, 'Unknown Provider', 'UNK', NULL, -1, 'Unknown Specialty', 'UNK', -1, 'Unknown Department', false,
                 NULL, DATE '1900-01-01'"""),
    "dim_specialty": """
SELECT specialty_id, trim(specialty_name), specialty_code, specialty_category, coalesce(is_surgical, false),
       coalesce(is_primary_care, false), coalesce(requires_referral, false)
FROM specialties
UNION ALL SELECT -1, 'Unknown Specialty', 'UNK', 'Unknown', false, false, false""",
    "dim_department": """
SELECT department_id, trim(department_name), department_code, floor, building, capacity, department_type, service_line
FROM departments
UNION ALL SELECT -1, 'Unknown Department', 'UNK', NULL, NULL, NULL, 'Unknown', NULL""",
    "dim_diagnosis": f"""
SELECT diagnosis_id, code, replace(code, '.', ''), icd10_description,
       {_codes_in_range("ICD10", "substr(code, 1, 3)", "category")}, {_codes_in_range("ICD10", "substr(code, 1, 3)", "body_system")},
       coalesce(is_chronic, false), coalesce(is_acute, false), severity_level
FROM (SELECT *, upper(trim(icd10_code)) AS code FROM diagnosis_codes)
UNION ALL SELECT -1, 'UNK', 'UNK', 'Unknown Diagnosis', 'Unknown', NULL, false, false, NULL""",
    "dim_procedure": f"""
SELECT procedure_id, code, substr(code, 1, 5), cpt_description, {_codes_in_range("CPT", "code", "category")},
       relative_value_units, typical_duration_minutes, coalesce(requires_anesthesia, false)
FROM (SELECT *, upper(trim(cpt_code)) AS code FROM procedure_codes)
UNION ALL SELECT -1, 'UNK', 'UNK', 'Unknown Procedure', 'Unknown', NULL, NULL, false""",
}


def _history(versions: str, id_col: str, tracked: list[str], output: str) -> str:
    same = " AND ".join(f"{c} IS NOT DISTINCT FROM prev_{c}" for c in tracked)
    lags = ", ".join(f"lag({c}) OVER (PARTITION BY {id_col} ORDER BY updated_at) AS prev_{c}" for c in tracked)
    return f"""
WITH v AS (SELECT DISTINCT ON ({id_col}, updated_at) * FROM ({versions}) x),
changes AS (SELECT *, {lags}, row_number() OVER (PARTITION BY {id_col} ORDER BY updated_at) AS n FROM v),
kept AS (SELECT *, CAST(timezone('UTC', updated_at) AS DATE) AS effective_date FROM changes WHERE n = 1 OR NOT ({same})),
daily AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {id_col}, effective_date ORDER BY updated_at DESC) AS m
                         FROM kept) WHERE m = 1),
dated AS (SELECT *, lead(effective_date) OVER (PARTITION BY {id_col} ORDER BY effective_date) AS next_date FROM daily)
SELECT {id_col}, effective_date, coalesce(CAST(next_date - INTERVAL 1 DAY AS DATE), DATE '9999-12-31') AS end_date,
       next_date IS NULL AS is_current, {output}
FROM dated"""


ATTRIBUTE_SQL["scd2_patient_history"] = _history(
    "SELECT patient_id, trim(mrn) AS mrn, trim(first_name) AS first_name, trim(last_name) AS last_name, date_of_birth, "
    "CASE WHEN upper(trim(gender)) IN ('M', 'F', 'O') THEN upper(trim(gender)) ELSE 'U' END AS gender, "
    "coalesce(is_test_patient, false) AS is_test_patient, updated_at FROM patients",
    "patient_id", ["mrn", "first_name", "last_name", "date_of_birth", "gender", "is_test_patient"],
    "last_name, gender, date_of_birth")
ATTRIBUTE_SQL["scd2_provider_history"] = _history(
    "SELECT provider_id, npi, trim(first_name) AS first_name, trim(last_name) AS last_name, "
    "upper(trim(replace(credential, '.', ''))) AS credential, specialty_id, department_id, provider_type, is_active, "
    "hire_date, email, phone, updated_at FROM providers",
    "provider_id", ["npi", "first_name", "last_name", "credential", "specialty_id", "department_id", "provider_type",
                    "is_active", "hire_date", "email", "phone"],
    "CASE WHEN specialty_id IN (SELECT specialty_id FROM specialties) THEN specialty_id ELSE -1 END AS specialty_id, "
    "department_id, credential, is_active")

CHECK_SQL["provider_monthly_productivity"] = _with_fact(f"""
SELECT provider_id, CAST(date_key // 10000 AS INTEGER) AS year, CAST(date_key // 100 % 100 AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS encounter_count, CAST(count(DISTINCT patient_id) AS BIGINT) AS unique_patients,
       coalesce(sum((200 * los_seconds + 86400) // 172800), 0) / 100.0 AS total_stay_days,
       sum(allowed_amount) AS total_allowed,
       {_round_ratio(_cents("sum(allowed_amount)"), "count(*) * 100")} AS allowed_per_encounter
FROM fact
GROUP BY 1, 2, 3""")

CHECK_SQL["readmission_by_primary_diagnosis"] = _with_fact(f"""
SELECT diagnosis_category, CAST(count(*) AS BIGINT) AS total_discharges,
       CAST(count(*) FILTER (WHERE r30) AS BIGINT) AS readmissions,
       {_round_ratio("count(*) FILTER (WHERE r30)", "count(*)", 100)} AS readmission_rate_pct
FROM (
    SELECT f.is_readmission_30day AS r30,
           CASE WHEN m.dx IS NULL THEN 'No primary diagnosis'
                WHEN c.diagnosis_id IS NULL THEN 'Unknown'
                ELSE coalesce({_codes_in_range("ICD10", "substr(upper(trim(c.icd10_code)), 1, 3)", "category")},
                              'Uncategorized') END AS diagnosis_category
    FROM fact f
    LEFT JOIN (SELECT encounter_id, min(diagnosis_id) AS dx FROM staged_dx WHERE diagnosis_sequence = 1
               GROUP BY encounter_id) m USING (encounter_id)
    LEFT JOIN diagnosis_codes c ON c.diagnosis_id = m.dx
    WHERE f.encounter_type = 'Inpatient' AND f.discharge_date IS NOT NULL)
GROUP BY diagnosis_category
ORDER BY readmission_rate_pct DESC, diagnosis_category""")

CHECK_SQL["length_of_stay_bands"] = _with_fact(f"""
SELECT sp.specialty_name, CAST(f.date_key // 10000 AS INTEGER) AS year, CAST(f.date_key // 100 % 100 AS INTEGER) AS month,
       CASE WHEN f.cents < 200 THEN '0-1' WHEN f.cents < 400 THEN '2-3' WHEN f.cents < 800 THEN '4-7'
            WHEN f.cents < 1500 THEN '8-14' ELSE '15+' END AS stay_band,
       CAST(count(*) AS BIGINT) AS stays,
       {_round_ratio("sum(f.cents)", "count(*) * 100")} AS avg_stay_days
FROM (SELECT *, (200 * los_seconds + 86400) // 172800 AS cents FROM fact) f
JOIN fact_specialty sp USING (encounter_id)
WHERE f.encounter_type = 'Inpatient' AND f.discharge_date IS NOT NULL
GROUP BY 1, 2, 3, 4""")
