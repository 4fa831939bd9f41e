"""Declared schemas of the operational extracts the warehouse loads.

Wall-clock times are ``timestamp_ntz``; the audit time ``updated_at`` of
patients and providers is an instant (``timestamp``). Money is ``decimal(p,2)``.
Reading with these schemas, never an inferred one, pins every type at the scan.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _S, _B, _D = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType(), T.DateType()
_NTZ, _TS = T.TimestampNTZType(), T.TimestampType()


def _money(p: int) -> T.DecimalType:
    return T.DecimalType(p, 2)


def _schema(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "specialties": _schema(
        ("specialty_id", _I), ("specialty_name", _S), ("specialty_code", _S),
        ("specialty_category", _S), ("is_surgical", _B), ("is_primary_care", _B),
        ("requires_referral", _B), ("specialty_description", _S)),
    "departments": _schema(
        ("department_id", _I), ("department_name", _S), ("department_code", _S),
        ("floor", _I), ("building", _S), ("capacity", _I), ("department_type", _S),
        ("service_line", _S), ("phone", _S)),
    "diagnosis_codes": _schema(
        ("diagnosis_id", _I), ("icd10_code", _S), ("icd10_description", _S),
        ("is_chronic", _B), ("is_acute", _B), ("severity_level", _S)),
    "procedure_codes": _schema(
        ("procedure_id", _I), ("cpt_code", _S), ("cpt_description", _S),
        ("relative_value_units", _money(10)), ("typical_duration_minutes", _I),
        ("requires_anesthesia", _B)),
    "code_ranges": _schema(
        ("range_id", _I), ("code_system", _S), ("range_start", _S), ("range_end", _S),
        ("category", _S), ("body_system", _S)),
    "holiday_calendar": _schema(
        ("holiday_date", _D), ("holiday_name", _S), ("is_observed", _B)),
    "patients": _schema(
        ("patient_id", _L), ("mrn", _S), ("first_name", _S), ("last_name", _S),
        ("date_of_birth", _D), ("gender", _S), ("is_test_patient", _B), ("updated_at", _TS)),
    "providers": _schema(
        ("provider_id", _L), ("npi", _S), ("first_name", _S), ("last_name", _S),
        ("credential", _S), ("specialty_id", _I), ("department_id", _I),
        ("provider_type", _S), ("is_active", _B), ("hire_date", _D), ("email", _S),
        ("phone", _S), ("updated_at", _TS)),
    "encounters": _schema(
        ("encounter_id", _L), ("patient_id", _L), ("provider_id", _L), ("department_id", _I),
        ("encounter_type", _S), ("encounter_date", _NTZ), ("discharge_date", _NTZ),
        ("wait_time_minutes", _I), ("is_planned_readmission", _B), ("had_complication", _B),
        ("source_system", _S), ("batch_id", _I), ("updated_at", _NTZ)),
    "billing": _schema(
        ("claim_id", _L), ("encounter_id", _L), ("claim_amount", _money(12)),
        ("allowed_amount", _money(12)), ("patient_responsibility", _money(12)),
        ("insurance_payment", _money(12)), ("claim_status", _S), ("claim_date", _D),
        ("payment_date", _D), ("submitted_at", _NTZ)),
    "encounter_diagnoses": _schema(
        ("encounter_id", _L), ("diagnosis_id", _I), ("diagnosis_sequence", _I),
        ("present_on_admission", _S), ("recorded_at", _NTZ)),
    "encounter_procedures": _schema(
        ("encounter_id", _L), ("procedure_id", _I), ("procedure_date", _D),
        ("procedure_sequence", _I), ("procedure_quantity", _I), ("procedure_modifier", _S),
        ("procedure_charge", _money(10)), ("procedure_payment", _money(10)),
        ("performing_provider_id", _L)),
    "payers": _schema(("payer_id", _L), ("payer_name", _S), ("payer_category", _S)),
    "coverages": _schema(
        ("coverage_id", _L), ("patient_id", _L), ("payer_id", _L), ("plan_type", _S),
        ("coverage_rank", _I), ("valid_from", _D), ("valid_to", _D)),
}

SOURCE_TABLES = tuple(SOURCE_SCHEMAS)

# Catalogs have a fixed size whatever the data volume, so joins may broadcast them.
FIXED_CATALOGS = frozenset({
    "specialties", "departments", "diagnosis_codes", "procedure_codes",
    "code_ranges", "holiday_calendar", "payers",
})
