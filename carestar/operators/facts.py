"""The encounter fact: one row per current encounter.

Child tables (diagnosis links, procedure lines, claims) are aggregated to one
row per encounter *before* they meet the encounter rows, so every join of the
fact is one-to-one and all of them are keyed on ``encounter_id``; Spark keeps
that partitioning from one join to the next instead of reshuffling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carestar.functions.expressions import UNKNOWN_KEY, date_key, month_key, seconds_between
from carestar.operators.keys import join_spread
from carestar.operators.timeline import TIMELINE_COLUMNS, patient_timeline

MONEY = T.DecimalType(12, 2)
AMOUNTS = ["claim_amount", "allowed_amount", "patient_responsibility", "insurance_payment"]

FACT_COLUMNS = [
    "encounter_key", "encounter_id", "date_key", "discharge_date_key", "patient_id", "provider_id",
    "specialty_id", "department_id", "encounter_type", "encounter_date", "discharge_date",
    "diagnosis_count", "procedure_count", "primary_diagnosis_id", "claim_amount", "allowed_amount",
    "patient_responsibility", "insurance_payment", "claim_status", "claim_date", "payment_date",
    "length_of_stay_hours", "length_of_stay_days", "wait_time_minutes", "is_readmission_7day",
    "is_readmission_30day", "is_readmission_90day", "days_since_last_encounter", "previous_encounter_key",
    "encounter_sequence_number", "is_first_visit", "is_planned_readmission", "had_complication",
    "source_system",
]
# Surrogate keys stored beside the natural ids, and the partition column.
FACT_KEY_COLUMNS = ["patient_key", "provider_key", "specialty_key", "department_key",
                    "encounter_type_key", "primary_diagnosis_key", "month_key"]
STORED_FACT_COLUMNS = FACT_COLUMNS + FACT_KEY_COLUMNS


def clinical_counts(staged_encounters: DataFrame, staged_dx: DataFrame, staged_px: DataFrame) -> DataFrame:
    """``diagnosis_count`` and ``procedure_count`` per encounter, 0 when none."""
    dx = staged_dx.groupBy("encounter_id").agg(F.count(F.lit(1)).cast("int").alias("diagnosis_count"))
    px = staged_px.groupBy("encounter_id").agg(F.count(F.lit(1)).cast("int").alias("procedure_count"))
    return (staged_encounters.select("encounter_id").join(dx, "encounter_id", "left").join(px, "encounter_id", "left")
            .select("encounter_id", F.coalesce("diagnosis_count", F.lit(0)).alias("diagnosis_count"),
                    F.coalesce("procedure_count", F.lit(0)).alias("procedure_count")))


def diagnosis_at(staged_encounters: DataFrame, staged_dx: DataFrame, diagnosis_codes: DataFrame,
                 sequence: int, out: str) -> DataFrame:
    """Diagnosis id of the link with ``sequence`` (smallest id on ties).

    NULL when there is none; -1 when the catalog lacks the id.
    """
    pick = (staged_dx.where(F.col("diagnosis_sequence") == sequence)
            .groupBy("encounter_id").agg(F.min("diagnosis_id").alias("_dx")))
    catalog = F.broadcast(diagnosis_codes.select(F.col("diagnosis_id").alias("_cat")).distinct())
    return (staged_encounters.select("encounter_id").join(pick, "encounter_id", "left")
            .join(catalog, F.col("_dx") == F.col("_cat"), "left")
            .select("encounter_id", F.when(F.col("_dx").isNull(), F.lit(None).cast("int"))
                    .when(F.col("_cat").isNull(), F.lit(UNKNOWN_KEY)).otherwise(F.col("_dx")).alias(out)))


def primary_diagnosis(staged_encounters, staged_dx, diagnosis_codes) -> DataFrame:
    return diagnosis_at(staged_encounters, staged_dx, diagnosis_codes, 1, "primary_diagnosis_id")


def secondary_diagnosis(staged_encounters, staged_dx, diagnosis_codes) -> DataFrame:
    return diagnosis_at(staged_encounters, staged_dx, diagnosis_codes, 2, "secondary_diagnosis_id")


def billing_columns(staged_encounters: DataFrame, staged_claims: DataFrame) -> DataFrame:
    """The staged claim's amounts (NULL as 0.00), status and dates per encounter."""
    c = staged_claims.select("encounter_id", *AMOUNTS, "claim_status", "claim_date", "payment_date")
    return staged_encounters.select("encounter_id").join(c, "encounter_id", "left").select(
        "encounter_id", *[F.coalesce(F.col(a), F.lit(0).cast(MONEY)).cast(MONEY).alias(a) for a in AMOUNTS],
        "claim_status", "claim_date", "payment_date")


def length_of_stay(staged_encounters: DataFrame) -> DataFrame:
    """Completed hours and days (2 places, half away from zero); NULL while open."""
    s = seconds_between("encounter_date", "discharge_date")
    return staged_encounters.select(
        "encounter_id",
        F.floor(s / 3600).cast("int").alias("length_of_stay_hours"),
        F.round(s.cast(T.DecimalType(20, 0)) / F.lit(86400), 2).cast(T.DecimalType(10, 2)).alias("length_of_stay_days"))


def build_fact(staged_encounters: DataFrame, staged_patients: DataFrame, staged_dx: DataFrame,
               staged_px: DataFrame, staged_claims: DataFrame, dims: dict[str, DataFrame],
               timeline: DataFrame | None = None) -> DataFrame:
    """The stored encounter fact: natural ids, surrogate keys, measures and timeline.

    Catalog dimensions are broadcast. The patient and provider dimensions grow
    with the data and are joined by key, to the ids of the encounters only, so
    that whole fact rows are never shuffled by patient or provider. The encounters of one provider, and those
    without one, are spread over several tasks. ``timeline`` (of :func:`patient_timeline`) is passed
    when ``staged_encounters`` are only some of their patients' visits.
    """
    enc = staged_encounters
    # The count and the primary diagnosis come from one pass, so links are shuffled once.
    dx = staged_dx.groupBy("encounter_id").agg(
        F.count(F.lit(1)).cast("int").alias("diagnosis_count"),
        F.min(F.when(F.col("diagnosis_sequence") == 1, F.col("diagnosis_id"))).alias("_primary_raw"))
    px_counts = staged_px.groupBy("encounter_id").agg(F.count(F.lit(1)).cast("int").alias("procedure_count"))
    bill = staged_claims.select("encounter_id", *AMOUNTS, "claim_status", "claim_date", "payment_date")
    timeline = patient_timeline(enc, staged_patients) if timeline is None else timeline
    s = seconds_between("encounter_date", "discharge_date")
    dim_patient = dims["dim_patient"].select("patient_id", "patient_key").where(F.col("patient_key") != UNKNOWN_KEY)
    dim_provider = dims["dim_provider"].select(
        F.col("provider_id").alias("_prov_id"), "provider_key",
        F.col("specialty_key").alias("_prov_spec_key"), F.col("specialty_id").alias("_prov_spec_id")
    ).where(F.col("provider_key") != UNKNOWN_KEY)
    dim_department = F.broadcast(dims["dim_department"].select(
        F.col("department_id").alias("_dept_id"), "department_key").where(F.col("department_key") != UNKNOWN_KEY))
    dim_type = F.broadcast(dims["dim_encounter_type"].select(
        F.col("encounter_type").alias("_type"), "encounter_type_key"))
    dim_dx = F.broadcast(dims["dim_diagnosis"].select(
        F.col("diagnosis_id").alias("_dx_id"), F.col("diagnosis_key").alias("_dx_key")).where(F.col("_dx_key") != UNKNOWN_KEY))

    members = enc.select("encounter_id", "patient_id", "provider_id").join(dim_patient, "patient_id", "left")
    members = join_spread(members, dim_provider, "provider_id", "_prov_id", "encounter_id").select(
        "encounter_id", "patient_key", "provider_key", "_prov_spec_key", "_prov_spec_id")
    f = (enc.join(dx, "encounter_id", "left").join(px_counts, "encounter_id", "left").join(bill, "encounter_id", "left")
         .join(timeline, "encounter_id", "left").join(members, "encounter_id", "left"))
    f = (f.join(dim_department, F.col("department_id") == F.col("_dept_id"), "left")
         .join(dim_type, F.col("encounter_type") == F.col("_type"), "left")
         .join(dim_dx, F.col("_primary_raw") == F.col("_dx_id"), "left"))
    unk = F.lit(UNKNOWN_KEY)
    bool0 = lambda c: F.coalesce(F.col(c), F.lit(False))
    primary_key = F.when(F.col("_primary_raw").isNull(), F.lit(None).cast("int")).otherwise(F.coalesce("_dx_key", unk))
    return f.select(
        F.col("encounter_id").alias("encounter_key"), "encounter_id",
        date_key("encounter_date").alias("date_key"), date_key("discharge_date").alias("discharge_date_key"),
        F.when(F.col("patient_key").isNull(), unk).otherwise(F.col("patient_id")).alias("patient_id"),
        F.when(F.col("provider_key").isNull(), unk).otherwise(F.col("provider_id")).alias("provider_id"),
        F.coalesce("_prov_spec_id", unk).cast("int").alias("specialty_id"),
        F.when(F.col("department_key").isNull(), unk).otherwise(F.col("department_id")).cast("int").alias("department_id"),
        "encounter_type", "encounter_date", "discharge_date",
        F.coalesce("diagnosis_count", F.lit(0)).alias("diagnosis_count"),
        F.coalesce("procedure_count", F.lit(0)).alias("procedure_count"),
        F.when(F.col("_primary_raw").isNull(), F.lit(None).cast("int"))
         .when(F.col("_dx_key").isNull(), unk).otherwise(F.col("_primary_raw")).alias("primary_diagnosis_id"),
        *[F.coalesce(F.col(a), F.lit(0).cast(MONEY)).cast(MONEY).alias(a) for a in AMOUNTS],
        "claim_status", "claim_date", "payment_date",
        F.floor(s / 3600).cast("int").alias("length_of_stay_hours"),
        F.round(s.cast(T.DecimalType(20, 0)) / F.lit(86400), 2).cast(T.DecimalType(10, 2)).alias("length_of_stay_days"),
        "wait_time_minutes",
        *[bool0(c).alias(c) for c in ("is_readmission_7day", "is_readmission_30day", "is_readmission_90day")],
        "days_since_last_encounter", "previous_encounter_key", "encounter_sequence_number",
        bool0("is_first_visit").alias("is_first_visit"),
        bool0("is_planned_readmission").alias("is_planned_readmission"),
        bool0("had_complication").alias("had_complication"),
        F.coalesce("source_system", F.lit("OLTP")).alias("source_system"),
        F.coalesce("patient_key", unk).alias("patient_key"),
        F.coalesce("provider_key", unk).alias("provider_key"),
        F.coalesce("_prov_spec_key", unk).alias("specialty_key"),
        F.coalesce("department_key", unk).alias("department_key"),
        F.coalesce("encounter_type_key", unk).alias("encounter_type_key"),
        primary_key.alias("primary_diagnosis_key"),
        month_key("encounter_date").alias("month_key"),
    )
