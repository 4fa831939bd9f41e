"""Integrity checks over the warehouse and the raw extracts.

Write-time constraints of a database become set-based checks that return
violation counts: global counts, anti joins on non-NULL keys and grouped
duplicate counts. Each check is one lazy DataFrame; the per-table pieces are
unioned so a single job computes them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.functions.expressions import CLAIM_STATUSES, ENCOUNTER_TYPES, GENDER_CODES, POA_CODES, UNKNOWN_KEY

WAREHOUSE_TABLES = [
    "dim_date", "dim_patient", "dim_specialty", "dim_department", "dim_provider", "dim_encounter_type",
    "dim_diagnosis", "dim_procedure", "fact_encounters", "bridge_encounter_diagnoses",
    "bridge_encounter_procedures", "fact_encounters_monthly_summary",
]
DIMENSION_KEYS = {
    "dim_date": ("date_key", "calendar_date"), "dim_patient": ("patient_key", "patient_id"),
    "dim_specialty": ("specialty_key", "specialty_id"), "dim_department": ("department_key", "department_id"),
    "dim_provider": ("provider_key", "provider_id"), "dim_encounter_type": ("encounter_type_key", "encounter_type"),
    "dim_diagnosis": ("diagnosis_key", "diagnosis_id"), "dim_procedure": ("procedure_key", "procedure_id"),
}


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def table_stats(wh: dict[str, DataFrame]) -> DataFrame:
    """``table_name, row_count`` of the twelve warehouse tables, sorted by name."""
    parts = [wh[t].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
             for t in WAREHOUSE_TABLES]
    return _union(parts).orderBy("table_name")


def check_unknown_members(wh: dict[str, DataFrame]) -> DataFrame:
    """Rows with surrogate key -1 in each dimension; 1 on a correct warehouse."""
    parts = [wh[t].agg(F.count_if(F.col(key) == UNKNOWN_KEY).alias("unknown_count"))
             .select(F.lit(t).alias("table_name"), "unknown_count") for t, (key, _) in DIMENSION_KEYS.items()]
    return _union(parts).orderBy("table_name")


FOREIGN_KEYS = [
    ("fact_encounters", "date_key", "dim_date", "date_key"),
    ("fact_encounters", "discharge_date_key", "dim_date", "date_key"),
    ("fact_encounters", "patient_key", "dim_patient", "patient_key"),
    ("fact_encounters", "provider_key", "dim_provider", "provider_key"),
    ("fact_encounters", "specialty_key", "dim_specialty", "specialty_key"),
    ("fact_encounters", "department_key", "dim_department", "department_key"),
    ("fact_encounters", "encounter_type_key", "dim_encounter_type", "encounter_type_key"),
    ("fact_encounters", "primary_diagnosis_key", "dim_diagnosis", "diagnosis_key"),
    ("bridge_encounter_diagnoses", "encounter_key", "fact_encounters", "encounter_key"),
    ("bridge_encounter_diagnoses", "diagnosis_key", "dim_diagnosis", "diagnosis_key"),
    ("bridge_encounter_procedures", "encounter_key", "fact_encounters", "encounter_key"),
    ("bridge_encounter_procedures", "procedure_key", "dim_procedure", "procedure_key"),
    ("bridge_encounter_procedures", "performing_provider_key", "dim_provider", "provider_key"),
    ("dim_provider", "specialty_key", "dim_specialty", "specialty_key"),
    ("dim_provider", "department_key", "dim_department", "department_key"),
    ("fact_encounters_monthly_summary", "date_key", "dim_date", "date_key"),
    ("fact_encounters_monthly_summary", "specialty_key", "dim_specialty", "specialty_key"),
    ("fact_encounters_monthly_summary", "department_key", "dim_department", "department_key"),
    ("fact_encounters_monthly_summary", "encounter_type_key", "dim_encounter_type", "encounter_type_key"),
]


def check_foreign_keys(wh: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-NULL key is missing from the parent, per relationship."""
    parts = []
    for child, col, parent, pcol in FOREIGN_KEYS:
        keys = wh[parent].select(F.col(pcol).alias("_k")).distinct()
        orphans = (wh[child].select(F.col(col).alias("_k")).where(F.col("_k").isNotNull())
                   .join(keys, "_k", "left_anti"))
        parts.append(orphans.agg(F.count(F.lit(1)).alias("orphan_count"))
                     .select(F.lit(f"{child}.{col}->{parent}").alias("relationship"), "orphan_count"))
    return _union(parts)


UNIQUE_KEYS = [(t, [k]) for t, (k, _) in DIMENSION_KEYS.items()] + [
    (t, [n]) for t, (_, n) in DIMENSION_KEYS.items()] + [
    ("dim_patient", ["mrn"]),
    ("fact_encounters", ["encounter_key"]), ("fact_encounters", ["encounter_id"]),
    ("bridge_encounter_diagnoses", ["encounter_key", "diagnosis_key", "diagnosis_sequence"]),
    ("bridge_encounter_procedures", ["encounter_key", "procedure_key", "procedure_sequence"]),
    ("fact_encounters_monthly_summary", ["date_key", "specialty_key", "department_key", "encounter_type_key"]),
]


def check_unique_keys(wh: dict[str, DataFrame]) -> DataFrame:
    """Key values held by more than one row, per declared key."""
    parts = []
    for table, cols in UNIQUE_KEYS:
        dup = wh[table].groupBy(*cols).count().where(F.col("count") > 1)
        parts.append(dup.agg(F.count(F.lit(1)).alias("duplicate_keys"))
                     .select(F.lit(f"{table}({','.join(cols)})").alias("key_name"), "duplicate_keys"))
    return _union(parts)


def check_column_rules(src: dict[str, DataFrame]) -> DataFrame:
    """Raw values breaking documented not-null, length and value-list rules.

    Comparisons are exact: case and spaces matter, and every row counts,
    copies included.
    """
    def rule(name: str, df: DataFrame, broken) -> DataFrame:
        return df.agg(F.count_if(F.coalesce(broken, F.lit(False))).alias("violations")).select(
            F.lit(name).alias("rule"), "violations")

    not_in = lambda c, values: F.col(c).isNull() | ~F.col(c).isin(*values)
    spec_ids = F.broadcast(src["specialties"].select(F.col("specialty_id").alias("_sid")).distinct())
    providers = src["providers"].join(spec_ids, F.col("specialty_id") == F.col("_sid"), "left")
    parts = [
        rule("patients.gender", src["patients"], not_in("gender", GENDER_CODES + ("U",))),
        rule("patients.last_name", src["patients"], F.col("last_name").isNull()),
        rule("billing.claim_status", src["billing"], not_in("claim_status", CLAIM_STATUSES)),
        rule("encounter_diagnoses.present_on_admission", src["encounter_diagnoses"],
             F.col("present_on_admission").isNotNull() & ~F.col("present_on_admission").isin(*POA_CODES)),
        rule("encounters.encounter_type", src["encounters"], not_in("encounter_type", ENCOUNTER_TYPES)),
        rule("encounters.discharge_date", src["encounters"], F.col("discharge_date") < F.col("encounter_date")),
        rule("diagnosis_codes.icd10_description", src["diagnosis_codes"], F.char_length("icd10_description") > 200),
        rule("providers.specialty_id", providers, F.col("specialty_id").isNull() | F.col("_sid").isNull()),
    ]
    return _union(parts)


