"""Staging: conform raw extracts, keep current versions and normalize text.

Each extract arrives as repeated daily snapshots: a row is one version of an
entity, the greatest ``updated_at`` is current, and exact copies occur. The
current version is chosen with one aggregation per key (``max_by`` on the
version time), which Spark computes partially on the map side before the
shuffle, so copies and old versions never cross the network whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carestar.functions.expressions import (
    claim_status_text, credential_text, encounter_type_text, gender_code, poa_code, trimmed,
)

ENCOUNTER_COLUMNS = [
    "encounter_id", "patient_id", "provider_id", "department_id", "encounter_type",
    "encounter_date", "discharge_date", "discharge_invalid", "wait_time_minutes",
    "is_planned_readmission", "had_complication", "source_system", "batch_id",
    "updated_at", "version_count",
]


def latest_version(df: DataFrame, key: str | list[str], order: list[str],
                   count_versions: str | None = None) -> DataFrame:
    """One row per ``key``: the row that is greatest on ``order`` (then on all columns).

    ``count_versions`` names an output column counting distinct values of the
    first ``order`` column per key. Ties on ``order`` are broken by the rest of
    the row, so the choice is deterministic even among copies.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest]).alias("_row")
    aggs = [F.max(packed).alias("_row")]
    if count_versions:
        # A set of the few versions of a key is merged on the map side, like the greatest
        # row, so one shuffle does for both; a distinct count would send every row twice.
        aggs.append(F.size(F.collect_set(order[0])).alias(count_versions))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_row.{c}").alias(c) for c in df.columns if c not in keys]
    if count_versions:
        cols.append(F.col(count_versions))
    return out.select(*cols)


def normalize_encounters(rows: DataFrame) -> DataFrame:
    """Per-row encounter rules: canonical type text and a checked discharge.

    A discharge before admission is flagged and treated as missing. The rules
    look at one row only, so they can run before or after choosing versions.
    """
    invalid = F.coalesce(F.col("discharge_date") < F.col("encounter_date"), F.lit(False))
    extra = [c for c in rows.columns if c == "version_count"]
    return rows.select(
        "encounter_id", "patient_id", "provider_id", "department_id",
        encounter_type_text("encounter_type").alias("encounter_type"),
        "encounter_date",
        F.when(invalid, F.lit(None).cast(T.TimestampNTZType())).otherwise(F.col("discharge_date")).alias("discharge_date"),
        invalid.alias("discharge_invalid"),
        "wait_time_minutes", "is_planned_readmission", "had_complication", "source_system",
        "batch_id", "updated_at", *extra,
    )


def stage_encounters(encounters: DataFrame) -> DataFrame:
    """Current version of every encounter with normalized type and checked discharge."""
    return normalize_encounters(
        latest_version(encounters, "encounter_id", ["updated_at"], count_versions="version_count"))


def stage_patients(patients: DataFrame) -> DataFrame:
    """Current version of every patient with trimmed names and normalized gender."""
    cur = latest_version(patients, "patient_id", ["updated_at"])
    return cur.select(
        "patient_id",
        trimmed("mrn").alias("mrn"),
        trimmed("first_name").alias("first_name"),
        trimmed("last_name").alias("last_name"),
        "date_of_birth",
        gender_code("gender").alias("gender"),
        F.coalesce(F.col("is_test_patient"), F.lit(False)).alias("is_test_patient"),
        "updated_at",
    )


def normalize_provider(providers: DataFrame) -> DataFrame:
    """Provider rows with trimmed names and normalized credentials, versions kept."""
    return providers.select(
        "provider_id", "npi",
        trimmed("first_name").alias("first_name"),
        trimmed("last_name").alias("last_name"),
        credential_text("credential").alias("credential"),
        "specialty_id", "department_id", "provider_type", "is_active", "hire_date",
        "email", "phone", "updated_at",
    )


def stage_providers(providers: DataFrame) -> DataFrame:
    """Current version of every provider with trimmed names and normalized credentials."""
    return normalize_provider(latest_version(providers, "provider_id", ["updated_at"]))


def split_billing(billing: DataFrame, encounters: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(staged claims, orphan claims).

    Orphans are claims whose encounter appears in no encounter row. Of the
    rest, the claim submitted last (then the greater claim id) represents the
    encounter, and ``claim_count`` records how many claims it had.
    """
    known = encounters.select("encounter_id").distinct()
    matched = billing.join(known, "encounter_id", "left_semi")
    orphans = billing.join(known, "encounter_id", "left_anti")
    packed = F.struct("submitted_at", "claim_id", "claim_amount", "allowed_amount",
                      "patient_responsibility", "insurance_payment", "claim_status",
                      "claim_date", "payment_date")
    staged = (matched.groupBy("encounter_id")
              .agg(F.max(packed).alias("c"), F.count(F.lit(1)).cast("int").alias("claim_count"))
              .select("encounter_id", "c.claim_id", "c.claim_amount", "c.allowed_amount",
                      "c.patient_responsibility", "c.insurance_payment",
                      claim_status_text("c.claim_status").alias("claim_status"),
                      "c.claim_date", "c.payment_date", "c.submitted_at", "claim_count"))
    return staged, orphans


def stage_billing(billing: DataFrame, encounters: DataFrame) -> DataFrame:
    return split_billing(billing, encounters)[0]


def _fill_sequence(df: DataFrame, seq: str, order: list[Column]) -> DataFrame:
    """Number rows with NULL ``seq`` after the encounter's largest given sequence.

    One window per encounter, ordered with given sequences first, yields the
    largest given sequence, the count of given ones and each row's position.
    """
    w = Window.partitionBy("encounter_id").orderBy(F.col(seq).isNull(), *order)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filled = F.coalesce(
        F.col(seq),
        (F.coalesce(F.max(seq).over(whole), F.lit(0))
         + F.row_number().over(w) - F.count(seq).over(whole)).cast("int"))
    return df.withColumn(seq, filled)


def stage_encounter_diagnoses(links: DataFrame, encounters: DataFrame) -> DataFrame:
    """Deduplicated diagnosis links of known encounters, every link with a sequence."""
    known = encounters.select("encounter_id").distinct()
    rows = links.join(known, "encounter_id", "left_semi").dropDuplicates()
    rows = _fill_sequence(rows, "diagnosis_sequence", [
        F.col("diagnosis_id"), F.col("recorded_at"), F.col("present_on_admission").asc_nulls_first()])
    rows = rows.withColumn("present_on_admission", poa_code("present_on_admission"))
    return (rows.groupBy("encounter_id", "diagnosis_id", "diagnosis_sequence")
            .agg(F.max(F.struct("recorded_at", "present_on_admission")).alias("r"))
            .select("encounter_id", "diagnosis_id", "diagnosis_sequence",
                    "r.present_on_admission", "r.recorded_at"))


def stage_encounter_procedures(lines: DataFrame, staged_encounters: DataFrame) -> DataFrame:
    """Deduplicated procedure lines of staged encounters with documented defaults."""
    enc = staged_encounters.select("encounter_id", F.to_date("encounter_date").alias("_admit_day"))
    # Joined first, copies of a line already lie together and need no shuffle of their own.
    rows = lines.join(enc, "encounter_id", "inner").dropDuplicates()
    rows = _fill_sequence(rows, "procedure_sequence", [
        F.col("procedure_id"), F.col("procedure_charge").asc_nulls_first(),
        F.col("performing_provider_id").asc_nulls_first(),
        # Further columns only break ties among otherwise equal lines, so numbering is repeatable.
        *[F.col(c).asc_nulls_first() for c in ("procedure_date", "procedure_quantity", "procedure_modifier",
                                               "procedure_payment")]])
    packed = F.struct("procedure_charge", "procedure_date", "procedure_quantity", "procedure_modifier",
                      "procedure_payment", "performing_provider_id", "_admit_day")
    return (rows.groupBy("encounter_id", "procedure_id", "procedure_sequence")
            .agg(F.max(packed).alias("r"))
            .select("encounter_id", "procedure_id", "procedure_sequence",
                    F.coalesce("r.procedure_date", "r._admit_day").alias("procedure_date"),
                    F.coalesce("r.procedure_quantity", F.lit(1)).alias("procedure_quantity"),
                    F.upper(trimmed("r.procedure_modifier")).alias("procedure_modifier"),
                    "r.procedure_charge", "r.procedure_payment", "r.performing_provider_id"))
