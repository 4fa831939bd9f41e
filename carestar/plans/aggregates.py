"""Aggregate tables: the monthly summary, its roll-up, pair and trend tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carestar.functions.expressions import UNKNOWN_KEY, decimal_mean, percent

SUMMARY_COLUMNS = [
    "date_key", "specialty_id", "department_id", "encounter_type", "encounter_count", "unique_patients",
    "unique_providers", "total_claim_amount", "total_allowed_amount", "avg_claim_amount",
    "avg_allowed_amount", "total_diagnoses", "total_procedures", "avg_diagnoses_per_encounter",
    "avg_procedures_per_encounter", "readmission_count", "readmission_rate", "avg_length_of_stay_days",
    "total_patient_days",
]
SUMMARY_KEY_COLUMNS = ["specialty_key", "department_key", "encounter_type_key"]


def monthly_summary(fact: DataFrame) -> DataFrame:
    """Pre-aggregate the fact by admission month, specialty, department and type.

    Measures are summed on the map side, and only narrow rows of distinct
    patients and providers are shuffled. Means are decimal sums divided
    by the encounter count, rounded half away from zero; the readmission rate
    divides by all encounters of the group.
    """
    month_first = (F.col("date_key") / 100).cast("int") * 100 + 1
    los = F.col("length_of_stay_days")
    keys = ["date_key", "specialty_id", "department_id", "encounter_type", *SUMMARY_KEY_COLUMNS]
    rows = fact.withColumn("date_key", month_first)

    def distinct(member: str, out: str) -> DataFrame:
        return rows.select(*keys, member).distinct().groupBy(*keys).agg(F.count(member).alias(out))

    sums = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("claim_amount").alias("_claim"), F.sum("allowed_amount").alias("_allowed"),
        F.sum("diagnosis_count").alias("_dx"), F.sum("procedure_count").alias("_px"),
        F.count_if(F.col("is_readmission_30day")).alias("_readm"),
        F.sum(los).alias("_los"), F.count(los).alias("_los_n"))
    parts = (sums.unionByName(distinct("patient_key", "_patients"), allowMissingColumns=True)
             .unionByName(distinct("provider_key", "_providers"), allowMissingColumns=True))
    # Each measure stands in one of the three parts.
    g = parts.groupBy(*keys).agg(*[F.max(c).alias(c) for c in parts.columns if c not in keys])
    return g.select(
        "date_key", "specialty_id", "department_id", "encounter_type",
        F.col("_n").cast("int").alias("encounter_count"),
        F.col("_patients").cast("int").alias("unique_patients"),
        F.col("_providers").cast("int").alias("unique_providers"),
        F.col("_claim").cast(T.DecimalType(18, 2)).alias("total_claim_amount"),
        F.col("_allowed").cast(T.DecimalType(18, 2)).alias("total_allowed_amount"),
        decimal_mean("_claim", "_n", 2, 12).alias("avg_claim_amount"),
        decimal_mean("_allowed", "_n", 2, 12).alias("avg_allowed_amount"),
        F.col("_dx").cast("int").alias("total_diagnoses"),
        F.col("_px").cast("int").alias("total_procedures"),
        decimal_mean("_dx", "_n", 2, 5).alias("avg_diagnoses_per_encounter"),
        decimal_mean("_px", "_n", 2, 5).alias("avg_procedures_per_encounter"),
        F.col("_readm").cast("int").alias("readmission_count"),
        percent("_readm", "_n", 2, 5).alias("readmission_rate"),
        decimal_mean("_los", "_los_n", 2, 6).alias("avg_length_of_stay_days"),
        F.round(F.coalesce(F.col("_los"), F.lit(0)), 0).cast("int").alias("total_patient_days"),
        *SUMMARY_KEY_COLUMNS)


def summary_rollup(summary: DataFrame) -> DataFrame:
    """Quarterly totals by specialty from the monthly summary.

    Only additive measures are summed; both rates are recomputed from the sums.
    Distinct patient and provider counts do not add up across months and are
    not offered.
    """
    year = (F.col("date_key") / 10000).cast("int")
    month = ((F.col("date_key") / 100).cast("int") % 100)
    quarter = ((month - 1) / 3).cast("int") + 1
    g = summary.groupBy(year.alias("year"), quarter.alias("quarter"), "specialty_id").agg(
        F.sum("encounter_count").cast("long").alias("encounter_count"),
        F.sum("total_claim_amount").cast(T.DecimalType(22, 2)).alias("total_claim_amount"),
        F.sum("total_allowed_amount").cast(T.DecimalType(22, 2)).alias("total_allowed_amount"),
        F.sum("total_diagnoses").cast("long").alias("total_diagnoses"),
        F.sum("total_procedures").cast("long").alias("total_procedures"),
        F.sum("readmission_count").cast("long").alias("readmission_count"),
        F.sum("total_patient_days").cast("long").alias("total_patient_days"))
    return g.select("*", percent("readmission_count", "encounter_count", 2, 5).alias("readmission_rate"),
                    percent("total_allowed_amount", "total_claim_amount", 2, 10).alias("allowed_rate_pct"))


def diagnosis_procedure_pairs(dx_bridge: DataFrame, px_bridge: DataFrame) -> DataFrame:
    """Every (diagnosis link, procedure line) combination within one encounter.

    Both bridges are partitioned by encounter, so the join is local to each
    encounter and yields exactly the stored pairs.
    """
    d = dx_bridge.select("encounter_key", "diagnosis_id", "diagnosis_sequence", "diagnosis_key")
    p = px_bridge.select("encounter_key", "procedure_id", "procedure_sequence", "procedure_key")
    return d.join(p, "encounter_key").select(
        "encounter_key", "diagnosis_id", "diagnosis_sequence", "procedure_id", "procedure_sequence",
        "diagnosis_key", "procedure_key")


def diagnosis_trend(fact: DataFrame, dx_bridge: DataFrame, grain: str = "month") -> DataFrame:
    """Encounters per diagnosis per day (``grain='day'``) or per month."""
    if grain not in ("day", "month"):
        raise ValueError("grain must be 'day' or 'month'")
    period = F.col("date_key") if grain == "day" else ((F.col("date_key") / 100).cast("int") * 100 + 1)
    links = dx_bridge.select("encounter_key", "diagnosis_id").distinct()
    f = fact.select("encounter_key", period.cast("int").alias("period_key"))
    return (links.join(f, "encounter_key").groupBy("period_key", "diagnosis_id")
            .agg(F.count(F.lit(1)).alias("encounter_count")))
