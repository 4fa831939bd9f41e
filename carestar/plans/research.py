"""Outcomes by provider, and encounters that may leave the house: no patient can be told from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carestar.functions.expressions import UNKNOWN_KEY
from carestar.operators.keys import join_spread
from carestar.operators.timeline import INPATIENT, readmission_pairs


def _with_category(fact: DataFrame, dim_diagnosis: DataFrame) -> DataFrame:
    """``fact`` with the category of each primary diagnosis; NULL without one."""
    categories = F.broadcast(dim_diagnosis.select(F.col("diagnosis_key").alias("primary_diagnosis_key"), "diagnosis_category"))
    return fact.join(categories, "primary_diagnosis_key", "left")


def provider_outcomes(wh: dict[str, DataFrame], days: int = 30) -> DataFrame:
    """Stay days, complications and readmissions of each provider, beside what like patients have on average.

    Patients are alike if their primary diagnosis has the same category and they are of the same age
    group. Stays are summed up by provider and such stratum; means of the strata, as few as the
    two catalogs allow, are broadcast to them.
    """
    again = readmission_pairs(wh["staged_encounters"], days).select(F.col("index_encounter_id").alias("encounter_id"), F.lit(1).alias("again")).distinct()
    ages = wh["dim_patient"].select(F.col("patient_key").alias("member"), "age_group")
    stays = wh["fact_encounters"].where((F.col("encounter_type") == INPATIENT) & F.col("discharge_date").isNotNull())
    stays = join_spread(_with_category(stays, wh["dim_diagnosis"]).join(again, "encounter_id", "left"), ages, "patient_key", "member", "encounter_id")
    cells = stays.groupBy("provider_id", "diagnosis_category", "age_group").agg(
        F.count("*").alias("stays"), F.sum("length_of_stay_days").alias("days"), F.count_if("had_complication").alias("complications"),
        F.count("again").alias("readmissions"))
    measures = {"days": "stay_index", "complications": "complication_index", "readmissions": "readmission_index"}
    strata = F.broadcast(cells.groupBy(F.col("diagnosis_category").alias("category"), F.col("age_group").alias("ages")).agg(
        *[(F.sum(m).cast("double") / F.sum("stays")).alias(f"mean_{m}") for m in measures]))
    alike = F.col("diagnosis_category").eqNullSafe(F.col("category")) & F.col("age_group").eqNullSafe(F.col("ages"))
    totals = cells.join(strata, alike).groupBy("provider_id").agg(F.sum("stays").alias("stays"), *[c for m in measures for c in (
        F.sum(m).alias(f"observed_{m}"), F.sum(F.col("stays") * F.col(f"mean_{m}")).alias(f"expected_{m}"))])
    return totals.withColumn("observed_days", F.col("observed_days").cast(T.DecimalType(22, 2))).select("provider_id", "stays", *[c for m, index in measures.items() for c in (
        F.col(f"observed_{m}"), F.col(f"expected_{m}"), F.try_divide(F.col(f"observed_{m}").cast("double"), F.col(f"expected_{m}")).alias(index))])


def research_extract(wh: dict[str, DataFrame], secret: str, k: int = 11) -> DataFrame:
    """One row for each encounter of a real patient, without names, record numbers, source ids or dates.

    Patients get an id made from ``secret``, which must stay in the house: whoever knows it can
    work out whose rows are whose. Rows whose year, age group and gender fewer than ``k`` patients share are left out.
    """
    fact = wh["fact_encounters"].where(F.col("patient_key") != UNKNOWN_KEY)
    first = fact.groupBy(F.col("patient_key").alias("member")).agg(F.to_date(F.min("encounter_date")).alias("first_day"))
    people = wh["dim_patient"].where(~F.col("is_test_patient")).select(F.col("patient_key").alias("member"), "age_group", "gender").join(first, "member")
    rows = join_spread(fact, people, "patient_key", "member", "encounter_id", "inner").withColumn("admission_year", F.year("encounter_date"))
    group = ["admission_year", "age_group", "gender"]
    # One row for each year, age group and gender.
    shared = F.broadcast(rows.groupBy(*group).agg(F.count_distinct("patient_key").alias("patients")).where(F.col("patients") >= k))
    return _with_category(rows, wh["dim_diagnosis"]).join(shared, group, "left_semi").select(
        F.sha2(F.concat(F.lit(f"{secret}:"), F.col("patient_id").cast("string")), 256).alias("research_id"),
        F.col("encounter_sequence_number").alias("visit_number"), F.datediff(F.to_date("encounter_date"), "first_day").alias("days_since_first"),
        *group, "encounter_type", "length_of_stay_days", "is_readmission_30day", "diagnosis_category")
