"""Business reports, on the normalized sources (``oltp_*``) and on the star.

Star reports read the stored fact with month-partition filters, so a report
for one year reads only that year's partitions, and join the fixed-size
dimensions (date, specialty, encounter type, diagnosis, procedure) by
broadcast. The sources reports join the staged tables the way the
operational system would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carestar.functions.expressions import UNKNOWN_KEY, decimal_mean, percent, trimmed
from carestar.operators.keys import join_spread
from carestar.operators.timeline import INPATIENT, readmission_pairs

DEFAULT_STATUSES = ("Paid", "Processing")


def _year_bounds(year: int):
    return F.lit(f"{year}-01-01").cast(T.TimestampNTZType()), F.lit(f"{year + 1}-01-01").cast(T.TimestampNTZType())


def _with_specialty(staged_encounters: DataFrame, staged_providers: DataFrame, specialties: DataFrame) -> DataFrame:
    """Encounters whose provider's current specialty is in the catalog, with its trimmed name."""
    prov = staged_providers.select(F.col("provider_id").alias("_prov_id"), F.col("specialty_id").alias("_sid"))
    spec = F.broadcast(specialties.select(F.col("specialty_id").alias("_sid"),
                                          trimmed("specialty_name").alias("specialty_name")))
    found = join_spread(staged_encounters, prov, "provider_id", "_prov_id", "encounter_id", "inner")
    return found.drop("_prov_id").join(spec, "_sid")


def oltp_monthly_encounters(staged_encounters, staged_providers, specialties, year: int = 2020) -> DataFrame:
    lo, hi = _year_bounds(year)
    e = staged_encounters.where((F.col("encounter_date") >= lo) & (F.col("encounter_date") < hi))
    e = _with_specialty(e, staged_providers, specialties)
    return (e.groupBy("specialty_name", F.date_format("encounter_date", "yyyy-MM").alias("month"), "encounter_type")
            .agg(F.count(F.lit(1)).alias("total_encounters"), F.count_distinct("patient_id").alias("unique_patients"))
            .orderBy(F.col("month").desc(), "specialty_name", "encounter_type"))


def _top_pairs(dx: DataFrame, px: DataFrame, key: str, k: int) -> DataFrame:
    """Top ``k`` (diagnosis, procedure) text groups by distinct encounters.

    Each side is reduced to distinct (encounter, code, description) first, so
    a procedure repeated within an encounter is counted once and the join
    carries no duplicates.
    """
    cols = ["icd10_code", "icd10_description", "cpt_code", "cpt_description"]
    pairs = dx.distinct().join(px.distinct(), key)
    return (pairs.groupBy(*cols).agg(F.count(F.lit(1)).alias("encounter_count"))
            .orderBy(F.col("encounter_count").desc(), *[F.col(c).asc_nulls_last() for c in cols])
            .limit(k))


def oltp_diagnosis_procedure_pairs(staged_dx, staged_px, diagnosis_codes, procedure_codes, k: int = 20) -> DataFrame:
    dx = staged_dx.where(F.col("diagnosis_sequence") == 1).join(
        F.broadcast(diagnosis_codes.select("diagnosis_id", "icd10_code", "icd10_description")), "diagnosis_id"
    ).select("encounter_id", "icd10_code", "icd10_description")
    px = staged_px.join(
        F.broadcast(procedure_codes.select("procedure_id", "cpt_code", "cpt_description")), "procedure_id"
    ).select("encounter_id", "cpt_code", "cpt_description")
    return _top_pairs(dx, px, "encounter_id", k)


def oltp_readmission_rate(staged_encounters, staged_providers, specialties, days: int = 30) -> DataFrame:
    """Share of discharged inpatient stays followed by an inpatient admission within ``days``."""
    index = staged_encounters.where((F.col("encounter_type") == INPATIENT) & F.col("discharge_date").isNotNull())
    index = _with_specialty(index, staged_providers, specialties)
    readmitted = (readmission_pairs(staged_encounters, days).select(F.col("index_encounter_id").alias("encounter_id"))
                  .distinct().withColumn("_readmitted", F.lit(True)))
    g = (index.join(readmitted, "encounter_id", "left").groupBy("specialty_name")
         .agg(F.count(F.lit(1)).alias("total_discharges"), F.count("_readmitted").alias("readmissions")))
    return (g.select("*", percent("readmissions", "total_discharges", 2, 5).alias("readmission_rate_pct"))
            .orderBy(F.col("readmission_rate_pct").desc(), "specialty_name"))


def oltp_revenue(staged_encounters, staged_providers, specialties, staged_claims, year: int = 2020,
                 statuses=DEFAULT_STATUSES) -> DataFrame:
    lo, hi = _year_bounds(year)
    e = staged_encounters.where((F.col("encounter_date") >= lo) & (F.col("encounter_date") < hi))
    e = _with_specialty(e, staged_providers, specialties)
    c = staged_claims.where(F.col("claim_status").isin(*statuses)).select("encounter_id", "claim_amount", "allowed_amount")
    g = (e.join(c, "encounter_id")
         .groupBy("specialty_name", F.date_format("encounter_date", "yyyy-MM").alias("month"))
         .agg(F.count(F.lit(1)).alias("encounter_count"),
              F.sum("claim_amount").cast(T.DecimalType(22, 2)).alias("total_claimed"),
              F.sum("allowed_amount").cast(T.DecimalType(22, 2)).alias("total_allowed"),
              F.count("allowed_amount").alias("_allowed_n")))
    return (g.select("specialty_name", "month", "encounter_count", "total_claimed", "total_allowed",
                     decimal_mean("total_allowed", "_allowed_n", 2, 12).alias("avg_allowed_per_encounter"),
                     percent("total_allowed", "total_claimed", 2, 10).alias("allowed_rate_pct"))
            .orderBy(F.col("month").desc(), F.col("total_allowed").desc(), "specialty_name"))


def fact_for_year(fact: DataFrame, year: int) -> DataFrame:
    """Facts admitted in ``year``; the month-key filter prunes partitions at the scan."""
    return fact.where(F.col("month_key").between(year * 100 + 1, year * 100 + 12)
                      & F.col("date_key").between(year * 10000 + 101, year * 10000 + 1231))


def _dates(wh) -> DataFrame:
    return F.broadcast(wh["dim_date"].select("date_key", "year", "quarter", "month", "month_name"))


def _specialties(wh) -> DataFrame:
    return F.broadcast(wh["dim_specialty"].select("specialty_key", "specialty_name"))


def _types(wh) -> DataFrame:
    return F.broadcast(wh["dim_encounter_type"].select("encounter_type_key", F.col("encounter_type").alias("type_name")))


def star_monthly_encounters(wh, year: int = 2020) -> DataFrame:
    f = fact_for_year(wh["fact_encounters"], year).select("date_key", "specialty_key", "encounter_type_key", "patient_key")
    g = (f.join(_dates(wh), "date_key").join(_specialties(wh), "specialty_key").join(_types(wh), "encounter_type_key")
         .groupBy("specialty_name", "year", "month", "month_name", F.col("type_name").alias("encounter_type"))
         .agg(F.count(F.lit(1)).alias("total_encounters"), F.count_distinct("patient_key").alias("unique_patients")))
    return g.orderBy("month", "specialty_name", "encounter_type")


def star_diagnosis_procedure_pairs(wh, k: int = 20) -> DataFrame:
    dx = wh["bridge_encounter_diagnoses"].where(F.col("diagnosis_sequence") == 1).join(
        F.broadcast(wh["dim_diagnosis"].select("diagnosis_key", "icd10_code", "icd10_description")), "diagnosis_key"
    ).select("encounter_key", "icd10_code", "icd10_description")
    px = wh["bridge_encounter_procedures"].join(
        F.broadcast(wh["dim_procedure"].select("procedure_key", "cpt_code", "cpt_description")), "procedure_key"
    ).select("encounter_key", "cpt_code", "cpt_description")
    return _top_pairs(dx, px, "encounter_key", k)


def star_readmission_rate(wh) -> DataFrame:
    f = wh["fact_encounters"].where(F.col("discharge_date").isNotNull()).select(
        "encounter_type_key", "specialty_key", "is_readmission_30day")
    g = (f.join(_types(wh).where(F.col("type_name") == INPATIENT), "encounter_type_key")
         .join(_specialties(wh), "specialty_key").groupBy("specialty_name")
         .agg(F.count(F.lit(1)).alias("total_inpatient_discharges"),
              F.count_if(F.col("is_readmission_30day")).alias("readmissions_30day")))
    return (g.select("*", percent("readmissions_30day", "total_inpatient_discharges", 2, 5).alias("readmission_rate_pct"))
            .orderBy(F.col("readmission_rate_pct").desc(), "specialty_name"))


def star_revenue(wh, year: int = 2020, statuses=DEFAULT_STATUSES) -> DataFrame:
    f = fact_for_year(wh["fact_encounters"], year).where(F.col("claim_status").isin(*statuses)).select(
        "date_key", "specialty_key", "claim_amount", "allowed_amount")
    g = (f.join(_dates(wh), "date_key").join(_specialties(wh), "specialty_key")
         .groupBy("specialty_name", "year", "month", "month_name")
         .agg(F.count(F.lit(1)).alias("encounter_count"),
              F.sum("claim_amount").cast(T.DecimalType(22, 2)).alias("total_claimed"),
              F.sum("allowed_amount").cast(T.DecimalType(22, 2)).alias("total_allowed")))
    return (g.select("*", decimal_mean("total_allowed", "encounter_count", 2, 12).alias("avg_allowed_per_encounter"),
                     percent("total_allowed", "total_claimed", 2, 10).alias("allowed_rate_pct"))
            .orderBy("month", F.col("total_allowed").desc(), "specialty_name"))


def monthly_avg_diagnoses(wh) -> DataFrame:
    """Encounters and mean diagnoses per encounter by specialty and month, from the fact alone."""
    f = wh["fact_encounters"].select("date_key", "specialty_key", "diagnosis_count")
    g = (f.join(_dates(wh), "date_key").join(_specialties(wh), "specialty_key")
         .groupBy("specialty_name", "year", "month")
         .agg(F.count(F.lit(1)).alias("encounter_count"), F.sum("diagnosis_count").alias("_dx")))
    return g.select("specialty_name", "year", "month", "encounter_count",
                    decimal_mean("_dx", "encounter_count", 2, 6).alias("avg_diagnoses"))


def approx_monthly_unique_patients(wh, relative_sd: float = 0.01) -> DataFrame:
    """Distinct patients per month and specialty by HyperLogLog++ sketches.

    Sketches merge on the map side, so the shuffle carries one fixed-size
    sketch per group and task instead of one row per (group, patient).
    """
    f = wh["fact_encounters"].select("date_key", "specialty_key", "patient_key")
    return (f.join(_dates(wh), "date_key").join(_specialties(wh), "specialty_key")
            .groupBy("year", "month", "specialty_name")
            .agg(F.approx_count_distinct("patient_key", relative_sd).alias("approx_unique_patients")))


def normalize_codes(codes) -> list[str]:
    return sorted({str(c).strip().upper() for c in codes})


def diagnosis_cohort(wh, codes) -> DataFrame:
    """Encounters carrying every one of ``codes`` (any sequence).

    The bridge is filtered to the wanted diagnoses (a broadcast of the
    matching catalog rows), reduced to distinct (encounter, code) and counted
    per encounter; encounters reaching the number of codes are kept.
    """
    wanted = normalize_codes(codes)
    if not wanted:
        raise ValueError("codes must not be empty")
    dims = F.broadcast(wh["dim_diagnosis"].select("diagnosis_key", F.upper(trimmed("icd10_code")).alias("_code"))
                       .where(F.col("_code").isin(*wanted)))
    hits = (wh["bridge_encounter_diagnoses"].select("encounter_key", "diagnosis_key").join(dims, "diagnosis_key")
            .select("encounter_key", "_code").distinct().groupBy("encounter_key").count()
            .where(F.col("count") == len(wanted)).select("encounter_key"))
    return (wh["fact_encounters"].join(hits, "encounter_key", "left_semi")
            .select("encounter_id", "patient_id", "date_key"))


def diagnosis_cohort_any(wh, codes) -> DataFrame:
    """Encounters by admission month that carry at least one of ``codes`` (any sequence), each counted once."""
    wanted = normalize_codes(codes)
    if not wanted:
        raise ValueError("codes must not be empty")
    dims = F.broadcast(wh["dim_diagnosis"].where(F.upper(trimmed("icd10_code")).isin(*wanted)).select("diagnosis_key"))
    hits = wh["bridge_encounter_diagnoses"].join(dims, "diagnosis_key", "left_semi")
    return (wh["fact_encounters"].join(hits, "encounter_key", "left_semi")
            .groupBy((F.col("month_key") * 100 + 1).alias("date_key")).agg(F.count("*").alias("encounter_count")))


def weighted_allocation(wh) -> DataFrame:
    """Allowed amount spread evenly over each encounter's diagnosis bridge rows."""
    bridge = wh["bridge_encounter_diagnoses"].select("encounter_key", "diagnosis_id", "diagnosis_sequence",
                                                      "diagnosis_group_key")
    sizes = bridge.groupBy("diagnosis_group_key").agg(F.count(F.lit(1)).alias("_rows"))
    amounts = wh["fact_encounters"].select("encounter_key", "allowed_amount")
    weight = F.lit(1.0) / F.col("_rows")
    return (bridge.join(sizes, "diagnosis_group_key").join(amounts, "encounter_key")
            .select(F.col("encounter_key").alias("encounter_id"), "diagnosis_id", "diagnosis_sequence",
                    weight.alias("weight"),
                    (F.col("allowed_amount").cast("double") * weight).alias("allocated_allowed")))


def most_linked_diagnosis_codes(wh, n: int = 2) -> list[str]:
    """Codes of the ``n`` diagnoses with the most bridge rows (ties to the smaller id)."""
    top = (wh["bridge_encounter_diagnoses"].where(F.col("diagnosis_key") != UNKNOWN_KEY)
           .groupBy("diagnosis_key", "diagnosis_id").count()
           .orderBy(F.col("count").desc(), "diagnosis_id").limit(n)
           .join(F.broadcast(wh["dim_diagnosis"].select("diagnosis_key", "icd10_code")), "diagnosis_key"))
    return [r["icd10_code"] for r in top.collect()]


def provider_monthly_productivity(wh) -> DataFrame:
    """Encounters, distinct patients, stay days and allowed amount per provider and admission month.

    Grouped on the fact's own provider id (no provider dimension join), with
    map-side partial aggregation; the unknown provider (-1) is its own group.
    """
    f = wh["fact_encounters"].select("provider_id", "date_key", "patient_key", "length_of_stay_days", "allowed_amount")
    g = (f.join(_dates(wh), "date_key").groupBy("provider_id", "year", "month")
         .agg(F.count(F.lit(1)).alias("encounter_count"), F.count_distinct("patient_key").alias("unique_patients"),
              F.sum(F.coalesce("length_of_stay_days", F.lit(0))).cast(T.DecimalType(18, 2)).alias("total_stay_days"),
              F.sum("allowed_amount").cast(T.DecimalType(22, 2)).alias("total_allowed")))
    return g.select("provider_id", "year", "month", "encounter_count", "unique_patients", "total_stay_days",
                    "total_allowed", decimal_mean("total_allowed", "encounter_count", 2, 12).alias("allowed_per_encounter"))


def readmission_by_primary_diagnosis(wh, days: int = 30) -> DataFrame:
    """Share of discharged inpatient stays that are readmissions, by primary diagnosis category.

    Stays whose primary diagnosis has no chapter form 'Uncategorized'; stays
    without a primary diagnosis form 'No primary diagnosis'.
    """
    flag = f"is_readmission_{days}day"
    f = wh["fact_encounters"].where(F.col("discharge_date").isNotNull()).select(
        "encounter_type_key", "primary_diagnosis_key", flag)
    dx = F.broadcast(wh["dim_diagnosis"].select(F.col("diagnosis_key").alias("primary_diagnosis_key"),
                                                "diagnosis_category"))
    category = (F.when(F.col("primary_diagnosis_key").isNull(), F.lit("No primary diagnosis"))
                .otherwise(F.coalesce("diagnosis_category", F.lit("Uncategorized"))))
    g = (f.join(_types(wh).where(F.col("type_name") == INPATIENT), "encounter_type_key")
         .join(dx, "primary_diagnosis_key", "left")
         .groupBy(category.alias("diagnosis_category"))
         .agg(F.count(F.lit(1)).alias("total_discharges"), F.count_if(F.col(flag)).alias("readmissions")))
    return (g.select("*", percent("readmissions", "total_discharges", 2, 5).alias("readmission_rate_pct"))
            .orderBy(F.col("readmission_rate_pct").desc(), "diagnosis_category"))


# Stay bands in days, lower bound inclusive: (label, lower, upper exclusive).
STAY_BANDS = [("0-1", 0, 2), ("2-3", 2, 4), ("4-7", 4, 8), ("8-14", 8, 15), ("15+", 15, None)]


def length_of_stay_bands(wh) -> DataFrame:
    """Discharged inpatient stays by specialty, admission month and length-of-stay band."""
    days = F.col("length_of_stay_days")
    band = None
    for label, lo, hi in STAY_BANDS:
        cond = days >= lo if hi is None else (days >= lo) & (days < hi)
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    f = wh["fact_encounters"].where(F.col("discharge_date").isNotNull()).select(
        "date_key", "specialty_key", "encounter_type_key", "length_of_stay_days")
    g = (f.join(_types(wh).where(F.col("type_name") == INPATIENT), "encounter_type_key")
         .join(_dates(wh), "date_key").join(_specialties(wh), "specialty_key")
         .groupBy("specialty_name", "year", "month", band.alias("stay_band"))
         .agg(F.count(F.lit(1)).alias("stays"), F.sum("length_of_stay_days").alias("_days")))
    return g.select("specialty_name", "year", "month", "stay_band", "stays",
                    decimal_mean("_days", "stays", 2, 10).alias("avg_stay_days"))
