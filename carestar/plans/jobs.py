"""Runnable jobs: each takes a session and the folder of source extracts.

Every job reads the extracts with their declared schemas and returns a
DataFrame. Jobs that report on the star read the stored warehouse, whose tables
are built from the same folder on first use in the application
(:func:`carestar.plans.warehouse.stored_warehouse`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.functions.expressions import gender_code, trimmed
from carestar.operators import facts as fx
from carestar.operators import quality as q
from carestar.operators import staging as st
from carestar.operators import timeline as tl
from carestar.operators.bridges import DIAGNOSIS_BRIDGE_COLUMNS, PROCEDURE_BRIDGE_COLUMNS
from carestar.operators import reconciliation as rc
from carestar.operators.dimensions import DIM_PROVIDER_COLUMNS, ENCOUNTER_TYPE_ROWS
from carestar.plans import aggregates as agg
from carestar.plans import care, cube, erasure, incremental, money
from carestar.plans import reports as rp
from carestar.plans import research, restatement, risk
from carestar.plans import views as vw
from carestar.plans import warehouse as whs
from carestar.session import new_work_dir
from carestar.sources.tables import read_source, read_sources, write_table
from carestar.sources.versions import Version

REPORT_YEAR = 2020


def _wh(spark: SparkSession, root: str, *together: str) -> dict[str, DataFrame]:
    """The stored warehouse. Tables named are built at once, others when they are read."""
    wh = whs.stored_warehouse(spark, root)
    return wh.build(*together) if together else wh


def _staged(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    wh = _wh(spark, root, *[f"staged_{name}" for name in names])
    return {name: wh[f"staged_{name}"] for name in names}


def _write_back(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    path = f"{new_work_dir(spark, purpose)}/{purpose}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Staging ---------------------------------------------------------------

def stage_encounters(spark: SparkSession, root: str) -> DataFrame:
    """Current version of every encounter, written as the staged encounters table.

    Beside it a one-row load report records how many encounters had a
    discharge before admission (kept with the discharge treated as missing).
    """
    folder = new_work_dir(spark, "staged_encounters")
    st.stage_encounters(read_source(spark, root, "encounters")).write.mode("overwrite").parquet(f"{folder}/encounters")
    staged = spark.read.parquet(f"{folder}/encounters")
    (staged.agg(F.count(F.lit(1)).alias("encounters"), F.count_if("discharge_invalid").alias("invalid_discharges"))
     .write.mode("overwrite").parquet(f"{folder}/load_report"))
    return staged.select(*st.ENCOUNTER_COLUMNS)


def stage_patients(spark: SparkSession, root: str) -> DataFrame:
    return _write_back(spark, st.stage_patients(read_source(spark, root, "patients")), "staged_patients")


def stage_providers(spark: SparkSession, root: str) -> DataFrame:
    return _write_back(spark, st.stage_providers(read_source(spark, root, "providers")), "staged_providers")


def stage_billing(spark: SparkSession, root: str) -> DataFrame:
    """Staged claims; claims for unknown encounters go to a quarantine table."""
    src = read_sources(spark, root, ["billing", "encounters"])
    staged, orphans = st.split_billing(src["billing"], src["encounters"])
    folder = new_work_dir(spark, "billing")
    orphans.write.mode("overwrite").parquet(f"{folder}/quarantine_claims")
    staged.write.mode("overwrite").parquet(f"{folder}/staged_claims")
    return spark.read.parquet(f"{folder}/staged_claims")


def stage_encounter_diagnoses(spark: SparkSession, root: str) -> DataFrame:
    src = read_sources(spark, root, ["encounter_diagnoses", "encounters"])
    return _write_back(spark, st.stage_encounter_diagnoses(src["encounter_diagnoses"], src["encounters"]),
                       "staged_diagnoses")


def stage_encounter_procedures(spark: SparkSession, root: str) -> DataFrame:
    src = read_sources(spark, root, ["encounter_procedures", "encounters"])
    enc = st.stage_encounters(src["encounters"])
    return _write_back(spark, st.stage_encounter_procedures(src["encounter_procedures"], enc), "staged_procedures")


# Dimensions ------------------------------------------------------------

def dim_date(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root)["dim_date"]


def dim_date_flags(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root)["dim_date"].select("date_key", "calendar_date", "is_weekend", "is_weekday", "is_holiday")


def dim_patient(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root)["dim_patient"]


def dim_specialty(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root)["dim_specialty"]


def dim_department(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root)["dim_department"]


def dim_provider(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root)["dim_provider"].select(*DIM_PROVIDER_COLUMNS)


def dim_encounter_type(spark: SparkSession, root: str) -> DataFrame:
    """The five encounter types; every staged type maps onto one of them."""
    dim = _wh(spark, root)["dim_encounter_type"]
    seen = _staged(spark, root, "encounters")["encounters"].select("encounter_type").distinct()
    unmapped = seen.join(dim, "encounter_type", "left_anti").count()
    if unmapped:
        raise ValueError(f"{unmapped} staged encounter types are missing from dim_encounter_type")
    return dim.select("encounter_type_key", "encounter_type", "encounter_type_code", "encounter_type_category",
                      "is_admission", "is_same_day")


def dim_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root)["dim_diagnosis"]


def dim_procedure(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root)["dim_procedure"]


# Fact, its parts and the bridges ------------------------------------------

def fact_encounters(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root)["fact_encounters"].select(*fx.FACT_COLUMNS)


def fact_clinical_counts(spark: SparkSession, root: str) -> DataFrame:
    s = _staged(spark, root, "encounters", "diagnoses", "procedures")
    return fx.clinical_counts(s["encounters"], s["diagnoses"], s["procedures"])


def fact_primary_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    s = _staged(spark, root, "encounters", "diagnoses")
    return fx.primary_diagnosis(s["encounters"], s["diagnoses"], read_source(spark, root, "diagnosis_codes"))


def fact_secondary_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    s = _staged(spark, root, "encounters", "diagnoses")
    return fx.secondary_diagnosis(s["encounters"], s["diagnoses"], read_source(spark, root, "diagnosis_codes"))


def fact_billing(spark: SparkSession, root: str) -> DataFrame:
    s = _staged(spark, root, "encounters", "claims")
    return fx.billing_columns(s["encounters"], s["claims"])


def fact_length_of_stay(spark: SparkSession, root: str) -> DataFrame:
    return fx.length_of_stay(_staged(spark, root, "encounters")["encounters"])


def bridge_diagnoses(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root)["bridge_encounter_diagnoses"].select(*DIAGNOSIS_BRIDGE_COLUMNS)


def bridge_procedures(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root)["bridge_encounter_procedures"].select(*PROCEDURE_BRIDGE_COLUMNS)


# Timelines ----------------------------------------------------------------

def visit_sequence(spark: SparkSession, root: str) -> DataFrame:
    s = _staged(spark, root, "encounters", "patients")
    return tl.visit_sequence(s["encounters"], s["patients"])


def previous_encounter(spark: SparkSession, root: str) -> DataFrame:
    s = _staged(spark, root, "encounters", "patients")
    return tl.previous_encounter(s["encounters"], s["patients"])


def readmission_flags(spark: SparkSession, root: str) -> DataFrame:
    s = _staged(spark, root, "encounters", "patients")
    return tl.readmission_flags(s["encounters"], s["patients"])


def readmission_pairs(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    return tl.readmission_pairs(_staged(spark, root, "encounters")["encounters"], days)


# Reports on the sources -----------------------------------------------------

def oltp_monthly_encounters(spark: SparkSession, root: str, year: int = REPORT_YEAR) -> DataFrame:
    s = _staged(spark, root, "encounters", "providers")
    return rp.oltp_monthly_encounters(s["encounters"], s["providers"], read_source(spark, root, "specialties"), year)


def oltp_diagnosis_procedure_pairs(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    s = _staged(spark, root, "diagnoses", "procedures")
    return rp.oltp_diagnosis_procedure_pairs(s["diagnoses"], s["procedures"], read_source(spark, root, "diagnosis_codes"),
                                             read_source(spark, root, "procedure_codes"), k)


def oltp_readmission_rate(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    s = _staged(spark, root, "encounters", "providers")
    return rp.oltp_readmission_rate(s["encounters"], s["providers"], read_source(spark, root, "specialties"), days)


def oltp_revenue(spark: SparkSession, root: str, year: int = REPORT_YEAR) -> DataFrame:
    s = _staged(spark, root, "encounters", "providers", "claims")
    return rp.oltp_revenue(s["encounters"], s["providers"], read_source(spark, root, "specialties"), s["claims"], year)


# Reports on the star -------------------------------------------------------

def star_monthly_encounters(spark: SparkSession, root: str, year: int = REPORT_YEAR) -> DataFrame:
    return rp.star_monthly_encounters(_wh(spark, root), year)


def star_diagnosis_procedure_pairs(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return rp.star_diagnosis_procedure_pairs(_wh(spark, root), k)


def star_readmission_rate(spark: SparkSession, root: str) -> DataFrame:
    return rp.star_readmission_rate(_wh(spark, root))


def star_revenue(spark: SparkSession, root: str, year: int = REPORT_YEAR) -> DataFrame:
    return rp.star_revenue(_wh(spark, root), year)


def monthly_avg_diagnoses(spark: SparkSession, root: str) -> DataFrame:
    return rp.monthly_avg_diagnoses(_wh(spark, root))


def approx_monthly_unique_patients(spark: SparkSession, root: str) -> DataFrame:
    return rp.approx_monthly_unique_patients(_wh(spark, root))


def diagnosis_cohort(spark: SparkSession, root: str, codes=None) -> DataFrame:
    """Encounters with all of ``codes``; by default the two most linked diagnoses."""
    wh = _wh(spark, root)
    return rp.diagnosis_cohort(wh, codes if codes else rp.most_linked_diagnosis_codes(wh, 2))


def diagnosis_cohort_any(spark: SparkSession, root: str, codes=None) -> DataFrame:
    """Monthly encounters with any of ``codes``; by default the two most linked diagnoses."""
    wh = _wh(spark, root)
    return rp.diagnosis_cohort_any(wh, codes if codes else rp.most_linked_diagnosis_codes(wh, 2))


def weighted_allocation(spark: SparkSession, root: str) -> DataFrame:
    return rp.weighted_allocation(_wh(spark, root))


def vw_readmission_analysis(spark: SparkSession, root: str) -> DataFrame:
    return vw.vw_readmission_analysis(_wh(spark, root))


def vw_financial_summary(spark: SparkSession, root: str) -> DataFrame:
    return vw.vw_financial_summary(_wh(spark, root))


# Aggregate tables -----------------------------------------------------------

def monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root)["fact_encounters_monthly_summary"].select(*agg.SUMMARY_COLUMNS)


def summary_rollup(spark: SparkSession, root: str) -> DataFrame:
    return agg.summary_rollup(_wh(spark, root)["fact_encounters_monthly_summary"])


def diagnosis_procedure_pairs(spark: SparkSession, root: str) -> DataFrame:
    """The stored pair table, written and read back."""
    wh = _wh(spark, root)
    pairs = agg.diagnosis_procedure_pairs(wh["bridge_encounter_diagnoses"], wh["bridge_encounter_procedures"])
    return _write_back(spark, pairs, "diagnosis_procedure_pairs").select(
        "encounter_key", "diagnosis_id", "diagnosis_sequence", "procedure_id", "procedure_sequence")


def diagnosis_trend(spark: SparkSession, root: str, grain: str = "month") -> DataFrame:
    wh = _wh(spark, root)
    return _write_back(spark, agg.diagnosis_trend(wh["fact_encounters"], wh["bridge_encounter_diagnoses"], grain),
                       f"diagnosis_trend_{grain}")


# Checks ------------------------------------------------------------------

def table_stats(spark: SparkSession, root: str) -> DataFrame:
    return q.table_stats(_wh(spark, root, *q.WAREHOUSE_TABLES))


def check_unknown_members(spark: SparkSession, root: str) -> DataFrame:
    return q.check_unknown_members(_wh(spark, root, *whs.DIMENSIONS))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return q.check_foreign_keys(_wh(spark, root, *q.WAREHOUSE_TABLES))


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    return q.check_unique_keys(_wh(spark, root, *q.WAREHOUSE_TABLES))


def check_column_rules(spark: SparkSession, root: str) -> DataFrame:
    return q.check_column_rules(read_sources(spark, root))


def load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """The stored reconciliation table, written and read back."""
    return _write_back(spark, rc.load_reconciliation(read_sources(spark, root, list(rc.RULES))), "load_reconciliation")


# Warehouse jobs ------------------------------------------------------------

def full_warehouse_build(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild every table into a fresh folder; one row per table with its row count."""
    return whs.full_warehouse_build(spark, root, new_work_dir(spark, "warehouse")).orderBy("table_name")


def seed_unknown_members(spark: SparkSession, root: str) -> DataFrame:
    """Seed the stored dimensions twice; each still holds exactly one unknown member."""
    wh = _wh(spark, root, *whs.DIMENSIONS)
    once = whs.seed_dimensions({name: wh[name] for name in whs.DIMENSIONS})
    folder = new_work_dir(spark, "seeded")
    stored = whs.store(spark, once, folder)
    twice = whs.seed_dimensions(stored)
    return q.check_unknown_members(twice)


def write_partitioned_fact(spark: SparkSession, root: str) -> DataFrame:
    """Write the fact partitioned by month, rewrite its first month, read it back."""
    fact = _wh(spark, root)["fact_encounters"]
    path = f"{new_work_dir(spark, 'partitioned_fact')}/fact_encounters"
    whs.write_partitioned_fact(spark, fact, path, gathered=True)
    first = fact.agg(F.min("month_key")).first()[0]
    if first is not None:
        whs.rewrite_fact_month(spark, fact, path, first)
    return spark.read.parquet(path).select("encounter_id", "date_key", "month_key")


def archive_fact_partitions(spark: SparkSession, root: str, cutoff: int = 202101) -> DataFrame:
    """Archive fact months before ``cutoff`` from a working copy of the fact, twice."""
    fact = _wh(spark, root)["fact_encounters"]
    folder = new_work_dir(spark, "archive")
    active, archive = f"{folder}/fact_encounters", f"{folder}/fact_encounters_archive"
    whs.write_partitioned_fact(spark, fact, active, gathered=True)
    whs.archive_months(spark, active, archive, cutoff)
    whs.archive_months(spark, active, archive, cutoff)
    return whs.store_report(spark, active, archive)


def refresh_monthly_summary(spark: SparkSession, root: str, year: int = 2020, month: int = 3) -> DataFrame:
    """Refresh one month of a working copy of the summary twice; that month's rows."""
    wh = _wh(spark, root)
    path = f"{new_work_dir(spark, 'summary')}/fact_encounters_monthly_summary"
    write_table(wh["fact_encounters_monthly_summary"], path, ["date_key"])
    whs.refresh_month(spark, wh["fact_encounters"], path, year, month)
    return whs.refresh_month(spark, wh["fact_encounters"], path, year, month).select(*agg.SUMMARY_COLUMNS)


# Slowly changing dimensions -------------------------------------------------

PATIENT_TRACKED = ["mrn", "first_name", "last_name", "date_of_birth", "gender", "is_test_patient"]
PROVIDER_TRACKED = ["npi", "first_name", "last_name", "credential", "specialty_id", "department_id",
                    "provider_type", "is_active", "hire_date", "email", "phone"]


def scd2_patient_history(spark: SparkSession, root: str) -> DataFrame:
    """Type 2 patient history: one row per distinct version, normalized as in staging."""
    from carestar.operators.scd import scd2_history
    raw = read_source(spark, root, "patients")
    versions = raw.select(
        "patient_id", trimmed("mrn").alias("mrn"), trimmed("first_name").alias("first_name"),
        trimmed("last_name").alias("last_name"), "date_of_birth", gender_code("gender").alias("gender"),
        F.coalesce("is_test_patient", F.lit(False)).alias("is_test_patient"), "updated_at")
    hist = scd2_history(versions, "patient_id", PATIENT_TRACKED, "updated_at", "patient_key")
    return hist.select("patient_id", "effective_date", "end_date", "is_current", "patient_key", "last_name",
                       "gender", "date_of_birth")


def scd2_provider_history(spark: SparkSession, root: str) -> DataFrame:
    """Type 2 provider history; specialty -1 when NULL or missing from the catalog."""
    from carestar.operators.scd import scd2_history
    src = read_sources(spark, root, ["providers", "specialties"])
    versions = st.normalize_provider(src["providers"])
    hist = scd2_history(versions, "provider_id", PROVIDER_TRACKED, "updated_at", "provider_key")
    known = F.broadcast(src["specialties"].select(F.col("specialty_id").alias("_sid")).distinct())
    return (hist.join(known, F.col("specialty_id") == F.col("_sid"), "left")
            .select("provider_id", "effective_date", "end_date", "is_current", "provider_key",
                    F.when(F.col("_sid").isNull(), F.lit(-1)).otherwise(F.col("specialty_id")).cast("int").alias("specialty_id"),
                    "department_id", "credential", "is_active"))


def vw_encounter_summary(spark: SparkSession, root: str) -> DataFrame:
    return vw.vw_encounter_summary(_wh(spark, root))


def provider_monthly_productivity(spark: SparkSession, root: str) -> DataFrame:
    return rp.provider_monthly_productivity(_wh(spark, root))


def readmission_by_primary_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    return rp.readmission_by_primary_diagnosis(_wh(spark, root))


def length_of_stay_bands(spark: SparkSession, root: str) -> DataFrame:
    return rp.length_of_stay_bands(_wh(spark, root))


# Care, beds and money ---------------------------------------------------------

def inpatient_episodes(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    return care.inpatient_episodes(_wh(spark, root)["fact_encounters"], days)


def department_daily_census(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return care.department_daily_census(wh["fact_encounters"], wh["dim_department"])


def chronic_comorbidity(spark: SparkSession, root: str) -> DataFrame:
    return care.chronic_comorbidity(_wh(spark, root))


def patient_utilization(spark: SparkSession, root: str) -> DataFrame:
    """The stored table of patient profiles, written and read back."""
    return _write_back(spark, care.patient_utilization(_wh(spark, root)), "patient_utilization")


def payer_mix(spark: SparkSession, root: str) -> DataFrame:
    return money.payer_mix(_wh(spark, root)["fact_encounters"], read_source(spark, root, "coverages"), read_source(spark, root, "payers"))


def receivables_aging(spark: SparkSession, root: str) -> DataFrame:
    return money.receivables_aging(_wh(spark, root)["fact_encounters"], read_source(spark, root, "coverages"), read_source(spark, root, "payers"))


def month_close_restatement(spark: SparkSession, root: str, close_days: int = 5) -> DataFrame:
    return restatement.month_close_restatement(read_source(spark, root, "encounters"), read_source(spark, root, "billing"), close_days)


def provider_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return research.provider_outcomes(_wh(spark, root))


def readmission_risk(spark: SparkSession, root: str, cutoff: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    wh = _wh(spark, root)
    return risk.readmission_risk(wh["fact_encounters"], wh["staged_encounters"], cutoff)


def research_extract(spark: SparkSession, root: str, secret: str = "study-1", k: int = 11) -> DataFrame:
    """The stored extract, written and read back. Give every study a secret of its own."""
    return _write_back(spark, research.research_extract(_wh(spark, root), secret, k), "research_extract")


def revenue_by_specialty_at_visit(spark: SparkSession, root: str) -> DataFrame:
    return money.revenue_by_specialty_at_visit(_wh(spark, root)["fact_encounters"], scd2_provider_history(spark, root))


def fiscal_quarter_revenue(spark: SparkSession, root: str) -> DataFrame:
    return money.fiscal_quarter_revenue(_wh(spark, root))


def summary_cube(spark: SparkSession, root: str) -> DataFrame:
    """The stored cube, written and read back."""
    return _write_back(spark, cube.summary_cube(_wh(spark, root)["fact_encounters"]), "summary_cube")


def daily_warehouse_load(spark: SparkSession, root: str, first_day: dt.date = dt.date(2024, 12, 1), days_at_once: int = 7) -> DataFrame:
    """Build a warehouse from what arrived before ``first_day``, load all later days in order, and return the fact."""
    now = incremental.load_days(read_sources(spark, root), new_work_dir(spark, "daily_loads"), first_day, days_at_once)
    return now.read("fact_encounters").select(*fx.FACT_COLUMNS)


def erase_patients(spark: SparkSession, root: str, patient_ids: list[int] | None = None) -> DataFrame:
    """Build a warehouse of its own, erase patients from it (default: all test patients), and report what is left by month."""
    src = read_sources(spark, root)
    empty = Version.latest(spark, new_work_dir(spark, "erasure"))
    built = incremental.load_arrivals(src, empty, {name: src[name] for name in incremental.EXTRACTS}, ["all"])
    ids = None if patient_ids is None else spark.createDataFrame([(i,) for i in patient_ids], "patient_id long")
    return erasure.erasure_report(built, erasure.erase_patients(built, ids))
