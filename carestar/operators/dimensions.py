"""Dimensions of the star: date, patient, specialty, department, provider,
encounter type, diagnosis and procedure.

Each builder returns the stored form of its dimension, unknown member
included. Catalog dimensions are of fixed size and are broadcast where joined;
patient and provider grow with the data and are joined by key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carestar.functions.expressions import UNKNOWN_KEY, date_key, trimmed, utc_date
from carestar.operators.keys import assign_keys, insert_missing

CALENDAR_START = "2018-01-01"
CALENDAR_END = "2025-12-31"
UNKNOWN_DAY = dt.date(1900, 1, 1)

# Encounter types with fixed keys: (key, type, code, category, is_admission, is_same_day).
ENCOUNTER_TYPE_ROWS = [
    (1, "Inpatient", "IP", "Acute", True, False),
    (2, "Outpatient", "OP", "Ambulatory", False, True),
    (3, "ER", "ER", "Emergency", False, True),
    (4, "Telehealth", "TH", "Virtual", False, True),
    (-1, "Unknown", "UNK", "Unknown", False, False),
]
ENCOUNTER_TYPE_SCHEMA = ("encounter_type_key int, encounter_type string, encounter_type_code string, "
                         "encounter_type_category string, is_admission boolean, is_same_day boolean")

DIM_DATE_SCHEMA = T.StructType([T.StructField(n, t) for n, t in [
    ("date_key", T.IntegerType()), ("calendar_date", T.DateType()), ("year", T.IntegerType()),
    ("quarter", T.IntegerType()), ("month", T.IntegerType()), ("month_name", T.StringType()),
    ("month_abbr", T.StringType()), ("week_of_year", T.IntegerType()), ("day_of_month", T.IntegerType()),
    ("day_of_week", T.IntegerType()), ("day_name", T.StringType()), ("day_abbr", T.StringType()),
    ("is_weekend", T.BooleanType()), ("is_holiday", T.BooleanType()), ("is_weekday", T.BooleanType()),
    ("fiscal_year", T.IntegerType()), ("fiscal_quarter", T.IntegerType()), ("fiscal_month", T.IntegerType()),
    ("fiscal_week", T.IntegerType()), ("day_of_year", T.IntegerType()), ("week_of_month", T.IntegerType()),
]])


def _unknown_rows(spark: SparkSession, values: dict, like: DataFrame) -> DataFrame:
    """One row shaped like ``like``: the given values, NULL elsewhere."""
    cols = [F.lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in like.schema.fields]
    return spark.range(1).select(*cols)


def observed_holidays(holidays: DataFrame) -> DataFrame:
    """Distinct dates that are observed holidays (observed true or unknown)."""
    return (holidays.where(F.coalesce(F.col("is_observed"), F.lit(True)))
            .select(F.col("holiday_date").alias("calendar_date")).distinct())


def calendar_bounds(first: dt.datetime | None, last: dt.datetime | None, start: str = CALENDAR_START,
                    end: str = CALENDAR_END) -> tuple[str, str]:
    """First and last day of a calendar that holds ``first`` and ``last``: ``start`` to ``end``, extended by whole years."""
    return (start if first is None else min(start, f"{first.year:04d}-01-01"),
            end if last is None else max(end, f"{last.year:04d}-12-31"))


def build_dim_date(spark: SparkSession, holidays: DataFrame | None = None,
                   start: str = CALENDAR_START, end: str = CALENDAR_END,
                   fiscal_start_month: int = 7) -> DataFrame:
    """One row per day from ``start`` to ``end`` plus the unknown day (key -1).

    Monday is day 1; weeks of the year are ISO weeks; the fiscal year starts
    in ``fiscal_start_month`` and is named for the calendar year it ends in.
    """
    days = (dt.date.fromisoformat(end) - dt.date.fromisoformat(start)).days + 1
    d = F.col("calendar_date")
    base = spark.range(days).select(F.date_add(F.lit(start).cast("date"), F.col("id").cast("int")).alias("calendar_date"))
    fm = F.pmod(F.month(d) - fiscal_start_month, 12) + 1
    fy = F.when(F.month(d) >= fiscal_start_month, F.year(d) + 1).otherwise(F.year(d)) if fiscal_start_month > 1 else F.year(d)
    fy_start = F.make_date(fy - (1 if fiscal_start_month > 1 else 0), F.lit(fiscal_start_month), F.lit(1))
    out = base.select(
        date_key(d).alias("date_key"), d,
        F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"), F.date_format(d, "MMM").alias("month_abbr"),
        F.weekofyear(d).alias("week_of_year"), F.dayofmonth(d).alias("day_of_month"),
        (F.weekday(d) + 1).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"), F.date_format(d, "EEE").alias("day_abbr"),
        (F.weekday(d) >= 5).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
        (F.weekday(d) < 5).alias("is_weekday"),
        fy.cast("int").alias("fiscal_year"), ((fm - 1) / 3).cast("int").alias("fiscal_quarter_0"),
        fm.cast("int").alias("fiscal_month"),
        (F.floor(F.datediff(d, fy_start) / 7) + 1).cast("int").alias("fiscal_week"),
        F.dayofyear(d).alias("day_of_year"),
        (F.floor((F.dayofmonth(d) - 1) / 7) + 1).cast("int").alias("week_of_month"),
    ).withColumn("fiscal_quarter", (F.col("fiscal_quarter_0") + 1).cast("int")).drop("fiscal_quarter_0")
    if holidays is not None:
        flagged = observed_holidays(holidays).withColumn("_h", F.lit(True))
        out = (out.join(F.broadcast(flagged), "calendar_date", "left")
               .withColumn("is_holiday", F.coalesce(F.col("_h"), F.lit(False))).drop("_h"))
    out = out.select(*[F.col(f.name).cast(f.dataType) for f in DIM_DATE_SCHEMA.fields])
    unknown = _unknown_rows(spark, {
        "date_key": UNKNOWN_KEY, "calendar_date": UNKNOWN_DAY, "year": 1900, "quarter": 1, "month": 1,
        "month_name": "Unknown", "month_abbr": "Unk", "week_of_year": 1, "day_of_month": 1,
        "day_of_week": 1, "day_name": "Unknown", "day_abbr": "Unk", "is_weekend": False,
        "is_holiday": False, "is_weekday": True, "fiscal_year": 1900, "fiscal_quarter": 1,
        "fiscal_month": 1, "fiscal_week": 1, "day_of_year": 1, "week_of_month": 1}, out)
    return out.unionByName(unknown)


UNKNOWN_PATIENT = {"patient_key": UNKNOWN_KEY, "patient_id": UNKNOWN_KEY, "mrn": "UNKNOWN",
                   "full_name": "Unknown Patient", "date_of_birth": UNKNOWN_DAY, "age": 0,
                   "age_group": "Unknown", "age_decade": "Unknown", "gender": "U",
                   "gender_description": "Unknown", "is_test_patient": False, "effective_date": UNKNOWN_DAY}


def patient_attributes(staged: DataFrame, as_of: str) -> DataFrame:
    """Derived patient columns: full name, age at ``as_of``, bands, gender text."""
    ref = F.lit(as_of).cast("date")
    dob = F.col("date_of_birth")
    before_birthday = (F.month(ref) * 100 + F.dayofmonth(ref)) < (F.month(dob) * 100 + F.dayofmonth(dob))
    age = F.when(dob.isNotNull() & (dob <= ref),
                 F.year(ref) - F.year(dob) - F.when(before_birthday, 1).otherwise(0)).cast("int")
    decade = (F.floor(F.col("age") / 10) * 10).cast("int")
    return (staged
            .withColumn("full_name", trimmed(F.concat_ws(" ", F.coalesce("first_name", F.lit("")),
                                                         F.coalesce("last_name", F.lit("")))))
            .withColumn("age", age)
            .withColumn("age_group", F.when(F.col("age").isNull(), "Unknown")
                        .when(F.col("age") <= 17, "0-17").when(F.col("age") <= 35, "18-35")
                        .when(F.col("age") <= 50, "36-50").when(F.col("age") <= 65, "51-65")
                        .otherwise("66+"))
            .withColumn("age_decade", F.when(F.col("age").isNull(), "Unknown")
                        .otherwise(F.concat(decade.cast("string"), F.lit("-"), (decade + 9).cast("string"))))
            .withColumn("gender_description", F.when(F.col("gender") == "M", "Male")
                        .when(F.col("gender") == "F", "Female").when(F.col("gender") == "O", "Other")
                        .otherwise("Unknown"))
            .withColumn("effective_date", utc_date("updated_at")))


def build_dim_patient(staged_patients: DataFrame, as_of: str = "2025-01-01",
                      existing_keys: DataFrame | None = None) -> DataFrame:
    """Patient dimension from the staged patients, unknown member included."""
    spark = staged_patients.sparkSession
    keys = assign_keys(staged_patients, "patient_id", "patient_key", existing_keys)
    rows = patient_attributes(staged_patients, as_of).join(keys, "patient_id").select(
        "patient_key", "patient_id", "mrn", "full_name", "date_of_birth", "age", "age_group",
        "age_decade", "gender", "gender_description", "is_test_patient", "effective_date")
    return insert_missing(rows, _unknown_rows(spark, UNKNOWN_PATIENT, rows), ["patient_key"])


def build_dim_specialty(specialties: DataFrame, existing_keys: DataFrame | None = None) -> DataFrame:
    """Specialty dimension: trimmed names, flags false when unknown, unknown member."""
    spark = specialties.sparkSession
    keys = assign_keys(specialties, "specialty_id", "specialty_key", existing_keys)
    rows = specialties.join(F.broadcast(keys), "specialty_id").select(
        "specialty_key", "specialty_id", trimmed("specialty_name").alias("specialty_name"),
        "specialty_code", "specialty_category",
        *[F.coalesce(c, F.lit(False)).alias(c) for c in ("is_surgical", "is_primary_care", "requires_referral")])
    unknown = _unknown_rows(spark, {"specialty_key": UNKNOWN_KEY, "specialty_id": UNKNOWN_KEY,
                                    "specialty_name": "Unknown Specialty", "specialty_code": "UNK",
                                    "specialty_category": "Unknown", "is_surgical": False,
                                    "is_primary_care": False, "requires_referral": False}, rows)
    return insert_missing(rows, unknown, ["specialty_key"])


def build_dim_department(departments: DataFrame, existing_keys: DataFrame | None = None) -> DataFrame:
    """Department dimension: trimmed names, attributes as given, unknown member."""
    spark = departments.sparkSession
    keys = assign_keys(departments, "department_id", "department_key", existing_keys)
    rows = departments.join(F.broadcast(keys), "department_id").select(
        "department_key", "department_id", trimmed("department_name").alias("department_name"),
        "department_code", "floor", "building", "capacity", "department_type", "service_line")
    unknown = _unknown_rows(spark, {"department_key": UNKNOWN_KEY, "department_id": UNKNOWN_KEY,
                                    "department_name": "Unknown Department", "department_code": "UNK",
                                    "department_type": "Unknown"}, rows)
    return insert_missing(rows, unknown, ["department_key"])


UNKNOWN_PROVIDER = {"provider_key": UNKNOWN_KEY, "provider_id": UNKNOWN_KEY, "full_name": "Unknown Provider",
                    "credential": "UNK", "specialty_key": UNKNOWN_KEY, "specialty_id": UNKNOWN_KEY,
                    "specialty_name": "Unknown Specialty", "specialty_code": "UNK",
                    "department_key": UNKNOWN_KEY, "department_id": UNKNOWN_KEY,
                    "department_name": "Unknown Department", "is_active": False,
                    "effective_date": UNKNOWN_DAY}

DIM_PROVIDER_COLUMNS = ["provider_key", "provider_id", "full_name", "credential", "npi", "specialty_id",
                        "specialty_name", "specialty_code", "department_id", "department_name",
                        "is_active", "hire_date", "effective_date"]


def provider_attributes(staged_providers: DataFrame, dim_specialty: DataFrame,
                        dim_department: DataFrame) -> DataFrame:
    """Providers with their current specialty and department flattened in.

    A NULL or unmatched specialty or department becomes the unknown member.
    Both catalogs have a fixed size and are broadcast.
    """
    spec = F.broadcast(dim_specialty.where(F.col("specialty_key") != UNKNOWN_KEY).select(
        F.col("specialty_id").alias("_sid"), "specialty_key", "specialty_name", "specialty_code"))
    dept = F.broadcast(dim_department.where(F.col("department_key") != UNKNOWN_KEY).select(
        F.col("department_id").alias("_did"), "department_key", "department_name"))
    p = (staged_providers.drop("specialty_name", "specialty_code", "department_name")
         .join(spec, F.col("specialty_id") == F.col("_sid"), "left")
         .join(dept, F.col("department_id") == F.col("_did"), "left"))
    return p.select(
        "*",
        trimmed(F.concat_ws(" ", F.coalesce(trimmed("first_name"), F.lit("")),
                            F.coalesce(trimmed("last_name"), F.lit("")))).alias("full_name"),
        utc_date("updated_at").alias("effective_date"),
    ).select(
        *[c for c in ("provider_id", "full_name", "credential", "npi", "provider_type", "is_active",
                      "hire_date", "effective_date", "updated_at", "first_name", "last_name")],
        F.coalesce("specialty_key", F.lit(UNKNOWN_KEY)).alias("specialty_key"),
        F.when(F.col("_sid").isNull(), F.lit(UNKNOWN_KEY)).otherwise(F.col("_sid")).cast("int").alias("specialty_id"),
        F.coalesce("specialty_name", F.lit("Unknown Specialty")).alias("specialty_name"),
        F.coalesce("specialty_code", F.lit("UNK")).alias("specialty_code"),
        F.coalesce("department_key", F.lit(UNKNOWN_KEY)).alias("department_key"),
        F.when(F.col("_did").isNull(), F.lit(UNKNOWN_KEY)).otherwise(F.col("_did")).cast("int").alias("department_id"),
        F.coalesce("department_name", F.lit("Unknown Department")).alias("department_name"),
    )


def build_dim_provider(staged_providers: DataFrame, dim_specialty: DataFrame, dim_department: DataFrame,
                       existing_keys: DataFrame | None = None) -> DataFrame:
    """Provider dimension (type 1) with specialty and department flattened in."""
    spark = staged_providers.sparkSession
    keys = assign_keys(staged_providers, "provider_id", "provider_key", existing_keys)
    rows = (provider_attributes(staged_providers, dim_specialty, dim_department)
            .join(keys, "provider_id")
            .select(*DIM_PROVIDER_COLUMNS[:5], "specialty_key", *DIM_PROVIDER_COLUMNS[5:9],
                    "department_key", *DIM_PROVIDER_COLUMNS[9:]))
    return insert_missing(rows, _unknown_rows(spark, UNKNOWN_PROVIDER, rows), ["provider_key"])


def build_dim_encounter_type(spark: SparkSession) -> DataFrame:
    """The four encounter types with fixed keys and admission rules, plus Unknown."""
    return spark.createDataFrame(ENCOUNTER_TYPE_ROWS, ENCOUNTER_TYPE_SCHEMA)


def _first_range(codes: DataFrame, ranges: DataFrame, system: str, probe, id_col: str,
                 wanted: list[str]) -> DataFrame:
    """Attach columns of the matching code range with the smallest range id.

    ``ranges`` is a fixed catalog, so the range condition is evaluated against
    a broadcast copy; codes without a match keep NULLs.
    """
    r = F.broadcast(ranges.where(F.col("code_system") == system)
                    .select("range_id", "range_start", "range_end", *wanted))
    hit = codes.select(id_col, probe.alias("_probe")).join(
        r, (F.col("_probe") >= F.col("range_start")) & (F.col("_probe") <= F.col("range_end")), "inner")
    best = hit.groupBy(id_col).agg(F.min(F.struct("range_id", *wanted)).alias("_r")) \
        .select(id_col, *[F.col(f"_r.{c}").alias(c) for c in wanted])
    return codes.join(best, id_col, "left")


def diagnosis_rows(diagnosis_codes: DataFrame, code_ranges: DataFrame) -> DataFrame:
    """Diagnosis dimension rows without keys: normalized codes and chapter categories."""
    codes = diagnosis_codes.withColumn("icd10_code", F.upper(trimmed("icd10_code")))
    codes = _first_range(codes, code_ranges, "ICD10", F.substring("icd10_code", 1, 3), "diagnosis_id",
                         ["category", "body_system"]).withColumnRenamed("category", "diagnosis_category")
    return codes.select(
        "diagnosis_id", "icd10_code", F.regexp_replace("icd10_code", r"\.", "").alias("icd10_code_short"),
        "icd10_description", "diagnosis_category", "body_system",
        F.coalesce("is_chronic", F.lit(False)).alias("is_chronic"),
        F.coalesce("is_acute", F.lit(False)).alias("is_acute"), "severity_level")


def build_dim_diagnosis(diagnosis_codes: DataFrame, code_ranges: DataFrame,
                        existing_keys: DataFrame | None = None) -> DataFrame:
    """Diagnosis dimension with normalized ICD-10 codes and chapter categories."""
    spark = diagnosis_codes.sparkSession
    keys = assign_keys(diagnosis_codes, "diagnosis_id", "diagnosis_key", existing_keys)
    rows = diagnosis_rows(diagnosis_codes, code_ranges).join(F.broadcast(keys), "diagnosis_id").select(
        "diagnosis_key", "diagnosis_id", "icd10_code", "icd10_code_short", "icd10_description",
        "diagnosis_category", "body_system", "is_chronic", "is_acute", "severity_level")
    unknown = _unknown_rows(spark, {"diagnosis_key": UNKNOWN_KEY, "diagnosis_id": UNKNOWN_KEY,
                                    "icd10_code": "UNK", "icd10_code_short": "UNK",
                                    "icd10_description": "Unknown Diagnosis", "diagnosis_category": "Unknown",
                                    "is_chronic": False, "is_acute": False}, rows)
    return insert_missing(rows, unknown, ["diagnosis_key"])


def build_dim_procedure(procedure_codes: DataFrame, code_ranges: DataFrame,
                        existing_keys: DataFrame | None = None) -> DataFrame:
    """Procedure dimension with normalized CPT codes and categories by code range."""
    spark = procedure_codes.sparkSession
    codes = procedure_codes.withColumn("cpt_code", F.upper(trimmed("cpt_code")))
    codes = _first_range(codes, code_ranges, "CPT", F.col("cpt_code"), "procedure_id",
                         ["category"]).withColumnRenamed("category", "procedure_category")
    keys = assign_keys(procedure_codes, "procedure_id", "procedure_key", existing_keys)
    rows = codes.join(F.broadcast(keys), "procedure_id").select(
        "procedure_key", "procedure_id", "cpt_code", F.substring("cpt_code", 1, 5).alias("cpt_code_short"),
        "cpt_description", "procedure_category", "relative_value_units", "typical_duration_minutes",
        F.coalesce("requires_anesthesia", F.lit(False)).alias("requires_anesthesia"))
    unknown = _unknown_rows(spark, {"procedure_key": UNKNOWN_KEY, "procedure_id": UNKNOWN_KEY,
                                    "cpt_code": "UNK", "cpt_code_short": "UNK",
                                    "cpt_description": "Unknown Procedure", "procedure_category": "Unknown",
                                    "requires_anesthesia": False}, rows)
    return insert_missing(rows, unknown, ["procedure_key"])


UNKNOWN_MEMBERS = {
    "dim_date": {"date_key": UNKNOWN_KEY, "calendar_date": UNKNOWN_DAY, "year": 1900, "quarter": 1, "month": 1,
                 "month_name": "Unknown", "month_abbr": "Unk", "week_of_year": 1, "day_of_month": 1,
                 "day_of_week": 1, "day_name": "Unknown", "day_abbr": "Unk", "is_weekend": False,
                 "is_holiday": False, "is_weekday": True, "fiscal_year": 1900, "fiscal_quarter": 1,
                 "fiscal_month": 1, "fiscal_week": 1, "day_of_year": 1, "week_of_month": 1},
    "dim_patient": UNKNOWN_PATIENT,
    "dim_specialty": {"specialty_key": UNKNOWN_KEY, "specialty_id": UNKNOWN_KEY,
                      "specialty_name": "Unknown Specialty", "specialty_code": "UNK",
                      "specialty_category": "Unknown", "is_surgical": False, "is_primary_care": False,
                      "requires_referral": False},
    "dim_department": {"department_key": UNKNOWN_KEY, "department_id": UNKNOWN_KEY,
                       "department_name": "Unknown Department", "department_code": "UNK",
                       "department_type": "Unknown"},
    "dim_provider": UNKNOWN_PROVIDER,
    "dim_encounter_type": {"encounter_type_key": UNKNOWN_KEY, "encounter_type": "Unknown",
                           "encounter_type_code": "UNK", "encounter_type_category": "Unknown",
                           "is_admission": False, "is_same_day": False},
    "dim_diagnosis": {"diagnosis_key": UNKNOWN_KEY, "diagnosis_id": UNKNOWN_KEY, "icd10_code": "UNK",
                      "icd10_code_short": "UNK", "icd10_description": "Unknown Diagnosis",
                      "diagnosis_category": "Unknown", "is_chronic": False, "is_acute": False},
    "dim_procedure": {"procedure_key": UNKNOWN_KEY, "procedure_id": UNKNOWN_KEY, "cpt_code": "UNK",
                      "cpt_code_short": "UNK", "cpt_description": "Unknown Procedure",
                      "procedure_category": "Unknown", "requires_anesthesia": False},
}
SURROGATE_KEYS = {"dim_date": "date_key", "dim_patient": "patient_key", "dim_specialty": "specialty_key",
                  "dim_department": "department_key", "dim_provider": "provider_key",
                  "dim_encounter_type": "encounter_type_key", "dim_diagnosis": "diagnosis_key",
                  "dim_procedure": "procedure_key"}


def seed_unknown(dim: DataFrame, table: str) -> DataFrame:
    """``dim`` with its unknown member (key -1) inserted when absent; repeatable."""
    row = _unknown_rows(dim.sparkSession, UNKNOWN_MEMBERS[table], dim)
    return insert_missing(dim, row, [SURROGATE_KEYS[table]])
