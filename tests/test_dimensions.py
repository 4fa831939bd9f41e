"""Dimension rules: calendar attributes, age bands, unknown members and keys."""

import datetime as dt

from pyspark.sql import functions as F

from carestar.operators import dimensions as dm
from carestar.operators import staging as st
from carestar.operators.keys import assign_keys


def test_calendar_attributes(spark):
    holidays = spark.createDataFrame(
        [(dt.date(2024, 7, 4), "Independence Day", True), (dt.date(2024, 7, 4), "Fourth", None),
         (dt.date(2024, 12, 24), "Eve", False), (dt.date(2024, 12, 28), "Weekend holiday", True)],
        "holiday_date date, holiday_name string, is_observed boolean")
    d = {r["calendar_date"]: r for r in dm.build_dim_date(spark, holidays, "2020-12-30", "2024-12-31").collect()}
    assert d[dt.date(2024, 6, 30)]["fiscal_year"] == 2024 and d[dt.date(2024, 6, 30)]["fiscal_month"] == 12
    assert d[dt.date(2024, 7, 1)]["fiscal_year"] == 2025 and d[dt.date(2024, 7, 1)]["fiscal_month"] == 1
    assert d[dt.date(2024, 7, 1)]["fiscal_quarter"] == 1 and d[dt.date(2024, 7, 1)]["fiscal_week"] == 1
    assert d[dt.date(2021, 1, 1)]["week_of_year"] == 53 and d[dt.date(2021, 1, 1)]["day_of_week"] == 5
    assert d[dt.date(2021, 1, 1)]["day_name"] == "Friday" and d[dt.date(2021, 1, 1)]["month_name"] == "January"
    assert d[dt.date(2024, 7, 4)]["is_holiday"] and not d[dt.date(2024, 12, 24)]["is_holiday"]
    assert d[dt.date(2024, 12, 28)]["is_holiday"] and d[dt.date(2024, 12, 28)]["is_weekend"]
    assert d[dt.date(2024, 12, 29)]["week_of_month"] == 5 and d[dt.date(2024, 12, 29)]["date_key"] == 20241229
    unknown = d[dt.date(1900, 1, 1)]
    assert unknown["date_key"] == -1 and unknown["is_weekday"] and not unknown["is_weekend"]


def test_age_bands_at_edges(spark):
    as_of = dt.date(2025, 1, 1)
    # Patients, record numbers and names below are made up for the test.
    rows = [(i, f"M{i}", "A", "B", dt.date(as_of.year - age, 1, 1), "m", None,
             dt.datetime(2024, 5, 1, 23, 30, tzinfo=dt.timezone.utc))
            for i, age in enumerate([17, 18, 35, 36, 50, 51, 65, 66])]
    rows.append((99, "M99", None, " Lee ", None, None, False, dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)))
    rows.append((98, "M98", "Bo", "Lee", dt.date(2000, 1, 2), "F", False, dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)))
    patients = spark.createDataFrame(rows, "patient_id long, mrn string, first_name string, last_name string, "
                                           "date_of_birth date, gender string, is_test_patient boolean, updated_at timestamp")
    dim = {r["patient_id"]: r for r in dm.build_dim_patient(st.stage_patients(patients), "2025-01-01").collect()}
    groups = [dim[i]["age_group"] for i in range(8)]
    assert groups == ["0-17", "18-35", "18-35", "36-50", "36-50", "51-65", "51-65", "66+"]
    assert dim[0]["age_decade"] == "10-19" and dim[7]["age_decade"] == "60-69"
    assert dim[0]["gender"] == "M" and dim[0]["gender_description"] == "Male" and not dim[0]["is_test_patient"]
    assert dim[99]["full_name"] == "Lee" and dim[99]["age"] is None and dim[99]["age_group"] == "Unknown"
    assert dim[99]["gender"] == "U" and dim[98]["age"] == 24
    assert dim[0]["effective_date"] == dt.date(2024, 5, 1)
    assert dim[-1]["patient_key"] == -1 and dim[-1]["mrn"] == "UNKNOWN"
    keys = [r["patient_key"] for r in dim.values() if r["patient_id"] != -1]
    assert len(set(keys)) == len(keys) and min(keys) > 0


def test_catalog_dimensions_and_seeding(spark, small):
    from carestar.sources import read_sources
    src = read_sources(spark, small)
    dims = {
        "dim_specialty": dm.build_dim_specialty(src["specialties"]),
        "dim_department": dm.build_dim_department(src["departments"]),
        "dim_diagnosis": dm.build_dim_diagnosis(src["diagnosis_codes"], src["code_ranges"]),
        "dim_procedure": dm.build_dim_procedure(src["procedure_codes"], src["code_ranges"]),
    }
    for name, dim in dims.items():
        key = dm.SURROGATE_KEYS[name]
        twice = dm.seed_unknown(dm.seed_unknown(dim, name), name)
        assert twice.where(F.col(key) == -1).count() == 1
        assert twice.count() == dim.count()
    dx = dims["dim_diagnosis"]
    assert dx.where(F.col("icd10_code") != F.upper(F.trim("icd10_code"))).count() == 0
    assert dx.where(F.col("icd10_code_short").contains(".")).count() == 0
    px = dims["dim_procedure"].where(F.col("cpt_code").rlike("[TF]$")).collect()
    ranges = src["code_ranges"].where("code_system = 'CPT'").collect()
    for r in px:
        inside = [g for g in ranges if g["range_start"] <= r["cpt_code"] <= g["range_end"]]
        expected = min(inside, key=lambda g: g["range_id"])["category"] if inside else None
        assert r["procedure_category"] == expected


def test_assign_keys_keeps_existing_and_grows(spark):
    ids = spark.createDataFrame([(i,) for i in range(1, 200)], "patient_id long")
    existing = assign_keys(ids.where("patient_id % 10 != 9"), "patient_id", "patient_key")
    old = {r[0]: r[1] for r in existing.collect()}
    assert sorted(v for k, v in old.items() if k != -1) == list(range(1, len(old)))
    assert [old[k] for k in sorted(old) if k != -1] == sorted(v for k, v in old.items() if k != -1)
    first = assign_keys(ids, "patient_id", "patient_key", existing).checkpoint()
    new = {r[0]: r[1] for r in first.collect()}
    assert all(new[k] == v for k, v in old.items())
    fresh = [new[k] for k in new if k not in old]
    assert len(fresh) == 20 and min(fresh) > max(old.values()) and len(set(new.values())) == len(new)
    again = {r[0]: r[1] for r in assign_keys(ids, "patient_id", "patient_key", first).collect()}
    assert again == new
