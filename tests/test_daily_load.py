"""Daily loads against a full rebuild: late and early rows, new members, stops after every write, and the calendar."""

import datetime as dt

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.operators.facts import FACT_COLUMNS
from carestar.plans import incremental
from carestar.plans import warehouse as whs
from carestar.session import new_work_dir
from carestar.sources import read_sources
from tests.compare import diff_rows

TABLES = ["fact_encounters", "dim_date", "dim_patient", "dim_provider", "bridge_encounter_diagnoses", "bridge_encounter_procedures",
          "fact_encounters_monthly_summary"]


def assert_equals_rebuild(spark, src, now, root):
    """All tables equal those of a full build, but for the keys of members that came later and the times of a load."""
    rebuilt = whs.write_warehouse(spark, src, f"{root}-rebuilt")
    for name in TABLES:
        got, want = now.read(name), rebuilt[name]
        columns = [c for c in want.columns if c not in ("patient_key", "provider_key", "performing_provider_key") and not c.startswith("etl_")]
        assert diff_rows(got.select(*columns).collect(), want.select(*columns).collect()) == [], name


@pytest.fixture(scope="module")
def parts(spark, small):
    """The extracts in three deliveries. Made up for the test: many patients, providers, claims and links come long
    before or after their encounter, and some providers change their specialty in between."""
    src = read_sources(spark, small)
    keys = {"encounters": "batch_id div 900", "patients": "patient_id % 3", "providers": "provider_id % 3",
            "billing": "encounter_id % 3", "encounter_diagnoses": "diagnosis_id % 3", "encounter_procedures": "procedure_id % 3"}
    moved = src["providers"].withColumn("specialty_id", F.col("specialty_id") % 7 + 1).withColumn("updated_at", F.expr("updated_at + interval 9 years"))
    src["providers"] = src["providers"].union(moved)
    out = [{name: src[name].where(f"{key} = {k}") for name, key in keys.items()} for k in range(3)]
    out[2]["providers"] = moved
    out[0]["providers"] = out[0]["providers"].union(src["providers"].where("provider_id % 3 = 2")).join(moved, src["providers"].columns, "left_anti")
    return src, out


def test_days_one_by_one_equal_a_rebuild(spark, small):
    src = read_sources(spark, small)
    root = new_work_dir(spark, "days")
    now = incremental.load_days(src, root, dt.date(2025, 1, 5))
    assert now.state["number"] > 3
    want = whs.stored_warehouse(spark, small)["fact_encounters"].select(*FACT_COLUMNS)
    assert diff_rows(now.read("fact_encounters").select(*FACT_COLUMNS).collect(), want.collect()) == []
    assert incremental.load_days(src, root, dt.date(2025, 1, 5)).state == now.state
