"""The stored warehouse builds what a report reads, and nothing else."""

import pytest

from carestar.plans import jobs
from carestar.plans import warehouse as whs


@pytest.fixture
def stored(spark, small, monkeypatch):
    """A warehouse of its own, without any table yet."""
    monkeypatch.setattr(whs, "_OPENED", {})
    return whs.stored_warehouse(spark, small)


def test_date_flags_need_only_admissions(spark, small, stored):
    assert jobs.dim_date_flags(spark, small).count() > 2900
    assert set(stored) == {"staged_encounters", "dim_date"}


def test_stay_lengths_need_only_encounters(spark, small, stored):
    assert jobs.fact_length_of_stay(spark, small).count() == stored["staged_encounters"].count()
    assert set(stored) == {"staged_encounters"}


def test_seeding_builds_no_fact(spark, small, stored):
    assert {row["unknown_count"] for row in jobs.seed_unknown_members(spark, small).collect()} == {1}
    assert set(stored) == {*whs.DIMENSIONS, "staged_encounters", "staged_patients", "staged_providers"}


def test_patient_estimates_build_no_bridge(spark, small, stored):
    assert jobs.approx_monthly_unique_patients(spark, small).count() > 0
    assert not {"bridge_encounter_diagnoses", "bridge_encounter_procedures", "fact_encounters_monthly_summary"} & set(stored)
