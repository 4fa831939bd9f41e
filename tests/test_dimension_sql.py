"""Dimensions agree with DuckDB on every column but the surrogate key."""

import pytest

from carestar.plans import jobs
from carestar.plans.check_sql import ATTRIBUTE_SQL
from tests.compare import diff_rows, duckdb_rows

KEYS = {"dim_patient": "patient_key", "dim_provider": "provider_key", "dim_specialty": "specialty_key",
        "dim_department": "department_key", "dim_diagnosis": "diagnosis_key", "dim_procedure": "procedure_key",
        "scd2_patient_history": "patient_key", "scd2_provider_history": "provider_key"}


@pytest.mark.parametrize("name", sorted(ATTRIBUTE_SQL))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_dimension_attributes(spark, request, name, which):
    root = request.getfixturevalue(which)
    dim = getattr(jobs, name)(spark, root)
    keys = [r[0] for r in dim.select(KEYS[name]).collect()]
    assert len(set(keys)) == len(keys) and all(k > 0 for k in keys if k != -1)
    assert keys.count(-1) == (0 if name.startswith("scd2") else 1)
    rows = [tuple(r) for r in dim.drop(KEYS[name]).collect()]
    _, expected = duckdb_rows(root, ATTRIBUTE_SQL[name])
    assert diff_rows(rows, expected) == []
