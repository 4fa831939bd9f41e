"""Every query with DuckDB check SQL gives the same rows as the SQL, on two data sets."""

import pytest

from carestar.plans import jobs
from carestar.plans.check_sql import CHECK_SQL
from carestar.plans.report_sql import REPORT_SQL
from tests.compare import diff_rows, duckdb_rows, same_order_key

STATED = CHECK_SQL | REPORT_SQL
SORTED = {
    "fiscal_quarter_revenue": ["fiscal_year", "fiscal_quarter", "total_allowed", "specialty_name"],
    "oltp_monthly_encounters": ["month", "specialty_name", "encounter_type"],
    "star_monthly_encounters": ["month", "specialty_name", "encounter_type"],
    "oltp_readmission_rate": ["readmission_rate_pct", "specialty_name"],
    "star_readmission_rate": ["readmission_rate_pct", "specialty_name"],
    "oltp_diagnosis_procedure_pairs": ["encounter_count", "icd10_code", "cpt_code"],
    "star_diagnosis_procedure_pairs": ["encounter_count", "icd10_code", "cpt_code"],
}


def _check(spark, root, name):
    df = getattr(jobs, name)(spark, root)
    rows = [tuple(r) for r in df.collect()]
    cols, expected = duckdb_rows(root, STATED[name])
    assert df.columns == cols
    assert diff_rows(rows, expected) == []
    if name in SORTED:
        assert same_order_key(rows, df.columns, SORTED[name]) == same_order_key(expected, cols, SORTED[name])


@pytest.mark.parametrize("name", sorted(STATED))
def test_matches_sql_small(spark, small, name):
    _check(spark, small, name)


@pytest.mark.parametrize("name", sorted(STATED))
def test_matches_sql_odd(spark, odd, name):
    _check(spark, odd, name)
