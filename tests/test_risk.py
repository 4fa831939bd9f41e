"""The readmission model: its fit, and what it may not know."""

import datetime as dt

import numpy as np
import pytest

from carestar.plans import risk
from carestar.plans.warehouse import stored_warehouse

CUTOFF = dt.date(2024, 1, 1)


def test_fit_reaches_the_optimum():
    rng = np.random.default_rng(3)
    bands = rng.integers(0, [len(b) + 1 for b in risk.BANDS.values()], (60, len(risk.BANDS)))
    stays = rng.integers(1, 200, 60).astype(float)
    readmitted = rng.binomial(stays.astype(int), 0.05 + 0.05 * bands[:, 0]).astype(float)

    def loss(weights):
        z = risk._indicators(bands) @ weights
        return (stays * np.logaddexp(0, z) - readmitted * z).sum() + risk.RIDGE / 2 * (weights[1:] ** 2).sum()

    weights = risk.fit(bands, stays, readmitted)
    best = loss(weights)
    assert all(loss(weights + step) > best for step in rng.normal(0, 0.01, (200, len(weights))))
    assert weights[1] > 0


def test_no_stays_to_learn_from():
    weights = risk.fit(np.zeros((0, len(risk.BANDS))), np.zeros(0), np.zeros(0))
    assert np.isfinite(weights).all()


def _scores(fact, staged):
    return {r["encounter_id"]: r["risk"] for r in risk.readmission_risk(fact, staged, CUTOFF).collect()}


def test_later_encounters_change_no_risk(spark, small):
    wh = stored_warehouse(spark, small)
    fact, staged = wh["fact_encounters"], wh["staged_encounters"]
    whole = _scores(fact, staged)
    assert whole and all(0 < r < 1 for r in whole.values())
    early = "encounter_date < '2024-07-01'"
    cut = _scores(fact.where(early), staged.where(early))
    assert cut and cut == {i: pytest.approx(whole[i], abs=1e-12) for i in cut}


def test_truth_is_left_open_at_the_end(spark, small):
    wh = stored_warehouse(spark, small)
    scored = risk.readmission_risk(wh["fact_encounters"], wh["staged_encounters"], CUTOFF)
    found = {r["encounter_id"]: r["readmitted"] for r in scored.collect()}
    rows = [r for r in wh["staged_encounters"].collect() if r["encounter_type"] == "Inpatient"]
    last = max(r["encounter_date"] for r in wh["staged_encounters"].collect()).date()
    for r in rows:
        if r["encounter_id"] in found:
            out = r["discharge_date"]
            back = any(x["patient_id"] == r["patient_id"] and out < x["encounter_date"] <= out + dt.timedelta(30) and x is not r for x in rows)
            assert found[r["encounter_id"]] == (back if (last - out.date()).days >= 30 else None)
