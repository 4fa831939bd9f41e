"""Risk of readmission, from what is known on the day of discharge."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestar.functions.expressions import UNKNOWN_KEY
from carestar.operators.timeline import INPATIENT, readmission_pairs

YEAR = 365
#: Lower bounds of the bands that each feature is cut into.
BANDS = {"earlier_stays": [1, 2, 3, 5], "earlier_visits": [1, 3, 6, 11], "stay_days": [1, 3, 5, 8, 14], "returned": [1], "complication": [1]}
#: Weight of the pull towards the mean risk; it keeps bands with few stays from standing out by chance.
RIDGE = 10.0


def _described(fact: DataFrame) -> DataFrame:
    """Discharged inpatient stays of known patients with one band number for each feature.

    Visits are counted by patient and day first, so a patient's window holds at most one row for
    each day of the calendar.
    """
    known = fact.where(F.col("patient_id") != UNKNOWN_KEY).withColumn("day", F.to_date("encounter_date"))
    inpatient = F.col("encounter_type") == INPATIENT
    past_year = Window.partitionBy("patient_id").orderBy(F.unix_date("day")).rangeBetween(-YEAR, -1)
    before = known.groupBy("patient_id", "day").agg(F.count_if(inpatient).alias("stays"), F.count("*").alias("visits")).select(
        "patient_id", "day", F.sum("stays").over(past_year).alias("earlier_stays"), F.sum("visits").over(past_year).alias("earlier_visits"))
    stays = known.where(inpatient & F.col("discharge_date").isNotNull()).join(before, ["patient_id", "day"]).withColumns({
        "stay_days": F.floor("length_of_stay_days"), "returned": F.col("is_readmission_30day").cast("int"),
        "complication": F.col("had_complication").cast("int")})
    band = lambda name: sum((F.coalesce(F.col(name), F.lit(0)) >= bound).cast("int") for bound in BANDS[name])
    return stays.select("encounter_id", F.to_date("discharge_date").alias("discharged"), *[band(name).alias(name) for name in BANDS])


def _indicators(bands: np.ndarray) -> np.ndarray:
    """A constant, and a 0 or 1 for each bound that a feature reaches."""
    return np.column_stack([np.ones(len(bands)), *[bands[:, i] > b for i, bounds in enumerate(BANDS.values()) for b in range(len(bounds))]]).astype(float)


def fit(bands: np.ndarray, stays: np.ndarray, readmitted: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression on counts, by Newton's method."""
    x, share = _indicators(bands), (readmitted.sum() + 0.5) / (stays.sum() + 1)
    weights = np.zeros(x.shape[1])
    weights[0] = np.log(share / (1 - share))
    pull = np.full(len(weights), RIDGE)
    pull[0] = 1e-6
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (readmitted - stays * p) - pull * np.r_[0, weights[1:]]
        step = np.linalg.solve((x.T * (stays * p * (1 - p))) @ x + np.diag(pull), slope)
        weights += step
        if np.abs(step).max() < 1e-10:
            break
    return weights


def readmission_risk(fact: DataFrame, staged_encounters: DataFrame, cutoff: dt.date = dt.date(2024, 1, 1), days: int = 30) -> DataFrame:
    """The risk of an inpatient readmission within ``days`` for every stay discharged from ``cutoff`` on.

    The model learns from stays whose ``days`` had passed by ``cutoff``. It sees only how many of them,
    and of those readmitted, fall in each combination of bands. There are a few thousand of these at most,
    whatever the number of stays. ``readmitted`` is the truth, NULL where it is still open.
    """
    again = readmission_pairs(staged_encounters, days).select(F.col("index_encounter_id").alias("encounter_id"), F.lit(True).alias("again")).distinct()
    stays = _described(fact).join(again, "encounter_id", "left").withColumn("again", F.coalesce("again", F.lit(False)))
    counts = (stays.where(F.col("discharged") < F.lit(cutoff - dt.timedelta(days)))
              .groupBy(*BANDS).agg(F.count("*").alias("n"), F.count_if("again").alias("again")).orderBy(*BANDS).collect())
    table = np.array([tuple(r) for r in counts], float).reshape(-1, len(BANDS) + 2)
    weights = fit(table[:, :-2], table[:, -2], table[:, -1]).tolist()
    terms = [(F.col(name) > b).cast("double") for name, bounds in BANDS.items() for b in range(len(bounds))]
    score = sum((F.lit(w) * term for w, term in zip(weights[1:], terms)), F.lit(weights[0]))
    last = fact.agg(F.to_date(F.max("encounter_date"))).first()[0]
    settled = F.datediff(F.lit(last).cast("date"), "discharged") >= days
    return stays.where(F.col("discharged") >= F.lit(cutoff)).select(
        "encounter_id", (1 / (1 + F.exp(-score))).alias("risk"), F.when(settled, F.col("again")).alias("readmitted"))
