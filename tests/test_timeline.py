"""Visit sequence, previous encounter, readmission flags and pairs on hand-built timelines."""

import datetime as dt
import random

from pyspark.sql import functions as F

from carestar.operators import timeline as tl
from carestar.plans import reports as rp

ENC_SCHEMA = ("encounter_id long, patient_id long, provider_id long, encounter_type string, "
              "encounter_date timestamp_ntz, discharge_date timestamp_ntz")


def ts(text):
    return dt.datetime.fromisoformat(text) if text else None


# Made-up stays of four patients in 2024: (id, patient, type, admitted, discharged, flags 7/30/90).
CASES = [
    (1, 1, "Inpatient", "2024-01-01 08:00", "2024-01-05 10:00", (False, False, False)),
    (2, 1, "Inpatient", "2024-02-04 10:00", "2024-02-06 10:00", (False, True, True)),   # exactly 30 days
    (3, 1, "Inpatient", "2024-03-07 10:01", "2024-03-08 09:00", (False, False, True)),  # 30 days and a minute
    (4, 2, "Inpatient", "2024-01-01 08:00", "2024-01-03 08:00", (False, False, False)),
    (5, 2, "Inpatient", "2024-01-03 08:00", "2024-01-04 08:00", (False, False, False)),  # at the discharge moment
    (6, 2, "ER", "2024-01-06 08:00", "2024-01-06 12:00", (False, False, False)),
    (7, 3, "Inpatient", "2024-01-01 08:00", "2024-01-02 08:00", (False, False, False)),
    (8, 3, "Inpatient", "2024-01-05 08:00", None, (True, True, True)),                   # open stay
    (9, 3, "Inpatient", "2024-01-20 08:00", "2024-01-21 08:00", (False, True, True)),
    (10, 4, "Inpatient", "2024-01-01 08:00", "2024-03-01 08:00", (False, False, False)),
    (11, 4, "Inpatient", "2024-01-10 08:00", "2024-01-12 08:00", (False, False, False)),  # inside stay 10
    (12, 4, "Inpatient", "2024-03-05 08:00", "2024-03-06 08:00", (True, True, True)),
]


def _encounters(spark, cases=CASES):
    return spark.createDataFrame([(c[0], c[1], 100, c[2], ts(c[3]), ts(c[4])) for c in cases], ENC_SCHEMA)


def _patients(spark, ids):
    return spark.createDataFrame([(i,) for i in ids], "patient_id long")


def test_readmission_flags_edge_cases(spark):
    flags = tl.readmission_flags(_encounters(spark), _patients(spark, [1, 2, 3, 4]))
    got = {r["encounter_id"]: (r["is_readmission_7day"], r["is_readmission_30day"], r["is_readmission_90day"])
           for r in flags.collect()}
    assert got == {c[0]: c[5] for c in CASES}


def test_unknown_patient_is_not_one_person(spark):
    t = tl.patient_timeline(_encounters(spark), _patients(spark, [1, 2, 4])).collect()
    for r in t:
        if r["encounter_id"] in (7, 8, 9):
            assert r["encounter_sequence_number"] is None and r["previous_encounter_key"] is None
            assert not r["is_first_visit"] and not r["is_readmission_30day"]


def test_sequence_and_previous(spark):
    t = {r["encounter_id"]: r for r in tl.patient_timeline(_encounters(spark), _patients(spark, [1, 2, 3, 4])).collect()}
    assert [t[i]["encounter_sequence_number"] for i in (4, 5, 6)] == [1, 2, 3]
    assert t[4]["is_first_visit"] and not t[5]["is_first_visit"]
    assert t[6]["previous_encounter_key"] == 5 and t[6]["days_since_last_encounter"] == 3
    assert t[1]["previous_encounter_key"] is None and t[1]["days_since_last_encounter"] is None


def test_pairs_and_both_rates(spark):
    enc = _encounters(spark)
    pairs = {(r[0], r[1]) for r in tl.readmission_pairs(enc, 30).select(
        "index_encounter_id", "readmit_encounter_id").collect()}
    assert pairs == {(1, 2), (7, 8), (7, 9), (10, 12)}
    providers = spark.createDataFrame([(100, 7)], "provider_id long, specialty_id int")
    specialties = spark.createDataFrame([(7, " Cardiology ")], "specialty_id int, specialty_name string")
    rate = rp.oltp_readmission_rate(enc, providers, specialties, 30).collect()
    assert [(r[0], r[1], r[2], float(r[3])) for r in rate] == [("Cardiology", 10, 3, 30.0)]
    flags = tl.readmission_flags(enc, _patients(spark, [1, 2, 3, 4]))
    later = (enc.where((F.col("encounter_type") == "Inpatient") & F.col("discharge_date").isNotNull())
             .join(flags, "encounter_id").where("is_readmission_30day").count())
    assert later == 3


def _brute_force(rows, known, days):
    """Rows are (id, patient, provider, type, admitted, discharged); loops over every pair."""
    out = {}
    by_patient = {}
    for r in rows:
        by_patient.setdefault(r[1], []).append(r)
    for pid, items in by_patient.items():
        items.sort(key=lambda r: (r[4], r[0]))
        for n, r in enumerate(items):
            if pid not in known:
                out[r[0]] = (None, None, False)
                continue
            prev = items[n - 1][0] if n else None
            ok = r[3] == "Inpatient" and any(
                o[3] == "Inpatient" and o[5] is not None and o[0] != r[0]
                and o[5] < r[4] <= o[5] + dt.timedelta(days=days) for o in items)
            out[r[0]] = (n + 1, prev, ok)
    return out


def test_random_timelines_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    base = dt.datetime(2023, 1, 1)
    for i in range(1, 400):
        pid = rng.choice([1, 1, 1, 2, 3, 4, 5])  # patient 1 holds many rows, several on the same day
        adm = base + dt.timedelta(days=rng.randint(0, 60), hours=rng.choice([0, 8, 8, 12]))
        kind = rng.choice(["Inpatient", "Inpatient", "ER"])
        dis = None if rng.random() < 0.1 else adm + dt.timedelta(hours=rng.choice([0, 4, 30, 24 * 30, 24 * 40]))
        rows.append((i, pid, 1, kind, adm, dis))
    enc = spark.createDataFrame(rows, ENC_SCHEMA)
    known = {1, 2, 3, 4}
    got = {r["encounter_id"]: (r["encounter_sequence_number"], r["previous_encounter_key"], r["is_readmission_30day"])
           for r in tl.patient_timeline(enc, _patients(spark, sorted(known))).collect()}
    assert got == _brute_force(rows, known, 30)
    pairs = tl.readmission_pairs(enc, 30).count()
    expected = sum(1 for a in rows for b in rows
                   if a[1] == b[1] and a[0] != b[0] and a[3] == b[3] == "Inpatient"
                   and a[5] is not None and a[5] < b[4] <= a[5] + dt.timedelta(days=30))
    assert pairs == expected
