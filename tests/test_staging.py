"""Staging rules on small made-up extracts with copies, late versions and messy text."""

import datetime as dt

from carestar.operators import staging as st

ENC = ("encounter_id long, patient_id long, provider_id long, department_id int, encounter_type string, "
       "encounter_date timestamp_ntz, discharge_date timestamp_ntz, wait_time_minutes int, "
       "is_planned_readmission boolean, had_complication boolean, source_system string, batch_id int, "
       "updated_at timestamp_ntz")


def t(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


def test_latest_version_wins_whatever_the_arrival(spark):
    # Encounter versions made up for the test, including a late older one and a copy.
    rows = [
        (1, 10, 5, 10, " inpatient", t(1), None, 3, None, None, "EHR", 1, t(1)),
        (1, 10, 5, 10, "Inpatient", t(1), t(3), 3, None, None, "EHR", 3, t(3)),
        (1, 10, 5, 10, "E.R.", t(1), t(2), 3, None, None, "EHR", 9, t(2)),   # late and older
        (1, 10, 5, 10, "Inpatient", t(1), t(3), 3, None, None, "EHR", 3, t(3)),  # copy
        (2, 11, None, None, "Observation", t(5), t(4), None, None, None, "EHR", 5, t(5)),
    ]
    out = {r["encounter_id"]: r for r in st.stage_encounters(spark.createDataFrame(rows, ENC)).collect()}
    assert out[1]["discharge_date"] == t(3) and out[1]["version_count"] == 3 and out[1]["encounter_type"] == "Inpatient"
    assert out[2]["encounter_type"] == "Unknown" and out[2]["discharge_invalid"] and out[2]["discharge_date"] is None


def test_links_get_sequences_after_the_largest_given(spark):
    links = spark.createDataFrame([
        (1, 30, None, " y", t(1)), (1, 20, None, "X", t(1)), (1, 10, 2, "N", t(1)), (1, 10, 2, "N", t(1)),
        (1, 40, 1, "w", t(1)), (1, 40, 1, "U", t(2)), (2, 50, None, None, t(1)), (3, 60, 1, "Y", t(1)),
    ], "encounter_id long, diagnosis_id int, diagnosis_sequence int, present_on_admission string, "
       "recorded_at timestamp_ntz")
    enc = spark.createDataFrame([(1,), (2,)], "encounter_id long")
    got = sorted(tuple(r) for r in st.stage_encounter_diagnoses(links, enc).collect())
    assert got == [(1, 10, 2, "N", t(1)), (1, 20, 3, None, t(1)), (1, 30, 4, "Y", t(1)),
                   (1, 40, 1, "U", t(2)), (2, 50, 1, None, t(1))]


def test_claim_choice_and_status_text(spark):
    # Claims made up for the test; claim 5 belongs to no encounter.
    bills = spark.createDataFrame([
        (1, 1, "100.00", " paid ", t(1)), (2, 1, "90.00", "Rejected", t(2)), (3, 1, "80.00", "PENDING", t(2)),
        (4, 2, "0.00", None, t(1)), (5, 9, "5.00", "Paid", t(1)),
    ], "claim_id long, encounter_id long, amount string, claim_status string, submitted_at timestamp_ntz")
    bills = bills.selectExpr("claim_id", "encounter_id", "cast(amount as decimal(12,2)) as claim_amount",
                             "cast(null as decimal(12,2)) as allowed_amount",
                             "cast(null as decimal(12,2)) as patient_responsibility",
                             "cast(null as decimal(12,2)) as insurance_payment", "claim_status",
                             "cast(null as date) as claim_date", "cast(null as date) as payment_date", "submitted_at")
    enc = spark.createDataFrame([(1,), (2,)], "encounter_id long")
    staged, orphans = st.split_billing(bills, enc)
    got = {r["encounter_id"]: (r["claim_id"], r["claim_status"], r["claim_count"]) for r in staged.collect()}
    assert got == {1: (3, "Pending", 3), 2: (4, None, 1)}
    assert [r["claim_id"] for r in orphans.collect()] == [5]


def test_credentials_and_gender(spark):
    # Provider rows and names made up for the test.
    prov = spark.createDataFrame([(1, "M.D.", t(1)), (1, "md ", t(2)), (2, " Do", t(1))],
                                 "provider_id long, credential string, updated_at timestamp_ntz")
    prov = prov.selectExpr("provider_id", "null as npi", "' Ann ' as first_name", "'Lee' as last_name", "credential",
                           "1 as specialty_id", "10 as department_id", "null as provider_type", "true as is_active",
                           "cast(null as date) as hire_date", "null as email", "null as phone",
                           "cast(updated_at as timestamp) as updated_at")
    got = {r["provider_id"]: (r["credential"], r["first_name"]) for r in st.stage_providers(prov).collect()}
    assert got == {1: ("MD", "Ann"), 2: ("DO", "Ann")}


def test_stay_length_ignores_the_session_time_zone(spark):
    from carestar.operators.facts import length_of_stay
    # A made-up stay across the United States' spring clock change (02:00 -> 03:00 on 10 March 2024).
    enc = spark.createDataFrame([(1, dt.datetime(2024, 3, 10, 1, 0), dt.datetime(2024, 3, 10, 4, 30))],
                                "encounter_id long, encounter_date timestamp_ntz, discharge_date timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            r = length_of_stay(enc).first()
            assert (r["length_of_stay_hours"], str(r["length_of_stay_days"])) == (3, "0.15")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
