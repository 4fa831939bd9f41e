"""Patient timelines: visit sequence, previous encounter, readmission flags and pairs.

Order-dependent work per patient is split by (patient, admission day), so a
patient with a very long history is spread over many tasks instead of one:

1. every encounter is an *admission event* on its admission day, and every
   discharged inpatient stay is also a *discharge event* on its discharge day;
2. one aggregation per (patient, day) gives the day's admission count, last
   admission and latest discharge; a window over those day rows (at most one
   per calendar day, so bounded by the calendar, not by the data) carries the
   totals of all earlier days;
3. a window per (patient, day) finishes the order inside the day.

The readmission rule is an as-of lookup: an inpatient admission at ``t`` is an
N-day readmission when the latest earlier inpatient discharge ``d < t`` of the
same patient satisfies ``t <= d + N days``. Admissions sort before discharges
at the same instant, so an admission at the very moment of a discharge does
not count. Open stays and stays inside a long stay need no special case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestar.session import shared_dir

READMISSION_WINDOWS = (7, 30, 90)
INPATIENT = "Inpatient"
ADMISSION, INPATIENT_ADMISSION, DISCHARGE = 0, 1, 2

TIMELINE_COLUMNS = ["encounter_id", "encounter_sequence_number", "is_first_visit", "previous_encounter_key",
                    "days_since_last_encounter"] + [f"is_readmission_{n}day" for n in READMISSION_WINDOWS]


def _days(n: int):
    return F.make_dt_interval(F.lit(n))


def patient_timeline(staged_encounters: DataFrame, known_patients: DataFrame,
                     windows=READMISSION_WINDOWS) -> DataFrame:
    """Timeline columns for every staged encounter.

    Encounters of patients missing from ``known_patients`` are not one person:
    their sequence and previous encounter are NULL and their flags false.
    """
    enc = staged_encounters.select("encounter_id", "patient_id", "encounter_type", "encounter_date", "discharge_date")
    # One left join marks known patients. The marked rows are checkpointed to
    # the shared folder, so the branches below (admissions, discharges, the
    # per-day carry, unknown patients) read them once instead of each
    # repeating the scan and the join.
    ids = known_patients.select("patient_id").distinct().withColumn("_known", F.lit(True))
    shared_dir(enc.sparkSession)
    marked = enc.join(ids, "patient_id", "left").checkpoint()
    known = marked.where(F.col("_known")).drop("_known")
    inpatient = F.coalesce(F.col("encounter_type") == INPATIENT, F.lit(False))
    admissions = known.select(
        "patient_id", F.to_date("encounter_date").alias("day"), F.col("encounter_date").alias("t"),
        F.when(inpatient, F.lit(INPATIENT_ADMISSION)).otherwise(F.lit(ADMISSION)).alias("kind"), "encounter_id")
    discharges = known.where(inpatient & F.col("discharge_date").isNotNull()).select(
        "patient_id", F.to_date("discharge_date").alias("day"), F.col("discharge_date").alias("t"),
        F.lit(DISCHARGE).alias("kind"), "encounter_id")
    # Both the day's totals and the order inside the day use this one shuffle, for they need the same columns.
    events = (admissions.unionByName(discharges).where(F.col("patient_id").isNotNull() & F.col("day").isNotNull())
              .repartition("patient_id", "day"))
    is_adm = F.col("kind") != DISCHARGE
    discharged = F.when(~is_adm, F.col("t"))
    adm_point = F.when(is_adm, F.struct(F.col("t").alias("t"), F.col("encounter_id").alias("id")))

    daily = events.groupBy("patient_id", "day").agg(
        F.count_if(is_adm).alias("n_adm"), F.max(adm_point).alias("last_adm"), F.max(discharged).alias("max_d"))
    earlier = Window.partitionBy("patient_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carry = daily.select(
        "patient_id", "day",
        F.coalesce(F.sum("n_adm").over(earlier), F.lit(0)).alias("before_n"),
        F.max("last_adm").over(earlier).alias("before_last"),
        F.max("max_d").over(earlier).alias("before_d"))

    in_day = Window.partitionBy("patient_id", "day").orderBy("t", ~is_adm, "encounter_id")
    upto = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = in_day.rowsBetween(Window.unboundedPreceding, -1)
    within = events.select(
        "patient_id", "day", "t", "kind", "encounter_id", (F.col("kind") == INPATIENT_ADMISSION).alias("is_ip"),
        F.sum(is_adm.cast("int")).over(upto).alias("n_in_day"),
        F.max(adm_point).over(before).alias("prev_in_day"),
        F.max(discharged).over(upto).alias("d_in_day")).where(is_adm)

    joined = within.join(carry, ["patient_id", "day"])
    prev = F.coalesce(F.col("prev_in_day"), F.col("before_last"))
    last_d = F.greatest(F.col("d_in_day"), F.col("before_d"))
    seq = (F.col("before_n") + F.col("n_in_day")).cast("int")
    flags = [F.coalesce(F.col("is_ip") & (F.col("t") <= last_d + _days(n)), F.lit(False)).alias(f"is_readmission_{n}day")
             for n in windows]
    timeline = joined.select(
        "encounter_id", seq.alias("encounter_sequence_number"), (seq == 1).alias("is_first_visit"),
        prev["id"].alias("previous_encounter_key"),
        F.datediff(F.to_date("t"), F.to_date(prev["t"])).alias("days_since_last_encounter"),
        *flags)
    unknown = marked.where(F.col("_known").isNull()).select(
        "encounter_id", F.lit(None).cast("int").alias("encounter_sequence_number"),
        F.lit(False).alias("is_first_visit"), F.lit(None).cast("long").alias("previous_encounter_key"),
        F.lit(None).cast("int").alias("days_since_last_encounter"),
        *[F.lit(False).alias(f"is_readmission_{n}day") for n in windows])
    return timeline.unionByName(unknown)


def visit_sequence(staged_encounters: DataFrame, staged_patients: DataFrame) -> DataFrame:
    t = patient_timeline(staged_encounters, staged_patients)
    return staged_encounters.select("encounter_id", "patient_id").join(t, "encounter_id").select(
        "encounter_id", "patient_id", "encounter_sequence_number", "is_first_visit")


def previous_encounter(staged_encounters: DataFrame, staged_patients: DataFrame) -> DataFrame:
    return patient_timeline(staged_encounters, staged_patients).select(
        "encounter_id", "previous_encounter_key", "days_since_last_encounter")


def readmission_flags(staged_encounters: DataFrame, staged_patients: DataFrame) -> DataFrame:
    return patient_timeline(staged_encounters, staged_patients).select(
        "encounter_id", *[f"is_readmission_{n}day" for n in READMISSION_WINDOWS])


def readmission_pairs(staged_encounters: DataFrame, days: int = 30) -> DataFrame:
    """Every (index stay, readmission) pair of one patient within ``days`` of discharge.

    A band join: both sides carry a bucket of ``days + 1`` calendar days; a
    readmission can only fall in the discharge's bucket or the next one, so the
    index side is written into both and the join is an equi-join on (patient,
    bucket) plus the exact timestamp condition. Only stays close in time are
    ever compared, never all stays of a patient.
    """
    width = days + 1
    ip = staged_encounters.where(F.col("encounter_type") == INPATIENT)
    bucket = lambda c: F.floor(F.unix_date(F.to_date(c)) / width).cast("long")
    index = ip.where(F.col("discharge_date").isNotNull()).select(
        "patient_id", F.col("encounter_id").alias("index_encounter_id"),
        F.col("discharge_date").alias("index_discharge_date"),
        F.explode(F.array(bucket("discharge_date"), bucket("discharge_date") + 1)).alias("_bucket"))
    readmit = ip.select(
        "patient_id", F.col("encounter_id").alias("readmit_encounter_id"),
        F.col("encounter_date").alias("readmit_date"), bucket("encounter_date").alias("_bucket"))
    cond = ((F.col("index_discharge_date") < F.col("readmit_date"))
            & (F.col("readmit_date") <= F.col("index_discharge_date") + _days(days))
            & (F.col("index_encounter_id") != F.col("readmit_encounter_id")))
    return index.join(readmit, ["patient_id", "_bucket"]).where(cond).select(
        "index_encounter_id", "readmit_encounter_id", "patient_id", "index_discharge_date", "readmit_date",
        F.datediff(F.to_date("readmit_date"), F.to_date("index_discharge_date")).alias("days_to_readmit"))
