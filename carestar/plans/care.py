"""Reports on patients and beds: episodes of care, nightly census, patient profiles and comorbidity."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carestar.functions.expressions import UNKNOWN_KEY, percent
from carestar.operators.keys import join_spread
from carestar.operators.timeline import INPATIENT
from carestar.session import shared_dir

TOTAL = T.DecimalType(22, 2)


def inpatient_episodes(fact: DataFrame, days: int = 30) -> DataFrame:
    """Inpatient stays that follow within ``days`` of the latest discharge so far, chained into episodes.

    A patient's history is split by day. Day rows, of which a patient has at most one for each day
    of the calendar, carry the latest end and the number of episodes so far; the order inside a
    day is worked out on its own.
    """
    stays = fact.where((F.col("encounter_type") == INPATIENT) & (F.col("patient_id") != UNKNOWN_KEY)).select(
        "patient_id", "encounter_id", "specialty_id", F.col("encounter_date").alias("start"),
        F.coalesce("discharge_date", "encounter_date").alias("end"), "allowed_amount", F.to_date("encounter_date").alias("day"))
    earlier_days = Window.partitionBy("patient_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    in_day = Window.partitionBy("patient_id", "day").orderBy("start", "encounter_id")

    ends = stays.groupBy("patient_id", "day").agg(F.max("end").alias("end")).select(
        "patient_id", "day", F.max("end").over(earlier_days).alias("end_before"))
    latest = F.greatest("end_before", F.max("end").over(in_day.rowsBetween(Window.unboundedPreceding, -1)))
    opens = latest.isNull() | (F.col("start") > latest + F.make_dt_interval(F.lit(days)))
    marked = stays.join(ends, ["patient_id", "day"]).withColumn("opens", opens.cast("int"))

    opened = marked.groupBy("patient_id", "day").agg(F.sum("opens").alias("opened")).select(
        "patient_id", "day", F.coalesce(F.sum("opened").over(earlier_days), F.lit(0)).alias("opened_before"))
    number = F.col("opened_before") + F.sum("opens").over(in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    numbered = marked.join(opened, ["patient_id", "day"]).withColumn("episode_number", number.cast("int"))
    return (numbered.groupBy("patient_id", "episode_number")
            .agg(F.min(F.struct("start", "encounter_id", "specialty_id")).alias("first"), F.max("end").alias("episode_end"),
                 F.count("*").alias("stay_count"), F.sum("allowed_amount").cast(TOTAL).alias("total_allowed"))
            .select("patient_id", "episode_number", F.col("first.encounter_id").alias("first_encounter_id"), "first.specialty_id",
                    F.col("first.start").alias("episode_start"), "episode_end", "stay_count", "total_allowed"))


def department_daily_census(fact: DataFrame, dim_department: DataFrame) -> DataFrame:
    """Inpatients in each department every night, beside its capacity.

    A stay counts one in and one out, however long it is. Running sums over the days with such
    events give the census, which holds until the department's next event.
    """
    stays = fact.where((F.col("encounter_type") == INPATIENT) & F.col("discharge_date").isNotNull())
    events = F.array(F.struct(F.to_date("encounter_date").alias("day"), F.lit(1).alias("arrives")),
                     F.struct(F.to_date("discharge_date").alias("day"), F.lit(0).alias("arrives")))
    daily = stays.select("department_id", F.explode(events).alias("e")).groupBy("department_id", "e.day").agg(
        F.sum("e.arrives").alias("admissions"), F.sum(1 - F.col("e.arrives")).alias("discharges"))
    # At most one row for each department and day of the calendar.
    by_day = Window.partitionBy("department_id").orderBy("day")
    census = F.sum(F.col("admissions") - F.col("discharges")).over(by_day)
    until = F.when(F.col("census") > 0, F.date_sub("next", 1)).otherwise(F.col("day"))
    nights = (daily.withColumns({"census": census, "next": F.lead("day").over(by_day)})
              .withColumn("calendar_date", F.explode(F.sequence("day", F.coalesce(until, "day")))))
    on_day = lambda c: F.when(F.col("calendar_date") == F.col("day"), F.col(c)).otherwise(0).alias(c)
    beds = F.broadcast(dim_department.where(F.col("department_id") != UNKNOWN_KEY).select("department_id", "capacity"))
    return nights.join(beds, "department_id", "left").select(
        "calendar_date", "department_id", on_day("admissions"), on_day("discharges"), "census", "capacity",
        percent("census", "capacity", 2, 12).alias("occupancy_pct"))


def _chronic_conditions(wh: dict[str, DataFrame]) -> DataFrame:
    """Distinct chronic diagnoses of each known patient, from all their encounters."""
    chronic = F.broadcast(wh["dim_diagnosis"].where("is_chronic").select("diagnosis_key"))
    links = wh["bridge_encounter_diagnoses"].select("encounter_key", "diagnosis_key", "diagnosis_id").join(chronic, "diagnosis_key", "left_semi")
    known = wh["fact_encounters"].where(F.col("patient_id") != UNKNOWN_KEY).select("encounter_key", "patient_id")
    return links.join(known, "encounter_key").select("patient_id", "diagnosis_id").distinct()


def chronic_comorbidity(wh: dict[str, DataFrame]) -> DataFrame:
    """Pairs of chronic conditions of the same patients, and their ``lift`` over what chance would give.

    Each patient's conditions are distinct before they are paired, and pairs are summed up in
    every task before they are shuffled.
    """
    had = _chronic_conditions(wh)
    patients = wh["fact_encounters"].where(F.col("patient_id") != UNKNOWN_KEY).agg(F.count_distinct("patient_id")).first()[0]
    # One row for each condition of the fixed catalog.
    each = had.groupBy("diagnosis_id").agg(F.count("*").alias("patients"))
    one, other = (had.select("patient_id", F.col("diagnosis_id").alias(f"diagnosis_id_{x}")) for x in "ab")
    pairs = one.join(other, "patient_id").where("diagnosis_id_a < diagnosis_id_b").groupBy("diagnosis_id_a", "diagnosis_id_b").agg(
        F.count("*").alias("patients_both"))
    for x in "ab":
        pairs = pairs.join(F.broadcast(each.select(F.col("diagnosis_id").alias(f"diagnosis_id_{x}"), F.col("patients").alias(f"patients_{x}"))),
                           f"diagnosis_id_{x}")
    lift = F.col("patients_both").cast("double") * patients / (F.col("patients_a").cast("double") * F.col("patients_b"))
    return pairs.select("diagnosis_id_a", "diagnosis_id_b", "patients_both", "patients_a", "patients_b", lift.alias("lift"))


def _running_totals(profiles: DataFrame) -> DataFrame:
    """For each ``total_allowed``: its rank from the top, and the sum of all totals that reach it.

    Totals are sorted in ranges. Only the size and sum of each range go to the Spark driver, which
    turns them into what precedes the range; the rest is worked out inside the ranges.
    """
    spark = profiles.sparkSession
    shared_dir(spark)
    totals = profiles.groupBy("total_allowed").agg(F.count("*").alias("n"), F.sum("total_allowed").alias("sum"))
    ranges = totals.repartitionByRange(F.desc("total_allowed")).withColumn("range", F.spark_partition_id()).checkpoint()
    before, rows = [0, Decimal(0)], []
    for r in ranges.groupBy("range").agg(F.sum("n").alias("n"), F.sum("sum").alias("sum")).orderBy("range").collect():
        rows.append((r["range"], *before))
        before = [before[0] + r["n"], before[1] + r["sum"]]
    offsets = F.broadcast(spark.createDataFrame(rows, "range int, n_before long, sum_before decimal(38,2)"))
    w = Window.partitionBy("range").orderBy(F.desc("total_allowed"))
    return ranges.join(offsets, "range").select(
        F.col("total_allowed").alias("total"), (F.col("n_before") + F.sum("n").over(w) - F.col("n") + 1).alias("cost_rank"),
        percent((F.col("sum_before") + F.sum("sum").over(w)).cast("decimal(38,2)"), F.lit(before[1]).cast("decimal(38,2)"), 2, 12).alias("cumulative_pct"))


def patient_utilization(wh: dict[str, DataFrame]) -> DataFrame:
    """One profile for each known patient, ranked by cost, with the share of all cost down to that rank."""
    known = wh["fact_encounters"].where(F.col("patient_id") != UNKNOWN_KEY)
    inpatient = F.col("encounter_type") == INPATIENT
    profiles = known.groupBy("patient_id").agg(
        F.count("*").alias("encounter_count"), F.count_if(inpatient).alias("inpatient_count"), F.count_if(F.col("encounter_type") == "ER").alias("er_count"),
        F.to_date(F.min("encounter_date")).alias("first_date"), F.to_date(F.max("encounter_date")).alias("last_date"),
        F.count_if("is_readmission_30day").alias("readmission_count"),
        F.coalesce(F.sum(F.when(inpatient, F.col("length_of_stay_days"))), F.lit(0)).cast(TOTAL).alias("inpatient_days"),
        F.sum("allowed_amount").cast(TOTAL).alias("total_allowed"))
    chronic = _chronic_conditions(wh).groupBy("patient_id").agg(F.count("*").alias("chronic_count"))
    profiles = profiles.join(chronic, "patient_id", "left").withColumn("chronic_count", F.coalesce("chronic_count", F.lit(0)))
    # Many patients share a total, such as 0.00, so their rows are spread over several tasks.
    ranked = join_spread(profiles, _running_totals(profiles), "total_allowed", "total", "patient_id", "inner")
    return ranked.select("patient_id", "encounter_count", "inpatient_count", "er_count", "first_date", "last_date", "readmission_count",
                         "inpatient_days", "chronic_count", "total_allowed", "cost_rank", "cumulative_pct")
