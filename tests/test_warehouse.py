"""Whole-warehouse invariants, maintenance jobs and plan shapes on the smallest data set."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from carestar.operators import quality as q
from carestar.operators.keys import join_spread
from carestar.plans import aggregates as agg
from carestar.plans import jobs
from carestar.plans import reports as rp
from carestar.plans import warehouse as whs
from carestar.session import new_work_dir
from carestar.sources import read_sources
from carestar.streaming import encounter_feed as feed
from tests.compare import diff_rows


@pytest.fixture(scope="module")
def wh(spark, small):
    return whs.stored_warehouse(spark, small)


def test_checks_are_clean(wh):
    assert {r[1] for r in q.check_unknown_members(wh).collect()} == {1}
    assert {r[1] for r in q.check_foreign_keys(wh).collect()} == {0}
    assert {r[1] for r in q.check_unique_keys(wh).collect()} == {0}
    stats = q.table_stats(wh).collect()
    assert [r[0] for r in stats] == sorted(q.WAREHOUSE_TABLES)


def test_fact_laws(wh):
    fact, dx, px = wh["fact_encounters"], wh["bridge_encounter_diagnoses"], wh["bridge_encounter_procedures"]
    assert fact.count() == wh["staged_encounters"].count()
    sums = fact.agg(F.sum("diagnosis_count"), F.sum("procedure_count")).first()
    assert sums[0] == wh["staged_diagnoses"].count() and sums[1] == wh["staged_procedures"].count()
    assert fact.where("is_readmission_7day and not is_readmission_30day").count() == 0
    assert fact.where("is_readmission_30day and not is_readmission_90day").count() == 0
    pairs = agg.diagnosis_procedure_pairs(dx, px)
    expected = dx.groupBy("encounter_key").count().join(
        px.groupBy("encounter_key").count().withColumnRenamed("count", "p"), "encounter_key") \
        .agg(F.sum(F.col("count") * F.col("p"))).first()[0]
    assert pairs.count() == expected


def test_summary_rollup_equals_fact_totals(wh):
    rolled = agg.summary_rollup(wh["fact_encounters_monthly_summary"]).agg(
        F.sum("encounter_count"), F.sum("total_claim_amount"), F.sum("total_diagnoses"), F.sum("readmission_count")).first()
    direct = wh["fact_encounters"].agg(
        F.count(F.lit(1)), F.sum("claim_amount"), F.sum("diagnosis_count"), F.count_if("is_readmission_30day")).first()
    assert tuple(rolled) == tuple(direct)


def test_trend_and_allocation_laws(wh):
    day = agg.diagnosis_trend(wh["fact_encounters"], wh["bridge_encounter_diagnoses"], "day")
    month = agg.diagnosis_trend(wh["fact_encounters"], wh["bridge_encounter_diagnoses"], "month")
    by_month = day.groupBy(((F.col("period_key") / 100).cast("int") * 100 + 1).alias("period_key"), "diagnosis_id") \
        .agg(F.sum("encounter_count").alias("encounter_count"))
    assert diff_rows(by_month.collect(), month.collect()) == []
    alloc = rp.weighted_allocation(wh).groupBy("encounter_id").agg(F.sum("weight").alias("w"),
                                                                    F.sum("allocated_allowed").alias("a"))
    check = alloc.join(wh["fact_encounters"].select(F.col("encounter_key").alias("encounter_id"), "allowed_amount"),
                       "encounter_id")
    assert check.where((F.abs(F.col("w") - 1) > 1e-9) | (F.abs(F.col("a") - F.col("allowed_amount")) > 1e-6)).count() == 0


def test_summary_means_and_patient_days(spark):
    rows = [(1, 20240105, "1.25"), (2, 20240106, "1.25"), (3, 20240107, None)]
    fact = spark.createDataFrame(rows, "encounter_key long, date_key int, los string").selectExpr(
        "date_key", "1 as specialty_id", "1 as department_id", "'Inpatient' as encounter_type", "1 as specialty_key",
        "1 as department_key", "1 as encounter_type_key", "encounter_key as patient_key", "1 as provider_key",
        "cast(10 as decimal(12,2)) as claim_amount", "cast(0 as decimal(12,2)) as allowed_amount",
        "1 as diagnosis_count", "0 as procedure_count", "false as is_readmission_30day",
        "cast(los as decimal(10,2)) as length_of_stay_days")
    r = agg.monthly_summary(fact).first()
    assert r["avg_length_of_stay_days"] == decimal.Decimal("1.25") and r["total_patient_days"] == 3
    assert r["date_key"] == 20240101 and r["unique_patients"] == 3 and r["readmission_rate"] == 0


def test_refresh_and_emptied_month(spark, wh):
    path = f"{new_work_dir(spark, 'summary-test')}/summary"
    whs.write_table(wh["fact_encounters_monthly_summary"], path, ["date_key"])
    before = spark.read.parquet(path).where("date_key != 20200301").count()
    first = whs.refresh_month(spark, wh["fact_encounters"], path, 2020, 3).count()
    again = whs.refresh_month(spark, wh["fact_encounters"], path, 2020, 3).count()
    expected = agg.monthly_summary(wh["fact_encounters"]).where("date_key = 20200301").count()
    assert first == again == expected
    no_march = wh["fact_encounters"].where("month_key != 202003")
    assert whs.refresh_month(spark, no_march, path, 2020, 3).count() == 0
    assert spark.read.parquet(path).where("date_key != 20200301").count() == before


def test_archive_moves_each_row_once(spark, wh):
    folder = new_work_dir(spark, "archive-test")
    active, archive = f"{folder}/active", f"{folder}/archive"
    whs.write_partitioned_fact(spark, wh["fact_encounters"], active)
    moved = whs.archive_months(spark, active, archive, 202101)
    assert moved and whs.archive_months(spark, active, archive, 202101) == []
    report = {(r[0], r[1]): r[2] for r in whs.store_report(spark, active, archive).collect()}
    assert all((m < 202101) == (s == "archive") for m, s in report)
    assert sum(report.values()) == wh["fact_encounters"].count()


def test_stream_equals_staging(spark, small):
    enc = read_sources(spark, small, ["encounters"])["encounters"]
    folder = new_work_dir(spark, "feed-test")
    for lo, hi in ((0, 1000), (1001, 1600), (1601, 9999), (1001, 1600)):
        enc.where(F.col("batch_id").between(lo, hi)).coalesce(1).write.mode("append").parquet(f"{folder}/landing")
        feed.run_encounter_feed(spark, f"{folder}/landing", f"{folder}/current", f"{folder}/versions",
                                f"{folder}/checkpoint")
    got = feed.current_encounters(spark, f"{folder}/current")
    assert diff_rows(got.collect(), jobs.stage_encounters(spark, small).collect()) == []


def test_plans_prune_and_avoid_python(spark, wh):
    plan = rp.star_monthly_encounters(wh, 2020)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month_key" in plan and "month_key#" in plan
    staged = {name: wh[f"staged_{name}"] for name in whs.STAGED_TABLES}
    from carestar.operators import timeline as tl
    for df in (rp.star_revenue(wh, 2020), tl.readmission_flags(staged["encounters"], staged["patients"]),
               tl.readmission_pairs(staged["encounters"], 30)):
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_join_spread_with_a_dominant_key_and_missing_ones(spark):
    rows = spark.createDataFrame([(i, 7 if i % 2 else None if i % 4 else i) for i in range(400)], "row long, k int")
    members = spark.createDataFrame([(7, "seven"), (8, "eight")], "member int, name string")
    plain = rows.join(members, rows.k == members.member, "left")
    spread = join_spread(rows, members, "k", "member", "row")
    assert diff_rows(spread.select(plain.columns).collect(), plain.collect()) == []
    inner = join_spread(rows, members, "k", "member", "row", "inner")
    assert inner.count() == plain.where("name is not null").count()


def test_large_months_are_written_by_several_tasks(spark):
    path = f"{new_work_dir(spark, 'rebalance-test')}/months"
    rows = spark.range(200_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text"), F.lit(202001).alias("month_key"))
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1MB")
    try:
        whs.write_table(rows.repartition(8), path, ["month_key"], ["id"])
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", size)
    stored = spark.read.parquet(path)
    assert stored.count() == 200_000 and stored.select(F.input_file_name()).distinct().count() > 3


def test_late_rows_join_the_archived_months(spark):
    folder = new_work_dir(spark, "archive-merge-test")
    active, archive = f"{folder}/active", f"{folder}/archive"
    schema = "encounter_id long, v string, month_key int"
    whs.write_month_partitions(spark.createDataFrame([(1, "a", 202001), (2, "b", 202001), (3, "c", 202002), (4, "d", 202101)], schema), active)
    assert whs.archive_months(spark, active, archive, 202101) == [202001, 202002]
    # Made-up late rows: one new, one corrected, and one that moved to another month.
    whs.write_month_partitions(spark.createDataFrame([(9, "late", 202001), (2, "new", 202001), (3, "moved", 202001)], schema), active)
    assert whs.archive_months(spark, active, archive, 202101) == [202001]
    rows = sorted(tuple(r) for r in spark.read.parquet(archive).select("encounter_id", "v", "month_key").collect())
    assert rows == [(1, "a", 202001), (2, "new", 202001), (3, "moved", 202001), (9, "late", 202001)]
    assert [r[0] for r in spark.read.parquet(active).select("encounter_id").collect()] == [4]


def test_calendar_follows_admissions_and_discharges(spark):
    visits = spark.sql("select timestamp_ntz'2026-02-03 10:00' encounter_date, timestamp_ntz'2027-01-02 10:00' discharge_date")
    assert whs.calendar_for(visits) == ("2018-01-01", "2027-12-31")
    assert whs.calendar_for(visits.limit(0)) == ("2018-01-01", "2025-12-31")


def test_approximate_patients_within_bounds(spark, wh):
    approx = rp.approx_monthly_unique_patients(wh)
    exact = (wh["fact_encounters"].join(F.broadcast(wh["dim_date"].select("date_key", "year", "month")), "date_key")
             .join(F.broadcast(wh["dim_specialty"].select("specialty_key", "specialty_name")), "specialty_key")
             .groupBy("year", "month", "specialty_name").agg(F.count_distinct("patient_key").alias("exact")))
    both = approx.join(exact, ["year", "month", "specialty_name"], "full").collect()
    assert all(r["exact"] is not None and r["approx_unique_patients"] is not None for r in both)
    errors = [abs(r["approx_unique_patients"] - r["exact"]) / r["exact"] for r in both]
    assert max(errors) <= 0.15 and sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)


def test_partitioned_fact_round_trip_and_month_rewrite(spark, wh):
    fact = wh["fact_encounters"]
    path = f"{new_work_dir(spark, 'partition-test')}/fact"
    whs.write_partitioned_fact(spark, fact, path)
    before = {r[0]: r[1] for r in spark.read.parquet(path).groupBy("month_key").count().collect()}
    month = sorted(before)[len(before) // 2]
    whs.rewrite_fact_month(spark, fact.where(F.col("encounter_id") % 2 == 0), path, month)
    after = {r[0]: r[1] for r in spark.read.parquet(path).groupBy("month_key").count().collect()}
    assert {m: c for m, c in after.items() if m != month} == {m: c for m, c in before.items() if m != month}
    assert after[month] == fact.where((F.col("month_key") == month) & (F.col("encounter_id") % 2 == 0)).count()
    whs.rewrite_fact_month(spark, fact, path, month)
    back = spark.read.parquet(path).select("encounter_id", "date_key", "month_key")
    assert diff_rows(back.collect(), fact.select("encounter_id", "date_key", "month_key").collect()) == []
    assert back.where(F.col("month_key") != (F.col("date_key") / 100).cast("int")).count() == 0


def test_seeding_job_and_rerun_of_the_build(spark, small):
    assert {r[1] for r in jobs.seed_unknown_members(spark, small).collect()} == {1}
    src = read_sources(spark, small)
    target = new_work_dir(spark, "rebuild-test")
    first = whs.write_warehouse(spark, src, target)
    snapshot = {name: sorted(map(tuple, first[name].drop(*whs.AUDIT_COLUMNS).collect()), key=str)
                for name in q.WAREHOUSE_TABLES if name != "fact_encounters_monthly_summary"}
    again = whs.write_warehouse(spark, src, target)
    for name, rows in snapshot.items():
        assert sorted(map(tuple, again[name].drop(*whs.AUDIT_COLUMNS).collect()), key=str) == rows, name


def test_cohort_rules_on_built_rows(spark):
    # Made-up diagnosis catalog, bridge and fact rows.
    wh = {
        "dim_diagnosis": spark.createDataFrame([(1, " a01.1 "), (2, "B02"), (3, "A01.1")], "diagnosis_key int, icd10_code string"),
        "bridge_encounter_diagnoses": spark.createDataFrame(
            [(10, 1), (10, 2), (11, 3), (11, 2), (12, 2), (13, 1)], "encounter_key long, diagnosis_key int"),
        "fact_encounters": spark.createDataFrame(
            [(10, 10, 5, 20240101), (11, 11, -1, 20240102), (12, 12, 6, 20240103), (13, 13, 7, 20240104)],
            "encounter_key long, encounter_id long, patient_id long, date_key int"),
    }
    got = sorted(r[0] for r in rp.diagnosis_cohort(wh, ["A01.1 ", "b02", "B02"]).collect())
    assert got == [10, 11]
    assert rp.diagnosis_cohort(wh, ["A01.1", "Z99"]).count() == 0
    with pytest.raises(ValueError):
        rp.diagnosis_cohort(wh, [])
