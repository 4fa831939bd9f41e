"""How often rows are shuffled, and what is sent to every executor: both decide how far a load scales."""

import pytest
from pyspark.sql import functions as F

from carestar.operators import staging as st
from carestar.operators.timeline import patient_timeline
from carestar.plans.aggregates import monthly_summary
from carestar.plans.warehouse import DIMENSIONS, STAGED_TABLES, archive_months, build_facts, stored_warehouse, write_partitioned_fact
from carestar.session import measured_joins, new_work_dir
from carestar.sources import read_source
from carestar.sources.tables import read_bucketed, write_bucketed
from carestar.streaming.encounter_feed import merge_versions

MEASURED = "spark.sql.adaptive.autoBroadcastJoinThreshold"
PLANNED = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture(scope="module")
def wh(spark, small):
    return stored_warehouse(spark, small)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_shuffles_encounters_once(spark, small):
    staged = st.stage_encounters(read_source(spark, small, "encounters"))
    assert plan(staged).count("Exchange hashpartitioning") == 1


def test_facts_are_not_shuffled_by_patient_or_provider(spark, wh):
    with measured_joins(spark):
        fact = build_facts({name: wh[f"staged_{name}"] for name in STAGED_TABLES}, {name: wh[name] for name in DIMENSIONS})["fact_encounters"]
        text = plan(fact)
    lines = text.splitlines()
    for k, line in enumerate(lines):
        if "Exchange hashpartitioning(patient_id" in line or "Exchange hashpartitioning(provider_id" in line:
            assert "source_system" not in lines[k + 1]


def test_facts_read_diagnosis_links_once(spark, wh):
    tables = {name: wh[f"staged_{name}"] for name in STAGED_TABLES}
    tables["diagnoses"] = tables["diagnoses"].where(F.col("encounter_id") > -12345)
    text = plan(build_facts(tables, {name: wh[name] for name in DIMENSIONS})["fact_encounters"])
    assert sum("FileScan" in line and "-12345" in line for line in text.splitlines()) == 1


def test_summary_does_not_repeat_facts_to_count_members(spark, wh):
    assert "Expand" not in plan(monthly_summary(wh["fact_encounters"]))


def test_timeline_shuffles_events_by_day_once(spark, wh):
    timeline = patient_timeline(wh["staged_encounters"], wh["staged_patients"])
    timeline.collect()
    assert "ReusedExchange" in plan(timeline)


def test_archiving_stored_months_copies_them_unchanged(spark, wh):
    folder = new_work_dir(spark, "archive-copy-test")
    fact = wh["fact_encounters"]
    write_partitioned_fact(spark, fact, f"{folder}/active", gathered=True)
    archive_months(spark, f"{folder}/active", f"{folder}/archive", 202101)
    both = spark.read.parquet(f"{folder}/archive").unionByName(spark.read.parquet(f"{folder}/active"))
    assert both.exceptAll(fact.select(*both.columns)).isEmpty() and both.count() == fact.count()


def test_only_measured_tables_are_broadcast(spark):
    path = f"{new_work_dir(spark, 'measured-test')}/ids"
    spark.range(1000).write.parquet(path)
    ids, limit = spark.read.parquet(path), spark.conf.get(PLANNED)
    with measured_joins(spark):
        assert "BroadcastHashJoin" not in plan(ids.join(ids.select("id"), "id"))
        assert "BroadcastHashJoin" in plan(ids.join(F.broadcast(ids.select("id")), "id"))
        assert spark.conf.get(MEASURED) == limit
    assert spark.conf.get(PLANNED) == limit and spark.conf.get(MEASURED, None) is None


def test_staged_tables_are_joined_and_grouped_by_encounter_without_a_shuffle(spark, wh):
    claims, links = wh["staged_claims"], wh["staged_diagnoses"]
    assert "Exchange" not in plan(claims.hint("merge").join(wh["staged_encounters"], "encounter_id"))
    assert "Exchange" not in plan(links.groupBy("encounter_id").count().hint("merge").join(claims, "encounter_id"))


def test_feed_shuffles_the_new_rows_and_not_the_table(spark, small):
    rows = read_source(spark, small, "encounters")
    folder = new_work_dir(spark, "feed-shuffle-test")
    write_bucketed(merge_versions(rows.where("batch_id <= 1000"), None, 5), f"{folder}/current", "encounter_id", 5)
    current = read_bucketed(spark, f"{folder}/current", "encounter_id", 5)
    merged = merge_versions(rows.where("batch_id > 1000"), current, 5)
    assert plan(merged).count("Exchange") == 1
    staged = st.stage_encounters(rows)
    merged = merged.select(*staged.columns)
    assert merged.exceptAll(staged).isEmpty() and merged.count() == staged.count()
