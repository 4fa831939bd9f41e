"""Whole-warehouse jobs: stage, build, write, reopen, refresh and archive.

Tables are Parquet folders under one warehouse root. Each stage is written
before the next reads it, which cuts the lineage (no stage is recomputed by
the stages after it) and makes a rerun after a stop start from stored inputs.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carestar.operators import staging as st
from carestar.operators.bridges import build_diagnosis_bridge, build_procedure_bridge
from carestar.operators.dimensions import (
    CALENDAR_END, CALENDAR_START, calendar_bounds,
    build_dim_date, build_dim_department, build_dim_diagnosis, build_dim_encounter_type, build_dim_patient,
    build_dim_procedure, build_dim_provider, build_dim_specialty,
)
from carestar.operators.facts import STORED_FACT_COLUMNS, build_fact
from carestar.functions.expressions import month_key
from carestar.operators.quality import WAREHOUSE_TABLES, table_stats
from carestar.plans.aggregates import monthly_summary
from carestar.session import new_work_dir
from carestar.sources.tables import read_sources, write_bucketed, write_table

DIMENSIONS = WAREHOUSE_TABLES[:8]
STAGED_TABLES = ["encounters", "patients", "providers", "claims", "orphan_claims", "diagnoses", "procedures"]
#: Staged tables that facts join by encounter.
BY_ENCOUNTER = ["staged_encounters", "staged_claims", "staged_diagnoses", "staged_procedures"]
AUDIT_COLUMNS = ["etl_batch_id", "etl_loaded_date", "etl_updated_date"]
DEFAULT_AS_OF = "2025-01-01"


def stage_sources(src: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Staged (deduplicated, current, normalized) versions of the extracts."""
    enc = st.stage_encounters(src["encounters"])
    return {"encounters": enc, **stage_details(src, enc)}


def stage_details(src: dict[str, DataFrame], enc: DataFrame) -> dict[str, DataFrame]:
    """The staged extracts besides the encounters, for the staged encounters ``enc``."""
    claims, orphans = st.split_billing(src["billing"], enc)
    return {
        "patients": st.stage_patients(src["patients"]),
        "providers": st.stage_providers(src["providers"]),
        "claims": claims,
        "orphan_claims": orphans,
        "diagnoses": st.stage_encounter_diagnoses(src["encounter_diagnoses"], enc),
        "procedures": st.stage_encounter_procedures(src["encounter_procedures"], enc),
    }


CONCURRENT_JOBS = 8


def run_concurrently(tasks: dict[str, callable]) -> dict:
    """Run independent Spark actions from a few threads of the Spark driver.

    Small tables leave most executor cores idle while one of them is written;
    submitting several independent jobs at once keeps the cluster busy.
    """
    with ThreadPoolExecutor(max_workers=CONCURRENT_JOBS) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def store(spark: SparkSession, tables: dict[str, DataFrame], folder: str,
          partitioned: dict[str, tuple[list[str], list[str]]] | None = None) -> dict[str, DataFrame]:
    """Write each table to ``folder/name`` (independent tables at once) and return them read back."""
    partitioned = partitioned or {}

    def writer(name: str, df: DataFrame):
        def run():
            parts, order = partitioned.get(name, (None, None))
            write_table(df, f"{folder}/{name}", parts, order)
            return spark.read.parquet(f"{folder}/{name}")
        return run

    return run_concurrently({name: writer(name, df) for name, df in tables.items()})


def catalog_dimensions(spark: SparkSession, src: dict[str, DataFrame]) -> dict[str, Callable[[], DataFrame]]:
    """How to build the dimensions that come from fixed catalogs."""
    return {
        "dim_specialty": lambda: build_dim_specialty(src["specialties"]),
        "dim_department": lambda: build_dim_department(src["departments"]),
        "dim_encounter_type": lambda: build_dim_encounter_type(spark),
        "dim_diagnosis": lambda: build_dim_diagnosis(src["diagnosis_codes"], src["code_ranges"]),
        "dim_procedure": lambda: build_dim_procedure(src["procedure_codes"], src["code_ranges"]),
    }


def build_dimensions(spark: SparkSession, src: dict[str, DataFrame], staged: dict[str, DataFrame],
                     as_of: str = DEFAULT_AS_OF,
                     calendar: tuple[str, str] = (CALENDAR_START, CALENDAR_END)) -> dict[str, DataFrame]:
    """The eight dimensions; their keys are numbered concurrently."""
    dims = run_concurrently(catalog_dimensions(spark, src) | {
        "dim_date": lambda: build_dim_date(spark, src["holiday_calendar"], *calendar),
        "dim_patient": lambda: build_dim_patient(staged["patients"], as_of),
    })
    dims["dim_provider"] = build_dim_provider(staged["providers"], dims["dim_specialty"], dims["dim_department"])
    return {name: dims[name] for name in DIMENSIONS}


def with_audit(fact: DataFrame, batch_id: int | None, load_time=None) -> DataFrame:
    """Stamp a fresh load: batch id and one load time for loaded and updated dates."""
    ts = F.current_timestamp() if load_time is None else F.lit(load_time).cast(T.TimestampType())
    return fact.select(*STORED_FACT_COLUMNS, F.lit(batch_id).cast("int").alias("etl_batch_id"),
                       ts.alias("etl_loaded_date"), ts.alias("etl_updated_date"))


def build_facts(staged: dict[str, DataFrame], dims: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Fact and bridges from staged tables and stored dimensions (not yet written)."""
    fact = build_fact(staged["encounters"], staged["patients"], staged["diagnoses"], staged["procedures"],
                      staged["claims"], dims)
    return {
        "fact_encounters": fact,
        "bridge_encounter_diagnoses": build_diagnosis_bridge(staged["diagnoses"], None, dims["dim_diagnosis"]),
        "bridge_encounter_procedures": build_procedure_bridge(staged["procedures"], None, dims["dim_procedure"], dims["dim_provider"]),
    }


FACT_LAYOUT = {"fact_encounters": (["month_key"], ["date_key", "specialty_key"])}
SUMMARY_LAYOUT = {"fact_encounters_monthly_summary": (["date_key"], ["specialty_id"])}


def calendar_for(encounters: DataFrame) -> tuple[str, str]:
    """First and last day of a date dimension that holds every admission and discharge."""
    row = encounters.agg(F.min("encounter_date"), F.greatest(F.max("encounter_date"), F.max("discharge_date"))).first()
    return calendar_bounds(row[0], row[1])


def _staged_by_month(src: dict[str, DataFrame]) -> DataFrame:
    return st.stage_encounters(src["encounters"]).withColumn("month_key", month_key("encounter_date"))


def store_staged(spark: SparkSession, src: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write the staged extracts to ``folder``: first the encounters, which the others are staged for."""
    staged = store(spark, {"encounters": _staged_by_month(src)}, folder)
    return staged | store(spark, stage_details(src, staged["encounters"]), folder)


def write_warehouse(spark: SparkSession, src: dict[str, DataFrame], target: str, as_of: str = DEFAULT_AS_OF,
                    batch_id: int | None = 1, load_time=None) -> dict[str, DataFrame]:
    """Stage the sources and write all twelve tables under ``target``.

    Order: staged encounters, the other staged extracts, then dimensions (unknown members seeded), then
    the fact partitioned by admission month and the bridges, then the monthly
    summary from the stored fact. Every table is replaced, so a rerun (also
    after a stop part way) rewrites the same tables. The date dimension covers every
    admission and discharge.
    """
    staged = store_staged(spark, src, f"{target}/staging")
    dims = store(spark, build_dimensions(spark, src, staged, as_of, calendar_for(staged["encounters"])), target)
    facts = build_facts(staged, dims)
    facts["fact_encounters"] = with_audit(facts["fact_encounters"], batch_id, load_time)
    facts = store(spark, facts, target, FACT_LAYOUT)
    summary = store(spark, {"fact_encounters_monthly_summary": monthly_summary(facts["fact_encounters"])}, target,
                    SUMMARY_LAYOUT)
    wh = {**dims, **facts, **summary}
    register_views(wh)
    return wh


def register_views(wh: dict[str, DataFrame]) -> None:
    """Expose the warehouse tables and report views to SQL by name."""
    from carestar.plans.views import vw_encounter_summary, vw_financial_summary, vw_readmission_analysis
    for name in WAREHOUSE_TABLES:
        wh[name].createOrReplaceTempView(name)
    vw_encounter_summary(wh).createOrReplaceTempView("vw_encounter_summary")
    vw_readmission_analysis(wh).createOrReplaceTempView("vw_readmission_analysis")
    vw_financial_summary(wh).createOrReplaceTempView("vw_financial_summary")


def full_warehouse_build(spark: SparkSession, root: str, target: str, as_of: str = DEFAULT_AS_OF,
                         batch_id: int | None = 1, load_time=None) -> DataFrame:
    """Rebuild the warehouse from the extracts under ``root``; row counts per table."""
    wh = write_warehouse(spark, read_sources(spark, root), target, as_of, batch_id, load_time)
    return table_stats(wh)


class StoredWarehouse(dict):
    """The warehouse tables, and staged extracts as ``staged_*``, each built and stored when it is first read.

    A table is built from the stored tables that it needs, which are built before it. So a
    report on one dimension doesn't wait for the fact, and no table is built twice.
    """

    def __init__(self, spark: SparkSession, src: dict[str, DataFrame], target: str):
        super().__init__()
        self.spark, self.target = spark, target
        staged = [f"staged_{name}" for name in STAGED_TABLES]
        members = ["dim_patient", "dim_provider"]

        def details(name: str) -> Callable[[], DataFrame]:
            return lambda: stage_details(src, self["staged_encounters"])[name]

        def fact() -> DataFrame:
            tables = {name: self[f"staged_{name}"] for name in STAGED_TABLES if name != "orphan_claims"}
            dims = {name: self[name] for name in DIMENSIONS if name != "dim_date"}
            return with_audit(build_facts(tables, dims)["fact_encounters"], 1)

        #: For every table the ones that it needs, and how to build it.
        self.plans: dict[str, tuple[list[str], Callable[[], DataFrame]]] = {
            "staged_encounters": ([], lambda: _staged_by_month(src)),
            "staged_patients": ([], lambda: st.stage_patients(src["patients"])),
            "staged_providers": ([], lambda: st.stage_providers(src["providers"])),
            **{f"staged_{name}": (["staged_encounters"], details(name)) for name in ("claims", "orphan_claims", "diagnoses", "procedures")},
            **{name: ([], build) for name, build in catalog_dimensions(spark, src).items()},
            "dim_date": (["staged_encounters"], lambda: build_dim_date(
                spark, src["holiday_calendar"], *calendar_for(self["staged_encounters"]))),
            "dim_patient": (["staged_patients"], lambda: build_dim_patient(self["staged_patients"], DEFAULT_AS_OF)),
            "dim_provider": (["staged_providers", "dim_specialty", "dim_department"], lambda: build_dim_provider(
                self["staged_providers"], self["dim_specialty"], self["dim_department"])),
            "fact_encounters": ([name for name in [*staged, *DIMENSIONS] if name not in ("staged_orphan_claims", "dim_date")], fact),
            "bridge_encounter_diagnoses": (["staged_diagnoses", "dim_diagnosis"], lambda: build_diagnosis_bridge(
                self["staged_diagnoses"], None, self["dim_diagnosis"])),
            "bridge_encounter_procedures": (["staged_procedures", "dim_procedure", "dim_provider"], lambda: build_procedure_bridge(
                self["staged_procedures"], None, self["dim_procedure"], self["dim_provider"])),
            "fact_encounters_monthly_summary": (["fact_encounters"], lambda: monthly_summary(self["fact_encounters"])),
        }

    def __missing__(self, name: str) -> DataFrame:
        if name not in self.plans:
            raise KeyError(name)
        return self.build(name)[name]

    def __or__(self, other: dict) -> dict:
        return dict(self.build()) | other

    def build(self, *names: str) -> StoredWarehouse:
        """Build those of ``names`` (default: all tables) that aren't stored yet; independent ones at once."""
        wanted, found = list(names or self.plans), set()
        while wanted:
            name = wanted.pop()
            if name not in self and name not in found:
                found.add(name)
                wanted += self.plans[name][0]
        while found:
            ready = [name for name in found if all(need in self for need in self.plans[name][0])]
            self.update(run_concurrently({name: lambda name=name: self._write(name) for name in ready}))
            found -= set(ready)
        return self

    def _write(self, name: str) -> DataFrame:
        folder = name.replace("staged_", "staging/", 1)
        if name in BY_ENCOUNTER:
            return write_bucketed(self.plans[name][1](), f"{self.target}/{folder}", "encounter_id")
        write_table(self.plans[name][1](), f"{self.target}/{folder}", *(FACT_LAYOUT | SUMMARY_LAYOUT).get(name, ()))
        return self.spark.read.parquet(f"{self.target}/{folder}")


_OPENED: dict[tuple[str, str], StoredWarehouse] = {}


def stored_warehouse(spark: SparkSession, root: str) -> StoredWarehouse:
    """The warehouse of the extracts under ``root`` in this application.

    Reports run on stored tables, as they would in production. Each table is built once per
    application and source folder, and the opened tables are reused so their file listings
    are not repeated by every report.
    """
    key = (spark.sparkContext.applicationId, os.path.abspath(root))
    if key not in _OPENED:
        _OPENED[key] = StoredWarehouse(spark, read_sources(spark, root), new_work_dir(spark, "warehouse"))
    return _OPENED[key]


def seed_dimensions(dims: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every dimension with exactly one unknown member, other rows untouched."""
    from carestar.operators.dimensions import seed_unknown
    return {name: seed_unknown(df, name) for name, df in dims.items()}


def write_month_partitions(df: DataFrame, path: str, column: str = "month_key", gathered: bool = False) -> None:
    """Replace only the partitions of ``path`` that ``df`` has rows for (``gathered`` as in ``write_table``)."""
    ((df if gathered else df.hint("rebalance", column)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(path))


def clear_partition(spark: SparkSession, path: str, column: str, value, schema) -> None:
    """Leave the partition ``column=value`` of ``path`` without rows (a static overwrite)."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{path}/{column}={value}")


def write_partitioned_fact(spark: SparkSession, fact: DataFrame, path: str, gathered: bool = False) -> None:
    """Store the fact partitioned by admission month, sorted inside each month (``gathered`` as in ``write_table``)."""
    write_table(fact, path, ["month_key"], ["date_key", "specialty_key"], gathered)


def rewrite_fact_month(spark: SparkSession, fact: DataFrame, path: str, month: int) -> None:
    """Replace one month partition of the stored fact with that month's rows of ``fact``."""
    rows = fact.where(F.col("month_key") == month).drop("month_key")
    rows.write.mode("overwrite").parquet(f"{path}/month_key={month}")


def read_existing(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None before its first write."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def archive_months(spark: SparkSession, active_path: str, archive_path: str, cutoff: int) -> list[int]:
    """Move the months before ``cutoff`` (``yyyyMM``) from the active fact to the archive.

    The months are first merged into the archive by encounter: a row that comes late, or
    anew after a correction, replaces the archived one, wherever that lies, and all others
    stay. Then their active partitions are overwritten empty. Returns the months moved; a
    second run moves none.
    """
    active = spark.read.parquet(active_path)
    old = active.where(F.col("month_key") < cutoff)
    months = sorted(r[0] for r in old.select("month_key").distinct().collect())
    if not months:
        return []
    schema, emptied = active.drop("month_key").schema, []
    held = read_existing(spark, archive_path)
    if held is not None:
        moved = old.select("encounter_id")
        again = {r[0] for r in held.join(moved, "encounter_id", "left_semi").select("month_key").distinct().collect()}
        kept = held.where(F.col("month_key").isin([*again, *months])).join(moved, "encounter_id", "left_anti")
        old = old.unionByName(kept.select(*old.columns)).checkpoint()
        emptied = again - {r[0] for r in old.select("month_key").distinct().collect()}
    # Rows of the active fact lie together by month, so months that are new to the archive are copied without a shuffle.
    write_month_partitions(old, archive_path, gathered=held is None)
    for m in sorted(emptied):
        clear_partition(spark, archive_path, "month_key", m, schema)
    for m in months:
        clear_partition(spark, active_path, "month_key", m, schema)
    return months


def store_report(spark: SparkSession, active_path: str, archive_path: str) -> DataFrame:
    """Rows per month in each store: ``month_key, store, row_count``."""
    parts = []
    for store_name, path in (("archive", archive_path), ("active", active_path)):
        df = read_existing(spark, path)
        if df is None:
            continue
        parts.append(df.groupBy("month_key").agg(F.count(F.lit(1)).alias("row_count"))
                     .select("month_key", F.lit(store_name).alias("store"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refresh_month(spark: SparkSession, fact: DataFrame, summary_path: str, year: int, month: int) -> DataFrame:
    """Replace one month of the stored monthly summary from the fact.

    The month's rows are computed from that month's fact partition only and
    written over the summary's partition for the month; a month without
    facts ends empty. Other months are untouched, and a repeat gives the same
    table.
    """
    key = year * 10000 + month * 100 + 1
    rows = monthly_summary(fact.where(F.col("month_key") == year * 100 + month)).drop("date_key")
    rows.checkpoint().write.mode("overwrite").parquet(f"{summary_path}/date_key={key}")
    return spark.read.parquet(summary_path).where(F.col("date_key") == key)
