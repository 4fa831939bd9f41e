"""Keep a table of current encounter versions up to date from a stream of extracts.

The encounter extract lands as Parquet files, one or more per daily batch, in
arrival order. A streaming query reads the landing folder and hands each
micro-batch to an upsert:

* the *current* table keeps, per encounter, the version with the greatest
  ``updated_at``: an older version arriving late never wins. Beside it stand the
  times of all versions seen, so repeated rows and replays never inflate
  ``version_count``;
* it is stored in buckets of ``encounter_id``. An upsert shuffles the rows of its
  micro-batch only, and merges them with the table bucket by bucket;
* each upsert writes a new state of the table beside the last one. The *versions*
  table lists the finished states, and the next upsert starts from the newest.

Progress lives in the query's checkpoint folder. A restart resumes after the
last committed micro-batch; a micro-batch that is re-run after a failure
changes nothing that it has changed before, so nothing is applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.operators.staging import ENCOUNTER_COLUMNS, normalize_encounters
from carestar.plans.warehouse import clear_partition, read_existing
from carestar.sources.schemas import SOURCE_SCHEMAS
from carestar.sources.tables import read_bucketed, write_bucketed

DEFAULT_BUCKETS = 48
ATTRIBUTES = [c for c in ENCOUNTER_COLUMNS if c not in ("encounter_id", "updated_at", "version_count")]


def merge_versions(batch: DataFrame, current: DataFrame | None, buckets: int) -> DataFrame:
    """The current table (None before the first load) after the raw encounter rows of ``batch``.

    The rows are dealt out over as many partitions as the table has ``buckets``. With another
    number Spark would shuffle the table as well.
    """
    version = F.struct("updated_at", *ATTRIBUTES)
    merged = (normalize_encounters(batch).where(F.col("encounter_id").isNotNull())
              .repartition(buckets, "encounter_id").groupBy("encounter_id")
              .agg(F.max(version).alias("row"), F.collect_set("updated_at").alias("version_times")))
    if current is not None:
        old = current.select("encounter_id", version.alias("old_row"), F.col("version_times").alias("old_times"))
        times = F.coalesce(F.array_union("old_times", "version_times"), "old_times", "version_times")
        merged = old.join(merged, "encounter_id", "full").select(
            "encounter_id", F.greatest("old_row", "row").alias("row"), times.alias("version_times"))
    return merged.select("encounter_id", "row.*", "version_times", F.size("version_times").alias("version_count"))


def upsert_current(batch: DataFrame, table_path: str, versions_path: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Merge one micro-batch of raw encounter rows into the current table."""
    spark = batch.sparkSession
    finished = read_existing(spark, versions_path)
    last = finished.orderBy(F.desc("state")).first() if finished is not None else None
    current = read_bucketed(spark, f"{table_path}/state={last['state']}", "encounter_id", last["buckets"]) if last else None
    state = last["state"] + 1 if last else 0
    written = write_bucketed(merge_versions(batch, current, last["buckets"] if last else buckets), f"{table_path}/state={state}",
                             "encounter_id", buckets)
    (spark.range(1, numPartitions=1).select(F.lit(state).alias("state"), F.lit(buckets).alias("buckets"))
     .write.mode("append").parquet(versions_path))
    if state > 1:
        # Readers may still be at the last state; the one before it is emptied.
        clear_partition(spark, table_path, "state", state - 2, written.schema)


def run_encounter_feed(spark: SparkSession, landing_path: str, table_path: str, versions_path: str,
                       checkpoint_path: str, files_per_batch: int = 1, buckets: int = DEFAULT_BUCKETS) -> None:
    """Process every file that has landed and not yet been processed, then stop.

    Files are taken in arrival order, ``files_per_batch`` per micro-batch.
    Run it on a schedule, or again after a stop: the checkpoint carries the
    progress.
    """
    stream = (spark.readStream.schema(SOURCE_SCHEMAS["encounters"])
              .option("maxFilesPerTrigger", files_per_batch).parquet(landing_path))
    query = (stream.writeStream
             .foreachBatch(lambda df, _epoch: upsert_current(df, table_path, versions_path, buckets))
             .option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def current_encounters(spark: SparkSession, table_path: str) -> DataFrame:
    """The maintained table, with the staged encounter columns."""
    states = spark.read.parquet(table_path)
    newest = states.agg(F.max("state")).first()[0]
    return states.where(F.col("state") == newest).select(*ENCOUNTER_COLUMNS)
