"""Readers for the source extracts and writers for warehouse tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from carestar.sources.schemas import SOURCE_SCHEMAS


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one extract ``{root}/{name}.parquet`` with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_sources(spark: SparkSession, root: str, names=None) -> dict[str, DataFrame]:
    """Read several extracts (all of them by default) into a name -> DataFrame map."""
    return {name: read_source(spark, root, name) for name in (names or SOURCE_SCHEMAS)}


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                sort_within: list[str] | None = None, gathered: bool = False) -> None:
    """Replace the table at ``path`` with ``df``.

    With ``partition_by`` rows are first gathered by those columns, so that not every
    task writes a small file into every folder. A folder of more than the advisory
    partition size is shared out over several tasks, each with a file of its own. Rows
    of a table that is stored by the same columns are ``gathered`` already.
    """
    if partition_by:
        df = df if gathered else df.hint("rebalance", *partition_by)
        if sort_within:
            df = df.sortWithinPartitions(*partition_by, *sort_within)
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)


def write_bucketed(df: DataFrame, path: str, column: str, buckets: int | None = None) -> DataFrame:
    """Store ``df`` at ``path`` in buckets of ``column``, and return it read back.

    Joins and groups by that column read bucket by bucket and need no shuffle. ``df`` should
    come from a join or group by the column, so that each bucket is written by one task.
    """
    spark, name = df.sparkSession, f"bucketed_{uuid.uuid4().hex}"
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.mode("overwrite").bucketBy(buckets, column).option("path", path).saveAsTable(name)
    return spark.table(name)


def read_bucketed(spark: SparkSession, path: str, column: str, buckets: int) -> DataFrame:
    """A table that an earlier application may have stored with ``write_bucketed``."""
    name, columns = f"bucketed_{uuid.uuid4().hex}", spark.read.parquet(path).schema.toDDL()
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet OPTIONS (path '{path}') CLUSTERED BY ({column}) INTO {buckets} BUCKETS")
    return spark.table(name)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
