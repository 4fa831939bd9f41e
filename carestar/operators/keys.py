"""Surrogate keys, key lookups and unknown members.

Keys are dense integers that never change once given. New members are
numbered without a global sort into one partition: ids are range-partitioned
(Spark samples the bounds, so partitions are balanced), numbered inside each
partition, and shifted by the prefix sum of the partition sizes. Only one
count per partition reaches the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carestar.functions.expressions import UNKNOWN_KEY
from carestar.session import shared_dir


def _partitions(spark: SparkSession) -> int:
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def assign_keys(members: DataFrame, id_col: str, key_col: str,
                existing: DataFrame | None = None, with_unknown: bool = True) -> DataFrame:
    """(id, key) for every distinct non-NULL id of ``members`` and of ``existing``.

    Ids already in ``existing`` (columns ``id_col``, ``key_col``) keep their
    key. The others get distinct keys above the largest existing key, in
    ascending id order. The unknown id -1 always has key -1 (left out when
    ``with_unknown`` is false).
    """
    spark = members.sparkSession
    id_type = members.schema[id_col].dataType
    unknown_id = F.lit(UNKNOWN_KEY).cast(id_type)
    ids = members.select(id_col).where(F.col(id_col).isNotNull() & (F.col(id_col) != unknown_id)).distinct()
    if existing is None:
        existing = spark.createDataFrame([], T.StructType([
            T.StructField(id_col, members.schema[id_col].dataType), T.StructField(key_col, T.IntegerType())]))
        fresh, base = ids, 0
    else:
        existing = existing.select(id_col, F.col(key_col).cast("int").alias(key_col))
        fresh = ids.join(existing.select(id_col), id_col, "left_anti")
        base = max(int(existing.agg(F.max(key_col)).first()[0] or 0), 0)

    shared_dir(spark)
    ranged = (fresh.repartitionByRange(_partitions(spark), id_col)
              .sortWithinPartitions(id_col)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
              .checkpoint(eager=True))
    sizes = sorted((r["_part"], r["count"]) for r in ranged.groupBy("_part").count().collect())
    offsets, running = [], base
    for part, size in sizes:
        offsets.append((part, running))
        running += size
    offset_df = spark.createDataFrame(offsets or [(0, base)], "_part int, _offset long")
    numbered = (ranged.join(F.broadcast(offset_df), "_part")
                .select(id_col, (F.col("_offset") + F.col("_pos") + 1).cast("int").alias(key_col)))
    out = existing.where(F.col(id_col) != unknown_id).unionByName(numbered)
    if with_unknown:
        out = out.unionByName(spark.range(1).select(unknown_id.alias(id_col), F.lit(UNKNOWN_KEY).alias(key_col)))
    return out


def insert_missing(target: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """``target`` plus those ``rows`` whose key is absent from it (insert-ignore)."""
    fresh = rows.join(target.select(*keys), keys, "left_anti")
    return target.unionByName(fresh.select(*target.columns))


SALTS = 16


def join_spread(df: DataFrame, members: DataFrame, on: str, members_on: str, spread_by: str,
                how: str = "left") -> DataFrame:
    """Join ``df`` to ``members`` (unique on ``members_on``) with every key spread over several tasks.

    The narrow member rows are repeated once for each salt, and each row of ``df`` gets a
    salt from its own id ``spread_by``. So neither a key that holds a large share of the
    rows nor the rows without a key end in one task, whatever the size of the tables.
    """
    members = members.withColumn("_member_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(SALTS)).cast("int"))
    same = (salted[on] == members[members_on]) & (F.col("_salt") == F.col("_member_salt"))
    return salted.join(members, same, how).drop("_salt", "_member_salt")
