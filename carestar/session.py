"""Spark session settings suited to the warehouse jobs, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: wall-clock timestamps are interpreted in UTC,
# adaptive execution re-plans joins from measured sizes, splits skewed join
# partitions (one provider carries a tenth of all encounters) and coalesces
# small shuffle outputs.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64MB",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "carestar",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or get a session with the recommended settings.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` so a
    partition holds roughly 100-200 MB of shuffled data.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def measured_joins(spark: SparkSession) -> Iterator[None]:
    """In this block adaptive execution broadcasts only tables that it has measured to be small.

    Otherwise Spark also goes by the size of Parquet files, where ids take a tenth of the memory
    that they need in a broadcast. Several joins at once would then fill the Spark driver.
    Tables marked with ``F.broadcast`` are sent as before.
    """
    planned, measured = "spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"
    limit, own = spark.conf.get(planned), spark.conf.get(measured, None)
    spark.conf.set(measured, own or limit)
    spark.conf.set(planned, "-1")
    try:
        yield
    finally:
        spark.conf.set(planned, limit)
        if own:
            spark.conf.set(measured, own)
        else:
            spark.conf.unset(measured)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (set on the session).

    When it is unset and Spark runs in local mode, a fresh folder is created
    and registered; on a cluster an unset checkpoint folder is an error, since
    a machine-local folder would not be visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = sc.getConf().get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        current = tempfile.mkdtemp(prefix="carestar-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder name under the shared folder for one run of a job; Spark creates it."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
