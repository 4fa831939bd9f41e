"""Reading corpus tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.session import new_work_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the folder all executors share and read it back.

    Later steps then start from files instead of recomputing ``df``, also after
    executors were lost.
    """
    path = f"{new_work_dir(df.sparkSession, purpose)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_text(documents: DataFrame, text: Column) -> DataFrame:
    """The same columns with ``text`` replaced, and ``n_chars`` counted anew where the table has it."""
    changed = documents.withColumn("text", text)
    if "n_chars" in documents.columns:
        changed = changed.withColumn("n_chars", F.char_length("text").cast(documents.schema["n_chars"].dataType))
    return changed
