"""Bridges between the fact and the diagnosis and procedure dimensions.

The diagnosis and procedure catalogs have a fixed size, so their keys are
attached by broadcast; the links stay partitioned by encounter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.functions.expressions import UNKNOWN_KEY
from carestar.operators.keys import join_spread

DIAGNOSIS_BRIDGE_COLUMNS = ["encounter_key", "diagnosis_id", "diagnosis_sequence", "diagnosis_group_key",
                            "present_on_admission"]
PROCEDURE_BRIDGE_COLUMNS = ["encounter_key", "procedure_id", "procedure_sequence", "procedure_date",
                            "procedure_group_key", "procedure_quantity", "procedure_modifier",
                            "procedure_charge", "procedure_payment", "performing_provider_id"]


def _of_encounters(rows: DataFrame, staged_encounters: DataFrame | None) -> DataFrame:
    """The rows of ``staged_encounters``; None when the rows were staged for just these encounters."""
    return rows if staged_encounters is None else rows.join(staged_encounters.select("encounter_id"), "encounter_id", "left_semi")


def _latest_of_unknown(rows: DataFrame, code: str, keys: list[str], packed: Column) -> DataFrame:
    """Of the rows with an unknown ``code`` that share their ``keys``, the one that is greatest on ``packed``.

    Staged rows are unique while their id is known, so only the unknown ones are shuffled.
    """
    unknown = F.col(code) == UNKNOWN_KEY
    once = rows.where(unknown).groupBy(*keys).agg(F.max(packed).alias("_r")).select(*keys, "_r.*")
    return rows.where(~unknown).unionByName(once)


def build_diagnosis_bridge(staged_dx: DataFrame, staged_encounters: DataFrame | None,
                           dim_diagnosis: DataFrame) -> DataFrame:
    """One row per staged diagnosis link; ids missing from the catalog become -1.

    Links that coincide once their id is replaced count once, keeping the
    latest recorded one.
    """
    dims = F.broadcast(dim_diagnosis.where(F.col("diagnosis_key") != UNKNOWN_KEY)
                       .select(F.col("diagnosis_id").alias("_id"), "diagnosis_key"))
    links = (_of_encounters(staged_dx, staged_encounters)
             .join(dims, F.col("diagnosis_id") == F.col("_id"), "left")
             .select(F.col("encounter_id").alias("encounter_key"),
                     F.coalesce("diagnosis_key", F.lit(UNKNOWN_KEY)).alias("diagnosis_key"),
                     F.when(F.col("diagnosis_key").isNull(), F.lit(UNKNOWN_KEY)).otherwise(F.col("diagnosis_id")).alias("diagnosis_id"),
                     "diagnosis_sequence", "present_on_admission", "recorded_at"))
    return (_latest_of_unknown(links, "diagnosis_key", ["encounter_key", "diagnosis_key", "diagnosis_id", "diagnosis_sequence"],
                               F.struct("recorded_at", "present_on_admission"))
            .select("encounter_key", "diagnosis_id", "diagnosis_sequence",
                    F.col("encounter_key").alias("diagnosis_group_key"),
                    "present_on_admission", "diagnosis_key"))


def build_procedure_bridge(staged_px: DataFrame, staged_encounters: DataFrame | None, dim_procedure: DataFrame,
                           dim_provider: DataFrame) -> DataFrame:
    """One row per staged procedure line with procedure and performer keys.

    Procedure ids missing from the catalog become -1; a performer missing from
    the providers becomes -1 and a NULL performer stays NULL. Lines that then
    coincide count once, keeping the greatest charge.
    """
    procs = F.broadcast(dim_procedure.where(F.col("procedure_key") != UNKNOWN_KEY)
                        .select(F.col("procedure_id").alias("_id"), "procedure_key"))
    performers = dim_provider.where(F.col("provider_key") != UNKNOWN_KEY).select(
        F.col("provider_id").alias("_perf_id"), F.col("provider_key").alias("_perf_key"))
    lines = (_of_encounters(staged_px, staged_encounters)
             .join(procs, F.col("procedure_id") == F.col("_id"), "left"))
    lines = join_spread(lines, performers, "performing_provider_id", "_perf_id", "encounter_id")
    lines = lines.select(
        F.col("encounter_id").alias("encounter_key"),
        F.coalesce("procedure_key", F.lit(UNKNOWN_KEY)).alias("procedure_key"),
        F.when(F.col("procedure_key").isNull(), F.lit(UNKNOWN_KEY)).otherwise(F.col("procedure_id")).alias("procedure_id"),
        "procedure_sequence", "procedure_date", "procedure_quantity", "procedure_modifier",
        "procedure_charge", "procedure_payment",
        F.when(F.col("performing_provider_id").isNull(), F.lit(None).cast("long"))
         .when(F.col("_perf_key").isNull(), F.lit(UNKNOWN_KEY).cast("long"))
         .otherwise(F.col("performing_provider_id")).alias("performing_provider_id"),
        F.when(F.col("performing_provider_id").isNull(), F.lit(None).cast("int"))
         .otherwise(F.coalesce("_perf_key", F.lit(UNKNOWN_KEY))).alias("performing_provider_key"))
    packed = F.struct("procedure_charge", "procedure_date", "procedure_quantity", "procedure_modifier",
                      "procedure_payment", "performing_provider_id", "performing_provider_key")
    return (_latest_of_unknown(lines, "procedure_key", ["encounter_key", "procedure_key", "procedure_id", "procedure_sequence"], packed)
            .select("encounter_key", "procedure_id", "procedure_sequence", "procedure_date",
                    F.col("encounter_key").alias("procedure_group_key"), "procedure_quantity",
                    "procedure_modifier", "procedure_charge", "procedure_payment",
                    "performing_provider_id", "procedure_key", "performing_provider_key"))
