"""What became of every raw row: loaded, repeated, superseded or orphaned."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(22, 2)
#: For each extract: the key of which staging keeps one row, the order in which the greatest row wins, and the amount to add up.
RULES = {
    "encounters": (["encounter_id"], ["updated_at"], None),
    "billing": (["encounter_id"], ["submitted_at", "claim_id"], "claim_amount"),
    "encounter_diagnoses": (["encounter_id", "diagnosis_id", "diagnosis_sequence"], ["recorded_at"], None),
    "encounter_procedures": (["encounter_id", "procedure_id", "procedure_sequence"], ["procedure_charge"], "procedure_charge"),
    "patients": (["patient_id"], ["updated_at"], None),
    "providers": (["provider_id"], ["updated_at"], None),
}


def _outcomes(name: str, rows: DataFrame, known: DataFrame) -> DataFrame:
    key, order, money = RULES[name]
    columns = rows.columns
    amount = F.lit(0).cast(MONEY) if money is None else F.coalesce(F.col(money), F.lit(0)).cast(MONEY)
    distinct = rows.groupBy(*columns).agg(F.count("*").alias("copies")).withColumn("amount", amount)
    if name in ("billing", "encounter_diagnoses", "encounter_procedures"):
        distinct = distinct.join(known, "encounter_id", "left")
    else:
        distinct = distinct.withColumn("known", F.lit(True))
    # Staging gives each link or line without a sequence a number of its own, so it shares its key with no other row.
    own = F.when(F.col(key[-1]).isNull(), F.struct(*columns)) if key[-1].endswith("sequence") else F.lit(None)
    keyed = distinct.groupBy("known", *key, own.alias("own")).agg(
        F.count("*").alias("n"), F.sum("amount").alias("amount"), F.sum(F.col("copies") - 1).alias("again"),
        F.sum((F.col("copies") - 1) * F.col("amount")).alias("again_amount"), F.max(F.struct(*order, "amount"))["amount"].alias("kept"))
    loaded = F.col("known").isNotNull()
    sums = {"loaded": (F.when(loaded, 1), F.when(loaded, F.col("kept"))),
            "superseded": (F.when(loaded, F.col("n") - 1), F.when(loaded, F.col("amount") - F.col("kept"))),
            "orphan": (F.when(~loaded, F.col("n")), F.when(~loaded, F.col("amount"))),
            "repeated": (F.col("again"), F.col("again_amount"))}
    totals = keyed.agg(*[F.struct(F.lit(name).alias("source_table"), F.lit(outcome).alias("outcome"), F.coalesce(F.sum(n), F.lit(0)).alias("row_count"),
                                  (F.lit(None) if money is None else F.coalesce(F.sum(value), F.lit(0))).cast(MONEY).alias("amount")).alias(outcome)
                         for outcome, (n, value) in sums.items()])
    return totals.select(F.explode(F.array(*sums)).alias("o")).select("o.*")


def load_reconciliation(src: dict[str, DataFrame]) -> DataFrame:
    """Rows and amounts of the six extracts by outcome; all 24 combinations, also those without rows.

    Of equal rows all but one are ``repeated``. Claims, links and lines whose encounter never came
    are ``orphan``. Of the rest, ``loaded`` is the row that staging makes its row of, and the others
    are ``superseded``. Equal rows are counted together before anything else, so a row that was sent
    very often is one row from then on.
    """
    known = src["encounters"].select("encounter_id").distinct().withColumn("known", F.lit(True))
    return reduce(DataFrame.unionByName, [_outcomes(name, src[name], known) for name in RULES])
