"""The summary cube: volume, money and readmissions at every grain of period, specialty, department and type."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carestar.functions.expressions import percent
from carestar.session import shared_dir

TOTAL = T.DecimalType(22, 2)
BY = ["specialty_id", "department_id", "encounter_type"]
GRAINS = [list(c) for n in range(len(BY) + 1) for c in combinations(BY, n)]
#: Bits of the months in each period of a year, and the month that it starts with.
PERIODS = ([("month", m, 1 << m - 1) for m in range(1, 13)] + [("quarter", m, 0b111 << m - 1) for m in (1, 4, 7, 10)] + [("year", 1, 0xFFF)])


def summary_cube(fact: DataFrame) -> DataFrame:
    """All 24 grains from one scan of the fact: month, quarter or year, by any of specialty, department and type.

    Distinct patients don't add up, so each patient carries a bitmap of the months with a visit,
    one for each year and combination. Bitmaps merge from fine to coarse grains, and a patient counts
    for a period if one of its bits is set.
    """
    shared_dir(fact.sparkSession)
    year, month = F.floor(F.col("month_key") / 100).cast("int"), F.col("month_key") % 100
    visits = fact.groupBy("patient_key", year.alias("year"), month.alias("month"), *BY).agg(
        F.count("*").alias("n"), F.sum("claim_amount").alias("claim"), F.sum("allowed_amount").alias("allowed"),
        F.count_if("is_readmission_30day").alias("readmissions")).checkpoint()

    patients = (visits.groupingSets([["patient_key", "year", *grain] for grain in GRAINS], "patient_key", "year", *BY)
                .agg(F.bit_or(F.expr("shiftleft(1, month - 1)")).alias("months"))
                .groupBy("year", *BY).agg(*[F.count_if(F.col("months").bitwiseAND(bits) != 0).alias(f"{level}_{first}") for level, first, bits in PERIODS]))
    period = lambda level, first: (F.lit(level).alias("period_level"), (F.col("year") * 10000 + first * 100 + 1).cast("int").alias("period_start"))
    none, zero = F.lit(0).cast("long"), F.lit(0).cast(TOTAL)
    counted = patients.select(*BY, F.explode(F.array(*[F.struct(*period(level, first), F.col(f"{level}_{first}").alias("unique_patients"))
                                                       for level, first, _ in PERIODS])).alias("p")).where("p.unique_patients > 0")
    counted = counted.select("p.*", *BY, none.alias("n"), zero.alias("claim"), zero.alias("allowed"), none.alias("readmissions"))

    # Sums do add up: the months' finest rows, as few as the catalogs allow, give all others.
    sums = [F.sum("n").alias("n"), F.sum("claim").cast(TOTAL).alias("claim"), F.sum("allowed").cast(TOTAL).alias("allowed"), F.sum("readmissions").alias("readmissions")]
    cells = visits.groupBy("year", "month", *BY).agg(*sums)
    starts = {"month": F.col("month"), "quarter": F.col("month") - (F.col("month") - 1) % 3, "year": F.lit(1)}
    cells = cells.select("*", F.explode(F.array(*[F.struct(*period(level, first)) for level, first in starts.items()])).alias("p")).select("*", "p.*")
    added = cells.groupingSets([["period_level", "period_start", *grain] for grain in GRAINS], "period_level", "period_start", *BY).agg(*sums)
    added = added.select("period_level", "period_start", none.alias("unique_patients"), *BY, "n", "claim", "allowed", "readmissions")

    cube = counted.unionByName(added).groupBy("period_level", "period_start", *BY).agg(F.sum("unique_patients").alias("unique_patients"), *sums)
    return cube.select("period_level", "period_start", *BY, F.col("n").alias("encounter_count"), "unique_patients", F.col("claim").alias("total_claim_amount"),
                       F.col("allowed").alias("total_allowed_amount"), F.col("readmissions").alias("readmission_count"),
                       percent("readmissions", "n", 2, 5).alias("readmission_rate"))
