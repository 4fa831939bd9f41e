"""Reports on money: payers, the specialty a provider held at the visit, and fiscal quarters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carestar.functions.expressions import UNKNOWN_KEY, month_start_key, percent, trimmed

TOTAL = T.DecimalType(22, 2)


def _with_payer(visits: DataFrame, coverages: DataFrame, payers: DataFrame) -> DataFrame:
    """``visits`` with the name of the payer whose insurance was in force for ``patient_id`` on ``day``.

    Of several coverages the one of lowest rank counts, then the latest, then the one of greatest id.
    """
    held = coverages.select(F.col("patient_id").alias("insured"), "payer_id", "valid_from", "valid_to", F.struct(
        F.col("coverage_rank").isNull(), "coverage_rank", -F.unix_date("valid_from"), -F.col("coverage_id")).alias("order"))
    in_force = ((F.col("patient_id") == F.col("insured")) & (F.col("patient_id") != UNKNOWN_KEY) & (F.col("valid_from") <= F.col("day"))
                & (F.col("valid_to").isNull() | (F.col("day") <= F.col("valid_to"))))
    covered = visits.join(held, in_force).groupBy("patient_id", "day").agg(
        F.min(F.struct("order", "payer_id")).alias("best"))
    names = F.broadcast(payers.select(F.col("payer_id").alias("payer"), trimmed("payer_name").alias("payer_name")))
    return visits.join(covered, ["patient_id", "day"], "left").join(names, F.col("best.payer_id") == F.col("payer"), "left").withColumn(
        "payer_name", F.when(F.col("best").isNull(), "No Coverage").otherwise(F.coalesce("payer_name", F.lit("Unknown Payer"))))


def payer_mix(fact: DataFrame, coverages: DataFrame, payers: DataFrame) -> DataFrame:
    """Encounters and money by admission month and payer, from the insurance in force on the day of admission.

    Facts are summed up by patient and day first, so a patient has at most one row for each day.
    """
    visits = fact.groupBy("patient_id", F.to_date("encounter_date").alias("day")).agg(
        F.count("*").alias("n"), *[F.sum(c).alias(c) for c in ("allowed_amount", "insurance_payment", "patient_responsibility")])
    named = _with_payer(visits, coverages, payers)
    mix = named.groupBy(month_start_key("day").alias("date_key"), "payer_name").agg(
        F.sum("n").alias("encounter_count"), F.count_distinct("patient_id").alias("unique_patients"),
        F.sum("allowed_amount").cast(TOTAL).alias("total_allowed"), F.sum("insurance_payment").cast(TOTAL).alias("total_insurance_payment"),
        F.sum("patient_responsibility").cast(TOTAL).alias("total_patient_responsibility"))
    month = Window.partitionBy("date_key")
    return mix.select("*", percent("encounter_count", F.sum("encounter_count").over(month), 2, 5).alias("encounter_share_pct"),
                      percent("total_allowed", F.sum("total_allowed").over(month), 2, 12).alias("allowed_share_pct"))


def revenue_by_specialty_at_visit(fact: DataFrame, provider_history: DataFrame) -> DataFrame:
    """Yearly encounters and revenue by the specialty that the provider held on admission, beside the current one.

    Facts are summed up by provider, day and specialty before they meet the history, so a very busy
    provider has a few rows for each day of the calendar and no more.
    """
    facts = fact.groupBy("provider_id", F.to_date("encounter_date").alias("day"), "specialty_id").agg(
        F.count("*").alias("n"), F.sum("allowed_amount").alias("allowed"))
    first = F.row_number().over(Window.partitionBy("provider_id").orderBy("effective_date")) == 1
    history = provider_history.select(
        F.col("provider_id").alias("member"), F.when(first, F.lit("0001-01-01").cast("date")).otherwise(F.col("effective_date")).alias("held_from"),
        F.col("end_date").alias("held_to"), F.col("specialty_id").alias("held"))
    then = facts.join(history, (F.col("provider_id") == F.col("member")) & F.col("day").between(F.col("held_from"), F.col("held_to")), "left")
    none, zero = F.lit(0).cast("long"), F.lit(0).cast(TOTAL)
    both = F.array(
        F.struct(F.coalesce("held", F.lit(UNKNOWN_KEY)).alias("specialty_id"), F.col("n").alias("n_then"), F.col("allowed").cast(TOTAL).alias("then"),
                 none.alias("n_now"), zero.alias("now")),
        F.struct("specialty_id", none.alias("n_then"), zero.alias("then"), F.col("n").alias("n_now"), F.col("allowed").cast(TOTAL).alias("now")))
    return (then.select(F.year("day").alias("year"), F.explode(both).alias("v")).groupBy("year", "v.specialty_id").agg(
        F.sum("v.n_then").alias("encounters_at_visit"), F.sum("v.then").cast(TOTAL).alias("allowed_at_visit"),
        F.sum("v.n_now").alias("encounters_now"), F.sum("v.now").cast(TOTAL).alias("allowed_now"))
        .withColumn("allowed_moved", (F.col("allowed_at_visit") - F.col("allowed_now")).cast(TOTAL)))


def fiscal_quarter_revenue(wh: dict[str, DataFrame], statuses: tuple[str, ...] = ("Paid", "Processing")) -> DataFrame:
    """Revenue by specialty and fiscal quarter, with the fiscal year's total so far and the same quarter a year before."""
    dates = F.broadcast(wh["dim_date"].select("date_key", "fiscal_year", "fiscal_quarter"))
    names = F.broadcast(wh["dim_specialty"].select("specialty_key", "specialty_name"))
    quarters = (wh["fact_encounters"].where(F.col("claim_status").isin(*statuses)).join(dates, "date_key").join(names, "specialty_key")
                .groupBy("fiscal_year", "fiscal_quarter", "specialty_name")
                .agg(F.count("*").alias("encounter_count"), F.sum("claim_amount").cast(TOTAL).alias("total_claimed"),
                     F.sum("allowed_amount").cast(TOTAL).alias("total_allowed")))
    so_far = Window.partitionBy("specialty_name", "fiscal_year").orderBy("fiscal_quarter")
    # By years, not rows: without a row for the same quarter a year before there is nothing to compare with.
    year_before = Window.partitionBy("specialty_name", "fiscal_quarter").orderBy("fiscal_year").rangeBetween(-1, -1)
    prior = F.col("prior_year_allowed")
    return (quarters.withColumns({"year_to_date_allowed": F.sum("total_allowed").over(so_far).cast(TOTAL),
                                  "prior_year_allowed": F.sum("total_allowed").over(year_before).cast(TOTAL)})
            .withColumn("growth_pct", percent(F.col("total_allowed") - prior, prior, 2, 22))
            .orderBy("fiscal_year", "fiscal_quarter", F.desc("total_allowed"), "specialty_name"))


def receivables_aging(fact: DataFrame, coverages: DataFrame, payers: DataFrame,
                      statuses: tuple[str, ...] = ("Paid", "Processing", "Pending")) -> DataFrame:
    """Claims still unpaid at every month end, by payer and age.

    A claim is open from its date until the day before its payment. Paid claims without a payment
    date are left out, as nobody knows when they closed. Claims of one payer with the same two dates
    are summed up before they are repeated for each month end, so that step grows with the
    calendar and not with the claims.
    """
    claims = fact.where(F.col("claim_date").isNotNull() & F.col("claim_status").isin(*statuses)
                        & ((F.col("claim_status") != "Paid") | F.col("payment_date").isNotNull()))
    last = claims.agg(F.greatest(F.max("claim_date"), F.max("payment_date"))).first()[0]
    sums = lambda n, amount: [F.sum(n).alias("n"), F.sum(amount).alias("amount")]
    unpaid = claims.where(F.col("payment_date").isNull() | (F.col("payment_date") > F.col("claim_date")))
    visits = unpaid.groupBy("patient_id", F.to_date("encounter_date").alias("day"), "claim_date", "payment_date").agg(
        *sums(F.lit(1), "claim_amount"))
    spans = _with_payer(visits, coverages, payers).groupBy("payer_name", "claim_date", "payment_date").agg(*sums("n", "amount"))
    months = F.sequence(F.trunc("claim_date", "month"), F.trunc(F.greatest("claim_date", F.coalesce("payment_date", F.lit(last).cast("date"))), "month"),
                        F.make_ym_interval(F.lit(0), F.lit(1)))
    ends = spans.withColumn("month", F.explode(months)).withColumn("month_end", F.last_day("month")).where(
        F.col("payment_date").isNull() | (F.col("month_end") < F.col("payment_date")))
    age = F.datediff("month_end", "claim_date")
    band = F.when(age <= 30, "0-30").when(age <= 60, "31-60").when(age <= 90, "61-90").when(age <= 120, "91-120").otherwise("121+")
    return ends.groupBy("month_end", "payer_name", band.alias("age_band")).agg(
        F.sum("n").alias("open_claims"), F.sum("amount").cast(TOTAL).alias("open_amount"))
