"""Published months against today's: what late and corrected rows changed after a month was closed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carestar.functions.expressions import encounter_type_text, month_start_key
from carestar.operators.staging import latest_version

FIRST_BATCH_DAY = "2019-01-01"
TOTAL = T.DecimalType(22, 2)


def month_close_restatement(encounters: DataFrame, billing: DataFrame, close_days: int = 5) -> DataFrame:
    """Encounters and allowed money of each month and type as known at its close and as known now.

    A month closes ``close_days`` days after its last day. An encounter row arrives on its batch's
    day, a claim on the day it is submitted. An encounter is looked at only at the closes of months
    that one of its versions names, and versions and claims are reduced to one for each encounter and
    day of arrival first. So no close needs a staging run of its own.
    """
    arrived = F.date_add(F.lit(FIRST_BATCH_DAY).cast("date"), F.col("batch_id") - 1)
    versions = latest_version(encounters.select(
        "encounter_id", arrived.alias("arrived"), "updated_at", F.trunc("encounter_date", "month").alias("month"),
        encounter_type_text("encounter_type").alias("encounter_type")), ["encounter_id", "arrived"], ["updated_at"])
    now = latest_version(versions, "encounter_id", ["updated_at"]).select(
        "encounter_id", "month", "encounter_type", F.lit(None).cast("date").alias("closed"))
    closes = versions.select("encounter_id", F.date_add(F.last_day("month"), close_days).alias("closed"), F.col("month").alias("reported")).distinct()
    known = versions.join(closes, "encounter_id").where("arrived <= closed").drop("arrived")
    at_close = latest_version(known, ["encounter_id", "reported", "closed"], ["updated_at"]).where("month = reported").select(*now.columns)

    claims = billing.groupBy("encounter_id", F.to_date("submitted_at").alias("submitted")).agg(
        F.max(F.struct("submitted_at", "claim_id", "allowed_amount")).alias("claim"))
    states = now.unionByName(at_close).join(claims, "encounter_id", "left").groupBy("encounter_id", "month", "encounter_type", "closed").agg(
        F.max(F.when(F.col("closed").isNull() | (F.col("submitted") <= F.col("closed")), F.col("claim")))["allowed_amount"].alias("allowed"))

    is_now = F.col("closed").isNull()
    amount = lambda state: F.coalesce(F.sum(F.when(state, F.col("allowed"))), F.lit(0)).cast(TOTAL)
    each = states.groupBy("encounter_id", "month", "encounter_type").agg(
        F.count_if(~is_now).alias("then"), F.count_if(is_now).alias("now"), amount(~is_now).alias("allowed_then"), amount(is_now).alias("allowed_now"))
    return each.groupBy(month_start_key("month").alias("date_key"), "encounter_type").agg(
        F.sum("then").alias("encounters_at_close"), F.sum("now").alias("encounters_now"),
        F.count_if(F.col("now") > F.col("then")).alias("encounters_added"), F.count_if(F.col("now") < F.col("then")).alias("encounters_removed"),
        F.sum("allowed_then").cast(TOTAL).alias("allowed_at_close"), F.sum("allowed_now").cast(TOTAL).alias("allowed_now"))
