"""Customers over time: monthly movements and survival, from contract start and end dates.

Both reports first count contracts per month of start and month of end.  Those counts are bounded by the
months of the company's history squared, so what follows the single shuffle of partial sums stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.scalars import sentinel_to_null
from kestrel.session import stage
from kestrel.sources.tables import read_table


def _dated_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """type, monthly_charges, and the months (their first days) of joining and leaving; `left_in` is NULL for
    current customers.  Contracts with an unreadable end, or one before their start, are left out."""
    end = sentinel_to_null("end_date")
    contracts = read_table(spark, folder, "contracts")
    usable = (F.col("end_date") == "No") | (end >= F.col("begin_date").cast("timestamp_ntz"))
    return contracts.where(usable & F.col("begin_date").isNotNull()).select(
        "type", "monthly_charges", F.trunc("begin_date", "month").alias("joined_in"), F.trunc(end.cast("date"), "month").alias("left_in"))


def monthly_customer_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and their monthly charges at the start of each month, joining, leaving and at its end.

    Months without any movement are included.  Revenues are sums over the customers concerned, never
    differences of running totals, so they don't drift and are exactly 0 without customers."""
    cohorts = stage(_dated_contracts(spark, folder).groupBy("joined_in", "left_in").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("monthly_charges"), F.lit(0.0)).alias("revenue")), "cohorts")
    first, last = cohorts.agg(F.min("joined_in"), F.max(F.greatest("joined_in", "left_in"))).first()
    months = 0 if first is None else (last.year - first.year) * 12 + last.month - first.month + 1
    calendar = spark.range(months).select(F.add_months(F.lit(first).cast("date"), F.col("id").cast("int")).alias("month"))
    present = cohorts.withColumn("month", F.explode(F.sequence(
        "joined_in", F.coalesce("left_in", F.lit(last).cast("date")), F.expr("interval 1 month"))))
    month = F.col("month")
    parts = {"opening": F.col("joined_in") < month, "joined": F.col("joined_in") == month, "departed": F.col("left_in") == month,
             "closing": F.col("left_in").isNull() | (F.col("left_in") > month)}
    sums = present.groupBy("month").agg(
        *[F.sum(F.when(c, F.col("n"))).alias(p) for p, c in parts.items()],
        *[F.sum(F.when(c, F.col("revenue"))).alias(f"{p}_revenue") for p, c in parts.items()])
    base = F.col("opening") + F.col("joined")
    return (calendar.join(sums, "month", "left").fillna(0)
            .select(F.date_format("month", "yyyy-MM").alias("month"), *parts, *[f"{p}_revenue" for p in parts],
                    F.when(base > 0, F.col("departed") / base).alias("churn_rate")))


def churn_survival_by_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Share of customers still there after each number of months, per contract type (Kaplan-Meier).

    Current customers count as at risk up to the latest month in the data, and never as departed."""
    cohorts = stage(_dated_contracts(spark, folder).groupBy("type", "joined_in", "left_in").agg(F.count(F.lit(1)).alias("n")), "cohorts")
    last = cohorts.agg(F.max(F.greatest("joined_in", "left_in"))).first()[0]
    tenure = F.months_between(F.coalesce("left_in", F.lit(last).cast("date")), "joined_in").cast("int")
    per = cohorts.groupBy("type", tenure.alias("months")).agg(
        F.sum("n").alias("n"), F.coalesce(F.sum(F.when(F.col("left_in").isNotNull(), F.col("n"))), F.lit(0)).alias("departed"))
    # one row per type and tenure: these windows are small
    longer = Window.partitionBy("type").orderBy(F.desc("months"))
    shorter = Window.partitionBy("type").orderBy("months")
    return (per.withColumn("at_risk", F.sum("n").over(longer)).where("departed > 0")
            .withColumn("survival", F.product(1 - F.col("departed") / F.col("at_risk")).over(shorter))
            .select("type", "months", "at_risk", "departed", "survival"))
