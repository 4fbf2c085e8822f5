"""Rule checks of the raw customer tables, run before loading.

Each table is read with its expected schema (a type clash fails the job).  Every check of a table
is counted in one aggregate; orphan keys come from one anti-join against the contract keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.scalars import CONTRACT_TIMESTAMP, strict_timestamp_ntz, yes_no_violation
from kestrel.plans.churn import KEY, customer_tables

# Columns that may only hold 'Yes' or 'No' (or NULL), per table.
YES_NO_COLUMNS = {
    "contracts": ["paperless_billing"],
    "internet": ["online_security", "online_backup", "device_protection", "tech_support", "streaming_tv",
                 "streaming_movies"],
    "personal": ["partner", "dependents"],
    "phone": ["multiple_lines"],
}


def churn_source_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Per (table, check): rows breaking the rule and the table's rows, zero counts included."""
    tables = customer_tables(spark, folder)
    contract_keys = tables["contracts"].select(F.col(KEY).alias("_ck")).where(F.col("_ck").isNotNull()).distinct()
    rows = []
    for name, df in tables.items():
        per_key = df.groupBy(KEY).agg(F.count(F.lit(1)).alias("_n"))
        repeated = per_key.agg(F.coalesce(F.sum(F.when(F.col(KEY).isNotNull() & (F.col("_n") > 1), F.col("_n"))),
                                          F.lit(0))).first()[0]
        checks = {"null_key": F.col(KEY).isNull()}
        bad_yes_no = F.lit(False)
        for c in YES_NO_COLUMNS[name]:
            bad_yes_no = bad_yes_no | yes_no_violation(c)
        q = df
        if name == "contracts":
            end = F.col("end_date")
            checks["bad_end_date"] = end.isNotNull() & (end != "No") & strict_timestamp_ntz(end, CONTRACT_TIMESTAMP).isNull()
            checks["null_monthly_charges"] = F.col("monthly_charges").isNull()
            checks["null_total_charges"] = F.col("total_charges").isNull()
        else:
            q = df.join(contract_keys, df[KEY] == contract_keys["_ck"], "left")
            checks["orphan_key"] = F.col(KEY).isNotNull() & F.col("_ck").isNull()
        checks["bad_yes_no"] = bad_yes_no
        agg = q.agg(F.count(F.lit(1)).alias("_total"), *[F.count_if(c).alias(n) for n, c in checks.items()]).first()
        counts = {n: agg[n] for n in checks}
        counts["repeated_key"] = repeated
        for n in sorted(counts):
            rows.append((name, n, int(counts[n]), int(agg["_total"])))
    return spark.createDataFrame(rows, "table_name string, check_name string, bad_rows bigint, total_rows bigint")
