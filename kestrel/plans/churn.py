"""The churn table and the jobs built on it.

The churn table is `contracts` left-joined on customer_id to `internet`, `personal` and `phone`
(re-delivered satellite copies count once), with `target` = 0 only when end_date is exactly 'No',
end_date turned into a timestamp (NULL for 'No', NULL or malformed text) and begin_date at
midnight.  All four tables are hash-partitioned on customer_id once; the three joins and the
satellite de-duplication reuse that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.scalars import label_from_sentinel, sentinel_to_null
from kestrel.operators import cleaning
from kestrel.operators.joins import star_join, star_join_from_catalog
from kestrel.session import stage
from kestrel.sources.catalog import list_columns
from kestrel.sources.tables import CUSTOMER_TABLES, read_tables

KEY = "customer_id"

# Column order of the stored churn tables (without the surrogate id).
CHURN_COLUMNS = [
    "customer_id", "begin_date", "end_date", "type", "paperless_billing", "payment_method",
    "monthly_charges", "total_charges", "internet_service", "online_security", "online_backup",
    "device_protection", "tech_support", "streaming_tv", "streaming_movies", "gender",
    "senior_citizen", "partner", "dependents", "multiple_lines", "target",
]
CHARGE_COLUMNS = ["monthly_charges", "total_charges"]
ADDON_SERVICES = ["online_security", "online_backup", "device_protection", "tech_support",
                  "streaming_tv", "streaming_movies"]


def customer_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return read_tables(spark, folder, CUSTOMER_TABLES)


def label_contracts(df: DataFrame) -> DataFrame:
    """Add target from the end_date sentinel, then make end_date a timestamp and begin_date midnight."""
    return (df.withColumn("target", label_from_sentinel("end_date"))
            .withColumn("end_date", sentinel_to_null("end_date"))
            .withColumn("begin_date", F.col("begin_date").cast("timestamp_ntz")))


def build_churn_table(contracts: DataFrame, internet: DataFrame, personal: DataFrame,
                      phone: DataFrame) -> DataFrame:
    """One row per contract: the star join, labelled (no surrogate id)."""
    joined = star_join(contracts, [internet, personal, phone], KEY, dedupe_satellites=True)
    return label_contracts(joined).select(*CHURN_COLUMNS)


def churn_table(spark: SparkSession, folder: str) -> DataFrame:
    t = customer_tables(spark, folder)
    return build_churn_table(t["contracts"], t["internet"], t["personal"], t["phone"])


# ---------------------------------------------------------------------------------------------
# Joins and labels


def churn_star_join(spark: SparkSession, folder: str) -> DataFrame:
    """The raw star join: repeated satellite rows fan out, values and types unchanged."""
    t = customer_tables(spark, folder)
    return star_join(t["contracts"], [t["internet"], t["personal"], t["phone"]], KEY, dedupe_satellites=False)


def churn_star_join_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The raw star join with its select list generated from the four schemas."""
    return star_join_from_catalog(customer_tables(spark, folder), KEY, exclude=("index",))


def source_column_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of the four customer tables as sorted `table.column` names with their types."""
    return list_columns(spark, customer_tables(spark, folder), exclude=(KEY, "index"))


def churn_label(spark: SparkSession, folder: str) -> DataFrame:
    """Churn label and end timestamp of every contract."""
    c = customer_tables(spark, folder)["contracts"]
    return c.select(KEY, sentinel_to_null("end_date").alias("end_date"),
                    label_from_sentinel("end_date").alias("target"))


# ---------------------------------------------------------------------------------------------
# Cleaning


def churn_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Churn rows that repeat another customer's row on every attribute, with group sizes."""
    return cleaning.duplicate_rows(churn_table(spark, folder), ignore=[KEY])


def churn_drop_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Churn rows that equal no other row on all columns but the key."""
    return cleaning.drop_all_duplicates(stage(churn_table(spark, folder), "customers"), ignore=[KEY])


def unique_rows(table: DataFrame) -> DataFrame:
    """The de-duplicated rows of a staged churn table, staged: the fills, the fences and the output all read them."""
    # NaN becomes NULL first: one NaN charge would make the mean, and so every filled gap, NaN
    return stage(cleaning.drop_all_duplicates(cleaning.normalize_missing(table), ignore=[KEY]), "deduplicated")


def deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    return unique_rows(stage(churn_table(spark, folder), "customers"))


def churn_impute_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """De-duplicated churn rows with numeric gaps set to the mean and text gaps to the mode."""
    return cleaning.impute(deduplicated(spark, folder), exclude=[KEY, "id"])


def cleaning_steps(spark: SparkSession, folder: str) -> tuple[DataFrame, dict, DataFrame, dict]:
    return cleaning_steps_of(stage(churn_table(spark, folder), "customers"))


def cleaning_steps_of(table: DataFrame) -> tuple[DataFrame, dict, DataFrame, dict]:
    """What cleaning a staged churn table works with: the de-duplicated rows, the fill values, the filled rows, the fences."""
    unique = unique_rows(table)
    fills = cleaning.fill_values(unique, exclude=[KEY, "id"])
    imputed = cleaning.apply_fills(unique, fills)
    return unique, fills, imputed, cleaning.iqr_fences(imputed, CHARGE_COLUMNS)


def _imputed_with_fences(spark: SparkSession, folder: str):
    return cleaning_steps(spark, folder)[2:]


def churn_outlier_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Inclusive interquartile fences of the charge columns after de-duplication and imputation."""
    imputed, fences = _imputed_with_fences(spark, folder)
    outside = imputed.agg(*[
        F.count_if(~F.coalesce(F.col(c).between(F.lit(lo), F.lit(hi)), F.lit(False))).alias(c)
        if lo is not None else F.count(F.lit(1)).alias(c)
        for c, (_, _, lo, hi) in fences.items()]).first()
    rows = [(c, q1, q3, lo, hi, int(outside[c])) for c, (q1, q3, lo, hi) in fences.items()]
    return spark.createDataFrame(
        rows, "column_name string, q1 double, q3 double, lower double, upper double, n_outside bigint")


def churn_iqr_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose charges fall outside the fences (or are missing)."""
    imputed, fences = _imputed_with_fences(spark, folder)
    return cleaning.iqr_outliers(imputed, fences).select(KEY, *CHARGE_COLUMNS)


def clean_churn_table(spark: SparkSession, folder: str) -> DataFrame:
    """De-duplicate, impute, then drop charge outliers; each step's statistics come from the
    previous step's output."""
    imputed, fences = _imputed_with_fences(spark, folder)
    return cleaning.drop_iqr_outliers(imputed, fences)


def churn_cleaning_report(spark: SparkSession, folder: str) -> DataFrame:
    """What each cleaning step does: rows dropped, values missing before and after filling, and outliers
    per charge column.  Measures of whole rows have an empty column_name."""
    unique, _, imputed, fences = cleaning_steps(spark, folder)
    columns = [c for c in CHURN_COLUMNS if c != KEY]
    # the churn table has one row per contract
    rows_in = customer_tables(spark, folder)["contracts"].count()
    before = unique.agg(F.count(F.lit(1)).alias("rows"), *[F.count(c).alias(c) for c in columns]).first()
    after = imputed.agg(*[F.count(c).alias(c) for c in columns], F.count_if(~cleaning.inside_fences(fences)).alias("dropped"),
                        *[F.count_if(~cleaning.inside_fences({c: f})).alias(f"{c}_outside") for c, f in fences.items()]).first()
    report = [("rows_in", "", rows_in), ("duplicate_rows", "", rows_in - before["rows"]), ("outlier_rows", "", after["dropped"]),
              ("rows_out", "", before["rows"] - after["dropped"]),
              *[("missing", c, before["rows"] - before[c]) for c in columns],
              *[("still_missing", c, before["rows"] - after[c]) for c in columns],
              *[("outliers", c, after[f"{c}_outside"]) for c in fences]]
    return spark.createDataFrame(report, "measure string, column_name string, n bigint")


# ---------------------------------------------------------------------------------------------
# Analytics


def _churn_counts():
    return [F.count(F.lit(1)).alias("customers"), F.sum("target").cast("long").alias("churned")]


def churn_rate_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Churn rate per contract type and internet service (NULL service = no internet row)."""
    return (churn_table(spark, folder).groupBy("type", "internet_service").agg(*_churn_counts())
            .withColumn("churn_rate", F.col("churned") / F.col("customers")))


def churn_by_tenure_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Churn and average monthly charges per month of contract start."""
    return (churn_table(spark, folder)
            .groupBy(F.date_format("begin_date", "yyyy-MM").alias("cohort"))
            .agg(*_churn_counts(), F.avg("monthly_charges").alias("avg_monthly_charges"))
            .select("cohort", "customers", "churned", (F.col("churned") / F.col("customers")).alias("churn_rate"),
                    "avg_monthly_charges"))


def revenue_at_risk_by_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue kept and lost to churn per payment method."""
    kept = F.coalesce(F.sum(F.when(F.col("target") == 0, F.col("monthly_charges"))), F.lit(0.0))
    lost = F.coalesce(F.sum(F.when(F.col("target") == 1, F.col("monthly_charges"))), F.lit(0.0))
    out = (churn_table(spark, folder).groupBy("payment_method")
           .agg(*_churn_counts(), kept.alias("kept_revenue"), lost.alias("lost_revenue")))
    total = F.col("kept_revenue") + F.col("lost_revenue")
    return out.withColumn("lost_share", F.when(total != 0, F.col("lost_revenue") / total))


def churn_by_service_count(spark: SparkSession, folder: str) -> DataFrame:
    """Churn rate by how many add-on internet services a customer takes."""
    n = sum((F.col(c).eqNullSafe(F.lit("Yes"))).cast("int") for c in ADDON_SERVICES)
    return (churn_table(spark, folder).groupBy(n.alias("n_services")).agg(*_churn_counts())
            .withColumn("churn_rate", F.col("churned") / F.col("customers")))


def churn_by_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Churn rate per gender and senior-citizen flag (NULL a value of its own: no personal row or a
    missing field)."""
    return (churn_table(spark, folder).groupBy("gender", "senior_citizen").agg(*_churn_counts())
            .withColumn("churn_rate", F.col("churned") / F.col("customers")))


def satellite_repeated_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and keys that repeat in each customer table, originals included (NULL keys ignored)."""
    parts = []
    for name, df in customer_tables(spark, folder).items():
        per_key = df.groupBy(KEY).agg(F.count(F.lit(1)).alias("n"))
        repeated = F.col(KEY).isNotNull() & (F.col("n") > 1)
        parts.append(per_key.agg(
            F.lit(name).alias("table_name"),
            F.sum("n").cast("long").alias("total_rows"),
            F.coalesce(F.sum(F.when(repeated, F.col("n"))), F.lit(0)).cast("long").alias("repeated_rows"),
            F.count_if(repeated).alias("repeated_keys")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------------------------
# Approximate statistics for very large tables


def approx_charge_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Interquartile fences of the contract charges from approximate quartiles."""
    from kestrel.operators.approx import approx_fences
    return approx_fences(customer_tables(spark, folder)["contracts"], CHARGE_COLUMNS)


def approx_charge_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate deciles of monthly charges per contract type."""
    from kestrel.operators.approx import approx_quantiles_by
    return approx_quantiles_by(customer_tables(spark, folder)["contracts"], "type", "monthly_charges",
                               [i / 10 for i in range(1, 10)])
