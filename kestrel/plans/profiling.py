"""Profiles of the churn and project tables: the checks a data team runs before trusting a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import profile
from kestrel.operators.approx import merged_profile, profile_figures, sketched_profile
from kestrel.operators.sorting import preview
from kestrel.plans.churn import KEY, build_churn_table, churn_table, customer_tables
from kestrel.session import run_dir
from kestrel.sources.tables import read_table


def churn_table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per churn-table column: type, position, row count and non-NULL count."""
    return profile.table_profile(churn_table(spark, folder))


def projects_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per column of the raw projects table."""
    return profile.null_counts(read_table(spark, folder, "projects"))


def _text_features(df: DataFrame) -> list[str]:
    return profile.string_columns(df, exclude=(KEY,))


def churn_column_cardinalities(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct non-NULL values of every text feature of the churn table."""
    df = churn_table(spark, folder)
    return profile.cardinalities(df, _text_features(df))


def churn_column_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Binary / multi-valued role of every text feature, and whether binary ones are yes/no."""
    df = churn_table(spark, folder)
    return profile.column_roles(df, _text_features(df))


def churn_describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of the numeric columns of the churn table."""
    return profile.describe_numeric(churn_table(spark, folder),
                                    ["monthly_charges", "total_charges", "senior_citizen", "target"])


def churn_describe_begin_date(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, min, quartiles and max of contract start dates (as midnight timestamps)."""
    c = customer_tables(spark, folder)["contracts"]
    return profile.describe_timestamp(c.select(c["begin_date"].cast("timestamp_ntz").alias("begin_date")),
                                      "begin_date")


def churn_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per category of each text feature of the churn table."""
    df = churn_table(spark, folder)
    return profile.value_counts(df, _text_features(df))


def monthly_charges_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Equal-width histogram of contract monthly charges, bin width chosen automatically."""
    return profile.histogram(customer_tables(spark, folder)["contracts"], "monthly_charges")


def numeric_feature_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of total charges and of the senior-citizen flag in the churn table."""
    table = churn_table(spark, folder)
    parts = [profile.histogram(table, c).select(F.lit(c).alias("column_name"), "*") for c in ("total_charges", "senior_citizen")]
    return parts[0].unionByName(parts[1])


def projects_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Project rows with a repeated id, and rows repeated entirely."""
    return profile.duplicate_key_count(read_table(spark, folder, "projects"), "id")


def churn_preview(spark: SparkSession, folder: str) -> DataFrame:
    """First five churn rows by customer_id, then the other columns, NULLs last."""
    tables = customer_tables(spark, folder)
    # the key leads the order, so only customers among the first five keys can be shown
    first = F.broadcast(tables["contracts"].orderBy(F.col(KEY).asc_nulls_last()).limit(5).select(F.col(KEY).alias("_first")))
    few = {name: t.join(first, t[KEY].eqNullSafe(F.col("_first")), "left_semi") for name, t in tables.items()}
    return preview(build_churn_table(**few), 5)


def profile_by_load(spark: SparkSession, loads: dict[str, DataFrame], path: str | None = None) -> DataFrame:
    """Profile a table that grows load by load: a row per load and column, and per column one for all loads.

    Each load is read once, when it arrives; its profile is stored below `path`, beside those of earlier loads.  The
    whole table's profile comes from the stored ones alone."""
    path = path or run_dir(spark, "profiles")
    for load, rows in loads.items():
        sketched_profile(rows).select(F.lit(load).alias("load"), "*").coalesce(1).write.parquet(f"{path}/{load}")
    stored = spark.read.parquet(f"{path}/*")
    whole = merged_profile(stored).select(F.lit("all").alias("load"), "*")
    return profile_figures(stored.unionByName(whole))
