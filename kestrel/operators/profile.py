"""Column profiles: counts, NULLs, cardinalities, roles, numeric summaries, value counts, histograms.

Each profile scans the table once for all columns: per-column statistics are computed in a single
aggregate, and per-value work goes through an unpivot followed by a partial aggregate.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.operators.ranking import exact_quantiles


def _q(c: str):
    return F.col(f"`{c}`")


def string_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def unpivot_text(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value) for every cell of the given text columns, NULL cells included."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), _q(c).cast("string").alias("value")) for c in cols
    ])).alias("kv")).select("kv.column_name", "kv.value")


def table_profile(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Per column: its type in Spark's simple form, position, the row count and the non-NULL count."""
    cols = [f for f in df.schema.fields if f.name not in exclude]
    row = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(_q(f.name)).alias(f"_nn{i}") for i, f in enumerate(cols)]).first()
    spark = df.sparkSession
    return spark.createDataFrame(
        [(f.name, f.dataType.simpleString(), i + 1, row["_rows"], row[f"_nn{i}"]) for i, f in enumerate(cols)],
        "column_name string, data_type string, position int, total_rows bigint, non_null bigint")


def null_counts(df: DataFrame) -> DataFrame:
    """Per column: NULL count, whether it has any, and the row count (one aggregate)."""
    cols = df.columns
    row = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(_q(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)]).first()
    return df.sparkSession.createDataFrame(
        [(c, row[f"_n{i}"], row[f"_n{i}"] > 0, row["_rows"]) for i, c in enumerate(cols)],
        "column_name string, null_count bigint, has_nulls boolean, total_rows bigint")


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows per (column, non-NULL value): the data behind count plots."""
    return (unpivot_text(df, cols).where(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))


def cardinalities(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Exact distinct non-NULL values per column, and how many of the columns share that count."""
    per_col = (value_counts(df, cols).groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values")))
    spark = df.sparkSession
    names = spark.createDataFrame([(c,) for c in cols], "column_name string")
    per_col = names.join(per_col, "column_name", "left").select(
        "column_name", F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"))
    same = per_col.groupBy("distinct_values").agg(F.count(F.lit(1)).alias("columns_with_same_count"))
    return per_col.join(same, "distinct_values").select("column_name", "distinct_values", "columns_with_same_count")


def column_roles(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """'binary' for exactly two distinct non-NULL values, else 'multi'; binary columns holding only
    'Yes'/'No' are yes/no; high_value is the larger binary value (binary order)."""
    per_col = (value_counts(df, cols).groupBy("column_name")
               .agg(F.count(F.lit(1)).alias("k"), F.max("value").alias("hi"),
                    F.bool_and(F.col("value").isin("Yes", "No")).alias("yn")))
    spark = df.sparkSession
    names = spark.createDataFrame([(c,) for c in cols], "column_name string")
    j = names.join(per_col, "column_name", "left")
    binary = F.coalesce(F.col("k") == 2, F.lit(False))
    return j.select("column_name",
                    F.when(binary, F.lit("binary")).otherwise(F.lit("multi")).alias("role"),
                    (binary & F.coalesce(F.col("yn"), F.lit(False))).alias("is_yes_no"),
                    F.when(binary, F.col("hi")).alias("high_value"))


def describe_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """n, mean, sample std, min, interpolated quartiles and max per numeric column, as doubles."""
    stats = df.agg(*[e for i, c in enumerate(cols) for e in (
        F.count(_q(c)).alias(f"n{i}"), F.avg(_q(c)).alias(f"mean{i}"), F.stddev_samp(_q(c)).alias(f"std{i}"),
        F.min(_q(c)).cast("double").alias(f"min{i}"), F.max(_q(c)).cast("double").alias(f"max{i}"))]).first()
    qs = exact_quantiles(df, cols, [0.25, 0.5, 0.75])
    rows = []
    for i, c in enumerate(cols):
        n = stats[f"n{i}"]
        std = stats[f"std{i}"] if n >= 2 else None
        if std is not None and math.isnan(std):
            std = None
        rows.append((c, n, stats[f"mean{i}"], std, stats[f"min{i}"], *qs[c], stats[f"max{i}"]))
    return df.sparkSession.createDataFrame(
        rows, "column_name string, n bigint, mean double, std double, min double, q25 double, q50 double, "
              "q75 double, max double")


_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def micros_since_epoch(c) -> F.Column:
    """Microseconds since 1970-01-01 of a timestamp without time zone (independent of the session zone)."""
    return F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, {c})")


def from_micros(spark: SparkSession, micros: float | None):
    import datetime
    if micros is None:
        return None
    return datetime.datetime(1970, 1, 1) + datetime.timedelta(microseconds=int(math.trunc(micros)))


def describe_timestamp(df: DataFrame, col: str) -> DataFrame:
    """Count, mean, min, quartiles and max of a timestamp column; mean and quartiles are taken on
    microseconds since the epoch and truncated to whole microseconds."""
    us = df.select(micros_since_epoch(f"`{col}`").alias("us"))
    row = us.agg(F.count("us").alias("n"), F.sum(F.col("us").cast("decimal(38,0)")).alias("sum"), F.min("us").alias("min"),
                 F.max("us").alias("max")).first()
    # whole numbers throughout: a mean of doubles loses microseconds as the table grows
    total = int(row["sum"] or 0)
    mean = (abs(total) // row["n"]) * (1 if total >= 0 else -1) if row["n"] else None
    q = exact_quantiles(us, ["us"], [0.25, 0.5, 0.75])["us"]
    spark = df.sparkSession
    vals = [mean, row["min"], *q, row["max"]]
    return spark.createDataFrame(
        [(row["n"], *[from_micros(spark, v) for v in vals])],
        "n bigint, mean timestamp_ntz, min timestamp_ntz, q25 timestamp_ntz, q50 timestamp_ntz, "
        "q75 timestamp_ntz, max timestamp_ntz")


def bin_count(n: int, span: float, iqr: float) -> int:
    """Bins for n values over a range: the larger number of Sturges' and Freedman and Diaconis' rules (the
    latter only where the interquartile range is above 0)."""
    sturges = math.ceil(math.log2(n)) + 1
    return max(sturges, math.ceil(span / (2.0 * iqr * n ** (-1.0 / 3.0)))) if iqr > 0 else sturges


def histogram(df: DataFrame, col: str) -> DataFrame:
    """Equal-width histogram with an automatic number of bins.  Last bin closed; empty bins kept."""
    vals = df.select(_q(col).cast("double").alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    row = vals.agg(F.count("v").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    n, lo, hi = row["n"], row["lo"], row["hi"]
    spark = df.sparkSession
    schema = "bin int, lower double, upper double, count bigint"
    if not n:
        return spark.createDataFrame([], schema)
    if lo == hi:
        return spark.createDataFrame([(1, lo - 0.5, lo + 0.5, n)], schema)
    q1, q3 = exact_quantiles(vals, ["v"], [0.25, 0.75])["v"]
    bins = bin_count(n, hi - lo, q3 - q1)
    edges = [lo + (hi - lo) * i / bins for i in range(bins + 1)]
    edges[-1] = hi
    # bin index from the edges themselves, so a value equal to an edge lands above it
    idx = F.least(F.greatest(F.floor((F.col("v") - F.lit(lo)) / F.lit((hi - lo) / bins)).cast("int") + 1, F.lit(1)),
                  F.lit(bins))
    edge_arr = F.array(*[F.lit(e) for e in edges])
    fixed = (F.when(F.col("v") < F.element_at(edge_arr, idx), idx - 1)
             .when((idx < bins) & (F.col("v") >= F.element_at(edge_arr, idx + 1)), idx + 1).otherwise(idx))
    counts = vals.groupBy(fixed.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    all_bins = spark.createDataFrame([(i + 1, edges[i], edges[i + 1]) for i in range(bins)],
                                     "bin int, lower double, upper double")
    return (all_bins.join(counts, "bin", "left")
            .select("bin", "lower", "upper", F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def duplicate_key_count(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key repeats (all copies), distinct repeated keys, and rows repeated entirely."""
    per_key = df.where(_q(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    keys = per_key.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("long").alias("rk"),
                       F.count_if(F.col("n") > 1).alias("k")).first()
    per_row = df.groupBy(*[_q(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("n"))
    rows = per_row.agg(F.sum("n").alias("total"),
                       F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("long").alias("er")).first()
    return df.sparkSession.createDataFrame(
        [(rows["total"] or 0, keys["rk"], keys["k"], rows["er"])],
        "total_rows bigint, repeated_key_rows bigint, repeated_keys bigint, exact_repeat_rows bigint")


def run_metrics(df: DataFrame, name: str, null_cols: Sequence[str] = ()):
    """Attach an Observation counting rows and NULLs of `null_cols` while `df` is computed by its
    consumer (no extra scan).  Returns (df, observation, column count); read `observation.get`
    after an action has run."""
    from pyspark.sql import Observation
    obs = Observation(name)
    exprs = [F.count(F.lit(1)).alias("rows"),
             *[F.count_if(_q(c).isNull() | (_q(c) == F.lit(""))).alias(f"null_{c}") for c in null_cols]]
    return df.observe(obs, *exprs), obs, len(df.columns)
