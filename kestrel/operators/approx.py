"""Approximate statistics for very large tables: bounded-memory sketches merged across tasks.

`percentile_approx` keeps a Greenwald-Khanna summary of fixed size per group and column, and
`approx_count_distinct` a HyperLogLog++ register set, so neither holds the values themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Summary size for percentile_approx: the rank error is at most n / ACCURACY.
ACCURACY = 10_000
# Sizes of the stored sketches: 2**15 HyperLogLog registers (standard error 0.6%), KLL summaries with a rank error of 0.2%.
REGISTERS_LOG2 = 15
SUMMARY_SIZE = 2_000


def approx_distinct(df: DataFrame, cols: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """(column_name, approx_distinct) per column.

    The columns are unpivoted and grouped by name, so each sketch is one aggregation buffer of a
    grouped aggregate; a single aggregate holding one large sketch per column is several times
    slower to generate and merge."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value")) for c in cols
    ])).alias("kv")).select("kv.*")
    return long.groupBy("column_name").agg(F.approx_count_distinct("value", rsd).alias("approx_distinct"))


def approx_fences(df: DataFrame, cols: Sequence[str], k: float = 1.5, accuracy: int = ACCURACY) -> DataFrame:
    """Interquartile fences from approximate quartiles, with the exact count of values outside them."""
    qs = df.agg(*[F.percentile_approx(F.col(f"`{c}`"), [0.25, 0.75], accuracy).alias(f"_{i}")
                  for i, c in enumerate(cols)]).first()
    fences = {}
    for i, c in enumerate(cols):
        q = qs[f"_{i}"]
        if q is None:
            fences[c] = (None, None, None, None)
        else:
            q1, q3 = float(q[0]), float(q[1])
            fences[c] = (q1, q3, q1 - k * (q3 - q1), q3 + k * (q3 - q1))
    outside = df.agg(*[
        (F.count_if(F.col(f"`{c}`").isNotNull() & ~F.col(f"`{c}`").between(F.lit(f[2]), F.lit(f[3])))
         if f[2] is not None else F.lit(0)).alias(f"_{i}") for i, (c, f) in enumerate(fences.items())]).first()
    rows = [(c, *f, int(outside[f"_{i}"])) for i, (c, f) in enumerate(fences.items())]
    return df.sparkSession.createDataFrame(
        rows, "column_name string, q1 double, q3 double, lower double, upper double, n_outside bigint")


def approx_quantiles_by(df: DataFrame, group: str, col: str, probs: Sequence[float],
                        accuracy: int = ACCURACY, index_name: str = "decile") -> DataFrame:
    """Approximate quantiles of `col` per group (NULL a group), one row per (group, quantile index)."""
    agg = df.where(F.col(col).isNotNull()).groupBy(group).agg(
        F.percentile_approx(F.col(col), list(probs), accuracy).alias("_q"))
    return agg.select(group, F.posexplode("_q").alias("_i", "value")).select(
        group, (F.col("_i") + 1).cast("int").alias(index_name), F.col("value").cast("double").alias("value"))


def sketched_profile(df: DataFrame) -> DataFrame:
    """One row per column: total_rows, non_null (neither NULL nor NaN), numbers (non-NULL values of a double column), and
    mergeable sketches of its distinct values and, for doubles, of their distribution.

    Profiles of parts of a table can be stored and later merged with `merged_profile`, without reading the parts again."""
    cells = []
    for f in df.schema.fields:
        value = F.col(f"`{f.name}`")
        number = F.when(~F.isnan(value), value) if isinstance(f.dataType, T.DoubleType) else F.lit(None).cast("double")
        text = number if isinstance(f.dataType, T.DoubleType) else value
        cells.append(F.struct(F.lit(f.name).alias("column_name"), text.cast("string").alias("text"), number.alias("number")))
    return df.select(F.explode(F.array(*cells)).alias("cell")).select("cell.*").groupBy("column_name").agg(
        F.count(F.lit(1)).alias("total_rows"), F.count("text").alias("non_null"), F.count("number").alias("numbers"),
        F.hll_sketch_agg("text", REGISTERS_LOG2).alias("distinct_sketch"), F.kll_sketch_agg_double("number", SUMMARY_SIZE).alias("value_sketch"))


def merged_profile(profiles: DataFrame) -> DataFrame:
    """One profile per column from the profiles of parts."""
    return profiles.groupBy("column_name").agg(*[F.sum(c).alias(c) for c in ("total_rows", "non_null", "numbers")],
                                               F.hll_union_agg("distinct_sketch").alias("distinct_sketch"),
                                               F.kll_merge_agg_double("value_sketch", SUMMARY_SIZE).alias("value_sketch"))


def profile_figures(profiles: DataFrame) -> DataFrame:
    """The profiles with their sketches read out: approx_distinct, and q25, q50, q75 of double columns."""
    quantiles = [F.when(F.col("numbers") > 0, F.kll_sketch_get_quantile_double("value_sketch", F.lit(q / 100))).alias(f"q{q}") for q in (25, 50, 75)]
    return profiles.select(*[c for c in profiles.columns if not c.endswith("_sketch") and c != "numbers"],
                           F.hll_sketch_estimate("distinct_sketch").alias("approx_distinct"), *quantiles)
