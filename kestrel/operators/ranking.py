"""Distributed running totals, ranks and exact quantiles.

A plain `Window.partitionBy(group).orderBy(...)` sends each group to one task.  With few groups
(two classes, a handful of categories, or one whole column) that puts a third of the data or more
on a single core.  The functions here split each group by a *bucket* that is monotone in the sort
order, total every (group, bucket) with a partial aggregate, turn those small totals into offsets,
and only then run the window inside each (group, bucket).  The result equals the plain window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Number of range buckets used for numeric sort keys when the caller does not size them.
NUMERIC_BUCKETS = 512
# Rows one (group, bucket) window task should hold at most; buckets are sized from it.
ROWS_PER_BUCKET = 2_000_000


def null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def hex_prefix_bucket(order_text: Column, width: int = 4) -> Column:
    """Bucket for a hexadecimal sort key (an md5 or sha text): its first `width` characters
    (a single bucket when `width` is 0)."""
    if width <= 0:
        return F.lit("")
    return F.substring(order_text, 1, width)


def hex_width_for(rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Hex-prefix width whose 16**width buckets keep about `rows_per_bucket` rows each."""
    width = 0
    while 16 ** width * rows_per_bucket < rows and width < 8:
        width += 1
    return width


def buckets_for(rows: int, rows_per_bucket: int = ROWS_PER_BUCKET, cap: int = 4096) -> int:
    """Number of range buckets for `rows` distinct sort values."""
    return max(1, min(cap, -(-rows // rows_per_bucket)))


def numeric_range_bucket(df: DataFrame, value_col: str, group_cols: Sequence[str] = (),
                         buckets: int = NUMERIC_BUCKETS) -> DataFrame:
    """Add `_bucket`: the index of the approximate-quantile range holding `value_col`.

    Splits come from `percentile_approx` per group (at most `buckets` values each, a bounded
    result), and rows are placed with MLlib's `Bucketizer`, a binary search in the JVM, so the
    buckets are monotone in the value and hold similar numbers of rows.  Meant for few groups
    (one per profiled column); rows of a group without values land in bucket 0.
    """
    from pyspark.ml.feature import Bucketizer
    if buckets <= 1:
        return df.withColumn("_bucket", F.lit(0))
    probs = [i / buckets for i in range(1, buckets)]
    group_cols = list(group_cols)
    found = df.groupBy(*group_cols).agg(
        F.percentile_approx(F.col(value_col), probs, 10 * buckets).alias("_splits")).collect()
    parts = []
    for row in found:
        inner = sorted({float(x) for x in (row["_splits"] or [])})
        splits = [float("-inf"), *inner, float("inf")]
        part = df
        for c in group_cols:
            part = part.where(F.col(c).eqNullSafe(F.lit(row[c])))
        if len(splits) < 3:
            parts.append(part.withColumn("_bucket", F.lit(0)))
            continue
        b = Bucketizer(splits=splits, inputCol=value_col, outputCol="_bucket_d", handleInvalid="keep")
        parts.append(b.transform(part).withColumn("_bucket", F.col("_bucket_d").cast("int")).drop("_bucket_d"))
    if not parts:
        return df.withColumn("_bucket", F.lit(0))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def running_totals(df: DataFrame, group_cols: Sequence[str], bucket: Column | str,
                   order_cols: Sequence[Column | str], values: dict[str, Column],
                   inclusive: bool = True, few_groups: bool = False) -> DataFrame:
    """For each named value expression, add the running total over the rows of the same group that
    come before (and, if `inclusive`, including) this row in `order_cols` order.

    `bucket` must be non-decreasing in the order given by `order_cols`.  Ties in `order_cols` are
    broken arbitrarily, as in a plain window; pass a unique order for a deterministic result.
    With `few_groups`, the totals of all groups and buckets are sent to every task, and the rows move once, not twice;
    `bucket` must not be a literal then, since Spark drops literals from windows and would move the rows again.
    """
    group_cols = list(group_cols)
    b = F.col(bucket) if isinstance(bucket, str) else bucket
    names = list(values)
    staged = df.withColumn("_b", b)
    for n in names:
        staged = staged.withColumn(f"_v_{n}", values[n])
    totals = staged.groupBy(*group_cols, "_b").agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in names])
    before = Window.partitionBy(*group_cols).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group_cols, "_b", *[
        F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_o_{n}") for n in names])
    offsets = F.broadcast(offsets) if few_groups else offsets
    keys = [*group_cols, "_b"]
    joined = staged.join(offsets, [staged[c].eqNullSafe(offsets[c]) for c in keys], "left")
    joined = joined.select(staged["*"], *[offsets[f"_o_{n}"] for n in names])
    if few_groups:
        # dealt here, so that an order computed from other columns (an md5 text) is computed after the rows have moved
        joined = joined.repartition(*keys)
    frame_end = Window.currentRow if inclusive else -1
    inner = (Window.partitionBy(*group_cols, "_b").orderBy(*order_cols)
             .rowsBetween(Window.unboundedPreceding, frame_end))
    out = joined
    for n in names:
        out = out.withColumn(n, F.col(f"_o_{n}") + F.coalesce(F.sum(f"_v_{n}").over(inner), F.lit(0)))
    return out.drop("_b", *[f"_v_{n}" for n in names], *[f"_o_{n}" for n in names])


def rank_within(df: DataFrame, group_cols: Sequence[str], bucket: Column | str,
                order_cols: Sequence[Column | str], name: str = "rank", few_groups: bool = False) -> DataFrame:
    """1-based position of each row within its group in `order_cols` order (a distributed row_number)."""
    return running_totals(df, group_cols, bucket, order_cols, {name: F.lit(1).cast("long")}, few_groups=few_groups)


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float],
                    rows_per_bucket: int = ROWS_PER_BUCKET) -> dict[str, list]:
    """Exact percentiles with linear interpolation between closest ranks, for several numeric columns.

    Values are counted per distinct value (a partial aggregate, so a value held by a third of the
    rows costs nothing extra), ranked with range buckets, and only the few values sitting at the
    wanted ranks come back to the driver.  Returns {column: [quantile per prob]} (None when empty).
    """
    cols = list(cols)
    if not cols:
        return {}
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("name"), F.col(f"`{c}`").cast("double").alias("value")) for c in cols
    ])).alias("kv")).select("kv.name", "kv.value").where(F.col("value").isNotNull() & ~F.isnan("value"))
    # one row per distinct value, read by every step below: kept (memory, then disk) for the call
    counts = long.groupBy("name", "value").agg(F.count(F.lit(1)).alias("n")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _quantiles_from_counts(df, counts, cols, probs, rows_per_bucket)
    finally:
        counts.unpersist()


def _quantiles_from_counts(df: DataFrame, counts: DataFrame, cols: list, probs: Sequence[float],
                           rows_per_bucket: int) -> dict[str, list]:
    totals = {r["name"]: r["n"] for r in counts.groupBy("name").agg(F.sum("n").alias("n")).collect()}
    wanted = []
    for c in cols:
        n = totals.get(c, 0)
        for p in probs:
            if n:
                h = (n - 1) * p
                wanted.append((c, int(h // 1)))
                wanted.append((c, int(-(-h // 1))))
    if not wanted:
        return {c: [None] * len(probs) for c in cols}
    distinct = counts.count()
    bucketed = numeric_range_bucket(counts, "value", ["name"], buckets_for(distinct, rows_per_bucket))
    ranked = running_totals(bucketed, ["name"], "_bucket", ["value"], {"cum": F.col("n")})
    # a distinct value covers 0-based ranks [cum - n, cum)
    spark = df.sparkSession
    targets = spark.createDataFrame(wanted, "name string, r long").distinct()
    hits = ranked.join(F.broadcast(targets), "name").where(
        (F.col("r") >= F.col("cum") - F.col("n")) & (F.col("r") < F.col("cum"))).select("name", "r", "value")
    at = {(row["name"], row["r"]): row["value"] for row in hits.collect()}
    out = {}
    for c in cols:
        n = totals.get(c, 0)
        vals = []
        for p in probs:
            if not n:
                vals.append(None)
                continue
            h = (n - 1) * p
            lo, hi = int(h // 1), int(-(-h // 1))
            a, b = at[(c, lo)], at[(c, hi)]
            vals.append(a + (b - a) * (h - lo))
        out[c] = vals
    return out
