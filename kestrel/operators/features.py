"""Feature encoders, reproducible stratified splits and folds, and class weights.

Everything that needs an order (splits, folds, ordered target encoding) orders rows by the md5
of '<seed>:<key>' and then the key, and ranks them with the distributed running total, so the
result does not depend on partitioning and no class or category is sorted in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.joins import broadcast_if_small
from kestrel.operators.ranking import hex_prefix_bucket, hex_width_for
from kestrel.session import stage

# Hex digits that name a range of the seeded order when classes are cut into blocks: 4,096 ranges per class.
RANGE_DIGITS = 3
# Rows in a part of the seeded order, at most about, when categories are encoded.  Small parts can be dealt evenly to tasks.
ROWS_PER_PART = 2_500
PART = "_part"


def seeded_order(key: str, seed: int = 42) -> Column:
    """Lowercase hex md5 of '<seed>:<key>': a reproducible shuffle order."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def class_blocks(df: DataFrame, label: str, key: str, block: Callable[[Column, Column], Column], name: str, seed: int = 42) -> DataFrame:
    """Cut each class, in seeded order, into consecutive blocks: `block(rank, class size)` names the block of a 1-based rank.

    Rows are counted by class and the first digits of their place in the order.  Most such ranges lie within one block,
    which so is known without ranking or moving their rows; only the few ranges that hold a boundary are ranked."""
    place = F.substring(seeded_order(key, seed), 1, RANGE_DIGITS)
    before = Window.partitionBy("_class").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = df.groupBy(F.col(label).alias("_class"), place.alias("_range")).agg(F.count(F.lit(1)).alias("_n")).select(
        "_class", "_range", "_n", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
        F.sum("_n").over(Window.partitionBy("_class")).alias("_class_n"))
    ranges = F.broadcast(stage(ranges.withColumn("_first", block(F.col("_before") + 1, F.col("_class_n")))
                               .withColumn("_last", block(F.col("_before") + F.col("_n"), F.col("_class_n"))), "class_ranges"))
    placed = df.withColumn("_place", place)
    placed = placed.join(ranges, placed[label].eqNullSafe(ranges["_class"]) & placed["_place"].eqNullSafe(ranges["_range"]))
    whole = placed.where(F.col("_first") == F.col("_last")).select(*df.columns, F.col("_first").alias(name))
    # the md5 text is computed where the rows arrive
    cut = placed.where(F.col("_first") != F.col("_last")).repartition("_class", "_range")
    rank = F.col("_before") + F.row_number().over(Window.partitionBy("_class", "_range").orderBy(seeded_order(key, seed), key))
    return whole.unionByName(cut.withColumn("_rank", rank).select(*df.columns, block(F.col("_rank"), F.col("_class_n")).alias(name)))


def stratified_split(df: DataFrame, label: str, key: str, test: float = 0.25, seed: int = 42,
                     split_col: str = "split") -> DataFrame:
    """Within each class, in seeded order, the last ceil(test * class size) rows are 'valid' and
    the rest 'train'."""
    return class_blocks(df, label, key, lambda rank, n: F.when(rank > n - F.ceil(n * F.lit(test)), F.lit("valid")).otherwise(F.lit("train")),
                        split_col, seed)


def fold_of_rank(rank: Column, n: Column, k: int) -> Column:
    """Block number (1..k) of a 1-based rank when n rows are cut into k consecutive blocks whose
    sizes differ by at most one, larger blocks first."""
    q = F.floor(n / k)
    r = n - q * k
    big = r * (q + 1)
    return F.when(rank <= big, F.floor((rank - 1) / (q + 1)) + 1).otherwise(
        r + F.floor((rank - big - 1) / F.greatest(q, F.lit(1))) + 1).cast("int")


def stratified_folds(df: DataFrame, label: str, key: str, k: int = 5, seed: int = 42, fold_col: str = "fold") -> DataFrame:
    """Assign each row to one of k folds: within each class, in seeded order, consecutive blocks."""
    return class_blocks(df, label, key, lambda rank, n: fold_of_rank(rank, n, k), fold_col, seed)


def in_parts(df: DataFrame, key: str, rows: int, seed: int = 42) -> DataFrame:
    """Add `_part`, which cuts the seeded order into consecutive parts; `rows` is the number of rows."""
    return df.withColumn(PART, F.coalesce(hex_prefix_bucket(seeded_order(key, seed), hex_width_for(rows, ROWS_PER_PART)), F.lit("")))


def ordered_target_encoding(df: DataFrame, cols: Sequence[str], label: str, key: str, seed: int = 42,
                            prior: float | None = None, suffix: str = "_te", tasks: int | None = None) -> DataFrame:
    """c_te = (sum of the label over earlier rows of the same category + prior) / (earlier rows + 1),
    rows in seeded order; NULL is a category.  A row never sees its own label.

    Rows that were dealt by the `_part` of `in_parts` and kept aren't moved again; others are dealt to `tasks` partitions."""
    if not cols:
        return df
    row = df.agg(F.avg(F.col(label).cast("double")).alias("p"), F.count(F.lit(1)).alias("n")).first()
    if prior is None:
        prior = row["p"]
    order = seeded_order(key, seed)
    dealt = PART in df.columns
    parted = df if dealt else in_parts(df, key, row["n"], seed)
    y = F.col(label).cast("double")
    # label sum and rows of every category in the parts before each part, for all columns at once
    totals = parted.select("_part", y.alias("_y"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols])).alias("kv")
    ).groupBy("kv.column", "kv.value", "_part").agg(F.sum("_y").alias("s"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("column", "value").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stage(totals.select("column", F.col("value").alias("_v"), F.col("_part").alias("_p"), F.coalesce(F.sum("s").over(before), F.lit(0.0)).alias("_s"),
                                  F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_n")), "encoding_offsets")
    # rows move once: the windows of all columns run inside the parts, in an order that is computed there
    out = (parted if dealt else parted.repartition(tasks, PART) if tasks else parted.repartition(PART)).withColumn("_order", order)
    for c in cols:
        o = broadcast_if_small(offsets.where(F.col("column") == c).drop("column"))
        joined = out.join(o, (out["_part"] == o["_p"]) & out[c].cast("string").eqNullSafe(o["_v"]), "left")
        earlier = Window.partitionBy(c, "_part").orderBy("_order", key).rowsBetween(Window.unboundedPreceding, -1)
        encoded = ((F.col("_s") + F.coalesce(F.sum(y).over(earlier), F.lit(0.0)) + F.lit(prior))
                   / (F.col("_n") + F.count(F.lit(1)).over(earlier) + F.lit(1)))
        out = joined.withColumn(f"{c}{suffix}", encoded).drop("_p", "_v", "_s", "_n")
    return out.drop("_order", "_part")


def target_encoding_stats(df: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """(column, value, s, n): label sum and rows per category of each column; NULL is a value."""
    long = df.select(F.col(label).cast("double").alias("_y"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols])).alias("kv"))
    return long.groupBy("kv.column", "kv.value").agg(F.sum("_y").alias("s"), F.count(F.lit(1)).alias("n"))


def apply_target_encoding(df: DataFrame, stats: DataFrame, cols: Sequence[str], prior: float,
                          min_rows: int = 2, suffix: str = "_te") -> DataFrame:
    """c_te = (s + prior) / (n + 1) for categories seen at least `min_rows` times in the fit, else
    the prior (single-row and unseen categories)."""
    out = df
    for c in cols:
        st = stats.where(F.col("column") == c).select(F.col("value").alias("_v"), "s", "n")
        joined = out.join(st, out[c].cast("string").eqNullSafe(st["_v"]), "left")
        enc = F.when(F.col("n") >= min_rows, (F.col("s") + F.lit(prior)) / (F.col("n") + F.lit(1))).otherwise(F.lit(prior))
        out = joined.select(out["*"], enc.alias(f"{c}{suffix}"))
    return out


def standardize_stats(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple]:
    """(mean, population std with 0 taken as 1) per column, over non-NULL values."""
    row = df.agg(*[e for i, c in enumerate(cols) for e in (
        F.avg(F.col(c)).alias(f"m{i}"), F.stddev_pop(F.col(c)).alias(f"s{i}"))]).first()
    out = {}
    for i, c in enumerate(cols):
        m, s = row[f"m{i}"], row[f"s{i}"]
        if s is None or s == 0 or (isinstance(s, float) and math.isnan(s)):
            s = 1.0
        out[c] = (m, s)
    return out


def standardize(df: DataFrame, stats: dict[str, tuple], suffix: str = "_z") -> DataFrame:
    """(x - mean) / std per column; NULL stays NULL."""
    return df.select("*", *[((F.col(c) - F.lit(m)) / F.lit(s)).alias(f"{c}{suffix}") if m is not None
                            else F.lit(None).cast("double").alias(f"{c}{suffix}") for c, (m, s) in stats.items()])


def binary_high_values(df: DataFrame, cols: Sequence[str]) -> dict[str, str]:
    """For each text column with exactly two distinct non-NULL values: the larger value.
    (Unpivot, then two grouped aggregates; several `count_distinct`s in one aggregate would
    expand every row once per column.)"""
    if not cols:
        return {}
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("value")) for c in cols])).alias("kv")
    ).select("kv.*").where(F.col("value").isNotNull())
    per = long.distinct().groupBy("name").agg(
        F.count(F.lit(1)).alias("k"), F.max("value").alias("hi"))
    found = {r["name"]: r["hi"] for r in per.where(F.col("k") == 2).collect()}
    return {c: found[c] for c in cols if c in found}


def encode_binary(df: DataFrame, highs: dict[str, str], suffix: str = "") -> DataFrame:
    """1.0 where the value equals the column's larger value, else 0.0 (NULL too)."""
    return df.select("*", *[F.coalesce((F.col(c) == F.lit(h)).cast("double"), F.lit(0.0)).alias(f"{c}{suffix}_bin")
                            for c, h in highs.items()])


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """(label, n, weight): weight = largest class size / this class's size."""
    per = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    biggest = per.agg(F.max("n")).first()[0]
    return per.withColumn("weight", F.lit(float(biggest or 0)) / F.col("n"))
