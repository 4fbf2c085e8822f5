"""Duplicate removal, gap filling and interquartile outlier rules.

Every statistic is computed in one pass over all columns, and group-wise work uses partial
aggregates (map-side combine), so a duplicate group or a category holding a third of the rows
does not end up on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.operators.joins import broadcast_if_small
from kestrel.operators.ranking import exact_quantiles
from kestrel.session import stage

NUMERIC = (T.DoubleType, T.FloatType, T.IntegerType, T.LongType, T.ShortType, T.ByteType)
INTEGRAL = (T.IntegerType, T.LongType, T.ShortType, T.ByteType)
FLOATING = (T.DoubleType, T.FloatType)


def columns_of(df: DataFrame, kinds: tuple, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, kinds) and f.name not in exclude]


def normalize_missing(df: DataFrame) -> DataFrame:
    """Turn floating-point NaN into SQL NULL, so averages and counts treat it as missing."""
    floats = set(columns_of(df, FLOATING))
    return df.select(*[
        (F.when(~F.isnan(F.col(f"`{c}`")), F.col(f"`{c}`")).alias(c) if c in floats else F.col(f"`{c}`"))
        for c in df.columns])


def _features(df: DataFrame, ignore: Sequence[str]) -> list[str]:
    return [c for c in df.columns if c not in set(ignore)]


def drop_all_duplicates(df: DataFrame, ignore: Sequence[str] = ("id", "customer_id")) -> DataFrame:
    """Drop every member of each group of rows equal on all columns but `ignore` (NULLs equal).

    Rows are first counted by a hash of the compared columns.  A row whose hash stands alone has no equal and stays
    where it is; only the others are grouped by the columns themselves.  `df` is read three times.
    """
    feats = _features(df, ignore)
    kept = [c for c in df.columns if c in set(ignore)]
    hashed = df.withColumn("_hash", F.xxhash64(*[F.col(f"`{c}`") for c in feats]))
    shared = broadcast_if_small(stage(hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_hash"), "shared_hashes"))
    grouped = (hashed.join(shared, "_hash", "left_semi").groupBy(*[F.col(f"`{c}`") for c in feats])
               .agg(F.count(F.lit(1)).alias("_n"), *[F.first(F.col(f"`{c}`")).alias(c) for c in kept]))
    columns = [F.col(f"`{c}`") for c in df.columns]
    return hashed.join(shared, "_hash", "left_anti").select(*columns).unionByName(grouped.where(F.col("_n") == 1).select(*columns))


def duplicate_rows(df: DataFrame, ignore: Sequence[str] = ("id", "customer_id"),
                   size_col: str = "group_size") -> DataFrame:
    """Rows equal to at least one other row on all columns but `ignore` (NULLs equal), with the
    size of their group.

    The compared columns are packed into one struct: group sizes come from a partial aggregate on
    it, and the rows are matched back with a single-key equi-join (struct equality treats NULL
    fields as equal; AQE splits a skewed group).
    """
    feats = _features(df, ignore)
    keyed = df.withColumn("_row", F.struct(*[F.col(f"`{c}`") for c in feats]))
    groups = keyed.groupBy("_row").agg(F.count(F.lit(1)).alias(size_col)).where(F.col(size_col) > 1)
    return keyed.join(groups, "_row").select(*[F.col(f"`{c}`") for c in df.columns], size_col)


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep the first row per key in `order_by` order (partial aggregate, skew-safe)."""
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(f"`{c}`") for c in others])
    order = F.struct(*[F.col(f"`{c}`") for c in order_by])
    return (df.groupBy(*keys).agg(F.min_by(packed, order).alias("_row"))
            .select(*keys, "_row.*").select(*df.columns))


def fill_values(df: DataFrame, exclude: Sequence[str] = ("id", "customer_id")) -> dict[str, object]:
    """Fill value per column: the mean for numeric columns (rounded for integers), the most frequent
    value for text (ties to the smallest in binary order).  Timestamps and all-NULL columns get none.
    """
    numeric = columns_of(df, NUMERIC, exclude)
    integral = set(columns_of(df, INTEGRAL, exclude))
    text = columns_of(df, (T.StringType,), exclude)
    fills: dict[str, object] = {}
    if numeric:
        row = df.agg(*[F.avg(F.col(f"`{c}`")).alias(c) for c in numeric]).first()
        for c in numeric:
            if row[c] is not None:
                fills[c] = int(_round_half_up(row[c])) if c in integral else row[c]
    if text:
        long = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("name"), F.col(f"`{c}`").alias("value")) for c in text
        ])).alias("kv")).select("kv.name", "kv.value").where(F.col("value").isNotNull())
        counts = long.groupBy("name", "value").agg(F.count(F.lit(1)).alias("n"))
        best = counts.groupBy("name").agg(F.min(F.struct((-F.col("n")).alias("neg"), "value")).alias("b"))
        for r in best.select("name", "b.value").collect():
            fills[r["name"]] = r["value"]
    return fills


def _round_half_up(x: float) -> int:
    import math
    return math.floor(x + 0.5)


def apply_fills(df: DataFrame, fills: dict[str, object]) -> DataFrame:
    return df.select(*[
        (F.coalesce(F.col(f"`{c}`"), F.lit(fills[c]).cast(df.schema[c].dataType)).alias(c)
         if c in fills else F.col(f"`{c}`")) for c in df.columns])


def impute(df: DataFrame, exclude: Sequence[str] = ("id", "customer_id")) -> DataFrame:
    """Fill numeric gaps with the column mean and text gaps with the column mode (one pass each)."""
    return apply_fills(df, fill_values(df, exclude))


def iqr_fences(df: DataFrame, cols: Sequence[str] | None = None, k: float = 1.5) -> dict[str, tuple]:
    """Inclusive fences [Q1 - k*IQR, Q3 + k*IQR] per floating column, from exact interpolated quartiles.
    Returns {column: (q1, q3, lower, upper)}; columns without values get Nones."""
    cols = list(cols) if cols is not None else columns_of(df, FLOATING)
    qs = exact_quantiles(df, cols, [0.25, 0.75])
    out = {}
    for c in cols:
        q1, q3 = qs[c]
        if q1 is None:
            out[c] = (None, None, None, None)
        else:
            iqr = q3 - q1
            out[c] = (q1, q3, q1 - k * iqr, q3 + k * iqr)
    return out


def inside_fences(fences: dict[str, tuple]):
    """Column that is true when every fenced column lies within its fences (NULL counts as outside)."""
    cond = F.lit(True)
    for c, (_, _, lo, hi) in fences.items():
        if lo is None:
            cond = cond & F.lit(False)
        else:
            cond = cond & F.coalesce(F.col(f"`{c}`").between(F.lit(lo), F.lit(hi)), F.lit(False))
    return cond


def iqr_outliers(df: DataFrame, fences: dict[str, tuple]) -> DataFrame:
    """Rows with any fenced column outside its fences or NULL."""
    return df.where(~inside_fences(fences))


def drop_iqr_outliers(df: DataFrame, fences: dict[str, tuple]) -> DataFrame:
    """Rows with every fenced column inside its fences; the complement of `iqr_outliers`."""
    if not fences:
        return df
    return df.where(inside_fences(fences))
