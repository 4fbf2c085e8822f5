"""Equi-joins: the customer star join, indicator stitching and alignment, and lookups.

Joins are declared and left to Catalyst and AQE: equal-key chains reuse one hash partitioning,
and a side that turns out small at runtime is broadcast by AQE.  An explicit broadcast is used
only for tables whose size is checked first (`broadcast_if_small`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest estimated size of a table that is broadcast explicitly.
BROADCAST_BYTES_LIMIT = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of a plan (no job runs).  Without column statistics the estimate of
    a filter or an aggregate is its input's size, so it only overstates."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_BYTES_LIMIT) -> DataFrame:
    """Mark `df` for broadcast when its estimated size is within `limit`; otherwise leave the
    choice to the planner (AQE still broadcasts it if it turns out small at runtime)."""
    return F.broadcast(df) if estimated_bytes(df) <= limit else df


def null_safe_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    return [left[k].eqNullSafe(right[k]) for k in keys]


def star_join(base: DataFrame, satellites: Sequence[DataFrame], key: str = "customer_id",
              dedupe_satellites: bool = True) -> DataFrame:
    """Left-join the base table to each satellite on `key`, in order.

    With `dedupe_satellites`, a satellite's re-delivered copies of a key count once (the tables
    promise that rows sharing a key are copies); otherwise repeated satellite rows fan out.
    A NULL key matches nothing, as in SQL.
    """
    out = base
    for sat in satellites:
        s = sat.dropDuplicates([key]) if dedupe_satellites else sat
        out = out.join(s, key, "left")
    return out


def star_join_from_catalog(tables: dict[str, DataFrame], key: str = "customer_id",
                           exclude: Sequence[str] = ("index",)) -> DataFrame:
    """Star join whose select list comes from the schemas: key first, then every other column
    ordered by the text 'table.column'.  The first table is the base."""
    names = list(tables)
    cols = sorted(
        (f"{t}.{f.name}", t, f.name) for t in names for f in tables[t].schema.fields
        if f.name != key and f.name not in exclude)
    aliased = {t: tables[t].alias(t) for t in names}
    out = aliased[names[0]]
    for t in names[1:]:
        out = out.join(aliased[t], F.col(f"{names[0]}.{key}") == F.col(f"{t}.{key}"), "left")
    return out.select(F.col(f"{names[0]}.{key}").alias(key), *[F.col(f"{t}.`{c}`").alias(c) for _, t, c in cols])


def exclude_values(df: DataFrame, col: str, blocklist: DataFrame, block_col: str = "name") -> DataFrame:
    """Drop rows whose `col` equals a blocklisted value exactly; NULL values are kept."""
    block = blocklist.select(F.col(block_col).alias("_blocked")).where(F.col("_blocked").isNotNull()).distinct()
    return df.join(broadcast_if_small(block), df[col] == block["_blocked"], "left_anti")


def resolve_codes(df: DataFrame, name_col: str, lookup: DataFrame, code_col: str = "countrycode",
                  with_source: bool = False) -> DataFrame:
    """Resolve a country name to a code with the lookup table (name, code, kind).

    An 'override' row whose name equals the value exactly wins; otherwise an 'alias' whose name
    equals it ignoring case (smallest code when several); otherwise ''.  A matched row without a
    code also gives ''.
    """
    overrides = (lookup.where(F.col("kind") == "override")
                 .groupBy(F.col("name").alias("_o_name")).agg(F.min("code").alias("_o_code")))
    aliases = (lookup.where(F.col("kind") == "alias")
               .groupBy(F.lower("name").alias("_a_name")).agg(F.min("code").alias("_a_code")))
    out = (df.join(broadcast_if_small(overrides), df[name_col] == F.col("_o_name"), "left")
           .join(broadcast_if_small(aliases), F.lower(df[name_col]) == F.col("_a_name"), "left"))
    code = (F.when(F.col("_o_name").isNotNull(), F.coalesce("_o_code", F.lit("")))
            .when(F.col("_a_name").isNotNull(), F.coalesce("_a_code", F.lit("")))
            .otherwise(F.lit("")))
    out = out.withColumn(code_col, code)
    if with_source:
        out = out.withColumn("matched_by", F.when(F.col("_o_name").isNotNull(), F.lit("override"))
                             .when(F.col("_a_name").isNotNull(), F.lit("alias")).otherwise(F.lit("none")))
    return out.drop("_o_name", "_o_code", "_a_name", "_a_code")


def stitch_sources(frames: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Put column ranges of one dataset side by side: first LEFT JOIN (second LEFT JOIN (third ...)),
    with NULL-safe keys.  A key missing from a middle source loses the later sources too."""
    frames = list(frames)
    acc = frames[-1]
    for left in reversed(frames[:-1]):
        joined = left.join(acc, null_safe_keys(left, acc, keys), "left")
        acc = joined.select(left["*"], *[acc[c] for c in acc.columns if c not in keys])
    return acc


def align(frames: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Inner-join several frames on the same keys (NULL-safe), keeping one copy of the keys."""
    frames = list(frames)
    acc = frames[0]
    for f in frames[1:]:
        joined = acc.join(f, null_safe_keys(acc, f, keys), "inner")
        acc = joined.select(acc["*"], *[f[c] for c in f.columns if c not in keys])
    return acc
