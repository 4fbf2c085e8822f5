"""Wide yearly indicator tables: unpivot to a long panel, fill gaps within each country, report gaps.

A wide table has one row per country and one column per year (`yNNNN`).  Its size is bounded by
the number of countries, and each country's series by the number of years, so it is filled row by row.
Long series (one row per observation) are filled in pieces, so that none has to fit one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def year_columns(df: DataFrame, prefix: str = "y") -> list[str]:
    """Columns named prefix + four digits, in year order."""
    cols = [c for c in df.columns if c.startswith(prefix) and c[len(prefix):].isdigit() and len(c) == len(prefix) + 4]
    return sorted(cols, key=lambda c: int(c[len(prefix):]))


def _number_sql(c: str) -> str:
    return f"CASE WHEN NOT isnan(try_cast(`{c}` AS DOUBLE)) THEN try_cast(`{c}` AS DOUBLE) END"


def numeric_years(df: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Cast every year column to double; text that is not a number (including '' and '..') is NULL.
    (Written as SQL expression text: one call builds all columns of a wide table.)"""
    return df.selectExpr(*[f"`{c}`" for c in ids], *[f"{_number_sql(c)} AS `{c}`" for c in year_columns(df)])


def wide_to_long(df: DataFrame, ids: Sequence[str], value: str = "value", year: str = "year") -> DataFrame:
    """One row per (ids, year) with the cell value; missing cells are kept as NULL rows.
    The year is the column name without its prefix, as text."""
    years = year_columns(df)
    long = df.unpivot(list(ids), years, "_col", value)
    return long.select(*ids, F.substring("_col", 2, 4).alias(year), value)


def last_known(df: DataFrame, keys: Sequence[str], bucket: Column, order_by: Sequence[str], values: dict[str, Column],
               inclusive: bool = True, backward: bool = False) -> DataFrame:
    """For each named value expression, add the last one that isn't NULL among the rows of the same key up to
    this row (`inclusive`) or before it, in `order_by` order; with `backward`, the next one at or after it.

    A series is scanned in pieces: `bucket` cuts it into ranges of its order (a decade of its dates, say), each piece
    hands its last value on to the next, and windows run inside pieces only.  So one long series is split over tasks.
    The result equals that of one window per key."""
    keys, names = list(keys), list(values)
    staged = df.select("*", bucket.alias("_b"), *[v.alias(f"_v_{n}") for n, v in values.items()])
    pick, order = (F.min_by, F.desc) if backward else (F.max_by, F.asc)
    place = F.struct(*[F.col(f"`{c}`") for c in order_by])
    ends = staged.groupBy(*keys, "_b").agg(*[
        pick(F.col(f"_v_{n}"), F.when(F.col(f"_v_{n}").isNotNull(), place)).alias(f"_t_{n}") for n in names])
    before = Window.partitionBy(*keys).orderBy(order("_b")).rowsBetween(Window.unboundedPreceding, -1)
    handed = ends.select(*keys, "_b", *[F.last(f"_t_{n}", ignorenulls=True).over(before).alias(f"_o_{n}") for n in names])
    joined = staged.join(handed, [staged[c].eqNullSafe(handed[c]) for c in [*keys, "_b"]], "left")
    joined = joined.select(staged["*"], *[handed[f"_o_{n}"] for n in names])
    inner = (Window.partitionBy(*keys, "_b").orderBy(*[order(f"`{c}`") for c in order_by])
             .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1))
    return joined.select(*[F.col(f"`{c}`") for c in df.columns if c not in names], *[
        F.coalesce(F.last(f"_v_{n}", ignorenulls=True).over(inner), F.col(f"_o_{n}")).alias(n) for n in names]).select(
        *[F.col(f"`{c}`") for c in [*df.columns, *[n for n in names if n not in df.columns]]])


def forward_fill(df: DataFrame, keys: Sequence[str], order_by: str, cols: Sequence[str], bucket: Column | None = None) -> DataFrame:
    """Carry the last known value forward within each key, in `order_by` order; `bucket` as in `last_known`."""
    return last_known(df, keys, F.lit(0) if bucket is None else bucket, [order_by], {c: F.col(f"`{c}`") for c in cols})


def backward_fill(df: DataFrame, keys: Sequence[str], order_by: str, cols: Sequence[str], bucket: Column | None = None) -> DataFrame:
    """Fill gaps from the next known value within each key; `bucket` as in `last_known`."""
    return last_known(df, keys, F.lit(0) if bucket is None else bucket, [order_by], {c: F.col(f"`{c}`") for c in cols}, backward=True)


def gap_profile(df: DataFrame, ids: Sequence[str], missing_as_null: bool = True) -> DataFrame:
    """Per row of a wide table: years, observed cells, leading, inner and trailing missing cells and
    the first and last observed year.  Computed row-wise with array functions (no shuffle).
    A row with no observed value counts all its cells as leading."""
    years = year_columns(df)
    if not years:
        raise ValueError("no year columns")
    vals = F.expr("array(" + ", ".join(_number_sql(c) if missing_as_null else f"`{c}`" for c in years) + ")")
    yrs = F.expr("array(" + ", ".join(c[1:] for c in years) + ")")
    present = F.transform(vals, lambda x: x.isNotNull())
    n = F.lit(len(years))
    first_pos = F.array_position(present, True)                 # 1-based, 0 when none
    last_from_end = F.array_position(F.reverse(present), True)  # 1-based from the end, 0 when none
    observed = F.size(F.filter(present, lambda p: p))
    leading = F.when(first_pos == 0, n).otherwise(first_pos - 1)
    trailing = F.when(last_from_end == 0, F.lit(0)).otherwise(last_from_end - 1)
    return df.select(
        *ids,
        n.cast("int").alias("n_years"), observed.cast("int").alias("observed"),
        leading.cast("int").alias("leading_missing"),
        (n - observed - leading - trailing).cast("int").alias("inner_missing"),
        trailing.cast("int").alias("trailing_missing"),
        F.when(first_pos > 0, F.element_at(yrs, first_pos.cast("int"))).cast("int").alias("first_year"),
        F.when(last_from_end > 0, F.element_at(yrs, (n - last_from_end + 1).cast("int"))).cast("int").alias("last_year"))


def _forward_fill_sql(arr: str) -> str:
    return (f"aggregate({arr}, named_struct('a', CAST(array() AS ARRAY<DOUBLE>), 'last', CAST(NULL AS DOUBLE)), "
            "(acc, x) -> named_struct('a', array_append(acc.a, coalesce(x, acc.last)), "
            "'last', coalesce(x, acc.last))).a")


def fill_array_sql(arr: str) -> str:
    """SQL text: forward fill, then backward fill, an array of doubles (all-NULL stays all-NULL)."""
    return f"reverse({_forward_fill_sql('reverse(' + _forward_fill_sql(arr) + ')')})"


def filled_long(df: DataFrame, ids: Sequence[str], value: str = "value", year: str = "year") -> DataFrame:
    """Wide table -> one row per (ids, year) with gaps filled within the row (the country's series),
    by year: a gap takes the last earlier value, else the next later one.

    Each country is one wide row, so the fill is row-local array work with no shuffle; the long
    rows are generated afterwards.
    """
    years = year_columns(df)
    vals = "array(" + ", ".join(f"CAST(`{c}` AS DOUBLE)" for c in years) + ")"
    labels = "array(" + ", ".join(f"'{c[1:]}'" for c in years) + ")"
    return (df.selectExpr(*[f"`{c}`" for c in ids], f"{fill_array_sql(vals)} AS _filled", f"{labels} AS _years")
            .selectExpr(*[f"`{c}`" for c in ids], "_years", f"posexplode(_filled) AS (_pos, `{value}`)")
            .selectExpr(*[f"`{c}`" for c in ids], f"element_at(_years, _pos + 1) AS `{year}`", f"`{value}`"))
