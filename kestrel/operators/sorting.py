"""Sorting with missing values last, sorted files, and previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sort_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Ascending multi-column sort with NULLs last (Spark's default puts them first)."""
    return df.orderBy(*[F.asc_nulls_last(f"`{c}`") for c in cols])


def write_in_order(df: DataFrame, path: str, order_by: Sequence[str], files: int) -> None:
    """Write `df` as about `files` Parquet files that each hold one unbroken stretch of the order (NULLs first).

    Spark draws the cuts from a sample, so files have about equal numbers of rows; rows with equal values in all of
    `order_by` share one.  Files keep the smallest and largest value of each column, so a reader that filters on the
    first of them opens only the files of its range."""
    df.repartitionByRange(files, *[F.col(f"`{c}`") for c in order_by]).sortWithinPartitions(*[f"`{c}`" for c in order_by]).write.parquet(path)


def describe_files(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """One row per file behind `df`, numbered in order: file, first and last (structs of `order_by`) and n_rows."""
    place = F.struct(*[F.col(f"`{c}`") for c in order_by])
    files = df.groupBy(F.col("_metadata.file_path").alias("_path")).agg(
        F.min(place).alias("first"), F.max(place).alias("last"), F.count(F.lit(1)).alias("n_rows"))
    # one row per file
    return files.select(F.row_number().over(Window.orderBy("first")).alias("file"), "first", "last", "n_rows")


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None, rank_col: str = "rank") -> DataFrame:
    """The first `n` rows in the given order (all columns by default), numbered 1..n.

    A top-n: each task keeps its own n best rows and only those are merged, so no full sort or
    single-partition window over the table happens.
    """
    order = [F.asc_nulls_last(f"`{c}`") for c in (order_by or df.columns)]
    top = sort_rows(df, order_by or df.columns).limit(n)
    # the limited set holds at most n rows, so numbering it in one partition is cheap
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias(rank_col), *[F.col(f"`{c}`") for c in df.columns])
