"""Column catalog of a set of tables (Spark has no information_schema)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def list_columns(spark: SparkSession, tables: dict[str, DataFrame], exclude: Sequence[str] = ()) -> DataFrame:
    """One row per column: qualified_name 'table.column', table_name, column_name, data_type
    (Spark's simple type name) and position (1-based rank of qualified_name, binary order)."""
    rows = sorted(
        (f"{t}.{f.name}", t, f.name, f.dataType.simpleString())
        for t, df in tables.items() for f in df.schema.fields if f.name not in set(exclude))
    rows = sorted(rows, key=lambda r: r[0].encode("utf-8"))
    return spark.createDataFrame(
        [(*r, i + 1) for i, r in enumerate(rows)],
        "qualified_name string, table_name string, column_name string, data_type string, position int")
