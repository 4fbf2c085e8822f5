"""Column selection: keep, drop and rename by name or position, or choose columns by type."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = {
    "float": (T.DoubleType, T.FloatType),
    "integer": (T.IntegerType, T.LongType, T.ShortType, T.ByteType),
    "timestamp": (T.TimestampType, T.TimestampNTZType, T.DateType),
    "string": (T.StringType,),
}


def _name(df: DataFrame, c) -> str:
    return df.columns[c] if isinstance(c, int) else c


def project(df: DataFrame, keep: Sequence | None = None, drop: Sequence = (), rename: dict | None = None) -> DataFrame:
    """Keep columns (names or 0-based positions, in the given order), drop others, then rename."""
    cols = [_name(df, c) for c in keep] if keep is not None else list(df.columns)
    dropped = {_name(df, c) for c in drop}
    renames = {_name(df, k): v for k, v in (rename or {}).items()}
    return df.select(*[F.col(f"`{c}`").alias(renames.get(c, c)) for c in cols if c not in dropped])


def select_by_type(df: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Keep the columns of the given kinds ('float', 'integer', 'timestamp', 'string')."""
    types = tuple(t for k in kinds for t in KINDS[k])
    return df.select(*[F.col(f"`{f.name}`") for f in df.schema.fields if isinstance(f.dataType, types)])


def fill_constant(df: DataFrame, value: str = "", cols: Sequence[str] | None = None) -> DataFrame:
    """Fill NULLs of text columns with a constant (other types are left alone)."""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and (cols is None or f.name in cols)]
    return df.fillna(value, subset=text) if text else df


def drop_blank(df: DataFrame, col: str) -> DataFrame:
    """Drop rows whose text column is empty or NULL."""
    return df.where(F.coalesce(F.col(f"`{col}`"), F.lit("")) != F.lit(""))
