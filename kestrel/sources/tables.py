"""Typed readers for the raw input tables.

Every job reads its inputs with a fixed expected schema: a column that is missing or carries
another type fails the job before any work is done, instead of silently changing results.
Tables live in one folder as `<folder>/<name>.parquet`; the folder is always an argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, I, DT = T.StringType(), T.DoubleType(), T.IntegerType(), T.DateType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


YEARS_1960_1980 = [f"y{y}" for y in range(1960, 1981)]
YEARS_1981_2000 = [f"y{y}" for y in range(1981, 2001)]
YEARS_2001_2017 = [f"y{y}" for y in range(2001, 2018)]
YEARS_ALL = [f"y{y}" for y in range(1960, 2018)]

_INDICATOR_IDS = [("country_name", S), ("country_code", S), ("indicator_name", S), ("indicator_code", S)]

# Expected schemas of the raw inputs.
SCHEMAS: dict[str, T.StructType] = {
    "contracts": _schema(("customer_id", S), ("begin_date", DT), ("end_date", S), ("type", S),
                         ("paperless_billing", S), ("payment_method", S), ("monthly_charges", D),
                         ("total_charges", D)),
    "internet": _schema(("customer_id", S), ("internet_service", S), ("online_security", S),
                        ("online_backup", S), ("device_protection", S), ("tech_support", S),
                        ("streaming_tv", S), ("streaming_movies", S)),
    "personal": _schema(("customer_id", S), ("gender", S), ("senior_citizen", I), ("partner", S),
                        ("dependents", S)),
    "phone": _schema(("customer_id", S), ("multiple_lines", S)),
    "projects": _schema(("id", S), ("regionname", S), ("countryname", S), ("project_name", S),
                        ("status", S), ("lendinginstr", S), ("boardapprovaldate", S), ("closingdate", S),
                        ("totalamt", S), ("sector1", S), ("sector2", S), ("project_abstract", S)),
    "population_1960_1980": _schema(*_INDICATOR_IDS, *[(y, D) for y in YEARS_1960_1980]),
    "population_1981_2000": _schema(*_INDICATOR_IDS, *[(y, D) for y in YEARS_1981_2000]),
    "population_2001_2017": _schema(*_INDICATOR_IDS, *[(y, D) for y in YEARS_2001_2017]),
    "rural_population_percent": _schema(*_INDICATOR_IDS, *[(y, D) for y in YEARS_ALL]),
    "electricity_access_percent": _schema(*_INDICATOR_IDS, *[(y, D) for y in YEARS_ALL]),
    "gdp_data": _schema(*_INDICATOR_IDS, *[(y, S) for y in YEARS_ALL]),
    "country_lookup": _schema(("name", S), ("code", S), ("kind", S)),
}

CUSTOMER_TABLES = ("contracts", "internet", "personal", "phone")
INDICATOR_TABLES = ("population_1960_1980", "population_1981_2000", "population_2001_2017",
                    "rural_population_percent", "electricity_access_percent", "gdp_data")


class SchemaMismatch(ValueError):
    """A source table does not have the columns or types a job expects."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, expected: T.StructType, name: str) -> DataFrame:
    """Return `df` with exactly the expected columns, in order; raise on a missing column or a type clash."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in expected.fields:
        if f.name not in actual:
            problems.append(f"missing column {f.name}")
        elif actual[f.name] != f.dataType:
            problems.append(f"{f.name} is {actual[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))
    if [f.name for f in df.schema.fields] == [f.name for f in expected.fields]:
        return df
    return df.selectExpr(*[f"`{f.name}`" for f in expected.fields])


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one Parquet table of the folder, checked against its expected schema."""
    expected = schema if schema is not None else SCHEMAS.get(name)
    df = spark.read.parquet(table_path(folder, name))
    return check_schema(df, expected, name) if expected is not None else df


def read_tables(spark: SparkSession, folder: str, names) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in names}


def read_jdbc(spark: SparkSession, url: str, table_or_query: str, expected: T.StructType | None = None,
              partition_column: str | None = None, lower_bound=None, upper_bound=None,
              num_partitions: int | None = None, properties: dict | None = None) -> DataFrame:
    """Read a database table, or a query when the text starts with SELECT, in parallel slices.

    With `partition_column` and bounds, Spark issues one range query per partition, so a large
    table is read by many tasks at once; filters and column choices are pushed into the queries.
    """
    reader = spark.read.format("jdbc").option("url", url)
    if table_or_query.lstrip().lower().startswith("select"):
        reader = reader.option("query", table_or_query)
    else:
        reader = reader.option("dbtable", table_or_query)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 8)))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    df = reader.load()
    return check_schema(df, expected, table_or_query) if expected is not None else df


def read_sources(spark: SparkSession, sources: dict[str, dict]) -> dict[str, DataFrame]:
    """Read the parts of one dataset that live in different systems, each with its own reader.

    Each value names a kind and its options:
      {"kind": "parquet", "folder": ..., "table": ...}
      {"kind": "json", "path": ..., "orient": "records" | "columns"}
      {"kind": "json_array", "path": ..., "schema": ...}, one large array of records, read in parallel
      {"kind": "json_lookup", "path": ..., "field": ...}, names with codes, or the names listed under a field
      {"kind": "jdbc", "url": ..., "table": ..., plus read_jdbc's keyword options}
    An optional "schema" (StructType) is checked (parquet, jdbc) or applied (json).  The frames
    stay lazy, so joining them afterwards gives one plan over all sources.
    """
    from kestrel.sources.json_sources import read_json_array, read_json_lookup, read_json_table
    out = {}
    for name, spec in sources.items():
        kind = spec["kind"]
        schema = spec.get("schema")
        if kind == "parquet":
            out[name] = read_table(spark, spec["folder"], spec.get("table", name), schema)
        elif kind == "json":
            out[name] = read_json_table(spark, spec["path"], spec.get("orient", "records"), schema)
        elif kind == "json_array":
            out[name] = read_json_array(spark, spec["path"], schema)
        elif kind == "json_lookup":
            out[name] = read_json_lookup(spark, spec["path"], spec.get("field"))
        elif kind == "jdbc":
            extra = {k: v for k, v in spec.items() if k not in ("kind", "url", "table", "schema")}
            out[name] = read_jdbc(spark, spec["url"], spec["table"], schema, **extra)
        else:
            raise ValueError(f"unknown source kind {kind!r} for {name}")
    return out
