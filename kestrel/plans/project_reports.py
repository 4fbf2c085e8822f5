"""Reports for people who work with the projects: corrections of country names, what was known of a country when a
project was approved, and the enriched table as files in order of approval."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.scalars import utc_date
from kestrel.operators.joins import stitch_sources
from kestrel.operators.panel import last_known
from kestrel.operators.ranking import running_totals
from kestrel.operators.sorting import describe_files, write_in_order
from kestrel.operators.spelling import similar_names
from kestrel.plans.projects import ID_COLS, country_name_resolution, lookup, project_statistics, transform_projects, unique_projects
from kestrel.session import run_dir, stage
from kestrel.sources.tables import read_sources

# Files of a sorted export, at least, and the rows that one should hold.
LEAST_FILES = 16
ROWS_PER_FILE = 2_000_000


def country_name_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Known names within two typing errors of each project country name without a code, the closest first."""
    names = country_name_resolution(spark, folder).where((F.col("code") == "") & ~F.col("is_non_country"))
    names = names.select(F.lower("name").alias("text"), "name", "project_rows")
    known = lookup(spark, folder).where((F.col("kind") == "non_country") | F.col("code").isNotNull())
    pairs = similar_names(names, known.select(F.lower("name").alias("text"), "name", "kind", "code"))
    rank = F.row_number().over(Window.partitionBy("name").orderBy("edits", "suggested_name"))
    return pairs.select("found.name", F.col("meant.name").alias("suggested_name"), F.col("meant.kind").alias("suggested_kind"),
                        F.col("meant.code").alias("suggested_code"), "edits", "found.project_rows").select(
        "name", "suggested_name", "suggested_kind", "suggested_code", "edits", rank.alias("rank"), "project_rows")


def project_country_history(spark: SparkSession, folder: str) -> DataFrame:
    """Number and amount of a country's earlier projects, and the latest of them, on the day a project was approved.

    Projects of one country and day see the same past, so it is worked out per country and day, in pieces of a year."""
    cleaned = transform_projects(unique_projects(spark, folder), lookup(spark, folder), keep=["boardapprovaldate"])
    dated = cleaned.select("id", "countrycode", utc_date("boardapprovaldate").alias("approval_date"), "totalamt")
    dated = stage(dated.where(F.col("approval_date").isNotNull()), "dated_projects")
    days = dated.groupBy("countrycode", "approval_date").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("totalamt"), F.lit(0.0)).alias("amount"),
        F.max_by("totalamt", F.when(F.col("totalamt").isNotNull(), F.col("id"))).alias("amount_of_last"))
    year = F.year("approval_date")
    past = running_totals(days, ["countrycode"], year, ["approval_date"], {"earlier_projects": F.col("n"), "earlier_amount": F.col("amount")},
                          inclusive=False)
    past = last_known(past, ["countrycode"], year, ["approval_date"], {"last_date": F.col("approval_date"), "last_amount": F.col("amount_of_last")},
                      inclusive=False)
    return dated.join(past, ["countrycode", "approval_date"]).select(
        "id", "countrycode", "approval_date", F.col("earlier_projects").cast("long").alias("earlier_projects"), "earlier_amount",
        F.date_diff("approval_date", "last_date").alias("days_since_last"), "last_amount")


def project_sources_report(spark: SparkSession, sources: dict[str, dict]) -> DataFrame:
    """What arrived from each source of the project job: rows, filled cells, distinct values and longest text per column.

    `sources` are those of `kestrel.sources.tables.read_sources`; year ranges of the population, named population_1,
    population_2, ..., are put side by side as the source `population`."""
    frames = read_sources(spark, sources)
    ranges = sorted(n for n in frames if n.startswith("population_"))
    if ranges:
        frames["population"] = stitch_sources([frames.pop(n) for n in ranges], ID_COLS)
    reports = []
    for name, df in frames.items():
        cells = []
        for f in df.schema.fields:
            value, number = F.col(f"`{f.name}`"), isinstance(f.dataType, (T.DoubleType, T.FloatType))
            text = F.when(~F.isnan(value), value).cast("string") if number else value.cast("string")
            size = F.length(value) if isinstance(f.dataType, T.StringType) else F.lit(None).cast("int")
            cells.append(F.struct(F.lit(f.name).alias("column_name"), text.alias("text"), size.alias("size")))
        # counted per value first, so that a common value costs one row per task
        values = df.select(F.explode(F.array(*cells)).alias("c")).groupBy("c.column_name", "c.text").agg(
            F.count(F.lit(1)).alias("n"), F.max("c.size").alias("size"))
        reports.append(values.groupBy("column_name").agg(
            F.sum("n").alias("total_rows"), F.coalesce(F.sum(F.when(F.col("text").isNotNull(), F.col("n"))), F.lit(0)).alias("filled"),
            F.count("text").alias("distinct_values"), F.max("size").alias("longest")).select(F.lit(name).alias("source"), "*"))
    return reduce(DataFrame.unionByName, reports)


def project_table_range_export(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the enriched projects to files in order of approval year and id, and list what each file holds."""
    rows = stage(project_statistics(spark, folder), "project_statistics")
    path = path or run_dir(spark, "projects_by_year")
    order = ["year", "project_id_alt"]
    write_in_order(rows, path, order, max(LEAST_FILES, -(-rows.count() // ROWS_PER_FILE)))
    files = describe_files(spark.read.parquet(path), order)
    return files.select("file", F.col("first.year").alias("first_year"), F.col("first.project_id_alt").alias("first_project"),
                        F.col("last.year").alias("last_year"), F.col("last.project_id_alt").alias("last_project"), "n_rows")
