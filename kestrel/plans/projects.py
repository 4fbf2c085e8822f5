"""Development projects enriched with gap-filled country-year indicators, and reports on them.

Projects are the large table; the indicator panel (countries x years) and the country lookup are
bounded by the number of countries, so they are broadcast after a size check and the projects are
never shuffled for the enrichment join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.scalars import (GROUPED_AMOUNT, PROJECT_TIMESTAMP, clean_sector, first_token,
                                       label_from_presence, parse_amount, utc_year, year_text)
from kestrel.operators.joins import align, broadcast_if_small, exclude_values, resolve_codes, stitch_sources
from kestrel.operators.panel import filled_long, gap_profile, numeric_years, year_columns
from kestrel.operators.profile import run_metrics
from kestrel.session import stage
from kestrel.sources.tables import INDICATOR_TABLES, read_table

ID_COLS = ["country_name", "country_code", "indicator_name", "indicator_code"]
COUNTRY = ["country_name", "country_code"]
# Indicator name -> source tables (population is stitched from three year ranges).
INDICATOR_SOURCES = {
    "vvp": ["gdp_data"],
    "population": ["population_1960_1980", "population_1981_2000", "population_2001_2017"],
    "electricity": ["electricity_access_percent"],
    "rural": ["rural_population_percent"],
}
PROJECT_OUTPUT = ["project_id_alt", "countryname_off", "countryname", "countrycode", "sector1", "year",
                  "year_close", "totalamt", "vvp", "population", "electricity", "rural", "target"]


def lookup(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "country_lookup")


def non_countries(lookup_df: DataFrame) -> DataFrame:
    return lookup_df.where(F.col("kind") == "non_country").select("name")


# ---------------------------------------------------------------------------------------------
# Projects


def transform_projects(projects: DataFrame, lookup_df: DataFrame, metrics: list | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """First country name, resolved code, approval and closing years, closure label, cleaned sector
    and parsed amount; rows without a code or naming a non-country are dropped.  With a `metrics`
    list, the resolved rows are observed before that drop (stage 'resolved').  The raw columns in `keep` are
    passed on."""
    p = projects.select("id", first_token("countryname").alias("countryname"), "sector1", "totalamt",
                        "boardapprovaldate", "closingdate")
    p = resolve_codes(p, "countryname", lookup_df, "countrycode")
    if metrics is not None:
        p = _observed(p, "resolved", metrics)
    p = p.where(F.col("countrycode") != "")
    p = exclude_values(p, "countryname", non_countries(lookup_df))
    yc = year_text("closingdate")
    return p.select("id", "countryname", clean_sector("sector1").alias("sector1"), "countrycode",
                    parse_amount("totalamt").alias("totalamt"), year_text("boardapprovaldate").alias("year"),
                    yc.alias("year_close"), label_from_presence(yc).alias("target"), *keep)


def projects_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned projects; repeated raw rows stay repeated."""
    return transform_projects(read_table(spark, folder, "projects"), lookup(spark, folder))


def unique_projects(spark: SparkSession, folder: str, parts: int = 0) -> DataFrame:
    """Raw projects, each id once (rows sharing an id are copies); dealt by id to so many `parts`, if given."""
    raw = read_table(spark, folder, "projects")
    return (raw.repartition(parts, "id") if parts else raw).dropDuplicates(["id"])


# ---------------------------------------------------------------------------------------------
# Indicators


def indicator_series(spark: SparkSession, folder: str, lookup_df: DataFrame | None = None) -> dict[str, DataFrame]:
    """Per indicator: long (country_name, country_code, year, value) rows, non-countries dropped,
    gaps filled within each country."""
    lookup_df = lookup_df if lookup_df is not None else lookup(spark, folder)
    return {name: filled_long(wide, COUNTRY, "value", "year")
            for name, wide in observed_indicators(spark, folder, lookup_df).items()}


def observed_indicators(spark: SparkSession, folder: str, lookup_df: DataFrame) -> dict[str, DataFrame]:
    """Per indicator: one wide row per country with the yearly values as observed, without non-countries."""
    blocked = non_countries(lookup_df)
    out = {}
    for name, tables in INDICATOR_SOURCES.items():
        # repeated rows are identical copies: joined copies fan out identically and collapse below
        frames = [numeric_years(read_table(spark, folder, t), ID_COLS) for t in tables]
        wide = stitch_sources(frames, ID_COLS) if len(frames) > 1 else frames[0]
        wide = wide.drop("indicator_name", "indicator_code").dropDuplicates(COUNTRY)
        out[name] = exclude_values(wide, "country_name", blocked)
    return out


def indicator_coverage_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Countries with an observed value per indicator and year, and those whose value is filled in from
    other years: where the filled panel rests on interpolation."""
    parts = []
    for name, wide in observed_indicators(spark, folder, lookup(spark, folder)).items():
        years = year_columns(wide)
        any_year = F.coalesce(*[F.col(y) for y in years]).isNotNull()
        one = wide.select(*COUNTRY, any_year.alias("_any"), *years)
        cells = one.unpivot([*COUNTRY, "_any"], years, "_year", "_value").groupBy("_year").agg(
            F.count_distinct(F.struct(*COUNTRY)).alias("countries"),
            F.count_distinct(F.when(F.col("_value").isNotNull(), F.struct(*COUNTRY))).alias("observed"),
            F.count_distinct(F.when(F.col("_any"), F.struct(*COUNTRY))).alias("known"))
        parts.append(cells.select(F.lit(name).alias("indicator"), F.substring("_year", 2, 4).alias("year"), "countries", "observed",
                                  (F.col("known") - F.col("observed")).alias("filled"),
                                  (F.col("observed") / F.col("countries")).alias("observed_share")))
    return reduce(DataFrame.unionByName, parts)


def indicator_panels_long(spark: SparkSession, folder: str) -> DataFrame:
    """The four filled indicator series as one long table."""
    series = indicator_series(spark, folder)
    parts = [df.select(F.lit(n).alias("indicator"), *COUNTRY, "year", "value") for n, df in series.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def aligned_panel(spark: SparkSession, folder: str, lookup_df: DataFrame | None = None) -> DataFrame:
    """(countryname, countrycode, year, vvp, population, electricity, rural) for every country-year
    present in all four filled series."""
    series = indicator_series(spark, folder, lookup_df)
    frames = [df.withColumnRenamed("value", n) for n, df in series.items()]
    panel = align(frames, ["country_name", "country_code", "year"])
    return panel.select(F.col("country_name").alias("countryname"), F.col("country_code").alias("countrycode"),
                        "year", "vvp", "population", "electricity", "rural")


def indicator_panel_aligned(spark: SparkSession, folder: str) -> DataFrame:
    return aligned_panel(spark, folder)


def enrich(projects: DataFrame, panel: DataFrame) -> DataFrame:
    """Left-join cleaned projects to the panel on (countrycode, year).  The panel is bounded by
    countries x years and is broadcast after a size check."""
    p = projects.withColumnRenamed("countryname", "countryname_off").withColumnRenamed("id", "project_id_alt")
    joined = p.join(broadcast_if_small(panel), ["countrycode", "year"], "left")
    return joined.select(*PROJECT_OUTPUT)


def project_statistics(spark: SparkSession, folder: str, metrics: list | None = None, parts: int = 0) -> DataFrame:
    """Each project id once, cleaned and enriched with its country-year indicators (no surrogate id).
    When `metrics` is a list, Observations of the row, column and missing-code counts are appended.
    With `parts`, the projects are dealt by id to so many partitions, and stay there."""
    lk = lookup(spark, folder)
    cleaned = transform_projects(unique_projects(spark, folder, parts), lk, metrics)
    panel = aligned_panel(spark, folder, lk)
    if metrics is not None:
        cleaned = _observed(cleaned, "projects", metrics)
        panel = _observed(panel, "indicators", metrics)
    # written first, so that its true size is known and it is broadcast instead of shuffling the projects
    panel = stage(panel, "panel")
    out = enrich(cleaned, panel)
    if metrics is not None:
        out = _observed(out, "enriched", metrics)
    return out


def _observed(df: DataFrame, stage: str, metrics: list) -> DataFrame:
    observed, obs, ncols = run_metrics(df, stage, ["countrycode"])
    metrics.append((stage, ncols, obs))
    return observed


def project_transform_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Row, column and missing-code counts of each stage of the project enrichment, gathered with
    Observations while the enriched table is written once (no extra scans)."""
    from kestrel.session import stage
    metrics: list = []
    stage(project_statistics(spark, folder, metrics), "project_statistics")
    rows = []
    for stage, ncols, obs in metrics:
        m = obs.get
        rows.append((stage, int(m["rows"]), ncols, int(m["null_countrycode"])))
    return spark.createDataFrame(rows, "stage string, rows bigint, columns int, missing_codes bigint")


# ---------------------------------------------------------------------------------------------
# Reports


def country_name_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct first country name with its code, how it matched, and its project rows."""
    lk = lookup(spark, folder)
    names = (read_table(spark, folder, "projects").where(F.col("countryname").isNotNull())
             .groupBy(first_token("countryname").alias("name")).agg(F.count(F.lit(1)).alias("project_rows")))
    resolved = resolve_codes(names, "name", lk, "code", with_source=True)
    blocked = non_countries(lk).select(F.col("name").alias("_nc")).distinct()
    flagged = resolved.join(broadcast_if_small(blocked), resolved["name"] == blocked["_nc"], "left")
    return flagged.select("name", "code", "matched_by", F.col("_nc").isNotNull().alias("is_non_country"),
                          "project_rows")


def country_override_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """For each project country name without a code, the longest lookup name that occurs in it as whole words.

    Every part of a name that starts and ends at a word boundary is looked up with an equi-join; parts
    longer than the longest lookup name can't match and are never built."""
    names = country_name_resolution(spark, folder).where((F.col("code") == "") & ~F.col("is_non_country"))
    names = stage(names.select("name", "project_rows"), "unresolved_names")
    usable = (F.col("kind") == "non_country") | (F.col("code") != "")
    entries = lookup(spark, folder).where(usable & (F.col("name") != "")).select(
        F.lower("name").alias("part"), F.struct((-F.length("name")).alias("shortness"), "name", "kind", "code").alias("entry"))
    longest = entries.agg(F.max(F.length("part"))).first()[0] or 0
    text = F.lower("name")

    def beside_word(i):
        return F.substring(text, i, F.lit(1)).rlike(r"[\p{L}\p{Nd}]")

    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text)))
    starts = F.filter(places, lambda i: (i == 1) | ~beside_word(i - 1))
    ends = F.filter(places, lambda i: ~beside_word(i + 1))
    parts = names.select("name", text.alias("text"), F.explode(starts).alias("start"), ends.alias("ends")).select(
        "name", F.explode(F.filter("ends", lambda e: (e >= F.col("start")) & (e < F.col("start") + longest))).alias("end"), "text", "start")
    parts = parts.select("name", F.substring("text", F.col("start"), F.col("end") - F.col("start") + 1).alias("part"))
    best = parts.join(broadcast_if_small(entries), "part").groupBy("name").agg(F.min("entry").alias("best"))
    return names.join(best, "name", "left").select(
        "name", "project_rows", F.col("best.name").alias("suggested_name"), F.col("best.kind").alias("suggested_kind"),
        F.col("best.code").alias("suggested_code"))


def sector_text_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw primary sector with its cleaned name and row count."""
    return (read_table(spark, folder, "projects").groupBy(F.col("sector1").alias("raw_sector"))
            .agg(F.count(F.lit(1)).alias("project_rows"))
            .select("raw_sector", clean_sector("raw_sector").alias("clean_sector"), "project_rows"))


def indicator_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per indicator table and country: missing yearly values at the start, inside and at the end."""
    blocked = non_countries(lookup(spark, folder)).select(F.col("name").alias("_nc")).distinct()
    blocked = broadcast_if_small(blocked)
    parts = []
    for t in INDICATOR_TABLES:
        wide = read_table(spark, folder, t).drop("indicator_name", "indicator_code").dropDuplicates(COUNTRY)
        g = gap_profile(wide, COUNTRY)
        g = g.join(blocked, g["country_name"] == blocked["_nc"], "left")
        parts.append(g.select(F.lit(t).alias("table_name"), *COUNTRY, F.col("_nc").isNotNull().alias("is_group"),
                              "n_years", "observed", "leading_missing", "inner_missing", "trailing_missing",
                              "first_year", "last_year"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _amounts(df: DataFrame) -> DataFrame:
    return df.withColumn("amount", parse_amount("totalamt"))


def funding_by_region_decade(spark: SparkSession, folder: str) -> DataFrame:
    """Projects and committed amount per region and decade of approval (raw projects, ids once)."""
    p = _amounts(unique_projects(spark, folder))
    decade = (F.floor(utc_year("boardapprovaldate") / 10) * 10).cast("int")
    return (p.groupBy("regionname", decade.alias("decade"))
            .agg(F.count(F.lit(1)).alias("projects"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_amount"),
                 F.count_if(F.col("amount") == 0).alias("zero_amount_projects")))


def top_funded_countries_per_decade(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The k countries with the largest committed amount in each decade of approval."""
    p = transform_projects(unique_projects(spark, folder), lookup(spark, folder)).where(F.col("year") != "")
    per = (p.groupBy((F.floor(F.col("year").cast("int") / 10) * 10).cast("int").alias("decade"), "countrycode")
           .agg(F.coalesce(F.sum("totalamt"), F.lit(0.0)).alias("total_amount"), F.count(F.lit(1)).alias("projects")))
    # (decade, country) pairs are bounded by decades x countries, so this window is small
    w = Window.partitionBy("decade").orderBy(F.desc("total_amount"), F.asc("countrycode"))
    return (per.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("decade", "rank", "countrycode", "total_amount", "projects"))


def sector_funding_share(spark: SparkSession, folder: str) -> DataFrame:
    """Projects, committed amount and share of all commitments per cleaned primary sector."""
    p = _amounts(unique_projects(spark, folder)).withColumn("sector", clean_sector("sector1"))
    per = p.groupBy("sector").agg(F.count(F.lit(1)).alias("projects"),
                                  F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_amount"))
    total = F.sum("total_amount").over(Window.partitionBy())  # over one row per sector
    return per.withColumn("share", F.when(total != 0, F.col("total_amount") / total))


def project_funding_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Projects, committed amount and zero-amount projects per status and lending instrument
    (raw projects, each id once): where the pipeline stands and which instruments carry it."""
    p = _amounts(unique_projects(spark, folder))
    return (p.groupBy("status", "lendinginstr")
            .agg(F.count(F.lit(1)).alias("projects"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_amount"),
                 F.count_if(F.col("amount") == 0).alias("zero_amount_projects")))


def project_duration_by_sector(spark: SparkSession, folder: str) -> DataFrame:
    """Years from approval to closing per cleaned primary sector, projects with both dates."""
    p = unique_projects(spark, folder)
    d = (utc_year("closingdate") - utc_year("boardapprovaldate"))
    return (p.select(clean_sector("sector1").alias("sector"), d.alias("d")).where(F.col("d").isNotNull())
            .groupBy("sector").agg(F.count(F.lit(1)).alias("projects"), F.avg("d").alias("mean_years"),
                                   F.min("d").cast("int").alias("min_years"), F.max("d").cast("int").alias("max_years")))


def country_year_funding(spark: SparkSession, folder: str) -> DataFrame:
    """Projects, closures, committed amount and amount per inhabitant per country and approval year."""
    s = project_statistics(spark, folder)
    out = s.groupBy("countrycode", "year").agg(
        F.count(F.lit(1)).alias("projects"), F.sum("target").cast("long").alias("closed"),
        F.coalesce(F.sum("totalamt"), F.lit(0.0)).alias("total_amount"),
        F.max("population").alias("population"), F.max("vvp").alias("vvp"),
        F.max("electricity").alias("electricity"), F.max("rural").alias("rural"))
    per_capita = F.when(F.col("population").isNotNull() & (F.col("population") != 0),
                        F.col("total_amount") / F.col("population"))
    return out.withColumn("amount_per_capita", per_capita)


def active_portfolio_by_country_year(spark: SparkSession, folder: str) -> DataFrame:
    """Projects under way and their committed amount per country and year, from approval to closing.

    Projects are first summed per country, approval and closing year, so only those few sums are
    repeated for every year in between."""
    p = transform_projects(unique_projects(spark, folder), lookup(spark, folder)).where((F.col("year") != "") & (F.col("year_close") != ""))
    spans = (p.select("countrycode", F.col("year").cast("int").alias("opened"), F.col("year_close").cast("int").alias("closed"), "totalamt")
             .where("closed >= opened").groupBy("countrycode", "opened", "closed")
             .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("totalamt"), F.lit(0.0)).alias("amount")))
    years = spans.withColumn("year", F.explode(F.sequence("opened", "closed")))

    def projects_where(condition):
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return years.groupBy("countrycode", "year").agg(
        F.sum("n").alias("active_projects"), F.sum("amount").alias("active_amount"),
        projects_where(F.col("year") == F.col("opened")).alias("starting"), projects_where(F.col("year") == F.col("closed")).alias("closing"))


def electricity_gap_funding(spark: SparkSession, folder: str) -> DataFrame:
    """Per panel country: 2017 electricity access and rural share beside funding approved since 2000."""
    lk = lookup(spark, folder)
    panel = aligned_panel(spark, folder, lk)
    latest = panel.groupBy("countrycode").agg(
        F.max(F.when(F.col("year") == "2017", F.col("electricity"))).alias("electricity_2017"),
        F.max(F.when(F.col("year") == "2017", F.col("rural"))).alias("rural_2017"))
    s = transform_projects(unique_projects(spark, folder), lk).where((F.col("year") >= "2000") & (F.col("year") <= "2017"))
    funded = s.groupBy("countrycode").agg(F.count(F.lit(1)).alias("projects_since_2000"),
                                          F.coalesce(F.sum("totalamt"), F.lit(0.0)).alias("amount_since_2000"))
    return (latest.join(funded, "countrycode", "left")
            .select("countrycode", "electricity_2017", "rural_2017",
                    F.coalesce("projects_since_2000", F.lit(0)).cast("long").alias("projects_since_2000"),
                    F.coalesce("amount_since_2000", F.lit(0.0)).alias("amount_since_2000")))


def project_source_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Rule violations of the raw projects table, one row per check (zero counts included)."""
    p = read_table(spark, folder, "projects")
    lk = lookup(spark, folder)
    known_exact = lk.where(F.col("kind").isin("override", "non_country")).select(F.col("name").alias("_k")).distinct()
    known_alias = lk.where(F.col("kind") == "alias").select(F.lower("name").alias("_a")).distinct()
    name = first_token("countryname")
    q = (p.withColumn("_name", name)
         .join(broadcast_if_small(known_exact), F.col("_name") == F.col("_k"), "left")
         .join(broadcast_if_small(known_alias), F.lower(F.col("_name")) == F.col("_a"), "left"))

    def valid(c):
        return F.col(c).rlike(PROJECT_TIMESTAMP) & F.try_to_timestamp(F.col(c)).isNotNull()

    checks = {
        "null_id": F.col("id").isNull(),
        "null_country": F.col("countryname").isNull(),
        "unresolved_country": F.col("_name").isNotNull() & F.col("_k").isNull() & F.col("_a").isNull(),
        "bad_approval_date": F.col("boardapprovaldate").isNotNull() & ~F.coalesce(valid("boardapprovaldate"), F.lit(False)),
        "bad_closing_date": F.col("closingdate").isNotNull() & ~F.coalesce(valid("closingdate"), F.lit(False)),
        "bad_amount": F.col("totalamt").isNull() | ~F.col("totalamt").rlike(GROUPED_AMOUNT),
        "close_before_approval": F.coalesce(valid("boardapprovaldate") & valid("closingdate")
                                            & (F.try_to_timestamp("closingdate") < F.try_to_timestamp("boardapprovaldate")),
                                            F.lit(False)),
    }
    row = q.agg(F.count(F.lit(1)).alias("_total"), *[F.count_if(c).alias(n) for n, c in checks.items()]).first()
    rep = (p.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("n"))
           .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("long")).first()[0])
    counts = {n: row[n] for n in checks}
    counts["repeated_id"] = rep
    order = ["null_id", "repeated_id", "null_country", "unresolved_country", "bad_approval_date",
             "bad_closing_date", "bad_amount", "close_before_approval"]
    return spark.createDataFrame([(n, int(counts[n]), int(row["_total"])) for n in order],
                                 "check_name string, bad_rows bigint, total_rows bigint")


def hot_project_countries(spark: SparkSession, folder: str, threshold: float = 0.05) -> DataFrame:
    """First country names holding at least `threshold` of all project rows, with their shares.

    Counting per name is a partial aggregate (each task ships one count per name it saw), so a name
    holding a third of the rows costs no more than any other; the shares are exact.
    """
    p = read_table(spark, folder, "projects")
    total = p.count()
    per = p.where(F.col("countryname").isNotNull()).groupBy(first_token("countryname").alias("name")).agg(
        F.count(F.lit(1)).alias("n"))
    if not total:
        return per.select("name", F.lit(None).cast("double").alias("share")).limit(0)
    return per.where(F.col("n") >= F.lit(threshold * total)).select("name", (F.col("n") / F.lit(total)).alias("share"))


def approx_column_cardinalities(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct non-NULL values of every text column of projects."""
    from kestrel.operators.approx import approx_distinct
    p = read_table(spark, folder, "projects")
    return approx_distinct(p, [f.name for f in p.schema.fields if f.dataType.simpleString() == "string"], rsd)
