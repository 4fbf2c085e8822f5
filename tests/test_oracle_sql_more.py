"""Cleaning, profiles, the indicator panel and funding reports against SQL statements of the same rules."""

import pytest

from kestrel.plans import churn, churn_sql, profiling, project_reports, projects, projects_sql
from tests.conftest import assert_same_rows, duck_rows

CUSTOMER = ["contracts", "internet", "personal", "phone"]
ALL_PROJECT = ["projects", "country_lookup", "population_1960_1980", "population_1981_2000", "population_2001_2017",
               "rural_population_percent", "electricity_access_percent", "gdp_data"]

CASES = [
    ("impute", churn.churn_impute_gaps, churn_sql.CHURN_IMPUTE_GAPS_SQL, CUSTOMER),
    ("fences", churn.churn_outlier_fences, churn_sql.CHURN_OUTLIER_FENCES_SQL, CUSTOMER),
    ("outliers", churn.churn_iqr_outliers, churn_sql.CHURN_IQR_OUTLIERS_SQL, CUSTOMER),
    ("clean", churn.clean_churn_table, churn_sql.CLEAN_CHURN_TABLE_SQL, CUSTOMER),
    ("value_counts", profiling.churn_value_counts, churn_sql.CHURN_VALUE_COUNTS_SQL, CUSTOMER),
    ("roles", profiling.churn_column_roles, churn_sql.CHURN_COLUMN_ROLES_SQL, CUSTOMER),
    ("describe", profiling.churn_describe_numeric, churn_sql.CHURN_DESCRIBE_NUMERIC_SQL, CUSTOMER),
    ("panel", projects.indicator_panel_aligned, projects_sql.INDICATOR_PANEL_ALIGNED_SQL, ALL_PROJECT),
    ("country_year", projects.country_year_funding, projects_sql.COUNTRY_YEAR_FUNDING_SQL, ALL_PROJECT),
    ("electricity", projects.electricity_gap_funding, projects_sql.ELECTRICITY_GAP_FUNDING_SQL, ALL_PROJECT),
    ("top_funded", projects.top_funded_countries_per_decade, projects_sql.TOP_FUNDED_COUNTRIES_PER_DECADE_SQL, ALL_PROJECT),
    ("sector_share", projects.sector_funding_share, projects_sql.SECTOR_FUNDING_SHARE_SQL, ALL_PROJECT),
    ("duration", projects.project_duration_by_sector, projects_sql.PROJECT_DURATION_BY_SECTOR_SQL, ALL_PROJECT),
    ("status", projects.project_funding_by_status, projects_sql.PROJECT_FUNDING_BY_STATUS_SQL, ALL_PROJECT),
]


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql,tables", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, request, dataset, name, job, sql, tables):
    folder = request.getfixturevalue(dataset)
    assert_same_rows(job(spark, folder), duck_rows(folder, sql, tables))

MORE = [
    ("profile", profiling.churn_table_profile, churn_sql.CHURN_TABLE_PROFILE_SQL, CUSTOMER),
    ("cardinalities", profiling.churn_column_cardinalities, churn_sql.CHURN_COLUMN_CARDINALITIES_SQL, CUSTOMER),
    ("preview", profiling.churn_preview, churn_sql.CHURN_PREVIEW_SQL, CUSTOMER),
    ("begin_date", profiling.churn_describe_begin_date, churn_sql.CHURN_DESCRIBE_BEGIN_DATE_SQL, CUSTOMER),
    ("catalog", churn.source_column_catalog, churn_sql.SOURCE_COLUMN_CATALOG_SQL, CUSTOMER),
    ("churn_validation", None, churn_sql.CHURN_SOURCE_VALIDATION_SQL, CUSTOMER),
    ("null_counts", profiling.projects_null_counts, projects_sql.PROJECTS_NULL_COUNTS_SQL, ALL_PROJECT),
    ("dup_keys", profiling.projects_duplicate_keys, projects_sql.PROJECTS_DUPLICATE_KEYS_SQL, ALL_PROJECT),
    ("project_validation", projects.project_source_validation, projects_sql.PROJECT_SOURCE_VALIDATION_SQL, ALL_PROJECT),
    ("corrections", project_reports.country_name_corrections, projects_sql.COUNTRY_NAME_CORRECTIONS_SQL, ALL_PROJECT),
    ("history", project_reports.project_country_history, projects_sql.PROJECT_COUNTRY_HISTORY_SQL, ALL_PROJECT),
    ("panels_long", projects.indicator_panels_long, projects_sql.INDICATOR_PANELS_LONG_SQL, ALL_PROJECT),
]


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql,tables", MORE, ids=[c[0] for c in MORE])
def test_report_matches_sql(spark, request, dataset, name, job, sql, tables):
    from kestrel.plans import validation
    job = job or validation.churn_source_validation
    folder = request.getfixturevalue(dataset)
    assert_same_rows(job(spark, folder), duck_rows(folder, sql, tables))


def _streaming():
    from kestrel.streaming import jobs
    return jobs


STREAMS = [
    ("churn_table", lambda s, f: churn.churn_table(s, f), churn_sql.CHURN_TABLE_SQL, CUSTOMER),
    ("star_join_catalog", lambda s, f: churn.churn_star_join_catalog(s, f), churn_sql.CHURN_STAR_JOIN_CATALOG_SQL, CUSTOMER),
    ("stream_dedup", lambda s, f: _streaming().satellite_stream_dedup(s, f), churn_sql.SATELLITE_STREAM_DEDUP_SQL, CUSTOMER),
    ("stream_totals", lambda s, f: _streaming().project_funding_streaming_totals(s, f),
     projects_sql.PROJECT_FUNDING_STREAMING_TOTALS_SQL, ALL_PROJECT),
]


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql,tables", STREAMS, ids=[c[0] for c in STREAMS])
def test_stream_and_table_match_sql(spark, request, dataset, name, job, sql, tables):
    folder = request.getfixturevalue(dataset)
    assert_same_rows(job(spark, folder), duck_rows(folder, sql, tables))
