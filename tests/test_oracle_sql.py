"""Each job against an independent SQL statement of the same rules, run by DuckDB on the same files."""

import pytest

from kestrel.plans import churn, churn_sql, features, projects, projects_sql
from tests.conftest import assert_same_rows, duck_rows

CUSTOMER = ["contracts", "internet", "personal", "phone"]
PROJECT = ["projects", "country_lookup"]

CASES = [
    ("star_join", churn.churn_star_join, churn_sql.CHURN_STAR_JOIN_SQL, CUSTOMER),
    ("label", churn.churn_label, churn_sql.CHURN_LABEL_SQL, CUSTOMER),
    ("drop_duplicates", churn.churn_drop_duplicates, churn_sql.CHURN_DROP_DUPLICATES_SQL, CUSTOMER),
    ("duplicate_rows", churn.churn_duplicate_rows, churn_sql.CHURN_DUPLICATE_ROWS_SQL, CUSTOMER),
    ("rate_by_segment", churn.churn_rate_by_segment, churn_sql.CHURN_RATE_BY_SEGMENT_SQL, CUSTOMER),
    ("tenure_cohort", churn.churn_by_tenure_cohort, churn_sql.CHURN_BY_TENURE_COHORT_SQL, CUSTOMER),
    ("revenue_at_risk", churn.revenue_at_risk_by_payment, churn_sql.REVENUE_AT_RISK_BY_PAYMENT_SQL, CUSTOMER),
    ("service_count", churn.churn_by_service_count, churn_sql.CHURN_BY_SERVICE_COUNT_SQL, CUSTOMER),
    ("demographics", churn.churn_by_demographics, churn_sql.CHURN_BY_DEMOGRAPHICS_SQL, CUSTOMER),
    ("repeated_keys", churn.satellite_repeated_keys, churn_sql.SATELLITE_REPEATED_KEYS_SQL, CUSTOMER),
    ("split", features.stratified_split, churn_sql.STRATIFIED_SPLIT_SQL, CUSTOMER),
    ("folds", features.stratified_folds, churn_sql.STRATIFIED_FOLDS_SQL, CUSTOMER),
    ("ordered_te", features.ordered_target_encoding, churn_sql.ORDERED_TARGET_ENCODING_SQL, CUSTOMER),
    ("te_apply", features.target_encoding_apply, churn_sql.TARGET_ENCODING_APPLY_SQL, CUSTOMER),
    ("standardize", features.standardize_charges, churn_sql.STANDARDIZE_CHARGES_SQL, CUSTOMER),
    ("class_weights", features.class_weights, churn_sql.CLASS_WEIGHTS_SQL, CUSTOMER),
    ("f1_rule", features.f1_of_rule, churn_sql.F1_OF_RULE_SQL, CUSTOMER),
    ("roc_auc", features.roc_auc_of_score, churn_sql.ROC_AUC_OF_SCORE_SQL, CUSTOMER),
    ("projects_transform", projects.projects_transform, projects_sql.PROJECTS_TRANSFORM_SQL, PROJECT),
    ("name_resolution", projects.country_name_resolution, projects_sql.COUNTRY_NAME_RESOLUTION_SQL, PROJECT),
    ("sector_clean", projects.sector_text_clean, projects_sql.SECTOR_TEXT_CLEAN_SQL, PROJECT),
    ("region_decade", projects.funding_by_region_decade, projects_sql.FUNDING_BY_REGION_DECADE_SQL, PROJECT),
    ("hot_countries", projects.hot_project_countries, projects_sql.HOT_PROJECT_COUNTRIES_SQL, PROJECT),
]


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql,tables", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, request, dataset, name, job, sql, tables):
    folder = request.getfixturevalue(dataset)
    assert_same_rows(job(spark, folder), duck_rows(folder, sql, tables))
