"""Physical-plan checks: no Python in the hot path, pruned scans, pushed filters."""

from kestrel.plans import churn, profiling, projects


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udf_in_jobs(spark, sf0001):
    for job in (churn.churn_table, churn.churn_rate_by_segment, churn.churn_duplicate_rows,
                projects.projects_transform, projects.indicator_panels_long, profiling.churn_value_counts):
        p = plan(job(spark, sf0001))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_scan_reads_only_needed_columns(spark, sf0001):
    p = plan(projects.funding_by_region_decade(spark, sf0001))
    # the abstract (long free text) is never read for a funding summary
    assert "project_abstract" not in p


def test_filter_pushed_to_scan(spark, sf0001):
    from pyspark.sql import functions as F
    from kestrel.sources.tables import read_table
    df = read_table(spark, sf0001, "projects").where(F.col("countryname").isNotNull()).select("id")
    assert "PushedFilters: [IsNotNull(countryname)]" in plan(df)
