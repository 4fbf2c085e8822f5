"""Results do not depend on the session time zone (dates in the inputs carry no zone, or are UTC)."""

import pytest

from kestrel.plans import churn, profiling, projects


@pytest.mark.parametrize("job", [projects.projects_transform, projects.funding_by_region_decade,
                                 churn.churn_label, churn.churn_by_tenure_cohort, profiling.churn_describe_begin_date])
def test_same_rows_in_other_zones(spark, odd, job):
    base = sorted(job(spark, odd).collect(), key=repr)
    try:
        for tz in ("America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            assert sorted(job(spark, odd).collect(), key=repr) == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
