"""Jobs without a SQL statement, checked against a brute-force recount on the collected inputs
(small tables), or against their error bounds."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.plans import churn, profiling, projects
from kestrel.sources.tables import INDICATOR_TABLES, read_table


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_histogram_matches_brute_force(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    x = np.array([r[0] for r in read_table(spark, folder, "contracts").select("monthly_charges").collect()
                  if r[0] is not None])
    # the narrower of the Sturges width (range / (ceil(log2 n) + 1)) and the Freedman-Diaconis width
    n, lo, hi = len(x), x.min(), x.max()
    iqr = np.subtract(*np.percentile(x, [75, 25]))
    sturges = (hi - lo) / (math.ceil(math.log2(n)) + 1)
    width = sturges if iqr == 0 else min(sturges, 2 * iqr * n ** (-1 / 3))
    counts, edges = np.histogram(x, bins=np.linspace(lo, hi, max(1, math.ceil((hi - lo) / width)) + 1))
    got = profiling.monthly_charges_histogram(spark, folder).orderBy("bin").collect()
    assert len(got) == len(counts)
    assert [r["count"] for r in got] == counts.tolist()
    assert np.allclose([r.lower for r in got], edges[:-1]) and np.allclose([r.upper for r in got], edges[1:])


def _rank_ok(values, v, p, tol):
    s = np.sort(values)
    n = len(s)
    lo, hi = np.searchsorted(s, v, "left"), np.searchsorted(s, v, "right")
    return lo - tol * n - 1 <= p * n <= hi + tol * n + 1


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_approx_fences_and_deciles_within_rank_error(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    c = read_table(spark, folder, "contracts")
    f = {r.column_name: r for r in churn.approx_charge_fences(spark, folder).collect()}
    for col in ("monthly_charges", "total_charges"):
        vals = np.array([r[0] for r in c.select(col).collect() if r[0] is not None])
        r = f[col]
        assert _rank_ok(vals, r.q1, 0.25, 0.001) and _rank_ok(vals, r.q3, 0.75, 0.001)
        assert r.n_outside == int(((vals < r.lower) | (vals > r.upper)).sum())
    d = churn.approx_charge_deciles(spark, folder).collect()
    by_type = {}
    for r in c.select("type", "monthly_charges").collect():
        if r.monthly_charges is not None:
            by_type.setdefault(r.type, []).append(r.monthly_charges)
    for r in d:
        assert _rank_ok(np.array(by_type[r.type]), r.value, r.decile / 10, 0.001)
    for t in by_type:
        vals = [r.value for r in sorted((r for r in d if r.type == t), key=lambda r: r.decile)]
        assert vals == sorted(vals) and len(vals) == 9


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_approx_cardinalities_within_five_percent(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    p = read_table(spark, folder, "projects")
    got = {r.column_name: r.approx_distinct for r in projects.approx_column_cardinalities(spark, folder).collect()}
    for c in p.columns:
        exact = p.select(c).where(F.col(c).isNotNull()).distinct().count()
        assert abs(got[c] - exact) <= 0.05 * exact


def test_gap_report_matches_recount(spark, odd):
    report = {(r.table_name, r.country_name, r.country_code): r for r in projects.indicator_gap_report(spark, odd).collect()}
    groups = {r.name for r in read_table(spark, odd, "country_lookup").where("kind = 'non_country'").collect()}
    for t in INDICATOR_TABLES:
        df = read_table(spark, odd, t)
        years = [c for c in df.columns if c.startswith("y")]
        seen = set()
        for row in df.collect():
            k = (t, row.country_name, row.country_code)
            if k in seen:
                continue
            seen.add(k)
            vals = []
            for y in years:
                v = row[y]
                if isinstance(v, str):
                    try:
                        v = float(v)
                    except ValueError:
                        v = None
                vals.append(v is not None and not (isinstance(v, float) and math.isnan(v)))
            obs = [i for i, ok in enumerate(vals) if ok]
            r = report[k]
            assert r.is_group == (row.country_name in groups)
            assert (r.n_years, r.observed) == (len(years), len(obs))
            if obs:
                assert (r.leading_missing, r.trailing_missing) == (obs[0], len(years) - 1 - obs[-1])
                assert r.inner_missing == len(years) - len(obs) - obs[0] - (len(years) - 1 - obs[-1])
                assert (r.first_year, r.last_year) == (int(years[obs[0]][1:]), int(years[obs[-1]][1:]))
            else:
                assert r.first_year is None and r.leading_missing == len(years)
        assert len([k for k in report if k[0] == t]) == len(seen)


def test_streaming_project_jobs_equal_batch(spark, odd):
    from kestrel.streaming import jobs
    streamed = sorted(jobs.projects_streaming_enrichment(spark, odd).drop("id").collect(), key=repr)
    batch = sorted(projects.project_statistics(spark, odd).collect(), key=repr)
    assert streamed == batch
    totals = {r.countrycode: (r.projects, round(r.total_amount, 2)) for r in jobs.project_funding_streaming_totals(spark, odd).collect()}
    s = projects.project_statistics(spark, odd).groupBy("countrycode").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("totalamt"), F.lit(0.0)).alias("a")).collect()
    assert totals == {r.countrycode: (r.n, round(r.a, 2)) for r in s}


def test_hot_countries_are_exact_shares(spark, odd):
    p = read_table(spark, odd, "projects")
    names = [r.countryname.split(";")[0] for r in p.select("countryname").collect() if r.countryname is not None]
    total = p.count()
    want = {n: names.count(n) / total for n in set(names) if names.count(n) / total >= 0.05}
    got = {r.name: r.share for r in projects.hot_project_countries(spark, odd).collect()}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-12 for k in want)


def test_preview_equals_the_first_rows_of_the_whole_table(spark, sf0001, odd):
    from kestrel.operators.sorting import preview
    from kestrel.plans import churn, profiling
    for folder in (sf0001, odd):
        assert profiling.churn_preview(spark, folder).collect() == preview(churn.churn_table(spark, folder), 5).collect()


def test_transform_metrics_count_the_rows_of_each_stage(spark, sf0001):
    from kestrel.plans import projects
    got = {r.stage: r for r in projects.project_transform_metrics(spark, sf0001).collect()}
    # the transform keeps re-delivered rows, the enriched table has each project once
    cleaned = projects.projects_transform(spark, sf0001).dropDuplicates(["id"])
    panel = projects.indicator_panel_aligned(spark, sf0001)
    assert got["resolved"].rows == projects.unique_projects(spark, sf0001).count()
    assert got["resolved"].rows - got["resolved"].missing_codes == got["projects"].rows
    assert (got["projects"].rows, got["projects"].missing_codes) == (cleaned.count(), 0)
    assert (got["indicators"].rows, got["indicators"].columns) == (panel.count(), len(panel.columns))
    assert got["enriched"].rows == cleaned.count()
