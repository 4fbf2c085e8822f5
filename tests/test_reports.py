"""Customer movements, survival, retention, cleaning counts, lookup suggestions and the active portfolio."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from kestrel.plans import churn, churn_sql, customers, model, projects, projects_sql
from tests.conftest import assert_same_rows, duck_rows

CASES = [
    ("movements", customers.monthly_customer_movements, churn_sql.MONTHLY_CUSTOMER_MOVEMENTS_SQL, ["contracts"]),
    ("survival", customers.churn_survival_by_contract, churn_sql.CHURN_SURVIVAL_BY_CONTRACT_SQL, ["contracts"]),
    ("suggestions", projects.country_override_suggestions, projects_sql.COUNTRY_OVERRIDE_SUGGESTIONS_SQL,
     ["projects", "country_lookup"]),
    ("portfolio", projects.active_portfolio_by_country_year, projects_sql.ACTIVE_PORTFOLIO_BY_COUNTRY_YEAR_SQL,
     ["projects", "country_lookup"]),
]


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql,tables", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, request, dataset, name, job, sql, tables):
    folder = request.getfixturevalue(dataset)
    assert_same_rows(job(spark, folder), duck_rows(folder, sql, tables))


def test_movements_of_few_contracts(spark, sf0001, tmp_path):
    """One customer joins and leaves in March, one leaves in May; April is quiet.  Made-up contracts."""
    schema = spark.read.parquet(f"{sf0001}/contracts.parquet").schema
    def contract(key, begin, end, charge):
        return (key, begin, end, "One year", "Yes", "Mailed check", charge, None)
    rows = [contract("a", dt.date(2020, 3, 1), "2020-03-20 00:00:00", 10.0), contract("b", dt.date(2020, 3, 1), "2020-05-01 00:00:00", 0.1),
            contract("c", dt.date(2020, 3, 1), "2020-02-01 00:00:00", 5.0), contract("d", dt.date(2020, 3, 1), "unknown", 5.0)]
    names = ["customer_id", "begin_date", "end_date", "type", "paperless_billing", "payment_method", "monthly_charges", "total_charges"]
    assert set(names) == set(schema.names)
    spark.createDataFrame(rows, ", ".join(f"{n} {schema[n].dataType.simpleString()}" for n in names)).write.parquet(f"{tmp_path}/contracts.parquet")
    got = [tuple(r) for r in customers.monthly_customer_movements(spark, str(tmp_path)).orderBy("month").collect()]
    assert got == [("2020-03", 0, 2, 1, 1, 0.0, 10.1, 10.0, 0.1, 0.5), ("2020-04", 1, 0, 0, 1, 0.1, 0.0, 0.0, 0.1, 0.0),
                   ("2020-05", 1, 0, 1, 0, 0.1, 0.0, 0.1, 0.0, 1.0)]
    assert [tuple(r) for r in customers.churn_survival_by_contract(spark, str(tmp_path)).orderBy("months").collect()] == [
        ("One year", 0, 2, 1, 0.5), ("One year", 2, 1, 1, 0.0)]


def test_cleaning_report_agrees_with_the_steps(spark, sf001):
    n = {(r.measure, r.column_name): r.n for r in churn.churn_cleaning_report(spark, sf001).collect()}
    table, unique = churn.churn_table(spark, sf001), churn.churn_drop_duplicates(spark, sf001).cache()
    assert n["rows_in", ""] == table.count()
    assert n["duplicate_rows", ""] == churn.churn_duplicate_rows(spark, sf001).count() > 0
    assert n["outlier_rows", ""] == churn.churn_iqr_outliers(spark, sf001).count() > 0
    assert n["rows_out", ""] == n["rows_in", ""] - n["duplicate_rows", ""] - n["outlier_rows", ""]
    outside = {r.column_name: r.n_outside for r in churn.churn_outlier_fences(spark, sf001).collect()}
    for c in churn.CHURN_COLUMNS[1:]:
        assert n["missing", c] == unique.where(F.col(c).isNull()).count()
        assert n["still_missing", c] == (n["missing", c] if c == "end_date" else 0)
    assert {c: n["outliers", c] for c in churn.CHARGE_COLUMNS} == outside
    assert len(n) == 4 + 2 * 20 + 2


def test_retention_list_ranks_every_current_customer(spark, sf001):
    rows = model.churn_retention_list(spark, sf001, rounds=5).orderBy("priority").collect()
    contracts = spark.read.parquet(f"{sf001}/contracts.parquet").where("end_date = 'No'")
    current = {r.customer_id: (r.monthly_charges, r.type) for r in contracts.collect()}
    assert [r.priority for r in rows] == list(range(1, len(current) + 1))
    assert {r.customer_id: r.monthly_charges for r in rows} == {k: v[0] for k, v in current.items()}
    order = [(-r.expected_loss, r.customer_id) for r in rows]
    assert order == sorted(order)
    assert all(0 <= r.probability <= 1 and math.isclose(r.expected_loss, r.probability * r.monthly_charges) for r in rows)
    by_type = {t: [r.probability for r in rows if current[r.customer_id][1] == t] for t in ("Month-to-month", "Two year")}
    monthly, two_years = (sum(p) / len(p) for p in by_type.values())
    assert monthly > two_years
