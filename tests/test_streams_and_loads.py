"""Streams over tables stored as folders, keyed loads, and other jobs whose result has a simple law."""

import datetime
import math
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from kestrel import session
from kestrel.plans import churn, loads, profiling, projects
from kestrel.streaming import jobs

TABLES = ("contracts", "internet", "personal", "phone", "projects", "country_lookup", "population_1960_1980",
          "population_1981_2000", "population_2001_2017", "rural_population_percent", "electricity_access_percent", "gdp_data")


@pytest.fixture(scope="module")
def parts(spark, sf0001, tmp_path_factory):
    """The tables as Spark writes large ones: folders of several part files."""
    folder = str(tmp_path_factory.mktemp("parts"))
    for t in TABLES:
        spark.read.parquet(f"{sf0001}/{t}.parquet").repartition(3).write.parquet(f"{folder}/{t}.parquet")
    return folder


def same(a, b):
    return sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))


def test_streams_read_folders_of_part_files(spark, parts):
    assert same(jobs.churn_table_streaming_load(spark, parts).drop("id"), churn.churn_table(spark, parts))
    got = jobs.projects_streaming_enrichment(spark, parts).drop("id")
    assert got.count() > 0 and same(got, projects.project_statistics(spark, parts))
    keys = spark.read.parquet(f"{parts}/internet.parquet").select("customer_id").distinct()
    assert jobs.satellite_stream_dedup(spark, parts).count() == keys.count()
    totals = jobs.project_funding_streaming_totals(spark, parts)
    assert totals.agg(F.sum("projects")).first()[0] == projects.project_statistics(spark, parts).count()


def test_stream_batches_are_read_once_and_resume_after_a_failure(spark, parts, tmp_path, monkeypatch):
    store = loads.fresh_store(spark, "resume")
    t = churn.customer_tables(spark, parts)
    upsert = type(store).upsert
    calls = []

    def fails_on_second(self, *args, **kwargs):
        calls.append(1)
        if len(calls) == 2:
            raise OSError("made-up failure inside a micro-batch")
        return upsert(self, *args, **kwargs)

    monkeypatch.setattr(type(store), "upsert", fails_on_second)

    def start():
        stream = jobs.read_stream(spark, parts, "contracts", files_per_trigger=1)
        return jobs.start_churn_stream(stream, t["internet"], t["personal"], t["phone"], store, str(tmp_path / "checkpoint"))
    with pytest.raises(Exception, match="made-up failure"):
        start().awaitTermination()
    first = {r.customer_id: r.id for r in store.read("users_churn").collect()}
    query = start()
    query.awaitTermination()
    rows = store.read("users_churn")
    assert 0 < len(first) < rows.count() and same(rows.drop("id"), churn.churn_table(spark, parts))
    assert first.items() <= {r.customer_id: r.id for r in rows.collect()}.items()
    assert sum(p["numInputRows"] for p in query.recentProgress) == rows.count() - len(first)


def test_mean_date_is_exact(spark, data_root):
    folder = f"{data_root}/sf0.1"
    days = [(r[0] - datetime.date(1970, 1, 1)).days for r in spark.read.parquet(f"{folder}/contracts.parquet").select(F.col("begin_date").cast("date")).collect()]
    want = datetime.datetime(1970, 1, 1) + datetime.timedelta(microseconds=sum(days) * 86_400_000_000 // len(days))
    assert profiling.churn_describe_begin_date(spark, folder).first()["mean"] == want


def test_enrichment_broadcasts_the_panel(spark, sf001):
    df = projects.project_statistics(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin [countrycode" in plan and "hashpartitioning(countrycode" not in plan


def test_clusters_need_a_shared_folder():
    def on(master):
        context = SimpleNamespace(master=master, getConf=lambda: {}, getCheckpointDir=lambda: None, setCheckpointDir=lambda d: None)
        return session.shared_dir(SimpleNamespace(sparkContext=context))
    for master in ("yarn", "spark://host:7077", "local-cluster[2,1,1024]"):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            on(master)
    assert on("local[4]") and on("local")


def test_nan_charge_is_cleaned_like_a_missing_one(spark, sf0001, monkeypatch):
    table = churn.churn_table(spark, sf0001)
    some = F.crc32("customer_id") % 50 == 0
    results = []
    for gap in (float("nan"), None):
        holed = table.withColumn("total_charges", F.when(some, F.lit(gap).cast("double")).otherwise(F.col("total_charges")))
        monkeypatch.setattr(churn, "churn_table", lambda s, f, t=holed: t)
        results.append(churn.clean_churn_table(spark, sf0001))
    assert results[0].count() > 0 and same(*results)


def test_loads_can_be_repeated(spark, sf0001):
    for load, build in ((loads.clean_churn_table_load, churn.clean_churn_table), (loads.project_indicator_load, projects.project_statistics)):
        store = loads.fresh_store(spark, "again")
        first = sorted(map(repr, load(spark, sf0001, store).collect()))
        again = load(spark, sf0001, store)
        assert sorted(map(repr, again.collect())) == first and same(again.drop("id"), build(spark, sf0001))


def test_dropping_an_output_table(spark, sf0001):
    row = loads.drop_output_table(spark, sf0001).first()
    assert (row.exists_after, row.second_drop_failed) == (False, True) and row.rows_before == churn.churn_table(spark, sf0001).count()


def test_indicator_coverage(spark, sf0001):
    rows = projects.indicator_coverage_by_year(spark, sf0001).collect()
    raw = spark.read.parquet(f"{sf0001}/rural_population_percent.parquet").toPandas()
    blocked = {r.name for r in projects.non_countries(projects.lookup(spark, sf0001)).collect()}
    raw = raw[~raw.country_name.isin(blocked)].drop_duplicates(["country_name", "country_code"])
    for r in (r for r in rows if r.indicator == "rural"):
        assert (r.countries, r.observed) == (len(raw), int(raw["y" + r.year].notna().sum()))
        assert r.observed_share == r.observed / r.countries
    for name in ("vvp", "population", "electricity", "rural"):
        known = {r.observed + r.filled for r in rows if r.indicator == name}
        assert len(known) == 1


def test_histograms_hold_every_value(spark, sf0001):
    rows = profiling.numeric_feature_histograms(spark, sf0001).collect()
    table = churn.churn_table(spark, sf0001).select("total_charges", "senior_citizen").toPandas()
    for name in table:
        values = table[name].dropna()
        bins = sorted((r.bin, r.lower, r.upper, r["count"]) for r in rows if r.column_name == name)
        assert sum(b[3] for b in bins) == len(values) and len(bins) >= math.ceil(math.log2(len(values))) + 1
        inner = bins[len(bins) // 2]
        assert abs(inner[3] - ((values >= inner[1]) & (values < inner[2])).sum()) <= 1
