"""The versioned table store; all rows are made up."""

import random

import pytest
from pyspark.sql import functions as F

from kestrel.sources.store import TableStore, VersionMissing, schema_with_id

ROWS = "k long, v string"


@pytest.fixture
def store(spark, tmp_path):
    s = TableStore(spark, f"t_{random.getrandbits(40):x}", str(tmp_path), bucket_rows=100)
    s.ensure_table("t", schema_with_id(spark.createDataFrame([], ROWS).schema))
    return s


def rows(spark, keys, v):
    return spark.createDataFrame([(k, v) for k in keys], ROWS)


def content(df):
    return {r.k: (r.id, r.v) for r in df.collect()}


def test_equals_a_plain_dictionary_over_many_loads(spark, store):
    rng = random.Random(3)
    want, history = {}, {0: {}}
    for turn in range(1, 7):
        keys = rng.sample(range(1500), rng.choice([0, 3, 60, 700]) if turn > 1 else 900) + ([None] if turn % 2 else [])
        store.upsert("t", rows(spark, keys, f"v{turn}"), "k", label=f"load's \"{turn}\" \\")
        want = {**want, **{k: f"v{turn}" for k in keys}}
        history[turn] = want
        got = content(store.read("t"))
        assert {k: v for k, (_, v) in got.items()} == want
        assert sorted(i for i, _ in got.values()) == list(range(1, len(want) + 1))
    ids = {k: i for k, (i, _) in got.items()}
    for version, then in history.items():
        assert content(store.read("t", version)) == {k: (ids[k], v) for k, v in then.items()}
    assert content(spark.table(store.qualified("t"))) == got
    assert [v["label"] for v in store.versions("t").values()][1:] == [f"load's \"{n}\" \\" for n in range(1, 7)]
    changed = {r.change: r.n for r in store.changes("t", "k", 2, 5).groupBy("change").agg(F.count("*").alias("n")).collect()}
    a, b = history[2], history[5]
    assert changed.get("inserted", 0) == len(b.keys() - a.keys()) and "deleted" not in changed
    assert changed.get("updated", 0) == sum(a[k] != b[k] for k in a)


def test_small_batch_rewrites_a_small_share(spark, store):
    store.upsert("t", rows(spark, range(3000), "old"), "k")
    store.upsert("t", rows(spark, [5, 7], "new"), "k")
    before, after = list(store.versions("t").values())[-2:]
    assert before["buckets"] == after["buckets"] == 30
    old, new = ({(run, b) for run, ids in v["folders"].items() for b in ids} for v in (before, after))
    assert len(new - old) <= 2 and len(new) == len(old)
    assert {r.k for r in store.changes("t", "k", 1, 2).select("new.k").collect()} == {5, 7}


def test_kept_batches_fill_one_file_per_bucket(spark, store):
    store.ensure_table("known", schema_with_id(spark.createDataFrame([], ROWS).schema), rows=3000)
    everything = rows(spark, range(3000), "v").repartition(store.buckets_for(3000), "k").cache()
    for part in (everything.where("k < 500"), everything):
        store.upsert("known", part, "k", unique_keys=True)
        assert list(store.versions("known").values())[-1]["buckets"] == 30
        files = [f.rsplit("/", 1)[0] for f in store.read("known").inputFiles()]
        assert len(files) == len(set(files)) == 30
    everything.unpersist()


def test_changes_of_some_columns_are_found_by_whole_rows(spark, store):
    schema = "k long, v string, w string, x string"
    store.ensure_table("wide", schema_with_id(spark.createDataFrame([], schema).schema))
    store.upsert("wide", spark.createDataFrame([(1, "a", None, "b"), (2, "a", "b", None), (3, "a", "b", "c")], schema), "k")
    store.upsert("wide", spark.createDataFrame([(1, "a", None, "b"), (2, "a", None, "b"), (4, "a", "b", "c")], schema), "k")
    got = store.changes("wide", "k", 1, 2, ["k", "v"]).collect()
    assert sorted((r.change, tuple(r.new)) for r in got) == [("inserted", (4, "a")), ("updated", (2, "a"))]


def test_stopped_load_leaves_the_old_version(spark, store, monkeypatch):
    store.upsert("t", rows(spark, range(500), "old"), "k")
    before = content(store.read("t"))
    broken = rows(spark, range(400, 600), "new").withColumn("v", F.when(F.col("k") == 599, F.raise_error(F.lit("made-up failure"))).otherwise(F.col("v")))
    with pytest.raises(Exception, match="made-up failure"):
        store.upsert("t", broken, "k")
    publish = TableStore._publish
    monkeypatch.setattr(TableStore, "_publish", lambda *a: (_ for _ in ()).throw(OSError("stopped before publishing")))
    with pytest.raises(OSError):
        store.upsert("t", rows(spark, range(400, 600), "new"), "k")
    monkeypatch.setattr(TableStore, "_publish", publish)
    assert content(store.read("t")) == before and max(store.versions("t")) == 1
    store.upsert("t", rows(spark, range(400, 600), "new"), "k")
    assert len(content(store.read("t"))) == 600


def test_expiry_keeps_the_current_version(spark, store):
    for turn in range(3):
        store.upsert("t", rows(spark, range(300 * turn, 300 * turn + 300), f"v{turn}"), "k")
    now = content(store.read("t"))
    unused = store.expire("t", keep=0)
    assert unused and list(store.versions("t")) == [3] and content(store.read("t")) == now
    assert not {f"file:{p}" for p in unused} & {f.rsplit("/", 1)[0] for f in store.read("t").inputFiles()}
    with pytest.raises(VersionMissing):
        store.read("t", 1)
    store.upsert("t", rows(spark, [1], "later"), "k")
    assert content(store.read("t"))[1] == (now[1][0], "later")


def test_load_history_lists_what_each_load_changed(spark, sf0001):
    from kestrel.plans import churn, loads
    full = churn.churn_table(spark, sf0001).orderBy("customer_id").limit(300).cache()
    early = full.where("customer_id < '5'").withColumns({"target": F.lit(0), "end_date": F.lit(None).cast("timestamp_ntz")})
    got = loads.churn_load_history(spark, {"early": early, "full": full, "again": full}).collect()
    was, now = ({r.customer_id: r for r in t.collect()} for t in (early, full))
    changed = {k for k in was if (now[k].target, now[k].end_date) != (0, None)}
    assert {(r.version, r.customer_id, r.change) for r in got} == {
        *(("early", k, "inserted") for k in was), *(("full", k, "updated") for k in changed), *(("full", k, "inserted") for k in now.keys() - was.keys())}
    assert all(r.target_before == (0 if r.change == "updated" else None) for r in got)
    ids = {}
    assert all(ids.setdefault(r.customer_id, r.id) == r.id for r in got)


def test_stale_rows_are_those_the_latest_cleaning_rejects(spark, sf0001):
    from kestrel.plans import churn, loads
    full = churn.churn_table(spark, sf0001).cache()
    early = full.where("begin_date < '2018-01-01'")
    got = {r.customer_id: r.reason for r in loads.clean_churn_stale_rows(spark, early, full).collect()}

    def steps(table):
        unique, _, filled, fences = churn.cleaning_steps_of(table)
        return [{r.customer_id for r in t.select("customer_id").collect()} for t in (unique, loads.drop_iqr_outliers(filled, fences))]
    (_, before), (unique, after) = steps(early), steps(full)
    assert got == {k: "outlier" if k in unique else "duplicate" for k in before - after}
