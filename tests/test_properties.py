"""Properties: distributed ranks equal plain windows, exact quantiles equal a brute force, results
do not depend on partitioning, upserts are idempotent with stable ids, streams do not depend on
batch boundaries."""

import random
import tempfile
import uuid

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kestrel.operators import cleaning
from kestrel.operators.features import ordered_target_encoding, stratified_folds
from kestrel.operators.ranking import exact_quantiles, hex_prefix_bucket, rank_within, running_totals
from kestrel.sources.store import TableStore, assign_ids, schema_with_id


def test_running_totals_equal_plain_window(spark):
    rnd = random.Random(7)
    data = [(rnd.choice(["a", "b", None]), f"{rnd.getrandbits(32):08x}{i:04d}", rnd.randint(0, 5)) for i in range(400)]
    df = spark.createDataFrame(data, "g string, o string, v int")
    got = running_totals(df, ["g"], hex_prefix_bucket(F.col("o"), 1), [F.col("o")], {"cum": F.col("v")})
    w = Window.partitionBy("g").orderBy("o").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("cum", F.sum("v").over(w))
    assert sorted(got.select("o", "cum").collect()) == sorted(want.select("o", "cum").collect())
    ranked = rank_within(df, ["g"], hex_prefix_bucket(F.col("o"), 2), [F.col("o")])
    want_rank = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy("o")))
    assert sorted(ranked.select("o", "rank").collect()) == sorted(want_rank.select("o", "rank").collect())


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_quantiles_match_numpy(spark, seed):
    rnd = np.random.default_rng(seed)
    a = np.round(rnd.normal(50, 20, 777), 1)
    a[:200] = 42.0  # one value holding a large share of the rows
    b = rnd.integers(0, 3, 50).astype(float)
    df = spark.createDataFrame([(float(x), float(b[i % 50]) if i < 50 else None) for i, x in enumerate(a)], "a double, b double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    for per_bucket in (2_000_000, 40):  # one bucket, and many range buckets
        got = exact_quantiles(df, ["a", "b"], probs, rows_per_bucket=per_bucket)
        assert np.allclose(got["a"], np.quantile(a, probs))
        assert np.allclose(got["b"], np.quantile(b, probs))


def test_duplicates_and_survivors_partition_the_table(spark, sf001):
    from kestrel.plans import churn
    t = churn.churn_table(spark, sf001)
    dups = cleaning.duplicate_rows(t, ["customer_id"]).select("customer_id")
    keep = cleaning.drop_all_duplicates(t, ["customer_id"]).select("customer_id")
    assert dups.count() + keep.count() == t.count()
    assert dups.intersect(keep).count() == 0


def test_split_does_not_depend_on_partitioning(spark, sf001):
    from kestrel.operators import features as fe
    from kestrel.plans import churn
    t = churn.churn_table(spark, sf001)
    a = fe.stratified_split(t, "target", "customer_id").select("customer_id", "split")
    b = fe.stratified_split(t.repartition(3, "type"), "target", "customer_id").select("customer_id", "split")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _store(spark):
    d = tempfile.mkdtemp(prefix="kestrel-store-")
    return TableStore(spark, f"t_{random.getrandbits(40):x}", d)


def test_upsert_insert_overwrite_keep_and_rerun(spark):
    store = _store(spark)
    schema = spark.createDataFrame([], "k string, v string").schema
    store.ensure_table("t", schema_with_id(schema))
    store.upsert("t", spark.createDataFrame([("a", "old"), ("b", "old")], "k string, v string"), "k")
    first = {r.k: r.id for r in store.read("t").collect()}
    batch = spark.createDataFrame([("b", "x", 1), ("b", "y", 2), ("c", "z", 3)], "k string, v string, o int")
    # the last row of a key in batch order wins
    from kestrel.sources.store import last_per_key
    latest = last_per_key(batch, "k", ["o"]).select("k", "v")
    store.upsert("t", latest, "k")
    got = {r.k: (r.id, r.v) for r in store.read("t").collect()}
    assert got["a"] == (first["a"], "old") and got["b"] == (first["b"], "y") and got["c"][1] == "z"
    assert len({i for i, _ in got.values()}) == 3
    store.upsert("t", latest, "k")
    assert {r.k: (r.id, r.v) for r in store.read("t").collect()} == got


def test_churn_load_rerun_is_idempotent(spark, sf0001):
    from kestrel.plans import loads
    store = loads.fresh_store(spark, "test")
    a = sorted(loads.churn_table_load(spark, sf0001, store).collect())
    b = sorted(loads.churn_table_load(spark, sf0001, store).collect())
    assert a == b
    ids = [r.id for r in a]
    assert len(ids) == len(set(ids)) and None not in ids
    assert {r.customer_id for r in a} == {r.customer_id for r in spark.read.parquet(f"{sf0001}/contracts.parquet").collect()}


def test_drop_table_fails_when_missing(spark):
    from kestrel.sources.store import TableMissing
    store = _store(spark)
    store.ensure_table("t", spark.createDataFrame([], "k string").schema)
    store.drop_table("t")
    with pytest.raises(TableMissing):
        store.drop_table("t")


def test_stream_result_does_not_depend_on_batches(spark, sf0001):
    from kestrel.plans import churn, loads
    from kestrel.streaming import jobs
    folder = tempfile.mkdtemp(prefix="kestrel-stream-")
    contracts = spark.read.parquet(f"{sf0001}/contracts.parquet")
    # the same contracts cut into four files, streamed one file per micro-batch
    for part in contracts.randomSplit([1.0, 1.0, 1.0, 1.0], seed=3):
        part.coalesce(1).write.mode("append").parquet(f"{folder}/in")
    t = churn.customer_tables(spark, sf0001)
    stream = jobs.read_stream(spark, f"{folder}/in", "contracts", files_per_trigger=1, glob="*.parquet")
    store = loads.fresh_store(spark, "stream_test")
    q = jobs.start_churn_stream(stream, t["internet"], t["personal"], t["phone"], store, f"{folder}/_checkpoint")
    q.awaitTermination()
    got = sorted(store.read("users_churn").drop("id").collect())
    want = sorted(churn.churn_table(spark, sf0001).collect())
    assert got == want
    ids = [r.id for r in store.read("users_churn").select("id").collect()]
    assert len(ids) == len(set(ids))
    # a restart with nothing new changes nothing
    before = sorted(store.read("users_churn").collect())
    q2 = jobs.start_churn_stream(stream, t["internet"], t["personal"], t["phone"], store, f"{folder}/_checkpoint")
    q2.awaitTermination()
    assert sorted(store.read("users_churn").collect()) == before


def test_satellite_stream_dedup_keeps_one_row_per_key(spark, odd):
    from kestrel.streaming import jobs
    got = jobs.satellite_stream_dedup(spark, odd)
    keys = [r.customer_id for r in got.select("customer_id").collect()]
    assert None not in keys and len(keys) == len(set(keys))
    want = spark.read.parquet(f"{odd}/internet.parquet").where("customer_id is not null").dropDuplicates(["customer_id"])
    assert got.count() == want.count()


def moves(df) -> int:
    """How often the plan deals all rows anew by a hash of some columns, small totals that are sent to every task left out."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    depth, inside, count = None, False, 0
    for line in plan.splitlines():
        level = len(line) - len(line.lstrip(" :+-|"))
        if depth is not None and level <= depth:
            depth = None
        if "BroadcastExchange" in line and depth is None:
            depth = level
        count += depth is None and " hashpartitioning(" in line and "Exchange" in line
    return count


def test_rows_move_once(spark):
    df = spark.range(3000).selectExpr("cast(id as string) k", "cast(id % 2 as int) y", "cast(id % 3 as string) a", "cast(id % 5 as string) b", "cast(id % 7 as string) c")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert moves(assign_ids(df, "k", 40_000_000)) == 1
        assert moves(ordered_target_encoding(df, ["a", "b", "c"], "y", "k")) <= 1
        folds = stratified_folds(df, "y", "k")
        assert moves(folds) == 1
        # the md5 text that orders the rows is computed where they arrive
        moved = folds._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning(", 1)[1]
        assert "md5(" not in moved.replace("substring(md5(", "")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_most_rows_stay_when_classes_are_cut_and_duplicates_dropped(spark):
    df = spark.range(3000).selectExpr("cast(id as string) k", "cast(id % 2 as int) y", "id div 2 * (id % 3) as a")
    for out in (stratified_folds(df, "y", "k"), cleaning.drop_all_duplicates(df, ["k"])):
        # the first branch has the rows that need no ranking or comparing
        stay, others = out._jdf.queryExecution().executedPlan().toString().split("Union\n", 1)[1].split("\n   +- ", 1)
        assert "hashpartitioning(" not in stay and "hashpartitioning(" in others


def test_duplicates_are_told_by_their_values_not_by_their_hash(spark, monkeypatch):
    df = spark.createDataFrame([("k1", "a", 1.0), ("k2", "a", None), ("k3", "a", None), ("k4", None, 0.0), ("k5", None, -0.0), ("k6", "b", 1.0)], "k string, a string, b double")
    for hashed in (F.xxhash64, lambda *columns: F.lit(7)):
        monkeypatch.setattr(F, "xxhash64", hashed)
        assert sorted(r.k for r in cleaning.drop_all_duplicates(df, ["k"]).collect()) == ["k1", "k6"]


def test_blocks_of_rows_with_repeated_and_missing_keys_have_exact_sizes(spark):
    df = spark.range(1000).selectExpr("if(id % 5 = 0, null, cast(id % 7 as string)) k", "if(id % 11 = 0, null, cast(id % 2 as int)) y")
    sizes = {}
    for r in stratified_folds(df, "y", "k").groupBy("y", "fold").count().collect():
        sizes.setdefault(r.y, {})[r.fold] = r["count"]
    for r in df.groupBy("y").count().collect():
        assert [sizes[r.y][i] for i in range(1, 6)] == [r["count"] // 5 + (i <= r["count"] % 5) for i in range(1, 6)]


def extra_moves(monkeypatch, spark, load) -> list[int]:
    """How often each upsert of a load deals its batch anew; its tables have small buckets."""
    from kestrel.plans import loads
    from kestrel.session import run_dir
    upsert, found = loads.TableStore.upsert, []

    def look(self, name, batch, key, **more):
        buckets = self.versions(name)[0]["buckets"]
        assert buckets > 1 and batch.count()  # where the rows of a kept batch lie is known once it is computed
        found.append(moves(batch.repartition(buckets, key)) - moves(batch))
        return upsert(self, name, batch, key, **more)

    monkeypatch.setattr(loads.TableStore, "upsert", look)
    monkeypatch.setattr(loads, "fresh_store", lambda s, label: loads.TableStore(s, f"small_{uuid.uuid4().hex[:8]}", run_dir(s, label), bucket_rows=300))
    load()
    return found


def test_churn_load_deals_customers_once(spark, sf0001, monkeypatch):
    from kestrel.plans import loads
    assert extra_moves(monkeypatch, spark, lambda: loads.churn_table_load(spark, sf0001)) == [0, 0]


def test_encoding_leaves_dealt_rows_where_they_are(spark, monkeypatch):
    from kestrel.operators import features as fe
    monkeypatch.setattr(fe, "ROWS_PER_PART", 300)
    df = spark.range(3000).selectExpr("cast(id as string) k", "cast(id % 2 as int) y", "cast(id % 3 as string) a", "cast(id % 5 as string) b")
    kept = fe.in_parts(df, "k", 3000).repartition(fe.PART).persist()
    try:
        assert kept.count() == 3000
        encoded = ordered_target_encoding(kept, ["a", "b"], "y", "k")
        assert moves(encoded) == moves(kept)
        assert sorted(encoded.collect()) == sorted(ordered_target_encoding(df, ["a", "b"], "y", "k").collect())
    finally:
        kept.unpersist()
