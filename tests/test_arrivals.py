"""JSON arrays read in pieces, profiles merged from loads, series filled in pieces, misspelt names, sorted files; all rows are made up."""

import json
import math
import random
from pathlib import Path

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.operators import panel
from kestrel.operators.approx import merged_profile, profile_figures, sketched_profile
from kestrel.operators.sorting import describe_files, write_in_order
from kestrel.operators.spelling import similar_names
from kestrel.session import shared_dir
from kestrel.sources.json_sources import read_json_array


def test_large_json_array_is_read_in_pieces(spark, tmp_path):
    rng = random.Random(8)
    bits = ["}", "{", '"', "\\", "[", "]", ",", "\n", "},{", '\\"', "é漢", " ", "a", "\\\\", ":", " "]
    rows = [{"k": i, "t": None if i % 50 == 0 else "".join(rng.choices(bits, k=rng.randrange(40))), "in": {"x": rng.choice(bits), "y": [i]}} for i in range(3000)]
    (tmp_path / "a.json").write_text(json.dumps(rows, indent=1), encoding="utf-8")
    (tmp_path / "b.json").write_text(json.dumps([{**r, "k": -1 - r["k"]} for r in rows[:40]], ensure_ascii=False), encoding="utf-8")
    (tmp_path / "none.json").write_text(" [ ]\n")
    schema = spark.createDataFrame([], "k long, t string, in struct<x: string, y: array<long>>").schema
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        got = {r.k: r.asDict(recursive=True) for r in read_json_array(spark, str(tmp_path), schema).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert got == {**{r["k"]: r for r in rows}, **{-1 - r["k"]: {**r, "k": -1 - r["k"]} for r in rows[:40]}}


def test_profile_of_loads_lies_within_its_error(spark):
    rng = np.random.default_rng(2)
    values = np.round(np.concatenate([rng.normal(size=30_000), np.full(9_000, 0.25)]), 3)
    rng.shuffle(values)
    parts = [spark.createDataFrame([(float(v), f"t{i % 7000}") for i, v in enumerate(p)], "v double, t string") for p in np.array_split(values, 4)]
    parts.append(spark.createDataFrame([(float("nan"), None), (None, None)], "v double, t string"))
    stored = [sketched_profile(p) for p in parts]
    for order in (stored, stored[::-1]):
        whole = order[0]
        for s in order[1:]:
            whole = whole.union(s)
        got = {r.column_name: r for r in profile_figures(merged_profile(whole)).collect()}
        v = got["v"]
        assert (v.total_rows, v.non_null) == (39_002, 39_000) and abs(v.approx_distinct / len(np.unique(values)) - 1) < 0.05
        for q, x in ((0.25, v.q25), (0.5, v.q50), (0.75, v.q75)):
            assert x in values and (values < x).sum() - 391 <= q * 39_000 <= (values <= x).sum() + 391
        assert got["t"].q50 is None


def test_series_filled_in_pieces_equals_one_window(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["hot", "hot", "a", "b", None]), i, rng.choice([None, None, float(i)])) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, at int, v double").cache()
    pieces = F.floor(F.col("at") / 100)
    for backward, inclusive in ((False, True), (False, False), (True, True)):
        got = panel.last_known(df, ["k"], pieces, ["at"], {"w": F.col("v")}, inclusive, backward)
        w = Window.partitionBy("k").orderBy(F.desc("at") if backward else F.asc("at")).rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
        want = df.withColumn("w", F.last("v", ignorenulls=True).over(w))
        assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_names_equal_all_pairs(spark):
    rng = random.Random(6)
    texts = ["".join(rng.choices("abé ", k=rng.randrange(7))) for _ in range(120)]
    names, known = ([(t, i) for i, t in enumerate(part)] for part in (texts[:60], texts[60:]))
    got = similar_names(*[spark.createDataFrame([*t, (None, -1)], "text string, n int") for t in (names, known)]).collect()
    want = {(i, j, distance(a, b)) for a, i in names for b, j in known if distance(a, b) <= 2}
    assert {(r.found.n, r.meant.n, r.edits) for r in got} == want and len(got) == len(want)


def test_sorted_files_hold_unbroken_stretches(spark, tmp_path):
    rng = random.Random(7)
    rows = sorted((f"{rng.randrange(1950, 2020)}", f"p{i:05}") for i in range(5000))
    df = spark.createDataFrame(rng.sample(rows, len(rows)), "year string, id string")
    write_in_order(df, f"{tmp_path}/sorted", ["year", "id"], 10)
    back = spark.read.parquet(f"{tmp_path}/sorted")
    at = 0
    for f in describe_files(back, ["year", "id"]).orderBy("file").collect():
        assert (tuple(f["first"]), tuple(f["last"])) == (rows[at], rows[at + f.n_rows - 1]) and f.n_rows <= math.ceil(len(rows) / 5)
        at += f.n_rows
    assert at == len(rows)
    # a reader of two years needs few of the files
    some = describe_files(back, ["year", "id"]).where("first.year <= '1961' and last.year >= '1960'").count()
    assert some <= 2


def test_json_array_is_cut_without_copying_it(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.json").write_text(json.dumps([{"k": i, "t": "}" * (i % 3)} for i in range(500)]))
    shared = Path(shared_dir(spark).removeprefix("file:"))
    before = set(shared.glob("*"))
    assert read_json_array(spark, str(tmp_path / "in"), T.StructType.fromDDL("k long, t string")).count() == 500
    assert set(shared.glob("*")) == before
