"""Small hand-worked inputs with known answers, including NULLs, ties and repeated rows."""

import math
import datetime as dt

import pytest
from pyspark.sql import functions as F

from kestrel.functions import scalars as S
from kestrel.operators import cleaning, features as fe, joins, panel, profile


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_label_and_sentinel(spark):
    df = spark.createDataFrame([("No",), ("2019-12-01 00:00:00",), (None,), ("no",), ("2019-02-30 00:00:00",),
                                ("2019-12-01",)], "e string")
    out = df.select(S.label_from_sentinel("e").alias("t"), S.sentinel_to_null("e").alias("d")).collect()
    assert [r.t for r in out] == [0, 1, 1, 1, 1, 1]
    assert [r.d for r in out] == [None, dt.datetime(2019, 12, 1), None, None, None, None]


def test_drop_all_duplicates_treats_nulls_as_equal(spark):
    df = spark.createDataFrame([("a", 1, None), ("b", 1, None), ("c", 2, "u")], "k string, x int, y string")
    assert rows(cleaning.drop_all_duplicates(df, ["k"]), "k") == [("c",)]
    dup = cleaning.duplicate_rows(df, ["k"])
    assert sorted(rows(dup, "k", "group_size")) == [("a", 2), ("b", 2)]


def test_impute_mean_and_mode(spark):
    df = spark.createDataFrame([(1, 1.0, "Yes"), (None, None, "No"), (2, 2.0, None), (2, None, None), (None, 4.0, None)],
                               "i int, d double, s string")
    out = cleaning.impute(df, exclude=[])
    got = rows(out, "i", "d", "s")
    # integer mean 5/3 rounds to 2; double mean 7/3; mode tie Yes/No goes to the smaller 'No'
    assert [r[0] for r in got] == [1, 2, 2, 2, 2]
    assert [round(r[1], 6) for r in got] == [1.0, round(7 / 3, 6), 2.0, round(7 / 3, 6), 4.0]
    assert [r[2] for r in got] == ["Yes", "No", "No", "No", "No"]


def test_impute_leaves_timestamps_and_all_null_columns(spark):
    df = spark.createDataFrame([(None, None), (dt.datetime(2020, 1, 1), None)], "t timestamp_ntz, s string")
    got = rows(cleaning.impute(df, exclude=[]), "t", "s")
    assert got == [(None, None), (dt.datetime(2020, 1, 1), None)]


@pytest.mark.parametrize("values,q1,q3,kept", [
    ([1, 2, 3, 4, 5, 100], 2.25, 4.75, 5),
    ([1, 2, 3, 4, 7], 2.0, 4.0, 5),
])
def test_iqr_fences(spark, values, q1, q3, kept):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    f = cleaning.iqr_fences(df, ["x"])
    assert f["x"][:2] == (q1, q3)
    assert cleaning.drop_iqr_outliers(df, f).count() == kept
    assert cleaning.iqr_outliers(df, f).count() == len(values) - kept


def test_missing_value_is_an_outlier(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (None,)], "x double")
    f = cleaning.iqr_fences(df, ["x"])
    assert cleaning.iqr_outliers(df, f).count() == 1


def test_fill_within_country(spark):
    df = spark.createDataFrame(
        [("A", "1990", None), ("A", "1991", 1.0), ("A", "1992", None), ("A", "1993", 3.0), ("A", "1994", None),
         ("B", "1990", None), ("B", "1991", None)], "c string, year string, v double")
    got = sorted(rows(panel.backward_fill(panel.forward_fill(df, ["c"], "year", ["v"]), ["c"], "year", ["v"]), "c", "year", "v"))
    assert [r[2] for r in got] == [1.0, 1.0, 1.0, 3.0, 3.0, None, None]


def test_wide_to_long_keeps_missing_cells(spark):
    df = spark.createDataFrame([("A", 1.0, None)], "c string, y1990 double, y1991 double")
    assert sorted(rows(panel.wide_to_long(df, ["c"]), "year", "value")) == [("1990", 1.0), ("1991", None)]


def test_gap_profile(spark):
    df = spark.createDataFrame([("A", None, 1.0, None, 3.0, None), ("B", None, None, None, None, None)],
                               "c string, y1990 double, y1991 double, y1992 double, y1993 double, y1994 double")
    got = {r.c: r for r in panel.gap_profile(df, ["c"]).collect()}
    a, b = got["A"], got["B"]
    assert (a.n_years, a.observed, a.leading_missing, a.inner_missing, a.trailing_missing) == (5, 2, 1, 1, 1)
    assert (a.first_year, a.last_year) == (1991, 1993)
    assert (b.observed, b.leading_missing, b.first_year) == (0, 5, None)


def test_stitch_loses_later_ranges_when_middle_is_missing(spark):
    a = spark.createDataFrame([("X", 1.0), ("Y", 2.0)], "k string, y1 double")
    b = spark.createDataFrame([("X", 3.0)], "k string, y2 double")
    c = spark.createDataFrame([("X", 5.0), ("Y", 6.0)], "k string, y3 double")
    got = sorted(rows(joins.stitch_sources([a, b, c], ["k"]), "k", "y1", "y2", "y3"))
    assert got == [("X", 1.0, 3.0, 5.0), ("Y", 2.0, None, None)]


def test_exclude_values_keeps_nulls(spark):
    df = spark.createDataFrame([("A",), ("World",), (None,)], "n string")
    block = spark.createDataFrame([("World",)], "name string")
    assert sorted(rows(joins.exclude_values(df, "n", block), "n"), key=repr) == [("A",), (None,)]


def test_text_scalars(spark):
    df = spark.createDataFrame([("Chad;Chad", "2018-06-28T00:00:00Z", "Health!$!40!$!JA", "1,200,000"),
                                ("Peru", None, "(Historic)Roads!$!100!$!TA", "-$5.50"),
                                ("", "not dated", "!$!0", ""),
                                (None, "2018-13-01T00:00:00Z", None, "1.2.3"),
                                ("x", None, "Odd!", "n/a")], "n string, d string, s string, a string")
    out = df.select(S.first_token("n").alias("n"), S.year_text("d").alias("y"), S.clean_sector("s").alias("s"),
                    S.parse_amount("a").alias("a")).collect()
    assert [r.n for r in out] == ["Chad", "Peru", "", None, "x"]
    assert [r.y for r in out] == ["2018", "", "", "", ""]
    assert [r.s for r in out] == ["Health", "Roads", None, "", "Odd!"]
    assert [r.a for r in out] == [1200000.0, 5.5, None, None, None]


def test_resolve_codes_override_wins_and_alias_ignores_case(spark):
    lookup = spark.createDataFrame([("Chad", "TCD", "alias"), ("chad", "AAA", "alias"), ("Republic of X", "XXX", "override"),
                                    ("Peru", None, "override"), ("World", None, "non_country")],
                                   "name string, code string, kind string")
    df = spark.createDataFrame([("CHAD",), ("Republic of X",), ("republic of x",), ("Peru",), ("Nowhere",)], "n string")
    got = dict(rows(joins.resolve_codes(df, "n", lookup, "code"), "n", "code"))
    assert got == {"CHAD": "AAA", "Republic of X": "XXX", "republic of x": "", "Peru": "", "Nowhere": ""}


def test_bins_follow_the_rule_for_any_range():
    # dividing the range by a width made from it would give one bin more for some of these
    assert all(profile.bin_count(n, 0.1 * i, 0.1 * i) == math.ceil(math.log2(n)) + 1 for n in (5, 40) for i in range(1, 2000))
    assert profile.bin_count(1000, 10.0, 1.0) == 50 and profile.bin_count(1000, 10.0, 0.0) == 11


def test_histogram_last_bin_closed(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,)], "x double")
    h = profile.histogram(df, "x").orderBy("bin").collect()
    assert sum(r["count"] for r in h) == 3 and h[-1]["count"] >= 1
    one = profile.histogram(spark.createDataFrame([(2.0,), (2.0,)], "x double"), "x").collect()
    assert [(r.lower, r.upper, r["count"]) for r in one] == [(1.5, 2.5, 2)]


def test_encode_binary(spark):
    df = spark.createDataFrame([("Female",), ("Male",), (None,)], "gender string")
    highs = fe.binary_high_values(df, ["gender"])
    assert highs == {"gender": "Male"}
    assert [r.gender_bin for r in fe.encode_binary(df, highs).collect()] == [0.0, 1.0, 0.0]


def test_ordered_and_applied_target_encoding(spark):
    # order key chosen so that the seeded order follows row order: use an explicit order column
    cats = ["a", "a", "b", "a", "c", "b"]
    labels = [1, 0, 1, 1, 0, 0]
    df = spark.createDataFrame([(str(i), c, y) for i, (c, y) in enumerate(zip(cats, labels))], "k string, c string, y int")
    from kestrel.operators.ranking import running_totals
    ordered = running_totals(df, ["c"], F.lit(0), [F.col("k")], {"s": F.col("y").cast("double"), "n": F.lit(1)},
                             inclusive=False).withColumn("te", (F.col("s") + 0.5) / (F.col("n") + 1))
    got = [r.te for r in ordered.orderBy("k").collect()]
    assert got == [0.5, 0.75, 0.5, 0.5, 0.5, 0.75]
    stats = fe.target_encoding_stats(df, ["c"], "y")
    new = spark.createDataFrame([("a",), ("b",), ("c",), ("z",)], "c string")
    applied = fe.apply_target_encoding(new, stats, ["c"], 0.5)
    assert sorted(rows(applied, "c", "c_te")) == [("a", 0.625), ("b", 0.5), ("c", 0.5), ("z", 0.5)]


def test_standardize_population_std(spark):
    df = spark.createDataFrame([(1.0,), (3.0,), (None,)], "x double")
    st = fe.standardize_stats(df, ["x"])
    assert [r.x_z for r in fe.standardize(df, st).collect()] == [-1.0, 1.0, None]
    const = spark.createDataFrame([(2.0,), (2.0,)], "x double")
    assert [r.x_z for r in fe.standardize(const, fe.standardize_stats(const, ["x"])).collect()] == [0.0, 0.0]


def test_class_weights(spark):
    df = spark.createDataFrame([(0,)] * 6 + [(1,)] * 2, "y int")
    assert sorted(rows(fe.class_weights(df, "y"), "y", "weight")) == [(0, 1.0), (1, 3.0)]


def test_folds_sizes_and_order(spark):
    from kestrel.operators.features import fold_of_rank
    df = spark.createDataFrame([(i, 12) for i in range(1, 13)], "r long, n long")
    folds = [r.f for r in df.select(fold_of_rank(F.col("r"), F.col("n"), 5).alias("f")).collect()]
    assert folds == [1, 1, 1, 2, 2, 2, 3, 3, 4, 4, 5, 5]


def test_projection_helpers(spark):
    from kestrel.operators.projection import drop_blank, fill_constant, project, select_by_type
    df = spark.createDataFrame([("a", 1, 2.0, None), ("", 2, None, "x")], "s string, i int, d double, t string")
    assert project(df, keep=[0, "d"], rename={"d": "dd"}).columns == ["s", "dd"]
    assert project(df, drop=["i"]).columns == ["s", "d", "t"]
    assert select_by_type(df, ["float", "integer"]).columns == ["i", "d"]
    filled = fill_constant(df, "")
    assert [r.t for r in filled.collect()] == ["", "x"] and [r.d for r in filled.collect()] == [2.0, None]
    assert [r.s for r in drop_blank(df, "s").collect()] == ["a"]


def test_presence_label(spark):
    df = spark.createDataFrame([("2018",), ("",), (None,)], "y string")
    assert [r.t for r in df.select(S.label_from_presence("y").alias("t")).collect()] == [1, 0, 0]


def test_forward_then_backward_fill(spark):
    df = spark.createDataFrame([("A", "1", None), ("A", "2", 1.0), ("A", "3", None)], "c string, year string, v double")
    fwd = panel.forward_fill(df, ["c"], "year", ["v"])
    assert [r.v for r in fwd.orderBy("year").collect()] == [None, 1.0, 1.0]
    both = panel.backward_fill(fwd, ["c"], "year", ["v"])
    assert [r.v for r in both.orderBy("year").collect()] == [1.0, 1.0, 1.0]


def test_run_metrics_observes_without_extra_scan(spark):
    df = spark.createDataFrame([("a",), ("",), (None,)], "code string")
    observed, obs, ncols = profile.run_metrics(df, "m", ["code"])
    observed.collect()
    assert obs.get["rows"] == 3 and obs.get["null_code"] == 2 and ncols == 1


def test_keep_first_row_per_key(spark):
    df = spark.createDataFrame([("a", 2, "late"), ("a", 1, None), (None, 5, "x"), (None, 4, "y"), ("b", 3, "only")], "k string, at int, v string")
    assert set(rows(cleaning.keep_first(df, ["k"], ["at"]), "k", "at", "v")) == {("a", 1, None), (None, 4, "y"), ("b", 3, "only")}
    assert cleaning.keep_first(df.limit(0), ["k"], ["at"]).count() == 0


def test_sort_puts_nulls_last(spark):
    from kestrel.operators.sorting import sort_rows
    df = spark.createDataFrame([(None, 1), (2, None), (2, 3), (1, 9)], "a int, b int")
    assert rows(sort_rows(df, ["a", "b"]), "a", "b") == [(1, 9), (2, 3), (2, None), (None, 1)]
