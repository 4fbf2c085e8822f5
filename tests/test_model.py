"""The churn classifier learns a planted signal, and a saved model scores like the fitted one."""

import math
import tempfile

from kestrel.operators import features as fe
from kestrel.plans import churn
from kestrel.plans.model import (ChurnClassifier, ChurnClassifierModel, churn_model_fit_evaluate,
                                 churn_model_refit_save, gbt_train, learning_curve)


def test_feature_importances_cover_the_features(spark, sf0001):
    from kestrel.plans.model import churn_model_feature_importance
    rows = churn_model_feature_importance(spark, sf0001, rounds=3).collect()
    assert abs(sum(r.importance for r in rows) - 1.0) < 1e-6
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    assert {"type_te", "payment_method_te", "monthly_charges_z"} <= {r.feature for r in rows}


def test_cross_validation_folds_follow_the_laws(spark, sf0001):
    from kestrel.plans.model import churn_model_cross_validation, split_clean
    out = churn_model_cross_validation(spark, sf0001, k=5, rounds=2).orderBy("fold").collect()
    train = split_clean(spark, sf0001).where("split = 'train'")
    n = train.count()
    assert [r.fold for r in out] == [1, 2, 3, 4, 5]
    assert sum(r.n_test for r in out) == n and all(r.n_train + r.n_test == n for r in out)
    assert all(0 <= r.f1 <= 1 and 0 <= r.roc_auc <= 1 for r in out if r.f1 is not None)
    sizes = [r.n_test for r in out]
    assert max(sizes) - min(sizes) <= 2 and sizes == sorted(sizes, reverse=True)


def test_cross_validation_summary_rounds_means(spark):
    from kestrel.plans.model import cross_validation_summary
    folds = spark.createDataFrame([(1, 0.5, 0.7, 2.0, 0.5), (2, 0.6, 0.8, 3.0, 0.25)],
                                  "fold int, f1 double, roc_auc double, fit_seconds double, score_seconds double")
    r = {r.measure: r.mean_value for r in cross_validation_summary(folds).collect()}
    assert r == {"avg_test_f1": 0.55, "avg_test_roc_auc": 0.75, "avg_fit_time": 2.5, "avg_score_time": 0.38}


def test_rounds_end_when_held_out_loss_stops_falling(spark, sf0001):
    from kestrel.plans.model import best_round, split_clean
    split = split_clean(spark, sf0001)
    parts = [split.where(f"split = '{p}'").drop("split") for p in ("train", "valid")]
    losses = ChurnClassifier(depth=3).losses_by_round(*parts, patience=2)
    best = best_round(losses)
    assert len(losses) == best + 2 and losses[-1][0] < losses[0][0]
    assert losses[best - 1][1] == min(v for _, v in losses) < math.log(2)


def test_trees_read_rows_where_the_encoding_left_them(spark, sf0001, monkeypatch):
    monkeypatch.setattr(fe, "ROWS_PER_PART", 100)
    grow, plans = ChurnClassifier._grow, []
    monkeypatch.setattr(ChurnClassifier, "_grow", lambda self, x, rounds: plans.append(x._jdf.queryExecution().toString()) or grow(self, x, rounds))
    ChurnClassifier(rounds=1, depth=2).fit(churn.clean_churn_table(spark, sf0001))
    assert len(plans) == 1 and "hashpartitioning(_part" in plans[0] and "RoundRobinPartitioning" not in plans[0]


def test_gain_table_equals_a_sorted_list(spark):
    from kestrel.plans.model import gain_table
    rows = [(f"k{i:02}", int(i % 3 == 0), round((i * 7 % 10) / 10, 1)) for i in range(23)]  # many ties
    got = gain_table(spark.createDataFrame(rows, "k string, y int, p double"), "y", "p", "k").orderBy("decile").collect()
    order = sorted(rows, key=lambda r: (-r[2], r[0]))
    sizes, at, reached = [3] * 3 + [2] * 7, 0, 0
    for r, size in zip(got, sizes, strict=True):
        part = order[at:at + size]
        at, churned = at + size, sum(y for _, y, _ in part)
        reached += churned
        assert (r.customers, r.churned, r.lowest_probability) == (size, churned, part[-1][2])
        assert abs(r.reached_share - reached / 8) < 1e-12 and abs(r.lift - churned / size / (8 / 23)) < 1e-12


def test_classifier_is_a_pipeline_stage_and_saves_with_it(spark, sf0001, tmp_path):
    from pyspark.ml import Pipeline, PipelineModel
    from kestrel.plans import churn
    clean = churn.clean_churn_table(spark, sf0001)
    fitted = Pipeline(stages=[ChurnClassifier(rounds=2, depth=3)]).fit(clean)
    out = fitted.transform(clean).select("customer_id", "probability_1", "prediction_1")
    assert out.count() == clean.count()
    fitted.save(f"{tmp_path}/pipeline")
    again = PipelineModel.load(f"{tmp_path}/pipeline").transform(clean).select(*out.columns)
    assert sorted(again.collect()) == sorted(out.collect())


def test_fit_evaluate_scores_the_held_out_quarter(spark, sf001):
    r = churn_model_fit_evaluate(spark, sf001, rounds=5).first()
    n = churn.clean_churn_table(spark, sf001).count()
    assert r.n_train + r.n_valid == n and abs(r.n_valid - n / 4) <= 2
    assert r.roc_auc >= 0.65 and 0.5 <= r.roc_auc_labels <= r.roc_auc and 0 < r.f1 < 1


def test_refit_scores_every_customer_with_the_saved_model(spark, sf0001, tmp_path):
    path = f"{tmp_path}/refit"
    got = sorted(churn_model_refit_save(spark, sf0001, rounds=2, path=path).collect())
    clean = churn.clean_churn_table(spark, sf0001)
    want = ChurnClassifierModel.load(path).transform(clean).select("customer_id", "probability_1", "prediction_1")
    assert [tuple(r) for r in got] == sorted(tuple(r) for r in want.collect())
    assert all(r.prediction == int(r.probability > 0.5) for r in got) and len({r.probability for r in got}) > 2


def test_training_loss_falls_and_every_round_grows_a_tree(spark, sf0001):
    losses = [r.log_loss for r in learning_curve(spark, sf0001, rounds=4).orderBy("round").collect()]
    assert len(losses) == 4 and losses == sorted(losses, reverse=True) and 0 < losses[-1] < losses[0] < math.log(2)
    trees = gbt_train(spark, sf0001, rounds=4).orderBy("round").collect()
    assert [t.round for t in trees] == [1, 2, 3, 4]
    assert all(t.num_nodes % 2 == 1 and 1 <= t.depth <= 6 for t in trees)


def test_retention_list_joins_the_customer_tables_once(spark, sf0001, monkeypatch):
    from kestrel.plans.model import churn_retention_list
    read, calls = churn.customer_tables, []
    monkeypatch.setattr(churn, "customer_tables", lambda *a: calls.append(a) or read(*a))
    got = churn_retention_list(spark, sf0001, rounds=2)
    assert got.count() == read(spark, sf0001)["contracts"].where("end_date = 'No'").count() and len(calls) == 1
