"""The churn classifier: preprocessing and boosted trees fitted, evaluated, cross-validated and saved.

Preprocessing, fitted on training rows only:
  * a text column with exactly two values -> 1.0 where it equals the larger value, else 0.0;
  * other text columns -> target encoding: training rows get the ordered encoding (earlier rows
    only, so a row never sees its own label), all other rows the smoothed category mean;
  * double columns -> standardized with the training mean and population std;
  * integer columns other than the label, ids and dates are left out.
The classifier is MLlib's gradient-boosted trees on log loss with balanced class weights.  The
training encoding differs from the scoring one, so one estimator owns both steps and returns a
model that applies the scoring encoding; the fitted model saves and loads as one folder.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.operators import features as fe
from kestrel.operators.cleaning import apply_fills, drop_iqr_outliers, normalize_missing
from kestrel.operators.metrics import confusion, roc_auc
from kestrel.operators.ranking import buckets_for, numeric_range_bucket, rank_within
from kestrel.plans.churn import KEY, churn_table, clean_churn_table, cleaning_steps_of
from kestrel.session import run_dir, stage

log = logging.getLogger(__name__)

LABEL = "target"
SEED = 42
DROPPED = ("id", "customer_id", "begin_date", "end_date")
# Boosting rounds: held-out log loss stops improving at about 20 to 26 and rises slowly after 30.
ROUNDS = 20
DEPTH = 6
# When the number of rounds is found from held-out rows: rounds of the first try, rounds to wait for a lower loss, the most.
FIRST_ROUNDS, PATIENCE, MOST_ROUNDS = 40, 5, 1_000
ROWS_PER_TREE_PARTITION = 1_000_000


class ChurnClassifier(Estimator):
    """Estimator: fit(train) -> ChurnClassifierModel (usable as a Pipeline stage).

    Without `rounds`, a fifth of the training rows is held out to find how many pay off; the trees are then
    grown on all rows.  With `track_loss`, the model's `losses` holds the weighted training log loss after each round."""

    def __init__(self, label: str = LABEL, key: str = KEY, dropped: Sequence[str] = DROPPED, seed: int = SEED,
                 rounds: int | None = ROUNDS, depth: int = DEPTH, step_size: float = 0.1,
                 track_loss: bool = False):
        super().__init__()
        self.label, self.key, self.dropped, self.seed = label, key, tuple(dropped), seed
        self.rounds, self.depth, self.step_size, self.track_loss = rounds, depth, step_size, track_loss

    def _roles(self, df: DataFrame):
        skip = {*self.dropped, self.label, fe.PART}
        text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in skip]
        doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))
                   and f.name not in skip]
        return text, doubles

    def _preprocessing(self, train: DataFrame) -> tuple[dict, DataFrame, Column]:
        """What the training rows teach: preprocessing settings, target encodings, and the weight of a row by its class."""
        text, doubles = self._roles(train)
        highs = fe.binary_high_values(train, text)
        te_cols = [c for c in text if c not in highs]
        prior = train.agg(F.avg(F.col(self.label).cast("double"))).first()[0]
        scale = fe.standardize_stats(train, doubles)
        stats = stage(fe.target_encoding_stats(train, te_cols, self.label), "target_encoding")
        w = F.lit(1.0)
        for r in fe.class_weights(train, self.label).collect():
            w = F.when(F.col(self.label) == F.lit(r[self.label]), F.lit(float(r["weight"]))).otherwise(w)
        return {"label": self.label, "key": self.key, "highs": highs, "te_cols": te_cols, "prior": prior,
                "scale": {c: list(v) for c, v in scale.items()}, "seed": self.seed}, stats, w

    def _training_features(self, train: DataFrame, meta: dict) -> DataFrame:
        """The encoding deals the rows to the partitions in which the trees read them."""
        flags, tasks = fe.encode_binary(train, meta["highs"]), tree_partitions(train)
        if not meta["te_cols"]:
            return _numeric_features(flags.repartition(tasks), meta)
        return _numeric_features(fe.ordered_target_encoding(flags, meta["te_cols"], self.label, self.key, self.seed, meta["prior"], tasks=tasks), meta)

    def _tree_input(self, x: DataFrame, weight: Column) -> DataFrame:
        """Label, weight and feature vector of each row, kept: the trees read them several times (statistics, split
        candidates, binning), and the encoding windows then run once."""
        return (x.select(F.col(self.label).cast("double").alias("_label"), weight.alias("_weight"), "features")
                .persist(StorageLevel.MEMORY_AND_DISK))

    def _grow(self, x: DataFrame, rounds: int) -> GBTClassificationModel:
        return GBTClassifier(featuresCol="features", labelCol="_label", weightCol="_weight", maxDepth=self.depth,
                             maxIter=rounds, stepSize=self.step_size, lossType="logistic", seed=self.seed).fit(x)

    def losses_by_round(self, train: DataFrame, held_out: DataFrame, patience: int = PATIENCE,
                        limit: int = MOST_ROUNDS) -> list[tuple[float, float]]:
        """Weighted log loss on training and on held-out rows after each round.  Growing ends `patience` rounds
        after the lowest held-out loss, or at `limit` rounds.

        Trees can't be grown on, but the same rows give the same first trees: a fit that stopped too early is
        repeated with twice the rounds."""
        meta, stats, weight = self._preprocessing(train)
        seen = ChurnClassifierModel(meta, stats, None).features(held_out)
        x, v = (self._tree_input(f, weight) for f in (self._training_features(train, meta), seen))
        try:
            rounds = min(FIRST_ROUNDS, limit)
            while True:
                trees = self._grow(x, rounds)
                # MLlib reports twice the log loss
                losses = [loss / 2 for loss in trees.evaluateEachIteration(v)]
                end = losses.index(min(losses)) + 1 + patience
                if end <= rounds or rounds == limit:
                    return list(zip([loss / 2 for loss in trees.evaluateEachIteration(x)], losses))[:end]
                rounds = min(2 * rounds, limit)
        finally:
            x.unpersist()
            v.unpersist()

    def _fit(self, train: DataFrame) -> "ChurnClassifierModel":
        rounds = self.rounds
        if rounds is None:
            folds = stage(fe.stratified_folds(train, self.label, self.key, 5, self.seed, "_fold"), "rounds")
            losses = self.losses_by_round(*[folds.where(part).drop("_fold") for part in ("_fold <> 1", "_fold = 1")])
            rounds = best_round(losses)
        meta, stats, weight = self._preprocessing(train)
        x = self._tree_input(self._training_features(train, meta), weight)
        try:
            trees = self._grow(x, rounds)
            losses = [float(v) / 2.0 for v in trees.evaluateEachIteration(x)] if self.track_loss else []
        finally:
            x.unpersist()
        model = ChurnClassifierModel(meta, stats, trees)
        model.losses = losses
        return model


def tree_partitions(train: DataFrame) -> int:
    """One partition per core, more when a partition would exceed ROWS_PER_TREE_PARTITION rows."""
    return max(train.sparkSession.sparkContext.defaultParallelism, -(-train.count() // ROWS_PER_TREE_PARTITION))


def best_round(losses: Sequence[tuple[float, float]]) -> int:
    """The round with the lowest held-out loss, the earliest on a tie."""
    held_out = [loss for _, loss in losses]
    return held_out.index(min(held_out)) + 1


def _feature_names(meta: dict) -> list[str]:
    return ([f"{c}_bin" for c in meta["highs"]] + [f"{c}_te" for c in meta["te_cols"]]
            + [f"{c}_z" for c in meta["scale"]])


def _numeric_features(df: DataFrame, meta: dict) -> DataFrame:
    """Binary flags and target encodings (both already added) and standardized doubles -> `features` vector.
    A missing standardized value is set to 0 (the training mean)."""
    out = fe.standardize(df, {c: tuple(v) for c, v in meta["scale"].items()})
    for c in meta["scale"]:
        out = out.withColumn(f"{c}_z", F.coalesce(F.col(f"{c}_z"), F.lit(0.0)))
    return VectorAssembler(inputCols=_feature_names(meta), outputCol="features").transform(out)


class ChurnClassifierModel(Model, MLWritable, MLReadable):
    """Fitted preprocessing and trees; `transform` adds `probability_1` and `prediction_1`.

    Saves as one folder (metadata, encoding table, trees), on its own or inside a PipelineModel."""

    def __init__(self, meta: dict, te_stats: DataFrame, trees: GBTClassificationModel | None):
        super().__init__()
        self.meta, self.te_stats, self.trees = meta, te_stats, trees
        self.losses: list[float] = []

    def features(self, df: DataFrame) -> DataFrame:
        enc = fe.apply_target_encoding(df, self.te_stats, self.meta["te_cols"], self.meta["prior"], min_rows=2)
        return _numeric_features(fe.encode_binary(enc, self.meta["highs"]), self.meta)

    def _transform(self, df: DataFrame) -> DataFrame:
        scored = self.trees.transform(self.features(df))
        p1 = vector_to_array(F.col("probability")).getItem(1)
        return (scored.withColumn("probability_1", p1)
                .withColumn("prediction_1", (F.col("probability_1") > 0.5).cast("int"))
                .drop("features", "rawPrediction", "probability", "prediction"))

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()


class _ModelWriter(MLWriter):
    def __init__(self, model: ChurnClassifierModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession, {"preprocessing": self.model.meta})
        self.model.te_stats.write.parquet(f"{path}/target_encoding")
        self.model.trees.save(f"{path}/trees")


class _ModelReader(MLReader):
    def load(self, path: str) -> ChurnClassifierModel:
        meta = DefaultParamsReader.loadMetadata(path, self.sparkSession)["preprocessing"]
        return ChurnClassifierModel(meta, self.sparkSession.read.parquet(f"{path}/target_encoding"),
                                    GBTClassificationModel.load(f"{path}/trees"))


# ---------------------------------------------------------------------------------------------
# Jobs


def split_clean(spark: SparkSession, folder: str) -> DataFrame:
    return stage(fe.stratified_split(clean_churn_table(spark, folder), LABEL, KEY, 0.25, SEED), "split")


def _scores(model: ChurnClassifierModel, df: DataFrame):
    scored = model.transform(df).select(LABEL, "probability_1", "prediction_1").persist()
    f1 = confusion(scored, LABEL, "prediction_1").first()["f1"]
    auc_p = roc_auc(scored, LABEL, "probability_1").first()["auc"]
    auc_l = roc_auc(scored, LABEL, "prediction_1").first()["auc"]
    scored.unpersist()
    return f1, auc_l, auc_p


def churn_model_fit_evaluate(spark: SparkSession, folder: str, rounds: int = ROUNDS) -> DataFrame:
    """Fit on the stratified 75% of the cleaned churn table and score the held-out 25%."""
    s = split_clean(spark, folder)
    train, valid = s.where(F.col("split") == "train").drop("split"), s.where(F.col("split") == "valid").drop("split")
    model = ChurnClassifier(rounds=rounds).fit(train)
    f1, auc_l, auc_p = _scores(model, valid)
    return spark.createDataFrame([(train.count(), valid.count(), f1, auc_l, auc_p)],
                                 "n_train bigint, n_valid bigint, f1 double, roc_auc_labels double, roc_auc double")


def cross_validate(spark: SparkSession, train: DataFrame, k: int = 5, rounds: int = ROUNDS, at_once: int = 5) -> DataFrame:
    """k-fold stratified cross-validation: the whole preprocessing and the trees are refit without
    the held-out fold each time.  One row per fold with sizes, F1, ROC AUC and fit/score seconds.

    `at_once` folds are fitted side by side from one kept table: boosting is a long row of small jobs, which alone
    leave most of a cluster idle.  The seconds of a fold include its waiting for others."""
    # dealt for the encoding once, for all folds
    folds = (fe.in_parts(fe.stratified_folds(train, LABEL, KEY, k, SEED), KEY, train.count(), SEED)
             .repartition(tree_partitions(train), fe.PART).persist(StorageLevel.MEMORY_AND_DISK))
    sizes = {r["fold"]: r["count"] for r in folds.groupBy("fold").count().collect()}

    def run(fold: int) -> tuple:
        fit_rows, test_rows = folds.where(F.col("fold") != fold).drop("fold"), folds.where(F.col("fold") == fold).drop("fold", fe.PART)
        t0 = time.time()
        model = ChurnClassifier(rounds=rounds).fit(fit_rows)
        t1 = time.time()
        f1, _, auc_p = _scores(model, test_rows)
        t2 = time.time()
        log.info("fold %d: fit %.2f s, score %.2f s", fold, t1 - t0, t2 - t1)
        return fold, sum(sizes.values()) - sizes.get(fold, 0), sizes.get(fold, 0), f1, auc_p, t1 - t0, t2 - t1

    try:
        with ThreadPoolExecutor(at_once) as pool:
            rows = list(pool.map(inheritable_thread_target(spark)(run), range(1, k + 1)))
    finally:
        folds.unpersist()
    return spark.createDataFrame(rows, "fold int, n_train bigint, n_test bigint, f1 double, roc_auc double, "
                                       "fit_seconds double, score_seconds double")


def cross_validation_summary(folds: DataFrame) -> DataFrame:
    """Mean fit time, score time, F1 and ROC AUC over the folds, rounded to 2 decimals: one row per measure."""
    names = {"avg_fit_time": "fit_seconds", "avg_score_time": "score_seconds", "avg_test_f1": "f1", "avg_test_roc_auc": "roc_auc"}
    means = folds.agg(*[F.round(F.avg(c), 2).alias(name) for name, c in names.items()])
    return means.unpivot([], list(names), "measure", "mean_value")


def churn_model_cv_summary(spark: SparkSession, folder: str, k: int = 5, rounds: int = ROUNDS) -> DataFrame:
    """Mean scores and times of the cross-validation on the training split."""
    train = split_clean(spark, folder).where(F.col("split") == "train").drop("split")
    return cross_validation_summary(cross_validate(spark, train, k, rounds))


def churn_model_round_choice(spark: SparkSession, folder: str) -> DataFrame:
    """Log loss on training and held-out rows after each boosting round, and the round at which to stop: the
    first fold of the training split is held out."""
    train = split_clean(spark, folder).where(F.col("split") == "train").drop("split")
    folds = stage(fe.stratified_folds(train, LABEL, KEY, 5, SEED), "folds")
    losses = ChurnClassifier().losses_by_round(*[folds.where(part).drop("fold") for part in ("fold <> 1", "fold = 1")])
    best = best_round(losses)
    return spark.createDataFrame([(i, float(t), float(v), i == best) for i, (t, v) in enumerate(losses, 1)],
                                 "round int, train_loss double, valid_loss double, chosen boolean")


def gain_table(scored: DataFrame, label: str, probability: str, key: str, groups: int = 10) -> DataFrame:
    """How many of the positive rows are reached by starting with the likeliest: rows in order of falling
    probability (ties by key), cut into groups whose sizes differ by at most one, larger ones first."""
    rows = stage(scored.select(key, label, F.col(probability).alias("p"), (-F.col(probability)).alias("_order")), "scored")
    n, positive = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum(label), F.lit(0))).first()
    ranked = rank_within(numeric_range_bucket(rows, "_order", buckets=buckets_for(n)), [], "_bucket", ["_order", key], "_rank", few_groups=True)
    table = ranked.groupBy(fe.fold_of_rank(F.col("_rank"), F.lit(n), groups).alias("decile")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum(label).cast("long").alias("churned"), F.min("p").alias("lowest_probability"))
    rate = F.col("churned") / F.col("customers")
    reached = F.sum("churned").over(Window.orderBy("decile"))  # one row per group
    return table.select("decile", "customers", "churned", rate.alias("churn_rate"), F.try_divide(rate, F.lit(positive / max(1, n))).alias("lift"),
                        F.try_divide(reached, F.lit(positive)).alias("reached_share"), "lowest_probability")


def churn_model_gain_table(spark: SparkSession, folder: str, rounds: int = ROUNDS) -> DataFrame:
    """How many leaving customers a campaign reaches that starts with the highest predicted churn, on held-out rows."""
    s = split_clean(spark, folder)
    model = ChurnClassifier(rounds=rounds).fit(s.where(F.col("split") == "train").drop("split"))
    return gain_table(model.transform(s.where(F.col("split") == "valid")), LABEL, "probability_1", KEY)


def churn_model_cross_validation(spark: SparkSession, folder: str, k: int = 5, rounds: int = ROUNDS) -> DataFrame:
    """Five-fold stratified cross-validation of preprocessing and classifier on the training split."""
    s = split_clean(spark, folder)
    out = cross_validate(spark, s.where(F.col("split") == "train").drop("split"), k, rounds)
    return out.select("fold", "n_train", "n_test", "f1", "roc_auc")


def churn_model_refit_save(spark: SparkSession, folder: str, rounds: int | None = None, path: str | None = None) -> DataFrame:
    """Refit on all cleaned rows, with as many rounds as pay off on held-out ones, save preprocessing and trees together, reload, and score everyone."""
    clean = stage(clean_churn_table(spark, folder), "clean")
    model = ChurnClassifier(rounds=rounds).fit(clean)
    path = path or run_dir(spark, "churn_model")
    model.save(path)
    loaded = ChurnClassifierModel.load(path)
    return loaded.transform(clean).select(KEY, F.col("probability_1").alias("probability"),
                                          F.col("prediction_1").alias("prediction"))


def churn_retention_list(spark: SparkSession, folder: str, rounds: int = ROUNDS, path: str | None = None) -> DataFrame:
    """Current customers by the monthly revenue likely to be lost: churn probability times monthly charges.

    The model is fitted on the cleaned table, saved and reloaded.  It scores every current customer, also those
    whom cleaning drops; their gaps get the values that cleaning fills in."""
    customers = stage(churn_table(spark, folder), "customers")
    _, fills, imputed, fences = cleaning_steps_of(customers)
    path = path or run_dir(spark, "churn_model")
    ChurnClassifier(rounds=rounds).fit(stage(drop_iqr_outliers(imputed, fences), "clean")).save(path)
    current = customers.where(F.col(LABEL) == 0).withColumn("_charges", F.col("monthly_charges"))
    scored = ChurnClassifierModel.load(path).transform(apply_fills(normalize_missing(current), fills))
    loss = F.col("probability_1") * F.col("_charges")
    scored = stage(scored.select(KEY, F.col("_charges").alias("monthly_charges"), F.col("probability_1").alias("probability"),
                                 loss.alias("expected_loss"), (-loss).alias("_order")), "scored_customers")
    ranges = numeric_range_bucket(scored, "_order", buckets=buckets_for(scored.count()))
    return rank_within(ranges, [], "_bucket", [F.asc_nulls_last("_order"), KEY], "priority", few_groups=True).select(
        KEY, "monthly_charges", "probability", "expected_loss", "priority")


def gbt_train(spark: SparkSession, folder: str, rounds: int = ROUNDS) -> DataFrame:
    """Fit the classifier on the training split and describe the trees it grew."""
    s = split_clean(spark, folder)
    model = ChurnClassifier(rounds=rounds).fit(s.where(F.col("split") == "train").drop("split"))
    trees = model.trees
    rows = [(i + 1, float(w), t.numNodes, t.depth) for i, (t, w) in enumerate(zip(trees.trees, trees.treeWeights))]
    return spark.createDataFrame(rows, "round int, tree_weight double, num_nodes int, depth int")


def learning_curve(spark: SparkSession, folder: str, rounds: int = ROUNDS) -> DataFrame:
    """Weighted training log loss after each boosting round."""
    s = split_clean(spark, folder)
    model = ChurnClassifier(rounds=rounds, track_loss=True).fit(s.where(F.col("split") == "train").drop("split"))
    return spark.createDataFrame(list(enumerate(model.losses, 1)), "round int, log_loss double")


def churn_model_feature_importance(spark: SparkSession, folder: str, rounds: int = ROUNDS) -> DataFrame:
    """Importance of each model feature (MLlib's split-gain importances, summing to 1) for the
    classifier fitted on the training split: which encoded columns drive churn predictions."""
    s = split_clean(spark, folder)
    model = ChurnClassifier(rounds=rounds).fit(s.where(F.col("split") == "train").drop("split"))
    names = _feature_names(model.meta)
    imp = model.trees.featureImportances.toArray()
    rows = sorted(((n, float(v)) for n, v in zip(names, imp)), key=lambda r: (-r[1], r[0]))
    return spark.createDataFrame([(i + 1, n, v) for i, (n, v) in enumerate(rows)],
                                 "rank int, feature string, importance double")
