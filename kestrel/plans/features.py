"""Feature, split and metric jobs on the churn table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import features as fe
from kestrel.operators.metrics import confusion, roc_auc
from kestrel.plans.churn import CHARGE_COLUMNS, KEY, churn_table

LABEL = "target"
SEED = 42
ENCODED = ["type", "payment_method"]


def ordered_target_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Contract type and payment method encoded by the churn rate of earlier rows of the same value."""
    df = churn_table(spark, folder).select(KEY, LABEL, *ENCODED)
    return fe.ordered_target_encoding(df, ENCODED, LABEL, KEY, SEED).select(KEY, "type_te", "payment_method_te")


def split_churn(spark: SparkSession, folder: str) -> DataFrame:
    return fe.stratified_split(churn_table(spark, folder), LABEL, KEY, 0.25, SEED)


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Reproducible 75/25 split of the churn table that keeps the churn ratio."""
    return split_churn(spark, folder).select(KEY, LABEL, "split")


def target_encoding_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Target encoding fitted on the training split, applied to the validation rows."""
    s = split_churn(spark, folder).select(KEY, LABEL, "split", *ENCODED)
    train, valid = s.where(F.col("split") == "train"), s.where(F.col("split") == "valid")
    prior = train.agg(F.avg(F.col(LABEL).cast("double"))).first()[0]
    stats = fe.target_encoding_stats(train, ENCODED, LABEL)
    return fe.apply_target_encoding(valid, stats, ENCODED, prior).select(KEY, "type_te", "payment_method_te")


def standardize_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Charge columns standardized with the population standard deviation."""
    df = churn_table(spark, folder).select(KEY, *CHARGE_COLUMNS)
    return fe.standardize(df, fe.standardize_stats(df, CHARGE_COLUMNS)).select(
        KEY, "monthly_charges_z", "total_charges_z")


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced class weights of the churn label."""
    return fe.class_weights(churn_table(spark, folder), LABEL).select(
        F.col(LABEL).cast("int").alias("target"), "n", "weight")


def f1_of_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts, precision, recall and F1 of the rule 'month-to-month contracts churn'."""
    df = churn_table(spark, folder).withColumn(
        "prediction", F.coalesce((F.col("type") == "Month-to-month").cast("int"), F.lit(0)))
    return confusion(df, LABEL, "prediction")


def roc_auc_of_score(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC AUC of monthly charges as a churn score."""
    return roc_auc(churn_table(spark, folder), LABEL, "monthly_charges")


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Five stratified cross-validation folds of the churn table."""
    return fe.stratified_folds(churn_table(spark, folder), LABEL, KEY, 5, SEED).select(KEY, LABEL, "fold")
