"""Loads of the churn and project tables into keyed output tables.

Each load builds its batch lazily, materialises it once, creates the output table if absent and
upserts by the business key, so reruns (including after a stop midway) leave the table unchanged
and stored rows keep their ids.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.operators.cleaning import drop_iqr_outliers
from kestrel.plans import churn, projects
from kestrel.session import run_dir, stage
from kestrel.sources.store import TableMissing, TableStore, schema_with_id

log = logging.getLogger(__name__)

S, D, I, TS = T.StringType(), T.DoubleType(), T.IntegerType(), T.TimestampNTZType()

# Schema of users_churn, alt_users_churn and clean_users_churn (without the id).
CHURN_SCHEMA = T.StructType([T.StructField(n, t) for n, t in [
    ("customer_id", S), ("begin_date", TS), ("end_date", TS), ("type", S), ("paperless_billing", S),
    ("payment_method", S), ("monthly_charges", D), ("total_charges", D), ("internet_service", S),
    ("online_security", S), ("online_backup", S), ("device_protection", S), ("tech_support", S),
    ("streaming_tv", S), ("streaming_movies", S), ("gender", S), ("senior_citizen", I), ("partner", S),
    ("dependents", S), ("multiple_lines", S), ("target", I)]])

# Schema of the project statistics table (without the id).
PROJECT_SCHEMA = T.StructType([T.StructField(n, t) for n, t in [
    ("project_id_alt", S), ("countryname_off", S), ("countryname", S), ("countrycode", S), ("sector1", S),
    ("year", S), ("year_close", S), ("totalamt", D), ("vvp", D), ("population", D), ("electricity", D),
    ("rural", D), ("target", I)]])

CHURN_TABLE, CHURN_TWIN, CLEAN_TABLE, PROJECT_TABLE = "users_churn", "alt_users_churn", "clean_users_churn", "project_statistics"


def fresh_store(spark: SparkSession, label: str) -> TableStore:
    """A new, empty database below the shared folder, for one run of a load."""
    return TableStore(spark, f"kestrel_{label}_{uuid.uuid4().hex[:10]}", run_dir(spark, label))


def materialize(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Stage a batch in the shared folder, so every table of the load sees the same rows and a
    lost executor does not re-run the whole build."""
    return stage(df, "batch")


def upsert_runs(store: TableStore, table: str, schema: T.StructType, key: str, batches: Sequence[DataFrame],
                unique_keys: bool = False, rows: int = 0) -> DataFrame:
    """Create `table` if absent, then upsert each batch in turn; returns the table.  `rows` is the number of rows that
    the table is going to hold, if known (see `TableStore.ensure_table`)."""
    store.ensure_table(table, schema_with_id(schema), rows)
    for b in batches:
        store.upsert(table, b, key, unique_keys=unique_keys)
    return store.read(table)


def churn_table_load(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Build the labelled churn table and upsert it into users_churn and its twin alt_users_churn."""
    store = store or fresh_store(spark, "churn")
    tables = churn.customer_tables(spark, folder)
    rows = tables["contracts"].count()
    # dealt to the buckets of both tables before the join, so that the joined rows needn't move for either of them
    dealt = [t.repartition(store.buckets_for(rows), churn.KEY) for t in tables.values()]
    batch = churn.build_churn_table(*dealt).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # one row per contract: contract keys are unique and each satellite contributes one row per key
        upsert_runs(store, CHURN_TWIN, CHURN_SCHEMA, churn.KEY, [batch], unique_keys=True, rows=rows)
        return upsert_runs(store, CHURN_TABLE, CHURN_SCHEMA, churn.KEY, [batch], unique_keys=True, rows=rows)
    finally:
        batch.unpersist()


def clean_churn_table_load(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """De-duplicate, impute and drop charge outliers, then upsert into clean_users_churn.
    Rows a later run rejects are not deleted from the table."""
    store = store or fresh_store(spark, "clean")
    batch = materialize(spark, churn.clean_churn_table(spark, folder))
    return upsert_runs(store, CLEAN_TABLE, CHURN_SCHEMA, churn.KEY, [batch])


def project_indicator_load(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Enrich projects with the filled indicator panel and upsert them by project_id_alt; logs the
    row, column and missing-code counts of each transform stage."""
    store = store or fresh_store(spark, "projects")
    metrics: list = []
    batch = materialize(spark, projects.project_statistics(spark, folder, metrics))
    for stage, ncols, obs in metrics:
        m = obs.get
        log.info("stage %s: %s rows, %s columns, %s missing codes", stage, m["rows"], ncols, m["null_countrycode"])
    return upsert_runs(store, PROJECT_TABLE, PROJECT_SCHEMA, "project_id_alt", [batch])


def load_churn_runs(spark: SparkSession, batches: Sequence[DataFrame], store: TableStore | None = None) -> DataFrame:
    """Upsert several churn batches, in order, into users_churn (e.g. an early extract, then the full one)."""
    store = store or fresh_store(spark, "churn_runs")
    return upsert_runs(store, CHURN_TABLE, CHURN_SCHEMA, churn.KEY,
                       [materialize(spark, b) for b in batches])


def churn_load_history(spark: SparkSession, batches: dict[str, DataFrame], store: TableStore | None = None, rows: int = 0) -> DataFrame:
    """Upsert labelled churn batches, in order, into users_churn, each as a version of its own, and list which
    customers each load added or changed.  A load that repeats the one before it adds nothing to the list.
    `rows` is the number of customers after the last load, if known (see `TableStore.ensure_table`)."""
    store = store or fresh_store(spark, "churn_history")
    store.ensure_table(CHURN_TABLE, schema_with_id(CHURN_SCHEMA), rows)
    for label, batch in batches.items():
        store.upsert(CHURN_TABLE, batch, churn.KEY, unique_keys=True, label=label)
    versions = store.versions(CHURN_TABLE)
    steps = []
    for before, after in pairwise(versions):
        changed = store.changes(CHURN_TABLE, churn.KEY, before, after, [churn.KEY, "id", "target", "end_date"])
        steps.append(changed.select(F.lit(versions[after]["label"]).alias("version"), f"new.{churn.KEY}", "change", "new.id",
                                    F.col("old.target").alias("target_before"), "new.target", "new.end_date"))
    return reduce(DataFrame.unionByName, steps)


def clean_churn_stale_rows(spark: SparkSession, earlier: DataFrame, latest: DataFrame, store: TableStore | None = None) -> DataFrame:
    """Customers that stay in clean_users_churn although the latest cleaning rejects them, with the step that does:
    `duplicate` or `outlier`.  Both churn tables are cleaned and loaded, `earlier` first; loads never delete."""
    store = store or fresh_store(spark, "clean_runs")
    store.ensure_table(CLEAN_TABLE, schema_with_id(CHURN_SCHEMA))
    for table in (earlier, latest):
        unique, _, filled, fences = churn.cleaning_steps_of(table)
        cleaned = drop_iqr_outliers(filled, fences)
        store.upsert(CLEAN_TABLE, cleaned, churn.KEY, unique_keys=True)
    stale = store.read(CLEAN_TABLE).join(cleaned.select(churn.KEY), churn.KEY, "left_anti")
    found = stale.join(unique.select(churn.KEY, F.lit("outlier").alias("reason")), churn.KEY, "left")
    return found.select(churn.KEY, F.coalesce("reason", F.lit("duplicate")).alias("reason"), *churn.CHARGE_COLUMNS)


def load_project_runs(spark: SparkSession, batches: Sequence[DataFrame], store: TableStore | None = None, rows: int = 0) -> DataFrame:
    """Upsert several project-statistics batches, in order, into the project table.  Each batch holds a project once.
    `rows` is the number of projects after the last load, if known (see `TableStore.ensure_table`)."""
    store = store or fresh_store(spark, "project_runs")
    return upsert_runs(store, PROJECT_TABLE, PROJECT_SCHEMA, "project_id_alt", batches, unique_keys=True, rows=rows)


def drop_output_table(spark: SparkSession, folder: str) -> DataFrame:
    """Load users_churn, drop it, and confirm that dropping it again fails.

    Returns one row: the table, its row count before the drop, whether it exists afterwards and
    whether the second drop raised."""
    store = fresh_store(spark, "drop")
    rows_before = churn_table_load(spark, folder, store).count()
    store.drop_table(CHURN_TABLE)
    exists_after = store.exists(CHURN_TABLE)
    try:
        store.drop_table(CHURN_TABLE)
        second_failed = False
    except TableMissing:
        second_failed = True
    return spark.createDataFrame([(CHURN_TABLE, rows_before, exists_after, second_failed)],
                                 "table_name string, rows_before bigint, exists_after boolean, second_drop_failed boolean")
