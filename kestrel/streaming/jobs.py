"""Streaming loads and running totals.

Each job reads a table folder as a file stream (new files are new rows), keeps its progress and
state in a checkpoint folder, and writes through idempotent sinks: keyed upserts inside
`foreachBatch`, or the exactly-once file sink.  A restart after a stop resumes from the checkpoint;
a micro-batch replayed after a failure is upserted again with the same result, so rows are
neither lost nor repeated.  Results do not depend on how the input is cut into micro-batches.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from kestrel.functions.scalars import first_token, parse_amount
from kestrel.operators.joins import broadcast_if_small, exclude_values, resolve_codes
from kestrel.plans import churn, projects
from kestrel.plans.loads import CHURN_SCHEMA, CHURN_TABLE, PROJECT_SCHEMA, PROJECT_TABLE, fresh_store
from kestrel.session import run_dir
from kestrel.sources.store import TableStore, schema_with_id
from kestrel.sources.tables import SCHEMAS, read_table


def read_stream(spark: SparkSession, folder: str, name: str, files_per_trigger: int | None = None,
                glob: str | None = None) -> DataFrame:
    """Stream the files of table `name` in `folder`, with the table's fixed schema.

    The table is `<name>.parquet`, one file or a folder of part files, unless `glob` says otherwise.  The
    path is written as a pattern, because a stream takes a plain path for a folder only."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{glob or name + '.parque[t]'}")


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# ---------------------------------------------------------------------------------------------
# Churn table kept current from a stream of contracts


def start_churn_stream(contracts: DataFrame, internet: DataFrame, personal: DataFrame, phone: DataFrame,
                       store: TableStore, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Each arriving batch of contracts is joined to the static satellites, labelled and upserted
    into users_churn by customer_id."""
    store.ensure_table(CHURN_TABLE, schema_with_id(CHURN_SCHEMA))

    def upsert(batch: DataFrame, epoch: int) -> None:
        rows = churn.build_churn_table(batch, internet, personal, phone)
        store.upsert(CHURN_TABLE, rows, churn.KEY)

    writer = contracts.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def churn_table_streaming_load(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """users_churn built from contracts read as a stream; returns the table once the stream is drained."""
    store = fresh_store(spark, "churn_stream")
    t = churn.customer_tables(spark, folder)
    stream = read_stream(spark, folder, "contracts", files_per_trigger)
    # the static side is de-duplicated and hash-partitioned on the key once and kept for the run
    # (memory, then disk), so a micro-batch shuffles only its own rows for the joins
    satellites = [t[s].dropDuplicates([churn.KEY]).persist(StorageLevel.MEMORY_AND_DISK) for s in ("internet", "personal", "phone")]
    try:
        _run(start_churn_stream(stream, *satellites, store, run_dir(spark, "churn_stream_checkpoint")))
    finally:
        for s in satellites:
            s.unpersist()
    return store.read(CHURN_TABLE)


# ---------------------------------------------------------------------------------------------
# Projects enriched as they arrive


def start_project_stream(project_stream: DataFrame, lookup_df: DataFrame, panel: DataFrame, store: TableStore,
                         checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Each arriving batch of projects is cleaned, joined to the static panel and upserted by
    project_id_alt (a project repeated across batches leaves one row)."""
    store.ensure_table(PROJECT_TABLE, schema_with_id(PROJECT_SCHEMA))
    panel_b = broadcast_if_small(panel)

    def upsert(batch: DataFrame, epoch: int) -> None:
        cleaned = projects.transform_projects(batch.dropDuplicates(["id"]), lookup_df)
        store.upsert(PROJECT_TABLE, projects.enrich(cleaned, panel_b), "project_id_alt")

    writer = project_stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def projects_streaming_enrichment(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """The project statistics table fed by a stream of projects; the panel is built once per run
    and materialised so every micro-batch reuses it."""
    from kestrel.session import stage
    store = fresh_store(spark, "project_stream")
    lk = projects.lookup(spark, folder)
    panel = stage(projects.aligned_panel(spark, folder, lk), "panel")
    stream = read_stream(spark, folder, "projects", files_per_trigger)
    _run(start_project_stream(stream, lk, panel, store, run_dir(spark, "project_stream_checkpoint")))
    return store.read(PROJECT_TABLE)


# ---------------------------------------------------------------------------------------------
# Running funding totals per country


TOTALS_SCHEMA = T.StructType([T.StructField("countrycode", T.StringType()), T.StructField("projects", T.LongType()),
                              T.StructField("total_amount", T.DoubleType())])


def funding_totals_stream(project_stream: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Streaming aggregate: distinct projects and committed amount per resolved country code.
    Ids already seen are dropped with checkpointed de-duplication state."""
    p = project_stream.select("id", first_token("countryname").alias("name"), parse_amount("totalamt").alias("amount"))
    p = p.dropDuplicates(["id"])
    p = resolve_codes(p, "name", lookup_df, "countrycode")
    p = exclude_values(p.where(F.col("countrycode") != ""), "name", projects.non_countries(lookup_df))
    return p.groupBy("countrycode").agg(F.count(F.lit(1)).alias("projects"),
                                        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_amount"))


def start_funding_totals(totals: DataFrame, store: TableStore, table: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Write the updated totals of each micro-batch into a table keyed by countrycode."""
    store.ensure_table(table, schema_with_id(TOTALS_SCHEMA))

    def upsert(batch: DataFrame, epoch: int) -> None:
        store.upsert(table, batch, "countrycode")

    writer = totals.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def project_funding_streaming_totals(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Running committed amount and project count per country code over the project stream."""
    store = fresh_store(spark, "funding_stream")
    lk = read_table(spark, folder, "country_lookup")
    totals = funding_totals_stream(read_stream(spark, folder, "projects", files_per_trigger), lk)
    _run(start_funding_totals(totals, store, "funding_totals", run_dir(spark, "funding_stream_checkpoint")))
    return store.read("funding_totals").select("countrycode", "projects", "total_amount")


# ---------------------------------------------------------------------------------------------
# Re-delivered satellite rows dropped on the fly


def dedupe_stream(stream: DataFrame, key: str) -> DataFrame:
    """Rows whose key was already seen are dropped (keys kept in checkpointed state); NULL keys are dropped."""
    return stream.where(F.col(key).isNotNull()).dropDuplicates([key])


def satellite_stream_dedup(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """The internet table read as a stream with re-delivered rows dropped, written by the
    exactly-once file sink."""
    out, cp = run_dir(spark, "internet_dedup"), run_dir(spark, "internet_dedup_checkpoint")
    stream = dedupe_stream(read_stream(spark, folder, "internet", files_per_trigger), churn.KEY)
    _run(stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", cp)
         .trigger(availableNow=True).start())
    return spark.read.schema(SCHEMAS["internet"]).parquet(out)
