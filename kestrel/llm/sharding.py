"""Cut a corpus into shuffled shards: a two-pass external shuffle.

Pass one scatters the records over buckets that each fit into memory: a consistent hash of the
document id picks the shard, a seeded hash of the whole record the bucket within it.  Pass two holds one bucket at a
time, puts its rows into random order (a seeded Fisher-Yates shuffle) and numbers them on from the
buckets before it, so every shard is a gapless random sequence of its rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.text import documents
from kestrel.operators.ranking import hex_prefix_bucket, hex_width_for, rank_within
from kestrel.session import stage

SHARDS = 40
# Bytes of records that pass two holds at once.
BUCKET_BYTES = 16 << 20
# Bytes that a record counts beside its text.
RECORD_BYTES = 16


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Consistent hash of 64-bit keys onto 0 .. shards - 1: with one more shard, a key stays where it
    is or moves to the new shard (Lamping and Veach, 2014)."""
    key = keys.astype(np.uint64)
    shard = np.zeros(len(key), dtype=np.int64)
    ahead = np.zeros(len(key), dtype=np.int64)
    while (moving := ahead < shards).any():
        shard = np.where(moving, ahead, shard)
        key = key * np.uint64(2862933555777941757) + np.uint64(1)
        jump = (shard + 1) * (float(1 << 31) / ((key >> np.uint64(33)).astype(np.float64) + 1))
        ahead = np.where(moving, jump.astype(np.int64), ahead)
    return shard


def shard_of(key: Column, shards: int, seed: int) -> Column:
    @F.pandas_udf(T.IntegerType())
    def place(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(), shards).astype(np.int32))
    return place(F.xxhash64(key, F.lit(seed)))


def record_size(text: Column) -> Column:
    return (F.coalesce(F.octet_length(text), F.lit(0)) + RECORD_BYTES).cast("long")


def shard_documents(docs: DataFrame, shards: int = SHARDS, seed: int = 42,
                    bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """All rows of `docs` with shard (0 to shards - 1), slot (0, 1, ... within the shard, in random
    order) and grown_shard (the shard if there were one more).

    The shard depends on doc_id and the number of shards alone; rows that share a doc_id, or have none,
    share a shard, but not a bucket: a shard has as many buckets as its bytes need.  Slots depend on the rows and the seed, not on how Spark dealt them, so a task run again
    after a lost executor gives the same result.  Input columns named shard, slot or grown_shard are
    replaced.  NULL and empty texts are records like any other; an empty table gives an empty one.
    """
    docs = docs.drop("shard", "slot", "grown_shard")
    # the row travels as one column, so its names can't clash with those used here
    order = F.xxhash64(*[F.col(f"`{c}`") for c, kind in docs.dtypes if not kind.startswith(("map", "variant"))])
    rows = docs.select(F.struct("*").alias("row"), "doc_id", order.alias("_order"), record_size(F.col("text")).alias("_bytes"),
                       F.lit(0).cast("long").alias("_copy"))
    same = ["doc_id", "_order", "_copy"]

    def counted(rows: DataFrame) -> DataFrame:
        sizes = rows.groupBy(*same).agg(F.count(F.lit(1)).alias("_n"), F.sum("_bytes").alias("_bytes"))
        return stage(sizes.withColumn("shard", shard_of(F.col("doc_id"), shards, seed)), "record_sizes")

    records = counted(rows)
    if not records.where((F.col("_n") > 1) & (F.col("_bytes") > bucket_bytes)).isEmpty():
        # equal records that fill a bucket are numbered, so that they too spread over the buckets
        rows = stage(rows.drop("_copy").withColumn("_row", F.monotonically_increasing_id()), "records")
        keys = rows.select("_row", "doc_id", "_order").withColumn("_key", F.md5(F.col("_row").cast("string")))
        bucket = hex_prefix_bucket(F.col("_key"), hex_width_for(rows.count()))
        numbers = rank_within(keys, ["doc_id", "_order"], bucket, ["_key"], "_copy").select("_row", "_copy")
        rows = rows.join(numbers, "_row")
        records = counted(rows)
    filled = {r["shard"]: int(r["_sum"]) for r in records.groupBy("shard").agg(F.sum("_bytes").alias("_sum")).collect()}
    buckets = F.get(F.array(*[F.lit(max(1, -(-filled.get(i, 0) // bucket_bytes))) for i in range(shards)]), F.col("shard"))

    def scattered(rows: DataFrame) -> DataFrame:
        return rows.withColumn("_bucket", F.pmod(F.xxhash64(*same, F.lit(seed + 1)), buckets).cast("int"))

    sizes = scattered(records).groupBy("shard", "_bucket").agg(F.sum("_n").alias("_n"))
    earlier = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    key = F.col("doc_id")
    rows = scattered(rows.withColumn("shard", shard_of(key, shards, seed)))
    rows = rows.select("row", "_order", "shard", "_bucket", shard_of(key, shards + 1, seed).alias("grown_shard")).join(starts, ["shard", "_bucket"])
    kept = ["row", "shard", "grown_shard"]
    schema = T.StructType([*[rows.schema[c] for c in kept], T.StructField("slot", T.LongType())])

    def shuffle(table: pa.Table) -> pa.Table:
        if not table.num_rows:
            return table.select(kept).append_column("slot", pa.array([], pa.int64()))
        fixed = np.argsort(table.column("_order").to_numpy(), kind="stable")
        first = table.slice(0, 1).select(["shard", "_bucket", "_start"]).to_pylist()[0]
        random = np.random.default_rng([seed, first["shard"], first["_bucket"]])
        random.shuffle(fixed)  # Fisher-Yates
        slots = first["_start"] + np.arange(len(fixed), dtype=np.int64)
        return table.select(kept).take(pa.array(fixed)).append_column("slot", pa.array(slots))

    return rows.groupBy("shard", "_bucket").applyInArrow(shuffle, schema).select("row.*", "shard", "slot", "grown_shard")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder of Parquet files per shard, rows in slot order within each file."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def corpus_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document lands among 40 shards, and where with one shard more."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return shard_documents(documents(spark, folder).select("doc_id", "text")).select(
        "doc_id", record_size(F.col("text")).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot", "grown_shard")
