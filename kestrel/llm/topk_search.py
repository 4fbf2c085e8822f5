"""Exact top-k search by inner product over an impact-ordered index.

Vectors are quantised to whole numbers.  Each shard of the index keeps its postings (vector, dimension,
value) in segments of falling impact, the size of the value.  A search adds up one segment at a time for
all queries of a block.  What a vector can still gain or lose is bounded by the length of its unread part
times the length of the query, so after each segment every score has a lower and an upper bound.  Reading
stops only when the bounds prove that few vectors can still be among the best k; those are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.session import stage

K = 20
SCALE = 64
# Vectors in one shard of the index, and queries answered together.
SHARD_ROWS = 8192
BLOCK_ROWS = 1024
# Share of a shard's scores that may be left to exact scoring when reading stops.
FEW = 0.02


def usable(vector: Column) -> Column:
    """Whether a vector exists and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def quantised(column: pa.Array, scale: int) -> np.ndarray:
    """Vectors as rows of whole numbers, floor(scale * x); shorter ones are filled up with zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(column), max(1, lengths.max(initial=0))), np.int64)
    flat = np.floor(scale * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    row = np.repeat(np.arange(len(column)), lengths)
    out[row, np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = flat
    return out


def segments(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Postings in order of falling impact: for each power of two, the values of that size (others 0),
    and the length of what remains of every vector after them."""
    size = np.abs(vectors)
    out = []
    level = 1 << max(0, int(size.max(initial=0)).bit_length() - 1)
    while level:
        rest = np.sqrt((np.where(size < level, vectors, 0).astype(np.float64) ** 2).sum(axis=1))
        out.append((np.where((size >= level) & (size < 2 * level), vectors, 0), rest))
        level >>= 1
    return out


def search(queries: np.ndarray, query_rows: np.ndarray, vectors: np.ndarray, rows: np.ndarray, ids: np.ndarray, index: list,
           k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best k vectors of a shard for each query, its own row left out: query row, vector row, score.
    Equal scores go to the smaller id."""
    top = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * vectors.shape[1]
    kind = np.float32 if top < 1 << 24 else np.float64  # sums are exact while they fit the mantissa
    exact = top < 1 << 53
    read = np.zeros((len(queries), len(vectors)), kind)
    length = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1)).astype(kind)[:, None]
    mine = query_rows[:, None] == rows[None]
    wide = min(64, max(1, len(vectors) // (4 * (k + 1))))  # groups whose best members give a safe k-th score
    groups = len(vectors) // wide
    possible = None
    for values, rest in index:
        read += queries.astype(kind) @ values.T.astype(kind)
        if rest.max(initial=0) == 0 and exact:
            gap = None
        elif rest.mean() > 0.25 * np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1)).mean():
            continue  # too much is unread for a proof
        else:
            gap = length * (rest * (1 + 1e-6)).astype(kind)[None] + kind(1 if kind is np.float32 else top * 1e-12)
        low = np.where(mine, -np.inf, read if gap is None else read - gap)
        if groups > k:
            best = low[:, :groups * wide].reshape(len(queries), groups, wide).max(axis=2)
            least = np.partition(best, groups - k, axis=1)[:, groups - k, None]
        else:
            least = np.full((len(queries), 1), -np.inf)
        possible = ~mine & ((read if gap is None else read + gap) >= least)
        if gap is None or possible.mean() <= FEW:
            break
    if possible is None:
        possible = ~mine
    q, v = np.nonzero(possible)
    score = np.concatenate([np.einsum("ij,ij->i", queries[q[a:a + 65536]], vectors[v[a:a + 65536]])
                            for a in range(0, max(1, len(q)), 65536)])
    order = np.lexsort((ids[v], -score, q))
    q, v, score = q[order], v[order], score[order]
    first = np.searchsorted(q, np.arange(len(queries)))
    best = np.arange(len(q)) - first[q] < k
    return q[best], v[best], score[best]


def narrow(values: np.ndarray) -> np.ndarray:
    """The numbers in the smallest type that holds them all."""
    largest = max(values.max(initial=0), -(values.min(initial=0) + 1))
    return values.astype(np.int16 if largest < 1 << 15 else np.int32 if largest < 1 << 31 else np.int64)


def top_k(vectors: DataFrame, query: Column, k: int = K, scale: int = SCALE, shard_rows: int = SHARD_ROWS,
          block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The k vectors of highest score for each row that meets the condition `query`: query_id, rank (from 1), vec_id, score.

    The table has vec_id and embedding.  The score is the inner product of the quantised vectors, which has to fit
    into a long; ties go to the smaller vec_id.  Every row but the query's own may be found; rows that share a
    vec_id are told apart, so each of them gets a list, and they find each other.  Rows without an id, and vectors
    that are NULL or hold a NULL, NaN or infinite component, take no part.  With fewer than k other vectors all are returned.

    Each shard of the index travels once, and the blocks of queries after it.  Cost grows with queries times
    vectors, split evenly over tasks; no task holds more than one shard and one block of queries."""
    kept = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
        F.monotonically_increasing_id().alias("_row"), "vec_id", "embedding", F.coalesce(query, F.lit(False)).alias("_asks"))
    kept = stage(kept, "vectors")
    asking = kept.where("_asks")
    shards = max(1, -(-kept.count() // shard_rows))
    blocks = max(1, -(-asking.count() // block_rows))

    def pack(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        values = narrow(quantised(table.column("embedding").chunk(0), scale)) if table.num_rows else np.zeros((0, 1), np.int16)
        return pa.table({"part": pa.array(table.column("part").to_pylist()[:1], pa.int32()), "type": [values.dtype.str],
                         **{c: [table.column(c).to_numpy().astype(np.int64).tobytes()] for c in ("_row", "vec_id")}, "values": [values.tobytes()]})

    def bundles(rows: DataFrame, parts: int) -> DataFrame:
        hashed = F.pmod(F.xxhash64("_row", F.lit(3)), F.lit(parts)).cast("int")
        return rows.select(hashed.alias("part"), "_row", "vec_id", "embedding").groupBy("part").applyInArrow(
            pack, "part int, type string, _row binary, vec_id binary, values binary")

    packed = ["type", "_row", "vec_id", "values"]
    index = bundles(kept, shards).select(F.col("part").alias("shard"), F.lit(-1).alias("block"), *packed)
    asked = bundles(asking, blocks).select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.col("part").alias("block"), *packed)
    # within a shard its vectors come first
    met = index.union(asked).repartition(min(shards, 10_000), "shard").sortWithinPartitions("shard", "block")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vecs = rows = ids = ready = None
        for batch in batches:
            for i in range(batch.num_rows):
                get = {c: batch.column(c)[i].as_py() for c in batch.schema.names}
                its_rows, its_ids = (np.frombuffer(get[c], np.int64) for c in ("_row", "vec_id"))
                values = np.frombuffer(get["values"], get["type"]).reshape(len(its_ids), -1).astype(np.int64)
                if get["block"] < 0:
                    vecs, rows, ids, ready = values, its_rows, its_ids, {}
                    continue
                common = min(vecs.shape[1], values.shape[1])
                if common not in ready:
                    ready = {common: segments(vecs[:, :common])}
                q, v, score = search(values[:, :common], its_rows, vecs[:, :common], rows, ids, ready[common], k)
                yield pa.RecordBatch.from_arrays([pa.array(its_rows[q]), pa.array(its_ids[q]), pa.array(ids[v]), pa.array(score)],
                                                 names=["_row", "query_id", "vec_id", "score"])

    found = met.mapInArrow(run, "_row long, query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("_row").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches among all vectors for every twentieth one."""
    return top_k(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
