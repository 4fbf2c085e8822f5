"""Near-duplicate documents by SimHash, with vantage-point trees for the search.

A text's fingerprint has 64 bits, each the majority of that bit over the hashes of its shingles.
Documents whose fingerprints differ in few bits are linked; linked documents form a group.

Only distinct fingerprints are searched, so thousands of equal copies are one entry.  A vantage-point
tree, built from a bounded sample, splits them by Hamming distance to chosen points into shards of
similar size.  By the triangle inequality two fingerprints within r bits lie within r of each other on
either side of a boundary, so only entries within r beyond a boundary also go to the shard inside
it, and every close pair meets in at least one shard.  Shards report spanning links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.components import components
from kestrel.llm.text import SPACE, blocks, documents, utf8, word_bounds
from kestrel.session import numbered, stage

SHINGLE = 3
MAX_BITS = 3
# Fingerprints that choose the vantage points and boundaries.
TREE_SAMPLE = 1 << 16
# Fingerprints that one shard holds, about. Comparing is cheap next to shuffling: larger shards need fewer
# boundaries, and so fewer fingerprints that go to several shards.
SHARD_ROWS = 32_768

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LANES = np.uint64(0x0101010101010101)


def fingerprints(texts: pa.Array, shingle: int = SHINGLE) -> np.ndarray:
    """SimHash of every text as unsigned 64-bit numbers (0 for NULL and texts without words)."""
    data, at = utf8(texts)
    starts, ends, first = word_bounds(data, at)
    out = np.zeros(len(at) - 1, np.uint64)
    if not len(starts):
        return out
    # words joined by one blank: keep each word and one byte after it
    keep = ~SPACE[data]
    after = ends[ends < len(data)]
    joined = np.where(keep, _LOWER[data], np.uint8(32))
    keep[after] = True
    place = np.cumsum(keep)
    begins, stops = place[starts] - 1, place[ends - 1]
    joined = joined[keep].tobytes()
    counts = np.diff(first)
    n = np.where(counts > 0, np.maximum(1, counts - shingle + 1), 0)
    text_of = np.repeat(np.arange(len(n)), n)
    begin = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[:-1], n)
    end = np.minimum(begin + shingle, np.repeat(first[1:], n)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(begins[begin].tolist(), stops[end].tolist())),
                         np.uint64, len(begin))
    # bit k of every byte is summed in byte lanes over up to 255 hashes of a text at a time
    inside = np.arange(len(hashes)) - np.repeat(np.cumsum(n) - n, n)
    cut = np.flatnonzero(inside % 255 == 0)
    owner = text_of[cut]
    firsts = np.flatnonzero(np.diff(owner, prepend=-1))
    full = np.flatnonzero(n)
    for k in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(k)) & _LANES, cut).view(np.uint8).reshape(-1, 8)
        ones = np.add.reduceat(lanes, firsts, axis=0, dtype=np.int64)
        bits = (2 * ones > n[full][:, None]).astype(np.uint64)
        out[full] |= (bits << (np.arange(8, dtype=np.uint64) * np.uint64(8) + np.uint64(k))).sum(axis=1, dtype=np.uint64)
    return out


def document_fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """doc_id and fp (the fingerprint as a signed long) of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                fp = fingerprints(block.column("text"), shingle).view(np.int64)
                yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(fp)], names=["doc_id", "fp"])
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fp long")


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def vantage_tree(sample: np.ndarray, rows: int, radius: int, shard_rows: int = SHARD_ROWS) -> list:
    """Split the sample until a shard stands for about `shard_rows` of all `rows` fingerprints.

    Returns nodes (point, boundary, inner, outer); inner and outer are node numbers, or -1 - shard for
    leaves.  A part that no boundary divides, such as one dense ball, stays one shard."""
    random = np.random.default_rng(0)
    nodes: list = []
    leaves = 0

    def grow(part: np.ndarray) -> int:
        nonlocal leaves
        best = None
        if len(part) * rows > shard_rows * len(sample) and len(part) >= 8:
            for point in random.choice(part, min(12, len(part)), replace=False):
                d = distance(part, point)
                for edge in np.unique(np.quantile(d, (0.4, 0.5, 0.6), method="lower")):
                    inner, outer = (d <= edge + radius).sum(), (d > edge).sum()
                    if best is None or max(inner, outer) + inner + outer < best[0]:
                        best = (max(inner, outer) + inner + outer, point, int(edge), d)
        if best is None or best[0] >= 1.9 * len(part) + len(part):
            leaves += 1
            return -leaves
        _, point, edge, d = best
        me = len(nodes)
        nodes.append(None)
        nodes[me] = (point, edge, grow(part[d <= edge + radius]), grow(part[d > edge]))
        return me

    grow(sample)
    return nodes


def shards_of(fps: np.ndarray, nodes: list, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """The shards of every fingerprint: its own, and those inside a boundary that it nearly touches."""
    if not nodes:
        return np.arange(len(fps)), np.zeros(len(fps), np.int32)
    rows, shards, todo = [], [], [(0, np.arange(len(fps)))]
    while todo:
        node, at = todo.pop()
        if node < 0:
            rows.append(at)
            shards.append(np.full(len(at), -node, np.int32))
        elif len(at):
            point, edge, inner, outer = nodes[node]
            d = distance(fps[at], point)
            todo += [(inner, at[d <= edge + radius]), (outer, at[d > edge])]
    return np.concatenate(rows), np.concatenate(shards)


def close_links(fps: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints within `radius` bits of each other: each newly reached one to
    the group's first.  Sorted by distance to one of them, only a band of the rest can be close."""
    far = distance(fps, fps[0])
    order = np.argsort(far, kind="stable")
    fps, far = fps[order], far[order]
    band_end = np.searchsorted(far, np.arange(66) + radius, side="right")
    band_start = np.searchsorted(far, np.arange(66) - radius, side="left")
    near = np.zeros(len(fps), bool)
    for a in range(0, len(fps), 256):
        b = min(len(fps), a + 256)
        stop = band_end[far[b - 1]]
        hit = distance(fps[a:b, None], fps[None, a:stop]) <= radius
        hit[np.arange(b - a), np.arange(b - a)] = False
        near[a:b] |= hit.any(axis=1)
        near[a:stop] |= hit.any(axis=0)
    left = near
    links_a, links_b = [], []
    for seed in np.flatnonzero(near):
        if not left[seed]:
            continue
        left[seed] = False
        reached = [seed]
        while reached:  # every fingerprint is expanded once, against those not reached yet
            x = reached.pop()
            lo, hi = band_start[far[x]], band_end[far[x]]
            new = lo + np.flatnonzero(left[lo:hi] & (distance(fps[lo:hi], fps[x]) <= radius))
            left[new] = False
            reached.extend(new.tolist())
            links_a.append(np.full(len(new), fps[seed]))
            links_b.append(fps[new])
    none = np.zeros(0, np.uint64)
    return np.concatenate(links_a or [none]), np.concatenate(links_b or [none])


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS,
                    shard_rows: int = SHARD_ROWS) -> DataFrame:
    """doc_id, fp and component_id (smallest doc_id of the documents reachable over close fingerprints)
    for every row of `docs`.

    NULL, empty and blank texts have fingerprint 0 and are linked like any other.  Repeated rows stay
    repeated.  A NULL doc_id is never a component_id unless no document of the group has an id."""
    marked = stage(document_fingerprints(docs, shingle), "fingerprints")
    distinct = stage(marked.groupBy("fp").agg(F.min("doc_id").alias("_first")), "distinct_fingerprints")
    rows = distinct.count()
    # the sample is bounded: the fingerprints with the smallest hashes
    sample = distinct.select("fp").orderBy(F.xxhash64("fp"), "fp").limit(TREE_SAMPLE).toPandas()["fp"].to_numpy(np.int64).view(np.uint64)
    nodes = vantage_tree(sample, rows, max_bits, shard_rows) if rows > shard_rows else []

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = batch.column("fp").to_numpy()
            row, shard = shards_of(fps.view(np.uint64), nodes, max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(fps[row]), pa.array(shard)], names=["fp", "shard"])

    def search(table: pa.Table) -> pa.Table:
        fps = np.sort(table.column("fp").to_numpy().astype(np.int64).view(np.uint64))
        a, b = close_links(fps, max_bits) if len(fps) > 1 else (fps[:0], fps[:0])
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    links = distinct.select("fp").mapInArrow(deal, "fp long, shard int").groupBy("shard").applyInArrow(search, "a long, b long")
    roots = components(links, "a", "b")
    grouped = distinct.join(roots, distinct["fp"] == roots["node"], "left").select("fp", "_first", F.coalesce("root", "fp").alias("root"))
    ids = grouped.groupBy("root").agg(F.min("_first").alias("component_id"))
    return marked.join(grouped.join(ids, "root").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def without_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """Exactly one row of each group, with all columns of `docs`: the one with the smallest doc_id, and
    any one of them if several rows share it.  Rows without a doc_id come last."""
    rows = numbered(docs, "numbered_documents")
    # grouped under a key of their own, rows that share a doc_id or have none stay apart
    own = F.struct(F.col("row.doc_id").isNull().alias("no_id"), F.col("row.doc_id").alias("id"), F.col("_row").alias("row"))
    groups = near_duplicates(rows.select(own.alias("doc_id"), F.col("row.text").alias("text")), **settings)
    kept = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id.row").alias("_row"))
    return rows.join(kept, "_row", "left_semi").select("row.*")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    return near_duplicates(documents(spark, folder)).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
