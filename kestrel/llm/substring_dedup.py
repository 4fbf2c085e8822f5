"""Remove passages that repeat anywhere in the corpus, down to single words.

The repeats are the deep inner nodes of the suffix tree over all words: a node at depth `window` with two
or more leaves is a sequence of that many words which starts at two or more places.  The tree is never
held whole.  It is grown from the root in two steps, and each step drops the branches that end in one leaf:

1. Short prefixes.  Of the word sequences of length `PREFIX` only anchors are looked at, the ones with the
   smallest hash in some window.  Equal windows have equal anchors at equal places, so a window whose
   anchor occurs once in the corpus can't repeat.
2. Full depth.  The suffixes below repeated prefixes are dealt out by their first `window` words.

A node is named by its path, so groups are counted by partial aggregates and a passage that stands in a third of all
documents never gathers in one task.  The rolling hashes of step 1 only pick candidates: if two prefixes share one, more
windows are looked at.  What counts as equal in step 2 is decided by 96 bits of a digest of the words' own bytes, wide
enough that no two of 10^13 different windows are expected to share it.  Equal texts are grown once, with a weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.text import BLOCK_BYTES, RollingHash, blocks, documents, joined_words, utf8, word_bounds, word_hashes
from kestrel.session import stage

WINDOW = 35
PREFIX = 8
# A prefix or window with more than one row in so many is handled without gathering its rows.
HOT_KEYS = 2_000
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


def _slide(values: np.ndarray, width: int, pick, fill) -> np.ndarray:
    """pick (minimum or maximum) over values[i : i + width] for every i, in a logarithmic number of passes."""
    values = np.concatenate([values, np.full(width, fill, values.dtype)])
    step = 1
    while 2 * step <= width:
        values = pick(values[:-step], values[step:])
        step *= 2
    rest = width - step
    return pick(values[:len(values) - rest], values[rest:]) if rest else values


class Suffixes:
    """Word hashes of a block of texts, with the windows that start in it and their anchors."""

    def __init__(self, texts: pa.Array, window: int, prefix: int = PREFIX):
        data, at = utf8(texts)
        starts, ends, self.first = word_bounds(data, at)
        self.bytes = data, starts, ends
        self.words = RollingHash(word_hashes(data, starts, ends))
        self.n, self.window = len(starts), window
        counts = np.diff(self.first)
        self.text_of = np.repeat(np.arange(len(counts)), counts)
        self.inside = np.arange(self.n) - np.repeat(self.first[:-1], counts)
        self.starts_window = self.inside + window <= np.repeat(counts, counts)
        prefix = min(prefix, window)
        self.width = window - prefix + 1
        grams = max(0, self.n - prefix + 1)
        self.prefixes = np.full(self.n, _NONE)
        self.prefixes[:grams] = self.words.ranges(np.arange(grams), np.arange(grams) + prefix)
        self.least = _slide(self.prefixes, self.width, np.minimum, _NONE)[:self.n]

    def anchors(self) -> np.ndarray:
        """Words that start the smallest prefix of at least one window."""
        of_windows = np.where(self.starts_window, self.least, np.uint64(0))
        before = np.concatenate([np.zeros(self.width - 1, np.uint64), of_windows])
        return np.flatnonzero(_slide(before, self.width, np.maximum, np.uint64(0))[:self.n] == self.prefixes)

    def below(self, anchors: np.ndarray) -> np.ndarray:
        """Windows whose smallest prefix starts at one of the given words."""
        marked = np.full(self.n, _NONE)
        marked[anchors] = self.prefixes[anchors]
        return np.flatnonzero(self.starts_window & (_slide(marked, self.width, np.minimum, _NONE)[:self.n] == self.least))

    def paths(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """64 and 32 bits that name the words of the given windows, whatever white space lies between them."""
        if not len(windows):
            return np.zeros(0, np.int64), np.zeros(0, np.int32)
        data, starts, ends = self.bytes
        joined = joined_words(data, starts, ends, np.array([0, self.n]), np.zeros(self.n, bool))[0].encode()
        into = np.append(0, np.cumsum(ends - starts + 1))
        digest = xxhash.xxh3_128_digest
        digests = b"".join(digest(joined[a:b - 1]) for a, b in zip(into[windows].tolist(), into[windows + self.window].tolist()))
        halves = np.frombuffer(digests, np.int64).reshape(-1, 2)
        return halves[:, 0].copy(), halves[:, 1].astype(np.int32)


def in_block(lists: pa.Array, first: np.ndarray) -> np.ndarray:
    """Word positions within texts (one list per text, or NULL) as positions among the words of the block."""
    lengths = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64) + np.repeat(first[:-1], lengths)


def repeated(rows: DataFrame, key: list[str], copies: Column) -> DataFrame:
    """The rows of a staged table whose key has more than one copy.

    Keys with a large share of all rows, fewer than `HOT_KEYS`, are broadcast, so that their rows stay spread over all
    tasks; only the others are shuffled by key."""
    counts = stage(rows.groupBy(*key).agg(F.sum(copies).alias("_copies"), F.count(F.lit(1)).alias("_rows")).where("_copies > 1"), "repeated_keys")
    common = F.col("_rows") * HOT_KEYS > rows.count()
    hot = F.broadcast(counts.where(common).select(*key))
    others = rows.join(hot, key, "left_anti").join(counts.where(~common).select(*key), key, "left_semi")
    return rows.join(hot, key, "left_semi").unionByName(others)


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """text_key and starts: for every text with repeated windows, the words (from 0) at which they start."""
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", "text", F.xxhash64("text").alias("text_key"))

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                s = Suffixes(block.column("text"), window)
                at = s.anchors()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(s.prefixes[at].view(np.int64)), block.column("text_key").take(pa.array(s.text_of[at])),
                     pa.array(s.inside[at].astype(np.int32))], names=["prefix", "text_key", "at"])

    anchors = stage(texts.select("text", "text_key").mapInArrow(find_anchors, "prefix long, text_key long, at int"), "anchors")
    places = repeated(anchors, ["prefix"], F.lit(1)).groupBy("text_key").agg(F.collect_set("at").alias("anchors"))
    copies = texts.groupBy("text_key").agg(F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("_first"))
    places = stage(places.join(copies, "text_key"), "anchor_places").withColumnRenamed("text_key", "_key")
    # one of several equal texts grows the tree for all
    joined = packed(texts).join(places, (F.col("text_key") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_first")))

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in unpacked(batches):
            s = Suffixes(block.column("text"), window)
            at = s.below(in_block(block.column("anchors"), s.first))
            node, check = s.paths(at)
            of = pa.array(s.text_of[at])
            yield pa.RecordBatch.from_arrays(
                [pa.array(node), pa.array(check), block.column("text_key").take(of), pa.array(s.inside[at].astype(np.int32)),
                 block.column("copies").take(of)], names=["node", "check", "text_key", "at", "copies"])

    leaves = stage(joined.select("text_key", "packed", "anchors", "copies")
                   .mapInArrow(grow, "node long, check int, text_key long, at int, copies long"), "suffixes")
    return repeated(leaves, ["node", "check"], F.col("copies")).groupBy("text_key").agg(F.collect_set("at").alias("starts"))


def packed(texts: DataFrame) -> DataFrame:
    """The rows with their texts compressed one by one (column packed), which halves what a shuffle moves."""
    kept = [c for c in texts.columns if c != "text"]
    schema = T.StructType([*[texts.schema[c] for c in kept], T.StructField("packed", T.BinaryType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor().compress
        for batch in batches:
            for block in blocks(batch, "text"):
                raw = block.column("text").cast(pa.binary()).to_pylist()
                yield pa.RecordBatch.from_arrays(
                    [*[block.column(c) for c in kept], pa.array([None if t is None else squeeze(t) for t in raw], pa.binary())],
                    names=schema.names)
    return texts.mapInArrow(pack, schema)


def unpacked(batches: Iterator[pa.RecordBatch], size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of packed batches with their texts, in blocks of about `size` bytes of text."""
    stretch = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        texts, held, begin = [], 0, 0
        for row, value in enumerate(batch.column("packed")):
            value = value.as_py()
            texts.append(None if value is None else stretch(value))
            held += len(texts[-1] or b"")
            if held >= size or row + 1 == batch.num_rows:
                part = batch.slice(begin, len(texts))
                yield part.append_column("text", pa.array(texts, pa.binary()).cast(pa.string()))
                texts, held, begin = [], 0, row + 1


def cut(texts: pa.Array, starts: pa.Array, window: int) -> tuple[list, np.ndarray, np.ndarray]:
    """For each text the words outside all windows that begin at `starts`, joined by one blank, with the
    number of all words and of removed ones."""
    data, at = utf8(texts)
    begins, ends, first = word_bounds(data, at)
    counts = np.diff(first)
    edges = np.zeros(len(begins) + window + 1, np.int64)
    found = in_block(starts, first)
    np.add.at(edges, found, 1)
    np.add.at(edges, found + window, -1)
    gone = np.cumsum(edges)[:len(begins)] > 0
    kept = joined_words(data, begins, ends, first, gone)
    removed = np.add.reduceat(np.append(gone, False).astype(np.int64), np.minimum(first[:-1], len(gone))) * (counts > 0)
    return kept, counts.astype(np.int64), removed


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """`docs` with every word removed that lies in a repeated window, and n_words and n_removed added.

    A window is `window` words in a row; it repeats if the same words also start at any other place, in the
    same text too.  All copies go.  What is left are words joined by one blank.  Windows are judged on the
    given texts, not on what is left of them.  A NULL text has no words and becomes empty; texts shorter
    than a window stay whole.  Input columns named n_words or n_removed are replaced."""
    docs = docs.drop("n_words", "n_removed")
    starts = repeated_windows(docs, window).withColumnRenamed("text_key", "_found")
    # the row travels as one column, so its names can't clash with those used here
    rows = packed(docs.select(F.struct("*").dropFields("text").alias("row"), "text", F.xxhash64("text").alias("_key")))
    rows = rows.join(starts, F.col("_key") == F.col("_found"), "left").select("row", "packed", "starts")
    schema = T.StructType([rows.schema["row"], docs.schema["text"], T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in unpacked(batches):
            kept, words, removed = cut(block.column("text"), block.column("starts"), window)
            yield pa.RecordBatch.from_arrays([block.column("row"), pa.array(kept, pa.string()), pa.array(words), pa.array(removed)],
                                             names=schema.names)
    columns = [F.col("text") if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns]
    return rows.mapInArrow(remove, schema).select(*columns, "n_words", "n_removed")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the words removed as repeats of 35 or more words, and a checksum of the rest."""
    return without_repeats(documents(spark, folder).select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
