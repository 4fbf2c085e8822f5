"""Toxicity scores from a classifier chain.

Categories are predicted one after the other.  Each has a linear model on the words of a text and on the
probabilities of the categories before it.  While training, those probabilities are out-of-fold, made by
models that did not see the text, so later models learn to trust them as much as they deserve.

Features are whole words and their first letters, so inflected and derived forms count as well; the ones
that tell the categories apart best are kept.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.language_id import Words
from kestrel.llm.text import BYTE_VALUES, RollingHash, blocks, documents
from kestrel.session import stage

# Labelled documents that the models are fitted on, at most about.
TRAINING_DOCUMENTS = 20_000
FEATURES = 512
# Words and word beginnings (of so many bytes) are hashed into this many cells.
CELLS = 1 << 18
BEGINNINGS = (4, 5, 6)
FOLDS = 3


def word_cells(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and cell of every word and word beginning; repeats included."""
    words = Words(texts)
    hashes = RollingHash(BYTE_VALUES[words.data])
    text_of = np.repeat(np.arange(len(texts), dtype=np.int64), np.diff(words.first))
    texts_of, cells = [text_of], [hashes.ranges(words.starts, words.ends)]
    for size in BEGINNINGS:
        longer = words.ends - words.starts > size
        texts_of.append(text_of[longer])
        cells.append(hashes.ranges(words.starts[longer], words.starts[longer] + size))
    return np.concatenate(texts_of), (np.concatenate(cells) % np.uint64(CELLS)).astype(np.int64)


def fit_linear(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 150) -> np.ndarray:
    """Logistic regression with classes weighted equally and an L2 penalty, by accelerated gradient
    descent.  The last weight is the constant."""
    x = np.column_stack([x, np.ones(len(x), x.dtype)])
    share = np.clip(y.mean(), 1e-6, 1 - 1e-6)
    weight = np.where(y > 0, 0.5 / share, 0.5 / (1 - share)).astype(x.dtype) / len(y)
    v = np.ones(x.shape[1], x.dtype)
    for _ in range(12):  # largest curvature, by power iteration
        v = x.T @ (weight * (x @ v))
        size = np.linalg.norm(v)
        v /= max(size, 1e-12)
    rate = 1 / (0.3 * size + penalty)
    w, ahead = np.zeros_like(v), np.zeros_like(v)
    for t in range(steps):
        p = 1 / (1 + np.exp(-(x @ ahead)))
        new = ahead - rate * (x.T @ (weight * (p - y)) + penalty * ahead)
        ahead = new + t / (t + 3) * (new - w)
        w = new
    return w


def probability(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-(x @ w[:-1] + w[-1])))


def best_threshold(p: np.ndarray, y: np.ndarray) -> float:
    """The probability from which a text is flagged so that F1 is highest; 0.5 if there is nothing to flag."""
    order = np.argsort(-p, kind="stable")
    hits = np.cumsum(y[order])
    if not len(y) or not hits[-1]:
        return 0.5
    at = int(np.argmax(2 * hits / (np.arange(1, len(y) + 1) + hits[-1])))
    below = p[order[at + 1]] if at + 1 < len(y) else 0.0
    return float((p[order[at]] + below) / 2)


def fit_chain(x: np.ndarray, labels: np.ndarray, folds: int = FOLDS) -> list[tuple[np.ndarray, float]]:
    """Weights and threshold per category (columns of `labels`, in chain order)."""
    models = []
    fold = np.arange(len(x)) % folds
    for y in labels.T:
        weights = fit_linear(x, y)
        unseen = np.zeros(len(x), x.dtype)
        for f in range(folds):
            unseen[fold == f] = probability(x[fold == f], fit_linear(x[fold != f], y[fold != f]))
        models.append((weights, best_threshold(unseen, y)))
        x = np.column_stack([x, unseen])
    return models


def train(docs: DataFrame, labels: DataFrame, categories: Sequence[str], rows: int = TRAINING_DOCUMENTS,
          features: int = FEATURES) -> dict:
    """Fit the chain on documents with labels (doc_id and a 0/1 column per category, in chain order).

    About `rows` labelled documents are used, picked by a hash of their id.  Rows with a NULL label or
    without text are skipped; without any labelled text every probability is 0."""
    categories = list(categories)
    known = labels.select("doc_id", *[F.col(c).cast("int").alias(c) for c in categories]).dropna()
    share = min(1.0, rows / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1_000_000)) < max(1, int(share * 1_000_000)))
    # the sample is bounded by `rows`, so it can be broadcast to the documents
    sample = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    sample = stage(sample.repartition(8, "doc_id"), "labelled_texts")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((len(categories) + 1, CELLS), np.int32)
        for batch in batches:
            for block in blocks(batch, "text"):
                text, cell = np.divmod(np.unique(_pairs(block.column("text"))), CELLS)
                seen[0] += np.bincount(cell, minlength=CELLS).astype(np.int32)
                for i, c in enumerate(categories):
                    marked = block.column(c).to_numpy()[text] > 0
                    seen[i + 1] += np.bincount(cell[marked], minlength=CELLS).astype(np.int32)
        yield pa.RecordBatch.from_pydict({"seen": [seen.tobytes()]})

    seen = np.zeros((len(categories) + 1, CELLS))
    for row in sample.mapInArrow(count, "seen binary").toLocalIterator():
        seen += np.frombuffer(row["seen"], np.int32).reshape(seen.shape)
    totals = sample.agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in categories]).first()
    if not totals["n"]:
        return {"categories": categories, "chosen": np.full(CELLS, -1, np.int16), "features": 0, "models": []}
    # how many standard errors apart a cell's frequency is with and without the category
    apart = np.zeros(CELLS)
    for i, c in enumerate(categories):
        with_it, without = max(1, totals[c]), max(1, totals["n"] - totals[c])
        all_of = (seen[0] + 1) / (totals["n"] + 2)
        apart = np.maximum(apart, np.abs(seen[i + 1] / with_it - (seen[0] - seen[i + 1]) / without)
                           / np.sqrt(all_of * (1 - all_of) * (1 / with_it + 1 / without)))
    chosen = np.full(CELLS, -1, np.int16)
    best = np.argsort(-apart, kind="stable")[:features]
    chosen[best] = np.arange(len(best))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                x = presence(block.column("text"), chosen, features)
                yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array([r.tobytes() for r in np.packbits(x, axis=1)], pa.binary()),
                                                  *[block.column(c) for c in categories]], names=["doc_id", "x", *categories])

    kind = docs.schema["doc_id"].dataType.simpleString()
    table = (sample.mapInArrow(describe, f"doc_id {kind}, x binary, " + ", ".join(f"`{c}` int" for c in categories))
             .orderBy(F.xxhash64("doc_id"), "x").toPandas())
    x = np.unpackbits(np.frombuffer(b"".join(table["x"]), np.uint8).reshape(len(table), -1), axis=1)[:, :features].astype(np.float32)
    return {"categories": categories, "chosen": chosen, "features": features,
            "models": fit_chain(x, table[categories].to_numpy(np.float32))}


def _pairs(texts: pa.Array) -> np.ndarray:
    text, cell = word_cells(texts)
    return text * CELLS + cell


def presence(texts: pa.Array, chosen: np.ndarray, features: int) -> np.ndarray:
    """Which of the chosen features each text has."""
    text, cell = word_cells(texts)
    feature = chosen[cell]
    out = np.zeros((len(texts), features), bool)
    out[text[feature >= 0], feature[feature >= 0]] = True
    return out


def score(docs: DataFrame, model: dict) -> DataFrame:
    """doc_id, p_<category> for each category and a flag <category> (probability above the threshold that
    was best out of fold) for every row of `docs`.  NULL texts and texts without letters get 0 and no flag."""
    categories, models = model["categories"], model["models"]
    thresholds = [t for _, t in models] or [1.0] * len(categories)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                x = presence(block.column("text"), model["chosen"], model["features"]).astype(np.float32)
                written = pc.match_substring_regex(block.column("text"), r"\p{L}").fill_null(False).to_numpy(zero_copy_only=False)
                found = []
                for w, _ in models:
                    found.append(probability(x, w))
                    x = np.column_stack([x, found[-1]])
                found = [np.where(written, p, 0.0) for p in found] or [np.zeros(len(written)) for _ in categories]
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), *[pa.array(p.astype(np.float64)) for p in found], *[pa.array(p >= t) for p, t in zip(found, thresholds)]],
                    names=["doc_id", *[f"p_{c}" for c in categories], *categories])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, ", ".join(
        [f"doc_id {kind}", *[f"`p_{c}` double" for c in categories], *[f"`{c}` boolean" for c in categories]]))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of poor quality and, given that, of toxicity for every document."""
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    labels = labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    return score(docs, train(docs, labels, ["low_quality", "toxic"])).select("doc_id", "p_toxic", "toxic", "p_low_quality")
