"""Language identification of whole texts, also of texts that mix languages.

For every word, the script of its letters narrows the languages that can have written it; among
these, byte trigrams give the word a log-likelihood per language.  Viterbi then finds the best
sequence of languages over the words of a text, where each change of language costs a fixed penalty,
so single odd words don't split a span.  The language that holds most letters is the text's language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.text import SPACE, blocks, documents, utf8

UNDETERMINED = "und"
# Labelled documents per language that the trigram counts are learnt from, about.
TRAINING_DOCUMENTS = 2000
# Trigrams are hashed into this many cells.
CELLS = 1 << 15
# Cost of changing the language between two words, in nats.
SWITCH_PENALTY = 12.0
# A language can write a script if at least this share of its words is in it.
SCRIPT_SHARE = 0.01

# Scripts by ranges of the first byte of a letter's UTF-8 form (up to and including the byte given).
SCRIPT_RANGES = ((0x7F, "latin"), (0xC1, "none"), (0xCD, "latin"), (0xCF, "greek"), (0xD3, "cyrillic"),
                 (0xD6, "armenian"), (0xD7, "hebrew"), (0xDF, "arabic"), (0xE0, "indic"), (0xE1, "other"),
                 (0xE2, "none"), (0xE3, "kana"), (0xE9, "han"), (0xED, "hangul"), (0xFF, "other"))
SCRIPTS = tuple(dict.fromkeys(name for _, name in SCRIPT_RANGES))
SCRIPT_OF_BYTE = np.array([next(SCRIPTS.index(s) for top, s in SCRIPT_RANGES if b <= top) for b in range(256)], np.int8)
LETTER = np.array([chr(b).isalpha() if b < 128 else b >= 0xC3 for b in range(256)])
_KEEP = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint8)


class Words:
    """The words of a block of texts: lower-cased runs of letters with their trigram cells and scripts."""

    def __init__(self, column: pa.Array):
        raw, at = utf8(pc.utf8_lower(column.cast(pa.large_string())))
        # a blank before every text keeps words and trigrams inside it
        data = np.insert(_KEEP[raw], at[:-1], 32) if len(raw) else np.zeros(0, np.uint8)
        self.data = data
        inside = ~SPACE[data]
        change = np.flatnonzero(np.diff(inside.view(np.int8), prepend=0, append=0))
        self.starts, self.ends = change[::2], change[1::2]
        self.first = np.searchsorted(self.starts, at + np.arange(len(at)))
        nxt = np.append(data[1:], [32]).astype(np.int32) if len(data) else data.astype(np.int32)
        after = np.append(nxt[1:], [32]) if len(data) else nxt
        # a trigram belongs to the byte it starts at; the blank before a word starts its first one
        self.cells = (data * np.int32(7919) + nxt * np.int32(104_729) + after * np.int32(1_299_709)) & (CELLS - 1)
        lead = np.where(LETTER[data], SCRIPT_OF_BYTE[data], 0)
        self.scripts = np.maximum.reduceat(lead, self.starts) if len(self.starts) else lead[:0]

    def totals(self, per_cell: np.ndarray) -> np.ndarray:
        """Sum over each word's trigrams of a value per cell."""
        if not len(self.starts):
            return np.zeros(0)
        edges = np.column_stack([self.starts - 1, self.ends]).ravel()
        values = np.append(per_cell[self.cells], 0)
        return np.add.reduceat(values, edges)[::2]


def learn(labelled: DataFrame, per_language: int = TRAINING_DOCUMENTS) -> dict:
    """Fit the model on labelled texts (columns text, lang, doc_id); rows without text or lang are skipped.

    About `per_language` documents of each language are used, picked by a hash of their id.  Only
    trigram counts per language reach the driver, `CELLS` numbers each."""
    labelled = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return {"languages": [], "scores": np.zeros((0, CELLS), np.float32), "written": np.ones((0, len(SCRIPTS)), bool)}
    keep = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, per_language / counts[lang]))])
    draw = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1_000_000)) / 1_000_000
    sample = labelled.where(draw < F.element_at(keep, F.col("lang"))).select("text", "lang").repartition(8)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros((len(languages), CELLS), np.int64)
        scripts = np.zeros((len(languages), len(SCRIPTS)), np.int64)
        for batch in batches:
            for block in blocks(batch, "text"):
                words = Words(block.column("text"))
                lang = np.array([languages.index(x) for x in block.column("lang").to_pylist()])
                of_word = np.repeat(lang, np.diff(words.first))
                inner = np.repeat(of_word, words.ends - words.starts + 1)
                spans = words.ends - words.starts + 1
                at = np.arange(spans.sum()) - np.repeat(np.cumsum(spans) - spans, spans) + np.repeat(words.starts - 1, spans)
                cells += np.bincount(inner * CELLS + words.cells[at], minlength=cells.size).reshape(cells.shape)
                scripts += np.bincount(of_word * len(SCRIPTS) + words.scripts, minlength=scripts.size).reshape(scripts.shape)
        yield pa.RecordBatch.from_pydict({"cells": [cells.tobytes()], "scripts": [scripts.tobytes()]})

    cells, scripts = np.zeros((len(languages), CELLS)), np.zeros((len(languages), len(SCRIPTS)))
    for row in sample.mapInArrow(count, "cells binary, scripts binary").toLocalIterator():
        cells += np.frombuffer(row["cells"], np.int64).reshape(cells.shape)
        scripts += np.frombuffer(row["scripts"], np.int64).reshape(scripts.shape)
    likelihood = np.log((cells + 0.5) / (cells.sum(axis=1, keepdims=True) + 0.5 * CELLS))
    written = scripts >= SCRIPT_SHARE * np.maximum(1, scripts.sum(axis=1, keepdims=True))
    written[:, ~written.any(axis=0)] = True  # a script that no language was seen in rules out none
    return {"languages": languages, "scores": likelihood.astype(np.float32), "written": written}


def best_path(scores: np.ndarray, first: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """Viterbi over many texts side by side: the language of every word.

    scores: words x languages; first: index of each text's first word, n + 1 values.  As every change
    costs the same, the best way into a language is to stay or to come from the best one overall."""
    path = np.zeros(len(scores), np.int16)
    lengths = np.diff(first)
    longest = np.argsort(-lengths, kind="stable")
    heads, lengths = first[:-1][longest], lengths[longest]
    if not len(lengths) or not lengths[0]:
        return path
    alive = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")  # texts with more than t words
    came = np.empty(scores.shape, np.int16)
    ids = np.arange(scores.shape[1], dtype=np.int16)
    total = scores[heads[:alive[0]]].astype(np.float64)
    last = np.zeros(len(lengths), np.int16)
    last[:alive[0]] = total.argmax(axis=1)
    for t in range(1, lengths[0]):
        n = alive[t]
        total = total[:n]
        best = total.argmax(axis=1)
        jump = total[np.arange(n), best][:, None] - penalty
        at = heads[:n] + t
        came[at] = np.where(total >= jump, ids, best[:, None])
        total = np.maximum(total, jump) + scores[at]
        last[:n] = total.argmax(axis=1)
    for t in range(lengths[0] - 1, -1, -1):
        n = alive[t]
        at = heads[:n] + t
        path[at] = last[:n]
        if t:
            last[:n] = came[at, last[:n]]
    return path


def predict(texts: pa.Array, model: dict, penalty: float = SWITCH_PENALTY) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Language, score and number of spans of every text; see `identify`."""
    languages, written = model["languages"], model["written"]
    words = Words(texts)
    n = len(texts)
    letters = pc.match_substring_regex(texts.cast(pa.large_string()), r"\p{L}").fill_null(False)
    known = letters.to_numpy(zero_copy_only=False) & (np.diff(words.first) > 0) & bool(languages)
    if not known.any():
        return [UNDETERMINED] * n, np.zeros(n), np.zeros(n, np.int32)
    scores = np.column_stack([words.totals(row) for row in model["scores"]])
    scores -= scores.max(axis=1, keepdims=True)
    # languages that don't write a word's script are out
    scores = np.where(written[:, words.scripts].T, scores, -1e3)
    path = best_path(scores, words.first, penalty)
    text_of = np.repeat(np.arange(n), np.diff(words.first))
    share = np.bincount(text_of * len(languages) + path, words.ends - words.starts,
                        minlength=n * len(languages)).reshape(n, -1)
    begins = np.ones(len(path), bool)
    begins[1:] = (path[1:] != path[:-1]) | (text_of[1:] != text_of[:-1])
    spans = np.where(known, np.bincount(text_of, begins, minlength=n), 0).astype(np.int32)
    part = np.where(known, share.max(axis=1) / np.maximum(1, share.sum(axis=1)), 0.0)
    return [languages[b] if k else UNDETERMINED for b, k in zip(share.argmax(axis=1), known)], part, spans


def identify(docs: DataFrame, model: dict, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """`docs` with lang_pred (a learnt language or 'und'), score (share of the text's letters in spans of
    that language, 0 to 1) and lang_spans (number of spans of one language).

    'und' with score 0 goes to NULL texts, texts without a letter, and everything if nothing was learnt.
    Ties go to the language first in order of names.  Input columns of these names are replaced."""
    docs = docs.drop("lang_pred", "score", "lang_spans")
    schema = T.StructType([*docs.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
                           T.StructField("lang_spans", T.IntegerType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                names, part, spans = predict(block.column("text"), model, penalty)
                yield pa.RecordBatch.from_arrays(
                    [*block.columns, pa.array(names, pa.string()), pa.array(part), pa.array(spans)], names=schema.names)

    return docs.mapInArrow(run, schema)


def with_known_language(docs: DataFrame, model: dict, least_score: float = 0.5) -> DataFrame:
    """The documents of which one language holds at least `least_score` of the letters, all columns kept.
    NULL texts and texts without a letter are dropped."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                names, part, _ = predict(block.column("text"), model)
                yield block.filter(pa.array((np.array(names) != UNDETERMINED) & (part >= least_score)))
    return docs.mapInArrow(run, docs.schema)


def held_out():
    """Every fifth document by checksum of its id is never learnt from (NULL ids are held out)."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learnt from four fifths of the labelled ones."""
    docs = documents(spark, folder)
    model = learn(docs.where(~held_out()))
    return identify(docs.select("doc_id", "text", held_out().alias("held_out")), model).select(
        "doc_id", "held_out", "lang_pred", "score", "lang_spans")
