"""Find benchmark items inside documents, also with small edits.

An item may occur with up to `budget` edits (a share of its length).  Cut into budget + 1 pieces, at
least one piece of it must then appear unchanged: all pieces of all items are looked up in one pass
over a text with an Aho-Corasick automaton.  Around each hit, Myers' bit-parallel algorithm computes
the exact edit distance between the item and the best-matching passage.  A passage is a run of whole
words, so the rest of a word that an item ends in counts as edits: "art of war" isn't in "a cart of wars".
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from unicodedata import category

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kestrel.llm.text import blocks, documents

# Edits allowed, as a share of the item's characters.
ERROR_RATE = 0.07
# Scripts written without blanks between words (Thai to Lao, Burmese, Khmer, kana, Chinese characters):
# a word may end after any character.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
# Items whose automaton a task holds at once; longer benchmarks are searched block by block.
ITEMS_AT_ONCE = 20_000


def normalized(text: str) -> str:
    """Lower case, with runs of white space as one blank."""
    return " ".join(text.lower().split())


def inside_word(text: str, at: int) -> bool:
    """Whether the characters before and after position `at` belong to one word."""
    pair = text[at - 1:at + 1] if at else ""
    return len(pair) == 2 and all(category(c)[0] in "LMN" for c in pair) and not UNSPACED.search(pair)


def character_masks(item: str) -> dict[str, int]:
    """For each character, a number whose bit i is set where the item has it at position i."""
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    return masks


def near_parts(masks: dict[str, int], length: int, passage: str, most: int, from_start: bool = False) -> list[tuple[int, int]]:
    """(edits, end) for every position of `passage` at which a part ends that is within `most` edits of an item, given
    by its masks and length.  Parts may begin anywhere or, with `from_start`, only where the passage does.

    Myers (1999): the differences between neighbouring cells of a column of the edit matrix are kept as
    two numbers with one bit per character of the item, so a character of the passage costs a few
    operations on whole numbers."""
    ones, top = (1 << length) - 1, 1 << length >> 1
    up, down = ones, 0
    score = length
    out = [(score, 0)] if score <= most else []
    for i, c in enumerate(passage, 1):
        same = masks.get(c, 0)
        diagonal = (((same & up) + up) ^ up) | same
        right_up, right_down = (down | ~(diagonal | up)) & ones, up & diagonal
        if right_up & top:
            score += 1
        elif right_down & top:
            score -= 1
        right_up, right_down = (right_up << 1 | from_start) & ones, right_down << 1 & ones
        vertical = same | down
        up, down = right_down | ~(vertical | right_up) & ones, right_up & vertical
        if score <= most:
            out.append((score, i))
    return out


def whole_word_match(item: str, masks: dict[str, int], text: str, begin: int, end: int, most: int) -> tuple[int, int] | None:
    """Fewest edits, at most `most`, between `item` and a run of whole words that ends in text[begin:end], and
    where that run ends.

    From each end that is near enough and no place inside a word, the item is compared backwards, which gives the
    edits for every place where the run may begin."""
    best = None
    backwards = None
    for edits, stop in near_parts(masks, len(item), text[begin:end], most):
        stop += begin
        if best and edits >= best[0] or inside_word(text, stop):
            continue
        backwards = backwards or character_masks(item[::-1])
        before = text[max(0, stop - len(item) - most):stop][::-1]
        starts = [d for d, back in near_parts(backwards, len(item), before, most, from_start=True) if not inside_word(text, stop - back)]
        if starts and (best is None or min(starts) < best[0]):
            best = min(starts), stop
    return best


class Items:
    """Benchmark items ready for lookup: an automaton of their pieces and the data to verify hits."""

    def __init__(self, texts: list[str], error_rate: float):
        self.texts = texts
        self.budgets = [int(len(t) * error_rate) for t in texts]
        self.masks = [character_masks(t) for t in texts]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for i, t in enumerate(texts):
            cuts = np.linspace(0, len(t), self.budgets[i] + 2).astype(int).tolist()
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(t[a:b], []).append((i, a))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def found(self, text: str | None, any_will_do: bool = False) -> dict[int, tuple[int, int]]:
        """Items within their budget in a text: the smallest distance and where that match ends."""
        out: dict[int, tuple[int, int]] = {}
        if not text:
            return out
        text = normalized(text)
        checked = set()
        for last, (length, places) in self.automaton.iter(text):
            for i, offset in places:
                if out.get(i, (1,))[0] == 0:
                    continue
                item, k, at = self.texts[i], self.budgets[i], last + 1 - length - offset
                if at >= 0 and text.startswith(item, at) and not inside_word(text, at) and not inside_word(text, at + len(item)):
                    match = 0, at + len(item)
                else:
                    # hits that put the item at nearly the same place share one comparison
                    slot = at // (k + 1)
                    if not k or (i, slot) in checked:
                        continue
                    checked.add((i, slot))
                    match = whole_word_match(item, self.masks[i], text, max(0, slot * (k + 1) - k), (slot + 1) * (k + 1) + len(item) + k, k)
                if match and match[0] < out.get(i, (k + 1,))[0]:
                    out[i] = match
                    if any_will_do:
                        return out
        return out


def item_blocks(items: DataFrame, at_once: int = ITEMS_AT_ONCE) -> Iterator[tuple[list[str], list[list]]]:
    """The benchmark in blocks of distinct normalised texts, each with the ids that have it."""
    block: dict[str, list] = {}
    for row in items.select("item_id", "text").toLocalIterator():
        text = normalized(row["text"] or "")
        if text:
            if len(block) >= at_once and text not in block:
                yield list(block), list(block.values())
                block = {}
            block.setdefault(text, []).append(row["item_id"])
    yield list(block), list(block.values())


def benchmark_matches(docs: DataFrame, items: DataFrame, error_rate: float = ERROR_RATE,
                      at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """One row per document and benchmark item that it holds: doc_id, item_id, distance (edits),
    item_chars, match_end (characters of the normalised text up to the end of the match).

    Case and runs of white space don't count as edits.  Clean documents have no row; nor have NULL and
    empty texts.  Items too short for an edit (under 15 characters by default) are found only unchanged.  Repeated
    documents or items each get their own rows."""
    found = None
    for texts, ids in item_blocks(items, at_once):
        def scan(batches: Iterator[pa.RecordBatch], texts=texts, ids=ids) -> Iterator[pa.RecordBatch]:
            lookup = Items(texts, error_rate) if texts else None
            for batch in batches if lookup else ():
                rows = [(doc, item, distance, len(texts[i]), end)
                        for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"))
                        for i, (distance, end) in lookup.found(text.as_py()).items() for item in ids[i]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 5, [batch.schema.field("doc_id").type, pa.int64(), pa.int32(), pa.int32(), pa.int64()])],
                    names=["doc_id", "item_id", "distance", "item_chars", "match_end"])
        part = docs.select("doc_id", "text").mapInArrow(
            scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id long, distance int, item_chars int, match_end long")
        found = part if found is None else found.unionByName(part)
    return found


def without_benchmark(docs: DataFrame, items: DataFrame, error_rate: float = ERROR_RATE,
                      at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns; NULL and empty texts stay."""
    for texts, _ in item_blocks(items, at_once):
        if not texts:
            continue

        def keep(batches: Iterator[pa.RecordBatch], texts=texts) -> Iterator[pa.RecordBatch]:
            lookup = Items(texts, error_rate)
            for batch in batches:
                for block in blocks(batch, "text"):
                    yield block.filter(pa.array([not lookup.found(t.as_py(), any_will_do=True) for t in block.column("text")], pa.bool_()))
        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def benchmark(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents that hold benchmark items, with the items and the number of edits."""
    return benchmark_matches(documents(spark, folder), benchmark(spark, folder))
