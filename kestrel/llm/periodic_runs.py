"""Find passages that repeat themselves word for word (a b c a b c a b ...) and collapse them to one turn.

A run is a longest stretch of words with a smallest period q: words q apart are equal.  Texts are compressed
with Re-Pair: the commonest pair of neighbouring symbols becomes a new symbol, until no pair is left twice.
Every run crosses the boundary between the two halves of the smallest symbol that holds it whole, so runs
are looked for at each symbol's boundary once, and then copied to all places where the symbol stands.  What is
left of a text after compression is halved again and again, and the halves' boundaries are searched as well.

All comparisons are of words, by numbers that equal words and equal blocks of words share; none rests on a
hash.  The work runs in tasks on blocks of texts, each text whole; memory is about 200 bytes per word of a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.text import SPACE, RollingHash, blocks, joined_words, mix, utf8, word_bounds

# Words in the shortest run.
LEAST = 12
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
# Places compared at once while boundaries are searched.
AT_ONCE = 1 << 20


def spread(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All whole numbers of the ranges begin to end (exclusive), and the range that each belongs to."""
    size = np.maximum(end - begin, 0)
    of = np.repeat(np.arange(len(size)), size)
    return np.arange(len(of)) + np.repeat(begin - (np.cumsum(size) - size), size), of


def numbered_words(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A number for every word, the same for equal words only."""
    letters = data[~SPACE[data]]
    offsets = np.concatenate([[0], np.cumsum(ends - begins)]).astype(np.int64)
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(begins), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    return words.dictionary_encode().indices.to_numpy().astype(np.int64)


def repeating_texts(words: np.ndarray, first: np.ndarray, width: int) -> np.ndarray:
    """The texts that may hold some `width` words in a row twice; only these can have runs of 2 * width words."""
    at = np.arange(max(0, len(words) - width + 1))
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))[:len(at)]
    inside = at + width <= first[text + 1]
    at, text = at[inside], text[inside].astype(np.uint64)
    # the text's number takes the lower half, so equal keys are repeats within one text
    keys = np.sort(RollingHash(mix(words.astype(np.uint64) + np.uint64(1))).ranges(at, at + width) << np.uint64(32) | text)
    return np.unique(keys[1:][keys[1:] == keys[:-1]] & np.uint64(0xFFFFFFFF)).astype(np.int64)


class Blocks:
    """Numbers of the blocks of 1, 2, 4, ... words at every place: equal numbers mean equal words.  Blocks that
    occur once have a number of their own below zero, and sizes at which no block occurs twice are left out."""

    def __init__(self, words: np.ndarray, stop: np.ndarray):
        self.levels = [words]
        at, width = np.arange(len(words)), 1
        while True:
            at = at[at + 2 * width <= stop[at]]
            last = self.levels[-1]
            at = at[(last[at] >= 0) & (last[at + width] >= 0)]
            _, kind, count = np.unique(last[at] << 32 | last[at + width], return_inverse=True, return_counts=True)
            shared = count[kind] > 1
            if not shared.any():
                return
            at, width = at[shared], 2 * width
            level = -1 - np.arange(len(words))
            level[at] = kind[shared]
            self.levels.append(level)

    def agree(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words from a and b on are equal (backwards: before a and b), `most` at the most."""
        size = np.zeros(len(a), np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            level, width = self.levels[k], 1 << k
            open_ = np.flatnonzero(size + width <= most)
            shift = -size[open_] - width if back else size[open_]
            size[open_[level[a[open_] + shift] == level[b[open_] + shift]]] += width
        return size


class Grammar:
    """The Re-Pair grammar of several texts laid end to end; `last` marks the last word of each.

    Symbols below `words` are words.  The arrays left, right, start, middle and end describe the others in order of
    their making: the two symbols they stand for, and one place where they occur.  `tops` are the places where
    the symbols of the compressed texts start, `symbol` names the symbol at each."""

    def __init__(self, words: np.ndarray, last: np.ndarray):
        n = len(words)
        self.words = int(words.max(initial=-1)) + 1
        symbol, total = words.copy(), self.words
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        before[0] = n
        weight, moved, alive = np.zeros(n + 1, np.int64), np.arange(n + 1), np.ones(n, bool)
        made = []
        live = np.flatnonzero(~last)
        while len(live):
            pairs, kind, count = np.unique(symbol[live] << 32 | symbol[after[live]], return_inverse=True, return_counts=True)
            # a pair that stands in one place only never comes to stand in two, nor does any that spans it
            again = count[kind] > 1
            live, kind = live[again], kind[again]
            if not len(live):
                break
            # many pairs are replaced at once: each that is commoner than those it overlaps (ties: by a hash)
            rank = np.empty(len(pairs), np.int64)
            rank[np.lexsort((mix(pairs.astype(np.uint64)), count))] = np.arange(1, len(pairs) + 1)
            weight[live] = rank[kind]
            number = np.arange(len(live))
            same = np.append(False, (after[live[:-1]] == live[1:]) & (kind[1:] == kind[:-1]))
            in_row = number - np.maximum.accumulate(np.where(same, 0, number))  # a a a a: every other pair
            chosen = (in_row % 2 == 0) & (weight[live] >= np.maximum(weight[before[live]], weight[after[live]]))
            weight[live] = 0
            a = live[chosen]
            b = after[a]
            used, one, new = np.unique(kind[chosen], return_index=True, return_inverse=True)
            made.append((pairs[used] >> 32, pairs[used] & 0xFFFFFFFF, a[one], b[one], after[b[one]]))
            symbol[a] = total + new
            total += len(used)
            after[a] = after[b]
            before[after[a]] = a
            moved[b], alive[b] = a, False
            live = moved[live[~chosen]]
        self.rounds = [len(m[0]) for m in made]
        self.left, self.right, self.start, self.middle, self.end = (
            np.concatenate([m[i] for m in made]) if made else np.zeros(0, np.int64) for i in range(5))
        self.tops, self.symbol = np.flatnonzero(alive), symbol

    def occurrences(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every place of the wanted symbols (a flag for each made one): symbol, counted from the first made
        one, and start.  Symbols that hold no wanted one are not opened."""
        holds = np.append(np.zeros(self.words, bool), wanted)
        made = self.words
        for size in self.rounds:
            own = slice(made - self.words, made - self.words + size)
            holds[made:made + size] |= holds[self.left[own]] | holds[self.right[own]]
            made += size
        symbols, places, found = self.symbol[self.tops], self.tops, []
        while len(symbols):
            open_ = holds[symbols]
            symbols, places = symbols[open_] - self.words, places[open_]
            found.append((symbols[wanted[symbols]], places[wanted[symbols]]))
            symbols, places = (np.concatenate([self.left[symbols], self.right[symbols]]),
                               np.concatenate([places, places + self.middle[symbols] - self.start[symbols]]))
        return (np.concatenate([s for s, _ in found]), np.concatenate([p for _, p in found])) if found else (places, places)


def crossing(blocks_: Blocks, start: np.ndarray, middle: np.ndarray, end: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """Runs within start to end that touch the boundary `middle`: number of the boundary, start, end, period.

    Such a run repeats at least two words right before or right after the boundary, one period away."""
    if len(blocks_.levels) < 2:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    pair = blocks_.levels[1]
    places = np.flatnonzero(pair >= 0)
    places = places[np.argsort(pair[places], kind="stable")]
    n = len(pair) + 1
    keys = pair[places] * n + places
    out = []
    for anchor in (middle, middle - 2):
        half = (end - start) // 2
        node = np.flatnonzero((anchor >= start) & (anchor + 2 <= end) & (pair[np.clip(anchor, 0, n - 2)] >= 0) & (end - start >= least))
        at = anchor[node]
        low = np.searchsorted(keys, pair[at] * n + np.maximum(start[node], at - half[node]))
        high = np.searchsorted(keys, pair[at] * n + np.minimum(end[node] - 2, at + half[node]), side="right")
        part = np.cumsum(high - low) // AT_ONCE
        for p in np.unique(part[high - low > 1]):
            now = np.flatnonzero((part == p) & (high - low > 1))
            other, of = spread(low[now], high[now])
            other, of = places[other], now[of]
            differs = other != at[of]
            other, of = other[differs], of[differs]
            a, b, of = np.minimum(other, at[of]), np.maximum(other, at[of]), node[of]
            period = b - a
            ahead = blocks_.agree(a, b, end[of] - b)
            behind = blocks_.agree(a, b, a - start[of], back=True)
            good = ahead + behind + period >= np.maximum(least, 2 * period)
            out.append((of[good], (a - behind)[good], (b + ahead)[good], period[good]))
    if not out:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    return smallest_periods(*(np.concatenate([o[i] for o in out]) for i in range(4)))


def smallest_periods(node: np.ndarray, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, ...]:
    """One row for each stretch of a node, with the smallest of its periods."""
    order = np.lexsort((period, end, start, node))
    node, start, end, period = node[order], start[order], end[order], period[order]
    new = np.ones(len(node), bool)
    new[1:] = (node[1:] != node[:-1]) | (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    return node[new], start[new], end[new], period[new]


def find_runs(words: np.ndarray, first: np.ndarray, least: int = LEAST) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of all runs in texts laid end to end, sorted by start, then period.
    `first` has the first word of each text, and the number of all words at its end."""
    counts = np.diff(first)
    last = np.zeros(len(words), bool)
    last[first[1:][counts > 0] - 1] = True
    named = Blocks(words, np.repeat(first[1:], counts))
    grammar = Grammar(words, last)
    # boundaries inside symbols, then those between the symbols of a compressed text, as a balanced tree
    tops = np.append(grammar.tops, len(words))
    begin = np.searchsorted(tops, first)
    text = np.repeat(np.arange(len(counts)), np.diff(begin))
    place = np.arange(len(text))
    inner = place - begin[text]
    place, inner, text = place[inner > 0], inner[inner > 0], text[inner > 0]
    reach = inner & -inner
    made = len(grammar.start)
    node, start, end, period = crossing(
        named, np.concatenate([grammar.start, tops[place - reach]]), np.concatenate([grammar.middle, tops[place]]),
        np.concatenate([grammar.end, tops[np.minimum(place + reach, begin[text + 1])]]), least)
    # runs inside symbols stand wherever the symbol does
    inside = node < made
    owner = node[inside]
    wanted = np.zeros(made, bool)
    wanted[owner] = True
    symbols, places = grammar.occurrences(wanted)
    run, of = spread(np.searchsorted(owner, symbols), np.searchsorted(owner, symbols, side="right"))
    shift = places[of] - grammar.start[owner[run]]
    start = np.concatenate([start[~inside], start[inside][run] + shift])
    end = np.concatenate([end[~inside], end[inside][run] + shift])
    period = np.concatenate([period[~inside], period[inside][run]])
    # of stretches with one period, those within others are parts of a longer run
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    reached = period * (len(words) + 1) + end
    whole = np.ones(len(start), bool)
    whole[1:] = reached[1:] > np.maximum.accumulate(reached)[:-1]
    _, start, end, period = smallest_periods(np.zeros(whole.sum(), np.int64), start[whole], end[whole], period[whole])
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def collapse(texts: pa.Array, least: int = LEAST) -> tuple[list[str], pa.Array]:
    """For each text its words without the repeats in runs, joined by one blank, and its runs."""
    data, at = utf8(texts)
    begins, ends, first = word_bounds(data, at)
    words = numbered_words(data, begins, ends)
    # only texts that repeat half the shortest run are compressed
    some = repeating_texts(words, first, least // 2)
    picked, of = spread(first[some], first[some + 1])
    start, end, period = find_runs(words[picked], np.concatenate([[0], np.cumsum(first[some + 1] - first[some])]), least)
    text = some[of[start]]
    length = end - start
    start = picked[start]
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, start + period, 1)
    np.subtract.at(edges, start + length, 1)
    found = pa.StructArray.from_arrays([pa.array(start - first[text]), pa.array(length), pa.array(period)], names=["start", "length", "period"])
    offsets = np.searchsorted(text, np.arange(len(first))).astype(np.int32)
    return joined_words(data, begins, ends, first, np.cumsum(edges)[:len(words)] > 0), pa.ListArray.from_arrays(offsets, found)


def without_periodic_repeats(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """`docs` with every run in `text` cut to its first period, and the column runs added: start (word number,
    from 0), length and period of each run in words, sorted by start, then period.

    A run has at least `least` words (6 or more) and two full periods, and can't be longer on either side.  Texts are their
    words joined by one blank afterwards.  NULL and empty texts become empty and have no runs.  Each row is judged
    alone, repeated ones too.  An input column named runs is replaced."""
    if least < 6:
        raise ValueError("runs of fewer than 6 words can't be searched for")
    docs = docs.drop("runs")
    # the row travels as one column, so its names can't clash with those used here
    rows = docs.select(F.struct("*").dropFields("text").alias("row"), "text")
    runs = T.StructType.fromDDL(f"runs {RUNS}")["runs"]
    schema = T.StructType([rows.schema["row"], docs.schema["text"], runs])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                kept, found = collapse(block.column("text"), least)
                yield pa.RecordBatch.from_arrays([block.column("row"), pa.array(kept, pa.string()), found], names=schema.names)
    columns = [F.col("text") if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns]
    return rows.mapInArrow(run, schema).select(*columns, "runs")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and checksums of all runs and of the collapsed text."""
    found = without_periodic_repeats(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("before"), (-r.period).alias("less"))))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start.cast("string"), r.length.cast("string"), r.period.cast("string")), F.lit("\n")))
    found = found.select("doc_id", "text", F.size("runs").cast("long").alias("n_runs"), longest.alias("top"), F.array_join(listed, "").alias("listed"))
    period = -F.col("top.less")
    return found.select("doc_id", "n_runs", (-F.col("top.before")).alias("start"), F.col("top.length").alias("length"), period.alias("period"),
                        F.floor(1000 * F.col("top.length") / period).cast("long").alias("exponent_milli"),
                        F.sha2("listed", 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
