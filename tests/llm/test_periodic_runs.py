"""Runs are compared with a recount that tries every period of every text; all texts are made up."""

import numpy as np
import pyarrow as pa
import pytest

from kestrel.llm.periodic_runs import collapse, without_periodic_repeats
from tests.llm.rows import ODD, documents


def every_run(words: list[str], least: int = 12) -> list[tuple[int, int, int]]:
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                if i - start + q >= max(least, 2 * q):
                    found.setdefault((start, i + q - start), q)
                start = i + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def once(words: list[str], runs) -> str:
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def check(texts: list, least: int = 12) -> int:
    kept, runs = collapse(pa.array(texts, pa.string()), least)
    for text, k, found in zip(texts, kept, runs.to_pylist()):
        words = (text or "").split()
        want = every_run(words, least)
        assert [(r["start"], r["length"], r["period"]) for r in found] == want
        assert k == once(words, want)
    return sum(len(r) for r in runs.to_pylist())


def random_text(rng, vocabulary: int, size: int) -> list[str]:
    return [f"w{i}" for i in rng.integers(0, vocabulary, size)]


@pytest.mark.parametrize("vocabulary", [1, 2, 3, 5])
def test_random_texts_with_few_words(vocabulary):
    rng = np.random.default_rng(vocabulary)
    assert check([" ".join(random_text(rng, vocabulary, n)) for n in rng.integers(0, 300, 60)], 6) > 0


def test_repeated_passages_of_all_lengths():
    rng = np.random.default_rng(9)
    texts = []
    for _ in range(80):
        words = random_text(rng, 500, int(rng.integers(20, 200)))
        for _ in range(int(rng.integers(0, 3))):
            a = int(rng.integers(0, len(words)))
            p = int(rng.integers(1, 40))
            words[a:a] = (words[a:a + p] * 6)[:int(rng.integers(2, 6) * p - rng.integers(0, p))]
        texts.append("\n".join(words))
    assert check(texts) > 40


def test_words_without_randomness():
    fibonacci, other = ["a"], ["a", "b"]
    while len(other) < 400:
        fibonacci, other = other, other + fibonacci
    flips = [f"{bin(i).count('1') % 2}" for i in range(512)]  # never three equal blocks in a row
    assert check([" ".join(other), " ".join(flips), " ".join(["x"] * 700), " ".join((flips[:64] + ["y"]) * 5)]) > 0


def test_copies_across_texts_are_no_runs():
    line = " ".join(f"w{i}" for i in range(30))
    assert check([line] * 5 + [f"{line} {line}"]) == 1


def test_odd_rows(spark):
    rows = without_periodic_repeats(documents(spark, ODD)).orderBy("doc_id").collect()
    assert rows[0].text == rows[1].text == rows[2].text == "" and rows[0].runs == []
    assert [tuple(r) for r in rows[6].runs] == [(0, 20_000, 1)] and rows[6].text == "word"
    assert (rows[5].text.replace("\xa0 ", ""), rows[5].score, rows[5]["_key"]) == ("Ünïcode – 漢字 text", "x", "y")
    none = without_periodic_repeats(documents(spark, []))
    assert none.count() == 0 and none.columns[-1] == "runs"
