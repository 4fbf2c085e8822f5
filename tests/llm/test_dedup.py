"""De-duplication: near-duplicate groups, repeated passages and site boilerplate against brute force."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

from kestrel.llm import line_dedup, simhash_dedup, substring_dedup
from kestrel.llm.components import components
from tests.llm.rows import ODD, documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def _groups(ids, fps, bits=3):
    best = dict(zip(ids, ids))
    changed = True
    while changed:
        changed = False
        for a, x in zip(ids, fps):
            for b, y in zip(ids, fps):
                if (x ^ y).bit_count() <= bits and best[b] < best[a]:
                    best[a], changed = best[b], True
    return best


def test_fingerprints_of_odd_texts():
    texts = [*ODD, "A b\tC  d", "a B c D", "x" * 300 + " y z w"]
    assert simhash_dedup.fingerprints(pa.array(texts)).tolist() == [_fingerprint(t) for t in texts]


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(1)
    base = [" ".join(rng.choices("alpha beta gamma delta eps zeta eta theta".split(), k=60)) for _ in range(25)]
    texts = [*ODD, *base, *base[:5], *[b + " tail" for b in base[5:15]], *[b.upper() for b in base[15:20]]]
    docs = documents(spark, texts)
    got = {r.doc_id: r.component_id for r in simhash_dedup.near_duplicates(docs, shard_rows=8).collect()}
    assert got == _groups(range(len(texts)), [_fingerprint(t) for t in texts])
    kept = simhash_dedup.without_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(got.values())


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    first, second, third = ("red fox jumps over old walls", "seven ships left port at dawn", "bread needs flour water and salt")
    rows = [(1, first), (1, first), (2, first), (None, first), (None, second), (None, second), (3, third), (None, third), (3, third)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = simhash_dedup.without_near_duplicates(docs.union(docs)).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, first), (None, second), (3, third)], key=str)


def test_shards_hold_every_close_pair():
    rng = np.random.default_rng(3)
    fps = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (3000, 3)).astype(np.uint64)
    fps = np.unique(np.concatenate([fps, fps ^ flips[:, 0] ^ flips[:, 1] ^ flips[:, 2]]))
    nodes = simhash_dedup.vantage_tree(fps[::3], len(fps), 3, 400)
    row, shard = simhash_dedup.shards_of(fps, nodes, 3)
    assert len(np.unique(shard)) > 4
    of = [set(shard[row == i]) for i in range(len(fps))]
    for i in range(0, len(fps), 7):
        for j in np.flatnonzero(simhash_dedup.distance(fps, fps[i]) <= 3):
            assert of[i] & of[j]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7)], "a long, b long")
    got = {r.node: r.root for r in components(links, "a", "b").collect()}
    assert got == {**{i: 0 for i in range(41)}, 90: 90, 95: 90, 100: 90}
    assert components(links.limit(0), "a", "b").count() == 0


def _cut(texts, window):
    words = [WORD.findall(t or "") for t in texts]
    seen = {}
    for w in words:
        for i in range(len(w) - window + 1):
            seen[tuple(w[i:i + window])] = seen.get(tuple(w[i:i + window]), 0) + 1
    out = []
    for w in words:
        gone = [False] * len(w)
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i:i + window])] > 1:
                gone[i:i + window] = [True] * window
        out.append((" ".join(x for x, g in zip(w, gone) if not g), len(w), sum(gone)))
    return out


def test_repeated_passages_equal_brute_force(spark):
    rng = random.Random(2)
    words = "a bb ccc dddd eé ff".split()
    shared = rng.choices(words, k=12)
    texts = [*ODD, *[" ".join(rng.choices(words, k=rng.randint(1, 60)) + shared * (i % 3) + rng.choices(words, k=9)) for i in range(40)]]
    texts += texts[10:13]
    got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in substring_dedup.without_repeats(documents(spark, texts), window=10).collect()}
    want = _cut(texts, 10)
    assert got == dict(enumerate(want)) and 0 < sum(w[2] for w in want[8:]) < sum(w[1] for w in want[8:])
    assert substring_dedup.without_repeats(documents(spark, ["x"]).limit(0)).count() == 0


def test_windows_are_told_apart_by_their_words(monkeypatch):
    rng = random.Random(12)
    words = ["a", "b", "ab", "ü", "中"]
    texts = [rng.choice([" ", "\n\t"]).join(rng.choices(words, k=rng.randint(0, 30))) + rng.choice(["", " "]) for _ in range(60)]
    # all rolling hashes collide, so every window is a candidate
    monkeypatch.setattr(substring_dedup.RollingHash, "ranges", lambda self, starts, ends: np.ones(len(starts), np.uint64))
    s = substring_dedup.Suffixes(pa.array([None, *texts, "", texts[0]]), 4)
    at = s.below(s.anchors())
    split = [WORD.findall(t) for t in ["", *texts, "", texts[0]]]
    want = [tuple(w[i:i + 4]) for w in split for i in range(len(w) - 3)]
    names = list(zip(*(part.tolist() for part in s.paths(at))))
    assert len(names) == len(want) > 500
    assert len(set(names)) == len(set(want)) == len(set(zip(names, want)))


def test_site_boilerplate(spark):
    page = "<html><head><script>var a='<p>';</script></head><body><ul><li>Home</li><li>About us</li></ul><p>Story {} here</p><br>\n{}</body></html>"
    rows = [(i, f"https://www.Site.example/p{i}?q=1", page.format(i, "rare" if i < 2 else "")) for i in range(10)]
    rows += [(20, "http://other.example:80/", page.format(20, "")), (21, None, page.format(21, "")), (22, "no url", None), (0, rows[0][1], "")]
    got = line_dedup.drop_site_boilerplate(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    by = {(r.page_id, r.n_lines): r for r in got}
    assert len(got) == 14 and by[0, 4].text == "Story 0 here\nrare" and by[5, 3].text == "Story 5 here" and by[0, 0].text == ""
    assert by[0, 4].host == "www.site.example" and by[0, 4].n_dropped == 2
    assert by[20, 3].n_dropped == 0 and by[21, 3].host is None and by[22, 0].text == ""
    plan = line_dedup.drop_site_boilerplate(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert "Python" not in plan._jdf.queryExecution().executedPlan().toString()
    assert plan.where(F.col("n_dropped") > 0).count() == 10


def test_boilerplate_needs_more_pages_than_chance_explains(spark):
    # per site: its pages, the pages that hold the line, and whether the line goes
    sites = [(1, 1, False), (2, 2, False), (3, 2, False), (3, 3, True), (10, 5, False), (10, 6, True), (100, 38, False), (100, 39, True), (400, 130, False), (400, 140, True)]
    rows = [(n, f"http://s{s}.example/{n}", f"<p>own text {n}</p>" + "<p>Shared</p>" * (2 * (n < k))) for s, (pages, k, _) in enumerate(sites) for n in range(pages)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.host: (r.dropped, r.lines) for r in line_dedup.drop_site_boilerplate(pages).groupBy("host").agg(
        F.sum("n_dropped").alias("dropped"), F.sum(F.size(F.split("text", "\n"))).alias("lines")).collect()}
    assert got == {f"s{s}.example": (2 * k * gone, n + 2 * k * (not gone)) for s, (n, k, gone) in enumerate(sites)}


def test_site_boilerplate_equals_recount(spark, sf0001):
    pages = spark.read.parquet(f"{sf0001}/pages.parquet").select("page_id", "url", "html")
    pages = pages.withColumn("url", F.concat(F.lit("http://site"), F.col("page_id") % 3, F.lit(".example/")))
    pages = pages.withColumn("html", F.concat("html", F.when(F.col("page_id") % 4 < 3, "<p>Imprint").otherwise("<p>Contact")))
    lines = {r.page_id: (r.page_id % 3, r.lines) for r in pages.select("page_id", line_dedup.lines_of(F.col("html")).alias("lines")).collect()}
    total, held = Counter(h for h, _ in lines.values()), Counter((h, x) for h, page in lines.values() for x in set(page))
    common = {(h, x) for (h, x), n in held.items() if n - 0.5 > 0.3 * total[h] + 1.645 * (0.21 * total[h]) ** 0.5}
    assert {x for _, x in common} >= {"Imprint"}
    got = {r.page_id: r.text for r in line_dedup.drop_site_boilerplate(pages).collect()}
    assert got == {i: "\n".join(x for x in page if (h, x) not in common) for i, (h, page) in lines.items()}
