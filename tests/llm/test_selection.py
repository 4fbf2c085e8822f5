"""Search, mixing, sharding, language, toxicity, secrets and benchmark items."""

import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from kestrel.llm import decontamination, language_id, secret_scan, sharding, source_mixing, topk_search, toxicity
from tests.llm.rows import ODD, documents


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(0)
    rows = [(i, rng.normal(size=12).astype(np.float32).tolist()) for i in range(300)]
    rows += [(300 + i, rows[i][1]) for i in range(5)]  # ties
    odd = [(900, None), (920, [1.0, None]), (940, [float("nan")] * 12), (960, [float("inf")] * 12), (None, rows[0][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = topk_search.top_k(table, F.col("vec_id") % 20 == 0, k=7, shard_rows=60, block_rows=5).collect()
    v = np.floor(64 * np.array([r[1] for r in rows], np.float64)).astype(int)
    want = set()
    for i in range(0, 305, 20):
        order = sorted((j for j in range(305) if j != i), key=lambda j: (-int(v[j] @ v[i]), j))[:7]
        want |= {(i, n + 1, j, int(v[j] @ v[i])) for n, j in enumerate(order)}
    assert {tuple(r) for r in got} == want
    few = table.where("vec_id < 3")
    assert topk_search.top_k(few, F.col("vec_id") == 0, k=7).count() == 2
    assert topk_search.top_k(few.limit(0), F.lit(True)).count() == 0
    # three rows with one id: each has a list, which holds the two others
    same = spark.createDataFrame([(20, [1.0]), (20, [0.5]), (20, [2.0]), (7, [3.0])], "vec_id long, embedding array<float>")
    lists = topk_search.top_k(same, F.col("vec_id") == 20, k=3).collect()
    assert sorted(tuple(r) for r in lists) == sorted(
        (20, n + 1, *r) for own in (64, 32, 128) for n, r in enumerate(
            sorted(((i, own * x) for i, x in ((20, 64), (20, 32), (20, 128), (7, 192)) if not (i == 20 and x == own)), key=lambda r: (-r[1], r[0]))))


def test_mix_keeps_targets_and_limits(spark):
    rng = random.Random(0)
    texts = [*ODD[:6], *["w " * rng.randint(1, 30) for _ in range(600)]]
    docs = documents(spark, texts, source=lambda i: None if i % 10 == 0 else "big" if i % 3 else f"s{i % 4}")
    plan = source_mixing.mix_plan(docs).collect()
    assert sorted(r.doc_id for r in plan) == list(range(len(texts)))
    assert all(r.size == len((texts[r.doc_id] or "").split()) and r.taken <= 2 * r.size for r in plan if r.doc_id != 5)
    total = sum(r.size for r in plan)
    by = {r.source: r for r in plan}
    assert abs(sum(r.target for r in by.values()) - 1.5 * total) < 1e-6 * total
    for s, r in by.items():
        assert r.target <= 2 * r.source_size + 1e-6
        assert abs(sum(p.taken for p in plan if p.source == s) - r.target) <= 60
    assert sorted(map(repr, plan)) == sorted(map(repr, source_mixing.mix_plan(docs.repartition(5)).collect()))
    mixed = source_mixing.mixed(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in plan)
    assert source_mixing.mix_plan(docs.limit(0)).count() == 0


def test_mix_counts_rows_that_share_an_id_one_by_one(spark):
    docs = documents(spark, ["w " * (1 + i % 20) for i in range(600)])
    docs = docs.withColumn("doc_id", F.when(F.col("doc_id") % 3 == 0, F.lit(7)).when(F.col("doc_id") % 3 == 1, F.col("doc_id")))
    sizes = {r.source: r for r in source_mixing.mix_plan(docs).collect()}
    words = {r.source: r.words for r in source_mixing.mixed(docs).groupBy("source").agg(
        F.sum(F.size(F.split(F.trim("text"), " "))).alias("words")).collect()}
    assert all(abs(words[s] - r.target) <= 40 for s, r in sizes.items())


def test_shards_are_gapless_and_stable(spark):
    docs = documents(spark, [*ODD, *[f"text {i}" for i in range(500)]])
    docs = docs.union(docs.limit(3))
    rows = sharding.shard_documents(docs, shards=7, bucket_bytes=2000).collect()
    assert len(rows) == 511
    for s in range(7):
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))
    assert all(r.grown_shard in (r.shard, 7) for r in rows) and {r.grown_shard for r in rows} == set(range(8))
    grown = {r.doc_id: r.shard for r in sharding.shard_documents(docs, shards=8).collect()}
    assert all(grown[r.doc_id] == r.grown_shard for r in rows)
    again = sharding.shard_documents(docs.repartition(9), shards=7, bucket_bytes=2000).collect()
    assert {(r.shard, r.slot, r.doc_id) for r in rows} == {(r.shard, r.slot, r.doc_id) for r in again}
    order = [r.doc_id for r in sorted((r for r in rows if r.shard == 0), key=lambda r: r.slot)]
    assert order != sorted(order)
    assert sharding.shard_documents(docs.limit(0)).count() == 0


def test_no_bucket_outgrows_its_size_when_ids_repeat(spark, monkeypatch):
    texts = [f"text {i:04d}" if i % 3 else "equal text" for i in range(600)]
    docs = spark.createDataFrame([(None if i % 2 else 5, t) for i, t in enumerate(texts)], "doc_id long, text string")
    seen = []
    group = type(docs.groupBy("doc_id"))
    apply = group.applyInArrow

    def watched(self, func, schema):
        seen.append(self._df.groupBy("shard", "_bucket").count().agg(F.max("count")).first()[0])
        return apply(self, func, schema)
    monkeypatch.setattr(group, "applyInArrow", watched)
    rows = sharding.shard_documents(docs, shards=4, bucket_bytes=1000).collect()
    assert max(seen) <= 90  # a bucket of 1000 bytes holds about 38 of these records
    assert sorted(r.text for r in rows) == sorted(texts)
    for s in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))
    again = sharding.shard_documents(docs.repartition(5), shards=4, bucket_bytes=1000).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))


def test_language_on_held_out_documents(spark, sf001):
    got = language_id.document_languages(spark, sf001)
    lang = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    held = got.where("held_out").join(lang, "doc_id").where("lang is not null").collect()
    assert all((zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in held)
    assert sum(r.lang == r.lang_pred for r in held) >= 0.98 * len(held)


def test_language_spans_and_odd_texts(spark):
    english, greek = "the old house on the hill was empty", "το παλιό σπίτι στο λόφο ήταν άδειο"
    german = "das alte haus auf dem hügel war leer und dunkel"
    train = documents(spark, [english] * 3).union(documents(spark, [greek] * 3, lang="el")).union(documents(spark, [german] * 3, lang="de"))
    model = language_id.learn(train)
    texts = [*ODD, f"{english} {german} {german}", greek]
    rows = {r.doc_id: r for r in language_id.identify(documents(spark, texts), model).collect()}
    assert [rows[i].lang_pred for i in (0, 1, 2, 7)] == ["und"] * 4 and rows[0].score == 0
    assert (rows[8].lang_pred, rows[8].lang_spans, rows[9].lang_pred, rows[9].score) == ("de", 2, "el", 1.0)
    assert all(0 <= r.score <= 1 for r in rows.values())
    assert language_id.identify(documents(spark, texts), language_id.learn(train.limit(0))).where("lang_pred <> 'und'").count() == 0


def test_best_path_equals_enumeration():
    from itertools import product
    rng = np.random.default_rng(5)
    scores, first = rng.normal(size=(11, 3)), np.array([0, 4, 4, 5, 11])
    path = language_id.best_path(scores, first, penalty=0.7)
    for a, b in zip(first, first[1:]):
        def value(p):
            return sum(scores[a + i, x] for i, x in enumerate(p)) - 0.7 * sum(x != y for x, y in zip(p, p[1:]))
        if b > a:
            assert abs(value(path[a:b]) - max(map(value, product(range(3), repeat=int(b - a))))) < 1e-9


def test_toxicity_on_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    labels = labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    model = toxicity.train(docs, labels.where("doc_id % 4 <> 0"), ["low_quality", "toxic"])
    held = toxicity.score(docs.where("doc_id % 4 = 0"), model).join(labels.select("doc_id", F.col("toxic").alias("truth")), "doc_id").collect()
    hit = sum(r.toxic and r.truth for r in held)
    assert hit >= 0.85 * sum(r.truth for r in held) and hit >= 0.85 * sum(r.toxic for r in held)
    odd = toxicity.score(documents(spark, ODD), model).collect()
    assert len(odd) == len(ODD) and not odd[0].toxic and odd[0].p_toxic == 0
    assert toxicity.score(documents(spark, ODD), toxicity.train(docs, labels.limit(0), ["toxic"])).where("toxic").count() == 0


def test_secret_scan_learns_from_labels(spark):
    rng = random.Random(4)
    # keys and order numbers made up for this test
    texts = [f"login with password={rng.getrandbits(80):020x} today" if i % 2 else f"order number {rng.getrandbits(50):016d} was sent" for i in range(200)]
    found = secret_scan.candidates(documents(spark, texts)).withColumn("label", (F.col("doc_id") % 2).cast("int"))
    model = secret_scan.train(found.where("doc_id < 150"))
    rows = secret_scan.scan(documents(spark, [*texts[150:], *ODD]), model).collect()
    # the number in one of the odd texts is judged as well
    assert {r.doc_id for r in rows} == {*range(50), 57} and all(r.secret == (r.doc_id % 2 == 1) for r in rows if r.doc_id < 50)
    assert all(len(r.shown) <= r.length // 4 for r in rows)
    assert secret_scan.scan(documents(spark, []), model).count() == 0
    for nothing in (found.limit(0), found.where("label = 0"), found.withColumn("label", F.lit(None).cast("int"))):
        assert secret_scan.train(nothing) is None
    unjudged = secret_scan.scan(documents(spark, texts[150:]), None)
    assert unjudged.count() == 50 and unjudged.where("secret or p_secret > 0").count() == 0


def test_every_value_of_a_credential_name_is_a_candidate(spark):
    # credentials made up for this test
    texts = ['password = "hunter2"', 'secret = "correct-horse-battery" # mine', "DB_PASSWORD: abc.", '{"token":"abc","apiKey": "x"}',
             "see https://host12345.example/?token=abc&secret=def", 'password = "" and key: {', "the keyboard: small, monkey=brown",
             "order 1234567890123 of token", "pwd=a", "Token='it is'"]
    got = {(r.doc_id, r.word, r.value, r.name) for r in secret_scan.candidates(documents(spark, texts)).collect()}
    assert got == {(0, 2, "hunter2", "password"), (1, 2, "correct-horse-battery", "secret"), (2, 1, "abc", "dbpassword"),
                   (3, 0, "abc", "token"), (3, 1, "x", "apikey"), (4, 1, "//host12345.example/", "https"), (4, 1, "abc", "token"),
                   (4, 1, "def", "secret"), (7, 1, "1234567890123", ""), (8, 0, "a", "pwd"), (9, 0, "it", "token")}


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_edits_at_every_end_equal_table():
    rng = random.Random(6)
    for _ in range(150):
        a, b = ("".join(rng.choices("abc", k=rng.randint(1, 9))) for _ in "ab")
        most, masks = rng.randint(0, len(a)), decontamination.character_masks(a)
        fixed = {j: _edits(a, b[:j]) for j in range(len(b) + 1)}
        free = {j: min(_edits(a, b[i:j]) for i in range(j + 1)) for j in fixed}
        for from_start, want in ((True, fixed), (False, free)):
            got = decontamination.near_parts(masks, len(a), b, most, from_start)
            assert got == [(d, j) for j, d in want.items() if d <= most]


def test_items_of_all_lengths_equal_search_over_all_runs_of_words():
    rng = random.Random(8)
    words = ["ab", "abc", "b", "cab", "bca", "aab", "c"]
    found = 0
    for _ in range(300):
        item = " ".join(rng.choices(words, k=rng.randint(1, 7)))
        text = " ".join(rng.choices(words, k=8))
        if rng.random() < 0.7:  # the item with a few changed characters, sometimes inside a longer word
            near = list(item)
            for _ in range(rng.randint(0, 3)):
                near[rng.randrange(len(near))] = rng.choice(["", "a", "b", "ab"])
            text = decontamination.normalized(text + rng.choice([" ", "a"]) + "".join(near) + rng.choice([" ", "c"]) + text[:9])
        begins, ends = ([i for i in range(len(text) + 1) if not decontamination.inside_word(text, i)] for _ in "ab")
        best = min(_edits(item, text[a:b]) for a in begins for b in ends if a <= b <= a + 2 * len(item))
        got = decontamination.Items([item], 0.15).found(text)
        assert got.get(0, (None,))[0] == (best if best <= int(0.15 * len(item)) else None)
        found += bool(got)
    assert 50 < found < 250


def test_benchmark_items_with_edits(spark):
    item = "In which year did the small northern town open its first public library to every reader?"
    items = spark.createDataFrame([(1, item), (2, item), (3, None), (4, "short"), (5, "A wholly different question about rivers and bridges")], "item_id long, text string")
    near = item.replace("small", "smal").replace("public", "Public ").replace("reader", "raeder")
    docs = documents(spark, [*ODD, f"intro {item} outro", f"x\n{near} y", item[:40], "some clean text " * 30])
    got = {(r.doc_id, r.item_id): r.distance for r in decontamination.benchmark_matches(docs, items, at_once=1).collect()}
    assert got == {(8, 1): 0, (8, 2): 0, (9, 1): 3, (9, 2): 3}
    clean = decontamination.without_benchmark(docs, items)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == set(range(12)) - {8, 9}
    assert decontamination.benchmark_matches(docs, items.limit(0)).count() == 0


def test_short_benchmark_items_match_whole_words(spark):
    items = spark.createDataFrame([(1, "Who wrote Emma?"), (2, "中国的首都是哪一座城市？请用一个词回答"), (3, "art of war"), (4, " ")], "item_id long, text string")
    docs = documents(spark, ["Quiz: who  wrote emma? Austen", "who wrote emmas?", "问题：中国的首都是哪一座城市？请用一个词回答北京", "a cart of war, art of wars",
                             "smart of war; the art of war.", "", None, "who wrote gemmas?"])
    got = {(r.doc_id, r.item_id, r.distance, r.match_end) for r in decontamination.benchmark_matches(docs, items).collect()}
    # fifteen characters allow one edit, ten none
    assert got == {(0, 1, 0, 21), (1, 1, 1, 15), (2, 2, 0, 22), (4, 3, 0, 28)}
    assert {r.doc_id for r in decontamination.without_benchmark(docs, items).collect()} == {3, 5, 6, 7}


def test_pipeline_runs_all_stages(spark, sf0001):
    import corpus_pipeline
    out = corpus_pipeline.run(spark, sf0001)
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    assert out.columns[:5] == docs.columns and 0 < out.select("doc_id").distinct().count() <= docs.count()


def test_known_token_formats_are_secrets(spark):
    # credentials made up for this test
    texts = ["use ghp_" + "a1B2" * 9 + " here", 'key = "Zm9vYmFyMTIzNDU2Nzg5MA=="', 'password = "hunter2"', "order 1234567890123 sent"]
    docs = spark.createDataFrame([(i * 4 + j, t, "s") for i in range(20) for j, t in enumerate(texts)],
                                                     "doc_id long, text string, source string")
    labels = {(r.doc_id % 4, r.label) for r in secret_scan.labelled_findings(docs).collect()}
    assert labels == {(0, 1), (1, 1), (2, None), (3, 0)}
