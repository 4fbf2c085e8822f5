"""Planted documents followed from the raw tables to the written shards."""

import random

import pyarrow.parquet as pq

from kestrel.llm import sharding


def _tables(folder, spark):
    """Invented texts in two made-up languages; returns what each document is."""
    rng = random.Random(21)
    vocabulary = {"xa": [a + b + c for a in "ptk" for b in "aou" for c in ["na", "mo", "lu"]],
                  "xb": [a + b + c for a in "šžč" for b in "eiy" for c in ["rb", "sk", "nt"]]}
    items = [" ".join(rng.choices(vocabulary["xa"], k=18)) for _ in range(5)]
    rows, kinds = [], {}

    def add(kind, text, lang):
        kinds[len(rows)] = kind
        rows.append((len(rows), text, lang, f"source {len(rows) % 4}", len(text or "")))

    for i in range(30):
        lang = "xa" if i % 2 else "xb"
        add("clean", " ".join(rng.choices(vocabulary[lang], k=4000 if i < 8 else rng.randint(20, 300))), lang)
    for i in range(8):
        words = rows[i][1].split(" ")
        words[rng.randrange(len(words))] = "other"
        add("near copy", " ".join(words), rows[i][2])
    for i in range(5, 25):
        add("copy", rows[i][1], rows[i][2])
    for item in items:
        words = rng.choices(vocabulary["xa"], k=60)
        add("benchmark", " ".join([*words[:30], item.replace("na ", "nna ", 1), *words[30:]]), "xa")
    for text in (None, "", " \n", "12345 -- 678"):
        add("no language", text, None)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return kinds


def test_planted_documents_go_where_they_should(spark, tmp_path):
    import corpus_pipeline
    folder = str(tmp_path)
    kinds = _tables(folder, spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, []
    for _, apply in corpus_pipeline.STAGES[:4]:
        docs = apply(spark, docs, folder)
        assert docs.columns == columns
        left.append([r.doc_id for r in docs.select("doc_id").collect()])

    def of(*wanted):
        return sorted(i for i, kind in kinds.items() if kind in wanted)
    assert sorted(left[0]) == of("clean", "near copy", "copy", "benchmark")
    assert sorted(left[1]) == of("clean", "benchmark")
    assert sorted(left[2]) == of("clean")
    assert set(left[3]) <= set(left[2]) and len(set(left[3])) > 20

    out = corpus_pipeline.run(spark, folder)
    sharding.write_shards(out, f"{folder}/shards")
    rows = []
    for shard in (tmp_path / "shards").glob("shard=*"):
        files = [pq.ParquetFile(f).read().to_pylist() for f in shard.glob("*.parquet")]
        assert all([r["slot"] for r in f] == sorted(r["slot"] for r in f) for f in files)
        held = sorted((r for f in files for r in f), key=lambda r: r["slot"])
        assert [r["slot"] for r in held] == list(range(len(held)))
        rows += held
    assert sorted(r["doc_id"] for r in rows) == sorted(left[3])
