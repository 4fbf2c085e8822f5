"""Standard forms are compared with plain regular expressions, other forms with the places where the test put them.
All names, addresses and numbers are made up."""

import hashlib
import random
import re

from kestrel.llm.personal_data import KINDS, document_personal_data, find_personal_data, fit, redacted, searched, standard_spans
from tests.llm.rows import ODD, documents

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind: str, text: str) -> bool:
    digits = [int(d) for d in re.sub("[^0-9]", "", text)]
    if kind == "ip":
        return all(int(p) < 256 for p in text.split("."))
    if kind == "card":
        total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        return 12 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text: str) -> list:
    return sorted((m.start(), k, m.end()) for k, kind in enumerate(KINDS) for m in re.finditer(PLAIN[kind], text) if valid(kind, m[0]))


def test_standard_forms_equal_plain_expressions():
    rng = random.Random(4)
    pieces = ["a", "b.c", "@", "@", ".", "-", " ", "+", "1", "22", "+1", "(", ")", "255", "256", "001", "4111", "1111", "1.2.3.4", "x@y.org", "_", "%", "é", "\n"]
    for _ in range(4000):
        text = "".join(rng.choices(pieces, k=rng.randrange(30)))
        assert standard_spans(text) == plain_spans(text), text


def card(rng) -> str:
    start = f"4{rng.randrange(10 ** 14):014}"
    return next(start + str(d) for d in range(10) if valid("card", start + str(d)))


def made_up(rng, standard: bool) -> tuple[str, str]:
    kind = rng.choice(KINDS)
    name, area, end = f"{rng.choice('abcdef')}nn{rng.randrange(99)}", rng.randrange(200, 999), rng.randrange(1000, 9999)
    number = card(rng)
    groups = [number[i:i + 4] for i in range(0, 16, 4)]
    forms = {"email": (f"{name}@mail.example.com", f"{name} [at] mail [dot] example [dot] com"),
             "ip": (f"10.{area % 256}.{end % 256}.{area % 99}", f"10[.]{area % 256}[.]{end % 256}[.]{area % 99}"),
             "card": (rng.choice(["", "-"]).join(groups), "/".join(groups)),
             "phone": (f"+1 ({area}) 555-{end}", f"1 ({area}) 555-{end}")}
    return kind, forms[kind][0 if standard else 1]


def test_learned_forms_are_found_and_clean_texts_left_alone(spark):
    rng = random.Random(5)
    cue = {"email": "mail", "ip": "server", "card": "card", "phone": "call"}
    texts, want = [], []
    for i in range(1600):
        clean = i % 4 == 3
        kind, data = made_up(rng, standard=i % 16 != 0)
        if clean:  # order numbers and dates look like cards and phones
            kind, data = None, rng.choice([f"order {rng.randrange(10 ** 15, 10 ** 16)}", f"on 2021-0{rng.randrange(1, 9)}-{rng.randrange(10, 28)}"])
            while standard_spans(data):
                data = f"order {rng.randrange(10 ** 15, 10 ** 16)}"
        texts.append(f"please {cue.get(kind, 'see')} {data} for more")
        want.append((kind, data, i % 16 == 0))
    rows = find_personal_data(documents(spark, texts)).collect()
    found = {r.doc_id: {(KINDS[s.kind], texts[r.doc_id][s.start:s.end]) for s in r.spans} for r in rows}
    other = [i for i, w in enumerate(want) if w[2]]
    hits = sum(any(k == want[i][0] for k, _ in found[i]) for i in other)
    assert hits >= 0.8 * len(other)
    assert all((w[0], w[1]) in found[i] for i, w in enumerate(want) if w[0] and not w[2])
    assert sum(bool(found[i]) for i, w in enumerate(want) if w[0] is None) <= 4


def test_odd_rows_and_redaction(spark):
    texts = [*ODD, "mail a.b@example.org or +1 (200) 555-0100!", "mail a.b@example.org or +1 (200) 555-0100!", "9" * 300_000, "a" * 300_000 + "@"]
    docs = documents(spark, texts)
    rows = {r.doc_id: r for r in redacted(docs).collect()}
    assert [rows[i].text for i in range(len(ODD))] == ODD
    assert rows[8].text == rows[9].text == "mail [email] or [phone]!" and rows[8]["_key"] == "y"
    assert fit(searched(documents(spark, ["nothing here"]))) is None
    assert find_personal_data(documents(spark, [])).count() == 0


def test_counts_and_checksum_per_document(spark, tmp_path):
    texts = ["", None, "10.0.0.1 and 10.0.0.2, then 10.0.0.3", "call +1 (200) 555-0100", "a.b@example.org, c@example.org or 4111 1111 1111 1111"]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in document_personal_data(spark, str(tmp_path)).collect()}
    for i, text in enumerate(texts):
        spans = plain_spans(text or "")
        assert [rows[i][f"n_{kind}"] for kind in KINDS] == [sum(k == kind for _, k, _ in spans) for kind in range(len(KINDS))]
        listed = ",".join(f"{KINDS[k]}:{start}:{end}" for start, k, end in spans)
        assert rows[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()


def test_trees_and_thresholds_come_from_all_candidates(spark):
    # made-up numbers; the root of the first tree knows the weight of all rows it was grown from
    texts = ["mail someone@example.org " + " and ".join(f"{i:07}" for i in range(j * 60, j * 60 + 60)) for j in range(600)]
    found = searched(documents(spark, texts))
    offered = found.selectExpr("_row", "explode(candidates) c").selectExpr("_row", "c.*").groupBy().agg({"weight": "sum", "*": "count"}).first()
    model, thresholds = fit(found)
    root = model.trees[0]._call_java("rootNode").impurityStats().count()
    assert offered["count(1)"] > 60_000 and thresholds.keys() >= {0}
    assert root > 0.75 * offered["count(1)"]
