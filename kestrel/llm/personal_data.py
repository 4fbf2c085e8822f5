"""Find e-mail addresses, IP addresses, card numbers and phone numbers in texts, and redact them.

Spans in a standard written form are found by rule.  People also write such data in other ways, so generous
generators propose further, overlapping spans: digits with any separators, addresses with (at) or [dot].
Gradient-boosted trees judge these by their format and by the words around them.  The trees learn from the spans
found by rule, without seeing the signs between letters and digits that the rules ask for, so that they know the
same data without them.  Thresholds are set per kind on candidates held out from training.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.text import blocks, documents
from kestrel.operators.ranking import running_totals
from kestrel.session import numbered, stage

KINDS = ("email", "ip", "card", "phone")
# Share of right candidates among those at or above a kind's threshold, and the least threshold.
PRECISION = 0.95
LEAST_THRESHOLD = 0.5
# Weight in training of a candidate that no rule confirms or refutes, counted as a false alarm, and the least share of
# all weight that a branch may split off.  Forms as common as dates are so learned as harmless, while rare ones
# are judged like the known data that they resemble.
UNSURE = 0.25
LEAST_BRANCH = 0.02

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Generators: digits in groups, and addresses with the signs spelled out.
GROUPS = re.compile(r"(?<![0-9A-Za-z])[+(]?[0-9](?:[\x20()./_\[\]-]{0,3}[0-9]){6,}+")
SPELLED = re.compile(r"\x20?[(\[{]\x20?(?:at|@)\x20?[)\]}]\x20?|\x20at\x20(?=[A-Za-z0-9-]{1,63}\x20dot\x20)|@", re.IGNORECASE)
SPELLED_HOST = re.compile(r"[A-Za-z0-9-]++(?:(?:\.|\x20?[(\[{]\x20?(?:dot|\.)\x20?[)\]}]\x20?|\x20dot\x20)[A-Za-z0-9-]++)++", re.IGNORECASE)
# Words that announce each kind.
CUES = tuple(re.compile(p, re.IGNORECASE) for p in (
    r"mail|contact|write|schreib|courriel|correo", r"\bip\b|server|host|address|adresse",
    r"card|visa|master|credit|karte|carte|tarjeta", r"phone|call|tel|fax|mobil|ruf|appel|llam"))
CUE_CHARS = 40
FEATURES = ("kind", "digits", "letters", "groups", "longest", "shortest", "largest", "checksum",
            "joined_before", "joined_after", *(f"cue_{k}" for k in KINDS))

SPAN = "struct<start: int, kind: int, end: int>"
CANDIDATE = "struct<start: int, kind: int, end: int, features: array<float>, label: int, weight: double, apart: boolean>"


def checksum(digits: str) -> bool:
    """Luhn's rule: every second digit from the right counts double, and the sum ends in 0."""
    doubled = sum(map(int, "".join(str(2 * int(d)) for d in digits[-2::-2])))
    return (sum(map(int, digits[-1::-2])) + doubled) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(re.findall("[0-9]+", text))


def addresses(text: str) -> list[tuple[int, int]]:
    """The e-mail addresses of a text: start and end."""
    found, at, done = [], text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        host = HOST.match(text, at + 1) if start < at else None
        if host:
            done = host.end()
            found.append((start, done))
        at = text.find("@", max(at + 1, done))
    return found


def standard_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of all data in standard form, in order.  Spans of one kind never overlap."""
    found = [(s, 0, e) for s, e in addresses(text)]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(int(p[-4:]) < 256 and not p[:-4].strip("0") for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = digits_of(m[0])
            if 12 <= len(digits) <= 19 and checksum(digits):
                found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]
    return sorted(found)


def proposals(text: str) -> Iterator[tuple[int, int, int]]:
    """Start, kind and end of all spans that may be personal data in some form; they overlap."""
    done = 0
    for m in SPELLED.finditer(text):
        start = m.start()
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        host = SPELLED_HOST.match(text, m.end())
        if start < m.start() and host:
            yield start, 0, host.end()
        done = m.end()
    for m in GROUPS.finditer(text):
        count = sum(map(len, re.findall("[0-9]+", m[0])))
        for kind, least, most in ((1, 7, 12), (2, 12, 19), (3, 7, 15)):
            if least <= count <= most:
                yield m.start(), kind, m.end()


def describe(text: str, start: int, kind: int, end: int) -> list[float]:
    """The FEATURES of a candidate.  Signs between digits and letters are left out on purpose: the rules ask for some
    of them, and other written forms differ in them."""
    inside = text[start:end]
    groups = re.findall("[0-9]+", inside)
    sizes = [len(g) for g in groups] or [0]
    before = text[max(0, start - CUE_CHARS):start]
    return [float(x) for x in (
        kind, sum(sizes), sum(c.isalpha() for c in inside), len(groups), max(sizes), min(sizes),
        max((int(g[:6]) for g in groups), default=0), bool(groups) and checksum("".join(groups)), before[-1:].isalnum(),
        text[end:end + 1].isalnum(), *(bool(c.search(before)) for c in CUES))]


def refuted(kind: int, text: str) -> bool:
    """Whether the numbers in a text can't be of a kind in any written form."""
    groups = re.findall("[0-9]+", text)
    size = sum(map(len, groups))
    return (kind == 1 and (len(groups) != 4 or any(len(g) > 3 or int(g) > 255 for g in groups)) or kind == 3 and not 9 <= size <= 15
            or kind == 2 and not checksum("".join(groups)))


def judged(text: str, standard: list[tuple[int, int, int]]) -> list[dict]:
    """The proposals of a text with features and what the rules say of them: label and weight for training, and
    whether they stand apart from all standard spans."""
    out = []
    ends, i = sorted((s, e, k) for s, k, e in standard), 0
    for start, kind, end in sorted(proposals(text)):
        while i < len(ends) and ends[i][1] <= start:
            i += 1
        touched = []
        for s, e, k in ends[i:]:
            if s >= end:
                break
            if e > start:
                touched.append(k)
        out.append({"start": start, "kind": kind, "end": end, "features": describe(text, start, kind, end), "label": int(kind in touched),
                    "weight": 1.0 if touched or refuted(kind, text[start:end]) else UNSURE, "apart": not touched})
    return out


def searched(docs: DataFrame) -> DataFrame:
    """row (all columns but text), _row (a key for every row), standard spans and candidates; staged, without the texts."""
    rows = docs.select(F.struct("*").dropFields("text").alias("row"), F.monotonically_increasing_id().alias("_row"), "text")
    added = T.StructType.fromDDL(f"standard array<{SPAN}>, candidates array<{CANDIDATE}>")
    schema = T.StructType([rows.schema["row"], rows.schema["_row"], *added])
    kinds = [pa.list_(pa.struct([(f.name, {"features": pa.list_(pa.float32()), "weight": pa.float64(), "apart": pa.bool_()}.get(f.name, pa.int32()))
                                 for f in column.dataType.elementType])) for column in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                found, offered = [], []
                for text in block.column("text").to_pylist():
                    spans = standard_spans(text or "")
                    found.append([{"start": s, "kind": k, "end": e} for s, k, e in spans])
                    offered.append(judged(text or "", spans))
                yield pa.RecordBatch.from_arrays([block.column("row"), block.column("_row"), pa.array(found, kinds[0]), pa.array(offered, kinds[1])],
                                                 names=schema.names)
    return stage(rows.mapInArrow(run, schema), "personal_data")


def scored(model: GBTClassificationModel, candidates: DataFrame) -> DataFrame:
    """The candidates with p, the probability of being personal data of their kind."""
    return model.transform(candidates).withColumn("p", F.element_at(vector_to_array("probability"), 2)).drop(
        "probability", "rawPrediction", "prediction", "_x")


def fit(found: DataFrame, rounds: int = 20, depth: int = 4, seed: int = 42) -> tuple[GBTClassificationModel, dict[int, float]] | None:
    """Boosted trees and a threshold per kind, from all candidates in texts (see `searched`).

    Four fifths of the candidates grow the trees, the rest set the thresholds.  Equal candidates are put together with the
    sum of their weights, which teaches the same.  A kind without held-out examples gets no threshold.  None if there
    is nothing to tell apart."""
    offered = found.select("_row", F.explode("candidates").alias("c")).select("_row", "c.*")
    held_out = F.pmod(F.xxhash64("_row", "start"), F.lit(5)) == 0
    known = stage(offered.groupBy("kind", "features", "label", held_out.alias("held_out")).agg(F.sum("weight").alias("weight")), "candidates")
    known = known.withColumn("_x", array_to_vector(F.col("features").cast("array<double>")))
    if len(known.where(~F.col("held_out")).select("label").distinct().collect()) < 2:
        return None
    model = GBTClassifier(featuresCol="_x", labelCol="label", weightCol="weight",
                          maxIter=rounds, maxDepth=depth, minWeightFractionPerNode=LEAST_BRANCH, seed=seed).fit(known.where(~F.col("held_out")))
    # weighted share of right ones among those with at least the same probability
    seen = scored(model, known.where("held_out")).groupBy("kind", "p").agg(
        F.sum("weight").alias("weight"), F.sum(F.col("label") * F.col("weight")).alias("right"))
    above = running_totals(stage(seen, "probabilities"), ["kind"], F.floor(F.col("p") * -100), [F.col("p").desc()],
                           {"all_above": F.col("weight"), "right_above": F.col("right")})
    precise = above.where(F.col("right_above") / F.col("all_above") >= PRECISION).groupBy("kind").agg(F.min("p").alias("p"))
    return model, {row["kind"]: max(LEAST_THRESHOLD, row["p"]) for row in precise.collect()}


def find_personal_data(docs: DataFrame, model: tuple[GBTClassificationModel, dict[int, float]] | None = None) -> DataFrame:
    """`docs` without text, with the columns standard and spans added: (start, kind, end) of the data in standard form, and
    of all data found.  Places count characters from 0, end exclusive; kind is a place in KINDS; both are in order.

    A model from `fit` may be given; else one is fitted on these texts.  Of overlapping candidates the likeliest is taken,
    and none that overlaps a standard span.  NULL and empty texts have no spans; repeated rows are judged alike, each
    for itself.  Input columns named standard or spans are replaced."""
    docs = docs.drop("standard", "spans")
    found = searched(docs)
    trees, thresholds = model or fit(found) or (None, {})
    spans = F.col("standard")
    if thresholds:
        least = F.create_map(*[F.lit(x) for pair in thresholds.items() for x in pair])
        offered = (found.select("_row", F.explode(F.filter("candidates", lambda c: c.apart)).alias("c"))
                   .select("_row", "c.start", "c.kind", "c.end", array_to_vector(F.col("c.features").cast("array<double>")).alias("_x")))
        likely = scored(trees, offered).where(F.col("p") >= least[F.col("kind")])
        # candidates that overlap, directly or through others, form a heap
        before = Window.partitionBy("_row").orderBy("start", "end", "kind")
        reached = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
        heaps = likely.withColumn("_new", F.coalesce((F.col("start") >= reached).cast("int"), F.lit(1))).withColumn("_heap", F.sum("_new").over(before))
        best = heaps.groupBy("_row", "_heap").agg(F.max_by(F.struct("start", "kind", "end"), F.struct("p", -F.col("start"), -F.col("kind"))).alias("span"))
        added = best.groupBy("_row").agg(F.collect_list("span").alias("added"))
        found = found.join(added, "_row", "left")
        spans = F.array_sort(F.concat("standard", F.coalesce("added", F.array().cast(f"array<{SPAN}>"))))
    return found.select(*[F.col(f"row.`{c}`").alias(c) for c in docs.columns if c != "text"], "standard", spans.alias("spans"))


def redacted(docs: DataFrame, model: tuple[GBTClassificationModel, dict[int, float]] | None = None) -> DataFrame:
    """`docs` with all personal data in `text` replaced by the name of its kind in brackets, such as [email]."""
    rows = numbered(docs, "redacted")
    spans = find_personal_data(rows.select("_row", F.col("row.text").alias("text")), model).select("_row", "spans")
    names = F.array(*[F.lit(f"[{k}]") for k in KINDS])
    text = F.col("row.text")
    # from span to span: what stood between, then the name; a span that starts within the last one only lengthens it
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    done = F.aggregate("spans", start, lambda a, s: F.when(s.start >= a.at, F.struct(
        F.concat(a.out, F.substring(text, a.at + 1, s.start - a.at), F.get(names, s.kind)).alias("out"), s.end.alias("at")))
        .otherwise(F.struct(a.out.alias("out"), F.greatest(a.at, s.end).alias("at"))),
        lambda a: F.concat(a.out, F.substring(text, a.at + 1, F.length(text))))
    joined = rows.join(spans, "_row")
    return joined.select(*[F.when(F.size("spans") > 0, done).otherwise(text).alias(c) if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns])


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start.cast("string"), s.end.cast("string"))), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document how much data of each kind stands there in standard form, a checksum of these spans, and all spans."""
    found = find_personal_data(documents(spark, folder).select("doc_id", "text"))
    counts = [F.size(F.filter("standard", lambda s: s.kind == k)).cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("standard")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
