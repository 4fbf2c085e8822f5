"""Find leaked credentials in texts and tell them from look-alikes.

Values assigned to a credential's name are candidates, and so are words with digits; most are
harmless numbers, addresses and identifiers.  A random forest, trained on findings that have been labelled, decides from the candidate itself (length, changes
between letters and digits, share made of dictionary words) and from its surroundings (where the text
comes from, the words beside it).  Everything runs as DataFrame functions and MLlib stages.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.text import documents
from kestrel.session import stage

# A name that holds a credential, with the sign that assigns the value after it.  Names are taken whole, from their first
# character on, so that the time needed grows with the length of a text whatever it holds.
ASSIGNED = (r"(?<![\w.-])(?=[\w.-]*?(?:(?i:passw(?:or)?d|passphrase|passcode|pwd|secret|token|credential|(?:api|access|private|auth)[_.-]?key)"
            r"|(?:(?<!\p{L})(?i:key|pass)|(?<=[a-z])Key)s?(?!\p{L})))"
            r"""[\w.-]*+["'\])]*+[\x20\x09-\x0D]*+[=:]++>?[\x20\x09-\x0D]*+(?=[^\x20\x09-\x0D])""")
# Texts without any of these hold no such name.
HINTS = ("pass", "pwd", "secret", "token", "credential", "key")
# Stands before assigned values while a text is cut into words; Unicode keeps this code out of texts.
MARK = "\ufdd0"
# Labelled findings that the forest is grown from, at most about.
TRAINING_ROWS = 20_000
# Words that identifiers, addresses and placeholders are made of.
DICTIONARY = ("address", "admin", "build", "change", "client", "com", "data", "default", "demo", "dummy", "example", "file",
              "http", "image", "index", "local", "mail", "name", "net", "number", "org", "page", "placeholder", "sample",
              "server", "service", "session", "test", "user", "value", "version", "www", "your")
# Where no labelled findings exist, they are made by rule: the forms of issued keys, and random-looking values of names like these.
ISSUED = (r"^(?:(?:AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36,}|github_pat_\w{22,}|glpat-[\w-]{20,}|xox[abeprs]-[\w-]{10,}"
          r"|[rs]k_(?:live|test)_[0-9A-Za-z]{16,}|sk-[\w-]{20,}|AIza[\w-]{35}|npm_[0-9A-Za-z]{36}|eyJ[\w-]+\.[\w-]+\.[\w-]*)$")
RANDOM = r"^(?:(?i:[0-9a-f]{16,})|(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])[0-9A-Za-z+/_-]{16,}={0,2})$"
NAME = "passw(or)?d|passphrase|passcode|pwd|secret|token|credential|key$|^pass$"
NUMBERS = ["length", "digits", "capitals", "changes", "distinct", "dictionary", "quoted"]
SURROUNDINGS = ["path", "name", "before", "after"]


def candidates(docs: DataFrame) -> DataFrame:
    """Every value assigned to a credential's name, and every other word with a digit, whatever its length:
    doc_id, word (its number in the text, from 0), value, the features in NUMBERS, and name (text before = or :),
    before, after (neighbouring words) and path (the source).

    A word such as token=a&secret=b gives a candidate for each value.  Of a quoted value with blanks, the
    first word is the candidate.  NULL and empty texts have none.  Repeated rows give repeated candidates."""
    lower = F.lower("text")
    hinted = (F.contains("text", F.lit("=")) | F.contains("text", F.lit(":"))) & reduce(or_, [lower.contains(h) for h in HINTS])
    marked = F.when(hinted, F.regexp_replace("text", ASSIGNED, "$0" + MARK)).otherwise(F.col("text"))
    words = docs.where("text is not null").select("doc_id", F.col("source").alias("path"), F.split(marked, r"[\x20\x09-\x0D]+").alias("w"))
    at = F.filter(F.sequence(F.lit(0), F.size("w") - 1),
                  lambda i: F.get("w", i).rlike(f"[0-9{MARK}]"))
    near = F.transform(at, lambda i: F.struct(i.alias("word"), F.split(F.get("w", i), MARK).alias("parts"), F.get("w", i - 1).alias("b1"),
                                              F.get("w", i - 2).alias("b2"), F.get("w", i + 1).alias("after")))
    # an inner explode would first look for texts without candidates, and so cut every text twice
    found = words.select("doc_id", "path", F.explode_outer(near).alias("c")).where("c is not null").select("doc_id", "path", "c.*")
    found = found.select("*", F.posexplode("parts").alias("part", "raw"))
    # what stands before a mark ends with the name of the next value
    next_name = r"""(?<![\w.-])[\w.-]*+["'\])]*+[=:]+>?$"""
    found = found.withColumn("raw", F.when(F.col("part") < F.size("parts") - 1, F.regexp_replace("raw", next_name, "")).otherwise(F.col("raw")))
    assigned = F.col("part") > 0
    found = found.where(F.when(assigned, F.col("raw").rlike(r"""^(?!""|'').*[^\[\](){}"',;]"""))
                        .otherwise(F.col("raw").rlike("[0-9]")))
    inner = F.regexp_extract("raw", r"""^(?:([^=:"']*)[=:])?["'(]*([^"']*?)["').,;:!?]*$""", 2)
    in_quotes = F.regexp_extract("raw", r"""^[(\[{]*(["'])(.+?)\1""", 2)
    bare = F.regexp_extract("raw", r"""^["'(\[{]*(.*?)["').,;:!?\]}&]*$""", 1)
    inner = F.when(~assigned, inner).when(in_quotes != "", in_quotes).otherwise(bare)
    value = F.when(F.length(inner) > 0, inner).otherwise(F.col("raw"))
    named = F.regexp_extract("raw", r"""^([^=:"']*)[=:]""", 1)
    name = F.when(named != "", named).when(F.col("b1").isin("=", ":"), F.col("b2")).otherwise("")
    # the name of an assigned value ends within the words before it, or the part of its own word before it
    ahead = F.rtrim(F.concat_ws(" ", "b2", "b1", F.get("parts", F.col("part") - 1)), F.lit(" \t\n\x0b\f\r=:>\"'])"))
    name = F.when(assigned, F.element_at(F.split(ahead, r"""[\s=:"'&;,?(){}\[\]]"""), -1)).otherwise(name)
    plain = [F.lower(F.regexp_replace(F.coalesce(c, F.lit("")), r"[^\p{L}]", "")) for c in (name, F.col("b1"), F.col("after"))]
    found = found.select("doc_id", "word", value.alias("value"), F.coalesce("path", F.lit("")).alias("path"), plain[0].alias("name"),
                         plain[1].alias("before"), plain[2].alias("after"), F.col("raw").rlike("[\"']").cast("double").alias("quoted"))
    size = F.length("value")
    known = F.regexp_replace(F.lower("value"), "|".join(DICTIONARY), "")
    return found.select(
        "*", size.cast("double").alias("length"),
        (F.length(F.regexp_replace("value", "[^0-9]", "")) / size).alias("digits"),
        (F.length(F.regexp_replace("value", "[^A-Z]", "")) / size).alias("capitals"),
        (F.regexp_count("value", F.lit(r"[0-9](?=[^0-9])|[^0-9](?=[0-9])|[a-z](?=[A-Z])")) / size).alias("changes"),
        (F.size(F.array_distinct(F.split("value", ""))) / size).alias("distinct"),
        ((size - F.length(known)) / size).alias("dictionary"))


def train(labelled: DataFrame, rows: int = TRAINING_ROWS, trees: int = 20, depth: int = 8, seed: int = 42) -> PipelineModel | None:
    """Grow the forest from candidates with a column label (1 secret, 0 false alarm); NULL labels are
    skipped.  About `rows` of them are used, picked by a hash of the finding.
    Without any secret among the labels there is nothing to learn, and no model (None)."""
    labelled = labelled.where(F.col("label").isNotNull()).withColumn("label", F.col("label").cast("double"))
    # counted, then read by each step of the fit: written once, so that the texts are searched once
    labelled = stage(labelled, "labelled_findings")
    found, secrets = labelled.agg(F.count(F.lit(1)), F.sum("label")).first()
    if not secrets:
        return None
    drawn = labelled.where(F.pmod(F.xxhash64("doc_id", "word", "value"), F.lit(1_000_000)) < max(1, int(min(1.0, rows / found) * 1_000_000)))
    steps = [FeatureHasher(inputCols=SURROUNDINGS, outputCol="_near", numFeatures=256),
             VectorAssembler(inputCols=[*NUMBERS, "_near"], outputCol="_features"),
             RandomForestClassifier(featuresCol="_features", labelCol="label", probabilityCol="_p", predictionCol="_guess",
                                    rawPredictionCol="_raw", numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="0.3")]
    return Pipeline(stages=steps).fit(drawn)


def scan(docs: DataFrame, model: PipelineModel | None, threshold: float = 0.5) -> DataFrame:
    """doc_id, word, shown, length, p_secret and secret for every candidate in `docs`.  Shown are the first characters, at
    most four and a quarter of all, and none of values under eight.  Without a model nothing is a secret."""
    found = candidates(docs)
    judged = (found.withColumn("p_secret", F.lit(0.0)) if model is None else
              model.transform(found).withColumn("p_secret", F.element_at(vector_to_array("_p"), 2)))
    shown = F.when(F.col("length") < 8, 0).otherwise(F.least(F.floor(F.col("length") / 4), F.lit(4))).cast("int")
    return judged.select("doc_id", "word", F.substring(F.col("value"), F.lit(1), shown).alias("shown"), F.col("length").cast("int").alias("length"),
                         "p_secret", (F.col("p_secret") >= threshold).alias("secret"))


def labelled_findings(docs: DataFrame) -> DataFrame:
    """Candidates of four fifths of the documents with a label made by rule.  Values of a credential's name that don't
    look random may be passwords or not: they get no label, so the forest learns nothing from them."""
    issued, named = F.col("value").rlike(ISSUED), F.col("name").rlike(NAME)
    label = F.when(issued | (named & F.col("value").rlike(RANDOM)), 1).when(~named, 0)
    part = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(5)) != 0)
    return candidates(part).withColumn("label", label)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every candidate credential in the documents, with the forest's verdict."""
    docs = documents(spark, folder)
    return scan(docs, train(labelled_findings(docs)))
