"""Mix sources to target weights by weighted fair queueing.

Every document of a source, in a shuffled order, gets a virtual finish time: the source's words up
to and including it, divided by the source's target.  A second pass over the source continues the
same clock, so small sources repeat while large ones are still in their first pass.  Sorting all
documents by finish time and cutting at the total budget leaves every source near its target.

Only ids, sources and sizes are shuffled.  Both running totals (within a source, and over the global
order) are computed per bucket of the sort key with offsets from bucket totals, so neither a source
with a third of all documents nor the global order lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.text import documents, word_count
from kestrel.operators.ranking import hex_prefix_bucket, hex_width_for, running_totals
from kestrel.session import numbered, stage

# Weights dealt to the sources in order of their names, again and again.
WEIGHTS = (5, 2, 1)
# Words of the mix as a multiple of the words of all documents.
BUDGET = 1.5
# How often a document may be taken.
PASSES = 2
# Documents that one window task sorts.
BUCKET_ROWS = 10_000


def source_targets(sizes: DataFrame, weights=WEIGHTS, budget: float = BUDGET, passes: int = PASSES) -> DataFrame:
    """One row per source: source, source_size, target (words wanted of it).

    Sources share `budget` times all words by weight.  None gets more than `passes` times its own
    words; what is above is shared again by weight.  With capacities c and weights w the targets are
    min(c, level * w), and the level that spends the budget is the largest of the levels found when
    the first 0, 1, 2, ... sources by c / w are full.
    """
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # the windows below see one row per source, never documents
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    deal = F.array(*[F.lit(float(w)) for w in weights])
    per = (per.withColumn("_w", F.element_at(deal, (F.row_number().over(by_name) - 1) % len(weights) + 1))
           .withColumn("_full", F.col("source_size") * float(passes)))
    before = Window.orderBy(F.col("_full") / F.col("_w"), F.col("source")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * budget - F.coalesce(F.sum("_full").over(before), F.lit(0.0))
    open_weight = F.sum("_w").over(everything) - F.coalesce(F.sum("_w").over(before), F.lit(0.0))
    per = per.withColumn("_level", left / open_weight)
    target = F.least(F.col("_full"), F.max("_level").over(everything) * F.col("_w"))
    return per.select("source", "source_size", target.alias("target"))


def mix_plan(docs: DataFrame, weights=WEIGHTS, budget: float = BUDGET, passes: int = PASSES,
             seed: int = 42) -> DataFrame:
    """Decide how often each document is taken: doc_id, size, source, source_size, target, copies, taken.

    One row per input row.  `size` is the number of words (0 for a NULL or empty text), `copies` how
    often the document is in the mix (0 to `passes`), `taken` its words there.  Documents are taken
    whole, so a source misses its target by at most about one document.  Documents without words use
    no budget and are taken once when their turn comes before the cut.  Rows with a NULL source form a
    source of their own.  The same rows and seed always give the same mix; an empty table gives none.
    """
    sized = stage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
                  .withColumn("_row", F.monotonically_increasing_id()), "mix_sizes")
    return row_copies(sized, weights, budget, passes, seed).drop("_row")


def row_copies(sized: DataFrame, weights=WEIGHTS, budget: float = BUDGET, passes: int = PASSES,
               seed: int = 42) -> DataFrame:
    """The columns of `mix_plan` and _row, for a staged table of doc_id, source, size and _row (a unique key)."""
    total = sized.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    rows, words = int(total[0]), int(total[1])
    targets = stage(source_targets(sized, weights, budget, passes), "mix_targets")
    joined = (sized.withColumnRenamed("source", "_s").join(targets, F.col("_s").eqNullSafe(F.col("source")))
              .drop("_s"))
    shuffled = F.md5(F.concat_ws(":", F.lit(seed), F.col("doc_id").cast("string")))
    ordered = joined.withColumn("_key", shuffled)
    width = hex_width_for(rows, BUCKET_ROWS)
    ordered = running_totals(ordered, ["source"], hex_prefix_bucket(F.col("_key"), width),
                             ["_key", "size", "_row"], {"_upto": F.col("size")})
    ordered = stage(ordered, "mix_order")
    turns = ordered.withColumn("_pass", F.explode(F.sequence(F.lit(0), F.lit(passes - 1))))
    # a source without words has no target: its documents finish at once
    finish = F.when(F.col("target") > 0, (F.col("_pass") * F.col("source_size") + F.col("_upto")) / F.col("target"))
    turns = turns.withColumn("_finish", F.coalesce(finish, F.col("_pass").cast("double")))
    slices = max(1, passes * rows // BUCKET_ROWS)
    bucket = F.least(F.floor(F.col("_finish") * slices), F.lit(4 * slices)).cast("long")
    queue = running_totals(turns, [], bucket, ["_finish", "_pass", "_key", "_row"], {"_spent": F.col("size")})
    in_mix = (F.col("_spent") <= int(words * budget)) & ((F.col("size") > 0) | (F.col("_pass") == 0))
    return (queue.groupBy("_row", "doc_id", "size", "source", "source_size", "target")
            .agg(F.sum(in_mix.cast("int")).cast("int").alias("copies"))
            .withColumn("taken", F.col("copies") * F.col("size")))


def mixed(docs: DataFrame, **settings) -> DataFrame:
    """The documents of the mix, each repeated as often as it is taken, with the columns of `docs`.

    Every row has its own number of copies, also among rows that share a doc_id or have none."""
    rows = numbered(docs, "numbered_documents")
    sized = stage(rows.select("row.doc_id", "row.source", word_count(F.col("row.text")).alias("size"), "_row"), "mix_sizes")
    plan = row_copies(sized, **settings).where("copies > 0").select("_row", "copies")
    return rows.join(plan, "_row").select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a 150 % mix with weights 5, 2, 1 takes of every document."""
    return mix_plan(documents(spark, folder)).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")
