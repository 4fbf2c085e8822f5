"""Likely corrections of misspelt names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shortened(text: Column, edits: int) -> Column:
    """The text and all texts that are left when up to `edits` of its characters are deleted."""
    def without_one(t: Column) -> Column:
        places = F.when(F.length(t) > 0, F.sequence(F.lit(1), F.length(t))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t))))
    found = last = F.array(text)
    for _ in range(edits):
        last = F.array_distinct(F.flatten(F.transform(last, without_one)))
        found = F.concat(found, last)
    return F.array_distinct(found)


def similar_names(names: DataFrame, known: DataFrame, edits: int = 2) -> DataFrame:
    """Pairs of a row in `names` and one in `known`, both with a column `text`, that at most `edits` inserted, deleted or
    replaced characters set apart: structs `found` and `meant` with the whole rows, and `edits`.

    Such texts become equal when at most `edits` characters are deleted from each, so pairs come from an equi-join on
    shortened texts, and only these few are compared in full.  NULL texts have no partner; repeated rows
    count once."""
    sides = [t.where("text is not null").select(F.struct("*").alias(name)).distinct()
             .select(name, F.explode(shortened(F.col(f"{name}.text"), edits)).alias("short")) for t, name in ((names, "found"), (known, "meant"))]
    pairs = sides[0].join(sides[1], "short").select("found", "meant").distinct()
    return pairs.select("found", "meant", F.levenshtein("found.text", "meant.text").alias("edits")).where(F.col("edits") <= edits)
