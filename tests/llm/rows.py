"""Small tables that the tests of this folder build; all texts are made up."""

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score string, _key string"


def documents(spark: SparkSession, texts, source=lambda i: f"s{i % 3}", lang="en") -> DataFrame:
    """Documents with two extra columns whose names operators also use inside."""
    rows = [(i, t, lang, source(i), None if t is None else len(t), "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


ODD = [None, "", "   \n\t ", "one", "one", "Ünïcode – 漢字   text", "word " * 20_000, "!!! 123 ..."]
