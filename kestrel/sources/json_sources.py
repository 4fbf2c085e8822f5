"""JSON inputs: tables stored as JSON documents and name->code lookups.

A table can be stored as records (`[{"col": v, ...}, ...]`) or by columns
(`{"col": {"row": v, ...}, ...}`); lookups are one object `{"name": "code", ...}` or a list under a
field (`{"non_countries": ["name", ...]}`).  All of these are parsed by Spark's JSON reader; the
by-columns layout is turned into rows with `explode` and a pivot, never on the driver.

Spark's reader gives a document that spans lines to one task.  `read_json_array` cuts a large array of records
at the records' ends first, so that many tasks read and parse one file.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_json_table(spark: SparkSession, path: str, orient: str = "records",
                    schema: T.StructType | None = None) -> DataFrame:
    """Read a JSON table stored as records (one array, or one object per line) or by columns."""
    if orient == "records":
        reader = spark.read.option("multiLine", "true")
        return (reader.schema(schema) if schema is not None else reader).json(path)
    if orient != "columns":
        raise ValueError(f"unsupported layout {orient!r}")
    doc = spark.read.text(path, wholetext=True)
    nested = doc.select(F.from_json("value", "map<string, map<string, string>>").alias("m"))
    cells = (nested.select(F.explode("m").alias("column", "rows"))
             .select("column", F.explode("rows").alias("row", "value")))
    wide = cells.groupBy("row").pivot("column").agg(F.first("value"))
    if schema is None:
        return wide.drop("row")
    return wide.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def _openings(piece: str) -> tuple[int, int, int]:
    """Of a piece of JSON text: whether its number of quotes is odd, and the opening braces outside of strings if it starts
    outside and if it starts inside of one."""
    if "\\" in piece:
        piece = re.sub(r"(?s)\\.", "", piece)  # an escaped quote ends no string
    parts = piece.split('"')
    return (len(parts) - 1) % 2, "".join(parts[::2]).count("{"), "".join(parts[1::2]).count("{")


def _split_effect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per split: whether it flips between outside and inside of strings, and how much deeper in braces it ends, for both
    ways to start."""
    found: dict[tuple, list[int]] = {}
    for batch in batches:
        for file, split, piece in zip(*[c.to_pylist() for c in batch.columns]):
            state = found.setdefault((file, split), [0, 0, 0])
            odd, *opened = _openings(piece)
            for start in (0, 1):
                inside = state[0] ^ start
                state[1 + start] += opened[inside] - (inside ^ odd == 0)
            state[0] ^= odd
    rows = [(*k, *v) for k, v in found.items()]
    yield pa.RecordBatch.from_pydict({n: [r[i] for r in rows] for i, n in enumerate(("file", "split", "flips", "outside", "inside"))},
                                     pa.schema([("file", pa.string()), *[(n, pa.int64()) for n in ("split", "flips", "outside", "inside")]]))


def _cut_records(starts: dict[tuple, tuple[int, int]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut splits into records, given how each starts: inside of a string or not, and how deep in braces.  What belongs to a
    record that other splits share comes out as a part, with its place (0 at the split's start, 1 at its end)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, inside, depth, place, held = None, 0, 0, 1, []
        for batch in batches:
            out = []
            for file, split, piece in zip(*[c.to_pylist() for c in batch.columns]):
                if (file, split) != at:
                    if held:
                        out.append((*at, place, "".join(held)))
                    at, held = (file, split), []
                    inside, depth = starts[at]
                    place = int(not inside and depth == 0)
                odd, *opened = _openings(piece)
                depth += opened[inside] - (inside ^ odd == 0)
                inside ^= odd
                held += piece, "}"
                if not inside and depth == 0:
                    out.append((file, split, place if place == 0 else None, "".join(held)))
                    place, held = 1, []
            yield _parts(out)
        if held:
            yield _parts([(*at, place, "".join(held))])
    return run


def _parts(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (("file", pa.string()), ("split", pa.int64()), ("place", pa.int32()), ("text", pa.string()))
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, (_, kind) in enumerate(kinds)], names=[n for n, _ in kinds])


def read_json_array(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read files that each hold one array of records, in parallel.

    The text is cut at every closing brace.  Whether a brace ends a record depends on the quotes and braces before it, so
    the file is read twice: first for what each split does to the two, a few numbers per split, then to cut
    the records.  Only the parts of records that lie across splits are moved between tasks."""
    pieces = spark.read.option("lineSep", "}").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"), "value")
    effects = pieces.mapInArrow(_split_effect, "file string, split long, flips long, outside long, inside long").collect()
    starts, file = {}, None
    for r in sorted(effects):
        inside, depth = (inside, depth) if r.file == file else (0, 0)
        file, starts[r.file, r.split] = r.file, (inside, depth)
        inside, depth = inside ^ r.flips, depth + (r.inside if inside else r.outside)
    cut = pieces.mapInArrow(_cut_records(starts), "file string, split long, place int, text string")
    # a part at the end of a split opens a record, the parts after it belong to it; at most two parts per split
    opened = F.sum("place").over(Window.partitionBy("file").orderBy("split", "place"))
    shared = cut.where("place is not null").withColumn("record", opened).groupBy("file", "record").agg(
        F.array_sort(F.collect_list(F.struct("split", "place", "text"))).alias("parts"))
    records = cut.where("place is null").select("text").unionAll(shared.select(F.array_join("parts.text", "").alias("text")))
    text = F.regexp_replace("text", r"^[\s,\[]+", "")
    # what follows the last record is the end of the array
    return records.select(text.alias("text")).where(F.startswith("text", F.lit("{"))).select(F.from_json("text", schema).alias("r")).select("r.*")


def read_json_lookup(spark: SparkSession, path: str, field: str | None = None) -> DataFrame:
    """A name->code object as (name, code) rows, or, with `field`, the list under it as (name) rows."""
    doc = spark.read.text(path, wholetext=True)
    if field is None:
        return doc.select(F.explode(F.from_json("value", "map<string, string>")).alias("name", "code"))
    parsed = doc.select(F.from_json("value", f"struct<`{field}`: array<string>>").alias("d"))
    return parsed.select(F.explode(F.col(f"d.`{field}`")).alias("name"))
