"""Keyed output tables with a history: create-if-absent, upsert with stable ids, earlier versions, drop.

A table's rows lie in buckets by a hash of the key, each bucket in a folder of its own.  An upsert rewrites
only the buckets that its batch touches, into new folders, and makes a new version: a list that names the newest
folder of every bucket.  The table itself is a catalog view over the folders of the current version, so any
SQL user can read it.  One `CREATE OR REPLACE VIEW` publishes rows and version together: readers see the old or
the new version, and a run stopped before it leaves the table untouched, so it can simply be repeated.
Versions share the folders of buckets that didn't change; two versions are compared by reading the others only.
One writer per table at a time is assumed.

Version lists are properties of the view (a metastore has to accept long property values for tables of many
buckets).  `expire` makes old versions unreadable and names the folders that no version uses any more; removing
these from storage is left to whoever runs the storage.

Ids: keys already stored keep their id; new keys get the ids after the highest ever given, in order of the md5 of the
key.  The rank is computed with the distributed running total (hash-prefix buckets), so no step orders the
whole batch in one task, and a recomputed task yields the same ids.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.operators.ranking import hex_width_for, rank_within

# Rows in a bucket, about.  Small buckets make small batches cheap; each costs a file per version that changes it.
BUCKET_ROWS = 250_000
BUCKET = "_bucket"
VERSION = "version."
# How keys are hashed into buckets; versions without this mark used another hash, and their rows move at the next upsert.
HASH = "murmur3"


class TableMissing(LookupError):
    """Raised when dropping or reading a table that does not exist."""


class VersionMissing(LookupError):
    """Raised when reading a version that was never made or has expired."""


class TableStore:
    """Tables of one catalog database whose files live under `location`."""

    def __init__(self, spark: SparkSession, database: str, location: str, bucket_rows: int = BUCKET_ROWS):
        self.spark = spark
        self.database = database
        self.location = location.rstrip("/")
        self.bucket_rows = bucket_rows
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.location}'")

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def ensure_table(self, name: str, schema: T.StructType, rows: int = 0) -> None:
        """Create the table with a fixed schema unless it exists (an existing table is never altered).

        With `rows`, the number of rows that it is going to hold, the table has its buckets from the start.  Batches
        that were dealt with `repartition(store.buckets_for(rows), key)` and kept aren't moved again by `upsert`."""
        if self.exists(name):
            return
        run = self._write(name, self.spark.createDataFrame([], schema), None, 1)
        self._publish(name, schema.names, {0: {"label": "", "buckets": self.buckets_for(rows), "hash": HASH, "rows": 0, "max_id": 0,
                                               "folders": {run: [0]}}})

    def buckets_for(self, rows: int) -> int:
        return max(1, -(-rows // self.bucket_rows))

    def versions(self, name: str) -> dict[int, dict]:
        """The readable versions, oldest first: number -> label, buckets, rows, max_id, folders (run -> its buckets).
        Version 0 is the empty table."""
        if not self.exists(name):
            raise TableMissing(f"table {self.database}.{name} does not exist")
        found = {int(r["key"][len(VERSION):]): json.loads(r["value"])
                 for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)}").collect() if r["key"].startswith(VERSION)}
        return dict(sorted(found.items()))

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """The current rows of a table, or those of an earlier version."""
        kept = self.versions(name)
        if version is not None and version not in kept:
            raise VersionMissing(f"table {self.database}.{name} has no version {version}")
        return self._rows(name, kept[max(kept) if version is None else version]["folders"])

    def drop_table(self, name: str) -> None:
        """Drop the table with all versions; raise `TableMissing` when it does not exist."""
        if not self.exists(name):
            raise TableMissing(f"table {self.database}.{name} does not exist")
        self.spark.sql(f"DROP VIEW {self.qualified(name)}")

    def expire(self, name: str, keep: int = 1) -> list[str]:
        """Make all but the newest `keep` versions unreadable (the current one always stays) and return the
        folders that no readable version uses any more."""
        kept = self.versions(name)
        stay = dict(list(kept.items())[-max(1, keep):])
        used, all_ = ({p for v in some.values() for p in self._paths(name, v["folders"])} for some in (stay, kept))
        if len(stay) < len(kept):
            self._publish(name, self.read(name).columns, stay)
        return sorted(all_ - used)

    def changes(self, name: str, key: str, before: int, after: int, columns: Sequence[str] | None = None) -> DataFrame:
        """What happened to each key from one version to another: `change` (inserted, updated or deleted), and
        the structs `old` and `new` with the whole rows (NULL where there is none).  Unchanged rows are left out, and
        buckets that both versions share aren't read.

        With `columns`, the structs hold only these, which makes large tables cheaper to compare.  A change in any
        other column still counts; the others are compared by a 64-bit hash."""
        kept = self.versions(name)
        for v in (before, after):
            if v not in kept:
                raise VersionMissing(f"table {self.database}.{name} has no version {v}")
        sides = []
        for mine, other in ((before, after), (after, before)):
            shared = {(run, b) for run, ids in kept[other]["folders"].items() for b in ids}
            own = {run: [b for b in ids if (run, b) not in shared] for run, ids in kept[mine]["folders"].items()}
            own = {run: ids for run, ids in own.items() if ids}
            sides.append(self._rows(name, own) if own else self.read(name, mine).limit(0))
        shown = list(columns or sides[0].columns)
        rest = [c for c in sides[0].columns if c not in shown and c != key]
        # NULL leaves a hash as it is, so which columns are NULL is hashed too
        digest = F.xxhash64(*[F.col(f"`{c}`") for c in rest], *[F.col(f"`{c}`").isNull() for c in rest]) if rest else F.lit(0)
        old, new = [s.select(F.col(f"`{key}`").alias(f"_{side}"), F.struct(*[F.col(f"`{c}`") for c in shown]).alias(side), digest.alias(f"_rest_{side}"))
                    for s, side in zip(sides, ("old", "new"))]
        both = old.join(new, F.col("_old").eqNullSafe(F.col("_new")), "full_outer")
        change = (F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "deleted")
                  .when(~F.col("old").eqNullSafe(F.col("new")) | (F.col("_rest_old") != F.col("_rest_new")), "updated"))
        return both.select(change.alias("change"), "old", "new").where("change is not null")

    def upsert(self, name: str, batch: DataFrame, key: str, id_col: str = "id", order_by: Sequence[str] | None = None,
               unique_keys: bool = False, label: str = "") -> None:
        """Insert new keys, overwrite matching ones, keep the rest; ids are stable (see module doc).

        Within the batch the last row per key in `order_by` order wins (any copy when the rows of a
        key are identical and no order is given).  A NULL key is one key of its own.  Callers whose
        batch holds each key once by construction pass `unique_keys=True` to skip that step.  The new version
        carries `label`."""
        kept = self.versions(name)
        last = kept[max(kept)]
        schema = self._rows(name, last["folders"]).schema
        latest = batch.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema if f.name != id_col])
        latest = latest if unique_keys else last_per_key(latest, key, order_by).persist(StorageLevel.MEMORY_AND_DISK)
        dealt = None
        try:
            rows = latest.count()
            # more buckets once they have twice their size; all rows move then, as seldom as the table doubles
            buckets = last["buckets"]
            if last["rows"] + rows > 2 * buckets * self.bucket_rows:
                buckets = self.buckets_for(last["rows"] + rows)
            # several steps below read the batch: it is dealt to the buckets once and kept until the table is written
            dealt = latest.repartition(buckets, key).persist(StorageLevel.MEMORY_AND_DISK)
            made = self._merge(name, schema.names, dealt, rows, buckets, key, id_col, last) if rows else last
        finally:
            if dealt is not None:
                dealt.unpersist()
            if not unique_keys:
                latest.unpersist()
        self._publish(name, schema.names, {**kept, max(kept) + 1: {**made, "label": label}})

    def _merge(self, name: str, cols: list[str], latest: DataFrame, rows: int, buckets: int, key: str, id_col: str, last: dict) -> dict:
        """Write the buckets that change; returns what the new version's entry says, but its label.

        `latest` is the batch, dealt to the buckets: its rows don't move again.  Of the stored rows only keys and ids
        move, unless the batch leaves some of them as they are."""
        regrouped = buckets != last["buckets"] or last.get("hash") != HASH
        same_key = F.col(f"`{key}`") == F.col("_k")
        no_key = latest.where(F.col(f"`{key}`").isNull()).count()
        touched = set(range(buckets))
        if not regrouped and buckets > 1:  # one small number per bucket
            touched = {r[0] for r in latest.select(bucket_of(key, buckets)).distinct().collect()}
        kept, rewritten = {}, {}
        for run, held in last["folders"].items():
            moves = [b for b in held if b in touched or regrouped]
            stays = [b for b in held if b not in moves]
            rewritten.update({run: moves} if moves else {})
            kept.update({run: stays} if stays else {})
        stored = self._rows(name, rewritten) if rewritten else self._rows(name, last["folders"]).limit(0)
        # the stored id of each key of the batch; a key without one is new.  NULL, which no join matches, is looked up by itself
        ids = latest.select(key).join(stored.select(F.col(f"`{key}`").alias("_k"), F.col(id_col).alias("_id")).repartition(buckets, "_k"),
                                      same_key, "left").select(F.col(f"`{key}`").alias("_k"), "_id")
        found = stored.where(F.col(f"`{key}`").isNull()).select(id_col).first() if no_key else None
        if found:
            ids = ids.withColumn("_id", F.when(F.col("_k").isNull(), F.lit(found[0])).otherwise(F.col("_id")))
        ids = ids.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            given, new = ids.where("_id is not null"), ids.where("_id is null").select("_k")
            matched = given.count()
            added = rows - matched
            if added:
                given = given.unionByName(assign_ids(new, "_k", added, "_id", last["max_id"]))
            null_id = given.where("_k is null").first()["_id"] if no_key else None
            merged = latest.join(given.repartition(buckets, "_k"), same_key, "left").withColumn(
                id_col, F.coalesce("_id", F.lit(null_id).cast("long"))).select(*cols)
            if stored.count() > matched:
                others = stored.where(F.col(f"`{key}`").isNotNull()) if no_key else stored
                merged = merged.unionByName(others.repartition(buckets, key).join(latest.select(F.col(f"`{key}`").alias("_k")), same_key, "left_anti"))
            run = self._write(name, merged, key, buckets)
        finally:
            ids.unpersist()
        if regrouped:
            # with few rows in many buckets some stay empty; only folder names are read here
            written = self.spark.read.parquet(f"{self.location}/{name}/{run}").select(BUCKET).distinct()
            touched = {r[0] for r in written.collect()}
        return {"buckets": buckets, "hash": HASH, "rows": last["rows"] + added, "max_id": last["max_id"] + added,
                "folders": {**kept, run: sorted(touched)}}

    def _write(self, name: str, rows: DataFrame, key: str | None, buckets: int) -> str:
        """Write rows, dealt by key, into the bucket folders of a new run; returns its name."""
        run = f"v-{uuid.uuid4().hex}"
        path = f"{self.location}/{name}/{run}"
        if buckets == 1:
            rows.write.parquet(f"{path}/{BUCKET}=0")
        else:
            rows.withColumn(BUCKET, bucket_of(key, buckets)).write.partitionBy(BUCKET).parquet(path)
        return run

    def _paths(self, name: str, folders: dict[str, list[int]]) -> list[str]:
        return [f"{self.location}/{name}/{run}/{BUCKET}={b}" for run, ids in folders.items() for b in ids]

    def _rows(self, name: str, folders: dict[str, list[int]]) -> DataFrame:
        return self.spark.read.parquet(*self._paths(name, folders))

    def _publish(self, name: str, cols: Sequence[str], kept: dict[int, dict]) -> None:
        """Point the view at the newest of the versions and store their list with it, in one statement."""
        runs = ",".join(f"{run}/{BUCKET}={{{','.join(map(str, ids))}}}" for run, ids in kept[max(kept)]["folders"].items())
        quoted = {n: json.dumps(v).replace("\\", "\\\\").replace("'", "\\'") for n, v in kept.items()}
        listed = ", ".join(f"'{VERSION}{n}' = '{v}'" for n, v in quoted.items())
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} TBLPROPERTIES ({listed}) AS "
                       f"SELECT {', '.join(f'`{c}`' for c in cols)} FROM parquet.`{self.location}/{name}/{{{runs}}}`")


def bucket_of(key: str, buckets: int) -> Column:
    """The bucket of a row: the hash by which `repartition(buckets, key)` deals rows, so that a task holds one bucket."""
    return F.pmod(F.hash(F.col(f"`{key}`")), F.lit(buckets)).cast("int")


def assign_ids(rows: DataFrame, key: str, count: int, id_col: str = "id", start: int = 0) -> DataFrame:
    """Give rows (one per key) the ids start+1, start+2, ... in md5(key) order.

    The rank is a distributed running total over md5-prefix buckets, so no task sorts all rows,
    and a recomputed task gives the same ids.  `count` is the number of rows, or a bound close to it;
    the number of buckets follows from it."""
    width = hex_width_for(count)
    order = F.md5(F.coalesce(F.col(key).cast("string"), F.lit("")))
    ranked = rank_within(rows, [], F.substring(order, 1, width), [order, F.col(key)], "_rank", few_groups=True)
    return ranked.withColumn(id_col, F.lit(start) + F.col("_rank")).drop("_rank")


def last_per_key(df: DataFrame, key: str, order_by: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the last in `order_by` order.  A partial aggregate, so a key with a third of
    the rows is combined map-side instead of landing whole on one task."""
    others = [c for c in df.columns if c != key]
    if not others:
        return df.dropDuplicates([key])
    packed = F.struct(*[F.col(f"`{c}`") for c in others])
    if order_by:
        row = F.max_by(packed, F.struct(*[F.col(f"`{c}`") for c in order_by]))
    else:
        row = F.max(packed)
    return df.groupBy(key).agg(row.alias("_row")).select(key, "_row.*").select(*df.columns)


def schema_with_id(schema: T.StructType, id_col: str = "id") -> T.StructType:
    return T.StructType([T.StructField(id_col, T.LongType(), False), *schema.fields])
