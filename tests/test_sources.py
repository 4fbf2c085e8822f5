"""Readers: schema checks, JSON layouts and the column catalog."""

import json
import tempfile

import pytest

from kestrel.sources.catalog import list_columns
from kestrel.sources.json_sources import read_json_lookup, read_json_table
from kestrel.sources.tables import SchemaMismatch, check_schema, read_table


def test_type_mismatch_fails(spark):
    df = spark.createDataFrame([("a", "1")], "customer_id string, senior_citizen string")
    from kestrel.sources.tables import SCHEMAS
    with pytest.raises(SchemaMismatch):
        check_schema(df, SCHEMAS["personal"], "personal")


def test_json_table_round_trip_both_layouts(spark, sf0001):
    src = read_table(spark, sf0001, "country_lookup").orderBy("name")
    rows = [r.asDict() for r in src.collect()]
    d = tempfile.mkdtemp(prefix="kestrel-json-")
    with open(f"{d}/records.json", "w") as f:
        json.dump(rows, f)
    by_col = {c: {str(i): r[c] for i, r in enumerate(rows)} for c in src.columns}
    with open(f"{d}/columns.json", "w") as f:
        json.dump(by_col, f)
    a = read_json_table(spark, f"{d}/records.json", "records", src.schema)
    b = read_json_table(spark, f"{d}/columns.json", "columns", src.schema)
    want = sorted(src.collect())
    assert sorted(a.collect()) == want and sorted(b.collect()) == want


def test_json_lookups(spark):
    d = tempfile.mkdtemp(prefix="kestrel-json-")
    # made-up names for the test
    with open(f"{d}/codes.json", "w") as f:
        json.dump({"Republic of Foo": "FOO", "Bar": "BAR"}, f)
    with open(f"{d}/groups.json", "w") as f:
        json.dump({"non_countries": ["World", "Foo region"]}, f)
    assert sorted(read_json_lookup(spark, f"{d}/codes.json").collect()) == [("Bar", "BAR"), ("Republic of Foo", "FOO")]
    assert sorted(r.name for r in read_json_lookup(spark, f"{d}/groups.json", "non_countries").collect()) == ["Foo region", "World"]


def test_column_catalog(spark, sf0001):
    from kestrel.plans import churn
    cat = list_columns(spark, churn.customer_tables(spark, sf0001), exclude=("customer_id", "index")).collect()
    assert len(cat) == 19
    assert [r.position for r in cat] == list(range(1, 20))
    assert cat[0].qualified_name == "contracts.begin_date" and cat[0].data_type == "date"


def test_read_sources_mixes_systems_in_one_plan(spark, sf0001):
    from kestrel.sources.tables import SCHEMAS, read_sources
    pop = read_table(spark, sf0001, "population_1981_2000")
    rows = [r.asDict() for r in pop.collect()]
    d = tempfile.mkdtemp(prefix="kestrel-json-")
    with open(f"{d}/pop.json", "w") as f:
        json.dump(rows, f)
    parts = read_sources(spark, {
        "early": {"kind": "parquet", "folder": sf0001, "table": "population_1960_1980"},
        "middle": {"kind": "json", "path": f"{d}/pop.json", "schema": SCHEMAS["population_1981_2000"]},
    })
    from kestrel.operators.joins import stitch_sources
    keys = ["country_name", "country_code", "indicator_name", "indicator_code"]
    both = stitch_sources([parts["early"], parts["middle"]], keys)
    same = stitch_sources([parts["early"], pop], keys)
    assert sorted(both.collect(), key=repr) == sorted(same.collect(), key=repr) and "y1990" in both.columns


def test_assign_ids_are_dense_and_repeatable(spark):
    from kestrel.sources.store import assign_ids
    df = spark.createDataFrame([(f"k{i}",) for i in range(50)], "k string")
    a = {r.k: r.id for r in assign_ids(df, "k", 100, start=10).collect()}
    b = {r.k: r.id for r in assign_ids(df.repartition(7), "k", 100, start=10).collect()}
    assert sorted(a.values()) == list(range(11, 61)) and a == b
