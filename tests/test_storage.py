"""Scans and sinks: declared schemas, partition round trips and whole-table overwrites."""

import pytest

from strata.schema import SOURCE_FIELDS, SOURCE_SCHEMA
from strata.session import new_work_path
from strata.sources.files import read_json, read_parquet, read_table
from strata.sources.sinks import replace_partitions, write_partitioned, write_table


def test_json_scan_with_declared_schema_tolerates_missing_and_extra(spark):
    path = new_work_path(spark, "json")
    lines = ['{"id":"1","name":"A","longitude":-1.50,"extra":{"q":1}}', '{"id":"2","brewery_type":""}']
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(path)
    rows = read_json(spark, path, SOURCE_SCHEMA).orderBy("id").collect()
    assert rows[0].longitude == "-1.50" and rows[0].brewery_type is None
    assert rows[1].brewery_type == "" and rows[1].name is None
    assert read_json(spark, path, SOURCE_SCHEMA).columns == SOURCE_FIELDS


def test_json_scan_infers_sorted_fields(spark):
    path = new_work_path(spark, "json")
    lines = ['{"b":"x","a":1,"tags":["t"]}', '{"b":2,"a":"y"}']
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(path)
    df = read_json(spark, path)
    assert df.columns == ["a", "b", "tags"]
    assert sorted(r.a for r in df.collect()) == ["1", "y"]


def test_partitioned_overwrite_leaves_no_stale_partition(spark):
    path = new_work_path(spark, "table")
    rows = [("1", "São X"), ("2", "a/b"), ("3", ""), ("4", None), ("5", " lead"), ("6", "007")]
    df = spark.createDataFrame(rows, "id string, state string")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        write_partitioned(df, path, "state")
        back = {r.id: r.state for r in read_parquet(spark, path, df.schema).collect()}
        assert back == {"1": "São X", "2": "a/b", "3": None, "4": None, "5": " lead", "6": "007"}
        write_partitioned(df.where("id = '1'"), path, "state")
        assert [r.id for r in read_parquet(spark, path, df.schema).collect()] == ["1"]
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_declared_schema_restores_order_and_reads_empty_table(spark):
    path = new_work_path(spark, "table")
    df = spark.createDataFrame([], SOURCE_SCHEMA)
    write_partitioned(df, path, "brewery_type")
    back = read_parquet(spark, path, SOURCE_SCHEMA)
    assert back.columns == SOURCE_FIELDS and back.count() == 0


def test_replace_partitions_touches_only_given_partitions(spark):
    path = new_work_path(spark, "by-run")
    df = spark.createDataFrame([("a", 1), ("b", 2), ("c", 2)], "id string, run_id long")
    replace_partitions(df, path, "run_id")
    replace_partitions(spark.createDataFrame([("z", 2)], "id string, run_id long"), path, "run_id")
    replace_partitions(spark.createDataFrame([("z", 2)], "id string, run_id long"), path, "run_id")
    got = sorted((r.id, r.run_id) for r in read_parquet(spark, path, df.schema).collect())
    assert got == [("a", 1), ("z", 2)]


@pytest.mark.parametrize("fmt", ["parquet", "orc", "json", "csv"])
def test_formats_round_trip(spark, fmt):
    path = new_work_path(spark, fmt)
    df = spark.createDataFrame([(" micro ", "Südwald", 3), ("", None, 0), ("x,y", "q\"t", 1)],
                               "brewery_type string, state string, qty long")
    write_table(df, path, fmt)
    got = sorted(map(tuple, read_table(spark, path, fmt, df.schema).collect()), key=str)
    exp = [(" micro ", "Südwald", 3), ("" if fmt != "csv" else None, None, 0), ("x,y", "q\"t", 1)]
    assert got == sorted(exp, key=str)
