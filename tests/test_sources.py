"""Files and catalog: CSV, seed directories, JSON arrays, registration, reshaping helpers."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from courtside.operators.reshape import append_by_name, cast_present_columns
from courtside.sources.catalog import Warehouse, register_parquet_datasets
from courtside.sources.json_records import parse_json_records, read_json_records, write_json_records


def test_json_array_text_to_rows(spark):
    df = spark.createDataFrame([('[{"a": 1, "b": "x"}, {"a": 2, "b": null}]',)], "t string")
    rows = df.select(F.inline(parse_json_records(F.col("t"), "a bigint, b string"))).collect()
    assert [tuple(r) for r in rows] == [(1, "x"), (2, None)]


def test_register_skips_other_objects_and_existing_tables(spark):
    root = tempfile.mkdtemp(prefix="root-")
    spark.range(3).write.parquet(os.path.join(root, "alpha.parquet"))
    spark.range(2).write.parquet(os.path.join(root, "beta.parquet"))
    spark.range(1).write.parquet(os.path.join(root, "beta.parquet.bak"))
    elsewhere = os.path.join(tempfile.mkdtemp(prefix="other-"), "beta.parquet")
    spark.range(7).write.parquet(elsewhere)
    spark.sql("CREATE DATABASE IF NOT EXISTS reg_test")
    spark.sql(f"CREATE TABLE reg_test.beta USING parquet LOCATION '{elsewhere}'")
    created = [tuple(r) for r in register_parquet_datasets(spark, root, "reg_test").collect()]
    assert [t for t, _ in created] == ["alpha"]
    assert spark.read.table("reg_test.alpha").count() == 3
    assert spark.read.table("reg_test.beta").count() == 7


def test_append_by_name_and_casts(spark):
    a = spark.createDataFrame([(1, "x")], "id bigint, n string")
    b = spark.createDataFrame([("y", 2.0)], "n string, v double")
    out = append_by_name([a, b])
    assert out.columns == ["id", "n", "v"]
    assert sorted(map(tuple, out.collect()), key=repr) == sorted([(1, "x", None), (None, "y", 2.0)],
                                                                 key=repr)
    cast = cast_present_columns(a, ["id", "missing"])
    assert dict(cast.dtypes) == {"id": "string", "n": "string"}


def test_warehouse_publish_keeps_old_version_on_failure(spark):
    wh = Warehouse(spark, "publish_test")
    wh.publish(spark.range(3), "t")
    bad = spark.range(3).where(F.when(F.col("id") == 2, F.raise_error(F.lit("boom")))
                               .otherwise(F.lit(True)))
    try:
        wh.publish(bad, "t")
    except Exception:
        pass
    assert wh.table("t").count() == 3


def test_json_records_are_compressed_and_keep_nulls(spark, tmp_path):
    rows = [(1, "é"), (2, None), (None, "")]
    path = str(tmp_path / "records")
    write_json_records(spark.createDataFrame(rows, "a bigint, b string"), path)
    assert {p.suffix for p in (tmp_path / "records").glob("part-*")} == {".gz"}
    assert sorted(map(tuple, read_json_records(spark, path, "a bigint, b string").collect()), key=str) == sorted(rows, key=str)
