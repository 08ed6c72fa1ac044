"""Keyed tables: create or keep, replace, upsert, clear, and refusing duplicate keys."""

from pathlib import Path

import pytest

from quarry.sources import tables as T

SCHEMA = "key STRING, value BIGINT"


def rows(spark, path):
    return sorted(tuple(r) for r in spark.read.parquet(path).collect())


def test_keyed_table_lifecycle(spark, scratch_dir):
    path = f"{scratch_dir}/keyed"
    assert T.ensure_table(spark, path, SCHEMA).count() == 0
    T.replace_table(spark.createDataFrame([("a", 1), ("b", 2)], SCHEMA), path, ["key"])
    assert T.ensure_table(spark, path, SCHEMA).count() == 2
    T.upsert_table(spark, spark.createDataFrame([("b", 20), ("c", 3)], SCHEMA), path, ["key"])
    assert rows(spark, path) == [("a", 1), ("b", 20), ("c", 3)]
    T.upsert_table(spark, spark.createDataFrame([("b", 20), ("c", 3)], SCHEMA), path, ["key"])
    assert rows(spark, path) == [("a", 1), ("b", 20), ("c", 3)]
    with pytest.raises(ValueError):
        T.replace_table(spark.createDataFrame([("x", 1), ("x", 2)], SCHEMA), path, ["key"])
    assert rows(spark, path) == [("a", 1), ("b", 20), ("c", 3)]
    cleared = T.clear_table(spark, path)
    assert cleared.count() == 0 and cleared.schema.simpleString() == "struct<key:string,value:bigint>"


def test_a_failed_write_leaves_the_table(spark, scratch_dir):
    path = f"{scratch_dir}/kept"
    T.replace_table(spark.createDataFrame([("a", 1)], SCHEMA), path, ["key"])
    broken = spark.range(3).selectExpr("cast(id as string) key", "if(id = 2, raise_error('lost'), id) value")
    with pytest.raises(Exception, match="lost"):
        T.replace_table(broken, path, ["key"])
    assert rows(spark, path) == [("a", 1)]


def test_a_write_stopped_between_renames_is_undone(spark, scratch_dir, monkeypatch):
    path = f"{scratch_dir}/halfway"
    T.replace_table(spark.createDataFrame([("a", 1)], SCHEMA), path, ["key"])
    rename = T.rename_path

    def stop(spark, source, target):
        if ".new-" in source:
            raise KeyboardInterrupt
        rename(spark, source, target)

    with monkeypatch.context() as patch:
        patch.setattr(T, "rename_path", stop)
        with pytest.raises(KeyboardInterrupt):
            T.replace_table(spark.createDataFrame([("b", 2)], SCHEMA), path, ["key"])
    assert T.ensure_table(spark, path, SCHEMA).collect() == [("a", 1)]
    T.upsert_table(spark, spark.createDataFrame([("b", 2)], SCHEMA), path, ["key"])
    assert rows(spark, path) == [("a", 1), ("b", 2)]


def bucket_files(path):
    return {(folder.name, file.name) for folder in Path(path).glob("bucket=*") for file in folder.glob("*.parquet")}


def test_a_merge_rewrites_only_the_buckets_of_its_keys(spark, scratch_dir):
    path, count = f"{scratch_dir}/buckets", lambda: spark.read.parquet(path).count()
    T.merge_into_buckets(spark, spark.range(5000).selectExpr("cast(id as string) key", "id value"), path, ["key"])
    before = bucket_files(path)
    T.merge_into_buckets(spark, spark.range(4995, 5005).selectExpr("cast(id as string) key", "-id value"), path, ["key"], buckets=7)
    kept = before & bucket_files(path)
    assert len(before) == 64 and 54 <= len(kept) < 64 and count() == 5005
    assert spark.read.parquet(path).where("value < 0").count() == 10
    T.merge_into_buckets(spark, spark.createDataFrame([], SCHEMA), path, ["key"])
    assert count() == 5005
    with pytest.raises(ValueError):
        T.merge_into_buckets(spark, spark.createDataFrame([("x", 1), ("x", 2)], SCHEMA), path, ["key"])
    assert count() == 5005


def test_the_newest_row_stays_and_a_stopped_merge_can_be_repeated(spark, scratch_dir, monkeypatch):
    path = f"{scratch_dir}/newest"
    merge = lambda *new: T.merge_into_buckets(spark, spark.createDataFrame(new, SCHEMA), path, ["key"], newest=["value"])
    values = lambda: {r.key: r.value for r in spark.read.parquet(path).collect()}
    merge(("a", 3), ("b", 1), ("a", 2))
    merge(("a", 1), ("b", 5))
    assert values() == {"a": 3, "b": 5}
    rename = T.rename_path

    def stop(spark, source, target):
        if ".new-" in source:
            raise KeyboardInterrupt
        rename(spark, source, target)

    with monkeypatch.context() as patch:
        patch.setattr(T, "rename_path", stop)
        with pytest.raises(KeyboardInterrupt):
            merge(("a", 9), ("b", 9))
    merge(("b", 9))
    assert values() == {"a": 3, "b": 9}
