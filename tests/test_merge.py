import glob
import os

import pytest

from chorus.session import new_run_dir
from chorus.sources.store import Store

SCHEMA = "id string, n long, text string"


@pytest.fixture
def store(spark):
    return Store(spark, new_run_dir(spark, "merge-test"))


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def files(store):
    root = store.root.removeprefix("file:")
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{root}/t/merged-*/bucket=*/*.parquet")}


def test_merges_equal_replacing_by_key(spark, store):
    want = {}
    for step, ids in enumerate([range(50), range(40, 60), [3], range(0, 200, 7)]):
        batch = [(f"k{i}", step, None if i % 3 else f"text {i}") for i in ids]
        want |= {row[0]: row for row in batch}
        assert rows(store.merge("t", spark.createDataFrame(batch, SCHEMA), "id", 8)) == sorted(want.values(), key=repr)
    assert rows(store.read("t")) == sorted(want.values(), key=repr)


def test_a_small_batch_rewrites_its_bucket_only(spark, store):
    store.merge("t", spark.createDataFrame([(f"k{i}", i, None) for i in range(200)], SCHEMA), "id", 16)
    before = files(store)
    assert len(before) == 16
    store.merge("t", spark.createDataFrame([("k5", -1, "new"), ("k6", 6, None)], SCHEMA), "id")
    after = files(store)
    assert len(after) == 17 and before.items() <= after.items()


def test_a_rerun_writes_nothing(spark, store):
    batch = spark.createDataFrame([("a", 1, None), ("b", None, "x")], SCHEMA)
    store.merge("t", batch, "id")
    versions = store.versions("t")
    assert rows(store.merge("t", batch, "id")) == rows(batch)
    assert store.versions("t") == versions


def test_a_written_table_can_be_merged_into_and_replaced(spark, store):
    store.write("t", spark.createDataFrame([("a", 1, "x"), (None, 2, "no key")], SCHEMA))
    merged = store.merge("t", spark.createDataFrame([("a", 3, "y")], SCHEMA), "id")
    assert rows(merged) == rows(spark.createDataFrame([("a", 3, "y"), (None, 2, "no key")], SCHEMA))
    assert store.write("t", merged.where("n = 2")).count() == 1 and store.read("t").count() == 1


def test_removal_writes_only_the_buckets_that_lose_rows(spark, store):
    batch = spark.range(40).selectExpr("id AS key", "id * 2 AS value")
    store.merge("numbers", batch, "key", buckets=32)
    before = store._layout(store.location("numbers"))["folders"]
    assert store.remove("numbers", batch.where("key < 0"), "key").count() == 40 and len(store.versions("numbers")) == 1
    left = store.remove("numbers", batch.where("key in (3, 4)"), "key")
    assert sorted(r.key for r in left.collect()) == [k for k in range(40) if k not in (3, 4)]
    after = store._layout(store.location("numbers"))["folders"]
    assert sum(before[b] != after.get(b) for b in before) in (1, 2)
    assert store.remove("numbers", batch, "key").count() == 0
