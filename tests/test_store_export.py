import datetime as dt
import tempfile

from chorus.schemas import CHANNELS
from chorus.sources.store import Store


def test_store_versions_and_empty_reads(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = Store(spark, root)
    empty = store.read("channels")
    assert empty.count() == 0 and empty.schema == CHANNELS
    t = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    store.write("channels", spark.createDataFrame([("UC1", "a", "u", t)], CHANNELS))
    store.write("channels", spark.createDataFrame([("UC2", "b", "u", t), ("UC3", "c", "u", t)], CHANNELS))
    assert len(store.versions("channels")) == 2
    assert sorted(r.channel_id for r in store.read("channels").collect()) == ["UC2", "UC3"]


def test_a_failed_write_does_not_block_the_next_version(spark):
    import os

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = Store(spark, root)
    t = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    store.write("channels", spark.createDataFrame([("UC1", "a", "u", t)], CHANNELS))
    os.makedirs(f"{root}/channels/v0000000002")  # what an interrupted write leaves: no _SUCCESS
    assert len(store.versions("channels")) == 1
    store.write("channels", spark.createDataFrame([("UC2", "b", "u", t)], CHANNELS))
    assert store.versions("channels")[-1].endswith("v0000000003")
    assert [r.channel_id for r in store.read("channels").collect()] == ["UC2"]
