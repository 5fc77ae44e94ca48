"""Reading the stored and landed tables of a table root with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chorus.sources.store import Store


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the folder ``root`` (``<root>/<name>.parquet`` or a versioned table);
    an empty, typed DataFrame when the table does not exist yet."""
    return Store(spark, None, seed=root).read(name)


class Tables:
    """Lazy accessors for every table of one root, read once per job."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._store = Store(spark, None, seed=root)
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = self._store.read(name)
        return self._cache[name]
