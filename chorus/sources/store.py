"""A versioned Parquet store of named tables.

Each table lives under ``<root>/<name>/``. A write makes a new version folder
``<root>/<name>/v<NNNNNNNNNN>/`` and readers take the newest version holding a ``_SUCCESS``
marker, so a half-written version is never read and the table can be rewritten while an earlier
version is still being read. A store may have a *seed* folder of plain Parquet tables
(``<seed>/<name>.parquet``) that serves reads until the first write of that table.

``merge`` replaces rows by key and ``remove`` takes them out. The first merge deals a table into buckets by a hash of its key; later ones
read and write only the buckets that hold changes. Such a version is a ``layout.json`` that names
the folder of every bucket, most of them written by earlier versions.

This assumes one writer per table at a time. The merge operators are plain DataFrame functions,
so a transactional table format can replace this class without touching them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chorus.operators.upsert import upsert
from chorus.schemas import TABLE_SCHEMAS


class Store:
    def __init__(self, spark: SparkSession, root: str | None, seed: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self.seed = seed.rstrip("/") if seed else None
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    # -- file system helpers -------------------------------------------------------------
    def _fs(self, path: str):
        p = self._Path(path)
        return p.getFileSystem(self._conf), p

    def _exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def _version_dirs(self, name: str) -> list[tuple[str, bool]]:
        """All version folders of a table with whether each is committed, oldest first."""
        if not self.root:
            return []
        base = f"{self.root}/{name}"
        fs, p = self._fs(base)
        if not fs.exists(p):
            return []
        found = []
        for status in fs.listStatus(p):
            leaf = status.getPath().getName()
            if status.isDirectory() and leaf.startswith("v") and leaf[1:].isdigit():
                found.append((leaf, bool(fs.exists(self._Path(status.getPath(), "_SUCCESS")))))
        return [(f"{base}/{v}", ok) for v, ok in sorted(found)]

    def versions(self, name: str) -> list[str]:
        """Committed version folders of a table, oldest first."""
        return [path for path, ok in self._version_dirs(name) if ok]

    def next_version_path(self, name: str) -> str:
        """Folder for the next version; numbers past any folder a failed write left behind."""
        dirs = self._version_dirs(name)
        number = int(dirs[-1][0].rsplit("/v", 1)[1]) + 1 if dirs else 1
        return f"{self.root}/{name}/v{number:010d}"

    def location(self, name: str) -> str | None:
        """Path the current version of a table is read from, or None when it has none."""
        versions = self.versions(name)
        if versions:
            return versions[-1]
        if self.seed:
            for candidate in (f"{self.seed}/{name}.parquet", f"{self.seed}/{name}"):
                if self._exists(candidate):
                    return candidate
        return None

    def _layout(self, path: str | None) -> dict | None:
        """The layout of a version made by a merge; None if its folder holds the rows themselves."""
        if path is None or not self._exists(f"{path}/layout.json"):
            return None
        return json.loads(self.spark.read.text(f"{path}/layout.json", wholetext=True).first()[0])

    def _commit_layout(self, path: str, layout: dict) -> None:
        for leaf, text in (("layout.json", json.dumps(layout)), ("_SUCCESS", "")):
            fs, p = self._fs(f"{path}/{leaf}")
            out = fs.create(p, False)
            out.write(bytearray(text, "utf-8"))
            out.close()

    # -- reads and writes ----------------------------------------------------------------
    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """The current version of a table with its fixed schema; empty when never written.

        Tables without a fixed schema (staging tables) are read with the schema they were written
        with."""
        schema = schema or TABLE_SCHEMAS.get(name)
        path = self.location(name)
        if path is None:
            if schema is None:
                raise KeyError(f"table {name} has never been written and has no fixed schema")
            return self.spark.createDataFrame([], schema)
        layout = self._layout(path)
        if layout:
            return self._read_buckets(layout, layout["folders"], schema)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(path)

    def _read_buckets(self, layout: dict, buckets, schema: StructType | None) -> DataFrame:
        schema = schema or StructType.fromJson(layout["schema"])
        folders = [f"{self.root}/{layout['folders'][b]}" for b in buckets if b in layout["folders"]]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def write(self, name: str, df: DataFrame, schema: StructType | None = None) -> DataFrame:
        """Write ``df`` as the next version of ``name`` and return the version as read back."""
        if not self.root:
            raise RuntimeError("this store has no root folder to write to")
        schema = schema or TABLE_SCHEMAS.get(name) or df.schema
        path = self.next_version_path(name)
        df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields]) \
            .write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(schema).parquet(path)

    def merge(self, name: str, batch: DataFrame, key: str | Sequence[str], buckets: int = 64) -> DataFrame:
        """Replace or add the rows of ``batch`` by ``key`` and return the table as read back.

        Keys must not repeat in the batch, which is read several times and so is best a written table. Rows equal
        to the stored ones are no changes; a batch without changes writes nothing. ``buckets`` counts for a
        table's first merge only: choose it so that one bucket is a comfortable amount of work for one task.
        """
        if not self.root:
            raise RuntimeError("this store has no root folder to write to")
        keys = [key] if isinstance(key, str) else list(key)
        current = self.read(name, TABLE_SCHEMAS.get(name) or batch.schema)
        schema = current.schema
        batch = batch.select([batch[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
        layout = self._layout(self.location(name))
        if layout is None:
            layout = {"buckets": buckets, "schema": schema.jsonValue(), "folders": {}}
            changed = []
            rows = upsert(current, batch, keys)
        else:
            bucket = _bucket(keys, layout["buckets"]).cast("string").alias("bucket")
            touched = [row["bucket"] for row in batch.select(bucket).distinct().collect()]  # one short text per bucket at most
            stored = self._read_buckets(layout, touched, schema)
            news = batch.join(stored, [batch[c].eqNullSafe(stored[c]) for c in schema.names], "left_anti")
            changed = [row["bucket"] for row in news.select(bucket).distinct().collect()]
            if not changed:
                return self.read(name, schema)
            rows = upsert(self._read_buckets(layout, changed, schema), batch.where(bucket.isin(changed)), keys)
        self._write_buckets(name, layout, changed, rows, keys)
        return self.read(name, schema)

    def remove(self, name: str, gone: DataFrame, key: str | Sequence[str]) -> DataFrame:
        """Remove the rows whose ``key`` is in ``gone``, best a written table, and return the table as read back.

        Of a table that was merged, only the buckets that lose rows are written; without such rows nothing is."""
        keys = [key] if isinstance(key, str) else list(key)
        layout, current = self._layout(self.location(name)), self.read(name)
        gone = gone.select(*keys)
        if layout is None:
            return self.write(name, current.join(gone, keys, "left_anti"), current.schema)
        bucket = _bucket(keys, layout["buckets"]).cast("string").alias("bucket")
        touched = [row["bucket"] for row in gone.select(bucket).distinct().collect()]  # one short text per bucket at most
        if not touched:
            return current
        rows = self._read_buckets(layout, touched, current.schema).join(gone, keys, "left_anti").select(current.columns)
        self._write_buckets(name, layout, touched, rows, keys)
        return self.read(name, current.schema)

    def _write_buckets(self, name: str, layout: dict, replaced: Sequence[str], rows: DataFrame, keys: list[str]) -> None:
        """Write a version in which ``rows`` take the place of the buckets ``replaced``."""
        data = f"{name}/merged-{uuid.uuid4().hex}"
        # Rows are dealt by the function that numbers the buckets, so each bucket is one file.
        rows.repartition(layout["buckets"], *keys).withColumn("bucket", _bucket(keys, layout["buckets"])).write.partitionBy(
            "bucket").parquet(f"{self.root}/{data}")
        fs, folder = self._fs(f"{self.root}/{data}")
        written = [status.getPath().getName() for status in fs.listStatus(folder) if status.isDirectory()]
        kept = {b: folder for b, folder in layout["folders"].items() if b not in replaced}
        folders = kept | {leaf.removeprefix("bucket="): f"{data}/{leaf}" for leaf in written if leaf.startswith("bucket=")}
        self._commit_layout(self.next_version_path(name), layout | {"folders": folders})


def _bucket(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.hash(*keys), F.lit(buckets))
