import os
import shutil
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from chorus import compare
from chorus.operators import quality as Q
from chorus.sources.tables import Tables
from chorus.streaming import monitors as SM
from tests.conftest import table_root


def landing_copy(spark, scale, tables, parts=4, seed=11):
    """A landing folder holding ``tables`` split into shuffled files, and the stored tables."""
    src = Tables(spark, table_root(scale))
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in tables:
        getattr(src, name).orderBy(F.rand(seed)).repartition(parts).write.parquet(f"{root}/{name}")
    for name in ("comments", "videos", "channels"):
        getattr(src, name).write.parquet(f"{root}/{name}.parquet")
    return root, src


def folder_tables(spark, *tables):
    """A table root in which each table is a folder ``<name>.parquet`` of several files."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in tables:
        getattr(Tables(spark, table_root("sf0.001")), name).repartition(2).write.parquet(f"{root}/{name}.parquet")
    return root


def test_run_monitor_equals_batch_status(spark):
    root, src = landing_copy(spark, "odd", ["run_stages"], parts=3)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = SM.stream_run_monitor(spark, root, out, max_files=1)
    assert compare.diff(got.toPandas(), Q.run_status(src.run_stages).toPandas()) is None


def _brute_pages(src):
    frames = []
    for table, source in (("search_pages", "search"), ("channel_pages", "channel"),
                          ("playlist_pages", "playlist"), ("comment_pages", "comment")):
        pdf = getattr(src, table).toPandas().drop_duplicates()
        pdf["source"] = source
        frames.append(pdf)
    return pd.concat(frames, ignore_index=True)


def test_fetch_error_windows_equal_brute_force(spark):
    tables = ["search_pages", "channel_pages", "playlist_pages", "comment_pages"]
    root, src = landing_copy(spark, "sf0.01", tables, parts=2)
    got = SM.stream_fetch_errors(spark, root, tempfile.mkdtemp(prefix="run-", dir="/tmp"), max_files=1).toPandas()
    pdf = _brute_pages(src)
    pdf["window_start"] = pdf["fetched_at"].dt.floor("10min")
    want = pdf.groupby(["source", "window_start"]).agg(pages=("request_id", "size"),
                                                       failed=("error", lambda e: int(e.notna().sum()))).reset_index()
    want["error_rate"] = want["failed"] / want["pages"]
    assert compare.diff(got, want[["source", "window_start", "pages", "failed", "error_rate"]]) is None


def test_run_monitor_restarts_on_snapshots(spark):
    root, src = landing_copy(spark, "sf0.1", ["run_stages"], parts=4)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = sorted(f for f in os.listdir(f"{root}/run_stages") if f.endswith(".parquet"))
    hold = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for f in files[1:]:
        shutil.move(f"{root}/run_stages/{f}", f"{hold}/{f}")
    SM.stream_run_monitor(spark, root, out, max_files=1)
    for f in files[1:]:
        shutil.move(f"{hold}/{f}", f"{root}/run_stages/{f}")
    got = SM.stream_run_monitor(spark, root, out, max_files=1)
    assert len(os.listdir(f"{out}/snapshots")) == 2
    assert compare.diff(got.toPandas(), Q.run_status(src.run_stages).toPandas()) is None
