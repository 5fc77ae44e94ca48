"""Streaming monitors: error rates per source, comment items per video and hour, run status.

Each monitor is one streaming aggregation in update mode over de-duplicated rows. Exact repeats
are dropped by a SHA-256 row key, so the de-duplication state holds 32-byte keys rather than page
bodies. There is no watermark: late rows still count in their own window, as the monitors must
give the final result over the whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chorus.functions.calendar import window_start
from chorus.operators import quality as Q
from chorus.operators.bursts import PART_KEY, burst_parts, bursts
from chorus.schemas import COMMENT_BODY, COMMENTS, PAGE_SOURCES, PAGES, RUN_STAGE_ORDER, RUN_STAGES
from chorus.sources.pages import item_count
from chorus.sources.store import Store
from chorus.streaming.common import ChangeLog, row_key, run_to_end, table_stream


def _all_page_streams(spark: SparkSession, root: str, max_files: int | None) -> DataFrame:
    out = None
    for table, source in PAGE_SOURCES.items():
        s = table_stream(spark, root, table, PAGES, max_files).withColumn("source", F.lit(source))
        out = s if out is None else out.unionByName(s)
    return out


def stream_fetch_errors(spark: SparkSession, root: str, out_dir: str, max_files: int | None = None) -> DataFrame:
    """Pages, failed pages and error rate per source and ten-minute window of ``fetched_at``."""
    pages = row_key(_all_page_streams(spark, root, max_files)).dropDuplicates(["source", "_row_key"])
    agg = pages.groupBy("source", window_start("fetched_at", 600).alias("window_start")).agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("error").isNotNull()).alias("failed"),
    )
    log = ChangeLog(out_dir, ["source", "window_start"])
    run_to_end(agg.writeStream.outputMode("update").foreachBatch(log.write_batch), f"{out_dir}/checkpoint")
    cur = log.snapshot(spark, StructType.fromDDL("source string, window_start timestamp, pages bigint, failed bigint"))
    return cur.select("source", "window_start", "pages", "failed",
                      F.try_divide(F.col("failed").cast("double"), F.col("pages")).alias("error_rate"))


def stream_video_comment_counts(spark: SparkSession, root: str, out_dir: str,
                                max_files: int | None = None) -> DataFrame:
    """Comment items received per video and UTC hour of fetching, and the pages they came on.

    The stream counts items per page, so no state row grows with a video; pages are added up at the end."""
    pages = table_stream(spark, root, "comment_pages", PAGES, max_files).where(F.col("error").isNull())
    pages = row_key(pages).dropDuplicates(["_row_key"])
    n = item_count(F.from_json("body", COMMENT_BODY)["items"])
    agg = pages.groupBy(F.col("request_id").alias("video_id"), window_start("fetched_at", 3600).alias("window_start"),
                        "run_id", "page_no").agg(F.sum(n).alias("items"))
    log = ChangeLog(out_dir, ["video_id", "window_start", "run_id", "page_no"])
    run_to_end(agg.writeStream.outputMode("update").foreachBatch(log.write_batch), f"{out_dir}/checkpoint")
    cur = log.snapshot(spark, StructType.fromDDL(
        "video_id string, window_start timestamp, run_id bigint, page_no int, items bigint"))
    per_hour = cur.groupBy("video_id", "window_start").agg(F.sum("items").alias("items"), F.count("*").alias("pages"))
    return per_hour.where(F.col("items") > 0)


def stream_run_monitor(spark: SparkSession, root: str, out_dir: str, max_files: int | None = None) -> DataFrame:
    """Status of every run from its stage log as lines arrive (late or twice)."""
    raw = table_stream(spark, root, "run_stages", RUN_STAGES, max_files)
    logs = Q.normalised_stage_log(raw.dropDuplicates(["run_id", "stage", "ok", "logged_at"]))
    agg = logs.groupBy("run_id").agg(*Q.run_flag_aggregates())
    log = ChangeLog(out_dir, ["run_id"])
    run_to_end(agg.writeStream.outputMode("update").foreachBatch(log.write_batch), f"{out_dir}/checkpoint")
    flags_schema = StructType.fromDDL(
        "run_id bigint, last_logged_at timestamp, "
        + ", ".join(f"done_{s} boolean, false_{s} bigint" for s in RUN_STAGE_ORDER))
    return Q.run_status_from_flags(log.snapshot(spark, flags_schema))


def stream_stalled_runs(spark: SparkSession, root: str, out_dir: str, max_files: int | None = None) -> DataFrame:
    """Runs that fell silent before they were complete, each silence once.

    Call it again as the log grows: it goes on from its checkpoint, and every call writes the alerts that are new
    to ``<out_dir>/alerts/new_alerts``. Lines may come late or twice; a silence that a late line fills is no longer returned."""
    log = ChangeLog(out_dir, ["run_id", "logged_at"])
    times = Q.stage_times(table_stream(spark, root, "run_stages", RUN_STAGES, max_files))
    run_to_end(times.writeStream.outputMode("update").foreachBatch(log.write_batch), f"{out_dir}/checkpoint")
    stalls = Q.stalled_runs(log.snapshot(spark, StructType.fromDDL(
        "run_id bigint, logged_at timestamp, last_place bigint, " + ", ".join(f"done_{s} boolean" for s in RUN_STAGE_ORDER))))
    store = Store(spark, f"{out_dir}/alerts")
    current = store.write("stalls", stalls)
    new = current.join(store.read("sent", current.schema), ["run_id", "stalled_at"], "left_anti").select(current.columns)
    store.merge("sent", store.write("new_alerts", new), ["run_id", "stalled_at"], 1)
    return current


def stream_comment_bursts(spark: SparkSession, root: str, out_dir: str, max_files: int | None = None) -> DataFrame:
    """Bursts of comments per video, in whatever order the stored comments arrive.

    The stream keeps counts per video, stretch of time and author; they are joined into bursts at the end."""
    parts = burst_parts(table_stream(spark, root, "comments", COMMENTS, max_files))
    log = ChangeLog(out_dir, PART_KEY)
    run_to_end(parts.writeStream.outputMode("update").foreachBatch(log.write_batch), f"{out_dir}/checkpoint")
    return bursts(log.snapshot(spark, StructType.fromDDL(
        "video_id string, stretch timestamp, author_name string, first_at timestamp, last_at timestamp, comments bigint, negative bigint")))
