"""Bursts of comments under a video, found from counts per stretch of time.

Comments less than ``GAP_HOURS`` apart belong together, so all comments of one stretch of that length do. They are
counted per video, stretch and author first, in batch or as a stream; only the stretches, a few rows even for
the busiest video, are then put in order and joined into bursts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chorus.functions.calendar import window_start
from chorus.operators.summaries import is_neg, share, valid_comments

GAP_HOURS = 6
PART_KEY = ["video_id", "stretch", "author_name"]


def burst_parts(comments: DataFrame) -> DataFrame:
    """Comments per video, stretch and author: first and last, how many, and how many negative ones."""
    rows = valid_comments(comments).where("video_id is not null and published_at is not null")
    return rows.groupBy("video_id", window_start("published_at", GAP_HOURS * 3600).alias("stretch"), "author_name").agg(
        F.min("published_at").alias("first_at"), F.max("published_at").alias("last_at"),
        F.count(F.lit(1)).alias("comments"), F.count_if(is_neg()).alias("negative"))


def bursts(parts: DataFrame) -> DataFrame:
    """``video_id, started_at, ended_at, comments, authors, neg_pct`` of each burst."""
    stretches = parts.groupBy("video_id", "stretch").agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
    in_order = Window.partitionBy("video_id").orderBy("stretch")
    quiet = F.unix_micros("first_at") - F.unix_micros(F.lag("last_at").over(in_order))
    starts = stretches.withColumn("started_at", F.when(F.coalesce(quiet, F.lit(1 << 62)) >= GAP_HOURS * 3_600_000_000, F.col("first_at")))
    starts = starts.withColumn("started_at", F.last("started_at", ignorenulls=True).over(in_order))
    rows = parts.join(starts.select("video_id", "stretch", "started_at"), ["video_id", "stretch"])
    found = rows.groupBy("video_id", "started_at").agg(
        F.max("last_at").alias("ended_at"), F.sum("comments").alias("comments"),
        F.count_distinct("author_name").alias("authors"), F.sum("negative").alias("_negative"))
    return found.select("video_id", "started_at", "ended_at", "comments", "authors", share("_negative", "comments").alias("neg_pct"))
