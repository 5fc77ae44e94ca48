"""Reply threads: reading them from landed pages and setting them against the comments they answer.

A fetch of a thread counts as a whole: one failed page, or one reply without an id, and it brings
nothing. Threads have no cap. A reply received several times keeps the version fetched last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chorus.functions.text import clean_text
from chorus.operators.ingest import FETCH, LATEST, failed_fetches
from chorus.operators.scoring import score_comments
from chorus.operators.summaries import is_neg, is_pos, share, valid_comments
from chorus.operators.upsert import last_write_wins
from chorus.schemas import REPLIES
from chorus.sources import pages as P


def reply_batch(reply_pages: DataFrame) -> DataFrame:
    """One row per reply id: ``reply_id, comment_id, author_name, reply_text, like_count, published_at``."""
    parsed = P.parse_reply_pages(reply_pages, by_request=True)
    failed = F.max(F.col("error").isNotNull() | F.col("missing_id")).over(Window.partitionBy(*FETCH))
    items = parsed.withColumn("_failed", failed).where(~F.col("_failed")).select(
        "run_id", "fetched_at", "page_no", F.col("request_id").alias("comment_id"), F.posexplode("items").alias("position", "item"))
    rows = items.select(*LATEST, "comment_id", *P.reply_item_columns(F.col("item")))
    rows = rows.withColumn("reply_text", clean_text("reply_text"))
    return last_write_wins(rows, "reply_id", [*LATEST, "comment_id"]).drop(*LATEST)


def reply_rows(batch: DataFrame, comment_videos: DataFrame, scorer) -> DataFrame:
    """A reply batch as rows of the replies table: scored, and with the video of the comment answered.

    ``comment_videos`` holds ``comment_id, video_id``; replies to other comments have no video.
    """
    carry = [c for c in batch.columns if c != "reply_id"]
    scored = score_comments(batch, scorer, text_col="reply_text", key="reply_id", carry=carry)
    return scored.join(comment_videos.select("comment_id", "video_id"), "comment_id", "left").select(*REPLIES.names)


def reply_fetch_errors(reply_pages: DataFrame) -> DataFrame:
    """One row of the errors table per thread fetch that was discarded."""
    failed = failed_fetches(P.parse_reply_pages(reply_pages, by_request=True), "missing reply id")
    return failed.select("run_id", F.lit("reply").alias("stage"), F.col("request_id").alias("subject"), "reason",
                         F.col("failed_page").alias("page_no"))


def reply_sentiment_by_video(replies: DataFrame, comments: DataFrame) -> DataFrame:
    """Per video with valid replies: how they sound next to its comments, and the threads that disagree.

    A thread is ``contested`` if more than half of its replies have the label opposite to its comment's.
    """
    replies = valid_comments(replies).where("video_id is not null")
    per_video = replies.groupBy("video_id").agg(
        F.count("*").alias("replies"), F.countDistinct("author_name").alias("repliers"), F.count_if(is_pos()).alias("_pos"))
    threads = replies.groupBy("video_id", "comment_id").agg(
        F.count("*").alias("_n"), F.count_if(is_pos()).alias("_pos"), F.count_if(is_neg()).alias("_neg"))
    valid = valid_comments(comments)
    answered = threads.join(valid.select("comment_id", "sentiment_label"), "comment_id", "left")
    opposite = F.when(is_pos(), F.col("_neg")).when(is_neg(), F.col("_pos"))
    answered = answered.groupBy("video_id").agg(F.count("*").alias("threads"), F.count_if(opposite * 2 > F.col("_n")).alias("contested"))
    labels = valid.groupBy("video_id").agg(F.count("*").alias("_valid"), F.count_if(is_pos()).alias("_valid_pos"))
    return per_video.join(answered, "video_id").join(labels, "video_id", "left").select(
        "video_id", "replies", "repliers", "threads", share("_pos", "replies").alias("reply_pos_pct"),
        share("_valid_pos", "_valid").alias("comment_pos_pct"), "contested")
