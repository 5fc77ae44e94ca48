"""Per-video and per-channel sentiment summaries and the reports built on them.

Buckets use exact labels: ``POSITIVE`` is positive, ``NEGATIVE`` is negative and every other
value, NULL, ``NEUTRAL`` and ``positive`` included, is neutral. The mean score skips NULL and NaN.
Shares are unrounded fractions. Channel shares are pooled (a ratio of sums), never a mean of video
shares.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chorus.functions.report import report_sentence
from chorus.schemas import CHANNEL_SUMMARY, VIDEO_SUMMARY

POSITIVE = "POSITIVE"
NEGATIVE = "NEGATIVE"


def is_pos(label: Column | str = "sentiment_label") -> Column:
    c = F.col(label) if isinstance(label, str) else label
    return F.coalesce(c == POSITIVE, F.lit(False))


def is_neg(label: Column | str = "sentiment_label") -> Column:
    c = F.col(label) if isinstance(label, str) else label
    return F.coalesce(c == NEGATIVE, F.lit(False))


def score_or_null(score: Column | str = "sentiment_score") -> Column:
    """The score with NaN turned into NULL, so averages skip both."""
    c = F.col(score) if isinstance(score, str) else score
    return F.when(~F.isnan(c), c)


def share(part: Column | str, whole: Column | str) -> Column:
    """``part / whole`` as a double; NULL when ``whole`` is 0 or NULL."""
    p = F.col(part) if isinstance(part, str) else part
    w = F.col(whole) if isinstance(whole, str) else whole
    return F.try_divide(p.cast("double"), w.cast("double"))


def valid_comments(comments: DataFrame) -> DataFrame:
    """Comments flagged valid (``is_valid = 1``)."""
    return comments.where(F.col("is_valid") == 1)


def sentiment_counts() -> list[Column]:
    """Aggregate expressions shared by every sentiment roll-up."""
    return [
        F.count(F.lit(1)).alias("total_comments"),
        F.count_if(is_pos()).alias("pos_count"),
        F.count_if(is_neg()).alias("neg_count"),
        F.count_if(~is_pos() & ~is_neg()).alias("neu_count"),
    ]


def video_summary(comments: DataFrame, videos: DataFrame) -> DataFrame:
    """One row per video with at least one valid comment, channel and title attached.

    Aggregates before joining, so the join sees one row per video; the aggregate output is already
    hash-partitioned by ``video_id``, so only ``videos`` is shuffled for the join.
    """
    valid = valid_comments(comments).where(F.col("video_id").isNotNull())
    agg = valid.groupBy("video_id").agg(
        *sentiment_counts(),
        F.avg(score_or_null()).alias("avg_sentiment_score"),
    )
    agg = agg.select(
        "video_id", "total_comments", "pos_count", "neg_count", "neu_count", "avg_sentiment_score",
        share("pos_count", "total_comments").alias("pos_pct"),
        share("neg_count", "total_comments").alias("neg_pct"),
        share("neu_count", "total_comments").alias("neu_pct"),
    )
    meta = videos.select("video_id", "channel_id", "video_title").where(F.col("video_id").isNotNull())
    out = agg.join(meta, "video_id", "left")
    return out.select(*[F.col(f.name).cast(f.dataType) for f in VIDEO_SUMMARY.fields])


def channel_summary(summary: DataFrame) -> DataFrame:
    """Pooled counts and shares per channel, summed from the video summary; a NULL
    ``channel_id`` (unstored videos, or videos without a channel) is its own group."""
    agg = summary.groupBy("channel_id").agg(
        F.sum("total_comments").alias("total_comments"),
        F.sum("pos_count").alias("pos_count"),
        F.sum("neg_count").alias("neg_count"),
        F.sum("neu_count").alias("neu_count"),
    )
    out = agg.select(
        "channel_id", "total_comments", "pos_count", "neg_count", "neu_count",
        share("pos_count", "total_comments").alias("pos_pct"),
        share("neg_count", "total_comments").alias("neg_pct"),
        share("neu_count", "total_comments").alias("neu_pct"),
    )
    return out.select(*[F.col(f.name).cast(f.dataType) for f in CHANNEL_SUMMARY.fields])


def channel_report(channels: DataFrame, ch_summary: DataFrame) -> DataFrame:
    """One sentence per stored channel, with that channel's own figures (joined by id)."""
    s = ch_summary.where(F.col("channel_id").isNotNull()).alias("s")
    c = channels.alias("c")
    joined = c.join(s, F.col("c.channel_id") == F.col("s.channel_id"), "left")
    return joined.select(
        F.col("c.channel_id").alias("channel_id"),
        report_sentence(F.col("c.channel_title"), F.col("c.channel_id"),
                        F.col("s.total_comments"), F.col("s.pos_pct"), F.col("s.neg_pct"),
                        F.col("s.neu_pct")).alias("report"),
    )


def ordered_summary(summary: DataFrame) -> DataFrame:
    """Summary rows in binary ``video_id`` order, as exported."""
    return summary.orderBy("video_id")
