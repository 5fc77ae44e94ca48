"""Channel and video analytics over the store: rankings, dashboards, length profiles, sketches.

Comments are always aggregated per video before they meet ``videos``, so joins see one row per
video and the hot live video is reduced by partial aggregation on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.functions.text import char_length, clean_text, word_count
from chorus.operators.ranking import rank_desc, rank_desc_within, top_k_within
from chorus.operators.summaries import (
    channel_summary, is_neg, is_pos, sentiment_counts, share, valid_comments,
)

LONG_COMMENT_WORDS = 400


def _valid_with_channel(comments: DataFrame, videos: DataFrame, cols: list[str]) -> DataFrame:
    """Valid comments of stored videos with the video's channel (NULL channel kept)."""
    v = videos.select("video_id", "channel_id")
    return valid_comments(comments).select("video_id", *cols).join(v, "video_id", "inner")


def channel_sentiment_ranking(summary: DataFrame, min_comments: int = 100) -> DataFrame:
    """Rank channels by pooled positive share (and negative share), ties sharing a rank."""
    ch = channel_summary(summary).where(F.col("channel_id").isNotNull() & (F.col("total_comments") >= min_comments))
    ch = ch.select("channel_id", "total_comments", "pos_pct", "neg_pct")
    ranked = rank_desc(ch, "pos_pct", "rank")
    ranked = rank_desc(ranked, "neg_pct", "neg_rank")
    return ranked.select("channel_id", "total_comments", "pos_pct", "neg_pct", "rank", "neg_rank")


def top_negative_videos(summary: DataFrame, min_comments: int = 20, k: int = 3) -> DataFrame:
    """Per channel, the ``k`` videos with the highest negative share."""
    s = summary.where((F.col("total_comments") >= min_comments) & F.col("channel_id").isNotNull())
    top = top_k_within(s, ["channel_id"], [F.col("neg_pct").desc(), F.col("neg_count").desc(),
                                           F.col("video_id").asc()], k)
    return top.select("channel_id", F.col("rank").cast("int"), "video_id", "video_title",
                      "total_comments", "neg_count", "neg_pct")


def valid_counts_per_video(comments: DataFrame) -> DataFrame:
    return valid_comments(comments).where(F.col("video_id").isNotNull()).groupBy("video_id").agg(
        F.count(F.lit(1)).alias("valid_comments"))


def video_rank_in_channel(comments: DataFrame, videos: DataFrame) -> DataFrame:
    """Each stored video's valid-comment count, share of its channel and rank in the channel."""
    v = videos.where(F.col("channel_id").isNotNull()).select("video_id", "channel_id")
    per_video = v.join(valid_counts_per_video(comments), "video_id", "left").withColumn(
        "valid_comments", F.coalesce(F.col("valid_comments"), F.lit(0)).cast("bigint"))
    totals = per_video.groupBy("channel_id").agg(F.sum("valid_comments").alias("channel_valid"))
    j = per_video.join(totals, "channel_id")
    ranked = rank_desc_within(j, ["channel_id"], "valid_comments", "rank")
    return ranked.select("video_id", "channel_id", "valid_comments",
                         share("valid_comments", "channel_valid").alias("share"), "rank")


def channel_overview(channels: DataFrame, videos: DataFrame, comments: DataFrame) -> DataFrame:
    """One dashboard row per stored channel."""
    v = videos.where(F.col("channel_id").isNotNull()).select("video_id", "channel_id")
    valid = valid_comments(comments).where(F.col("video_id").isNotNull())
    per_video = valid.groupBy("video_id").agg(*sentiment_counts())
    vj = v.join(per_video, "video_id", "left")
    per_channel = vj.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("videos"),
        F.coalesce(F.sum("total_comments"), F.lit(0)).alias("valid_comments"),
        F.sum("pos_count").alias("pos_count"),
        F.sum("neg_count").alias("neg_count"),
        F.min_by(F.when(F.col("total_comments") > 0, F.col("video_id")),
                 F.struct(F.when(F.col("total_comments") > 0, -F.col("total_comments")).otherwise(F.lit(1)),
                          F.col("video_id"))
                 ).alias("top_video_id"),
    )
    authors = valid.select("video_id", "author_name").where(F.col("author_name").isNotNull()).join(
        v, "video_id").groupBy("channel_id").agg(F.countDistinct("author_name").alias("authors"))
    c = channels.select("channel_id", "channel_title")
    j = c.join(per_channel, "channel_id", "left").join(authors, "channel_id", "left")
    return j.select(
        "channel_id", "channel_title",
        F.coalesce(F.col("videos"), F.lit(0)).cast("bigint").alias("videos"),
        F.coalesce(F.col("valid_comments"), F.lit(0)).cast("bigint").alias("valid_comments"),
        share("pos_count", "valid_comments").alias("pos_pct"),
        share("neg_count", "valid_comments").alias("neg_pct"),
        F.coalesce(F.col("authors"), F.lit(0)).cast("bigint").alias("authors"),
        "top_video_id",
    )


def like_weighted_sentiment(comments: DataFrame) -> DataFrame:
    """Per video, shares where each valid comment weighs one plus its likes."""
    valid = valid_comments(comments).where(F.col("video_id").isNotNull())
    weight = F.lit(1) + F.coalesce(F.col("like_count"), F.lit(0))
    agg = valid.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("valid_comments"),
        F.sum(weight).alias("total_weight"),
        F.sum(F.when(is_pos(), weight).otherwise(0)).alias("_pw"),
        F.sum(F.when(is_neg(), weight).otherwise(0)).alias("_nw"),
    )
    return agg.select("video_id", F.col("valid_comments").cast("bigint"), F.col("total_weight").cast("bigint"),
                      share("_pw", "total_weight").alias("pos_weighted"),
                      share("_nw", "total_weight").alias("neg_weighted"))


def top_liked_comments(comments: DataFrame, k: int = 5) -> DataFrame:
    """Per video, the ``k`` most-liked valid comments."""
    c = valid_comments(comments).where(F.col("video_id").isNotNull() & F.col("like_count").isNotNull())
    c = c.select("video_id", "comment_id", "like_count", "sentiment_label")
    top = top_k_within(c, ["video_id"], [F.col("like_count").desc(), F.col("comment_id").asc()], k)
    return top.select("video_id", F.col("rank").cast("int"), "comment_id", "like_count", "sentiment_label")


def _valid_lengths(comments: DataFrame, videos: DataFrame) -> DataFrame:
    text = clean_text("comment_text")
    # Measured before the join, so that no shuffle carries texts.
    measured = comments.select("video_id", "is_valid", char_length(text).alias("len"), word_count(text).alias("words"))
    return _valid_with_channel(measured, videos, ["len", "words"])


def comment_length_profile(comments: DataFrame, videos: DataFrame) -> DataFrame:
    """Per channel: comment count, mean and max length, and comments past the model window."""
    lens = _valid_lengths(comments, videos)
    return lens.groupBy("channel_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("comments"),
        F.avg("len").alias("avg_chars"),
        F.max("len").cast("bigint").alias("max_chars"),
        F.count_if(F.col("words") > LONG_COMMENT_WORDS).cast("bigint").alias("long_comments"),
    )


def approx_comment_length_quantiles(comments: DataFrame, videos: DataFrame,
                                    accuracy: int = 10000) -> DataFrame:
    """Per channel, approximate 50th, 90th and 99th percentile of valid comment length.

    ``percentile_approx`` keeps a bounded quantile summary per group (rank error about
    ``1 / accuracy`` of the group size) and returns values that occur in the data.
    """
    lens = _valid_lengths(comments, videos)
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy)
    agg = lens.groupBy("channel_id").agg(F.count(F.lit(1)).alias("comments"), q.alias("_q"))
    return agg.select("channel_id", F.col("comments").cast("bigint"),
                      *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def approx_distinct_authors(comments: DataFrame, videos: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per channel, an HLL sketch estimate of distinct authors (relative error about 1%)."""
    j = comments.select("video_id", "author_name").join(videos.select("video_id", "channel_id"), "video_id")
    agg = j.groupBy("channel_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("author_name", lg_k)).alias("authors"),
        F.count(F.lit(1)).alias("comments"),
    )
    return agg.select("channel_id", F.coalesce(F.col("authors"), F.lit(0)).cast("bigint").alias("authors"),
                      F.col("comments").cast("bigint"))


def sampled_sentiment_share(comments: DataFrame, videos: DataFrame, fraction: float = 0.05,
                            seed: int = 20240101) -> DataFrame:
    """Per channel, the positive share of a Bernoulli sample of valid comments, with the exact
    population size. A hash of the comment id picks the sample, so it does not depend on how the rows
    are split. Sampling and counting happen in the same single pass."""
    j = _valid_with_channel(comments, videos, ["comment_id", "sentiment_label"]).where(
        F.col("channel_id").isNotNull())
    picked = F.pmod(F.xxhash64("comment_id", F.lit(seed)), F.lit(1 << 30)) < F.lit(fraction * (1 << 30))
    flagged = j.select("channel_id", "sentiment_label", picked.alias("_s"))
    agg = flagged.groupBy("channel_id").agg(
        F.count_if("_s").alias("sampled"),
        F.count_if(F.col("_s") & is_pos()).alias("_sp"),
        F.count(F.lit(1)).alias("population"),
    )
    return agg.where(F.col("sampled") > 0).select(
        "channel_id", F.col("sampled").cast("bigint"), share("_sp", "sampled").alias("pos_share_est"),
        F.col("population").cast("bigint"))


def video_engagement(comments: DataFrame, videos: DataFrame) -> DataFrame:
    """Per stored video: stored and valid comments, distinct authors of valid comments, likes on
    valid comments (total, mean skipping NULL) and the share of valid comments with any like."""
    valid = F.col("is_valid") == 1
    per_video = comments.where(F.col("video_id").isNotNull()).groupBy("video_id").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_if(valid).alias("valid_comments"),
        F.countDistinct(F.when(valid, F.col("author_name"))).alias("authors"),
        F.sum(F.when(valid, F.coalesce(F.col("like_count"), F.lit(0)))).alias("total_likes"),
        F.avg(F.when(valid, F.col("like_count"))).alias("avg_likes"),
        F.count_if(valid & (F.col("like_count") > 0)).alias("_liked"),
    )
    j = videos.select("video_id", "channel_id").join(per_video, "video_id", "left")
    counts = ["comments", "valid_comments", "authors", "total_likes"]
    return j.select("video_id", "channel_id",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
                    "avg_likes", share("_liked", "valid_comments").alias("liked_share"))
