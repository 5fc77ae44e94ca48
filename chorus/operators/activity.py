"""Time-based analytics of valid comments: months, days, hours, bursts and velocity.

Calendar fields are UTC, computed from the instant so the session time zone does not matter.
Day-level windows run over rows already aggregated per (group, day), so a window partition holds
at most one row per calendar day of its group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chorus.functions.calendar import utc_day_number, utc_hour, utc_month
from chorus.operators.summaries import is_neg, score_or_null, sentiment_counts, share, valid_comments

DAY_MICROS = 86_400_000_000


def _timed_valid(comments: DataFrame, videos: DataFrame, cols: list[str], channel_required: bool) -> DataFrame:
    c = valid_comments(comments).where(F.col("published_at").isNotNull()).select("video_id", "published_at", *cols)
    v = videos.select("video_id", "channel_id")
    if channel_required:
        v = v.where(F.col("channel_id").isNotNull())
    return c.join(v, "video_id")


def monthly_channel_sentiment(comments: DataFrame, videos: DataFrame) -> DataFrame:
    """Per channel and UTC month of publication: counts, positive share and mean confidence."""
    j = _timed_valid(comments, videos, ["sentiment_label", "sentiment_score"], False)
    agg = j.groupBy("channel_id", utc_month("published_at").alias("month")).agg(
        *sentiment_counts(), F.avg(score_or_null()).alias("avg_sentiment_score"))
    return agg.select("channel_id", "month", F.col("total_comments").cast("bigint").alias("comments"),
                      F.col("pos_count").cast("bigint"), F.col("neg_count").cast("bigint"),
                      F.col("neu_count").cast("bigint"), share("pos_count", "total_comments").alias("pos_pct"),
                      "avg_sentiment_score")


def daily_comment_volume(comments: DataFrame, videos: DataFrame) -> DataFrame:
    """Per channel and UTC day: valid comments, negative ones, and the trailing 7-day total."""
    j = _timed_valid(comments, videos, ["sentiment_label"], True)
    per_day = j.groupBy("channel_id", utc_day_number("published_at").alias("_d")).agg(
        F.count(F.lit(1)).alias("comments"), F.count_if(is_neg()).alias("negative"))
    w = Window.partitionBy("channel_id").orderBy("_d").rangeBetween(-6, 0)
    out = per_day.withColumn("trailing_7d", F.sum("comments").over(w))
    return out.select("channel_id", F.date_from_unix_date(F.col("_d").cast("int")).alias("day"),
                      F.col("comments").cast("bigint"), F.col("negative").cast("bigint"),
                      F.col("trailing_7d").cast("bigint"))


def hourly_comment_activity(comments: DataFrame, videos: DataFrame) -> DataFrame:
    """Per channel and UTC hour of day: valid comments, share of the channel's, negative share."""
    j = _timed_valid(comments, videos, ["sentiment_label"], False)
    per_hour = j.groupBy("channel_id", utc_hour("published_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("comments"), F.count_if(is_neg()).alias("_neg"))
    totals = per_hour.groupBy("channel_id").agg(F.sum("comments").alias("_total"))
    out = per_hour.join(totals, [per_hour["channel_id"].eqNullSafe(totals["channel_id"])]).drop(totals["channel_id"])
    return out.select("channel_id", F.col("hour").cast("int"), F.col("comments").cast("bigint"),
                      share("comments", "_total").alias("share"), share("_neg", "comments").alias("neg_share"))


def negative_burst_days(comments: DataFrame, min_negative: int = 10, factor: float = 3.0) -> DataFrame:
    """Days on which a video's negative comments reach ``min_negative`` and ``factor`` times the
    mean of its previous seven calendar days (days without rows count as 0)."""
    c = valid_comments(comments).where(F.col("video_id").isNotNull() & F.col("published_at").isNotNull() & is_neg())
    per_day = c.groupBy("video_id", utc_day_number("published_at").alias("_d")).agg(F.count(F.lit(1)).alias("neg"))
    w = Window.partitionBy("video_id").orderBy("_d").rangeBetween(-7, -1)
    out = per_day.withColumn("baseline", F.coalesce(F.sum("neg").over(w), F.lit(0)) / F.lit(7.0))
    out = out.where((F.col("neg") >= min_negative) & (F.col("neg") >= F.lit(factor) * F.col("baseline")))
    return out.select("video_id", F.date_from_unix_date(F.col("_d").cast("int")).alias("day"),
                      F.col("neg").cast("bigint"), F.col("baseline").cast("double"))


def video_comment_velocity(comments: DataFrame, videos: DataFrame) -> DataFrame:
    """Per stored video with a publish time: valid comments within a day and a week of
    publication, early (pre-publication) comments and the first comment at or after it."""
    v = videos.where(F.col("published_at").isNotNull()).select("video_id", F.col("published_at").alias("_vt"))
    c = valid_comments(comments).where(F.col("published_at").isNotNull() & F.col("video_id").isNotNull()).select(
        "video_id", F.col("published_at").alias("_ct"))
    lag = F.unix_micros("_ct") - F.unix_micros("_vt")
    j = c.join(v, "video_id").select("video_id", "_ct", lag.alias("_lag"))
    per_video = j.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("valid_comments"),
        F.count_if((F.col("_lag") >= 0) & (F.col("_lag") < DAY_MICROS)).alias("first_day"),
        F.count_if((F.col("_lag") >= 0) & (F.col("_lag") < 7 * DAY_MICROS)).alias("first_week"),
        F.count_if(F.col("_lag") < 0).alias("early"),
        F.min(F.when(F.col("_lag") >= 0, F.col("_ct"))).alias("first_comment_at"),
    )
    out = v.join(per_video, "video_id", "left")
    counts = ["valid_comments", "first_day", "first_week", "early"]
    return out.select("video_id", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in counts],
                      "first_comment_at")
