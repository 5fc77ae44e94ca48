"""Author-level analytics: prolific and cross-channel authors, spam texts, audience overlap.

Author names compare exactly (case, white space and Unicode as stored).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chorus.functions.calendar import utc_month
from chorus.functions.text import clean_text
from chorus.operators.summaries import is_neg, is_pos, score_or_null, share, valid_comments
from chorus.session import checkpoint


def _authored(comments: DataFrame) -> DataFrame:
    return comments.where(F.col("author_name").isNotNull())


def prolific_authors(comments: DataFrame, videos: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` authors with the most stored comments, with their reach.

    Authors are aggregated first; the top ``k`` is a distributed take-ordered (each partition
    keeps its own best ``k``), so no task sees more than ``k`` rows per partition.
    """
    c = _authored(comments).select("author_name", "video_id", "published_at")
    v = videos.select("video_id", "channel_id").where(F.col("video_id").isNotNull())
    j = c.join(v, "video_id", "left")
    per_author = j.groupBy("author_name").agg(
        F.count(F.lit(1)).alias("comments"),
        F.countDistinct("video_id").alias("videos"),
        F.countDistinct("channel_id").alias("channels"),
        F.min("published_at").alias("first_at"),
        F.max("published_at").alias("last_at"),
    )
    top = per_author.orderBy(F.col("comments").desc(), F.col("author_name").asc()).limit(k)
    # The window below sees only the k rows left after the limit.
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("comments").desc(), F.col("author_name").asc())))
    return ranked.select(F.col("rank").cast("int"), "author_name", F.col("comments").cast("bigint"),
                         F.col("videos").cast("bigint"), F.col("channels").cast("bigint"), "first_at", "last_at")


def cross_channel_authors(comments: DataFrame, videos: DataFrame) -> DataFrame:
    """Authors commenting under two or more channels."""
    c = _authored(comments).select("author_name", "video_id", "is_valid", "sentiment_label")
    v = videos.select("video_id", "channel_id").where(F.col("channel_id").isNotNull())
    j = c.join(v, "video_id")
    agg = j.groupBy("author_name").agg(
        F.countDistinct("channel_id").alias("channels"),
        F.count(F.lit(1)).alias("comments"),
        F.count_if(F.col("is_valid") == 1).alias("valid_comments"),
        F.count_if((F.col("is_valid") == 1) & is_neg()).alias("_neg"),
    )
    return agg.where(F.col("channels") >= 2).select(
        "author_name", F.col("channels").cast("bigint"), F.col("comments").cast("bigint"),
        F.col("valid_comments").cast("bigint"), share("_neg", "valid_comments").alias("neg_share"))


def author_sentiment_profile(comments: DataFrame, min_comments: int = 5) -> DataFrame:
    """Per author with at least ``min_comments`` valid comments: shares and mean confidence."""
    c = _authored(valid_comments(comments))
    agg = c.groupBy("author_name").agg(
        F.count(F.lit(1)).alias("valid_comments"),
        F.count_if(is_pos()).alias("_p"),
        F.count_if(is_neg()).alias("_n"),
        F.avg(score_or_null()).alias("avg_sentiment_score"),
    )
    return agg.where(F.col("valid_comments") >= min_comments).select(
        "author_name", F.col("valid_comments").cast("bigint"),
        share("_p", "valid_comments").alias("pos_share"), share("_n", "valid_comments").alias("neg_share"),
        "avg_sentiment_score")


def spam_repeated_texts(comments: DataFrame, min_authors: int = 3) -> DataFrame:
    """Texts (cleaned, lower-cased) posted by at least ``min_authors`` distinct authors.

    Comments are counted by 96 bits of hashes of their text; only texts that qualify are then fetched.
    """
    c = comments.select(F.lower(clean_text("comment_text")).alias("text_key"), "author_name", "video_id").where("text_key <> ''")
    key = ["_hash", "_more"]
    c = c.select("*", F.xxhash64("text_key").alias("_hash"), F.hash("text_key").alias("_more"))
    agg = c.groupBy(*key).agg(
        F.count(F.lit(1)).alias("comments"),
        F.countDistinct("author_name").alias("authors"),
        F.countDistinct("video_id").alias("videos"),
    ).where(F.col("authors") >= min_authors)
    texts = c.select(*key, "text_key").join(agg.select(*key), key, "left_semi").dropDuplicates(key)
    return agg.join(texts, key).select(
        "text_key", F.col("comments").cast("bigint"), F.col("authors").cast("bigint"), F.col("videos").cast("bigint"))


def approx_top_authors(comments: DataFrame, support: float = 0.002) -> DataFrame:
    """Authors who wrote at least ``support`` of all comments with an author.

    Counts per author come from a partial + final hash aggregate, so a hot author is pre-counted
    on every map task; the threshold needs the total, a scalar subquery evaluated once.
    """
    c = _authored(comments)
    per_author = c.groupBy("author_name").agg(F.count(F.lit(1)).alias("comments"))
    total = c.agg(F.count(F.lit(1))).scalar()
    return per_author.where(F.col("comments") >= F.lit(support) * total).select(
        "author_name", F.col("comments").cast("bigint"))


def new_commenters_monthly(comments: DataFrame, videos: DataFrame) -> DataFrame:
    """Per channel and month: active authors, authors new to the channel, returning authors."""
    c = _authored(comments).where(F.col("published_at").isNotNull()).select(
        "author_name", "video_id", utc_month("published_at").alias("month"))
    v = videos.select("video_id", "channel_id").where(F.col("channel_id").isNotNull())
    j = c.join(v, "video_id").select("channel_id", "author_name", "month")
    active = j.groupBy("channel_id", "month", "author_name").agg(F.lit(1).alias("_one"))
    first = active.groupBy("channel_id", "author_name").agg(F.min("month").alias("first_month"))
    marked = active.join(first, ["channel_id", "author_name"]).withColumn(
        "_new", F.col("month") == F.col("first_month"))
    agg = marked.groupBy("channel_id", "month").agg(
        F.count(F.lit(1)).alias("active_authors"), F.count_if("_new").alias("new_authors"))
    return agg.select("channel_id", "month", F.col("active_authors").cast("bigint"),
                      F.col("new_authors").cast("bigint"),
                      (F.col("active_authors") - F.col("new_authors")).cast("bigint").alias("returning_authors"))


# -- audience overlap ----------------------------------------------------------------------

def shared_audience_channels(comments: DataFrame, videos: DataFrame, min_shared: int = 2) -> DataFrame:
    """Channel pairs sharing at least ``min_shared`` authors, with the Jaccard overlap.

    Distinct (author, channel) memberships of authors under two or more channels are joined to
    themselves by author; the pairs are counted on the map side before they are shuffled. As the result
    is grouped by pair, adaptive execution may split an author with very many channels. The largest
    channel's audience is never dropped or sampled.
    """
    c = _authored(comments).select("author_name", "video_id")
    v = videos.select("video_id", "channel_id").where(F.col("channel_id").isNotNull())
    # Distinct memberships feed several computations; a reliable checkpoint computes them once.
    members = checkpoint(comments.sparkSession, c.join(v, "video_id").select("author_name", "channel_id").distinct())
    sizes = members.groupBy("channel_id").agg(F.count(F.lit(1)).alias("authors"))
    several = members.groupBy("author_name").agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") >= 2)
    shared = members.join(several, "author_name", "left_semi")
    pairs = shared.withColumnRenamed("channel_id", "channel_a").join(
        shared.withColumnRenamed("channel_id", "channel_b"), "author_name").where("channel_a < channel_b")
    pairs = pairs.groupBy("channel_a", "channel_b").agg(F.count(F.lit(1)).alias("shared_authors"))
    pairs = pairs.where(F.col("shared_authors") >= min_shared)
    sa = sizes.select(F.col("channel_id").alias("channel_a"), F.col("authors").alias("_na"))
    sb = sizes.select(F.col("channel_id").alias("channel_b"), F.col("authors").alias("_nb"))
    j = pairs.join(sa, "channel_a").join(sb, "channel_b")
    union = F.col("_na") + F.col("_nb") - F.col("shared_authors")
    return j.select("channel_a", "channel_b", F.col("shared_authors").cast("bigint"),
                    share("shared_authors", union).alias("jaccard"))
