"""The words of comments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chorus.operators.summaries import NEGATIVE, POSITIVE, is_neg, is_pos, valid_comments

#: A letter or decimal digit, then letters, marks and decimal digits.
TERM = r"[\p{L}\p{Nd}][\p{L}\p{M}\p{Nd}]*"


def text_terms(text: Column | str) -> Column:
    """The terms of a text in lower case, in order, repeats included."""
    return F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0))


def complaint_terms(comments: DataFrame, videos: DataFrame, k: int = 20) -> DataFrame:
    """Per channel, the ``k`` terms that set its negative comments apart from its positive ones.

    ``gap`` is the share of negative comments that hold a term less the share of positive ones. Ranks
    compare gaps as whole numbers over the channel's common denominator, so equal fractions tie.
    """
    labelled = valid_comments(comments).where(F.col("sentiment_label").isin(POSITIVE, NEGATIVE)).select(
        "video_id", "sentiment_label", F.array_distinct(text_terms("comment_text")).alias("terms"))
    rows = labelled.join(videos.select("video_id", "channel_id").where(F.col("channel_id").isNotNull()), "video_id")
    totals = rows.groupBy("channel_id").agg(F.count_if(is_neg()).alias("_neg"), F.count_if(is_pos()).alias("_pos"))
    per_term = rows.select("channel_id", "sentiment_label", F.explode("terms").alias("term")).groupBy("channel_id", "term").agg(
        F.count_if(is_neg()).alias("neg_comments"), F.count_if(is_pos()).alias("pos_comments"))
    # A channel without one of the labels has no such difference.
    rows = per_term.join(totals.where("_neg > 0 and _pos > 0"), "channel_id")
    whole = lambda name: F.col(name).cast("decimal(19,0)")
    rows = rows.withColumn("_gap", whole("neg_comments") * whole("_pos") - whole("pos_comments") * whole("_neg")).where("_gap > 0")
    rank = F.row_number().over(Window.partitionBy("channel_id").orderBy(F.desc("_gap"), "term"))
    gap = F.col("neg_comments") / F.col("_neg") - F.col("pos_comments") / F.col("_pos")
    return rows.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "channel_id", "rank", "term", "neg_comments", "pos_comments", gap.alias("gap"))
