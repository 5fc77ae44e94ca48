"""How many people comment under a channel, from sketches stored per day.

A day's sketch holds the smallest hashes of its authors, 4,096 at most. Sketches can be merged, so one pass over the
comments answers any later period, and an author who comes back counts once. Numbers below 4,096 are exact but for
collisions; above, the standard error is 1.6%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chorus.functions.calendar import utc_date

#: Base-2 logarithm of the hashes that a sketch keeps.
SKETCH_SIZE = 12


def daily_audience(comments: DataFrame, videos: DataFrame) -> DataFrame:
    """``channel_id, day, comments, authors``: comments of known author and time, and a sketch of the authors."""
    rows = comments.where("author_name is not null and published_at is not null and video_id is not null")
    per_video = rows.groupBy("video_id", utc_date("published_at").alias("day")).agg(
        F.count(F.lit(1)).alias("comments"), F.theta_sketch_agg("author_name", SKETCH_SIZE).alias("authors"))
    owned = videos.where("channel_id is not null").select("video_id", "channel_id")
    return per_video.join(owned, "video_id").groupBy("channel_id", "day").agg(
        F.sum("comments").alias("comments"), F.theta_union_agg("authors", SKETCH_SIZE).alias("authors"))


def active_audience(daily: DataFrame, periods: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Authors active in the days up to each day, from a channel's first day to its last.

    ``daily`` is a stored table of ``daily_audience``; the comments are not read again.
    """
    span = daily.groupBy("channel_id").agg(F.min("day").alias("_from"), F.max("day").alias("_to"))
    days = span.select("channel_id", F.explode(F.sequence("_from", "_to")).alias("day"))
    rows = days.join(daily, ["channel_id", "day"], "left")
    until = Window.partitionBy("channel_id").orderBy("day")
    active = [F.coalesce(F.theta_sketch_estimate(F.theta_union_agg("authors", SKETCH_SIZE).over(until.rowsBetween(1 - n, 0))), F.lit(0))
              .alias(f"active_{n}d") for n in periods]
    return rows.select("channel_id", "day", F.coalesce("comments", F.lit(0)).alias("comments"), *active)


def shared_audience(daily: DataFrame, one: str, other: str) -> int:
    """About how many authors commented under both channels, from the stored sketches."""
    merged = daily.groupBy("channel_id").agg(F.theta_union_agg("authors", SKETCH_SIZE).alias("authors"))
    pair = [merged.where(F.col("channel_id") == channel).select(F.col("authors").alias(name)) for channel, name in ((one, "a"), (other, "b"))]
    found = pair[0].join(pair[1], F.lit(True)).select(F.theta_sketch_estimate(F.theta_intersection("a", "b"))).first()
    return found[0] if found else 0
