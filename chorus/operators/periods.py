"""Turning points of a channel's sentiment, by cumulative sums over its daily counts."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.functions.calendar import utc_date
from chorus.operators.summaries import NEGATIVE, POSITIVE, is_pos, valid_comments

#: Bound of the largest deviation that chance alone rarely exceeds, in standard deviations of one comment's label.
BOUND = 1.63


def split_days(comments: np.ndarray, positive: np.ndarray, bound: float = BOUND) -> list[tuple[int, int]]:
    """Steady periods ``(first, last + 1)`` of days with these comments and positive ones.

    A period splits after the day up to which its positive comments lie furthest from an even spread, if that is
    further than ``bound`` allows; the earliest such day counts.
    """
    found, waiting = [], [(0, len(comments))]
    while waiting:
        first, end = waiting.pop()
        all_, good = np.cumsum(comments[first:end], dtype=object), np.cumsum(positive[first:end], dtype=object)
        n, k = all_[-1], good[-1]
        away = abs(good * n - all_ * k)  # whole numbers, so that equal distances tie
        most = int(np.argmax(away))
        if away[most] > bound * (k * (n - k) * n) ** 0.5:
            waiting += [(first + most + 1, end), (first, first + most + 1)]
        else:
            found.append((first, end))
    return found


def _periods(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("day")
    comments, positive = days["comments"].to_numpy(), days["positive"].to_numpy()
    rows, before = [], None
    for first, end in split_days(comments, positive):
        n = int(comments[first:end].sum())
        pos_pct = int(positive[first:end].sum()) / n
        rows.append((days["channel_id"].iloc[0], days["day"].iloc[first], days["day"].iloc[end - 1], n, pos_pct,
                     None if before is None else pos_pct - before))
        before = pos_pct
    return pd.DataFrame(rows, columns=["channel_id", "first_day", "last_day", "comments", "pos_pct", "shift"]).astype({"shift": "float64"})


def sentiment_periods(comments: DataFrame, videos: DataFrame) -> DataFrame:
    """Steady periods of each channel's sentiment: ``channel_id, first_day, last_day, comments, pos_pct, shift``.

    Only days with comments labelled positive or negative count. A channel's days, some hundred rows a year
    however busy it is, meet in one task.
    """
    from chorus.session import ship_package

    ship_package(comments.sparkSession)
    rows = valid_comments(comments).where(F.col("sentiment_label").isin(POSITIVE, NEGATIVE) & F.col("published_at").isNotNull())
    per_video = rows.groupBy("video_id", utc_date("published_at").alias("day")).agg(
        F.count(F.lit(1)).alias("comments"), F.count_if(is_pos()).alias("positive"))
    per_day = per_video.join(videos.where("channel_id is not null").select("video_id", "channel_id"), "video_id").groupBy(
        "channel_id", "day").agg(F.sum("comments").alias("comments"), F.sum("positive").alias("positive"))
    return per_day.groupBy("channel_id").applyInPandas(
        _periods, "channel_id string, first_day date, last_day date, comments bigint, pos_pct double, shift double")
