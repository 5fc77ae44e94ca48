import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from chorus.operators import reach
from chorus.operators.activity import video_comment_velocity
from chorus.operators.bursts import burst_parts, bursts
from chorus.operators.periods import sentiment_periods, split_days
from chorus.schemas import COMMENTS
from chorus.session import new_run_dir
from chorus.sources.tables import Tables
from chorus.streaming.monitors import stream_comment_bursts
from tests.conftest import table_root

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def made_comments(spark, rows):
    """Stored comments from ``(video_id, hours since T0, author, label)``, made up for these tests."""
    return spark.createDataFrame([(f"c{i}", v, author, "text", 0, None if hours is None else T0 + dt.timedelta(hours=hours),
                                   label, 0.9, None, 1) for i, (v, hours, author, label) in enumerate(rows)], COMMENTS)


def test_bursts_equal_a_walk_over_each_video(spark):
    draw = random.Random(5)
    rows = [(f"v{draw.randrange(4)}", draw.choice([None, *(draw.random() * 400 for _ in range(9))]), draw.choice(["a", "b", "c", None]),
             draw.choice(["POSITIVE", "NEGATIVE", None])) for _ in range(300)]
    want = []
    for video in {r[0] for r in rows}:
        group = []
        for row in [*sorted((r for r in rows if r[0] == video and r[1] is not None), key=lambda r: r[1]), (video, 1e6, None, None)]:
            if group and row[1] - group[-1][1] >= 6:
                want.append((video, round(group[0][1], 3), round(group[-1][1], 3), len(group), len({r[2] for r in group} - {None}),
                             sum(r[3] == "NEGATIVE" for r in group) / len(group)))
                group = []
            group.append(row)
    hours = lambda t: round((t.astimezone(dt.timezone.utc) - T0) / dt.timedelta(hours=1), 3)
    found = [(r.video_id, hours(r.started_at), hours(r.ended_at), r.comments, r.authors, r.neg_pct)
             for r in bursts(burst_parts(made_comments(spark, rows))).collect()]
    assert sorted(found) == sorted(want) and len(want) > 20


def test_bursts_are_the_same_as_a_stream(spark):
    root, out = new_run_dir(spark, "test"), new_run_dir(spark, "test")
    comments = Tables(spark, table_root("sf0.001")).comments
    comments.repartition(5, F.hash("comment_id")).write.parquet(f"{root}/comments")
    streamed = stream_comment_bursts(spark, root, out, max_files=2)
    batch = bursts(burst_parts(comments))
    assert batch.count() > 50 and streamed.exceptAll(batch).isEmpty() and batch.exceptAll(streamed).isEmpty()


def test_active_authors_equal_exact_counts(spark):
    t = Tables(spark, table_root("sf0.01"))
    daily = reach.daily_audience(t.comments, t.videos).persist()
    rows = reach.active_audience(daily).toPandas()
    known = t.comments.join(t.videos.select("video_id", "channel_id"), "video_id").where(
        "author_name is not null and published_at is not null and channel_id is not null").select(
        "channel_id", "author_name", F.to_date("published_at").alias("day")).toPandas()
    for channel, group in rows.groupby("channel_id"):
        own = known[known.channel_id == channel]
        assert len(group) == (own.day.max() - own.day.min()).days + 1 and group.comments.sum() == len(own)
        for r in group.sample(min(len(group), 15), random_state=1).itertuples():
            for days in (1, 7, 28):
                recent = own[(own.day <= r.day) & (own.day > r.day - dt.timedelta(days=days))]
                assert getattr(r, f"active_{days}d") == recent.author_name.nunique()
    one, other = known.channel_id.value_counts().index[:2]
    both = set(known[known.channel_id == one].author_name) & set(known[known.channel_id == other].author_name)
    assert reach.shared_audience(daily, one, other) == len(both)


def test_shifts_are_found_and_steady_days_left_alone():
    draw = np.random.default_rng(3)
    comments = np.full(300, 20)
    steady = draw.binomial(20, 0.7, 300)
    assert split_days(comments, np.full(300, 14)) == [(0, 300)]
    shifted = np.concatenate([steady[:120], draw.binomial(20, 0.3, 180)])
    found = split_days(comments, shifted)
    assert len(found) == 2 and abs(found[0][1] - 120) <= 3
    assert split_days(comments, 20 - shifted) == found


def test_periods_of_a_channel(spark):
    rows = [("v", 24 * day, "a", "POSITIVE" if day < 40 else "NEGATIVE") for day in range(80) for _ in range(3)] + [("w", 0, "a", "NEGATIVE")]
    videos = spark.createDataFrame([("v", "c"), ("w", None)], "video_id string, channel_id string")
    first, second = sentiment_periods(made_comments(spark, rows), videos).orderBy("first_day").collect()
    assert (first.comments, first.pos_pct, first.shift) == (120, 1.0, None) and first.last_day == dt.date(2026, 4, 9)
    assert (second.comments, second.pos_pct, second.shift) == (120, 0.0, -1.0)
