import math

from pyspark.sql import functions as F

from chorus.functions.text import char_length, clean_text
from chorus.operators import audience as U
from chorus.operators import channels as C
from chorus.operators import summaries as S
from chorus.sources.tables import Tables
from tests.conftest import table_root


def _joined(t):
    return t.comments.join(t.videos.select("video_id", "channel_id"), "video_id")


def test_distinct_authors_within_bounds(spark):
    for scale in ("sf0.01", "sf0.1"):
        t = Tables(spark, table_root(scale))
        exact = {r.channel_id: r.n for r in _joined(t).groupBy("channel_id").agg(
            F.countDistinct("author_name").alias("n")).collect()}
        for r in C.approx_distinct_authors(t.comments, t.videos).collect():
            e = exact[r.channel_id]
            assert abs(r.authors - e) <= (2 if e < 40 else 0.05 * e)


def test_length_quantiles_within_one_percent_of_rank(spark):
    t = Tables(spark, table_root("sf0.1"))
    lens = _joined(t).where("is_valid = 1").select("channel_id", char_length(clean_text("comment_text")).alias("len"))
    per_channel = {}
    for r in lens.collect():
        per_channel.setdefault(r.channel_id, []).append(r.len)
    for r in C.approx_comment_length_quantiles(t.comments, t.videos).collect():
        values = sorted(per_channel[r.channel_id])
        n = len(values)
        assert r.comments == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert got in values
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert min(abs(k - target) for k in ranks) <= 0.01 * n


def test_heavy_hitters_complete_and_exact(spark):
    t = Tables(spark, table_root("sf0.1"))
    authored = t.comments.where(F.col("author_name").isNotNull())
    n = authored.count()
    exact = {r.author_name: r["count"] for r in authored.groupBy("author_name").count().collect()}
    got = {r.author_name: r.comments for r in U.approx_top_authors(t.comments).collect()}
    assert {a for a, c in exact.items() if c >= 0.002 * n} <= set(got)
    assert all(exact[a] >= 0.001 * n and abs(c - exact[a]) <= 0.0005 * n for a, c in got.items())


def test_sampled_share_close_for_large_channels(spark):
    t = Tables(spark, table_root("sf0.1"))
    exact = {r.channel_id: (r.total_comments, r.pos_pct)
             for r in S.channel_summary(S.video_summary(t.comments, t.videos)).collect()}
    for r in C.sampled_sentiment_share(t.comments, t.videos).collect():
        total, pos = exact[r.channel_id]
        assert r.population == total and r.sampled <= total
        if total >= 4000:
            # Four standard errors of an independent sample, of the share and of its size.
            assert abs(r.pos_share_est - pos) <= 2 / r.sampled**0.5
            assert abs(r.sampled - 0.05 * total) <= total**0.5
