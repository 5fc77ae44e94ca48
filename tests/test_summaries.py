"""Channel ids, handles, titles and comment texts in these tests are made up for the tests."""

from chorus.operators import summaries as S
from chorus.schemas import CHANNELS, COMMENTS, VIDEOS


def comments(spark, rows):
    """rows: (comment_id, video_id, label, score, is_valid)"""
    full = [(c, v, None, "text", 0, None, lab, sc, None, ok) for c, v, lab, sc, ok in rows]
    return spark.createDataFrame(full, COMMENTS)


def videos(spark, rows):
    return spark.createDataFrame([(v, ch, t, None, 0, 0, "u") for v, ch, t in rows], VIDEOS)


def test_mean_is_confidence_and_skips_nan(spark):
    c = comments(spark, [("c1", "v1", "POSITIVE", 0.9, 1), ("c2", "v1", "NEGATIVE", 0.7, 1),
                         ("c3", "v2", "POSITIVE", 1.0, 1), ("c4", "v2", "POSITIVE", float("nan"), 1)])
    out = {r.video_id: r for r in S.video_summary(c, videos(spark, [("v1", "ch", "t")])).collect()}
    assert abs(out["v1"].avg_sentiment_score - 0.8) < 1e-12
    assert out["v2"].avg_sentiment_score == 1.0
    assert out["v2"].channel_id is None and out["v2"].video_title is None


def test_channel_shares_are_pooled(spark):
    c = comments(spark, [("a1", "A", "POSITIVE", 0.9, 1), ("b1", "B", "NEGATIVE", 0.9, 1),
                         ("b2", "B", "NEGATIVE", 0.9, 1), ("b3", "B", "NEGATIVE", 0.9, 1)])
    v = videos(spark, [("A", "ch", "a"), ("B", "ch", "b")])
    row = S.channel_summary(S.video_summary(c, v)).collect()[0]
    assert row.pos_pct == 0.25 and row.total_comments == 4


def test_other_labels_are_neutral_and_invalid_rows_ignored(spark):
    c = comments(spark, [("c1", "v", "NEUTRAL", 0.6, 1), ("c2", "v", "positive", 0.6, 1),
                         ("c3", "v", None, None, 1), ("c4", "v", "POSITIVE", 0.9, 0), ("c5", None, "POSITIVE", 0.9, 1)])
    rows = S.video_summary(c, videos(spark, [])).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.total_comments, r.pos_count, r.neg_count, r.neu_count) == (3, 0, 0, 3)
    assert r.neu_pct == 1.0


def test_report_uses_each_channels_own_figures_and_rounds_half_even(spark):
    c = comments(spark, [(f"x{i}", "v1", "POSITIVE" if i == 0 else "NEGATIVE", 0.9, 1) for i in range(16)])
    v = videos(spark, [("v1", "UC1", "t")])
    ch = spark.createDataFrame([("UC1", "First, \"quoted\"", "u", None), ("UC2", None, "u", None)], CHANNELS)
    out = {r.channel_id: r.report for r in S.channel_report(ch, S.channel_summary(S.video_summary(c, v))).collect()}
    assert out["UC1"] == ("Analyzed channel 'First, \"quoted\"' (UC1). Total comments: 16, "
                          "Positive: 6.2%, Negative: 93.8%, Neutral: 0.0%.")
    assert out["UC2"] == "Analyzed channel '' (UC2). No comments found for the latest videos."


def test_sample_arithmetic(spark):
    positives = [302, 275, 227, 279, 238, 250, 194, 179, 254, 217]
    rows = []
    for v, p in enumerate(positives):
        rows += [(f"{v}-{i}", f"v{v}", "POSITIVE" if i < p else "NEGATIVE", 0.9, 1) for i in range(500)]
    vids = videos(spark, [(f"v{v}", "UC", "t") for v in range(10)])
    ch = spark.createDataFrame([("UC", "T", "u", None)], CHANNELS)
    summary = S.video_summary(comments(spark, rows), vids)
    report = S.channel_report(ch, S.channel_summary(summary)).collect()[0].report
    assert report.endswith("Total comments: 5000, Positive: 48.3%, Negative: 51.7%, Neutral: 0.0%.")


def test_empty_summary_is_typed(spark):
    out = S.video_summary(comments(spark, [("c", "v", None, None, 0)]), videos(spark, []))
    assert out.count() == 0
    assert [f.name for f in out.schema.fields][:2] == ["video_id", "total_comments"]
