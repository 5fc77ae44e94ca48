"""Quality measures of the store against results worked out by hand. All rows are made up for the tests."""

from chorus.operators import quality as Q
from chorus.operators import summaries as S
from chorus.schemas import CHANNELS, COMMENTS, VIDEO_SUMMARY, VIDEOS


def channels(spark, *ids):
    return spark.createDataFrame([(i, "title", "url", None) for i in ids], CHANNELS)


def videos(spark, *rows):
    return spark.createDataFrame([(v, c, "title", None, 0, 0, "url") for v, c in rows], VIDEOS)


def comments(spark, *rows):
    """rows: comment_id, video_id, text, label, score, is_valid"""
    return spark.createDataFrame([(c, v, "@a", text, 0, None, label, score, None, ok) for c, v, text, label, score, ok in rows], COMMENTS)


def test_keys_are_counted_exactly(spark):
    rows = Q.key_integrity(
        channels(spark, "A", "A", "A", "a", None),
        videos(spark, ("v", "A"), ("w", "a "), ("x", None), (None, "B"), ("v", "A")),
        comments(spark, *[(c, v, "t", None, None, 1) for c, v in
                          [("1", "v"), ("1", "v"), ("2", "V"), ("3", None), (None, None), (None, "x"), ("4", "gone")]])).collect()
    got = {r.table_name: (r.rows, r.null_keys, r.duplicate_keys, r.null_parents, r.orphans) for r in rows}
    assert got == {"channels": (5, 1, 2, 0, 0), "videos": (5, 1, 1, 1, 2), "comments": (7, 2, 1, 2, 2)}


def test_keys_of_empty_tables(spark):
    rows = Q.key_integrity(channels(spark), videos(spark), comments(spark)).collect()
    assert sorted(tuple(r) for r in rows) == [(t, 0, 0, 0, 0, 0) for t in ("channels", "comments", "videos")]


def test_coverage_needs_a_label_and_a_number(spark):
    stored = comments(spark, ("1", "v", "t", "POSITIVE", 0.9, 1), ("2", "v", "t", "neutral", 0.0, 1), ("3", None, "", "NEGATIVE", 0.8, 0),
                      ("4", "v", "t", "POSITIVE", float("nan"), 1), ("5", "v", "t", "POSITIVE", None, 1), ("6", "v", "t", None, 0.9, None))
    assert tuple(Q.sentiment_coverage(stored).first()) == (6, 3, 0.5, 4)
    assert tuple(Q.sentiment_coverage(comments(spark)).first()) == (0, 0, None, 0)


def test_capture_counts_texts_that_are_not_blank(spark):
    listed = videos(spark, ("v", "A"), ("w", "A"), ("x", "B"), ("y", None))
    stored = comments(spark, ("1", "v", "good", "POSITIVE", 0.9, 1), ("2", "v", " \n　", "POSITIVE", 0.9, 0), ("3", "w", "bad", None, None, 1),
                      ("4", "w", None, None, None, 0), ("5", "w", "so so", "neutral", None, 1), ("6", "y", "​", None, None, 1),
                      ("7", "gone", "text", "POSITIVE", 0.9, 1), ("8", None, "text", "POSITIVE", 0.9, 1))
    got = {r.channel_id: tuple(r)[1:] for r in Q.capture_quality(listed, stored).collect()}
    assert got == {"A": (2, 5, 3, 2, 2 / 3), "B": (1, 0, 0, 0, None), None: (1, 1, 1, 0, 0.0)}


def test_summary_is_ordered_by_the_bytes_of_the_id(spark):
    ids = ["b", "_x", "B", "-x", "é", "a1", "a", "10", "9", "😀", "￮"]
    rows = spark.createDataFrame([(i, *[None] * 10) for i in ids], VIDEO_SUMMARY).repartition(5)
    assert [r.video_id for r in S.ordered_summary(rows).collect()] == sorted(ids, key=lambda i: i.encode())
