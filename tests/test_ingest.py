"""Channel ids, handles, titles and comment texts in these tests are made up for the tests."""

from pyspark.sql import functions as F

from chorus.operators import ingest as I
from chorus.schemas import CHANNEL_REQUESTS, CHANNELS, COMMENTS, VIDEOS
from chorus.sources import pages as P
from tests.pagegen import (channel_body, comment_body, comment_item, page, pages_df, playlist_body,
                           search_body)


def stored_comments(spark, rows=()):
    return spark.createDataFrame(list(rows), COMMENTS)


def test_items_typed_with_defaults_and_repeats_once(spark):
    body = comment_body([comment_item("c1", likes=None), comment_item("c2", omit=("likeCount", "publishedAt", "textDisplay")),
                         comment_item(None, text="no id")])
    pages = pages_df(spark, [page("v1", 0, body), page("v1", 0, body), page("v1", 1, error="HttpError 403")])
    items = P.comment_items(pages).orderBy("position").collect()
    assert [(r.comment_id, r.like_count, r.comment_text, r.published_at is None) for r in items] == [
        ("c1", 0, "nice video", False), ("c2", 0, None, True), (None, 0, "no id", False)]


def test_failed_fetch_drops_whole_video_but_keeps_stored_rows(spark):
    pages = pages_df(spark, [
        page("v1", 0, comment_body([comment_item("new1")], "t1")),
        page("v1", 1, error="HttpError 500", token="t1"),
        page("v2", 0, comment_body([comment_item("new2")])),
    ])
    stored = stored_comments(spark, [("old1", "v1", "a", "kept", 1, None, "POSITIVE", 0.9, None, 1)])
    merged = I.ingest_comments(stored, I.comment_batch(pages))
    assert sorted(r.comment_id for r in merged.collect()) == ["new2", "old1"]
    errors = I.comment_fetch_errors(pages).collect()
    assert [(e.video_id, e.reason, e.failed_page, e.items_discarded) for e in errors] == [("v1", "HttpError 500", 1, 1)]


def test_missing_id_fails_the_fetch(spark):
    pages = pages_df(spark, [page("v1", 0, comment_body([comment_item("c1"), comment_item(None)]))])
    assert I.comment_batch(pages).count() == 0
    e = I.comment_fetch_errors(pages).collect()[0]
    assert (e.reason, e.failed_page, e.items_discarded) == ("missing comment id", 0, 2)


def test_cap_counts_blank_comments_and_zero_keeps_none(spark):
    body0 = comment_body([comment_item("c0", text=" \n "), comment_item("c1")], "t1")
    body1 = comment_body([comment_item("c2"), comment_item("c3")])
    pages = pages_df(spark, [page("v1", 1, body1, token="t1"), page("v1", 0, body0)])
    rows = {r.comment_id: r for r in I.comment_batch(pages, max_comments=3).collect()}
    assert sorted(rows) == ["c0", "c1", "c2"]
    assert rows["c0"].is_valid == 0 and rows["c0"].comment_text == ""
    assert I.comment_batch(pages, max_comments=0).count() == 0


def test_latest_fetch_wins_and_null_overwrites(spark):
    run1 = page("v1", 0, comment_body([comment_item("c1", author="@before", likes=1)]), run_id=1, minute=0)
    run2 = page("v1", 0, comment_body([comment_item("c1", likes=5, omit=("authorDisplayName",))]), run_id=2, minute=10)
    merged = I.ingest_comments(stored_comments(spark), I.comment_batch(pages_df(spark, [run2, run1]))).collect()
    assert [(r.author_name, r.like_count) for r in merged] == [(None, 5)]


def test_upsert_across_runs(spark):
    stored = stored_comments(spark, [("c1", "v", "a", "x", 0, None, None, None, None, 1),
                                     ("c2", "v", "b", "y", 0, None, None, None, None, 1)])
    pages = pages_df(spark, [page("v", 0, comment_body([comment_item("c2", omit=("authorDisplayName",)), comment_item("c3")]))])
    merged = {r.comment_id: r for r in I.ingest_comments(stored, I.comment_batch(pages)).collect()}
    assert sorted(merged) == ["c1", "c2", "c3"] and merged["c2"].author_name is None


def test_videos_need_an_owner_and_keep_first_n(spark):
    channel_pages = pages_df(spark, [page("UCaaaaaaaaaa", 0, channel_body("UCaaaaaaaaaa", "A", "UUaaaaaaaaaa"))])
    playlist_pages = pages_df(spark, [
        page("UUaaaaaaaaaa", 0, playlist_body([("va", "first", "2026-01-02T00:00:00Z"), ("vb", "second", None)], "p1")),
        page("UUaaaaaaaaaa", 1, playlist_body([("vc", "third", "not a time")]), token="p1"),
        page("UUorphan", 0, playlist_body([("vz", "orphan", None)])),
    ])
    stored = spark.createDataFrame([("vold", "UCx", "t", None, 3, 4, "u")], VIDEOS)
    out = {r.video_id: r for r in I.ingest_videos(stored, I.video_batch(playlist_pages, channel_pages, n_videos=2)).collect()}
    assert sorted(out) == ["va", "vb", "vold"]
    assert out["va"].channel_id == "UCaaaaaaaaaa" and out["vb"].published_at is None
    assert out["va"].video_url == "https://www.youtube.com/watch?v=va" and out["vold"].like_count == 3


def test_channels_upsert_and_errors(spark):
    cp = pages_df(spark, [page("UC1xxxxxxxx", 0, channel_body("UC1xxxxxxxx", "  Padded, title ", "UU1"), minute=1),
                          page("UC1xxxxxxxx", 0, channel_body("UC1xxxxxxxx", "Older", "UU1"), minute=0, run_id=0),
                          page("UC2xxxxxxxx", 0, channel_body(None, None, None)),
                          page("UC3xxxxxxxx", 0, error="HttpError 404")])
    stored = spark.createDataFrame([("UC9xxxxxxxx", "Kept", "u", None)], CHANNELS)
    out = {r.channel_id: r for r in I.ingest_channels(stored, I.channel_batch(cp)).collect()}
    assert out["UC1xxxxxxxx"].channel_title == "  Padded, title " and sorted(out) == ["UC1xxxxxxxx", "UC9xxxxxxxx"]
    errs = sorted((r.subject, r.reason) for r in I.channel_page_errors(cp).collect())
    assert errs == [("UC2xxxxxxxx", "not_found"), ("UC3xxxxxxxx", "HttpError 404")]


def test_resolve_keeps_every_input_with_a_status(spark):
    import datetime as dt
    t = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    reqs = spark.createDataFrame([(1, 7, "UCdirectid1", t), (2, 7, "@known", t), (3, 7, "@nobody", t),
                                  (4, 7, "@broken", t), (5, 7, "@unsearched", t), (6, 7, "@known", t)], CHANNEL_REQUESTS)
    sp = pages_df(spark, [page("known", 0, search_body(["UCtop", "UCsecond"]), run_id=7),
                          page("nobody", 0, search_body([]), run_id=7),
                          page("broken", 0, error="HttpError 500", run_id=7),
                          page("known", 0, search_body(["UCotherrun"]), run_id=8)])
    out = {r.request_id: (r.handle, r.channel_id, r.status) for r in I.resolve_channel_inputs(reqs, sp).collect()}
    assert out == {1: (None, "UCdirectid1", "direct"), 2: ("known", "UCtop", "searched"),
                   3: ("nobody", None, "not_found"), 4: ("broken", None, "failed"),
                   5: ("unsearched", None, "failed"), 6: ("known", "UCtop", "searched")}


def test_ingest_over_odd_rows_has_unique_keys(spark):
    from tests.conftest import table_root
    from chorus.sources.tables import Tables

    t = Tables(spark, table_root("odd"))
    merged = I.ingest_comments(t.comments, I.comment_batch(t.comment_pages))
    dupes = merged.groupBy("comment_id").count().where(F.col("count") > 1).count()
    assert dupes == 0
    assert merged.count() >= t.comments.count()
