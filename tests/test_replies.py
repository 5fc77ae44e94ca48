"""Reply threads and deletions. All pages and texts are made up for the tests."""

import datetime as dt

from chorus.operators import deletions as D
from chorus.operators import replies as Y
from chorus.plans import jobs
from chorus.schemas import COMMENTS, REPLIES
from chorus.sources import pages as P
from tests.conftest import table_root
from tests.pagegen import comment_body as body
from tests.pagegen import comment_item, page, pages_df, reply_item


def test_threads_count_as_a_whole_and_the_last_fetch_wins(spark):
    rows = [
        page("c1", 0, body([reply_item("r1", " old\n text ", likes=None), reply_item("r2", "　")], "n")),
        page("c1", 1, body([reply_item("r3")]), token="n"),
        page("c1", 1, body([reply_item("r3")]), token="n"),  # landed twice
        page("c1", 0, body([reply_item("r1", "new text", likes=4)]), run_id=2, minute=9),
        page("c2", 0, body([reply_item("r4")], "n")), page("c2", 1, error="HttpError 500", token="n"),
        page("c3", 0, body([reply_item("r5"), reply_item(None)])),
        page("c4", 0, body([])),
    ]
    got = {r.reply_id: (r.comment_id, r.reply_text, r.like_count) for r in Y.reply_batch(pages_df(spark, rows)).collect()}
    assert got == {"r1": ("c1", "new text", 4), "r2": ("c1", "", 0), "r3": ("c1", "well said", 0)}
    errors = {r.subject: (r.reason, r.page_no) for r in Y.reply_fetch_errors(pages_df(spark, rows)).collect()}
    assert errors == {"c2": ("HttpError 500", 1), "c3": ("missing reply id", 0)}
    assert Y.reply_batch(pages_df(spark, [])).count() == 0


def test_ingested_replies_are_scored_like_comments_and_stay_on_a_rerun(spark):
    rows = jobs.ingest_replies(spark, table_root("odd"))
    assert rows.columns == REPLIES.names
    got = rows.toPandas()
    assert len(got) and got.reply_id.is_unique
    assert (got.is_valid == (got.reply_text != "")).all() and (got.sentiment_label.isna() == (got.reply_text == "")).all()
    assert (got.groupby("reply_text").sentiment_score.nunique() <= 1).all()


def _comment(cid, label, video="v", valid=1):
    return (cid, video, "@a", "text", 0, None, label, 0.9, None, valid)


def _reply(rid, cid, label, author="@b", video="v", valid=1):
    return (rid, cid, video, author, "text", 0, None, label, 0.9, valid)


def test_contested_threads(spark):
    comments = spark.createDataFrame([
        _comment("up", "POSITIVE"), _comment("down", "NEGATIVE"), _comment("even", "POSITIVE"), _comment("void", "POSITIVE", valid=0),
        _comment("odd", None)], COMMENTS)
    replies = spark.createDataFrame([
        _reply("1", "up", "NEGATIVE"), _reply("2", "up", "NEGATIVE", None), _reply("3", "up", "POSITIVE", "@c"),
        _reply("4", "down", "POSITIVE"), _reply("5", "even", "NEGATIVE"), _reply("6", "even", None),
        _reply("7", "void", "NEGATIVE"), _reply("8", "odd", "NEGATIVE"), _reply("9", "up", "POSITIVE", valid=0),
        _reply("10", "gone", "NEGATIVE", video=None), _reply("11", "far", "POSITIVE", video="w")], REPLIES)
    got = {r.video_id: tuple(r)[1:] for r in Y.reply_sentiment_by_video(replies, comments).collect()}
    assert got == {"v": (8, 2, 5, 2 / 8, 2 / 4, 2), "w": (1, 1, 1, 1.0, None, 0)}


def _deleted(spark, rows, stored):
    parsed = P.parse_comment_pages(pages_df(spark, rows))
    decided = D.deciding_fetches(parsed)
    stored = spark.createDataFrame(stored, "id string, request_id string, published_at timestamp")
    judged = D.judged_rows(stored, parsed, lambda x: x["snippet"]["topLevelComment"]["id"], decided)
    counts = {r.request_id: tuple(r)[1:] for r in D.deletion_counts(judged, decided).collect()}
    return {r.id for r in judged.where("deleted").collect()}, counts


def test_deletions_follow_the_last_complete_fetch(spark):
    items = lambda *ids: [comment_item(i) for i in ids]
    old, new = dt.datetime(2026, 2, 1), dt.datetime(2026, 3, 2)
    rows = [
        page("v", 0, body(items("a", "b", "c"))),
        page("v", 0, body(items("a"), "n"), run_id=2, minute=50), page("v", 1, body(items("d")), run_id=2, minute=51, token="n"),
        page("v", 0, body(items("a"), "n"), run_id=3, minute=90),  # its next page is missing
        page("elsewhere", 0, body(items("c"), "n"), run_id=3, minute=95),
        page("gap", 0, body(items("x"), "n")), page("gap", 2, body(items("y"))),
        page("no-body", 0), page("no-id", 0, body([comment_item(None)])), page("failed", 0, error="HttpError 500"),
        page("empty", 0, body([])),
    ]
    stored = [("a", "v", old), ("b", "v", old), ("c", "v", old), ("d", "v", None), ("late", "v", new), ("undated", "v", None),
              ("x", "gap", old), ("z", "gap", old)]
    gone, counts = _deleted(spark, rows, stored)
    assert gone == {"b", "undated"}
    assert counts == {"v": (2, 6, 2), "empty": (1, 0, 0)}


def test_purge_reports_every_judged_request(spark):
    got = jobs.purge_deleted_comments(spark, table_root("odd")).toPandas()
    assert set(got.source) == {"comment", "reply"} and not got.duplicated(["source", "request_id"]).any()
    assert (got.deleted <= got.rows_before).all()
