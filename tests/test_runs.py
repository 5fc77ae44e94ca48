"""Runs one by one: acceptance, single updates, sentiment by run, and named runs that start again.

All ids, names and texts are made up.
"""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from chorus import compare
from chorus.operators import ingest as I
from chorus.operators.terms import complaint_terms
from chorus.plans import jobs
from chorus.schemas import COMMENTS
from chorus.sources.store import Store
from chorus.sources.tables import Tables
from tests.conftest import table_root
from tests.pagegen import at, channel_body, comment_body, comment_item, page, pages_df, playlist_body, search_body

REQUESTS = "request_id bigint, run_id bigint, channel_input string, requested_at timestamp"


@pytest.fixture
def named_run(spark, request):
    """A session whose outputs go to one folder for the whole test."""
    spark.conf.set("chorus.run.id", f"{request.node.name}-{uuid.uuid4().hex}")
    yield
    spark.conf.unset("chorus.run.id")


def test_acceptance_names_the_first_input_that_fails(spark):
    requests = spark.createDataFrame([
        (1, 1, "@good", at(0)), (2, 2, " @none ", at(1)), (3, 2, "@down", at(0)), (4, 3, "UCempty00000", at(0)),
        (5, 4, "@none", at(5)), (6, 4, "@down", at(5)), (7, 5, "UCunseen0000", at(0))], REQUESTS)
    search = pages_df(spark, [
        page("good", 0, search_body(["UCgood000000"])), page("none", 0, search_body([]), run_id=2),
        page("down", 0, error="HttpError 503", run_id=2), page("none", 0, search_body([]), run_id=4)])
    channels = pages_df(spark, [page("UCgood000000", 0, channel_body("UCgood000000", "t", "UU")),
                                page("UCempty00000", 0, channel_body(None, None, None), run_id=3)])
    got = {r.run_id: tuple(r)[1:] for r in I.run_acceptance(requests, search, channels).collect()}
    assert got == {
        1: (1, 0, True, None, None), 2: (2, 2, False, 3, "HttpError 503"),
        3: (1, 1, False, 4, "No channel data for channel_id: UCempty00000"),
        4: (2, 2, False, 5, "Channel not found for input: @none"), 5: (1, 1, False, 7, None)}


def test_single_update_logs_only_its_run(spark, named_run):
    root = table_root("sf0.01")
    t = Tables(spark, root)
    rows = jobs.single_run_update(spark, root).collect()
    run_id = t.channel_requests.orderBy(F.desc("requested_at"), F.desc("run_id")).first()["run_id"]
    assert len(rows) == t.channel_requests.where(F.col("run_id") == run_id).count()
    store = jobs.run_store(spark, root, "single_run_update")
    added = store.read("run_stages").exceptAll(t.run_stages)
    assert {r.run_id for r in added.collect()} == {run_id} and added.where("ok").count() == 6
    assert t.run_stages.exceptAll(store.read("run_stages")).isEmpty()
    before = store.read("comments").toPandas()
    again = jobs.single_run_update(spark, root).collect()
    assert sorted(again) == sorted(rows) and compare.diff(store.read("comments").toPandas(), before) is None
    listed = {r.video_id for r in store.read("video_batch").collect()}
    assert {r.video_id for r in store.read("comment_batch").collect()} <= listed


def test_requests_follow_from_earlier_answers(spark, tmp_path):
    from chorus.plans.fetching import fetch_from_inputs

    requests = spark.createDataFrame([(1, 1, "@good", at(0)), (2, 1, "@none", at(0)), (3, 1, "UCgood000000", at(0)),
                                      (4, 1, "UCunseen0000", at(0))], REQUESTS)
    search = pages_df(spark, [page("good", 0, search_body(["UCgood000000", "UCother00000"])), page("none", 0, search_body([])),
                              page("nobody-asks", 0, search_body(["UCother00000"]))])
    channel = pages_df(spark, [page("UCgood000000", 0, channel_body("UCgood000000", "t", "UUgood"))])
    videos = [(v, v, None) for v in ("v1", "v2", "v3", "beyond")]
    playlist = pages_df(spark, [page("UUgood", 0, playlist_body(videos[:2], "a")), page("UUgood", 1, playlist_body(videos[2:]), token="a")])
    first = comment_body([comment_item("c1"), comment_item("c2")], "b")
    comment = pages_df(spark, [page("v1", 0, first), page("v1", 0, first), page("v1", 0, first, minute=5),
                               page("v1", 1, error="HttpError 500", token="b"),
                               page("v2", 0, comment_body([comment_item("c3")])), page("beyond", 0, comment_body([]))])
    store = Store(spark, str(tmp_path))
    got = {tuple(r)[1:] for r in fetch_from_inputs(store, requests, search, channel, playlist, comment, n_videos=3).collect()}
    assert got == {
        ("search", "good", 1, 2, "end"), ("search", "none", 1, 0, "end"),
        ("channel", "UCgood000000", 1, 1, "end"), ("channel", "UCunseen0000", 0, 0, "missing"),
        ("playlist", "UUgood", 2, 3, "cap"),
        ("comment", "v1", 2, 2, "error"), ("comment", "v2", 1, 1, "end"), ("comment", "v3", 0, 0, "missing")}
    assert {r.request_id for r in store.read("comment_pages").collect()} == {"v1", "v2"}


def test_complaint_terms_rank_by_exact_gap(spark):
    def comment(number, text, label, video="v", valid=1):
        return (str(number), video, "a", text, 0, at(0), label, 0.9, None, valid)

    comments = spark.createDataFrame([
        comment(1, "Bad, BAD sound!", "NEGATIVE"), comment(2, "bad café", "NEGATIVE"), comment(3, "sound ok", "NEGATIVE"),
        comment(4, "ok", "POSITIVE"), comment(5, "bad", "positive"), comment(6, "bad", "NEGATIVE", valid=0),
        comment(7, "awful", "NEGATIVE", video="only-negative")], COMMENTS)
    videos = spark.createDataFrame([("v", "c"), ("only-negative", "d")], "video_id string, channel_id string")
    got = [tuple(r) for r in complaint_terms(comments, videos).orderBy("rank").collect()]
    assert [r[:5] for r in got] == [("c", 1, "bad", 2, 0), ("c", 2, "sound", 2, 0), ("c", 3, "café", 1, 0)]
    assert [r[5] for r in got] == pytest.approx([2 / 3, 2 / 3, 1 / 3])


def test_a_named_run_replaces_its_results(spark, named_run):
    root = table_root("sf0.001")
    for _ in range(2):
        got = jobs.video_summary(spark, root)
        jobs.export_tables_csv(spark, root)
    store = jobs.run_store(spark, root, "video_summary")
    assert len(store.versions("sentiment_summary")) == 2
    assert compare.diff(store.read("sentiment_summary").toPandas(), got.toPandas()) is None
    exports = Store(spark, jobs.run_store(spark, root, "export_tables_csv").root + "/exports")
    assert len(exports.versions("comments")) == 2


def test_a_named_stream_resumes_after_a_stop_within_a_batch(spark, named_run, monkeypatch):
    root, process = table_root("sf0.01"), I.kept_comment_items

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(I, "kept_comment_items", stop)  # pages have landed by then, their items have not
    with pytest.raises(Exception, match="stopped"):
        jobs.stream_comment_ingest(spark, root)
    monkeypatch.setattr(I, "kept_comment_items", process)
    got = jobs.stream_comment_ingest(spark, root)
    assert compare.diff(got.toPandas(), jobs.ingest_comments(spark, root).toPandas()) is None


def test_page_bodies_are_never_shuffled(spark):
    root = table_root("sf0.01")
    for name in ("read_comment_items", "comment_fetch_errors", "comment_like_growth", "run_ingest_stats",
                 "repeated_page_rows", "new_comments_per_run", "replay_comment_paging"):
        plan = getattr(jobs, name)(spark, root)._jdf.queryExecution().optimizedPlan().toString()
        lines = plan.splitlines()
        keys = [line for line in lines if "Aggregate [" in line or "Repartition" in line or "Window" in line or "Join" in line]
        assert keys and not any(" body#" in line or "[body#" in line for line in keys), name


def test_sentiment_shift_is_between_the_two_summaries(spark):
    root = table_root("sf0.001")
    before, after = ({r.video_id: r for r in job(spark, root).collect()} for job in (jobs.video_summary, jobs.post_run_video_summary))
    rows = jobs.video_sentiment_shift(spark, root).collect()
    assert sorted(r.video_id for r in rows) == sorted(before.keys() | after.keys())
    for r in rows:
        old, new = before.get(r.video_id), after.get(r.video_id)
        assert (r.before_total, r.after_total) == (old.total_comments if old else 0, new.total_comments if new else 0)
        assert r.shift == (new.pos_pct - old.pos_pct if old and new else None)
