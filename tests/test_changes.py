import uuid

from pyspark.sql import functions as F

from chorus.operators import changes as K
from chorus.operators import ingest as I
from chorus.plans import jobs
from chorus.schemas import COMMENT_CHANGES, COMMENTS
from chorus.sources.tables import Tables
from tests.conftest import table_root
from tests.pagegen import comment_body, comment_item, page, pages_df


def stored_comments(spark, rows):
    """Stored rows from ``(comment_id, video_id, text, likes, label)``."""
    made = [(cid, video, "@someone", text, likes, None, label, None, None, 1) for cid, video, text, likes, label in rows]
    return spark.createDataFrame(made, COMMENTS)


def test_changes_are_told_from_repeats(spark):
    pages = pages_df(spark, [
        page("v1", 0, comment_body([comment_item("a", likes=1, omit=["publishedAt"]), comment_item("b")]), run_id=1, minute=0),
        page("v1", 0, comment_body([comment_item("a", likes=1, omit=["publishedAt"]), comment_item("b")]), run_id=2, minute=10),
        page("v1", 0, comment_body([comment_item("a", likes=5), comment_item("b", likes=2)]), run_id=3, minute=20),
        page("v1", 0, error="failed", run_id=4, minute=30)])
    comments = stored_comments(spark, [("a", "v1", "nice video", 1, "POSITIVE"), ("c", "v1", "left alone", 1, None)])
    none = spark.createDataFrame([], COMMENT_CHANGES)
    found = K.comment_changes(comments, none, pages)
    seen = lambda df: sorted((r.comment_id, r.change_no, r.change, r.run_id, r.like_count) for r in df.collect())
    assert seen(found) == [("a", 1, "update", 3, 5), ("b", 1, "insert", 1, 0), ("b", 2, "update", 3, 2)]
    after = I.ingest_comments(comments, K.changed_rows(found))
    assert K.comment_changes(after, found, pages).count() == 0
    more = pages.union(pages_df(spark, [page("v2", 0, comment_body([comment_item("b", likes=2)]), run_id=5, minute=40)]))
    assert seen(K.comment_changes(after, found, more)) == [("b", 3, "update", 5, 2)]


def test_changes_lead_to_the_ingested_store(spark):
    t = Tables(spark, table_root("sf0.01"))
    changes = K.comment_changes(t.comments, spark.createDataFrame([], COMMENT_CHANGES), t.comment_pages)
    columns = ["comment_id", *K.VERSION]
    followed = I.ingest_comments(t.comments, K.changed_rows(changes)).select(columns)
    ingested = I.ingest_comments(t.comments, I.comment_batch(t.comment_pages)).select(columns)
    assert changes.count() > 100
    assert followed.exceptAll(ingested).isEmpty() and ingested.exceptAll(followed).isEmpty()


def test_summaries_kept_by_differences_equal_full_ones(spark):
    t = Tables(spark, table_root("sf0.001"))
    runs = t.comment_pages.groupBy("run_id").agg(F.min("fetched_at").alias("started_at"))
    label = F.element_at(F.array(*map(F.lit, ["POSITIVE", "NEGATIVE", "neither"])), (F.pmod(F.hash("comment_id", "run_id"), F.lit(3)) + 1))
    batches = I.comment_batch(t.comment_pages, key=("run_id", "comment_id")).withColumn("sentiment_label", label)
    # Some comments are made to move to another video and to lose their text.
    moved = F.pmod(F.hash("run_id", "comment_id"), F.lit(7))
    batches = batches.withColumns({"video_id": F.when(moved == 0, "elsewhere").when(moved == 1, None).otherwise(F.col("video_id")),
                                   "is_valid": F.when(moved == 2, 0).otherwise(F.col("is_valid"))}).persist()
    found = {(r.run_id, r.video_id): r for r in K.summary_changes(t.comments, batches, runs).collect()}
    rows = {r.comment_id: (r.video_id, r.is_valid, r.sentiment_label) for r in t.comments.collect()}
    expected = 0
    for run in runs.orderBy("started_at", "run_id").collect():
        before, touched = dict(rows), set()
        for r in batches.where(F.col("run_id") == run.run_id).collect():
            touched |= {rows.get(r.comment_id, (None,))[0], r.video_id}
            rows[r.comment_id] = (r.video_id, r.is_valid, r.sentiment_label)
        for video in touched - {None}:
            labels = [label for v, valid, label in rows.values() if v == video and valid == 1]
            counts = (len(labels), labels.count("POSITIVE"), labels.count("NEGATIVE"))
            r = found[run.run_id, video]
            assert (r.total_comments, r.pos_count, r.neg_count) == counts and sum((r.pos_count, r.neg_count, r.neu_count)) == len(labels)
            assert r.total_before == sum(v == video and valid == 1 for v, valid, _ in before.values())
            assert r.pos_pct == (counts[1] / counts[0] if labels else None)
            expected += 1
    assert expected == len(found) > 5


def test_a_stored_history_is_only_added_to(spark):
    root = table_root("sf0.001")
    spark.conf.set("chorus.run.id", uuid.uuid4().hex)
    try:
        first, again = (jobs.video_summary_history(spark, root) for _ in range(2))
        feeds = [jobs.comment_changes(spark, root).count() for _ in range(2)]
    finally:
        spark.conf.unset("chorus.run.id")
    assert first.count() > 0 and first.exceptAll(again).isEmpty() and again.exceptAll(first).isEmpty()
    assert feeds[0] == feeds[1] > 0
