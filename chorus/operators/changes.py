"""What changed in the comments store: a feed of row changes, and summaries kept by differences."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chorus.operators import ingest as I
from chorus.operators.summaries import is_neg, is_pos, share
from chorus.schemas import COMMENT_CHANGES, SUMMARY_HISTORY
from chorus.sources import pages as P

#: Columns whose values make up a version of a comment.
VERSION = ["video_id", "author_name", "comment_text", "like_count", "published_at", "raw_language", "is_valid"]
COUNTS = ["total_comments", "pos_count", "neg_count", "neu_count"]


def comment_changes(comments: DataFrame, feed: DataFrame, comment_pages: DataFrame, max_comments: int = 500) -> DataFrame:
    """The changes that landed pages make to the stored ``comments``, one row each, as rows of ``COMMENT_CHANGES``.

    A comment's versions are its stored row and every item the ingest would consider, in fetching order;
    a version equal to the one before is no change. ``feed`` holds the changes found earlier: pages up to a comment's
    last change are not looked at again and its numbering goes on, so a rerun finds nothing new.
    """
    items = I.kept_comment_items(comment_pages, max_comments).where("comment_id is not null")
    rows = items.select(*I.LATEST, *P.comment_row_columns(items))
    known = feed.groupBy("comment_id").agg(F.max(F.struct("changed_at", "run_id")).alias("_last"), F.max("change_no").alias("_changes"))
    rows = rows.join(known, "comment_id", "left").where("_last is null or struct(fetched_at, run_id) > _last")
    stored = comments.select("comment_id", *VERSION).join(rows.select("comment_id").distinct(), "comment_id", "left_semi")
    versions = rows.unionByName(stored, allowMissingColumns=True).withColumn("_version", F.struct(*VERSION))
    in_order = Window.partitionBy("comment_id").orderBy(*[F.asc_nulls_first(c) for c in I.COMMENT_ORDER])
    before = F.lag("_version").over(in_order)
    changed = versions.withColumn("change", F.when(before.isNull(), "insert").when(~before.eqNullSafe(F.col("_version")), "update")).where(
        "fetched_at is not null and change is not null")
    number = F.row_number().over(in_order) + F.coalesce("_changes", F.lit(0))
    return changed.withColumns({"change_no": number, "changed_at": F.col("fetched_at")}).select(*COMMENT_CHANGES.names)


def changed_rows(changes: DataFrame) -> DataFrame:
    """The last version of each changed comment."""
    return changes.groupBy("comment_id").agg(F.max_by(F.struct(*VERSION), "change_no").alias("_v")).select("comment_id", "_v.*")


def summary_changes(comments: DataFrame, batches: DataFrame, runs: DataFrame) -> DataFrame:
    """The video summary after each run, for the videos that it touched, as rows of ``SUMMARY_HISTORY``.

    ``batches`` has the labelled comments of every run, one row per run and comment; ``runs`` the runs with
    ``started_at``, by which they are applied to the stored ``comments``. A run takes the old row of each of its
    comments out of the old video's counts and adds the new row to the new video's; the counts after a run are
    the stored ones and all differences up to it. So the work grows with what runs bring, not with
    runs times the store.
    """
    label = F.when(is_pos(), 1).when(is_neg(), -1).otherwise(0)
    value = F.struct("video_id", (F.col("is_valid") == 1).alias("valid"), label.alias("label"))
    new = batches.join(runs, "run_id").select("comment_id", "run_id", "started_at", value.alias("row"))
    touched = new.select("comment_id").distinct()
    old = comments.join(touched, "comment_id", "left_semi").select("comment_id", value.alias("row"))
    in_order = Window.partitionBy("comment_id").orderBy(F.asc_nulls_first("started_at"), F.asc_nulls_first("run_id"))
    steps = new.unionByName(old, allowMissingColumns=True).withColumn("before", F.lag("row").over(in_order)).where("run_id is not null")
    signed = steps.select("run_id", "started_at", F.explode(F.array(
        F.struct(F.lit(1).alias("sign"), F.col("row")), F.struct(F.lit(-1).alias("sign"), F.col("before").alias("row")))).alias("d"))
    signed = signed.select("run_id", "started_at", "d.sign", "d.row.*").where("video_id is not null")
    counted = lambda condition: F.sum(F.when(F.col("valid") & condition, F.col("sign")).otherwise(0))
    which = dict(zip(COUNTS, (F.lit(True), F.col("label") == 1, F.col("label") == -1, F.col("label") == 0)))
    differences = signed.groupBy("video_id", "run_id", "started_at").agg(*[counted(c).alias(name) for name, c in which.items()])
    base = comments.join(differences.select("video_id").distinct(), "video_id", "left_semi").withColumns(
        {"sign": F.lit(1), "valid": F.col("is_valid") == 1, "label": label}).groupBy("video_id").agg(
        *[counted(c).alias(name) for name, c in which.items()])
    so_far = Window.partitionBy("video_id").orderBy(F.asc_nulls_first("started_at"), F.asc_nulls_first("run_id"))
    totals = differences.unionByName(base, allowMissingColumns=True).select(
        "video_id", "run_id", *[F.sum(name).over(so_far).alias(name) for name in COUNTS],
        (F.sum("total_comments").over(so_far) - F.col("total_comments")).alias("total_before"))
    return totals.where("run_id is not null").withColumn("pos_pct", share("pos_count", "total_comments")).select(*SUMMARY_HISTORY.names)
