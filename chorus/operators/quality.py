"""Data-quality measures over the store, the landed pages and the run log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chorus.functions.text import clean_text, strip_ws
from chorus.operators.summaries import NEGATIVE, POSITIVE, score_or_null, share
from chorus.schemas import PAGE_SOURCES, RUN_STAGE_ORDER
from chorus.sources import pages as P


# -- store checks --------------------------------------------------------------------------

def _key_counts(df: DataFrame, name: str, key: str, parent_key: str | None,
                parents: DataFrame | None) -> DataFrame:
    keys = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    key_stats = keys.agg(
        F.sum("_n").alias("rows"),
        F.sum(F.when(F.col(key).isNull(), F.col("_n")).otherwise(0)).alias("null_keys"),
        F.sum(F.when(F.col(key).isNotNull(), F.col("_n") - 1).otherwise(0)).alias("duplicate_keys"),
    )
    if parent_key is None:
        null_parents, orphans = F.lit(0), F.lit(0)
    else:
        parent_ids = parents.select(F.col(parent_key).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
        refs = df.select(F.col(parent_key).alias("_fk"))
        orphan = refs.where(F.col("_fk").isNotNull()).join(parent_ids, F.col("_fk") == F.col("_pk"), "left_anti")
        # One-row aggregates become scalar subqueries of the key statistics row.
        null_parents = refs.agg(F.count_if(F.col("_fk").isNull())).scalar()
        orphans = orphan.agg(F.count(F.lit(1))).scalar()
    stats = key_stats.select("*", null_parents.alias("null_parents"), orphans.alias("orphans"))
    return stats.select(
        F.lit(name).alias("table_name"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("rows", "null_keys", "duplicate_keys", "null_parents", "orphans")])


def key_integrity(channels: DataFrame, videos: DataFrame, comments: DataFrame) -> DataFrame:
    """NULL keys, repeated keys, NULL foreign keys and orphans, one row per stored table.

    Each part is a global aggregate with one output row.
    """
    return (
        _key_counts(channels, "channels", "channel_id", None, None)
        .unionByName(_key_counts(videos, "videos", "video_id", "channel_id", channels))
        .unionByName(_key_counts(comments, "comments", "comment_id", "video_id", videos))
    )


def label_values(comments: DataFrame) -> DataFrame:
    """Rows per exact (label, validity) pair, flagging labels outside the model's set."""
    return comments.groupBy("sentiment_label", "is_valid").agg(F.count(F.lit(1)).alias("rows")).select(
        "sentiment_label", "is_valid", "rows",
        F.coalesce(F.col("sentiment_label").isin(POSITIVE, NEGATIVE), F.lit(False)).alias("in_model_set"),
    )


def sentiment_coverage(comments: DataFrame) -> DataFrame:
    """Share of stored comments that carry both a label and a usable score."""
    covered = F.col("sentiment_label").isNotNull() & score_or_null().isNotNull()
    agg = comments.agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_if(covered).alias("covered"),
        F.count_if(F.col("is_valid") == 1).alias("valid_rows"),
    )
    return agg.select("comments", "covered", share("covered", "comments").alias("coverage"), "valid_rows")


def capture_quality(videos: DataFrame, comments: DataFrame) -> DataFrame:
    """Per channel: stored videos, their stored comments, non-empty ones and labelled ones.

    Comments are aggregated per video first, so the join with videos sees one row per video.
    """
    text = clean_text("comment_text")
    per_video = comments.where(F.col("video_id").isNotNull()).groupBy("video_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(text != "").alias("ne"),
        F.count_if((text != "") & F.col("sentiment_label").isNotNull()).alias("lab"),
    )
    j = videos.select("video_id", "channel_id").join(per_video, "video_id", "left")
    agg = j.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("videos_fetched"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("comments_stored"),
        F.coalesce(F.sum("ne"), F.lit(0)).alias("non_empty"),
        F.coalesce(F.sum("lab"), F.lit(0)).alias("labelled"),
    )
    return agg.select(
        "channel_id", *[F.col(c).cast("bigint") for c in ("videos_fetched", "comments_stored", "non_empty", "labelled")],
        share("labelled", "non_empty").alias("labelled_share"),
    )


def clean_comment_text(comments: DataFrame) -> DataFrame:
    """Cleaned text and blank flag per stored comment, and whether cleaning changed it."""
    cleaned = clean_text("comment_text")
    return comments.select(
        "comment_id", cleaned.alias("clean_text"), (cleaned == "").alias("is_blank"),
        (F.col("comment_text").isNull() | (cleaned != F.col("comment_text"))).alias("changed"),
    )


def backlog_reason() -> Column:
    """Why a stored comment needs (re)scoring; NULL when it doesn't or has no text."""
    label = F.col("sentiment_label")
    reason = (
        F.when(label.isNull(), "no_label")
        .when(~label.isin(POSITIVE, NEGATIVE), "other_label")
        .when(score_or_null().isNull(), "no_score")
        .when(F.coalesce(F.col("is_valid") != 1, F.lit(True)), "flag")
    )
    return F.when(clean_text("comment_text") != "", reason)


def scoring_backlog(comments: DataFrame) -> DataFrame:
    """Stored comments with non-empty text whose label, score or flag needs (re)scoring."""
    return comments.select("comment_id", "video_id", backlog_reason().alias("reason")).where(F.col("reason").isNotNull())


def late_comments(comments: DataFrame, videos: DataFrame) -> DataFrame:
    """Comments timestamped before their video's publication."""
    c = comments.where(F.col("published_at").isNotNull() & F.col("video_id").isNotNull()).select(
        "comment_id", "video_id", F.col("published_at").alias("comment_published_at"))
    v = videos.where(F.col("published_at").isNotNull()).select(
        "video_id", F.col("published_at").alias("video_published_at"))
    j = c.join(v, "video_id").where(F.col("comment_published_at") < F.col("video_published_at"))
    lead = F.floor((F.unix_micros("video_published_at") - F.unix_micros("comment_published_at")) / 1_000_000)
    return j.select("comment_id", "video_id", "comment_published_at", "video_published_at",
                    lead.cast("bigint").alias("lead_seconds"))


# -- run log -------------------------------------------------------------------------------

def _stage_flags(run_stages: DataFrame) -> DataFrame:
    """Per run: one done flag and one failed flag per known stage, and the last log time."""
    name = F.lower(strip_ws("stage"))
    logs = run_stages.select("run_id", name.alias("stage"), "ok", "logged_at")
    aggs = [F.max("logged_at").alias("last_logged_at")]
    for s in RUN_STAGE_ORDER:
        aggs.append(F.max(F.coalesce((F.col("stage") == s) & F.col("ok"), F.lit(False))).alias(f"done_{s}"))
        aggs.append(F.max(F.coalesce((F.col("stage") == s) & ~F.col("ok"), F.lit(False))).alias(f"failed_{s}"))
    return logs.groupBy("run_id").agg(*aggs)


def _stages_done() -> Column:
    total = F.lit(0)
    for s in RUN_STAGE_ORDER:
        total = total + F.col(f"done_{s}").cast("int")
    return total


def _first_not_done() -> Column:
    expr = F.lit(None).cast("string")
    for s in reversed(RUN_STAGE_ORDER):
        expr = F.when(~F.col(f"done_{s}"), F.lit(s)).otherwise(expr)
    return expr


def _failed_at(stage_col: Column) -> Column:
    expr = F.lit(False)
    for s in RUN_STAGE_ORDER:
        expr = F.when(stage_col == s, F.col(f"failed_{s}")).otherwise(expr)
    return expr


def completion_rate(run_stages: DataFrame) -> DataFrame:
    """Runs logged, runs with all six stages done, and their ratio."""
    flags = _stage_flags(run_stages)
    agg = flags.agg(F.count(F.lit(1)).alias("runs"), F.count_if(_stages_done() == len(RUN_STAGE_ORDER)).alias("completed"))
    return agg.select(F.col("runs").cast("bigint"), F.col("completed").cast("bigint"),
                      share("completed", "runs").alias("completion_rate"))


def resume_stopped_runs(run_stages: DataFrame) -> DataFrame:
    """For each unfinished run, the stage to restart from and whether it failed there."""
    flags = _stage_flags(run_stages)
    nxt = _first_not_done()
    out = flags.where(nxt.isNotNull()).select(
        "run_id", nxt.alias("next_stage"), _stages_done().cast("int").alias("stages_done"),
        _failed_at(nxt).alias("failed"), "last_logged_at")
    return out


def normalised_stage_log(run_stages: DataFrame) -> DataFrame:
    """Stage log with names trimmed and lower-cased; exact repeats of a line are kept."""
    return run_stages.select("run_id", F.lower(strip_ws("stage")).alias("stage"), "ok", "logged_at")


def run_flag_aggregates() -> list[Column]:
    """Per-run aggregate expressions over a normalised log: a done flag and a count of failed
    lines per stage, and the last log time. Usable in batch and streaming aggregations."""
    aggs = [F.max("logged_at").alias("last_logged_at")]
    for s in RUN_STAGE_ORDER:
        at_stage = F.col("stage") == s
        aggs.append(F.max(F.coalesce(at_stage & F.col("ok"), F.lit(False))).alias(f"done_{s}"))
        aggs.append(F.count_if(F.coalesce(at_stage & ~F.col("ok"), F.lit(False))).alias(f"false_{s}"))
    return aggs


def stage_times(run_stages: DataFrame) -> DataFrame:
    """Per run and time of its log: the latest stage named there (its place in the order) and which stages were done.

    Lines that name no stage of a run are left out. Usable in batch and streaming aggregations."""
    logs = normalised_stage_log(run_stages).where(F.col("stage").isin(*RUN_STAGE_ORDER) & F.col("logged_at").isNotNull())
    place = F.array_position(F.array(*map(F.lit, RUN_STAGE_ORDER)), F.col("stage"))
    return logs.groupBy("run_id", "logged_at").agg(F.max(place).alias("last_place"), *[
        F.max(F.coalesce((F.col("stage") == s) & F.col("ok"), F.lit(False))).alias(f"done_{s}") for s in RUN_STAGE_ORDER])


def stalled_runs(times: DataFrame, minutes: int = 30) -> DataFrame:
    """Silences of incomplete runs longer than ``minutes``: ``run_id, stalled_at, last_stage, stages_done``.

    ``times`` are rows of ``stage_times``. After a run's last line, time goes on only as far as other runs' lines tell.
    """
    latest = times.agg(F.max("logged_at").alias("_latest"))
    in_order = Window.partitionBy("run_id").orderBy("logged_at")
    done = sum((F.max(f"done_{s}").over(in_order).cast("int") for s in RUN_STAGE_ORDER), F.lit(0))
    rows = times.select("run_id", "logged_at", "last_place", done.alias("stages_done"), F.lead("logged_at").over(in_order).alias("_next"))
    rows = rows.join(F.broadcast(latest))  # one row
    silent = F.coalesce("_next", "_latest") > F.col("logged_at") + F.make_dt_interval(mins=F.lit(minutes))
    return rows.where(silent & (F.col("stages_done") < len(RUN_STAGE_ORDER))).select(
        "run_id", F.col("logged_at").alias("stalled_at"),
        F.element_at(F.array(*map(F.lit, RUN_STAGE_ORDER)), F.col("last_place").cast("int")).alias("last_stage"), "stages_done")


def run_status_from_flags(flags: DataFrame) -> DataFrame:
    """Stages done, status (complete, failed, stopped), restarts and last log time per run."""
    done = _stages_done()
    nxt = _first_not_done()
    failed_next = F.lit(False)
    restarts = F.lit(0)
    for s in RUN_STAGE_ORDER:
        failed_next = F.when(nxt == s, F.col(f"false_{s}") > 0).otherwise(failed_next)
        restarts = restarts + F.when(F.col(f"done_{s}"), F.col(f"false_{s}")).otherwise(0)
    status = F.when(done == len(RUN_STAGE_ORDER), "complete").when(failed_next, "failed").otherwise("stopped")
    return flags.select("run_id", done.cast("int").alias("stages_done"), status.alias("status"),
                        restarts.cast("bigint").alias("restarts"), "last_logged_at")


def run_status(run_stages: DataFrame) -> DataFrame:
    """Per run: stages done, status, restarts (failed lines of stages done later) and last log
    time. Exact repeats of a log line count once."""
    logs = normalised_stage_log(run_stages.dropDuplicates())
    return run_status_from_flags(logs.groupBy("run_id").agg(*run_flag_aggregates()))


# -- landed pages --------------------------------------------------------------------------

def _all_pages(tables: dict[str, DataFrame], **parsed: Column) -> DataFrame:
    out = None
    for name, source in PAGE_SOURCES.items():
        df = P.distinct_pages(tables[name], **parsed).withColumn("source", F.lit(source))
        out = df if out is None else out.unionByName(df)
    return out


def fetch_error_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Failed pages per source and error text, with the requests and runs they hit."""
    failed = _all_pages(tables).where(F.col("error").isNotNull())
    return failed.groupBy("source", "error").agg(
        F.count(F.lit(1)).alias("failed_pages"),
        F.countDistinct("request_id").alias("requests"),
        F.countDistinct("run_id").alias("runs"),
    )


def repeated_page_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Landing duplicates per page table."""
    parts = []
    for name, source in PAGE_SOURCES.items():
        df = P.hashed_pages(tables[name])
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")).agg(
            F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        per_key = df.groupBy("run_id", "request_id", "page_no").agg(F.count(F.lit(1)).alias("_n")).agg(
            F.count_if(F.col("_n") > 1))
        parts.append(per_row.select("*", per_key.scalar().alias("repeated_requests")).select(
            F.lit(source).alias("source"), F.col("rows").cast("bigint"), F.col("distinct_rows").cast("bigint"),
            (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("repeated"),
            F.col("repeated_requests").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_ingest_stats(requests: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Per run: inputs, pages per source, failed pages, comment items and videos requested."""
    pages = _all_pages(tables, n_items=P.item_count(F.from_json("body", P.COMMENT_BODY)["items"]))
    is_comment = F.col("source") == "comment"
    per_run = pages.groupBy("run_id").agg(
        *[F.count_if(F.col("source") == s).alias(f"{s}_pages") for s in PAGE_SOURCES.values()],
        F.count_if(F.col("error").isNotNull()).alias("failed_pages"),
        F.sum(F.when(is_comment & F.col("error").isNull(), F.col("n_items")).otherwise(0)).alias("comment_items"),
        F.countDistinct(F.when(is_comment, F.col("request_id"))).alias("videos_requested"),
    )
    inputs = requests.groupBy("run_id").agg(F.count(F.lit(1)).alias("inputs"))
    j = inputs.join(per_run, "run_id", "full_outer")
    cols = ["inputs", "search_pages", "channel_pages", "playlist_pages", "comment_pages",
            "failed_pages", "comment_items", "videos_requested"]
    return j.select("run_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])
