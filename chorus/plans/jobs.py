"""Jobs over one table root: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is a folder holding the landed page tables and the prior store as Parquet tables
(``<root>/<name>.parquet``). Jobs that write (store versions, summaries, exports, error tables)
write under a run folder in the session's shared work folder (see ``chorus.session``) and return what they
wrote, read back, so the returned DataFrame does not recompute the job.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.operators import activity as A
from chorus.operators import audience as U
from chorus.operators import language, periods, reach
from chorus.operators import changes as K
from chorus.operators import channels as C
from chorus.operators import history as H
from chorus.operators import deletions as D
from chorus.operators import ingest as I
from chorus.operators import paging as G
from chorus.operators import quality as Q
from chorus.operators import replies as Y
from chorus.operators import scoring as R
from chorus.operators import summaries as S
from chorus.operators import terms as W
from chorus.operators.bursts import burst_parts, bursts
from chorus.operators.campaigns import near_copy_campaigns as find_campaigns
from chorus.operators.language import LanguageModel
from chorus.operators.upsert import last_write_wins, upsert
from chorus.plans import pipeline
from chorus.plans.fetching import fetch_from_inputs
from chorus.schemas import COMMENT_CHANGES, COMMENTS, PAGE_SOURCES
from chorus.session import job_dir
from chorus.sources import pages as P
from chorus.sources.export import compare_exports, export_tables
from chorus.sources.store import Store
from chorus.sources.tables import Tables
from chorus.streaming import ingest as ST
from chorus.streaming import monitors as SM

MAX_COMMENTS = 500
N_VIDEOS = 10
AS_OF = _dt.datetime(2026, 7, 1, tzinfo=_dt.timezone.utc)


def run_store(spark: SparkSession, root: str, job: str) -> Store:
    """A store seeded with the tables of ``root`` that writes under the job's run folder."""
    return Store(spark, job_dir(spark, job), seed=root)


def _pages(t: Tables) -> dict[str, DataFrame]:
    return {name: getattr(t, name) for name in PAGE_SOURCES}


def _summary(t: Tables) -> DataFrame:
    return S.video_summary(t.comments, t.videos)


# -- summaries and reports -----------------------------------------------------------------

def video_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-video sentiment summary over all valid stored comments; replaces the stored summary."""
    t = Tables(spark, root)
    store = run_store(spark, root, "video_summary")
    return store.write("sentiment_summary", _summary(t))


def channel_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-channel pooled sentiment counts and shares."""
    return S.channel_summary(_summary(Tables(spark, root)))


def channel_report(spark: SparkSession, root: str) -> DataFrame:
    """One report sentence per stored channel."""
    t = Tables(spark, root)
    return S.channel_report(t.channels, S.channel_summary(_summary(t)))


def channel_sentiment_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Channels with at least 100 valid comments ranked by pooled positive and negative share."""
    return C.channel_sentiment_ranking(_summary(Tables(spark, root)))


def top_negative_videos(spark: SparkSession, root: str) -> DataFrame:
    """Per channel, the three videos with the highest negative share among videos with 20+ valid comments."""
    return C.top_negative_videos(_summary(Tables(spark, root)))


def video_rank_in_channel(spark: SparkSession, root: str) -> DataFrame:
    """Each stored video's valid comments, share of its channel's and rank within the channel."""
    t = Tables(spark, root)
    return C.video_rank_in_channel(t.comments, t.videos)


def channel_overview(spark: SparkSession, root: str) -> DataFrame:
    """One dashboard row per stored channel: videos, valid comments, shares, authors, top video."""
    t = Tables(spark, root)
    return C.channel_overview(t.channels, t.videos, t.comments)


def like_weighted_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Per video, sentiment shares with each valid comment weighted by one plus its likes."""
    return C.like_weighted_sentiment(Tables(spark, root).comments)


def top_liked_comments(spark: SparkSession, root: str) -> DataFrame:
    """Per video, the five most-liked valid comments with their labels."""
    return C.top_liked_comments(Tables(spark, root).comments)


def comment_length_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per channel, valid comment lengths and how many exceed the model's input window."""
    t = Tables(spark, root)
    return C.comment_length_profile(t.comments, t.videos)


def approx_comment_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per channel, approximate median, 90th and 99th percentile of valid comment length."""
    t = Tables(spark, root)
    return C.approx_comment_length_quantiles(t.comments, t.videos)


def approx_distinct_authors(spark: SparkSession, root: str) -> DataFrame:
    """Per channel, a sketch estimate of distinct commenting authors."""
    t = Tables(spark, root)
    return C.approx_distinct_authors(t.comments, t.videos)


def sampled_sentiment_share(spark: SparkSession, root: str) -> DataFrame:
    """Per channel, positive share estimated from a 5% Bernoulli sample, with the exact population."""
    t = Tables(spark, root)
    return C.sampled_sentiment_share(t.comments, t.videos)


# -- time ----------------------------------------------------------------------------------

def monthly_channel_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Per channel and UTC month of publication: valid comments, label counts, share, mean confidence."""
    t = Tables(spark, root)
    return A.monthly_channel_sentiment(t.comments, t.videos)


def daily_comment_volume(spark: SparkSession, root: str) -> DataFrame:
    """Per channel and UTC day: valid and negative comments, and a trailing seven-day total."""
    t = Tables(spark, root)
    return A.daily_comment_volume(t.comments, t.videos)


def hourly_comment_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per channel and UTC hour of day: valid comments, their share and negative share."""
    t = Tables(spark, root)
    return A.hourly_comment_activity(t.comments, t.videos)


def negative_burst_days(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a video's negative comments spike far above its previous week."""
    return A.negative_burst_days(Tables(spark, root).comments)


def comment_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Bursts of activity per video: when they began and ended, how many people took part, how negative they were."""
    return bursts(burst_parts(Tables(spark, root).comments))


def active_audience(spark: SparkSession, root: str) -> DataFrame:
    """Daily, weekly and four-weekly active commenters per channel, from a stored summary of each day."""
    t = Tables(spark, root)
    daily = run_store(spark, root, "active_audience").write("daily_audience", reach.daily_audience(t.comments, t.videos))
    return reach.active_audience(daily)


def sentiment_periods(spark: SparkSession, root: str) -> DataFrame:
    """Steady periods of each channel's sentiment, and how far it moved between them."""
    t = Tables(spark, root)
    return periods.sentiment_periods(t.comments, t.videos)


def video_comment_velocity(spark: SparkSession, root: str) -> DataFrame:
    """Per video with a publish time: valid comments within a day and a week, early ones, first comment."""
    t = Tables(spark, root)
    return A.video_comment_velocity(t.comments, t.videos)


# -- authors -------------------------------------------------------------------------------

def prolific_authors(spark: SparkSession, root: str) -> DataFrame:
    """The 100 authors with the most stored comments, with their reach over videos and channels."""
    t = Tables(spark, root)
    return U.prolific_authors(t.comments, t.videos)


def cross_channel_authors(spark: SparkSession, root: str) -> DataFrame:
    """Authors commenting under two or more channels."""
    t = Tables(spark, root)
    return U.cross_channel_authors(t.comments, t.videos)


def author_sentiment_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per author with five or more valid comments: label shares and mean confidence."""
    return U.author_sentiment_profile(Tables(spark, root).comments)


def complaint_terms(spark: SparkSession, root: str) -> DataFrame:
    """Per channel, the words that set its negative comments apart from its positive ones."""
    t = Tables(spark, root)
    return W.complaint_terms(t.comments, t.videos)


def sentiment_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Fill in the language of every stored comment; per channel, how much sentiment rests on text that is not English."""
    t = Tables(spark, root)
    store = run_store(spark, root, "sentiment_by_language")
    model = LanguageModel.fit(spark.read.parquet(f"{t.root}/documents.parquet"))
    comments = store.write("comments", model.detect(t.comments, "comment_text"))
    return language.sentiment_by_language(comments, t.videos)


def spam_repeated_texts(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned, lower-cased texts posted by three or more distinct authors."""
    return U.spam_repeated_texts(Tables(spark, root).comments)


def approx_top_authors(spark: SparkSession, root: str) -> DataFrame:
    """Authors who wrote at least 0.2% of all comments with an author."""
    return U.approx_top_authors(Tables(spark, root).comments)


def new_commenters_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Per channel and month: active, first-time and returning authors."""
    t = Tables(spark, root)
    return U.new_commenters_monthly(t.comments, t.videos)


def shared_audience_channels(spark: SparkSession, root: str) -> DataFrame:
    """Channel pairs sharing two or more authors, with the Jaccard overlap of their audiences."""
    t = Tables(spark, root)
    return U.shared_audience_channels(t.comments, t.videos)


# -- quality -------------------------------------------------------------------------------

def key_integrity(spark: SparkSession, root: str) -> DataFrame:
    """NULL keys, repeated keys, NULL foreign keys and orphans of the three stored tables."""
    t = Tables(spark, root)
    return Q.key_integrity(t.channels, t.videos, t.comments)


def label_values(spark: SparkSession, root: str) -> DataFrame:
    """Stored comments per exact label and validity flag, flagging labels outside the model's set."""
    return Q.label_values(Tables(spark, root).comments)


def sentiment_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of stored comments carrying both a label and a usable score."""
    return Q.sentiment_coverage(Tables(spark, root).comments)


def capture_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per channel: stored videos, their comments, non-empty ones and labelled ones."""
    t = Tables(spark, root)
    return Q.capture_quality(t.videos, t.comments)


def clean_comment_text(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned text, blank flag and whether cleaning changed it, per stored comment."""
    return Q.clean_comment_text(Tables(spark, root).comments)


def scoring_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Stored comments with non-empty text that need (re)scoring, with the first reason."""
    return Q.scoring_backlog(Tables(spark, root).comments)


def late_comments(spark: SparkSession, root: str) -> DataFrame:
    """Stored comments timestamped before their video was published."""
    t = Tables(spark, root)
    return Q.late_comments(t.comments, t.videos)


def completion_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of logged runs with all six stages done."""
    return Q.completion_rate(Tables(spark, root).run_stages)


def resume_stopped_runs(spark: SparkSession, root: str) -> DataFrame:
    """For unfinished runs, the stage to restart from and whether it failed there."""
    return Q.resume_stopped_runs(Tables(spark, root).run_stages)


def fetch_error_summary(spark: SparkSession, root: str) -> DataFrame:
    """Failed pages per source and error text, with the requests and runs they hit."""
    return Q.fetch_error_summary(_pages(Tables(spark, root)))


def repeated_page_rows(spark: SparkSession, root: str) -> DataFrame:
    """Landing duplicates per page table: rows, distinct rows and repeated page keys."""
    return Q.repeated_page_rows(_pages(Tables(spark, root)))


def run_ingest_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per run: inputs, pages per source, failed pages, comment items and videos requested."""
    t = Tables(spark, root)
    return Q.run_ingest_stats(t.channel_requests, _pages(t))


# -- reading pages -------------------------------------------------------------------------

def read_comment_items(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per item of every successful comment page, with its position."""
    return P.comment_items(Tables(spark, root).comment_pages)


def read_search_hits(spark: SparkSession, root: str) -> DataFrame:
    """Ranked candidate channels per searched handle and run."""
    return P.search_hits(Tables(spark, root).search_pages).drop("fetched_at")


def parse_channel_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Each channel input classified as a direct channel id or a handle to search."""
    return I.parse_channel_inputs(Tables(spark, root).channel_requests).select("request_id", "channel_id", "handle")


def resolve_channel_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Each channel input resolved to a channel id, with a status instead of failing."""
    t = Tables(spark, root)
    return I.resolve_channel_inputs(t.channel_requests, t.search_pages)


def strict_runs(spark: SparkSession, root: str) -> DataFrame:
    """Which runs strict mode accepts, and the input that ends each of the others."""
    t = Tables(spark, root)
    return I.run_acceptance(t.channel_requests, t.search_pages, t.channel_pages)


def comment_fetch_errors(spark: SparkSession, root: str) -> DataFrame:
    """One row per failed comment fetch (run, video) with reason, page and items discarded."""
    return I.comment_fetch_errors(Tables(spark, root).comment_pages)


def ingest_error_log(spark: SparkSession, root: str) -> DataFrame:
    """One errors table for the landed runs, written next to the store."""
    t = Tables(spark, root)
    errors = I.ingest_error_log(t.channel_requests, t.search_pages, t.channel_pages, t.playlist_pages,
                                t.comment_pages)
    return run_store(spark, root, "ingest_error_log").write("ingest_errors", errors)


# -- ingest into the store -----------------------------------------------------------------

def ingest_channels(spark: SparkSession, root: str) -> DataFrame:
    """Merge landed channel pages into the channels store as a new version; error rows for failed
    or empty channel pages go to the errors table of the same run."""
    t = Tables(spark, root)
    store = run_store(spark, root, "ingest_channels")
    store.write("ingest_errors", I.channel_page_errors(t.channel_pages))
    batch = store.write("channel_batch", I.channel_batch(t.channel_pages))
    return store.merge("channels", batch, "channel_id")


def ingest_videos(spark: SparkSession, root: str) -> DataFrame:
    """Merge each run's first videos per uploads playlist into the videos store."""
    t = Tables(spark, root)
    store = run_store(spark, root, "ingest_videos")
    store.write("ingest_errors", I.playlist_page_errors(t.playlist_pages))
    batch = store.write("video_batch", I.video_batch(t.playlist_pages, t.channel_pages, N_VIDEOS))
    return store.merge("videos", batch, "video_id")


def _ingest_comments(spark: SparkSession, root: str, job: str, before=None) -> DataFrame:
    t = Tables(spark, root)
    store = run_store(spark, root, job)
    pages = t.comment_pages
    errors = I.comment_fetch_errors(pages if before is None else pages.where(before))
    store.write("comment_fetch_errors", errors, errors.schema)
    # The batch is written once, as the merge reads it twice.
    batch_df = I.comment_batch(pages, MAX_COMMENTS, before)
    batch = store.write("comment_batch", batch_df, batch_df.schema)
    merged = store.merge("comments", I.store_rows(batch), "comment_id")
    return merged.drop("sentiment_label", "sentiment_score")


def ingest_comments(spark: SparkSession, root: str) -> DataFrame:
    """Merge landed comment pages into the comments store as a new version (batch rows unscored,
    awaiting scoring); failed fetches are quarantined in an errors table."""
    return _ingest_comments(spark, root, "ingest_comments")


def comments_as_of(spark: SparkSession, root: str) -> DataFrame:
    """The comments store as it stood at ``AS_OF``: pages fetched before it merged into the
    prior store, with the same rules as the ingest."""
    return _ingest_comments(spark, root, "comments_as_of", F.col("fetched_at") < F.lit(AS_OF))


# -- history and paging --------------------------------------------------------------------

def video_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """Per video listed in any landed playlist page: first sighting, runs, and whether it was stored."""
    t = Tables(spark, root)
    return H.video_first_seen(t.playlist_pages, t.videos)


def comment_like_growth(spark: SparkSession, root: str) -> DataFrame:
    """For comments fetched in two or more runs, like counts at the first and the last fetch."""
    return H.comment_like_growth(Tables(spark, root).comment_pages)


def channel_sentiment_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Per channel and run, the labels of the comments that the run fetched, and how they shifted."""
    t = Tables(spark, root)
    store = run_store(spark, root, "channel_sentiment_by_run")
    batch = I.comment_batch(t.comment_pages, MAX_COMMENTS, key=("run_id", "comment_id"))
    scored = R.score_comments(batch.where(F.col("is_valid") == 1), _scorer(t), carry=["run_id", "video_id"])
    listed = store.write("video_batch", I.video_batch(t.playlist_pages, t.channel_pages, N_VIDEOS))
    videos = store.write("videos", I.ingest_videos(t.videos, listed))
    return H.channel_sentiment_by_run(scored, videos, t.comment_pages)


def comment_changes(spark: SparkSession, root: str) -> DataFrame:
    """Append what the landed pages change in the comments store to a change feed, and apply it to the store."""
    t = Tables(spark, root)
    store = run_store(spark, root, "comment_changes")
    comments, feed = store.read("comments"), store.read("comment_changes")
    # Written first: if the job stops before the store has followed, the next run finds the same changes.
    changes = store.write("new_changes", K.comment_changes(comments, feed, t.comment_pages, MAX_COMMENTS), COMMENT_CHANGES)
    feed = store.merge("comment_changes", changes, ["comment_id", "change_no"])
    store.merge("comments", I.store_rows(K.changed_rows(changes)), "comment_id")
    return feed.drop("raw_language")


def video_summary_history(spark: SparkSession, root: str) -> DataFrame:
    """Apply the landed runs that the stored history lacks, one after another, and keep the summary after each."""
    t = Tables(spark, root)
    store = run_store(spark, root, "video_summary_history")
    history, applied = store.read("video_summary_history"), store.read("applied_runs")
    runs = t.comment_pages.groupBy("run_id").agg(F.min("fetched_at").alias("started_at")).join(applied, "run_id", "left_anti")
    runs = store.write("new_runs", runs)
    pages = t.comment_pages.join(F.broadcast(runs), "run_id", "left_semi")
    batch = I.comment_batch(pages, MAX_COMMENTS, key=("run_id", "comment_id"))
    carry = [c for c in batch.columns if c not in ("comment_id", "is_valid")]
    batch = store.write("scored_batches", R.score_comments(batch, _scorer(t), carry=carry))
    comments = store.read("comments")
    history = store.merge("video_summary_history", store.write("new_history", K.summary_changes(comments, batch, runs)),
                          ["run_id", "video_id"])
    last = last_write_wins(batch.join(F.broadcast(runs), "run_id"), "comment_id", ["started_at", "run_id"])
    store.merge("comments", last.select(*COMMENTS.names), "comment_id")
    store.merge("applied_runs", runs, "run_id", 1)
    return history


def new_comments_per_run(spark: SparkSession, root: str) -> DataFrame:
    """Per run: kept items, comments, comments new to the store and earlier runs, refetches."""
    t = Tables(spark, root)
    return H.new_comments_per_run(t.comment_pages, t.comments, MAX_COMMENTS)


def handle_resolution_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Handles whose top search hit differs between runs."""
    return H.handle_resolution_conflicts(Tables(spark, root).search_pages)


def channel_title_history(spark: SparkSession, root: str) -> DataFrame:
    """Versioned channel titles, written as a table next to the store."""
    t = Tables(spark, root)
    history = H.channel_title_history(t.channels, t.channel_pages)
    return run_store(spark, root, "channel_title_history").write("channel_title_history", history, history.schema)


def sentiment_by_channel_title(spark: SparkSession, root: str) -> DataFrame:
    """After the landed runs are merged and scored, sentiment of the comments written under each channel title."""
    t = Tables(spark, root)
    store = run_store(spark, root, "sentiment_by_channel_title")
    pipeline.run_pipeline(spark, root, store, None, N_VIDEOS, MAX_COMMENTS, export=False)
    titles = store.write("channel_title_history", H.channel_title_history(t.channels, t.channel_pages))
    return H.sentiment_by_channel_title(store.read("comments"), store.read("videos"), titles)


def replay_comment_paging(spark: SparkSession, root: str) -> DataFrame:
    """Replay of each run's comment fetch per video by following page tokens."""
    return G.replay_comment_paging(Tables(spark, root).comment_pages, MAX_COMMENTS)


def replay_playlist_paging(spark: SparkSession, root: str) -> DataFrame:
    """Replay of each run's upload-list fetch per playlist by following page tokens."""
    return G.replay_playlist_paging(Tables(spark, root).playlist_pages, N_VIDEOS)


def fetch_channel_pages(spark: SparkSession, root: str) -> DataFrame:
    """Fetch what each run needs from its channel inputs alone; one row per request made."""
    t = Tables(spark, root)
    store = run_store(spark, root, "fetch_channel_pages")
    return fetch_from_inputs(store, t.channel_requests, t.search_pages, t.channel_pages, t.playlist_pages,
                             t.comment_pages, N_VIDEOS, MAX_COMMENTS)


# -- scoring -------------------------------------------------------------------------------

def _scorer(t: Tables):
    return R.default_scorer(t.comments, cache_key=f"{t.root}/comments")


def score_comments(spark: SparkSession, root: str) -> DataFrame:
    """Label each comment of the landed batch (one per comment id) with the configured scorer."""
    t = Tables(spark, root)
    batch = I.comment_batch(t.comment_pages, MAX_COMMENTS)
    return R.score_comments(batch, _scorer(t))


def rescore_drift(spark: SparkSession, root: str) -> DataFrame:
    """Agreement per video between stored labels and a fresh scoring of the stored text."""
    t = Tables(spark, root)
    return R.rescore_drift(t.comments, _scorer(t))


def clear_scoring_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Score the stored comments that still need it, write them back and renew the video summary."""
    t = Tables(spark, root)
    store = run_store(spark, root, "clear_scoring_backlog")
    rest, scored = R.score_backlog(t.comments, _scorer(t))
    scored = store.write("scored_backlog", scored)
    comments = store.write("comments", rest.unionByName(scored.select(rest.columns)))
    store.write("sentiment_summary", S.video_summary(comments, t.videos))
    return scored.select("comment_id", "video_id", "reason", "old_label", "sentiment_label", "sentiment_score")


# -- replies -------------------------------------------------------------------------------

def _merge_replies(t: Tables, store: Store, comment_videos: DataFrame) -> DataFrame:
    """Merge the landed replies, scored, into the store; discarded threads go to the errors table."""
    store.write("ingest_errors", Y.reply_fetch_errors(t.reply_pages))
    batch = store.write("reply_batch", Y.reply_rows(Y.reply_batch(t.reply_pages), comment_videos, _scorer(t)))
    return store.merge("replies", batch, "reply_id")


def _comments_and_replies(t: Tables, store: Store) -> tuple[DataFrame, DataFrame]:
    """The stored comments and replies after the landed pages of both were merged and scored."""
    batch = store.write("comment_batch", I.comment_batch(t.comment_pages, MAX_COMMENTS))
    carry = [c for c in COMMENTS.names if c not in ("comment_id", "sentiment_label", "sentiment_score", "is_valid")]
    rows = store.write("scored_comments", R.score_comments(batch, _scorer(t), carry=carry).select(*COMMENTS.names), COMMENTS)
    comments = store.merge("comments", rows, "comment_id")
    return comments, _merge_replies(t, store, comments)


def ingest_replies(spark: SparkSession, root: str) -> DataFrame:
    """Clean and score the landed replies and merge them into a table of their own."""
    t = Tables(spark, root)
    columns = ["comment_id", "video_id"]
    landed = I.comment_batch(t.comment_pages, MAX_COMMENTS).select(*columns)
    store = run_store(spark, root, "ingest_replies")
    videos = upsert(t.comments.select(*columns), store.write("comment_videos", landed), "comment_id")
    return _merge_replies(t, store, videos)


def reply_sentiment_by_video(spark: SparkSession, root: str) -> DataFrame:
    """Per video, the sentiment of its replies next to that of its comments, and how many threads disagree."""
    comments, replies = _comments_and_replies(Tables(spark, root), run_store(spark, root, "reply_sentiment_by_video"))
    return Y.reply_sentiment_by_video(replies, comments)


def near_copy_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Texts that several authors posted with small changes, in stored comments and landed replies."""
    t = Tables(spark, root)
    comments = t.comments.select(F.lit("comment").alias("source"), F.col("comment_id").alias("text_id"), "author_name",
                                 F.col("comment_text").alias("text"))
    replies = Y.reply_batch(t.reply_pages).select(F.lit("reply").alias("source"), F.col("reply_id").alias("text_id"), "author_name",
                                                  F.col("reply_text").alias("text"))
    return find_campaigns(comments.unionByName(replies))


def purge_deleted_comments(spark: SparkSession, root: str) -> DataFrame:
    """Remove stored comments and replies that a later complete fetch no longer holds, and renew the summary.

    The ids that go are logged in the table ``deleted_rows`` first, without their texts."""
    t = Tables(spark, root)
    store = run_store(spark, root, "purge_deleted_comments")
    comments, replies = _comments_and_replies(t, store)
    parts = (
        ("comment", comments, "video_id", P.comment_page_ids(t.comment_pages)),
        ("reply", replies, "comment_id", P.reply_page_ids(t.reply_pages)),
    )
    judged, counts = [], []
    for source, stored, request, parsed in parts:
        parsed = store.write(f"{source}_page_ids", parsed)
        decided = store.write(f"deciding_{source}_fetches", D.deciding_fetches(parsed))
        rows = stored.select(F.col(f"{source}_id").alias("id"), F.col(request).alias("request_id"), "published_at")
        rows = store.write(f"judged_{source}_rows", D.judged_rows(rows, parsed, lambda item_id: item_id, decided))
        judged.append(rows.where("deleted").select(F.lit(source).alias("source"), "id", "request_id", "run_id"))
        counts.append(D.deletion_counts(rows, decided).select(F.lit(source).alias("source"), "*"))
    gone = store.write("deleted_rows", judged[0].unionByName(judged[1]))
    for source, table in (("comment", "comments"), ("reply", "replies")):
        store.remove(table, gone.where(F.col("source") == source).select(F.col("id").alias(f"{source}_id")), f"{source}_id")
    store.write("sentiment_summary", S.video_summary(store.read("comments"), t.videos))
    return counts[0].unionByName(counts[1])


# -- end-to-end runs and exports -----------------------------------------------------------

def channel_sentiment_run(spark: SparkSession, root: str) -> DataFrame:
    """Resolve, ingest, score, merge, summarise, export and report for every landed run."""
    store = run_store(spark, root, "channel_sentiment_run")
    return pipeline.run_pipeline(spark, root, store, None, N_VIDEOS, MAX_COMMENTS).report


def post_run_video_summary(spark: SparkSession, root: str) -> DataFrame:
    """The video summary after the landed runs were merged into the store and scored."""
    store = run_store(spark, root, "post_run_video_summary")
    return pipeline.run_pipeline(spark, root, store, None, N_VIDEOS, MAX_COMMENTS, export=False).video_summary


def video_sentiment_shift(spark: SparkSession, root: str) -> DataFrame:
    """How each video's positive share moved from the stored summary to the post-run summary."""
    t = Tables(spark, root)
    before = _summary(t)
    store = run_store(spark, root, "video_sentiment_shift")
    after = pipeline.run_pipeline(spark, root, store, None, N_VIDEOS, MAX_COMMENTS, export=False).video_summary
    b = before.select("video_id", F.col("total_comments").alias("before_total"), F.col("pos_pct").alias("before_pos_pct"))
    a = after.select("video_id", F.col("total_comments").alias("after_total"), F.col("pos_pct").alias("after_pos_pct"))
    j = b.join(a, "video_id", "full_outer")
    return j.select("video_id", F.coalesce("before_total", F.lit(0)).cast("bigint").alias("before_total"),
                    F.coalesce("after_total", F.lit(0)).cast("bigint").alias("after_total"),
                    "before_pos_pct", "after_pos_pct",
                    (F.col("after_pos_pct") - F.col("before_pos_pct")).alias("shift"))


def single_run_update(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    """Carry out one run alone, by default the one requested last, and say what it brought per input."""
    t = Tables(spark, root)
    if run_id is None:
        latest = t.channel_requests.orderBy(F.desc("requested_at"), F.desc("run_id")).first()
        run_id = latest["run_id"] if latest else -1
    store = run_store(spark, root, "single_run_update")
    result = pipeline.run_pipeline(spark, root, store, None, N_VIDEOS, MAX_COMMENTS, [run_id], selected_only=True)
    return pipeline.input_updates(store.read("resolved_inputs"), t.channel_pages.where(F.col("run_id") == run_id), store, result)


def export_tables_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export channels, videos, comments and the video summary as CSV; rows written per table."""
    store = run_store(spark, root, "export_tables_csv")
    return export_tables(spark, _exported(Tables(spark, root), store), f"{store.root}/exports")


def _exported(t: Tables, store: Store) -> dict[str, DataFrame]:
    return {"channels": t.channels, "videos": t.videos, "comments": t.comments,
            "sentiment_summary": S.ordered_summary(store.write("sentiment_summary", _summary(t)))}


def export_tables_csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Export the tables as CSV, read the files back and count what differs from the store."""
    store = run_store(spark, root, "export_tables_csv_round_trip")
    tables, out = _exported(Tables(spark, root), store), f"{store.root}/exports"
    export_tables(spark, tables, out)
    return compare_exports(spark, tables, out)


# -- streaming -----------------------------------------------------------------------------

def stream_comment_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed comment pages into the comments store (checkpointed, restartable)."""
    return ST.stream_comment_ingest(spark, root, job_dir(spark, "stream_comment_ingest"), None, MAX_COMMENTS)


def stream_video_summary(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed comment pages in and keep the video summary current."""
    return ST.stream_video_summary(spark, root, job_dir(spark, "stream_video_summary"), None,
                                   MAX_COMMENTS, N_VIDEOS)


def stream_fetch_errors(spark: SparkSession, root: str) -> DataFrame:
    """Streaming monitor: pages, failures and error rate per source and ten-minute window."""
    return SM.stream_fetch_errors(spark, root, job_dir(spark, "stream_fetch_errors"))


def stream_video_comment_counts(spark: SparkSession, root: str) -> DataFrame:
    """Streaming monitor: comment items and pages per video and hour of fetching."""
    return SM.stream_video_comment_counts(spark, root, job_dir(spark, "stream_video_comment_counts"))


def stream_run_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Streaming monitor: stages done, status and restarts of every run from its stage log."""
    return SM.stream_run_monitor(spark, root, job_dir(spark, "stream_run_monitor"))


def stream_stalled_runs(spark: SparkSession, root: str) -> DataFrame:
    """Streaming monitor: runs that fell silent before they were complete, each silence reported once."""
    return SM.stream_stalled_runs(spark, root, job_dir(spark, "stream_stalled_runs"))


def video_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Comment, author and like statistics per stored video."""
    t = Tables(spark, root)
    return C.video_engagement(t.comments, t.videos)
