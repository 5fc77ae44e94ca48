"""Ingest of landed pages into store rows: channels, videos and comments, plus their error rows.

Rules shared by the three ingests:

* exact repeats of a page row count once;
* a fetch (one run's pages for one request) with any failed page contributes nothing, while
  stored rows of that request stay;
* per-fetch caps keep the first ``n`` items in (page_no, position) order;
* within the batch, the row fetched last wins (latest ``fetched_at``, then larger ``run_id``,
  ``page_no``, ``position``);
* the batch replaces whole stored rows by key.

The cap is computed per page, not per item: a window over the pages of one fetch gives each page
the number of items on earlier pages, and only then are pages exploded into items. The window
sorts page headers, never items, and the hot video's fetches stay small per run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chorus.functions.inputs import channel_url, parse_channel_input
from chorus.functions.text import strip_ws
from chorus.operators.upsert import last_write_wins, upsert
from chorus.schemas import COMMENTS, ERRORS
from chorus.sources import pages as P

MAX_COMMENTS_DEFAULT = 500
N_VIDEOS_DEFAULT = 10
FETCH = ["run_id", "request_id"]
LATEST = ["fetched_at", "run_id", "page_no", "position"]
# Comment ids can be landed under two videos with every other order column equal (a page copied
# under another video); the larger video id then wins, so the choice never depends on scheduling.
COMMENT_ORDER = [*LATEST, "video_id"]


def _page_order() -> list[Column]:
    # page_no orders a fetch's pages; the rest only breaks ties between distinct rows of one page.
    return [F.col("page_no"), F.col("fetched_at"), F.col("page_hash")]


def capped_pages(parsed: DataFrame, cap: int, failed: Column) -> DataFrame:
    """Pages of successful fetches that still hold items below the cap.

    Adds ``items_before`` (items on earlier pages of the same fetch). ``failed`` marks a page that
    fails its whole fetch. Both window columns use one window specification, so Spark sorts the
    pages of each fetch once.
    """
    ordered = Window.partitionBy(*FETCH).orderBy(*_page_order())
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    marked = (
        parsed.withColumn("_failed", failed.cast("int"))
        .withColumn("_fetch_failed", F.max("_failed").over(whole))
        .withColumn("items_before", F.coalesce(F.sum("n_items").over(earlier), F.lit(0)).cast("bigint"))
    )
    kept = marked.where((F.col("_fetch_failed") == 0) & (F.col("items_before") < F.lit(cap)))
    return kept.drop("_fetch_failed", "_failed")


def explode_capped(pages: DataFrame, cap: int) -> DataFrame:
    """One row per kept item: ``item`` and its 0-based ``position`` on the page."""
    exploded = pages.select("*", F.posexplode("items").alias("position", "item")).drop("items")
    return exploded.where(F.col("items_before") + F.col("position") < F.lit(cap))


# -- comments ------------------------------------------------------------------------------

def comment_pages_parsed(comment_pages: DataFrame, before: Column | None = None) -> DataFrame:
    pages = comment_pages if before is None else comment_pages.where(before)
    return P.parse_comment_pages(pages, by_request=True)


def kept_comment_items(comment_pages: DataFrame, max_comments: int = 500,
                       before: Column | None = None) -> DataFrame:
    """Items kept by the comment ingest, before last-write-wins: failed fetches dropped, first
    ``max_comments`` per fetch. Columns: ``run_id, video_id, page_no, position, fetched_at`` and
    the raw item fields."""
    parsed = comment_pages_parsed(comment_pages, before)
    failed = F.col("error").isNotNull() | F.col("missing_id")
    kept = explode_capped(capped_pages(parsed, max_comments, failed), max_comments)
    return kept.select(
        "run_id", F.col("request_id").alias("video_id"), "page_no", "position", "fetched_at",
        *P.comment_item_columns(F.col("item")),
    )


def comment_batch(comment_pages: DataFrame, max_comments: int = 500,
                  before: Column | None = None, key: str | Sequence[str] = "comment_id") -> DataFrame:
    """One store row per comment id from the landed pages (cleaned text; unscored).

    Keeps ``fetched_at``, ``run_id``, ``page_no`` and ``position`` of the winning item. With the key
    ``("run_id", "comment_id")`` every run has its own row."""
    items = kept_comment_items(comment_pages, max_comments, before)
    rows = items.select(*LATEST, *P.comment_row_columns(items))
    return last_write_wins(rows, key, COMMENT_ORDER)


def store_rows(batch: DataFrame, scores: DataFrame | None = None) -> DataFrame:
    """A comment batch as rows of the comments table.

    ``scores`` (``comment_id, sentiment_label, sentiment_score``) labels them; without it they are
    unscored and show up in the scoring backlog.
    """
    if scores is not None:
        rows = batch.join(scores.select("comment_id", "sentiment_label", "sentiment_score"), "comment_id", "left")
    else:
        rows = batch.withColumn("sentiment_label", F.lit(None).cast("string")) \
            .withColumn("sentiment_score", F.lit(None).cast("double"))
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in COMMENTS.fields])


def ingest_comments(stored: DataFrame, batch: DataFrame, scores: DataFrame | None = None) -> DataFrame:
    """Merge a comment batch into the stored comments (whole-row replace by ``comment_id``)."""
    return upsert(stored.select(*COMMENTS.names), store_rows(batch, scores), "comment_id")


def comment_fetch_errors(comment_pages: DataFrame) -> DataFrame:
    """One row per failed comment fetch (run, video): reason, failed page and items discarded."""
    return failed_fetches(comment_pages_parsed(comment_pages), "missing comment id").withColumnRenamed("request_id", "video_id")


def failed_fetches(parsed: DataFrame, missing_id: str) -> DataFrame:
    """``run_id, request_id, reason, failed_page, items_discarded`` of fetches with a failed page or an item
    without id, for which ``missing_id`` is the reason."""
    g = parsed.groupBy("run_id", "request_id").agg(
        F.min(F.when(F.col("error").isNotNull(), F.struct("page_no", "error"))).alias("_err"),
        F.min(F.when(F.col("error").isNull() & F.col("missing_id"), F.col("page_no"))).alias("_miss"),
        F.sum(F.when(F.col("error").isNull(), F.col("n_items")).otherwise(0)).alias("items_discarded"),
    )
    failed = g.where(F.col("_err").isNotNull() | F.col("_miss").isNotNull())
    return failed.select(
        "run_id", "request_id", F.coalesce(F.col("_err.error"), F.lit(missing_id)).alias("reason"),
        F.coalesce(F.col("_err.page_no"), F.col("_miss")).cast("int").alias("failed_page"),
        F.col("items_discarded").cast("bigint"),
    )


# -- channels ------------------------------------------------------------------------------

def channel_batch(channel_pages: DataFrame) -> DataFrame:
    """One channel row per channel id from successful, non-empty channel pages (latest wins)."""
    items = P.channel_items(channel_pages).where("has_items")
    rows = items.select(
        "channel_id", "channel_title", channel_url("channel_id").alias("channel_url"),
        F.col("fetched_at").alias("retrieved_at"), "run_id", "fetched_at",
    )
    won = last_write_wins(rows, "channel_id", ["fetched_at", "run_id"])
    return won.select("channel_id", "channel_title", "channel_url", "retrieved_at")


def ingest_channels(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of channel rows, best a written one, into the stored channels."""
    return upsert(stored, batch, "channel_id")


def channel_page_errors(channel_pages: DataFrame) -> DataFrame:
    """Error rows for failed channel pages and for successful pages naming no channel."""
    items = P.channel_items(channel_pages).where(~F.col("has_items"))
    return items.select(
        "run_id", F.lit("channel").alias("stage"), F.col("channel_id").alias("subject"),
        F.coalesce(F.col("error"), F.lit("not_found")).alias("reason"), "page_no",
    )


# -- videos --------------------------------------------------------------------------------

def playlist_owners(channel_pages: DataFrame) -> DataFrame:
    """``run_id, playlist_id, channel_id``: the channel whose page in the same run names the
    playlist as its uploads list (latest page wins if several do)."""
    items = P.channel_items(channel_pages).where("has_items").where(F.col("uploads_playlist_id").isNotNull())
    return items.groupBy("run_id", F.col("uploads_playlist_id").alias("playlist_id")).agg(
        F.max_by("channel_id", F.struct("fetched_at", "channel_id")).alias("channel_id")
    )


def kept_playlist_items(playlist_pages: DataFrame, n_videos: int = 10) -> DataFrame:
    """Items kept per (run, playlist): failed fetches dropped, first ``n_videos`` in order."""
    parsed = P.parse_playlist_pages(playlist_pages, by_request=True)
    kept = explode_capped(capped_pages(parsed, n_videos, F.col("error").isNotNull()), n_videos)
    return kept.select(
        "run_id", F.col("request_id").alias("playlist_id"), "page_no", "position", "fetched_at",
        *P.playlist_item_columns(F.col("item")),
    )


def selected_videos(playlist_pages: DataFrame, channel_pages: DataFrame, n_videos: int = 10) -> DataFrame:
    """The videos each run selects: kept items of playlists that a channel of the run owns."""
    items = kept_playlist_items(playlist_pages, n_videos).where(F.col("video_id").isNotNull())
    return items.join(playlist_owners(channel_pages), ["run_id", "playlist_id"], "inner")


def pages_of_videos(comment_pages: DataFrame, selected: DataFrame) -> DataFrame:
    """Only the comment pages of videos that their run selected."""
    wanted = selected.select("run_id", F.col("video_id").alias("request_id")).distinct()
    return comment_pages.join(wanted, FETCH, "left_semi")


def video_batch(playlist_pages: DataFrame, channel_pages: DataFrame, n_videos: int = 10) -> DataFrame:
    """One video row per video id from the videos that runs select."""
    owned = selected_videos(playlist_pages, channel_pages, n_videos)
    rows = owned.select(*LATEST, "playlist_id", *P.video_row_columns())
    won = last_write_wins(rows, "video_id", [*LATEST, "playlist_id"])
    return won.select(*[c for c in won.columns if c not in (*LATEST, "playlist_id")])


def ingest_videos(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of video rows, best a written one, into the stored videos."""
    return upsert(stored, batch, "video_id")


def playlist_page_errors(playlist_pages: DataFrame) -> DataFrame:
    pages = P.distinct_pages(playlist_pages.where(F.col("error").isNotNull()))
    return pages.select("run_id", F.lit("playlist").alias("stage"), F.col("request_id").alias("subject"),
                        F.col("error").alias("reason"), "page_no")


# -- channel inputs ------------------------------------------------------------------------

def parse_channel_inputs(requests: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Each input's channel id or handle, with the columns of ``requests`` named in ``carry``."""
    parsed = requests.select("request_id", "run_id", "channel_input", *carry,
                             parse_channel_input("channel_input").alias("_p"))
    return parsed.select("request_id", "run_id", "channel_input", *carry,
                         F.col("_p.channel_id").alias("channel_id"), F.col("_p.handle").alias("handle"))


def first_error() -> Column:
    """The error of the group's failed page that was fetched first."""
    return F.min(F.when(F.col("error").isNotNull(), F.struct("fetched_at", "error")))["error"]


def search_outcomes(search_pages: DataFrame) -> DataFrame:
    """Per (run, handle): the top hit of the latest successful search with hits, and whether any
    search succeeded at all; else the error of the one that failed first."""
    first = F.get(F.from_json("body", P.SEARCH_BODY)["items"], 0)
    marked = P.distinct_pages(search_pages, first=first).select(
        "run_id", F.col("request_id").alias("handle"), "fetched_at", "error",
        F.col("error").isNull().alias("ok"),
        (F.col("error").isNull() & F.col("first").isNotNull()).alias("hit"),
        F.col("first.snippet.channelId").alias("top_channel_id"),
    )
    return marked.groupBy("run_id", "handle").agg(
        F.max("ok").alias("any_ok"),
        F.max("hit").alias("any_hit"),
        first_error().alias("search_error"),
        F.max_by(F.when(F.col("hit"), F.col("top_channel_id")),
                 F.struct("hit", "fetched_at")).alias("top_channel_id"),
    )


def resolve_channel_inputs(requests: DataFrame, search_pages: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per channel input: ``request_id, run_id, handle, channel_id, status``.

    Status is ``direct`` (an id in the input), ``searched`` (top hit of the same run's search),
    ``not_found`` (a successful search without hits) or ``failed`` (only failed searches, or
    none). Unresolved inputs stay as status rows, so the other inputs of a run continue. ``carry`` names
    more columns to keep, of ``requests`` or ``search_outcomes``.
    """
    parsed = parse_channel_inputs(requests, [c for c in carry if c in requests.columns and c != "channel_input"])
    outcomes = search_outcomes(search_pages)
    j = parsed.join(outcomes, ["run_id", "handle"], "left")
    status = (
        F.when(F.col("channel_id").isNotNull(), "direct")
        .when(F.coalesce(F.col("any_hit"), F.lit(False)), "searched")
        .when(F.coalesce(F.col("any_ok"), F.lit(False)), "not_found")
        .otherwise("failed")
    )
    return j.select(
        "request_id", "run_id", "handle",
        F.coalesce(F.col("channel_id"), F.when(status == "searched", F.col("top_channel_id"))).alias("channel_id"),
        status.alias("status"), *carry,
    )


def run_acceptance(requests: DataFrame, search_pages: DataFrame, channel_pages: DataFrame) -> DataFrame:
    """Whether all inputs of a run lead to a channel: ``run_id, inputs, failed_inputs, accepted, stopped_by, message``.

    An input fails without a channel id, and without a successful channel page that names the channel.
    ``stopped_by`` and ``message`` are about the first input that fails, by ``requested_at``.
    """
    inputs = resolve_channel_inputs(requests, search_pages, ["channel_input", "requested_at", "search_error"])
    named = F.coalesce(F.col("has_items"), F.lit(False))
    found = P.channel_items(channel_pages).groupBy("run_id", "channel_id").agg(
        F.max(named).alias("_named"), F.max(F.col("error").isNull()).alias("_answered"), first_error().alias("_channel_error"))
    rows = inputs.join(found, ["run_id", "channel_id"], "left")
    unresolved = F.when(F.col("status") == "not_found", F.concat(
        F.lit("Channel not found for input: "), strip_ws("channel_input"))).otherwise(F.col("search_error"))
    unnamed = F.when(F.col("_answered"), F.concat(
        F.lit("No channel data for channel_id: "), "channel_id")).otherwise(F.col("_channel_error"))
    failed = F.col("channel_id").isNull() | ~F.coalesce("_named", F.lit(False))
    message = F.when(F.col("channel_id").isNull(), unresolved).otherwise(unnamed)
    rows = rows.select("run_id", failed.alias("_failed"), F.struct("requested_at", "request_id", message.alias("message")).alias("_input"))
    runs = rows.groupBy("run_id").agg(F.count(F.lit(1)).alias("inputs"), F.count_if("_failed").alias("failed_inputs"),
                                      F.min(F.when(F.col("_failed"), F.col("_input"))).alias("_first"))
    return runs.select("run_id", "inputs", "failed_inputs", (F.col("failed_inputs") == 0).alias("accepted"),
                       F.col("_first.request_id").alias("stopped_by"), F.col("_first.message").alias("message"))


# -- the errors table ----------------------------------------------------------------------

def ingest_error_log(requests: DataFrame, search_pages: DataFrame, channel_pages: DataFrame,
                     playlist_pages: DataFrame, comment_pages: DataFrame) -> DataFrame:
    """Unresolved inputs, failed pages, empty channel pages and comment items without an id."""
    resolved = resolve_channel_inputs(requests, search_pages).where(F.col("status").isin("not_found", "failed"))
    unresolved = resolved.join(requests.select("request_id", "channel_input"), "request_id").select(
        "run_id", F.lit("resolve").alias("stage"), F.col("channel_input").alias("subject"),
        F.col("status").alias("reason"), F.lit(None).cast("int").alias("page_no"),
    )
    failed = []
    for name, pages in (("search", search_pages), ("channel", channel_pages),
                        ("playlist", playlist_pages), ("comment", comment_pages)):
        failed.append(P.distinct_pages(pages.where(F.col("error").isNotNull())).select(
            "run_id", F.lit(name).alias("stage"), F.col("request_id").alias("subject"),
            F.col("error").alias("reason"), "page_no"))
    empty_channels = P.channel_items(channel_pages).where(F.col("error").isNull() & ~F.col("has_items")).select(
        "run_id", F.lit("channel").alias("stage"), F.col("channel_id").alias("subject"),
        F.lit("not_found").alias("reason"), "page_no")
    parsed = P.parse_comment_pages(comment_pages.where(F.col("error").isNull()))
    no_id = parsed.select("run_id", "request_id", "page_no", F.explode("items").alias("item")).where(
        F.col("item.snippet.topLevelComment.id").isNull()).select(
        "run_id", F.lit("comment").alias("stage"), F.col("request_id").alias("subject"),
        F.lit("missing comment id").alias("reason"), "page_no")
    out = unresolved
    for part in [*failed, empty_channels, no_id]:
        out = out.unionByName(part)
    return out.select(*[F.col(f.name).cast(f.dataType) for f in ERRORS.fields])
