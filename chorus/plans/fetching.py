"""Fetching all that runs need from their channel inputs alone, from a service or with landed pages in its place.

Each request follows from earlier answers: handles are searched, channels found or given are asked for,
then the uploads each channel names, then the comments of the videos listed. The answers to each kind of
request are landed in the store before anything reads them. A failed request is an error page among the
answers, and the others go on.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.operators import ingest as I
from chorus.operators import paging as G
from chorus.schemas import CHANNEL_BODY, PAGES, SEARCH_BODY
from chorus.sources import pages as P
from chorus.sources.fetch import fetch_pages
from chorus.sources.store import Store

_NO_CAP = 1 << 62


def _single(pages: DataFrame, body) -> DataFrame:
    """Pages of requests that have one page only."""
    rows = P.distinct_pages(pages, n_items=P.item_count(F.from_json("body", body)["items"]))
    return rows.withColumn("next_token", F.lit(None).cast("string"))


def _ask(store: Store, source: str, requests: DataFrame, pages: DataFrame, parsed: DataFrame, cap: int) -> tuple[DataFrame, DataFrame]:
    """The outcome of each of ``requests`` (``run_id, request_id``), and the landed pages that answered them."""
    asked = requests.where(F.col("request_id").isNotNull()).distinct()
    found = asked.join(G.replay_paging(parsed, cap), I.FETCH, "left")
    found = store.write(f"{source}_outcomes", found)
    key = [*I.FETCH, "page_no", "fetched_at", "page_hash"]
    answers = found.select(*I.FETCH, F.explode("answers").alias("answer")).select(*I.FETCH, "answer.*")
    hashed = pages.withColumn("page_hash", P.page_hash())
    landed = store.write(f"{source}_pages", hashed.join(answers, key, "left_semi").select(*P.PAGE_COLUMNS), PAGES)
    outcome = found.select("run_id", F.lit(source).alias("source"), "request_id",
                           F.coalesce("pages_followed", F.lit(0)).alias("pages"),
                           F.coalesce("items_followed", F.lit(0)).cast("bigint").alias("items"),
                           F.coalesce("end_reason", F.lit("missing")).alias("outcome"))
    return outcome, landed


def fetch_from_inputs(store: Store, requests: DataFrame, search: DataFrame, channel: DataFrame, playlist: DataFrame,
                      comment: DataFrame, n_videos: int = 10, max_comments: int = 500) -> DataFrame:
    """One row per request made: ``run_id, source, request_id, pages, items, outcome``.

    The answers land in the tables ``search_pages``, ``channel_pages``, ``playlist_pages`` and
    ``comment_pages`` of ``store``, which the ingests can then read.
    """
    handles = I.parse_channel_inputs(requests).select("run_id", F.col("handle").alias("request_id"))
    searches, found = _ask(store, "search", handles, search, _single(search, SEARCH_BODY), _NO_CAP)
    ids = I.resolve_channel_inputs(requests, found).select("run_id", F.col("channel_id").alias("request_id"))
    channels, named = _ask(store, "channel", ids, channel, _single(channel, CHANNEL_BODY), _NO_CAP)
    uploads = P.channel_items(named).where("has_items").select("run_id", F.col("uploads_playlist_id").alias("request_id"))
    playlists, listed = _ask(store, "playlist", uploads, playlist, P.parse_playlist_pages(playlist), n_videos)
    videos = I.kept_playlist_items(listed, n_videos).select("run_id", F.col("video_id").alias("request_id"))
    comments, _ = _ask(store, "comment", videos, comment, P.parse_comment_pages(comment), max_comments)
    return reduce(DataFrame.unionByName, [searches, channels, playlists, comments])


def fetch_to_folder(requests: DataFrame, transport, folder: str, n_videos: int = 10, max_comments: int = 500,
                    parallelism: int = 8) -> None:
    """Ask a service for all that the runs in ``requests`` need, and land the answers in a new ``folder``.

    ``requests`` is a table of channel inputs and ``transport`` performs one request (see ``fetch_pages``). The
    folder then holds ``channel_requests`` and the four page tables, and ``run_pipeline`` can take it as its root.
    Each kind of page is written before the next is asked for, so no request is made twice. Channels are
    asked for once per run, and comments only of the videos that a run selects.
    """
    spark = requests.sparkSession

    def land(source: str, asked: DataFrame, cap: int) -> DataFrame:
        path = f"{folder.rstrip('/')}/{source}_pages.parquet"
        asked = asked.where("request_id is not null").distinct()
        fetch_pages(asked, source, transport, cap, parallelism).write.parquet(path)
        return spark.read.schema(PAGES).parquet(path)

    path = f"{folder.rstrip('/')}/channel_requests.parquet"
    requests.write.parquet(path)
    requests = spark.read.schema(requests.schema).parquet(path)
    found = land("search", I.parse_channel_inputs(requests).select("run_id", F.col("handle").alias("request_id")), 1)
    named = land("channel", I.resolve_channel_inputs(requests, found).select("run_id", F.col("channel_id").alias("request_id")), 1)
    uploads = P.channel_items(named).where("has_items").select("run_id", F.col("uploads_playlist_id").alias("request_id"))
    listed = land("playlist", uploads, n_videos)
    land("comment", I.selected_videos(listed, named, n_videos).select("run_id", F.col("video_id").alias("request_id")), max_comments)
