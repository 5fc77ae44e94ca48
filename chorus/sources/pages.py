"""Landed API response pages: reading, de-duplication and flattening of the JSON bodies.

Page tables share one envelope (``request_id, page_no, page_token, body, error, run_id,
fetched_at``). A page row may be landed twice, identical in every column; such repeats count
once everywhere. Bodies are parsed on the JVM with ``from_json`` and an explicit schema holding
only the fields the jobs read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chorus.functions.inputs import video_url
from chorus.functions.text import clean_text
from chorus.schemas import CHANNEL_BODY, COMMENT_BODY, PAGES, PLAYLIST_BODY, REPLY_BODY, SEARCH_BODY

PAGE_COLUMNS = [f.name for f in PAGES.fields]


def page_hash() -> Column:
    """Hash that tells apart pages with one place and time."""
    return F.xxhash64("body", "error", "page_token")


def hashed_pages(pages: DataFrame, **parsed: Column) -> DataFrame:
    """Page rows with ``page_hash`` (of body, error and token) and the columns ``parsed`` in place of the body.

    Bodies are parsed and hashed where they are read, so no later shuffle carries them.
    """
    return pages.select(*[c for c in PAGE_COLUMNS if c != "body"],
                        page_hash().alias("page_hash"),
                        *[column.alias(name) for name, column in parsed.items()])


def distinct_pages(pages: DataFrame, by_request: bool = False, **parsed: Column) -> DataFrame:
    """The ``hashed_pages`` of a page table, exact repeats dropped.

    With ``by_request`` the rows are first hash-partitioned by ``(run_id, request_id)``: the
    de-duplication reuses that partitioning, and so do later windows or aggregates over one
    request's pages.
    """
    rows = hashed_pages(pages, **parsed)
    if by_request:
        rows = rows.repartition("run_id", "request_id")
    return rows.dropDuplicates()


def item_count(items: Column) -> Column:
    """Number of elements of an array column; 0 for NULL."""
    return F.coalesce(F.when(items.isNotNull(), F.size(items)), F.lit(0))


def _opened(rows: DataFrame) -> DataFrame:
    """``doc`` of parsed pages as ``items``, their number, the token of the next page and whether there was a body."""
    return (rows.withColumn("has_body", F.col("doc").isNotNull()).withColumn("items", F.col("doc.items")).withColumn("next_token", F.col("doc.nextPageToken"))
            .drop("doc").withColumn("n_items", item_count(F.col("items"))))


def parse_comment_pages(pages: DataFrame, by_request: bool = False) -> DataFrame:
    """Distinct comment pages with their ``items``, item count, next token and id check."""
    missing_id = F.exists("items", lambda x: x["snippet"]["topLevelComment"]["id"].isNull())
    rows = _opened(distinct_pages(pages, by_request, doc=F.from_json("body", COMMENT_BODY)))
    return rows.withColumn("missing_id", F.coalesce(missing_id, F.lit(False)))


def parse_reply_pages(pages: DataFrame, by_request: bool = False) -> DataFrame:
    """Distinct reply pages with their ``items``, item count, next token and id check."""
    rows = _opened(distinct_pages(pages, by_request, doc=F.from_json("body", REPLY_BODY)))
    return rows.withColumn("missing_id", F.coalesce(F.exists("items", lambda x: x["id"].isNull()), F.lit(False)))


def comment_page_ids(pages: DataFrame) -> DataFrame:
    """Distinct comment pages whose ``items`` are ids alone, so that no text is shuffled."""
    return _page_ids(pages, F.from_json("body", COMMENT_BODY), lambda x: x["snippet"]["topLevelComment"]["id"])


def reply_page_ids(pages: DataFrame) -> DataFrame:
    """Distinct reply pages whose ``items`` are ids alone, so that no text is shuffled."""
    return _page_ids(pages, F.from_json("body", REPLY_BODY), lambda x: x["id"])


def _page_ids(pages: DataFrame, doc: Column, item_id) -> DataFrame:
    rows = distinct_pages(pages, items=F.transform(doc["items"], item_id), next_token=doc["nextPageToken"], has_body=doc.isNotNull())
    return rows.withColumn("missing_id", F.coalesce(F.exists("items", lambda x: x.isNull()), F.lit(False)))


def comment_item_columns(item: Column) -> list[Column]:
    """Typed comment fields of one parsed item, raw text kept."""
    return _posted_columns(item["snippet"]["topLevelComment"], "comment")


def reply_item_columns(item: Column) -> list[Column]:
    """Typed reply fields of one parsed item, raw text kept."""
    return _posted_columns(item, "reply")


def _posted_columns(post: Column, kind: str) -> list[Column]:
    snip = post["snippet"]
    return [
        post["id"].alias(f"{kind}_id"),
        snip["authorDisplayName"].alias("author_name"),
        snip["textDisplay"].alias(f"{kind}_text"),
        F.coalesce(snip["likeCount"], F.lit(0)).cast("bigint").alias("like_count"),
        F.try_to_timestamp(snip["publishedAt"]).alias("published_at"),
    ]


def comment_items(comment_pages: DataFrame) -> DataFrame:
    """One typed row per comment item of every successful page, with its source position."""
    pages = distinct_pages(comment_pages.where(F.col("error").isNull()), items=F.from_json("body", COMMENT_BODY)["items"])
    parsed = pages.select(
        "run_id", F.col("request_id").alias("video_id"), "page_no", "fetched_at",
        "items",
    )
    exploded = parsed.select(
        "run_id", "video_id", "page_no", "fetched_at",
        F.posexplode("items").alias("position", "item"),
    )
    return exploded.select(
        "run_id", "video_id", "page_no", "position",
        *comment_item_columns(F.col("item")),
        "fetched_at",
    )


def search_hits(search_pages: DataFrame) -> DataFrame:
    """Ranked candidate channels per searched handle and run: ``handle, run_id, rank, channel_id``."""
    pages = distinct_pages(search_pages.where(F.col("error").isNull()), items=F.from_json("body", SEARCH_BODY)["items"])
    parsed = pages.select(
        F.col("request_id").alias("handle"), "run_id", "fetched_at",
        "items",
    )
    return parsed.select(
        "handle", "run_id", "fetched_at", F.posexplode("items").alias("rank", "item")
    ).select("handle", "run_id", "rank", F.col("item.snippet.channelId").alias("channel_id"),
             "fetched_at")


def channel_items(channel_pages: DataFrame) -> DataFrame:
    """Every distinct channel page with its first item's title and uploads playlist.

    ``has_items`` tells successful pages that named a channel apart from empty ones; failed pages
    keep their ``error``.
    """
    pages = distinct_pages(channel_pages, first=F.get(F.from_json("body", CHANNEL_BODY)["items"], 0))
    first = F.col("first")
    return pages.select(
        "run_id", F.col("request_id").alias("channel_id"), "page_no", "error", "fetched_at",
        (F.col("error").isNull() & first.isNotNull()).alias("has_items"),
        first["snippet"]["title"].alias("channel_title"),
        first["contentDetails"]["relatedPlaylists"]["uploads"].alias("uploads_playlist_id"),
    )


def parse_playlist_pages(pages: DataFrame, by_request: bool = False) -> DataFrame:
    """Distinct playlist pages with their ``items``, item count and next token."""
    return _opened(distinct_pages(pages, by_request, doc=F.from_json("body", PLAYLIST_BODY)))


def playlist_item_columns(item: Column) -> list[Column]:
    vid = item["contentDetails"]["videoId"]
    return [
        vid.alias("video_id"),
        item["snippet"]["title"].alias("video_title"),
        F.try_to_timestamp(item["contentDetails"]["videoPublishedAt"]).alias("published_at"),
    ]


def playlist_items(playlist_pages: DataFrame) -> DataFrame:
    """One row per item of every successful playlist page: ``run_id, playlist_id, page_no,
    position, video_id, video_title, published_at, fetched_at``."""
    pages = distinct_pages(playlist_pages.where(F.col("error").isNull()), items=F.from_json("body", PLAYLIST_BODY)["items"])
    parsed = pages.select(
        "run_id", F.col("request_id").alias("playlist_id"), "page_no", "fetched_at",
        "items",
    )
    return parsed.select(
        "run_id", "playlist_id", "page_no", "fetched_at",
        F.posexplode("items").alias("position", "item"),
    ).select("run_id", "playlist_id", "page_no", "position", *playlist_item_columns(F.col("item")),
             "fetched_at")


def comment_row_columns(item_cols: DataFrame) -> list[Column]:
    """Store columns of a flattened comment item (cleaned text, validity from text)."""
    text = clean_text(F.col("comment_text"))
    return [
        F.col("comment_id"), F.col("video_id"), F.col("author_name"),
        text.alias("comment_text"), F.col("like_count"), F.col("published_at"),
        F.lit(None).cast("string").alias("raw_language"),
        (text != "").cast("int").alias("is_valid"),
    ]


def video_row_columns() -> list[Column]:
    return [
        F.col("video_id"), F.col("channel_id"), F.col("video_title"), F.col("published_at"),
        F.lit(0).cast("bigint").alias("like_count"), F.lit(0).cast("bigint").alias("comment_count"),
        video_url("video_id").alias("video_url"),
    ]
