"""Fixed schemas of the stored tables, the landed page tables and the JSON page bodies.

Every reader applies one of these explicitly, so no job depends on schema inference and a table
that has not been written yet can still be read as an empty, typed DataFrame.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType, DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

_TYPES = {"string": StringType(), "bigint": LongType(), "int": IntegerType(), "double": DoubleType(),
          "boolean": BooleanType(), "timestamp": TimestampType()}


def _flat(columns: str) -> StructType:
    """A flat schema from ``"name type, name type"`` with the primitive types above."""
    fields = []
    for part in columns.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


CHANNELS = _flat(
    "channel_id string, channel_title string, channel_url string, retrieved_at timestamp"
)

VIDEOS = _flat(
    "video_id string, channel_id string, video_title string, published_at timestamp, "
    "like_count bigint, comment_count bigint, video_url string"
)

COMMENTS = _flat(
    "comment_id string, video_id string, author_name string, comment_text string, "
    "like_count bigint, published_at timestamp, sentiment_label string, "
    "sentiment_score double, raw_language string, is_valid int"
)

VIDEO_SUMMARY = _flat(
    "video_id string, total_comments bigint, pos_count bigint, neg_count bigint, "
    "neu_count bigint, avg_sentiment_score double, pos_pct double, neg_pct double, "
    "neu_pct double, channel_id string, video_title string"
)

CHANNEL_SUMMARY = _flat(
    "channel_id string, total_comments bigint, pos_count bigint, neg_count bigint, "
    "neu_count bigint, pos_pct double, neg_pct double, neu_pct double"
)

REPLIES = _flat(
    "reply_id string, comment_id string, video_id string, author_name string, reply_text string, "
    "like_count bigint, published_at timestamp, sentiment_label string, sentiment_score double, is_valid int"
)

CHANNEL_REQUESTS = _flat(
    "request_id bigint, run_id bigint, channel_input string, requested_at timestamp"
)

RUN_STAGES = _flat("run_id bigint, stage string, ok boolean, logged_at timestamp")

PAGES = _flat(
    "request_id string, page_no int, page_token string, body string, error string, "
    "run_id bigint, fetched_at timestamp"
)

ERRORS = _flat(
    "run_id bigint, stage string, subject string, reason string, page_no int"
)

COMMENT_CHANGES = _flat(
    "comment_id string, change_no int, change string, run_id bigint, changed_at timestamp, video_id string, "
    "author_name string, comment_text string, like_count bigint, published_at timestamp, raw_language string, is_valid int"
)

SUMMARY_HISTORY = _flat(
    "run_id bigint, video_id string, total_before bigint, total_comments bigint, pos_count bigint, neg_count bigint, "
    "neu_count bigint, pos_pct double"
)

RUN_STARTS = _flat("run_id bigint, started_at timestamp")

TABLE_SCHEMAS = {
    "channels": CHANNELS,
    "videos": VIDEOS,
    "comments": COMMENTS,
    "sentiment_summary": VIDEO_SUMMARY,
    "channel_requests": CHANNEL_REQUESTS,
    "run_stages": RUN_STAGES,
    "search_pages": PAGES,
    "channel_pages": PAGES,
    "playlist_pages": PAGES,
    "comment_pages": PAGES,
    "reply_pages": PAGES,
    "replies": REPLIES,
    "ingest_errors": ERRORS,
    "comment_changes": COMMENT_CHANGES,
    "video_summary_history": SUMMARY_HISTORY,
    "applied_runs": RUN_STARTS,
}

# Page table name -> source name used in monitoring outputs.
PAGE_SOURCES = {
    "search_pages": "search",
    "channel_pages": "channel",
    "playlist_pages": "playlist",
    "comment_pages": "comment",
}

# JSON bodies, as DDL strings for from_json: only the fields the jobs read, plus the paging token.
SEARCH_BODY = "items array<struct<snippet:struct<channelId:string>>>"

CHANNEL_BODY = (
    "items array<struct<id:string, snippet:struct<title:string>, "
    "contentDetails:struct<relatedPlaylists:struct<uploads:string>>>>"
)

PLAYLIST_BODY = (
    "nextPageToken string, items array<struct<snippet:struct<title:string>, "
    "contentDetails:struct<videoId:string, videoPublishedAt:string>>>"
)

COMMENT_BODY = (
    "nextPageToken string, items array<struct<snippet:struct<topLevelComment:struct<"
    "id:string, snippet:struct<authorDisplayName:string, textDisplay:string, "
    "likeCount:bigint, publishedAt:string>>>>>"
)

REPLY_BODY = (
    "nextPageToken string, items array<struct<id:string, snippet:struct<authorDisplayName:string, "
    "textDisplay:string, likeCount:bigint, publishedAt:string>>>"
)

# The six stages a run logs, in order.
RUN_STAGE_ORDER = ("resolve_input", "fetch_videos", "fetch_comments", "store", "score", "report")
