"""Builders of small landed-page rows for tests. All ids, names and texts are made up."""

from __future__ import annotations

import datetime as dt
import json

from chorus.schemas import PAGES

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def at(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def comment_item(cid, text="nice video", author="@someone", likes=0, published="2026-02-01T10:00:00Z",
                 omit=()):
    snip = {"authorDisplayName": author, "textDisplay": text, "likeCount": likes, "publishedAt": published}
    for key in omit:
        snip.pop(key, None)
    top = {"snippet": snip}
    if cid is not None:
        top["id"] = cid
    return {"snippet": {"topLevelComment": top}}


def comment_body(items, next_token=None):
    body = {"items": items}
    if next_token:
        body["nextPageToken"] = next_token
    return json.dumps(body)


def playlist_body(videos, next_token=None):
    items = [{"snippet": {"title": title}, "contentDetails": {"videoId": vid, **({"videoPublishedAt": pub} if pub else {})}}
             for vid, title, pub in videos]
    body = {"items": items}
    if next_token:
        body["nextPageToken"] = next_token
    return json.dumps(body)


def channel_body(channel_id, title, playlist):
    if channel_id is None:
        return json.dumps({"items": []})
    return json.dumps({"items": [{"id": channel_id, "snippet": {"title": title},
                                  "contentDetails": {"relatedPlaylists": {"uploads": playlist}}}]})


def search_body(channel_ids):
    return json.dumps({"items": [{"snippet": {"channelId": c}} for c in channel_ids]})


def page(request_id, page_no, body=None, error=None, run_id=1, minute=0, token=None):
    return (request_id, page_no, token, body, error, run_id, at(minute))


def pages_df(spark, rows):
    return spark.createDataFrame(rows, PAGES)


def reply_item(rid, text="well said", author="@someone", likes=0, published="2026-02-02T10:00:00Z"):
    snip = {"authorDisplayName": author, "textDisplay": text, "likeCount": likes, "publishedAt": published}
    return {"snippet": snip} | ({"id": rid} if rid is not None else {})
