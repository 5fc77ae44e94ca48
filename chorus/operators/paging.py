"""Replay of a paged fetch over landed pages: follow page tokens from the first page.

For each (run, request) with a first page (``page_no = 0``, no ``page_token``), the walk visits
pages in token order: a failed page ends it with ``error``; otherwise the page's items are added
and the walk ends with ``cap`` once the running count reaches the cap (items past the cap are not
taken), with ``end`` when the page has no next token, and with ``missing`` when no landed page of
the same run and request carries that token (or it leads back to a page already visited).

When distinct landed rows claim the same place (two first pages of one fetch, or two pages with
the same token), the walk follows the one fetched first.

The page headers of a fetch, a few numbers and tokens each, are gathered in one array, and one
expression walks over it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chorus.sources import pages as P


def _walk(headers: Column, cap: int) -> Column:
    """Where the walk over the ``headers`` of one fetch ends: ``followed, items, token, answers, reason``."""
    start = F.struct(F.lit(0).alias("followed"), F.lit(0).cast("bigint").alias("items"),
                     F.lit(None).cast("string").alias("token"), F.array().cast("array<struct<page_no: int, fetched_at: timestamp, page_hash: bigint>>").alias("answers"),
                     F.lit(None).cast("string").alias("reason"))

    def visit(state: Column, page: Column) -> Column:
        answer = F.struct(*[page[name].alias(name) for name in ("page_no", "fetched_at", "page_hash")])
        lost = page["page_no"].isNull() | F.array_contains(state["answers"], answer)
        items = state["items"] + F.when(lost | page["failed"], 0).otherwise(page["n_items"])
        reason = (F.when(lost, "missing").when(page["failed"], "error").when(items >= cap, "cap")
                  .when(page["next_token"].isNull(), "end"))
        return F.struct((state["followed"] + F.when(lost, 0).otherwise(1)).alias("followed"),
                        F.least(items, F.lit(cap)).cast("bigint").alias("items"), page["next_token"].alias("token"),
                        F.when(lost, state["answers"]).otherwise(F.array_append(state["answers"], answer)).alias("answers"),
                        reason.alias("reason"))

    def step(state: Column, _: Column) -> Column:
        fitting = F.filter(headers, lambda p: p["page_token"].eqNullSafe(state["token"])
                           & ((state["followed"] > 0) | (p["page_no"] == 0)))
        next_state = F.transform(F.array(F.get(fitting, 0)), lambda page: visit(state, page))[0]
        return F.when(state["reason"].isNotNull(), state).otherwise(next_state)

    return F.aggregate(F.sequence(F.lit(0), F.size(headers)), start, step)


def replay_paging(parsed_pages: DataFrame, cap: int) -> DataFrame:
    """``run_id, request_id, pages_followed, items_followed, end_reason, answers`` per replayed fetch.

    ``parsed_pages`` are page rows with ``next_token`` and ``n_items`` parsed; ``answers`` names those visited."""
    header = F.struct("fetched_at", "page_no", "next_token", "page_token", F.col("n_items").cast("bigint").alias("n_items"),
                      "page_hash",
                      F.col("error").isNotNull().alias("failed"))
    fetches = parsed_pages.groupBy("run_id", "request_id").agg(F.sort_array(F.collect_set(header)).alias("headers"))
    fetches = fetches.where(F.exists("headers", lambda p: (p["page_no"] == 0) & p["page_token"].isNull()))
    return fetches.withColumn("walk", _walk(F.col("headers"), cap)).select(
        "run_id", "request_id", F.col("walk.followed").alias("pages_followed"), F.col("walk.items").alias("items_followed"),
        F.col("walk.reason").alias("end_reason"), "walk.answers")


def replay_comment_paging(comment_pages: DataFrame, max_comments: int = 500) -> DataFrame:
    out = replay_paging(P.parse_comment_pages(comment_pages), max_comments)
    return out.select("run_id", F.col("request_id").alias("video_id"), "pages_followed", "items_followed",
                      "end_reason")


def replay_playlist_paging(playlist_pages: DataFrame, n_videos: int = 10) -> DataFrame:
    out = replay_paging(P.parse_playlist_pages(playlist_pages), n_videos)
    return out.select("run_id", F.col("request_id").alias("playlist_id"), "pages_followed",
                      F.col("items_followed").alias("videos_listed"), "end_reason")
