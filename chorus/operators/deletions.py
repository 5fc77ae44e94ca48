"""Rows deleted at their source: what a later complete fetch no longer holds.

A fetch is complete if its pages run from 0 without gap or repeat, none failed or lacks a body, all
items have ids and the last page names no next one. Each request is judged by the complete fetch
that began last. A stored row of that request is deleted if no page fetched since then holds its id,
unless it was published after the fetch began.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deciding_fetches(parsed: DataFrame) -> DataFrame:
    """``request_id, run_id, began`` of the complete fetch that judges each request.

    ``parsed`` are distinct comment or reply pages with their items.
    """
    last = F.max_by(F.struct("next_token"), "page_no")["next_token"]
    fetches = parsed.groupBy("run_id", "request_id").agg(
        F.min("fetched_at").alias("began"), F.count("*").alias("_pages"), F.collect_set("page_no").alias("_numbers"),
        F.bool_and(F.col("error").isNull() & F.col("has_body") & ~F.col("missing_id")).alias("_sound"), last.alias("_next"))
    complete = fetches.where((F.size("_numbers") == F.col("_pages")) & (F.array_min("_numbers") == 0)
                             & (F.array_max("_numbers") == F.col("_pages") - 1) & F.col("_sound") & F.col("_next").isNull())
    return complete.groupBy("request_id").agg(F.max(F.struct("began", "run_id")).alias("_last")).select(
        "request_id", F.col("_last.run_id").alias("run_id"), F.col("_last.began").alias("began"))


def judged_rows(stored: DataFrame, parsed: DataFrame, item_id, decided: DataFrame) -> DataFrame:
    """The rows of ``stored`` (``id, request_id, published_at``) whose request is judged, with ``deleted``.

    ``item_id`` gives the id of a parsed item.
    """
    ids = F.transform("items", item_id)
    seen = parsed.select("fetched_at", F.explode(ids).alias("id")).groupBy("id").agg(F.max("fetched_at").alias("_seen"))
    rows = stored.join(decided, "request_id").join(seen, "id", "left")

    def earlier(time: str) -> Column:
        return F.coalesce(F.col(time) < F.col("began"), F.lit(True))

    return rows.select("id", "request_id", "run_id", (earlier("_seen") & earlier("published_at")).alias("deleted"))


def deletion_counts(judged: DataFrame, decided: DataFrame) -> DataFrame:
    """``request_id, run_id, rows_before, deleted`` for every judged request, those without stored rows included."""
    counts = judged.groupBy("request_id").agg(F.count("*").alias("rows_before"), F.count_if("deleted").alias("deleted"))
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return decided.join(counts, "request_id", "left").select("request_id", "run_id", zero("rows_before"), zero("deleted"))
