"""Fetching response pages into the landed-page envelope.

``fetch_pages`` takes a table of ``(run_id, request_id)`` and a *transport*: a picklable callable
``transport(kind, request_id, page_token, page_size) -> (body_json, error)`` that performs one API
request (``kind`` is ``search``, ``channel``, ``playlist`` or ``comment``). For each request it
follows ``nextPageToken`` until the list ends, a request fails (an error row ends the paging), or
``cap`` items were received. Requests are spread over ``parallelism`` partitions, so that many
requests run at once and each request's pages run in order; the partition count bounds the
concurrency against the API.

A retried task repeats its requests, and the remote lists change between calls, so the returned
pages should be written once (landed) before anything parses them. Credentials belong inside the
transport, never in columns or error text.
"""

from __future__ import annotations

import datetime as _dt
import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.schemas import PAGES

PAGE_SIZES = {"search": 1, "channel": 1, "playlist": 50, "comment": 100}


def _page_size(kind: str, cap: int) -> int:
    """Playlist pages ask for the wanted count up to 50; the other kinds use fixed sizes."""
    return min(PAGE_SIZES[kind], max(1, cap)) if kind == "playlist" else PAGE_SIZES[kind]


def _fetch_partition(kind: str, transport, cap: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for reqs in batches:
            for run_id, request_id in zip(reqs["run_id"], reqs["request_id"]):
                out, token, page_no, items = [], None, 0, 0
                while True:
                    try:
                        body, error = transport(kind, request_id, token, _page_size(kind, cap))
                    except Exception as exc:
                        body, error = None, f"{type(exc).__name__}: {exc}"
                    out.append((request_id, page_no, token, None if error else body, error, int(run_id),
                                _dt.datetime.now(_dt.timezone.utc)))
                    if error or body is None:
                        break
                    doc = json.loads(body)
                    items += len(doc.get("items") or [])
                    token = doc.get("nextPageToken")
                    if not token or items >= cap or kind in ("search", "channel"):
                        break
                    page_no += 1
                yield pd.DataFrame(out, columns=[f.name for f in PAGES.fields]).astype(
                    {"page_no": "int32", "run_id": "int64"})
    return run


def fetch_pages(requests: DataFrame, kind: str, transport, cap: int = 500, parallelism: int = 8) -> DataFrame:
    """Landed-page rows for every ``(run_id, request_id)`` of ``requests``; see the module doc."""
    from chorus.session import ship_package

    ship_package(requests.sparkSession)
    reqs = requests.select(F.col("run_id").cast("bigint"), F.col("request_id").cast("string")).repartition(parallelism)
    return reqs.mapInPandas(_fetch_partition(kind, transport, cap), PAGES)
