import json

from chorus.operators import ingest as I
from chorus.operators import paging
from chorus.sources.fetch import fetch_pages


def test_fetch_follows_tokens_stops_at_cap_and_records_errors(spark):
    # A replayed, made-up API: three comment pages for v1, a failing second page for v2.
    def replay(kind, request_id, token, size):
        pages = {
            ("v1", None): {"items": [{"snippet": {"topLevelComment": {"id": f"a{i}", "snippet": {"textDisplay": "x"}}}}
                                     for i in range(size)], "nextPageToken": "t1"},
            ("v1", "t1"): {"items": [{"snippet": {"topLevelComment": {"id": f"b{i}", "snippet": {}}}}
                                     for i in range(size)], "nextPageToken": "t2"},
            ("v1", "t2"): {"items": []},
            ("v2", None): {"items": [{"snippet": {"topLevelComment": {"id": "c0", "snippet": {}}}}], "nextPageToken": "t1"},
        }
        if (request_id, token) not in pages:
            return None, "HttpError 500: backendError"
        return json.dumps(pages[(request_id, token)]), None

    reqs = spark.createDataFrame([(1, "v1"), (1, "v2")], "run_id long, request_id string")
    landed = fetch_pages(reqs, "comment", replay, cap=150, parallelism=2).cache()
    rows = sorted((r.request_id, r.page_no, r.page_token, r.error is None) for r in landed.collect())
    assert rows == [("v1", 0, None, True), ("v1", 1, "t1", True), ("v2", 0, None, True), ("v2", 1, "t1", False)]
    walks = {r.video_id: (r.pages_followed, r.items_followed, r.end_reason)
             for r in paging.replay_comment_paging(landed, 150).collect()}
    assert walks == {"v1": (2, 150, "cap"), "v2": (2, 1, "error")}
    assert I.comment_batch(landed, 150).count() == 150
    landed.unpersist()


def test_long_error_texts_are_kept_whole(spark):
    def failing(kind, request_id, token, size):  # made up: an API that answers with a very long error
        raise ValueError("x" * 2000)

    request = spark.createDataFrame([(1, "v1")], "run_id long, request_id string")
    assert fetch_pages(request, "comment", failing, cap=10, parallelism=1).first().error == "ValueError: " + "x" * 2000
