import json

from chorus.operators import paging
from chorus.sources.tables import Tables
from tests.conftest import table_root
from tests.pagegen import comment_body, comment_item, page, pages_df


def brute_force_walks(rows, cap):
    """Follow tokens in plain Python over distinct page rows (the definition, written directly)."""
    distinct = sorted(set(rows), key=lambda r: (r[5], r[0], r[1], str(r[2])))
    groups = {}
    for r in distinct:
        groups.setdefault((r[5], r[0]), []).append(r)
    out = {}
    for key, pages in groups.items():
        starts = sorted([p for p in pages if p[1] == 0 and p[2] is None], key=lambda p: (p[6], _next(p) or ""))
        if not starts:
            continue
        cur, visited, followed, items = starts[0], set(), 0, 0
        while True:
            followed += 1
            visited.add(cur)
            if cur[4] is not None:
                out[key] = (followed, items, "error")
                break
            items += _count(cur)
            if items >= cap:
                out[key] = (followed, cap, "cap")
                break
            nxt_token = _next(cur)
            if nxt_token is None:
                out[key] = (followed, items, "end")
                break
            cands = sorted([p for p in pages if p[2] == nxt_token], key=lambda p: (p[6], p[1], _next(p) or ""))
            if not cands or cands[0] in visited:
                out[key] = (followed, items, "missing")
                break
            cur = cands[0]
    return out


def _doc(p):
    return json.loads(p[3]) if p[3] else {}


def _next(p):
    return _doc(p).get("nextPageToken")


def _count(p):
    return len(_doc(p).get("items") or [])


def _as_dict(df):
    return {(r.run_id, r.video_id): (r.pages_followed, r.items_followed, r.end_reason) for r in df.collect()}


def test_replay_end_cap_error_missing(spark):
    two = [comment_item(f"c{i}") for i in range(2)]
    rows = [
        page("ends", 0, comment_body(two, "a")), page("ends", 1, comment_body(two), token="a"),
        page("caps", 0, comment_body(two, "a")), page("caps", 1, comment_body(two, "b"), token="a"),
        page("caps", 2, comment_body(two), token="b"),
        page("fails", 0, comment_body(two, "a")), page("fails", 1, error="HttpError 500", token="a"),
        page("gap", 0, comment_body(two, "zz")), page("gap", 1, comment_body(two), token="a"),
        page("renumbered", 0, comment_body(two, "a")), page("renumbered", 0, comment_body(two), token="a"),
        page("loops", 0, comment_body([], "a")), page("loops", 1, comment_body([], "a"), token="a"),
        page("nostart", 1, comment_body(two), token="a"),
    ]
    got = _as_dict(paging.replay_comment_paging(pages_df(spark, rows), max_comments=5))
    assert got == {(1, "ends"): (2, 4, "end"), (1, "caps"): (3, 5, "cap"), (1, "fails"): (2, 2, "error"),
                   (1, "gap"): (1, 2, "missing"), (1, "renumbered"): (2, 4, "end"), (1, "loops"): (2, 0, "missing")}
    assert got == brute_force_walks(rows, 5)


def test_replay_matches_brute_force_on_landed_pages(spark):
    for scale in ("sf0.01", "odd"):
        pages = Tables(spark, table_root(scale)).comment_pages
        rows = [tuple(r) for r in pages.collect()]
        assert _as_dict(paging.replay_comment_paging(pages, 500)) == brute_force_walks(rows, 500)
