import duckdb
import pytest

from chorus import compare, reference_sql
from chorus.plans import jobs
from tests.conftest import table_root

TABLES = ["channel_requests", "search_pages", "channel_pages", "playlist_pages", "comment_pages",
          "channels", "videos", "comments", "run_stages"]


def duck(root):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", reference_sql.available())
def test_job_matches_reference_sql(spark, scale, name):
    root = table_root(scale)
    got = getattr(jobs, name)(spark, root).toPandas()
    want = duck(root).execute(reference_sql.reference_sql(name)).df()
    assert compare.diff(got, want) is None, compare.diff(got, want)
