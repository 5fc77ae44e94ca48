"""Channel ids, handles, titles and comment texts in these tests are made up for the tests."""

import string

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from chorus.functions.text import WHITESPACE, clean_text
from chorus.operators.upsert import last_write_wins, upsert

ALPHABET = st.sampled_from(list(WHITESPACE) + list(string.ascii_letters[:6]) + ["é", "​", "\U0001f600", "\r"])
TEXTS = st.lists(st.one_of(st.none(), st.text(ALPHABET, max_size=12)), min_size=1, max_size=30)
QUICK = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@QUICK
@given(TEXTS)
def test_clean_text_matches_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(clean_text("t")).collect()]
    assert got == [("" if t is None else t).replace("\n", " ").strip() for t in texts]
    again = [r[0] for r in spark.createDataFrame([(g,) for g in got], "t string").select(clean_text("t")).collect()]
    assert again == got


ROWS = st.lists(st.tuples(st.sampled_from("abcde"), st.integers(0, 5), st.integers(0, 3)), min_size=1, max_size=25)


@QUICK
@given(ROWS, st.integers(1, 5))
def test_last_write_wins_and_upsert(spark, rows, parts):
    df = spark.createDataFrame(rows, "k string, t int, v int").repartition(parts)
    won = {r.k: (r.t, r.v) for r in last_write_wins(df, "k", ["t", "v"]).collect()}
    for k in {r[0] for r in rows}:
        assert won[k] == max((t, v) for kk, t, v in rows if kk == k)
    current = spark.createDataFrame([("a", -1, -1), ("z", -1, -1)], "k string, t int, v int")
    batch = last_write_wins(df, "k", ["t", "v"])
    once = upsert(current, batch, "k")
    twice = upsert(once, batch, "k")
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert {r.k for r in once.collect()} == {"z"} | {r[0] for r in rows} | {"a"}


def test_results_do_not_depend_on_partitioning(spark):
    from chorus import compare
    from chorus.operators import ingest as I
    from chorus.operators import summaries as S
    from chorus.sources.tables import Tables
    from tests.conftest import table_root

    t = Tables(spark, table_root("odd"))
    base_batch = I.comment_batch(t.comment_pages).toPandas()
    base_summary = S.video_summary(t.comments, t.videos).toPandas()
    for parts in (1, 7):
        pages = t.comment_pages.repartition(parts)
        comments = t.comments.repartition(parts)
        assert compare.diff(I.comment_batch(pages).toPandas(), base_batch) is None
        assert compare.diff(S.video_summary(comments, t.videos).toPandas(), base_summary) is None


def test_upsert_gives_the_same_rows_with_and_without_broadcast(spark):
    current = spark.createDataFrame([(f"k{i}", i) for i in range(50)], "k string, v int")
    batch = spark.createDataFrame([(f"k{i}", -i) for i in range(40, 60)], "k string, v int")
    found = []
    for threshold in ("-1", "10m"):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        try:
            found.append(sorted(map(tuple, upsert(current, batch, "k").collect())))
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert found[0] == found[1] and len(found[0]) == 60
