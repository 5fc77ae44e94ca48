"""Channel ids, handles, titles and comment texts in these tests are made up for the tests."""

import random

from chorus.operators.audience import shared_audience_channels
from chorus.operators.ranking import rank_desc, rank_desc_within, top_k_within
from chorus.sources.tables import Tables
from pyspark.sql import functions as F
from tests.conftest import table_root


def test_rank_desc_matches_definition(spark):
    rng = random.Random(7)
    values = [(i, rng.choice([None, 0.5, 0.25, 1.0, rng.random()])) for i in range(300)]
    df = spark.createDataFrame(values, "id int, v double").repartition(5)
    got = {r.id: r["rank"] for r in rank_desc(df, "v").collect()}
    for i, v in values:
        larger = sum(1 for _, w in values if w is not None and (v is None or w > v))
        assert got[i] == 1 + larger


def test_ranks_do_not_depend_on_exchange_reuse(spark):
    df = spark.range(20000).select((F.xxhash64("id") / 2.0**63).alias("v"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ranks = [r["rank"] for r in rank_desc(df, "v").orderBy(F.col("v").desc()).collect()]
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert ranks == list(range(1, 20001))


def test_rank_within_and_top_k(spark):
    rows = [("a", 3), ("a", 3), ("a", 1), ("b", 5), ("b", 2), ("b", 2), ("b", 9)]
    df = spark.createDataFrame(rows, "g string, v int")
    ranked = sorted((r.g, r.v, r["rank"]) for r in rank_desc_within(df, ["g"], "v").collect())
    assert ranked == [("a", 1, 3), ("a", 3, 1), ("a", 3, 1), ("b", 2, 3), ("b", 2, 3), ("b", 5, 2), ("b", 9, 1)]
    top = sorted((r.g, r["rank"], r.v) for r in top_k_within(df, ["g"], [F.col("v").desc()], 2).collect())
    assert top == [("a", 1, 3), ("a", 2, 3), ("b", 1, 9), ("b", 2, 5)]


def test_shared_audience_matches_brute_force(spark):
    t = Tables(spark, table_root("sf0.01"))
    owners = {r.video_id: r.channel_id for r in t.videos.collect() if r.channel_id is not None}
    sets = {}
    for r in t.comments.select("author_name", "video_id").collect():
        if r.author_name is not None and r.video_id in owners:
            sets.setdefault(owners[r.video_id], set()).add(r.author_name)
    want = {}
    names = sorted(sets)
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            shared = len(sets[a] & sets[b])
            if shared >= 2:
                want[(a, b)] = (shared, shared / len(sets[a] | sets[b]))
    got = {(r.channel_a, r.channel_b): (r.shared_authors, r.jaccard)
           for r in shared_audience_channels(t.comments, t.videos).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0] and abs(got[k][1] - want[k][1]) < 1e-12
