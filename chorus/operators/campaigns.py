"""Campaigns: one text posted again and again by several authors, with small changes.

Texts are compared by their distinct pairs of neighbouring terms. Banded MinHash finds candidates:
texts that agree in a band share a bucket, and each is held against a few members drawn from it, so
a bucket of any size gives a number of candidates that grows with its rows, not with their square.
Only candidates whose true overlap suffices are linked, and chains of links form a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chorus.operators.components import linked_groups
from chorus.operators.terms import text_terms
from chorus.session import checkpoint

MIN_TERMS = 5
BANDS = 20
ROWS_PER_BAND = 3
#: Members of a bucket that the others are held against.
DRAWN = 3


def _term_pairs(texts: DataFrame) -> DataFrame:
    """``texts`` with at least ``MIN_TERMS`` terms, their ``pairs`` (hashed, distinct, sorted) and a ``node`` per set of pairs."""
    rows = texts.withColumn("_terms", text_terms("text")).where(F.size("_terms") >= MIN_TERMS)
    first, second = F.slice("_terms", F.lit(1), F.size("_terms") - 1), F.slice("_terms", F.lit(2), F.size("_terms") - 1)
    pairs = F.zip_with(first, second, lambda a, b: F.xxhash64(a, b))
    rows = rows.withColumn("pairs", F.sort_array(F.array_distinct(pairs))).drop("_terms", "text")
    return rows.withColumn("node", _node(F.xxhash64("pairs"), F.hash("pairs")))


def _node(high: Column | str, low: Column | str) -> Column:
    """The name of a set of pairs from two hashes; their 96 bits tell the sets apart."""
    return F.concat_ws("-", F.hex(high), F.hex(low))


def _candidates(sets: DataFrame) -> DataFrame:
    """Distinct ``a, b`` of sets (``node, pairs``) that share a bucket; ``b`` is one of those drawn from it."""
    def least_hash(seed: int) -> Column:
        return F.array_min(F.transform("pairs", lambda pair: F.xxhash64(pair, F.lit(seed))))

    def band(number: int) -> Column:
        return F.xxhash64(F.lit(number), *[least_hash(number * ROWS_PER_BAND + row) for row in range(ROWS_PER_BAND)])

    # Members meet in one shuffle, as numbers rather than names. Most buckets have one member and end there.
    buckets = sets.select(F.xxhash64("pairs").alias("_high"), F.hash("pairs").alias("_low"), F.explode(F.array(*map(band, range(BANDS)))).alias("bucket"))
    bucket = Window.partitionBy("bucket")
    shared = buckets.withColumn("_size", F.count("*").over(bucket)).where("_size > 1").select("bucket", _node("_high", "_low").alias("node"))
    # Hashed with the bucket, so that buckets with the same members draw different ones.
    draw = [F.min(F.struct(F.xxhash64("node", "bucket", F.lit(i)), "node")).over(bucket)["node"] for i in range(DRAWN)]
    found = shared.withColumn("_drawn", F.array(*draw)).select(F.col("node").alias("a"), F.explode(F.array_distinct("_drawn")).alias("b")).where("a <> b")
    return found.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def near_copy_campaigns(texts: DataFrame, min_percent: int = 70, min_authors: int = 3) -> DataFrame:
    """The rows of ``texts`` (``source, text_id, author_name, text``) in a campaign: ``source, text_id, author_name, campaign``.

    Two texts are near copies if at least ``min_percent`` % of the term pairs found in either are in both;
    a group of them is a campaign if ``min_authors`` distinct authors wrote it. Texts with fewer than
    ``MIN_TERMS`` terms, null ones included, are left out. Every campaign found is one: a candidate that
    the buckets miss can at most split it or leave a text out.
    """
    rows = checkpoint(texts.sparkSession, _term_pairs(texts))
    sets = checkpoint(texts.sparkSession, rows.select("node", "pairs").dropDuplicates(["node"]))
    left, right = (sets.select(F.col("node").alias(n), F.col("pairs").alias(f"_{n}")) for n in "ab")
    common = F.size(F.array_intersect("_a", "_b"))
    links = _candidates(sets).join(left, "a").join(right, "b").where(
        common * 100 >= min_percent * (F.size("_a") + F.size("_b") - common)).select("a", "b")
    rows = rows.drop("pairs").join(linked_groups(links), "node", "left").withColumn("campaign", F.coalesce("root", "node"))
    written = rows.groupBy("campaign").agg(F.countDistinct("author_name").alias("_authors")).where(F.col("_authors") >= min_authors)
    return rows.join(written.select("campaign"), "campaign", "left_semi").select("source", "text_id", "author_name", "campaign")
