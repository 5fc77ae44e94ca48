"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. New documents are reduced to one row per
digest, matched to the index by a sort-merge anti-join that moves only the new rows, and the digests
that were not there are appended.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.llm.common import SPACE, join_members, stored, whole

#: White space that a single space replaces: all runs but those that are one space already.
_RUNS = rf"[\x09-\x0D][{SPACE}]*|\x20[{SPACE}]+"


def text_digest(text: str | Column = "text") -> Column:
    """SHA-256 (hex) of a text with each run of ASCII white space as one space; null is empty."""
    return F.sha2(F.regexp_replace(whole(text), _RUNS, " "), 256)


def open_index(spark: SparkSession, path: str, buckets: int | None = None) -> str:
    """Name of the index table kept in the folder ``path``, which is made if it is not there.

    ``buckets`` (by default the session's shuffle partitions) must stay what it was at first.
    """
    name = f"digests_{hashlib.md5(path.encode()).hexdigest()}"
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (digest STRING, keep_id BIGINT) USING parquet "
              f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'")
    return name


def _buckets(spark: SparkSession, index: str) -> int:
    return int(spark.sql(f"DESCRIBE EXTENDED {index}").where("col_name = 'Num Buckets'").first()["data_type"])


def close_index(spark: SparkSession, index: str) -> None:
    """Take the index table out of the session's catalogue. Its files stay, so ``open_index`` finds it again."""
    spark.sql(f"DROP TABLE IF EXISTS {index}")


def deduplicate(docs: DataFrame, index: str) -> DataFrame:
    """Match ``docs`` to the index table ``index`` and add their new digests to it.

    Returns per row ``doc_id, keep_id, group_size, kept, text_sha256``: the document that stays for
    this text (one indexed earlier, else the smallest ``doc_id``), how many rows of ``docs`` share
    it, and whether this row's document is the one that stays. Null texts count as empty.

    The index remembers which document stays, so a batch that is run again, for instance as its job stopped
    before the result was stored, keeps the same documents. Texts whose documents have no id stay each time.
    """
    rows = stored(docs.select("doc_id", text_digest().alias("digest")), "exact-digests")
    # Stored before the join, or else Spark joins first and shuffles every copy of a common text.
    groups = stored(rows.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("group_size")), "exact-texts")
    known = docs.sparkSession.table(index).hint("merge")
    fresh = groups.join(known, "digest", "left_anti").withColumnRenamed("first_id", "keep_id")
    seen = groups.join(known, "digest").drop("first_id")
    groups = stored(fresh.withColumn("fresh", F.lit(True)).unionByName(seen.withColumn("fresh", F.lit(False))),
                    "exact-groups")
    add = groups.where("fresh").select("digest", "keep_id")
    add.repartition(_buckets(docs.sparkSession, index), "digest").write.insertInto(index)
    return join_members(rows, groups, "digest", "group_size").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))


def keep_first(docs: DataFrame, index: str) -> DataFrame:
    """The rows of ``docs`` whose document stays by ``deduplicate``, one for each text, all columns kept."""
    row_id = F.coalesce("doc_id", F.lit(-(2**63)))
    kept = deduplicate(docs, index).where("kept").select(row_id.alias("_id"), F.col("text_sha256").alias("_digest"))
    rows = docs.select(F.struct("*").alias("_row"), row_id.alias("_id"), text_digest().alias("_digest"))
    keys = ["_id", "_digest"]
    return rows.join(kept, keys, "left_semi").dropDuplicates(keys).select("_row.*")
