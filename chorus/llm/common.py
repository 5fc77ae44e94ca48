"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.session import new_run_dir

#: White space of the ASCII range, the separator of words throughout the corpus operators.
SPACE = r"\x20\x09-\x0D"


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Table ``table`` of the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Cuts the lineage without keeping anything on an executor, and gives the planner real sizes.
    """
    path = f"{new_run_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole(text: str | Column = "text") -> Column:
    """A text column with null read as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def join_members(rows: DataFrame, groups: DataFrame, key: str, size: str, share: int = 1000) -> DataFrame:
    """Inner join of ``rows`` with the one row of ``groups`` for their ``key``, whatever the skew.

    ``size`` is the column of ``groups`` that counts a group's rows. Groups that hold more than one
    ``share``-th of all rows number fewer than ``share``, so they are broadcast; the others are
    small enough to meet in one task. Both inputs are read twice and should be stored tables.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = F.col(size) * F.lit(share) > F.lit(total)
    hot = F.broadcast(groups.where(large))
    return rows.join(hot, key).unionByName(
        rows.join(F.broadcast(groups.where(large).select(key)), key, "left_anti").join(groups.where(~large), key))
