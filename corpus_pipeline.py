"""A corpus for language-model training from the ``documents`` table, in five stages.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame, which is written as Parquet and read
back as the next one's ``docs``. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chorus.llm import exact, mixing, packing, quality, simhash
from chorus.llm.common import read, stored
from chorus.session import new_run_dir


def drop_poor(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep what the quality classifier accepts."""
    return quality.keep_good(docs, read(spark, root, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each text."""
    index = exact.open_index(spark, f"{new_run_dir(spark, 'digest-index')}/index")
    kept = exact.keep_first(docs, index)
    exact.close_index(spark, index)
    return kept


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_first_of_groups(docs, length=3)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take from each source what its weight gives it, repeating small sources up to twice."""
    return mixing.mix_documents(docs, weights=(3, 1, 2), share=1.5, most=2)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode the documents and pack them into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", drop_poor),
    ("exact dedup", drop_copies),
    ("near-duplicate removal", drop_near_copies),
    ("source mixing", mix),
    ("sequence packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``root``."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
