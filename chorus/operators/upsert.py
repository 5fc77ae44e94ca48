"""Keyed merges: last-write-wins within a batch and whole-row replacement into a stored table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def last_write_wins(batch: DataFrame, key: str | Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple survives.

    Runs as a partial + final hash aggregate of ``max_by``, so repeated keys are reduced on the map
    side before the shuffle. ``dropDuplicates`` would keep an arbitrary row instead.
    """
    keys = [key] if isinstance(key, str) else list(key)
    value_cols = [c for c in batch.columns if c not in keys]
    order_struct = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    winner = F.max_by(F.struct(*value_cols), order_struct).alias("_w")
    return batch.groupBy(*keys).agg(winner).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in value_cols])


def upsert(current: DataFrame, batch: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Stored rows whose key is not in the batch, unchanged, plus every batch row (whole-row
    replace: a NULL in the batch overwrites an old value).

    The batch is read twice, so pass one that has been written. The planner then knows its size and
    broadcasts the keys of a batch below ``spark.sql.autoBroadcastJoinThreshold``.
    """
    keys = [key] if isinstance(key, str) else list(key)
    batch = batch.select(*current.columns)
    return current.join(batch.select(*keys), on=keys, how="left_anti").unionByName(batch)
