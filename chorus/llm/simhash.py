"""Near-duplicate detection by SimHash fingerprints.

Fingerprints that differ in at most two of 64 bits are linked. Cut into two halves, two such
fingerprints have one half that differs in at most one bit, so each fingerprint is indexed under
both halves as they are and under each half with one bit deleted (33 variants a half). Fingerprints
that meet under a variant are verified by their bit distance. Only distinct fingerprints take part,
and a group of m that meet gives at most m - 1 links, which is all that its components need.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chorus.llm.common import join_members, stored, whole
from chorus.llm.components import connected_components
from chorus.session import ship_package

MOST_BITS = 2
SEED = 42
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_LARGE_GROUP = 4096


def shingle_hashes(text: bytes, length: int) -> np.ndarray:
    """XXH64 of each run of ``length`` words (of all words, if there are fewer); A-Z in lower case."""
    words = text.translate(_LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    joined = b" ".join(words)
    ends = list(accumulate((len(w) + 1 for w in words)))
    starts = [0, *ends]
    hashed = xxhash.xxh64_intdigest
    return np.array([hashed(joined[a:b - 1], SEED) for a, b in zip(starts, ends[min(length, len(words)) - 1:])], np.uint64)


def fingerprint(text: bytes, length: int = 3) -> int:
    """The SimHash of a text: a bit is 1 if over half of the shingle hashes have it; 0 without words."""
    hashes = shingle_hashes(text, length)
    if not len(hashes):
        return 0
    ones = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, length: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (the 64 bits as a signed long) and ``digest`` (of the text) of every row of ``docs``."""
    ship_package(docs.sparkSession)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_buffer().to_pybytes(), length) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64)), batch.column(2)],
                                             ["doc_id", "fingerprint", "digest"])

    return docs.select("doc_id", whole().cast("binary"), text_key()).mapInArrow(
        of_batches, "doc_id long, fingerprint long, digest long")


def text_key() -> Column:
    """A hash that tells texts under one ``doc_id`` apart."""
    return F.xxhash64(whole())


def _variants(prints: DataFrame) -> DataFrame:
    """``(variant, fingerprint)``: both halves whole and with each bit deleted, told apart by tags."""
    rows = prints.select("fingerprint", F.explode(F.array(
        F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF)),
        F.shiftrightunsigned("fingerprint", 32).bitwiseOR(F.lit(1 << 38)))).alias("half"))
    deleted = [F.col("half").bitwiseAND(F.lit(~(1 << i))).bitwiseOR(F.lit((i + 1) << 32)) for i in range(32)]
    return rows.select(F.explode(F.array("half", *deleted)).alias("variant"), "fingerprint")


def _links_within(prints: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that connect all of ``prints`` (distinct, under one variant) within the bit distance."""
    if len(prints) > _LARGE_GROUP:
        # All that are equal but for two given bits are within the distance of each other.
        differ = np.bitwise_or.reduce(prints ^ prints[0])
        bits = [np.uint64(1 << i) for i in range(64) if int(differ) >> i & 1]
        for i, one in enumerate(bits):
            for two in bits[i:]:
                rest = prints & ~(one | two)
                order = np.argsort(rest, kind="stable")
                same = np.flatnonzero(rest[order][1:] == rest[order][:-1])
                yield from zip(prints[order[same + 1]].tolist(), prints[order[same]].tolist())
        return
    left = np.sort(prints)
    while len(left):
        root, left, reached = left[0], left[1:], [left[0]]
        while reached and len(left):
            near = np.bitwise_count(left ^ reached.pop()) <= MOST_BITS
            if near.any():
                found, left = left[near], left[~near]
                reached.extend(found)
                yield from ((int(x), int(root)) for x in found)


def _link_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of the groups of one partition, whose rows are sorted by variant."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def links(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        cuts = np.flatnonzero(np.diff(keys)) + 1
        starts, ends = np.r_[0, cuts], np.r_[cuts, len(keys)]
        several = ends - starts > 1
        found = [x for a, b in zip(starts[several], ends[several]) for x in _links_within(prints[a:b])]
        pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    for batch in batches:
        if not batch.num_rows:
            continue
        keys, prints = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
        last = int(np.searchsorted(keys, keys[-1]))  # the last group may go on in the next batch
        if last:
            held.append((keys[:last], prints[:last]))
            yield links(*map(np.concatenate, zip(*held)))
            held = []
        held.append((keys[last:], prints[last:]))
        if len(held) > 1 and held[-2][0][-1] != keys[last]:
            yield links(*map(np.concatenate, zip(*held[:-1])))
            held = held[-1:]
    if held:
        yield links(*map(np.concatenate, zip(*held)))


def _grouped(docs: DataFrame, length: int) -> DataFrame:
    """Every row's ``doc_id, digest, fingerprint``, its group (``root``) and the smallest ``doc_id`` there."""
    rows = stored(fingerprints(docs, length), "simhash-fingerprints")
    prints = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")),
                    "simhash-distinct")
    links = _variants(prints).repartition("variant").sortWithinPartitions("variant").mapInArrow(
        _link_batches, "a long, b long")
    roots = connected_components(links.distinct())
    grouped = prints.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", "copies", F.coalesce("root", "fingerprint").alias("root"))
    grouped = stored(grouped, "simhash-groups")
    firsts = stored(grouped.groupBy("root").agg(F.min("first_id").alias("component_id"), F.count("*").alias("prints")),
                    "simhash-firsts")
    found = stored(join_members(grouped, firsts, "root", "prints").select("fingerprint", "copies", "root", "component_id"),
                   "simhash-components")
    return join_members(rows, found, "fingerprint", "copies")


def near_duplicates(docs: DataFrame, length: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns ``doc_id, fingerprint`` (16 hex digits) and ``component_id``, the smallest ``doc_id``
    of the document's group. Null and empty texts have fingerprint 0 and are linked like any other. Repeated
    rows are returned as often as they occur; an empty table has no groups.
    """
    return _grouped(docs, length).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first_of_groups(docs: DataFrame, length: int = 3) -> DataFrame:
    """One document of each near-duplicate group, with the columns of ``docs``.

    The one with the smallest ``doc_id`` stays; rows without an id come last, and different texts under one id
    go by a hash of the text. Of rows that are equal in both, one stays.
    """
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "digest")
    first = _grouped(docs, length).groupBy("root").agg(F.min(order).alias("_first")).select(
        F.coalesce("_first.doc_id", F.lit(-(2**63))).alias("_id"), F.col("_first.digest").alias("_digest"))
    rows = docs.select(F.struct("*").alias("_row"), F.coalesce("doc_id", F.lit(-(2**63))).alias("_id"), text_key().alias("_digest"))
    keys = ["_id", "_digest"]
    return rows.join(first, keys, "left_semi").dropDuplicates(keys).select("_row.*")
