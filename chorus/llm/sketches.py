"""Document fingerprints that tell how much of one text is contained in another.

A fingerprint keeps every five-word shingle hash below a fixed fraction of the hash range, so it
grows with its text, and the union of two fingerprints is the fingerprint of both texts together.
Short texts, of which too few hashes lie below the fraction, keep their smallest ones and note up to
where they are complete; two fingerprints are compared as far as both are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.llm.common import whole
from chorus.session import ship_package

SHINGLE_WORDS = 5
FRACTION = 1 / 8
LEAST = 32
_TOP = 1 << 32
_MIX = [np.uint64(pow(0x9E3779B97F4A7C15, k + 1, 1 << 64)) for k in range(SHINGLE_WORDS)]


class Sketcher:
    """Makes fingerprints; keeps the hashes of recent words."""

    most_words = 500_000

    def __init__(self):
        self._hashes: dict[str, int] = _WordHashes()

    def sketch(self, text: str) -> tuple[int, np.ndarray]:
        """The bound below which all shingle hashes are kept, and those hashes in order."""
        if len(self._hashes) > self.most_words:
            self._hashes.clear()
        hashes = self._hashes
        words = np.array([hashes[word] for word in text.split()], np.uint64)
        width = min(SHINGLE_WORDS, len(words))
        if not width:
            return _TOP, np.empty(0, np.uint32)
        mixed = np.zeros(len(words) - width + 1, np.uint64)
        for k in range(width):
            mixed += words[k:len(mixed) + k] * _MIX[k]
        mixed ^= mixed >> np.uint64(29)
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
        found = np.unique((mixed >> np.uint64(32)).astype(np.uint32))
        bound = int(FRACTION * _TOP)
        if np.searchsorted(found, bound) < LEAST:
            bound = int(found[LEAST - 1]) + 1 if len(found) > LEAST else _TOP
        return bound, found[:np.searchsorted(found, bound)]


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def containment(one: tuple[int, np.ndarray], two: tuple[int, np.ndarray]) -> float:
    """Estimated share of the smaller text's shingles that the other has too; 1 for two empty texts."""
    bound = min(one[0], two[0])
    a, b = (found[:np.searchsorted(found, bound)] for _, found in (one, two))
    if not len(a) or not len(b):
        return float(len(one[1]) == len(two[1]) == 0)
    return len(np.intersect1d(a, b, assume_unique=True)) / min(len(a), len(b))


def merged(one: tuple[int, np.ndarray], two: tuple[int, np.ndarray]) -> tuple[int, np.ndarray]:
    """The fingerprint of two texts together, from theirs."""
    bound, found = min(one[0], two[0]), np.union1d(one[1], two[1])
    return bound, found[:np.searchsorted(found, bound)]


def encoded(sketch: tuple[int, np.ndarray]) -> str:
    """A fingerprint as text: its bound, then each hash in eight hex digits."""
    return f"{sketch[0]:x}:{sketch[1].astype('>u4').tobytes().hex()}"


def with_following(docs: DataFrame, pieces: int | None = None) -> DataFrame:
    """``doc_id, text`` dealt so that each document meets the next one by ``doc_id``.

    The ids are cut into ranges. A range comes in ``doc_id`` order and ends with the first document
    of the next range, marked as ``guest``; the last range ends with the first document of all. Every
    text moves once, but for one a range.
    """
    pieces = pieces or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select("doc_id").repartitionByRange(pieces, "doc_id")
    firsts = ids.groupBy(F.spark_partition_id()).agg(F.min("doc_id").alias("first")).collect()  # one for each range
    starts = sorted(row["first"] for row in firsts if row["first"] is not None)
    bounds = np.array(starts, np.int64)

    @F.pandas_udf("array<int>")
    def ranges(doc_id):
        at = np.maximum(np.searchsorted(bounds, doc_id.to_numpy(), side="right") - 1, 0)
        first = np.isin(doc_id.to_numpy(), bounds)
        return doc_id.__class__([[a, (a or len(bounds)) - 1] if f else [a] for a, f in zip(at.tolist(), first.tolist())])

    rows = docs.where("doc_id is not null").select("doc_id", whole().alias("text"))
    rows = rows.select("doc_id", "text", F.posexplode(ranges("doc_id")).alias("guest", "range"))
    rows = rows.withColumn("guest", F.col("guest") == 1)
    return rows.repartition("range").sortWithinPartitions("range", "guest", "doc_id", "text")


def compare_with_following(docs: DataFrame) -> DataFrame:
    """Fingerprints of all documents and of edited copies, and how alike they are.

    The edited copy of a text has its last quarter (of code points, rounded down) replaced by as much
    of the beginning of the next document. Returns ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next``. Null texts are empty; rows without ``doc_id`` have
    no place in the order and are left out.
    """
    ship_package(docs.sparkSession)
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = Sketcher().sketch
        held = None
        for batch in batches:
            rows = []
            for doc_id, text, guest, in_range in zip(*(column.to_pylist() for column in batch.columns)):
                own = sketch(text)
                if held and held[3] == in_range:
                    last_id, last_text, last, _ = held
                    cut = len(last_text) // 4
                    edited = last_text[:len(last_text) - cut] + text[:cut]
                    other = sketch(edited)
                    rows.append((last_id, len(last_text), hashlib.sha256(edited.encode()).hexdigest(), encoded(last),
                                 encoded(other), containment(last, other), containment(last, own)))
                held = None if guest else (doc_id, text, own, in_range)
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return with_following(docs).select("doc_id", "text", "guest", "range").mapInArrow(
        compared, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                  "near_edited double, near_next double")
