"""Aligning the tokens of two tokenizers, once for each distinct text.

Tokenizer A is byte-level, tokenizer B a SentencePiece model; both see a text with a space before it.
Places where a token of each ends cut both token sequences into groups, and the two tokens that end
there are linked. Documents are shuffled by their full text, so that copies are aligned once; what a text
adds to the count of a pair is weighted by its copies, and the measures are joined back to all documents.

Of two linked tokens, one's bytes end with the other's. So there are at most as many different pairs as
the two vocabularies have suffixes (some hundred thousand), however large the corpus is: pairs are
numbered once, and their counts are small enough to send to every task.
"""

from __future__ import annotations

import hashlib
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.llm.common import join_members, stored, whole
from chorus.llm.pieces import MARK, PieceEncoder, model_bytes
from chorus.llm.tokenization import BYTE_CHARACTERS, Parts, TextEncoder, tokenizer_text
from chorus.session import ship_package

#: Aligned parts of texts that one worker keeps, some 300 bytes each.
MOST_PARTS = 400_000


class TokenAligner:
    """Aligns texts under two tokenizers, given as the contents of their files."""

    def __init__(self, tokenizer: str, model: bytes):
        self._a, self._b = TextEncoder(tokenizer), PieceEncoder(model)
        if not self._b.has_parts:
            raise ValueError("only models that keep texts as they are can be aligned")
        byte_of = {character: byte for byte, character in BYTE_CHARACTERS.items()}
        self.a_bytes = {i: bytes(byte_of[c] for c in token) for token, i in self._a.vocabulary().items()
                        if all(c in byte_of for c in token)}
        self.b_bytes = [piece.replace(MARK.encode(), b" ") for piece in self._b.pieces]
        self.pairs = self._possible_pairs()
        self._number = {pair: i for i, pair in enumerate(map(tuple, self.pairs.tolist()))}
        self._parts = Parts(self._align)

    def _possible_pairs(self) -> np.ndarray:
        """All ``(a, b)`` of which one token's bytes end with the other's, in order."""
        a_of, b_of, found = defaultdict(list), defaultdict(list), set()
        for i, token in self.a_bytes.items():
            a_of[token].append(i)
        for i, token in enumerate(self.b_bytes):
            b_of[token].append(i)
        for token, ids in a_of.items():
            found.update((a, b) for at in range(len(token)) for b in b_of.get(token[at:], ()) for a in ids)
        for token, ids in b_of.items():
            found.update((a, b) for at in range(len(token)) for a in a_of.get(token[at:], ()) for b in ids)
        return np.array(sorted(found), np.int64).reshape(-1, 2)

    def _align(self, part: str) -> tuple[str, bytes, int, int]:
        a_ids = np.frombuffer(self._a.encode_plain(" " + part), np.uint32).tolist()
        b_ids = np.frombuffer(self._b.encode_part(part), np.uint32).tolist()
        if b"".join([self.b_bytes[i] for i in b_ids]) != b" " + part.encode():
            raise _Unequal
        groups, links = [], array("i")
        a_first = b_first = a_end = b_end = b_at = 0
        for a_at, a in enumerate(a_ids, 1):
            a_end += len(self.a_bytes[a])
            while b_end < a_end:
                b_end += len(self.b_bytes[b_ids[b_at]])
                b_at += 1
            if a_end == b_end:
                groups.append(",".join(map(str, a_ids[a_first:a_at])) + "|" + ",".join(map(str, b_ids[b_first:b_at])))
                links.append(self._number[a, b_ids[b_at - 1]])
                a_first, b_first = a_at, b_at
        return ";".join(groups), links.tobytes(), len(a_ids), len(b_ids)

    def align(self, text: str) -> tuple[str, bytes, int, int]:
        """Groups as ``a1,a2|b1;a3|b2,b3``, the linked pair of each (32-bit numbers of ``pairs``), and both token counts.

        All is empty if the text is, or if the tokens of B do not spell it.
        """
        if not text:
            return "", b"", 0, 0
        try:
            groups, links, n_a, n_b = zip(*self._parts.of(text, MOST_PARTS))
        except _Unequal:
            return "", b"", 0, 0
        return ";".join(groups), b"".join(links), sum(n_a), sum(n_b)


class _Unequal(Exception):
    """The tokens of a part do not spell it."""


@lru_cache(maxsize=1)
def _aligner(tokenizer: str, model: bytes) -> TokenAligner:
    return TokenAligner(tokenizer, model)


_ALIGNED = pa.schema([("key", pa.binary()), ("copies", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
                      ("groups_sha256", pa.string()), ("links", pa.binary())])
_MEASURED = pa.schema([("key", pa.binary()), ("copies", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
                       ("n_links", pa.int64()), ("n_best", pa.int64()), ("count_sum", pa.int64()), ("groups_sha256", pa.string())])


def _links(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The linked pairs of all texts of a batch, and how many each text has."""
    texts = column.to_pylist()
    return np.frombuffer(b"".join(texts), np.int32), np.array([len(t) // 4 for t in texts], np.int64)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each pair is linked in the texts of one task, copies included."""
    total = np.zeros(0, np.int64)
    for batch in batches:
        pairs, sizes = _links(batch.column(1))
        found = np.bincount(pairs, np.repeat(batch.column(0).to_numpy(), sizes), len(total)).astype(np.int64)
        found[:len(total)] += total
        total = found
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["pair", "count"])


def align_documents(docs: DataFrame, tokenizer: str | None = None, model: str | None = None) -> DataFrame:
    """How well the tokens of two tokenizers agree in every row of ``docs``.

    Returns ``doc_id``; ``n_a, n_b, n_groups, n_links``; ``n_best``, the links whose pair is the most frequent
    one of its B token over all documents, ties included; ``count_sum``, the frequencies of all links
    added up; and ``groups_sha256``, the digest of the groups as text. Null and empty texts, and those that B does not spell
    byte by byte, have zeros and an empty digest. Repeated rows count as often as they occur. ``tokenizer`` and
    ``model`` are files, by default those of ``tokenizer_text`` and ``model_bytes``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    files = tokenizer_text(tokenizer), model_bytes(model)
    sent = spark.sparkContext.broadcast(files)

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = _aligner(*sent.value).align
        for batch in batches:
            rows = []
            for text, copies in zip(batch.column(0), batch.column(1).to_pylist()):
                text = text.as_py()
                groups, links, n_a, n_b = align(text)
                digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
                rows.append((hashlib.sha256(text.encode()).digest(), copies, n_a, n_b, digest, links))
            columns = zip(*rows) if rows else [[]] * len(_ALIGNED)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ALIGNED)], schema=_ALIGNED)

    texts = docs.groupBy(whole().alias("text")).agg(F.count("*").alias("copies"))
    texts = stored(texts.mapInArrow(aligned, "key binary, copies long, n_a long, n_b long, groups_sha256 string, links binary"),
                   "aligned-texts")
    # One row for each possible pair at most, whatever the size of the corpus.
    counted = texts.select("copies", "links").mapInArrow(_counts, "pair long, count long").groupBy("pair").agg(
        F.sum("count").alias("count")).toPandas()
    pairs = _aligner(*files).pairs
    counts, highest = np.zeros(len(pairs), np.int64), np.zeros(pairs[:, 1].max() + 1, np.int64)
    counts[counted["pair"]] = counted["count"]
    np.maximum.at(highest, pairs[:, 1], counts)
    known = spark.sparkContext.broadcast((counts, counts == highest[pairs[:, 1]]))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, best = known.value
        for batch in batches:
            found, sizes = _links(batch.column(5))
            ends = np.cumsum(sizes)
            sums = [np.diff(np.concatenate([[0], np.cumsum(of[found])])[np.concatenate([[0], ends])]) for of in (best, count)]
            key, copies, n_a, n_b, digest, _ = batch.columns
            yield pa.RecordBatch.from_arrays([key, copies, n_a, n_b, pa.array(sizes), pa.array(sizes), *map(pa.array, sums), digest],
                                             schema=_MEASURED)

    measures = stored(texts.mapInArrow(measured, "key binary, copies long, n_a long, n_b long, n_groups long, n_links long, "
                                                 "n_best long, count_sum long, groups_sha256 string"), "alignment-measures")
    rows = stored(docs.select("doc_id", F.unhex(F.sha2(whole(), 256)).alias("key")), "alignment-rows")
    return join_members(rows, measures, "key", "copies").drop("key", "copies")
