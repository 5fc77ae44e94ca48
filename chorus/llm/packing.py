"""Best-fit packing of tokenised documents into training sequences.

A sequence has three capacities: tokens, documents and attention cost (the sum of squared lengths).
Pieces of one length are alike in all three, so the packing is planned on the number of pieces per
length, which has no more rows than a sequence has tokens however large the corpus is. Lengths go
from long to short; each goes to the open sequences that fit it best, many sequences at once. Spark
then ranks the pieces of each length and looks their places up in the plan.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from chorus.llm.common import stored
from chorus.llm.tokenization import encoder_input, text_encoder, tokenizer_text
from chorus.session import ship_package

SEQUENCE_TOKENS = 2048
#: Groups into which the pieces of one length are split to be ranked.
SPREAD = 512


def plan_sequences(counts: Mapping[int, int], capacity: Sequence[int], weights: Sequence[float] = (1.0, 0.1, 0.1),
                   rule: str = "norm") -> np.ndarray:
    """Where the pieces of each length go.

    ``counts`` maps lengths to numbers of pieces; ``capacity`` is (tokens, documents, attention cost)
    of a sequence. An open sequence is chosen among those that have room in every capacity, by
    ``rule``: the smallest weighted norm of what would be left ("norm"), or the largest weighted dot
    product of the piece with the direction of what is left ("dot").

    Each row ``(length, first_rank, sequence, each, offset)`` says that pieces of this length from this
    rank on fill the sequences from this number on, ``each`` to a sequence, from this offset.
    """
    most, scale = np.array(capacity, np.int64), np.array(weights, float)
    left = np.empty((0, 3), np.int64)  # of groups of sequences that are filled alike
    first, size = np.empty(0, np.int64), np.empty(0, np.int64)
    opened, plan = 0, []
    for length in sorted(counts, reverse=True):
        piece, waiting, rank = np.array([length, 1, length * length]), int(counts[length]), 0
        if (piece > most).any():
            raise ValueError(f"a piece of {length} tokens is over the capacity of a sequence")
        keep = left[:, 0] > 0
        left, first, size = left[keep], first[keep], size[keep]
        while waiting:
            fits = np.flatnonzero((left >= piece).all(axis=1))
            if len(fits):
                rest = left[fits] / most
                if rule == "dot":
                    score = -(rest * (piece / most) * scale).sum(axis=1) / np.sqrt((scale * rest**2).sum(axis=1))
                else:
                    score = (scale * (rest - piece / most) ** 2).sum(axis=1)
                at = fits[np.argmin(score)]
            else:
                each = int((most // piece).min())
                at, number = len(left), -(-waiting // each)
                left, first, size = np.vstack([left, most]), np.append(first, opened), np.append(size, number)
                opened += number
            each = min(int((left[at] // piece).min()), waiting)
            filled = min(waiting // each, int(size[at]))
            plan.append((length, rank, first[at], each, most[0] - left[at, 0]))
            if filled < size[at]:  # the others of the group stay as they are
                left, first, size = (np.vstack([left, left[at]]), np.append(first, first[at] + filled),
                                     np.append(size, size[at] - filled))
            left[at] -= each * piece
            size[at] = filled
            rank, waiting = rank + filled * each, waiting - filled * each
    return np.array(plan, np.int64).reshape(-1, 5)


def token_pieces(docs: DataFrame, tokens: int = SEQUENCE_TOKENS, tokenizer: str | None = None) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: every text encoded, ended and cut to ``tokens`` ids.

    Only longer documents are cut, into full pieces but for the first. Null texts are empty.
    """
    ship_package(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(tokenizer_text(tokenizer))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(model.value).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = memoryview(encode(text.as_py()))
                end = (len(ids) // 4 - 1) % tokens + 1
                start = number = 0
                while start < len(ids) // 4:
                    rows.append((doc_id, number, start, end - start, zlib.crc32(ids[4 * start:4 * end])))
                    start, end, number = end, end + tokens, number + 1
            columns = zip(*rows) if rows else [[]] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return encoder_input(docs).mapInArrow(pieces, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack(pieces: DataFrame, tokens: int = SEQUENCE_TOKENS, documents: int | None = None, cost: int | None = None,
         weights: Sequence[float] = (1.0, 0.1, 0.1), rule: str = "norm") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a stored table of pieces with ``doc_id, piece, length``.

    ``documents`` and ``cost`` are unlimited by default. Sequences are filled without gaps; repeated
    rows are packed like any other.
    """
    names = pieces.columns
    capacity = (tokens, documents or tokens, cost or tokens * tokens)
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = pieces.sparkSession.sparkContext.broadcast(plan_sequences(counts, capacity, weights, rule))

    rows = pieces.withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SPREAD)))
    by_length = Window.partitionBy("length").orderBy("_part")
    before = rows.groupBy("length", "_part").agg(F.count("*").alias("_rows")).select(
        "length", "_part", (F.sum("_rows").over(by_length) - F.col("_rows")).alias("_before"))
    in_part = Window.partitionBy("length", "_part").orderBy("doc_id", "piece")
    ranked = rows.join(before, ["length", "_part"]).withColumn("_rank", F.col("_before") + F.row_number().over(in_part) - 1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = plan.value
        keys = (steps[:, 0] << 44) + steps[:, 1] if len(steps) else steps
        order = np.argsort(keys)
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("_rank").to_numpy()
            at = order[np.searchsorted(keys[order], (length << 44) + rank, side="right") - 1]
            _, first_rank, sequence, each, offset = steps[at].T
            bin_, slot = np.divmod(rank - first_rank, each)
            found = batch.select(names)
            yield pa.RecordBatch.from_arrays([*found.columns, pa.array(sequence + bin_), pa.array(offset + slot * length)],
                                             [*names, "sequence_id", "offset"])

    columns = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return ranked.select(*names, "_rank").mapInArrow(place, columns)


def pack_documents(docs: DataFrame, tokens: int = SEQUENCE_TOKENS, tokenizer: str | None = None, **limits) -> DataFrame:
    """Encode ``docs`` and pack them: the columns of ``token_pieces`` with ``sequence_id`` and ``offset``."""
    return pack(stored(token_pieces(docs, tokens, tokenizer), "token-pieces"), tokens, **limits)
