"""Token files with direct access to any token.

Ids are cut into 8-bit chunks. Level 0 holds the lowest chunk of every id and a bitmap of the ids that
go on; level 1 holds the next chunk of those, and so on. A rank directory over each bitmap tells how
many ids before a place go on, which is where its next chunk lies, so one token is read with a few
byte accesses and nothing around it is decoded.

A token file is a Parquet folder. Each row is a segment of whole documents in ascending ``doc_id``
order; its task commits it as a whole, so a lost executor leaves no part of it behind.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chorus.llm.common import stored
from chorus.llm.tokenization import encoder_input, text_encoder, tokenizer_text
from chorus.session import ship_package

#: Bits of a bitmap per entry of its rank directory.
RANK_BITS = 512
SEGMENT_TOKENS = 1 << 20
_LEVELS = pa.list_(pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())]))
_SEGMENT = pa.schema([("part", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                      ("lengths", pa.list_(pa.int64())), ("levels", _LEVELS)])


class DirectCodes:
    """A sequence of ids below 2**32 in levels of chunks, bitmaps and rank directories."""

    def __init__(self, levels: list[dict[str, bytes]]):
        self.levels = levels

    @classmethod
    def of(cls, ids: np.ndarray) -> DirectCodes:
        levels, rest = [], np.asarray(ids, np.uint32)
        while len(rest) or not levels:
            on = rest > 0xFF
            more = np.packbits(on, bitorder="little")
            blocks = np.add.reduceat(on, np.arange(0, len(on), RANK_BITS), dtype=np.uint32) if len(on) else on
            ranks = np.concatenate([[0], np.cumsum(blocks)[:-1]]).astype("<u4")
            levels.append({"chunks": rest.astype(np.uint8).tobytes(), "more": more.tobytes(), "ranks": ranks.tobytes()})
            rest = rest[on] >> 8
        return cls(levels)

    def __len__(self) -> int:
        return len(self.levels[0]["chunks"])

    def __getitem__(self, place: int) -> int:
        """The id at ``place``, by one access per level."""
        if not 0 <= place < len(self):
            raise IndexError(place)
        value = 0
        for depth, level in enumerate(self.levels):
            value |= level["chunks"][place] << 8 * depth
            byte, bit = divmod(place, 8)
            if not level["more"][byte] >> bit & 1:
                break
            block = place // RANK_BITS
            rank = int.from_bytes(level["ranks"][4 * block:4 * block + 4], "little")
            before = int.from_bytes(level["more"][block * RANK_BITS // 8:byte + 1], "little")
            place = rank + (before & ((1 << (place - block * RANK_BITS)) - 1)).bit_count()
        return value

    def to_numpy(self) -> np.ndarray:
        """All ids, in order."""
        ids = np.frombuffer(self.levels[0]["chunks"], np.uint8).astype("<u4")
        places = None
        for depth, (level, deeper) in enumerate(zip(self.levels, self.levels[1:]), 1):
            count = len(level["chunks"])
            on = np.flatnonzero(np.unpackbits(np.frombuffer(level["more"], np.uint8), count=count, bitorder="little"))
            places = on if places is None else places[on]
            ids[places] |= np.frombuffer(deeper["chunks"], np.uint8).astype(np.uint32) << np.uint32(8 * depth)
        return ids


def write_tokens(docs: DataFrame, path: str, tokenizer: str | None = None) -> None:
    """Encode every text of ``docs`` and write the ids to the folder ``path`` in ascending ``doc_id`` order.

    An end id follows each document. Null texts are empty; rows with one ``doc_id`` are ordered by their text, and
    those without an id come first; an empty table gives an empty file. ``tokenizer`` is a tokenizer file.
    """
    ship_package(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(tokenizer_text(tokenizer))

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        encode = text_encoder(model.value).encode
        doc_ids: list[int] = []
        held: list[bytes] = []
        size = 0

        def segment() -> pa.RecordBatch:
            codes = DirectCodes.of(np.frombuffer(b"".join(held), "<u4"))
            row = {"part": part, "start": start, "doc_ids": doc_ids, "lengths": [len(x) // 4 for x in held], "levels": codes.levels}
            return pa.RecordBatch.from_pylist([row], schema=_SEGMENT)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(doc_id)
                held.append(encode(text.as_py()))
                size += len(held[-1]) // 4
                if size >= SEGMENT_TOKENS:
                    yield segment()
                    start, size, doc_ids, held = start + size, 0, [], []
        if held:
            yield segment()

    columns = "part int, start long, doc_ids array<long>, lengths array<long>, " \
              "levels array<struct<chunks: binary, more: binary, ranks: binary>>"
    ordered = encoder_input(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(segments, columns).write.parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the token file ``path``.

    ``start`` counts the ids of all documents before it; the checksum is over the ids read back, as
    little-endian unsigned 32-bit integers.
    """
    ship_package(spark)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, start, doc_ids, lengths, levels = (column[row].as_py() for column in batch.columns)
                ids = DirectCodes(levels).to_numpy()
                ends = np.cumsum(lengths)
                starts = ends - lengths
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * len(sums), pa.int32()), pa.array(doc_ids, pa.int64()), pa.array(start + starts),
                     pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())],
                    ["part", "doc_id", "start", "n_tokens", "ids_crc32"])

    rows = stored(spark.read.parquet(path).mapInArrow(
        documents, "part int, doc_id long, start long, n_tokens long, ids_crc32 long"), "token-documents")
    totals = rows.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))  # a row for each file
    before = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")
    parts = stored(totals.select("part", before.alias("before")), "token-parts")
    return rows.join(parts, "part").select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


def look_up(spark: SparkSession, path: str, places: DataFrame) -> DataFrame:
    """``doc_id, place, token`` for a table of single places (from 0) in documents of the token file ``path``.

    Each token is read by direct access; no segment is decoded. Places that do not exist are left out, and a
    place of an id that several documents have gives a token of each.
    """
    ship_package(spark)

    def begins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, start, doc_ids, lengths in zip(*(c.to_pylist() for c in batch.columns)):
                ends = np.cumsum(lengths)
                size = len(doc_ids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * size, pa.int32()), pa.array([start] * size, pa.int64()), pa.array(doc_ids, pa.int64()),
                     pa.array(ends - lengths), pa.array(lengths, pa.int64())], ["part", "start", "doc_id", "begin", "length"])

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for levels, wanted in zip(batch.column(0), batch.column(1).to_pylist()):
                codes = DirectCodes(levels.as_py())
                rows = [(w["doc_id"], w["place"], codes[w["begin"] + w["place"]]) for w in wanted]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["doc_id", "place", "token"])

    segments = spark.read.parquet(path)
    documents = segments.select("part", "start", "doc_ids", "lengths").mapInArrow(
        begins, "part int, start long, doc_id long, begin long, length long")
    wanted = places.select("doc_id", "place").distinct().join(documents, "doc_id").where("place >= 0 and place < length").groupBy(
        "part", "start").agg(F.collect_list(F.struct("doc_id", "place", "begin")).alias("wanted"))
    return segments.join(wanted, ["part", "start"]).select("levels", "wanted").mapInArrow(tokens, "doc_id long, place long, token long")
