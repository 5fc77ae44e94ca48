"""SentencePiece encoding that keeps the place of every piece in the original text, and decoding.

A model first normalises a text: at each place the longest prefix that its compiled character map
knows is replaced, and spaces are written as marks. Here this is done with a record of the source bytes
behind every normalised byte. The library then cuts the normalised text into pieces, and the record
leads from each piece back to the bytes of the original text that it stands for.

No piece of the usual models goes on past a mark, so texts are cut at single spaces and each part is
encoded once per worker, which gives the same ids several times faster.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.llm.common import whole
from chorus.llm.tokenization import Parts
from chorus.session import ship_package

#: Stands for a space in normalised texts and pieces.
MARK = "▁"
#: Ids that are passed on at once.
BATCH_IDS = 1 << 18
#: Parts of texts that one worker keeps.
MOST_PARTS = 500_000


class CharacterMap:
    """A compiled character map: texts and their replacements, held in a double-array trie.

    Each 32-bit unit of the trie has the byte that leads to it, a flag for a text that ends there and
    the distance to its children; the unit of an ending text has the place of its replacement.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self._units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if compiled else []
        self._replacements = compiled[4 + size:]

    def __bool__(self) -> bool:
        return bool(self._units)

    @staticmethod
    def _distance(unit: int) -> int:
        return unit >> 10 << (8 if unit >> 9 & 1 else 0)

    def longest_prefix(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest known text that starts at this place."""
        if not self._units:
            return None
        place, found = self._distance(self._units[0]), None
        for end in range(at, len(text)):
            place ^= text[end]
            unit = self._units[place] if place < len(self._units) else 0
            if unit & 0x800000FF != text[end]:
                break
            place ^= self._distance(unit)
            if unit >> 8 & 1:
                found = end + 1 - at, self._units[place] & 0x7FFFFFFF
        if found is None:
            return None
        length, start = found
        return length, self._replacements[start:self._replacements.index(0, start)]


class Normaliser:
    """Normalises texts as a model asks for and tells where every normalised byte comes from."""

    def __init__(self, spec):
        self.characters = CharacterMap(spec.precompiled_charsmap)
        self.adds_space, self.joins_spaces = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        self._space = MARK.encode() if spec.escape_whitespaces else b" "

    def normalise(self, text: str) -> tuple[bytes, np.ndarray, np.ndarray]:
        """The normalised text, and for each of its bytes where its source starts and ends in ``text``.

        All bytes of a replacement stand for the whole of what they replace.
        """
        raw = text.encode()
        out, starts, ends = bytearray(), array("q"), array("q")

        def put(new: bytes, start: int, end: int) -> None:
            out.extend(new)
            starts.extend([start] * len(new))
            ends.extend([end] * len(new))

        at, after_space = 0, self.joins_spaces
        while at < len(raw):
            known = self.characters.longest_prefix(raw, at)
            if known:
                size, new = known
            else:
                size = 1 + (raw[at] >= 0xC0) + (raw[at] >= 0xE0) + (raw[at] >= 0xF0)
                new = raw[at:at + size]
            if after_space:
                new = new.lstrip(b" ")
            if new and not out and self.adds_space:
                put(self._space, at, at)
            if not known and new != b" ":
                for place in range(at, at + len(new)):
                    put(raw[place:place + 1], place, place + 1)
            else:
                for i, part in enumerate(new.split(b" ")):
                    put((self._space if i else b"") + part, at, at + size)
            if self.joins_spaces and new:
                after_space = new.endswith(b" ")
            at += size
        while self.joins_spaces and out.endswith(self._space):
            del out[-len(self._space):]
        return bytes(out), np.array(starts[:len(out)], np.int64), np.array(ends[:len(out)], np.int64)


class PieceEncoder:
    """Encodes and decodes with a SentencePiece model, given as the bytes of its file.

    The model must spell unknown characters byte by byte and have no pieces defined by a user.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        kinds = spec.SentencePiece
        if not spec.trainer_spec.byte_fallback or any(p.type == kinds.USER_DEFINED for p in spec.pieces):
            raise ValueError("only models with byte fallback and without user-defined pieces can be used here")
        self.normaliser = Normaliser(spec.normalizer_spec)
        self.library = SentencePieceProcessor(model_proto=model)
        self.end_id = self.library.eos_id()
        self.pieces = [bytes([int(p.piece[3:5], 16)]) if p.type == kinds.BYTE else p.piece.encode() for p in spec.pieces]
        self._sizes = np.array([len(p) for p in self.pieces])
        #: Bytes of the text behind each piece where the text has no mark of its own.
        self._source_sizes = np.array([len(p.replace(MARK.encode(), b" ")) for p in self.pieces])
        self.has_parts = (not self.normaliser.characters and self.normaliser.adds_space and not self.normaliser.joins_spaces
                          and not any(MARK in p.piece.lstrip(MARK) for p in spec.pieces))
        plain = spec.normalizer_spec
        plain.name, plain.precompiled_charsmap = "identity", b""
        plain.add_dummy_prefix = plain.remove_extra_whitespaces = plain.escape_whitespaces = False
        self._segmenter = SentencePieceProcessor(model_proto=spec.SerializeToString())
        self._parts = Parts(self.encode_part)

    def encode_part(self, part: str) -> bytes:
        """The 32-bit ids of a text that starts a line or follows a space."""
        return array("I", self._segmenter.encode(MARK + part.replace(" ", MARK))).tobytes()

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of ``text`` and, for each, where its bytes start and end in the text's UTF-8."""
        if not text:
            return np.empty(0, np.uint32), np.empty(0, np.int64), np.empty(0, np.int64)
        if self.has_parts and MARK not in text:  # nothing is replaced, so that pieces and text run side by side
            ids = np.frombuffer(b"".join(self._parts.of(text, MOST_PARTS)), np.uint32)
            ends = np.cumsum(self._source_sizes[ids]) - 1  # the first space is the model's own
            return ids, np.concatenate([[0], ends[:-1]]), ends
        normalised, starts, ends = self.normaliser.normalise(text)
        ids = np.array(self._segmenter.encode(normalised.decode()), np.uint32)
        last = np.cumsum(self._sizes[ids])
        return ids, starts[last - self._sizes[ids]], ends[last - 1]


@lru_cache(maxsize=2)
def piece_encoder(model: bytes) -> PieceEncoder:
    """The worker's encoder for this model, made on first use."""
    return PieceEncoder(model)


def model_bytes(path: str | None = None) -> bytes:
    """A model file, read where the job starts and sent along with its tasks.

    ``path`` defaults to ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def _lists(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(rows), pa.int32()))


def _encoded(sent: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that turns ``doc_id, text`` into ``doc_id, ids, starts, ends``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(sent.value)
        for batch in batches:
            rows, first, held = [], 0, 0
            for number, text in enumerate(batch.column(1), 1):
                ids, starts, ends = encoder.encode(text.as_py())
                size = ends[-1:] if len(ends) else [0]
                rows.append([np.append(*c).astype(np.int32) for c in ((ids, encoder.end_id), (starts, size), (ends, size))])
                held += len(ids)
                if held >= BATCH_IDS or number == batch.num_rows:
                    yield pa.RecordBatch.from_arrays([batch.column(0)[first:number], *map(_lists, zip(*rows))],
                                                     ["doc_id", "ids", "starts", "ends"])
                    rows, first, held = [], number, 0

    return encode


def _decoded(sent: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that turns ``doc_id, ids`` and any further columns into ``doc_id, ids, text``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = piece_encoder(sent.value).library
        for batch in batches:
            ids, ends = batch.column(1).values.to_numpy(), batch.column(1).offsets.to_numpy()
            texts = [library.decode(ids[a:b].tolist()) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return decode


def _sent(rows: DataFrame, model: str | None) -> Broadcast:
    ship_package(rows.sparkSession)
    return rows.sparkSession.sparkContext.broadcast(model_bytes(model))


def encode_documents(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id, ids, starts, ends`` of every row of ``docs``: its pieces and their byte spans in the text.

    The end id closes each text, with an empty span. Null texts are empty; repeated rows are encoded like
    any other; other columns of ``docs`` are not looked at. ``model`` is a model file.
    """
    return docs.select(F.col("doc_id").cast("long"), whole().alias("text")).mapInArrow(
        _encoded(_sent(docs, model)), "doc_id long, ids array<int>, starts array<int>, ends array<int>")


def decode_documents(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id, ids, text`` for a table with ``doc_id, ids``: the texts that the model makes of the ids."""
    return encoded.select("doc_id", F.coalesce("ids", F.array().cast("array<int>")).alias("ids")).mapInArrow(
        _decoded(_sent(encoded, model)), "doc_id long, ids array<int>, text string")


def round_trip_digests(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: every text encoded and decoded again, by one worker."""
    sent = _sent(docs, model)
    encode, decode = _encoded(sent), _decoded(sent)
    rows = docs.select(F.col("doc_id").cast("long"), whole().alias("text")).mapInArrow(
        lambda batches: decode(encode(batches)), "doc_id long, ids array<int>, text string")
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return rows.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
