"""Removing long passages that occur earlier in the corpus, by prefix-free parsing.

A rolling hash picks trigger strings in such a way that every string of ``length`` bytes holds one,
at a place that depends on the string alone. Triggers cut the texts into phrases; a phrase holds in
full all strings that belong to its trigger, so that equal strings lie at one place of phrases with
one trigger. From this follow the two steps of the parse:

1. Phrases are sorted by trigger and content. Of equal phrases only the first is an entry of the
   dictionary; all strings of the others are repeats. This settles highly repetitive text.
2. Where a trigger has several entries, these are brought together as text, each once, and the suffixes of
   them all are sorted by their first ``length`` bytes, which shows the strings that they share and the
   first place of each.

As phrases overlap by ``length`` - 1 bytes, no suffix runs on into the next phrase, and the order of
the parse itself is never needed: only equality and first places matter. So suffixes are sorted by hashes, and the bytes
of those with one hash are compared. Each task first settles repeats among its own rows, so that no phrase, however
common, has more rows in a shuffle than there are batches. Of the triggers with the most entries, strings
take the place of phrases, so that they spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.llm.common import stored, whole
from chorus.session import ship_package

LENGTH = 100
TRIGGER = 32
#: Starts of strings that are handled at once; a phrase that this cuts is settled by step 2.
BLOCK = 1 << 18
#: Triggers whose strings are dealt out one by one, at most, and the entries that such a trigger has at least.
MOST_CROWDED, CROWDED = 1000, 2000

_BYTE = np.random.default_rng(2017).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x5851F42D4C957F2D


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Hashes:
    """Polynomial hashes of the substrings of one block."""

    powers = inverse = np.empty(0, np.uint64)

    def __init__(self, block: np.ndarray):
        if len(self.powers) <= len(block):
            size = max(4096, 2 * len(block))
            _Hashes.powers, _Hashes.inverse = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[block] * self.powers[:len(block)])])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        found = (self.sums[ends] - self.sums[starts]) * self.inverse[starts]
        found ^= found >> np.uint64(32)
        found *= np.uint64(0xD6E8FEB86659FD93)
        return found ^ (found >> np.uint64(32))


def phrases(text: bytes) -> np.ndarray:
    """Rows ``(trigger, content, first, last)`` of a text: two hashes, and the string starts it holds."""
    raw, found = np.frombuffer(text, np.uint8), []
    for base in range(0, len(raw) - LENGTH + 1, BLOCK):
        block = raw[base:base + BLOCK + LENGTH - 1]
        hashes = _Hashes(block)
        at = np.arange(len(block) - TRIGGER + 1)
        triggers = hashes.of(at, at + TRIGGER)
        # The trigger of a string is its leftmost substring of least hash: a sliding minimum.
        least = (triggers & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
        width, wanted = 1, LENGTH - TRIGGER + 1
        while width < wanted:
            step = min(width, wanted - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        owner = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.concatenate([[0], np.flatnonzero(np.diff(owner)) + 1])
        last = np.concatenate([first[1:] - 1, [len(owner) - 1]])
        content = hashes.of(first, last + LENGTH) + (owner[first] - first).astype(np.uint64)
        found.append(np.stack([triggers[owner[first]], content, (first + base).astype(np.uint64), (last + base).astype(np.uint64)], axis=1))
    return np.concatenate(found) if found else np.empty((0, 4), np.uint64)


def _new(*columns: np.ndarray) -> np.ndarray:
    """Whether each row of sorted columns differs from the one before."""
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return differs


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The columns of batches sorted by the first, dealt anew so that no group of it is cut."""
    held: list[list[np.ndarray]] = []
    for batch in batches:
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if not batch.num_rows:
            continue
        cut = int(np.searchsorted(columns[0], columns[0][-1]))
        if cut or (held and held[-1][0][-1] != columns[0][0]):
            held.append([c[:cut] for c in columns])
            yield [np.concatenate(c) for c in zip(*held)]
            held = []
        held.append([c[cut:] for c in columns])
    if held:
        yield [np.concatenate(c) for c in zip(*held)]


_REPEAT, _ENTRY, _SEVERAL, _MARK = range(4)
_PHRASE = ["key", "content", "doc_id", "first", "size_tag", "kind"]


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Phrases of a batch of texts, with those settled that the batch itself can settle.

    A repeat within the batch is final, and so is that a trigger has several entries; such rows only
    pass through the shuffle, under a key of their own, and a mark tells other batches of the trigger.
    """
    for batch in batches:
        parts = []
        for doc_id, tag, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            found = phrases(text.as_py()).view(np.int64)
            size_tag = (found[:, 3] - found[:, 2]) | tag << 24
            parts.append(np.column_stack([found[:, 0], found[:, 1], np.full(len(found), doc_id), found[:, 2], size_tag]))
        rows = np.concatenate(parts) if parts else np.empty((0, 5), np.int64)
        if not len(rows):
            continue
        rows = rows[np.lexsort((rows[:, 4], rows[:, 3], rows[:, 2], rows[:, 1], rows[:, 0]))]
        kind = _settle(rows)
        at = np.flatnonzero(_new(rows[:, 0]))
        several = kind[at] == _SEVERAL
        marks = rows[at[several]].copy()
        marks[:, 1:] = 0
        marks[:, 3] = np.add.reduceat(_new(rows[:, 0], rows[:, 1]), at, dtype=np.int64)[several]
        passing, passing_kind = _joined(rows[kind != _ENTRY], kind[kind != _ENTRY])
        rows = np.concatenate([rows[kind == _ENTRY], passing, marks])
        kind = np.concatenate([kind[kind == _ENTRY], passing_kind, np.full(len(marks), _MARK)])
        yield pa.RecordBatch.from_arrays([*map(pa.array, rows.T), pa.array(kind.astype(np.int64))], _PHRASE)


def _joined(rows: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Settled phrases with neighbours of one kind joined, as only their place still matters."""
    order = np.lexsort((rows[:, 3], kind, rows[:, 4] >> 24, rows[:, 2]))
    rows, kind = rows[order], kind[order]
    doc_id, first, tag = rows[:, 2], rows[:, 3], rows[:, 4] >> 24
    last = first + (rows[:, 4] & 0xFFFFFF)
    new = _new(doc_id, tag, kind, first // BLOCK)
    new[1:] |= first[1:] != last[:-1] + 1
    heads = np.flatnonzero(new)
    ends = last[np.append(heads[1:], len(rows)) - 1] if len(rows) else last
    doc_id, first, tag = doc_id[heads], first[heads], tag[heads]
    spread = doc_id * 0x9E3779B1 + first
    return np.column_stack([spread, np.zeros_like(first), doc_id, first, (ends - first) | tag << 24]), kind[heads]


def _settle(rows: np.ndarray, marks: np.ndarray | None = None) -> np.ndarray:
    """The kind of each sorted phrase: a repeat, the only entry of its trigger, or one of several."""
    trigger, content, doc_id, first, tag = rows.T
    groups, entries = _new(trigger), _new(trigger, content)
    at = np.flatnonzero(groups)
    several = np.add.reduceat(entries, at) > 1
    if marks is not None:
        several |= np.isin(trigger[at], marks)
    heads = np.flatnonzero(entries)[np.cumsum(entries) - 1]  # rows at one place come from repeated rows of the table
    same_place = (doc_id == doc_id[heads]) & (first == first[heads]) & (tag == tag[heads])
    return np.where(~same_place, _REPEAT, np.where(several[np.cumsum(groups) - 1], _SEVERAL, _ENTRY))


def _dictionary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Step 1: repeats, the entries of triggers that have several, and triggers that have very many.

    The latter are rows with the trigger as ``doc_id`` and the number of its entries as ``first``.
    """
    for columns in _whole_groups(batches):
        rows, kind = np.column_stack(columns[:5]), columns[5]
        entry, mark = kind == _ENTRY, kind == _MARK
        at = np.flatnonzero(_new(rows[:, 0]))
        entries = np.add.reduceat(np.where(mark, rows[:, 3], entry), at)
        crowded = entries >= CROWDED
        if entry.any():
            kind = kind.copy()
            kind[entry] = _settle(rows[entry], rows[mark, 0])
        rows, kind, triggers = rows[(kind == _REPEAT) | (kind == _SEVERAL)], kind[(kind == _REPEAT) | (kind == _SEVERAL)], rows[at[crowded], 0]
        last, none = rows[:, 3] + (rows[:, 4] & 0xFFFFFF), np.zeros(len(triggers), np.int64)
        columns = zip((rows[:, 2], rows[:, 4] >> 24, rows[:, 3], last, kind), (triggers, none, entries[crowded], none, none + _MARK))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns], ["doc_id", "tag", "first", "last", "kind"])


def _spans(size: int, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs of bytes covered by the strings that start in the given ranges."""
    change = np.zeros(size + 1, np.int32)
    np.add.at(change, first, 1)
    np.add.at(change, last + LENGTH, -1)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(change[:-1]) > 0, [0]])))
    return edges[::2], edges[1::2]


def _result(text: bytes, first: np.ndarray, last: np.ndarray) -> dict:
    starts, ends = _spans(len(text), first, last)
    kept = b"".join([text[a:b] for a, b in zip([0, *ends.tolist()], [*starts.tolist(), len(text)])])
    return {"starts": starts.tolist(), "ends": ends.tolist(), "kept": kept}


_PART = pa.schema([("key", pa.int64()), ("doc_id", pa.int64()), ("tag", pa.int64()), ("first", pa.int64()), ("last", pa.int64()),
                   ("text", pa.binary())])


def _entries(crowded: np.ndarray):
    """A task that cuts the dictionary's entries out of the texts, under the key by which they are compared.

    Settled runs only pass through the shuffle, without text and under a key of their own. Of triggers in
    ``crowded``, each string has a row, and those that repeat an earlier one of the batch are settled.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, single = [], []
            for doc_id, tag, text, found in zip(*(c.to_pylist() for c in batch.columns)):
                ranges = np.array([(r["first"], r["last"]) for r in found if r["kind"] == _SEVERAL], np.int64).reshape(-1, 2)
                rows += [_settled(doc_id, tag, r["first"], r["last"]) for r in found if r["kind"] == _REPEAT]
                if not len(ranges):
                    continue
                ranges = ranges[np.argsort(ranges[:, 0])]
                parts = phrases(text).view(np.int64)
                within = np.searchsorted(ranges[:, 0], parts[:, 2], side="right") - 1
                parts = parts[(within >= 0) & (parts[:, 2] <= ranges[within, 1])]
                for trigger, one_by_one, (first, last) in zip(parts[:, 0].tolist(), np.isin(parts[:, 0], crowded), parts[:, 2:].tolist()):
                    row = (trigger, doc_id, tag, first, last, text[first:last + LENGTH])
                    (single if one_by_one else rows).append(row)
            if single:
                rows += _one_by_one(single)
            columns = zip(*rows) if rows else [[]] * len(_PART)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _PART)], schema=_PART)

    return cut


def _settled(doc_id: int, tag: int, first: int, last: int) -> tuple:
    return hash((doc_id, first)), doc_id, tag, first, last, b""


def _one_by_one(rows: list[tuple]) -> list[tuple]:
    """A row for each string of the given phrases that is new to them; the others are settled."""
    _, doc_id, tag, first, last, text = (np.array(c, object if i == 5 else np.int64) for i, c in enumerate(zip(*rows)))
    strings, hashed, later = _compared(doc_id, tag, first, last, text)
    out = [_settled(*run) for run in _runs(strings[later])]
    for (doc_id, tag, start, number), key in zip(strings[~later].tolist(), hashed[~later].view(np.int64).tolist()):
        at = start - int(first[number])
        out.append((key, doc_id, tag, start, start, text[number][at:at + LENGTH]))
    return out


def _compared(doc_id: np.ndarray, tag: np.ndarray, first: np.ndarray, last: np.ndarray,
              texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All strings of the given phrases as ``(doc_id, tag, start, phrase)``, their hashes, and whether an equal one comes earlier."""
    sizes = last - first + 1
    number = np.repeat(np.arange(len(sizes)), sizes)
    within = np.arange(len(number)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    strings = np.column_stack([doc_id[number], tag[number], first[number] + within, number])
    raw = np.frombuffer(b"".join(texts), np.uint8)
    begins = np.cumsum(sizes + LENGTH - 1) - sizes - LENGTH + 1
    at, hashed = begins[number] + within, np.empty(len(number), np.uint64)
    for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(at // BLOCK)) + 1) if len(at) else []:
        base = at[part[0]]
        hashed[part] = _Hashes(raw[base:at[part[-1]] + LENGTH]).of(at[part] - base, at[part] - base + LENGTH)
    order = np.lexsort((strings[:, 1], strings[:, 2], strings[:, 0], hashed))
    new = _new(hashed[order])
    head = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    later = np.zeros(len(order), bool)
    follows = order != head
    for some in np.array_split(np.flatnonzero(follows), follows.sum() // BLOCK + 1):
        one, other = order[some], head[some]
        equal = np.ones(len(some), bool)
        for byte in range(LENGTH):
            equal &= raw[at[one] + byte] == raw[at[other] + byte]
        later[one[equal]] = (strings[one[equal], :3] != strings[other[equal], :3]).any(axis=1)
        for place in one[~equal]:  # different strings with one hash
            same = order[hashed[order] == hashed[place]]
            text = bytes(raw[at[place]:at[place] + LENGTH])
            earliest = next(i for i in same if bytes(raw[at[i]:at[i] + LENGTH]) == text)
            later[place] = (strings[place, :3] != strings[earliest, :3]).any()
    return strings, hashed, later


def _runs(strings: np.ndarray) -> list[tuple[int, int, int, int]]:
    """``(doc_id, tag, first, last)`` of neighbouring strings."""
    strings = strings[np.lexsort((strings[:, 2], strings[:, 1], strings[:, 0]))]
    new = _new(strings[:, 0], strings[:, 1]) if len(strings) else np.empty(0, bool)
    new[1:] |= np.diff(strings[:, 2]) > 1
    heads = np.flatnonzero(new)
    ends = np.append(heads[1:], len(strings)) - 1
    return list(zip(*strings[heads, :3].T.tolist(), strings[ends, 2].tolist())) if len(heads) else []


_RUN = ["doc_id", "tag", "first", "last"]


def _later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Step 2: settled runs, and those of strings that are not the first of their kind."""
    for _, *columns, texts in _whole_groups(batches):
        settled = np.array([not text for text in texts])
        yield pa.RecordBatch.from_arrays([pa.array(c[settled]) for c in columns], _RUN)
        if not settled.all():
            strings, _, later = _compared(*(c[~settled] for c in columns), texts[~settled])
            runs = _runs(strings[later])
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*runs) if runs else [[]] * 4)], _RUN)


def _joined_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs sorted by place, with those joined that touch within a batch."""
    for batch in batches:
        doc_id, tag, first, last = (c.to_numpy() for c in batch.columns)
        if len(doc_id):
            new = _new(doc_id, tag)
            # A run within one that lies further back stays as it is, which does no harm.
            new[1:] |= first[1:] > last[:-1] + 1
            heads = np.flatnonzero(new)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (doc_id[heads], tag[heads], first[heads], np.maximum.reduceat(last, heads))],
                                             ["doc_id", "tag", "first", "last"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_bytes", "starts", "ends", "kept"]
    for batch in batches:
        rows = []
        for doc_id, text, runs in zip(*(c.to_pylist() for c in batch.columns)):
            places = np.array([(r["first"], r["last"]) for r in runs or []], np.int64).reshape(-1, 2)
            cut = _result(text, places[:, 0], places[:, 1])
            rows.append((doc_id, len(text), cut["starts"], cut["ends"], cut["kept"]))
        columns = zip(*rows) if rows else [[]] * 5
        types = (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut from every text the bytes of strings of ``LENGTH`` bytes that also start earlier.

    Earlier means a smaller ``doc_id``, or the same document and an earlier start. Strings are judged
    on the texts as given and never cross documents. Returns ``doc_id, n_bytes, starts, ends`` (of the
    maximal removed runs) and ``kept`` (the bytes that stay, which may cut a character). Null texts are
    empty; repeated rows count as one document and get equal results; rows without ``doc_id`` are last.
    """
    ship_package(docs.sparkSession)
    text = whole()
    rows = docs.select(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc_id"), text.cast("binary").alias("text"))
    # Texts under one id are told apart by a tag; where ids are unique, zeros keep the shuffled rows small.
    repeated = not rows.groupBy("doc_id").count().where("count > 1").isEmpty()
    tag = F.xxhash64("text").bitwiseAND(F.lit(0xFFFFFFFF)) if repeated else F.lit(0).cast("long")
    rows = rows.select("doc_id", tag.alias("tag"), "text")
    parsed = rows.mapInArrow(_parse, ", ".join(f"{name} long" for name in _PHRASE))
    found = stored(parsed.repartition("key").sortWithinPartitions("key", "content", "doc_id", "first", "size_tag").mapInArrow(
        _dictionary, "doc_id long, tag long, first long, last long, kind long").distinct(), "passages-phrases")
    crowded = found.where(F.col("kind") == _MARK).orderBy(F.desc("first"), "doc_id").limit(MOST_CROWDED).collect()
    crowded = np.array([row["doc_id"] for row in crowded], np.int64)
    found = found.where(F.col("kind") != _MARK).groupBy("doc_id", "tag").agg(
        F.collect_list(F.struct("first", "last", "kind")).alias("found"))
    parts = rows.join(found, ["doc_id", "tag"]).select("doc_id", "tag", "text", "found").mapInArrow(
        _entries(crowded), "key long, doc_id long, tag long, first long, last long, text binary")
    runs = parts.repartition("key").sortWithinPartitions("key").mapInArrow(
        _later, "doc_id long, tag long, first long, last long")
    runs = runs.repartition("doc_id", "tag").sortWithinPartitions("doc_id", "tag", "first").mapInArrow(
        _joined_runs, "doc_id long, tag long, first long, last long")
    runs = stored(runs.groupBy("doc_id", "tag").agg(F.collect_list(F.struct("first", "last")).alias("runs")), "passages-runs")
    return rows.join(runs, ["doc_id", "tag"], "left").select("doc_id", "text", "runs").mapInArrow(
        _cut, "doc_id long, n_bytes long, starts array<long>, ends array<long>, kept binary")


def removal_digests(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` of ``remove_repeats``."""
    return remove_repeats(docs).select(
        F.when(F.col("doc_id") != 2**63 - 1, F.col("doc_id")).alias("doc_id"), "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("starts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
