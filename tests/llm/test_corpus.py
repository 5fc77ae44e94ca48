"""Corpus operators against brute-force versions on small made-up rows, odd ones included."""

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from chorus.llm import exact, licenses, mixing, packing, passages, preferences, quality, simhash, sketches, token_files
from chorus.llm.tokenization import TextEncoder, tokenizer_text
from chorus.session import new_run_dir

SPACES, WORD = re.compile(r"[\x20\x09-\x0D]+"), re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_texts():
    """Texts made up for these tests: null, empty, long, repeated, nearly repeated, with licence lines."""
    draw = random.Random(7)
    word = lambda: "".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 9)))
    long = " ".join(word() for _ in range(3000))
    base = " ".join(word() for _ in range(400))
    texts = [None, "", " \n ", "one", "One", "a  b\tc", "a b c", long, long, "x" * 350, "ab" * 200]
    texts += [base, base + " end", base.replace(" ", "\n", 3), "Under the MIT License. under the mit license", "CC-BY-NC 4.0"]
    texts += [" ".join(word() for _ in range(draw.randint(1, 80))) + base[draw.randint(0, 300):700] for _ in range(60)]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def rows():
    return made_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The texts with a hot source, a null source and a further column."""
    made = [(i, t, None if i % 11 == 0 else "hot" if i % 3 else "cold", i) for i, t in rows]
    return spark.createDataFrame(made, "doc_id long, text string, source string, size long").repartition(5)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_mix_meets_the_target_of_every_source(docs, rows, empty):
    found = mixing.mix_sizes(docs).toPandas()
    assert dict(zip(found.doc_id, found["size"])) == {i: len(WORD.findall(t or "")) for i, t in rows}
    assert (found.taken <= 2 * found["size"]).all()
    by_source = found.groupby("target").agg(taken=("taken", "sum"), size=("source_size", "first"))
    assert (abs(by_source.taken - by_source.index) <= 1).all()
    assert abs(found.taken.sum() - 1.5 * found["size"].sum()) <= 3
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(mixing.word_count())).first()[0] == found.taken.sum()
    assert mixing.mix_sizes(empty).count() == 0


def test_targets_share_the_budget_by_weight(docs, rows):
    sources = {r.doc_id: r.source for r in docs.select("doc_id", "source").collect()}
    sizes = Counter()
    for i, text in rows:
        sizes[sources[i]] += len(WORD.findall(text or ""))
    order = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights = {name: (3, 1, 2)[at % 3] for at, name in enumerate(order)}
    targets, rest, open_sources = {}, 1.5 * sum(sizes.values()), set(order)
    while open_sources:  # sources that would pass twice their size stop there, and the others share what is left
        each = rest / sum(weights[name] for name in open_sources)
        full = {name for name in open_sources if weights[name] * each > 2 * sizes[name]}
        for name in full or open_sources:
            targets[name] = 2 * sizes[name] if full else weights[name] * each
        rest -= sum(targets[name] for name in full)
        open_sources -= full or open_sources
    for row in mixing.mix_sizes(docs).collect():
        assert row.source_size == sizes[sources[row.doc_id]]
        assert row.target == pytest.approx(targets[sources[row.doc_id]])


def test_mix_cuts_one_document_where_ids_are_missing(spark):
    texts = [f"text number {i} of ten words that are made up" for i in range(40)]
    docs = spark.createDataFrame([(None, text, "a") for text in texts], "doc_id long, text string, source string")
    mixed = [row.text for row in mixing.mix_documents(docs, weights=(1,), share=0.52, most=2).collect()]
    assert sum(text not in texts for text in mixed) <= 1 and len(mixed) <= 22


def test_exact_copies_are_found_now_and_later(spark, docs, rows, empty):
    index = exact.open_index(spark, f"{new_run_dir(spark, 'test')}/index")
    digests = {i: hashlib.sha256(SPACES.sub(" ", t or "").encode()).hexdigest() for i, t in rows}
    first, sizes = {}, Counter(digests.values())
    for i, digest in sorted(digests.items()):
        first.setdefault(digest, i)
    want = {(i, first[d], sizes[d], first[d] == i, d) for i, d in digests.items()}
    assert {tuple(r) for r in exact.deduplicate(docs, index).collect()} == want
    again = exact.deduplicate(docs.withColumn("doc_id", F.col("doc_id") - 1000), index).collect()
    assert {r.keep_id for r in again} == set(first.values()) and not any(r.kept for r in again)
    assert exact.deduplicate(empty, index).count() == 0
    other = exact.open_index(spark, f"{new_run_dir(spark, 'test')}/index")
    assert exact.keep_first(docs.union(docs), other).count() == len(first)


def test_simhash_links_equal_those_of_all_pairs(docs, rows, empty):
    def bits(text):
        words = WORD.findall((text or "").translate(LOWER))
        runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))

    prints = {i: bits(t) for i, t in rows}
    root = {i: i for i in prints}
    for _ in root:
        for a in root:
            root[a] = min(root[b] for b in root if (prints[a] ^ prints[b]).bit_count() <= 2)
    found = simhash.near_duplicates(docs).collect()
    assert {(r.doc_id, int(r.fingerprint, 16), r.component_id) for r in found} == {(i, prints[i], root[i]) for i in root}
    assert simhash.near_duplicates(empty).count() == 0


def test_large_groups_are_linked_as_small_ones():
    prints = np.unique(np.random.default_rng(1).integers(0, 1 << 13, 5000).astype(np.uint64))
    linked = {int(prints[0])}
    found = list(simhash._links_within(prints))
    assert len(prints) > 3000 and all((a ^ b).bit_count() <= 2 or a != b for a, b in found)
    simhash_limit, simhash._LARGE_GROUP = simhash._LARGE_GROUP, 100
    try:
        star = list(simhash._links_within(prints))
    finally:
        simhash._LARGE_GROUP = simhash_limit
    for pairs in (found, star):
        near, linked, grown = {}, {int(prints[0])}, [int(prints[0])]
        for a, b in pairs:
            near.setdefault(a, []).append(b)
            near.setdefault(b, []).append(a)
        while grown:
            new = set(near.get(grown.pop(), [])) - linked
            linked |= new
            grown += new
        assert len(linked) == len(prints)


def test_repeated_passages_equal_those_of_every_string(docs, rows, empty):
    seen, want = set(), {}
    for i, text in rows:
        raw = (text or "").encode()
        covered = bytearray(len(raw))
        for at in range(len(raw) - 99):
            if raw[at:at + 100] in seen:
                covered[at:at + 100] = b"\1" * 100
            seen.add(raw[at:at + 100])
        kept = bytes(b for b, c in zip(raw, covered) if not c)
        spans = sum(c and not (at and covered[at - 1]) for at, c in enumerate(covered))
        want[i] = (len(raw), sum(covered), spans, hashlib.sha256(kept).hexdigest())
    assert {r.doc_id: tuple(r)[1:] for r in passages.removal_digests(docs).collect()} == want
    twice = passages.removal_digests(docs.union(docs)).collect()
    assert len(twice) == 2 * len(rows) and all(tuple(r)[1:] == want[r.doc_id] for r in twice)
    assert passages.removal_digests(empty).count() == 0


@pytest.mark.parametrize("collide", [False, True])
def test_strings_of_crowded_triggers_are_compared_one_by_one(spark, rows, monkeypatch, collide):
    line = "this line of well over one hundred bytes is made up for the test and stands in every document, between words of its own "
    texts = [(i, f"{i * 7919:x} " * (i % 5 + 3) + line + f"{i * 104729:x} " * 9) for i in range(40)]
    if collide:  # every string gets one of a few hashes, so that bytes must tell them apart
        real = passages._Hashes.of
        monkeypatch.setattr(passages._Hashes, "of", lambda self, a, b: real(self, a, b) % np.uint64(50))
    parts = [(1, i, 0, first, first + 20, t.encode()[first:first + 120]) for i, t in texts for first in range(0, len(t) - 120, 21)]
    columns = [np.array(c, object if n == 4 else np.int64) for n, c in enumerate(zip(*(p[1:] for p in parts)))]
    strings, _, later = passages._compared(*columns)
    seen, want = set(), []
    for doc_id, _, start, _ in strings.tolist():
        text = texts[doc_id][1][start:start + 100]
        want.append(text in seen)
        seen.add(text)
    assert later.tolist() == want and any(want)
    single = passages._one_by_one(parts)
    assert sum(last - first + 1 for *_, first, last, text in single if not text) == sum(want)
    assert all(text == texts[i][1][first:first + 100].encode() for _, i, _, first, _, text in single if text)


def test_fingerprints_meet_the_next_document(docs, rows, empty):
    sketch = sketches.Sketcher().sketch
    found = {r.doc_id: r for r in sketches.compare_with_following(docs).collect()}
    for (i, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        text, after = text or "", after or ""
        cut = len(text) // 4
        edited = text[:len(text) - cut] + after[:cut]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert found[i].fingerprint == sketches.encoded(sketch(text))
        assert found[i].near_next == sketches.containment(sketch(text), sketch(after))
        assert found[i].near_edited == sketches.containment(sketch(text), sketch(edited))
    assert len(found) == len(rows) and sketches.compare_with_following(empty).count() == 0


def test_documents_are_dealt_in_even_ranges(spark):
    many = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    sizes = [r["count"] for r in sketches.with_following(many, 16).groupBy("range").count().collect()]
    assert len(sizes) == 16 and max(sizes) < 1000


def test_merged_fingerprints_are_those_of_both_texts():
    one, two = (" ".join(f"{name}{i}" for i in range(900)) for name in "ab")
    sketch = sketches.Sketcher().sketch
    bound, merged = sketches.merged(sketch(one), sketch(two))
    together = sketch(one + " " + two)
    assert bound == together[0] and len(np.setdiff1d(together[1], merged)) <= 4


def test_license_phrases_equal_a_word_by_word_search(docs, rows, empty):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for row in licenses.scan_licenses(docs).collect():
        words = word.findall((dict(rows)[row.doc_id] or "").translate(LOWER))
        places = [(at, label) for phrase, label in licenses.PHRASES.items() for at in range(len(words))
                  if words[at:at + len(phrase.split())] == phrase.split()]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        if places:
            assert (row.first_word, row.last_word) == (min(places)[0], max(places)[0])
    assert licenses.scan_licenses(empty).count() == 0


def found_labels(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [row.labels for row in licenses.scan_licenses(docs).orderBy("doc_id").collect()]


def test_licenses_in_a_list_keep_their_labels(spark):
    expected = {
        "MIT License, BSD License": "bsd,mit",
        "MIT License, BSD License, ISC License": "bsd,isc,mit",
        "License: MIT, License: BSD, License: ISC": "bsd,isc,mit",
        "This work is licensed under the GNU General Public License, version 3.": "gpl-3",
        "Licensed under the Apache License, Version 2.0.": "apache-2",
    }
    assert found_labels(spark, expected) == list(expected.values())


def test_license_names_ids_and_texts_are_found(spark):
    expected = {
        "Licensed under Creative Commons Attribution 4.0": "cc-by",
        "FreeBSD License": "bsd-2",
        "Expat License": "mit",
        "SPDX-License-Identifier: GPL-3.0": "gpl-3",
        "SPDX-License-Identifier: MPL-2.0": "mpl-2",
        "This is GPLv2 code, that is LGPL.": "gpl-2,lgpl",
        "Permission is hereby granted, free of charge, to any person": "mit",
    }
    assert found_labels(spark, expected) == list(expected.values())


def drawn(expression, draw):
    """A text that ``expression`` matches."""
    while group := re.search(r"\(\?:([^()]*)\)(\??)", expression):
        chosen = "" if group[2] and draw.random() < 0.5 else draw.choice(group[1].split("|"))
        expression = expression[:group.start()] + chosen + expression[group.end():]
    text = re.sub(r"\[(\w)[^]]*\]", r"\1", draw.choice(expression.split("|")))
    return re.sub(r"(.)\?", lambda m: draw.choice(["", m[1]]), text)


def test_no_license_rule_is_kept_from_its_texts(spark):
    draw, gate = random.Random(5), re.compile(licenses._CAN_MATCH)
    for rule in licenses.rules(spark).collect():
        for _ in range(12):
            text = drawn(rule.expression, draw)
            assert re.fullmatch(rule.expression, text), (rule, text)
            assert rule.keyword in text.split() and gate.search(text), (rule, text)


def test_packing_is_gapless_and_tight(docs, rows, empty):
    pieces = packing.pack_documents(docs).toPandas().sort_values(["sequence_id", "offset"])
    ends = pieces.groupby("sequence_id").length.cumsum()
    assert (ends - pieces.length == pieces.offset).all() and ends.max() <= 2048
    assert pieces.sequence_id.nunique() <= -(-pieces.length.sum() // 2048) + 1
    assert set(pieces.doc_id) == {i for i, _ in rows} and packing.pack_documents(empty).count() == 0


def test_pieces_hold_the_ids_of_their_documents(docs, rows):
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(tokenizer_text())
    pieces = packing.pack_documents(docs).toPandas().sort_values(["doc_id", "piece"])
    for i, text in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for number, piece in enumerate(pieces[pieces.doc_id == i].itertuples()):
            assert (piece.piece, piece.start, piece.ids_crc32) == (number, at, zlib.crc32(ids[at:at + piece.length]))
            at += piece.length
        assert at == len(ids)


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_packing_keeps_every_capacity(rule):
    counts = {900: 5, 300: 40, 20: 70}
    plan = packing.plan_sequences(counts, (1000, 6, 850_000), rule=rule)
    used, placed = {}, Counter()
    for length, first, sequence, each, _ in plan.tolist():
        later = [r for n, r, *_ in plan.tolist() if n == length and r > first]
        for rank in range(first, min([counts[length], *later])):
            used.setdefault(sequence + (rank - first) // each, []).append(length)
            placed[length] += 1
    assert placed == counts
    assert all(sum(s) <= 1000 and len(s) <= 6 and sum(n * n for n in s) <= 850_000 for s in used.values())


def test_token_files_give_back_every_id(spark, docs, rows, empty):
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(tokenizer_text())
    path = f"{new_run_dir(spark, 'test')}/tokens"
    token_files.write_tokens(docs, path)
    start = 0
    for row in token_files.read_documents(spark, path).orderBy("doc_id").collect():
        ids = np.array([*library.encode(dict(rows)[row.doc_id] or "", add_special_tokens=False).ids, 0], "<u4")
        assert tuple(row)[1:] == (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    wanted = [(i, place) for i in (7, 11, 12, 40) for place in (0, 1, 5, 1000, 10**6)]
    found = {(r.doc_id, r.place): r.token for r in token_files.look_up(spark, path, spark.createDataFrame(wanted, "doc_id long, place long")).collect()}
    encoded = {i: [*library.encode(dict(rows)[i] or "", add_special_tokens=False).ids, 0] for i, _ in wanted}
    assert found == {(i, place): encoded[i][place] for i, place in wanted if place < len(encoded[i])}
    ids = [0, 255, 256, 70_000, 2**32 - 1, 5] * 300
    codes = token_files.DirectCodes.of(np.array(ids))
    assert [codes[i] for i in range(len(codes))] == ids == codes.to_numpy().tolist()


def test_encoder_equals_the_library_on_odd_white_space():
    from tokenizers import Tokenizer

    library, own, draw = Tokenizer.from_str(tokenizer_text()), TextEncoder(tokenizer_text()), random.Random(3)
    for _ in range(500):
        text = "".join(draw.choice(" \n\t'sab1.é　\x1c") for _ in range(30))
        assert np.frombuffer(own.encode(text), "<u4").tolist() == [*library.encode(text, add_special_tokens=False).ids, 0]


def test_encoder_equals_the_library_on_added_tokens():
    from tokenizers import Tokenizer

    library, own = Tokenizer.from_str(tokenizer_text()), TextEncoder(tokenizer_text())
    added = [token.content for token in library.get_added_tokens_decoder().values()]
    assert added
    for token in added:  # the texts are made up for this test
        for text in (token, f"a {token} b", f"a{token}{token} b", f" {token}\n", f"a {token[:-1]} b"):
            assert np.frombuffer(own.encode(text), "<u4").tolist() == [*library.encode(text, add_special_tokens=False).ids, 0]


def test_quality_is_learned_from_rows_that_are_not_held_out(spark):
    made = [(i, ("BUY!! NOW!! %%% " if i % 4 == 0 else "A calm line of prose. ") * (i % 7 + 1), int(i % 4 > 0)) for i in range(400)]
    table = spark.createDataFrame([*made, (400, None, 1), (401, "", 0)], "doc_id long, text string, quality int")
    found = quality.score_documents(table.drop("quality"), table.select("doc_id", "quality")).join(table, "doc_id").toPandas()
    held = found[found.held_out & (found.doc_id < 400)]
    assert len(found) == 402 and found.score.between(0, 1).all() and (held.predicted == held.quality).all()


def test_without_labels_every_text_is_good(spark, docs, empty, rows):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in quality.score_documents(docs, none).collect()} == {1.0}
    assert quality.keep_good(docs, none).count() == len(rows)
    assert quality.score_documents(empty, spark.createDataFrame([(1, 1)], "doc_id long, quality int")).count() == 0


def test_pair_sums_equal_a_double_loop():
    draw = np.random.default_rng(1)
    model, x = quality.FactorisationMachine(rank=3), draw.normal(size=(5, 7)).astype(np.float32)
    model.bias, model.weights, model.pairs = np.zeros(1), draw.normal(size=7), draw.normal(size=(7, 3))
    want = [sum(model.weights * row) + sum(model.pairs[i] @ model.pairs[j] * row[i] * row[j] for i in range(7) for j in range(i)) for row in x]
    assert np.allclose(model._raw(x)[0], want, atol=1e-4)


def test_preferences_share_the_longest_prefix(spark):
    schema = "conv_id long, turn int, role string, text string"  # the turns are made up for this test
    chosen = [(1, 0, "user", "q"), (1, 1, "assistant", "good"), (1, 1, "assistant", "good"), (2, 0, "user", None), (3, 0, "user", "a")]
    rejected = [(1, 0, "user", "q"), (1, 1, "assistant", "bad"), (1, 2, "user", "why"), (2, 0, "user", None), (3, 0, "user", "b")]
    found = preferences.preference_examples(spark.createDataFrame(chosen, schema), spark.createDataFrame(rejected, schema))
    one, three = found.orderBy("conv_id").collect()
    assert (one.shared_turns, one.prompt) == (1, "<|user|>\nq<|end|>\n")
    assert [tuple(s) for s in one.chosen] == [("<|assistant|>\n", False), ("good<|end|>\n", True)]
    assert [s.trained for s in one.rejected] == [False, True, False, False]
    assert (three.shared_turns, three.prompt) == (0, "")


def test_near_duplicate_removal_keeps_one_row_of_each_group(spark):
    text, other = "the quick brown fox jumps over the lazy dog", "quite another story about ships at sea"
    third = "a third text, which shares its number with the second one"
    docs = spark.createDataFrame([(1, text, 0), (2, text, 1), (None, text, 2), (None, other, 3), (None, other, 4), (7, third, 5), (7, "", 6)],
                                 "doc_id long, text string, _id long")
    kept = simhash.keep_first_of_groups(docs, length=3)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted([(1, text), (0, other), (7, third), (7, "")])
    assert {r["_id"] for r in kept.collect()} <= {0, 3, 4, 5, 6}


def test_a_batch_that_is_run_again_keeps_the_same_documents(spark, docs, rows):
    path = f"{new_run_dir(spark, 'test')}/index"
    made = docs.withColumn("_id", F.col("doc_id") * 2).withColumn("_digest", F.lit("own"))
    index = exact.open_index(spark, path)
    first = sorted(exact.keep_first(made, index).select("doc_id", "_id", "_digest").collect())
    exact.close_index(spark, index)
    again = sorted(exact.keep_first(made, exact.open_index(spark, path)).select("doc_id", "_id", "_digest").collect())
    assert first == again and len(first) == len({SPACES.sub(" ", t or "") for _, t in rows})
    assert all(r["_id"] == 2 * r.doc_id and r["_digest"] == "own" for r in first)


def test_pipeline_keeps_one_of_each_text_and_packs_the_rest(spark, docs, rows, empty):
    import corpus_pipeline

    folder = new_run_dir(spark, "test")
    made = docs.union(docs.withColumn("doc_id", F.col("doc_id") + 1000))  # every text twice, null and empty ones too
    labels = "doc_id long, quality int"
    for name, tables in (("full", made), ("none", empty)):
        tables.write.parquet(f"{folder}/{name}/documents.parquet")
        spark.createDataFrame([], labels).write.parquet(f"{folder}/{name}/labels.parquet")
    packed = corpus_pipeline.run(spark, f"{folder}/full").toPandas()
    assert len(packed) and set(packed.doc_id) <= {i for i, _ in rows}
    used = packed.groupby("sequence_id").length.sum()
    assert used.max() <= 2048
    assert corpus_pipeline.run(spark, f"{folder}/none").count() == 0
