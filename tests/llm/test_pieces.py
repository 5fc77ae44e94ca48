"""SentencePiece encoding against the library itself."""

import hashlib
import random

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2

from chorus.llm import pieces

ALPHABET = " ab.éﬁＡ㍿é　\n\t1<>▁😀​\x00"


def made_texts(count: int, seed: int) -> list[str]:
    """Texts made up for these tests, with odd white space and characters that normalisation replaces."""
    draw = random.Random(seed)
    return ["", " ", "  a", "<s> a</s>", "<0x41>", *("".join(draw.choices(ALPHABET + "  the", k=draw.randint(1, 25))) for _ in range(count))]


@pytest.fixture(scope="module")
def model():
    return pieces.model_bytes()


@pytest.fixture(scope="module")
def replacing(model):
    """The same pieces with a character map that replaces characters and joins spaces."""
    spec = sentencepiece_model_pb2.ModelProto.FromString(model)
    made = SentencePieceNormalizer(rule_name="nmt_nfkc", add_dummy_prefix=True, escape_whitespaces=True, remove_extra_whitespaces=True)
    spec.normalizer_spec.CopyFrom(sentencepiece_model_pb2.ModelProto.FromString(made.serialized_model_proto()).normalizer_spec)
    return spec.SerializeToString()


@pytest.mark.parametrize("kind", ["model", "replacing"])
def test_ids_equal_those_of_the_library(kind, request):
    model = request.getfixturevalue(kind)
    own, library = pieces.PieceEncoder(model), SentencePieceProcessor(model_proto=model)
    assert own.has_parts == (kind == "model")
    for text in made_texts(3000, 1):
        assert own.encode(text)[0].tolist() == library.encode(text), text


def test_normalised_texts_equal_those_of_the_library(replacing):
    own = pieces.PieceEncoder(replacing).normaliser
    library = SentencePieceNormalizer(rule_name="nmt_nfkc", add_dummy_prefix=True, escape_whitespaces=True, remove_extra_whitespaces=True)
    for text in made_texts(3000, 2):
        assert own.normalise(text)[0].decode() == library.normalize(text), text


def test_spans_cover_the_text_piece_by_piece(model):
    encoder = pieces.PieceEncoder(model)
    for text in made_texts(2000, 3):
        raw, at = text.encode(), 0
        for number, (id_, start, end) in enumerate(zip(*encoder.encode(text))):
            assert start == at
            piece = encoder.pieces[id_].replace(pieces.MARK.encode(), b" ")
            assert raw[start:end].replace(pieces.MARK.encode(), b" ") == (piece if number else piece[1:])
            at = end
        assert at == len(raw)


def test_spans_lead_back_over_replaced_characters(replacing):
    encoder = pieces.PieceEncoder(replacing)
    text = "  ﬁ \u3000Ａ"
    found = [(encoder.pieces[i].decode(), text.encode()[a:b].decode()) for i, a, b in zip(*encoder.encode(text))]
    assert found == [("▁fi", "ﬁ"), ("▁A", " \u3000Ａ")]


def test_documents_come_back_whole(spark, model):
    library = SentencePieceProcessor(model_proto=model)
    texts = [None, "", "same", "same", "a  b\n", "word " * 20_000, *made_texts(50, 4)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x")], "doc_id long, text string, ids string")
    rows = {r.doc_id: r for r in pieces.round_trip_digests(docs.repartition(3)).collect()}
    assert len(rows) == len(texts) + 1
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_eos=True)
        want = (i, len(ids), *(hashlib.sha256(s.encode()).hexdigest() for s in (" ".join(map(str, ids)), library.decode(ids))))
        assert tuple(rows[i]) == want
    assert pieces.round_trip_digests(docs.where("false")).count() == 0
    again = {r.doc_id: r.text for r in pieces.decode_documents(pieces.encode_documents(docs)).collect()}
    assert all(again[i] == library.decode(library.encode(text or "")) for i, text in enumerate(texts))
