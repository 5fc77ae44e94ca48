"""Token alignment against both libraries and a search of all token pairs."""

import hashlib
import random
from collections import Counter, defaultdict

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from chorus.llm import alignment
from chorus.llm.pieces import model_bytes
from chorus.llm.tokenization import BYTE_CHARACTERS, tokenizer_text


def ends(tokens):
    total, found = 0, []
    for token in tokens:
        total += len(token)
        found.append(total)
    return found


def test_measures_equal_those_of_all_token_pairs(spark):
    draw = random.Random(11)  # the texts are made up for this test
    texts = [None, "", " ", "a ▁ b", "hi <|endoftext|> there </s>", "  two  spaces \n\t x", "naïve 😀 text’s", "the cat sat", "the cat sat"]
    texts += ["".join(draw.choices("  theandiŋ.\n1é", k=draw.randint(1, 60))) for _ in range(150)]
    texts += ["internationalisation of the the words " * 900] * 3
    a = Tokenizer.from_str(tokenizer_text())
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_proto=model_bytes())
    byte_of = {c: i for i, c in BYTE_CHARACTERS.items()}
    linked, shown, rows = [], [], []
    for text in texts:
        text = text or ""
        a_ids, b_ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        a_bytes = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in a_ids]
        b_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
        if not text or b"".join(b_bytes) != (" " + text).encode() or b"".join(a_bytes) != (" " + text).encode():
            a_ids, b_ids, a_bytes, b_bytes = [], [], [], []
        b_at = defaultdict(list)
        for i, end in zip(b_ids, ends(b_bytes)):
            b_at[end].append(i)
        linked.append([(x, y) for x, end in zip(a_ids, ends(a_bytes)) for y in b_at[end]])
        groups, a_group = [], []
        a_left, b_left = list(zip(a_ids, ends(a_bytes))), list(zip(b_ids, ends(b_bytes)))
        for i, end in a_left:
            a_group.append(str(i))
            if b_at[end]:
                groups.append(",".join(a_group) + "|" + ",".join(str(j) for j, other in b_left if other <= end))
                b_left, a_group = [x for x in b_left if x[1] > end], []
        shown.append(";".join(groups))
        rows.append((len(a_ids), len(b_ids), len(groups)))
    counts = Counter(pair for pairs in linked for pair in pairs)
    highest = defaultdict(int)
    for (_, y), n in counts.items():
        highest[y] = max(highest[y], n)
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, key long").repartition(4)
    found = {r.doc_id: tuple(r)[1:] for r in alignment.align_documents(docs).collect()}
    assert len(found) == len(texts)
    for i, pairs in enumerate(linked):
        digest = hashlib.sha256(shown[i].encode()).hexdigest() if shown[i] else ""
        assert found[i] == (*rows[i], len(pairs), sum(counts[p] == highest[p[1]] for p in pairs), sum(counts[p] for p in pairs), digest), texts[i]
    assert alignment.align_documents(docs.where("false")).count() == 0
