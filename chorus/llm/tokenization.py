"""Encoding texts with a published tokenizer inside Spark tasks.

A byte-level BPE tokenizer cuts a text before every space that a non-space character follows, and
encodes the parts on their own. Words recur, so each part is encoded once per worker and looked up
from then on, which gives the same ids several times faster than encoding whole texts. Texts that hold
one of the tokenizer's added tokens, which are found before any cut, are encoded whole.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame

from chorus.llm.common import whole

#: Parts kept by one worker before it starts anew: bounds its memory to about 200 MB.
MOST_PARTS = 1_000_000
LONGEST_PART = 64
#: Id that ends every document.
END_ID = 0


#: The split pattern of byte-level tokenizers for texts whose characters lie below U+0250, where the classes
#: of letters, numbers and white space are few enough to be named; such words need no call of the library's own.
_WORD = re.compile(r"'(?:s|t|re|ve|m|ll|d)| ?[^\W0-9_²³¹¼½¾]+| ?[0-9²³¹¼½¾]+| ?(?:[^\w\t-\r \x85\xa0]|_)+"
                   r"|[\t-\r \x85\xa0]+(?![^\t-\r \x85\xa0])|[\t-\r \x85\xa0]+")
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
#: The character that stands for each byte in a byte-level vocabulary: itself if printable, else one from U+0100 on.
BYTE_CHARACTERS = {byte: chr(byte) for byte in _PRINTABLE} | {
    byte: chr(0x100 + i) for i, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))}


class Parts(dict):
    """What ``encode`` makes of each part of a text seen so far, given without the space before it."""

    def __init__(self, encode):
        super().__init__()
        self._encode = encode

    def __missing__(self, part: str):
        if part == "" or part[0].isspace():
            raise ValueError("this part continues the white space before it")
        found = self._encode(part)
        if len(part) <= LONGEST_PART:
            self[part] = found
        return found

    def of(self, text: str, most: int = MOST_PARTS) -> list:
        """The values of all parts of a text that a space precedes; it is cut at single spaces only."""
        if len(self) > most:
            self.clear()
        try:
            return [self[part] for part in text.split(" ")]
        except ValueError:
            first, *rest = re.split(r"(?<=[^ ]) (?=\S)", text)
            return [self._encode(first), *[self[part] for part in rest]]


class TextEncoder:
    """Encodes texts with a tokenizer file whose pre-tokenizer is byte-level with its split pattern.

    Added tokens that a text names get their own ids, as the tokenizer gives them.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        loaded = Tokenizer.from_str(tokenizer)
        if loaded.normalizer is not None or "use_regex=True" not in repr(loaded.pre_tokenizer):
            raise ValueError("only byte-level tokenizers without a normalizer can be used here")
        self._whole = loaded
        self._added = [token.content for token in loaded.get_added_tokens_decoder().values()]
        self._split, self._model = loaded.pre_tokenizer.pre_tokenize_str, loaded.model
        self._parts = Parts(lambda part: self.encode_plain(" " + part))

    def encode_plain(self, text: str) -> bytes:
        """The ids of ``text``, in which added tokens are text like any other."""
        word = text[1:]
        if text[:1] == " " and word.isascii() and word.isalpha():
            words = [BYTE_CHARACTERS[32] + word]
        elif text and max(text) < "\u0250":
            words = [word.encode().decode("latin-1").translate(BYTE_CHARACTERS) for word in _WORD.findall(text)]
        else:
            words = [word for word, _ in self._split(text)]
        return array("I", [token.id for word in words for token in self._model.tokenize(word)]).tobytes()

    def vocabulary(self) -> dict[str, int]:
        """The tokens of the model, in its characters for bytes, and their ids."""
        return self._whole.get_vocab(with_added_tokens=False)

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` and the end id, as little-endian unsigned 32-bit integers."""
        if any(token in text for token in self._added):
            return np.array(self._whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes() + _END
        if len(self._parts) > MOST_PARTS:
            self._parts.clear()
        first, *rest = text.split(" ")
        parts = self._parts
        try:
            ids = [parts[part] for part in rest]
        except ValueError:  # runs of white space: cut only where a part begins with another character
            first, *rest = re.split(r" (?=\S)", text)
            ids = [parts[part] for part in rest]
        return b"".join([self.encode_plain(first) if first else b"", *ids, _END])


_END = np.array([END_ID], "<u4").tobytes()


@lru_cache(maxsize=2)
def text_encoder(tokenizer: str) -> TextEncoder:
    """The worker's encoder for the tokenizer with this JSON text, made on first use."""
    return TextEncoder(tokenizer)


def tokenizer_text(path: str | None = None) -> str:
    """The JSON text of a tokenizer file, read where the job starts and sent along with its tasks.

    ``path`` defaults to ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def encoder_input(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of ``docs`` with null read as empty, as the encoding tasks take them."""
    return docs.select("doc_id", whole().alias("text"))
