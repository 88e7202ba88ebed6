"""Texts as token ids, cut into pieces that fit a training sequence."""

from __future__ import annotations

import os
import zlib
from array import array
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END_OF_DOCUMENT = bytes(4)
#: Byte-level vocabularies write a byte as the character of that number, or, where that can't
#: be printed, as the next one from 256 on.
BYTE_SIGNS = {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}
#: A worker remembers the ids of up to twice so many words, at about 200 bytes each.
REMEMBERED_WORDS = 250_000
#: Longer words are not remembered.
MOST_REMEMBERED_BYTES = 64


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordIds(dict):
    """Token ids of words, as little-endian 32-bit integers, encoded when first asked for.

    This needs a tokenizer that lower-cases and drops white space: it never joins characters
    across white space, so the ids of a text are those of its words in turn.  Words that were
    not asked for while ``remembered`` others came in are forgotten.
    """

    def __init__(self, tokenizer_json: str, remembered: int = REMEMBERED_WORDS):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.remembered = remembered
        self.earlier: dict[bytes, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        found = self.earlier.get(word) or self._encoded(word)
        if len(word) <= MOST_REMEMBERED_BYTES:
            if len(self) >= self.remembered:
                self.earlier = dict(self)
                self.clear()
            self[word] = found
        return found

    def _encoded(self, word: bytes) -> bytes:
        text = word.decode()
        letters = text.rstrip(".,;:!?")
        if text.isalpha() and text == text.lower() and is_normalized("NFC", text):
            # A word of letters is not parted any further, so the model can split it at once.
            ids = [token.id for token in self.model.tokenize(word.decode("latin-1").translate(BYTE_SIGNS))]
            return array("I", ids).tobytes()
        if letters != text and letters.lower()[-1:].isalpha():
            return self[letters.encode()] + self[text[len(letters) :].encode()]
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def of_text(self, text: str | None, end: bytes = END_OF_DOCUMENT) -> np.ndarray:
        """The ids of a text, then the id ``end``, as little-endian 32-bit integers."""
        data = (text or "").encode()
        if b"<|" not in data:  # special tokens are spelt in lower case and only found as spelt
            data = data.lower()
        return np.frombuffer(b"".join(map(self.__getitem__, data.split())) + end, "<u4")


@lru_cache(maxsize=1)
def word_ids(tokenizer_json: str, remembered: int = REMEMBERED_WORDS) -> WordIds:
    """One memory of words for all batches of a worker."""
    return WordIds(tokenizer_json, remembered)


def token_pieces(docs: DataFrame, most_tokens: int, tokenizer_path: str | None = None) -> DataFrame:
    """Cut each document's ids, closed by id 0, into pieces of ``most_tokens``; the last may be shorter.

    Returns doc_id, ``piece`` (from 0), ``start``, ``length`` and ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit integers).  A null text is one piece that holds only id 0.
    """
    with open(tokenizer_path or default_tokenizer(), encoding="utf-8") as file:
        tokenizer_json = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("array<struct<start: long, length: int, ids_crc32: long>>")
    def pieces(texts: pd.Series) -> pd.Series:
        known, out = word_ids(tokenizer_json.value), []
        for text in texts:
            ids = known.of_text(text)
            parts = [(start, ids[start : start + most_tokens]) for start in range(0, len(ids), most_tokens)]
            out.append([{"start": start, "length": len(part), "ids_crc32": zlib.crc32(part.tobytes())} for start, part in parts])
        return pd.Series(out, dtype=object)

    return docs.select("doc_id", F.posexplode(pieces("text")).alias("piece", "_part")).select("doc_id", "piece", "_part.*")
