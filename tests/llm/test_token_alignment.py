import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from texts import ODD, prose
from tokenizers import Tokenizer

from tidemark.llm import token_alignment
from tidemark.llm.storage import documents
from tidemark.llm.token_alignment import TEXT_START, Fragment, align_tokenizers, document_token_links, tokenizer_pair
from tidemark.llm.tokens import BYTE_SIGNS

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, PIECES = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"
SIGNS = {chr(sign): byte for byte, sign in ({b: b for b in range(256)} | BYTE_SIGNS).items()}


class Plain:
    """Alignment token by token, with the tokenizers as they come."""

    def __init__(self):
        self.a = Tokenizer.from_file(BYTES)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=PIECES)

    def tokens(self, text):
        a = [(i, bytes(map(SIGNS.__getitem__, self.a.id_to_token(i)))) for i in self.a.encode(f" {text}", add_special_tokens=False).ids]
        names = [(i, self.b.id_to_piece(i)) for i in self.b.encode(text)]
        return a, [(i, bytes([int(n[3:5], 16)]) if self.b.is_byte(i) else n.replace("▁", " ").encode()) for i, n in names]

    def groups(self, text):
        a, b = self.tokens(text) if text else ([], [])
        if not text or any(b"".join(t for _, t in side) != f" {text}".encode() for side in (a, b)):
            return []
        groups, x, y = [], 0, 0
        while a or b:
            if not groups or x == y:
                groups.append(([], []))
            side, tokens = (0, a) if x <= y else (1, b)
            token, data = tokens.pop(0)
            groups[-1][side].append(token)
            x, y = (x + len(data), y) if side == 0 else (x, y + len(data))
        return groups

    def table(self, rows):
        groups = [(doc_id, self.groups(text)) for doc_id, text in rows]
        links = [Counter((x, y) for a, b in g for x in a for y in b) for _, g in groups]
        documents_of = Counter(pair for found in links for pair in found)
        best = defaultdict(int)
        for (x, _), n in documents_of.items():
            best[x] = max(best[x], n)
        for (doc_id, found), linked in zip(groups, links):
            text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in found)
            yield (
                doc_id, sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), sum(linked.values()),
                sum(n for p, n in linked.items() if documents_of[p] == best[p[0]]), sum(n * documents_of[p] for p, n in linked.items()),
                hashlib.sha256(text.encode()).hexdigest() if text else "",
            )


def comparable(rows):
    return sorted(map(tuple, rows), key=str)


SIGNS_OF_ALL_KINDS = [
    " ", "  ", "\n", "\n\n", "\t", "\r\n", "\x1c", "\x85", "　", "\xa0", "​", "a", "Ab", "'s", "é", "中文", "123", ".", "!?",
    "🌍", "<s>", "<|endoftext|>", "▁", "<0x0A>", "\x00", "ﬁ", "é", " the", " x", " river stone",
]


@pytest.mark.parametrize("part_characters", [40, 1 << 16])
def test_all_columns_match_plain_alignment(corpus, monkeypatch, part_characters):
    """Also when nearly every text is read in parts."""
    monkeypatch.setattr(token_alignment, "PART_CHARACTERS", part_characters)
    monkeypatch.setattr(token_alignment, "JOINED_AT_ONCE", 3)
    rng = random.Random(5)
    mixed = [(100 + i, "".join(rng.choices(SIGNS_OF_ALL_KINDS, k=rng.randrange(1, 60)))) for i in range(300)]
    rows = [r for r in ODD if len(r[1] or "") < 9000] + mixed + [(7, "again"), (None, prose(3, 50))]
    docs = corpus(rows).withColumns({c: F.lit("x") for c in ("pairs", "times", "row", "part", "n_a", "documents")})
    assert comparable(align_tokenizers(docs, BYTES, PIECES).collect()) == comparable(Plain().table(rows))


def test_fragments_join_in_any_order():
    """Ranges cut at any byte, also inside groups, give the groups of the whole text."""
    with open(BYTES, encoding="utf-8") as a_file, open(PIECES, "rb") as b_file:
        known = tokenizer_pair(a_file.read(), b_file.read())
    text, rng = " " + prose(4, 60) + " unbelievableness incomprehensibilities 中文文字 " * 3, random.Random(6)
    a, b = known.encode(text)
    whole = TEXT_START.joined(Fragment.of(known, a, b), known)
    for _ in range(30):
        cuts = [0, *sorted(rng.sample(range(1, len(text.encode())), 12)), len(text.encode())]
        parts = []
        for start, end in zip(cuts, cuts[1:]):  # a range has the tokens that end in it
            (a_ends, a_from), (b_ends, b_from) = ((np.cumsum(size[ids]), 0) for size, ids in ((known.a_lengths, a), (known.b_lengths, b)))
            inside = [(start < ends) & (ends <= end) for ends in (a_ends, b_ends)]
            a_from, b_from = (int(ends[ends <= start].max(initial=0)) for ends in (a_ends, b_ends))
            parts.append(Fragment.of(known, a[inside[0]], b[inside[1]], a_from, b_from))
        parts[0] = TEXT_START.joined(parts[0], known)
        while len(parts) > 1:
            i = rng.randrange(len(parts) - 1)
            parts[i : i + 2] = [parts[i].joined(parts[i + 1], known)]
        assert parts[0].closed.texts == whole.closed.texts and not len(parts[0].after[0])
        assert parts[0].closed.numbers.tolist() == whole.closed.numbers.tolist()
        assert dict(zip(parts[0].closed.pairs, parts[0].closed.times)) == dict(zip(whole.closed.pairs, whole.closed.times))


def test_tokens_that_never_end_together(corpus):
    """One group of thousands of tokens is linked by distinct ids, not pair by pair."""
    rows = [(1, "a" * 40_000 + " b"), (2, "🌍" * 5000)]
    assert comparable(align_tokenizers(corpus(rows), BYTES, PIECES).collect()) == comparable(Plain().table(rows))


def test_no_rows(corpus):
    assert align_tokenizers(corpus([]), BYTES, PIECES).count() == 0


def test_all_documents(spark, sf001):
    rows = [tuple(r) for r in documents(spark, sf001).select("doc_id", "text").collect()]
    assert comparable(document_token_links(spark, sf001).collect()) == comparable(Plain().table(rows))
