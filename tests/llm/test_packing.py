import bisect
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from texts import ODD, prose
from tokenizers import Tokenizer

from tidemark.llm.packing import SEQUENCE_TOKENS, pack_documents, packed_sequences
from tidemark.llm.tokens import default_tokenizer


def best_fit_decreasing(lengths):
    gaps, n = [], 0
    for length in sorted(lengths, reverse=True):
        i = bisect.bisect_left(gaps, length)
        gap = gaps.pop(i) if i < len(gaps) else SEQUENCE_TOKENS
        n += gap == SEQUENCE_TOKENS
        bisect.insort(gaps, gap - length)
    return n


def sequences(rows):
    """Lengths by sequence, after checking that each is filled from 0 without gaps."""
    found = {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        assert r["offset"] == sum(found.setdefault(r["sequence_id"], []))
        found[r["sequence_id"]].append(r["length"])
    assert all(sum(s) <= SEQUENCE_TOKENS for s in found.values())
    return found


CASES = {
    "even": lambda rng: [rng.randrange(1, 2049) for _ in range(900)],
    "a third of one length": lambda rng: [700] * 300 + [rng.randrange(1, 1500) for _ in range(600)],
    "mostly tiny": lambda rng: [2] * 4000 + [rng.randrange(1, 60) for _ in range(2000)] + [2000] * 20,
    "over a third each": lambda rng: [rng.randrange(690, 1000) for _ in range(200)],
    "one": lambda rng: [5],
}


@pytest.mark.parametrize("case", CASES)
def test_sequences_are_about_as_few_as_one_by_one(spark, case):
    lengths = CASES[case](random.Random(1))
    pieces = spark.createDataFrame(list(enumerate(lengths)), "id long, length int")
    placed = packed_sequences(pieces).join(pieces, "id").collect()
    assert sorted(r["id"] for r in placed) == list(range(len(lengths)))
    assert len(sequences(placed)) <= 1.02 * best_fit_decreasing(lengths) + 1


def test_pieces_hold_the_documents_tokens(corpus):
    rows = ODD + [(30, "<|endoftext|> a\x1cb ΑΣ Σ x é"), (31, prose(31, 900)), (31, prose(31, 900))]
    packed = pack_documents(corpus(rows).withColumns({c: F.lit(1) for c in ("id", "start", "length", "piece")})).collect()
    sequences(packed)
    tokenizer = Tokenizer.from_file(default_tokenizer())
    wanted = []
    for doc_id, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for start in range(0, len(ids), SEQUENCE_TOKENS):
            part = ids[start : start + SEQUENCE_TOKENS]
            wanted.append((doc_id, start // SEQUENCE_TOKENS, start, len(part), zlib.crc32(part.tobytes())))
    assert sorted(tuple(r)[:5] for r in packed) == sorted(wanted)


def test_no_rows(corpus):
    assert pack_documents(corpus([])).count() == 0
