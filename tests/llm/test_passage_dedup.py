import random

import pytest
from pyspark.sql import functions as F
from texts import ODD, prose

import tidemark.llm.passage_dedup as passage_dedup
from tidemark.llm.passage_dedup import without_repeated_passages
from tidemark.llm.suffix_levels import SuffixLevels
from tidemark.llm.suffix_sample import SEGMENT_BYTES


def expected(rows, size=200):
    """Remaining bytes, after looking up every string of 200 bytes."""
    times = {}
    data = {doc_id: (text or "").encode() for doc_id, text in rows}
    for text in data.values():
        for i in range(len(text) - size + 1):
            times[text[i : i + size]] = times.get(text[i : i + size], 0) + 1
    out = {}
    for doc_id, text in data.items():
        gone = bytearray(len(text))
        for i in range(len(text) - size + 1):
            if times[text[i : i + size]] > 1:
                gone[i : i + size] = b"\1" * size
        out[doc_id] = bytes(c for c, g in zip(text, gone) if not g)
    return out


def passages():
    """Invented texts that share passages of 150 to 500 characters in different surroundings."""
    rng = random.Random(9)
    shared = [prose(1000 + i, 100)[: rng.randrange(150, 500)] for i in range(8)]
    rows = []
    for i in range(50):
        parts = [prose(i * 10 + k, rng.randrange(1, 60)) for k in range(3)]
        rows.append((100 + i, rng.choice(shared).join(parts) if i % 3 else "".join(parts)))
    return rows + [(200, rows[1][1]), (201, rows[1][1]), (202, "ab" * 300), (203, "é" * 99 + "x"), (204, "é" * 99 + "x"), (205, "é" * 100), (206, "é" * 100)]


# With a limit of one, every comparison takes the way for very common heads.
@pytest.mark.parametrize("most_compared", [passage_dedup.MOST_COMPARED, 1])
def test_same_bytes_go_as_by_looking_up_every_string(corpus, monkeypatch, most_compared):
    monkeypatch.setattr(passage_dedup, "MOST_COMPARED", most_compared)
    monkeypatch.setattr(passage_dedup, "COMPARED_BYTES", 2000)
    rows = [r for r in ODD if r[0] != 11] + passages()
    docs = corpus(rows).withColumns({c: F.lit(1) for c in ("first", "head", "runs", "removed", "kept")})
    found = without_repeated_passages(docs, batches=3).collect()
    assert {r["doc_id"]: bytes(r["kept"]) for r in found} == expected(rows)
    for r in found:
        data = (r["text"] or "").encode()
        spans = [(s["start"], s["end"]) for s in r["removed"] or []]
        assert len(data) - sum(e - s for s, e in spans) == len(r["kept"]) and all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


def test_passage_across_segments_of_a_long_text(corpus):
    rng = random.Random(3)
    filler = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=n))
    shared = filler(3000)
    long = filler(SEGMENT_BYTES - 1000) + shared + filler(5000)
    found = {r["doc_id"]: len(r["kept"]) for r in without_repeated_passages(corpus([(1, long), (2, shared)])).collect()}
    assert found == {1: len(long) - 3000, 2: 0}


def test_repeated_and_missing_ids_and_no_rows(corpus):
    text = prose(1, 60)
    found = without_repeated_passages(corpus([(None, text), (1, text), (2, prose(2, 60)), (2, prose(2, 60))])).collect()
    assert sorted((r["doc_id"] or 0, len(r["kept"]) > 0) for r in found) == [(0, True), (1, False), (2, False), (2, False)]
    assert without_repeated_passages(corpus([])).count() == 0


def test_levels_merge_like_a_binary_counter_and_find_each_repeat(spark):
    levels, seen, found = SuffixLevels(), [], set()
    for batch in ([1, 2, 2], [3, 4], [1, 5], [6], [4, 6, 7], []):
        found |= {r["head"] for r in levels.add(spark.createDataFrame([(h,) for h in batch], "head long")).collect()}
        seen += batch
        assert found == {h for h in seen if seen.count(h) > 1}
    assert [size for size, _ in levels.levels] == [4, 2]
