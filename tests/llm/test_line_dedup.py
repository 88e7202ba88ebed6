import random

from pyspark.sql import functions as F
from texts import ODD, WORDS

from tidemark.llm.line_dedup import without_repeated_lines


def within_one_word(a, b):
    """Word edit distance by the textbook table, up to 1."""
    a, b = a.split(" "), b.split(" ")
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1] <= 1


def shortened(rows):
    earlier, out = [], {}
    for doc_id, text in sorted((r for r in rows if r[1] is not None), key=lambda r: r[0]):
        kept = []
        for line in text.split("\n"):
            n = len(line.split(" "))
            near = lambda other: n >= 10 and len(other.split(" ")) >= 10 and within_one_word(line, other)
            if not line.strip() or not any(line == other or near(other) for other in earlier):
                kept.append(line)
            earlier.append(line)
        out[doc_id] = "\n".join(kept)
    return out


def edited(rng, words):
    words, at = list(words), rng.randrange(len(words))
    kind = rng.randrange(5)
    if kind == 0:
        words[at] = "changed"
    elif kind == 1:
        del words[at]
    elif kind == 2:
        words.insert(at, "added")
    elif kind == 3:
        words[at], words[-1 - at] = "two", "changes"
    return words


def test_same_lines_go_as_by_comparing_all_pairs(corpus):
    rng = random.Random(4)
    bases = [[rng.choice(WORDS) for _ in range(rng.choice([3, 6, 9, 10, 11, 16, 17, 30]))] for _ in range(25)]
    lines = lambda: "\n".join(" ".join(edited(rng, rng.choice(bases))) for _ in range(rng.randrange(1, 9)))
    rows = [(i, lines()) for i in range(60)]
    found = without_repeated_lines(corpus(rows)).collect()
    assert {r["doc_id"]: r["text"] for r in found} == shortened(rows)
    assert all(r["n_lines"] == dict(rows)[r["doc_id"]].count("\n") + 1 for r in found)
    assert all(r["n_removed"] == r["n_lines"] - (r["text"].count("\n") + 1) for r in found if r["text"])


def test_hot_line_long_line_and_odd_rows(corpus):
    hot = "this same line stands in very many documents of the corpus"
    long = " ".join(f"w{i}" for i in range(30_000))
    rows = [r for r in ODD if r[0] != 11] + [(100 + i, hot) for i in range(400)] + [(600, long), (601, long.replace("w77 ", "other "))]
    docs = corpus([*rows, (None, hot)]).withColumns({c: F.lit("x") for c in ("line", "place", "words", "_removed", "n_lines")})
    found = without_repeated_lines(docs).drop("n_lines").collect()
    assert {r["doc_id"]: r["text"] for r in found if r["doc_id"] and r["text"] is not None} == (
        shortened([r for r in rows if r[0] < 101]) | {i: "" for i in range(101, 500)} | {600: long, 601: ""}
    )
    assert [r["text"] for r in found if r["doc_id"] is None] == [hot] and len(found) == len(rows) + 1
    assert without_repeated_lines(corpus([])).count() == 0


def test_exact_repeats_of_any_length_go(corpus):
    text = "All rights reserved.\n\nname\tprice\tstock\n \t\n一行に空白はありません\n*"
    found = {r["doc_id"]: r for r in without_repeated_lines(corpus([(1, text), (2, text + "\nAll rights kept.")])).collect()}
    assert found[1]["text"] == text and found[1]["n_removed"] == 0
    assert found[2]["text"] == "\n \t\nAll rights kept." and found[2]["n_removed"] == 4
