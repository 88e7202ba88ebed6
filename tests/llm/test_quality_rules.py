import math
import random
import re
from collections import Counter
from itertools import product

from pyspark.sql import functions as F
from texts import ODD, prose

from tidemark.llm.line_labels import FEATURES, LineModel
from tidemark.llm.quality import MEASURES, fitted_on, judge_documents


def junk(seed):
    """Invented menus, shouting or symbol noise, after one line of prose."""
    rng = random.Random(seed)
    words = prose(seed, 120).replace(".", "").split()
    body = [" | ".join(words), "!! ".join(words).upper(), " ".join(w + rng.choice("#$%&") * 3 for w in words)][seed % 3]
    return prose(seed + 1, 12) + "\n" + body


def test_held_out_documents_are_told_apart(spark, corpus):
    docs = corpus([(i, junk(i) if i % 3 == 0 else prose(i, 150)) for i in range(240)])
    labels = spark.createDataFrame([(i, int(i % 3 != 0), 0) for i in range(120)] + [(500, None, 0)], "doc_id long, quality int, toxic int")
    judged = judge_documents(docs, fitted_on(docs, labels)).where("doc_id >= 120").collect()
    right = sum(r["kept"] == (r["doc_id"] % 3 != 0) for r in judged)
    assert right >= 0.97 * len(judged)


def test_clean_prose_on_one_line_is_kept_at_any_length(spark, corpus):
    one_line = [(1000 + n, prose(n, n).replace("\n", " ")) for n in (100, 5_000, 60_000)]
    docs = corpus([(i, junk(i) if i % 3 == 0 else prose(i, 150).replace("\n", " \n"[i % 2])) for i in range(120)] + one_line)
    labels = spark.createDataFrame([(i, int(i % 3 != 0), 0) for i in range(120)], "doc_id long, quality int, toxic int")
    judged = judge_documents(docs, fitted_on(docs, labels)).where("doc_id >= 1000").collect()
    assert [r["kept"] for r in judged] == [True] * 3


def test_measures_on_odd_texts(corpus):
    rows = ODD + [(20, "a b c d e f g h " * 5), (21, "x y\nx y\n\nx  y\nx y"), (22, "#*$ 5% <b> a&b | c"), (23, "a b c d e f g h i a b c d e f g h")]
    docs = corpus(rows).withColumns({"n_words": F.lit("x"), "_extra": F.lit(1)})
    found = {r["doc_id"]: r for r in judge_documents(docs, LineModel()).collect()}
    for doc_id, text in rows:
        text, row = text or "", found[doc_id]
        words = re.findall("[^\x20\x09-\x0d]+", text)
        lines = [line for line in text.split("\n") if line.strip(" \t\r\f\v")]
        runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        times = Counter(runs)
        inside = {i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(8)}
        assert row["n_words"] == len(words) and row["word_chars"] == sum(map(len, words))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text)) and row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_repeat_words"] == len(inside)
        failed = len(words) < 20 or 100 * len(inside) > 30 * len(words)
        assert row["base_failed"] == failed and row["kept"] == (not failed)


def test_viterbi_finds_the_best_sequence():
    rng = random.Random(2)
    for _ in range(50):
        model = LineModel([rng.uniform(-2, 2) for _ in FEATURES], [[rng.uniform(-2, 2) for _ in "ab"] for _ in "ab"])
        lines = [tuple(rng.random() for _ in FEATURES) for _ in range(rng.randrange(1, 7))]
        scores = model.scores(lines)

        def total(labels):
            return sum(s for s, label in zip(scores, labels) if label) + sum(model.moves[a][b] for a, b in zip(labels, labels[1:]))

        best = max(map(total, product((0, 1), repeat=len(lines))))
        assert math.isclose(total(model.labels(lines)), best, abs_tol=1e-9)


def test_without_rows_or_labels(spark, corpus):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    model = fitted_on(corpus(ODD), labels)
    assert model.labels([tuple(1.0 for _ in FEATURES)]) == [1] and model.labels([]) == []
    empty = judge_documents(corpus([]), model)
    assert empty.count() == 0 and empty.columns[-len(MEASURES.split(", ")) :] == [m.split()[0] for m in MEASURES.split(", ")]
