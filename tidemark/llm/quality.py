"""Keep documents that are mostly running text: counted rules, then a labelling of the lines."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.line_labels import SYMBOLS, LineModel, fit_line_model, line_features
from tidemark.llm.storage import documents, unused_name

LEAST_WORDS = 20
WINDOW_WORDS = 8
MOST_REPEATED_PERCENT = 30
LEAST_CONTENT_SHARE = 0.5
#: The line model is fitted on this many labelled documents at most, chosen by a seeded hash.
FIT_DOCUMENTS = 2000
SEED = 20240613
WHITE_SPACE = " \t\n\x0b\x0c\r"


def words_in_repeated_windows(words: list[bytes]) -> int:
    """Words inside any run of 8 words that stands in the text twice or more.

    Runs are numbered by doubling: equal pairs of words get equal numbers, then equal pairs
    of pairs, and so on, so equal numbers mean equal runs.
    """
    if len(words) <= WINDOW_WORDS:
        return 0
    numbers: dict[bytes, int] = {}
    runs = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    step = 1
    while step < WINDOW_WORDS:
        _, runs, counts = np.unique(runs[:-step] * len(words) + runs[step:], return_inverse=True, return_counts=True)
        step *= 2
    starts = np.flatnonzero(counts[runs] > 1)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + WINDOW_WORDS, -1)
    return int((np.cumsum(change) > 0).sum())


def lines_of(text: str | None) -> tuple[list[list[bytes]], list[tuple[float, ...]], int]:
    """Words and features of each line that has a word, and how many repeat an earlier line."""
    words, features, earlier = [], [], set()
    for line in (text or "").encode().split(b"\n"):
        if found := line.split():
            features.append(line_features(line, found, line in earlier))
            words.append(found)
            earlier.add(line)
    return words, features, len(words) - len(earlier)


def judged(text: str | None, model: LineModel) -> dict:
    """All measures of one text and the verdict on it."""
    text = text or ""
    lines, features, n_dup_lines = lines_of(text)
    words = [w for line in lines for w in line]
    content = sum(len(line) for line, label in zip(lines, model.labels(features)) if label)
    n_repeat_words = words_in_repeated_windows(words)
    failed = len(words) < LEAST_WORDS or 100 * n_repeat_words > MOST_REPEATED_PERCENT * len(words)
    share = content / len(words) if words else 0.0
    return {
        "n_words": len(words),
        "word_chars": len(text) - sum(map(text.count, WHITE_SPACE)),
        "n_symbols": sum(map(text.encode().count, SYMBOLS)),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat_words,
        "base_failed": failed,
        "content_share": share,
        "kept": not failed and share >= LEAST_CONTENT_SHARE,
    }


MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, content_share double, kept boolean"
)


def fitted_on(docs: DataFrame, labels: DataFrame, most_documents: int = FIT_DOCUMENTS) -> LineModel:
    """Fit the line model on labelled documents: ``quality`` 1 is content, 0 is boilerplate.

    At most ``most_documents`` labelled documents, chosen by a seeded hash of their id, are
    gathered, as numbers per line.  Null labels are left out.
    """
    chosen = labels.where("quality in (0, 1)").select("doc_id", "quality").orderBy(F.xxhash64(F.lit(SEED), "doc_id"), "doc_id").limit(most_documents)

    @F.pandas_udf("array<array<double>>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([[list(line) for line in lines_of(t)[1]] for t in texts], dtype=object)

    rows = docs.join(chosen, "doc_id").select("doc_id", "quality", features("text").alias("lines")).collect()
    return fit_line_model([(r["quality"], r["lines"]) for r in sorted(rows, key=lambda r: (r["doc_id"], r["quality"]))])


def judge_documents(docs: DataFrame, model: LineModel) -> DataFrame:
    """Add the measures and the verdict to every document, in one pass without a shuffle.

    A document fails with under 20 words or with over 30 percent of its words in repeated
    8-word runs.  Else it is kept if at least half of its words stand in lines that the model
    labels content.  Null texts have no words and fail.  All columns of ``docs`` stay; one
    that is named like a measure is replaced by it.  No rows give no rows.
    """

    @F.pandas_udf(MEASURES)
    def of_batch(texts: pd.Series) -> pd.DataFrame:
        columns = [c.split()[0] for c in MEASURES.split(", ")]
        return pd.DataFrame([judged(t, model) for t in texts], columns=columns)

    measures, names = unused_name(docs, "measures"), [c.split()[0] for c in MEASURES.split(", ")]
    measured = docs.withColumn(measures, of_batch("text"))
    return measured.withColumns({name: F.col(measures)[name] for name in names}).drop(measures)


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document, with a line model fitted on the labels table."""
    docs = documents(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    return judge_documents(docs, fitted_on(docs, labels)).select("doc_id", *[c.split()[0] for c in MEASURES.split(", ")])
