"""Find credentials in documents: known token shapes, and values too costly to guess."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.guess_cost import WORD_LETTERS, guess_bits, possible_words, word_ranks
from tidemark.llm.storage import documents, stored

#: Shapes that are secrets wherever they stand; an assigned value needs a least length too.
ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
LEAST_ASSIGNED = 8
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEXADECIMAL = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "guess")

#: A word that announces a credential, with the rest of a compound name such as secret_key or
#: secretKey, then its value, if any, up to white space or a quote.  A name without a value
#: matches too, so that no part of a long name is read twice.
CREDENTIAL = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|access|private|auth)[_-]?key)"""
    r"""(?:(?:key|[_-]|[0-9]|(?-i:(?<=[a-z])[A-Z]))[a-z0-9_-]*+)?+"""
    r"""(?:["']?[ \t]*+(?::=|=>|[:=])[ \t]*+["']?([^\s"'<>]{6,}))?""",
    re.ASCII | re.IGNORECASE,
)
#: Values that take 2 to this power guesses or more count as secrets.
LEAST_GUESS_BITS = 36.0
SPANS = "array<struct<kind: string, start: int, end: int, value: string>>"


def _covered(credential: re.Match, assigned: list[re.Match], starts: list[int]) -> bool:
    """Whether an assignment reaches to the end of the credential's value.

    Closing marks after a value without quotes belong to the text around it.
    """
    start, value = credential.start(1), credential[1]
    if credential.string[start - 1] not in "\"'":
        value = value.rstrip(",;)]}")
    before = bisect_right(starts, start)
    return before > 0 and assigned[before - 1].end() >= start + len(value)


def credential_spans(text: str | None) -> list[tuple[str, int, int, str | None]]:
    """Spans (kind, start, end, value to be guessed) of a text in code points, by start and then kind.

    ``assign``, ``access`` and ``hex`` are found by their shapes, each kind on its own.
    ``guess`` marks the value after a credential word where no assignment covers it whole; whether
    it is a secret depends on its guess cost.
    """
    text = text or ""
    assigned = [m for m in ASSIGNMENT.finditer(text) if m.end(2) - m.start(2) >= LEAST_ASSIGNED]
    spans = [("assign", *m.span(), m[2]) for m in assigned]
    spans += [("access", *m.span(), None) for m in ACCESS_KEY.finditer(text)]
    spans += [("hex", *m.span(), None) for m in HEXADECIMAL.finditer(text)]
    starts = [m.start() for m in assigned]
    spans += [("guess", *m.span(1), m[1]) for m in CREDENTIAL.finditer(text) if m[1] and not _covered(m, assigned, starts)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def ranked_words(docs: DataFrame) -> DataFrame:
    """Words in lower case that stand in two documents or more, with their ``rank``.

    The rank of a word is one more than the number of words in more documents.  What follows a
    colon or an equals sign isn't counted, so that a credential in many copies of a document
    doesn't become a word.
    """
    shortest, longest = WORD_LETTERS
    prose = F.regexp_replace(F.lower("text"), r"""[:=][\s"']*+\S+""", " ")
    words = docs.select(F.explode(F.array_distinct(F.split(prose, r"""[\s.,;!?"'()]+"""))).alias("word"))
    words = words.where(F.length("word").between(shortest, longest)).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counts = stored(words.where((F.col("n") > 1) & F.col("word").rlike(r"^[\p{L}\p{M}]+$")), "word-counts")
    above = Window.orderBy(F.col("n").desc()).rowsBetween(Window.unboundedPreceding, -1)  # one row for each count
    ranks = counts.groupBy("n").agg(F.count(F.lit(1)).alias("words")).select("n", (F.coalesce(F.sum("words").over(above), F.lit(0)) + 1).alias("rank"))
    return counts.join(ranks, "n").select("word", "rank")


def rated_values(values: DataFrame, words: DataFrame) -> DataFrame:
    """The guess bits of each distinct ``value``, given the ranks of ``words``.

    Only words that may stand in a value are looked up, and each value is rated with its own.
    """

    def possible(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = ((value, word) for batch in batches for value in batch["value"] for word in possible_words(value))
        while part := list(islice(pairs, 50_000)):
            yield pd.DataFrame(part, columns=["value", "word"])

    @F.pandas_udf("double")
    def rated(values: pd.Series, known: pd.Series) -> pd.Series:
        ranks = ({w["word"]: w["rank"] for w in row} for row in known)
        return pd.Series([guess_bits(value, word_ranks(r)) for value, r in zip(values, ranks)], dtype="float64")

    values = values.distinct()
    known = values.mapInPandas(possible, "value string, word string").join(words, "word")
    known = known.groupBy("value").agg(F.collect_set(F.struct("word", "rank")).alias("known"))
    both = values.join(known, "value", "left")
    return both.select("value", rated("value", F.coalesce("known", F.array().cast("array<struct<word: string, rank: long>>"))).alias("guess_bits"))


def find_secrets(docs: DataFrame, least_guess_bits: float = LEAST_GUESS_BITS) -> DataFrame:
    """All secret spans of every document; only counted words and found values are shuffled, no texts.

    Values after credential words are rated by their cheapest split into words, dates, repeats,
    keyboard walks and random characters; those of kind ``guess`` count only if that takes many
    guesses, so placeholders such as ``changeme`` or ``12345678`` don't.  The words of all documents
    are counted, so that prose after a credential word is cheap to guess in any language.

    Returns one row per input row: doc_id and ``spans``, an array of (kind, start, end,
    guess_bits) in code points, end exclusive; see ``credential_spans``.  ``assign`` and ``guess``
    bear their guess bits, so that real secrets can be told from weak or sample ones.  Null texts
    have none.  No rows give no rows; other columns are ignored.
    """

    @F.pandas_udf(SPANS)
    def of_batch(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end", "value"), s)) for s in credential_spans(t)] for t in texts], dtype=object)

    found = stored(docs.select("doc_id", F.monotonically_increasing_id().alias("row"), of_batch("text").alias("spans")), "credentials")
    spans = found.select("row", F.explode("spans").alias("span")).select("row", "span.*")
    bits = rated_values(spans.where("value is not null").select("value"), ranked_words(docs))
    secrets = spans.join(bits, "value", "left").where((F.col("kind") != "guess") | (F.col("guess_bits") >= least_guess_bits))
    place = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).alias("place")
    listed = secrets.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", place, "kind", "end", "guess_bits"))).alias("spans"))
    as_spans = F.transform("listed.spans", lambda s: F.struct(*[s[c].alias(c) for c in ("kind", "start", "end", "guess_bits")]))
    none = F.array().cast("array<struct<kind: string, start: int, end: int, guess_bits: double>>")
    return found.select("doc_id", "row").join(listed.alias("listed"), "row", "left").select("doc_id", F.coalesce(as_spans, none).alias("spans"))


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: spans of each kind counted, and listed as kind:start:end."""
    found = find_secrets(documents(spark, tables_dir))
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    shaped = F.filter("spans", lambda s: s["kind"] != "guess")
    return found.select(
        "doc_id",
        of_kind("assign").alias("n_assign"),
        of_kind("access").alias("n_access"),
        of_kind("hex").alias("n_hex"),
        of_kind("guess").alias("n_guess"),
        F.sha2(F.encode(listed(shaped), "UTF-8"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        F.array_max(F.transform("spans", lambda s: s["guess_bits"])).alias("most_guess_bits"),
    )
