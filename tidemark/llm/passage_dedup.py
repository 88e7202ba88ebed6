"""Remove passages of 200 bytes or more that stand anywhere else in the corpus."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.storage import documents, sent_whole_if_small, stored
from tidemark.llm.suffix_levels import SuffixLevels
from tidemark.llm.suffix_sample import MATCH_BYTES, SEGMENT_BYTES, Hashes, sampled_suffixes

BATCHES = 4
#: Surroundings of one head that a single task compares; those of more common heads are dealt out.
MOST_COMPARED = 20_000
#: Bytes of surroundings that a task compares at once.
COMPARED_BYTES = 4 << 20


def _utf8(column: pa.Array) -> Iterator[bytes]:
    return (value.as_buffer().to_pybytes() if value.is_valid else b"" for value in column.cast(pa.large_binary()))


def _suffix_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [sampled_suffixes(text) for text in _utf8(batch.column(1))]
        if found:
            first, last, head, around = map(np.concatenate, zip(*found))
            ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found])))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(first), pa.array(last), pa.array(head.view(np.int64)), pa.array(around.view(np.int64))],
                ["doc_id", "first", "last", "head", "around"],
            )


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of all strings from ``first`` to ``last``, for each wanted suffix of a text."""
    for batch in batches:
        first, last, head = (batch.column(i) for i in (2, 3, 4))
        rows = np.repeat(np.arange(len(batch)), np.diff(first.offsets.to_numpy()))
        first, last, head = first.flatten(), last.flatten(), head.flatten()
        texts = list(_utf8(batch.column(1)))
        around = [texts[row][start : end + MATCH_BYTES] for row, start, end in zip(rows, first.to_numpy(), last.to_numpy())]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(rows)), first, head, pa.array(around, pa.binary())], ["doc_id", "first", "head", "bytes"]
        )


def _strings(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row and start in its document of every 200-byte string in the rows' bytes."""
    texts = list(_utf8(rows["bytes"].combine_chunks()))
    sizes = np.array([len(t) for t in texts])
    counts = sizes - MATCH_BYTES + 1
    row = np.repeat(np.arange(len(texts)), counts)
    inside = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    hashes, per_segment = [], SEGMENT_BYTES // int(sizes.max())
    for i in range(0, len(texts), per_segment):
        size = sizes[i : i + per_segment]
        own = np.ones(int(size.sum()), bool)  # not those that run into the next row's bytes
        tails = np.cumsum(size)[:, None] - np.arange(1, MATCH_BYTES)
        own[tails.ravel()] = False
        hashes.append(Hashes(b"".join(texts[i : i + per_segment])).of_length(MATCH_BYTES)[own[: len(own) - MATCH_BYTES + 1]])
    return np.concatenate(hashes), row, rows["first"].to_numpy()[row] + inside


def _repeated_strings(rows: pa.Table) -> pa.RecordBatch:
    """Runs of starts whose strings stand twice or more in the given rows."""
    hashes, row, start = _strings(rows)
    _, which, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    hit = np.flatnonzero(counts[which] > 1)
    new = np.flatnonzero((np.diff(start[hit], prepend=-2) != 1) | (np.diff(row[hit], prepend=-1) != 0))
    ends = np.append(new[1:], len(hit))[: len(new)] - 1
    ids = rows["doc_id"].combine_chunks().take(pa.array(row[hit][new]))
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(start[hit][new].astype(np.int32)), pa.array(start[hit][ends].astype(np.int32))], ["doc_id", "first", "last"]
    )


def _compare_by_head(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the surroundings of each head; rows come sorted by head."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(b.nbytes for b in waiting) > COMPARED_BYTES:
            rows = pa.Table.from_batches(waiting)
            heads = rows["head"].to_numpy()
            whole = int(np.searchsorted(heads, heads[-1]))  # the last head may go on in the next batch
            if whole:
                yield _repeated_strings(rows.slice(0, whole))
            waiting = rows.slice(whole).to_batches()
    if waiting:
        yield _repeated_strings(pa.Table.from_batches(waiting))


def _string_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            hashes, row, start = _strings(pa.Table.from_batches([batch]))
            ids = batch.column(0).take(pa.array(row))
            yield pa.RecordBatch.from_arrays([ids, pa.array(start.astype(np.int32)), pa.array(hashes.view(np.int64))], ["doc_id", "first", "string"])


def repeated_starts(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """Runs (doc_id, first, last) of starts whose 200-byte string also starts elsewhere.

    Suffixes are sampled by content, so equal strings pick equal suffixes.  Batches of them
    go through ``SuffixLevels``, which tells the heads that repeat.  Suffixes with equal heads
    and equal surroundings, in which all strings that pick them lie, are repeated as a whole.
    Where one head has different surroundings, one of each is compared string by string.
    """
    suffixes = stored(
        docs.select("doc_id", "text").mapInArrow(_suffix_rows, "doc_id long, first int, last int, head long, around long"), "suffixes"
    )
    levels = SuffixLevels()
    in_batch = F.pmod(F.xxhash64("doc_id"), F.lit(batches))
    repeated = reduce(DataFrame.unionByName, [levels.add(suffixes.where(in_batch == b)) for b in range(batches)]).distinct()
    repeated = stored(repeated, "repeated-heads")
    candidates = stored(suffixes.join(sent_whole_if_small(repeated, 24 * repeated.count()), "head"), "repeated-suffixes")

    one = [F.first(name).alias(name) for name in ("doc_id", "first", "last")]
    kinds = stored(candidates.groupBy("head", "around").agg(F.count(F.lit(1)).alias("n"), *one), "surroundings")
    copied = kinds.where("n > 1").select("head", "around")
    whole = candidates.join(sent_whole_if_small(copied, 32 * copied.count()), ["head", "around"]).select("doc_id", "first", "last")

    mixed = stored(kinds.groupBy("head").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1"), "mixed-heads")
    wanted = kinds.join(mixed, "head").groupBy("doc_id").agg(F.collect_list(F.struct("first", "last", "head")).alias("s"))
    wanted = stored(wanted.select("doc_id", *[F.col(f"s.{name}").alias(name) for name in ("first", "last", "head")]), "compared-suffixes")
    rows, inside = wanted.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("head")), F.lit(0))).first()
    around = docs.select("doc_id", "text").join(sent_whole_if_small(wanted, 120 * rows + 16 * inside), "doc_id")
    around = stored(around.mapInArrow(_surroundings, "doc_id long, first int, head long, bytes binary"), "surrounding-bytes")
    crowded = mixed.where(F.col("kinds") > MOST_COMPARED).select("head")
    by_head = around.join(crowded, "head", "left_anti").select(*around.columns).repartition("head").sortWithinPartitions("head")
    partly = by_head.mapInArrow(_compare_by_head, "doc_id long, first int, last int")
    strings = around.join(crowded, "head", "left_semi").select(*around.columns).mapInArrow(_string_rows, "doc_id long, first int, string long")
    twice = strings.groupBy("string").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    dealt = strings.join(twice, "string").select("doc_id", "first", F.col("first").alias("last"))
    return whole.unionByName(partly).unionByName(dealt)


def _covered(runs) -> list[dict]:
    """The maximal spans that the strings starting in the given runs cover."""
    spans: list[dict] = []
    for first, last in sorted((r["first"], r["last"]) for r in runs):
        if spans and first <= spans[-1]["end"]:
            spans[-1]["end"] = max(spans[-1]["end"], last + MATCH_BYTES)
        else:
            spans.append({"start": first, "end": last + MATCH_BYTES})
    return spans


def _without(text: str | None, spans) -> bytes:
    data, parts, at = (text or "").encode(), [], 0
    for span in spans if spans is not None else ():
        parts.append(data[at : span["start"]])
        at = span["end"]
    return b"".join([*parts, data[at:]]) if at else data


def without_repeated_passages(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """Cut out of every text the bytes of each 200-byte string that also starts elsewhere.

    "Elsewhere" is any other place in any text, the same one included, before anything is
    removed; so all copies of a passage go.  All other columns stay; ``removed`` (maximal spans in
    bytes, or null) and ``kept`` (the remaining bytes, which may end inside a character) are
    added.  Null texts are empty.  Rows repeated under one id count as copies of each other;
    rows without id lose nothing but count for the others.  No rows give no rows.
    """

    @F.pandas_udf("array<struct<start: int, end: int>>")
    def covered(runs: pd.Series) -> pd.Series:
        return pd.Series(map(_covered, runs), dtype=object)

    @F.pandas_udf("binary")
    def without(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series(map(_without, texts, spans), dtype=object)

    runs = repeated_starts(docs, batches).where("doc_id is not null")
    removed = runs.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    removed = stored(removed.select("doc_id", covered("runs").alias("removed")), "removed-spans")
    rows, spans = removed.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("removed")), F.lit(0))).first()
    plain = docs.drop("removed", "kept")
    return plain.join(sent_whole_if_small(removed, 48 * rows + 24 * spans), "doc_id", "left").withColumn("kept", without("text", "removed"))


def removed_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its bytes, those removed as repeated passages, and a digest of the rest."""
    cut = without_repeated_passages(documents(spark, tables_dir).select("doc_id", "text"))
    length = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut.select(
        "doc_id",
        length.alias("n_bytes"),
        (length - F.octet_length("kept")).alias("n_removed"),
        F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
