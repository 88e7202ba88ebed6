"""Near-duplicate documents by SimHash fingerprints and BK-trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.storage import documents, stored

SHINGLE_WORDS = 3
MOST_BITS = 3
HASH_SEED = 42
#: Fingerprints of a shard that one task compares with as many others.
TREE_NODES = 2048
#: Fingerprints whose trees are built and searched together.
FOREST_NODES = 100_000


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text: each bit is set if most shingle hashes have it.

    Only ASCII letters are lower-cased and only ASCII white space parts words, which is what
    the methods of ``bytes`` do.  A text without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), "<u8", len(words) - size + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """``simhash`` of a text column as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def of_batch(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return of_batch(text)


class Forest:
    """BK-trees over 64-bit fingerprints, one tree per shard, all built and searched at once.

    A node's children are keyed by their distance to it in bits.  All fingerprints that are
    still without a place step down one edge at a time; the first to take a free edge stays.
    """

    def __init__(self, prints: np.ndarray, shards: np.ndarray):
        self.prints = prints
        _, first, self.tree = np.unique(shards, return_index=True, return_inverse=True)
        self.roots = first
        at = first[self.tree]
        rest = np.flatnonzero(at != np.arange(len(prints)))
        self.edges, self.children = np.empty(0, np.int64), np.empty(0, np.int64)
        while len(rest):
            edge = at[rest] * 65 + np.bitwise_count(prints[rest] ^ prints[at[rest]])
            taken, first, which = np.unique(edge, return_index=True, return_inverse=True)
            child = rest[first]
            self.edges, self.children = np.append(self.edges, taken), np.append(self.children, child)
            at[rest] = child[which]
            rest = rest[at[rest] != rest]
        order = np.argsort(self.edges)
        self.edges, self.children = self.edges[order], self.children[order]

    def near(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, node) of one shard within ``radius`` bits; queries are node numbers."""
        found, nodes = [], self.roots[self.tree[queries]]
        while len(queries):
            distance = np.bitwise_count(self.prints[queries] ^ self.prints[nodes]).astype(np.int64)
            hit = distance <= radius
            found.append((queries[hit], nodes[hit]))
            # Only edges within the radius of this distance can lead to a neighbour.
            low = np.searchsorted(self.edges, nodes * 65 + np.maximum(distance - radius, 0))
            high = np.searchsorted(self.edges, nodes * 65 + np.minimum(distance + radius, 64), "right")
            each = high - low
            starts = np.repeat(low - np.cumsum(each) + each, each)
            queries, nodes = np.repeat(queries, each), self.children[starts + np.arange(each.sum())]
        return tuple(np.concatenate(side) for side in zip(*found)) if found else (queries, queries)


def _joined(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the groups of each pair; a group's label is its smallest member."""
    while True:
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        if not (apart := low != high).any():
            return labels
        np.minimum.at(labels, high[apart], low[apart])
        while (up := labels[labels] != labels).any():
            labels[up] = labels[labels[up]]


def _links(radius: int):
    """Per Arrow batch of shards: each fingerprint's link to the first member of its group."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members")
            ends = members.offsets.to_numpy()
            start = 0
            while start < len(members):
                stop = max(start + 1, int(np.searchsorted(ends, ends[start] + FOREST_NODES, "right")) - 1)
                flat = members.slice(start, stop - start).flatten()
                prints = flat.field("print").to_numpy(zero_copy_only=False).view(np.uint64)
                ids = flat.field("id").to_numpy(zero_copy_only=False)
                forest = Forest(prints, np.repeat(np.arange(start, stop), np.diff(ends[start : stop + 1])))
                labels = np.arange(len(prints))
                for first in range(0, len(prints), TREE_NODES):
                    labels = _joined(labels, *forest.near(np.arange(first, min(first + TREE_NODES, len(prints))), radius))
                linked = np.flatnonzero(labels != np.arange(len(labels)))
                yield pa.RecordBatch.from_pydict({"a": ids[linked], "b": ids[labels[linked]]})
                start = stop

    return of_batches


def _shard_keys(radius: int) -> Column:
    """Shards in which a fingerprint meets all others within ``radius`` bits.

    Of radius + 2 blocks of bits, two equal fingerprints within the radius share at least two
    whole blocks.  So there is one shard for each pair of blocks and each value of them.
    """
    blocks = radius + 2
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    pairs = [signed(a | b) for a, b in combinations(masks, 2)]
    return F.array(*[F.struct(F.lit(i).alias("blocks"), F.col("print").bitwiseAND(F.lit(m)).alias("value")) for i, m in enumerate(pairs)])


def near_fingerprints(prints: DataFrame, radius: int = MOST_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius`` bits of each other.

    ``prints`` has each fingerprint once (``print``, ``id``).  A BK-tree is built for each
    shard with more than one of them.  A large shard is cut into parts, and a tree built for
    each two parts, so no task holds more than a few thousand fingerprints of it.  A group of
    n linked fingerprints gives n - 1 links per tree, not all its pairs.
    """
    rows = prints.select("print", "id", F.explode(_shard_keys(radius)).alias("shard"))
    parts = F.ceil(F.count(F.lit(1)) / TREE_NODES).cast("int")
    shared = rows.groupBy("shard").agg(F.count(F.lit(1)).alias("n"), parts.alias("parts")).where("n > 1").drop("n")
    part = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: (p != F.col("part")) | (F.col("parts") == 1))
    meets = rows.join(shared, "shard").withColumn("part", part).withColumn("other", F.explode(others))
    return (
        meets.groupBy("shard", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
        .agg(F.collect_list(F.struct("print", "id")).alias("members"))
        .select("members")
        .mapInArrow(_links(radius), "a long, b long")
    )


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``most_bits`` bits.

    Returns one row per input row: doc_id, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest doc_id of the group.  Texts that are null or without words
    share fingerprint 0 and are linked like any other.  Rows repeated under one id are each
    returned.  A row without id joins the group of its fingerprint's other rows, and has no
    component if there are none.  No rows give no rows; other columns are ignored.
    """
    hashed = stored(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("print")), "simhash")
    prints = stored(hashed.groupBy("print").agg(F.min("doc_id").alias("id")), "simhash-prints")
    groups = connected_components(near_fingerprints(prints.where("id is not null"), most_bits))
    known = prints.join(groups, F.col("id") == F.col("node"), "left").select("print", F.coalesce("component", "id").alias("component_id"))
    digits = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return hashed.join(known, "print").select("doc_id", digits.alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group, at 3-word shingles and 3 bits."""
    return near_duplicate_groups(documents(spark, tables_dir))
