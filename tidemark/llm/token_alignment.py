"""Align two tokenizers: which of their tokens cover the same bytes, over a whole corpus.

Wherever a token of both ends at the same byte, a group ends.  The tokens of a byte range form
a fragment: what stands before its first common end, the groups closed inside, and what stands
after its last common end.  Joining fragments is associative, so the parts of a very long
document are read by several tasks and joined in a tree.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import documents, sent_whole_if_small, stored
from tidemark.llm.tokens import BYTE_SIGNS

#: How the byte-level tokenizer parts a text before it joins bytes.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Texts over this length are read in parts.
PART_CHARACTERS = 1 << 16
#: Fragments of a document that one task joins at a time.
JOINED_AT_ONCE = 16
#: Characters of short texts whose tokens are aligned at once.
BATCH_CHARACTERS = 1 << 19
#: Groups with more links than this are first reduced to their distinct tokens.
MANY_LINKS = 1024
#: Bytes of a pair of token ids with its count, when sent to the executors.
PAIR_BYTES = 40


@dataclass
class Groups:
    """Groups of one or more texts, a value or array item for each text.

    ``texts`` lists the ids of each group: ``a1,a2|b1;a3|b2``.  Text i links the id pairs from
    ``bounds[i]`` to ``bounds[i + 1]``, each ``times`` often; a pair is the first tokenizer's id
    times 2**32 plus the second's.
    """

    texts: list[bytes]
    numbers: np.ndarray  # by text: tokens of the first and the second tokenizer, groups, links
    bounds: np.ndarray
    pairs: np.ndarray
    times: np.ndarray

    @classmethod
    def none(cls, n_texts: int = 1) -> Groups:
        empty = np.zeros(0, np.int64)
        return cls([b""] * n_texts, np.zeros((n_texts, 4), np.int64), np.zeros(n_texts + 1, np.int64), empty, empty)

    def __add__(self, right: Groups) -> Groups:
        """The groups of a single text and those that follow them there."""
        pairs, place = np.unique(np.concatenate([self.pairs, right.pairs]), return_inverse=True)
        times = np.zeros(len(pairs), np.int64)
        np.add.at(times, place, np.concatenate([self.times, right.times]))
        text = b";".join(t for t in (*self.texts, *right.texts) if t)
        return Groups([text], self.numbers + right.numbers, np.array([0, len(pairs)]), pairs, times)


class TokenizerPair:
    """A byte-level tokenizer and a piece tokenizer, with the bytes of all their tokens."""

    def __init__(self, byte_json: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        signs = {chr(sign): byte for byte, sign in ({b: b for b in range(256)} | BYTE_SIGNS).items()}
        model = json.loads(byte_json)["model"]
        joined = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if joined != sorted(joined):
            raise ValueError("the first tokenizer does not number its tokens in the order of its merges")
        special = {t["content"] for t in json.loads(byte_json)["added_tokens"]}
        ranks = {bytes(map(signs.__getitem__, t)): i for t, i in model["vocab"].items() if t not in special}
        self.byte_level = Encoding("byte-level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})

        self.pieces = SentencePieceProcessor(model_proto=piece_model)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.vocab_size())]
        if any(re.search("[^▁]▁|[ \n]", name) for name in names):
            raise ValueError("the second tokenizer has pieces that reach over the start of a word")

        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.a_bytes[i] = token
        self.b_bytes = [bytes([int(n[3:5], 16)]) if self.pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        self.a_lengths, self.b_lengths = (np.array(list(map(len, known))) for known in (self.a_bytes, self.b_bytes))
        # A token's number in the list of groups with what follows it: another of its side, the other side, a new group.
        self.labels = [f"{i}{end}".encode() for known in (self.a_bytes, self.b_bytes) for i in range(len(known)) for end in ",|;"]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Both tokenizers' ids of a text that begins with a space or line end; None if their bytes differ from it."""
        a = self.byte_level.encode_to_numpy(text)
        # The piece tokenizer puts a space before every text; before a line end it is one too many.
        b = self.pieces.encode(text[1:]) if text[0] == " " else self.pieces.encode(text)[1:]
        data = text.encode()
        if b"".join(map(self.a_bytes.__getitem__, a.tolist())) != data or b"".join(map(self.b_bytes.__getitem__, b)) != data:
            return None
        return a.astype(np.int64), np.array(b, np.int64)

    def groups(self, a: np.ndarray, b: np.ndarray, a_sizes: list[int], b_sizes: list[int]) -> Groups:
        """The groups of several texts in turn, given the ids of all and the number of ids of each."""
        n_texts = len(a_sizes)
        if not len(a):
            return Groups.none(n_texts)
        a_ends, b_ends = np.cumsum(self.a_lengths[a]), np.cumsum(self.b_lengths[b])
        a_last, b_last = b_ends[np.searchsorted(b_ends, a_ends)] == a_ends, a_ends[np.searchsorted(a_ends, b_ends)] == b_ends
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        in_a, in_b = np.bincount(a_group), np.bincount(b_group)
        text_of_group = np.repeat(np.arange(n_texts), a_sizes)[a_last]
        n_groups = np.bincount(text_of_group, minlength=n_texts)
        n_links = np.zeros(n_texts, np.int64)
        np.add.at(n_links, text_of_group, in_a * in_b)

        labels = np.empty(len(a) + len(b), np.int64)
        labels[np.arange(len(a)) + (np.cumsum(in_b) - in_b)[a_group]] = 3 * a + a_last
        labels[np.arange(len(b)) + np.cumsum(in_a)[b_group]] = 3 * (len(self.a_bytes) + b) + 2 * b_last
        cuts = np.cumsum([0, *np.add(a_sizes, b_sizes)])
        texts = [b"".join(map(self.labels.__getitem__, labels[s:e].tolist()))[:-1] for s, e in zip(cuts, cuts[1:])]

        bounds, pairs, times = self._links(a, b, a_group, b_group, text_of_group, n_texts)
        return Groups(texts, np.column_stack([a_sizes, b_sizes, n_groups, n_links]), bounds, pairs, times)

    def _links(self, a, b, a_group, b_group, text_of_group, n_texts):
        """Distinct id pairs of each text that share a group, and how often."""
        a_times, b_times = np.ones(len(a), np.int64), np.ones(len(b), np.int64)
        if (np.bincount(a_group) * np.bincount(b_group)).max() > MANY_LINKS:
            a, a_group, a_times = _distinct(a, a_group, len(self.a_bytes))
            b, b_group, b_times = _distinct(b, b_group, len(self.b_bytes))
        in_b = np.bincount(b_group)
        partners = in_b[a_group]
        left = np.repeat(np.arange(len(a)), partners)
        right = np.arange(len(left)) + np.repeat((np.cumsum(in_b) - in_b)[a_group] - (np.cumsum(partners) - partners), partners)
        keys = (text_of_group[a_group[left]] * len(self.a_bytes) + a[left]) * len(self.b_bytes) + b[right]
        keys, place = np.unique(keys, return_inverse=True)
        times = np.zeros(len(keys), np.int64)
        np.add.at(times, place, a_times[left] * b_times[right])
        firsts, b_ids = np.divmod(keys, len(self.b_bytes))
        text, a_ids = np.divmod(firsts, len(self.a_bytes))
        return np.searchsorted(text, np.arange(n_texts + 1)), a_ids << 32 | b_ids, times


def _distinct(ids: np.ndarray, groups: np.ndarray, n_ids: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct tokens of each group, in the order of groups, and how often each stands there."""
    keys, times = np.unique(groups * n_ids + ids, return_counts=True)
    return keys % n_ids, keys // n_ids, times


@lru_cache(maxsize=1)
def tokenizer_pair(byte_json: str, piece_model: bytes) -> TokenizerPair:
    """Loaded once for all batches of a worker."""
    return TokenizerPair(byte_json, piece_model)


Tokens = tuple[np.ndarray, np.ndarray]
NO_TOKENS = (np.zeros(0, np.int64), np.zeros(0, np.int64))


@dataclass
class Fragment:
    """Tokens of a byte range: those before its first common end, closed groups, those after its last.

    ``closed`` is None while no common end is known; then all tokens are in ``before``.
    """

    before: Tokens
    closed: Groups | None
    after: Tokens

    @classmethod
    def of(cls, known: TokenizerPair, a: np.ndarray, b: np.ndarray, a_from: int = 0, b_from: int = 0) -> Fragment:
        """The fragment of a byte range, whose tokens begin ``a_from`` and ``b_from`` bytes into it."""
        a_ends, b_ends = a_from + np.cumsum(known.a_lengths[a]), b_from + np.cumsum(known.b_lengths[b])
        common = np.intersect1d(a_ends, b_ends, assume_unique=True)
        if not len(common):
            return cls((a, b), None, NO_TOKENS)
        (a0, a1), (b0, b1) = (np.searchsorted(ends, common[[0, -1]]) + 1 for ends in (a_ends, b_ends))
        return cls((a[:a0], b[:b0]), known.groups(a[a0:a1], b[b0:b1], [a1 - a0], [b1 - b0]), (a[a1:], b[b1:]))

    def joined(self, right: Fragment, known: TokenizerPair) -> Fragment:
        """The fragment of this range and its right neighbour."""
        own = self.before if self.closed is None else self.after
        between = tuple(np.concatenate(side) for side in zip(own, right.before))
        if self.closed is None:
            return Fragment(between, right.closed, right.after)
        if right.closed is None:
            return Fragment(self.before, self.closed, between)
        middle = known.groups(*between, *[[len(side)] for side in between])
        return Fragment(self.before, self.closed + middle + right.closed, right.after)


#: What stands before a text: nothing, but an end that both tokenizers share.
TEXT_START = Fragment(NO_TOKENS, Groups.none(), NO_TOKENS)

NUMBERS = ("n_a", "n_b", "n_groups", "n_links")
LINKS_DDL = "pairs array<long>, times array<long>"
SUMMARY_DDL = f"doc_id long, {', '.join(f'{n} long' for n in NUMBERS)}, groups_sha256 string, {LINKS_DDL}"
SIDES = ("before_a", "before_b", "after_a", "after_b")
FRAGMENT_DDL = (
    f"row long, part long, doc_id long, sound boolean, bounded boolean, {', '.join(f'{s} array<long>' for s in SIDES)}, "
    f"groups string, {', '.join(f'{n} long' for n in NUMBERS)}, {LINKS_DDL}"
)


def _summaries(doc_ids: pa.Array, groups: Groups) -> pa.RecordBatch:
    digests = [hashlib.sha256(t).hexdigest() if t else "" for t in groups.texts]
    bounds = pa.array(groups.bounds, pa.int32())
    links = [pa.ListArray.from_arrays(bounds, pa.array(values)) for values in (groups.pairs, groups.times)]
    numbers = [pa.array(column) for column in groups.numbers.T]
    return pa.RecordBatch.from_arrays([doc_ids, *numbers, pa.array(digests, pa.string()), *links], [c.split()[0] for c in SUMMARY_DDL.split(", ")])


def _to_row(fragment: Fragment | None) -> dict:
    """A fragment as columns; None stands for a text whose tokens are not its bytes."""
    part = fragment or TEXT_START
    closed = part.closed or Groups.none()
    return {
        "sound": fragment is not None,
        "bounded": part.closed is not None,
        **dict(zip(SIDES, (*part.before, *part.after))),
        "groups": closed.texts[0].decode(),
        **dict(zip(NUMBERS, closed.numbers[0])),
        "pairs": closed.pairs,
        "times": closed.times,
    }


def _from_row(row: dict) -> Fragment | None:
    if not row["sound"]:
        return None
    before_a, before_b, after_a, after_b, pairs, times = (np.asarray(row[c], np.int64) for c in (*SIDES, "pairs", "times"))
    numbers = np.array([[row[n] for n in NUMBERS]], np.int64)
    closed = Groups([row["groups"].encode()], numbers, np.array([0, len(pairs)]), pairs, times)
    return Fragment((before_a, before_b), closed if row["bounded"] else None, (after_a, after_b))


def joined_fragments(fragments: Iterable[Fragment | None], known: TokenizerPair) -> Fragment | None:
    """Neighbouring fragments joined from left to right; None if any is None."""
    return reduce(lambda left, right: None if left is None or right is None else left.joined(right, known), fragments)


def _long_documents(docs: DataFrame, models) -> DataFrame:
    """Summaries of long texts: their parts are read apart, and the fragments joined in a tree.

    A part ends before the first single space or line end between two letters after
    ``PART_CHARACTERS``, where neither tokenizer looks back; a text without such a place is one part.
    """
    pattern = rf"(?s).{{{PART_CHARACTERS}}}.*?\p{{L}}(?=[ \n]\p{{L}})|.+"
    texts = F.regexp_extract_all("text", F.lit(pattern), 0)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    parts = rows.select("row", "doc_id", F.posexplode(texts).alias("part", "text"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = tokenizer_pair(*models.value)
        for batch in batches:
            for row, part, doc_id, text in batch[["row", "part", "doc_id", "text"]].itertuples(index=False):
                ids = known.encode(text if part else f" {text}")
                fragment = ids and Fragment.of(known, *ids)
                if fragment and not part:
                    fragment = TEXT_START.joined(fragment, known)
                yield pd.DataFrame([{"row": row, "part": part, "doc_id": doc_id, **_to_row(fragment)}])

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("part").to_dict("records")
        place = {"row": rows[0]["row"], "part": rows[0]["part"] // JOINED_AT_ONCE, "doc_id": rows[0]["doc_id"]}
        return pd.DataFrame([{**place, **_to_row(joined_fragments(map(_from_row, rows), tokenizer_pair(*models.value)))}])

    fragments = stored(parts.repartition("row", "part").mapInPandas(read, FRAGMENT_DDL), "fragments")
    while not fragments.where("part > 0").isEmpty():
        neighbours = fragments.groupBy("row", F.expr(f"part div {JOINED_AT_ONCE}"))
        fragments = stored(neighbours.applyInPandas(join, FRAGMENT_DDL), "joined-fragments")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return fragments.select("doc_id", *NUMBERS, digest.alias("groups_sha256"), "pairs", "times")


def _batches_of_texts(texts: list[str | None]) -> Iterator[slice]:
    start = total = 0
    for i, text in enumerate(texts):
        total += len(text or "")
        if total >= BATCH_CHARACTERS or i + 1 == len(texts):
            yield slice(start, i + 1)
            start, total = i + 1, 0


def aligned_documents(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> DataFrame:
    """Align both tokenizers over each text, read with a space before it.

    Returns doc_id, ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links`` (pairs of tokens that share
    a group), ``groups_sha256`` of all groups' ids, and the distinct linked id pairs: ``pairs``
    (the first tokenizer's id times 2**32, plus the second's) with how often each is linked
    (``times``).
    """
    with open(byte_tokenizer, encoding="utf-8") as byte_file, open(piece_tokenizer, "rb") as piece_file:
        models = docs.sparkSession.sparkContext.broadcast((byte_file.read(), piece_file.read()))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = tokenizer_pair(*models.value)
        for batch in batches:
            texts = batch["text"].to_pylist()
            for part in _batches_of_texts(texts):
                ids = [(known.encode(f" {t}") if t else None) or NO_TOKENS for t in texts[part]]
                a, b = zip(*ids)
                groups = known.groups(np.concatenate(a), np.concatenate(b), list(map(len, a)), list(map(len, b)))
                yield _summaries(batch["doc_id"][part.start : part.stop], groups)

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    is_long = F.coalesce(F.length("text") > PART_CHARACTERS, F.lit(False))
    return docs.where(~is_long).mapInArrow(read, SUMMARY_DDL).unionByName(_long_documents(docs.where(is_long), models))


def linked_pairs(aligned: DataFrame) -> DataFrame:
    """How many documents link each id pair, and whether no other pair of its first id has more."""
    pairs = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("documents"))
    most = F.max("documents").over(Window.partitionBy(F.shiftright("pair", 32)))  # as many rows as the second vocabulary has ids
    return pairs.select("pair", "documents", (F.col("documents") == most).alias("best"))


def align_tokenizers(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> DataFrame:
    """Align both tokenizers over each document and rate its links by the whole corpus.

    Beside the numbers of ``aligned_documents`` each document has ``n_best``, its links whose id
    pair is in as many documents as any pair of that first id, and ``count_sum``, the documents
    of each link's pair added up.  Null and empty texts, and those that either tokenizer does
    not give back byte for byte, have no tokens: all numbers are 0 and ``groups_sha256`` is
    empty.  Rows repeated under one id count each.  No rows give no rows; other columns are
    ignored.
    """
    aligned = aligned_documents(docs, byte_tokenizer, piece_tokenizer)
    aligned = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned-documents")
    pairs = stored(linked_pairs(aligned), "linked-pairs")
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.pairs", "link.times")
    rated = links.join(sent_whole_if_small(pairs, PAIR_BYTES * pairs.count()), F.col("pairs") == F.col("pair"))
    sums = rated.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("documents")).alias("count_sum")
    )
    none = F.lit(0).cast("long")
    return aligned.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", none).alias("n_best"), F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256",
    )


def document_token_links(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align a byte-level and a piece tokenizer over all documents."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align_tokenizers(documents(spark, tables_dir), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
