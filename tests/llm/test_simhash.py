import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F
from texts import ODD, prose

from tidemark.llm.components import connected_components
from tidemark.llm.simhash import TREE_NODES, Forest, near_duplicate_groups, near_fingerprints, simhash


def slow_simhash(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_documents_are_linked_like_by_comparing_all_pairs(corpus):
    near = [(100 + i, prose(50, 400).replace("boats", "boats" if i % 4 else "ships", i)) for i in range(12)]
    rows = ODD + near + [(200 + i, prose(i, 30)) for i in range(60)]
    prints = {doc_id: slow_simhash(text) for doc_id, text in rows}
    linked = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    least = components(prints, linked)
    found = near_duplicate_groups(corpus(rows).withColumns({"print": F.lit(1), "id": F.lit(2)})).collect()
    assert {tuple(r) for r in found} == {(d, f"{prints[d]:016x}", least[d]) for d in prints}
    assert len(set(least.values())) < len(rows) - 8


def test_missing_ids_repeated_rows_and_no_rows(corpus):
    found = near_duplicate_groups(corpus([(7, "one two three"), (7, "one two three"), (None, "one two three"), (None, "alone")])).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in found) == [(0, 0), (0, 7), (7, 7), (7, 7)]
    assert near_duplicate_groups(corpus([])).count() == 0


def test_trees_find_all_neighbours_of_their_shard_only():
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 1 << 63, 30, np.uint64)
    prints = np.unique(np.concatenate([centres ^ (np.uint64(1) << rng.integers(0, 64, 30, np.uint64)) for _ in range(9)]))
    shards = rng.integers(0, 3, len(prints))
    queries, nodes = Forest(prints, shards).near(np.arange(len(prints)), 3)
    distance = np.bitwise_count(prints[:, None] ^ prints[None])
    assert set(zip(queries, nodes)) == set(zip(*np.nonzero((distance <= 3) & (shards[:, None] == shards[None]))))


def test_a_crowded_shard_is_cut_into_parts_and_loses_no_link(spark):
    # Fingerprints along a path, each two bits from the next, all equal in their upper half.
    rng = random.Random(5)
    chain, value = [], 0
    while len(chain) < TREE_NODES + 500:
        value ^= (1 << rng.randrange(32)) ^ (1 << rng.randrange(32))
        if value not in chain[-200:]:
            chain.append(value)
    prints = {p: i for i, p in reversed(list(enumerate(chain)))}
    rows = spark.createDataFrame([(p, i) for p, i in prints.items()], "print long, id long")
    found = connected_components(near_fingerprints(rows))
    assert found.count() == len(prints) - 1 and [r[0] for r in found.select("component").distinct().collect()] == [0]


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, 101 + i) for i in range(300)] + [(200, 200)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {i: 100 for i in range(101, 401)}


def test_fingerprint_of_a_text_without_words_is_zero():
    assert simhash(None) == simhash(" \n\t") == 0
