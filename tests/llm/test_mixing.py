import itertools

import numpy as np
from pyspark.sql import functions as F
from texts import ODD, prose

from tidemark.llm.mixing import fit_budget, mixed_documents


def targets_by_resharing(sizes, weights=(5, 2, 1), most=3):
    """Hand out all words by weight, cap, and hand out again what the caps left."""
    names = sorted(sizes, key=lambda n: (n is None, n))
    weight = {n: weights[i % 3] for i, n in enumerate(names)}
    targets, free = {}, set(names)
    while free:
        left, total = sum(sizes.values()) - sum(targets.values()), sum(weight[n] for n in free)
        over = {n for n in free if left * weight[n] / total > most * sizes[n]}
        targets |= {n: most * sizes[n] for n in over} if over else {n: left * weight[n] / total for n in free}
        free = free - over if over else set()
    return targets


def test_sources_reach_their_targets(corpus):
    rows = [(i, prose(i, 5 + i % 40), ("a", "b", "c", "d", None)[min(i % 9, 4)]) for i in range(400)]
    rows += [(900, prose(900, 30), "tiny")]
    found = mixed_documents(corpus(rows)).collect()
    source, sizes, taken, target = {r[0]: r[2] for r in rows}, {}, {}, {}
    for r in found:
        name = source[r["doc_id"]]
        sizes[name] = sizes.get(name, 0) + r["size"]
        taken[name] = taken.get(name, 0) + r["taken"]
        target[name] = r["target"]
        assert r["taken"] % r["size"] == 0 and r["taken"] <= 3 * r["size"]
    assert len(found) == len(rows) and all(r["source_size"] == sizes[source[r["doc_id"]]] for r in found)
    wanted = targets_by_resharing(sizes)
    assert all(abs(target[n] - wanted[n]) < 1e-6 and abs(taken[n] - wanted[n]) <= 1 for n in sizes)
    assert sorted(found) == sorted(mixed_documents(corpus(rows).repartition(5)).collect())


def test_budget_is_fitted_as_well_as_lengths_allow():
    rng = np.random.default_rng(3)
    for _ in range(60):
        lengths = rng.choice(np.arange(1, 30), rng.integers(1, 5), replace=False)
        counts = rng.integers(1, 4, len(lengths))
        sums = {int(np.dot(lengths, c)) for c in itertools.product(*(range(n + 1) for n in counts))}
        budget = int(rng.integers(0, np.dot(lengths, counts) + 1))
        taken = fit_budget(lengths, counts, budget)
        assert (taken >= 0).all() and (taken <= counts).all() and np.dot(lengths, taken) <= budget
        assert budget - np.dot(lengths, taken) <= budget - max(s for s in sums if s <= budget) + lengths.max()


def test_odd_rows(corpus):
    docs = corpus(ODD + [(None, "no id"), (4, "word")]).withColumns({c: F.lit(1) for c in ("size", "rank", "taken", "picked")})
    found = mixed_documents(docs).collect()
    assert len(found) == len(ODD) + 2 and {r["taken"] for r in found if r["doc_id"] in (1, 2, 3)} == {0}
    assert mixed_documents(corpus([])).count() == 0
    assert [r["taken"] for r in mixed_documents(corpus([(1, None), (2, "")])).collect()] == [0, 0]
