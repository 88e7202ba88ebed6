import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import whitening
from tidemark.llm.whitening import whiten, whitened_embeddings

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_whitening(rows):
    """Expected columns by (vec_id, component), with signs left open."""
    good = [(i, v) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v)]
    steps = np.array([[int(np.floor(64 * float(np.float32(x)))) + 1_000_000 for x in v] for _, v in good], object)
    n, sums = len(good), steps.sum(0)
    deviations = ((n * steps - sums) ** 2).sum(1)
    centred = steps.astype(float) - (sums / n).astype(float)
    variances, directions = np.linalg.eigh(centred.T @ centred / n)
    variances, directions = variances[::-1], directions[:, ::-1]
    explained = variances / variances.sum()
    used = min(32, int((variances > 1e-10 * variances[0]).sum()))
    white = centred @ directions[:, :used] / np.sqrt(variances[:used])
    return n, [i for i, _ in good], deviations, white, explained[:used]


def check(found, rows):
    n, ids, deviations, white, explained = plain_whitening(rows)
    assert len(found) == white.size and {r["n"] for r in found} == {n}
    assert all(r["identity_error"] < 1e-6 for r in found)
    place = {vec_id: i for i, vec_id in enumerate(ids)}
    values = np.zeros(white.shape)
    for r in found:
        i, k = place[r["vec_id"]], r["component"] - 1
        values[i, k] = r["whitened"]
        assert r["deviation"] == deviations[i] and r["explained"] == pytest.approx(explained[k], rel=1e-9)
    signs = np.sign((values * white).sum(0))
    assert np.abs(values * signs - white).max() < 1e-6


def made_up_vectors(n, width, seed=1):
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(n, width)) @ rng.normal(size=(width, width)) + rng.normal(size=width)
    return [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]


ODD_VECTORS = [(900, None), (901, []), (902, [1.0, None, 2.0, 0.0, 1.0]), (903, [float("nan")] * 5), (904, [float("-inf")] + [0.0] * 4)]


@pytest.mark.parametrize("block_rows", [4, 1024])
def test_matches_plain_whitening(spark, monkeypatch, block_rows):
    monkeypatch.setattr(whitening, "LEAST_BLOCK_ROWS", block_rows)
    rows = made_up_vectors(150, 5) + ODD_VECTORS
    frame = spark.createDataFrame([(i, v, 1) for i, v in rows], SCHEMA).withColumns({c: F.lit("x") for c in ("block", "ids", "component", "n")})
    found = whiten(frame.repartition(5)).collect()
    check(found, rows)


def test_other_lengths_and_flat_directions(spark):
    rows = [(i, [*v, v[0], 3.0]) for i, v in made_up_vectors(60, 3)]
    found = whiten(spark.createDataFrame([(i, v, 1) for i, v in rows + [(77, [1.0, 2.0])]], SCHEMA)).collect()
    assert {r["component"] for r in found} == {1, 2, 3}
    check(found, rows)


def test_repeated_and_missing_ids_each_count(spark):
    vectors = [v for _, v in made_up_vectors(12, 2)]
    found = whiten(spark.createDataFrame([(None if i % 2 else 5, v, 1) for i, v in enumerate(vectors)], SCHEMA)).collect()
    assert sorted((r["vec_id"] is None, r["component"]) for r in found) == sorted((b, k) for b in (False, True) for k in (1, 2) for _ in range(6))


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0], 1)], [(1, [1.0, 2.0], 1), (2, [1.0, 2.0], 1)], [(1, None, 1)]])
def test_too_few_different_vectors_give_no_rows(spark, rows):
    assert whiten(spark.createDataFrame(rows, SCHEMA)).collect() == []


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_all_embeddings(spark, request, tables):
    folder = request.getfixturevalue(tables)
    rows = [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    found = whitened_embeddings(spark, folder).collect()
    if len({i for i, _ in rows}) == len(rows):
        check(found, rows)
    else:
        assert len(found) == plain_whitening(rows)[3].size
