import zlib
from collections import Counter

from pyspark.sql import functions as F
from texts import ODD, prose

from tidemark.llm.sharding import interleaved_shards


def test_every_shard_matches_the_mixture(corpus):
    rows = [(i, prose(i, 5), "hot" if i % 3 else f"s{i % 7}") for i in range(500)]
    placed = interleaved_shards(corpus(rows), shards=8).collect()
    shards = Counter(r["shard"] for r in placed)
    assert max(shards.values()) - min(shards.values()) <= 1
    for shard, n in shards.items():
        assert sorted(r["slot"] for r in placed if r["shard"] == shard) == list(range(n))
    source = {r[0]: r[2] for r in rows}
    for name, total in Counter(source.values()).items():
        held = Counter(r["shard"] for r in placed if source[r["doc_id"]] == name)
        assert all(abs(held[s] - total / 8) <= 1 for s in range(8))
    assert sorted(placed) == sorted(interleaved_shards(corpus(rows).repartition(3), shards=8).collect())


def test_odd_rows(corpus):
    rows = [(*r, None if r[0] % 2 else "web") for r in ODD] + [(None, "no id", "web"), (4, "word", "web")]
    docs = corpus(rows).withColumns({c: F.lit(1) for c in ("size", "rank", "shuffle", "shard", "_slice")})
    placed = interleaved_shards(docs).collect()
    assert len(placed) == len(rows) and len({(r["shard"], r["slot"]) for r in placed}) == len(rows)
    data = {r[0]: (r[1] or "").encode() for r in ODD}
    assert all((r["size"], r["text_crc32"]) == (len(data[r["doc_id"]]) + 8, zlib.crc32(data[r["doc_id"]])) for r in placed if r["doc_id"])
    assert interleaved_shards(corpus([])).count() == 0
