"""Pack documents into training sequences by best fit, in rounds over all of them at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.ranking import hash_position, numbered
from tidemark.llm.storage import documents, stored
from tidemark.llm.tokens import token_pieces

SEQUENCE_TOKENS = 2048
#: Waiting parcels for each open gap above which short ones are joined to larger parcels.
PARCELS_PER_GAP = 4

# The rounds work on rows (gap, size, members).  A parcel (gap false) holds documents that wait
# for a place, a gap is the room left in a sequence; ``size`` is the tokens of either, and
# ``members`` are the documents inside: (offset, id, size).


def _ranked(rows: DataFrame, groups: list[str]) -> DataFrame:
    """Number rows of equal size; the order among them is a hash of their first document."""
    rows = rows.withColumn("_hash", F.xxhash64(F.col("members")[0]["id"]))
    return numbered(rows, groups, hash_position("_hash"), ["_hash"], rows.count(), "rank").drop("_hash")


def sweep(state: DataFrame) -> DataFrame:
    """Give every gap the largest waiting parcel that fits it, each parcel to one gap only.

    With gaps and parcels sorted by size, a parcel is an opening and a gap a closing bracket:
    the gap takes the last parcel that is still open.  Matching brackets stand at the same
    depth, one after the other.  Running totals over the counts by size (one row for each
    length that a sequence allows) give the depth at which each size begins; the rank among
    rows of one size, which also settles who comes first, gives each row's own depth.
    """
    by_size = Window.orderBy("size").rowsBetween(Window.unboundedPreceding, 0)
    total = (
        state.groupBy("size")
        .agg(F.count_if(~F.col("gap")).alias("parcels"), F.count_if("gap").alias("gaps"))
        .withColumn("sum", F.sum(F.col("parcels") - F.col("gaps")).over(by_size))
        .withColumn("after", F.col("sum") - F.least(F.min("sum").over(by_size), F.lit(0)))
    )
    before = F.coalesce(F.lag("after").over(Window.orderBy("size")), F.lit(0))
    depths = total.select("size", "parcels", before.alias("before"))
    depth = F.when(F.col("gap"), F.col("before") + F.col("parcels") - F.col("rank")).otherwise(F.col("before") + F.col("rank") + 1)
    placed = _ranked(state, ["size", "gap"]).join(F.broadcast(depths), "size").withColumn("depth", depth)
    # Gaps below all open brackets find nothing; their depths are not positive and all differ.
    level = Window.partitionBy("depth", F.when(F.col("depth") < 1, F.col("size"))).orderBy("size", "gap")
    parcel, taker = F.lag(F.struct("size", "members")).over(level), F.lead("gap").over(level)
    found = placed.select("gap", "size", "members", F.when(F.col("gap") & (F.col("depth") > 0), parcel).alias("parcel"), taker.alias("taken"))
    moved = F.transform("parcel.members", lambda m: m.withField("offset", m["offset"] + SEQUENCE_TOKENS - F.col("size")))
    return found.where("gap or not coalesce(taken, false)").withColumn("moved", moved).select(
        "gap",
        F.when(F.col("parcel").isNull(), F.col("size")).otherwise(F.col("size") - F.col("parcel.size")).alias("size"),
        F.when(F.col("parcel").isNull(), F.col("members")).otherwise(F.concat("members", "moved")).alias("members"),
    )


def join_short_parcels(state: DataFrame, tokens: int) -> DataFrame:
    """Join neighbours in the order of size to parcels of about ``tokens``; longer ones stay as they are.

    A parcel starts where the running total over all parcels, longest first, passes a
    multiple of ``tokens``.  The total follows from counts by size and ranks within a size.
    """
    waiting = state.where("not gap")
    longer = Window.orderBy(F.desc("size")).rowsBetween(Window.unboundedPreceding, -1)
    sizes = waiting.groupBy("size").agg(F.count(F.lit(1)).alias("n"))
    sizes = sizes.select("size", F.coalesce(F.sum(F.col("n") * F.col("size")).over(longer), F.lit(0)).alias("start"))
    placed = _ranked(waiting, ["size"]).join(F.broadcast(sizes), "size")
    placed = placed.withColumn("start", F.col("start") + F.col("rank") * F.col("size"))
    joined = placed.groupBy(F.expr(f"start div {tokens}").alias("parcel")).agg(
        F.sum("size").cast("int").alias("size"), F.array_sort(F.collect_list(F.struct("start", "members"))).alias("parts")
    )
    shifted = lambda part: F.transform(
        part["members"], lambda m: m.withField("offset", (m["offset"] + part["start"] - F.col("parts")[0]["start"]).cast("int"))
    )
    parcels = joined.select(F.lit(False).alias("gap"), "size", F.flatten(F.transform("parts", shifted)).alias("members"))
    return state.where("gap").unionByName(parcels)


def open_sequences(state: DataFrame) -> DataFrame:
    """Start new sequences with the longest waiting documents, after taking parcels apart.

    As many start as the waiting tokens fill, and one for each document over half a sequence,
    as no two of those share one.
    """
    members = state.where("not gap").select(F.explode("members").alias("m"))
    alone = F.array(F.struct(F.lit(0).alias("offset"), F.col("m.id").alias("id"), F.col("m.size").alias("size")))
    waiting = members.select(F.lit(False).alias("gap"), F.col("m.size").alias("size"), alone.alias("members"))
    counts = {r["size"]: r["count"] for r in waiting.groupBy("size").count().collect()}  # a row for each length
    needed = max(-(-sum(s * n for s, n in counts.items()) // SEQUENCE_TOKENS), sum(n for s, n in counts.items() if 2 * s > SEQUENCE_TOKENS))
    for shortest in sorted(counts, reverse=True):
        if counts[shortest] >= needed:
            break
        needed -= counts[shortest]
    starts = (F.col("size") > shortest) | ((F.col("size") == shortest) & (F.col("rank") < needed))
    opened = _ranked(waiting, ["size"]).select(
        starts.alias("gap"), F.when(starts, SEQUENCE_TOKENS - F.col("size")).otherwise(F.col("size")).alias("size"), "members"
    )
    return state.where("gap").unionByName(opened)


def packed_sequences(pieces: DataFrame) -> DataFrame:
    """Place pieces (``id``, ``length``) into sequences of at most 2048 tokens, as full as can be.

    Rounds of ``sweep`` fill all open sequences at once; gaps shrink by what they took and
    meet the next round.  When no gap fits the shortest parcel, new sequences start.  Where
    short documents far outnumber the gaps they are first joined to parcels, so the rounds
    stay few however short the documents are.  Every round is written out, and sequences
    without room for any waiting parcel leave the rounds.  Only counts by size reach the
    driver.  Returns ``id``, ``sequence_id`` and ``offset``.
    """
    alone = F.array(F.struct(F.lit(0).alias("offset"), "id", F.col("length").alias("size")))
    state = stored(pieces.select(F.lit(False).alias("gap"), F.col("length").alias("size"), alone.alias("members")), "packing")
    full = []
    while True:
        counts = state.groupBy("gap", "size").count().collect()  # two rows at most for each length
        parcels = {r["size"]: r["count"] for r in counts if not r["gap"]}
        if not parcels:
            break
        shortest = min(parcels)
        open_gaps = sum(r["count"] for r in counts if r["gap"] and r["size"] >= shortest)
        if not open_gaps:
            full.append(state.where("gap"))
            state = stored(open_sequences(state.where("not gap")), "packing")
            continue
        full.append(state.where(f"gap and size < {shortest}"))
        state = state.where(f"not gap or size >= {shortest}")
        share = sum(s * n for s, n in parcels.items()) // (PARCELS_PER_GAP * open_gaps)
        if sum(parcels.values()) > PARCELS_PER_GAP * open_gaps and share > shortest:
            state = stored(join_short_parcels(state, share), "packing")
        state = stored(sweep(state), "packing")
    for rows in full:
        state = state.unionByName(rows)
    placed = state.select(F.col("members")[0]["id"].alias("sequence_id"), F.explode("members").alias("m"))
    return placed.select(F.col("m.id").alias("id"), "sequence_id", F.col("m.offset").cast("long").alias("offset"))


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenise documents and pack them into sequences of at most 2048 tokens.

    Each document ends with id 0.  Only documents over 2048 tokens are cut.  Returns a row per
    piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset.  Null and empty
    texts are one token.  Rows repeated under one id are packed each.  No rows give no rows;
    other columns are ignored.
    """
    pieces = token_pieces(docs, SEQUENCE_TOKENS, tokenizer_path).withColumn("id", F.monotonically_increasing_id())
    pieces = stored(pieces, "pieces")
    return pieces.join(packed_sequences(pieces), "id").select(
        "doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "sequence_id", "offset"
    )


def training_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return pack_documents(documents(spark, tables_dir))
