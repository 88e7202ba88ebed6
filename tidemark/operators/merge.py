"""Upserts into the curated table and the analyses that plan them.

Parquet has no transactions and cannot be overwritten while the same plan
reads it, so a merge returns a DataFrame that the caller writes to a new
location.  The merge is the same reduction as curation, with current rows
entering it as contenders: merging events in any number of batches gives
the same table as one full refresh, and a replay changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.events import PRECEDENCE_FIELDS, amount_in_range, date_of_valid, event_instant, written_date
from tidemark.operators.curate import shape_curated
from tidemark.operators.customers import enrich_with_customers
from tidemark.operators.events import parse_event_time, valid_events_with_instant
from tidemark.operators.latest import WINNER_COLUMNS, descending, first_per_key
from tidemark.schemas import CURATED_COLUMNS

# Contender fields after the precedence fields: a current row outranks an
# event that ties it fully, and the carried attributes break ties between
# repeated current rows deterministically.
_CARRIED = ("held", "customer_name", "customer_segment", "order_date")


def _contender(df: DataFrame, held: int) -> DataFrame:
    fields = ["order_id", *[F.col(f) for f in PRECEDENCE_FIELDS], F.lit(held).alias("held")]
    if held:
        fields += [F.col("customer_name"), F.col("customer_segment"), F.col("order_date")]
    else:
        fields += [
            F.lit(None).cast("string").alias("customer_name"),
            F.lit(None).cast("string").alias("customer_segment"),
            F.lit(None).cast("date").alias("order_date"),
        ]
    return df.select(*fields)


def _best_contenders(current: DataFrame, new_events: DataFrame) -> DataFrame:
    held = current.select(*CURATED_COLUMNS).withColumn("event_ts", event_instant("event_timestamp"))
    fresh = valid_events_with_instant(new_events.select(*WINNER_COLUMNS[:-1]))
    contenders = _contender(held, 1).unionByName(_contender(fresh, 0))
    return first_per_key(contenders, "order_id", descending(PRECEDENCE_FIELDS + _CARRIED))


def upsert_orders(
    current: DataFrame,
    new_events: DataFrame,
    customers: DataFrame | None = None,
    customers_reduced: bool = False,
) -> DataFrame:
    """Merge new events into curated rows by ``order_id``.

    New orders are inserted; an existing order is replaced only when one of
    its new valid events outranks its current row, and then the row is
    rebuilt from that event (customer attributes from the dimension, date as
    written).  A current row that wins or ties is kept unchanged, and
    repeated current rows of one order collapse to the best one.  Only
    replaced or inserted rows go through the customer join;
    ``customers_reduced`` skips reducing a dimension that is already one row
    per id.
    """
    best = _best_contenders(current, new_events)
    kept = best.where(F.col("held") == 1).select(*CURATED_COLUMNS)
    replaced = shape_curated(best.where(F.col("held") == 0).select(*WINNER_COLUMNS), customers, customers_reduced)
    return kept.unionByName(replaced)


def merge_curated(current: DataFrame, fresh: DataFrame) -> DataFrame:
    """``current`` after a merge of ``fresh``, which holds the best new event of each order as a curated row.

    The rule is that of ``upsert_orders``, but orders without a row in ``fresh``
    keep theirs as stored.  All rows pass once: no join has to part the orders
    first.  They are sorted by a hash of the order, as keys that begin alike are
    slow to compare.
    """
    held = current.select(*CURATED_COLUMNS, F.lit(1).alias("held"))
    both = held.unionByName(fresh.select(*CURATED_COLUMNS, F.lit(0).alias("held"))).repartition("order_id")
    dealt = both.withColumns({"_hash": F.xxhash64("order_id"), "event_ts": event_instant("event_timestamp")})
    best_first = Window.partitionBy("_hash", "order_id").orderBy(*descending(PRECEDENCE_FIELDS + _CARRIED))
    whole = best_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = dealt.withColumns({"_rank": F.row_number().over(best_first), "_untouched": F.min("held").over(whole) == 1})
    return ranked.where((F.col("_rank") == 1) | F.col("_untouched")).select(*CURATED_COLUMNS)


#: In stored rows: the turn whose merge replaces the row, or null.
REPLACED = "replaced"


def upsert_orders_in_turn(
    new_events: DataFrame, turn: str, customers: DataFrame | None = None, current: DataFrame | None = None
) -> DataFrame:
    """What ``upsert_orders`` inserts or replaces when the events of each ``turn`` are merged one after another.

    Curated rows with their ``turn``: an order has one for each turn whose best
    event outranks its state after all turns before, and after ``current``.
    ``replaced`` is the next such turn, so the table after any turn is a plain
    filter (see ``table_after``).  All turns pass in one job, as those of
    different orders are independent: the events are shuffled once by order,
    and sorted by a hash of it, as keys that begin alike are slow to compare.
    """
    # An unreadable instant ranks below all others; it is dropped after the sort, so each string is parsed once.
    contenders = parse_event_time(new_events.where(F.col("order_id").isNotNull() & amount_in_range())).select(*WINNER_COLUMNS, turn)
    if current is not None:
        held = current.withColumn("event_ts", event_instant("event_timestamp"))
        contenders = contenders.unionByName(held.select(*WINNER_COLUMNS), allowMissingColumns=True)
    order = Window.partitionBy("_hash", "order_id")
    in_turn = order.orderBy(F.col(turn).asc_nulls_first(), *descending(PRECEDENCE_FIELDS))
    dealt = contenders.repartition("order_id").withColumn("_hash", F.xxhash64("order_id"))
    ranked = dealt.withColumn("_state", F.struct(*PRECEDENCE_FIELDS)).withColumn(
        "_before", F.max("_state").over(in_turn.rowsBetween(Window.unboundedPreceding, -1))
    )
    outranks = F.col("_before").isNull() | (F.col("_state") > F.col("_before"))
    changed = ranked.where(F.col(turn).isNotNull() & F.col("event_ts").isNotNull() & outranks)
    followed = changed.withColumn(REPLACED, F.lead(turn).over(order.orderBy(F.col(turn).asc_nulls_first())))
    dated = followed.withColumn("order_date", date_of_valid("event_timestamp"))
    return enrich_with_customers(dated, customers).select(*CURATED_COLUMNS, REPLACED, turn)


def until_replaced(current: DataFrame, merged: DataFrame, turn: str) -> DataFrame:
    """The best row of each order in ``current``, with the first ``turn`` of ``merged`` that replaces it."""
    dated = current.withColumn("event_ts", event_instant("event_timestamp"))
    best = first_per_key(dated, "order_id", descending(PRECEDENCE_FIELDS + _CARRIED[1:]))
    first = merged.groupBy("order_id").agg(F.min(turn).alias(REPLACED))
    return best.join(first, "order_id", "left").select(*CURATED_COLUMNS, REPLACED)


def table_after(stored: DataFrame, turn: str, last) -> DataFrame:
    """The curated table after turn ``last``, from the rows that ``upsert_orders_in_turn`` gave."""
    in_force = F.col(REPLACED).isNull() | (F.col(REPLACED) > F.lit(last))
    return stored.where((F.col(turn) <= F.lit(last)) & in_force)


def partitions_touched_by_upsert(current: DataFrame, merged: DataFrame) -> DataFrame:
    """Rows leaving and entering each date partition between two table versions.

    A multiset difference computed with one aggregation over both versions:
    per distinct row, the surplus copies on each side, then summed per
    ``order_date``.  An order that moves date counts under both dates.
    """
    before = current.select(*CURATED_COLUMNS).withColumn("side", F.lit(-1))
    after = merged.select(*CURATED_COLUMNS).withColumn("side", F.lit(1))
    per_row = (
        before.unionByName(after)
        .groupBy(*CURATED_COLUMNS)
        .agg(
            F.count(F.when(F.col("side") < 0, 1)).alias("n_before"),
            F.count(F.when(F.col("side") > 0, 1)).alias("n_after"),
        )
    )
    return (
        per_row.groupBy("order_date")
        .agg(
            F.sum(F.greatest(F.col("n_before") - F.col("n_after"), F.lit(0))).cast("bigint").alias("rows_removed"),
            F.sum(F.greatest(F.col("n_after") - F.col("n_before"), F.lit(0))).cast("bigint").alias("rows_added"),
        )
        .where((F.col("rows_removed") > 0) | (F.col("rows_added") > 0))
    )


def stale_incoming_events(current: DataFrame, new_events: DataFrame) -> DataFrame:
    """Incoming valid events older than the state the curated table already holds.

    The current instant of an order is the greatest parseable instant among
    its curated rows; an event strictly earlier than it would be ignored by
    the merge.  One equi-join on ``order_id`` after reducing the table to
    one row per order.
    """
    state = (
        current.select("order_id", "event_timestamp")
        .withColumn("cur_ts", event_instant("event_timestamp"))
        .where(F.col("cur_ts").isNotNull())
        .groupBy("order_id")
        .agg(F.max(F.struct("cur_ts", "event_timestamp")).alias("cur"))
    )
    return (
        valid_events_with_instant(new_events)
        .join(state, "order_id", "inner")
        .where(F.col("event_ts") < F.col("cur.cur_ts"))
        .select(
            "order_id",
            "event_timestamp",
            "status",
            "total_amount",
            F.col("cur.event_timestamp").alias("current_event_timestamp"),
        )
    )


def orders_changing_partition(events: DataFrame) -> DataFrame:
    """Orders whose latest state is dated differently from their first valid state.

    Both states come from one grouped aggregation: the latest is the maximum
    of the precedence struct, the first is the maximum of the same struct
    keyed on the negated instant (earliest instant, then the usual
    tie-breaks).
    """
    valid = valid_events_with_instant(events)
    first_key = F.struct(
        (-F.unix_micros("event_ts")).alias("k"),
        *[F.col(f) for f in PRECEDENCE_FIELDS[1:]],
    )
    last_key = F.struct(*[F.col(f) for f in PRECEDENCE_FIELDS])
    states = valid.groupBy("order_id").agg(
        F.max(first_key).alias("first"), F.max(last_key).alias("last")
    )
    return (
        states.select(
            "order_id",
            written_date(F.col("first.event_timestamp")).alias("first_order_date"),
            written_date(F.col("last.event_timestamp")).alias("order_date"),
        )
        .where(F.col("first_order_date") != F.col("order_date"))
    )


def changes_between_loads(events: DataFrame, since, until) -> DataFrame:
    """Orders whose latest state differs between two loads, with their former state.

    The former load covers events landed before ``since``, the later one those
    landed before ``until``.  Both states of an order come from one
    aggregation.  ``change_type`` is ``inserted`` or ``updated``; replays and
    late events that change no state give no row.
    """
    state = F.struct(*[F.col(f) for f in PRECEDENCE_FIELDS])
    landed_before = lambda instant: F.col("ingested_at") < F.lit(instant).cast("timestamp")
    valid = valid_events_with_instant(events.where(landed_before(until)))
    states = valid.groupBy("order_id").agg(F.max(state).alias("new"), F.max(F.when(landed_before(since), state)).alias("old"))
    stored = ("customer_id", "event_timestamp", "status", "total_amount")
    same = reduce(lambda a, b: a & b, [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in stored])
    return states.where(F.col("old").isNull() | ~same).select(
        "order_id",
        F.when(F.col("old").isNull(), "inserted").otherwise("updated").alias("change_type"),
        *[F.col(f"new.{c}").alias(c) for c in stored],
        written_date("new.event_timestamp").alias("order_date"),
        F.col("old.status").alias("previous_status"),
        F.col("old.total_amount").alias("previous_total_amount"),
        written_date("old.event_timestamp").alias("previous_order_date"),
    )
