"""Reduce the event log to the newest state of each order.

The winner of an order is its greatest valid event by (instant, status,
amount, customer, raw timestamp), each descending with nulls last: a total
order, so exactly one row survives even on ties, and the result does not
depend on arrival order or partitioning.  The same reduction serves batch,
incremental and streaming loads, which is what makes them agree.

``first_per_key`` keeps the first row per key with ``row_number() == 1``.
Spark plans that as a partial ``WindowGroupLimit`` in every map task before
the shuffle, so a hot key reaches the exchange as one row per task, not as
all its rows, and the final sort only sees those survivors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.events import PRECEDENCE_FIELDS
from tidemark.operators.events import valid_events_with_instant

WINNER_COLUMNS = ("order_id", "customer_id", "event_timestamp", "status", "total_amount", "event_ts")


def descending(columns: Sequence[str]) -> list[Column]:
    """Sort keys for "greatest first, nulls last" on each column."""
    return [F.col(c).desc_nulls_last() for c in columns]


def first_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each ``key`` group under ``order`` (a total order)."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def winners(valid: DataFrame) -> DataFrame:
    """One row per order: its winning event among ``valid`` (which carries ``event_ts``)."""
    return first_per_key(valid.select(*WINNER_COLUMNS), "order_id", descending(PRECEDENCE_FIELDS))


def latest_order_state(events: DataFrame) -> DataFrame:
    """The whole newest valid event of each order, with its UTC instant ``event_ts``."""
    return winners(valid_events_with_instant(events))


def latest_order_state_as_of(events: DataFrame, as_of) -> DataFrame:
    """The newest valid event of each order among events at or before ``as_of``.

    ``as_of`` is an instant (``datetime`` or ISO string).  The cut is applied
    before the reduction, so later events can never leak into the result.
    """
    cut = F.lit(as_of).cast("timestamp")
    return winners(valid_events_with_instant(events).where(F.col("event_ts") <= cut))
