"""Row-level operators over the event log: parse, date, keep or set aside.

None of these shuffles; each is a projection or a filter that Catalyst fuses
into the scan's whole-stage code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.events import (
    amount_in_range,
    event_instant,
    invalid_reason,
    is_valid_event,
    valid_amount,
    written_date,
)


def parse_event_time(events: DataFrame) -> DataFrame:
    """Add ``event_ts``: the instant of ``event_timestamp`` in UTC, or null."""
    return events.withColumn("event_ts", event_instant("event_timestamp"))


def derive_order_date(events: DataFrame) -> DataFrame:
    """Add ``order_date``: the date written in a valid ``event_timestamp``, or null."""
    return events.withColumn("order_date", written_date("event_timestamp"))


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Keep events with an order id, a readable instant and a positive finite amount.

    Each row is judged on its own: an order whose newest event is invalid
    keeps its older valid events, so a zero-amount cancellation cannot cancel
    an order.
    """
    return events.where(is_valid_event())


def valid_events_with_instant(events: DataFrame) -> DataFrame:
    """Valid events with their parsed ``event_ts``."""
    return parse_event_time(events).where(
        F.col("order_id").isNotNull() & F.col("event_ts").isNotNull() & amount_in_range("total_amount")
    )


def quarantine_invalid_events(events: DataFrame) -> DataFrame:
    """Every invalid event with ``reason``, the first test it fails."""
    return events.withColumn("reason", invalid_reason()).where(F.col("reason").isNotNull())


def check_positive_amounts(df: DataFrame) -> DataFrame:
    """Rows whose amount is null, NaN, infinite, zero or negative; empty is a pass."""
    return df.where(~valid_amount("total_amount"))
