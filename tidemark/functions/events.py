"""Column expressions that define what a valid order event is.

Every job in the library classifies events with these expressions, so the
batch, incremental and streaming paths agree row for row.  All of them are
built-in Catalyst expressions: they stay inside whole-stage code generation
and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instant accepted by the feed: date, 'T', time, optional fraction,
# then 'Z' or a +HH:MM / -HH:MM offset.  Anything else is not an instant.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"

# Reasons a row is set aside, in the order they are tested.
REASON_MISSING_ORDER_ID = "missing_order_id"
REASON_BAD_TIMESTAMP = "bad_timestamp"
REASON_BAD_AMOUNT = "bad_amount"

POSITIVE_INFINITY = float("inf")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_instant(ts: str | Column = "event_timestamp") -> Column:
    """The instant written in an ISO-8601 string, or null.

    The pattern guard rejects other layouts (``31/01/2024 10:15``, ``N/A``,
    date-only strings, padded strings) that Spark's cast would otherwise
    accept; ``try_cast`` then rejects impossible dates and times such as
    ``2024-02-30`` or ``24:00:00`` and honours the UTC offset.  It never
    raises, so one bad string cannot fail a job.
    """
    c = _col(ts)
    return F.when(c.rlike(ISO_INSTANT_PATTERN), c.try_cast("timestamp"))


def written_date(ts: str | Column = "event_timestamp") -> Column:
    """The calendar date written in the first ten characters of a valid instant.

    The offset is ignored on purpose: ``2024-03-01T23:30:00-05:00`` is dated
    1 March although its UTC date is 2 March.
    """
    return F.when(event_instant(ts).isNotNull(), date_of_valid(ts))


def date_of_valid(ts: str | Column = "event_timestamp") -> Column:
    """``written_date`` of a string that is known to be a valid instant, without parsing it again."""
    return F.substring(_col(ts), 1, 10).try_cast("date")


def amount_in_range(amount: str | Column = "total_amount") -> Column:
    """Filter predicate for a positive finite amount; null for a null amount.

    In Spark NaN compares greater than +Infinity, so ``< inf`` excludes both.
    Written as two plain comparisons so the Parquet scan can use them to
    skip row groups; a filter drops the null result like false.
    """
    a = _col(amount)
    return (a > 0) & (a < F.lit(POSITIVE_INFINITY))


def valid_amount(amount: str | Column = "total_amount") -> Column:
    """True for a non-null, finite, positive amount, false otherwise (never null)."""
    return F.coalesce(amount_in_range(amount), F.lit(False))


def is_valid_event(
    order_id: str | Column = "order_id",
    ts: str | Column = "event_timestamp",
    amount: str | Column = "total_amount",
) -> Column:
    """A row curation keeps: a key, a readable instant and a positive finite amount."""
    return _col(order_id).isNotNull() & event_instant(ts).isNotNull() & amount_in_range(amount)


def invalid_reason(
    order_id: str | Column = "order_id",
    ts: str | Column = "event_timestamp",
    amount: str | Column = "total_amount",
) -> Column:
    """The first test a row fails, or null for a valid row."""
    return (
        F.when(_col(order_id).isNull(), F.lit(REASON_MISSING_ORDER_ID))
        .when(event_instant(ts).isNull(), F.lit(REASON_BAD_TIMESTAMP))
        .when(~valid_amount(amount), F.lit(REASON_BAD_AMOUNT))
    )


# Doubles from here on have no cents left, and many of them would overflow an exact sum.
LARGEST_EXACT_AMOUNT = 1e15


def cents(amount: str | Column = "total_amount") -> Column:
    """An amount under 1e15 rounded half-up to cents, as an exact decimal; others are null.

    Spark casts a double to decimal through its shortest decimal form and
    rounds half-up, so 2.675 becomes 2.68.  Summing decimals makes totals
    independent of partitioning; callers cast the final sum back to double.
    """
    a = _col(amount)
    return F.when(F.abs(a) < LARGEST_EXACT_AMOUNT, a).cast("decimal(38,2)")


def beyond_cents(amount: str | Column = "total_amount") -> Column:
    """A finite amount of 1e15 or more, which ``cents`` leaves out; others are null."""
    a = _col(amount)
    return F.when((F.abs(a) >= LARGEST_EXACT_AMOUNT) & (F.abs(a) < POSITIVE_INFINITY), a)


def total_of(exact: str | Column, large: str | Column) -> Column:
    """One double from a sum of ``cents`` and a sum of ``beyond_cents`` (null when both are)."""
    exact, large = _col(exact).cast("double"), _col(large)
    return F.coalesce(exact + F.coalesce(large, F.lit(0.0)), large)


def cents_sum(amount: str | Column = "total_amount") -> Column:
    """Sum of all finite amounts, each rounded to cents, as a double (null when there are none).

    Amounts too large to have cents are summed apart as doubles, so that one
    corrupt amount cannot fail the total of all others.
    """
    return total_of(F.sum(cents(amount)), F.sum(beyond_cents(amount)))


# Precedence of events of one order: later instant first, then status,
# amount, customer and the raw string, each descending with nulls last.
# A struct of these fields compares field by field with null lowest, so its
# maximum is also the first event in that precedence.
PRECEDENCE_FIELDS = ("event_ts", "status", "total_amount", "customer_id", "event_timestamp")


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))
