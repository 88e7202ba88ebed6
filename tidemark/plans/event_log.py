"""Jobs over the raw event log: cleaning, per-order state and feed monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import events as E
from tidemark.operators import history as H
from tidemark.operators import quality as Q
from tidemark.operators.latest import latest_order_state as _latest
from tidemark.operators.merge import orders_changing_partition as _changing
from tidemark.plans import inputs
from tidemark.schemas import LANDED_EVENT_COLUMNS


def filter_valid_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.filter_valid_events(inputs.events(spark, tables_dir))


def parse_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.parse_event_time(inputs.events(spark, tables_dir))


def derive_order_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.derive_order_date(inputs.events(spark, tables_dir))


def latest_order_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _latest(inputs.events(spark, tables_dir))


def order_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.order_status_history(inputs.events(spark, tables_dir))


def status_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.status_transition_counts(inputs.events(spark, tables_dir))


def order_fulfilment_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.order_fulfilment_hours(inputs.events(spark, tables_dir))


def shipped_then_cancelled_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.shipped_then_cancelled_orders(inputs.events(spark, tables_dir))


def late_arriving_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.late_arriving_events(inputs.events(spark, tables_dir))


def landing_file_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.landing_file_stats(inputs.events(spark, tables_dir))


def orders_changing_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _changing(inputs.events(spark, tables_dir))


def check_positive_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.check_positive_amounts(inputs.events(spark, tables_dir))


def count_rows_per_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.count_rows_per_order(inputs.events(spark, tables_dir))


def repeated_event_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.repeated_event_rows(inputs.events(spark, tables_dir), LANDED_EVENT_COLUMNS)


def raw_event_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.raw_event_profile(inputs.events(spark, tables_dir).select(*LANDED_EVENT_COLUMNS))


def check_expected_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audits failed by the latest state curated from the event log.

    The log is reduced to one winner per order, in each task before the
    shuffle, and only winners meet the audits.
    """
    return Q.check_expected_statuses(_latest(inputs.events(spark, tables_dir)), inputs.audits(spark, tables_dir))
