"""Past states of the orders in plain SQL, through table functions that take the moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.events import PRECEDENCE_FIELDS, written_date
from tidemark.operators.customers import customer_dimension_current
from tidemark.operators.events import valid_events_with_instant
from tidemark.schemas import CURATED_COLUMNS, CURATED_SCHEMA

#: What an event must satisfy to count at a moment, by function.
FUNCTIONS = {"orders_as_of": "event_ts <= moment", "orders_landed_before": "ingested_at < moment"}


def register_past_states(spark: SparkSession, events: DataFrame, customers: DataFrame) -> None:
    """Create the session's table functions over an event log and the current customers.

    ``SELECT * FROM orders_as_of(TIMESTAMP '...')`` gives the curated table from all events that
    had happened by then, ``orders_landed_before`` from those that had landed earlier, as
    reports of that time saw it.  The functions read the views ``valid_order_events`` and
    ``current_customers``, which are made here.
    """
    dated = valid_events_with_instant(events).withColumn("order_date", written_date("event_timestamp"))
    dated.createOrReplaceTempView("valid_order_events")
    customer_dimension_current(customers).createOrReplaceTempView("current_customers")
    state = f"struct({', '.join(PRECEDENCE_FIELDS)}, order_date)"
    taken = {"order_id": "order_id", "customer_name": "customer_name", "customer_segment": "customer_segment"}
    columns = ", ".join(taken.get(c, f"state.{c}") for c in CURATED_COLUMNS)
    returned = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CURATED_SCHEMA.fields)
    for name, counts in FUNCTIONS.items():
        spark.sql(f"""
            CREATE OR REPLACE TEMPORARY FUNCTION {name}(moment TIMESTAMP) RETURNS TABLE ({returned}) RETURN
            SELECT {columns}
            FROM (SELECT order_id, max({state}) AS state FROM valid_order_events WHERE {counts} GROUP BY order_id)
            LEFT JOIN current_customers ON state.customer_id = current_customers.customer_id
        """)
