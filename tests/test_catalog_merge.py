"""Merging into a partitioned catalog table rewrites only the touched dates."""

import datetime as dt

import pytest

import frames
from planning import plan_text
from tidemark.operators.curate import curate_orders
from tidemark.operators.merge import merge_curated, upsert_orders
from tidemark.plans import catalog_merge
from tidemark.plans.catalog_merge import merge_into_catalog_table, registered_dates
from tidemark.sources import curated_store as store
from tidemark.sources.order_dates import OrderDates


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _files_by_date(spark, table):
    rows = spark.table(table).select("order_date", "_metadata.file_path").distinct().collect()
    return {r.order_date: r.file_path for r in rows}


def test_merge_rewrites_only_touched_partitions(spark, scratch):
    cust = frames.customers(spark, frames.SAMPLE_CUSTOMERS)
    base_events = frames.events(spark, frames.SAMPLE_EVENTS[:8])
    base = curate_orders(base_events, cust)
    store.write_curated(base, f"{scratch}/v0")
    table = "merge_test_" + scratch.rsplit("-", 1)[-1][:10]
    store.register_curated_table(spark, f"{scratch}/v0", table)
    before = _files_by_date(spark, table)

    # w-75 moves from 8 to 9 July; w-77 is new on 10 July.
    new = frames.events(
        spark,
        [frames.SAMPLE_EVENTS[8], ("w-77", "shop-ash", "2031-07-10T08:00:00Z", "CREATED", 12.0)],
    )
    touched = merge_into_catalog_table(spark, table, new, cust, f"{scratch}/v1")
    assert touched == [dt.date(2031, 7, 8), dt.date(2031, 7, 9), dt.date(2031, 7, 10)]

    expected = upsert_orders(base, new, cust)
    assert _rows(spark.table(table)) == _rows(expected)
    after = _files_by_date(spark, table)
    for d in (dt.date(2031, 7, 3), dt.date(2031, 7, 4)):
        assert after[d] == before[d]
    assert dt.date(2031, 7, 8) not in registered_dates(spark, table)

    again = merge_into_catalog_table(spark, table, new, cust, f"{scratch}/v2")
    assert again == [dt.date(2031, 7, 9), dt.date(2031, 7, 10)]
    assert _rows(spark.table(table)) == _rows(expected)


def test_a_merge_stopped_at_any_statement_can_be_repeated(spark, scratch, monkeypatch):
    cust = frames.customers(spark, frames.SAMPLE_CUSTOMERS)
    base = curate_orders(frames.events(spark, frames.SAMPLE_EVENTS[:8]), cust)
    new = frames.events(spark, [frames.SAMPLE_EVENTS[8], ("w-72", "shop-oak", "2031-07-04T09:00:00Z", "CANCELLED", 310.4)])
    expected = _rows(upsert_orders(base, new, cust))
    planned = catalog_merge._partition_statements

    class Stopped(Exception):
        pass

    # One date is added, one repointed and one emptied: three statements.
    for done in range(3):
        store.write_curated(base, f"{scratch}/{done}/v0")
        table = f"stopped_{done}_" + scratch.rsplit("-", 1)[-1][:10]
        store.register_curated_table(spark, f"{scratch}/{done}/v0", table)

        def first_statements(*args):
            statements = planned(*args)
            assert len(statements) == 3
            yield from statements[:done]
            raise Stopped

        monkeypatch.setattr(catalog_merge, "_partition_statements", first_statements)
        with pytest.raises(Stopped):
            merge_into_catalog_table(spark, table, new, cust, f"{scratch}/{done}/v1")
        monkeypatch.setattr(catalog_merge, "_partition_statements", planned)
        spark.catalog.refreshTable(table)
        assert {r.order_id for r in spark.table(table).collect()} == {"w-71", "w-72", "w-75"}
        merge_into_catalog_table(spark, table, new, cust, f"{scratch}/{done}/v2")
        assert _rows(spark.table(table)) == expected


def test_second_read_of_the_table_is_limited_to_touched_dates(spark, scratch, monkeypatch):
    table = "pruned_" + scratch.rsplit("-", 1)[-1][:10]
    store.write_curated(curate_orders(frames.events(spark, frames.SAMPLE_EVENTS), None), f"{scratch}/v0")
    store.register_curated_table(spark, f"{scratch}/v0", table)
    plans = []
    monkeypatch.setattr(catalog_merge, "write_curated", lambda df, path: (plans.append(plan_text(df)), store.write_curated(df, path)))
    merge_into_catalog_table(spark, table, frames.events(spark, frames.SAMPLE_EVENTS[2:3]), None, f"{scratch}/v1")
    filters = [line for line in plans[0].splitlines() if line.startswith("PartitionFilters")]
    assert filters and all("2031-07-04" in line for line in filters)


def test_merge_with_an_index_reads_touched_partitions_only(spark, scratch):
    cust = frames.customers(spark, frames.SAMPLE_CUSTOMERS)
    base = curate_orders(frames.events(spark, frames.SAMPLE_EVENTS[:8]), cust)
    store.write_curated(base, f"{scratch}/v0")
    table = "indexed_" + scratch.rsplit("-", 1)[-1][:10]
    store.register_curated_table(spark, f"{scratch}/v0", table)
    dates = OrderDates(spark, table, f"{scratch}/order-dates", buckets=4).create()
    # w-75 moves from 8 to 9 July, then back; w-77 is new.
    first = frames.events(spark, [frames.SAMPLE_EVENTS[8], ("w-77", "shop-ash", "2031-07-10T08:00:00Z", "CREATED", 12.0)])
    second = frames.events(spark, [("w-75", "shop-fir", "2031-07-08T23:45:00-12:00", "SHIPPED", 18.6)])
    lookup = plan_text(dates.of(first))
    assert f"{table}_order_dates" in lookup and "v0" not in lookup
    assert [d.day for d in merge_into_catalog_table(spark, table, first, cust, f"{scratch}/v1", order_dates=dates)] == [8, 9, 10]
    assert {(r.order_id, r.order_date.day) for r in dates.of(first).collect()} == {("w-75", 9), ("w-77", 10)}
    assert [d.day for d in merge_into_catalog_table(spark, table, second, cust, f"{scratch}/v2", order_dates=dates)] == [8, 9]
    assert _rows(spark.table(table)) == _rows(upsert_orders(upsert_orders(base, first, cust), second, cust))


def test_index_keeps_the_former_date_until_a_merge_is_done(spark, scratch, monkeypatch):
    base = curate_orders(frames.events(spark, frames.SAMPLE_EVENTS[:8]), None)
    store.write_curated(base, f"{scratch}/v0")
    table = "stopped_" + scratch.rsplit("-", 1)[-1][:10]
    store.register_curated_table(spark, f"{scratch}/v0", table)
    dates = OrderDates(spark, table, f"{scratch}/order-dates", buckets=4).create()
    moved = frames.events(spark, [frames.SAMPLE_EVENTS[8]])
    with monkeypatch.context() as stopped:
        stopped.setattr(catalog_merge, "_partition_statements", lambda *args: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            merge_into_catalog_table(spark, table, moved, None, f"{scratch}/v1", order_dates=dates)
    assert {r.order_date.day for r in dates.of(moved).collect()} == {8, 9}
    merge_into_catalog_table(spark, table, moved, None, f"{scratch}/v2", order_dates=dates)
    assert _rows(spark.table(table)) == _rows(upsert_orders(base, moved, None))


def test_a_merge_passes_all_rows_once_and_keeps_other_orders_as_stored(spark):
    stored = curate_orders(frames.events(spark, frames.SAMPLE_EVENTS[:8]), None)
    twice = stored.where("order_id = 'w-71'")
    new = frames.events(spark, [frames.SAMPLE_EVENTS[8], ("w-72", "shop-oak", "2031-07-04T09:00:00Z", "CANCELLED", 310.4)])
    merged = merge_curated(stored.union(twice), curate_orders(new, None))
    assert _rows(merged) == _rows(upsert_orders(stored, new).union(twice))
    rows = lambda: spark.range(3).selectExpr(*[f"cast(null as {f.dataType.simpleString()}) {f.name}" for f in stored.schema])
    plan = plan_text(merge_curated(rows(), rows()))
    assert "Join" not in plan
