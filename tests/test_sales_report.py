"""The stored sales report follows merges, also after a run that stopped half-way."""

import datetime as dt

import pytest

import frames
from tidemark.operators.curate import curate_orders
from tidemark.operators.merge import upsert_orders
from tidemark.operators.revenue import shipped_revenue_by_date_and_segment
from tidemark.plans import sales_report
from tidemark.sources import curated_store as store


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("stop_before", [None, "merge_into_catalog_table", "refresh"])
def test_report_equals_one_built_anew(spark, scratch, monkeypatch, stop_before):
    cust = frames.customers(spark, frames.SAMPLE_CUSTOMERS)
    base = curate_orders(frames.events(spark, frames.SAMPLE_EVENTS), cust)
    store.write_curated(base, f"{scratch}/v0")
    table = store.register_curated_table(spark, f"{scratch}/v0", "report_" + scratch.rsplit("-", 1)[-1][:12])
    report = sales_report.SalesReport(spark, table, f"{scratch}/report")
    report.note([dt.date(2031, 7, day) for day in (3, 4, 9)])
    report.refresh()
    assert _rows(report.current()) == _rows(shipped_revenue_by_date_and_segment(base))

    # w-72 is cancelled on another date, which leaves 4 July without shipped orders; w-80 is new.
    new = frames.events(
        spark,
        [
            ("w-72", "shop-oak", "2031-07-06T09:00:00Z", "CANCELLED", 310.4),
            ("w-80", "shop-elm", "2031-07-09T09:00:00Z", "SHIPPED", 5.0),
        ],
    )
    if stop_before:

        def stop(*args, **kwargs):
            raise InterruptedError

        with monkeypatch.context() as patch:
            patch.setattr(sales_report.SalesReport if stop_before == "refresh" else sales_report, stop_before, stop)
            with pytest.raises(InterruptedError):
                sales_report.merge_and_refresh(spark, report, new, cust, f"{scratch}/v1")
    for attempt in (2, 3):
        sales_report.merge_and_refresh(spark, report, new, cust, f"{scratch}/v{attempt}")
        assert _rows(report.current()) == _rows(shipped_revenue_by_date_and_segment(upsert_orders(base, new, cust)))
