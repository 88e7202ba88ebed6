"""The physical plans have the shape the jobs are designed for."""

from planning import plan_text
from tidemark.plans import event_log, publishing, reports


def test_flagship_is_a_partial_aggregate_and_a_bounded_top_k(spark, sf001):
    plan = plan_text(reports.top_customers_by_shipped_revenue(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    assert plan.count("hashpartitioning(order_id") == 1
    # One group limit runs in the map tasks before the shuffle, one after it.
    assert plan.count("WindowGroupLimit (") == 2
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert "ReadSchema: struct<order_id:string,customer_id:string,event_timestamp:string,status:string,total_amount:double>" in plan


def test_per_segment_top_three_limits_before_the_shuffle(spark, sf001):
    plan = plan_text(reports.top_customers_per_segment(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_filters_reach_the_scan(spark, sf001):
    plan = plan_text(event_log.filter_valid_events(spark, sf001))
    pushed = next(line for line in plan.splitlines() if line.startswith("PushedFilters"))
    for f in ("IsNotNull(order_id)", "GreaterThan(total_amount,0.0)", "LessThan(total_amount,Infinity)"):
        assert f in pushed


def test_no_job_uses_python_row_functions(spark, sf001):
    for job in (
        reports.shipped_revenue_by_segment,
        event_log.order_status_history,
        event_log.late_arriving_events,
        publishing.run_summary,
    ):
        plan = plan_text(job(spark, sf001))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_per_order_time_work_is_split_by_hour(spark, sf001):
    import re

    for job in (event_log.order_status_history, event_log.late_arriving_events):
        plan = plan_text(job(spark, sf001))
        assert re.search(r"hashpartitioning\(order_id#\d+, _hour#\d+", plan), job.__name__


def test_each_column_is_profiled_by_itself(spark, sf001):
    plan = plan_text(event_log.raw_event_profile(spark, sf001))
    assert "Expand" not in plan
    assert "ReadSchema: struct<event_timestamp:string>" in plan
