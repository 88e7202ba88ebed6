"""Jobs whose result SQL cannot state exactly, checked against exact or brute-force answers."""

import json
import math
import os

import duckdb
import pytest

from brute import brute_force_curate
from tidemark.plans import publishing, reports, table_checks
from tidemark.operators.curate import curate_orders
from tidemark.plans import inputs
from tidemark.sources.landed_json import parse_event_lines

EVENT_KEYS = ("order_id", "customer_id", "event_timestamp", "status", "total_amount")
CUSTOMER_KEYS = ("customer_id", "customer_name", "customer_segment")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _exact(tables, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW order_events AS SELECT * FROM read_parquet('{tables}/order_events.parquet')")
    return con.execute(sql).fetchall()


VALID = r"""order_id IS NOT NULL AND total_amount > 0 AND isfinite(total_amount)
  AND regexp_matches(event_timestamp, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$')
  AND try_cast(event_timestamp AS TIMESTAMPTZ) IS NOT NULL"""


def test_distinct_orders_per_day_within_five_percent(spark, tables):
    exact = dict(_exact(tables, f"""SELECT CAST(substr(event_timestamp, 1, 10) AS DATE), count(DISTINCT order_id)
                                    FROM order_events WHERE {VALID} GROUP BY 1"""))
    got = {r.event_date: r.distinct_orders_estimate for r in reports.approx_distinct_orders_per_day(spark, tables).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_heavy_hitters_cover_every_large_share(spark, tables):
    exact = _exact(tables, f"""SELECT customer_id, count(*) / sum(count(*)) OVER () FROM order_events
                               WHERE {VALID} GROUP BY customer_id""")
    got = {r.customer_id: r.share_estimate for r in reports.approx_heavy_hitter_customers(spark, tables).collect()}
    for cid, share in exact:
        if share >= 0.01:
            assert cid in got and abs(got[cid] - share) <= 0.1 * share
        if share < 0.009:
            assert cid not in got


def test_amount_percentiles_within_rank_tolerance(spark, tables):
    rows = reports.approx_amount_percentiles_by_segment(spark, tables).collect()
    curated = curate_orders(inputs.events(spark, tables), inputs.customers(spark, tables))
    amounts = {}
    for r in curated.select("customer_segment", "total_amount").collect():
        amounts.setdefault(r.customer_segment, []).append(r.total_amount)
    assert {r.customer_segment for r in rows} == set(amounts)
    for r in rows:
        values = amounts[r.customer_segment]
        n = len(values)
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert sum(x <= v for x in values) >= (p - 0.001) * n
            assert sum(x >= v for x in values) >= (1 - p - 0.001) * n


def _parse_line(line):
    """Plain-Python reading of one landed line."""
    try:
        obj = json.loads(line)
    except ValueError:
        return (None,) * 5 + (True,)
    if not isinstance(obj, dict):
        return (None,) * 5 + (True,)
    out, malformed = [], False
    for k in EVENT_KEYS[:4]:
        v = obj.get(k)
        out.append(v if v is None or isinstance(v, str) else json.dumps(v))
    amount = obj.get("total_amount")
    if isinstance(amount, bool) or isinstance(amount, str):
        amount, malformed = None, True
    elif amount is not None:
        amount = float(amount)
    return tuple(out) + (amount, malformed)


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def test_event_lines_match_plain_json_reading(spark, tables):
    lines = inputs.event_lines(spark, tables)
    expected = sorted(
        ((r.source_file, r.line_no, *map(_norm, _parse_line(r.line))) for r in lines.collect() if r.line.strip()),
        key=repr,
    )
    got = sorted((tuple(map(_norm, r)) for r in table_checks.parse_event_lines(spark, tables).collect()), key=repr)
    assert got == expected


def _parse_file(content):
    try:
        doc = json.loads(content)
    except ValueError:
        return None
    if not isinstance(doc, list) or not all(isinstance(e, dict) or e is None for e in doc):
        return None
    return [tuple(e.get(k) for k in CUSTOMER_KEYS) for e in doc if e is not None]


def test_customer_files_match_plain_json_reading(spark, tables):
    files = inputs.customer_files(spark, tables).collect()
    parsed = {f.file_name: _parse_file(f.content) for f in files}
    expected_rows = sorted(((name, *row) for name, rows in parsed.items() if rows is not None for row in rows), key=repr)
    expected_rejected = sorted(name for name, rows in parsed.items() if rows is None)
    got = sorted((tuple(r) for r in table_checks.parse_customer_files(spark, tables).collect()), key=repr)
    assert got == expected_rows
    assert sorted(r.file_name for r in table_checks.rejected_customer_files(spark, tables).collect()) == expected_rejected


def test_landed_files_curation_matches_brute_force(spark, tables):
    lines = [_parse_line(r.line) for r in inputs.event_lines(spark, tables).collect() if r.line.strip()]
    customers = [
        row
        for f in inputs.customer_files(spark, tables).collect()
        for row in (_parse_file(f.content) or [])
    ]
    expected = brute_force_curate([line[:5] for line in lines], customers)
    got = sorted((tuple(r) for r in publishing.curate_orders_from_landed_files(spark, tables).collect()), key=repr)
    assert got == expected
