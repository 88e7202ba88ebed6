"""Per-order jobs stay exact when one order holds a large share of the log."""

import datetime as dt
import random

import pytest

import frames
from tidemark.operators.history import late_arriving_events, order_status_history, status_transition_counts

STATUSES = ["CREATED", "SHIPPED", "CANCELLED"]


def _hot_log(n=600, seed=7):
    """A made-up log where order o-hot has most events, spread over many hours and landings."""
    rng = random.Random(seed)
    start = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        oid = "o-hot" if i % 5 else f"o-{i % 11}"
        ts = start + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 10))
        landed = ts + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 3))
        stamp = ts.strftime("%Y-%m-%dT%H:%M:%SZ")
        rows.append((oid, "c-1", stamp, rng.choice(STATUSES), float(rng.randrange(1, 5)), "f", landed))
    return rows


def _brute_history(rows):
    by_order = {}
    for oid, cid, stamp, status, amount, _, _ in rows:
        ts = dt.datetime.strptime(stamp, "%Y-%m-%dT%H:%M:%SZ")
        best = by_order.setdefault(oid, {}).get(ts)
        cand = (status, amount, cid, stamp)
        if best is None or cand > best:
            by_order[oid][ts] = cand
    out = []
    for oid, versions in by_order.items():
        instants = sorted(versions)
        for i, ts in enumerate(instants):
            nxt = instants[i + 1] if i + 1 < len(instants) else None
            status, amount, cid, stamp = versions[ts]
            out.append((oid, cid, stamp, status, amount, ts, nxt, nxt is None))
    return sorted(out, key=repr)


def test_history_of_a_hot_order(spark):
    rows = _hot_log()
    hist = order_status_history(frames.landed(spark, rows))
    assert sorted((tuple(r) for r in hist.collect()), key=repr) == _brute_history(rows)
    expected = {}
    by_order = {}
    for r in _brute_history(rows):
        by_order.setdefault(r[0], []).append(r)
    for versions in by_order.values():
        prev = None
        for v in sorted(versions, key=lambda v: v[5]):
            expected[(prev, v[3])] = expected.get((prev, v[3]), 0) + 1
            prev = v[3]
    got = {(r.from_status, r.to_status): r.transitions for r in status_transition_counts(frames.landed(spark, rows)).collect()}
    assert got == expected


@pytest.mark.parametrize("one_hour", [False, True])
def test_late_arrivals_of_a_hot_order(spark, one_hour):
    rows = _hot_log()
    if one_hour:  # a backfill lands the whole log within one hour
        rows = [(*r[:6], dt.datetime(2024, 3, 1, 5, r[6].minute)) for r in rows]
    parsed = [(r, dt.datetime.strptime(r[2], "%Y-%m-%dT%H:%M:%SZ")) for r in rows]
    expected = {
        r
        for r, ts in parsed
        if any(o[0] == r[0] and ots > ts and o[6] < r[6] for o, ots in parsed)
    }
    got = {tuple(r) for r in late_arriving_events(frames.landed(spark, rows)).collect()}
    assert got == expected and expected
