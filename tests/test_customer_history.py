"""Customer attributes over time: the stored history, and orders joined with it."""

import datetime as dt
import json
import random

import pytest

import frames
from planning import plan_text
from tidemark.operators import customers as K

FILE_DDL = "file_name string, content string, landed_at timestamp"
START = dt.datetime(2031, 5, 1)


def _greatest(values):
    return max(values, key=lambda v: [(x is not None, x or "") for x in v])


def _brute_history(customers, files):
    """Versions by a plain reading of the rules; ``files`` holds (content, landed_at)."""
    seen = {}
    for cid, *value in customers:
        seen.setdefault(cid, {}).setdefault(None, []).append(tuple(value))
    for content, landed in files:
        try:
            elements = json.loads(content)
        except ValueError:
            continue
        if isinstance(elements, list):
            for e in elements:
                if e.get("customer_id") is not None:
                    value = (e.get("customer_name"), e.get("customer_segment"))
                    seen.setdefault(e["customer_id"], {}).setdefault(landed, []).append(value)
    out = []
    for cid, times in seen.items():
        versions = []
        for at in sorted(times, key=lambda t: (t is not None, t or START)):
            value = _greatest(times[at])
            if not versions or versions[-1][1] != value:
                versions.append((at, value))
        ends = [at for at, _ in versions[1:]] + [None]
        out += [(cid, *value, at, end, end is None) for (at, value), end in zip(versions, ends)]
    return sorted(out, key=repr)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _made_up_files(rng, n):
    files = []
    for i in range(n):
        elements = [
            {"customer_id": rng.choice(["k-1", "k-2", "k-3", None]), "customer_name": rng.choice(["Ash", "ash", None]), "customer_segment": rng.choice(["SMB", None])}
            for _ in range(rng.randrange(4))
        ]
        content = json.dumps(elements) + ("]" if i % 5 == 4 else "")  # every fifth file is broken on purpose
        files.append((f"f-{i}", content, START + dt.timedelta(days=i // 2)))
    return files


def test_orders_take_the_version_that_held(spark):
    rng = random.Random(5)
    hours = lambda: START + dt.timedelta(hours=rng.randrange(0, 96, 6))
    versions = {(rng.choice(["k-1", "k-2"]), hours()): (rng.choice(["Ash", None]), f"s{i}") for i in range(12)}
    orders = [(f"o-{i}", rng.choice(["k-1", "k-1", "k-2", "k-3", None]), "kept", "kept", rng.choice([hours(), hours(), None])) for i in range(200)]
    landed = spark.createDataFrame([(c, *v, at) for (c, at), v in versions.items()], "customer_id string, customer_name string, customer_segment string, landed_at timestamp")
    asked = spark.createDataFrame(orders + orders[:3], "order_id string, customer_id string, customer_name string, customer_segment string, event_ts timestamp")
    got = K.enrich_with_customer_versions(asked, K.customer_versions(landed))

    def expected(order):
        before = [at for c, at in versions if c == order[1] and order[4] is not None and at <= order[4]]
        return (*order[:2], *(versions[order[1], max(before)] if before else order[2:4]), order[4])

    assert got.columns == asked.columns
    assert _rows(got) == sorted(map(expected, orders + orders[:3]), key=repr)
    assert "Join" not in plan_text(got)
