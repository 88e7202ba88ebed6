"""A brute-force, plain-Python reading of the curation rules, for tests."""

import datetime as dt
import math
import re

ISO = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})")

# Made-up timestamp strings: valid ones with offsets and fractions, and
# malformed or impossible ones.
STAMPS = [
    "2024-03-01T10:00:00Z",
    "2024-03-01T10:00:00.500Z",
    "2024-03-01T05:00:00-05:00",
    "2024-03-01T23:30:00-05:00",
    "2024-03-02T04:30:00+00:00",
    "2024-03-02T10:00:00+05:30",
    "2024-02-30T10:00:00Z",
    "2024-03-03T10:00:00Z\n",
    "31/01/2024 10:15",
    "",
    None,
]
AMOUNTS = [None, 0.0, -1.0, 10.0, 10.005, 25.5, float("nan"), float("inf")]


def _instant(s):
    if s is None or not ISO.fullmatch(s):
        return None
    try:
        text = s.replace("Z", "+00:00")
        return dt.datetime.fromisoformat(text).astimezone(dt.timezone.utc)
    except ValueError:
        return None


def _key(value):
    """Sort key for descending with nulls last: (is present, value)."""
    return (value is not None, value if value is not None else 0)


def brute_force_curate(events, customers):
    dim = {}
    for cid, name, seg in customers:
        cur = dim.get(cid)
        cand = (_key(name), _key(seg), name, seg)
        if cur is None or cand[:2] > cur[:2]:
            dim[cid] = cand
    best = {}
    for oid, cid, ts, status, amount in events:
        inst = _instant(ts)
        ok = oid is not None and inst is not None and amount is not None and not math.isnan(amount)
        if not ok or not (0 < amount < math.inf):
            continue
        rank = (_key(inst), _key(status), _key(amount), _key(cid), _key(ts))
        if oid not in best or rank > best[oid][0]:
            best[oid] = (rank, (oid, cid, ts, status, amount))
    out = []
    for _, (oid, cid, ts, status, amount) in best.values():
        _, _, name, seg = dim.get(cid, (None, None, None, None))
        out.append((oid, cid, name, seg, ts, status, amount, dt.date.fromisoformat(ts[:10])))
    return sorted(out, key=repr)


