"""Landed text is read strictly, and its errors are listed with file and line."""

import json

import pytest
from pyspark.sql import functions as F

from tidemark.sources import landed_json as J

GOOD = '{"order_id":"o-1","customer_id":"c","event_timestamp":"2031-01-01T00:00:00Z","status":"CREATED","total_amount":5}'
# Made-up lines that hold more or less than one JSON object; some close the array they are parsed in.
BROKEN = [
    '{"order_id":"o-1","total_amount":5}],"x":[',
    '{"order_id":"o-1"}],[{"_end":"x"}',
    '{"order_id":"o-1"}]',
    '{"order_id":"o-1"},{"order_id":"o-2"}',
    '{"order_id":"o-1"} {"order_id":"o-2"}',
    '{"order_id":"o-1"},',
    '{"order_id":"o-1"',
    "{'order_id':'o-1'}",
    "[]",
    "null",
    "5",
    '"text"',
    "xyz",
]


def test_only_whole_objects_are_events(spark):
    lines = spark.createDataFrame([(i, t) for i, t in enumerate([GOOD, "{}", *BROKEN])], "line_no int, line string")
    found = {r["line_no"]: r for r in J.parse_event_lines(lines).collect()}
    assert (found[0]["order_id"], found[0]["total_amount"], found[0]["malformed"]) == ("o-1", 5.0, False)
    assert not found[1]["malformed"]
    assert all(found[i]["malformed"] and found[i]["order_id"] is None for i in range(2, len(BROKEN) + 2))


def test_only_whole_arrays_are_customer_files(spark):
    # Made-up files; each but the first closes its array early or goes on after it.
    contents = ['[{"customer_id":"c"}]', '[{"customer_id":"c"}]],"y":[', '[{"customer_id":"c"}]]', '[{"customer_id":"c"}],[]', '{"customer_id":"c"}']
    files = spark.createDataFrame([(str(i), c) for i, c in enumerate(contents)], "file_name string, content string")
    assert [tuple(r) for r in J.parse_customer_files(files).collect()] == [("0", "c", None, None)]
    assert sorted(r["file_name"] for r in J.rejected_customer_files(files).collect()) == ["1", "2", "3", "4"]


@pytest.fixture()
def small_blocks(spark):
    """Files are read in blocks of 1000 bytes."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {n: spark.conf.get(n) for n in names}
    for n in names:
        spark.conf.set(n, "1000b")
    yield
    for n, value in before.items():
        spark.conf.set(n, value)


def test_line_numbers_hold_across_blocks(spark, tmp_path, small_blocks):
    lines = {"a.txt": [f"line {i} " + "x" * (i % 90) for i in range(400)], "b.txt": ["", "one", "", "", "two"], "c.txt": ["", "y" * 5000, "", "end"]}
    for name, text in lines.items():
        (tmp_path / name).write_text("\n".join(text) + "\n")
    found = J.numbered_lines(spark, str(tmp_path))
    assert found.select(F.count_distinct("file")).first()[0] == 3 and spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 10
    rows = sorted((r["file"].rsplit("/", 1)[1], r["line_number"], r["line"]) for r in found.collect())
    assert rows == [(name, i, text) for name in sorted(lines) for i, text in enumerate(lines[name], 1)]


def test_first_reason_of_each_bad_line(spark):
    # Made-up events with one or more faults each.
    event = json.loads(GOOD)
    cases = [
        (GOOD, None),
        ("  ", None),
        (json.dumps(event | {"channel": {"x": 1}}), None),
        (BROKEN[0], "not_json"),
        (json.dumps(event | {"order_id": 7}), "missing_order_id"),
        (json.dumps(event | {"order_id": None, "total_amount": 0}), "missing_order_id"),
        (json.dumps({k: v for k, v in event.items() if k != "order_id"}), "missing_order_id"),
        (json.dumps(event | {"event_timestamp": "2031-02-30T00:00:00Z"}), "bad_timestamp"),
        (json.dumps(event | {"event_timestamp": 2031}), "bad_timestamp"),
        (json.dumps(event | {"total_amount": "5"}), "bad_amount"),
        (json.dumps(event | {"total_amount": float("nan")}), "bad_amount"),
        (json.dumps(event | {"total_amount": float("inf")}), "bad_amount"),
        (json.dumps(event | {"total_amount": -1}), "bad_amount"),
        (GOOD[:-1] + ',"total_amount":0}', "bad_amount"),
    ]
    found = J.line_errors(spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "n int, line string"))
    assert {r["n"]: r["reason"] for r in found.collect()} == {i: c[1] for i, c in enumerate(cases) if c[1]}
