"""Daily versions: expiry keeps what a reader may still ask for."""

import datetime as dt

from planning import plan_text
from tidemark.plans.versions import DailyVersions
from tidemark.schemas import LANDED_EVENT_SCHEMA




def _landed(spark, days):
    """A made-up event per landing day, which cancels the order of the day before."""
    rows = [(f"v-{i - i % 2}", "c", f"2031-01-01T00:00:{i:02}Z", "CREATED", 5.0, "f", dt.datetime.combine(d, dt.time(9))) for i, d in enumerate(days)]
    return spark.createDataFrame(rows, LANDED_EVENT_SCHEMA)


def test_versions_in_force_during_the_retention_days_stay(spark, scratch):
    newest = dt.date(2031, 3, 31)
    days = [newest - dt.timedelta(n) for n in (60, 45, 31, 30, 29, 0)]
    versions = DailyVersions(spark, scratch)
    versions.store(_landed(spark, days), None)
    before = {d: sorted(map(tuple, versions.read(d).collect())) for d in days}
    assert [len(before[d]) for d in days] == [1, 1, 2, 2, 3, 3]
    # The third version ends at the midnight that begins the thirty days.
    assert versions.expire() == days[:3]
    assert versions.expire() == []
    for d in days:
        assert sorted(map(tuple, versions.read(d).collect())) == ([] if d in days[:3] else before[d])


def test_versions_share_the_orders_that_a_day_leaves_alone(spark, scratch):
    days = [dt.date(2031, 1, 1) + dt.timedelta(20 * n) for n in range(6)]
    versions = DailyVersions(spark, scratch)
    versions.store(_landed(spark, days), None)
    assert spark.table(versions.table).count() == len(days)
    sizes = {r.landing_date: r.curated_rows for r in versions.sizes().collect()}
    assert sizes == {d: versions.read(d).count() for d in days} == dict(zip(days, (1, 1, 2, 2, 3, 3)))
    assert versions.expire() == days[:3]
    assert {r.landing_date: r.curated_rows for r in versions.sizes().collect()} == dict(zip(days[3:], (2, 3, 3)))


def test_a_stored_version_is_read_without_comparing_its_rows(spark, scratch):
    days = [dt.date(2024, 2, 12), dt.date(2024, 2, 14), dt.date(2024, 2, 15)]
    versions = DailyVersions(spark, scratch)
    versions.store(_landed(spark, days), None)
    version = versions.read(days[1])
    assert "Exchange" not in plan_text(version) and version.count() == 1
