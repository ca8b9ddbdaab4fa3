"""Alerts for late extracts against a plain version; the clock is set by the test."""

import datetime as dt

import pytest

from rxflow.plans import jobs
from rxflow.sources import landed
from rxflow.sources.tables import FETCH_LOG, LANDED_DOCS, read_fetch_log, read_landed_docs, table_path
from rxflow.streaming.arrival_alerts import ArrivalAlerts

UTC = dt.timezone.utc


def following(month):
    return (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1)


def plain_alerts(spark, data_dir, now):
    log = {r.attempt_id: r for r in read_fetch_log(spark, data_dir).collect()}.values()
    docs = landed.classified_documents(read_landed_docs(spark, data_dir)).select("month", "landed_at", "status").collect()
    month, result = min([r.month for r in log] + [r.month for r in docs]), {}
    while following(month) <= now.date():
        due = dt.datetime.combine(following(month), dt.time(1))
        tries = sorted((r.attempted_at, r.attempt_id, r.http_status, r.success) for r in log if r.month == month and r.attempted_at <= due)
        arrived = any(s == 200 and ok for *_, s, ok in tries) or any(
            r.status == "ok" and r.month == month and r.landed_at <= due for r in docs
        )
        if not arrived:
            result[month] = (due, len(tries), tries[-1][2] if tries else None)
        month = following(month)
    return result


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_alerts_match_a_plain_version(spark, request, which):
    data_dir = request.getfixturevalue(which)
    found = {r.month: (r.due_at, r.attempts, r.last_status) for r in jobs.stream_missing_extract_alerts(spark, data_dir).collect()}
    assert found == plain_alerts(spark, data_dir, dt.datetime(2024, 2, 15)) and found


def test_the_clock_raises_each_alert_once(spark, small_dir, tmp_path):
    def run(now):
        watch = ArrivalAlerts(spark, table_path(small_dir, FETCH_LOG), table_path(small_dir, LANDED_DOCS), str(tmp_path))
        watch.follow()
        watch.ring(now)
        return {r.month for r in watch.alerts().collect()}

    first = run(dt.datetime(2024, 2, 1, 0, 59, tzinfo=UTC))
    assert dt.date(2024, 1, 1) not in first
    # No row arrives any more, but the next month falls due.
    assert run(dt.datetime(2024, 2, 1, 1, 0, tzinfo=UTC)) == first | {dt.date(2024, 1, 1)}
    stored = spark.read.parquet(str(tmp_path / "alerts"))
    run(dt.datetime(2024, 2, 2, tzinfo=UTC))
    assert spark.read.parquet(str(tmp_path / "alerts")).count() == stored.count() == len(first) + 1
