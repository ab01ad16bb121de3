"""Sessions and retention against plain replays of the plays."""

import collections
import datetime as dt
import os

from playstats.operators import listeners
from playstats.plans import dashboard, warehouse


def plain_sessions(plays):
    """user_id, start, end, streams, seconds and skips, from (user, time, seconds, skipped) in any order."""
    sessions, last = [], {}
    for user, when, seconds, skipped in sorted(plays, key=lambda p: p[:2]):
        if user not in last or when - last[user] >= dt.timedelta(minutes=30):
            sessions.append([user, when, when, 0, None, 0])
        session = sessions[-1]
        session[2], session[3], session[5] = when, session[3] + 1, session[5] + bool(skipped)
        if seconds is not None:
            session[4] = (session[4] or 0) + seconds
        last[user] = when
    return sorted(map(tuple, sessions))


def test_sessions_equal_a_replay(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    events = dashboard.dedupe_events(spark, data_dir).select("user_id", "stream_timestamp", "stream_duration_seconds", "skip_flag")
    found = dashboard.listening_sessions(spark, data_dir)
    assert found.columns == ["user_id", "session_start", "session_end", "streams", "listened_seconds", "skipped_streams"]
    assert sorted(map(tuple, found.collect())) == plain_sessions([tuple(r) for r in events.collect()])


def test_pauses_at_the_edges_of_hours(spark):
    """Made-up plays: 29:59 and 30:00 minutes apart, across hours, equal times, and an account that never pauses."""
    at = lambda *parts: dt.datetime(2025, 5, *parts)
    plays = [(1, at(1, 9, 45), None, None), (1, at(1, 10, 14, 59), None, True), (1, at(1, 10, 44, 59), 5, False),
             (1, at(1, 10, 44, 59), 6, True), (1, at(1, 13), 7, False), (1, at(1, 12, 30, 1), 7, False)]
    plays += [(2, at(1) + dt.timedelta(minutes=29 * i), 1, False) for i in range(500)]
    rows = spark.createDataFrame(plays, "user_id bigint, stream_timestamp timestamp_ntz, stream_duration_seconds bigint, skip_flag boolean")
    found = sorted(map(tuple, listeners.listening_sessions(rows).collect()))
    assert found == plain_sessions(plays)
    assert [session[3] for session in found] == [2, 2, 2, 500]


def test_cohorts_have_every_month(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    plays = warehouse.fact_streams_full(spark, data_dir).where("stream_date is not null").select("user_id", "stream_date").collect()
    months = collections.defaultdict(set)
    for user, day in plays:
        months[user].add(day.year * 12 + day.month - 1)
    latest, expected = max(max(m) for m in months.values()), {}
    for first in {min(m) for m in months.values()}:
        users = [m for m in months.values() if min(m) == first]
        for number in range(latest - first + 1):
            active = sum(first + number in m for m in users)
            expected[dt.date(first // 12, first % 12 + 1, 1), number] = (len(users), active, active / len(users))
    assert {(r[0], r[1]): tuple(r)[2:] for r in warehouse.retention_cohorts(spark, data_dir).collect()} == expected


def test_months_without_returning_users_show_zero(spark):
    rows = [(1, dt.date(2025, 1, 31)), (1, dt.date(2025, 4, 1)), (2, dt.date(2025, 3, 5)), (3, None)]
    found = listeners.retention_cohorts(spark.createDataFrame(rows, "user_id bigint, stream_date date"))
    assert sorted((r.cohort_month.month, r.month_number, r.active_users) for r in found.collect()) == [
        (1, 0, 1), (1, 1, 0), (1, 2, 0), (1, 3, 1), (3, 0, 1), (3, 1, 0)]


def test_values_picked_on_the_spot(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    valid = dashboard.valid_timestamps(spark, data_dir)
    found = dashboard.adhoc_plays(spark, data_dir)
    expected = valid.where("subscription_type = 'Premium' and device_type in ('Mobile', 'Tablet') and track_genre in ('jazz', 'pop') "
                           "and date(stream_timestamp) between date'2025-03-01' and date'2025-08-31'")
    assert found.columns == expected.columns and found.count() == expected.count() > 0
    assert found.exceptAll(expected).count() == 0
    count = lambda *chosen: dashboard.adhoc_plays(spark, data_dir, *chosen).count()
    assert count(None, None, None, None, None) == valid.where("subscription_type is not null and device_type is not null").count()
    assert count([], None, None, None, None) == count(None, [], None, None, None) == 0
