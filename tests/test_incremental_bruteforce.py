"""The incremental fact load against a plain-Python replay of the deliveries."""

import datetime as dt
import os

import duckdb

from playstats.plans import refresh

FACT = ["event_id", "user_id", "track_id", "stream_timestamp", "stream_date", "device_type",
        "subscription_type", "stream_duration_seconds", "skip_flag", "completed_flag"]


def _rows(sql):
    con = duckdb.connect()
    out = con.execute(sql).fetchall()
    con.close()
    return out


def _desc_key(row):
    # Latest time first, then the greater row by the remaining columns with nulls lowest.
    rest = [row[i] for i in range(len(FACT)) if FACT[i] not in ("event_id", "stream_timestamp")]
    return (row[3],) + tuple((v is not None, v if v is not None else 0) for v in rest)


def _deliveries(data_dir):
    incs = os.path.join(data_dir, "event_increments.parquet")
    return _rows(f"""SELECT batch_id, event_id, user_id, track_id, make_timestamp(stream_timestamp) AS ts,
        CAST(make_timestamp(stream_timestamp) AS DATE), device_type, subscription_type, stream_duration_seconds,
        skip_flag, completed_flag, loaded_at FROM '{incs}' ORDER BY batch_id""")


def _full_fact(data_dir):
    events = os.path.join(data_dir, "listening_events.parquet")
    return _rows(f"""SELECT event_id, user_id, track_id, stream_timestamp, CAST(stream_timestamp AS DATE),
        device_type, subscription_type, stream_duration_seconds, skip_flag, completed_flag FROM '{events}'""")


def replay(data_dir, on_batch=None):
    """Apply every delivery in order; returns the final fact and the bookkeeping per delivery."""
    fact = _full_fact(data_dir)
    deliveries = _deliveries(data_dir)
    books = []
    for batch in sorted({d[0] for d in deliveries}):
        rows_of_batch = [d[1:11] for d in deliveries if d[0] == batch]
        loaded_at = max(d[11] for d in deliveries if d[0] == batch)
        times = [r[3] for r in fact if r[3] is not None]
        hw = max(times) if times else None
        rows = [r for r in rows_of_batch if r[3] is not None and (hw is None or r[3] > hw)]
        best = {}
        for r in rows:
            if r[0] not in best or _desc_key(r) > _desc_key(best[r[0]]):
                best[r[0]] = r
        replaced = sum(1 for r in fact if r[0] in best)
        fact = [r for r in fact if r[0] not in best] + list(best.values())
        books.append((batch, len(rows_of_batch), len(rows), len(best), replaced, len(fact)))
        if on_batch:
            on_batch(batch, loaded_at, fact)
    return fact, books


def latest_tiers(fact):
    """Each user's tier at the latest play: null time latest, then time, event id, tier."""
    low = dt.datetime(1, 1, 1)
    best = {}
    for r in fact:
        key = (r[3] is None, r[3] or low, r[0], r[6] is not None, r[6] or "")
        if r[1] not in best or key > best[r[1]][0]:
            best[r[1]] = (key, r[6])
    return {u: v[1] for u, v in best.items()}


def history_replay(data_dir):
    history = []  # [user, tier, valid_from, valid_to]

    def run(at, fact):
        current = latest_tiers(fact)
        open_rows = {h[0]: h for h in history if h[3] is None}
        for user, tier in current.items():
            row = open_rows.get(user)
            if row is None:
                history.append([user, tier, at, None])
            elif row[1] != tier:
                row[3] = at
                history.append([user, tier, at, None])

    run(dt.datetime(2026, 1, 1), _full_fact(data_dir))
    replay(data_dir, on_batch=lambda batch, loaded_at, fact: run(loaded_at, fact))
    return history


def test_incremental_load_matches_replay(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    got = sorted((tuple(r) for r in refresh.incremental_fact_load(spark, data_dir).collect()), key=repr)
    want = sorted((tuple(r) for r in replay(data_dir)[0]), key=repr)
    assert len(got) == len(want)
    assert got == want
    assert all(isinstance(r[3], (dt.datetime, type(None))) for r in got)


def test_delivery_bookkeeping_matches_replay(spark, data_root, tmp_path):
    from playstats.plans.context import PlayData
    data_dir = os.path.join(data_root, "sf0.001")
    store = refresh.run_incremental_load(PlayData(spark, data_dir), str(tmp_path / "store"))
    got = [(r["batch_id"], r["delivered_rows"], r["selected_rows"], r["merged_events"], r["replaced_rows"],
            r["fact_rows"]) for r in store.ledger() if r["batch_id"] > 0]
    assert got == replay(data_dir)[1]


def test_tier_history_matches_replay(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    got_rows = refresh.user_history_snapshot(spark, data_dir).collect()
    got = sorted(((r["user_id"], r["subscription_type"], r["valid_from"], r["valid_to"]) for r in got_rows), key=repr)
    want = sorted((tuple(h) for h in history_replay(data_dir)), key=repr)
    assert got == want
    assert all(r["updated_at"] == r["valid_from"] for r in got_rows)
    assert len({r["version_id"] for r in got_rows}) == len(got_rows)


def test_daily_refresh_resumes_without_redoing_days(spark, data_root, tmp_path):
    from playstats.plans.context import PlayData
    data = PlayData(spark, os.path.join(data_root, "sf0.001"))
    root = str(tmp_path / "daily")
    first = sorted(tuple(r) for r in refresh.run_daily_refresh(data, root).collect())
    assert [r[0] for r in first] == list(range(1, 15))
    assert [r[1:] for r in first] == [b[1:] for b in replay(os.path.join(data_root, "sf0.001"))[1]]
    again = sorted(tuple(r) for r in refresh.run_daily_refresh(data, root).collect())
    assert again == first
