"""Recommended tracks: positions, unplayed tracks only, and taste shared within groups of listeners."""

import collections
import os

import numpy as np

from playstats.operators import recommendations
from playstats.plans import warehouse


def test_recommendations_follow_shared_taste(spark, monkeypatch):
    """Made-up listeners in five groups without a common track; one account has played nearly all of its group."""
    monkeypatch.setattr(recommendations, "TRACKS_PER_BLOCK", 100)
    monkeypatch.setattr(recommendations, "USERS_PER_BLOCK", 70)
    draw = np.random.default_rng(5)
    plays = [(5_000_000_000 + group * 1000 + user, f"{group}-{track}", int(draw.integers(1, 4)))
             for group in range(5) for user in range(50) for track in draw.choice(60, 12, replace=False)]
    plays += [(7, f"{group}-{track}", 500) for group in range(5) for track in range(60) if (group, track) > (0, 3)]
    played = collections.defaultdict(set)
    for user, track, _ in plays:
        played[user].add(track)
    taste = spark.createDataFrame(plays, "user_id bigint, track_id string, streams bigint")
    found = collections.defaultdict(list)
    for row in recommendations.recommend_tracks(taste).orderBy("user_id", "position").collect():
        found[row.user_id].append(row)
    assert set(found) == set(played)
    assert {r.track_id for r in found.pop(7)} == {track for _, track, _ in plays} - played[7]
    same = 0
    for user, rows in found.items():
        tracks = [r.track_id for r in rows]
        assert [r.position for r in rows] == list(range(1, 11)) and len(set(tracks)) == 10
        assert not played[user] & set(tracks)
        assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))
        same += sum(int(t.split("-")[0]) == (user - 5_000_000_000) // 1000 for t in tracks)
    assert same >= 0.8 * 10 * len(found)
    assert recommendations.recommend_tracks(taste.where("false")).count() == 0


def test_recommendations_of_all_listeners(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    plays = warehouse.enriched_plays(spark, data_dir).join(warehouse.dedupe_catalog(spark, data_dir).select("track_id"), "track_id")
    pairs = {(r.user_id, r.track_id) for r in plays.select("user_id", "track_id").distinct().collect()}
    offered = {track for _, track in pairs}
    found = warehouse.track_recommendations(spark, data_dir)
    assert found.columns == ["user_id", "position", "track_id", "score"]
    rows = [(r.user_id, r.track_id) for r in found.collect()]
    assert len(set(rows)) == len(rows) and not pairs & set(rows) and {t for _, t in rows} <= offered
    played = collections.Counter(user for user, _ in pairs)
    assert collections.Counter(user for user, _ in rows) == {
        user: min(10, len(offered) - n) for user, n in played.items() if n < len(offered)}
