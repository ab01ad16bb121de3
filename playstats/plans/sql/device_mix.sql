WITH catalog AS (
    SELECT * EXCLUDE (row_index) FROM track_catalog
    WHERE track_id IS NOT NULL AND track_name IS NOT NULL AND artists IS NOT NULL AND album_name IS NOT NULL
),
tracks AS (
    SELECT track_id, track_name, artists, album_name, track_genre, explicit FROM (
        SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY track_name ASC NULLS LAST,
            artists ASC NULLS LAST, album_name ASC NULLS LAST, track_genre ASC NULLS LAST,
            explicit ASC NULLS LAST) AS rn
        FROM catalog) WHERE rn = 1
),
plays AS (
    SELECT e.event_id, e.user_id, e.track_id, t.track_name, t.artists, t.album_name, t.track_genre,
           e.stream_timestamp, e.device_type, e.subscription_type, e.stream_duration_seconds,
           e.skip_flag, e.completed_flag, t.explicit
    FROM listening_events e LEFT JOIN tracks t ON e.track_id = t.track_id
),
fact AS (
    SELECT event_id, user_id, track_id, stream_timestamp, CAST(stream_timestamp AS DATE) AS stream_date,
           device_type, subscription_type, stream_duration_seconds, skip_flag, completed_flag
    FROM listening_events
),
valid AS (SELECT * FROM plays WHERE stream_timestamp IS NOT NULL),
filtered AS (
    SELECT s.selection_id, p.* FROM valid p JOIN filter_selections s
      ON list_contains(s.tiers, p.subscription_type) AND list_contains(s.devices, p.device_type)
     AND (len(s.genres) = 0 OR list_contains(s.genres, p.track_genre))
     AND (s.start_date IS NULL OR s.end_date IS NULL
          OR CAST(p.stream_timestamp AS DATE) BETWEEN s.start_date AND s.end_date)
),
sel_events AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY selection_id, event_id
            ORDER BY stream_timestamp ASC NULLS LAST, user_id ASC NULLS LAST, track_id ASC NULLS LAST, track_name ASC NULLS LAST, artists ASC NULLS LAST, album_name ASC NULLS LAST, track_genre ASC NULLS LAST, device_type ASC NULLS LAST, subscription_type ASC NULLS LAST, stream_duration_seconds ASC NULLS LAST, skip_flag ASC NULLS LAST, completed_flag ASC NULLS LAST, explicit ASC NULLS LAST) AS rn FROM filtered) WHERE rn = 1
)
SELECT selection_id, device_type, n AS streams, n / sum(n) OVER (PARTITION BY selection_id) AS share
FROM (SELECT selection_id, device_type, count(*) AS n FROM sel_events WHERE device_type IS NOT NULL GROUP BY ALL)
