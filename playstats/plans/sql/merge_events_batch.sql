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
sel AS (
    SELECT event_id, user_id, track_id, ts AS stream_timestamp, CAST(ts AS DATE) AS stream_date, device_type,
        subscription_type, stream_duration_seconds, skip_flag, completed_flag FROM (
        SELECT *, make_timestamp(stream_timestamp) AS ts FROM event_increments WHERE batch_id = 1)
    WHERE ts > (SELECT max(stream_timestamp) FROM listening_events)),
red AS (
    SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY event_id
        ORDER BY stream_timestamp DESC NULLS LAST, user_id DESC NULLS LAST, track_id DESC NULLS LAST, stream_date DESC NULLS LAST, device_type DESC NULLS LAST, subscription_type DESC NULLS LAST, stream_duration_seconds DESC NULLS LAST, skip_flag DESC NULLS LAST, completed_flag DESC NULLS LAST) AS rn FROM sel) WHERE rn = 1)
SELECT * FROM fact WHERE event_id NOT IN (SELECT event_id FROM red)
UNION ALL SELECT * FROM red
