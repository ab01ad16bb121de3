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
)
SELECT column_name, nulls, CAST(row_number() OVER (ORDER BY nulls DESC, ord) AS INTEGER) AS position FROM (
SELECT 0 AS ord, 'event_id' AS column_name, count(*) FILTER (WHERE event_id IS NULL) AS nulls FROM plays
UNION ALL SELECT 1 AS ord, 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS nulls FROM plays
UNION ALL SELECT 2 AS ord, 'track_id' AS column_name, count(*) FILTER (WHERE track_id IS NULL) AS nulls FROM plays
UNION ALL SELECT 3 AS ord, 'track_name' AS column_name, count(*) FILTER (WHERE track_name IS NULL) AS nulls FROM plays
UNION ALL SELECT 4 AS ord, 'artists' AS column_name, count(*) FILTER (WHERE artists IS NULL) AS nulls FROM plays
UNION ALL SELECT 5 AS ord, 'album_name' AS column_name, count(*) FILTER (WHERE album_name IS NULL) AS nulls FROM plays
UNION ALL SELECT 6 AS ord, 'track_genre' AS column_name, count(*) FILTER (WHERE track_genre IS NULL) AS nulls FROM plays
UNION ALL SELECT 7 AS ord, 'stream_timestamp' AS column_name, count(*) FILTER (WHERE stream_timestamp IS NULL) AS nulls FROM plays
UNION ALL SELECT 8 AS ord, 'device_type' AS column_name, count(*) FILTER (WHERE device_type IS NULL) AS nulls FROM plays
UNION ALL SELECT 9 AS ord, 'subscription_type' AS column_name, count(*) FILTER (WHERE subscription_type IS NULL) AS nulls FROM plays
UNION ALL SELECT 10 AS ord, 'stream_duration_seconds' AS column_name, count(*) FILTER (WHERE stream_duration_seconds IS NULL) AS nulls FROM plays
UNION ALL SELECT 11 AS ord, 'skip_flag' AS column_name, count(*) FILTER (WHERE skip_flag IS NULL) AS nulls FROM plays
UNION ALL SELECT 12 AS ord, 'completed_flag' AS column_name, count(*) FILTER (WHERE completed_flag IS NULL) AS nulls FROM plays
UNION ALL SELECT 13 AS ord, 'explicit' AS column_name, count(*) FILTER (WHERE explicit IS NULL) AS nulls FROM plays)
