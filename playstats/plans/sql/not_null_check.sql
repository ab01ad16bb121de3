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
SELECT 'event_id' AS column_name, count(*) FILTER (WHERE event_id IS NULL) AS failures, count(*) FILTER (WHERE event_id IS NULL) = 0 AS passed FROM fact
UNION ALL
SELECT 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS failures, count(*) FILTER (WHERE user_id IS NULL) = 0 AS passed FROM fact
UNION ALL
SELECT 'track_id' AS column_name, count(*) FILTER (WHERE track_id IS NULL) AS failures, count(*) FILTER (WHERE track_id IS NULL) = 0 AS passed FROM fact
UNION ALL
SELECT 'stream_timestamp' AS column_name, count(*) FILTER (WHERE stream_timestamp IS NULL) AS failures, count(*) FILTER (WHERE stream_timestamp IS NULL) = 0 AS passed FROM fact
UNION ALL
SELECT 'stream_date' AS column_name, count(*) FILTER (WHERE stream_date IS NULL) AS failures, count(*) FILTER (WHERE stream_date IS NULL) = 0 AS passed FROM fact
UNION ALL
SELECT 'device_type' AS column_name, count(*) FILTER (WHERE device_type IS NULL) AS failures, count(*) FILTER (WHERE device_type IS NULL) = 0 AS passed FROM fact
UNION ALL
SELECT 'subscription_type' AS column_name, count(*) FILTER (WHERE subscription_type IS NULL) AS failures, count(*) FILTER (WHERE subscription_type IS NULL) = 0 AS passed FROM fact
UNION ALL
SELECT 'stream_duration_seconds' AS column_name, count(*) FILTER (WHERE stream_duration_seconds IS NULL) AS failures, count(*) FILTER (WHERE stream_duration_seconds IS NULL) = 0 AS passed FROM fact
UNION ALL
SELECT 'skip_flag' AS column_name, count(*) FILTER (WHERE skip_flag IS NULL) AS failures, count(*) FILTER (WHERE skip_flag IS NULL) = 0 AS passed FROM fact
UNION ALL
SELECT 'completed_flag' AS column_name, count(*) FILTER (WHERE completed_flag IS NULL) AS failures, count(*) FILTER (WHERE completed_flag IS NULL) = 0 AS passed FROM fact
