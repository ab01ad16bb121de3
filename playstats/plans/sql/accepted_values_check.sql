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
SELECT 'subscription_type' AS column_name, subscription_type AS value, count(*) AS rows FROM fact
WHERE subscription_type IS NOT NULL AND subscription_type NOT IN ('Free', 'Premium') GROUP BY subscription_type
UNION ALL
SELECT 'device_type', device_type, count(*) FROM fact
WHERE device_type IS NOT NULL AND device_type NOT IN ('Desktop', 'Mobile', 'Smart Speaker', 'Tablet') GROUP BY device_type
