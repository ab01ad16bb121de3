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
SELECT 1 AS position, 'event_id' AS column_name, 'bigint' AS data_type, count(event_id) AS non_null, count(*) AS rows FROM plays
UNION ALL
SELECT 2 AS position, 'user_id' AS column_name, 'bigint' AS data_type, count(user_id) AS non_null, count(*) AS rows FROM plays
UNION ALL
SELECT 3 AS position, 'track_id' AS column_name, 'string' AS data_type, count(track_id) AS non_null, count(*) AS rows FROM plays
UNION ALL
SELECT 4 AS position, 'track_name' AS column_name, 'string' AS data_type, count(track_name) AS non_null, count(*) AS rows FROM plays
UNION ALL
SELECT 5 AS position, 'artists' AS column_name, 'string' AS data_type, count(artists) AS non_null, count(*) AS rows FROM plays
UNION ALL
SELECT 6 AS position, 'album_name' AS column_name, 'string' AS data_type, count(album_name) AS non_null, count(*) AS rows FROM plays
UNION ALL
SELECT 7 AS position, 'track_genre' AS column_name, 'string' AS data_type, count(track_genre) AS non_null, count(*) AS rows FROM plays
UNION ALL
SELECT 8 AS position, 'stream_timestamp' AS column_name, 'timestamp_ntz' AS data_type, count(stream_timestamp) AS non_null, count(*) AS rows FROM plays
UNION ALL
SELECT 9 AS position, 'device_type' AS column_name, 'string' AS data_type, count(device_type) AS non_null, count(*) AS rows FROM plays
UNION ALL
SELECT 10 AS position, 'subscription_type' AS column_name, 'string' AS data_type, count(subscription_type) AS non_null, count(*) AS rows FROM plays
UNION ALL
SELECT 11 AS position, 'stream_duration_seconds' AS column_name, 'bigint' AS data_type, count(stream_duration_seconds) AS non_null, count(*) AS rows FROM plays
UNION ALL
SELECT 12 AS position, 'skip_flag' AS column_name, 'boolean' AS data_type, count(skip_flag) AS non_null, count(*) AS rows FROM plays
UNION ALL
SELECT 13 AS position, 'completed_flag' AS column_name, 'boolean' AS data_type, count(completed_flag) AS non_null, count(*) AS rows FROM plays
UNION ALL
SELECT 14 AS position, 'explicit' AS column_name, 'boolean' AS data_type, count(explicit) AS non_null, count(*) AS rows FROM plays
