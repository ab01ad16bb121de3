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
SELECT 'event_id' AS column_name, count(CAST(event_id AS DOUBLE)) AS count, avg(CAST(event_id AS DOUBLE)) AS mean, stddev_samp(CAST(event_id AS DOUBLE)) AS std, min(CAST(event_id AS DOUBLE)) AS min,
    quantile_cont(CAST(event_id AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(event_id AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(event_id AS DOUBLE), 0.75) AS q75, max(CAST(event_id AS DOUBLE)) AS max FROM plays
UNION ALL SELECT 'user_id' AS column_name, count(CAST(user_id AS DOUBLE)) AS count, avg(CAST(user_id AS DOUBLE)) AS mean, stddev_samp(CAST(user_id AS DOUBLE)) AS std, min(CAST(user_id AS DOUBLE)) AS min,
    quantile_cont(CAST(user_id AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(user_id AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(user_id AS DOUBLE), 0.75) AS q75, max(CAST(user_id AS DOUBLE)) AS max FROM plays
UNION ALL SELECT 'stream_duration_seconds' AS column_name, count(CAST(stream_duration_seconds AS DOUBLE)) AS count, avg(CAST(stream_duration_seconds AS DOUBLE)) AS mean, stddev_samp(CAST(stream_duration_seconds AS DOUBLE)) AS std, min(CAST(stream_duration_seconds AS DOUBLE)) AS min,
    quantile_cont(CAST(stream_duration_seconds AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(stream_duration_seconds AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(stream_duration_seconds AS DOUBLE), 0.75) AS q75, max(CAST(stream_duration_seconds AS DOUBLE)) AS max FROM plays
UNION ALL SELECT 'stream_timestamp' AS column_name, count(epoch(stream_timestamp)) AS count, avg(epoch(stream_timestamp)) AS mean, CAST(NULL AS DOUBLE) AS std, min(epoch(stream_timestamp)) AS min,
    quantile_cont(epoch(stream_timestamp), 0.25) AS q25, quantile_cont(epoch(stream_timestamp), 0.5) AS q50, quantile_cont(epoch(stream_timestamp), 0.75) AS q75, max(epoch(stream_timestamp)) AS max FROM plays
