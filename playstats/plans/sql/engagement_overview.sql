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
fav AS (
    SELECT user_id, device_type AS favorite_device, n AS plays FROM (
        SELECT user_id, device_type, n, row_number() OVER (PARTITION BY user_id
            ORDER BY n DESC, device_type ASC NULLS LAST) AS rn
        FROM (SELECT user_id, device_type, count(*) AS n FROM fact GROUP BY user_id, device_type))
    WHERE rn = 1),
agg AS (
    SELECT user_id, subscription_type, count(*) AS total_streams,
    CASE WHEN count(f.stream_duration_seconds) > 0 THEN ((2 * (sum(f.stream_duration_seconds)) * 100 + (count(f.stream_duration_seconds))) // (2 * (count(f.stream_duration_seconds)))) / 100 END AS avg_stream_duration_seconds,
    CASE WHEN count(*) > 0 THEN ((2 * (sum(CASE WHEN f.completed_flag THEN 1 ELSE 0 END)) * 10000 + (count(*))) // (2 * (count(*)))) / 10000 END AS completion_rate,
    CASE WHEN count(*) > 0 THEN ((2 * (sum(CASE WHEN f.skip_flag THEN 1 ELSE 0 END)) * 10000 + (count(*))) // (2 * (count(*)))) / 10000 END AS skip_rate,
        CAST(max(stream_date) - min(stream_date) AS BIGINT) AS active_days
    FROM fact f GROUP BY user_id, subscription_type)
SELECT avg(total_streams) AS avg_streams_per_user, avg(completion_rate) * 100 AS avg_completion_pct,
    avg(skip_rate) * 100 AS avg_skip_pct, avg(active_days) AS avg_active_days FROM agg
