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
dimu AS (
    SELECT user_id, subscription_type FROM (
        SELECT user_id, subscription_type, row_number() OVER (PARTITION BY user_id
            ORDER BY stream_timestamp DESC NULLS FIRST, event_id DESC, subscription_type DESC NULLS LAST) AS rn
        FROM fact) WHERE rn = 1),
dimt AS (
    SELECT track_id, track_name, artists, album_name, track_genre, explicit FROM (
        SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY n DESC, track_name ASC NULLS LAST,
            artists ASC NULLS LAST, album_name ASC NULLS LAST, track_genre ASC NULLS LAST, explicit ASC NULLS LAST) AS rn
        FROM (SELECT track_id, track_name, artists, album_name, track_genre, explicit, count(*) AS n
              FROM plays GROUP BY ALL)) WHERE rn = 1),
rel AS (
    SELECT 'user_id' AS column_name, 'dim_users' AS parent,
        (SELECT count(*) FROM fact f WHERE f.user_id IS NOT NULL AND f.user_id NOT IN (SELECT user_id FROM dimu WHERE user_id IS NOT NULL)) AS failures
    UNION ALL
    SELECT 'track_id', 'dim_tracks',
        (SELECT count(*) FROM fact f WHERE f.track_id IS NOT NULL AND f.track_id NOT IN (SELECT track_id FROM dimt WHERE track_id IS NOT NULL)))
SELECT column_name, parent, failures, failures = 0 AS passed FROM rel
