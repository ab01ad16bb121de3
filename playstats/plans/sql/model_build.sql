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
              FROM plays GROUP BY ALL)) WHERE rn = 1)
SELECT 'stage_catalog' AS model, count(*) AS row_count FROM catalog
UNION ALL SELECT 'stage_events' AS model, count(*) AS row_count FROM listening_events
UNION ALL SELECT 'dedupe_catalog' AS model, count(*) AS row_count FROM tracks
UNION ALL SELECT 'enriched_plays' AS model, count(*) AS row_count FROM plays
UNION ALL SELECT 'fact_streams_full' AS model, count(*) AS row_count FROM fact
UNION ALL SELECT 'dim_users' AS model, count(*) AS row_count FROM dimu
UNION ALL SELECT 'dim_tracks' AS model, count(*) AS row_count FROM dimt
UNION ALL SELECT 'dim_dates' AS model, count(*) AS row_count FROM (SELECT DISTINCT stream_date FROM fact)
UNION ALL SELECT 'streaming_kpis' AS model, count(*) AS row_count FROM (SELECT 1)
UNION ALL SELECT 'artist_performance' AS model, count(*) AS row_count FROM (SELECT DISTINCT t.artists FROM fact f LEFT JOIN tracks t ON f.track_id = t.track_id)
UNION ALL SELECT 'genre_performance' AS model, count(*) AS row_count FROM (SELECT DISTINCT t.track_genre FROM fact f LEFT JOIN tracks t ON f.track_id = t.track_id)
UNION ALL SELECT 'subscription_performance' AS model, count(*) AS row_count FROM (SELECT DISTINCT subscription_type FROM fact)
UNION ALL SELECT 'track_popularity' AS model, count(*) AS row_count FROM (SELECT DISTINCT track_id FROM fact)
UNION ALL SELECT 'user_engagement' AS model, count(*) AS row_count FROM (SELECT DISTINCT user_id, subscription_type FROM fact)
