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
collapsed AS (
    SELECT event_id, user_id, max(track_id) AS track_id, max(stream_timestamp) AS stream_timestamp,
        max(stream_duration_seconds) AS dur, max(CASE WHEN skip_flag THEN 1 ELSE 0 END) AS skip,
        max(CASE WHEN completed_flag THEN 1 ELSE 0 END) AS completed
    FROM plays GROUP BY event_id, user_id),
features AS (
    SELECT c.user_id, count(*) AS total_streams, avg(dur) AS avg_stream_duration_seconds, avg(skip) AS skip_rate,
        avg(completed) AS completion_rate, count(DISTINCT c.track_id) AS unique_tracks,
        COALESCE(max(g.unique_genres), 0) AS unique_genres, max(c.stream_timestamp) AS last_stream_timestamp,
        CAST(CAST((SELECT max(stream_timestamp) FROM plays) AS DATE) - CAST(max(c.stream_timestamp) AS DATE) AS BIGINT)
            AS days_since_last_stream
    FROM collapsed c LEFT JOIN (SELECT user_id, count(DISTINCT track_genre) AS unique_genres FROM plays GROUP BY user_id) g
      ON c.user_id = g.user_id
    GROUP BY c.user_id)
SELECT churn, CASE WHEN churn = 0 THEN 'Active' ELSE 'Churn Risk' END AS status, count(*) AS users,
    count(*) / sum(count(*)) OVER () AS share FROM (
    SELECT CAST(CASE WHEN days_since_last_stream >= (SELECT quantile_cont(days_since_last_stream, 0.85) FROM features)
                THEN 1 ELSE 0 END AS INTEGER) AS churn FROM features) GROUP BY churn
