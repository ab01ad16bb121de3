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
valid AS (SELECT * FROM plays WHERE stream_timestamp IS NOT NULL),
filtered AS (
    SELECT s.selection_id, p.* FROM valid p JOIN filter_selections s
      ON list_contains(s.tiers, p.subscription_type) AND list_contains(s.devices, p.device_type)
     AND (len(s.genres) = 0 OR list_contains(s.genres, p.track_genre))
     AND (s.start_date IS NULL OR s.end_date IS NULL
          OR CAST(p.stream_timestamp AS DATE) BETWEEN s.start_date AND s.end_date)
),
sel_events AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY selection_id, event_id
            ORDER BY stream_timestamp ASC NULLS LAST, user_id ASC NULLS LAST, track_id ASC NULLS LAST, track_name ASC NULLS LAST, artists ASC NULLS LAST, album_name ASC NULLS LAST, track_genre ASC NULLS LAST, device_type ASC NULLS LAST, subscription_type ASC NULLS LAST, stream_duration_seconds ASC NULLS LAST, skip_flag ASC NULLS LAST, completed_flag ASC NULLS LAST, explicit ASC NULLS LAST) AS rn FROM filtered) WHERE rn = 1
),
sel_genres AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY selection_id, event_id, track_genre
            ORDER BY stream_timestamp DESC NULLS LAST, user_id ASC NULLS LAST, track_id ASC NULLS LAST, track_name ASC NULLS LAST, artists ASC NULLS LAST, album_name ASC NULLS LAST, device_type ASC NULLS LAST, subscription_type ASC NULLS LAST, stream_duration_seconds ASC NULLS LAST, skip_flag ASC NULLS LAST, completed_flag ASC NULLS LAST, explicit ASC NULLS LAST) AS rn FROM filtered) WHERE rn = 1
),
gc AS (
    SELECT selection_id, track_genre, avg(CAST(completed_flag AS DOUBLE)) AS completion_rate,
        count(DISTINCT event_id) AS streams
    FROM sel_genres WHERE track_genre IS NOT NULL GROUP BY selection_id, track_genre),
kpis AS (
    SELECT selection_id, count(DISTINCT event_id) AS total_streams, count(DISTINCT user_id) AS unique_users,
        avg(stream_duration_seconds) AS avg_stream_duration,
        avg(CAST(completed_flag AS DOUBLE)) AS completion_rate, avg(CAST(skip_flag AS DOUBLE)) AS skip_rate
    FROM sel_events GROUP BY selection_id),
dev AS (
    SELECT c.selection_id, c.device_type AS top_device, CASE WHEN t.e = 0 THEN 0.0 ELSE c.n / t.e END AS share
    FROM (SELECT selection_id, device_type, n, row_number() OVER (PARTITION BY selection_id ORDER BY n DESC, device_type) AS rn
          FROM (SELECT selection_id, device_type, count(*) AS n FROM sel_events WHERE device_type IS NOT NULL GROUP BY ALL)) c
    JOIN (SELECT selection_id, count(DISTINCT event_id) AS e FROM sel_events GROUP BY selection_id) t
      ON c.selection_id = t.selection_id WHERE c.rn = 1),
tiers AS (
    SELECT selection_id, CASE WHEN free_avg <> 0 THEN (premium_avg - free_avg) / free_avg END AS difference
    FROM (SELECT selection_id,
              avg(CASE WHEN subscription_type = 'Premium' THEN stream_duration_seconds END) AS premium_avg,
              avg(CASE WHEN subscription_type = 'Free' THEN stream_duration_seconds END) AS free_avg
          FROM sel_events GROUP BY selection_id)),
q AS (
    SELECT g.*, g.streams >= greatest(100, CAST(floor(0.001 * k.total_streams) AS BIGINT)) AS qualified
    FROM gc g JOIN kpis k ON g.selection_id = k.selection_id),
best AS (
    SELECT selection_id, track_genre, completion_rate FROM (
        SELECT *, row_number() OVER (PARTITION BY selection_id ORDER BY completion_rate DESC NULLS LAST, track_genre) AS rn
        FROM q WHERE qualified OR NOT (SELECT bool_or(q2.qualified) FROM q q2 WHERE q2.selection_id = q.selection_id))
    WHERE rn = 1)
SELECT k.selection_id, k.total_streams, k.unique_users, k.avg_stream_duration, k.completion_rate, k.skip_rate,
    d.top_device, d.share, t.difference,
    CASE WHEN t.difference >= 0 THEN 'longer' WHEN t.difference < 0 THEN 'shorter' END AS direction,
    b.track_genre AS best_genre, b.completion_rate AS best_genre_completion
FROM kpis k LEFT JOIN dev d ON k.selection_id = d.selection_id LEFT JOIN tiers t ON k.selection_id = t.selection_id
LEFT JOIN best b ON k.selection_id = b.selection_id
