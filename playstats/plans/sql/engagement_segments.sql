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
ppu AS (SELECT user_id, count(*) AS plays FROM plays GROUP BY user_id)
SELECT s.segment, s.position, COALESCE(c.users, 0) AS users FROM (
    SELECT * FROM (VALUES ('Light', 1), ('Moderate', 2), ('Heavy', 3), ('Power', 4)) v(segment, position)) s
LEFT JOIN (SELECT CASE WHEN plays > 0 AND plays <= 100 THEN 'Light' WHEN plays > 100 AND plays <= 200 THEN 'Moderate'
                       WHEN plays > 200 AND plays <= 400 THEN 'Heavy' WHEN plays > 400 AND plays <= 100000 THEN 'Power' END AS segment,
                  count(*) AS users FROM ppu GROUP BY 1) c ON s.segment = c.segment
