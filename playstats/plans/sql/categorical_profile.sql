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
SELECT 'track_id' AS column_name, (SELECT count(track_id) FROM plays) AS count, (SELECT count(DISTINCT track_id) FROM plays) AS "unique",
    (SELECT track_id FROM plays WHERE track_id IS NOT NULL GROUP BY track_id ORDER BY count(*) DESC, track_id LIMIT 1) AS top,
    COALESCE((SELECT count(*) FROM plays WHERE track_id IS NOT NULL GROUP BY track_id ORDER BY count(*) DESC LIMIT 1), 0) AS freq
UNION ALL SELECT 'track_name' AS column_name, (SELECT count(track_name) FROM plays) AS count, (SELECT count(DISTINCT track_name) FROM plays) AS "unique",
    (SELECT track_name FROM plays WHERE track_name IS NOT NULL GROUP BY track_name ORDER BY count(*) DESC, track_name LIMIT 1) AS top,
    COALESCE((SELECT count(*) FROM plays WHERE track_name IS NOT NULL GROUP BY track_name ORDER BY count(*) DESC LIMIT 1), 0) AS freq
UNION ALL SELECT 'artists' AS column_name, (SELECT count(artists) FROM plays) AS count, (SELECT count(DISTINCT artists) FROM plays) AS "unique",
    (SELECT artists FROM plays WHERE artists IS NOT NULL GROUP BY artists ORDER BY count(*) DESC, artists LIMIT 1) AS top,
    COALESCE((SELECT count(*) FROM plays WHERE artists IS NOT NULL GROUP BY artists ORDER BY count(*) DESC LIMIT 1), 0) AS freq
UNION ALL SELECT 'album_name' AS column_name, (SELECT count(album_name) FROM plays) AS count, (SELECT count(DISTINCT album_name) FROM plays) AS "unique",
    (SELECT album_name FROM plays WHERE album_name IS NOT NULL GROUP BY album_name ORDER BY count(*) DESC, album_name LIMIT 1) AS top,
    COALESCE((SELECT count(*) FROM plays WHERE album_name IS NOT NULL GROUP BY album_name ORDER BY count(*) DESC LIMIT 1), 0) AS freq
UNION ALL SELECT 'track_genre' AS column_name, (SELECT count(track_genre) FROM plays) AS count, (SELECT count(DISTINCT track_genre) FROM plays) AS "unique",
    (SELECT track_genre FROM plays WHERE track_genre IS NOT NULL GROUP BY track_genre ORDER BY count(*) DESC, track_genre LIMIT 1) AS top,
    COALESCE((SELECT count(*) FROM plays WHERE track_genre IS NOT NULL GROUP BY track_genre ORDER BY count(*) DESC LIMIT 1), 0) AS freq
UNION ALL SELECT 'device_type' AS column_name, (SELECT count(device_type) FROM plays) AS count, (SELECT count(DISTINCT device_type) FROM plays) AS "unique",
    (SELECT device_type FROM plays WHERE device_type IS NOT NULL GROUP BY device_type ORDER BY count(*) DESC, device_type LIMIT 1) AS top,
    COALESCE((SELECT count(*) FROM plays WHERE device_type IS NOT NULL GROUP BY device_type ORDER BY count(*) DESC LIMIT 1), 0) AS freq
UNION ALL SELECT 'subscription_type' AS column_name, (SELECT count(subscription_type) FROM plays) AS count, (SELECT count(DISTINCT subscription_type) FROM plays) AS "unique",
    (SELECT subscription_type FROM plays WHERE subscription_type IS NOT NULL GROUP BY subscription_type ORDER BY count(*) DESC, subscription_type LIMIT 1) AS top,
    COALESCE((SELECT count(*) FROM plays WHERE subscription_type IS NOT NULL GROUP BY subscription_type ORDER BY count(*) DESC LIMIT 1), 0) AS freq
