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
ppu AS (SELECT user_id, count(*) AS plays FROM plays GROUP BY user_id),
b AS (
    SELECT CASE WHEN min(plays) = max(plays) THEN min(plays) - 0.5 ELSE min(plays) END AS lo,
           CASE WHEN min(plays) = max(plays) THEN max(plays) + 0.5 ELSE max(plays) END AS hi FROM ppu)
SELECT CAST(g.bin AS INTEGER) AS bin, b.lo + (g.bin - 1) * (b.hi - b.lo) / 30 AS lower, b.lo + g.bin * (b.hi - b.lo) / 30 AS upper,
    CAST(COALESCE(c.users, 0) AS BIGINT) AS users
FROM range(1, 31) g(bin) CROSS JOIN b
LEFT JOIN (SELECT least(30, CAST(floor((p.plays - b.lo) * 30 / (b.hi - b.lo)) AS BIGINT) + 1) AS bin, count(*) AS users
           FROM ppu p CROSS JOIN b GROUP BY 1) c ON g.bin = c.bin
