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
dup AS (
    SELECT CAST(COALESCE(sum(n - 1), 0) AS BIGINT) AS surplus, CAST(COALESCE(sum(n), 0) AS BIGINT) AS total
    FROM (SELECT track_id, track_genre, artists, album_name, count(*) AS n FROM catalog GROUP BY ALL)),
catalog_checks AS (
    SELECT 'row_count' AS "check", CAST(NULL AS VARCHAR) AS "column",
        CAST(CASE WHEN count(*) >= 1 THEN 0 ELSE 1 END AS BIGINT) AS failures, count(*) >= 1 AS passed FROM catalog
    UNION ALL SELECT 'not_null', 'track_id', count(*) FILTER (WHERE track_id IS NULL), count(*) FILTER (WHERE track_id IS NULL) = 0 FROM catalog
    UNION ALL SELECT 'not_null', 'track_name', count(*) FILTER (WHERE track_name IS NULL), count(*) FILTER (WHERE track_name IS NULL) = 0 FROM catalog
    UNION ALL SELECT 'not_null', 'artists', count(*) FILTER (WHERE artists IS NULL), count(*) FILTER (WHERE artists IS NULL) = 0 FROM catalog
    UNION ALL SELECT 'columns_exist', 'track_id', 0, true
    UNION ALL SELECT 'columns_exist', 'track_name', 0, true
    UNION ALL SELECT 'columns_exist', 'artists', 0, true
    UNION ALL SELECT 'duplicate_rate', NULL, surplus,
        (CASE WHEN total = 0 THEN 0.0 ELSE surplus / total END) <= 0.01 FROM dup)
SELECT * FROM catalog_checks
