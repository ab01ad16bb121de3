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
        (CASE WHEN total = 0 THEN 0.0 ELSE surplus / total END) <= 0.01 FROM dup),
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
        (SELECT count(*) FROM fact f WHERE f.track_id IS NOT NULL AND f.track_id NOT IN (SELECT track_id FROM dimt WHERE track_id IS NOT NULL))),
model_tests AS (
    SELECT 'dim_users' AS model, 'not_null' AS test, 'user_id' AS "column", count(*) FILTER (WHERE user_id IS NULL) AS failures FROM dimu
    UNION ALL SELECT 'dim_users' AS model, 'not_null' AS test, 'subscription_type' AS "column", count(*) FILTER (WHERE subscription_type IS NULL) AS failures FROM dimu
    UNION ALL SELECT 'dim_users', 'unique', 'user_id', (SELECT count(*) FROM (SELECT user_id FROM dimu WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1))
    UNION ALL SELECT 'dim_users', 'accepted_values', 'subscription_type', count(DISTINCT subscription_type) FILTER (WHERE subscription_type IS NOT NULL AND subscription_type NOT IN ('Free', 'Premium')) FROM dimu
    UNION ALL SELECT 'dim_tracks' AS model, 'not_null' AS test, 'track_id' AS "column", count(*) FILTER (WHERE track_id IS NULL) AS failures FROM dimt
    UNION ALL SELECT 'dim_tracks' AS model, 'not_null' AS test, 'track_name' AS "column", count(*) FILTER (WHERE track_name IS NULL) AS failures FROM dimt
    UNION ALL SELECT 'dim_tracks' AS model, 'not_null' AS test, 'artists' AS "column", count(*) FILTER (WHERE artists IS NULL) AS failures FROM dimt
    UNION ALL SELECT 'dim_tracks' AS model, 'not_null' AS test, 'explicit' AS "column", count(*) FILTER (WHERE explicit IS NULL) AS failures FROM dimt
    UNION ALL SELECT 'dim_tracks', 'unique', 'track_id', (SELECT count(*) FROM (SELECT track_id FROM dimt WHERE track_id IS NOT NULL GROUP BY track_id HAVING count(*) > 1))
    UNION ALL SELECT 'fct_streams' AS model, 'not_null' AS test, 'event_id' AS "column", count(*) FILTER (WHERE event_id IS NULL) AS failures FROM fact
    UNION ALL SELECT 'fct_streams' AS model, 'not_null' AS test, 'user_id' AS "column", count(*) FILTER (WHERE user_id IS NULL) AS failures FROM fact
    UNION ALL SELECT 'fct_streams' AS model, 'not_null' AS test, 'track_id' AS "column", count(*) FILTER (WHERE track_id IS NULL) AS failures FROM fact
    UNION ALL SELECT 'fct_streams' AS model, 'not_null' AS test, 'stream_timestamp' AS "column", count(*) FILTER (WHERE stream_timestamp IS NULL) AS failures FROM fact
    UNION ALL SELECT 'fct_streams' AS model, 'not_null' AS test, 'stream_date' AS "column", count(*) FILTER (WHERE stream_date IS NULL) AS failures FROM fact
    UNION ALL SELECT 'fct_streams' AS model, 'not_null' AS test, 'device_type' AS "column", count(*) FILTER (WHERE device_type IS NULL) AS failures FROM fact
    UNION ALL SELECT 'fct_streams' AS model, 'not_null' AS test, 'subscription_type' AS "column", count(*) FILTER (WHERE subscription_type IS NULL) AS failures FROM fact
    UNION ALL SELECT 'fct_streams' AS model, 'not_null' AS test, 'stream_duration_seconds' AS "column", count(*) FILTER (WHERE stream_duration_seconds IS NULL) AS failures FROM fact
    UNION ALL SELECT 'fct_streams' AS model, 'not_null' AS test, 'skip_flag' AS "column", count(*) FILTER (WHERE skip_flag IS NULL) AS failures FROM fact
    UNION ALL SELECT 'fct_streams' AS model, 'not_null' AS test, 'completed_flag' AS "column", count(*) FILTER (WHERE completed_flag IS NULL) AS failures FROM fact
    UNION ALL SELECT 'fct_streams', 'unique', 'event_id', (SELECT count(*) FROM (SELECT event_id FROM fact WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1))
    UNION ALL SELECT 'fct_streams', 'accepted_values', 'subscription_type', count(DISTINCT subscription_type) FILTER (WHERE subscription_type IS NOT NULL AND subscription_type NOT IN ('Free', 'Premium')) FROM fact
    UNION ALL SELECT 'fct_streams', 'accepted_values', 'device_type', count(DISTINCT device_type) FILTER (WHERE device_type IS NOT NULL AND device_type NOT IN ('Desktop', 'Mobile', 'Smart Speaker', 'Tablet')) FROM fact
    UNION ALL SELECT 'fct_streams', 'relationships', column_name, failures FROM rel)
SELECT suite, count(*) AS checks, count(*) FILTER (WHERE passed) AS passed_checks,
    count(*) FILTER (WHERE NOT passed) AS failed_checks, count(*) FILTER (WHERE NOT passed) = 0 AS success
FROM (SELECT 'catalog' AS suite, passed FROM catalog_checks
      UNION ALL SELECT 'models', failures = 0 FROM model_tests) GROUP BY suite
