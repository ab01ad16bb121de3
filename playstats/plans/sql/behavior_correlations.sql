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
ub AS (
    SELECT user_id, count(DISTINCT event_id) AS total_streams, avg(stream_duration_seconds) AS avg_duration,
        avg(CAST(skip_flag AS DOUBLE)) AS skip_rate, avg(CAST(completed_flag AS DOUBLE)) AS completion_rate,
        count(DISTINCT track_id) AS unique_tracks
    FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY stream_timestamp ASC NULLS LAST, user_id ASC NULLS LAST, track_id ASC NULLS LAST, track_name ASC NULLS LAST, artists ASC NULLS LAST, album_name ASC NULLS LAST, track_genre ASC NULLS LAST, device_type ASC NULLS LAST, subscription_type ASC NULLS LAST, stream_duration_seconds ASC NULLS LAST, skip_flag ASC NULLS LAST, completed_flag ASC NULLS LAST, explicit ASC NULLS LAST) AS rn FROM valid)
    WHERE rn = 1 GROUP BY user_id)
SELECT 'total_streams' AS feature_x, 'total_streams' AS feature_y,
    CASE WHEN count(total_streams) FILTER (WHERE total_streams IS NOT NULL) >= 2 AND var_samp(total_streams) FILTER (WHERE total_streams IS NOT NULL) > 0
          AND var_samp(total_streams) FILTER (WHERE total_streams IS NOT NULL) > 0 AND NOT isnan(corr(CAST(total_streams AS DOUBLE), CAST(total_streams AS DOUBLE)))
         THEN round_even(greatest(-1.0, least(1.0, corr(CAST(total_streams AS DOUBLE), CAST(total_streams AS DOUBLE)))), 2) END AS correlation FROM ub
UNION ALL SELECT 'total_streams' AS feature_x, 'avg_duration' AS feature_y,
    CASE WHEN count(total_streams) FILTER (WHERE avg_duration IS NOT NULL) >= 2 AND var_samp(total_streams) FILTER (WHERE avg_duration IS NOT NULL) > 0
          AND var_samp(avg_duration) FILTER (WHERE total_streams IS NOT NULL) > 0 AND NOT isnan(corr(CAST(total_streams AS DOUBLE), CAST(avg_duration AS DOUBLE)))
         THEN round_even(greatest(-1.0, least(1.0, corr(CAST(total_streams AS DOUBLE), CAST(avg_duration AS DOUBLE)))), 2) END AS correlation FROM ub
UNION ALL SELECT 'total_streams' AS feature_x, 'skip_rate' AS feature_y,
    CASE WHEN count(total_streams) FILTER (WHERE skip_rate IS NOT NULL) >= 2 AND var_samp(total_streams) FILTER (WHERE skip_rate IS NOT NULL) > 0
          AND var_samp(skip_rate) FILTER (WHERE total_streams IS NOT NULL) > 0 AND NOT isnan(corr(CAST(total_streams AS DOUBLE), CAST(skip_rate AS DOUBLE)))
         THEN round_even(greatest(-1.0, least(1.0, corr(CAST(total_streams AS DOUBLE), CAST(skip_rate AS DOUBLE)))), 2) END AS correlation FROM ub
UNION ALL SELECT 'total_streams' AS feature_x, 'completion_rate' AS feature_y,
    CASE WHEN count(total_streams) FILTER (WHERE completion_rate IS NOT NULL) >= 2 AND var_samp(total_streams) FILTER (WHERE completion_rate IS NOT NULL) > 0
          AND var_samp(completion_rate) FILTER (WHERE total_streams IS NOT NULL) > 0 AND NOT isnan(corr(CAST(total_streams AS DOUBLE), CAST(completion_rate AS DOUBLE)))
         THEN round_even(greatest(-1.0, least(1.0, corr(CAST(total_streams AS DOUBLE), CAST(completion_rate AS DOUBLE)))), 2) END AS correlation FROM ub
UNION ALL SELECT 'total_streams' AS feature_x, 'unique_tracks' AS feature_y,
    CASE WHEN count(total_streams) FILTER (WHERE unique_tracks IS NOT NULL) >= 2 AND var_samp(total_streams) FILTER (WHERE unique_tracks IS NOT NULL) > 0
          AND var_samp(unique_tracks) FILTER (WHERE total_streams IS NOT NULL) > 0 AND NOT isnan(corr(CAST(total_streams AS DOUBLE), CAST(unique_tracks AS DOUBLE)))
         THEN round_even(greatest(-1.0, least(1.0, corr(CAST(total_streams AS DOUBLE), CAST(unique_tracks AS DOUBLE)))), 2) END AS correlation FROM ub
UNION ALL SELECT 'avg_duration' AS feature_x, 'total_streams' AS feature_y,
    CASE WHEN count(avg_duration) FILTER (WHERE total_streams IS NOT NULL) >= 2 AND var_samp(avg_duration) FILTER (WHERE total_streams IS NOT NULL) > 0
          AND var_samp(total_streams) FILTER (WHERE avg_duration IS NOT NULL) > 0 AND NOT isnan(corr(CAST(avg_duration AS DOUBLE), CAST(total_streams AS DOUBLE)))
         THEN round_even(greatest(-1.0, least(1.0, corr(CAST(avg_duration AS DOUBLE), CAST(total_streams AS DOUBLE)))), 2) END AS correlation FROM ub
UNION ALL SELECT 'avg_duration' AS feature_x, 'avg_duration' AS feature_y,
    CASE WHEN count(avg_duration) FILTER (WHERE avg_duration IS NOT NULL) >= 2 AND var_samp(avg_duration) FILTER (WHERE avg_duration IS NOT NULL) > 0
          AND var_samp(avg_duration) FILTER (WHERE avg_duration IS NOT NULL) > 0 AND NOT isnan(corr(CAST(avg_duration AS DOUBLE), CAST(avg_duration AS DOUBLE)))
         THEN round_even(greatest(-1.0, least(1.0, corr(CAST(avg_duration AS DOUBLE), CAST(avg_duration AS DOUBLE)))), 2) END AS correlation FROM ub
UNION ALL SELECT 'avg_duration' AS feature_x, 'skip_rate' AS feature_y,
    CASE WHEN count(avg_duration) FILTER (WHERE skip_rate IS NOT NULL) >= 2 AND var_samp(avg_duration) FILTER (WHERE skip_rate IS NOT NULL) > 0
          AND var_samp(skip_rate) FILTER (WHERE avg_duration IS NOT NULL) > 0 AND NOT isnan(corr(CAST(avg_duration AS DOUBLE), CAST(skip_rate AS DOUBLE)))
         THEN round_even(greatest(-1.0, least(1.0, corr(CAST(avg_duration AS DOUBLE), CAST(skip_rate AS DOUBLE)))), 2) END AS correlation FROM ub
UNION ALL SELECT 'avg_duration' AS feature_x, 'completion_rate' AS feature_y,
    CASE WHEN count(avg_duration) FILTER (WHERE completion_rate IS NOT NULL) >= 2 AND var_samp(avg_duration) FILTER (WHERE completion_rate IS NOT NULL) > 0
          AND var_samp(completion_rate) FILTER (WHERE avg_duration IS NOT NULL) > 0 AND NOT isnan(corr(CAST(avg_duration AS DOUBLE), CAST(completion_rate AS DOUBLE)))
         THEN round_even(greatest(-1.0, least(1.0, corr(CAST(avg_duration AS DOUBLE), CAST(completion_rate AS DOUBLE)))), 2) END AS correlation FROM ub
UNION ALL SELECT 'avg_duration' AS feature_x, 'unique_tracks' AS feature_y,
    CASE WHEN count(avg_duration) FILTER (WHERE unique_tracks IS NOT NULL) >= 2 AND var_samp(avg_duration) FILTER (WHERE unique_tracks IS NOT NULL) > 0
          AND var_samp(unique_tracks) FILTER (WHERE avg_duration IS NOT NULL) > 0 AND NOT isnan(corr(CAST(avg_duration AS DOUBLE), CAST(unique_tracks AS DOUBLE)))
         THEN round_even(greatest(-1.0, least(1.0, corr(CAST(avg_duration AS DOUBLE), CAST(unique_tracks AS DOUBLE)))), 2) END AS correlation FROM ub
UNION ALL SELECT 'skip_rate' AS feature_x, 'total_streams' AS feature_y,
    CASE WHEN count(skip_rate) FILTER (WHERE total_streams IS NOT NULL) >= 2 AND var_samp(skip_rate) FILTER (WHERE total_streams IS NOT NULL) > 0
          AND var_samp(total_streams) FILTER (WHERE skip_rate IS NOT NULL) > 0 AND NOT isnan(corr(CAST(skip_rate AS DOUBLE), CAST(total_streams AS DOUBLE)))
         THEN round_even(greatest(-1.0, least(1.0, corr(CAST(skip_rate AS DOUBLE), CAST(total_streams AS DOUBLE)))), 2) END AS correlation FROM ub
UNION ALL SELECT 'skip_rate' AS feature_x, 'avg_duration' AS feature_y,
    CASE WHEN count(skip_rate) FILTER (WHERE avg_duration IS NOT NULL) >= 2 AND var_samp(skip_rate) FILTER (WHERE avg_duration IS NOT NULL) > 0
          AND var_samp(avg_duration) FILTER (WHERE skip_rate IS NOT NULL) > 0 AND NOT isnan(corr(CAST(skip_rate AS DOUBLE), CAST(avg_duration AS DOUBLE)))
         THEN round_even(greatest(-1.0, least(1.0, corr(CAST(skip_rate AS DOUBLE), CAST(avg_duration AS DOUBLE)))), 2) END AS correlation FROM ub
UNION ALL SELECT 'skip_rate' AS feature_x, 'skip_rate' AS feature_y,
    CASE WHEN count(skip_rate) FILTER (WHERE skip_rate IS NOT NULL) >= 2 AND var_samp(skip_rate) FILTER (WHERE skip_rate IS NOT NULL) > 0
          AND var_samp(skip_rate) FILTER (WHERE skip_rate IS NOT NULL) > 0 AND NOT isnan(corr(CAST(skip_rate AS DOUBLE), CAST(skip_rate AS DOUBLE)))
         THEN round_even(greatest(-1.0, least(1.0, corr(CAST(skip_rate AS DOUBLE), CAST(skip_rate AS DOUBLE)))), 2) END AS correlation FROM ub
UNION ALL SELECT 'skip_rate' AS feature_x, 'completion_rate' AS feature_y,
    CASE WHEN count(skip_rate) FILTER (WHERE completion_rate IS NOT NULL) >= 2 AND var_samp(skip_rate) FILTER (WHERE completion_rate IS NOT NULL) > 0
          AND var_samp(completion_rate) FILTER (WHERE skip_rate IS NOT NULL) > 0 AND NOT isnan(corr(CAST(skip_rate AS DOUBLE), CAST(completion_rate AS DOUBLE)))
         THEN round_even(greatest(-1.0, least(1.0, corr(CAST(skip_rate AS DOUBLE), CAST(completion_rate AS DOUBLE)))), 2) END AS correlation FROM ub
UNION ALL SELECT 'skip_rate' AS feature_x, 'unique_tracks' AS feature_y,
    CASE WHEN count(skip_rate) FILTER (WHERE unique_tracks IS NOT NULL) >= 2 AND var_samp(skip_rate) FILTER (WHERE unique_tracks IS NOT NULL) > 0
          AND var_samp(unique_tracks) FILTER (WHERE skip_rate IS NOT NULL) > 0 AND NOT isnan(corr(CAST(skip_rate AS DOUBLE), CAST(unique_tracks AS DOUBLE)))
         THEN round_even(greatest(-1.0, least(1.0, corr(CAST(skip_rate AS DOUBLE), CAST(unique_tracks AS DOUBLE)))), 2) END AS correlation FROM ub
UNION ALL SELECT 'completion_rate' AS feature_x, 'total_streams' AS feature_y,
    CASE WHEN count(completion_rate) FILTER (WHERE total_streams IS NOT NULL) >= 2 AND var_samp(completion_rate) FILTER (WHERE total_streams IS NOT NULL) > 0
          AND var_samp(total_streams) FILTER (WHERE completion_rate IS NOT NULL) > 0 AND NOT isnan(corr(CAST(completion_rate AS DOUBLE), CAST(total_streams AS DOUBLE)))
         THEN round_even(greatest(-1.0, least(1.0, corr(CAST(completion_rate AS DOUBLE), CAST(total_streams AS DOUBLE)))), 2) END AS correlation FROM ub
UNION ALL SELECT 'completion_rate' AS feature_x, 'avg_duration' AS feature_y,
    CASE WHEN count(completion_rate) FILTER (WHERE avg_duration IS NOT NULL) >= 2 AND var_samp(completion_rate) FILTER (WHERE avg_duration IS NOT NULL) > 0
          AND var_samp(avg_duration) FILTER (WHERE completion_rate IS NOT NULL) > 0 AND NOT isnan(corr(CAST(completion_rate AS DOUBLE), CAST(avg_duration AS DOUBLE)))
         THEN round_even(greatest(-1.0, least(1.0, corr(CAST(completion_rate AS DOUBLE), CAST(avg_duration AS DOUBLE)))), 2) END AS correlation FROM ub
UNION ALL SELECT 'completion_rate' AS feature_x, 'skip_rate' AS feature_y,
    CASE WHEN count(completion_rate) FILTER (WHERE skip_rate IS NOT NULL) >= 2 AND var_samp(completion_rate) FILTER (WHERE skip_rate IS NOT NULL) > 0
          AND var_samp(skip_rate) FILTER (WHERE completion_rate IS NOT NULL) > 0 AND NOT isnan(corr(CAST(completion_rate AS DOUBLE), CAST(skip_rate AS DOUBLE)))
         THEN round_even(greatest(-1.0, least(1.0, corr(CAST(completion_rate AS DOUBLE), CAST(skip_rate AS DOUBLE)))), 2) END AS correlation FROM ub
UNION ALL SELECT 'completion_rate' AS feature_x, 'completion_rate' AS feature_y,
    CASE WHEN count(completion_rate) FILTER (WHERE completion_rate IS NOT NULL) >= 2 AND var_samp(completion_rate) FILTER (WHERE completion_rate IS NOT NULL) > 0
          AND var_samp(completion_rate) FILTER (WHERE completion_rate IS NOT NULL) > 0 AND NOT isnan(corr(CAST(completion_rate AS DOUBLE), CAST(completion_rate AS DOUBLE)))
         THEN round_even(greatest(-1.0, least(1.0, corr(CAST(completion_rate AS DOUBLE), CAST(completion_rate AS DOUBLE)))), 2) END AS correlation FROM ub
UNION ALL SELECT 'completion_rate' AS feature_x, 'unique_tracks' AS feature_y,
    CASE WHEN count(completion_rate) FILTER (WHERE unique_tracks IS NOT NULL) >= 2 AND var_samp(completion_rate) FILTER (WHERE unique_tracks IS NOT NULL) > 0
          AND var_samp(unique_tracks) FILTER (WHERE completion_rate IS NOT NULL) > 0 AND NOT isnan(corr(CAST(completion_rate AS DOUBLE), CAST(unique_tracks AS DOUBLE)))
         THEN round_even(greatest(-1.0, least(1.0, corr(CAST(completion_rate AS DOUBLE), CAST(unique_tracks AS DOUBLE)))), 2) END AS correlation FROM ub
UNION ALL SELECT 'unique_tracks' AS feature_x, 'total_streams' AS feature_y,
    CASE WHEN count(unique_tracks) FILTER (WHERE total_streams IS NOT NULL) >= 2 AND var_samp(unique_tracks) FILTER (WHERE total_streams IS NOT NULL) > 0
          AND var_samp(total_streams) FILTER (WHERE unique_tracks IS NOT NULL) > 0 AND NOT isnan(corr(CAST(unique_tracks AS DOUBLE), CAST(total_streams AS DOUBLE)))
         THEN round_even(greatest(-1.0, least(1.0, corr(CAST(unique_tracks AS DOUBLE), CAST(total_streams AS DOUBLE)))), 2) END AS correlation FROM ub
UNION ALL SELECT 'unique_tracks' AS feature_x, 'avg_duration' AS feature_y,
    CASE WHEN count(unique_tracks) FILTER (WHERE avg_duration IS NOT NULL) >= 2 AND var_samp(unique_tracks) FILTER (WHERE avg_duration IS NOT NULL) > 0
          AND var_samp(avg_duration) FILTER (WHERE unique_tracks IS NOT NULL) > 0 AND NOT isnan(corr(CAST(unique_tracks AS DOUBLE), CAST(avg_duration AS DOUBLE)))
         THEN round_even(greatest(-1.0, least(1.0, corr(CAST(unique_tracks AS DOUBLE), CAST(avg_duration AS DOUBLE)))), 2) END AS correlation FROM ub
UNION ALL SELECT 'unique_tracks' AS feature_x, 'skip_rate' AS feature_y,
    CASE WHEN count(unique_tracks) FILTER (WHERE skip_rate IS NOT NULL) >= 2 AND var_samp(unique_tracks) FILTER (WHERE skip_rate IS NOT NULL) > 0
          AND var_samp(skip_rate) FILTER (WHERE unique_tracks IS NOT NULL) > 0 AND NOT isnan(corr(CAST(unique_tracks AS DOUBLE), CAST(skip_rate AS DOUBLE)))
         THEN round_even(greatest(-1.0, least(1.0, corr(CAST(unique_tracks AS DOUBLE), CAST(skip_rate AS DOUBLE)))), 2) END AS correlation FROM ub
UNION ALL SELECT 'unique_tracks' AS feature_x, 'completion_rate' AS feature_y,
    CASE WHEN count(unique_tracks) FILTER (WHERE completion_rate IS NOT NULL) >= 2 AND var_samp(unique_tracks) FILTER (WHERE completion_rate IS NOT NULL) > 0
          AND var_samp(completion_rate) FILTER (WHERE unique_tracks IS NOT NULL) > 0 AND NOT isnan(corr(CAST(unique_tracks AS DOUBLE), CAST(completion_rate AS DOUBLE)))
         THEN round_even(greatest(-1.0, least(1.0, corr(CAST(unique_tracks AS DOUBLE), CAST(completion_rate AS DOUBLE)))), 2) END AS correlation FROM ub
UNION ALL SELECT 'unique_tracks' AS feature_x, 'unique_tracks' AS feature_y,
    CASE WHEN count(unique_tracks) FILTER (WHERE unique_tracks IS NOT NULL) >= 2 AND var_samp(unique_tracks) FILTER (WHERE unique_tracks IS NOT NULL) > 0
          AND var_samp(unique_tracks) FILTER (WHERE unique_tracks IS NOT NULL) > 0 AND NOT isnan(corr(CAST(unique_tracks AS DOUBLE), CAST(unique_tracks AS DOUBLE)))
         THEN round_even(greatest(-1.0, least(1.0, corr(CAST(unique_tracks AS DOUBLE), CAST(unique_tracks AS DOUBLE)))), 2) END AS correlation FROM ub
