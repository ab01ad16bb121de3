WITH delivered AS (
    SELECT CAST(0 AS BIGINT) AS batch_id, event_id, user_id, track_id, stream_timestamp, stream_duration_seconds,
           device_type, subscription_type, shuffle_flag, skip_flag, completed_flag
    FROM listening_events
    UNION ALL
    SELECT batch_id, event_id, user_id, track_id, make_timestamp(stream_timestamp), stream_duration_seconds,
           device_type, subscription_type, shuffle_flag, skip_flag, completed_flag
    FROM event_increments
),
rows_seen AS (
    SELECT *, min(batch_id) OVER (PARTITION BY event_id) AS first_event,
           min(batch_id) OVER (PARTITION BY event_id, user_id, track_id, stream_timestamp, stream_duration_seconds,
               device_type, subscription_type, shuffle_flag, skip_flag, completed_flag) AS first_row
    FROM delivered
),
reached AS (
    SELECT b.batch_id, max(d.stream_timestamp) AS reached
    FROM (SELECT DISTINCT batch_id FROM delivered) b LEFT JOIN delivered d ON d.batch_id < b.batch_id
    GROUP BY b.batch_id
),
events AS (
    SELECT batch_id, event_id, min(first_event) = batch_id AS is_new, max(first_row) = batch_id AS changed,
           max(stream_timestamp) AS latest
    FROM rows_seen GROUP BY batch_id, event_id
),
event_counts AS (
    SELECT batch_id, count(*) FILTER (WHERE is_new) AS new_events,
           count(*) FILTER (WHERE NOT is_new AND changed) AS corrected_events,
           count(*) FILTER (WHERE NOT is_new AND NOT changed) AS resent_events,
           count(*) FILTER (WHERE is_new AND reached IS NOT NULL AND (latest IS NULL OR latest <= reached)) AS late_events
    FROM events JOIN reached USING (batch_id) GROUP BY batch_id
),
row_counts AS (
    SELECT batch_id, count(*) AS delivered_rows,
           count(*) FILTER (WHERE event_id IS NULL OR user_id IS NULL OR track_id IS NULL OR stream_timestamp IS NULL
               OR stream_duration_seconds IS NULL OR device_type IS NULL OR subscription_type IS NULL
               OR shuffle_flag IS NULL OR skip_flag IS NULL OR completed_flag IS NULL) AS incomplete_rows
    FROM delivered GROUP BY batch_id
)
SELECT batch_id, delivered_rows, new_events, corrected_events, resent_events, late_events, incomplete_rows
FROM row_counts JOIN event_counts USING (batch_id)
