WITH delivered AS (
    SELECT 0 AS batch_id, event_id, user_id, track_id, stream_timestamp, device_type, subscription_type,
           stream_duration_seconds, skip_flag, completed_flag
    FROM listening_events
    UNION ALL
    SELECT batch_id, event_id, user_id, track_id, make_timestamp(stream_timestamp), device_type, subscription_type,
           stream_duration_seconds, skip_flag, completed_flag
    FROM event_increments
)
SELECT event_id, user_id, track_id, stream_timestamp, CAST(stream_timestamp AS DATE) AS stream_date, device_type,
       subscription_type, stream_duration_seconds, skip_flag, completed_flag
FROM delivered
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY batch_id DESC, stream_timestamp DESC NULLS LAST,
    user_id DESC NULLS LAST, track_id DESC NULLS LAST, device_type DESC NULLS LAST, subscription_type DESC NULLS LAST,
    stream_duration_seconds DESC NULLS LAST, skip_flag DESC NULLS LAST, completed_flag DESC NULLS LAST) = 1
