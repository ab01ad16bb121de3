WITH tiers AS (
    SELECT user_id, CAST(date_trunc('month', stream_timestamp) AS DATE) AS month, subscription_type AS tier
    FROM listening_events
    WHERE stream_timestamp IS NOT NULL AND subscription_type IN ('Free', 'Premium')
    QUALIFY row_number() OVER (PARTITION BY user_id, date_trunc('month', stream_timestamp)
                               ORDER BY stream_timestamp DESC, event_id DESC, subscription_type DESC) = 1
),
changes AS (
    SELECT month, tier, lag(tier) OVER (PARTITION BY user_id ORDER BY month) AS earlier FROM tiers
)
SELECT month,
       count(*) FILTER (earlier = 'Free') AS free_users,
       count(*) FILTER (earlier = 'Free' AND tier = 'Premium') AS upgraded_users,
       CASE WHEN count(*) FILTER (earlier = 'Free') = 0 THEN 0.0
            ELSE count(*) FILTER (earlier = 'Free' AND tier = 'Premium') / count(*) FILTER (earlier = 'Free') END AS conversion_rate,
       count(*) FILTER (earlier = 'Premium') AS premium_users,
       count(*) FILTER (earlier = 'Premium' AND tier = 'Free') AS downgraded_users
FROM changes
GROUP BY month
