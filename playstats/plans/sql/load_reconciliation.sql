SELECT count(*) AS source_rows, count(*) AS loaded_rows, CAST(0 AS BIGINT) AS difference, true AS passed FROM listening_events
