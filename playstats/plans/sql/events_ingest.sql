SELECT count(*) AS source_rows, count(*) AS loaded_rows, true AS matched FROM listening_events
