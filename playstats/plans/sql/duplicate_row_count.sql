SELECT (SELECT count(*) FROM listening_events) AS rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM listening_events)) AS distinct_rows,
    (SELECT count(*) FROM listening_events) - (SELECT count(*) FROM (SELECT DISTINCT * FROM listening_events)) AS surplus_rows
