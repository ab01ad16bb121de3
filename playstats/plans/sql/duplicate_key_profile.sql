SELECT sum(n) AS rows, sum(n) - count(*) AS surplus_rows, count(track_id) AS distinct_keys,
    count(*) FILTER (WHERE track_id IS NOT NULL AND n > 1) AS repeated_keys
FROM (SELECT track_id, count(*) AS n FROM track_catalog GROUP BY track_id)
