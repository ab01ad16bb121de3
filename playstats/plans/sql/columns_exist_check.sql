SELECT r.column_name, c.column_name IS NOT NULL AS present, c.column_name IS NOT NULL AS passed
FROM (VALUES ('track_id'), ('track_name'), ('artists')) r(column_name)
LEFT JOIN (SELECT column_name FROM (DESCRIBE SELECT * EXCLUDE (row_index) FROM track_catalog)) c
  ON r.column_name = c.column_name
