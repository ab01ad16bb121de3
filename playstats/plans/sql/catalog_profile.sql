SELECT metric, "column", CAST(value AS BIGINT) AS value FROM (
SELECT 'rows' AS metric, CAST(NULL AS VARCHAR) AS "column", count(*) AS value FROM track_catalog
UNION ALL SELECT 'columns', NULL, 13
UNION ALL SELECT 'nulls', 'row_index', count(*) FILTER (WHERE row_index IS NULL) FROM track_catalog
UNION ALL SELECT 'nulls', 'track_id', count(*) FILTER (WHERE track_id IS NULL) FROM track_catalog
UNION ALL SELECT 'nulls', 'artists', count(*) FILTER (WHERE artists IS NULL) FROM track_catalog
UNION ALL SELECT 'nulls', 'album_name', count(*) FILTER (WHERE album_name IS NULL) FROM track_catalog
UNION ALL SELECT 'nulls', 'track_name', count(*) FILTER (WHERE track_name IS NULL) FROM track_catalog
UNION ALL SELECT 'nulls', 'popularity', count(*) FILTER (WHERE popularity IS NULL) FROM track_catalog
UNION ALL SELECT 'nulls', 'duration_ms', count(*) FILTER (WHERE duration_ms IS NULL) FROM track_catalog
UNION ALL SELECT 'nulls', 'explicit', count(*) FILTER (WHERE explicit IS NULL) FROM track_catalog
UNION ALL SELECT 'nulls', 'danceability', count(*) FILTER (WHERE danceability IS NULL) FROM track_catalog
UNION ALL SELECT 'nulls', 'energy', count(*) FILTER (WHERE energy IS NULL) FROM track_catalog
UNION ALL SELECT 'nulls', 'loudness', count(*) FILTER (WHERE loudness IS NULL) FROM track_catalog
UNION ALL SELECT 'nulls', 'tempo', count(*) FILTER (WHERE tempo IS NULL) FROM track_catalog
UNION ALL SELECT 'nulls', 'track_genre', count(*) FILTER (WHERE track_genre IS NULL) FROM track_catalog
UNION ALL SELECT 'surplus_track_ids', 'track_id', (SELECT count(*) FROM track_catalog) - (SELECT count(DISTINCT track_id) + max(CASE WHEN track_id IS NULL THEN 1 ELSE 0 END) FROM track_catalog)
UNION ALL SELECT 'distinct_track_ids', 'track_id', count(DISTINCT track_id) FROM track_catalog
UNION ALL SELECT 'duplicate_rows', NULL, (SELECT count(*) FROM track_catalog) - (SELECT count(*) FROM (SELECT DISTINCT * FROM track_catalog)))
