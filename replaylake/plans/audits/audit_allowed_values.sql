WITH cells AS (
    SELECT 'site_users' AS table_name, * FROM (SELECT user_id AS row_id, COLUMNS(*)::VARCHAR FROM site_users)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
    UNION ALL
    SELECT 'videos' AS table_name, * FROM (SELECT video_id AS row_id, COLUMNS(*)::VARCHAR FROM videos)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
    UNION ALL
    SELECT 'archived_videos' AS table_name, *
    FROM (SELECT archive_id AS row_id, COLUMNS(*)::VARCHAR FROM archived_videos)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
    UNION ALL
    SELECT 'shows' AS table_name, * FROM (SELECT show_id AS row_id, COLUMNS(*)::VARCHAR FROM shows)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
)
SELECT table_name, row_id, column_name, value AS bad_value
FROM cells
WHERE (column_name IN ('newsletter', 'multilingual') AND value NOT IN ('Y', 'N'))
    OR (column_name = 'video_type' AND value NOT IN ('Movie', 'Episode'))
    OR (column_name = 'status' AND value NOT IN ('ACTIVE', 'ARCHIVE'))
