WITH cells AS (
    SELECT 'categories' AS table_name, * FROM (SELECT category_id AS row_id, COLUMNS(*)::VARCHAR FROM categories)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
    UNION ALL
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
SELECT
    table_name, row_id, column_name, length(value)::INT AS n_chars,
    CASE
        WHEN column_name IN ('category_name', 'login', 'last_name', 'first_name', 'country', 'origin_country') THEN 128
        WHEN column_name IN ('password_hash', 'email', 'title') THEN 255
        WHEN column_name = 'description' THEN 512
        WHEN column_name IN ('video_type', 'status') THEN 8
        WHEN column_name IN ('newsletter', 'multilingual') THEN 1
    END AS max_chars
FROM cells
WHERE n_chars > max_chars
