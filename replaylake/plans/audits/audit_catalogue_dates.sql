SELECT 'videos' AS table_name, video_id AS row_id, 'date_order' AS rule, NULL::INT AS code
FROM videos WHERE expires_at <= released_at
UNION ALL
SELECT 'shows', show_id, 'date_order', NULL FROM shows WHERE expires_at <= released_at
UNION ALL
SELECT 'videos', video_id, 'too_short', -20109 FROM videos WHERE expires_at <= released_at + INTERVAL 7 DAYS
UNION ALL
SELECT 'videos', video_id, 'unreleased', -20110 FROM videos WHERE released_at > TIMESTAMP '2024-01-31'
UNION ALL
SELECT 'archived_videos', archive_id, 'not_archivable', -20106
FROM archived_videos
WHERE expires_at > TIMESTAMP '2024-01-31'
    AND (released_at <= TIMESTAMP '2024-01-31' OR expires_at <= released_at + INTERVAL 7 DAYS)
