SELECT video_id AS content_id, * EXCLUDE (video_id), 'DISPONIBLE' AS status FROM videos
UNION ALL
SELECT *, 'INDISPONIBLE' FROM archived_videos
