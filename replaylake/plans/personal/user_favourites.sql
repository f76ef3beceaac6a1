WITH catalogue AS (
    SELECT video_id AS content_id, * EXCLUDE (video_id), 'DISPONIBLE' AS status FROM videos
    UNION ALL
    SELECT *, 'INDISPONIBLE' FROM archived_videos WHERE archive_id NOT IN (SELECT video_id FROM videos)
)
SELECT DISTINCT user_id, content_id, title, status, expires_at
FROM favourites JOIN catalogue ON content_id = coalesce(video_id, archive_id)
