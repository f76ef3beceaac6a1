WITH catalogue AS (
    SELECT video_id AS content_id, * EXCLUDE (video_id), 'DISPONIBLE' AS status FROM videos
    UNION ALL
    SELECT *, 'INDISPONIBLE' FROM archived_videos WHERE archive_id NOT IN (SELECT video_id FROM videos)
), log AS (
    SELECT DISTINCT *, coalesce(video_id, archive_id) AS content_id FROM viewings
)
SELECT
    user_id, row_number() OVER (PARTITION BY user_id ORDER BY viewed_at DESC NULLS LAST, view_id DESC) AS place,
    view_id, viewed_at, content_id, title, status
FROM log JOIN catalogue USING (content_id)
WHERE user_id IS NOT NULL
