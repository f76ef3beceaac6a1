WITH catalogue AS (
    SELECT video_id AS content_id, * EXCLUDE (video_id), 'DISPONIBLE' AS status FROM videos
    UNION ALL
    SELECT *, 'INDISPONIBLE' FROM archived_videos WHERE archive_id NOT IN (SELECT video_id FROM videos)
), log AS (
    SELECT DISTINCT *, coalesce(video_id, archive_id) AS content_id FROM viewings
)
SELECT
    content_id, count(*) AS n_views,
    count(*) FILTER (viewed_at < released_at) AS n_early,
    count(*) FILTER (viewed_at >= expires_at) AS n_overdue
FROM log JOIN catalogue USING (content_id)
WHERE viewed_at IS NOT NULL
GROUP BY content_id
HAVING n_early + n_overdue > 0
