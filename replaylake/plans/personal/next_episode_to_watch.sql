WITH catalogue AS (
    SELECT video_id AS content_id, * EXCLUDE (video_id), 'DISPONIBLE' AS status FROM videos
    UNION ALL
    SELECT *, 'INDISPONIBLE' FROM archived_videos WHERE archive_id NOT IN (SELECT video_id FROM videos)
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY show_id ORDER BY released_at, content_id)::INT AS episode_no
    FROM (SELECT DISTINCT show_id, coalesce(video_id, archive_id) AS content_id FROM episodes)
    JOIN catalogue USING (content_id)
    WHERE released_at IS NOT NULL
), watched AS (
    SELECT user_id, coalesce(video_id, archive_id) AS content_id, count(*) AS n_rows
    FROM viewings
    WHERE user_id IS NOT NULL AND coalesce(video_id, archive_id) IS NOT NULL
    GROUP BY ALL
), progress AS (
    SELECT user_id, show_id, max(episode_no) AS furthest_no, arg_max(content_id, episode_no) AS furthest_id
    FROM watched JOIN numbered USING (content_id)
    GROUP BY user_id, show_id
)
SELECT
    user_id, show_id, furthest_id, arg_min(content_id, episode_no) AS next_id,
    min(episode_no) - furthest_no - 1 AS n_skipped
FROM progress JOIN numbered USING (show_id)
WHERE episode_no > furthest_no AND status = 'DISPONIBLE' AND expires_at > TIMESTAMP '2024-01-31'
GROUP BY user_id, show_id, furthest_id, furthest_no
