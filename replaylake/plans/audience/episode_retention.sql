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
), seen AS (
    SELECT show_id, user_id, list(episode_no) AS numbers FROM watched JOIN numbered USING (content_id) GROUP BY ALL
)
SELECT
    e.show_id, e.episode_no, e.content_id,
    count(s.user_id) AS n_viewers,
    CASE WHEN e.episode_no > 1 THEN count(*) FILTER (list_contains(s.numbers, e.episode_no - 1)) END AS n_from_previous,
    count(*) FILTER (list_has_all(s.numbers, generate_series(1, e.episode_no))) AS n_unbroken
FROM numbered e LEFT JOIN seen s ON s.show_id = e.show_id AND list_contains(s.numbers, e.episode_no)
GROUP BY e.show_id, e.episode_no, e.content_id
