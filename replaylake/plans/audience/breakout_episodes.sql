WITH catalogue AS (
    SELECT video_id AS content_id, * EXCLUDE (video_id), 'DISPONIBLE' AS status FROM videos
    UNION ALL
    SELECT *, 'INDISPONIBLE' FROM archived_videos
), credited AS (
    SELECT coalesce(v.video_id, a.archive_id) AS content_id, count(*) AS n_views
    FROM viewings w
    LEFT JOIN videos v ON v.video_id = w.video_id
    LEFT JOIN archived_videos a ON a.archive_id = w.archive_id
    GROUP BY 1
), episode_views AS (
    SELECT
        e.show_id, coalesce(e.video_id, e.archive_id) AS content_id, c.n_views,
        count(coalesce(e.video_id, e.archive_id)) OVER (PARTITION BY e.show_id) AS k,
        sum(c.n_views) OVER (PARTITION BY e.show_id) AS s
    FROM episodes e LEFT JOIN credited c ON c.content_id = coalesce(e.video_id, e.archive_id)
)
SELECT show_id, shows.title AS show_title, content_id, catalogue.title, catalogue.description, n_views
FROM episode_views JOIN shows USING (show_id) JOIN catalogue USING (content_id)
WHERE n_views > 0 AND n_views * k >= 2 * s
