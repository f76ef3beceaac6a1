WITH catalogue AS (
    SELECT video_id AS content_id, * EXCLUDE (video_id), 'DISPONIBLE' AS status FROM videos
    UNION ALL
    SELECT *, 'INDISPONIBLE' FROM archived_videos
), counts AS (
    SELECT
        c.title,
        count(*) FILTER (u.country = 'France') AS views_france,
        count(*) FILTER (u.country = 'Germany') AS views_germany,
        abs(views_france - views_germany) AS gap
    FROM catalogue c
    LEFT JOIN viewings w ON coalesce(w.video_id, w.archive_id) = c.content_id
    LEFT JOIN site_users u ON u.user_id = w.user_id
    GROUP BY c.title
)
SELECT *, rank() OVER (ORDER BY gap DESC) AS place FROM counts
