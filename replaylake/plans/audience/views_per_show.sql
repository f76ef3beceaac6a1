WITH credited AS (
    SELECT coalesce(v.video_id, a.archive_id) AS content_id, count(*) AS n_views
    FROM viewings w
    LEFT JOIN videos v ON v.video_id = w.video_id
    LEFT JOIN archived_videos a ON a.archive_id = w.archive_id
    GROUP BY 1
)
SELECT e.show_id, sum(c.n_views)::BIGINT AS n_views
FROM episodes e LEFT JOIN credited c ON c.content_id = coalesce(e.video_id, e.archive_id)
GROUP BY e.show_id
