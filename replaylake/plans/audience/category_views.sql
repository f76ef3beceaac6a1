WITH counts AS (
    SELECT
        c.category_name,
        count(w.view_id) FILTER (l.video_id IN (SELECT video_id FROM videos)) AS n_views,
        count(w.view_id) FILTER (
            coalesce(l.video_id, l.archive_id)
            IN (SELECT video_id FROM videos UNION SELECT archive_id FROM archived_videos)
        ) AS n_views_with_archived
    FROM categories c
    LEFT JOIN video_categories l USING (category_id)
    LEFT JOIN (SELECT * FROM viewings WHERE viewed_at >= TIMESTAMP '2024-01-17') w
        ON coalesce(w.video_id, w.archive_id) = coalesce(l.video_id, l.archive_id)
    GROUP BY c.category_name
)
SELECT *, rank() OVER (ORDER BY n_views DESC) AS place FROM counts
