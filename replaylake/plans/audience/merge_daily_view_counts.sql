WITH log AS (
    SELECT DISTINCT *, coalesce(video_id, archive_id) AS content_id FROM viewings
)
SELECT
    content_id, viewed_at::DATE AS view_day, count(*) AS n_views,
    count(*) FILTER (logged_at >= TIMESTAMP '2024-01-28') AS n_merged,
    CASE n_merged WHEN 0 THEN 'kept' WHEN n_views THEN 'inserted' ELSE 'updated' END AS outcome
FROM log
WHERE content_id IS NOT NULL AND viewed_at IS NOT NULL
GROUP BY content_id, view_day
