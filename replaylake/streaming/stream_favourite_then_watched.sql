WITH log AS (
    SELECT DISTINCT *, coalesce(video_id, archive_id) AS content_id FROM viewings
)
SELECT f.user_id, f.content_id, f.added_at, count(view_id) AS n_views, min(logged_at) AS first_watched_at
FROM (SELECT DISTINCT user_id, coalesce(video_id, archive_id) AS content_id, added_at FROM favourites) f
LEFT JOIN log
    ON log.user_id = f.user_id AND log.content_id = f.content_id
    AND logged_at BETWEEN added_at AND added_at + INTERVAL 7 DAYS
WHERE f.content_id IS NOT NULL
GROUP BY ALL
