WITH log AS (
    SELECT DISTINCT *, coalesce(video_id, archive_id) AS content_id FROM viewings
), marked AS (
    SELECT *, coalesce(viewed_at > lag(viewed_at) OVER in_order + INTERVAL 2 HOURS, true) AS opens
    FROM log
    WHERE user_id IS NOT NULL AND viewed_at IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id ORDER BY viewed_at, view_id)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY viewed_at, view_id)::INT AS session_no FROM marked
)
SELECT
    user_id, session_no, min(viewed_at) AS started_at, max(viewed_at) AS last_started_at,
    count(*) AS n_views, count(DISTINCT content_id) AS n_videos
FROM numbered
GROUP BY user_id, session_no
