WITH RECURSIVE log AS (
    SELECT DISTINCT *, coalesce(video_id, archive_id) AS content_id FROM viewings
), queue AS MATERIALIZED (
    SELECT view_id, user_id, viewed_at, row_number() OVER (PARTITION BY user_id ORDER BY viewed_at, view_id) AS turn
    FROM log
    WHERE user_id IS NOT NULL AND viewed_at IS NOT NULL
), walk AS (
    -- `kept` holds the user's last three accepted times, newest first.
    SELECT user_id, turn, view_id, false AS refused, [viewed_at] AS kept FROM queue WHERE turn = 1
    UNION ALL
    SELECT
        q.user_id, q.turn, q.view_id,
        coalesce(w.kept[3] >= q.viewed_at - INTERVAL 60 SECONDS, false) AS is_fourth,
        CASE WHEN is_fourth THEN w.kept ELSE list_prepend(q.viewed_at, w.kept[1:2]) END
    FROM walk w JOIN queue q ON q.user_id = w.user_id AND q.turn = w.turn + 1
)
SELECT
    content_id, count(*) AS n_attempts, count(*) FILTER (refused) AS n_refused,
    count(DISTINCT log.user_id) FILTER (refused) AS n_refused_users
FROM log LEFT JOIN walk USING (view_id)
WHERE viewed_at >= TIMESTAMP '2024-01-17' AND content_id IS NOT NULL
GROUP BY content_id
HAVING n_refused > 0
