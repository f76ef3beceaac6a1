WITH RECURSIVE screened AS (
    SELECT DISTINCT *, CASE
        WHEN (video_id IS NULL) = (archive_id IS NULL) THEN 'bad_reference'
        WHEN video_id IS NOT NULL AND video_id NOT IN (SELECT video_id FROM videos) THEN 'unknown_video'
        WHEN archive_id IS NOT NULL AND archive_id NOT IN (SELECT archive_id FROM archived_videos) THEN 'unknown_video'
        WHEN user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM site_users) THEN 'unknown_user'
        WHEN viewed_at > logged_at THEN 'future'
    END AS first_outcome
    FROM viewings
), queue AS MATERIALIZED (
    SELECT view_id, user_id, viewed_at, row_number() OVER (PARTITION BY user_id ORDER BY viewed_at, view_id) AS turn
    FROM screened
    WHERE first_outcome IS NULL AND user_id IS NOT NULL AND viewed_at IS NOT NULL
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
    view_id,
    coalesce(first_outcome, if(refused, 'rate_limit', 'accepted')) AS outcome,
    CASE outcome WHEN 'future' THEN -20108 WHEN 'rate_limit' THEN -20105 END AS code
FROM screened LEFT JOIN walk USING (view_id)
