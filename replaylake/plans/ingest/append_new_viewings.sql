WITH RECURSIVE stored AS (
    SELECT DISTINCT * FROM viewings WHERE logged_at < TIMESTAMP '2024-01-28'
), batch AS (
    SELECT DISTINCT * FROM viewings WHERE logged_at >= TIMESTAMP '2024-01-28'
), queue AS MATERIALIZED (
    SELECT
        view_id, user_id, viewed_at,
        row_number() OVER (PARTITION BY user_id ORDER BY viewed_at, view_id) AS turn,
        (
            SELECT count(*) FROM stored s
            WHERE s.user_id = b.user_id AND s.viewed_at BETWEEN b.viewed_at - INTERVAL 60 SECONDS AND b.viewed_at
        ) AS n_stored
    FROM batch b
    WHERE user_id IS NOT NULL AND viewed_at IS NOT NULL
), walk AS (
    -- `kept` holds the user's last three accepted times in the batch, newest first.
    SELECT user_id, turn, view_id, n_stored AS n_met, if(n_stored < 3, [viewed_at], []) AS kept
    FROM queue WHERE turn = 1
    UNION ALL
    SELECT
        q.user_id, q.turn, q.view_id,
        q.n_stored + len([t FOR t IN w.kept IF t >= q.viewed_at - INTERVAL 60 SECONDS]) AS n_now,
        if(n_now < 3, list_prepend(q.viewed_at, w.kept[1:2]), w.kept)
    FROM walk w JOIN queue q ON q.user_id = w.user_id AND q.turn = w.turn + 1
)
SELECT view_id, coalesce(n_met, 0) AS n_recent, n_recent < 3 AS accepted, if(accepted, NULL, -20105) AS code
FROM batch LEFT JOIN walk USING (view_id)
