WITH wishes AS (
    SELECT user_id, show_id, last(kind ORDER BY requested_at, request_id) AS kind, count(*) AS n
    FROM site_requests SEMI JOIN site_users USING (user_id) SEMI JOIN shows USING (show_id)
    WHERE kind IN ('subscribe', 'unsubscribe')
    GROUP BY user_id, show_id
)
SELECT
    user_id, show_id,
    CASE
        WHEN is_stored THEN if(kind = 'unsubscribe', 'removed', 'kept')
        ELSE if(kind = 'unsubscribe', 'absent', 'added')
    END AS outcome,
    coalesce(n, 0) AS n_requests
FROM (SELECT DISTINCT *, true AS is_stored FROM subscriptions) FULL JOIN wishes USING (user_id, show_id)
