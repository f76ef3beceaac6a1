WITH outcomes AS (
    SELECT DISTINCT r.show_id, CASE
        WHEN s.show_id IS NULL THEN 'unknown_show' WHEN s.category_id IS NOT NULL THEN 'has_category' ELSE 'deleted'
    END AS outcome
    FROM site_requests r LEFT JOIN shows s ON s.show_id = r.show_id
    WHERE kind = 'delete_show' AND r.show_id IS NOT NULL
)
SELECT
    show_id, outcome,
    (SELECT count(*) FROM episodes WHERE show_id = o.show_id AND outcome = 'deleted') AS n_episodes,
    (SELECT count(*) FROM subscriptions WHERE show_id = o.show_id AND outcome = 'deleted') AS n_subscriptions
FROM outcomes o
