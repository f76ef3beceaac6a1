WITH requested AS (
    SELECT
        category_id,
        (SELECT count(*) FROM video_categories WHERE category_id = r.category_id) AS n_video_links,
        (SELECT count(*) FROM shows WHERE category_id = r.category_id) AS n_shows,
        (SELECT count(*) FROM user_categories WHERE category_id = r.category_id) AS n_follows
    FROM (SELECT DISTINCT category_id FROM site_requests WHERE kind = 'delete_category' AND category_id IS NOT NULL) r
), outcomes AS (
    SELECT *, CASE
        WHEN category_id NOT IN (SELECT category_id FROM categories) THEN 'unknown_category'
        WHEN n_video_links > 0 OR n_shows > 0 THEN 'in_use'
        ELSE 'deleted'
    END AS outcome
    FROM requested
)
SELECT category_id, outcome, n_video_links, n_shows, if(outcome = 'deleted', n_follows, 0) AS n_follows_removed
FROM outcomes
