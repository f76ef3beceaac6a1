WITH log AS (
    SELECT DISTINCT *, coalesce(video_id, archive_id) AS content_id FROM viewings
), links AS (
    SELECT DISTINCT coalesce(video_id, archive_id) AS content_id, category_id
    FROM video_categories JOIN categories USING (category_id)
), days AS (
    SELECT unnest(range(TIMESTAMP '2023-11-15', TIMESTAMP '2024-01-31', INTERVAL 1 DAY))::DATE AS view_day
), daily AS (
    SELECT category_id, content_id, viewed_at::DATE AS view_day, count(*) AS n
    FROM log JOIN links USING (content_id)
    GROUP BY ALL
), popularity AS (
    SELECT category_id, days.view_day, content_id, sum(n) AS n
    FROM days JOIN daily ON daily.view_day BETWEEN days.view_day - 14 AND days.view_day - 1
    GROUP BY ALL
), lists AS (
    SELECT category_id, view_day, list(content_id ORDER BY n DESC, content_id)[1:5] AS ids FROM popularity GROUP BY ALL
)
SELECT
    category_id, view_day, coalesce(ids, []) AS top_ids,
    coalesce(sum(n), 0)::BIGINT AS n_views,
    coalesce(sum(n) FILTER (list_contains(ids, content_id)), 0)::BIGINT AS n_hits
FROM (SELECT category_id, view_day FROM categories, days)
LEFT JOIN lists USING (category_id, view_day)
LEFT JOIN daily USING (category_id, view_day)
GROUP BY category_id, view_day, ids
