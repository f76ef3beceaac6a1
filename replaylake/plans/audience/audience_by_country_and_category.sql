WITH log AS (
    SELECT DISTINCT *, coalesce(video_id, archive_id) AS content_id FROM viewings
), links AS (
    SELECT DISTINCT coalesce(video_id, archive_id) AS content_id, category_id
    FROM video_categories JOIN categories USING (category_id)
)
SELECT
    ['both', 'country', 'category', 'total'][grouping(country, category_id) + 1] AS grain,
    country, category_id, count(DISTINCT view_id) AS n_views, count(DISTINCT user_id) AS n_viewers
FROM log JOIN links USING (content_id) JOIN site_users USING (user_id)
GROUP BY CUBE (country, category_id)
HAVING count(*) > 0
