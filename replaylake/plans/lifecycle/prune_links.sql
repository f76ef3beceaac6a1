WITH links AS (
    SELECT 'favourites' AS table_name, * FROM favourites
    UNION ALL BY NAME SELECT 'user_categories' AS table_name, * FROM user_categories
    UNION ALL BY NAME SELECT 'subscriptions' AS table_name, * FROM subscriptions
    UNION ALL BY NAME SELECT 'video_categories' AS table_name, * FROM video_categories
    UNION ALL BY NAME SELECT 'episodes' AS table_name, * FROM episodes
), contents AS (
    SELECT video_id AS content_id FROM videos UNION SELECT archive_id FROM archived_videos
), judged AS (
    SELECT *,
        (user_id NOT IN (SELECT user_id FROM site_users)) IS TRUE
        OR (show_id NOT IN (SELECT show_id FROM shows)) IS TRUE
        OR (category_id NOT IN (SELECT category_id FROM categories)) IS TRUE
        OR table_name IN ('favourites', 'video_categories', 'episodes')
            AND (video_id IN (FROM contents) OR archive_id IN (FROM contents)) IS NOT TRUE AS dead
    FROM links
)
SELECT
    table_name, user_id, show_id, category_id, video_id, archive_id,
    CASE WHEN dead THEN 'dead' ELSE 'repeated' END AS reason,
    count(*) - (NOT dead)::INT AS n_removed,
    min(added_at) FILTER (NOT dead) AS kept_added_at
FROM judged
GROUP BY table_name, user_id, show_id, category_id, video_id, archive_id, dead
HAVING dead OR count(*) > 1
