WITH key_values (table_name, key1, key2) AS (
    SELECT 'user_categories', user_id, category_id FROM user_categories
    UNION ALL SELECT 'subscriptions', user_id, show_id FROM subscriptions
    UNION ALL SELECT 'categories', category_id, NULL FROM categories
    UNION ALL SELECT 'site_users', user_id, NULL FROM site_users
    UNION ALL SELECT 'videos', video_id, NULL FROM videos
    UNION ALL SELECT 'archived_videos', archive_id, NULL FROM archived_videos
    UNION ALL SELECT 'shows', show_id, NULL FROM shows
    UNION ALL SELECT 'viewings', view_id, NULL FROM viewings
)
SELECT 'repeated_key' AS rule, table_name, key1, key2, count(*) AS n_rows FROM key_values GROUP BY ALL HAVING n_rows > 1
UNION ALL
SELECT 'live_and_archived', 'videos', video_id, NULL, 2 FROM videos JOIN archived_videos ON video_id = archive_id
